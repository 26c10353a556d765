"""Jobs that run a single operator over a whole table. Large outputs are reported as digests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, sha2, size

from wardcast.llm import (
    bpe,
    exact_dedup,
    examples,
    language_id,
    line_dedup,
    quality,
    simhash,
)
from wardcast.llm.lexical_index import build_index
from wardcast.llm.lexical_search import search
from wardcast.llm.minhash import JaccardConfig, minhash_groups
from wardcast.llm.tables import read_table
from wardcast.llm.word_cache import vocabulary_path

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"
END_OF_DOCUMENT = 1


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each document chunk."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer = examples.ByteLevelTokenizer(
        vocabulary_path(TOKENIZER_FILE, tokenizer_dir)
    )
    return examples.pack_documents(docs, tokenizer, END_OF_DOCUMENT, with_ids=False)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group size and the ID of the copy to keep."""
    return exact_dedup.find_exact_duplicates(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents transitively by a SimHash Hamming distance of at most 3."""
    return simhash.simhash_groups(read_table(spark, data_dir, "documents"))


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by perplexity, using models trained on documents labelled as good."""
    docs = read_table(spark, data_dir, "documents")
    trusted = quality.select_trusted_documents(
        docs, read_table(spark, data_dir, "labels")
    )
    return quality.score_quality(docs, trusted)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding a ``held_out`` third from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    predictions = language_id.identify_languages(
        docs, language_id.train(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests of the token IDs and decoded bytes."""
    vocabulary = bpe.Vocabulary.from_file(vocabulary_path(RANKS_FILE, tokenizer_dir))
    decimal_ids = concat_ws(" ", col("token_ids").cast("array<string>"))
    return bpe.round_trip(read_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(decimal_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines removed from each document by cross-document line deduplication."""
    docs = read_table(spark, data_dir, "documents")
    cleaned = line_dedup.with_lines_removed(
        docs, line_dedup.build_line_index(docs), "cleaned"
    )
    sha256 = sha2("cleaned.text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "cleaned.n_lines", "cleaned.n_dropped", sha256)


def resembling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents transitively by Jaccard similarity of at least 0.8 on four-word shingles."""
    return minhash_groups(
        read_table(spark, data_dir, "documents"), JaccardConfig(shingle_words=4)
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each benchmark item."""
    index = build_index(read_table(spark, data_dir, "documents"))
    return search(index, read_table(spark, data_dir, "benchmark"))
