"""From raw documents to packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUT

Each stage reads the full output of the previous stage and returns documents with the same columns.
The final stage instead returns token chunks, each with its position in a training sequence.

The first stage drops null and blank texts, and the second drops texts with no letters; later stages
treat null text as empty. A null ``lang`` is treated like any other language, a null ``doc_id``
ranks last in tie-breaks, and duplicate rows remain until near-deduplication keeps one. Texts are
never truncated, extra columns pass through unchanged, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from wardcast.llm import examples, language_id, line_dedup, quality, simhash
from wardcast.llm.queries import END_OF_DOCUMENT, TOKENIZER_FILE
from wardcast.llm.tables import configure_for_long_rows, read_table
from wardcast.llm.word_cache import vocabulary_path
from wardcast.scratch import RollingCheckpoint
from wardcast.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that do not resemble those labelled high quality in the same language."""
    trusted_docs = quality.select_trusted_documents(
        docs, read_table(spark, sf_dir, "labels")
    )
    return quality.drop_low_quality(docs, trusted_docs)


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that cannot be confidently classified as one of the corpus languages."""
    configure_for_long_rows(spark)
    return language_id.drop_unidentified(docs, language_id.train(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines shared by many documents, keeping each line in only one document."""
    configure_for_long_rows(spark)
    return line_dedup.remove_repeated_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the copy whose lines survived line deduplication."""
    return simhash.drop_trimmed_duplicates(docs, read_table(spark, sf_dir, "documents"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2,048 tokens."""
    configure_for_long_rows(spark)
    tokenizer = examples.ByteLevelTokenizer(vocabulary_path(TOKENIZER_FILE))
    return examples.pack_documents(docs, tokenizer, END_OF_DOCUMENT)


STAGES = [
    ("quality", filter_quality),
    ("language", filter_language),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result to Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = RollingCheckpoint(spark)
    for _, stage in STAGES:
        docs = checkpoint.advance(stage, spark, docs, sf_dir)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("out_dir", help="new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.data_dir).write.parquet(
        options.out_dir
    )
