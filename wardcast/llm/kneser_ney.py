"""N-gram models with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

The models are byte-level, so they need no language-specific tokeniser and have no out-of-vocabulary
symbols. Each n-gram is packed into a single integer. Multiple models, keyed by the ``model`` id,
are trained and applied together. They are stored as DataFrames and applied through joins, so they
never have to fit on one machine.

Joining every n-gram of every document would shuffle many times the corpus size. Instead, documents
are partitioned into blocks, and each block looks up only its distinct n-grams.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    element_at,
    floor,
    inline,
    least,
    lit,
    map_from_entries,
    octet_length,
    pmod,
    shiftright,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from wardcast.llm.arrays import to_binary_array, lengths_to_offsets, iter_batch_slices
from wardcast.operators.skew import broadcast_if_small
from wardcast.scratch import materialise, staged

ORDER = 4
BLOCK_BYTES = 16 << 20
# Maximum number of block ids collected into a single lookup row for an n-gram.
BLOCKS_PER_REQUEST = 1_024
SYMBOLS_PER_BATCH = 1 << 20

# Discounts for counts of 1, 2 and 3+, used when there are too few n-grams to estimate them.
FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]

# Special symbols, encoded as bytes that never occur in valid UTF-8.
STUCK = b"\xfc"
REPEAT = b"\xfd"
BEGIN = b"\xfe"
END = b"\xff"
LONG_RUN = 8
_DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"0" * 9)


@dataclass(frozen=True)
class NgramModels:
    """Trained models, with one row per ``model``, ``level`` (n) and ``context`` (n - 1 symbols).

    For each context, ``total`` is the total count, ``kept`` maps each next symbol to its discounted
    count, and ``freed`` is the backoff mass passed to the next lower order.
    """

    contexts: DataFrame
    order: int

    def with_probability(self, df: DataFrame) -> DataFrame:
        """Add the ``probability`` of each ``gram``'s last symbol; null for an unknown ``model``.

        Short contexts are hot join keys, but either their tables are tiny or Spark splits the
        skewed partitions.
        """
        columns, symbol = df.columns, _ngram_suffix(1)
        for level in range(1, self.order + 1):
            level_contexts = self.contexts.where(col("level") == level).drop("level")
            with_context = df.withColumn("context", shiftright(_ngram_suffix(level), 8))
            backoff_prob = col("probability") if level > 1 else lit(1 / 256)
            discounted_count = zeroifnull(try_element_at("kept", symbol))
            prob = (discounted_count + col("freed") * backoff_prob) / col("total")
            df = with_context.join(level_contexts, ["model", "context"], "left").select(
                *columns,
                (coalesce(prob, backoff_prob) if level > 1 else prob).alias(
                    "probability"
                ),
            )
        return df


def symbols_of(text: bytes) -> bytes:
    """Convert text to model symbols: collapse whitespace, map digits to 0 and append ``END``.

    A few bytes of context are not enough to detect repeated words, so consecutive repeats are
    encoded as ``REPEAT`` symbols, and long runs of them as ``STUCK``.
    """
    words = text.translate(_DIGITS_TO_ZERO).split()
    tokens = [
        REPEAT if word == prev else word for prev, word in zip([None, *words], words)
    ]
    joined = b" ".join(tokens).replace(b" " + REPEAT, REPEAT)
    return joined.replace(REPEAT * LONG_RUN, STUCK * LONG_RUN) + END


def train(texts: DataFrame, order: int = ORDER) -> NgramModels:
    """Train each ``model`` on all n-grams in its ``text`` rows, without pruning."""
    if not 2 <= order <= 7:
        raise ValueError(
            "The order must be from 2 to 7, for an n-gram to fit one number."
        )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for model in pc.unique(batch["model"]):
                model_texts = to_binary_array(
                    batch["text"].filter(pc.equal(batch["model"], model))
                ).to_pylist()
                for span in iter_batch_slices(
                    lengths_to_offsets(list(map(len, model_texts))), SYMBOLS_PER_BATCH
                ):
                    grams = _extract_ngrams(
                        list(map(symbols_of, model_texts[span])), order
                    )
                    gram, n = pc.value_counts(grams).flatten()
                    yield pa.record_batch(
                        {"model": pa.repeat(model, len(n)), "gram": gram, "n": n}
                    )

    partial_counts = texts.select("model", "text").mapInArrow(
        count_ngrams, "model long, gram long, n long"
    )
    with staged(
        partial_counts.groupBy("model", "gram").agg(F.sum("n").alias("n"))
    ) as ngram_counts:
        with staged(_counts_by_level(ngram_counts, order)) as counts:
            return NgramModels(materialise(_aggregate_contexts(counts)), order)


def compute_perplexities(texts: DataFrame, models: NgramModels) -> DataFrame:
    """Compute the perplexity of each text under its model.

    Takes rows of ``key``, ``model`` and ``text``, and returns ``key``, ``n_symbols`` and
    ``perplexity``. Null text is treated as empty, so its only symbol is ``END``. The perplexity is
    null if the model had no training data.
    """
    order = models.order

    def get_distinct_ngrams(docs: pa.Table) -> pa.Table:
        batch_grams = [pc.unique(grams) for grams, _ in _iter_block_ngrams(docs, order)]
        distinct_grams = pc.unique(pa.chunked_array(batch_grams))
        key_columns = {
            name: pa.repeat(docs[name][0], len(distinct_grams))
            for name in ("model", "block")
        }
        return pa.table(key_columns | {"gram": distinct_grams})

    def score_block(docs: pa.Table, gram_scores: pa.Table) -> pa.Table:
        index_of = pd.Index(gram_scores["gram"].to_numpy()).get_indexer
        surprisal = gram_scores["surprise"].to_numpy().astype(np.float64)
        sums = [
            np.add.reduceat(surprisal[index_of(g)], starts)
            for g, starts in _iter_block_ngrams(docs, order)
        ]
        perplexity = np.exp(np.concatenate(sums) / docs["n_symbols"].to_numpy())
        result = docs.select(["key", "n_symbols"])
        return result.append_column(
            "perplexity", pa.array(perplexity, from_pandas=True)
        )

    # Each task processes one block at a time. Lookup and scoring reuse one shuffle of the text.
    blocks, n_blocks = _assign_blocks(texts)
    n_tasks = min(
        n_blocks, int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    blocks = blocks.repartitionById(n_tasks, "block").groupBy("block")
    requests = (
        blocks.applyInArrow(get_distinct_ngrams, "model long, block int, gram long")
        .groupBy("model", "gram", floor(col("block") / BLOCKS_PER_REQUEST))
        .agg(collect_list("block").alias("blocks"))
        .select("model", "gram", "blocks")
    )
    gram_scores = models.with_probability(requests).selectExpr(
        "model",
        "explode(blocks) AS block",
        "gram",
        "CAST(-ln(probability) AS float) AS surprise",
    )
    schema = (
        StructType([texts.schema["key"]])
        .add("n_symbols", "long")
        .add("perplexity", "double")
    )
    gram_scores = gram_scores.repartitionById(n_tasks, "block").groupBy("block")
    return blocks.cogroup(gram_scores).applyInArrow(score_block, schema)


def _ngram_suffix(n_symbols: int) -> Column:
    return col("gram").bitwiseAND(256**n_symbols - 1)


def _counts_by_level(ngram_counts: DataFrame, order: int) -> DataFrame:
    """Add lower-order continuation counts: the number of distinct symbols preceding each n-gram."""
    levels = (
        struct(lit(n), _ngram_suffix(n), _ngram_suffix(n + 1)) for n in range(1, order)
    )
    suffixes = ngram_counts.select(
        "model", inline(array(*levels)).alias("level", "gram", "longer")
    )
    continuation_counts = suffixes.groupBy("model", "level", "gram").agg(
        count_distinct("longer").alias("n")
    )
    return continuation_counts.unionByName(ngram_counts.withColumn("level", lit(order)))


def _aggregate_contexts(counts: DataFrame) -> DataFrame:
    count_of_counts = {count: count_if(col("n") == count) for count in (1, 2, 3, 4)}
    ratio = try_divide(count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2])
    estimates = array(
        *(
            n - (n + 1) * ratio * try_divide(count_of_counts[n + 1], count_of_counts[n])
            for n in (1, 2, 3)
        )
    )
    is_valid = (least(*count_of_counts.values()) > 0) & (array_min(estimates) > 0)
    discounts_expr = when(is_valid, estimates).otherwise(lit(FALLBACK_DISCOUNTS))
    discounts = materialise(
        counts.groupBy("model", "level").agg(discounts_expr.alias("discounts"))
    )

    discount = element_at("discounts", least("n", lit(3)).cast("int"))
    entry = struct(_ngram_suffix(1), col("n") - discount)
    return (
        counts.join(discounts, ["model", "level"])
        .groupBy("model", "level", shiftright("gram", 8).alias("context"))
        .agg(
            F.sum("n").alias("total"),
            F.sum(discount).alias("freed"),
            map_from_entries(collect_list(entry)).alias("kept"),
        )
    )


def _assign_blocks(texts: DataFrame) -> tuple[DataFrame, int]:
    """Return the texts as compressed symbols with a ``block`` id, and the number of blocks.

    Each model gets blocks in proportion to its text size. Rows are hashed by key, which spreads
    duplicate texts across those blocks.
    """

    @arrow_udf("n_symbols long, symbols binary")
    def compress_symbols(values: pa.Array) -> pa.Array:
        compress = zstandard.ZstdCompressor(level=1).compress
        rows = [
            (len(s), compress(s))
            for s in map(symbols_of, to_binary_array(values).to_pylist())
        ]
        return pa.array(
            rows, pa.struct({"n_symbols": pa.int64(), "symbols": pa.binary()})
        )

    # The key and other per-row overhead cost about as much as 64 bytes of text.
    n_bytes = F.sum(zeroifnull(octet_length("text")) + 64)
    n_model_blocks = ceil(n_bytes / BLOCK_BYTES)
    first_block = (
        F.sum(n_model_blocks).over(Window.orderBy("model")) - n_model_blocks
    ).alias("first")
    block_ranges = materialise(
        texts.groupBy("model").agg(n_model_blocks.alias("n_blocks"), first_block)
    )
    n_models, n_blocks = block_ranges.agg(F.count("*"), F.sum("n_blocks")).first()
    assigned = texts.join(broadcast_if_small(block_ranges, n_models), "model").select(
        "model",
        (col("first") + pmod(xxhash64("key"), "n_blocks")).cast("int").alias("block"),
        "key",
        compress_symbols("text").alias("packed"),
    )
    return assigned.select("model", "block", "key", "packed.*"), n_blocks or 1


def _iter_block_ngrams(
    docs: pa.Table, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-grams and per-document start offsets for each batch of documents."""
    decompress = zstandard.ZstdDecompressor().decompress
    offsets = lengths_to_offsets(docs["n_symbols"])
    for span in iter_batch_slices(offsets, SYMBOLS_PER_BATCH):
        sequences = list(map(decompress, docs["symbols"][span].to_pylist()))
        yield _extract_ngrams(sequences, order), offsets[span] - offsets[span.start]


def _extract_ngrams(sequences: list[bytes], order: int) -> np.ndarray:
    """Return the n-gram ending at each symbol, left-padding each sequence with ``BEGIN``."""
    windows = [np.ndarray(len(s), ">i8", BEGIN * 7 + s, strides=1) for s in sequences]
    return np.concatenate(windows, dtype=np.int64) & 256**order - 1
