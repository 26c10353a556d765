"""Filter documents by their perplexity under a model trained on trusted text in the same language.

Noise, markup and all-caps text have much higher perplexity than prose, and filler has much lower.
The normal range varies by language, so thresholds use quantiles of each language's distinct texts.

Texts are split into two folds by hash, and each is scored by a model trained on the other fold.
This prevents leakage: a model that had seen a document or an exact copy would underestimate its
perplexity.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    expr,
    lit,
    log,
    percentile,
    struct,
    xxhash64,
)

from wardcast.llm import kneser_ney
from wardcast.llm.tables import row_key, unique_column_name
from wardcast.operators.skew import prepare_lookup, with_keys_in
from wardcast.scratch import materialise


@dataclass(frozen=True)
class PerplexityBand:
    """The accepted perplexity range, between a language's ``low`` and ``high`` quantiles.

    Both bounds are widened by a factor of ``margin``. A margin of 1 rejects a fixed fraction of
    documents; a larger one rejects only outliers, so a clean corpus loses nothing. One rare name
    can skew a short text's score, so its margin is wider: squared at ``short_text`` symbols.
    """

    low: float = 0.25
    high: float = 0.6
    margin: float = 2.0
    short_text: int = 100


def select_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents labelled as good quality and not labelled as toxic.

    Exact duplicates are reduced to the lowest ID so that a large group cannot dominate a model.
    """
    approved = labels.filter((col("quality") == 1) & ~col("toxic").eqNullSafe(1))
    deduplicated_ids = (
        docs.select("doc_id", xxhash64("lang", "text").alias("content"))
        .join(approved, "doc_id", "left_semi")
        .groupBy("content")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    return with_keys_in(
        docs.select("doc_id", "lang", "text"), materialise(deduplicated_ids), ["doc_id"]
    )


def score_quality(
    docs: DataFrame,
    trusted: DataFrame,
    band: PerplexityBand = PerplexityBand(),
    order: int = kneser_ney.ORDER,
) -> DataFrame:
    """Return one row per document with its ``perplexity``, thresholds and ``kept`` flag.

    A null ``lang`` is treated as a separate language. If a language has no ``trusted`` text in the
    other fold, the perplexity is null and the document is kept. Null, empty or blank text is
    rejected. Thresholds are inclusive. Duplicate rows produce duplicate results, and empty input
    returns no rows. Texts are never truncated.
    """
    scored = _score_with_thresholds(docs, trusted, band, order)
    return scored.select("row.doc_id", *scored.columns[1:])


def drop_low_quality(
    docs: DataFrame,
    trusted: DataFrame,
    band: PerplexityBand = PerplexityBand(),
    order: int = kneser_ney.ORDER,
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`score_quality` marks as ``kept``."""
    key_col = unique_column_name(docs, "rejected")
    rejected = (
        _score_with_thresholds(docs, trusted, band, order)
        .filter("NOT kept")
        .selectExpr(f"row AS {key_col}")
    )
    return docs.join(
        prepare_lookup(rejected), row_key("lang", "text") == col(key_col), "left_anti"
    )


def _score_with_thresholds(
    docs: DataFrame, trusted: DataFrame, band: PerplexityBand, order: int
) -> DataFrame:
    models = kneser_ney.train(trusted.select(_model_id(fold_shift=0), "text"), order)
    key = struct(row_key("lang", "text").alias("row"), "lang").alias("key")
    scored = kneser_ney.compute_perplexities(
        docs.select(key, _model_id(fold_shift=1), "text"), models
    )
    scored = materialise(scored.select("key.*", "n_symbols", "perplexity"))

    # Rounding limits the distinct values the exact percentile tracks, regardless of corpus size.
    has_words = col("n_symbols") > 1
    log_perplexity = F.round(log("perplexity"), 3)
    quantiles = (
        scored.filter(has_words)
        .select("lang", "row.content", "perplexity")
        .distinct()
        .groupBy(col("lang").alias("language"))
        .agg(percentile(log_perplexity, [band.low, band.high]).alias("quantiles"))
    )
    log_margin = math.log(band.margin) * (1 + band.short_text / col("n_symbols"))
    lower = col("quantiles")[0] - log_margin
    upper = col("quantiles")[1] + log_margin
    return scored.join(
        prepare_lookup(quantiles), expr("lang <=> language"), "left"
    ).select(
        *scored.columns,
        exp(lower).alias("min_perplexity"),
        exp(upper).alias("max_perplexity"),
        (has_words & coalesce(log_perplexity.between(lower, upper), lit(True))).alias(
            "kept"
        ),
    )


def _model_id(fold_shift: int) -> Column:
    fold = xxhash64("text").bitwiseAND(1).bitwiseXOR(fold_shift)
    return xxhash64("lang", fold).alias("model")
