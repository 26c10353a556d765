"""An inverted index for BM25 (Robertson and Zaragoza, 2009), stratified by document length.

BM25 depends on document length only through a normaliser, here the integer ``m``. Documents with
the same ``m`` form a *stratum*. Within a stratum, a term's *impact* depends only on its frequency
``tf``, so postings are grouped by ``tf`` and store one impact per group. The group with the highest
``tf`` gives an upper bound on the term's contribution to any score in the stratum.

Strata are concatenated and split into *shards* of roughly equal size: small strata share a shard,
and a large one spans many. Posting list length is therefore bounded by the shard size, even for
very common terms. The text is shuffled only once, by shard.

A term is a run of ASCII letters, digits and non-ASCII characters. Only A-Z are lower-cased.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, floor, ln, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from wardcast.llm.arrays import to_binary_array, unflatten_lists, lengths_to_offsets
from wardcast.operators.skew import prepare_lookup
from wardcast.scratch import materialise

TERMS_PER_SHARD = 1 << 20
SHARDS_PER_TASK = 4
# Cap the terms indexed per task. Spark keeps sending text while the Python worker writes postings
# back, and their socket can deadlock with tens of megabytes pending in each direction.
TERMS_PER_TASK = SHARDS_PER_TASK * TERMS_PER_SHARD

_TERM_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
_NORMALISE_TABLE = bytes(
    byte if byte in _TERM_BYTES else ord(" ") for byte in range(256)
).lower()
_TERM_MASK_TABLE = bytes(
    ord("x" if byte in _TERM_BYTES else " ") for byte in range(256)
)

# Each row holds either a group of postings or, if the term is null, a stratum's document ids.
_INDEX_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "m": pa.int64(),
        "term": pa.string(),
        "tf": pa.int64(),
        "is_peak": pa.bool_(),
        "docs": pa.list_(pa.int32()),
        "doc_ids": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class Bm25:
    """BM25 in integer arithmetic, so that scores do not depend on summation order."""

    k1_tenths: int = 8
    b_percent: int = 90

    def normaliser(self, n_docs: int, n_terms: int) -> Column:
        """Return the normaliser ``m`` for a document of ``length`` terms; 100 at mean length."""
        scaled = f"CAST(length AS decimal(20)) * {self.b_percent * n_docs:d} DIV {n_terms or 1:d}"
        return 100 - self.b_percent + expr(scaled)

    def impact(self) -> Column:
        return expr(f"1000000000 * tf DIV (1000 * tf + {self.k1_tenths:d} * m)")

    @staticmethod
    def weight(doc_freq: Column, n_docs: int) -> Column:
        return floor(1000 * ln(float(2 * n_docs + 2) / (2 * doc_freq + 1)))


@dataclass(frozen=True)
class LexicalIndex:
    """An index of ``n_docs`` documents, stored as two tables that can be reused across searches.

    ``strata`` holds the ascending ``doc_ids`` for each ``shard`` and ``m``. In ``postings``,
    ``docs`` lists the positions in ``doc_ids`` of the documents that contain ``term`` with a given
    ``tf`` and ``impact``. ``is_peak`` marks the term's highest ``tf`` in that stratum and shard.
    """

    postings: DataFrame
    strata: DataFrame
    n_docs: int

    def save(self, path: str) -> None:
        """Write the index to a new directory for later reuse. Never overwrites existing data."""
        self.postings.write.parquet(f"{path}/postings")
        self.strata.write.parquet(f"{path}/strata")
        # Written last, so that a partially saved index cannot be loaded.
        sizes = self.strata.sparkSession.sql(f"SELECT {self.n_docs:d}L AS n_docs")
        sizes.write.parquet(f"{path}/sizes")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LexicalIndex":
        """Load a saved index. Searching it needs neither the documents nor the BM25 parameters."""
        sizes, postings, strata = (
            spark.read.parquet(f"{path}/{name}")
            for name in ("sizes", "postings", "strata")
        )
        return cls(postings, strata, sizes.first().n_docs)


def build_index(
    docs: DataFrame, bm25: Bm25 = Bm25(), terms_per_shard: int = TERMS_PER_SHARD
) -> LexicalIndex:
    """Build an index of all terms in ``docs``, without truncating long texts.

    Rows with null text or no terms are excluded from the index and its statistics. Every other row
    is indexed as a document, even if its id is null or duplicated. Empty input gives an empty index.
    """

    @arrow_udf("long")
    def count_terms(texts: pa.Array) -> pa.Array:
        masks = (
            text.translate(_TERM_MASK_TABLE) + b" "
            for text in to_binary_array(texts).to_pylist()
        )
        return pa.array((mask.count(b"x ") for mask in masks), pa.int64())

    # Mark the UDF nondeterministic so Spark does not inline it into the filter and run it twice.
    length = count_terms.asNondeterministic()("text").alias("length")
    with_length = docs.select(col("doc_id").cast("long"), "text", length).where(
        "length > 0"
    )
    length_counts = materialise(with_length.groupBy("length").count())
    size = F.sum(col("length") * col("count"))
    n_docs, n_terms = (
        total or 0 for total in length_counts.agg(F.sum("count"), size).first()
    )

    # The normalisers average 100, so there are fewer than sqrt(200 * n_docs) distinct values.
    m = bm25.normaliser(n_docs, n_terms)
    start = F.sum(size).over(Window.orderBy("m")) - size
    layout = (
        length_counts.withColumn("m", m)
        .groupBy("m")
        .agg(size.alias("size"), start.alias("start"))
    )
    n_shards, min_tasks = (
        math.ceil(n_terms / n) for n in (terms_per_shard, TERMS_PER_TASK)
    )
    n_tasks = max(task_count(docs.sparkSession, n_shards), min(min_tasks, n_shards))
    position = col("start") + pmod(xxhash64("doc_id", "text"), "size")
    shard = floor(position / terms_per_shard).cast("int").alias("shard")
    with_layout = with_length.withColumn("m", m).join(
        prepare_lookup(materialise(layout)), "m"
    )
    with_shard = with_layout.select(shard, "m", "doc_id", "text")
    shards = with_shard.repartitionById(n_tasks, "shard").groupBy("shard")
    index_rows = materialise(
        shards.applyInArrow(_build_inverted_index, from_arrow_schema(_INDEX_SCHEMA))
    )
    postings = (
        index_rows.where("term IS NOT NULL")
        .drop("doc_ids")
        .withColumn("impact", bm25.impact())
    )
    strata = index_rows.where("term IS NULL").select("shard", "m", "doc_ids")
    return LexicalIndex(postings, materialise(strata), n_docs)


def task_count(spark: SparkSession, n_shards: int) -> int:
    """Return the number of tasks for ``n_shards``, capped at ``spark.sql.shuffle.partitions``.

    A task processes one shard at a time, so its memory use does not depend on its shard count.
    """
    max_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(1, min(math.ceil(n_shards / SHARDS_PER_TASK), max_tasks))


def terms(text: Column | str) -> Column:
    """Tokenise ``text``, preserving order and duplicates. Returns null if it has no terms."""

    @arrow_udf("array<string>")
    def split_terms(texts: pa.Array) -> pa.Array:
        return _tokenise(texts)

    return split_terms(text)


def _tokenise(texts: pa.Array | pa.ChunkedArray) -> pa.ListArray:
    normalised = [
        text.translate(_NORMALISE_TABLE).strip() or None
        for text in to_binary_array(texts).to_pylist()
    ]
    return pc.ascii_split_whitespace(
        pa.array(normalised, pa.binary()).view(pa.string())
    )


def _build_inverted_index(shard: pa.Table) -> pa.Table:
    shard = shard.sort_by([("m", "ascending"), ("doc_id", "ascending")])
    _, starts, sizes = np.unique(shard["m"], return_index=True, return_counts=True)
    tables = [_INDEX_SCHEMA.empty_table()]
    for stratum in map(shard.slice, starts, sizes):
        for rows in _stratum_rows(stratum):
            for name in ("shard", "m"):
                rows = rows.append_column(name, pa.repeat(stratum[name][0], len(rows)))
            tables.append(rows)
    return pa.concat_tables(tables, promote_options="default")


def _stratum_rows(stratum: pa.Table) -> Iterator[pa.Table]:
    n_docs = len(stratum)
    tokens = _tokenise(stratum["text"])
    yield pa.table(
        {"doc_ids": unflatten_lists(stratum["doc_id"].combine_chunks(), [0, n_docs])}
    )

    encoded_terms = tokens.flatten().dictionary_encode()
    term_doc_keys = (
        encoded_terms.indices.to_numpy().astype(np.int64) * n_docs
        + tokens.value_parent_indices()
    )
    term_doc_keys, tf = np.unique(term_doc_keys, return_counts=True)
    (term_ids, doc_indices), tf_radix = np.divmod(term_doc_keys, n_docs), tf.max() + 1
    group_keys = term_ids * tf_radix + tf
    groups, sizes = np.unique(group_keys, return_counts=True)
    term_ids, tf = np.divmod(groups, tf_radix)
    postings = {
        "term": encoded_terms.dictionary.take(term_ids),
        "tf": tf,
        "is_peak": np.diff(term_ids, append=-1) != 0,
        "docs": unflatten_lists(
            doc_indices[np.argsort(group_keys, kind="stable")].astype("i4"),
            lengths_to_offsets(sizes),
        ),
    }
    yield pa.table(postings)
