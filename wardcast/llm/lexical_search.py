"""Exact top-k search in a :class:`~wardcast.llm.lexical_index.LexicalIndex`.

The maximum impacts of a query's terms give an upper bound on its scores in each stratum of each
shard. The first phase scores the few strata with the highest bounds across the index to establish
a pruning threshold. The second searches the remaining strata, with shards running in parallel. Each
shard scans its strata by descending bound, stops at the first that cannot reach the current k-th
score, and returns at most k hits per query.

Queries are an ordinary DataFrame and are cogrouped with the shards in blocks.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    col,
    collect_list,
    desc,
    explode,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from wardcast.llm.arrays import flat_lists, concat_ranges
from wardcast.llm.lexical_index import Bm25, LexicalIndex, task_count, terms
from wardcast.operators.skew import prepare_lookup, top_per_group
from wardcast.scratch import materialise

QUERIES_PER_BLOCK = 1_024
INITIAL_VISITS = 8

_COGROUP_KEY = ["shard", "block"]
_VISIT_KEY = ["query", "shard", "m"]
_HIT_TYPE = pa.struct({"query": pa.int64(), "doc_id": pa.int64(), "score": pa.int64()})


def search(
    index: LexicalIndex,
    queries: DataFrame,
    k: int = 10,
    block_size: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return the top ``k`` documents with a positive score for each query.

    Takes ``queries`` with ``item_id`` and ``text``, and returns ``item_id``, ``rank``, ``doc_id``
    and ``score``. Ties are broken by ascending ``doc_id``, nulls last. Repeated query terms count
    once, and a query with null text or no indexed terms returns no rows. Queries are deduplicated
    on both columns; a null ``item_id`` is treated like any other value.
    """
    if k < 1:
        raise ValueError("A search must ask for at least one document.")
    n_blocks = max(1, math.ceil(queries.count() / block_size))
    distinct_queries = queries.select("item_id", "text").distinct()
    items = materialise(
        distinct_queries.withColumn("query", monotonically_increasing_id())
    )
    block = pmod(xxhash64("query"), lit(n_blocks)).alias("block")
    term = explode(array_distinct(terms("text"))).alias("term")
    query_terms = materialise(items.select("query", block, term))

    block_terms = prepare_lookup(query_terms.select("block", "term").distinct())
    postings = materialise(index.postings.join(block_terms, "term").drop("tf"))
    weight = Bm25.weight(F.sum(size("docs")), index.n_docs).alias("weight")
    weights = materialise(
        postings.groupBy("block", "term").agg(weight).where("weight > 0")
    )
    weighted_terms = materialise(query_terms.join(weights, ["block", "term"]))
    bounds = materialise(
        postings.where("is_peak")
        .join(prepare_lookup(weighted_terms), ["block", "term"])
        .groupBy("block", *_VISIT_KEY)
        .agg(F.sum(col("weight") * col("impact")).alias("bound"))
    )

    def select_top_k(hits: DataFrame) -> DataFrame:
        return top_per_group(
            hits, ["query"], [desc("score"), asc_nulls_last("doc_id")], k
        )

    top_strata = materialise(
        top_per_group(bounds, ["query"], [desc("bound"), *_VISIT_KEY], INITIAL_VISITS)
    )
    initial_visits = top_strata.withColumn("least", lit(1))
    initial_hits = materialise(
        select_top_k(_visit(index, postings, weighted_terms, initial_visits, k))
    )
    thresholds = initial_hits.where(col("rank") == k).selectExpr(
        "query", "score AS least"
    )
    remaining_visits = (
        bounds.join(prepare_lookup(thresholds), "query", "left")
        .fillna({"least": 1})
        .where("bound >= least")
        .join(prepare_lookup(top_strata.select(_VISIT_KEY)), _VISIT_KEY, "left_anti")
    )
    hits = initial_hits.drop("rank").unionByName(
        _visit(index, postings, weighted_terms, remaining_visits, k)
    )
    return (
        select_top_k(hits)
        .join(items, "query")
        .select("item_id", "rank", "doc_id", "score")
    )


def _visit(
    index: LexicalIndex,
    postings: DataFrame,
    weighted: DataFrame,
    visits: DataFrame,
    k: int,
) -> DataFrame:
    """Return the top ``k`` hits per query and shard that meet the score threshold ``least``."""

    def search_shard(rows: pa.Table, plans: pa.Table) -> pa.Table:
        shard, hits = _Shard(rows), []
        for plan in plans.to_struct_array():
            hits += shard.best_hits(k, **plan["plan"].as_py())
        return pa.Table.from_struct_array(pa.array(hits, _HIT_TYPE))

    strata = sort_array(collect_list(array("bound", "m")), asc=False).alias("strata")
    query_strata = materialise(
        visits.groupBy(*_COGROUP_KEY, "query", "least").agg(strata)
    )
    weights = map_from_entries(collect_list(struct("term", "weight"))).alias("weights")
    plans = query_strata.join(weighted.groupBy("query").agg(weights), "query").select(
        *_COGROUP_KEY, struct("query", "weights", "strata", "least").alias("plan")
    )
    group_keys = materialise(query_strata.select(_COGROUP_KEY).distinct())
    n_groups = group_keys.count()
    group_keys = prepare_lookup(group_keys, n_groups)
    # Use empty arrays: Spark takes quadratic time to send consecutive null arrays to Python.
    rows = postings.join(group_keys, _COGROUP_KEY, "left_semi").withColumn(
        "doc_ids", array()
    )
    rows = rows.unionByName(
        index.strata.join(group_keys, "shard"), allowMissingColumns=True
    )
    # Postings are small but expensive to score, so AQE would coalesce them into too few tasks.
    n_tasks = task_count(rows.sparkSession, n_groups)
    rows, plans = (
        df.repartition(n_tasks, *_COGROUP_KEY).groupBy(_COGROUP_KEY)
        for df in (rows, plans)
    )
    return rows.cogroup(plans).applyInArrow(search_shard, from_arrow_type(_HIT_TYPE))


class _Shard:
    """In-memory index of one shard's strata and its postings for one block of queries."""

    def __init__(self, rows: pa.Table):
        strata = rows.filter(rows["term"].is_null())
        postings = rows.filter(rows["term"].is_valid())
        self._doc_ids = dict(
            zip(strata["m"].to_pylist(), strata["doc_ids"].to_pylist())
        )
        encoded_terms = postings["term"].combine_chunks().dictionary_encode()
        self._numbers = {
            term: term_id
            for term_id, term in enumerate(encoded_terms.dictionary.to_pylist())
        }
        keys = self._key(postings["m"].to_numpy(), encoded_terms.indices.to_numpy())
        order = np.argsort(keys)
        self._keys = keys[order]
        self._docs, self._offsets = flat_lists(
            postings["docs"].take(order).combine_chunks()
        )
        self._impacts = np.repeat(
            postings["impact"].to_numpy()[order], np.diff(self._offsets)
        )

    def best_hits(
        self, k: int, query: int, weights: list[tuple], strata: list[list], least: int
    ) -> Iterator[tuple]:
        matched_terms = [
            (self._numbers[term], weight)
            for term, weight in weights
            if term in self._numbers
        ]
        (term_ids, weights), top_hits = np.array(matched_terms).T, []
        for bound, m in strata:
            # Compare strictly: a stratum that can only tie may still contain a smaller doc id.
            if bound < least:
                break
            scores = self._scores(m, term_ids, weights)
            candidates = np.flatnonzero(scores >= least)
            top_docs = candidates[np.argsort(-scores[candidates], kind="stable")[:k]]
            top_hits += [(self._doc_ids[m][doc], int(scores[doc])) for doc in top_docs]
            top_hits = sorted(
                top_hits, key=lambda hit: (-hit[1], hit[0] is None, hit[0])
            )[:k]
            if len(top_hits) == k:
                least = top_hits[-1][1]
        return ((query, *hit) for hit in top_hits)

    def _key(self, m: np.ndarray | int, term_ids: np.ndarray) -> np.ndarray:
        return m * len(self._numbers) + term_ids

    def _scores(self, m: int, term_ids: np.ndarray, weights: np.ndarray) -> np.ndarray:
        keys = self._key(m, term_ids)
        starts, ends = self._offsets[self._keys.searchsorted([keys, keys + 1])]
        indices = concat_ranges(starts, ends - starts)
        scores = np.zeros(len(self._doc_ids[m]), np.int64)
        np.add.at(
            scores,
            self._docs[indices],
            self._impacts[indices] * weights.repeat(ends - starts),
        )
        return scores
