"""Tests that searching the stratified index matches brute-force BM25 scoring."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_executed_plan,
    generate_text,
    run_sql,
    with_clashing_columns,
)
from tests.support import assert_same_rows, configured, to_sorted_tuples
from wardcast.llm import lexical_index, lexical_search, queries, queries_sql
from wardcast.llm.lexical_index import Bm25, LexicalIndex, build_index
from wardcast.llm.lexical_search import search
from wardcast.operators import skew


def term_counts(text: str | None) -> Counter:
    return Counter(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_bm25(
    docs: list, items: list, k: int, k1: int = 8, b: int = 90
) -> Counter:
    docs = [(doc_id, counts) for doc_id, text in docs if (counts := term_counts(text))]
    n_terms = sum(counts.total() for _, counts in docs)
    doc_freqs = Counter(term for _, counts in docs for term in counts)

    def score_term(term: bytes, counts: Counter) -> int:
        length_norm = 100 - b + b * counts.total() * len(docs) // n_terms
        idf = math.floor(
            1000 * math.log((2 * len(docs) + 2) / (2 * doc_freqs[term] + 1))
        )
        return idf * (10**9 * counts[term] // (1000 * counts[term] + k1 * length_norm))

    rows = Counter()
    for item_id, text in set(items):
        query_terms = term_counts(text).keys()
        hits = [
            (doc_id, sum(score_term(t, counts) for t in query_terms & counts))
            for doc_id, counts in docs
        ]
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0]))
        rows.update(
            (item_id, rank, *hit) for rank, hit in enumerate(hits[:k], 1) if hit[1]
        )
    return rows


def create_queries_df(spark, items: list):
    return create_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Return a corpus where a third of the rows share one text and some IDs are null or repeated."""
    rng = random.Random(0)
    texts = [generate_text(n, rng.randint(1, 120), "ta ke mi no") for n in range(400)]
    texts += EDGE_CASE_TEXTS + ["Mi, mi and the only Copy"] * 200
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (None, "copy rare"),
        (None, "rare"),
        *[(7, "copy rare")] * 2,
    ]


@pytest.mark.parametrize("data", ["medium_dir", "odd_text_dir"])
def test_benchmark_search_matches_sql(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = run_sql(data_dir, queries_sql.BENCHMARK_MATCHES)
    assert_same_rows(queries.benchmark_matches(spark, data_dir), expected)


def test_small_shards_and_blocks_without_broadcast_match_brute_force(
    spark, corpus, monkeypatch
):
    items = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                "copy",
                "unknown",
                *(generate_text(n, 4) for n in range(20)),
            ]
        )
    ]
    items += [(None, "RARE rare"), (99, "ta"), (99, "ta"), (99, "ke")]
    docs, queries_df = map(
        with_clashing_columns,
        (create_documents_df(spark, corpus), create_queries_df(spark, items)),
    )
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        index = build_index(docs, Bm25(12, 75), terms_per_shard=500)
        hits = search(index, queries_df, k=5, block_size=8).collect()
    assert Counter(map(tuple, hits)) == brute_force_bm25(corpus, items, 5, 12, 75)
    assert (
        index.postings.filter("term = 'only'").agg(F.max(size("docs"))).first()[0] < 120
    )


def test_saved_index_loads_in_new_session_and_cannot_be_overwritten(
    spark, corpus, out_dir
):
    items = [(1, "copy rare"), (2, "ta ke")]
    new_session = spark.newSession()
    index = build_index(create_documents_df(spark, corpus), Bm25(12, 75))
    index.save(out_dir)
    with pytest.raises(AnalysisException, match="already exists"):
        index.save(out_dir)
    hits = search(
        LexicalIndex.load(new_session, out_dir),
        create_queries_df(new_session, items),
        k=3,
    ).collect()
    assert Counter(map(tuple, hits)) == brute_force_bm25(corpus, items, 3, 12, 75)


def test_empty_index_can_be_saved(spark, out_dir):
    build_index(create_documents_df(spark, [None, "?"])).save(out_dir)
    index = LexicalIndex.load(spark, out_dir)
    assert index.n_docs == 0 and index.postings.isEmpty() and index.strata.isEmpty()


def test_postings_are_grouped_by_length_norm_and_term_frequency(spark):
    index = build_index(
        create_documents_df(spark, ["a a b", "a b c", "A-a.c", "a " * 11, "?"])
    )
    postings = index.postings.filter("term = 'a'").select(
        "m", "tf", "docs", "is_peak", "impact"
    )
    assert sorted(postings.collect()) == [
        (64, 1, [1], False, 10**9 // 1_512),
        (64, 2, [0, 2], True, 2 * 10**9 // 2_512),
        (208, 11, [0], True, 11 * 10**9 // 12_664),
    ]
    assert sorted(index.strata.drop("shard").collect()) == [(64, [0, 1, 2]), (208, [3])]


def test_term_count_udf_runs_at_most_once_per_build_step(spark, monkeypatch):
    original_materialise = lexical_index.materialise
    udf_counts = []

    def materialise_spy(df):
        udf_counts.append(get_executed_plan(df).count("ArrowEvalPython"))
        return original_materialise(df)

    monkeypatch.setattr(lexical_index, "materialise", materialise_spy)
    build_index(create_documents_df(spark, ["a b"]))
    assert max(udf_counts) == 1


def test_task_count_scales_with_workload_up_to_shuffle_partitions(
    spark, corpus, monkeypatch
):
    original_materialise = lexical_index.materialise
    plans = []

    def materialise_spy(df):
        plans.append(get_executed_plan(df))
        return original_materialise(df)

    def get_task_counts(partitioning: str) -> set[str]:
        return set(
            re.findall(
                rf"Exchange {partitioning}.*, (\d+)\), REPARTITION", "".join(plans)
            )
        )

    monkeypatch.setattr(lexical_index, "materialise", materialise_spy)
    monkeypatch.setattr(lexical_search, "materialise", materialise_spy)
    with configured(spark, {"spark.sql.shuffle.partitions": 3}):
        build_index(create_documents_df(spark, corpus), terms_per_shard=500)
        assert get_task_counts("shufflepartitionid") == {"3"}
        # A single shard with many query blocks.
        search(
            build_index(create_documents_df(spark, ["ta"])),
            create_queries_df(spark, ["ta"] * 60),
            block_size=1,
        )
        assert get_task_counts("hashpartitioning") == {"3"}


def test_prunes_strata_that_cannot_reach_top_k(spark, monkeypatch):
    texts = ["needle " + "hay " * n for n in range(60)] + ["hay"] * 60
    original_visit = lexical_search._visit
    visit_counts = []

    def visit_spy(index, postings, weighted_terms, visits, k):
        visit_counts.append(visits.count())
        return original_visit(index, postings, weighted_terms, visits, k)

    monkeypatch.setattr(lexical_search, "_visit", visit_spy)
    hits = search(
        build_index(create_documents_df(spark, texts)),
        create_queries_df(spark, ["needle"]),
        k=3,
    )
    assert to_sorted_tuples(hits, "rank", "doc_id") == [(1, 0), (2, 1), (3, 2)]
    assert visit_counts == [lexical_search.INITIAL_VISITS, 0]


@pytest.mark.parametrize(("texts", "asked"), [([], ["a"]), (["a"], [])])
def test_empty_documents_or_queries_return_no_rows(spark, texts, asked):
    hits = search(
        build_index(create_documents_df(spark, texts)), create_queries_df(spark, asked)
    )
    assert hits.columns == ["item_id", "rank", "doc_id", "score"] and hits.isEmpty()


def test_terms_per_task_are_bounded_regardless_of_shuffle_partitions(
    spark, monkeypatch
):
    original_materialise = lexical_index.materialise
    plans = []

    def materialise_spy(df):
        plans.append(get_executed_plan(df))
        return original_materialise(df)

    monkeypatch.setattr(lexical_index, "materialise", materialise_spy)
    monkeypatch.setattr(lexical_index, "TERMS_PER_TASK", 100)
    with configured(spark, {"spark.sql.shuffle.partitions": 2}):
        index = build_index(
            create_documents_df(spark, ["a b c d e"] * 120), terms_per_shard=25
        )
    assert re.findall(
        r"shufflepartitionid.*, (\d+)\), REPARTITION", "".join(plans)
    ) == ["6"]
    assert index.postings.agg(F.sum(size("docs"))).first()[0] == 600
