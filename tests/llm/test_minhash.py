"""Test that LSH forest duplicate groups match a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    create_documents_df,
    generate_text,
    run_sql,
    with_clashing_columns,
)
from tests.support import assert_same_rows, configured
from wardcast.llm import lsh_forest, minhash, queries, queries_sql
from wardcast.llm.lsh_forest import LshForest
from wardcast.llm.minhash import JaccardConfig, drop_resembling, minhash_groups
from wardcast.operators import skew


def brute_force_duplicate_groups(rows: list[tuple], shingle_size: int = 5) -> Counter:
    tokenized_texts = [tuple((text or "").encode().lower().split()) for _, text in rows]
    shingle_sets = [
        {w[n : n + shingle_size] for n in range(max(len(w) - shingle_size, 0) + 1) if w}
        for w in tokenized_texts
    ]
    group_ids = list(range(len(rows)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and group_ids[i] != group_ids[j] and 100 * len(a & b) >= 80 * len(a | b):
            group_ids = [
                group_ids[i] if group_id == group_ids[j] else group_id
                for group_id in group_ids
            ]
    min_doc_ids = {}
    for (doc_id, _), group_id in zip(rows, group_ids):
        if doc_id is not None:
            min_doc_ids[group_id] = min(doc_id, min_doc_ids.get(group_id, doc_id))
    return Counter(
        (
            doc_id,
            len(shingles),
            min_doc_ids.get(group_id),
            doc_id == min_doc_ids.get(group_id),
        )
        for (doc_id, _), shingles, group_id in zip(rows, shingle_sets, group_ids)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def collect_row_counts(df) -> Counter:
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("data", ["medium_dir", "odd_text_dir"])
def test_query_matches_reference_sql(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = run_sql(data_dir, queries_sql.RESEMBLING_GROUPS)
    assert_same_rows(queries.resembling_groups(spark, data_dir), expected)


def test_groups_handle_threshold_boundary_transitive_matches_and_edge_cases(spark):
    def make_text(family: int, start: int, stop: int) -> str:
        return " ".join(f"w{family}.{n}" for n in range(start, stop))

    # The shorter text shares 80 of 100 shingles in even families and 79 in odd ones.
    texts = [make_text(f, 0, n) for f in range(200) for n in (104, 84 - f % 2)]
    texts += [
        make_text(-1, 9 * n, 9 * n + 100) for n in range(12)
    ] + EDGE_CASE_TEXTS * 2
    rows = [
        *enumerate(texts),
        (None, texts[0]),
        (None, "no id"),
        *[(-3, "Twice the same")] * 2,
    ]
    result = collect_row_counts(
        minhash_groups(with_clashing_columns(create_documents_df(spark, rows)))
    )
    assert result == brute_force_duplicate_groups(rows)
    assert (1, 80, 0, False) in result and (3, 79, 3, True) in result


def test_finds_all_matches_in_dense_cluster_near_threshold(spark, monkeypatch):
    # Few pairs reach the threshold, and their only overlap is the shared base text.
    rows = [
        (n, apply_random_edits(generate_text(0, 100), n, 2 + n % 2)) for n in range(300)
    ]
    expected = brute_force_duplicate_groups(rows)
    assert 20 < sum(is_kept for *_, is_kept in expected) < 280
    monkeypatch.setattr(lsh_forest, "BLOCK_SIZE", 50)
    monkeypatch.setattr(minhash, "BLOCK_SHINGLES", 20_000)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": 100}
    with configured(
        spark, small_batch_conf | {"spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        assert (
            collect_row_counts(minhash_groups(create_documents_df(spark, rows)))
            == expected
        )


def test_merges_large_near_duplicate_group_without_block_comparisons(
    spark, monkeypatch
):
    original_links_around_hubs = minhash._links_around_hubs
    unmerged_counts = []

    def spy_links_around_hubs(candidates_df, *args):
        unmerged_counts.append(candidates_df.filter("root <> hub").count())
        return original_links_around_hubs(candidates_df, *args)

    monkeypatch.setattr(minhash, "_links_around_hubs", spy_links_around_hubs)
    versions = [generate_text(0, 400), apply_random_edits(generate_text(0, 400), -1, 3)]
    texts = [apply_random_edits(versions[n % 2], n, 2) for n in range(3_000)]
    assert {
        row.component_id
        for row in minhash_groups(create_documents_df(spark, texts)).collect()
    } == {0}
    assert sum(unmerged_counts) < 10


@pytest.mark.parametrize("most_broadcast", [0, skew.MAX_BROADCAST_ROWS])
def test_deduplication_keeps_one_row_per_group_and_preserves_columns(
    spark, monkeypatch, most_broadcast
):
    a, b, c, d = (generate_text(n, 200) for n in range(4))
    expected_rows = [(1, a), (2, b), (None, c), (5, d), (6, None), *[(7, " ")] * 2]
    duplicate_rows = [
        (2, apply_random_edits(a, 0, 1)),
        (None, a),
        (3, b.upper()),
        (None, c),
        (5, d),
    ]
    docs_df = with_clashing_columns(
        create_documents_df(spark, duplicate_rows + expected_rows)
    )
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", most_broadcast)
    rows = assert_columns_preserved(drop_resembling(docs_df), docs_df)
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(expected_rows)


def test_prefix_depth_increases_only_for_oversized_regions():
    labels = ["aax", "aay", "aaz", "bba", "bba", "bba", "bbb", "bbc", "bcc"]
    prefixes = [int(label[:2], 36) for label in labels]
    batch = pa.record_batch(
        {"stem": prefixes, "label": [text.encode("utf-16-be") for text in labels]}
    )
    forest = LshForest(trees=1, min_depth=2, max_depth=3, region_size=3)
    pairs = {pair for indices in forest._neighbours(batch) for pair in zip(*indices)}
    assert pairs == {(0, 1), (0, 2), (1, 2), (3, 4), (3, 5), (4, 5), (5, 6), (6, 7)}


def test_signature_match_rate_is_consistent_with_independent_hashes():
    forest = LshForest()
    rng = np.random.default_rng(0)
    match_rates = []
    for hashes in rng.integers(2**64, size=(500, 100), dtype=np.uint64):
        a, b = (
            np.frombuffer(forest.sign(subset)[0], "u2")
            for subset in (hashes[:90], hashes[10:])
        )
        match_rates.append(np.mean(a == b))
    assert (np.mean(match_rates), np.std(match_rates)) == pytest.approx(
        (0.8, 0.025), abs=0.004
    )
    assert forest.miss_chance(0.8) < 2e-5


@pytest.mark.parametrize("operator", [minhash_groups, drop_resembling])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(create_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "make", [lambda: LshForest(min_depth=9), lambda: JaccardConfig(min_percent=0)]
)
def test_rejects_invalid_config(make):
    with pytest.raises(ValueError):
        make()
