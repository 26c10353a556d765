import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import xxhash64

from tests.llm.support import (
    assert_columns_preserved,
    create_documents_df,
    get_executed_plan,
    run_sql,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows, configured
from wardcast.llm import queries, queries_sql
from wardcast.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_heavy_hitters,
)

ROWS = [
    *((n, "Hot" if n % 2 else "hOT") for n in range(30)),
    (29, "hot"),
    (None, "hot"),
    (40, None),
    (41, ""),
    (42, "É"),
    (43, "é"),
    (44, "twice"),
    (44, "twice"),
    (None, "without an id"),
]


@pytest.mark.parametrize("folder", ["medium_dir", "odd_text_dir"])
def test_groups_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = run_sql(data_dir, queries_sql.EXACT_DUPLICATE_GROUPS)
    assert_same_rows(queries.exact_duplicate_groups(spark, data_dir), expected)


@pytest.mark.parametrize("counters", [1, 100])
def test_keeps_one_row_per_text_regardless_of_heavy_hitter_threshold(spark, counters):
    result = find_exact_duplicates(create_documents_df(spark, ROWS), counters).collect()
    assert len(result) == len(ROWS)
    retained_rows = Counter((row.doc_id, row.group_size) for row in result if row.kept)
    assert retained_rows == Counter(
        [(29, 32), (41, 2), (42, 1), (43, 1), (44, 2), (None, 1)]
    )
    hot_key_groups = {
        row[1:3]
        for row in result
        if row.text_sha256 == hashlib.sha256(b"hot").hexdigest()
    }
    assert hot_key_groups == {(29, 32)}


def test_skewed_groups_match_reference_implementation(spark):
    rng, groups = random.Random(0), defaultdict(list)
    texts = [f"{rng.choice('aAéÉ')}{int(rng.paretovariate(0.7))}" for _ in range(3_000)]
    for doc_id, text in enumerate(texts):
        groups[hashlib.sha256(text.replace("A", "a").encode()).hexdigest()].append(
            doc_id
        )
    expected = [
        (n, ids[-1], len(ids), n == ids[-1], h)
        for h, ids in groups.items()
        for n in ids
    ]
    assert sorted(
        find_exact_duplicates(create_documents_df(spark, texts), 20).collect()
    ) == sorted(expected)


def test_heavy_hitters_are_exactly_the_digests_above_threshold(spark):
    sizes = {b"a": 300, b"b": 101, b"c": 100, **{b"%d" % n: 1 for n in range(499)}}
    digests = table(
        spark, "doc_id long, digest binary", list(enumerate(Counter(sizes).elements()))
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 16}):
        heavy_hitters = find_heavy_hitters(
            digests.repartition(5, xxhash64("doc_id")), counters=9
        ).collect()
    assert sorted(map(tuple, heavy_hitters)) == [(b"a", 299, 300), (b"b", 400, 101)]


def test_heavy_hitter_duplicates_are_dropped_before_shuffle(spark):
    docs = with_clashing_columns(create_documents_df(spark, ROWS))
    deduplicated_df = drop_exact_duplicates(docs, counters=2)
    plan = get_executed_plan(deduplicated_df)
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.index("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")
    rows = assert_columns_preserved(deduplicated_df, docs)
    assert Counter(row.doc_id for row in rows) == Counter([29, 41, 42, 43, 44, None])


def test_empty_input_returns_no_groups(spark):
    assert find_exact_duplicates(create_documents_df(spark, [])).collect() == []
