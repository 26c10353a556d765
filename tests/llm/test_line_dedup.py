import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import length

from tests.llm.support import (
    assert_columns_preserved,
    create_documents_df,
    get_executed_plan,
    run_sql,
    with_clashing_columns,
)
from tests.support import assert_same_rows
from wardcast.llm import line_dedup, queries, queries_sql
from wardcast.llm.line_dedup import (
    build_line_index,
    remove_repeated_lines,
    with_lines_removed,
)
from wardcast.llm.perfect_hash import PerfectHash
from wardcast.llm.tables import read_table
from wardcast.operators import skew

COMMON = "c" * 40
TOO_SHORT = "é" * 39
TOO_RARE = "r" * 40
# Each case is (doc_id, input text, expected text after line deduplication).
CASES = [
    (1, f"{COMMON}\nown\n {COMMON.upper()}\t\r", "own"),
    (2, f"{TOO_SHORT}\n{COMMON}\n", f"{TOO_SHORT}\n"),
    (3, COMMON, ""),
    (3, COMMON, ""),
    (None, f"a\n{COMMON}", "a"),
    (None, f"{COMMON}\nb", "b"),
    (9, f"{COMMON}\n{COMMON}", f"{COMMON}\n{COMMON}"),
    *(
        (n, f"{TOO_SHORT}\n{TOO_RARE}", f"{TOO_SHORT}\n{TOO_RARE}")
        for n in (10, 11, 12, 13, 13)
    ),
    (20, "", ""),
]


@pytest.mark.parametrize("folder", ["medium_dir", "odd_text_dir"])
def test_removal_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    result = queries.repeated_line_removal(spark, data_dir)
    assert "Exchange" not in get_executed_plan(result)
    assert_same_rows(result, run_sql(data_dir, queries_sql.REPEATED_LINE_REMOVAL))


@pytest.mark.parametrize("max_broadcast_lines", [0, 100])
def test_removal_matches_expected_text(spark, max_broadcast_lines):
    docs = create_documents_df(spark, [case[:2] for case in CASES] + [(21, None)])
    index = build_line_index(docs, lines_per_shard=1)
    result = with_lines_removed(
        docs, index, "out", max_broadcast_lines=max_broadcast_lines
    )
    actual = Counter((row.doc_id, row.text, row.out.text) for row in result.collect())
    assert actual == Counter([*CASES, (21, None, "")])


def test_partitioned_index_matches_broadcast_index(spark, medium_dir):
    docs = read_table(spark, medium_dir, "documents")
    index = build_line_index(docs, lines_per_shard=50)
    assert index.n_shards > 5
    partitioned_df, broadcast_df = (
        with_lines_removed(docs, index, "out", 3, limit) for limit in (0, 10**6)
    )
    assert_same_rows(
        partitioned_df.select("doc_id", "out.*"), broadcast_df.select("doc_id", "out.*")
    )


@pytest.mark.parametrize("max_broadcast_rows", [0, 10**6])
def test_skewed_lines_match_reference_implementation(
    spark, monkeypatch, max_broadcast_rows
):
    rng = random.Random(0)
    docs_by_line = defaultdict(set)
    texts = [
        [f"{int(rng.paretovariate(0.4)):040d}" for _ in range(n % 7)]
        for n in range(900)
    ]
    for doc_id, lines in enumerate(texts):
        for line in lines:
            docs_by_line[line].add(doc_id)
    expected = {
        n: "\n".join(
            line
            for line in lines
            if len(docs_by_line[line]) < 5 or n == max(docs_by_line[line])
        )
        for n, lines in enumerate(texts)
    }

    monkeypatch.setattr(line_dedup, "COMMONEST_LINES", 30)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    docs = with_clashing_columns(
        create_documents_df(spark, list(map("\n".join, texts)))
    )
    index = build_line_index(docs, lines_per_shard=50)
    result = with_lines_removed(docs, index, "out", max_broadcast_lines=0)
    assert index.commonest.count() == 1 and result.columns == [*docs.columns, "out"]
    assert {row.doc_id: row.out.text for row in result.collect()} == expected


def test_removal_preserves_columns(spark):
    docs = create_documents_df(spark, [case[:2] for case in CASES] + [(21, None)])
    docs = with_clashing_columns(
        docs.withColumn("n_chars", length("text").cast("long"))
    )
    rows = assert_columns_preserved(remove_repeated_lines(docs), docs)
    expected = [(doc_id, text, len(text)) for doc_id, _, text in CASES] + [
        (21, None, None)
    ]
    assert Counter(row[:3] for row in rows) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("n", [0, 1, 2, 65, 50_000])
def test_perfect_hash_is_minimal_and_compact(n):
    keys = np.random.default_rng(n).integers(0, 2**64, (n, 2), np.uint64)
    keys[:, 0] %= 7
    perfect_hash = PerfectHash.of(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(n))
    assert 8 * perfect_hash.words.nbytes <= 4 * n + 512


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.of(np.ones((2, 2), np.uint64))
