"""Test periodic run detection against a brute-force search over all periods and positions."""

from fractions import Fraction
from itertools import combinations, groupby, product
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    create_documents_df,
    measure_peak_memory,
    get_executed_plan,
    generate_text,
    with_clashing_columns,
)
from wardcast.llm.periodic_runs import (
    RepetitionThresholds,
    collapse_runs,
    find_runs,
    find_word_runs,
)
from wardcast.llm.suffix_tree import SuffixTree


def brute_force_runs(
    words: list, min_words: int = 6, min_periods: int = 4
) -> list[tuple]:
    period_by_span = {}
    for period in range(1, len(words) // min_periods + 1):
        start = 0
        for is_match, group in groupby(a == b for a, b in zip(words, words[period:])):
            n = len(list(group))
            if is_match and n + period >= max(min_words, min_periods * period):
                period_by_span.setdefault((start, n + period), period)
            start += n
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: run[::2],
    )


def remove_repeated_words(words: list, runs: list[tuple]) -> list:
    repeated_indices = {
        n
        for start, length, period in runs
        for n in range(start + period, start + length)
    }
    return [word for n, word in enumerate(words) if n not in repeated_indices]


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), min_size=1, max_size=40))
def test_suffix_tree_sorts_suffixes_and_computes_common_prefix_lengths(symbols):
    tree = SuffixTree(symbols)
    suffixes = [symbols[n:] for n in range(len(symbols) + 1)]
    assert [suffixes[n] for n in np.argsort(tree.places)] == sorted(suffixes)
    pairs = list(combinations(range(len(suffixes)), 2))
    expected = [len(commonprefix([suffixes[a], suffixes[b]])) for a, b in pairs]
    assert tree.common_extension(*np.array(pairs).T).tolist() == expected


def test_runs_match_brute_force_for_all_short_binary_sequences():
    for n in range(13):
        for words in map(list, product([b"a", b"b"], repeat=n)):
            assert find_word_runs(
                words, RepetitionThresholds(1, 2)
            ) == brute_force_runs(words, 1, 2)
            assert find_word_runs(words) == brute_force_runs(words)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(st.text("abc", max_size=7), st.integers(1, 7))),
    st.integers(1, 5),
)
def test_finds_nested_and_overlapping_runs(patterns, n_copies):
    words = list("".join(pattern * n for pattern, n in patterns[:6]) * n_copies)
    assert find_word_runs(words) == brute_force_runs(words)


def test_find_runs_returns_runs_strongest_run_and_collapsed_text(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "x " * 5,
        "x X " * 4 + "\n" + "é é\t" * 6,
        "a b " * 6 + "c d e " * 6 + "end",
        ("la " * 7 + "di da ") * 4,
        f"{generate_text(1, 50)} " * 4,
    ]
    rows = [*enumerate(texts), (None, texts[-2]), (3, texts[-3]), (3, texts[-3])]
    result_df = find_runs(with_clashing_columns(create_documents_df(spark, rows)))
    assert "Exchange" not in get_executed_plan(result_df)
    for (doc_id, text), row in zip(rows, result_df.collect(), strict=True):
        words = (text or "").encode().split()
        runs = brute_force_runs(words)
        strongest_run = min(
            runs, key=lambda run: (-Fraction(*run[1:]), run[::2]), default=None
        )
        assert row[:4] == (doc_id, len(words), runs, strongest_run)
        assert (row.collapsed or "").encode().split() == remove_repeated_words(
            words, runs
        )
        assert runs or row.collapsed == text


def test_collapse_runs_preserves_other_columns_and_whitespace(spark):
    docs_df = with_clashing_columns(
        create_documents_df(spark, [None, "", f" Say\n{'no, ' * 9}\n\nplease. "])
    )
    rows = assert_columns_preserved(collapse_runs(docs_df), docs_df)
    assert [row.text for row in rows] == [None, "", " Say\nno, \n\nplease. "]
    assert (
        find_runs(docs_df.limit(0)).isEmpty()
        and collapse_runs(docs_df.limit(0)).isEmpty()
    )


def test_processes_long_texts_in_linear_memory_without_truncation():
    assert find_word_runs([b"a"] * 200_000) == [(0, 200_000, 1)]
    words = [str(n).encode() for n in range(30_000)]
    words += words[5_000:] * 3
    assert find_word_runs(words) == [(5_000, 100_000, 25_000)]
    assert measure_peak_memory(lambda: find_word_runs(words)) < 800 * len(words)


def test_rejects_min_periods_below_two():
    with pytest.raises(ValueError, match="twice"):
        RepetitionThresholds(min_periods=1)
