import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import shiftright, spark_partition_id

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    get_executed_plan,
    generate_text,
    read_sample_rows,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows, configured
from wardcast.llm import kneser_ney, queries
from wardcast.llm.kneser_ney import BEGIN, END, REPEAT, STUCK, symbols_of
from wardcast.llm.quality import (
    PerplexityBand,
    drop_low_quality,
    score_quality,
    select_trusted_documents,
)

DOCS_SCHEMA = "doc_id long, lang string, text string"


class ReferenceKneserNeyModel:
    """Dictionary-based reference implementation of modified Kneser-Ney smoothing."""

    def __init__(self, texts: list[str], order: int):
        self.order = order
        self.after = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for level in range(order, 0, -1):
            n = Counter(counts.values())
            estimates = [0]
            if all(n[k] for k in (1, 2, 3, 4)):
                y = n[1] / (n[1] + 2 * n[2])
                estimates = [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
            self.discounts[level] = [
                0,
                *(estimates if min(estimates) > 0 else [0.5, 1, 1.5]),
            ]
            for ngram, count in counts.items():
                self.after[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text: str | None) -> list[bytes]:
        padded = BEGIN * (self.order - 1) + symbols_of((text or "").encode())
        return [padded[n : n + self.order] for n in range(len(padded) - self.order + 1)]

    def probability(self, ngram: bytes) -> float:
        if not ngram:
            return 1 / 256
        next_counts = self.after[ngram[:-1]]
        lower_order_prob = self.probability(ngram[1:])
        if not next_counts:
            return lower_order_prob
        discounts = self.discounts[len(ngram)]
        count = next_counts.get(ngram[-1], 0)
        discount_mass = sum(discounts[min(n, 3)] for n in next_counts.values())
        return (
            count - discounts[min(count, 3)] + discount_mass * lower_order_prob
        ) / sum(next_counts.values())

    def perplexity(self, text: str | None) -> float:
        ngram_counts = Counter(self.grams(text))
        neg_log_likelihood = -sum(
            n * math.log(self.probability(ngram)) for ngram, n in ngram_counts.items()
        )
        return math.exp(neg_log_likelihood / ngram_counts.total())


@pytest.fixture(scope="module")
def corpora(small_dir):
    return {
        1: [row["text"] for row in read_sample_rows(small_dir)[:30]],
        2: ["tiny corpus", None],
    }


@pytest.fixture(scope="module")
def models(spark, corpora):
    rows = [(model, text) for model, texts in corpora.items() for text in texts]
    return kneser_ney.train(table(spark, "model long, text string", rows))


def test_perplexities_match_reference_model(spark, corpora, models, monkeypatch):
    monkeypatch.setattr(kneser_ney, "BLOCK_BYTES", 200_000)
    texts = [*EDGE_CASE_TEXTS, *corpora[1][:3], generate_text(0, 60_000)]
    rows = [
        (10 * n + model, model, text)
        for n, text in enumerate(texts)
        for model in (1, 2, 3)
    ]
    input_df = table(spark, "key long, model long, text string", rows)
    scored_df = kneser_ney.compute_perplexities(input_df, models)
    actual = {row.key: row.perplexity for row in scored_df.collect()}
    reference_models = {
        model: ReferenceKneserNeyModel(texts, models.order)
        for model, texts in corpora.items()
    }
    assert reference_models[1].discounts[4] != reference_models[2].discounts[4]
    assert {
        actual.pop(key) for key, model, _ in rows if model not in reference_models
    } == {None}
    expected = {
        key: reference_models[model].perplexity(text)
        for key, model, text in rows
        if model in reference_models
    }
    assert actual == pytest.approx(expected, rel=1e-5)
    assert "ReusedExchange" in get_executed_plan(scored_df)
    with configured(spark, {"spark.sql.shuffle.partitions": 2}):
        two_partition_df = kneser_ney.compute_perplexities(input_df, models)
        assert two_partition_df.select(spark_partition_id()).distinct().count() == 2
        assert_same_rows(two_partition_df, scored_df)


def test_conditional_probabilities_sum_to_one(spark, models):
    contexts = [
        int.from_bytes(context) for context in (b" th", b"zzz", b"z e", BEGIN * 3)
    ]
    ngrams = [
        (m, context << 8 | n)
        for m in (1, 2)
        for context in contexts
        for n in range(256)
    ]
    probabilities_df = models.with_probability(
        table(spark, "model long, gram long", ngrams)
    )
    sums = (
        probabilities_df.groupBy("model", shiftright("gram", 8))
        .sum("probability")
        .collect()
    )
    assert [row[-1] for row in sums] == pytest.approx([1] * 8)


def test_symbols_of_normalises_whitespace_digits_and_repeated_words():
    assert symbols_of(b" In  1984\n\nso so so ") == b"In 0000 so" + REPEAT * 2 + END
    assert symbols_of(b"no " * 10) == b"no" + STUCK * 8 + REPEAT + END


def test_perplexity_filter_drops_low_quality_and_keeps_clean_documents(
    spark, medium_dir
):
    kept_by_id = dict(
        queries.perplexity_verdicts(spark, medium_dir)
        .select("doc_id", "kept")
        .collect()
    )
    assert len(kept_by_id) == len(read_sample_rows(medium_dir))
    confusion_matrix = Counter(
        (r["quality"], kept_by_id[r["doc_id"]])
        for r in read_sample_rows(medium_dir, "labels")
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_perplexity_thresholds_are_computed_per_language(spark):
    rows = [(n, "aa", generate_text(n, 80)) for n in range(40)]
    rows += [
        (n, None, generate_text(n, 80, " ".join("abcdefghijklmnopqrstuvwxyz")))
        for n in range(40, 80)
    ]
    docs_df = table(spark, DOCS_SCHEMA, rows)
    result = score_quality(
        docs_df, docs_df, PerplexityBand(low=0, high=0.75, margin=1), order=2
    ).collect()
    for lang in ("aa", None):
        lang_rows = [row for row in result if row.lang == lang]
        log_perplexities = np.log([row.perplexity for row in lang_rows]).round(3)
        assert [row.kept for row in lang_rows] == list(
            log_perplexities <= np.quantile(log_perplexities, 0.75)
        )
    thresholds = {row.lang: row.max_perplexity for row in result}
    assert thresholds[None] > 2 * thresholds["aa"]


def test_drop_low_quality_handles_edge_case_rows(spark):
    clean_rows = [(n, "aa", generate_text(n, 100)) for n in range(20)]
    expected_rows = [
        *clean_rows,
        clean_rows[0],
        (None, "aa", generate_text(30, 100)),
        (31, "untrusted", "#$%& " * 50),
    ]
    # The low-quality documents are synthetic.
    low_quality_rows = [(1, "aa", "BUY!! NOW!! " * 50), (None, "aa", "ta " * 400)]
    rejected_rows = [*low_quality_rows, (32, "aa", None), (33, None, " ")]
    docs_df = with_clashing_columns(
        table(spark, DOCS_SCHEMA, expected_rows + rejected_rows)
    )
    actual_rows = assert_columns_preserved(
        drop_low_quality(docs_df, table(spark, DOCS_SCHEMA, clean_rows)), docs_df
    )
    assert Counter(row[:3] for row in actual_rows) == Counter(expected_rows)


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, DOCS_SCHEMA, [])
    assert score_quality(empty_df, empty_df).collect() == []


def test_duplicates_do_not_bias_model_or_thresholds(spark):
    rows = [(n, "aa", generate_text(min(n, 20), 100)) for n in range(400)]
    labels_df = table(
        spark, "doc_id long, quality int, toxic int", [(n, 1, 0) for n in range(400)]
    )

    def score_documents(n_docs: int):
        docs_df = table(spark, DOCS_SCHEMA, rows[:n_docs])
        return score_quality(
            docs_df, select_trusted_documents(docs_df, labels_df), order=2
        ).filter("doc_id <= 20")

    assert_same_rows(score_documents(400), score_documents(21))
