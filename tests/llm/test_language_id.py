import math
import zlib
from collections import Counter
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    create_documents_df,
    get_executed_plan,
    generate_text,
    read_sample_rows,
    table,
    with_clashing_columns,
)
from wardcast.llm import language_id, queries
from wardcast.llm.char_ngrams import N_FEATURES, SparseRows, tf_idf
from wardcast.llm.language_id import Cells, LanguageModel, TrainingConfig

DOCS_SCHEMA = "doc_id long, lang string, text string"
# The two languages share most syllables, which makes short texts ambiguous.
SYLLABLES = {"aa": "ta ta ke mi no ru sha", "bb": "ta ke ke mi no ru dor"}


def create_short_docs(spark, doc_ids: range):
    languages = [list(SYLLABLES)[n % 2] for n in doc_ids]
    rows = [
        (n, lang, generate_text(n, 2, SYLLABLES[lang]))
        for n, lang in zip(doc_ids, languages)
    ]
    return table(spark, DOCS_SCHEMA, rows)


@pytest.fixture(scope="module")
def model(spark):
    invalid_docs = table(
        spark, DOCS_SCHEMA, [(None, None, "no label"), (None, "cc", None)]
    )
    return language_id.train(
        create_short_docs(spark, range(6_000)).union(invalid_docs),
        TrainingConfig(2_000),
    )


def test_held_out_documents_are_identified(spark, medium_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_sample_rows(medium_dir)}
    rows = queries.language_predictions(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert (
        fmean(row.lang_pred == labels[row.doc_id] for row in rows if row.held_out)
        > 0.98
    )


def test_scores_are_calibrated(spark, model):
    docs = create_short_docs(spark, range(10_000, 14_000))
    rows = language_id.identify_languages(docs, model).join(docs, "doc_id").collect()
    accuracy = fmean(row.lang_pred == row.lang for row in rows)
    assert model.languages == ["aa", "bb"] and model.temperature != 1
    assert 0.7 < accuracy < 0.95
    assert fmean(row.score for row in rows) == pytest.approx(accuracy, abs=0.04)


def test_ftrl_updates_match_reference_and_leave_weak_features_at_zero():
    config = TrainingConfig(alpha=0.5, beta=1, l1=0.6, l2=0.1)
    rng = np.random.default_rng(0)
    state = np.zeros((2, 36))
    z = np.zeros((3, 12))
    n = np.zeros((3, 12))
    dense_cells = Cells(3 * np.arange(13), np.arange(36) % 3, 3)
    for label in rng.integers(0, 3, 30).tolist():
        x = {label: 1.0, 3 + int(rng.integers(9)): 0.2}
        rows = SparseRows(
            np.array([0, 2]), np.array(list(x)), np.array(list(x.values()))
        )
        config.learn(state, dense_cells.terms(rows), np.array([label]))

        w = np.where(
            abs(z) <= 0.6, 0, -(z - np.sign(z) * 0.6) / ((1 + n**0.5) / 0.5 + 0.1)
        )
        exp_logits = [
            math.exp(sum(w[k, i] * value for i, value in x.items())) for k in range(3)
        ]
        for k in range(3):
            for i, value in x.items():
                g = (exp_logits[k] / sum(exp_logits) - (k == label)) * value
                z[k, i] += (
                    g
                    - (math.sqrt(n[k, i] + g * g) - math.sqrt(n[k, i])) / 0.5 * w[k, i]
                )
                n[k, i] += g * g
    state = state.reshape(2, 12, 3).transpose(0, 2, 1)
    assert state == pytest.approx(np.array([z, n]))
    assert (np.diag(config.weights(state)) > 0).all() and not config.weights(state)[
        :, 3:
    ].any()


def test_batched_texts_are_vectorized_independently():
    def iter_features(texts):
        for rows, _ in tf_idf(
            pa.array(texts, pa.string()), np.ones(N_FEATURES, np.float32)
        ):
            assert rows.row_sums(rows.values**2) == pytest.approx(1, abs=1e-5)
            yield from (
                part.tolist() for part in np.split(rows.features, rows.offsets[1:-1])
            )

    texts = [*EDGE_CASE_TEXTS, *[""] * 20_000, "last"]
    unbatched_features = {text: next(iter_features([text])) for text in set(texts)}
    assert list(iter_features(texts)) == [unbatched_features[text] for text in texts]


def test_handles_edge_case_rows(spark, model):
    mostly_bb = generate_text(1, 2_000, SYLLABLES["aa"]) + generate_text(
        2, 100_000, SYLLABLES["bb"]
    )
    valid_rows = [(1, "sha shata"), (1, "sha shata"), (None, mostly_bb)]
    docs = with_clashing_columns(
        create_documents_df(spark, [*valid_rows, (2, None), (3, ""), (4, "12 + 3 ½")])
    )
    rows = language_id.identify_languages(docs, model).collect()
    assert Counter(row[:2] for row in rows if row.score) == {
        (1, "aa"): 2,
        (None, "bb"): 1,
    }
    assert sorted(row[:2] for row in rows if not row.score) == [
        (n, "und") for n in (2, 3, 4)
    ]
    identified_df = language_id.drop_unidentified(docs, model)
    assert get_executed_plan(identified_df).count("predict_language(") == 1
    assert Counter(
        row[:2] for row in assert_columns_preserved(identified_df, docs)
    ) == Counter(valid_rows)
    assert language_id.drop_unidentified(docs, model, languages=["bb"]).count() == 1


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_df = table(spark, DOCS_SCHEMA, [])
    empty_model = language_id.train(empty_df)
    assert language_id.identify_languages(empty_df, empty_model).collect() == []
    assert language_id.identify_languages(
        create_documents_df(spark, ["words"]), empty_model
    ).first() == (0, "und", 0)


def test_learns_300_languages_with_sparse_weights(spark):
    def create_docs(seeds: range):
        scripts = {
            str(n): " ".join(chr(0x4E00 + 3 * n + k) for k in range(5))
            for n in range(300)
        }
        rows = [
            (int(n), n, generate_text(seed, 30, chars))
            for n, chars in scripts.items()
            for seed in seeds
        ]
        return table(spark, DOCS_SCHEMA, rows)

    sparse_model = language_id.train(create_docs(range(6)))
    rows = language_id.identify_languages(
        create_docs(range(6, 8)), sparse_model
    ).collect()
    assert len(sparse_model.languages) == 300 and len(sparse_model.weights) < N_FEATURES
    assert fmean(row.lang_pred == str(row.doc_id) for row in rows) > 0.98


def make_single_weight_model(weight: float) -> LanguageModel:
    cells = Cells(np.arange(N_FEATURES + 1).clip(max=1), np.array([1]), 2)
    return LanguageModel(
        ["aa", "bb"], np.ones(N_FEATURES, np.float32), cells, np.array([weight])
    )


def test_language_ties_are_broken_alphabetically():
    predictions = make_single_weight_model(0.0).predict(pa.array(["any words"]))
    assert predictions.to_pylist() == [{"lang_pred": "aa", "score": 0.5}]


def test_temperature_scaling_matches_held_out_label_odds(spark):
    vector = {"features": [0], "values": [1.0]}
    schema = "label long, vector struct<features: array<int>, values: array<float>>"
    calibration_df = table(spark, schema, [(int(n < 80), vector) for n in range(100)])
    smoothed_prob = (80 + 1) / (100 + 2)
    expected = 5 / math.log(smoothed_prob / (1 - smoothed_prob))
    actual = language_id._fit_temperature(calibration_df, make_single_weight_model(5.0))
    assert actual == pytest.approx(expected, rel=0.02)
