"""Tests for postcode target encoding: out-of-fold rates passed to the model as a lookup table."""

import pytest
from pyspark.sql.functions import explode, expr, lit

from tests.support import (
    assert_same_rows,
    configured,
    create_df,
    run_sql,
    make_stay,
    to_sorted_tuples,
    write_tables,
)
from tests.test_models import SMALL_CANDIDATES, generate_labelled_examples
from wardcast.model.postcodes import PostcodeEncoding
from wardcast.model.selection import train_model
from wardcast.model.training import fit_logistic
from wardcast.operators import skew
from wardcast.plans import learning, learning_sql
from wardcast.sources.warehouse import Warehouse


def test_saved_encoding_smooths_rare_and_unseen_postcodes_to_parent_rate(
    spark, tmp_path, out_dir
):
    stays = [
        make_stay(1, "2024-01-01", "2024-01-02"),
        make_stay(1, "2024-01-09", is_emergency=True),
        *(
            make_stay(n, "2024-01-01", "2024-01-02", postcode="BH1 1")
            for n in (2, 3, -1)
        ),
    ]
    data_dir = write_tables(tmp_path, admissions=stays)
    rates = learning.postcode_outcome_encoding(spark, data_dir, out_dir)
    assert to_sorted_tuples(
        rates.filter("fold = 1"), "patient_id", "postcode_rate"
    ) == [(1, 0.0)]

    encoding = PostcodeEncoding(Warehouse(spark, out_dir)["postcode_evidence"].read())
    postcodes = ["ZZ9 9", "DT2 1", "DT1 2", "DT1 1"]
    expected = [1 / 4]
    for _ in range(3):
        expected.append((1 + 20 * expected[-1]) / 21)
    new_stays = create_df(
        spark,
        [
            make_stay(n, "2025-01-01", postcode=postcode)
            for n, postcode in enumerate(postcodes)
        ],
    )
    actual = to_sorted_tuples(
        encoding.with_rates(new_stays), "patient_id", "postcode_rate"
    )
    assert actual == list(enumerate(expected))


def test_rates_are_unchanged_with_broadcast_disabled(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 1)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        rates = learning.postcode_outcome_encoding(spark, awkward_dir)
        assert_same_rows(rates, run_sql(awkward_dir, learning_sql.POSTCODE_RATES))


@pytest.mark.parametrize(
    "fit", [fit_logistic, lambda df: train_model(df, SMALL_CANDIDATES[:1], folds=2)[0]]
)
def test_unseen_postcode_falls_back_to_district_risk(spark, fit):
    postcode = expr("concat(if(emergencies_12m > 1, 'DT1 ', 'DT2 '), patient_id % 97)")
    examples = generate_labelled_examples(spark, 600, seed=4).withColumn(
        "postcode", postcode
    )
    model = fit(examples.withColumn("emergencies_12m", lit(0)))
    unseen_examples = examples.limit(1).withColumn(
        "postcode", explode(lit(["DT1 ?", "DT2 ?"]))
    )
    (_, high_risk), (_, low_risk) = to_sorted_tuples(
        model.score(unseen_examples), "postcode", "risk"
    )
    assert high_risk > 0.7 and low_risk < 0.3
