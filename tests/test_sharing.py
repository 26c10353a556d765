"""Tests for model transfer between hospitals and pseudonymised releases of stay data."""

import hmac
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import isnull

from tests.support import (
    assert_same_rows,
    reference_roc_auc,
    run_sql,
    make_stay,
    stopping_before_write,
    to_sorted_tuples,
    write_tables,
)
from wardcast.model import scoring, transfer
from wardcast.model.store import ModelStore
from wardcast.model.training import MissingLabelError
from wardcast.operators import privacy
from wardcast.operators.reports import REPORTS
from wardcast.operators.stays import open_stays
from wardcast.plans import sharing, sharing_sql
from wardcast.schema import LABEL, STAY_KEY
from wardcast.sources.warehouse import Warehouse

# Dummy HMAC key used only in tests.
SECRET = "not a real secret"


def test_transferred_model_beats_baseline_and_is_calibrated_to_site(
    spark, medium_dir, out_dir
):
    result = sharing.transfer_model_to_site(spark, medium_dir, out_dir, site="east")
    expected = run_sql(medium_dir, sharing_sql.EXPORTED_EXAMPLES)
    assert_same_rows(result.drop("risk", "local_risk"), expected)

    site_warehouse = Warehouse(spark, f"{out_dir}/sites/east")
    records = ModelStore.of(site_warehouse).records(
        scoring.get_active_model_id(site_warehouse["admissions"])
    )
    pdf, ((factor,),) = result.toArrow().to_pandas(), to_sorted_tuples(
        records["odds_factor"].read()
    )
    odds = pdf[["risk", "local_risk"]] / (1 - pdf[["risk", "local_risk"]])
    assert np.allclose(odds["local_risk"], factor * odds["risk"])

    labelled = pdf.dropna()
    readmission_rate = labelled[LABEL].mean()
    auc = reference_roc_auc(labelled[LABEL], labelled["risk"])
    assert auc > reference_roc_auc(labelled[LABEL], labelled["emergencies_12m"])
    report = records["site_validation"].read()
    assert to_sorted_tuples(
        report, "stage", "readmitted_share", "mean_risk", "roc_area"
    ) == [
        pytest.approx(("after", readmission_rate, readmission_rate, auc), abs=1e-8),
        pytest.approx(("before", readmission_rate, labelled["risk"].mean(), auc)),
    ]

    stored = open_stays(site_warehouse["admissions"].read())
    inpatient_risks = to_sorted_tuples(
        result.where(isnull(LABEL)), *STAY_KEY, "local_risk"
    )
    assert (
        inpatient_risks
        and to_sorted_tuples(stored, *STAY_KEY, "risk") == inpatient_risks
    )
    for name, build_report in REPORTS.items():
        assert_same_rows(site_warehouse[name].read(), build_report(stored))
    assert site_warehouse["quarantined_lines"].read().count() > 0
    assert not Warehouse(spark, out_dir)["admissions"].exists()


def test_interrupted_transfer_can_be_rerun(spark, awkward_dir, out_dir):
    with stopping_before_write("admissions", after=1):
        sharing.transfer_model_to_site(spark, awkward_dir, out_dir)
    result = sharing.transfer_model_to_site(spark, awkward_dir, out_dir)
    valid_examples = result.where("risk > 0 AND risk < 1 AND local_risk > 0").drop(
        "risk", "local_risk"
    )
    assert_same_rows(
        valid_examples, run_sql(awkward_dir, sharing_sql.EXPORTED_EXAMPLES)
    )


def test_transfer_without_training_data_raises_and_writes_nothing(
    spark, empty_dir, out_dir
):
    with pytest.raises(MissingLabelError):
        sharing.transfer_model_to_site(spark, empty_dir, out_dir)
    assert not Path(out_dir).exists()


@pytest.mark.parametrize(
    ("labels", "risk", "factor"),
    [([], 0.5, 1), ([1, 1], 0.5, 1), ([0, 0, 0, 1], 0.5, 1 / 3), ([0, 1], 1e-9, 1e9)],
)
def test_odds_factor_matches_known_values(spark, labels, risk, factor):
    df = spark.createDataFrame(
        [(risk, label) for label in labels], f"risk double, {LABEL} int"
    )
    assert transfer.odds_factor(df) == pytest.approx(factor)


@pytest.mark.parametrize(
    ("data", "secret"),
    [("small_dir", SECRET), ("awkward_dir", SECRET * 9), ("empty_dir", SECRET)],
)
def test_release_matches_reference_sql_and_standard_hmac(spark, request, data, secret):
    data_dir = request.getfixturevalue(data)
    expected = run_sql(data_dir, sharing_sql.RELEASED_STAYS_BY_PATIENT)
    ids = (b"%d" % patient for patient in expected["patient_id"].to_pylist())
    pseudonyms = pa.array(
        [hmac.digest(secret.encode(), n, "sha256").hex() for n in ids], "string"
    )
    release = sharing.pseudonymised_stay_release(spark, data_dir, secret=secret)
    assert_same_rows(release, expected.set_column(0, "pseudonym", pseudonyms))


def test_postcodes_are_minimally_generalised_for_k_anonymity(spark, tmp_path, out_dir):
    postcodes = ["DT1 1", "DT1 1", "DT1 2", "DT1 3", "DT2 1", "DT3 1", "BH1 1", "X"]
    stays = [
        make_stay(n, "2024-01-01", "2024-01-02", postcode=postcode)
        for n, postcode in enumerate(postcodes)
    ]
    stays += [make_stay(9, f"2020-01-0{day}", "2020-01-09") for day in (1, 2)]
    data_dir = write_tables(tmp_path, admissions=stays)
    warehouse = Warehouse(spark, out_dir)
    with stopping_before_write("release_counts"):
        sharing.pseudonymised_stay_release(spark, data_dir, out_dir, min_patients=2)
    assert not warehouse["stay_release"].exists()

    release = sharing.pseudonymised_stay_release(
        spark, data_dir, out_dir, min_patients=2
    )
    levels = [("all", ""), ("area", "DT"), ("district", "DT1"), ("postcode", "DT1 1")]
    assert to_sorted_tuples(release, "geo_level", "geo_code") == sorted(levels * 2)
    assert to_sorted_tuples(warehouse["withheld_stays"].read(), "patient_id") == [
        (9,),
        (9,),
    ]
    assert set(to_sorted_tuples(warehouse["release_counts"].read(), "n_stays")) == {
        (2,)
    }
    assert spark.read.parquet(*release.inputFiles()).columns == release.columns
    with pytest.raises(privacy.DisclosureError, match="4 groups"):
        privacy.require_k_anonymity(release, 3)
