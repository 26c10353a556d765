"""Jobs that transfer a model to another hospital or release data to external analysts."""

import logging
import secrets
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull

from wardcast.model import scoring, transfer
from wardcast.model.store import ModelStore
from wardcast.operators import privacy
from wardcast.operators.cohorts import TRAINING_COLUMNS, all_examples
from wardcast.policy import MIN_RELEASED_PATIENTS
from wardcast.schema import LABEL
from wardcast.scratch import materialise, scratch_scope
from wardcast.sources import admissions
from wardcast.sources.inputs import read_admissions, read_export_lines
from wardcast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SECRET_SETTING = "spark.wardcast.release.secret"


def transfer_model_to_site(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    site: str = "other",
    tune: bool = False,
) -> DataFrame:
    """Validate and recalibrate the model on another hospital's export, and score its stays.

    All output goes under ``sites/<site>``: the site's admissions table with the new scores, its
    quarantine and reports, and the model with its ``odds_factor`` and ``site_validation``. Returns
    every loaded stay with its predictors, its label, the model's ``risk`` and the ``local_risk``.
    """
    site_warehouse = Warehouse(
        spark, (Warehouse(spark, out_dir).folder / "sites" / site).path
    )
    store = ModelStore.of(site_warehouse)
    with scratch_scope():
        training_result = scoring.train_with_leaderboard(
            read_admissions(spark, data_dir), tune
        )
        model_id = store.save(*training_result)
        stays = admissions.load_export(
            site_warehouse, read_export_lines(spark, data_dir)
        )
        scored = store.load(model_id).score(all_examples(stays))
        clipped_risk = transfer.clip_risk(col("risk")).alias("risk")
        scored = materialise(scored.select(*TRAINING_COLUMNS, clipped_risk))

        artifacts = store.records(model_id)
        is_labelled = isnotnull(LABEL)
        factor = transfer.odds_factor(scored.filter(is_labelled))
        artifacts["odds_factor"].replace(
            spark.createDataFrame(pa.table({"factor": [factor]}))
        )
        calibrated = scored.withColumn("local_risk", transfer.adjusted_risk(factor))
        calibrated = artifacts["site_scores"].replace(calibrated)
        artifacts["site_validation"].replace(
            transfer.validation_report(calibrated.filter(is_labelled))
        )

    open_stay_scores = calibrated.filter(~is_labelled).withColumn(
        "risk", col("local_risk")
    )
    scoring.write_risks(site_warehouse["admissions"], open_stay_scores, model_id)
    admissions.write_reports(site_warehouse)
    return calibrated


def pseudonymised_stay_release(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    secret: str | None = None,
    min_patients: int = MIN_RELEASED_PATIENTS,
) -> DataFrame:
    """Write pseudonymised, k-anonymous discharged stays to ``stay_release``.

    Only that table may be shared. ``withheld_stays`` and ``release_counts`` must remain internal,
    as must the Spark logs, whose query plans contain the key. Releases with the same ``secret`` can
    be linked. The secret defaults to the ``spark.wardcast.release.secret`` setting, falling back to
    a random value that lasts only for this process.
    """
    warehouse = Warehouse(spark, out_dir)
    if secret is None:
        secret = spark.conf.get(SECRET_SETTING, None) or _generate_ephemeral_secret()
    pseudonym = privacy.pseudonym(secret)
    with scratch_scope():
        stays = read_admissions(spark, data_dir)
        stays = materialise(privacy.generalise_postcodes(stays, min_patients))

        def audit_release(staged: DataFrame) -> None:
            privacy.require_k_anonymity(staged, min_patients)
            warehouse["withheld_stays"].replace(stays.filter("geo_level IS NULL"))
            by_geo_level = stays.fillna({"geo_level": "withheld"}).groupBy("geo_level")
            warehouse["release_counts"].replace(
                by_geo_level.agg(count("*").alias("n_stays"))
            )

        # Repartition by pseudonym so that row order does not leak the order of the real IDs.
        released = stays.dropna(subset="geo_level").withColumn("pseudonym", pseudonym)
        return warehouse["stay_release"].replace(
            released.repartition("pseudonym"), audit=audit_release
        )


@cache
def _generate_ephemeral_secret() -> str:
    log.warning("No secret was given, so no later release can be linked with this one.")
    return secrets.token_hex()
