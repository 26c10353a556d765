"""A bucketed copy of the stays, optimised for repeated analysis."""

from pyspark.sql import DataFrame

from wardcast.filesystem import Folder
from wardcast.schema import STAY_KEY


def save_bucketed(
    stays: DataFrame, table_name: str, path: str, buckets: int
) -> DataFrame:
    """Save ``stays`` in a new folder as a new catalog table, bucketed by patient, and read it back.

    Nearly every operator starts with a shuffle by patient. Bucketing does it once at write time,
    so queries on the returned DataFrame can skip it. Choose ``buckets`` so that each bucket is a
    few hundred megabytes.
    """
    spark = stays.sparkSession
    if Folder(spark, path).exists():
        raise FileExistsError(path)
    writer = stays.repartition(buckets, "patient_id").write.option("path", path)
    writer.bucketBy(buckets, "patient_id").sortBy(*STAY_KEY).saveAsTable(
        table_name, "parquet"
    )
    return spark.table(table_name)
