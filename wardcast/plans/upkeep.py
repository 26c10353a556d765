"""Table maintenance jobs. Their ``data_dir`` is the ``out_dir`` of another job."""

from pyspark.sql import DataFrame, SparkSession

from wardcast.sources.warehouse import Warehouse


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the current snapshot of a warehouse table, e.g. to export it as plain Parquet."""
    return Warehouse(spark, data_dir)[name].read()


def compact_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Compact a table and return the folders that are no longer referenced.

    The folders are not deleted: retention of old patient records is up to the data owner.
    """
    table = Warehouse(spark, data_dir)[name]
    table.compact()
    return spark.createDataFrame(
        [(path,) for path in table.superseded()], "unused_folder string"
    )
