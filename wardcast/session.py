"""SparkSession setup for the CLI. The library itself works with any session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(app_name: str = "wardcast") -> SparkSession:
    """The master, the sizing and ``spark.checkpoint.dir`` come from the cluster's own settings."""
    return (
        SparkSession.builder.appName(app_name)
        # Joins on hot keys rely on adaptive query execution to split skewed partitions.
        .config("spark.sql.adaptive.enabled", True)
        .config("spark.sql.adaptive.skewJoin.enabled", True)
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
