"""Helpers for building test tables and comparing results. All patient data is synthetic."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardcast.schema import ADMISSIONS, FLAGS
from wardcast.sources.inputs import INPUT_SCHEMAS
from wardcast.sources.table import Commit, Table


def day(value: str | date | None) -> date | None:
    return date.fromisoformat(value) if isinstance(value, str) else value


def to_datetime(value: str | datetime) -> datetime:
    return datetime.fromisoformat(value) if isinstance(value, str) else value


def make_stay(patient_id, admitted, discharged=None, **values) -> dict:
    return {
        "patient_id": patient_id,
        "admission_date": day(admitted),
        "discharge_date": day(discharged),
        "age": 70,
        "postcode": "DT1 1",
        **dict.fromkeys(FLAGS, False),
        "risk": None,
        **values,
    }


def message(message_id, sent_at, *stay_args, **values) -> dict:
    return {
        "message_id": message_id,
        "sent_at": to_datetime(sent_at),
        **make_stay(*stay_args, **values),
    }


def score(patient_id, admitted, scored_at, risk) -> dict:
    return make_stay(patient_id, admitted, scored_at=to_datetime(scored_at), risk=risk)


def make_candidate(patient_id, stay_no, admitted, discharged) -> dict:
    return make_stay(patient_id, admitted, discharged, stay_no=stay_no)


def to_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: list[dict], schema: StructType = ADMISSIONS
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def add_input_file(data_dir: Path | str, table_name: str, rows: list[dict]) -> None:
    """Append ``rows`` to an input table as a new Parquet part file."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(
        to_arrow_table(rows, INPUT_SCHEMAS[table_name]), table_dir / file_name
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``data_dir``, leaving unspecified tables empty."""
    for name in INPUT_SCHEMAS:
        add_input_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).to_view(name)
        return connection.sql(sql).to_arrow_table()


def to_sorted_tuples(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return rows as deterministically sorted tuples, optionally selecting only ``columns``."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns or table.column_names)
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return [tuple(row.values()) for row in sorted_table.to_pylist()]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected), strict=True
    ):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"{got} is not {wanted}"


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def assert_plausible_count(count: float, expected: float) -> None:
    """Assert that a random event count is within five standard deviations of its expected value."""
    assert abs(count - expected) <= 5 * math.sqrt(expected) + 2


def reference_roc_auc(labels, risks) -> float:
    labels = np.asarray(labels) == 1
    ranks = pd.Series(np.asarray(risks)).rank().to_numpy()
    positives = labels.sum()
    negatives = (~labels).sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def stopping_before_write(table_name: str, after: int = 0) -> Iterator[None]:
    """Allow ``after`` commits to the table, crash on the next, and assert that the block raises."""
    original_commit = Table._commit
    allowed_commits = iter(range(after))

    def commit_or_crash(table: Table, *args) -> Commit:
        if (
            table.folder.path.endswith(f"/{table_name}")
            and next(allowed_commits, None) is None
        ):
            raise SimulatedCrash("stopped on purpose")
        return original_commit(table, *args)

    with patch.object(Table, "_commit", commit_or_crash):
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="stopped on purpose"
        ):
            yield


@contextmanager
def configured(spark: SparkSession, settings: dict[str, object]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
