"""Test helpers and small synthetic text datasets."""

import random
import tracemalloc
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "Two words",
    "ends in spaces  ",
    "  it's   we'll 12 34.5 !!! \t tab\r\nwindows\x0b\x0c",
    "ÄÖÜ äöü ß İ ǅ \u00a0 \u2003 x\u00a0  y  \u00a0z \x85 \x1c \x00",
    "漢字かな 🙂🙂 e\u0301 \U0010ffff",
    "<|endoftext|> is only text here",
]

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = [
    *"key row digest kept keep_id group_size fingerprint component_id cleaned shard".split(),
    *"score lang_pred perplexity model block length offset sequence_id verdict".split(),
    *"node size signature root term m query rank found runs collapsed".split(),
    "with.dot",
]


def table(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_documents_df(spark: SparkSession, rows: list) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` tuples, or from texts with their index as ID."""
    rows = [row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)]
    return table(spark, "doc_id long, text string", rows)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {name: lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def assert_columns_preserved(result_df: DataFrame, source_df: DataFrame) -> list:
    """Assert that the schema and conflicting column values are unchanged, and return the rows."""
    assert result_df.dtypes == source_df.dtypes
    rows = result_df.collect()
    assert all(
        row[name] == f"own {name}" for row in rows for name in CONFLICTING_COLUMN_NAMES
    )
    return rows


def generate_text(
    seed: int, n_words: int, syllables: str = "ta ke mi no ru sha len dor vi a"
) -> str:
    """Generate random sentences of words built from ``syllables``."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    words = (
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(word + rng.choice(["", "", "", "", "", ",", "."]) for word in words)


def read_sample_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(str(Path(data_dir) / f"{name}.parquet")).to_view(
                name
            )
        return connection.sql(sql).to_arrow_table()


def get_executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def measure_peak_memory(func: Callable[[], object]) -> int:
    """Return the peak memory in bytes allocated by Python and NumPy while ``func`` runs."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
