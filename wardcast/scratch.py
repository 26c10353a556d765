"""Scratch storage for intermediate results, in the cluster's shared checkpoint directory.

Data written there survives executor loss. Storing it as Parquet also gives the optimiser accurate
size statistics and enables column pruning downstream.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from wardcast.filesystem import Folder, TemporaryFolder

# Below this many narrow rows, per-file overhead (buffers and file system calls) dominates.
MIN_ROWS_PER_FILE = 10_000

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_scope")


def create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Create an empty temporary folder that all executors can access."""
    folder = TemporaryFolder(
        spark, f"{_shared_root(spark)}/wardcast-{uuid.uuid4().hex}"
    )
    _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created within the block.

    Otherwise they persist until the application ends, which may be months for a streaming job.
    """
    folders = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialise(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, truncating their lineage."""
    return _materialize_to_parquet(rows, create_scratch_folder(rows.sparkSession))


def coalesce_if_small(rows: DataFrame, max_rows: int | None) -> DataFrame:
    """Coalesce narrow ``rows`` to avoid small files, given an upper bound on the row count.

    This does not shuffle. If ``max_rows`` is large or ``None``, all partitions are kept.
    """
    return (
        rows if max_rows is None else rows.coalesce(max_rows // MIN_ROWS_PER_FILE + 1)
    )


@contextmanager
def staged(rows: DataFrame, spark: SparkSession | None = None) -> Iterator[DataFrame]:
    """Like :func:`materialise`, but delete the files when the block exits.

    The rows are read back in ``spark`` if it is given, otherwise in their own session.
    """
    folder = create_scratch_folder(spark or rows.sparkSession)
    try:
        yield _materialize_to_parquet(rows, folder)
    finally:
        folder.remove()


class RollingCheckpoint:
    """Checkpoints each step of an iterative computation, retaining only the latest result."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._latest: TemporaryFolder | None = None

    def advance(self, step: Callable[..., DataFrame], *args) -> DataFrame:
        """Materialise ``step(*args)``, then delete its scratch data and the previous checkpoint."""
        folder = create_scratch_folder(self._spark)
        with scratch_scope():
            result = _materialize_to_parquet(step(*args), folder)
        if self._latest:
            self._latest.remove()
        self._latest = folder
        return result


def _materialize_to_parquet(rows: DataFrame, folder: Folder) -> DataFrame:
    path = f"{folder.path}/rows"
    rows.write.parquet(path)
    return folder.spark.read.schema(rows.schema).parquet(path)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    # In local mode everything runs on one machine, so a local temp directory is sufficient.
    return f"file:{_create_local_temp_dir()}"


@cache
def _create_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="wardcast-")
