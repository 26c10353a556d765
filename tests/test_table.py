"""Table writes are atomic, and retries are idempotent."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5, raise_error, when

from tests.support import create_df, to_sorted_tuples
from wardcast import scratch
from wardcast.filesystem import Folder, TemporaryFolder
from wardcast.schema import LONG, STRING, columns
from wardcast.sources.table import Partitioning, Table

SCHEMA = columns(id=LONG, value=STRING)


@pytest.fixture
def table(spark, out_dir):
    return Table(Folder(spark, out_dir), SCHEMA, ["id"])


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_df(
        spark, [{"id": i, "value": value} for i, value in pairs], SCHEMA
    )


def test_unwritten_table_reads_as_empty_with_schema(table):
    assert not table.exists()
    assert table.read().dtypes == [("id", "bigint"), ("value", "string")]
    assert table.read().count() == 0


def test_changes_apply_in_order(table, rows):
    table.replace(rows((1, "a"), (2, "a"), (3, "a")))
    table.append(rows((4, "b")))
    table.upsert(rows((1, "c"), (4, "c"), (5, "c")), delete=rows((2, None), (3, None)))
    table.append(rows((2, "d")))
    table.upsert(rows((1, None)))
    assert to_sorted_tuples(table.read()) == [(1, None), (2, "d"), (4, "c"), (5, "c")]

    table.replace(rows((9, "e")))
    assert to_sorted_tuples(table.read()) == [(9, "e")]


def test_upsert_returns_skipped_rows_without_writing_them(table, rows):
    table.replace(rows((1, "a"), (2, "a"), (3, "a"), (4, "a")))
    updates = [(1, "b"), (2, "skip"), (3, None)]
    result = table.upsert(
        rows(*updates), delete=rows((4, None)), unless="value = 'skip'"
    )
    assert to_sorted_tuples(result) == updates
    assert to_sorted_tuples(table.read()) == [(1, "b"), (2, "a"), (3, None)]


def test_reads_have_snapshot_isolation(table, rows):
    table.replace(rows((1, "old")))
    snapshot = table.read()
    table.replace(snapshot.withColumn("value", lit("new")))
    assert to_sorted_tuples(snapshot) == [(1, "old")]
    assert to_sorted_tuples(table.read()) == [(1, "new")]


@pytest.mark.parametrize("write", [Table.replace, Table.append, Table.upsert])
def test_failed_write_leaves_table_unchanged(spark, table, rows, write):
    table.replace(rows((1, "a")))
    failing_col = when(col("id") == 99, raise_error("stopped")).otherwise("b")
    with pytest.raises(PySparkException, match="stopped"):
        write(
            table,
            spark.range(2, 100, numPartitions=4).withColumn("value", failing_col),
            "work",
        )
    assert to_sorted_tuples(table.read()) == [(1, "a")]

    write(table, rows((2, "b")), "work")
    assert (2, "b") in to_sorted_tuples(table.read())


def test_commit_without_success_marker_is_ignored(table, rows, out_dir):
    table.replace(rows((1, "a")))
    table.replace(rows((1, "b")))
    (Path(out_dir) / "commit=00000002-replace" / "_SUCCESS").unlink()
    assert to_sorted_tuples(table.read()) == [(1, "a")]


def test_tagged_write_is_idempotent_after_compaction(table, rows):
    table.append(rows((1, "a")), "batch.1")
    table.upsert(rows((2, "b")))
    table.compact()
    table.append(rows((1, "a")), "batch.1")
    assert to_sorted_tuples(table.read()) == [(1, "a"), (2, "b")]


def test_replace_resets_committed_tags(table, rows):
    table.append(rows((1, "a")), "batch.1")
    table.replace(rows((2, "b")))
    table.append(rows((1, "a")), "batch.1")
    assert to_sorted_tuples(table.read()) == [(1, "a"), (2, "b")]


def test_tag_with_path_traversal_is_rejected(table, rows):
    with pytest.raises(ValueError, match="tag"):
        table.append(rows((1, "a")), "../elsewhere")


def test_upsert_supersedes_previous_version_without_deleting_it(table, rows, out_dir):
    for i in range(5):
        table.upsert(rows((i % 3, str(i))))
    assert to_sorted_tuples(table.read()) == [(0, "3"), (1, "4"), (2, "2")]
    assert len(table.superseded()) == 4
    assert len(list(Path(out_dir).iterdir())) == 5


def test_append_and_compaction_do_not_rewrite_unchanged_partitions(
    spark, rows, out_dir
):
    table = Table(
        Folder(spark, out_dir), SCHEMA, ["id"], [], Partitioning("string(id < 0)")
    )
    base = table.replace(spark.range(-5_000, 0).withColumn("value", md5(F.bin("id"))))
    for i in [0, 1, 2, 0]:
        table.append(rows((i, "new")), f"batch.{i}")
    table.append_new(rows((2, "again"), (3, "new")))
    table.compact()
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2
    assert to_sorted_tuples(table.read().filter("id >= 0")) == [
        (i, "new") for i in range(4)
    ]
    assert set(base.inputFiles()) <= set(table.read().inputFiles())


def test_cross_partition_upserts_match_reference_dict(spark, rows, out_dir):
    bucket_expr = "if(id < 7, string(id % 3), 'large')"
    partitioning = Partitioning(
        f"nvl2(value, {bucket_expr}, 'x')", [bucket_expr, "'x'"]
    )
    table = Table(Folder(spark, out_dir), SCHEMA, ["id"], [], partitioning)
    rng = random.Random(0)
    expected = {i: rng.randbytes(40).hex() for i in range(0, 3_000, 3)}
    table.replace(rows(*expected.items()))
    large_partition_files = table.read(["large"]).inputFiles()
    for step in range(12):
        deleted_id, *updated_ids = rng.sample(range(7), 3)
        updates = {i: rng.choice([None, str(step)]) for i in updated_ids}
        table.upsert(rows(*updates.items()), delete=rows((deleted_id, None)))
        expected = {
            i: value for i, value in (expected | updates).items() if i != deleted_id
        }
        assert to_sorted_tuples(table.read()) == sorted(expected.items())
    files = table.read().inputFiles()
    assert large_partition_files and set(large_partition_files) <= set(files)
    assert not any(
        f"{folder}/" in file for folder in table.superseded() for file in files
    )


def test_emptied_partition_remains_empty_after_compaction(spark, rows, out_dir):
    table = Table(
        Folder(spark, out_dir), SCHEMA, ["id"], [], Partitioning("string(id)")
    )
    table.replace(rows((1, "a"), (2, "a")))
    table.upsert(rows(), delete=rows((1, None)))
    table.compact()
    assert to_sorted_tuples(table.read()) == [(2, "a")]
    assert to_sorted_tuples(table.lookup(rows((1, None)))) == []


def test_compaction_sorts_each_file(spark, out_dir):
    table = Table(Folder(spark, out_dir), SCHEMA, ["id"], order=["value"])
    for start in (0, 100):
        table.append(
            spark.range(start, start + 100).withColumn("value", md5(F.bin("id")))
        )
    table.compact()
    for file in table.read().inputFiles():
        values = [row.value for row in spark.read.parquet(file).collect()]
        assert values == sorted(values)


def test_staged_rows_are_written_to_checkpoint_dir_and_removed_on_exit(spark, rows):
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    with scratch.staged(rows((1, "a"))) as staged_df:
        file = Folder(spark, staged_df.inputFiles()[0])
        assert root.removeprefix("file:") in file.path
        assert to_sorted_tuples(staged_df) == [(1, "a")]
    assert not file.exists()


def test_scratch_scope_removes_only_its_own_files(spark, rows):
    outer_df = scratch.materialise(rows((1, "a")))
    with scratch.scratch_scope():
        scoped_file = Folder(spark, scratch.materialise(outer_df).inputFiles()[0])
        assert scoped_file.exists()
    assert not scoped_file.exists()
    assert to_sorted_tuples(outer_df) == [(1, "a")]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_temporary_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        TemporaryFolder(spark, str(tmp_path))
