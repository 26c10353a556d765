"""A copy-on-write Parquet table with versioned partitions.

Overwriting Parquet in place deletes the old rows before the new ones exist. Instead, every write
goes to a new folder, called a *commit*::

    admissions/commit=00000001-replace/part=2024-03/     all partitions
    admissions/commit=00000002-append/part=2024-03/      appended rows
    admissions/commit=00000003-upsert-<tag>/part=open/   changed partitions, fully rewritten

A commit becomes visible once its ``_SUCCESS`` marker exists, so an interrupted or rejected write
has no effect. A read is a single scan of each partition's latest folders, with Spark's partition
discovery and pruning on ``part``. Nothing is ever deleted, so a DataFrame remains a snapshot of the
table at read time. A table supports only one writer at a time.
"""

import hashlib
import logging
import re
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from wardcast.filesystem import Folder
from wardcast.operators.skew import (
    near_distinct_keys,
    with_keys_in,
    anti_join_unique_keys,
    without_keys_in,
)
from wardcast.schema import STRING, columns, empty_dataframe
from wardcast.scratch import materialise
from wardcast.session import defaults

log = logging.getLogger(__name__)

REPLACE = "replace"
APPEND = "append"
UPSERT = "upsert"
COMPACT = "compact"
# Lookups of up to this many keys also push down an IN filter, so Parquet can skip most pages.
SMALL_KEY_SET_THRESHOLD = 200

_COMMIT_NAME = re.compile(
    r"commit=(?P<number>\d{8})-(?P<kind>[a-z]+)(-(?P<tag>[\w.-]+))?"
)

Audit = Callable[[DataFrame], None]


class Commit(NamedTuple):
    number: int
    kind: str
    tag: str | None
    folder: Folder


class Partitioning(NamedTuple):
    """SQL expressions that define how a table is partitioned.

    ``home`` computes a row's partition. If the key alone does not determine it, ``places`` lists
    every partition the key may be in. ``restated`` redefines columns in terms of ``part``, so that
    filters on them prune partitions.
    """

    home: str
    places: Sequence[str] = ()
    restated: Mapping[str, str] = {}


class Table:
    """A versioned table in ``folder``, with files sorted by ``order``.

    :meth:`replace` does not require a ``key``. Each write accepts a ``tag`` as an idempotency key:
    the write is skipped if the table already :meth:`has` that tag, so it is safe to retry.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        key: Sequence[str] = (),
        order: Sequence[str] = (),
        partitioning: Partitioning | None = None,
    ):
        self.folder = folder
        self.schema = schema
        self.key = list(key)
        self.order = list(order)
        self.partitioning = partitioning
        self._parts_of: dict[int, list[str]] = {}

    def exists(self) -> bool:
        return any(map(self._is_complete, self._newest_first()))

    def has(self, tag: str) -> bool:
        """Return whether ``tag`` was committed and the table has not been replaced since."""
        return self.last_tagged(re.escape(tag)) is not None

    def last_tagged(self, pattern: str) -> Commit | None:
        """Return the latest commit whose tag matches ``pattern``, unless a replace followed it."""
        for commit in self._newest_first():
            tag_match = re.fullmatch(pattern, commit.tag or "")
            if (tag_match or commit.kind == REPLACE) and self._is_complete(commit):
                return commit if tag_match else None
        return None

    def annex(self) -> Folder:
        """Return the folder for auxiliary state. Replacing the table switches to a new folder."""
        loads = (commit for commit in self._newest_first() if commit.kind == REPLACE)
        last_load = next(
            (commit.number for commit in loads if self._is_complete(commit)), 0
        )
        # The commit folder of the last full load may have been deleted after it was superseded.
        return self.folder / max(
            [f"annex-{last_load:08d}", *self.folder.names("annex-")]
        )

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally only some partitions. Empty if never written."""
        return self._own_columns(self._current_rows(parts))

    def locate(
        self, keys: DataFrame, places: Sequence[str] = ()
    ) -> tuple[set[str] | None, int]:
        """Return the partitions that may contain ``keys``, and the row count of ``keys``."""
        if not self.partitioning:
            return None, keys.count()
        places = places or self.partitioning.places or [self.partitioning.home]
        counts = keys.groupBy(*map(expr, places)).count().collect()
        return {part for *parts, _ in counts for part in parts}, sum(
            n for *_, n in counts
        )

    def lookup(self, keys: DataFrame, key: Sequence[str] = ()) -> DataFrame:
        """Return the rows that match ``keys`` on the table's key or a prefix of it.

        Only the partitions that may contain the keys are scanned.
        """
        return self._look_for(keys, key or self.key, with_keys_in)

    def candidates(self, keys: DataFrame) -> DataFrame:
        """Return a superset of :meth:`lookup`, for a join with materialised, distinct ``keys``.

        An exact lookup of many keys would add a shuffle that the join would then repeat.
        """
        return self._look_for(keys, self.key, near_distinct_keys)

    def share(self) -> str:
        """Register a global temp view of the table and return its qualified name.

        Every session of this application sees its writes immediately. As with Spark's own tables,
        writes by other applications need a refresh: call this method again to see them.
        """
        self._current_rows().createOrReplaceGlobalTempView(self._view_name())
        return f"global_temp.{self._view_name()}"

    def replace(
        self, df: DataFrame, tag: str | None = None, audit: Audit | None = None
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows.

        ``audit`` runs on the written rows before they are visible. If it raises, the commit aborts.
        """
        return self._written(self._commit(REPLACE, df, tag, (), audit))

    def append(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Append ``df`` without reading or rewriting existing data, and return the written rows."""
        return self._written(self._commit(APPEND, df, tag))

    def append_new(self, df: DataFrame, tag: str | None = None) -> None:
        """Append the rows of ``df`` whose key is not already in the table."""
        new_rows = (
            without_keys_in(df, self.lookup(df), self.key) if self.exists() else df
        )
        self._commit(APPEND, new_rows, tag)

    def upsert(
        self,
        df: DataFrame,
        tag: str | None = None,
        delete: DataFrame | None = None,
        places: Sequence[str] = (),
        unless: str = "false",
    ) -> DataFrame:
        """Upsert ``df`` by key and delete the keys in ``delete``. Keys must be unique across both.

        Rewrites every partition that may contain one of the keys. To limit the rewrite, pass SQL
        expressions for a row's old and new partitions in ``places``, and a SQL predicate for rows
        to skip in ``unless``. Returns all rows of ``df``, which is computed only once.
        """
        if not self.key:
            raise ValueError(f"The table {self.folder.path} has no key.")
        changes = df.selectExpr("*", "true AS _stays", f"{unless} AS _is_skipped")
        if delete is not None:
            changes = changes.unionByName(
                delete.select(self.key), allowMissingColumns=True
            )
        changes = materialise(changes)
        pending = changes.filter("_is_skipped IS NOT true")
        parts, n_keys = self.locate(pending, places)
        unchanged = anti_join_unique_keys(self.read(parts), pending, self.key, n_keys)
        upserts = pending.filter("_stays").select(self.schema.names)
        self._commit(UPSERT, unchanged.union(upserts), tag, parts or ())
        return changes.filter("_stays").drop("_stays", "_is_skipped")

    def compact(
        self,
        max_folders: int = 1,
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Rewrite the partitions that appends have fragmented across more than ``max_folders``."""
        if parts := [
            p for p, commits in self._current().items() if len(commits) > max_folders
        ]:
            self._commit(
                COMPACT,
                merge(self.read(parts)) if merge else self.read(parts),
                None,
                parts,
            )

    def superseded(self) -> list[str]:
        """List the folders that new readers no longer need. They can be deleted between jobs."""
        current = self._current()
        oldest_active = min(
            (commits[-1].number for commits in current.values()), default=0
        )
        unused = [self.folder / name for name in self.folder.names("annex-")]
        for commit in self._newest_first():
            if commit.number < oldest_active:
                unused.append(commit.folder)
            elif self._is_complete(commit):
                parts = self._parts_of[commit.number]
                old = (
                    p
                    for p in parts
                    if not current[p] or commit.number < current[p][-1].number
                )
                unused += [self._folder_of(commit, part) for part in old]
        active_state_path = self.annex().path
        return [folder.path for folder in unused if folder.path != active_state_path]

    def _commit(
        self,
        kind: str,
        df: DataFrame,
        tag: str | None,
        parts: Collection[str] = (),
        audit: Audit | None = None,
    ) -> Commit:
        """Write ``df`` as a commit that includes every partition in ``parts``, even if empty."""
        if tag and (existing_commit := self.last_tagged(re.escape(tag))):
            return existing_commit
        number = max((commit.number for commit in self._newest_first()), default=0) + 1
        name = f"commit={number:08d}-{kind}" + (f"-{tag}" if tag else "")
        if not _COMMIT_NAME.fullmatch(name):
            raise ValueError(
                f"A tag consists of letters, digits, '_', '.' and '-', not {tag!r}."
            )
        commit = Commit(number, kind, tag, self.folder / name)

        # Select first so that a missing column raises an error instead of being filled with nulls.
        df = df.select(self.schema.names).to(self.schema)
        partition_cols = []
        if self.partitioning:
            df = df.withColumn("part", expr(self.partitioning.home)).hint(
                "rebalance", "part"
            )
            partition_cols = ["part"]
        if self.order:
            df = df.sortWithinPartitions(*partition_cols, *self.order)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        writer.parquet(commit.folder.path, partitionBy=partition_cols or None)
        if parts:
            for empty_part in set(parts).difference(self._listed_parts(commit)):
                self._folder_of(commit, empty_part).create()
        if audit:
            audit(self._written(commit))
        commit.folder.mark_complete()
        log.info("Committed %s", commit.folder.path)
        if self.folder.spark.catalog.tableExists(f"global_temp.{self._view_name()}"):
            self.share()
        return commit

    def _look_for(
        self,
        keys: DataFrame,
        key: Sequence[str],
        filter_by_keys: Callable[..., DataFrame],
    ) -> DataFrame:
        if not self.exists():
            return self.read()
        parts, n_keys = self.locate(keys)
        df = self.read(parts)
        if n_keys <= SMALL_KEY_SET_THRESHOLD and self.order[:1] == key[:1]:
            df = df.filter(
                col(key[0]).isin({value for (value,) in keys[key[:1]].collect()})
            )
        return filter_by_keys(df, keys, key, n_keys)

    def _view_name(self) -> str:
        return f"table_{hashlib.sha256(self.folder.location().encode()).hexdigest()}"

    def _newest_first(self) -> list[Commit]:
        """List all commits, newest first, including incomplete ones."""
        matches = filter(
            None, map(_COMMIT_NAME.fullmatch, reversed(self.folder.names()))
        )
        return [
            Commit(int(m["number"]), m["kind"], m["tag"], self.folder / m[0])
            for m in matches
        ]

    def _is_complete(self, commit: Commit) -> bool:
        """Return whether ``commit`` is complete. If so it is immutable, so cache its partitions."""
        if commit.number not in self._parts_of and commit.folder.is_complete():
            self._parts_of[commit.number] = self._listed_parts(commit)
        return commit.number in self._parts_of

    def _listed_parts(self, commit: Commit) -> list[str]:
        names = commit.folder.names("part=") if self.partitioning else [""]
        return [name.removeprefix("part=") for name in names]

    def _current(self) -> dict[str, list[Commit]]:
        """Map each partition to its active commits, newest first: appends, then their base."""
        current = defaultdict(list)
        for commit in filter(self._is_complete, self._newest_first()):
            for part in self._parts_of[commit.number]:
                if not current[part] or current[part][-1].kind == APPEND:
                    current[part].append(commit)
            if commit.kind == REPLACE:
                break
        return current

    def _current_rows(self, parts: Collection[str] | None = None) -> DataFrame:
        # Prune partitions up front: Spark would only do so after listing their files.
        selected = {
            p: cs for p, cs in self._current().items() if parts is None or p in parts
        }
        df = self._scan(
            [self._folder_of(c, part) for part, cs in selected.items() for c in cs]
        )
        return (
            df.filter(col("part").isin(*parts)) if parts and self.partitioning else df
        )

    def _folder_of(self, commit: Commit, part: str) -> Folder:
        return commit.folder / f"part={part}" if self.partitioning else commit.folder

    def _written(self, commit: Commit) -> DataFrame:
        return self._own_columns(self._scan([commit.folder]))

    def _own_columns(self, df: DataFrame) -> DataFrame:
        col_exprs = self.partitioning.restated if self.partitioning else {}
        names = self.schema.names
        return df.selectExpr(
            *(f"{col_exprs[n]} AS {n}" if n in col_exprs else n for n in names)
        )

    def _scan(self, folders: Sequence[Folder]) -> DataFrame:
        spark = self.folder.spark
        schema = columns(self.schema, commit=STRING, part=STRING)
        if not folders:
            return empty_dataframe(spark, schema)
        # Cap file listing parallelism; Spark would otherwise launch one task per folder.
        tasks = spark.sparkContext.defaultParallelism
        with defaults(
            spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": tasks}
        ):
            reader = spark.read.schema(schema).option("basePath", self.folder.path)
            return reader.parquet(*(folder.path for folder in folders))
