"""Parquet-backed state tables with atomic multi-table commits.

A load must never expose a fact table without its log row. Data files are therefore immutable,
and a transaction ends by creating the next numbered *commit*: a small manifest with the schema
and data files of every table. Readers use the latest commit, so a job that fails before
committing has no visible effect. Updates rewrite only the files that contain affected rows.

A store supports one writer at a time. A concurrent writer fails on a commit number conflict.
"""

import json
import re
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from docketry.functions.expressions import holds, alias_expressions
from docketry.operators.constraints import (
    ConstraintError,
    Table,
    find_duplicate_keys,
    require_no_violations,
)
from docketry.session import run_concurrently
from docketry.sources.folder import Folder
from docketry.sources.schemas import to_ddl
from docketry.sources.scratch import new_scratch_path, write_with_metrics

# Maps each stream to the ID of its last applied batch.
StreamProgress = Mapping[str, int]

_Transform = Callable[[DataFrame], DataFrame]

_CLUSTER_COLUMN = "grupo"
_PARTITION_PATTERN = re.compile(rf"/{_CLUSTER_COLUMN}=([\d-]+)/")


class Snapshot:
    """A view of a store's tables and stream progress as of a single commit."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._number = _find_latest_commit(self._folder)
        commit = self._read_commit(self._number)
        self._files: dict[str, list[str]] = commit.get("files", {})
        self.schemas: dict[str, str] = commit.get("schemas", {})
        self.progress: dict[str, int] = commit.get("progress", {})

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table, or at least the given partitions. An unwritten table reads as empty."""
        return self._scan(table, self._files_of(table, partitions))

    def partitions(self, table: Table) -> set[str]:
        """Return the non-null partitions that contain rows, without running a Spark job."""
        return set(map(_parse_partition, self._files_of(table))) - {None}

    def is_empty(self, table: Table) -> bool:
        """Return whether the table is empty, without running a Spark job."""
        return not self._files.get(table.name)

    def count(self, table: Table) -> int:
        """Return the row count, which Parquet stores in its file footers."""
        return 0 if self.is_empty(table) else self.read(table).count()

    def skip_lost_files(self, table: Table) -> int:
        """Exclude a table's missing files from this snapshot and return how many are missing."""
        listed_files = self._files_of(table)
        self._files[table.name] = list(filter(self._folder.exists, listed_files))
        return len(listed_files) - len(self._files[table.name])

    def expired_files(self, readers_since: datetime) -> list[str]:
        """List the data files that can be deleted if no reader started before ``readers_since``.

        Only files referenced by older commits are listed, never those of an active writer.
        """
        retained, candidates, in_use = set(), set(), True
        for version in range(self._number, 0, -1):
            (retained if in_use else candidates).update(
                *self._read_commit(version)["files"].values()
            )
            committed_ms, _ = Folder(
                self.spark, self._folder / _commit_path(version)
            ).stamp()
            in_use &= committed_ms > readers_since.timestamp() * 1000
        return [
            self._folder / file
            for file in sorted(candidates - retained)
            if self._folder.exists(file)
        ]

    def _read_commit(self, version: int) -> dict[str, Any]:
        return (
            json.loads(self._folder.read_text(_commit_path(version))) if version else {}
        )

    def _files_of(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> list[str]:
        files = self._files.get(table.name, [])
        if partitions is None:
            return files
        selected_partitions = {*partitions, None}
        return [file for file in files if _parse_partition(file) in selected_partitions]

    def _scan(self, table: Table, files: Sequence[str]) -> DataFrame:
        if not files:
            null_exprs = (
                f"CAST(NULL AS {dtype}) AS {name}"
                for name, dtype in table.columns.items()
            )
            return self.spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")
        paths = [self._folder / file for file in files]
        return self.spark.read.schema(to_ddl(table.columns)).parquet(*paths)


class Transaction(Snapshot):
    """Changes visible to this transaction's ``read`` immediately, and to others after commit.

    Different tables may be modified from different threads.
    """

    def stage(
        self, rows: DataFrame, /, **metric_exprs: str
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Stage rows via ``write_with_metrics``; the files are removed when the transaction ends."""
        subfolder = self._folder.new_subfolder("data/staged/")
        return write_with_metrics(rows, metric_exprs, self._folder / subfolder)

    def create(self, table: Table) -> None:
        """Register a table and its schema, preserving any existing rows."""
        self.schemas[table.name] = to_ddl(table.columns)
        self._files.setdefault(table.name, [])

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append rows and return them as written. The caller must ensure their keys are new."""
        new_files, _ = self._write(table, rows)
        self._swap(table, [], new_files)
        return self._scan(table, new_files)

    def clear(self, table: Table) -> None:
        """Remove all rows."""
        self._files[table.name] = []

    def upsert(
        self,
        table: Table,
        rows: DataFrame,
        on_match: Mapping[str, str] | None = None,
        *,
        staged: bool = False,
    ) -> None:
        """Insert rows, replacing any existing row with the same key.

        ``on_match`` overrides individual columns of matched rows with expressions over ``old``
        and ``new``. Duplicate keys and constraint violations are rejected. Rows marked as
        ``staged`` are cheap to re-read, so they are written to the table only once.
        """
        leading_key = table.key[0]
        metric_exprs = {
            "_lowest": f"min({leading_key})",
            "_highest": f"max({leading_key})",
        }
        if table.partitioned and not table.rows_move:
            metric_exprs["_partitions"] = table.partitions
        if staged:
            batch_df, new_files = table.conform(rows), None
            metrics = (
                batch_df.selectExpr(
                    "count(*) AS _rows", *alias_expressions(metric_exprs)
                )
                .first()
                .asDict()
            )
        else:
            new_files, metrics = self._write(table, rows, **metric_exprs)
            batch_df = self._scan(table, new_files)
        if not metrics["_rows"]:
            return

        def filter_matching_rows(target_df: DataFrame) -> DataFrame:
            # IDs mostly increase over time, so a range filter skips old files via Parquet statistics.
            in_key_range = col(leading_key).between(
                metrics["_lowest"], metrics["_highest"]
            )
            return target_df.filter(in_key_range).join(
                batch_df, list(table.key), "left_semi"
            )

        _, affected_files = run_concurrently(
            self.spark,
            lambda: require_no_violations(
                find_duplicate_keys(batch_df, table.key), f"{table.name}: repeated keys"
            ),
            lambda: self._files_holding(
                table, filter_matching_rows, metrics.get("_partitions")
            ),
        )
        if affected_files:
            batch_df = _merge(
                table, self._scan(table, affected_files), batch_df, on_match or {}
            )
        if affected_files or staged:
            new_files, _ = self._write(table, batch_df)
        self._swap(table, affected_files, new_files)

    def delete(self, table: Table, condition: str) -> None:
        """Delete the rows for which ``condition`` is true."""
        affected_files = self._files_holding(table, lambda df: df.filter(condition))
        self._rewrite(
            table, affected_files, lambda df: df.filter(f"NOT {holds(condition)}")
        )

    def delete_matching(self, table: Table, keys_df: DataFrame) -> None:
        """Delete the rows that match a row of ``keys_df`` on all of its columns."""
        join_keys = keys_df.columns
        affected_files = self._files_holding(
            table, lambda df: df.join(keys_df, join_keys, "left_semi")
        )
        self._rewrite(
            table, affected_files, lambda df: df.join(keys_df, join_keys, "left_anti")
        )

    def compact(self, table: Table) -> None:
        """Rewrite a table to compact the small files left by incremental writes."""
        self._rewrite(
            table, self._files.get(table.name, []), lambda rows: rows.hint("rebalance")
        )

    def commit(self) -> None:
        """Atomically publish all changes to readers."""
        commit = {
            "schemas": self.schemas,
            "files": self._files,
            "progress": self.progress,
        }
        self._folder.create_text(_commit_path(self._number + 1), json.dumps(commit))
        referenced_folders = {
            "/".join(file.split("/")[:3])
            for files in self._files.values()
            for file in files
        }
        self._folder.remove_new_subfolders(keep=frozenset(referenced_folders))

    def abandon(self) -> None:
        """Roll back by deleting the files this transaction wrote."""
        self._folder.remove_new_subfolders()

    def _write(
        self, table: Table, rows: DataFrame, **metric_exprs: str
    ) -> tuple[list[str], dict[str, Any]]:
        """Write uncommitted files, checking constraints and collecting metrics in the same pass."""
        rows = table.conform(rows)
        if table.cluster_by:
            rows = rows.selectExpr("*", f"{table.cluster_by} AS {_CLUSTER_COLUMN}")
            rows = rows.hint("rebalance", _CLUSTER_COLUMN)
        partition_columns = [_CLUSTER_COLUMN] if table.partitioned else []
        subfolder = self._folder.new_subfolder(f"data/{table.name}/")
        metric_exprs = {"_rows": "count(*)", **table.breach_counts, **metric_exprs}
        written_df, metrics = write_with_metrics(
            rows.select(*table.columns, *partition_columns),
            metric_exprs,
            self._folder / subfolder,
            partition_columns,
        )
        if violations := {
            name: metrics[name] for name in table.breaches if metrics[name]
        }:
            raise ConstraintError(
                f"{table.name}: rows per broken constraint: {violations}"
            )
        paths = map(unquote, written_df.inputFiles() if metrics["_rows"] else [])
        return [path[path.rindex(subfolder) :] for path in paths], metrics

    def _files_holding(
        self,
        table: Table,
        row_filter: _Transform,
        partitions: Collection[str] | None = None,
    ) -> list[str]:
        """Return the files containing at least one row selected by ``row_filter``."""
        if not (files := self._files_of(table, partitions)):
            return []
        matched_df = row_filter(
            self._scan(table, files).selectExpr("*", "_metadata.file_path AS _file")
        )
        paths = (
            unquote(path)
            for (path,) in matched_df.selectExpr("_file").distinct().collect()
        )
        return sorted(path[path.rindex(f"data/{table.name}/") :] for path in paths)

    def _rewrite(
        self, table: Table, files: Sequence[str], transform: _Transform
    ) -> None:
        if files:
            self._swap(
                table, files, self._write(table, transform(self._scan(table, files)))[0]
            )

    def _swap(
        self, table: Table, removed_files: Sequence[str], added_files: Sequence[str]
    ) -> None:
        self.create(table)
        self._files[table.name] = sorted(
            {*self._files[table.name], *added_files} - {*removed_files}
        )


class Store:
    """State tables stored in one folder; defaults to a new folder in scratch space."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = path or new_scratch_path(spark, "store")

    @classmethod
    def new(cls, spark: SparkSession, path: str | None = None) -> "Store":
        """Create a store for building initial state. Raise if the folder is not empty."""
        if path and Folder(spark, path).names():
            raise FileExistsError(
                f"{path} is not empty, and this job needs a new store"
            )
        return cls(spark, path)

    @classmethod
    def existing(cls, spark: SparkSession, path: str) -> "Store":
        """Open a store for reporting. Raise if absent, so a wrong path does not read as empty."""
        if not _find_latest_commit(Folder(spark, path)):
            raise FileNotFoundError(f"there is no store in {path}")
        return cls(spark, path)

    def snapshot(self) -> Snapshot:
        """Return a consistent view of all tables, isolated from later commits."""
        return Snapshot(self.spark, self.path)

    def read(self, table: Table) -> DataFrame:
        """Read a table as of the latest commit."""
        return self.snapshot().read(table)

    @contextmanager
    def transaction(
        self, progress: StreamProgress | None = None
    ) -> Iterator[Transaction]:
        """Commit the block's changes and ``progress`` on success; roll back if it raises."""
        txn = Transaction(self.spark, self.path)
        try:
            yield txn
        except BaseException:
            txn.abandon()
            raise
        txn.progress.update(progress or {})
        txn.commit()


def _commit_path(version: int) -> str:
    return f"commits/{version:010d}.json"


def _parse_partition(file: str) -> str | None:
    match = _PARTITION_PATTERN.search(file)
    return match and match[1]


def _find_latest_commit(folder: Folder) -> int:
    """Use exponential search to avoid a full listing; commits are numbered from 1 without gaps."""
    version, step = 0, 1
    while step:
        if folder.exists(_commit_path(version + step)):
            version, step = version + step, step * 2
        else:
            step //= 2
    return version


def _merge(
    table: Table, old_df: DataFrame, new_df: DataFrame, on_match: Mapping[str, str]
) -> DataFrame:
    """Merge by key. Only the key marks a side as present, so new nulls overwrite old values."""
    leading_key = table.key[0]
    join_condition = expr(
        " AND ".join(f"old.{name} = new.{name}" for name in table.key)
    )
    joined_df = old_df.alias("old").join(new_df.alias("new"), join_condition, "full")
    return joined_df.selectExpr(
        *(
            f"CASE WHEN new.{leading_key} IS NULL THEN old.{name} WHEN old.{leading_key} IS NULL THEN new.{name} "
            f"ELSE {on_match.get(name, f'new.{name}')} END AS {name}"
            for name in table.columns
        )
    )
