"""Read source tables as streams and apply each micro-batch to a store exactly once."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from docketry.operators.combine import aggregate, union_all
from docketry.sources import schemas
from docketry.sources.folder import Folder
from docketry.sources.scratch import write_with_metrics
from docketry.sources.store import StreamProgress, Store
from docketry.sources.tables import (
    SourceError,
    enforce_schema,
    open_sources,
    table_folder,
)

# Split a backlog into about _BACKLOG_BATCHES micro-batches, or more if they would exceed
# _MAX_FILES_PER_BATCH, so that little work is lost if the query is interrupted.
_BACKLOG_BATCHES = 3
_MAX_FILES_PER_BATCH = 10_000


def read_stream(
    spark: SparkSession, table: str, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files landing in ``folder`` as a stream with the source table's schema.

    Raises ``SourceError`` if the existing files do not match that schema.
    """
    if not _read_landed_files(spark, table, folder).isEmpty():
        enforce_schema(table, spark.read.parquet(folder, recursiveFileLookup=True))
    return (
        spark.readStream.schema(schemas.to_ddl(schemas.TABLE_SCHEMAS[table]))
        .option("maxFilesPerTrigger", files_per_batch or _MAX_FILES_PER_BATCH)
        # By default, Spark skips files more than a week older than the newest file.
        .option("maxFileAge", "36500d")
        .parquet(folder, recursiveFileLookup=True)
    )


def read_table_stream(location: str, table: str, store: Store) -> DataFrame:
    """Read a source table as a stream for ingestion into ``store``.

    Spark's file source only streams directories. Single-file and catalog tables are extracted
    incrementally instead: each call copies the table's new rows into the store. The stream is
    append-only, so ``SourceError`` is raised if previously extracted rows were updated or deleted.
    """
    spark = store.spark
    folder = table_folder(spark, location, table) or _extract_incremental(
        location, table, store
    )
    file_count = len(_read_landed_files(spark, table, folder).inputFiles())
    files_per_batch = min(
        math.ceil(file_count / _BACKLOG_BATCHES), _MAX_FILES_PER_BATCH
    )
    return read_stream(spark, table, folder, files_per_batch)


def start(
    rows: DataFrame,
    store: Store,
    name: str,
    apply: Callable[[DataFrame, StreamProgress], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls ``apply(batch_df, progress)`` for each micro-batch.

    The query processes the available data and stops, unless given a trigger interval such as
    ``every="1 minute"``. It checkpoints to the store under ``name`` and resumes from there on
    restart, when Spark may replay the last batch. ``apply`` must commit ``progress``, which holds
    the batch ID, together with its changes so that a replayed batch is skipped.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.snapshot().progress.get(name, -1):
            apply(batch_df, {name: batch_id})

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        rows.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{store.path}/streams/{name}")
        .trigger(**trigger)
        .start()
    )


def _read_landed_files(spark: SparkSession, table: str, folder: str) -> DataFrame:
    reader = spark.read.schema(schemas.to_ddl(schemas.TABLE_SCHEMAS[table]))
    return reader.parquet(folder, recursiveFileLookup=True)


def _extract_incremental(location: str, table: str, store: Store) -> str:
    extracts_dir = Folder(store.spark, f"{store.path}/extracts")
    source_df = open_sources(store.spark, location)[table]
    if extracts_dir.exists(table):
        source_df = _get_undelivered_rows(
            table,
            source_df,
            _read_landed_files(store.spark, table, extracts_dir / table),
        )
    row_count = source_df.count()
    if row_count or not extracts_dir.exists(table):
        writer = source_df.write.option(
            "maxRecordsPerFile", math.ceil(row_count / _BACKLOG_BATCHES)
        )
        writer.parquet(extracts_dir / table, mode="append")
    return extracts_dir / table


def _get_undelivered_rows(
    table: str, rows: DataFrame, delivered_df: DataFrame
) -> DataFrame:
    """Return the rows not yet delivered, preserving duplicates as ``EXCEPT ALL`` does."""
    signed_dfs = [
        rows.selectExpr("*", "1 AS _sign"),
        delivered_df.selectExpr("*", "-1 AS _sign"),
    ]
    net_counts_df = aggregate(
        union_all(signed_dfs), rows.columns, _more="sum(_sign)"
    ).filter("_more != 0")
    diff_df, metrics = write_with_metrics(
        net_counts_df, {"gone": "count_if(_more < 0)"}
    )
    if metrics["gone"]:
        raise SourceError(
            f"{metrics['gone']} rows of {table} were changed or removed after they were streamed; "
            "stream it into a new store"
        )
    return diff_df.selectExpr("*", "explode(sequence(1, _more))").select(*rows.columns)
