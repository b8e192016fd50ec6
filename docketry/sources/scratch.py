"""Materialize intermediate tables on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Mapping, Sequence
from functools import cache
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from docketry.functions.expressions import alias_expressions
from docketry.sources.folder import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under ``spark.checkpoint.dir`` that is deleted on application exit."""
    return f"{_get_scratch_root(spark, _get_checkpoint_dir(spark))}/{prefix}-{uuid.uuid4().hex}"


def write_table(
    df: DataFrame, path: str | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as a new Parquet table, in scratch space by default, and read it back.

    This truncates the lineage, so downstream steps avoid recomputation and know the table's size.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "table")
    df.write.parquet(path, mode="errorifexists", partitionBy=list(partition_by))
    return spark.read.schema(df.schema).parquet(path)


def write_with_metrics(
    df: DataFrame,
    metrics: Mapping[str, str],
    path: str | None = None,
    partition_by: Sequence[str] = (),
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``write_table``, but also return aggregate metrics observed during the write."""
    observation = Observation()
    observed = df.observe(observation, *map(expr, alias_expressions(metrics)))
    return write_table(observed, path, partition_by), observation.get


def _get_checkpoint_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share")


@cache
def _get_scratch_root(spark: SparkSession, shared_folder: str) -> str:
    return Folder(spark, shared_folder).new_temporary_subfolder("docketry-")
