"""Shuffle rows into a seeded, uniformly random order and split them into equal-count shards.

The first pass partitions rows by a seeded hash into buckets that fit in memory. The second applies
a Fisher-Yates shuffle to each bucket. Concatenating the buckets gives a uniform permutation, and a
row's global position is computed from the sizes of the preceding buckets.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    floor,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from docketry.llm.columns import (
    row_fingerprint,
    text_or_empty,
    unwrap_columns,
    wrap_columns,
)
from docketry.llm.ordering import with_exclusive_prefix_sum
from docketry.llm.staging import Workspace

_ROW_BYTES = 64
_BUCKETS_PER_BLOCK = 4096
_COPIES_PER_TASK = 1024


def shuffle_into_shards(
    docs: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = 8 << 20
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, both numbered consecutively from 0.

    Shard row counts differ by at most one. The result depends only on the rows and the arguments,
    not on input partitioning or order. Nulls are treated as ordinary values, and duplicate texts
    or rows are shuffled independently of each other.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    workspace = Workspace(docs.sparkSession)
    keyed = wrap_columns(
        docs, key=row_fingerprint(docs), size=octet_length(text_or_empty()) + _ROW_BYTES
    )
    key_stats, metrics = workspace.measured(
        keyed.groupBy("key").agg(
            F.count("*").alias("copies"), F.sum("size").alias("size")
        ),
        rows="sum(copies)",
        size="sum(size)",
    )
    num_rows = metrics["rows"] or 0
    num_buckets = math.ceil((metrics["size"] or 1) / bucket_bytes)
    bucket = pmod(xxhash64(lit(seed), "key", "copy"), lit(num_buckets)).alias("bucket")

    records = keyed.select("row", "key", lit(0).cast("long").alias("copy"))
    keys = key_stats.filter("copies = 1").select(
        "key", lit(0).cast("long").alias("copy")
    )
    if num_rows > metrics["count"]:
        # Duplicate rows hash identically, so deduplicate them and regenerate each with a copy index.
        duplicate_keys = workspace.table(
            key_stats.filter("copies > 1").select("key", "copies")
        )
        deduplicated = (
            keyed.select("row", "key")
            .join(duplicate_keys, "key")
            .dropDuplicates(["key"])
        )
        records = records.join(duplicate_keys, "key", "left_anti").unionByName(
            _explode_copies(deduplicated)
        )
        keys = keys.unionByName(_explode_copies(duplicate_keys))

    block = floor(col("bucket") / _BUCKETS_PER_BLOCK)
    bucket_offsets = with_exclusive_prefix_sum(
        keys.groupBy(bucket).count(), col("count"), block, ["bucket"]
    )
    row = col("row").cast(docs.schema.toNullable())
    bucketed = records.select(row, "key.high", "key.low", "copy", bucket)
    shuffled = (
        bucketed.groupBy("bucket")
        .cogroup(bucket_offsets.groupBy("bucket"))
        .applyInArrow(
            lambda rows, bucket_stats: _shuffle_bucket(rows, bucket_stats, seed),
            bucketed.select("row", col("copy").alias("place")).schema.toNullable(),
        )
    )
    shard = _int_div(col("place") * shards, max(num_rows, 1))
    shard_offset = _int_div(shard * num_rows + shards - 1, shards)
    return unwrap_columns(
        shuffled, shard=shard.cast("int"), slot=col("place") - shard_offset
    )


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write Parquet to a new path, partitioned by shard with files sorted by slot, and read it back."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)


def fisher_yates(count: int, rng: np.random.Generator) -> list[int]:
    """Return a uniformly random permutation of ``range(count)``."""
    order = list(range(count))
    for i, j in enumerate(rng.integers(np.arange(count), count).tolist()):
        order[i], order[j] = order[j], order[i]
    return order


def _shuffle_bucket(rows: pa.Table, bucket_stats: pa.Table, seed: int) -> pa.Table:
    if bucket_stats["count"].to_pylist() != [len(rows)]:
        raise ValueError("the input changed between the two passes")
    bucket = bucket_stats["bucket"][0].as_py()
    offset = bucket_stats["before"][0].as_py()
    # Input order is not guaranteed, so sort first to keep task retries deterministic.
    sorted_indices = np.lexsort(
        [rows[name].to_numpy() for name in ("copy", "low", "high")]
    )
    order = sorted_indices[
        fisher_yates(len(rows), np.random.default_rng([seed % (1 << 64), bucket]))
    ]
    positions = pa.array(np.arange(offset, offset + len(rows)))
    return rows.select(["row"]).take(order).append_column("place", positions)


def _explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times with a ``copy`` index, spreading large counts across tasks."""
    last_index = col("copies") - 1
    chunk_starts = explode(sequence(lit(0), last_index, lit(_COPIES_PER_TASK)))
    copy_indices = sequence(
        "first", least(col("first") + _COPIES_PER_TASK - 1, last_index)
    )
    partitioned = df.withColumn("first", chunk_starts).repartition("key", "first")
    return partitioned.withColumn("copy", explode(copy_indices)).drop("first", "copies")


def _int_div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
