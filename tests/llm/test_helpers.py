import subprocess
import sys
from functools import partial
from itertools import accumulate
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from docketry.llm.batches import (
    chunk_by_bytes,
    from_binary,
    align_batches_to_groups,
    runs,
    to_binary,
)
from docketry.llm.columns import fingerprint
from docketry.llm.hashing import RangeHasher
from docketry.llm.ordering import (
    compute_balanced_ranges,
    to_sortable_hex,
    with_exclusive_prefix_sum,
)
from docketry.llm.secret_scan import find_secrets
from docketry.llm.staging import Workspace

GROUPS = [1, 1, 1, 1, 2, 3, 3, 4, 4, 4]
TABLE = pa.table({"group": GROUPS, "text": ["x" * (40 * n % 170) for n in range(10)]})


@pytest.mark.parametrize("batch_rows", [1, 3, 10])
def test_chunking_and_grouping_are_independent_of_batch_size(batch_rows):
    batches = TABLE.to_batches(batch_rows)
    assert [len(chunk) for chunk in chunk_by_bytes(batches, "text", 200)] == [
        3,
        2,
        3,
        2,
    ]
    group_sizes = {
        group: sum(map(len, slices)) for group, slices in runs(batches, "group")
    }
    assert group_sizes == {1: 4, 2: 1, 3: 2, 4: 3}
    groups_per_batch = [
        batch["group"].to_pylist()
        for batch in align_batches_to_groups(batches, "group")
    ]
    assert (
        sum(groups_per_batch, []) == GROUPS
        and sum(len(set(groups)) for groups in groups_per_batch) == 4
    )


def test_binary_encoding_round_trips_after_slicing():
    packed = to_binary(np.arange(6, dtype=np.uint64), np.array([0, 1, 1, 4, 6]))
    values, offsets = from_binary(packed[1:3], np.uint64)
    assert (values.tolist(), offsets.tolist()) == ([1, 2, 3], [0, 0, 3])


def test_range_hashes_match_iff_bytes_are_equal():
    data = np.random.default_rng(0).integers(0, 2, 500).astype(np.uint8)
    starts = np.arange(490)
    ends = starts + starts % 7
    hashes = RangeHasher()(data, starts, ends).tolist()
    byte_slices = [data[start:end].tobytes() for start, end in zip(starts, ends)]
    assert (
        len(set(hashes)) == len(set(byte_slices)) == len(set(zip(hashes, byte_slices)))
    )


def test_fingerprint_distinguishes_nulls_and_column_positions(spark):
    rows = [("a", None), (None, "a"), ("a", ""), ("", "a"), (None, None), ("", "")]
    fingerprints_df = spark.createDataFrame(rows, "x string, y string").select(
        fingerprint("x", "y")
    )
    assert fingerprints_df.distinct().count() == len(rows)


def test_ranges_are_balanced_by_weight_and_support_prefix_sums(spark):
    df = spark.range(-2000, 2000).withColumn("key", to_sortable_hex(col("id")))
    weight = when(col("id") < 0, 1).otherwise(9)
    ranges = compute_balanced_ranges(df, "key", weight, range_weight=5000)
    range_weights = df.groupBy(ranges.index("key")).agg(F.sum(weight)).collect()
    assert len(range_weights) == 4 and all(
        3000 < total < 7000 for _, total in range_weights
    )

    prefix_sums = (
        with_exclusive_prefix_sum(df, weight, ranges.index("key"), ["key"])
        .orderBy("id")
        .collect()
    )
    assert [row.before for row in prefix_sums] == [
        0,
        *accumulate([1] * 2000 + [9] * 1999),
    ]


def test_workspace_cleans_up_only_its_own_tables_and_restores_config(spark):
    original_codec = spark.conf.get("spark.sql.parquet.compression.codec")
    other_workspace_df = Workspace(spark).table(spark.range(3))
    with Workspace(spark) as workspace:
        files = [
            Path(urlparse(file).path)
            for file in workspace.table(other_workspace_df).inputFiles()
        ]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files) and other_workspace_df.count() == 3
    assert spark.conf.get("spark.sql.parquet.compression.codec") == original_codec


def test_pickled_task_runs_without_package_installed():
    pickled_task = cloudpickle.dumps(partial(find_secrets, "ab" * 12))
    script = "import pickle, sys; sys.modules['docketry'] = None; print(pickle.load(sys.stdin.buffer)())"
    assert b"kind='hex'" in subprocess.check_output(
        [sys.executable, "-c", script], input=pickled_task
    )
