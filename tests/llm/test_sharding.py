import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.functions import create_map, lit

from docketry.llm import queries
from docketry.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.llm import corpus
from tests.llm.corpus import documents


def assert_balanced_and_contiguous(rows, num_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert slots_by_shard.keys() <= set(range(num_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    counts = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert max(counts) - min(counts) <= 1


def get_ordered_doc_ids(rows):
    return [row.doc_id for row in sorted(rows, key=lambda row: (row.shard, row.slot))]


def test_every_permutation_is_equally_likely():
    rng = np.random.default_rng(0)
    counts = Counter(tuple(fisher_yates(3, rng)) for _ in range(12_000))
    assert len(counts) == 6 and all(1850 < count < 2150 for count in counts.values())


def test_shuffle_order_is_random_and_depends_only_on_seed(spark):
    docs = documents(spark, ["the same text"] * 1003)
    baseline, repartitioned, reseeded = (
        shuffle_into_shards(df, 8, seed, bucket_bytes=4096).collect()
        for df, seed in ((docs, 0), (docs.repartition(7), 0), (docs, 1))
    )
    assert_balanced_and_contiguous(baseline, 8)
    assert sorted(get_ordered_doc_ids(baseline)) == list(range(1003))
    assert (
        get_ordered_doc_ids(baseline)
        == get_ordered_doc_ids(repartitioned)
        != get_ordered_doc_ids(reseeded)
    )
    assert abs(np.corrcoef(get_ordered_doc_ids(baseline), range(1003))[0, 1]) < 0.1


def test_preserves_edge_case_rows_and_distributes_duplicates(spark, tmp_path):
    rows = [
        *map(str, range(2500)),
        *[(7, "repeated", "web")] * 2500,
        *corpus.make_edge_case_rows(),
    ]
    docs = corpus.with_conflicting_columns(documents(spark, rows), "SLOT")
    docs = docs.withColumn("tags", create_map(lit("id"), "doc_id"))
    sharded_df = shuffle_into_shards(docs, 5, bucket_bytes=16_384)
    written_rows = write_shards(sharded_df, str(tmp_path / "shards")).collect()
    assert_balanced_and_contiguous(written_rows, 5)
    corpus.assert_conflicting_columns_preserved(written_rows)
    assert Counter(row[:3] for row in written_rows) == Counter(
        row[:3] for row in docs.collect()
    )
    duplicates_per_shard = Counter(
        row.shard for row in written_rows if row.text == "repeated"
    )
    assert all(430 < duplicates_per_shard[shard] < 570 for shard in range(5))


def test_fewer_rows_than_shards_and_empty_input(spark, tmp_path):
    assert_balanced_and_contiguous(
        shuffle_into_shards(documents(spark, ["a", "b", "c"]), 8).collect(), 8
    )
    empty_df = shuffle_into_shards(documents(spark, []), 8)
    assert write_shards(empty_df, str(tmp_path / "shards")).collect() == []


def test_query_result_matches_written_shards(spark, data_dir, tmp_path):
    texts = corpus.load_sample_texts(data_dir / "sf0.01")
    output_dir = tmp_path / "shards"
    rows = queries.shuffled_shards(
        spark, str(data_dir / "sf0.01"), str(output_dir)
    ).collect()
    assert_balanced_and_contiguous(rows, 8)
    assert sorted(row[:3] for row in rows) == [
        (n, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for n, text in sorted(texts.items())
    ]
    stored_ids = (
        pq.read_table(output_dir / "shard=3").sort_by("slot")["doc_id"].to_pylist()
    )
    assert stored_ids == get_ordered_doc_ids(row for row in rows if row.shard == 3)
