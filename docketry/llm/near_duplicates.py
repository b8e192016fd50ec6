"""Near-duplicate document clustering using weighted MinHash LSH over TF-IDF shingles.

Exact duplicates are removed first. Texts that share an LSH band are candidate pairs, a pair becomes
an edge if its weighted Jaccard similarity meets the threshold, and each connected component of the
resulting graph is a cluster.

Candidate pairs within a bucket are never enumerated. Members are compared with a single pivot,
which resolves most buckets. Only unmatched members (those still outside the pivot's cluster) are
compared with other members, in tiles of bounded size, and only where their weights allow a match.
The resulting clusters are the same as if every candidate pair had been verified.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    ceil,
    col,
    explode,
    expr,
    floor,
    isnull,
    lit,
    log,
    make_valid_utf8,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from docketry.llm.batches import from_binary, runs
from docketry.llm.columns import (
    fingerprint,
    row_fingerprint,
    text_or_empty,
    unwrap_columns,
    wrap_columns,
)
from docketry.llm.components import connected_components, relabel
from docketry.llm.shingles import Shingler, find_shared_shingles, unpack_tally
from docketry.llm.staging import Workspace, deduplicate_with_ids, stage
from docketry.llm.weighted_minhash import compute_band_keys, compute_weighted_minhash
from docketry.operators.combine import skew_join, union_all, top_per_key

# A block holds at most 2 ** _BLOCK_BITS bytes of text, or a single oversized text.
_BLOCK_BITS = 23

# Target number of shingles per tile, and the minimum load assigned to each text.
_TILE_SHINGLES, _LEAST_SHINGLES = 1 << 17, 1 << 9

# Multi-tile buckets are split into weight bins ("grade"); weights in a bin are within this ratio.
_GRADE_RATIO = 1.02

# Weights are stored as floats; a similarity of exactly the threshold must not round below it.
_ROUNDING_TOLERANCE = 1e-6

_SKETCH_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "shared": pa.float64(),
        "weight": pa.float64(),
        "reach": pa.float64(),
        "load": pa.int64(),
        "bands": pa.list_(pa.int64()),
        "hashes": pa.binary(),
        "weights": pa.binary(),
    }
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, a pair exactly at the threshold shares a band with 99.96% probability.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 20
    band_samples: int = 5


def compute_shingle_weights(
    term_freq: np.ndarray, doc_freq: np.ndarray, num_texts: int
) -> np.ndarray:
    """Compute TF-IDF shingle weights for a corpus of ``num_texts`` texts.

    The IDF is scaled to between 1 and 2. Without scaling, a heavily duplicated text would have
    negligible weight relative to each copy's few edits, and the largest clusters would be missed.
    """
    return (1 + np.log(term_freq)) * (
        1 + np.log((num_texts + 1) / doc_freq) / math.log(num_texts + 1)
    )


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``class_id`` (the minimum id in the row's cluster) and ``class_size`` to every row.

    Words are compared in lowercase. A text shorter than one shingle matches only texts with the
    same words, and all texts without words, including nulls, form one cluster. Duplicate rows count
    as copies. ``class_id`` is null only if all ids in the cluster are null, and two clusters can
    share it only if different texts share an id. Invalid UTF-8 bytes are read as U+FFFD.
    """
    keyed = wrap_columns(docs, key=fingerprint(text_or_empty()))
    clustered = keyed.join(_compute_clusters(docs, similarity), "key")
    return unwrap_columns(
        clustered, class_id=col("class_id"), class_size=col("class_size")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per cluster, choosing the minimum id with a deterministic tiebreak."""
    representatives = _compute_clusters(docs, similarity).where("leads")
    keys_to_keep = representatives.select(
        struct("key", col("class_id").alias("doc_id")).alias("identity")
    )
    # Matching the key types on both sides lets the window and the join share one shuffle.
    join_key = struct(fingerprint(text_or_empty()), "doc_id").cast(
        keys_to_keep.schema[0].dataType
    )
    keyed = wrap_columns(docs, identity=join_key, tie=row_fingerprint(docs))
    return unwrap_columns(
        top_per_key(keyed, ["identity"], "tie", 1).join(
            keys_to_keep, "identity", "left_semi"
        )
    )


def _compute_clusters(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each distinct text's key, cluster id and size, and representative flag (``leads``)."""
    df = docs.select("doc_id", text_or_empty().alias("text"))
    with Workspace(docs.sparkSession) as work:
        texts, corpus_stats = work.measured(
            deduplicate_with_ids(df, "text", first_id="min(doc_id)"),
            size="sum(octet_length(text))",
        )
        sketches = _build_sketches(
            work, texts, corpus_stats["count"], corpus_stats["size"] or 0, similarity
        )
        members = work.table(_get_bucket_members(sketches))
        find_edges = partial(_find_verified_edges, sketches, similarity.threshold)

        pivot_labels = connected_components(
            work, find_edges(_build_pivot_tiles(members))
        )
        remaining_labels = connected_components(
            work, find_edges(_stray_tiles(work, members, pivot_labels))
        )

        labelled = texts.select(
            "key", "copies", "first_id", col("node").alias("component")
        )
        for labels in (pivot_labels, remaining_labels):
            labelled = relabel(labelled, "component", labels)
        labelled = work.table(labelled)
        sort_key = struct(isnull("first_id").alias("nameless"), "first_id", "key")
        representatives = labelled.groupBy("component").agg(
            F.min(sort_key).alias("leader"), F.sum("copies").alias("class_size")
        )
        return stage(
            skew_join(labelled, representatives, ["component"]).selectExpr(
                "key",
                "leader.first_id AS class_id",
                "class_size",
                "key = leader.key AS leads",
            )
        )


def _build_sketches(
    work: Workspace,
    texts: DataFrame,
    count: int,
    size: int,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Compute weighted shingles and band keys for every text that could have a near duplicate."""
    shingler = Shingler(similarity.shingle_words)
    blocks = texts.select(
        "node", make_valid_utf8("text").alias("text"), _block().alias("block")
    )
    shared_shingles = work.table(find_shared_shingles(blocks, shingler, size))
    return work.table(
        blocks.groupBy("block")
        .cogroup(shared_shingles.groupBy("block"))
        .applyInArrow(
            lambda block, shared_counts: _sketch_block(
                block, shared_counts, shingler, count, similarity
            ),
            from_arrow_schema(_SKETCH_SCHEMA),
        )
    )


def _block() -> Column:
    """Assign adjacent nodes to size-bounded blocks, rounding text lengths up to a power of 2."""
    size_bits = (
        f"int(least(greatest(ceil(log2(octet_length(text))), 8), {_BLOCK_BITS}))"
    )
    return expr(f"xxhash64({size_bits}, shiftright(node, {_BLOCK_BITS} - {size_bits}))")


def _sketch_block(
    block: pa.Table,
    shared_counts: pa.Table,
    shingler: Shingler,
    num_texts: int,
    similarity: SimilarityConfig,
) -> pa.Table:
    if not len(shared_counts):
        return _SKETCH_SCHEMA.empty_table()
    shingles = shingler(block.to_batches())
    hashes = shingles.hashes
    offsets = shingles.offsets
    doc_freq = unpack_tally(pa.concat_batches(shared_counts.to_batches())).find(hashes)
    weights = compute_shingle_weights(shingles.counts, doc_freq, num_texts)

    # A text's overlap with any other is bounded by the total weight of its shared shingles. This
    # prunes most texts and gives the rest an upper bound on the weight of a match ("reach").
    sum_per_text = partial(np.add.reduceat, indices=offsets[:-1])
    total_weight = sum_per_text(weights)
    shared_weight = sum_per_text(weights * (doc_freq > 1))
    threshold = similarity.threshold - _ROUNDING_TOLERANCE
    max_match_weight = shared_weight / threshold + shared_weight - total_weight
    sketches = []
    for row in np.flatnonzero(shared_weight >= threshold * total_weight).tolist():
        row_slice = slice(offsets[row], offsets[row + 1])
        num_samples = similarity.bands * similarity.band_samples
        signature = compute_weighted_minhash(
            hashes[row_slice], weights[row_slice], num_samples
        )
        sketches.append(
            {
                "node": block["node"][row].as_py(),
                "shared": shared_weight[row] / total_weight[row],
                "weight": total_weight[row],
                "reach": max_match_weight[row],
                "load": max(row_slice.stop - row_slice.start, _LEAST_SHINGLES),
                "bands": compute_band_keys(signature, similarity.bands),
                "hashes": hashes[row_slice].tobytes(),
                "weights": weights[row_slice].astype(np.float32).tobytes(),
            }
        )
    return pa.Table.from_pylist(sketches, _SKETCH_SCHEMA)


def _get_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return the members of non-singleton LSH buckets, deduplicating identical buckets.

    The pivot is the member with the lowest share of unique content, the most likely original.
    """
    member_cols = ["node", "weight", "reach", "load"]
    banded = sketches.select(*member_cols, "shared", explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(
        bit_xor(xxhash64("node")).alias("bucket"),
        F.count("*").alias("size"),
        max_by("node", struct("shared", "node")).alias("pivot"),
        _tile_count(col("load")).alias("tiles"),
    )
    members = skew_join(banded, buckets.where("size > 1"), ["band"])
    return members.select("bucket", "size", "pivot", "tiles", *member_cols).distinct()


def _build_pivot_tiles(members: DataFrame) -> DataFrame:
    """Split the members of each pivot's buckets into tiles, replicating the pivot to every tile."""
    pairs = members.where("node != pivot").select("pivot", "node", "load").distinct()
    tile_counts = pairs.groupBy("pivot").agg(_tile_count(col("load")).alias("tiles"))
    assignments = skew_join(pairs, tile_counts, ["pivot"]).select(
        xxhash64("pivot", _tile_id("tiles")).alias("tile"),
        expr("stack(2, pivot, true, node, false)").alias("node", "probes"),
    )
    return assignments.distinct().withColumn("component", col("node"))


def _stray_tiles(work: Workspace, members: DataFrame, labels: DataFrame) -> DataFrame:
    """Pair each tile of a weight bin with each tile of the unmatched members that could match it."""
    non_pivots = members.where("size > 2 AND node != pivot").withColumn(
        "component", col("node")
    )
    weight_bin = when(col("tiles") > 1, floor(log(_GRADE_RATIO, "weight")))
    labelled = work.table(
        relabel(relabel(non_pivots, "component", labels), "pivot", labels)
        .withColumn("grade", xxhash64("bucket", weight_bin))
        .drop("tiles")
    )
    bin_stats = labelled.groupBy("bucket", "grade").agg(
        F.min("weight").alias("lightest"),
        F.min("component").alias("first"),
        F.max("component").alias("last"),
        _tile_count(col("load")).alias("tiles"),
    )
    unmatched = work.table(
        skew_join(
            labelled.where("component != pivot").drop("grade"), bin_stats, ["bucket"]
        )
        .where("lightest <= reach AND (component != first OR component != last)")
        .select("grade", "tiles", "node", "component", "load")
    )
    tile_counts = unmatched.groupBy("grade", "tiles").agg(
        _tile_count(col("load")).alias("stray_tiles")
    )

    def explode_tile_ids(tile_count_col: str) -> Column:
        return explode(sequence(lit(0), col(tile_count_col) - 1))

    probes = skew_join(unmatched.drop("tiles"), tile_counts, ["grade"]).withColumns(
        {
            "across": _tile_id("stray_tiles"),
            "down": explode_tile_ids("tiles"),
            "probes": lit(True),
        }
    )
    candidates = skew_join(labelled, tile_counts, ["grade"]).withColumns(
        {
            "across": explode_tile_ids("stray_tiles"),
            "down": _tile_id("tiles"),
            "probes": lit(False),
        }
    )
    tile = xxhash64("grade", "across", "down").alias("tile")
    grouped = union_all([probes, candidates]).groupBy(tile, "node", "component")
    return grouped.agg(bool_or("probes").alias("probes"))


def _tile_count(load: Column) -> Column:
    return ceil(F.sum(load) / _TILE_SHINGLES)


def _tile_id(tile_count_col: str) -> Column:
    return pmod(xxhash64("node"), tile_count_col)


def _find_verified_edges(
    sketches: DataFrame, threshold: float, placed: DataFrame
) -> DataFrame:
    """Return edges between matching components; each tile yields fewer edges than it has members."""
    return (
        placed.join(sketches.select("node", "hashes", "weights"), "node")
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(partial(_link_tiles, threshold), "a long, b long")
    )


def _link_tiles(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tiles = (
        pa.concat_batches(list(tile_batches))
        for _, tile_batches in runs(batches, "tile")
    )
    edges = (edge for tile in tiles for edge in _link_tile(tile, threshold))
    endpoints = np.fromiter(edges, np.dtype((np.int64, 2)))
    yield pa.record_batch({"a": endpoints[:, 0], "b": endpoints[:, 1]})


def _link_tile(tile: pa.RecordBatch, threshold: float) -> Iterator[tuple[int, int]]:
    """Compare each probe with all members in one vectorised pass, using a tile-local vocabulary."""
    hashes, offsets = from_binary(tile["hashes"], np.uint64)
    weights = from_binary(tile["weights"], np.float32)[0].astype(np.float64)
    vocabulary, shingle_ids = np.unique(hashes, return_inverse=True)
    totals = np.add.reduceat(weights, offsets[:-1])
    components = tile["component"].to_numpy().copy()
    for probe in np.flatnonzero(tile["probes"].to_numpy(zero_copy_only=False)):
        probe_slice = slice(offsets[probe], offsets[probe + 1])
        probe_vector = np.zeros(len(vocabulary))
        probe_vector[shingle_ids[probe_slice]] = weights[probe_slice]
        overlap = np.add.reduceat(
            np.minimum(probe_vector[shingle_ids], weights), offsets[:-1]
        )
        is_similar = overlap >= (threshold - _ROUNDING_TOLERANCE) * (
            totals + totals[probe] - overlap
        )
        for other in set(components[is_similar].tolist()) - {components[probe]}:
            yield components[probe], other
            components[components == other] = components[probe]
