"""Exact top-k maximum inner product search.

Queries are partitioned into blocks and the corpus into shards, both of bounded size. Each
(block, shard) pair is one unit of work, which runs a tiled matrix multiplication and keeps only
the top candidates of each tile. The per-shard top-k lists are then merged by tree aggregation, so
no task sees more than a few lists per query, regardless of the number of shards.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    forall,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
)

from docketry.llm.batches import enumerate_counts
from docketry.llm.columns import fingerprint
from docketry.llm.staging import Workspace

_QUERY_TILE, _CORPUS_TILE = 256, 2048
_MERGE_FAN_IN = 16
_MAX_INT64 = (1 << 63) - 1


def top_k_search(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    scale: int = 256,
    shard_numbers: int = 1 << 22,
) -> DataFrame:
    """Return the top ``k`` corpus rows per query row as query_id, rank (1-based), vec_id and score.

    Both inputs have ``vec_id`` and ``embedding``. Each component x is quantized to
    floor(scale * x), so scores are integers and independent of summation order. Scores that
    overflow a long are clamped. Ties are broken by ascending id, nulls last. A query's self-match
    (same id and vector) is excluded, but duplicates of that row can still match.

    Null vectors and vectors with a null or non-finite component are dropped. Shorter vectors are
    zero-padded. Duplicate query rows each get their own results. ``shard_numbers`` is the
    approximate maximum number of components per block or shard; larger values shuffle less data.
    """
    workspace = Workspace(corpus.sparkSession)
    query_blocks, num_blocks = _partition_vectors(
        workspace, queries, "block", shard_numbers, 1
    )
    parallelism = corpus.sparkSession.sparkContext.defaultParallelism
    corpus_shards, num_shards = _partition_vectors(
        workspace,
        corpus,
        "shard",
        shard_numbers,
        math.ceil(2 * parallelism / num_blocks),
    )

    # Fetch k + 1 candidates, since one of them may be the query's self-match.
    candidates = (
        query_blocks.withColumn("shard", _explode_partition_ids(num_shards))
        .groupBy("block", "shard")
        .cogroup(
            corpus_shards.withColumn(
                "block", _explode_partition_ids(num_blocks)
            ).groupBy("block", "shard")
        )
        .applyInArrow(
            lambda block, shard: _search_shard(block, shard, k + 1, scale),
            "query struct<high: long, low: long>, shard int, vec_id long, score long, rows long",
        )
    )
    hit = struct(
        (-col("score")).alias("loss"), isnull("vec_id").alias("last"), "vec_id"
    )
    repeat_count = least("rows", lit(k)).cast("int")
    hit_lists = candidates.select(
        "query", "shard", array_repeat(hit, repeat_count).alias("best")
    )
    merged_top_k = F.slice(sort_array(flatten(collect_list("best"))), 1, k).alias(
        "best"
    )
    while True:
        parent_shard = floor(col("shard") / _MERGE_FAN_IN).alias("shard")
        hit_lists = hit_lists.groupBy("query", parent_shard).agg(merged_top_k)
        num_shards = math.ceil(num_shards / _MERGE_FAN_IN)
        if num_shards == 1:
            break

    query_keys = _filter_valid_vectors(queries).select(
        col("vec_id").alias("query_id"), col("key").alias("query")
    )
    ranked = query_keys.join(hit_lists, "query").select(
        "query_id", posexplode("best").alias("at", "hit")
    )
    return ranked.selectExpr(
        "query_id", "at + 1 AS rank", "hit.vec_id", "-hit.loss AS score"
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    # Spark orders NaN above infinity, so this check also rejects NaN.
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    return typed_vectors.filter(is_finite).withColumn(
        "key", fingerprint("vec_id", "embedding")
    )


def _partition_vectors(
    workspace: Workspace, vectors: DataFrame, name: str, size: int, at_least: int
) -> tuple[DataFrame, int]:
    """Return deduplicated rows with a partition id in column ``name``, and the partition count."""
    grouped = _filter_valid_vectors(vectors).groupBy("key", "vec_id", "embedding")
    deduplicated = grouped.agg(count("*").alias("rows"))
    table, metrics = workspace.measured(
        deduplicated, numbers="sum(size(embedding) + 1)"
    )
    num_partitions = max(math.ceil((metrics["numbers"] or 0) / size), at_least)
    return (
        table.withColumn(name, pmod("key.high", lit(num_partitions)).cast("int")),
        num_partitions,
    )


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


def _search_shard(block: pa.Table, shard: pa.Table, k: int, scale: int) -> pa.Table:
    """Return the shard's top ``k`` distinct rows for each query, with their occurrence counts."""
    shard = shard.sort_by("vec_id")
    k = min(k, len(shard))
    queries, corpus = _to_integer_matrices(
        block["embedding"], shard["embedding"], scale
    )
    scores, indices = np.empty((2, len(block), k), np.int64)
    for start in range(0, len(block), _QUERY_TILE):
        tile = slice(start, start + _QUERY_TILE)
        scores[tile], indices[tile] = _shard_top_k(queries[tile], corpus, k)

    query_rows = block.select(["key", "shard"]).take(
        np.repeat(np.arange(len(block)), k)
    )
    hits = shard.select(["key", "vec_id", "rows"]).take(indices.ravel())
    is_self_match = pc.and_(
        *map(pc.equal, query_rows["key"].flatten(), hits["key"].flatten())
    )
    return pa.table(
        {
            "query": query_rows["key"].cast(
                pa.struct({"high": pa.int64(), "low": pa.int64()})
            ),
            "shard": query_rows["shard"],
            "vec_id": hits["vec_id"],
            "score": scores.ravel(),
            "rows": pc.subtract(hits["rows"], is_self_match.cast(pa.int64())),
        }
    )


def _to_integer_matrices(
    queries: pa.ChunkedArray, corpus: pa.ChunkedArray, scale: int
) -> list[np.ndarray]:
    """Quantize both inputs, as doubles if their inner products are exact, else as Python ints."""
    lengths = [
        pc.list_value_length(embeddings).to_numpy() for embeddings in (queries, corpus)
    ]
    max_dim = max(int(dims.max(initial=0)) for dims in lengths)
    matrices = [np.zeros((len(dims), max_dim)) for dims in lengths]
    for matrix, embeddings, dims in zip(matrices, (queries, corpus), lengths):
        with np.errstate(over="ignore"):
            scaled = np.nan_to_num(pc.list_flatten(embeddings).to_numpy() * scale)
        matrix[enumerate_counts(dims)] = np.floor(scaled)
    if (
        max_dim * math.prod(int(np.abs(matrix).max(initial=0)) for matrix in matrices)
        < 1 << 53
    ):
        return matrices
    return [np.frompyfunc(int, 1, 1)(matrix) for matrix in matrices]


def _shard_top_k(
    queries: np.ndarray, corpus: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    scores = indices = np.empty((len(queries), 0), np.int64)
    for start in range(0, len(corpus), _CORPUS_TILE):
        products = queries @ corpus[start : start + _CORPUS_TILE].T
        if products.dtype == object:
            products = products.clip(-_MAX_INT64, _MAX_INT64).astype(np.int64)
        tile_indices = _top_k_indices(products, k)
        scores = np.hstack(
            [scores, np.take_along_axis(products, tile_indices, 1).astype(np.int64)]
        )
        indices = np.hstack([indices, tile_indices + start])
        take_top_k = partial(
            np.take_along_axis, indices=_top_k_indices(scores, k), axis=1
        )
        scores = take_top_k(scores)
        indices = take_top_k(indices)
    return scores, indices


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the sorted column indices of each row's top k scores; ties go to the lowest index."""
    k = min(k, scores.shape[1])
    kth_score = np.partition(scores, -k, axis=1)[:, -k, None]
    is_above = scores > kth_score
    is_tied = scores == kth_score
    remaining_slots = k - is_above.sum(axis=1, keepdims=True)
    top_k_mask = is_above | (
        is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots)
    )
    return np.nonzero(top_k_mask)[1].reshape(len(scores), k)
