"""Compute word shingles and their exact document frequencies.

A corpus has about as many shingles as words, so they are shuffled as packed arrays rather than as
rows. Each block of texts partitions its distinct hashes into buckets, which return counts only
for the hashes that occur in more than one text.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode

from docketry.llm.batches import (
    chunk_by_bytes,
    from_binary,
    lengths_to_offsets,
    find_run_starts,
    runs,
    to_binary,
)
from docketry.llm.hashing import BASE, RangeHasher, splitmix64_mix

_SCAN_BYTES = 256 << 10
_TEXT_BYTES_PER_BUCKET = 16 << 20
_BUCKETS_PER_CORE = 4
_MAX_UNMERGED_HASHES = 2 << 20


@dataclass(frozen=True)
class Shingles:
    """Sorted distinct shingle hashes and their counts for each text, delimited by ``offsets``."""

    hashes: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray


class Shingler:
    """Hashes every n-gram of ``words`` lowercased words; a shorter text yields a single shingle."""

    def __init__(self, words: int):
        self._words = words
        self._hash = RangeHasher()

    def __call__(self, batches: Iterable[pa.RecordBatch]) -> Shingles:
        """Compute the shingles of the ``text`` column in chunks that fit in the CPU cache."""
        parts = (
            self._in_order(chunk["text"])
            for chunk in chunk_by_bytes(batches, "text", _SCAN_BYTES)
        )
        hashes, counts = map(np.concatenate, zip(*parts))
        offsets = lengths_to_offsets(counts)
        for start, stop in pairwise(offsets.tolist()):
            hashes[start:stop].sort()
        is_run_start = np.ones(len(hashes) + 1, bool)
        is_run_start[1:-1] = hashes[1:] != hashes[:-1]
        is_run_start[offsets] = True
        run_starts = np.flatnonzero(is_run_start)
        return Shingles(
            hashes[run_starts[:-1]],
            np.diff(run_starts),
            run_starts.searchsorted(offsets),
        )

    def _in_order(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # A trailing space separates the last word of each text from the first word of the next.
        data, text_offsets = from_binary(
            pc.binary_join_element_wise(pc.utf8_lower(texts), "", " ")
        )
        in_word = (data != ord(" ")) & (
            data - np.uint8(ord("\t")) > ord("\r") - ord("\t")
        )
        word_bounds = np.flatnonzero(np.diff(in_word, prepend=False))
        word_counts = np.diff(word_bounds[::2].searchsorted(text_offsets))

        # Zero-pad each text so short texts fill a shingle and no shingle crosses a text boundary.
        shingle_counts = np.maximum(word_counts - self._words + 1, 1)
        word_hashes = np.zeros(
            word_counts.sum() + len(word_counts) * self._words, np.uint64
        )
        word_hashes[_prefix_mask(word_counts, word_counts + self._words)] = (
            splitmix64_mix(self._hash(data, word_bounds[::2], word_bounds[1::2]))
        )
        hashes = word_hashes.copy()
        for step in range(1, self._words):
            hashes *= BASE
            hashes[:-step] += word_hashes[step:]
        return (
            splitmix64_mix(
                hashes[_prefix_mask(shingle_counts, word_counts + self._words)]
            ),
            shingle_counts,
        )


@dataclass(frozen=True)
class Tally:
    """Sorted distinct hashes and their counts."""

    hashes: np.ndarray
    counts: np.ndarray

    @staticmethod
    def summed(parts: Iterable["Tally"]) -> "Tally":
        """Sum counts by hash across ``parts``, which may be unsorted or contain duplicates."""
        parts = [Tally(np.empty(0, np.uint64), np.empty(0, np.float32)), *parts]
        hashes = np.concatenate([part.hashes for part in parts])
        order = hashes.argsort()
        hashes = hashes[order]
        counts = np.concatenate([part.counts for part in parts])[order]
        run_starts = find_run_starts(hashes)
        prefix_sums = np.append(0, np.cumsum(counts, dtype=np.float64))[
            np.append(run_starts, len(counts))
        ]
        return Tally(hashes[run_starts], np.diff(prefix_sums))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the count of each hash, defaulting to 1 for missing hashes."""
        indices = (
            pc.index_in(pa.array(hashes), pa.array(self.hashes))
            .fill_null(-1)
            .to_numpy()
        )
        return np.append(self.counts, 1)[indices]


def unpack_tally(rows: pa.RecordBatch) -> Tally:
    """Unpack and concatenate the hashes and counts in ``rows``."""
    return Tally(
        from_binary(rows["hashes"], np.uint64)[0], from_binary(rows["counts"], "f4")[0]
    )


def find_shared_shingles(
    texts: DataFrame, shingler: Shingler, text_bytes: int
) -> DataFrame:
    """Return the shingles of each ``block`` that occur in multiple texts, packed for ``unpack_tally``.

    A shingle is sent to its bucket once per block, however many texts contain it. Each bucket makes
    two passes over its rows, one to aggregate counts and one to look them up, and holds only its
    distinct hashes in memory.
    """
    packed_schema = "block long, hashes binary, counts binary"
    spark = texts.sparkSession
    min_buckets = _BUCKETS_PER_CORE * spark.sparkContext.defaultParallelism
    buckets = max(math.ceil(text_bytes / _TEXT_BYTES_PER_BUCKET), min_buckets)
    num_partitions = min(buckets, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return (
        texts.select("block", "text")
        .mapInArrow(
            partial(_emit_count_requests, shingler, buckets),
            f"bucket long, {packed_schema}",
        )
        .repartitionById(num_partitions, col("bucket").cast("int"))
        .withColumn("reading", explode(array(2 * col("bucket"), 2 * col("bucket") + 1)))
        .sortWithinPartitions("reading")
        .mapInArrow(_resolve_count_requests, packed_schema)
    )


def _prefix_mask(counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a mask of the first ``counts[i]`` elements in consecutive groups of size ``sizes[i]``."""
    lengths = np.column_stack([counts, sizes - counts]).ravel()
    return np.repeat(np.tile([True, False], len(counts)), lengths)


def _pack_counts(tally: Tally, offsets: np.ndarray) -> dict[str, pa.Array]:
    counts = tally.counts.astype(np.float32)
    return {
        "hashes": to_binary(tally.hashes, offsets),
        "counts": to_binary(counts, offsets),
    }


def _emit_count_requests(
    shingler: Shingler, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block, rows in runs(batches, "block"):
        tally = Tally(*np.unique(shingler(rows).hashes, return_counts=True))
        bucket_ids = ((tally.hashes >> 32) * buckets >> 32).view(np.int64)
        bucket_starts = find_run_starts(bucket_ids)
        packed = _pack_counts(tally, np.append(bucket_starts, len(bucket_ids)))
        yield pa.record_batch(
            {
                "bucket": bucket_ids[bucket_starts],
                "block": np.full(len(bucket_starts), block),
                **packed,
            }
        )


def _resolve_count_requests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for pass_id, rows in runs(batches, "reading"):
        requests = chunk_by_bytes(rows, "hashes", 8 * _MAX_UNMERGED_HASHES)
        if pass_id % 2 == 0:
            total = Tally.summed([])
            for request in requests:
                total = Tally.summed([total, unpack_tally(request)])
            shared = Tally(
                total.hashes[total.counts > 1], total.counts[total.counts > 1]
            )
            continue
        for request in requests:
            hashes, offsets = from_binary(request["hashes"], np.uint64)
            counts = shared.find(hashes)
            shared_indices = np.flatnonzero(counts > 1)
            bounds = shared_indices.searchsorted(offsets)
            packed = _pack_counts(
                Tally(hashes[shared_indices], counts[shared_indices]), bounds
            )
            yield pa.record_batch({"block": request["block"], **packed}).filter(
                np.diff(bounds) > 0
            )
