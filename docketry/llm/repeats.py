"""Exact substring deduplication using suffix arrays.

A single suffix array over the whole corpus would have to fit on one machine. Instead, windows of
the minimum length are partitioned by their *anchor*, the minimum hash of their fixed-size
substrings (a minimizer). Equal windows have equal anchors, so they land in the same partition.
Adjacent windows usually share an anchor and are shuffled as one short *segment*; a segment whose
anchor occurs nowhere else is not shuffled. Each task sorts the suffixes of its segments and finds
repeats from their longest common prefixes. Hashes are used only to group candidates; window
equality is checked on the bytes.

Segments of a skewed anchor are not sent to a single task. Their distinct values form a smaller
corpus, which is processed recursively with longer anchors.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    when,
    zip_with,
)

from docketry.llm.batches import (
    chunk_by_bytes,
    enumerate_counts,
    from_binary,
    lengths_to_offsets,
    align_batches_to_groups,
    find_run_starts,
)
from docketry.llm.bwt import sort_suffixes
from docketry.llm.columns import (
    bind,
    fingerprint,
    text_or_empty,
    unwrap_columns,
    wrap_columns,
)
from docketry.llm.hashing import RangeHasher
from docketry.llm.staging import Workspace, deduplicate_with_ids, stage
from docketry.operators.combine import union_all

_SPANS = "node long, start long, end long"
_MAX_WINDOW_BYTES = 10_000

_SCAN_BYTES = 128 << 10
_MATCH_BYTES = 8 << 20
_COLLECTION_BYTES = 384 << 10


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, max_group: int = 4096
) -> DataFrame:
    """Add ``repeats`` (repeated spans of the text) and ``kept_bytes`` (the rest) to ``docs``.

    A byte of the UTF-8 text is repeated if it is part of a ``min_bytes`` substring that also starts
    at another position, in the same row or any other. All occurrences are removed. ``repeats`` lists
    the maximal spans as ``start`` and ``end`` byte offsets, which may split a multi-byte character.

    Null text is treated as empty, and texts shorter than ``min_bytes`` are left intact. Text in
    duplicate rows counts as repeated. An anchor with more than ``max_group`` segments is treated
    as skewed.
    """
    if not 0 < min_bytes <= _MAX_WINDOW_BYTES:
        raise ValueError(f"min_bytes must lie between 1 and {_MAX_WINDOW_BYTES}")
    data = text_or_empty().cast("binary")
    anchor_sizes = sorted(
        {math.ceil(min_bytes * fraction) for fraction in (0.4, 0.8, 1)}
    )
    with Workspace(docs.sparkSession) as workspace:
        eligible_texts = docs.select(data.alias("data")).filter(
            F.length("data") >= min_bytes
        )
        texts = workspace.table(deduplicate_with_ids(eligible_texts, "data"))
        spans = _find_repeated_spans(
            workspace, texts, min_bytes, anchor_sizes, max_group
        )
        repeats_by_key = stage(
            _merge_spans(spans).join(texts.select("node", "key"), "node").drop("node")
        )

    repeats = coalesce("repeats", array())
    joined = wrap_columns(docs, key=fingerprint(data)).join(
        repeats_by_key, "key", "left"
    )
    kept_bytes = bind(
        text_or_empty("row.text").cast("binary"),
        lambda text: _remove_spans(text, repeats),
    )
    return unwrap_columns(joined, repeats=repeats, kept_bytes=kept_bytes)


def _find_repeated_spans(
    workspace: Workspace,
    strings: DataFrame,
    length: int,
    anchor_sizes: Sequence[int],
    max_group: int,
) -> DataFrame:
    """Return possibly overlapping spans covering the repeated windows of deduplicated strings."""
    duplicates = strings.filter("copies > 1")
    spans = [
        duplicates.selectExpr("node", "0L AS start", "bigint(length(data)) AS end")
    ]
    cutter = _Cutter(length, anchor_sizes[0])
    segments = workspace.table(_find_candidate_segments(strings, cutter))

    # Once an anchor covers the whole window, only duplicates of that window can cause skew. They
    # are deduplicated to one string, so one more pass at the last size ends the recursion.
    anchor_counts = segments.groupBy("anchor").count()
    skewed_anchors, metrics = workspace.measured(
        anchor_counts.filter(col("count") > max_group).select("anchor")
    )
    if metrics["count"]:
        skewed_segments = segments.join(skewed_anchors, "anchor", "left_semi")
        distinct = workspace.table(
            deduplicate_with_ids(skewed_segments.select("data"), "data")
        )
        segment_spans = _find_repeated_spans(
            workspace, distinct, length, anchor_sizes[1:] or [length], max_group
        )
        spans_by_key = segment_spans.join(distinct.select("node", "key"), "node").drop(
            "node"
        )
        keyed_segments = skewed_segments.select(
            "node", "at", fingerprint("data").alias("key")
        )
        joined = keyed_segments.join(spans_by_key, "key")
        spans.append(
            joined.selectExpr("node", "at + start AS start", "at + end AS end")
        )
        segments = segments.join(skewed_anchors, "anchor", "left_anti")

    partitioned = segments.repartition("anchor").sortWithinPartitions("anchor")
    matched_spans = partitioned.mapInArrow(
        partial(_match_segments, length, workspace.new_path()), _SPANS
    )
    return union_all([*spans, matched_spans])


def _find_candidate_segments(strings: DataFrame, cutter: "_Cutter") -> DataFrame:
    """Return the segments that may contain a repeat.

    Each string is joined to the anchors unique to it rather than the ones it shares. Finding those
    needs only an aggregation, which frequent anchors cannot skew.
    """
    rows = strings.select("node", "data")
    unshared_anchors = (
        rows.mapInArrow(partial(_extract_anchors, cutter), "node long, anchor long")
        .groupBy("anchor")
        .agg(F.min("node").alias("node"), F.max("node").alias("last"))
        .filter("node = last")
        .groupBy("node")
        .agg(collect_list("anchor").alias("lone"))
    )
    return rows.join(unshared_anchors, "node", "left").mapInArrow(
        partial(_extract_segments, cutter),
        "node long, at long, anchor long, data binary",
    )


@dataclass(frozen=True)
class _Segments:
    """Segments of a batch. ``periodic`` ones contain their anchor twice and may repeat internally."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    periodic: np.ndarray


class _Cutter:
    """Groups sliding windows into segments. Each string must be at least one window long."""

    def __init__(self, length: int, anchor_size: int):
        self._length = length
        self._anchor_size = anchor_size
        self._hash = RangeHasher()

    def cut(self, data: np.ndarray, offsets: np.ndarray) -> _Segments:
        hashes = self._hash(
            data, slice(0, -self._anchor_size), slice(self._anchor_size, None)
        )
        hashes_per_window = self._length - self._anchor_size + 1
        anchors, covered = hashes, 1
        while covered < hashes_per_window:
            step = min(covered, hashes_per_window - covered)
            anchors = np.minimum(anchors[:-step], anchors[step:])
            covered = covered + step

        stops = offsets[1:] - self._length + 1
        is_boundary = np.ones(len(anchors) + 1, bool)
        np.not_equal(anchors[1:], anchors[:-1], out=is_boundary[1:-1])
        is_boundary[offsets[:-1]] = is_boundary[stops] = True
        bounds = np.flatnonzero(is_boundary)
        row = np.searchsorted(offsets, bounds[:-1], "right") - 1
        # Drop runs that cross a string boundary. Split long runs, which are unbounded in periodic text.
        run, part = enumerate_counts(
            -(-np.diff(bounds) // hashes_per_window) * (bounds[:-1] < stops[row])
        )
        first = bounds[run] + part * hashes_per_window
        last = np.minimum(first + hashes_per_window, bounds[run + 1]) - 1
        anchor_starts = np.flatnonzero(hashes[: len(anchors)] == anchors)
        periodic = np.searchsorted(anchor_starts, last) > np.searchsorted(
            anchor_starts, first
        )
        return _Segments(
            row[run],
            first,
            last + self._length,
            anchors[first].view(np.int64),
            periodic,
        )


def _extract_anchors(
    cutter: _Cutter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_by_bytes(batches, "data", _SCAN_BYTES):
        segments = cutter.cut(*from_binary(batch["data"]))
        yield pa.record_batch(
            {"node": batch["node"].to_numpy()[segments.row], "anchor": segments.anchor}
        )


def _extract_segments(
    cutter: _Cutter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_by_bytes(batches, "data", _SCAN_BYTES):
        data, offsets = from_binary(batch["data"])
        segments = cutter.cut(data, offsets)
        anchors, inverse, counts = np.unique(
            segments.anchor, return_inverse=True, return_counts=True
        )
        is_unshared = np.zeros(len(anchors), bool)
        is_unshared[np.searchsorted(anchors, batch["lone"].flatten().to_numpy())] = True
        is_candidate = segments.periodic | ~(is_unshared & (counts == 1))[inverse]
        row, start, text = (
            segments.row[is_candidate],
            segments.start[is_candidate],
            data.tobytes(),
        )
        bounds = zip(start.tolist(), segments.end[is_candidate].tolist())
        yield pa.record_batch(
            {
                "node": batch["node"].to_numpy()[row],
                "at": start - offsets[row],
                "anchor": segments.anchor[is_candidate],
                "data": pa.array([text[a:b] for a, b in bounds], pa.binary()),
            }
        )


def _match_segments(
    length: int, folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for segments in align_batches_to_groups(
        chunk_by_bytes(batches, "data", _MATCH_BYTES), "anchor"
    ):
        yield _find_matching_spans(segments, length, folder)


def _find_matching_spans(
    segments: pa.RecordBatch, length: int, folder: str
) -> pa.RecordBatch:
    """Return the spans of repeated windows in a batch of complete anchor groups, sorted by anchor."""
    encoded = segments["data"].dictionary_encode()
    codes = encoded.indices.to_numpy()
    anchors = np.empty(len(encoded.dictionary), np.int64)
    anchors[codes] = segments["anchor"].to_numpy()
    data, offsets = from_binary(encoded.dictionary)

    # Duplicate segments are sorted only once, and all their windows are repeats. If every segment
    # of an anchor is a duplicate, the suffix sort can be skipped for that anchor.
    is_duplicate = np.bincount(codes) > 1
    needs_sort = np.isin(anchors, anchors[~is_duplicate])
    sizes = np.diff(offsets)
    byte_mask = np.repeat(needs_sort, sizes)
    is_repeat = np.zeros(len(data), bool)
    is_repeat[byte_mask] = _find_repeated_suffixes(
        data[byte_mask], sizes[needs_sort], anchors[needs_sort], length, folder
    )
    mask_lengths = np.column_stack(
        [sizes - length + 1, np.full_like(sizes, length - 1)]
    )
    is_repeat |= np.repeat(np.outer(is_duplicate, [True, False]), mask_lengths.ravel())

    bounds = np.union1d(find_run_starts(is_repeat), offsets)
    starts = bounds[:-1][is_repeat[bounds[:-1]]]
    stops = bounds[1:][is_repeat[bounds[:-1]]]
    first_run = np.searchsorted(starts, offsets)
    segment, run_offset = enumerate_counts(np.diff(first_run)[codes])
    run = first_run[codes[segment]] + run_offset
    shift = segments["at"].to_numpy()[segment] - offsets[codes[segment]]
    return pa.record_batch(
        {
            "node": segments["node"].to_numpy()[segment],
            "start": starts[run] + shift,
            "end": stops[run] - 1 + length + shift,
        }
    )


def _find_repeated_suffixes(
    data: np.ndarray, sizes: np.ndarray, anchors: np.ndarray, length: int, folder: str
) -> np.ndarray:
    """Return a mask of suffixes sharing a ``length``-byte prefix with a neighbour in sorted order.

    Complete anchor groups are sorted together, in collections that fit in the CPU cache.
    """
    offsets = lengths_to_offsets(sizes)
    is_repeat = np.zeros(len(data), bool)
    group_starts = find_run_starts(anchors)
    collection_starts = group_starts[
        find_run_starts(offsets[group_starts] // _COLLECTION_BYTES)
    ]
    for start, stop in pairwise([*collection_starts, len(sizes)]):
        bounds = offsets[start : stop + 1]
        suffixes = sort_suffixes(
            data[bounds[0] : bounds[-1]], bounds - bounds[0], folder
        )
        matches = np.flatnonzero(suffixes.commons >= length)
        is_repeat[
            bounds[0] + suffixes.starts[np.concatenate([matches - 1, matches])]
        ] = True
    return is_repeat


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each node's overlapping or adjacent spans into a sorted ``repeats`` array."""
    window = Window.partitionBy("node").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    merged_start = when(
        prev_max_end.isNull() | (col("start") > prev_max_end), col("start")
    )
    return (
        spans.withColumn("opening", merged_start)
        .select("node", "end", F.max("opening").over(window).alias("start"))
        .groupBy("node", "start")
        .agg(F.max("end").alias("end"))
        .groupBy("node")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("repeats"))
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Remove sorted spans from ``data``. ``array_join`` needs strings; the casts preserve the bytes."""
    starts = array_prepend(spans["end"], lit(0).cast("long"))
    ends = array_append(spans["start"], F.length(data).cast("long"))

    def extract_gap(start: Column, end: Column) -> Column:
        return data.substr((start + 1).cast("int"), (end - start).cast("int")).cast(
            "string"
        )

    return array_join(zip_with(starts, ends, extract_gap), "").cast("binary")
