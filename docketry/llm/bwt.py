"""Burrows-Wheeler transform (BWT), LCP array and suffix array for many short strings.

Implements the column-wise construction of Bauer, Cox and Rosone, with the longest common prefix
(LCP) extension by Cox, Garofalo, Rosone and Sciortino. Each round inserts one more suffix of every
string, from the last column to the first. A round reads the previous round's rows and writes its
own in a single sequential pass, so only one block is in memory at a time.
"""

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

_ALPHABET = 256

# Each row is packed into 32 bits: the symbol in the high 8 and the LCP length in the low 24.
_SHIFT = 24
_LOW = (1 << _SHIFT) - 1
_HIGH = (_ALPHABET - 1) << _SHIFT
_SYMBOL_KEYS = np.arange(_ALPHABET, dtype=np.uint32) << _SHIFT


@dataclass(frozen=True)
class SortedSuffixes:
    """Per-suffix arrays in sorted order: the start offset (``starts``), the preceding byte
    (``symbols``) and the length of the LCP with the previous suffix (``commons``)."""

    starts: np.ndarray
    symbols: np.ndarray
    commons: np.ndarray


def sort_suffixes(
    data: np.ndarray, offsets: np.ndarray, spill_dir: str, block_rows: int = 1 << 19
) -> SortedSuffixes:
    """Sort all suffixes of the strings ``data[offsets[i]:offsets[i + 1]]``.

    Empty suffixes sort first. An LCP never extends past the end of a string, and the symbol
    preceding a full string is 0. Rounds larger than one block spill to files in ``spill_dir``.
    """
    lengths = np.diff(offsets)
    ends = offsets[1:][np.argsort(-lengths, kind="stable")]
    # Number of strings (longest first) with a suffix, possibly empty, starting at each column.
    active_counts = np.cumsum(np.bincount(lengths, minlength=1)[::-1])[::-1]

    rows = np.arange(active_counts[-1])
    update = _RoundUpdate(rows, ends[rows], rows, np.zeros(len(rows), np.uint32))
    num_rows = 0
    symbol_counts = np.zeros(_ALPHABET, np.int64)
    with _Spool(spill_dir) as spool:
        for column in range(len(active_counts) - 1, 0, -1):
            symbols = data[update.starts - 1]
            num_rows += len(symbols)
            symbol_counts += np.bincount(symbols, minlength=_ALPHABET)
            scanner = _RoundScanner(
                active_counts[column - 1] + symbol_counts.cumsum() - symbol_counts
            )
            blocks = update.applied(spool.reader, symbols, num_rows, block_rows)
            spool.replace(
                (scanner.read(*block) for block in blocks),
                in_memory=num_rows <= block_rows,
            )
            new_strings = np.arange(active_counts[column], active_counts[column - 1])
            update = scanner.next_change(new_strings, ends[new_strings])
        final_blocks = update.applied(
            spool.reader, np.zeros_like(ends), num_rows + len(ends), block_rows
        )
        rows = np.concatenate([block for block, _, _ in final_blocks])
    symbols = (rows >> _SHIFT).astype(np.uint8)
    return SortedSuffixes(
        _build_suffix_array(symbols, update.rows, ends, active_counts),
        symbols,
        rows & _LOW,
    )


@dataclass(frozen=True)
class _RoundUpdate:
    """One round: insert suffixes ``starts`` at ``rows`` and set LCPs ``commons`` at ``touched``."""

    rows: np.ndarray
    starts: np.ndarray
    touched: np.ndarray
    commons: np.ndarray

    def applied(
        self,
        previous_round: pa.NativeFile,
        symbols: np.ndarray,
        num_rows: int,
        block_rows: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each updated block with the positions and start offsets of its new suffixes."""
        for start in range(0, num_rows, block_rows):
            stop = min(start + block_rows, num_rows)
            inserts = slice(*self.rows.searchsorted((start, stop)))
            lcp_updates = slice(*self.touched.searchsorted((start, stop)))
            new_positions = self.rows[inserts] - start
            lcp_positions = self.touched[lcp_updates] - start
            block = np.empty(stop - start, np.uint32)
            is_existing = np.ones(stop - start, bool)
            is_existing[new_positions] = False
            existing_rows = previous_round.read_buffer(
                (len(block) - len(new_positions)) * block.itemsize
            )
            block[is_existing] = np.frombuffer(existing_rows, np.uint32)
            block[new_positions] = symbols[inserts].astype(np.uint32) << _SHIFT
            block[lcp_positions] = (
                block[lcp_positions] & _HIGH | self.commons[lcp_updates]
            )
            yield block, new_positions, self.starts[inserts]


class _RoundScanner:
    """Computes the next round's update while streaming over the current round's rows.

    By LF mapping, the k-th occurrence of a symbol corresponds to the k-th suffix starting with it.
    That suffix's LCP is one more than the minimum LCP since the symbol's previous occurrence.
    """

    def __init__(self, bucket_starts: np.ndarray):
        self._next_row = bucket_starts
        self._least_since = np.full(_ALPHABET, -1, np.int32)
        self._parts: list[tuple[np.ndarray, ...]] = []

    def read(
        self, block: np.ndarray, new_positions: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        lcps = np.empty(len(block) + 1, np.int32)
        np.bitwise_and(block.view(np.int32), _LOW, out=lcps[:-1])
        lcps[-1] = _LOW
        occurrences = block & _HIGH | np.arange(len(block), dtype=np.uint32)
        symbol_order = occurrences[new_positions].argsort()
        new_keys = occurrences[new_positions[symbol_order]]
        occurrences.sort()
        new_ranks = occurrences.searchsorted(new_keys)
        bounds = occurrences.searchsorted(_SYMBOL_KEYS)
        counts = np.concatenate([bounds[1:], [len(block)]]) - bounds
        present = counts.nonzero()[0]

        # Inserting a suffix changes its own LCP and that of the next row. That row's symbol may
        # be in a later block, so each symbol's first occurrence in a block is always recomputed.
        ranks = np.concatenate(
            [new_ranks, np.minimum(new_ranks + 1, len(block) - 1), bounds[present]]
        )
        symbols = occurrences[ranks] >> _SHIFT
        positions = occurrences[ranks] & _LOW
        is_first = ranks == bounds[symbols]
        range_starts = np.where(is_first, 0, (occurrences[ranks - 1] & _LOW) + 1)
        min_lcps = _range_minima(lcps, range_starts, positions + 1)
        np.minimum(min_lcps, self._least_since[symbols], out=min_lcps, where=is_first)
        row_offsets = self._next_row - bounds
        new_rows = row_offsets[new_keys >> _SHIFT] + new_ranks
        self._parts.append(
            (
                new_rows,
                starts[symbol_order] - 1,
                row_offsets[symbols] + ranks,
                min_lcps + 1,
            )
        )

        tail_starts = np.zeros(_ALPHABET, np.int64)
        tail_starts[present] = (occurrences[(bounds + counts)[present] - 1] & _LOW) + 1
        tail_minima = _tail_minima(lcps, tail_starts)
        self._least_since = np.where(
            counts > 0, tail_minima, np.minimum(tail_minima, self._least_since)
        )
        self._next_row = self._next_row + counts
        return block

    def next_change(
        self, empty_rows: np.ndarray, empty_starts: np.ndarray
    ) -> _RoundUpdate:
        """Return the next round's update, including the empty suffixes of newly active strings."""
        empty_suffixes = (
            empty_rows,
            empty_starts,
            empty_rows,
            np.zeros(len(empty_rows), np.int32),
        )
        rows, starts, lcp_rows, lcps = map(
            np.concatenate, zip(empty_suffixes, *self._parts)
        )
        row_order = rows.argsort(kind="stable")
        lcp_order = lcp_rows.argsort(kind="stable")
        return _RoundUpdate(
            rows[row_order],
            starts[row_order],
            lcp_rows[lcp_order],
            lcps[lcp_order].view(np.uint32),
        )


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return each range's minimum, working right to left so ``reduceat`` skips the gaps."""
    order = stops.argsort()[::-1]
    bounds = np.empty(2 * len(order), np.int64)
    bounds[::2], bounds[1::2] = starts[order], stops[order]
    minima = np.empty(len(order), values.dtype)
    minima[order] = np.minimum.reduceat(values, bounds)[::2]
    return minima


def _tail_minima(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    order = starts.argsort()
    minima = np.empty(len(order), values.dtype)
    minima[order[::-1]] = np.minimum.accumulate(
        np.minimum.reduceat(values, starts[order])[::-1]
    )
    return minima


def _build_suffix_array(
    symbols: np.ndarray,
    full_string_rows: np.ndarray,
    ends: np.ndarray,
    active_counts: np.ndarray,
) -> np.ndarray:
    """Build the suffix array by following the LF mapping from each string's empty suffix."""
    proper_suffix_rows = np.delete(np.arange(len(symbols)), full_string_rows)
    lf_mapping, starts = np.zeros((2, len(symbols)), np.int64)
    lf_mapping[
        proper_suffix_rows[symbols[proper_suffix_rows].argsort(kind="stable")]
    ] = np.arange(len(ends), len(symbols))
    rows = np.arange(len(ends))
    for length, count in enumerate(active_counts):
        starts[rows[:count]] = ends[:count] - length
        rows = lf_mapping[rows[:count]]
    return starts


class _Spool:
    """Buffers the latest round for one sequential read, alternating between two spill files."""

    def __init__(self, spill_dir: str):
        self.reader: pa.NativeFile = pa.BufferReader(b"")
        self._location = f"{spill_dir}/{uuid.uuid4().hex}"
        self._written = 0

    def __enter__(self) -> "_Spool":
        return self

    def __exit__(self, *_: object) -> None:
        self.reader.close()
        if self._written:
            self._files.delete_dir(self._path)

    def replace(self, blocks: Iterable[np.ndarray], in_memory: bool) -> None:
        if in_memory or not (self._written or self._connect()):
            self.reader = pa.BufferReader(pa.py_buffer(reduce(np.append, blocks)))
            return
        self._written += 1
        spill_path = f"{self._path}/{self._written % 2}"
        with self._files.open_output_stream(spill_path) as sink:
            for block in blocks:
                sink.write(block)
        self.reader.close()
        self.reader = self._files.open_input_stream(spill_path)

    def _connect(self) -> bool:
        """Connect to the file system and create the spill directory.

        Return False if Arrow cannot access the file system, in which case rounds stay in memory.
        """
        try:
            self._files, self._path = FileSystem.from_uri(
                self._location.replace("s3a:", "s3:", 1)
            )
        except (pa.ArrowInvalid, OSError):
            return False
        self._files.create_dir(self._path)
        return True
