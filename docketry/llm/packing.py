"""Order-preserving packing of documents into training sequences.

Consecutive documents are concatenated into one token stream, so packing reduces to choosing split
points. Dynamic programming selects the splits that minimise padding plus a penalty for each split
inside a document. It runs on chunks of about a million tokens to bound memory use; chunk boundaries
add an overhead of less than one sequence in 500.
"""

from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    octet_length,
    xxhash64,
)

from docketry.llm.batches import chunk_by_bytes, enumerate_counts, to_binary
from docketry.llm.columns import (
    valid_utf8_text,
    text_or_empty,
    unwrap_columns,
    wrap_columns,
)
from docketry.llm.ordering import compute_balanced_ranges, to_sortable_hex
from docketry.llm.tokenizing import Tokens, WordTokenizer

PIECE_SCHEMA = (
    "doc_id long, doc_number long, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, ids binary"
)

_STRETCH_BYTES = 4 << 20


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length and document split penalties, with penalties measured in padding tokens.

    A sentence may be split every ``sentence_step`` tokens, which only affects long sentences.
    """

    sequence_tokens: int = 2048
    end_id: int = 1
    between_sentences: int = 24
    within_sentence: int = 96
    sentence_step: int = 128


def pack_documents(
    docs: DataFrame, tokenizer: str, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Pack documents in input order without a shuffle, returning one row per document piece.

    ``tokenizer`` comes from ``read_tokenizer``. Each piece holds ``length`` of its document's
    ``doc_tokens`` tokens, beginning at ``start``, as little-endian 32-bit ``ids``. ``offset`` is
    its position in the sequence. ``sequence_id`` and ``doc_number`` increase in input order, with
    gaps between partitions. Every document ends with ``end_id``; null or empty text yields only
    that token. Rows with duplicate or null ids are packed normally and can be distinguished by
    ``doc_number``. Invalid UTF-8 bytes are read as U+FFFD.
    """
    df = docs.select(
        col("doc_id").cast("long"),
        monotonically_increasing_id().alias("doc_number"),
        valid_utf8_text().alias("text"),
    )
    return df.mapInArrow(partial(_pack_partition, tokenizer, packing), PIECE_SCHEMA)


def range_partition_by_id(
    docs: DataFrame, partition_bytes: int = 32 << 20
) -> DataFrame:
    """Sort rows by id, nulls last, into deterministic partitions balanced by text size."""
    id_key = coalesce(to_sortable_hex(col("doc_id")), lit("Z"))
    keyed = wrap_columns(docs, place=concat(id_key, to_sortable_hex(xxhash64("text"))))
    size_bytes = octet_length(text_or_empty("row.text")) + 1
    ranges = compute_balanced_ranges(keyed, "place", size_bytes, partition_bytes)
    with_ranges = keyed.withColumn("range", ranges.index("place"))
    return unwrap_columns(
        with_ranges.repartitionById(len(ranges), "range").sortWithinPartitions("place")
    )


def find_optimal_splits(
    positions: Sequence[int], penalties: Sequence[int], capacity: int
) -> list[int]:
    """Return the split positions, including both endpoints, that minimise penalties plus padding.

    The cost of reaching a position from an earlier split is that split's total cost plus its
    position, plus terms independent of that split. The best predecessor is therefore a sliding
    window minimum, which a monotonic queue provides in amortised constant time.
    """
    predecessors = [0] * len(positions)
    queue = deque([(positions[0], 0)])
    for i in range(1, len(positions)):
        window_start = positions[i] - capacity
        while positions[queue[0][1]] < window_start:
            queue.popleft()
        window_min, predecessors[i] = queue[0]
        cost_plus_position = window_min + capacity + penalties[i]
        while queue and queue[-1][0] >= cost_plus_position:
            queue.pop()
        queue.append((cost_plus_position, i))
    split_indices = [len(positions) - 1]
    while split_indices[-1]:
        split_indices.append(predecessors[split_indices[-1]])
    return [positions[i] for i in reversed(split_indices)]


def _find_split_candidates(
    tokens: Tokens, packing: PackingConfig
) -> tuple[list[int], list[int]]:
    """Return the candidate split positions in the token stream and their penalties."""
    boundaries = np.union1d(tokens.offsets, tokens.sentences)
    step = min(packing.sentence_step, packing.sequence_tokens)
    sentence_idx, step_idx = enumerate_counts(
        np.append(-(-np.diff(boundaries) // step), 1)
    )
    positions = boundaries[sentence_idx] + step_idx * step
    penalties = np.where(step_idx, packing.within_sentence, packing.between_sentences)
    penalties[np.searchsorted(positions, tokens.offsets)] = 0
    return positions.tolist(), penalties.tolist()


def _pack_partition(
    definition: str, packing: PackingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokenizer = None
    for docs in chunk_by_bytes(batches, "text", _STRETCH_BYTES):
        if tokenizer is None:
            # Starting at the first doc_number leaves billions of ids before the next partition's.
            tokenizer = WordTokenizer(definition)
            next_sequence_id = docs["doc_number"][0].as_py()
        tokens = tokenizer.encode(docs["text"], packing.end_id)
        splits = np.array(
            find_optimal_splits(
                *_find_split_candidates(tokens, packing), packing.sequence_tokens
            )
        )
        boundaries = np.union1d(splits, tokens.offsets)
        starts = boundaries[:-1]
        doc_idx = np.searchsorted(tokens.offsets, starts, "right") - 1
        sequence_idx = np.searchsorted(splits, starts, "right") - 1
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_idx),
                "doc_number": docs["doc_number"].take(doc_idx),
                "start": starts - tokens.offsets[doc_idx],
                "length": np.diff(boundaries),
                "doc_tokens": np.diff(tokens.offsets)[doc_idx],
                "sequence_id": next_sequence_id + sequence_idx,
                "offset": starts - splits[sequence_idx],
                "ids": to_binary(tokens.ids, boundaries),
            }
        )
        next_sequence_id += len(splits) - 1
