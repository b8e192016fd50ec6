import random
import zlib
from collections import defaultdict
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from docketry.llm import packing, queries
from docketry.llm.packing import (
    PackingConfig,
    find_optimal_splits,
    range_partition_by_id,
    pack_documents,
)
from docketry.llm.tokenizing import WordTokenizer, read_tokenizer
from tests.llm import corpus
from tests.llm.corpus import documents, generate_text


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer(queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def encode(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def sequence_lengths(segments):
    lengths = defaultdict(int)
    for segment in sorted(
        segments, key=lambda segment: (segment.sequence_id, segment.offset)
    ):
        assert segment.offset == lengths[segment.sequence_id] and segment.length > 0
        lengths[segment.sequence_id] += segment.length
    return list(lengths.values())


def test_cached_word_tokenization_matches_full_text_tokenization(definition, encode):
    rng = random.Random(0)
    fragments = [
        *" \n\t\r\x1c\x85\u00a0\u2003\u3000.,a1éíà×€漢🙂",
        "  ",
        "'s",
        "word",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)]
    tokenizer = WordTokenizer(definition)
    for batch in (texts, texts[:50], ["", ""]):
        tokens = tokenizer.encode(pa.array(batch), end_id=1)
        token_ids = [
            tokens.ids[start:end].tolist() for start, end in pairwise(tokens.offsets)
        ]
        assert token_ids == list(map(encode, batch))


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer("word_bpe_49k.json")


@pytest.mark.parametrize("seed", range(20))
def test_optimal_splits_minimize_cost(seed):
    rng = random.Random(seed)
    positions = np.cumsum([0, *rng.choices(range(1, 11), k=11)]).tolist()
    penalties = dict(zip(positions, rng.choices([0, 3, 12], k=len(positions))))

    def compute_cost(splits):
        return sum(
            10 - (b - a) + penalties[b] if b - a <= 10 else 999
            for a, b in pairwise(splits)
        )

    candidate_splits = (
        subset for count in range(11) for subset in combinations(positions[1:-1], count)
    )
    min_cost = min(
        compute_cost([0, *subset, positions[-1]]) for subset in candidate_splits
    )
    assert (
        compute_cost(find_optimal_splits(positions, list(penalties.values()), 10))
        == min_cost
    )


def test_packed_sequences_reconstruct_documents_in_order(
    spark, definition, encode, monkeypatch
):
    monkeypatch.setattr(packing, "_STRETCH_BYTES", 5_000)
    rows = [
        (n, generate_text(n, 20 + n), "web") for n in range(60, -10, -1)
    ] + corpus.make_edge_case_rows()
    partitioned_df = range_partition_by_id(
        corpus.with_conflicting_columns(documents(spark, rows), "start"), 20_000
    )
    segments = pack_documents(
        partitioned_df, definition, PackingConfig(sequence_tokens=100)
    ).collect()
    assert max(sequence_lengths(segments)) <= 100

    token_ids_by_doc = defaultdict(list)
    for segment in sorted(
        segments, key=lambda segment: (segment.sequence_id, segment.offset)
    ):
        token_ids = token_ids_by_doc[
            segment.doc_number, segment.doc_id, segment.doc_tokens
        ]
        assert segment.start == len(token_ids)
        token_ids += np.frombuffer(segment.ids, "<u4").tolist()
    assert [doc_id for _, doc_id, _ in token_ids_by_doc] == sorted(
        (row[0] for row in rows), key=lambda doc_id: (doc_id is None, doc_id or 0)
    )
    assert all(
        len(token_ids) == token_count
        for (_, _, token_count), token_ids in token_ids_by_doc.items()
    )
    assert sorted(token_ids_by_doc.values()) == sorted(
        encode(text) for _, text, _ in rows
    )


def test_documents_are_split_at_sentence_boundaries(spark, definition):
    texts = [
        " ".join(f"This is sentence {n} of text {m}." for n in range(40))
        for m in range(9)
    ]
    segments_df = pack_documents(
        documents(spark, texts), definition, PackingConfig(sequence_tokens=100)
    )
    last_token_ids = {
        int(np.frombuffer(segment.ids, "<u4")[-1]) for segment in segments_df.collect()
    }
    assert last_token_ids == {1, Tokenizer.from_str(definition).token_to_id(".")}


def test_empty_input(spark, definition):
    assert (
        pack_documents(
            range_partition_by_id(documents(spark, [])), definition
        ).collect()
        == []
    )


def test_query_packs_all_tokens_with_little_padding(spark, data_dir, encode):
    token_ids_by_doc = {
        doc_id: encode(text)
        for doc_id, text in corpus.load_sample_texts(data_dir / "sf0.001").items()
    }
    segments = queries.packed_pieces(spark, str(data_dir / "sf0.001")).collect()
    for segment in segments:
        expected_ids = token_ids_by_doc[segment.doc_id][
            segment.start : segment.start + segment.length
        ]
        assert segment.ids_crc32 == zlib.crc32(np.array(expected_ids, "<u4").tobytes())
    lengths = sequence_lengths(segments)
    assert sum(lengths) == sum(map(len, token_ids_by_doc.values()))
    assert max(lengths) <= 2048 and sum(lengths) > 0.97 * 2048 * len(lengths)
