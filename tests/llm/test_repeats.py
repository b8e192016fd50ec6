import hashlib
import os
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from docketry.llm import queries
from docketry.llm.batches import lengths_to_offsets
from docketry.llm.bwt import sort_suffixes
from docketry.llm.repeats import remove_repeats
from tests.llm import corpus
from tests.llm.corpus import documents, replace_random_words, generate_text


def brute_force_repeats(texts, length):
    """Yield each text's repeated spans and remaining bytes by counting all sliding windows."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        d[pos : pos + length] for d in encoded for pos in range(len(d) - length + 1)
    )
    for data in encoded:
        spans = []
        for pos in range(len(data) - length + 1):
            if window_counts[data[pos : pos + length]] > 1:
                start = spans.pop()[0] if spans and spans[-1][1] >= pos else pos
                spans.append((start, pos + length))
        bounds = [0, *(bound for span in spans for bound in span), len(data)]
        yield spans, b"".join(data[a:b] for a, b in zip(bounds[::2], bounds[1::2]))


def assert_matches_brute_force(docs, length, **options):
    rows = remove_repeats(docs, length, **options).collect()
    assert len(rows) == docs.count()
    for row, (spans, kept_bytes) in zip(
        rows, brute_force_repeats([row.text for row in rows], length)
    ):
        assert list(map(tuple, row.repeats)) == spans
        assert bytes(row.kept_bytes) == kept_bytes
    return rows


@pytest.mark.parametrize("block_rows", [1, 7, 10_000])
@pytest.mark.parametrize("alphabet", [b"a", b"ab", b"\x00\xffxyz"])
def test_column_wise_suffix_sort_matches_naive_sort(tmp_path, alphabet, block_rows):
    rng = random.Random(block_rows)
    strings = [bytes(rng.choices(alphabet, k=rng.randrange(14))) for _ in range(12)] + [
        b""
    ]
    offsets = lengths_to_offsets(np.array(list(map(len, strings))))
    data = np.frombuffer(b"".join(strings), np.uint8)
    result = sort_suffixes(data, offsets, str(tmp_path), block_rows)

    by_start = {
        offset + pos: (string[pos:], string[pos - 1] if pos else 0)
        for offset, string in zip(offsets, strings)
        for pos in range(len(string))
    }
    starts = result.starts[len(strings) :]
    suffixes = [by_start[start][0] for start in starts]
    assert sorted(starts) == sorted(by_start) and suffixes == sorted(suffixes)
    assert list(result.symbols[len(strings) :]) == [
        by_start[start][1] for start in starts
    ]
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in pairwise([b"", *suffixes])
    ]
    assert list(result.commons) == [0] * len(strings) + lcp_lengths
    assert not list(tmp_path.iterdir())


def test_boundaries_overlaps_and_edge_case_rows(spark):
    passage_a = generate_text(1, 60).encode("ascii", "ignore").decode()
    passage_b = generate_text(2, 60).encode("ascii", "ignore").decode()
    passage_c = generate_text(3, 60).encode("ascii", "ignore").decode()
    texts = [
        f"A{passage_a[:200]}B",
        f"C{passage_a[:200]}D",
        f"E{passage_b[:199]}F",
        f"G{passage_b[:199]}H",
        "z" * 200,
        "y" * 201,
        "xw" * 101,
        "é" * 3000,
        f"{generate_text(4, 40)} between {generate_text(4, 40)}",
        f"{generate_text(5, 40)} {passage_c[:150]}",
        f"{passage_c[150:300]} {generate_text(6, 40)}",
        passage_c[:300],
        "ä" + generate_text(7, 40) + "ä",
        "Ĥ" + generate_text(7, 40) + "ö",
        "short",
        "short",
    ]
    docs = documents(spark, [*texts, *corpus.make_edge_case_rows()])
    rows = assert_matches_brute_force(
        corpus.with_conflicting_columns(docs, "repeats"), 200
    )
    corpus.assert_conflicting_columns_preserved(rows)
    assert {row.doc_id for row in rows if row.repeats} == {
        0,
        1,
        5,
        6,
        7,
        8,
        12,
        13,
        9006,
    }


def test_splits_skewed_anchor_groups_without_missing_repeats(spark):
    rng = random.Random(0)
    original = generate_text(0, 40)
    texts = [
        f"{generate_text(n, 8)} {replace_random_words(original, n % 3, n)} {generate_text(n + 99, 3)}"
        for n in range(1, 60)
    ]
    texts += ["".join(rng.choices("aaaaaaab", k=300)) for _ in range(20)]
    assert_matches_brute_force(documents(spark, texts), 30, max_group=3)


def test_empty_input(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_dir):
    texts = corpus.load_sample_texts(data_dir / "sf0.001")
    expected = {
        (doc_id, len(text.encode()), len(text.encode()) - len(kept_bytes), len(spans))
        + (hashlib.sha256(kept_bytes).hexdigest(),)
        for (doc_id, text), (spans, kept_bytes) in zip(
            texts.items(), brute_force_repeats(texts.values(), 200)
        )
    }
    result = queries.repeated_bytes(spark, str(data_dir / "sf0.001"))
    assert set(map(tuple, result.collect())) == expected
