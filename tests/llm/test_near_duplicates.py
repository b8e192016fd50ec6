import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from docketry.llm import near_duplicates, queries, shingles
from docketry.llm.components import connected_components
from docketry.llm.hashing import splitmix64_mix
from docketry.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from docketry.llm.staging import Workspace
from docketry.llm.weighted_minhash import compute_weighted_minhash
from tests.llm import corpus
from tests.llm.corpus import documents, replace_random_words, generate_text


def brute_force_clusters(texts: dict[int, str]) -> dict[int, int]:
    """Map each document ID to its cluster ID using all-pairs weighted Jaccard similarity."""
    shingle_counts = {}
    for text in set(texts.values()):
        words = corpus.split_words(text.lower())
        shingle_counts[text] = Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )
    doc_freq = Counter(
        shingle for counts in shingle_counts.values() for shingle in counts
    )
    idf = {
        shingle: 2 - math.log(n) / math.log(len(shingle_counts) + 1)
        for shingle, n in doc_freq.items()
    }
    weights = {
        t: {s: (1 + math.log(n)) * idf[s] for s, n in shingle_counts[t].items()}
        for t in shingle_counts
    }
    total_weights = {
        text: sum(doc_weights.values()) for text, doc_weights in weights.items()
    }
    clusters = {text: {text} for text in shingle_counts}
    for a, b in combinations(shingle_counts, 2):
        intersection = sum(
            min(weights[a][s], weights[b][s])
            for s in shingle_counts[a].keys() & shingle_counts[b].keys()
        )
        if intersection >= 0.8 * (total_weights[a] + total_weights[b] - intersection):
            merged = clusters[a] | clusters[b]
            clusters |= dict.fromkeys(merged, merged)
    return {n: min(m for m in texts if texts[m] in clusters[texts[n]]) for n in texts}


@pytest.mark.parametrize("spread", [0.1, 0.5, 2.0])
def test_minhash_collision_rate_approximates_weighted_jaccard(spread):
    rng = np.random.default_rng(1)
    features = splitmix64_mix(np.arange(1, 601, dtype=np.uint64))
    weights_a = rng.uniform(0.2, 6, 600)
    weights_b = weights_a * np.exp(rng.normal(0, spread, 600))
    weights_a[:30] = weights_b[-30:] = 0
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    signature_a, signature_b = (
        compute_weighted_minhash(features[w > 0], w[w > 0], 4000)
        for w in (weights_a, weights_b)
    )
    assert (signature_a == signature_b).mean() == pytest.approx(similarity, abs=0.03)


def test_clusters_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_TILE_SHINGLES", 4096)
    monkeypatch.setattr(near_duplicates, "_BLOCK_BITS", 15)
    monkeypatch.setattr(shingles, "_TEXT_BYTES_PER_BUCKET", 50_000)
    # Variants of an absent original, a chain of small edits, and distinct texts sharing a passage.
    texts = [
        replace_random_words(
            replace_random_words(generate_text(1, 200), 3, n % 9), 1 + n % 3, 50 + n
        )
        for n in range(90)
    ]
    texts.append(generate_text(2, 200))
    for step in range(12):
        texts.append(replace_random_words(texts[-1], 3, 200 + step))
    texts += [
        f"{generate_text(3, 100)} {generate_text(300 + n, 40)}" for n in range(30)
    ]
    texts += [
        generate_text(4, 90),
        generate_text(4, 90),
        generate_text(4, 90).replace("a", "A").replace(" ", "\t "),
    ]
    # Copies truncated at either end, so that their total weights differ widely.
    texts += [
        replace_random_words(generate_text(5, 150)[n % 7 * 60 : 1100 - n * 9], n % 2, n)
        for n in range(50)
    ]
    expected = brute_force_clusters(dict(enumerate(texts)))
    actual = cluster_near_duplicates(documents(spark, texts)).collect()
    assert {row.doc_id: row.class_id for row in actual} == expected
    assert all(
        row.class_size == list(expected.values()).count(row.class_id) for row in actual
    )
    assert expected[102] == 90 and expected[104] == 104 and expected[135] == 133


def test_shared_template_does_not_trigger_pairwise_comparison(spark, monkeypatch):
    original_stray_tiles = near_duplicates._stray_tiles
    row_counts = []

    def spy_stray_tiles(*args):
        tiles_df = original_stray_tiles(*args)
        row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(near_duplicates, "_stray_tiles", spy_stray_tiles)
    texts = [
        f"{generate_text(0, 100)} {generate_text(n, 8 + n % 3)}" for n in range(1, 2001)
    ]
    clusters_df = cluster_near_duplicates(documents(spark, texts))
    assert clusters_df.filter("class_size > 1").count() == 0 and row_counts == [0]


def test_deduplication_keeps_one_row_per_cluster(spark):
    near_duplicate_rows = [
        (n, replace_random_words(generate_text(1, 300), n % 3, n), "web")
        for n in range(3, 200)
    ]
    docs = documents(
        spark,
        [
            *near_duplicate_rows,
            *corpus.make_edge_case_rows(),
            (9006, generate_text(9006, 70), "other"),
        ],
    )
    deduplicated_df = drop_near_duplicates(
        corpus.with_conflicting_columns(docs, "identity", "tie")
    )
    rows = deduplicated_df.collect()
    assert deduplicated_df.columns[:3] == docs.columns
    corpus.assert_conflicting_columns_preserved(rows)
    expected = [3, 9001, None, 9005, 9006, 9007, 9007, 9009]
    assert Counter(row.doc_id for row in rows) == Counter(expected)


def test_every_edge_case_row_is_assigned_a_cluster(spark):
    docs = corpus.with_conflicting_columns(
        documents(spark, corpus.make_edge_case_rows()), "class_id"
    )
    rows = cluster_near_duplicates(docs).collect()
    corpus.assert_conflicting_columns_preserved(rows)
    expected_counts = {
        (9001, 4): 4,
        (None, 1): 1,
        (9005, 1): 1,
        (9006, 2): 2,
        (9007, 1): 2,
        (9009, 1): 1,
    }
    assert Counter((row.class_id, row.class_size) for row in rows) == expected_counts


def test_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_connected_components_of_path_and_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(40)] + [(100, n) for n in range(101, 150)] + [(7, 7)]
    )
    components_df = connected_components(
        Workspace(spark), spark.createDataFrame(edges, "a long, b long")
    )
    nodes_by_component = defaultdict(list)
    for node, component in sorted(components_df.select("node", "component").collect()):
        nodes_by_component[component].append(node)
    assert list(nodes_by_component.values()) == [list(range(41)), list(range(100, 150))]


def test_query_matches_brute_force(spark, data_dir):
    actual = queries.near_duplicates(spark, str(data_dir / "sf0.001")).collect()
    expected = brute_force_clusters(corpus.load_sample_texts(data_dir / "sf0.001"))
    assert {row.doc_id: row.class_id for row in actual} == expected
