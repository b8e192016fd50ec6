import math
import random
from collections import Counter

import pyarrow.parquet as pq

from docketry.llm import queries, top_k
from docketry.llm.sql_statements import NEAREST_VECTORS_SQL
from docketry.llm.top_k import top_k_search
from tests.llm import corpus
from tests.support import assert_same_rows


def brute_force_top_k(rows, k):
    quantized = [
        (vec_id, [math.floor(256 * x) for x in vector])
        for vec_id, vector in rows
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    for i, (query_id, query) in enumerate(quantized):
        if query_id is not None and query_id % 5 == 0:
            candidates = quantized[:i] + quantized[i + 1 :]
            exact_scores = (
                (n, sum(a * b for a, b in zip(query, vector)))
                for n, vector in candidates
            )
            hits = [
                (n, max(1 - 2**63, min(score, 2**63 - 1))) for n, score in exact_scores
            ]
            hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
            yield from ((query_id, rank, *hit) for rank, hit in enumerate(hits[:k], 1))


def assert_matches_brute_force(spark, rows, k, **options):
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    vectors = corpus.with_conflicting_columns(vectors, "score", "rank")
    result = top_k_search(vectors.filter("vec_id % 5 = 0"), vectors, k, **options)
    assert Counter(map(tuple, result.collect())) == Counter(brute_force_top_k(rows, k))


def test_ties_across_tiles_shards_and_merge_levels(spark, monkeypatch):
    for name, value in {
        "_QUERY_TILE": 3,
        "_CORPUS_TILE": 7,
        "_MERGE_FAN_IN": 3,
    }.items():
        monkeypatch.setattr(top_k, name, value)
    rng = random.Random(0)
    rows = [(n, rng.choices([-0.5, -0.001, 0.0, 0.25], k=3)) for n in range(-20, 300)]
    assert_matches_brute_force(spark, rows, 5, shard_numbers=120)


def test_edge_case_vectors_and_fewer_candidates_than_k(spark):
    rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (0, [-1.0, 0.5]),
        (5, None),
        (10, [None, 1.0]),
        (15, [math.nan, 1.0]),
        (1, [-math.inf, 1.0]),
        (20, []),
        (2, [3.0]),
        (None, [3.0, 0.0, 9.0]),
        (25, [1e30, -1e30]),
        (30, [3e6 + 1 / 256, 1.0]),
        (3, [3e6 + 1 / 256, 0.0]),
    ]
    assert_matches_brute_force(spark, rows, 20)


def test_empty_or_query_only_corpus(spark):
    assert_matches_brute_force(spark, [], 5)
    assert_matches_brute_force(spark, [(0, [1.0])], 5)


def test_query_matches_sql(spark, data_dir):
    location = data_dir / "sf0.1"
    embeddings = pq.read_table(location / "embeddings.parquet")
    expected = corpus.run_sql(NEAREST_VECTORS_SQL, embeddings=embeddings)
    assert_same_rows(queries.nearest_vectors(spark, str(location)).toArrow(), expected)
