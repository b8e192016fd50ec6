from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from docketry.llm import mixing, queries
from docketry.llm.mixing import MixtureConfig, mix_documents, plan_mix
from tests.llm import corpus
from tests.llm.corpus import documents, generate_text


def expected_targets(source_sizes: dict) -> dict:
    sources = sorted(source_sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (5, 2, 1)[index % 3] for index, source in enumerate(sources)}
    targets = {}
    while True:
        scale = (sum(source_sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if scale * weights[source] > 3 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * source_sizes[source]
            del weights[source]


def assert_matches_targets(plan):
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    source_sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in expected_targets(source_sizes).items():
        rows, sampling_rate = rows_by_source[source], target / max(
            source_sizes[source], 1
        )
        assert all(
            r.source_size == source_sizes[source] and r.target == pytest.approx(target)
            for r in rows
        )
        assert all(
            abs(r.copies - sampling_rate) < 1 and r.taken == r.copies * r.size
            for r in rows
        )
        duplicate_counts = Counter((row.doc_id, row.size) for row in rows)
        max_group_size = max(
            count * size for (_, size), count in duplicate_counts.items()
        )
        assert abs(sum(row.taken for row in rows) - target) <= max_group_size / 2 + 1e-6


def test_targets_are_capped_redistributed_and_met(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_SOURCES_PER_RANGE", 3)
    doc_counts = {
        "Z": 2,
        "a": 400,
        "é": 150,
        "b10": 100,
        "b2": 40,
        "": 30,
        "🙂": 9,
        "～": 300,
    }
    sources = Counter(doc_counts).elements()
    rows = [
        (n, generate_text(n, 5 + n % 90), source) for n, source in enumerate(sources)
    ]
    rows += [*corpus.make_edge_case_rows(), (8000, None, "wordless")]
    docs = corpus.with_conflicting_columns(documents(spark, rows), "target", "copies")
    plan = plan_mix(docs).collect()
    assert Counter((r.doc_id, r.size) for r in plan) == Counter(
        (doc_id, len(corpus.split_words(text))) for doc_id, text, _ in rows
    )
    assert_matches_targets(plan)
    assert {row.copies for row in plan if row.source == ""} == {3}

    mixed_df = mix_documents(docs.repartition(5))
    assert corpus.get_executed_plan(mixed_df).count("hashpartitioning") == 1
    assert corpus.get_executed_plan(mixed_df).count("regexp_extract_all") == 1
    mixed_rows = mixed_df.collect()
    corpus.assert_conflicting_columns_preserved(mixed_rows)
    planned_copies = Counter(row.doc_id for row in plan for _ in range(row.copies))
    assert Counter(row.doc_id for row in mixed_rows) == planned_copies


def test_sampling_is_weighted_by_preference_column(spark):
    docs = documents(spark, ["one two"] * 8000).withColumn("good", col("doc_id") % 2)
    plan = plan_mix(docs, MixtureConfig(share=1.5, preference="good")).collect()
    upsampled_counts = Counter(row.doc_id % 2 for row in plan if row.copies == 2)
    assert upsampled_counts.total() == 4000
    assert upsampled_counts[1] / 4000 == pytest.approx(0.625, abs=0.02)


def test_long_document_at_cutoff_is_replaced_by_shorter_ones(spark):
    rows = [
        (n, "word " * (10 if n % 40 else 700), f"source {n // 40}") for n in range(400)
    ]
    plan_df = plan_mix(documents(spark, rows), MixtureConfig(weights=[1], share=0.3))
    # Each source's target is 327 words. A short document that straddles the cutoff is included.
    assert {
        sampled_words
        for _, sampled_words in plan_df.groupBy("source").sum("taken").collect()
    } == {320, 330}


def test_only_blocks_at_cutoff_are_sorted(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_RUNNERS_UP", 15)
    word_counts = [n * n % 7 for n in range(200)]
    targets = [
        0.0,
        0.5,
        float(sum(word_counts[:50])),
        123.4,
        sum(word_counts) - 1.0,
        float(sum(word_counts)),
    ]
    rows = [
        (str(t), n / 200, n, word_counts[n], t, n // 10)
        for t in targets
        for n in range(200)
    ]
    ranked_df = spark.createDataFrame(
        rows, ["origin", "rank", "key", "words", "wanted", "block"]
    )
    candidates = mixing._get_cutoff_candidates(ranked_df).collect()
    for target in targets:
        gaps = [(n, target - sum(word_counts[:n])) for n in range(200)]
        past_cutoff = [(n, gap) for n, gap in gaps if word_counts[n] > gap or gap <= 0]
        actual = sorted(
            (row.key, row.gap) for row in candidates if row.wanted == target
        )
        assert (
            actual == past_cutoff[: len(actual)]
            and min(len(past_cutoff), 15) <= len(actual) <= 30
        )


def test_empty_input(spark):
    assert mix_documents(documents(spark, [])).collect() == []


def test_source_mix_query_meets_targets(spark, data_dir):
    assert_matches_targets(
        queries.source_mix(spark, str(data_dir / "sf0.01")).collect()
    )
