import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from docketry.llm import queries
from docketry.llm.toxicity import TrainingConfig, fit_toxicity
from docketry.llm.toxicity_features import FEATURES, Lexicon, extract_text_features
from tests.llm import corpus
from tests.llm.corpus import documents, generate_text

LABELS_SCHEMA = "doc_id long, toxic int"


def test_features_for_handcrafted_texts():
    # The insults are synthetic test data.
    texts = ["You 1d10t!", "idiooot, so to you", "you", "Grumbly GRUMBLES here", ""]
    lexicon = Lexicon(["grumbly", "grum*"], np.array([[0.9], [0.6]]))
    matrix = extract_text_features(pa.array(texts), lexicon, np.zeros(len(texts), int))
    features = dict(zip(FEATURES, matrix.T.tolist()))
    assert features["insult_density"] == [1 / 2, 1 / 4, 0, 0, 0]
    assert features["obfuscation_rate"] == [1 / 2, 1 / 4, 0, 0, 0]
    assert features["second_person_proximity"] == [1, 1 / 3, 0, 0, 0]
    assert features["exclamation_rate"] == [1 / 10, 0, 0, 0, 0]
    assert features["shouting_rate"] == [0, 0, 0, 1 / 3, 0]
    assert features["word_peak"] == [0, 0, 0, 0.9, 0]
    assert features["stem_total"] == pytest.approx([0, 0, 0, 2 * 0.6**4, 0])


def test_detects_learned_insult_at_end_of_long_text(spark):
    texts = [
        generate_text(n, 10 + 3 * n) + " zorblat" * (n % 4 == 0) for n in range(200)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(200)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (777, 1),
    ]
    docs = documents(
        spark,
        [
            *texts,
            generate_text(500, 30_000) + " Z0rblat!",
            *corpus.make_edge_case_rows(),
        ],
    )
    docs = corpus.with_conflicting_columns(
        docs, "score", "label", "features", "probability"
    )
    model = fit_toxicity(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA), TrainingConfig(trees=3)
    )
    rows = model.score(docs).collect()
    corpus.assert_conflicting_columns_preserved(rows)
    assert len(rows) == docs.count() and all(0 <= row.score <= 1 for row in rows)
    assert {row.doc_id for row in rows if row.score >= 0.5} == set(range(0, 201, 4))
    assert model.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.0), ([(0, 0)], 0.0), ([(0, 1)], 1.0)]
)
def test_single_class_labels_produce_constant_score(spark, labels, score):
    docs = documents(spark, ["one", None])
    model = fit_toxicity(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert [row.score for row in model.score(docs).collect()] == [score, score]


def test_query_is_accurate_on_holdout_without_label_leakage(spark, data_dir, tmp_path):
    labels = pq.read_table(data_dir / "sf0.1" / "labels.parquet").to_pylist()
    holdout_labels = {
        r["doc_id"]: r["toxic"]
        for r in labels
        if zlib.crc32(b"%d" % r["doc_id"]) % 5 == 0
    }
    # Flip the holdout labels so that any leakage into training hurts accuracy.
    poisoned_labels = [
        {**row, "toxic": row["toxic"] ^ (row["doc_id"] in holdout_labels)}
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(poisoned_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(
        data_dir / "sf0.1" / "documents.parquet"
    )

    rows = queries.toxicity_scores(spark, str(tmp_path)).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    holdout_results = [
        (row.score, row.predicted, holdout_labels[row.doc_id])
        for row in rows
        if row.doc_id in holdout_labels
    ]
    score, predicted, toxic = np.array(holdout_results).T
    assert (predicted * toxic).sum() > 0.95 * predicted.sum()
    # About 6% of the texts labelled toxic contain no insult, which caps any model's recall.
    assert (predicted * toxic).sum() > 0.95 * 0.94 * toxic.sum()
    assert ((score - toxic) ** 2).mean() < 0.01
