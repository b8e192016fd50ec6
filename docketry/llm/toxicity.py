"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration.

The feature lexicon is learned from the labelled data, so it covers any language in that data.
Training features are computed out-of-fold to prevent target leakage, which would make the trees
rely too heavily on the lexicon for unseen texts. One fold is also held out from tree training for
calibration.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    broadcast,
    col,
    expr,
    greatest,
    lit,
    pmod,
    sqrt,
    when,
    xxhash64,
)

from docketry.llm.batches import chunk_by_bytes
from docketry.llm.columns import valid_utf8_text, unwrap_columns, wrap_columns
from docketry.llm.staging import Workspace
from docketry.llm.toxicity_features import (
    FEATURES,
    Lexicon,
    extract_text_features,
    count_document_frequencies,
)

_FOLDS = 5
_CHUNK_BYTES = 4 << 20

# A term's strength is the Wilson lower bound, with z-score _DEVIATIONS, on the toxic rate of texts
# containing it. It must exceed the base rate by at least _LEAST_LIFT * (1 - base rate).
_DEVIATIONS, _LEAST_LIFT = 2.0, 0.2

# Weight of the raw probability in the score. Breaks ties where the calibration curve is flat.
_TIE_BREAK = 1e-3


@dataclass(frozen=True)
class TrainingConfig:
    """Training limits and hyperparameters. At most ``max_labels`` ids are sampled, by hash."""

    max_labels: int = 30_000
    max_terms: int = 20_000
    trees: int = 16
    depth: int = 3
    step_size: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. If trained on one class, it has no trees and predicts ``toxic_share``."""

    toxic_share: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column to ``docs`` with the probability that each text is toxic.

        The score depends only on the full text, with null treated as empty. Invalid UTF-8 bytes
        are replaced with U+FFFD. Requires no shuffle.
        """
        if self.trees is None:
            return docs.withColumn("score", lit(self.toxic_share))
        features = _build_feature_column(self.lexicon, valid_utf8_text(), lit(_FOLDS))
        predictions = self.trees.transform(
            wrap_columns(docs, features=array_to_vector(features))
        )
        raw_probability = vector_to_array(col("probability"))[1]
        score = (1 - _TIE_BREAK) * col("calibrated") + _TIE_BREAK * raw_probability
        return unwrap_columns(self.calibration.transform(predictions), score=score)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on the documents whose ``doc_id`` has a ``toxic`` label (0 or 1) in ``labels``.

    Null ids and labels are ignored. Texts are deduplicated, and conflicting labels resolve to
    toxic. If there are no labelled texts, the model always predicts 0.
    """
    labels_by_doc = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    sampled_labels = (
        labels_by_doc.agg(
            F.max((col("toxic").cast("int") > 0).cast("int")).alias("label")
        )
        .orderBy(xxhash64(lit(config.seed), "doc_id"), "doc_id")
        .limit(config.max_labels)
    )
    texts = docs.select("doc_id", valid_utf8_text().alias("text"))
    labelled = texts.join(broadcast(sampled_labels), "doc_id")
    fold = pmod(xxhash64(lit(config.seed), "text"), lit(_FOLDS)).cast("int")
    with Workspace(docs.sparkSession) as workspace:
        sample, metrics = workspace.measured(
            labelled.groupBy("text")
            .agg(F.max("label").alias("label"))
            .withColumn("fold", fold),
            toxic="count_if(label = 1)",
            # Equals 4 when both classes occur in fold 0 (the holdout) as well as outside it.
            kinds="size(collect_set(2 * label + int(fold = 0)))",
        )
        toxic_share = metrics["toxic"] / max(metrics["count"], 1)
        if toxic_share in (0, 1):
            return ToxicityModel(toxic_share)

        lexicon = _fit_lexicon(sample, toxic_share, config.max_terms)
        features = _build_feature_column(lexicon, col("text"), col("fold"))
        # Use deterministic partitioning and order, since split candidates are sampled by position.
        features_df = (
            workspace.table(sample.select("label", "fold", features.alias("values")))
            .repartitionById(_FOLDS, "fold")
            .sortWithinPartitions("values", "label")
            .withColumn("features", array_to_vector(col("values")))
        )
        use_holdout = metrics["kinds"] == 4
        trees = GBTClassifier(
            maxIter=config.trees,
            maxDepth=config.depth,
            stepSize=config.step_size,
            maxBins=128,
            seed=config.seed,
        ).fit(features_df.filter("fold > 0") if use_holdout else features_df)
        calibration = IsotonicRegression(
            featuresCol="probability", featureIndex=1, predictionCol="calibrated"
        ).fit(
            trees.transform(
                features_df.filter("fold = 0") if use_holdout else features_df
            )
        )
    return ToxicityModel(toxic_share, lexicon, trees, calibration)


def _fit_lexicon(sample: DataFrame, toxic_share: float, max_terms: int) -> Lexicon:
    """Select the strongest terms, with one out-of-fold strength per fold, then one on all folds."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_bytes(batches, "text", _CHUNK_BYTES):
            group_ids = 2 * chunk["fold"].to_numpy() + chunk["label"].to_numpy()
            yield from count_document_frequencies(chunk["text"], group_ids, 2 * _FOLDS)

    def compute_strength(held_out_fold: int) -> Column:
        folds = [fold for fold in range(_FOLDS) if fold != held_out_fold]
        num_clean, num_toxic = (
            expr(" + ".join(f"n{2 * f + label}" for f in folds)) for label in (0, 1)
        )
        num_texts = num_clean + num_toxic
        z_squared = _DEVIATIONS**2
        margin = _DEVIATIONS * sqrt(
            num_toxic * num_clean / greatest(num_texts, lit(1)) + z_squared / 4
        )
        lower_bound = (num_toxic + z_squared / 2 - margin) / (num_texts + z_squared)
        return when(
            lower_bound >= toxic_share + _LEAST_LIFT * (1 - toxic_share), lower_bound
        ).otherwise(0.0)

    top_terms = (
        sample.mapInArrow(count_terms, "term string, counts array<int>")
        .groupBy("term")
        .agg(
            *(
                F.sum(col("counts")[group]).alias(f"n{group}")
                for group in range(2 * _FOLDS)
            )
        )
        .select(
            "term", array(*map(compute_strength, range(_FOLDS + 1))).alias("strengths")
        )
        .filter(array_max("strengths") > 0)
        .orderBy(array_max("strengths").desc(), "term")
        .limit(max_terms)
        .collect()
    )
    strengths = np.array([row.strengths for row in top_terms]).reshape(-1, _FOLDS + 1)
    return Lexicon([row.term for row in top_terms], strengths)


def _build_feature_column(
    lexicon: Lexicon, text: Column, held_out_fold: Column
) -> Column:
    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array, folds: pa.Array) -> pa.Array:
        batch = pa.record_batch({"text": texts, "fold": folds})
        feature_chunks = [
            extract_text_features(
                chunk["text"], lexicon, chunk["fold"].to_numpy()
            ).ravel()
            for chunk in chunk_by_bytes([batch], "text", _CHUNK_BYTES)
        ]
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(FEATURES)
        return pa.ListArray.from_arrays(
            offsets, np.concatenate([np.empty(0), *feature_chunks])
        )

    return extract_features(text, held_out_fold)
