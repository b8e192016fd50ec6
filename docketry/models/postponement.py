"""Predict the probability that a hearing is postponed, from features known before it starts."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from docketry import codes
from docketry.functions.dates import days_between, start_of_day
from docketry.functions.expressions import literal, alias_expressions
from docketry.operators.combine import aggregate
from docketry.sources.scratch import new_scratch_path, write_with_metrics, write_table

_ID_AND_LABEL_COLUMNS = ("id_processo_audiencia", "status")

# A booking entered after the start is unavailable at prediction time, so treat it as missing.
_NOTICE_DAYS = f"if(dt_marcacao <= dt_audiencia, {days_between('dt_marcacao', 'dt_audiencia')}, NULL)"

# String predictors are categorical and feature-hashed, so an unseen court just has no weight yet.
PREDICTORS = {
    "category": "categoria",
    "type": "string(id_tipo_audiencia)",
    "modality": "modalidade",
    "court": "string(id_orgao_julgador)",
    "case_class": "string(id_classe_judicial)",
    "notice_weeks": f"string(if({_NOTICE_DAYS} > 42, 6, {_NOTICE_DAYS} DIV 7))",
    "time_of_day": "(hour(dt_audiencia) - 12) / 4",
}

# Precision of the Gaussian (L2) prior on the weights, which regularizes courts with few hearings.
_PRIOR_PRECISION = 8.0


def fit(
    examples: DataFrame, num_examples: int, path: str | None = None
) -> LogisticRegressionModel:
    """Fit and save a logistic regression on hearings with ``PREDICTORS`` and ``label``.

    ``num_examples`` is the input row count. Identical examples are aggregated into one weighted
    row, so the cost per iteration is independent of volume.

    Return the model reloaded from storage. The fitted instance references the session in its
    training summary, which Spark 4.1 cannot serialize for executors once the session has observed
    any metrics.
    """
    path = path or new_scratch_path(examples.sparkSession, "model")
    weighted_examples = write_table(
        aggregate(examples, [*PREDICTORS, "label"], weight="double(count(*))")
    )
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=_PRIOR_PRECISION / num_examples,
        standardization=False,
        tol=1e-4,
    )
    estimator.fit(_with_features(weighted_examples)).save(path)
    return LogisticRegressionModel.load(path)


def predict_postponements(
    labelled: DataFrame, cutoff: date, model_path: str | None = None
) -> DataFrame:
    """Train on the hearings before ``cutoff`` and predict ``prob_adiada`` for later ones."""
    examples, train_metrics = write_with_metrics(
        labelled.selectExpr(
            *_ID_AND_LABEL_COLUMNS,
            f"double(status = {literal(codes.POSTPONED)}) AS label",
            f"dt_audiencia < {start_of_day(cutoff)} AS is_past",
            *alias_expressions(PREDICTORS),
        ),
        {"count": "count_if(is_past)", "postponed": "count_if(is_past AND label = 1)"},
    )
    scoring_examples = examples.filter("NOT is_past")
    if train_metrics["postponed"] in (0, train_metrics["count"]):
        # A classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        base_rate = (train_metrics["postponed"] + 1) / (train_metrics["count"] + 2)
        return scoring_examples.selectExpr(
            *_ID_AND_LABEL_COLUMNS, f"{literal(base_rate)} AS prob_adiada"
        )
    model = fit(examples.filter("is_past"), train_metrics["count"], model_path)
    predictions = model.transform(_with_features(scoring_examples))
    return predictions.select(
        *_ID_AND_LABEL_COLUMNS,
        vector_to_array(predictions["probability"])[1].alias("prob_adiada"),
    )


def _with_features(examples: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=list(PREDICTORS), outputCol="features", numFeatures=1 << 13
    )
    return hasher.transform(examples)
