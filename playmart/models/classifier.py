"""Train, apply, evaluate and persist logistic regression models for binary classification."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.schemas import TableSpec
from playmart.sources.frames import create_small_df
from playmart.sources.scratch import materialise_with_metrics
from playmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_REG_PARAM = 0.003


def assemble_features(columns: Sequence[Column]) -> Column:
    """Assemble columns into the `features` array this module expects, replacing nulls with 0."""
    return F.array(*[F.zeroifnull(column.cast("double")) for column in columns]).alias(
        "features"
    )


def fit(examples: DataFrame, n_features: int) -> LogisticRegressionModel:
    """Fit a model that predicts the boolean `label` from `features` of length `n_features`.

    One all-zero example per class acts as a prior. It keeps probabilities strictly between 0 and 1
    for single-class training data, and yields 0.5 when the training set is empty.
    """
    prior_rows = [
        {"features": [0.0] * n_features, "label": label} for label in (False, True)
    ]
    prior_df = create_small_df(
        examples.sparkSession, prior_rows, "features array<double>, label boolean"
    )
    train_df = examples.select("features", "label").unionByName(prior_df.coalesce(1))
    estimator = LogisticRegression(regParam=_REG_PARAM, tol=1e-4, family="binomial")
    feature_vector = array_to_vector(F.col("features")).alias("features")
    return estimator.fit(train_df.select(feature_vector, F.col("label").cast("double")))


def predict(
    model: LogisticRegressionModel, df: DataFrame, probability_col: str
) -> DataFrame:
    """Add the positive-class probability as `probability_col` and drop `features`.

    The model is applied as a column expression because `model.transform` would send the training
    summary to every task. The summary references the SparkSession, which cannot be serialised
    once it has been used to observe metrics.
    """
    terms = [
        F.col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    ]
    return df.withColumn(
        probability_col, 1 / (1 + F.exp(-sum(terms, model.intercept)))
    ).drop("features")


def roc_auc(predictions: DataFrame, probability_col: str) -> float | None:
    """Return the ROC AUC against `label`, or None if either class is missing."""
    eval_df, class_counts = materialise_with_metrics(
        predictions.filter("label IS NOT NULL").selectExpr(
            probability_col, "double(label) AS label"
        ),
        yes=F.count_if(F.col("label") == 1),
        no=F.count_if(F.col("label") == 0),
    )
    if not (class_counts["yes"] and class_counts["no"]):
        return None
    return BinaryClassificationEvaluator(rawPredictionCol=probability_col).evaluate(
        eval_df
    )


def publish(
    warehouse: Warehouse,
    spec: TableSpec,
    scores: DataFrame,
    model: LogisticRegressionModel,
    auc: float | None,
) -> DataFrame:
    """Save the model and scores, recording the model path and `roc_auc` in the table's notes."""
    model_dir = f"{spec.name}/model-{uuid.uuid4().hex}"
    model.save((warehouse.folder / model_dir).path)
    log.info("ROC AUC of %s after the cutoff: %s", spec.name, auc)
    return warehouse.table(spec).replace(scores, model=model_dir, roc_auc=auc)


def load(warehouse: Warehouse, spec: TableSpec) -> LogisticRegressionModel:
    """Load the model that produced the table's current scores."""
    model_dir = warehouse.table(spec).current().notes["model"]
    return LogisticRegressionModel.load((warehouse.folder / model_dir).path)
