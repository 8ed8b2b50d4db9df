"""A fraud classifier trained on investigators' verdicts with distributed logistic regression.

Besides its scaled value, each feature contributes a null indicator and a few threshold indicators. These let a
linear model capture non-linear effects: very short training raises the risk, but very long training does not lower it.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    count_if,
    exp,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
    zip_with,
)

from permitlake.functions.parsing import parse_id
from permitlake.models.scoring import SCALING_SCHEMA, Scaling
from permitlake.operators.dedup import keep_latest
from permitlake.operators.frames import create_literal_df
from permitlake.plans.features import FEATURES
from permitlake.storage.scratch import materialize
from permitlake.storage.warehouse import Warehouse

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"

# In standard deviations from the mean.
_THRESHOLDS = (-1.0, -0.5, 0.0, 0.5, 1.0)
# `weights` is null if the training set lacked either class, and `test_auc` if the test set did.
_MODEL_SCHEMA = f"""
    {SCALING_SCHEMA}, thresholds array<double>, penalty double, weights array<double>, intercept double,
    train_people bigint, train_frauds bigint, test_people bigint, test_frauds bigint, test_auc double
"""


def label_people(
    features: DataFrame, reviews: DataFrame, holdout_start: datetime
) -> DataFrame:
    """Add each person's latest decided verdict as `label`, and a `data_split` based on its review time."""
    decided = reviews.withColumn("subject_id", parse_id("subject_id")).dropna(
        subset=["subject_id", "fraud_confirmed"]
    )
    labels = keep_latest(decided, ["subject_id"], ["reviewed_at", "review_id"]).select(
        "subject_id",
        col("fraud_confirmed").alias("label"),
        when(col("reviewed_at") < lit(holdout_start), TRAIN)
        .otherwise(TEST)
        .alias("data_split"),
    )
    return features.join(labels, "subject_id", "left").fillna(
        UNLABELLED, ["data_split"]
    )


def _add_model_terms(
    df: DataFrame, scaling: Scaling, thresholds: Sequence[float]
) -> DataFrame:
    null_flags = array(*map(isnull, scaling.features)).cast("array<double>")
    threshold_flags = (
        expr(f"transform(point, value -> double(value > {threshold}))")
        for threshold in thresholds
    )
    return df.withColumn("point", scaling.point()).withColumn(
        "terms", concat("point", null_flags, *threshold_flags)
    )


def _predict_probability(weights: Sequence[float], intercept: float) -> Column:
    products = zip_with("terms", lit(list(weights)), lambda term, weight: term * weight)
    return 1 / (
        1
        + exp(-aggregate(products, lit(intercept), lambda acc, product: acc + product))
    )


def _fit(examples: DataFrame, regularisation: float) -> tuple[list[float], float]:
    """Return the fitted weights and intercept, rounded to be independent of Spark's gradient summation order."""
    estimator = LogisticRegression(regParam=regularisation, maxIter=25)
    model = estimator.fit(
        examples.select("label", array_to_vector(col("terms")).alias("features"))
    )
    return model.coefficients.toArray().round(5).tolist(), round(model.intercept, 5)


def train_classifier(
    stored_features: DataFrame,
    model_store: Warehouse,
    feature_cols: Sequence[str] = FEATURES,
    penalty: float = 30.0,
) -> None:
    """Fit on the 'train' split only, and save the model with its settings and its metrics on the 'test' split.

    The L2 `penalty` is divided by the number of training examples, so regularisation weakens as that number grows.
    """
    scaling = Scaling.fit(stored_features, feature_cols)
    labelled = materialize(
        _add_model_terms(
            stored_features.filter(isnotnull("label")), scaling, _THRESHOLDS
        ).select("data_split", "terms", col("label").cast("double"))
    )
    is_train = col("data_split") == TRAIN
    is_test = col("data_split") == TEST
    is_fraud = col("label") == 1
    counts = labelled.agg(
        *map(count_if, (is_train, is_train & is_fraud, is_test, is_test & is_fraud))
    ).first()
    train_count, train_fraud_count, test_count, test_fraud_count = counts

    weights = intercept = test_auc = None
    if 0 < train_fraud_count < train_count:
        weights, intercept = _fit(labelled.filter(is_train), penalty / train_count)
        if 0 < test_fraud_count < test_count:
            scored = labelled.filter(is_test).select(
                "label", _predict_probability(weights, intercept).alias("score")
            )
            test_auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(
                scored
            )
    record = (*scaling, _THRESHOLDS, penalty, weights, intercept, *counts, test_auc)
    model_store.write_json(
        "classifier",
        create_literal_df(stored_features.sparkSession, [record], _MODEL_SCHEMA),
    )


def read_classifier(model_store: Warehouse) -> DataFrame:
    """Read the saved model: one row of scaling, weights, settings and test metrics."""
    return model_store.read_json("classifier", _MODEL_SCHEMA)


def score_with_classifier(features: DataFrame, model_store: Warehouse) -> DataFrame:
    """Add each person's `fraud_probability`, falling back to the training fraud rate if no model could be fitted."""
    model = read_classifier(model_store).first()
    if model.weights is None:
        return features.withColumn(
            "fraud_probability", lit(model.train_frauds / max(model.train_people, 1))
        )
    expanded = _add_model_terms(features, Scaling.stored_in(model), model.thresholds)
    return expanded.select(
        *features.columns,
        _predict_probability(model.weights, model.intercept).alias("fraud_probability"),
    )
