"""Feature scaling and score post-processing shared by the models."""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col, lit, struct

from permitlake.operators.ordering import with_dense_keys
from permitlake.storage.scratch import materialize

SCALING_SCHEMA = "features array<string>, means array<double>, deviations array<double>"

_RANK_ERROR = 0.001


def _signed_log(name: str) -> str:
    return f"signum({name}) * log1p(abs({name}))"


class Scaling(NamedTuple):
    """Feature scaling: a signed log transform to compress long tails, followed by standardisation."""

    features: Sequence[str]
    means: Sequence[float]
    deviations: Sequence[float]

    @classmethod
    def fit(cls, df: DataFrame, feature_cols: Sequence[str]) -> "Scaling":
        """Compute the scaling statistics, rounded so that Spark's summation order cannot change a model."""
        log_exprs = [_signed_log(name) for name in feature_cols]
        means, stddevs = df.agg(
            array(
                *(F.expr(f"coalesce(round(avg({expr}), 6), 0)") for expr in log_exprs)
            ),
            array(
                *(
                    F.expr(f"coalesce(nullif(round(stddev_pop({expr}), 6), 0), 1)")
                    for expr in log_exprs
                )
            ),
        ).first()
        return cls(list(feature_cols), means, stddevs)

    @classmethod
    def stored_in(cls, model: Row) -> "Scaling":
        return cls(model.features, model.means, model.deviations)

    def point(self) -> Column:
        """Return the scaled features as an array column. Nulls and constant features map to exactly 0."""
        scaled = (
            f"({_signed_log(name)} - {mean}D) / {stddev}D"
            for name, mean, stddev in zip(*self, strict=True)
        )
        return array(
            *(F.expr(f"coalesce(rint({expr} * 10000) / 10000, 0)") for expr in scaled)
        )


def get_top_contribution(contributions: Mapping[str, Column]) -> Column:
    """Return a struct of the largest contribution's `value` and `feature` name."""
    structs = (
        struct(value.alias("value"), lit(name).alias("feature"))
        for name, value in contributions.items()
    )
    return array_max(array(*structs))


def flag_top_percent(scores: DataFrame, percent: float = 1) -> DataFrame:
    """Set `is_anomaly` for exactly the top `percent` of rows by `anomaly_score`, rounded up. Smaller ids win ties.

    An approximate quantile gives a guaranteed lower bound on the cutoff, so only rows at or above it are ranked.
    """
    stored_scores = materialize(scores)
    score = col("anomaly_score")
    num_rows = stored_scores.count()
    num_flagged = math.ceil(num_rows * percent / 100)
    if not num_flagged:
        return stored_scores.withColumn("is_anomaly", lit(False))
    quantile = max(1 - (num_flagged + 1) / num_rows - 2 * _RANK_ERROR, 0.0)
    (lower_bound,) = stored_scores.approxQuantile(
        "anomaly_score", [quantile], _RANK_ERROR
    )
    candidates = stored_scores.filter(score >= lower_bound).select(
        "anomaly_score", "subject_id"
    )
    cutoff_row = (
        with_dense_keys(candidates, "rank", [score.desc(), "subject_id"])
        .filter(col("rank") == num_flagged)
        .first()
    )
    wins_tie = (score == cutoff_row.anomaly_score) & (
        col("subject_id") <= cutoff_row.subject_id
    )
    return stored_scores.withColumn(
        "is_anomaly", (score > cutoff_row.anomaly_score) | wins_tie
    )
