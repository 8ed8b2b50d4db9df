"""Per-feature outlier detection with modified z-scores (Iglewicz and Hoaglin, 1993)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, try_divide

from permitlake.functions.numbers import fill_null
from permitlake.models.scoring import get_top_contribution
from permitlake.operators.quantiles import exact_medians
from permitlake.plans.features import FEATURES

# These convert the median and mean absolute deviations to the standard deviation of a normal distribution.
MEDIAN_DISTANCE_SCALE = 1.4826
MEAN_DISTANCE_SCALE = 1.2533


def compute_robust_scores(
    stored_features: DataFrame,
    feature_cols: Sequence[str] = FEATURES,
    cutoff: float = 3.5,
) -> DataFrame:
    """Return each person's largest absolute modified z-score across features, using exact medians.

    The scale comes from the median absolute deviation, or from the mean absolute deviation when most values
    are equal. Null values and constant features score 0.
    """
    medians = exact_medians(stored_features, feature_cols)
    abs_deviations = stored_features.select(
        "subject_id",
        *(
            F.abs(col(name) - (medians[name] or 0.0)).alias(name)
            for name in feature_cols
        )
    )
    mads = exact_medians(abs_deviations, feature_cols)
    mean_deviations = abs_deviations.agg(*map(avg, feature_cols)).first()
    scales = {
        name: (
            MEDIAN_DISTANCE_SCALE * mads[name]
            if mads[name]
            else MEAN_DISTANCE_SCALE * (mean_deviation or 0.0)
        )
        for name, mean_deviation in zip(feature_cols, mean_deviations, strict=True)
    }
    top = get_top_contribution(
        {
            name: fill_null(try_divide(name, lit(scales[name])), 0.0)
            for name in feature_cols
        }
    )
    return abs_deviations.withColumn("top", top).select(
        "subject_id",
        col("top.value").alias("anomaly_score"),
        col("top.feature").alias("top_feature"),
        (col("top.value") > cutoff).alias("is_anomaly"),
    )
