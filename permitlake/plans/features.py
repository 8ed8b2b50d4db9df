"""Per-subject fraud features: process duration, class timing and instructor pass rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, least, lit, when

from permitlake.config import DEFAULT_POLICY, Policy
from permitlake.functions.dates import is_weekend
from permitlake.functions.numbers import fill_null
from permitlake.operators.joins import join_dimension
from permitlake.plans.alerts import (
    detect_instructor_overload,
    get_student_instructor_pairs,
)
from permitlake.plans.compliance import summarise_exams

FEATURES = (
    "classes",
    "total_hours",
    "exams",
    "span_days",
    "weekend_share",
    "overloaded_share",
    "fail_share",
    "days_to_licence",
    "instructor_pass_rate",
)


def compute_instructor_pass_rates(
    classes: DataFrame, exam_summary: DataFrame
) -> DataFrame:
    """Compute the exam pass rate across each instructor's distinct students from the output of `summarise_exams`."""
    return (
        join_dimension(
            get_student_instructor_pairs(classes), exam_summary, "subject_id", "inner"
        )
        .groupBy("instructor")
        .agg((F.sum("passed_exams") / F.sum("exams")).alias("pass_rate"))
    )


def subject_features(
    stored_classes: DataFrame,
    exams: DataFrame,
    updates: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Build the nine `FEATURES` for every subject in silver classes, silver exams or the daily registry updates.

    Counts are 0 for a subject with no rows; other features are null when there is no data to compute them from.
    """
    exam_summary = summarise_exams(exams, policy).select(
        "subject_id", "exams", "passed_exams", "first_exam_date"
    )
    overloads = detect_instructor_overload(stored_classes, policy).select(
        "instructor", "event_date", lit(True).alias("overloaded")
    )
    enriched_classes = join_dimension(
        join_dimension(stored_classes, overloads, ["instructor", "event_date"]),
        compute_instructor_pass_rates(stored_classes, exam_summary),
        "instructor",
    )
    class_features = enriched_classes.groupBy("subject_id").agg(
        count("*").alias("classes"),
        F.sum("class_hours").alias("total_hours"),
        F.min("event_date").alias("first_class_date"),
        datediff(F.max("event_date"), F.min("event_date")).alias("span_days"),
        (count_if(is_weekend("event_date")) / count("*")).alias("weekend_share"),
        (count("overloaded") / count("*")).alias("overloaded_share"),
        F.max("pass_rate").alias("instructor_pass_rate"),
    )
    activation_dates = updates.groupBy("subject_id").agg(
        F.min(when(col("is_active"), col("event_date"))).alias("activated_on")
    )
    derived_columns = {
        **{name: fill_null(name, 0) for name in ("classes", "total_hours", "exams")},
        "fail_share": (col("exams") - col("passed_exams")) / col("exams"),
        "days_to_licence": datediff(
            "activated_on", least("first_class_date", "first_exam_date")
        ),
    }
    all_subjects = exam_summary.join(activation_dates, "subject_id", "full").join(
        class_features, "subject_id", "full"
    )
    return all_subjects.withColumns(derived_columns).select("subject_id", *FEATURES)
