"""Investigation outputs: a ranked queue, completion gaps and a dossier per subject."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_if,
    desc,
    flatten,
    isnotnull,
    lit,
    row_number,
    sort_array,
    struct,
    substring,
    when,
)

from permitlake.feeds import Feeds
from permitlake.functions.dates import format_date
from permitlake.functions.numbers import fill_null
from permitlake.operators.frames import union_by_name
from permitlake.plans import alerts as severities
from permitlake.plans.compliance import CRITICAL


def investigation_queue(
    subjects: DataFrame, alerts: DataFrame, size: int = 100
) -> DataFrame:
    """Rank the top `size` critical-risk subjects. Each task keeps its own top rows, so only those are merged."""
    alert_counts = (
        alerts.filter(isnotnull("subject_id"))
        .groupBy("subject_id")
        .agg(
            count_if(col("severity") == severities.CRITICAL).alias("critical_alerts"),
            count_if(col("severity") == severities.HIGH).alias("high_alerts"),
        )
    )
    rank_columns = ["critical_alerts", "high_alerts", "failed_exams", "licence_date"]
    sort_order = [*map(desc, rank_columns), asc("subject_id")]
    return (
        subjects.filter(col("risk_tier") == CRITICAL)
        .join(alert_counts, "subject_id", "left")
        .select("subject_id", *rank_columns)
        .fillna(0)
        .orderBy(*sort_order)
        .limit(size)
        .select(row_number().over(Window.orderBy(*sort_order)).alias("queue_rank"), "*")
    )


def completion_gaps(subjects: DataFrame) -> DataFrame:
    """List each incomplete subject's unmet requirements as `gaps`. Takes the output of `assess_compliance`."""
    requirements = {
        "no_theory_class": col("theory_classes") > 0,
        "no_practice_class": col("practice_classes") > 0,
        "no_medical_exam": col("has_medical"),
        "no_psychological_exam": col("has_psychological"),
        "no_coordination_exam": col("has_coordination"),
        "failed_exam": fill_null("all_passed", True),
    }
    gaps = array_compact(
        array(
            *(
                when(~fill_null(is_met, False), gap)
                for gap, is_met in requirements.items()
            )
        )
    )
    return subjects.filter("NOT process_complete").select(
        "subject_id", "risk_tier", gaps.alias("gaps")
    )


def build_timeline_entries(silver: Feeds) -> DataFrame:
    """Format each silver row as a text entry, prefixed with its date so that entries sort chronologically."""

    def format_entries(df: DataFrame, event_type: str, *fields: Column) -> DataFrame:
        values = (fill_null(field.cast("string"), "") for field in fields)
        return df.select(
            "subject_id",
            concat_ws("|", format_date("event_date"), lit(event_type), *values).alias(
                "entry"
            ),
        )

    return union_by_name(
        [
            format_entries(
                silver.classes, "class", col("class_type"), col("class_hours")
            ),
            format_entries(
                silver.exams,
                "exam",
                col("exam_type"),
                when(col("passed"), "pass").otherwise("fail"),
            ),
            format_entries(silver.registry, "licence", col("licence_status")),
        ]
    )


def build_dossiers(
    compliance: DataFrame, alerts: DataFrame, silver: Feeds
) -> DataFrame:
    """Add each subject's sorted `alert_types` and full `timeline` to their compliance row.

    A dossier must be a single record. Entries are collected and sorted per month, spreading the work across tasks,
    so that even for a skewed key such as a placeholder id the final step only concatenates sorted arrays.
    """
    monthly_entries = (
        build_timeline_entries(silver)
        .groupBy("subject_id", substring("entry", 1, len("yyyy-MM")).alias("month"))
        .agg(sort_array(collect_list("entry")).alias("entries"))
        .select("subject_id", struct("month", "entries").alias("piece"))
    )
    subject_details = (
        union_by_name(
            [monthly_entries, alerts.select("subject_id", "alert_type").dropna()]
        )
        .groupBy("subject_id")
        .agg(
            sort_array(collect_set("alert_type")).alias("alert_types"),
            flatten(sort_array(collect_list("piece")).entries).alias("timeline"),
        )
    )
    return compliance.join(subject_details, "subject_id")
