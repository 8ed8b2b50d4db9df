"""Temporal analysis: licence history, point-in-time status and time to completion."""

from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_compact,
    array_contains,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    explode,
    expr,
    flatten,
    greatest,
    isnotnull,
    isnull,
    lag,
    last_day,
    lead,
    least,
    lit,
    max_by,
    month,
    row_number,
    sequence,
    size,
    when,
    year,
)

from permitlake.config import DEFAULT_POLICY, Policy
from permitlake.feeds import get_arrival_order_columns
from permitlake.functions.dates import month_start
from permitlake.functions.numbers import fill_null
from permitlake.operators.dedup import keep_latest
from permitlake.operators.frames import union_by_name
from permitlake.operators.groups import group_including_empty
from permitlake.operators.joins import as_of_join
from permitlake.operators.quantiles import grouped_quantiles
from permitlake.plans.compliance import RISK_TIERS, risk_tier

NEW_PERSON = "NEW"


def get_latest_daily_updates(cleaned_registry: DataFrame) -> DataFrame:
    """Return the latest registry update per subject and day, so rows per subject are bounded by the date range."""
    return keep_latest(
        cleaned_registry,
        ["subject_id", "event_date"],
        get_arrival_order_columns(cleaned_registry),
    )


def build_licence_history(updates: DataFrame) -> DataFrame:
    """Build an SCD type 2 dimension from daily updates: one version per run of equal statuses, `valid_to` exclusive."""
    subject_window = Window.partitionBy("subject_id").orderBy("event_date")
    numbered_updates = updates.withColumns(
        {
            "update_no": row_number().over(subject_window),
            "update_count": count("*").over(Window.partitionBy("subject_id")),
            "status_before": lag("licence_status").over(subject_window),
        }
    )
    status_changes = numbered_updates.filter(
        "update_no = 1 OR NOT (licence_status <=> status_before)"
    )
    valid_to = lead("event_date").over(subject_window)
    next_change_no = coalesce(
        lead("update_no").over(subject_window), col("update_count") + 1
    )
    return status_changes.select(
        "subject_id",
        row_number().over(subject_window).alias("version_no"),
        "licence_status",
        col("event_date").alias("valid_from"),
        valid_to.alias("valid_to"),
        isnull(valid_to).alias("is_current"),
        (next_change_no - col("update_no")).alias("updates"),
    )


def activations(updates: DataFrame) -> DataFrame:
    """Return the first date on which each subject's licence was active."""
    return (
        updates.filter("is_active")
        .groupBy("subject_id")
        .agg(F.min("event_date").alias("activated_on"))
    )


def with_licence_status_at_class(classes: DataFrame, updates: DataFrame) -> DataFrame:
    """Join each class to the licence status as of its date. The status is null if there was none yet."""
    statuses = updates.select("subject_id", "event_date", "licence_status", "is_active")
    return as_of_join(classes, statuses, "subject_id", "event_date", "licence").select(
        "row_seq",
        "subject_id",
        "event_date",
        col("licence.event_date").alias("status_date"),
        "licence.licence_status",
        fill_null("licence.is_active", False).alias("was_active"),
    )


def compute_milestones(
    classes: DataFrame, exams: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute four milestone dates per subject, which give completion as of any date without rescanning events.

    They are `started_on`, `trained_on` (both class types taken), `examined_on` (all required exams
    taken) and `first_failed_on`, each null if not yet reached. Duplicate class rows do not affect the result.
    """
    events = union_by_name(
        [
            classes.select("subject_id", "event_date", "is_theory", "is_practice"),
            exams.select("subject_id", "event_date", "exam_type", "passed"),
        ]
    )

    def first_date_when(condition: Column) -> Column:
        return F.min(when(condition, col("event_date")))

    def completion_date(*requirements: Column) -> Column:
        first_dates = array(*map(first_date_when, requirements))
        return when(
            size(array_compact(first_dates)) == len(requirements),
            array_max(first_dates),
        )

    return events.groupBy("subject_id").agg(
        F.min("event_date").alias("started_on"),
        completion_date(col("is_theory"), col("is_practice")).alias("trained_on"),
        completion_date(
            *(col("exam_type") == exam_type for exam_type in policy.required_exams)
        ).alias("examined_on"),
        first_date_when(~col("passed")).alias("first_failed_on"),
    )


def _is_milestone_reached(milestone_col: str, as_of_col: str) -> Column:
    return fill_null(col(milestone_col) <= col(as_of_col), False)


def _exams_complete_on(as_of_col: str) -> Column:
    return _is_milestone_reached("examined_on", as_of_col) & ~_is_milestone_reached(
        "first_failed_on", as_of_col
    )


def _is_process_complete() -> Column:
    return (
        isnotnull("trained_on") & isnotnull("examined_on") & isnull("first_failed_on")
    )


def licence_before_completion(milestones: DataFrame, updates: DataFrame) -> DataFrame:
    """Find subjects whose licence became active with exams or training incomplete, per `compute_milestones`."""
    return (
        activations(updates)
        .join(milestones, "subject_id", "left")
        .select(
            "subject_id",
            "activated_on",
            _exams_complete_on("activated_on").alias("exams_complete_then"),
            _is_milestone_reached("trained_on", "activated_on").alias(
                "training_complete_then"
            ),
            _is_process_complete().alias("complete_now"),
        )
        .filter("NOT (exams_complete_then AND training_complete_then)")
    )


def process_speed_cohorts(milestones: DataFrame) -> DataFrame:
    """Summarise completions and days to complete per start month from the output of `compute_milestones`."""
    duration_days = when(
        _is_process_complete(),
        datediff(greatest("trained_on", "examined_on"), "started_on"),
    )
    durations = milestones.select(
        month_start("started_on").alias("cohort_month"), duration_days.alias("days")
    )
    cohorts = grouped_quantiles(
        durations, "cohort_month", "days", {"median_days": 0.5, "p90_days": 0.9}
    )
    return cohorts.withColumnsRenamed(
        {"rows": "subjects", "values": "complete_subjects", "least": "min_days"}
    )


def compute_month_end_risk(
    milestones: DataFrame, cleaned_registry: DataFrame, start: date, end: date
) -> DataFrame:
    """Count subjects per risk tier at each month end, from the month of `start` to the month of `end` inclusive.

    The feeds are scanned once, not once per month: each subject is reduced to one row with their milestones and
    the month ends at which their licence was active, then exploded by month and aggregated map-side.
    """
    last_month = (end.year - start.year) * 12 + end.month - start.month

    def to_month_index(date_col: str) -> Column:
        """Return the zero-based month offset from `start`, clamping earlier dates to 0."""
        offset = (year(date_col) - start.year) * 12 + month(date_col) - start.month
        return when(offset < 0, 0).otherwise(offset)

    updates = cleaned_registry.withColumn("month", to_month_index("event_date")).filter(
        col("month") <= last_month
    )
    monthly_updates = keep_latest(
        updates,
        ["subject_id", "month"],
        ["event_date", *get_arrival_order_columns(updates)],
    )
    next_update = lead("month", default=last_month + 1).over(
        Window.partitionBy("subject_id").orderBy("month")
    )
    licences = (
        monthly_updates.withColumn(
            "active_months", when(col("is_active"), sequence("month", next_update - 1))
        )
        .groupBy("subject_id")
        .agg(
            F.min("month").alias("registered_on"),
            flatten(collect_list("active_months")).alias("active_months"),
        )
    )
    is_complete = _exams_complete_on("month") & _is_milestone_reached(
        "trained_on", "month"
    )
    is_active = fill_null(array_contains("active_months", col("month")), False)
    subject_months = (
        milestones.withColumns(
            {
                name: to_month_index(name)
                for name in milestones.columns
                if name != "subject_id"
            }
        )
        .join(licences, "subject_id", "full")
        .withColumn("since", least("started_on", "registered_on"))
        .filter(col("since") <= last_month)
        .withColumn("month", explode(sequence("since", lit(last_month))))
        .select(
            "month", risk_tier(is_complete, is_active).alias("risk_tier"), "subject_id"
        )
    )
    expected_groups = product(range(last_month + 1), RISK_TIERS)
    return (
        group_including_empty(subject_months, ["month", "risk_tier"], expected_groups)
        .agg(count("subject_id").alias("subjects"))
        .select(
            last_day(add_months(lit(start), "month")).alias("month_end"),
            "risk_tier",
            "subjects",
        )
    )


def risk_transitions(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Count subjects per risk tier transition between two assessments, with licence and completion changes."""

    def has_changed(flag: str) -> Column:
        return fill_null(f"earlier.{flag}", False) != fill_null(f"later.{flag}", False)

    return (
        later.alias("later")
        .join(earlier.alias("earlier"), "subject_id", "left")
        .groupBy(
            fill_null("earlier.risk_tier", NEW_PERSON).alias("from_tier"),
            col("later.risk_tier").alias("to_tier"),
        )
        .agg(
            count("*").alias("subjects"),
            count_if(has_changed("is_active")).alias("licence_changes"),
            count_if(has_changed("process_complete")).alias("completion_changes"),
        )
    )


def summarise_exam_retakes(
    exams: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Summarise retakes of each required exam a subject failed, flagging subjects blocked only by past failures.

    Silver has one row per subject, exam type and day, so window size is bounded by the date range.
    """
    failed_on = when(~col("passed"), col("event_date"))
    retake_passed_on = when(
        expr("passed AND event_date > first_failed_on"), col("event_date")
    )
    attempts_by_type = (
        exams.filter(col("exam_type").isin(*policy.required_exams))
        .withColumn(
            "first_failed_on",
            F.min(failed_on).over(Window.partitionBy("subject_id", "exam_type")),
        )
        .groupBy("subject_id", "exam_type")
        .agg(
            count("*").alias("attempts"),
            count(failed_on).alias("failures"),
            F.min(failed_on).alias("first_failed_on"),
            datediff(F.min(retake_passed_on), F.min(failed_on)).alias("days_to_pass"),
            max_by("passed", "event_date").alias("last_passed"),
        )
    )
    passed_type_count = count_if("last_passed").over(Window.partitionBy("subject_id"))
    is_blocked = passed_type_count == len(policy.required_exams)
    return attempts_by_type.withColumn("blocked_by_old_failure", is_blocked).filter(
        "failures > 0"
    )
