"""Fraud detection rules and the alerts table built from their findings."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    format_string,
    isnotnull,
    lit,
    min_by,
    sqrt,
    trunc,
    try_divide,
    when,
)

from permitlake.config import DEFAULT_POLICY, Policy, RunContext
from permitlake.feeds import Feeds
from permitlake.functions.dates import format_date, month_start
from permitlake.functions.numbers import fill_null, total
from permitlake.operators.dedup import flag_possible_duplicates
from permitlake.operators.frames import union_by_name
from permitlake.operators.joins import salted_join
from permitlake.operators.ordering import with_dense_keys
from permitlake.plans.compliance import summarise_classes, summarise_exams
from permitlake.plans.star import subject_precedence
from permitlake.storage.scratch import materialize


class AlertRule(NamedTuple):
    alert_type: str
    severity: str
    detail: str


# Severities, alert codes and detail templates. Downstream consumers depend on these values.
CRITICAL = "CRITICA"
HIGH = "ALTA"
MEDIUM = "MEDIA"
FAST_TRAINING = AlertRule("F2_CEA_MUY_RAPIDO", HIGH, "CEA completado en %d días")
LICENCE_WITHOUT_EXAMS = AlertRule(
    "F3_LICENCIA_SIN_CRC",
    CRITICAL,
    "Licencia RUNT activa pero sin ningún examen CRC registrado",
)
CONFLICTING_RESULTS = AlertRule(
    "F4_RESULTADO_CONTRADICTORIO",
    CRITICAL,
    "Examen %s con resultados contradictorios el %s",
)
INSTRUCTOR_OVERLOAD = AlertRule(
    "F5_INSTRUCTOR_SOBRECARGADO", MEDIUM, "Instructor %s con %d clases el %s"
)


def _is_fast_training(policy: Policy) -> Column:
    is_short = col("span_days") < policy.min_span_days
    return (
        is_short & col("training_complete")
        if policy.fast_training_needs_completion
        else is_short
    )


def detect_fast_training(
    classes: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find subjects with too few days between their first and last class. Duplicates do not affect the result."""
    flagged_df = summarise_classes(classes).filter(_is_fast_training(policy))
    return flagged_df.select(
        "subject_id",
        col("last_class_date").alias("event_date"),
        "span_days",
        "training_complete",
        format_string(FAST_TRAINING.detail, "span_days").alias("detail"),
    )


def detect_licence_without_exams(registry: DataFrame, exams: DataFrame) -> DataFrame:
    """Find subjects whose current licence is active but who have no exam record of any type or result."""
    examinees = exams.select("subject_id").distinct()
    return (
        registry.filter("is_active")
        .join(examinees, "subject_id", "left_anti")
        .select(
            "subject_id",
            "event_date",
            lit(LICENCE_WITHOUT_EXAMS.detail).alias("detail"),
        )
    )


def describe_conflicting_results(conflicts: DataFrame) -> DataFrame:
    """Build the alert detail for exams that `silver.exam_conflicts` reports as both passed and failed."""
    detail = format_string(
        CONFLICTING_RESULTS.detail, "exam_type", format_date("event_date")
    )
    return conflicts.select(
        "subject_id", "exam_type", "event_date", detail.alias("detail")
    )


def aggregate_instructor_days(classes: DataFrame) -> DataFrame:
    """Aggregate class counts and hours per instructor and day, excluding null instructors."""
    return (
        classes.filter(isnotnull("instructor"))
        .groupBy("instructor", "event_date")
        .agg(count("*").alias("classes"), total("class_hours").alias("total_hours"))
    )


def detect_instructor_overload(
    classes: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find days on which an instructor exceeds the policy's daily class limit."""
    detail = format_string(
        INSTRUCTOR_OVERLOAD.detail, "instructor", "classes", format_date("event_date")
    )
    return (
        aggregate_instructor_days(classes)
        .filter(col("classes") > policy.max_daily_classes)
        .select("instructor", "event_date", "classes", detail.alias("detail"))
    )


def filter_overload_candidates(
    materialized_classes: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Prefilter classes for `detect_instructor_overload` without buffering or shuffling instructor names.

    The result contains every class the rule would report, plus a few false positives.
    """
    classes_with_instructor = materialized_classes.filter(isnotnull("instructor"))
    flagged_df = flag_possible_duplicates(
        classes_with_instructor,
        "_busy",
        ["instructor", "event_date"],
        allowed=policy.max_daily_classes,
    )
    return flagged_df.filter("_busy").drop("_busy")


def _with_rule_labels(
    rule: AlertRule, findings: DataFrame, *id_cols: Column | str
) -> DataFrame:
    labels = (
        lit(rule.alert_type).alias("alert_type"),
        lit(rule.severity).alias("severity"),
    )
    return findings.select(*labels, "event_date", "detail", *id_cols)


def build_findings(
    silver: Feeds,
    conflicts: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    uncorrected: Feeds | None = None,
    overload_candidates: DataFrame | None = None,
) -> DataFrame:
    """Apply the four fraud rules and union their findings into a common schema.

    A finding has an `alert_type`, `severity`, `event_date` and `detail`, and refers to a `subject_id`,
    a `topic` (an exam type or an instructor), or both. `precedence` is used to order the alert keys.

    If silver is not materialized, pass its `uncorrected` source rows: rules that only need class or exam
    attendance read those instead, which saves a shuffle. If it is materialized, pass the result of
    `filter_overload_candidates` as `overload_candidates`, so that only those classes are counted per instructor.
    """
    attendance = uncorrected or silver
    students = summarise_classes(attendance.classes).select(
        "subject_id", (col("span_days") >= 0).alias("in_classes")
    )
    missing_exams_df = (
        detect_licence_without_exams(silver.registry, attendance.exams)
        .join(students, "subject_id", "left")
        .withColumns({"in_exams": lit(False), "licence_date": col("event_date")})
    )
    return union_by_name(
        [
            _with_rule_labels(
                FAST_TRAINING,
                detect_fast_training(attendance.classes, policy),
                "subject_id",
            ),
            _with_rule_labels(
                LICENCE_WITHOUT_EXAMS,
                missing_exams_df,
                "subject_id",
                subject_precedence().alias("precedence"),
            ),
            build_daily_findings(
                overload_candidates or silver.classes, conflicts, policy
            ),
        ]
    )


def subject_alert_severities(policy: Policy = DEFAULT_POLICY) -> Column:
    """Derive the severities of subject-level findings from a compliance assessment, without re-reading the feeds."""
    is_active_without_exams = col("is_active") & ~col("in_exams")
    conditions = {
        FAST_TRAINING: _is_fast_training(policy),
        LICENCE_WITHOUT_EXAMS: is_active_without_exams,
    }
    return array_compact(
        array(
            *(when(condition, rule.severity) for rule, condition in conditions.items())
        )
    )


def build_daily_findings(
    classes: DataFrame, conflicts: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Build the day-level subset of `build_findings`: conflicting exam results and instructor overload."""
    conflict_findings = describe_conflicting_results(conflicts).filter(
        lit(policy.flag_conflicting_results)
    )
    return union_by_name(
        [
            _with_rule_labels(
                CONFLICTING_RESULTS,
                conflict_findings,
                "subject_id",
                col("exam_type").alias("topic"),
            ),
            _with_rule_labels(
                INSTRUCTOR_OVERLOAD,
                detect_instructor_overload(classes, policy),
                col("instructor").alias("topic"),
            ),
        ]
    )


def build_alerts_table(findings: DataFrame, run: RunContext) -> DataFrame:
    """Build the alerts table by adding consecutive surrogate keys and the detection time to the findings."""
    sort_cols = ["alert_type", "precedence", "subject_id", "topic", "event_date"]
    return with_dense_keys(findings, "alert_key", sort_cols).select(
        "alert_key",
        "subject_id",
        "alert_type",
        "detail",
        "severity",
        "event_date",
        lit(run.run_day).alias("detected_on"),
        lit(run.run_time).alias("detected_at"),
    )


def get_student_instructor_pairs(classes: DataFrame) -> DataFrame:
    """Return the distinct student-instructor pairs, excluding null instructors."""
    return (
        classes.filter(isnotnull("instructor"))
        .select("subject_id", "instructor")
        .distinct()
    )


def detect_instructor_collusion(
    classes: DataFrame, exams: DataFrame, max_pass_ratio: float = 0.5
) -> DataFrame:
    """Find exam days on which the pass ratio of an instructor's students exceeds `max_pass_ratio`.

    Exam records have no instructor, so each exam counts once for every instructor who ever taught the examinee.
    """
    daily_exams = exams.groupBy("subject_id", "event_date").agg(
        count("*").alias("exams"), count_if("passed").alias("passed_exams")
    )
    return (
        salted_join(
            get_student_instructor_pairs(classes),
            materialize(daily_exams),
            "subject_id",
            month_start("event_date"),
        )
        .groupBy("instructor", "event_date")
        .agg(
            count("*").alias("subjects"),
            F.sum("exams").alias("exams"),
            F.sum("passed_exams").alias("passed_exams"),
        )
        .withColumn("pass_ratio", try_divide("passed_exams", "exams"))
        .filter(col("pass_ratio") > max_pass_ratio)
    )


def instructor_pass_outliers(
    classes: DataFrame, exams: DataFrame, max_z_score: float = 3.0
) -> DataFrame:
    """Score each instructor's share of students who never failed against the overall rate, and flag outliers.

    Most people pass, so a fixed ratio would flag nearly every instructor. The z-score accounts for sample size
    instead. It counts students rather than exams, because one student's exam results are not independent.
    """
    examinees = materialize(summarise_exams(exams).select("subject_id", "all_passed"))
    base_rate = lit(examinees.agg(avg(col("all_passed").cast("int"))).first()[0]).cast(
        "double"
    )
    num_students = count("*")
    num_passed = count_if("all_passed")
    z_score = fill_null(
        try_divide(
            num_passed - num_students * base_rate,
            sqrt(num_students * base_rate * (1 - base_rate)),
        ),
        0.0,
    )
    return (
        get_student_instructor_pairs(classes)
        .join(examinees, "subject_id")
        .groupBy("instructor")
        .agg(
            num_students.alias("examinees"),
            num_passed.alias("never_failed"),
            z_score.alias("z_score"),
        )
        .withColumn("is_outlier", col("z_score") > max_z_score)
    )


def compare_policies(
    classes: DataFrame, policies: DataFrame, defaults: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count the alerts that each row of `policies` would raise. Null thresholds fall back to `defaults`.

    Classes are aggregated once into three small histograms. Each threshold is sorted into its histogram
    to look up the cumulative count, so the cost does not grow with the number of policies.
    """
    thresholds = policies.select(
        "policy_id",
        fill_null("min_span_days", defaults.min_span_days).alias("min_span_days"),
        fill_null("max_daily_classes", defaults.max_daily_classes).alias(
            "max_daily_classes"
        ),
    )
    daily_loads = aggregate_instructor_days(classes)
    peak_loads = daily_loads.groupBy("instructor").agg(
        F.max("classes").alias("classes")
    )
    # Negate the loads so that every measure counts values strictly below its threshold.
    measures = {
        "fast_training_alerts": (
            summarise_classes(classes),
            "span_days",
            "min_span_days",
        ),
        "overload_alerts": (daily_loads, "-classes", "-bigint(max_daily_classes)"),
        "overloaded_instructors": (
            peak_loads,
            "-classes",
            "-bigint(max_daily_classes)",
        ),
    }
    histograms = union_by_name(
        union_by_name(
            [
                df.groupBy(expr(level_expr).alias("level")).count(),
                thresholds.withColumn("level", expr(threshold_expr)),
            ]
        ).withColumn("measure", lit(name))
        for name, (df, level_expr, threshold_expr) in measures.items()
    )
    preceding_window = (
        Window.partitionBy("measure")
        .orderBy("level")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        histograms.withColumn("alerts", F.sum("count").over(preceding_window))
        .filter(isnotnull("policy_id"))
        .groupBy(*thresholds.columns)
        .agg(
            *(
                total(when(col("measure") == name, col("alerts"))).alias(name)
                for name in measures
            )
        )
    )


def assign_to_messages(alerts: DataFrame) -> DataFrame:
    """Assign alerts to messages by severity: one per critical alert, daily batches for high, weekly for medium."""
    severity = col("severity")
    cadence = (
        when(severity == CRITICAL, "immediate")
        .when(severity == HIGH, "daily")
        .otherwise("weekly")
    )
    period_start = when(severity == MEDIUM, trunc("event_date", "week")).otherwise(
        col("event_date")
    )
    critical_alert_key = when(severity == CRITICAL, col("alert_key"))
    return alerts.withColumns(
        {"cadence": cadence, "period_start": period_start}
    ).withColumn(
        "message_ref", concat_ws("/", "cadence", "period_start", critical_alert_key)
    )


def build_messages(assigned_alerts: DataFrame) -> DataFrame:
    """Build one summary row per message. Its alerts can be numerous, so they stay separate, linked by `message_ref`."""
    return assigned_alerts.groupBy("message_ref", "cadence", "period_start").agg(
        F.min("alert_key").alias("first_alert_key"),
        count("*").alias("alerts"),
        count_distinct("subject_id").alias("subjects"),
        min_by("detail", "alert_key").alias("first_detail"),
    )
