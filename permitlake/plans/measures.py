"""Headline KPIs and dashboard measures. Ratios are unrounded fractions; percentages range from 0 to 100."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_remove,
    array_size,
    avg,
    col,
    count_distinct,
    count_if,
    datediff,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    lag,
    lit,
    negative,
    posexplode,
    struct,
    try_divide,
    unix_date,
    when,
)

from permitlake.functions.dates import (
    format_date,
    is_weekend,
    month_start,
    period_labels,
)
from permitlake.functions.numbers import fill_null, percentage, total
from permitlake.operators.frames import create_literal_df, union_by_name
from permitlake.operators.groups import ALL, NONE, group_with_total
from permitlake.plans import alerts as severities
from permitlake.plans.compliance import CRITICAL, HIGH, LOW, MEDIUM, RISK_TIERS

KPI_SCHEMA = """
    subjects bigint, pct_process_complete double, pct_exams_complete double, pct_training_complete double,
    inconsistent_subjects bigint, pct_inconsistent double,
    risk_critical bigint, risk_high bigint, risk_medium bigint, risk_low bigint,
    alerts bigint, critical_alerts bigint
"""

_TIER_COLUMNS = {
    CRITICAL: "risk_critical",
    HIGH: "risk_high",
    MEDIUM: "risk_medium",
    LOW: "risk_low",
}
_ACTIVITY_TOTALS = (
    "classes",
    "practice_classes",
    "total_hours",
    "exams",
    "passed_exams",
)


def _subject_count() -> Column:
    return F.count("subject_id")


def _tier_counts() -> list[Column]:
    return [
        count_if(col("risk_tier") == tier).alias(name)
        for tier, name in _TIER_COLUMNS.items()
    ]


def _count_and_ratio(flag: str, prefix: str) -> list[Column]:
    count = count_if(flag)
    return [
        count.alias(f"{prefix}_subjects"),
        try_divide(count, _subject_count()).alias(f"{prefix}_ratio"),
    ]


def compute_kpis(
    subjects: DataFrame, alerts: DataFrame, subject_severities: Column | None = None
) -> DataFrame:
    """Compute one row of KPIs from assessed subjects and alerts, given as rows or as a severity array per subject."""
    completion_flags = ("process_complete", "exams_complete", "training_complete")
    severity_array = (
        array().cast("array<string>")
        if subject_severities is None
        else subject_severities
    )
    verdicts = subjects.select(
        "subject_id",
        "risk_tier",
        "inconsistent",
        *completion_flags,
        severity_array.alias("own"),
    )
    critical_count = array_size("own") - array_size(
        array_remove("own", severities.CRITICAL)
    )
    return union_by_name([verdicts, alerts.select("severity")]).agg(
        _subject_count().alias("subjects"),
        *(
            percentage(count_if(flag), _subject_count()).alias(f"pct_{flag}")
            for flag in completion_flags
        ),
        count_if("inconsistent").alias("inconsistent_subjects"),
        percentage(count_if("inconsistent"), _subject_count()).alias(
            "pct_inconsistent"
        ),
        *_tier_counts(),
        (F.count("severity") + total(array_size("own"))).alias("alerts"),
        (
            count_if(col("severity") == severities.CRITICAL) + total(critical_count)
        ).alias("critical_alerts"),
    )


def build_executive_summary(kpis: DataFrame) -> DataFrame:
    """Return the KPIs with the risk tier counts nested in one struct. Missing or null KPIs default to 0."""
    empty_kpis = create_literal_df(kpis.sparkSession, [], KPI_SCHEMA)
    filled_kpis = (
        union_by_name([empty_kpis, kpis]).select(*empty_kpis.columns).fillna(0)
    )
    tier_counts = struct(
        *(col(_TIER_COLUMNS[tier]).alias(tier.lower()) for tier in RISK_TIERS)
    )
    return filled_kpis.withColumn("risk_distribution", tier_counts).drop(
        *_TIER_COLUMNS.values()
    )


def compute_completion_funnel(subjects: DataFrame) -> DataFrame:
    """Count subjects at each funnel stage: seen, exams complete, training complete and both complete."""
    stages = ("exams_complete", "training_complete", "process_complete")
    counts = subjects.agg(
        _subject_count().alias("everyone"),
        _subject_count().alias("seen"),
        *(count_if(s).alias(s) for s in stages),
    )
    return counts.unpivot("everyone", ["seen", *stages], "stage", "subjects").select(
        "stage",
        "subjects",
        percentage(col("subjects"), col("everyone")).alias("pct_subjects"),
    )


def get_completed_subjects(subjects: DataFrame) -> DataFrame:
    """Return subjects who completed both exams and training, with their registry status."""
    return subjects.filter("process_complete").select(
        "subject_id",
        greatest("last_exam_date", "last_class_date").alias("last_event_date"),
        "licence_status",
        "in_registry",
        "risk_tier",
    )


def compute_risk_distribution(subjects: DataFrame) -> DataFrame:
    """Compute the count and share of subjects in each of the four risk tiers, including empty tiers."""
    counts = subjects.agg(
        _subject_count().alias("everyone"),
        *(count_if(col("risk_tier") == t).alias(t) for t in RISK_TIERS),
    )
    return counts.unpivot("everyone", list(RISK_TIERS), "risk_tier", "subjects").select(
        "risk_tier", "subjects", try_divide("subjects", "everyone").alias("share")
    )


def compute_general_measures(subjects: DataFrame, by: str) -> DataFrame:
    """Aggregate subject counts, completion and risk tiers per value of `by`, with a grand total."""
    return group_with_total(subjects, by).agg(
        _subject_count().alias("subjects"),
        *_count_and_ratio("process_complete", "complete"),
        *_tier_counts(),
    )


def compute_exam_measures(subjects: DataFrame, by: str) -> DataFrame:
    """Aggregate exam completion and pass ratio per value of `by`, with a grand total."""
    return group_with_total(subjects, by).agg(
        *_count_and_ratio("exams_complete", "complete"),
        total("exams").alias("exams"),
        total("passed_exams").alias("passed_exams"),
        try_divide(F.sum("passed_exams"), F.sum("exams")).alias("pass_ratio"),
    )


def compute_class_measures(subjects: DataFrame, by: str) -> DataFrame:
    """Aggregate training completion, classes and hours per value of `by`, with a grand total."""
    return group_with_total(subjects, by).agg(
        *_count_and_ratio("training_complete", "complete"),
        *(
            total(name).alias(name)
            for name in ("classes", "total_hours", "practice_classes", "theory_classes")
        ),
    )


def compute_registry_measures(subjects: DataFrame, by: str) -> DataFrame:
    """Aggregate inconsistencies, active licences and days since update per value of `by`, with a grand total."""
    return group_with_total(subjects, by).agg(
        *_count_and_ratio("inconsistent", "inconsistent"),
        count_if("is_active").alias("active_licences"),
        avg("days_since_update").alias("mean_days_since_update"),
    )


def compute_alert_measures(alerts: DataFrame) -> DataFrame:
    """Count alerts by severity for each event date, with a grand total."""
    levels = {
        "critical": severities.CRITICAL,
        "high": severities.HIGH,
        "medium": severities.MEDIUM,
    }
    return group_with_total(alerts, "alert_day", format_date("event_date")).agg(
        F.count("severity").alias("alerts"),
        *(
            count_if(col("severity") == level).alias(f"{name}_alerts")
            for name, level in levels.items()
        ),
        count_distinct("subject_id").alias("subjects"),
    )


def _aggregate_activity(
    classes: DataFrame, exams: DataFrame, *by: Column | str
) -> DataFrame:
    events = union_by_name(
        [
            classes.select("subject_id", "event_date", "is_practice", "class_hours"),
            exams.select("subject_id", "event_date", "passed"),
        ]
    )
    return events.groupBy(*by).agg(
        F.count("is_practice").alias("classes"),
        count_if("is_practice").alias("practice_classes"),
        total("class_hours").alias("total_hours"),
        F.count("passed").alias("exams"),
        count_if("passed").alias("passed_exams"),
    )


def compute_calendar_measures(classes: DataFrame, exams: DataFrame) -> DataFrame:
    """Aggregate activity by month, quarter, year and day type, with subtotals and exact distinct subject counts.

    A subject is counted on their first row in a period: the one whose previous active month is outside
    it. This makes distinct counts additive like the other measures, so only a small pre-aggregate is expanded to
    the eight grouping levels. A subject's window partition has at most two rows per calendar month.
    """
    day_kind = when(is_weekend("event_date"), "weekend").otherwise("weekday")
    activity = _aggregate_activity(
        classes,
        exams,
        "subject_id",
        month_start("event_date").alias("month"),
        day_kind.alias("kind"),
    )
    previous_months = {
        "before_any": lag("month").over(
            Window.partitionBy("subject_id").orderBy("month", "kind")
        ),
        "before_same": lag("month").over(
            Window.partitionBy("subject_id", "kind").orderBy("month")
        ),
    }
    totals = [F.sum(name).alias(name) for name in _ACTIVITY_TOTALS]
    summary = (
        activity.withColumns(previous_months)
        .groupBy("month", "kind", *previous_months)
        .agg(*totals, F.count("*").alias("people"))
    )
    previous_period = get(array(*period_labels("before"), lit(ALL)), "level")
    is_first_in_period = isnull("before") | (previous_period != col("period_label"))
    return (
        summary.select(
            "*",
            posexplode(array(*period_labels("month"), lit(ALL))).alias(
                "level", "period_label"
            ),
        )
        .selectExpr(
            "*",
            f"stack(2, kind, before_same, '{ALL}', before_any) AS (day_kind, before)",
        )
        .groupBy("period_label", "day_kind")
        .agg(
            *totals,
            try_divide(F.sum("passed_exams"), F.sum("exams")).alias("pass_ratio"),
            F.sum(when(is_first_in_period, col("people"))).alias("subjects"),
        )
    )


def compute_instructor_measures(classes: DataFrame) -> DataFrame:
    """Compute each instructor's workload. Grouping sets aggregate by day and by student in a single pass."""
    day_keys = ["instructor", "event_date"]
    student_keys = ["instructor", "subject_id"]
    aggregates = classes.groupingSets(
        [day_keys, student_keys], "instructor", "event_date", "subject_id"
    ).agg(
        F.count("*").alias("classes"),
        count_if("is_theory").alias("theory_classes"),
        count_if("is_practice").alias("practice_classes"),
        total("class_hours").alias("total_hours"),
    )
    is_daily_row = isnotnull("event_date")
    peak_day = F.min(
        when(is_daily_row, struct(negative("classes").alias("rank"), "event_date"))
    )
    sum_columns = ("classes", "theory_classes", "practice_classes", "total_hours")
    return aggregates.groupBy(fill_null("instructor", NONE).alias("instructor")).agg(
        *(F.sum(when(is_daily_row, col(name))).alias(name) for name in sum_columns),
        F.count("subject_id").alias("subjects"),
        F.count("event_date").alias("active_days"),
        (-peak_day["rank"]).alias("peak_daily_classes"),
        peak_day["event_date"].alias("peak_date"),
    )


def compute_daily_measures(classes: DataFrame, exams: DataFrame) -> DataFrame:
    """Compute daily activity with period-to-date totals, a rolling 30-day pass ratio and prior-year class counts.

    Each day is also replicated into the next year's partition for lookback, so windows can be partitioned by year.
    """
    year = F.year("event_date")
    daily = _aggregate_activity(classes, exams, "event_date").withColumn(
        "report_year", explode(array(year, year + 1))
    )
    year_window = Window.partitionBy("report_year").orderBy(unix_date("event_date"))

    def rolling_sum(name: str, start_days_ago: int, end_days_ago: int) -> Column:
        return F.sum(name).over(
            year_window.rangeBetween(-start_days_ago, -end_days_ago)
        )

    def running_total(name: str, period: Column) -> Column:
        return F.sum(name).over(
            Window.partitionBy("report_year", period).orderBy("event_date")
        )

    spans_leap_day = datediff("event_date", add_months("event_date", -12)) == 366
    prior_year_classes = when(
        spans_leap_day, rolling_sum("classes", 366, 366)
    ).otherwise(rolling_sum("classes", 365, 365))
    trends = {
        "month_to_date_classes": running_total("classes", month_start("event_date")),
        "year_to_date_hours": running_total("total_hours", year),
        "pass_ratio_30_days": try_divide(
            rolling_sum("passed_exams", 29, 0), rolling_sum("exams", 29, 0)
        ),
        "classes_year_before": fill_null(prior_year_classes, 0),
    }
    report_rows = daily.withColumns(trends).filter(col("report_year") == year)
    return report_rows.select("event_date", "classes", "exams", *trends)
