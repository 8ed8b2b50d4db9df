"""Measures for dashboards."""

from pyspark.sql import DataFrame, SparkSession

from permitlake.feeds import CLASSES, EXAMS
from permitlake.plans import measures
from permitlake.plans.compliance import assess_compliance, assess_compliance_status
from permitlake.plans.silver import current, days_since
from permitlake.queries.inputs import (
    read_cleaned_feeds,
    read_current_feed,
    find_alerts,
    new_run,
)


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of subjects across the four risk tiers."""
    return measures.compute_risk_distribution(
        assess_compliance_status(read_cleaned_feeds(spark, data_dir))
    )


def completion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of all subjects completed exams, training and the whole process, to show drop-off."""
    return measures.compute_completion_funnel(
        assess_compliance_status(read_cleaned_feeds(spark, data_dir))
    )


def measures_general(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute subject, completion and risk tier measures by licence status and overall."""
    return measures.compute_general_measures(
        assess_compliance_status(read_cleaned_feeds(spark, data_dir)),
        by="licence_status",
    )


def measures_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exam completion and pass ratio by risk tier and overall."""
    return measures.compute_exam_measures(
        assess_compliance_status(read_cleaned_feeds(spark, data_dir)), by="risk_tier"
    )


def measures_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training completion, class counts and hours by risk tier and overall."""
    return measures.compute_class_measures(
        assess_compliance(read_cleaned_feeds(spark, data_dir).map(current)),
        by="risk_tier",
    )


def measures_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inconsistency, active licence and update age measures by licence status and overall."""
    subjects = assess_compliance_status(read_cleaned_feeds(spark, data_dir))
    with_update_age = subjects.withColumn(
        "days_since_update", days_since("licence_date", new_run())
    )
    return measures.compute_registry_measures(with_update_age, by="licence_status")


def measures_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts of each severity by event date and overall."""
    return measures.compute_alert_measures(
        find_alerts(read_cleaned_feeds(spark, data_dir))
    )


def measures_by_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate classes, exams and subjects at each calendar level, for weekdays, weekends and both combined."""
    return measures.compute_calendar_measures(
        read_current_feed(spark, data_dir, CLASSES),
        read_current_feed(spark, data_dir, EXAMS),
    )


def measures_by_instructor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instructor's class count, hours, student count and busiest day."""
    return measures.compute_instructor_measures(
        read_current_feed(spark, data_dir, CLASSES)
    )


def measures_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily activity with month-to-date, year-to-date, rolling 30-day and prior-year measures."""
    return measures.compute_daily_measures(
        read_current_feed(spark, data_dir, CLASSES),
        read_current_feed(spark, data_dir, EXAMS),
    )
