"""Queries for requirement completion, registry consistency and compliance history."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from permitlake.config import Policy
from permitlake.feeds import CLASSES, EXAMS, REGISTRY, Feeds
from permitlake.incremental.loads import filter_by_load_time
from permitlake.jobs.assessment import COMPLIANCE_TABLE
from permitlake.plans import compliance, history, measures
from permitlake.plans.quality import find_completion_changes
from permitlake.plans.silver import clean_raw, current
from permitlake.plans.star import with_subject_keys
from permitlake.queries.inputs import (
    REPORTING_TIME,
    YEAR_END_CLOSE,
    read_cleaned_feed,
    read_cleaned_feeds,
    read_current_feed,
    new_run,
    new_warehouse,
)
from permitlake.sources.tables import read_feeds

FIRST_REPORTED_MONTH = date(2024, 10, 1)


def _load_daily_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.get_latest_daily_updates(
        read_cleaned_feed(spark, data_dir, REGISTRY)
    )


def _load_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.compute_milestones(
        read_cleaned_feed(spark, data_dir, CLASSES),
        read_current_feed(spark, data_dir, EXAMS),
    )


def compliance_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the main compliance table: completion status, licence status and risk tier per subject."""
    subjects = with_subject_keys(
        compliance.assess_compliance(read_cleaned_feeds(spark, data_dir).map(current))
    )
    return new_warehouse(spark).write(
        COMPLIANCE_TABLE, compliance.build_compliance_table(subjects, new_run())
    )


def exam_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each examinee's exams and results, and whether they meet the exam requirement."""
    summary = compliance.summarise_exams(read_current_feed(spark, data_dir, EXAMS))
    return summary.select("subject_id", *compliance.EXAM_COLUMNS)


def class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each student's theory and practice classes and hours, and whether they meet the requirement."""
    summary = compliance.summarise_classes(read_current_feed(spark, data_dir, CLASSES))
    return summary.select("subject_id", *compliance.CLASS_COLUMNS)


def completed_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subjects eligible for a licence, with their actual registry status."""
    return measures.get_completed_subjects(
        compliance.assess_compliance_status(read_cleaned_feeds(spark, data_dir))
    )


def accent_folding_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subjects whose completion status `fold_accents` would change, to assess the setting before enabling it."""
    raw = read_feeds(spark, data_dir)
    folding_policy = Policy(fold_accents=True)
    folded_status = compliance.assess_compliance_status(
        raw.map(clean_raw, folding_policy), folding_policy
    )
    return find_completion_changes(
        compliance.assess_compliance_status(raw.map(clean_raw)), folded_status, "folded"
    )


def exam_retakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise retakes of failed exams and which subjects would be complete if a passed retake cleared the failure."""
    return history.summarise_exam_retakes(read_current_feed(spark, data_dir, EXAMS))


def licence_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert registry updates into validity intervals for each licence status."""
    return history.build_licence_history(_load_daily_updates(spark, data_dir))


def licence_status_at_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the student's licence status as of each class date. An already active licence warrants review."""
    return history.with_licence_status_at_class(
        read_current_feed(spark, data_dir, CLASSES),
        _load_daily_updates(spark, data_dir),
    )


def licence_before_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subjects licensed before they qualified. The current risk tier misses those who qualified later."""
    return history.licence_before_completion(
        _load_milestones(spark, data_dir), _load_daily_updates(spark, data_dir)
    )


def process_speed_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completions and days to completion per start-month cohort, as a baseline for process duration."""
    return history.process_speed_cohorts(_load_milestones(spark, data_dir))


def risk_month_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subjects per risk tier as of each month end, to show the trend."""
    end_date = REPORTING_TIME.date() - timedelta(days=1)
    registry = read_cleaned_feed(spark, data_dir, REGISTRY)
    return history.compute_month_end_risk(
        _load_milestones(spark, data_dir), registry, FIRST_REPORTED_MONTH, end_date
    )


def risk_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count risk tier transitions since the year-end close, attributing them to licence or completion changes."""
    cleaned = read_cleaned_feeds(spark, data_dir)
    year_end_feeds = Feeds(
        *(filter_by_load_time(df, None, YEAR_END_CLOSE) for df in cleaned)
    )
    return history.risk_transitions(
        compliance.assess_compliance_status(year_end_feeds),
        compliance.assess_compliance_status(cleaned),
    )
