"""Queries for fraud alerts and the investigation outputs derived from them."""

from pyspark.sql import DataFrame, SparkSession

from permitlake.feeds import CLASSES, EXAMS, REGISTRY, Feeds
from permitlake.jobs.assessment import FRAUD_ALERTS
from permitlake.jobs.publish import write_digests, write_dossiers
from permitlake.plans import alerts, compliance, investigation
from permitlake.plans.silver import current, exam_conflicts
from permitlake.plans.star import with_subject_keys
from permitlake.queries.inputs import (
    read_cleaned_feed,
    read_cleaned_feeds,
    read_current_feed,
    find_alerts,
    new_run,
    new_warehouse,
    materialize_cleaned_tables,
)
from permitlake.sources.tables import read_table


def fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the alerts from all four fraud rules, each with a key and a severity."""
    alerts_table = alerts.build_alerts_table(
        find_alerts(read_cleaned_feeds(spark, data_dir)), new_run()
    )
    return (
        new_warehouse(spark)
        .write(FRAUD_ALERTS, alerts_table)
        .drop("event_date", "detected_at")
    )


def alert_fast_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag subjects whose entire training took under three days, which suggests fabricated records."""
    return alerts.detect_fast_training(read_cleaned_feed(spark, data_dir, CLASSES))


def alert_licence_without_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag licensed subjects with no exam records."""
    return alerts.detect_licence_without_exams(
        read_current_feed(spark, data_dir, REGISTRY),
        read_cleaned_feed(spark, data_dir, EXAMS),
    )


def alert_conflicting_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag exams reported as both passed and failed, such as a failure overwritten with a pass."""
    return alerts.describe_conflicting_results(
        exam_conflicts(read_cleaned_feed(spark, data_dir, EXAMS))
    )


def alert_instructor_overload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which an instructor recorded more than ten classes, an implausible workload."""
    return alerts.detect_instructor_overload(
        read_current_feed(spark, data_dir, CLASSES)
    )


def alert_instructor_collusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag exam days on which most of an instructor's students passed, a coarse indicator of collusion."""
    return alerts.detect_instructor_collusion(
        read_current_feed(spark, data_dir, CLASSES),
        read_current_feed(spark, data_dir, EXAMS),
    )


def instructor_pass_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find instructors whose student failure rate is significantly lower than expected, given the sample size."""
    return alerts.instructor_pass_outliers(
        read_current_feed(spark, data_dir, CLASSES),
        read_current_feed(spark, data_dir, EXAMS),
    )


def alert_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts under each configured set of thresholds, to estimate the workload before adopting one."""
    (classes,) = materialize_cleaned_tables(read_current_feed(spark, data_dir, CLASSES))
    return alerts.compare_policies(
        classes, read_table(spark, data_dir, "alert_policies")
    )


def alert_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write alert digests to the outbox and return them. Lower-severity alerts are batched into larger digests."""
    alerts_table = alerts.build_alerts_table(
        find_alerts(read_cleaned_feeds(spark, data_dir)), new_run()
    )
    digests = write_digests(new_warehouse(spark), alerts_table)
    return digests.select(
        "first_alert_key",
        "cadence",
        "period_start",
        "alerts",
        "subjects",
        "first_detail",
    )


def investigation_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 highest-priority subjects among those licensed without completing the process."""
    cleaned = read_cleaned_feeds(spark, data_dir)
    return investigation.investigation_queue(
        compliance.assess_compliance_status(cleaned), find_alerts(cleaned)
    )


def completion_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing classes and missing or failed exams for each subject with an incomplete process."""
    return investigation.completion_gaps(
        compliance.assess_compliance(
            compliance.apply_exam_and_registry_corrections(
                read_cleaned_feeds(spark, data_dir)
            )
        )
    )


def subject_dossiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a dossier per subject with their risk tier, alerts and event timeline."""
    cleaned = read_cleaned_feeds(spark, data_dir)
    silver = Feeds(*materialize_cleaned_tables(*cleaned.map(current)))
    subjects = compliance.build_compliance_table(
        with_subject_keys(compliance.assess_compliance(silver)), new_run()
    )
    dossiers = investigation.build_dossiers(
        subjects, alerts.build_findings(silver, exam_conflicts(cleaned.exams)), silver
    )
    stored_dossiers = write_dossiers(new_warehouse(spark), dossiers, subjects.count())
    return stored_dossiers.select("subject_id", "risk_tier", "alert_types", "timeline")
