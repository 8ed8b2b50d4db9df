"""Data quality queries, both exact and approximate (sketch-based)."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from permitlake.feeds import CLASSES, EXAMS
from permitlake.jobs import assessment, layers
from permitlake.operators.frames import union_by_name
from permitlake.operators.profile import approximate_statistics
from permitlake.plans import quality, sketches
from permitlake.plans.compliance import assess_compliance_status
from permitlake.queries.inputs import (
    read_cleaned_feeds,
    read_current_feed,
    new_run,
    new_warehouse,
    build_silver_warehouse,
)
from permitlake.queries.tables import fact_classes
from permitlake.session import run_concurrently
from permitlake.sources.tables import read_feed, read_feeds, read_table


def raw_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw feeds: the duplicate rate per feed and the null rate per field."""
    return union_by_name(read_feeds(spark, data_dir).map(quality.raw_profile))


def quality_rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each rule in the `quality_rules` table and count the raw rows that violate it."""
    return quality.check_rules(
        read_feeds(spark, data_dir), read_table(spark, data_dir, "quality_rules")
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile source and silver by counting the rows dropped at each step, per feed and load month."""
    return union_by_name(read_feeds(spark, data_dir).map(quality.reconcile_layers))


def recoverable_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quarantined rows whose ID is valid after normalization, and flag whether it matches a known subject."""
    return quality.recoverable_ids(read_feeds(spark, data_dir))


def exam_type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each exam type that matches no requirement, such as a misspelled type."""
    return quality.find_exam_type_violations(read_current_feed(spark, data_dir, EXAMS))


def feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group subjects by the feeds they appear in, to distinguish missing data from real inconsistencies."""
    return quality.compute_feed_coverage(
        assess_compliance_status(read_cleaned_feeds(spark, data_dir))
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a profile of every silver and fact column: nulls, duplicates and exact numeric statistics."""
    run = new_run()
    warehouse = build_silver_warehouse(spark, data_dir, run)
    layers.build_gold(warehouse, run)
    return assessment.write_profiles(warehouse, run).drop("evaluated_at")


def star_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity for each of the star schema's nine foreign keys."""
    run = new_run()
    warehouse = build_silver_warehouse(spark, data_dir, run)
    layers.build_dimensions(warehouse, run)
    _, compliance, alerts = run_concurrently(
        spark,
        partial(layers.build_facts, warehouse),
        partial(assessment.build_compliance, warehouse, run),
        partial(assessment.build_alerts, warehouse, run),
    )
    return quality.check_referential_integrity(
        {
            **layers.read_gold(warehouse),
            "compliance_table": compliance,
            "fraud_alerts": alerts,
        }
    )


def approx_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the numeric profile of the class fact table in a single scan, using sketches."""
    columns = (
        "class_key",
        "subject_key",
        "date_key",
        "instructor_key",
        "class_hours",
        "running_hours",
    )
    return approximate_statistics(fact_classes(spark, data_dir), columns)


def approx_distinct_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a compact sketch per feed and month, then use them to estimate distinct subjects by feed and period."""
    monthly_sketches = sketches.build_monthly_subject_sketches(
        read_cleaned_feeds(spark, data_dir)
    )
    return sketches.estimate_distinct_subjects(
        new_warehouse(spark).write("gold/people_sketches", monthly_sketches)
    )


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs and instructor names in roughly 1% or more of class rows, an implausible share for one person."""
    return sketches.estimate_frequent_keys(read_feed(spark, data_dir, CLASSES))
