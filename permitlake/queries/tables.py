"""Queries that build individual silver and star schema tables."""

from pyspark.sql import DataFrame, SparkSession

from permitlake.feeds import CLASSES, EXAMS, REGISTRY, Feeds, FeedSpec
from permitlake.jobs.layers import refine_feed
from permitlake.operators.ordering import POSITION
from permitlake.plans import star
from permitlake.plans.bronze import typed
from permitlake.plans.silver import (
    PUBLISHED_COLUMNS,
    clean_raw,
    current,
    build_silver_table,
)
from permitlake.queries.inputs import read_current_feed, new_run, new_warehouse
from permitlake.session import run_concurrently
from permitlake.sources.tables import read_feed, read_feeds
from permitlake.storage.scratch import materialize


def _build_published_silver(
    spark: SparkSession, data_dir: str, spec: FeedSpec
) -> DataFrame:
    valid_df = typed(read_feed(spark, data_dir, spec), spec)
    return refine_feed(new_warehouse(spark), valid_df, spec, new_run()).select(
        *PUBLISHED_COLUMNS[spec]
    )


def _get_subject_and_date_rows(raw_feeds: Feeds) -> Feeds:
    """Return feeds with the same subjects and dates as silver. Only registry corrections can remove a date."""
    cleaned_feeds = raw_feeds.map(clean_raw)
    return cleaned_feeds._replace(registry=current(cleaned_feeds.registry, REGISTRY))


def _materialize_sorted_silver(raw_df: DataFrame, spec: FeedSpec) -> DataFrame:
    return materialize(
        build_silver_table(typed(raw_df, spec), spec, new_run()).select(
            *PUBLISHED_COLUMNS[spec], POSITION
        )
    )


def silver_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current classes after corrections, with a running total of hours per subject."""
    return _build_published_silver(spark, data_dir, CLASSES)


def silver_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current exams after corrections, with a running count of passes per subject."""
    return _build_published_silver(spark, data_dir, EXAMS)


def silver_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest registry record for each subject, with its age in days."""
    return _build_published_silver(spark, data_dir, REGISTRY)


def dim_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the subject dimension: a dense surrogate key per subject with a valid row in any feed."""
    subjects = star.dim_subject(
        _get_subject_and_date_rows(read_feeds(spark, data_dir)), new_run()
    )
    return new_warehouse(spark).write("gold/dim_subject", subjects).drop("created_at")


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension: one row per event date, with its key and calendar attributes for reporting."""
    return star.dim_date(_get_subject_and_date_rows(read_feeds(spark, data_dir)))


def dim_instructor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the instructor dimension: one row per cleaned name, keyed in order of first appearance."""
    return star.dim_instructor(read_current_feed(spark, data_dir, CLASSES))


def dim_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the licence dimension: one row per registered subject, with star schema foreign keys."""
    raw_feeds = read_feeds(spark, data_dir)
    run = new_run()
    dim_inputs = _get_subject_and_date_rows(raw_feeds)
    subjects, dates = run_concurrently(
        spark,
        lambda: star.dim_subject(dim_inputs, run),
        lambda: star.dim_date(dim_inputs),
    )
    registry = build_silver_table(typed(raw_feeds.registry, REGISTRY), REGISTRY, run)
    return new_warehouse(spark).write(
        "gold/dim_registry", star.build_dim_registry(registry, subjects, dates)
    )


def fact_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the class fact table: one row per current class, with subject, date and instructor keys."""
    raw_feeds = read_feeds(spark, data_dir)
    classes = _materialize_sorted_silver(raw_feeds.classes, CLASSES)
    dim_inputs = _get_subject_and_date_rows(raw_feeds)._replace(classes=classes)
    dimensions = run_concurrently(
        spark,
        lambda: star.dim_subject(dim_inputs, new_run()),
        lambda: star.dim_date(dim_inputs),
        lambda: star.dim_instructor(classes),
    )
    return star.build_fact_classes(classes, *dimensions)


def fact_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the exam fact table: one row per current exam, with subject and date keys."""
    raw_feeds = read_feeds(spark, data_dir)
    dim_inputs = _get_subject_and_date_rows(raw_feeds)
    exams, subjects, dates = run_concurrently(
        spark,
        lambda: _materialize_sorted_silver(raw_feeds.exams, EXAMS),
        lambda: star.dim_subject(dim_inputs, new_run()),
        lambda: star.dim_date(dim_inputs),
    )
    return star.fact_exams(exams, subjects, dates)
