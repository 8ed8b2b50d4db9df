"""Queries that run incremental loads and return the final state of each table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct

from permitlake.feeds import CLASSES, EXAMS, REGISTRY, Feeds
from permitlake.functions.numbers import fill_null
from permitlake.incremental.classes import ClassUpsert, MonthlyClasses
from permitlake.incremental.exams import ExamReload, diff_exams, fingerprinted_exams
from permitlake.incremental.loads import IncrementalJob, filter_by_load_time
from permitlake.incremental.people import (
    ComplianceRefresh,
    LicenceHistory,
    StableSubjectKeys,
)
from permitlake.incremental.star import StarLoad
from permitlake.incremental.tickets import AlertTickets
from permitlake.operators.groups import NONE
from permitlake.queries.inputs import (
    LOAD_ENDS,
    MID_YEAR_CLOSE,
    YEAR_END_CLOSE,
    read_cleaned_feeds,
    find_alerts,
)
from permitlake.sources.tables import read_feed, read_feeds
from permitlake.storage.scratch import materialize, scratch_path


def _run_all_loads(
    spark: SparkSession, job_type: type[IncrementalJob], *raw: DataFrame
) -> DataFrame:
    job = job_type(spark, scratch_path(spark, "incremental"))
    for cutoff in LOAD_ENDS:
        job.load(*raw, until=cutoff)
    return job.table.read()


def _read_exam_extracts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_feed(spark, data_dir, EXAMS), read_feed(
        spark, data_dir, EXAMS, "exam_reload"
    )


def silver_classes_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert silver classes incrementally, recording the loads that inserted and last updated each row."""
    return _run_all_loads(spark, ClassUpsert, read_feed(spark, data_dir, CLASSES)).drop(
        "loaded_at"
    )


def stable_subject_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign subject keys that stay stable for downstream systems, since later loads only append new keys."""
    return _run_all_loads(spark, StableSubjectKeys, *read_feeds(spark, data_dir))


def _drop_latest_row(raw: DataFrame) -> DataFrame:
    """Drop the last row of the latest batch to simulate a partial delivery."""
    latest_row_seq = raw.agg(max_by("row_seq", struct("loaded_at", "row_seq"))).first()[
        0
    ]
    return raw.filter(~col("row_seq").eqNullSafe(latest_row_seq))


def incremental_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return star schema facts and licences after three loads: partial batches, lagging exams, then complete feeds."""
    raw = read_feeds(spark, data_dir)
    star_job = StarLoad(spark, scratch_path(spark, "incremental"))
    partial_feeds = Feeds(
        *(_drop_latest_row(filter_by_load_time(df, None, MID_YEAR_CLOSE)) for df in raw)
    )
    for feeds, cutoff in zip(
        (partial_feeds, raw._replace(exams=partial_feeds.exams), raw),
        LOAD_ENDS,
        strict=True,
    ):
        star_job.load(*feeds, until=cutoff)
    return star_job.events().select(
        "feed",
        "row_seq",
        "subject_key",
        "subject_id",
        "event_date",
        "instructor",
        "running_total",
        "load_no",
    )


def licence_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge licence history incrementally, recording the load that last changed each version."""
    return _run_all_loads(spark, LicenceHistory, read_feed(spark, data_dir, REGISTRY))


def compliance_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh compliance status only for subjects affected by each load, and count their risk tier changes."""
    return _run_all_loads(spark, ComplianceRefresh, *read_feeds(spark, data_dir))


def alert_ticket_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert investigation tickets after each load, keeping one ticket per alert even if it is raised repeatedly."""
    cleaned = read_cleaned_feeds(spark, data_dir)
    tickets = AlertTickets(spark, scratch_path(spark, "incremental"))
    for run_no, cutoff in enumerate(LOAD_ENDS, start=1):
        tickets.record_run(
            run_no,
            find_alerts(
                Feeds(*(filter_by_load_time(df, None, cutoff) for df in cleaned))
            ),
        )
    return tickets.table.read()


def load_change_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect changes between previously loaded exams and a new full extract."""
    return diff_exams(
        *map(fingerprinted_exams, _read_exam_extracts(spark, data_dir))
    ).select(
        "subject_id",
        fill_null("exam_type", NONE).alias("exam_type"),
        "event_date",
        "change_kind",
        col("old.row_hash").alias("old_hash"),
        col("new.row_hash").alias("new_hash"),
        fill_null(col("old.passed") != col("new.passed"), False).alias(
            "outcome_changed"
        ),
    )


def exam_reload_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a new full extract into silver exams and return each row with its merge action."""
    initial_extract, new_extract = _read_exam_extracts(spark, data_dir)
    reload_job = ExamReload(spark, scratch_path(spark, "incremental"))
    reload_job.initialise(initial_extract)
    reload_job.reload(new_extract)
    return reload_job.table.read().fillna(NONE, ["exam_type"]).drop("row_hash")


def monthly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly class totals before and after backfilling rows loaded since the year-end close."""
    raw = read_feed(spark, data_dir, CLASSES)
    table = MonthlyClasses(spark, scratch_path(spark, "incremental"))
    table.backfill(filter_by_load_time(raw, None, YEAR_END_CLOSE))
    totals_before = materialize(
        table.monthly_totals().toDF("month_start", "rows_before", "hours_before")
    )
    rewritten_months = table.backfill(filter_by_load_time(raw, YEAR_END_CLOSE, None))
    totals_after = table.monthly_totals().toDF(
        "month_start", "rows_after", "hours_after"
    )
    return (
        totals_after.join(totals_before, "month_start", "left")
        .withColumn("rewritten", col("month_start").isin(rewritten_months))
        .select(
            "month_start",
            "rewritten",
            "rows_before",
            "rows_after",
            "hours_before",
            "hours_after",
        )
        .fillna(0)
    )
