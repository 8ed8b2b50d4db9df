"""Queries that replay historical data through the streaming jobs, restarting each at the year-end close."""

from pyspark.sql import DataFrame, SparkSession

from permitlake.feeds import CLASSES, EXAMS, FEEDS, REGISTRY, FeedSpec
from permitlake.queries.ingestion import read_archive
from permitlake.queries.inputs import YEAR_END_CLOSE
from permitlake.sources.tables import read_feed
from permitlake.storage.scratch import scratch_path
from permitlake.streaming.alerts import (
    ConflictingResults,
    InstructorOverload,
    LicenceWithoutExams,
)
from permitlake.streaming.ingest import BronzeIngest, FeedMonitor, FileIngest
from permitlake.streaming.job import StreamJob
from permitlake.streaming.replay import replay_archive, replay_feeds
from permitlake.streaming.status import ComplianceState, RegistryState


def _new_job(spark: SparkSession, job_type: type[StreamJob]) -> StreamJob:
    return job_type(
        spark, scratch_path(spark, "landing"), scratch_path(spark, "stream")
    )


def _replay_and_read(
    spark: SparkSession, data_dir: str, job_type: type[StreamJob], *feeds: FeedSpec
) -> DataFrame:
    job = _new_job(spark, job_type)
    replay_feeds(
        job,
        {spec: read_feed(spark, data_dir, spec) for spec in feeds},
        pauses=[YEAR_END_CLOSE],
    )
    return job.read()


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest files deduplicated by content and return the delivery and stored row counts for each distinct file."""
    job = _new_job(spark, FileIngest)
    replay_archive(job, read_archive(spark, data_dir), pauses=[YEAR_END_CLOSE])
    return job.read()


def stream_bronze_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the classes feed into bronze, dropping duplicates regardless of how late they arrive."""
    return _replay_and_read(spark, data_dir, BronzeIngest, CLASSES).select(
        "row_seq", *CLASSES.fields, "row_hash"
    )


def stream_feed_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily health metrics per feed: rows received, invalid rows and ingestion lag."""
    return _replay_and_read(spark, data_dir, FeedMonitor, *FEEDS)


def stream_registry_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest licence update for each subject, handling out-of-order arrivals."""
    return _replay_and_read(spark, data_dir, RegistryState, REGISTRY)


def stream_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subject's compliance status, updated whenever a row for that subject arrives on any feed."""
    return _replay_and_read(spark, data_dir, ComplianceState, *FEEDS)


def stream_conflicting_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exams reported as both passed and failed, each logged in the micro-batch that detected the conflict."""
    return _replay_and_read(spark, data_dir, ConflictingResults, EXAMS)


def stream_licence_without_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence-without-exams alerts still open after late-arriving exams and registry updates."""
    return _replay_and_read(spark, data_dir, LicenceWithoutExams, EXAMS, REGISTRY)


def stream_instructor_overload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the instructor-days that remain overloaded after class corrections are applied."""
    return _replay_and_read(spark, data_dir, InstructorOverload, CLASSES)
