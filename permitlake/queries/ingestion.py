"""Ingestion queries over delivered files and raw rows: validation, quarantine and auditing."""

from contextlib import suppress
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    explode,
    isnotnull,
    lag,
    lit,
    row_number,
)

from permitlake.config import RunContext
from permitlake.feeds import EXAMS, Feeds
from permitlake.functions.dates import to_utc_date
from permitlake.incremental.loads import filter_by_load_time
from permitlake.jobs.ingest import (
    MissingFeedsError,
    ingest_feeds,
    ingest_scan,
    read_audit_log,
    reload_feed,
)
from permitlake.jobs.layers import store_silver
from permitlake.operators.frames import union_by_name
from permitlake.plans.bronze import bronze_rows, count_validation_outcomes
from permitlake.plans.silver import undated_rows
from permitlake.queries.inputs import (
    LOAD_ENDS,
    MID_YEAR_CLOSE,
    REPORTING_TIME,
    YEAR_END_CLOSE,
    restore_deliveries,
    new_run,
    new_warehouse,
    read_archive,
    restore_archive,
)
from permitlake.session import run_concurrently
from permitlake.sources.csv_lines import (
    TEXT_FIELDS,
    check_headers,
    scan_lines,
    scan_texts,
)
from permitlake.sources.deliveries import fingerprints, from_archive
from permitlake.sources.tables import read_feeds, read_table


def _ingest_and_read_layer(spark: SparkSession, data_dir: str, layer: str) -> DataFrame:
    warehouse = new_warehouse(spark)
    ingest_feeds(warehouse, read_feeds(spark, data_dir), new_run())
    return union_by_name(warehouse.read_layer(layer))


def schema_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file's header and report whether it is accepted, with any missing or extra columns."""
    return check_headers(read_table(spark, data_dir, "feed_files")).select(
        "file_id",
        "accepted",
        array_join("missing_columns", ",").alias("missing_columns"),
        array_join("extra_names", ",").alias("extra_columns"),
    )


def file_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's size, SHA-256 and earliest identical file, to detect duplicate deliveries."""
    return fingerprints(from_archive(read_table(spark, data_dir, "feed_files")))


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the data lines of accepted files into named fields with line numbers, before row validation."""
    lines = scan_lines(restore_archive(spark, data_dir)).filter("line_no > 0")
    return lines.select(
        "file_id",
        "line_no",
        isnotnull("malformed_line").alias("malformed"),
        *TEXT_FIELDS
    )


def ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered files and return each file's audit record, with row counts by validation outcome."""
    warehouse = new_warehouse(spark)
    ingest_scan(
        warehouse,
        scan_lines(restore_archive(spark, data_dir)),
        new_run(),
        allow_missing_feeds=True,
    )
    count_columns = (
        "raw_rows",
        "valid_rows",
        "error_rows",
        "malformed_rows",
        "invalid_id_rows",
        "duplicate_rows",
    )
    return read_audit_log(warehouse).select(
        "file_id", "feed", "accepted", "file_hash", *count_columns
    )


def single_feed_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload only the exams feed from mid-year onward and return audit and stored row counts per file."""
    archive = read_archive(spark, data_dir)
    warehouse = new_warehouse(spark)

    def is_exam_file_since(start: datetime) -> Column:
        return (col("feed") == EXAMS.name) & (col("received_at") >= lit(start))

    initial_deliveries = restore_deliveries(
        archive.filter(~is_exam_file_since(YEAR_END_CLOSE))
    )
    ingest_scan(
        warehouse,
        scan_lines(initial_deliveries),
        RunContext(YEAR_END_CLOSE),
        allow_missing_feeds=True,
    )
    with suppress(MissingFeedsError):
        reload_feed(
            warehouse,
            EXAMS,
            restore_deliveries(archive.filter(is_exam_file_since(MID_YEAR_CLOSE))).uri,
            new_run(),
        )

    stored_df = union_by_name(
        [*warehouse.read_layer("bronze"), *warehouse.read_layer("quarantine")]
    )
    counts_df = count_validation_outcomes(stored_df, ["file_id"]).selectExpr(
        "file_id", "valid_rows AS bronze_rows", "error_rows AS quarantined_rows"
    )
    return (
        read_audit_log(warehouse)
        .groupBy("file_id", "feed", "file_name")
        .agg(
            count("*").alias("audit_records"),
            F.max(to_utc_date("run_time")).alias("ingested_on"),
        )
        .join(counts_df, "file_id", "left")
        .fillna(0, ["bronze_rows", "quarantined_rows"])
    )


def extra_columns_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names and values of extra source columns for the rows that reach silver."""
    warehouse, run = new_warehouse(spark), new_run()
    ingest_scan(
        warehouse,
        scan_texts(from_archive(read_archive(spark, data_dir))),
        run,
        allow_missing_feeds=True,
    )
    bronze = warehouse.read_layer("bronze")
    silver = run_concurrently(
        spark,
        *(
            partial(store_silver, warehouse, df, spec, run)
            for spec, df in bronze.items()
        )
    )
    return union_by_name(silver).select(
        "feed",
        "file_id",
        col("row_seq").alias("line_no"),
        "subject_id",
        explode("extra_columns").alias("column_name", "column_value"),
    )


def bronze_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze layer: deduplicated raw rows with a valid ID, each with its row hash."""
    columns = ("feed", "row_seq", "subject_id", "class_hours", "event_date", "row_hash")
    return _ingest_and_read_layer(spark, data_dir, "bronze").select(*columns)


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined rows with their original values and error reason, so senders can correct them."""
    columns = (
        "feed",
        "row_seq",
        "subject_id",
        "event_date",
        "row_hash",
        "error_reason",
    )
    return _ingest_and_read_layer(spark, data_dir, "quarantine").select(*columns)


def unreadable_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze rows that are excluded from silver because their date is missing or invalid."""
    bronze = read_feeds(spark, data_dir).map(bronze_rows, new_run())
    return union_by_name(map(undated_rows, bronze)).select(
        "feed", "row_seq", "subject_id", "event_date", "reason"
    )


def audit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three cumulative ingestions and return the audited row counts, error counts and growth per run."""
    warehouse = new_warehouse(spark)
    raw_feeds = read_feeds(spark, data_dir)
    for cutoff in LOAD_ENDS:
        loaded_feeds = Feeds(
            *(filter_by_load_time(df, None, cutoff) for df in raw_feeds)
        )
        ingest_feeds(warehouse, loaded_feeds, RunContext(cutoff or REPORTING_TIME))
    run_window = Window.partitionBy("feed").orderBy("run_time")
    return read_audit_log(warehouse).select(
        row_number().over(run_window).alias("run_no"),
        "feed",
        "raw_rows",
        "valid_rows",
        "error_rows",
        "duplicate_rows",
        (col("raw_rows") - lag("raw_rows", default=0).over(run_window)).alias(
            "new_rows"
        ),
    )
