"""Reference timestamps and shared input helpers for the built-in queries."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from permitlake.config import RunContext
from permitlake.feeds import Feeds, FeedSpec, get_arrival_order_columns
from permitlake.jobs.layers import store_exam_conflicts, store_silver
from permitlake.operators.frames import repartition_small_scan
from permitlake.plans.alerts import build_findings
from permitlake.plans.bronze import typed
from permitlake.plans.silver import clean_raw, current, exam_conflicts
from permitlake.session import run_concurrently
from permitlake.sources.deliveries import DeliveryFolder
from permitlake.sources.tables import read_feed, read_feeds, read_table
from permitlake.storage.scratch import materialize, scratch_path
from permitlake.storage.warehouse import Warehouse

REPORTING_TIME = datetime(2026, 4, 1, tzinfo=UTC)
# Exclusive load-time cutoffs for incremental jobs. The final load has no cutoff and sees all rows.
MID_YEAR_CLOSE = datetime(2025, 7, 1, tzinfo=UTC)
YEAR_END_CLOSE = datetime(2026, 1, 1, tzinfo=UTC)
LOAD_ENDS = (MID_YEAR_CLOSE, YEAR_END_CLOSE, None)
# Verdicts at or after this timestamp are held out of training as the classifier's test set.
HOLDOUT_START = datetime(2025, 10, 1, tzinfo=UTC)


def new_run() -> RunContext:
    return RunContext(REPORTING_TIME)


def new_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, scratch_path(spark, "warehouse"))


def read_cleaned_feed(spark: SparkSession, data_dir: str, spec: FeedSpec) -> DataFrame:
    """Read a feed's valid, cleaned rows without applying corrections."""
    return clean_raw(read_feed(spark, data_dir, spec), spec)


def read_current_feed(spark: SparkSession, data_dir: str, spec: FeedSpec) -> DataFrame:
    """Read a feed's current rows, with corrections applied."""
    return current(read_cleaned_feed(spark, data_dir, spec), spec)


def read_cleaned_feeds(spark: SparkSession, data_dir: str) -> Feeds:
    return read_feeds(spark, data_dir).map(clean_raw)


def find_alerts(cleaned_feeds: Feeds) -> DataFrame:
    """Evaluate all four alert rules. The input feeds must not have corrections applied yet."""
    return build_findings(
        cleaned_feeds.map(current),
        exam_conflicts(cleaned_feeds.exams),
        uncorrected=cleaned_feeds,
    )


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivery archive. Each row is a whole file, so even a small archive is worth repartitioning."""
    return repartition_small_scan(
        read_table(spark, data_dir, "feed_files"), "file_id", min_bytes=256 << 10
    )


def restore_deliveries(archive_df: DataFrame) -> DeliveryFolder:
    """Restore the given archived deliveries as CSV files in a new source folder."""
    folder = DeliveryFolder(
        archive_df.sparkSession, scratch_path(archive_df.sparkSession, "deliveries")
    )
    folder.restore(archive_df)
    return folder


def restore_archive(spark: SparkSession, data_dir: str) -> DeliveryFolder:
    return restore_deliveries(read_archive(spark, data_dir))


def materialize_cleaned_tables(*tables: DataFrame) -> list[DataFrame]:
    """Materialize cleaned tables in scratch storage for repeated reads, dropping raw and arrival-order columns."""

    def materialize_table(df: DataFrame) -> DataFrame:
        return materialize(
            df.drop(
                *get_arrival_order_columns(df),
                *(c for c in df.columns if c.startswith("raw_")),
            )
        )

    return run_concurrently(
        tables[0].sparkSession, *(partial(materialize_table, df) for df in tables)
    )


def build_silver_warehouse(
    spark: SparkSession, data_dir: str, run: RunContext
) -> Warehouse:
    """Create a warehouse populated with the silver layer, for queries on downstream stages."""
    warehouse = new_warehouse(spark)
    valid_feeds = read_feeds(spark, data_dir).map(typed)
    run_concurrently(
        spark,
        *(
            partial(store_silver, warehouse, df, spec, run)
            for spec, df in valid_feeds.items()
        ),
        partial(store_exam_conflicts, warehouse, valid_feeds.exams),
    )
    return warehouse
