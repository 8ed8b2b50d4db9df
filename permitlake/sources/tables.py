"""Readers for input tables, stored as one Parquet dataset per table in a data directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from permitlake.feeds import FEEDS, FILE_LINEAGE_COLUMNS, Feeds, FeedSpec
from permitlake.operators.frames import repartition_small_scan
from permitlake.session import run_concurrently
from permitlake.storage.filesystem import escape_glob

FEED_TABLES = {
    "classes": "class_feed",
    "exams": "exam_feed",
    "registry": "registry_feed",
}


class MissingColumnsError(ValueError):
    """Raised when a feed is missing required columns."""

    def __init__(self, feed: str, missing: list[str]) -> None:
        super().__init__(f"feed '{feed}' lacks required columns: {', '.join(missing)}")
        self.missing = missing


def require_columns(raw_df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Validate and return the raw feed, raising `MissingColumnsError` if required columns are missing.

    Extra columns are allowed. Any that collide with a reserved ingestion column are renamed to `source_<name>`.
    """
    columns = set(raw_df.columns)
    if missing := [
        name for name in ("row_seq", "loaded_at", *spec.fields) if name not in columns
    ]:
        raise MissingColumnsError(spec.name, missing)
    collisions = columns & {*FILE_LINEAGE_COLUMNS, "malformed_line", "error_reason"}
    return (
        raw_df.withColumnsRenamed({name: f"source_{name}" for name in collisions})
        if collisions
        else raw_df
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def read_feed(
    spark: SparkSession, data_dir: str, spec: FeedSpec, table: str | None = None
) -> DataFrame:
    """Read a feed's raw rows from its default table, or from another `table` with the same schema."""
    raw_df = read_table(spark, data_dir, table or FEED_TABLES[spec.name])
    return repartition_small_scan(require_columns(raw_df, spec), "row_seq")


def read_feeds(spark: SparkSession, data_dir: str) -> Feeds:
    return Feeds(
        *run_concurrently(
            spark, *(partial(read_feed, spark, data_dir, spec) for spec in FEEDS)
        )
    )
