"""Incremental updates to the silver classes table for late-arriving records and corrections."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, struct

from permitlake.config import DEFAULT_POLICY, Policy
from permitlake.feeds import CLASSES, get_arrival_order_columns
from permitlake.functions.dates import month_start
from permitlake.functions.numbers import total
from permitlake.incremental.loads import IncrementalJob
from permitlake.operators.frames import union_by_name
from permitlake.operators.running import find_skewed_keys
from permitlake.plans.silver import clean_raw, current, with_running_hours
from permitlake.storage.batches import KeyedTable
from permitlake.storage.partitioned import PartitionedTable

CLASS_SCHEMA = """
    row_seq bigint, loaded_at timestamp, subject_id bigint, class_type string, event_date date,
    class_hours int, instructor string
"""
_RAW_CLASS_COLUMNS = ("row_seq", "loaded_at", *CLASSES.fields)


def _get_latest_records(candidates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest record for each key, with the batch in which the key first appeared."""
    order_cols = [
        *get_arrival_order_columns(candidates),
        "class_hours",
        "instructor",
        "last_batch",
    ]
    value_cols = [
        name
        for name in candidates.columns
        if name not in (*key, *order_cols, "first_batch")
    ]
    return (
        candidates.groupBy(*key)
        .agg(
            F.max(struct(*order_cols, *value_cols)).alias("latest"),
            F.min("first_batch").alias("first_batch"),
        )
        .select(*key, "latest.*", "first_batch")
    )


class ClassUpsert(IncrementalJob):
    """Upserts silver classes, recomputing running hours for affected subjects and writing only changed rows."""

    def __init__(
        self, spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY
    ) -> None:
        super().__init__(spark, root, policy)
        schema = (
            f"{CLASS_SCHEMA}, running_hours bigint, first_batch int, last_batch int"
        )
        self.table = KeyedTable(spark, f"{root}/classes", schema, CLASSES.grain)

    def merge(self, batch_id: int, raw_df: DataFrame) -> None:
        incoming = self._staging.write(
            "classes",
            clean_raw(raw_df, CLASSES, self.policy).select(*_RAW_CLASS_COLUMNS),
        )
        existing = self.table.read(
            before=batch_id, among=incoming.select("subject_id").distinct()
        )
        candidates = union_by_name(
            [
                existing.withColumnRenamed("running_hours", "stored_hours"),
                incoming.withColumns(
                    {"first_batch": lit(batch_id), "last_batch": lit(batch_id)}
                ),
            ]
        )
        # Stage the candidates so repeated reads don't rerun the join for existing rows. The first batch has none.
        if batch_id > 1:
            candidates = self._staging.write("candidates", candidates)
        recomputed = with_running_hours(
            candidates, find_skewed_keys(candidates, "subject_id"), _get_latest_records
        )
        self.table.merge(
            batch_id,
            recomputed.filter(
                f"last_batch = {batch_id} OR NOT (running_hours <=> stored_hours)"
            ),
        )


class MonthlyClasses:
    """Silver classes as a plain Parquet table partitioned by month, so readers can prune partitions by date."""

    def __init__(
        self, spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY
    ) -> None:
        self.policy = policy
        self.table = PartitionedTable(
            spark, root, "classes", f"{CLASS_SCHEMA}, month_start date"
        )

    def monthly_totals(self) -> DataFrame:
        """Return the row count (`rows`) and total class hours (`hours`) for each month."""
        by_month = self.table.read().groupBy("month_start")
        return by_month.agg(
            count("*").alias("rows"), total("class_hours").alias("hours")
        )

    def backfill(self, raw_df: DataFrame) -> list[date]:
        """Upsert raw rows and return the rewritten months. Other partitions are left untouched."""
        cleaned = clean_raw(raw_df, CLASSES, self.policy)
        incoming = cleaned.select(
            *_RAW_CLASS_COLUMNS, month_start("event_date").alias("month_start")
        )
        # The valid date range bounds this collect, and passing the months as literals enables partition pruning.
        months = sorted(
            row.month_start
            for row in incoming.select("month_start").distinct().collect()
        )
        self.table.rewrite(
            months, lambda existing: current(existing.unionByName(incoming), CLASSES)
        )
        return months
