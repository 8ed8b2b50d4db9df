"""Track processed rows per feed so that each raw row is ingested in exactly one numbered batch."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros

from permitlake.config import DEFAULT_POLICY, Policy
from permitlake.operators.joins import join_dimension
from permitlake.session import run_concurrently
from permitlake.storage.batches import BatchLog, KeyedTable
from permitlake.storage.filesystem import Folder
from permitlake.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MICROSECOND = timedelta(microseconds=1)


def filter_by_load_time(
    raw_df: DataFrame, since: datetime | None, until: datetime | None
) -> DataFrame:
    """Return rows with `since <= loaded_at < until`. Pass None to leave either end unbounded."""
    if since is not None:
        raw_df = raw_df.filter(col("loaded_at") >= lit(since))
    return raw_df if until is None else raw_df.filter(col("loaded_at") < lit(until))


def filter_unprocessed_rows(raw_df: DataFrame, processed_df: DataFrame) -> DataFrame:
    """Return the rows of one feed whose (`loaded_at`, `row_seq`) is not in `processed_df`.

    Rows past the high watermark (latest processed `loaded_at`) are new, and that filter is pushed down. Otherwise only
    `loaded_at` is read: an earlier load is anti-joined on `row_seq` only if it has more rows than were processed.
    """
    tagged = raw_df.selectExpr("loaded_at", "1 AS seen", "0 AS taken").union(
        processed_df.selectExpr("loaded_at", "0", "1")
    )
    load_counts = tagged.groupBy("loaded_at").agg(
        *(F.sum(name).alias(name) for name in ("seen", "taken"))
    )
    high_watermark, earliest_pending = load_counts.selectExpr(
        "unix_micros(max(loaded_at) FILTER (WHERE taken > 0))",
        "unix_micros(min(loaded_at) FILTER (WHERE seen > taken))",
    ).first()
    if high_watermark is None:
        return raw_df
    is_newer = col("loaded_at") > timestamp_micros(lit(high_watermark))
    if earliest_pending is None or earliest_pending > high_watermark:
        return raw_df.filter(is_newer)
    in_lookback = ~is_newer & (
        col("loaded_at") >= timestamp_micros(lit(earliest_pending))
    )
    late_loads = load_counts.filter(in_lookback).filter("seen > taken")
    late_count = late_loads.selectExpr("sum(seen - taken)").first()[0]
    logger.warning(
        "%d rows showed up after rows of the same or a later loading time; taking them now",
        late_count,
    )
    candidates, processed_keys = (
        join_dimension(df.filter(in_lookback), late_loads, "loaded_at", "left_semi")
        for df in (raw_df, processed_df)
    )
    return raw_df.filter(is_newer).unionByName(
        candidates.join(processed_keys, "row_seq", "left_anti")
    )


class LoadCursor:
    """Splits raw feeds into batches. Processed rows are tracked per feed, so one feed may lag behind another.

    A batch is staged before it is marked as planned, and marked as done after the merge. An interrupted
    batch is therefore replayed with the same id and rows before any new rows are processed.
    Batch state is encoded in the names of empty marker files, which cannot be partially written.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)
        self._warehouse = Warehouse(spark, path)

    def advance(
        self,
        feeds: Sequence[DataFrame],
        merge: Callable[..., None],
        until: datetime | None = None,
    ) -> None:
        """Call `merge(batch_id, *dfs)` with the unprocessed rows of each feed. Batch ids start at 1.

        Rows loaded at or after `until` are deferred. No-op if there are no new rows, unless `until` is later
        than every previous cutoff: a scheduled load gets a batch id even if it is empty.
        """
        planned_cutoffs = [
            name.split("_")[2] for name in self._folder.matching("planned_*")
        ]
        last_batch_id = len(planned_cutoffs)
        feed_indices = range(len(feeds))
        if last_batch_id and not self._folder.has(f"done_{last_batch_id}"):
            self._run(
                last_batch_id,
                [self._warehouse.read(f"staged_{i}") for i in feed_indices],
                merge,
            )

        def stage_feed(feed_index: int) -> DataFrame:
            eligible = filter_by_load_time(feeds[feed_index], None, until)
            pending = (
                filter_unprocessed_rows(eligible, self._taken(feed_index).read())
                if last_batch_id
                else eligible
            )
            return self._warehouse.write(f"staged_{feed_index}", pending)

        staged_dfs = run_concurrently(
            self._warehouse.spark, *(partial(stage_feed, i) for i in feed_indices)
        )
        cutoff_micros = "" if until is None else (until - _EPOCH) // _MICROSECOND
        is_new_cutoff = until is not None and all(
            cutoff_micros > int(cutoff) for cutoff in planned_cutoffs if cutoff
        )
        if is_new_cutoff or not all(df.isEmpty() for df in staged_dfs):
            self._folder.write_note(f"planned_{last_batch_id + 1}_{cutoff_micros}")
            self._run(last_batch_id + 1, staged_dfs, merge)

    def _taken(self, feed_index: int) -> BatchLog:
        path = self._warehouse.path(f"taken_{feed_index}")
        return BatchLog(
            self._warehouse.spark, path, "loaded_at timestamp, row_seq bigint"
        )

    def _run(
        self, batch_id: int, staged_dfs: Sequence[DataFrame], merge: Callable[..., None]
    ) -> None:
        log_tasks = (
            partial(self._taken(i).append, batch_id, df)
            for i, df in enumerate(staged_dfs)
        )
        run_concurrently(
            self._warehouse.spark, partial(merge, batch_id, *staged_dfs), *log_tasks
        )
        self._folder.write_note(f"done_{batch_id}")


class IncrementalJob(ABC):
    """Base class for jobs that incrementally update tables under `root`. Subclasses implement `merge`."""

    table: KeyedTable

    def __init__(
        self, spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY
    ) -> None:
        self.policy = policy
        self._cursor = LoadCursor(spark, f"{root}/_loads")
        self._staging = Warehouse(spark, f"{root}/_staging")

    def load(self, *raw_dfs: DataFrame, until: datetime | None = None) -> None:
        """Merge unprocessed raw rows loaded before `until` as the next batch."""
        self._cursor.advance(raw_dfs, self.merge, until)

    @abstractmethod
    def merge(self, batch_id: int, *raw_dfs: DataFrame) -> None:
        """Merge one batch of raw rows. Must be idempotent for a given `batch_id`."""
