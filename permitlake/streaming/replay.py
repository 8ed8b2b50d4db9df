"""Replay historical data through a streaming job to backfill its state before it goes live."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from permitlake.feeds import FeedSpec
from permitlake.incremental.loads import filter_by_load_time
from permitlake.session import run_concurrently
from permitlake.sources.deliveries import DeliveryFolder
from permitlake.streaming.job import StreamJob


def land_rows(landing: str, spec: FeedSpec, raw_df: DataFrame) -> None:
    """Append raw rows to the feed's landing directory for streaming jobs to pick up."""
    raw_df.write.mode("append").parquet(f"{landing}/{spec.name}")


def replay_feeds(
    job: StreamJob, feeds: Mapping[FeedSpec, DataFrame], pauses: Sequence[datetime]
) -> None:
    """Replay stored feeds in load-time ranges split at `pauses`, stopping and resuming the job between ranges."""
    for since, until in pairwise([None, *pauses, None]):
        slices = {
            spec: filter_by_load_time(df, since, until) for spec, df in feeds.items()
        }
        run_concurrently(
            job.spark,
            *(partial(land_rows, job.landing, spec, df) for spec, df in slices.items()),
        )
        job.catch_up()


def replay_archive(
    job: StreamJob, archive_df: DataFrame, pauses: Sequence[datetime]
) -> None:
    """Replay archived CSV deliveries like `replay_feeds`, splitting them by `received_at`."""
    folder = DeliveryFolder(job.spark, job.landing)
    for since, until in pairwise([None, *pauses, None]):
        folder.restore(
            filter_by_load_time(
                archive_df.withColumn("loaded_at", col("received_at")), since, until
            )
        )
        job.catch_up()
