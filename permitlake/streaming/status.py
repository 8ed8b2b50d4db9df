"""Streaming jobs that maintain each person's licence status and risk tier from out-of-order rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from permitlake.feeds import FEEDS, REGISTRY, Feeds
from permitlake.incremental.people import ComplianceRefresh, evidence
from permitlake.storage.batches import KeyedTable
from permitlake.streaming.job import AggregatingStreamJob, StreamJob


def registry_update() -> Column:
    """Return a cleaned registry row as a struct, with fields ordered so that `max` selects the latest update."""
    return struct("event_date", "loaded_at", "row_seq", "licence_status", "is_active")


class RegistryState(AggregatingStreamJob):
    """Maintains each person's current licence. The state store holds one update and one count per person."""

    def __post_init__(self) -> None:
        schema = """
            subject_id bigint, row_seq bigint, event_date date, licence_status string, is_active boolean,
            updates_seen bigint
        """
        self.table = KeyedTable(
            self.spark, f"{self.root}/licences", schema, ["subject_id"]
        )

    def stream(self) -> DataFrame:
        return (
            self.cleaned_stream(REGISTRY)
            .groupBy("subject_id")
            .agg(
                F.max(registry_update()).alias("newest"),
                count("*").alias("updates_seen"),
            )
            .select("subject_id", "newest.*", "updates_seen")
        )

    def absorb(self, batch_id: int, batch_df: DataFrame) -> None:
        self.table.merge(batch_id, batch_df)

    def read(self) -> DataFrame:
        return self.table.read()


class ComplianceState(StreamJob):
    """Maintains each person's compliance status from all three feeds.

    The number of evidence records per person is unbounded, so they are stored as table rows rather than
    a single state store value. Each micro-batch runs as one batch of the incremental refresh.
    """

    def __post_init__(self) -> None:
        self._refresh = ComplianceRefresh(self.spark, self.root, self.policy)

    def stream(self) -> DataFrame:
        return evidence(Feeds(*map(self.raw_stream, FEEDS)), self.policy)

    def absorb(self, batch_id: int, batch_df: DataFrame) -> None:
        self._refresh.merge_evidence(batch_id, batch_df)

    def read(self) -> DataFrame:
        return self._refresh.table.read().drop("refreshed_in_batch", "tier_changes")
