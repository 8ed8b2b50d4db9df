"""Base classes for streaming jobs: sources, checkpointing and exactly-once micro-batch processing."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from permitlake.config import DEFAULT_POLICY, Policy
from permitlake.feeds import FeedSpec
from permitlake.plans.silver import clean_raw
from permitlake.session import defaults
from permitlake.storage.filesystem import Folder, escape_glob
from permitlake.storage.warehouse import Warehouse

# State never expires because old records still affect results, so keep it off-heap in RocksDB.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass
class StreamJob(ABC):
    """Reads new files under `landing` and maintains output tables and a checkpoint under `root`.

    Spark replays an uncommitted micro-batch with the same ID and rows, and table writes are idempotent
    per batch ID, so a job can be stopped at any time. No job sets a watermark, because corrections
    can arrive months late and must still be applied.
    """

    spark: SparkSession
    landing: str
    root: str
    policy: Policy = DEFAULT_POLICY
    max_files_per_batch: int = 20_000

    @abstractmethod
    def __post_init__(self) -> None:
        """Declare the tables that the job maintains."""

    @abstractmethod
    def stream(self) -> DataFrame:
        """Build the job's streaming DataFrame."""

    @abstractmethod
    def absorb(self, batch_id: int, batch_df: DataFrame) -> None:
        """Apply one micro-batch of `stream` to the stored tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start or resume from the checkpoint. Without a trigger interval such as '1 minute', stop once caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.stream()
            .writeStream.outputMode("update")
            .foreachBatch(self._handle)
            .trigger(**trigger)
        )
        # A query copies the session config when it starts.
        with defaults(self.spark, _STATE_SETTINGS):
            return writer.option("checkpointLocation", self.checkpoint).start()

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        self.start().awaitTermination()

    def raw_stream(self, spec: FeedSpec) -> DataFrame:
        """Stream a feed's raw rows from the Parquet files in its landing directory."""
        folder = Folder(self.spark, f"{self.landing}/{spec.name}")
        folder.create()
        reader = self.spark.readStream.schema(spec.raw_schema).option(
            "maxFilesPerTrigger", self.max_files_per_batch
        )
        return reader.parquet(escape_glob(folder.uri))

    def cleaned_stream(self, spec: FeedSpec) -> DataFrame:
        return clean_raw(self.raw_stream(spec), spec, self.policy)

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    @property
    def staging(self) -> Warehouse:
        """Staging area for intermediate tables. Each micro-batch overwrites them, so they do not accumulate."""
        return Warehouse(self.spark, f"{self.root}/staging")

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        self.absorb(batch_id, batch_df)


class AggregatingStreamJob(StreamJob):
    """A streaming aggregation backed by Spark's state store. `absorb` receives only the updated groups."""

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        # State is only committed once the batch is fully evaluated, so materialise it even on a replay
        # where the tables are already up to date.
        self.absorb(batch_id, self.staging.write("changed_groups", batch_df))
