"""Parquet tables written in numbered batches, for incremental and streaming jobs.

Each batch writes only to its own folder, which becomes visible once committed. A job reads the snapshot
preceding its batch, so a replay after a failure is idempotent: it computes the same rows and stores them once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit, month, pmod, year
from pyspark.sql.types import DateType, StructType

from permitlake.operators.changes import REMOVED
from permitlake.operators.dedup import keep_latest
from permitlake.operators.frames import create_literal_df, union_by_name
from permitlake.operators.joins import semi_join_keys, null_safe_anti_join
from permitlake.storage.filesystem import Folder, escape_glob
from permitlake.storage.partitioned import PartitionedTable
from permitlake.storage.warehouse import replace_table


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    return df.selectExpr(
        *(f"CAST({field.name} AS {field.dataType.simpleString()})" for field in schema)
    )


class BatchLog:
    """An append-only table."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._folder = Folder(spark, path)

    def batches(self, before: int | None = None) -> list[int]:
        """Return the IDs of committed batches in ascending order."""
        markers = self._folder.matching("batch=*/_SUCCESS")
        batch_ids = (
            int(marker.removeprefix("batch=").removesuffix("/_SUCCESS"))
            for marker in markers
        )
        return sorted(
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        )

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch unless it is already committed, and return its stored rows."""
        if not self._folder.has(f"batch={batch_id}/_SUCCESS"):
            replace_table(
                _cast_to_schema(df, self.schema), f"{self._folder.uri}/batch={batch_id}"
            )
        return self.read_batches([batch_id])

    def read(self, before: int | None = None) -> DataFrame:
        return self.read_batches(self.batches(before))

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        if not batch_ids:
            return create_literal_df(self.spark, [], self.schema)
        paths = (
            f"{escape_glob(self._folder.uri)}/batch={batch_id}"
            for batch_id in batch_ids
        )
        return self.spark.read.schema(self.schema).parquet(*paths)


def _drop_tombstones(versions: DataFrame) -> DataFrame:
    return versions.filter("NOT _deleted").drop("_batch", "_deleted", "part")


def _collect_partition_values(df: DataFrame, partition_col: Column | str) -> list[int]:
    """Collect the distinct partition values. The result size is bounded by the number of months or buckets."""
    return df.agg(collect_set(partition_col)).first()[0]


class KeyedTable:
    """A merge-on-read table with one row per key, where a batch reads and writes only the affected partitions.

    The table is partitioned by the first key column: by month if it is a date, otherwise by hash bucket. The
    bucket count is fixed to the session's number of shuffle partitions at table creation.

    Each batch writes its changes to a free slot under `changes/`. Reads return the latest version of each key,
    ordered by the `newest_by` columns and then by batch ID. Once `compact_every` slots are in use, all but the
    latest are compacted into the affected partitions of `compacted/` and freed for reuse. This keeps superseded
    rows from accumulating, but only the latest batch is guaranteed to be replayable.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        newest_by: Sequence[str] = (),
        compact_every: int = 10,
    ) -> None:
        self.spark, self.key = spark, list(key)
        self._order = [*newest_by, "_batch"]
        self._compact_every = compact_every
        self._folder = Folder(spark, path)
        self._schema = StructType.fromDDL(f"{schema}, _batch bigint, _deleted boolean")
        self._stored_schema = f"{self._schema.toDDL()}, part int"
        self._compacted = PartitionedTable(
            spark, path, "compacted", self._stored_schema, key
        )

    def next_batch(self) -> int:
        return max(self._slots(), default=-1) + 1

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the one preceding an uncompacted batch. Valid until the next merge.

        If given, `among` filters by key and must hold distinct, non-null values of the first key column and optionally
        other key columns. Non-matching partitions are pruned, and rows are filtered before versions are merged.
        """
        slots = self._slots()
        has_compacted = self._compacted.exists()
        if before is not None:
            self._require_uncompacted(before, slots)
        visible_slots = [
            slot
            for batch_id, slot in slots.items()
            if before is None or batch_id < before
        ]
        versions = self._changes(visible_slots)
        if has_compacted:
            versions = versions.unionByName(self._compacted.read())
        if among is not None and (visible_slots or has_compacted):
            versions = semi_join_keys(
                versions.filter(
                    col("part").isin(_collect_partition_values(among, self._part()))
                ),
                among,
            )
        if has_compacted + len(visible_slots) > 1:
            versions = keep_latest(versions, self.key, self._order)
        return _drop_tombstones(versions)

    def merge(
        self, batch_id: int, upserts: DataFrame, deletes: DataFrame | None = None
    ) -> DataFrame:
        """Apply upserts and deletes, and return the batch's stored upserts. Each key must appear at most once."""
        versions = upserts.withColumn("_deleted", lit(False))
        if deletes is not None:
            versions = union_by_name(
                [versions, deletes.select(*self.key, lit(True).alias("_deleted"))]
            )
        return _drop_tombstones(self._commit(batch_id, versions))

    def add_new(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Insert rows whose keys are not yet in the table and return them as stored. Keys must be unique and non-null."""
        return self.merge(
            batch_id,
            null_safe_anti_join(
                df, self.read(before=batch_id, among=df.select(*self.key)), self.key
            ),
        )

    def apply(self, batch_id: int, changes: DataFrame) -> None:
        """Merge the output of `diff_by_key` in a single pass."""
        is_deleted = col("change_kind") == REMOVED
        self._commit(
            batch_id, changes.select(*self.key, "new.*", is_deleted.alias("_deleted"))
        )

    def _part(self) -> Column:
        key_field = self._schema[self.key[0]]
        if key_field.dataType == DateType():
            return coalesce(year(key_field.name) * 100 + month(key_field.name), lit(0))
        if not self._folder.read_note("_buckets"):
            self._folder.write_note(
                "_buckets", self.spark.conf.get("spark.sql.shuffle.partitions")
            )
        return pmod(
            F.hash(col(key_field.name).cast(key_field.dataType)),
            int(self._folder.read_note("_buckets")),
        )

    def _slots(self) -> dict[int, int]:
        """Map each committed, uncompacted batch ID to its slot. A free slot has an empty marker file."""
        markers = {
            name: self._folder.read_note(name)
            for name in self._folder.matching("_slot_*")
        }
        return {
            int(batch_id): int(name.removeprefix("_slot_"))
            for name, batch_id in markers.items()
            if batch_id
        }

    def _require_uncompacted(self, batch_id: int, slots: dict[int, int]) -> None:
        if batch_id < min(slots, default=batch_id) and self._compacted.exists():
            raise ValueError(
                f"batch {batch_id} of {self._folder.uri} has been compacted"
            )

    def _changes(self, slots: Sequence[int]) -> DataFrame:
        if not slots:
            return create_literal_df(self.spark, [], self._stored_schema)
        reader = self.spark.read.schema(self._stored_schema).option(
            "basePath", f"{self._folder.uri}/changes"
        )
        return reader.parquet(
            *(f"{escape_glob(self._folder.uri)}/changes/slot={slot}" for slot in slots)
        ).drop("slot")

    def _commit(self, batch_id: int, versions: DataFrame) -> DataFrame:
        slots = self._slots()
        self._require_uncompacted(batch_id, slots)
        if batch_id not in slots:
            slots[batch_id] = min(set(range(len(slots) + 1)) - set(slots.values()))
            typed_df = _cast_to_schema(
                versions.withColumn("_batch", lit(batch_id)), self._schema
            )
            partitioned_df = typed_df.withColumn("part", self._part()).hint(
                "rebalance", "part"
            )
            path = f"{self._folder.uri}/changes/slot={slots[batch_id]}"
            replace_table(
                partitioned_df.sortWithinPartitions("part", *self.key), path, ["part"]
            )
            self._folder.write_note(f"_slot_{slots[batch_id]}", str(batch_id))
        if len(slots) >= self._compact_every:
            self._compact(
                [
                    slots[earlier_id]
                    for earlier_id in sorted(slots)
                    if earlier_id < batch_id
                ]
            )
        return self._changes([slots[batch_id]])

    def _compact(self, slots: Sequence[int]) -> None:
        """Compact the slots. Tombstones remain until their partition's next compaction, so it is never left empty."""
        changes = self._changes(slots)
        self._compacted.rewrite(
            _collect_partition_values(changes, "part"),
            lambda stored_df: keep_latest(
                stored_df.filter("NOT _deleted").unionByName(changes),
                self.key,
                self._order,
            ),
        )
        for slot in slots:
            self._folder.write_note(f"_slot_{slot}", "")
