"""Append-only dimensions with stable surrogate keys that downstream systems can reference."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit
from pyspark.sql.types import StructType

from permitlake.operators.ordering import with_dense_keys
from permitlake.storage.batches import KeyedTable
from permitlake.storage.filesystem import Folder
from permitlake.storage.warehouse import Warehouse


class AppendOnlyDimension:
    """Assigns sequential surrogate keys to new members in natural key order and records their `first_batch`.

    The schema starts with the natural key and the surrogate key; `enrich` adds any other columns to new rows.
    Batch ids are consecutive from 1. Each batch checkpoints the highest key assigned, so the table is never counted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        enrich: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        self._natural, self._surrogate = StructType.fromDDL(schema).names[:2]
        self._describe = enrich or (lambda df: df)
        self._folder = Folder(spark, path)
        self._staging = Warehouse(spark, path)
        self.table = KeyedTable(
            spark, path, f"{schema}, first_batch int", [self._natural]
        )

    def keys(self) -> DataFrame:
        return self.table.read().select(self._natural, self._surrogate)

    def extend(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Insert new non-null natural keys from `df`. Return its new and existing keys with their surrogate keys."""
        key_cols = [self._natural, self._surrogate]
        incoming_keys = df.select(self._natural).dropna().distinct()
        existing_keys = self.table.read(before=batch_id, among=incoming_keys).select(
            *key_cols
        )
        key_lookup = self._staging.write(
            "matched", incoming_keys.join(existing_keys, self._natural, "left")
        )
        # Alternate between two checkpoint files so a replayed batch can still read the previous batch's max key.
        max_key = (
            int(self._folder.read_note(f"_issued_{(batch_id - 1) % 2}"))
            if batch_id > 1
            else 0
        )
        new_keys = key_lookup.filter(isnull(self._surrogate)).select(self._natural)
        new_members = with_dense_keys(
            new_keys, self._surrogate, [self._natural], start=max_key + 1
        )
        inserted = self.table.merge(
            batch_id,
            self._describe(new_members).withColumn("first_batch", lit(batch_id)),
        )
        self._folder.write_note(
            f"_issued_{batch_id % 2}", str(max_key + inserted.count())
        )
        return key_lookup.dropna().unionByName(inserted.select(*key_cols))
