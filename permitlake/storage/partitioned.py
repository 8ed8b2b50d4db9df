"""A partitioned Parquet table that supports read-modify-write updates of selected partitions."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from permitlake.operators.frames import create_literal_df
from permitlake.storage.filesystem import Folder, escape_glob
from permitlake.storage.warehouse import Warehouse

_STATE_NOTE = "_rewrite_state"
_PUBLISHING = "publishing"


class PartitionedTable:
    """A table at `<root>/<name>`, partitioned by the last column of its schema and sorted by `order` within files.

    New partitions are staged, then published with a dynamic partition overwrite. If publishing is interrupted, reads
    use the staged partitions and the next rewrite completes the publish first. Other partitions are never modified.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        schema: str,
        order: Sequence[str] = (),
    ) -> None:
        self._warehouse = Warehouse(spark, root)
        self._folder = Folder(spark, root)
        self._name, self._order = name, order
        self._empty = create_literal_df(spark, [], schema)
        self._column = self._empty.columns[-1]

    def exists(self) -> bool:
        return self._folder.has(self._name) or self._is_publishing()

    def read(self) -> DataFrame:
        df = self._empty
        if self._folder.has(self._name):
            reader = self._warehouse.spark.read.schema(df.schema)
            df = reader.parquet(escape_glob(self._warehouse.path(self._name)))
        if self._is_publishing():
            staged_df = self._warehouse.read("staging")
            df = staged_df.unionByName(
                df.join(
                    staged_df.select(self._column).distinct(), self._column, "left_anti"
                )
            )
        return df

    def rewrite(
        self, partitions: Sequence, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions by applying `transform` to their rows. It must return at least one row per partition."""
        if self._is_publishing():
            self._publish()
        if partitions:
            transformed_df = transform(
                self.read().filter(col(self._column).isin(*partitions))
            )
            self._warehouse.write(
                "staging", transformed_df.select(*self._empty.columns)
            )
            self._folder.write_note(_STATE_NOTE, _PUBLISHING)
            self._publish()

    def _is_publishing(self) -> bool:
        return self._folder.read_note(_STATE_NOTE) == _PUBLISHING

    def _publish(self) -> None:
        staged_df = self._warehouse.read("staging").hint("rebalance", self._column)
        writer = staged_df.sortWithinPartitions(
            self._column, *self._order
        ).write.partitionBy(self._column)
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self._warehouse.path(self._name)
        )
        self._folder.write_note(_STATE_NOTE, "published")
