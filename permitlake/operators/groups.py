"""Grouping helpers for empty groups, grand totals and sharded aggregation."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import array, coalesce, col, explode, lit, spark_partition_id

from permitlake.operators.frames import create_literal_df, union_by_name

# Labels for the grand total row and the null group.
ALL, NONE = "ALL", "NONE"

_NUM_SHARDS = 512


def group_including_empty(
    df: DataFrame, group_cols: Sequence[str], required_groups: Iterable[Sequence]
) -> GroupedData:
    """Group by `group_cols`, including the `required_groups` even when they are empty.

    Each required group gets a placeholder row of nulls, so aggregates must skip nulls: count a column, not `*`.
    """
    placeholders = create_literal_df(
        df.sparkSession, required_groups, df.select(*group_cols).schema
    )
    return union_by_name([df, placeholders]).groupBy(*group_cols)


def group_with_total(
    df: DataFrame, group_col: str, label: Column | None = None
) -> GroupedData:
    """Group by a label, using 'NONE' for null, and add an 'ALL' grand total group that always exists."""
    group_label = coalesce(
        (col(group_col) if label is None else label).cast("string"), lit(NONE)
    )
    return group_including_empty(
        df.withColumn(group_col, explode(array(group_label, lit(ALL)))),
        [group_col],
        [(ALL,)],
    )


def group_in_shards(df: DataFrame, *group_cols: str) -> GroupedData:
    """Shard each group by input partition, as the first stage of a two-stage sketch aggregation.

    Otherwise one reducer would have to merge a sketch from every map task, and there can be a million.
    """
    return df.withColumn("_shard", spark_partition_id() % _NUM_SHARDS).groupBy(
        *group_cols, "_shard"
    )
