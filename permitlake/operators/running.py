"""Running totals per key, with skewed keys split across tasks."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from permitlake.functions.numbers import fill_null
from permitlake.operators.frames import get_source_bytes
from permitlake.session import get_setting_bytes
from permitlake.storage.scratch import materialize

SKEW_THRESHOLD_SETTING = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"

# Any key outside the top 1,000 holds under 0.1% of the rows and is processed in a single window partition.
_MAX_SKEWED_KEYS = 1_000
_SAMPLED_ROWS_PER_TASK = 200
# Approximate row size in a shuffle, and approximate minimum row size in a Parquet file.
_SHUFFLED_ROW_BYTES, _STORED_ROW_BYTES = 128, 8

# Deduplicates on the given columns. Must preserve all columns and leave unique rows unchanged.
Deduplicator = Callable[[DataFrame, Sequence[str]], DataFrame]


def find_skewed_keys(rows: DataFrame, key: str) -> list:
    """Sample the key column and return the keys that exceed Spark's skew join threshold."""
    rows_per_task = max(
        get_setting_bytes(rows.sparkSession, SKEW_THRESHOLD_SETTING)
        // _SHUFFLED_ROW_BYTES,
        1,
    )
    if get_source_bytes(rows) < rows_per_task * _STORED_ROW_BYTES:
        return []
    fraction = min(_SAMPLED_ROWS_PER_TASK / rows_per_task, 1.0)
    key_counts = rows.select(key).sample(fraction, seed=0).groupBy(key).count()
    skewed_counts = key_counts.filter(col("count") > rows_per_task * fraction).orderBy(
        desc("count")
    )
    return [row[key] for row in skewed_counts.take(_MAX_SKEWED_KEYS)]


def with_running_total(
    rows: DataFrame,
    name: str,
    value: Column,
    order: Sequence[str],
    skewed_keys: Sequence = (),
    deduplicate: Deduplicator | None = None,
    num_partitions: int | None = None,
    derived_cols: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add the running total of `value` per key, treating nulls as 0.

    `order` is the key, a non-null period such as the day, and any tie-breakers. The result is globally
    sorted by it, since the window's only shuffle is a range shuffle.

    Keys in `skewed_keys` are summed per period across multiple tasks, and each period is then offset
    by the total of the preceding periods. This reads the rows three times, so they are
    materialized first. The list only affects performance, never the result.

    If `deduplicate` is given, rows that tie on `order` are first deduplicated within the same shuffle. Only rows
    with skewed keys are deduplicated before the shuffle and materialized, so `rows` should be cheap to re-read.

    The shuffle uses `num_partitions` ranges, defaulting to the session's shuffle partition count.
    Columns in `derived_cols`, such as a tie-breaker, are dropped before the shuffle and recomputed after it.
    """
    key, period = order[:2]
    derived_cols = dict(derived_cols or {})
    if skewed_keys:
        rows = rows if deduplicate else materialize(rows)
        is_skewed = col(key).isin(*skewed_keys)
        skewed_df = (
            materialize(deduplicate(rows.filter(is_skewed), order))
            if deduplicate
            else rows.filter(is_skewed)
        )
        preceding_window = (
            Window.partitionBy(key)
            .orderBy(period)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offsets_df = (
            skewed_df.groupBy(key, period)
            .agg(F.sum(value).alias("_step_total"))
            .select(
                key,
                period,
                F.sum("_step_total").over(preceding_window).alias("_carried"),
            )
        )
        prepared_df = rows.filter(~fill_null(is_skewed, False)).unionByName(
            skewed_df.join(offsets_df, [key, period]).withColumn("_block", col(period)),
            allowMissingColumns=True,
        )
        partition_cols = [key, "_block"]
        offset = fill_null("_carried", 0)
    else:
        prepared_df = rows
        partition_cols = [key]
        offset = lit(0)

    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order[1:])
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    pruned_df = prepared_df.drop(*derived_cols)
    partitioned_df = (
        pruned_df.repartitionByRange(num_partitions, *partition_cols)
        if num_partitions
        else pruned_df.repartitionByRange(*partition_cols)
    )
    restored_df = partitioned_df.withColumns(derived_cols)
    deduped_df = (
        deduplicate(restored_df, [*partition_cols, *order[1:]])
        if deduplicate
        else restored_df
    )
    return (
        deduped_df.withColumn(
            name, offset + fill_null(F.sum(value).over(running_window), 0)
        )
        .sortWithinPartitions(*partition_cols, *order[1:])
        .drop("_block", "_carried")
    )
