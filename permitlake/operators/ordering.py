"""Consecutive global row numbers without a single-partition window.

Rows are range-sorted and materialized with a monotonically increasing position that has gaps between
partitions. Per-partition row counts then give the offsets needed to close the gaps.
"""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from permitlake.storage.scratch import materialize

POSITION = "sort_position"

# `monotonically_increasing_id` puts the partition ID in the upper bits and the row number in the lower 33.
_ROW_BITS = 33


def with_sort_position(sorted_df: DataFrame) -> DataFrame:
    """Add positions to globally sorted rows. Only their order is deterministic, so materialize before numbering."""
    return sorted_df.withColumn(POSITION, monotonically_increasing_id())


def number_by_position(
    materialized_df: DataFrame, output_col: str, start: int = 1
) -> DataFrame:
    """Convert the sort positions of a complete materialized table to consecutive numbers from `start`.

    One count per partition is collected; the rows themselves are not shuffled.
    """
    partition_id = shiftright(POSITION, _ROW_BITS).cast("int")
    row_counts = dict(materialized_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=start,
    )
    partition_offset = get(
        from_json(lit(json.dumps(list(offsets))), "array<bigint>"), partition_id
    )
    row_index = col(POSITION).bitwiseAND((1 << _ROW_BITS) - 1)
    return materialized_df.withColumn(output_col, partition_offset + row_index).drop(
        POSITION
    )


def with_dense_keys(
    df: DataFrame, output_col: str, order: Sequence[Column | str], start: int = 1
) -> DataFrame:
    """Number the rows consecutively from `start`. The numbers are deterministic if `order` has no ties."""
    return number_by_position(
        materialize(with_sort_position(df.orderBy(*order))), output_col, start
    )
