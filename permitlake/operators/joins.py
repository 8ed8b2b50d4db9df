"""Join helpers that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    expr,
    get,
    isnotnull,
    isnull,
    last,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from permitlake.operators.frames import get_source_bytes, union_by_name

# Up to 268 million bits, in rows of eight 64-bit words, which caps the broadcast at about 70 MB.
_MOST_BITMAP_ROWS, _ROW_WORDS = 1 << 19, 8
# This many keys per 512-bit row gives a false positive rate of 3%.
_BITMAP_KEYS_PER_ROW = 16


def join_dimension(
    df: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a computed dimension with one row per key.

    Adaptive query execution (AQE) broadcasts the dimension if it is small at runtime, and otherwise splits the
    skewed partitions of `df`. AQE can only split a join that reads directly from two shuffles, so the dimension
    is rebalanced to separate it from its upstream aggregate. A materialized table does not need this.
    """
    return df.join(
        dimension.hint("rebalance"), [on] if isinstance(on, str) else list(on), how
    )


def prefilter_by_keys(
    df: DataFrame, keys: DataFrame, key_count: int | None = None
) -> DataFrame:
    """Drop most rows that have no match in `keys`, comparing all of its columns, without shuffling `df`.

    Use this before a selective exact join. The key hashes are broadcast as a bitmap (a single-hash Bloom filter)
    with a capped size, so additional keys only raise the false positive rate.
    If `key_count` is given, the bitmap is sized for that many keys.
    """
    return _join_bitmap(df, keys, key_count, "left_semi")


def flag_possible_matches(
    df: DataFrame, flag_col: str, keys: DataFrame, key_count: int | None = None
) -> DataFrame:
    """Flag the rows that `prefilter_by_keys` would keep. Unflagged rows are guaranteed to have no match in `keys`."""
    joined_df = _join_bitmap(df, keys, key_count, "left")
    return joined_df.withColumn(flag_col, isnotnull("_bitmap_row")).drop(
        "_bitmap_row", "_bitmap_words"
    )


def _join_bitmap(
    df: DataFrame, keys: DataFrame, key_count: int | None, how: str
) -> DataFrame:
    key_hash = xxhash64(
        *(col(name).cast(df.schema[name].dataType) for name in keys.columns)
    )
    num_rows = (
        _MOST_BITMAP_ROWS
        if key_count is None
        else min(key_count // _BITMAP_KEYS_PER_ROW + 1024, _MOST_BITMAP_ROWS)
    )
    row_index = pmod(shiftright("_bitmap_hash", 16), num_rows)
    word_index = pmod(shiftright("_bitmap_hash", 6), _ROW_WORDS).cast("int")
    bit_mask = expr("shiftleft(1L, int(_bitmap_hash & 63))")
    words = array(
        *(
            bit_or(when(word_index == i, bit_mask).otherwise(0))
            for i in range(_ROW_WORDS)
        )
    )
    hashes = keys.select(key_hash.alias("_bitmap_hash"))
    bitmap = hashes.groupBy(row_index.alias("_bitmap_row")).agg(
        words.alias("_bitmap_words")
    )
    is_bit_set = (row_index == col("_bitmap_row")) & (
        bit_mask.bitwiseAND(get("_bitmap_words", word_index)) != 0
    )
    return (
        df.withColumn("_bitmap_hash", key_hash)
        .join(broadcast(bitmap), is_bit_set, how)
        .drop("_bitmap_hash")
    )


def semi_join_keys(
    history: DataFrame, keys: DataFrame, screen_above_bytes: int = 1 << 30
) -> DataFrame:
    """Semi-join a stored table to `keys` on all columns of `keys`, whose rows must be distinct and non-null.

    If `keys` is too large to broadcast, Spark would shuffle the entire history for every batch, so a history
    larger than `screen_above_bytes` is prefiltered map-side.
    """
    candidates = (
        prefilter_by_keys(history, keys)
        if get_source_bytes(history) > screen_above_bytes
        else history
    )
    return join_dimension(candidates, keys, keys.columns, "left_semi").select(
        *history.columns
    )


def null_safe_join_condition(
    left_alias: str, right_alias: str, join_keys: Sequence[str]
) -> Column:
    """Build a null-safe equality condition for joining two aliased DataFrames."""
    return expr(
        " AND ".join(
            f"{left_alias}.{name} <=> {right_alias}.{name}" for name in join_keys
        )
    )


def null_safe_anti_join(
    df: DataFrame, keys: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in `keys`, using null-safe equality."""
    excluded_keys = keys.select(*join_keys).alias("unwanted")
    return df.alias("kept").join(
        excluded_keys,
        null_safe_join_condition("kept", "unwanted", join_keys),
        "left_anti",
    )


def as_of_join(
    df: DataFrame, states: DataFrame, key: str, day_col: str, output_col: str
) -> DataFrame:
    """Add a struct column with the latest state of each row's key on or before the row's day.

    `states` must have at most one row per key and day. It is unioned with the distinct lookup days and
    forward-filled, which avoids a range join and bounds each key's window by the number of calendar days.
    """
    timeline = union_by_name(
        [
            states.select(key, day_col, struct(*states.columns).alias(output_col)),
            df.select(key, day_col).distinct(),
        ]
    )
    window = (
        Window.partitionBy(key)
        .orderBy(day_col)
        .rangeBetween(Window.unboundedPreceding, 0)
    )
    filled_df = timeline.select(
        key,
        day_col,
        isnull(output_col).alias("_asked"),
        last(output_col, ignorenulls=True).over(window).alias(output_col),
    )
    return df.join(filled_df.filter("_asked").drop("_asked"), [key, day_col], "left")


def salted_join(left: DataFrame, right: DataFrame, key: str, salt: Column) -> DataFrame:
    """Perform a many-to-many inner join, salted to spread each key's output across tasks.

    A key that is frequent on both sides causes a row explosion in one task, which AQE cannot detect from
    input sizes. The right side is therefore salted, and left rows are replicated for each salt value of their key.
    """
    salted_right = right.withColumn("_slice", salt)
    replicated_left = join_dimension(
        left, salted_right.select(key, "_slice").distinct(), key, "inner"
    )
    return replicated_left.join(salted_right, [key, "_slice"]).drop("_slice")
