"""Deduplication by key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc, lit, row_number, xxhash64

from permitlake.operators.joins import flag_possible_matches
from permitlake.operators.repeats import KEY_HASH, find_duplicate_hashes, with_key_hash
from permitlake.operators.running import find_skewed_keys
from permitlake.storage.scratch import materialize


def _recency_rank(key: Sequence[str], order: Sequence[str]) -> Column:
    return row_number().over(
        Window.partitionBy(*key).orderBy(
            *(desc(name) for name in order if name not in key)
        )
    )


def keep_latest(rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the latest row per key according to `order`. Null is treated as a regular key value.

    Spark plans this as a window group limit, which every map task applies before the shuffle. A key
    with billions of duplicates therefore sends only one row per map task to its reducer.
    """
    return (
        rows.withColumn("_recency", _recency_rank(key, order))
        .filter("_recency = 1")
        .drop("_recency")
    )


def flag_possible_duplicates(
    rows: DataFrame,
    flag_col: str,
    key: Sequence[str],
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
    allowed: int = 1,
) -> DataFrame:
    """Flag rows whose key may occur more than `allowed` times. There are no false negatives.

    Use this as a prefilter for an exact comparison. Only four bytes of each key's hash are shuffled, and the
    hashes that exceed the limit are persisted with `materialize_fn`.
    """
    hashed_df = with_key_hash(rows, key)
    duplicate_hashes = materialize_fn(find_duplicate_hashes(hashed_df, allowed))
    return flag_possible_matches(
        hashed_df, flag_col, duplicate_hashes, duplicate_hashes.count()
    ).drop(KEY_HASH)


def mark_latest(
    rows: DataFrame,
    flag_col: str,
    key: Sequence[str],
    order: Sequence[str],
    skew_candidates: DataFrame | None = None,
) -> DataFrame:
    """Flag the rows that `keep_latest` would return. `order` must be non-null and unique across all rows.

    Rows are shuffled once. Rows with skewed keys skip the shuffle and are compared map-side with the latest
    row for their key. Skewed keys are detected in `skew_candidates`, which defaults to all rows.
    """
    key_hash = xxhash64(*key)
    is_latest = _recency_rank(key, order) == 1
    skewed_hashes = find_skewed_keys(
        (skew_candidates or rows).select(key_hash.alias("hashed")), "hashed"
    )
    if not skewed_hashes:
        return rows.withColumn(flag_col, is_latest)
    skewed_df = rows.filter(key_hash.isin(*skewed_hashes))
    latest_df = keep_latest(skewed_df, key, order).select(
        *order, lit(True).alias(flag_col)
    )
    flagged_df = skewed_df.join(latest_df, list(order), "left").fillna(
        False, [flag_col]
    )
    return (
        rows.filter(~key_hash.isin(*skewed_hashes))
        .withColumn(flag_col, is_latest)
        .unionByName(flagged_df)
    )
