"""Approximate aggregations using bounded-size sketches, where exact results would need a full shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    struct,
)

from permitlake.feeds import Feeds
from permitlake.functions.dates import month_start, period_labels
from permitlake.functions.parsing import parse_id
from permitlake.functions.text import clean_name
from permitlake.operators.frames import union_by_name
from permitlake.operators.groups import ALL, group_in_shards
from permitlake.operators.profile import HLL_PRECISION


def _merge_sketches(sketches: DataFrame, *keys: str) -> DataFrame:
    return sketches.groupBy(*keys).agg(
        F.sum("row_count").alias("row_count"), hll_union_agg("people").alias("people")
    )


def build_monthly_subject_sketches(cleaned: Feeds) -> DataFrame:
    """Compute the row count and a mergeable HyperLogLog sketch of subject IDs per feed and month."""
    events = union_by_name(
        feed.select(
            lit(spec.name).alias("feed"),
            month_start("event_date").alias("month"),
            "subject_id",
        )
        for spec, feed in cleaned.items()
    )
    partial_sketches = group_in_shards(events, "feed", "month").agg(
        count("*").alias("row_count"),
        hll_sketch_agg("subject_id", HLL_PRECISION).alias("people"),
    )
    return _merge_sketches(partial_sketches, "feed", "month")


def estimate_distinct_subjects(sketches: DataFrame) -> DataFrame:
    """Estimate distinct subjects from sketches by feed and period (month, quarter, year), with rollups over both."""
    by_feed = sketches.withColumn("feed", explode(array("feed", lit(ALL))))
    by_period = by_feed.withColumn(
        "period_label", explode(array(*period_labels("month"), lit(ALL)))
    )
    merged = _merge_sketches(by_period, "feed", "period_label")
    return merged.withColumn("subjects", hll_sketch_estimate("people")).drop("people")


def estimate_frequent_keys(
    raw_classes: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find all subject IDs and instructors in at least `min_share` of the rows, and none below half that share.

    A single scan builds a frequent-items sketch per key column. Its error is under 3.5 / `max_tracked` of the
    row count, a sixth of `min_share`, so a threshold of 0.75 * `min_share` separates the two cases.
    """
    max_tracked = round(21 / min_share)
    top_k = round(2 / min_share)
    keys = raw_classes.select(
        parse_id("subject_id").alias("subject"),
        clean_name("instructor").alias("instructor"),
    )

    def build_sketch(key_column: str) -> Column:
        return expr(f"approx_top_k_accumulate({key_column}, {max_tracked})").alias(
            key_column
        )

    def estimate_top_k(key_column: str) -> Column:
        top_items = expr(
            f"approx_top_k_estimate(approx_top_k_combine({key_column}, {max_tracked}), {top_k})"
        )
        string_keyed_items = top_items.cast(
            "array<struct<key_value: string, estimated_rows: bigint>>"
        )
        return struct(
            lit(key_column).alias("key_kind"), string_keyed_items.alias("top")
        )

    partial_sketches = group_in_shards(keys).agg(
        *map(build_sketch, keys.columns), count("*").alias("rows")
    )
    return (
        partial_sketches.groupBy(lit(ALL))
        .agg(
            array(*map(estimate_top_k, keys.columns)).alias("kinds"),
            F.sum("rows").alias("total_rows"),
        )
        .select(inline("kinds"), "total_rows")
        .select("key_kind", inline("top"), "total_rows")
        .filter(
            isnotnull("key_value")
            & (col("estimated_rows") >= col("total_rows") * 0.75 * min_share)
        )
    )
