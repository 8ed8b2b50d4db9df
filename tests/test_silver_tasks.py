"""Tests that silver partition sizes stay bounded as the feed grows. All test data is synthetic."""

from permitlake.feeds import CLASSES
from permitlake.operators import frames
from permitlake.operators.ordering import number_by_position
from permitlake.plans.bronze import typed
from permitlake.plans.silver import build_silver_table
from permitlake.storage.scratch import materialize
from tests.support import RUN, assert_same_table, make_raw_feed, settings


def test_large_feed_uses_more_partitions_and_preserves_sort_order(spark):
    parallelism = spark.sparkContext.defaultParallelism
    event_dates = ("2025-01-02", "2025-01-01", "2025-01-02")
    classes = [
        (str(subject_id), "Teorica", "2", "Vega", event_date)
        for subject_id in range(100 * parallelism)
        for event_date in event_dates
    ]
    bronze_df = materialize(typed(make_raw_feed(spark, CLASSES, classes), CLASSES))
    baseline_df = materialize(build_silver_table(bronze_df, CLASSES, RUN))
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": str(
                4 * frames.get_source_bytes(bronze_df) // parallelism
            )
        },
    ):
        repartitioned_df = materialize(build_silver_table(bronze_df, CLASSES, RUN))
    assert len(repartitioned_df.inputFiles()) >= 3 * parallelism
    assert_same_table(
        number_by_position(repartitioned_df, "class_key"),
        number_by_position(baseline_df, "class_key"),
    )


def test_estimate_partition_count_returns_none_for_small_or_unknown_size(spark):
    unknown_size_df = spark.createDataFrame(spark.sparkContext.emptyRDD(), "id bigint")
    assert frames.estimate_partition_count(unknown_size_df) is None
    assert frames.estimate_partition_count(spark.range(10)) is None
