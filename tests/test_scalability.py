"""Tests for the physical plan properties that let jobs scale to large and skewed input."""

import re

import pytest
from pyspark.sql.functions import count

from permitlake.feeds import CLASSES
from permitlake.incremental.loads import filter_by_load_time
from permitlake.operators.dedup import keep_latest, mark_latest
from permitlake.operators.joins import join_dimension
from permitlake.operators.running import SKEW_THRESHOLD_SETTING, find_skewed_keys
from permitlake.plans.bronze import bronze_rows
from permitlake.queries import alerts, compliance, dashboard, fraud, quality, tables
from permitlake.queries.inputs import (
    YEAR_END_CLOSE,
    read_cleaned_feed,
    read_current_feed,
)
from permitlake.sources.tables import read_feed
from tests.support import (
    RUN,
    simulate_executor_loss,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)


@pytest.mark.parametrize(
    "query",
    [
        alerts.alert_instructor_collusion,
        alerts.alert_policy_comparison,
        compliance.licence_history,
        compliance.licence_status_at_class,
        compliance.process_speed_cohorts,
        compliance.risk_month_ends,
        dashboard.measures_alerts,
        dashboard.measures_by_calendar,
        dashboard.measures_general,
        dashboard.measures_over_time,
        quality.layer_reconciliation,
        quality.quality_rule_checks,
    ],
)
def test_plan_has_no_python_udf_cross_join_or_single_partition_stage(
    spark, sample_data, query
):
    assert not re.findall(
        "Python|Cartesian|NestedLoop|SinglePartition",
        get_physical_plan(query(spark, sample_data)),
    )


def test_duplicates_are_dropped_before_shuffle(spark, sample_data):
    bronze_df = bronze_rows(read_feed(spark, sample_data, CLASSES), CLASSES, RUN)
    for df in (bronze_df, read_current_feed(spark, sample_data, CLASSES)):
        assert re.search(
            r"Exchange hashpartitioning.*\n.*WindowGroupLimit .*Partial",
            get_physical_plan(df),
        )


def test_risk_distribution_scans_each_feed_once_and_prunes_class_columns(
    spark, sample_data
):
    plan = get_physical_plan(dashboard.risk_distribution(spark, sample_data))
    assert plan.count("FileScan") == 3
    assert (
        "ReadSchema: struct<subject_id:string,class_type:string,event_date:string>"
        in plan
    )


def test_ids_and_dates_are_parsed_once(spark, sample_data):
    plan = get_physical_plan(
        read_cleaned_feed(spark, sample_data, CLASSES).select(
            "subject_id", "event_date"
        )
    )
    assert plan.count("try_cast") == 2


def test_load_time_filter_is_pushed_down_to_scan(spark, sample_data):
    recent_df = filter_by_load_time(
        read_cleaned_feed(spark, sample_data, CLASSES), YEAR_END_CLOSE, None
    )
    assert re.search(
        r"PushedFilters: \[.*GreaterThanOrEqual\(loaded_at",
        get_physical_plan(recent_df),
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_join_dimension_uses_skew_join_when_broadcast_is_disabled(spark, how):
    skewed_df = spark.range(0, 200_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    key_counts_df = skewed_df.groupBy("key").agg(count("*").alias("size"))
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "40",
        SKEW_THRESHOLD_SETTING: "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, skew_conf):
        joined_df = join_dimension(skewed_df, key_counts_df, "key", how)
        assert joined_df.toArrow().num_rows == 200_000
        assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize("query", [tables.fact_exams, fraud.fraud_rings])
def test_recomputation_is_deterministic_after_executor_loss(spark, sample_data, query):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = query(spark, sample_data)
        original_rows = collect_sorted_rows(result_df)
        simulate_executor_loss(spark)
        assert collect_sorted_rows(result_df) == original_rows != []


def test_mark_latest_processes_skewed_keys_separately_with_same_result(spark):
    df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, NULL, id DIV 2) AS key")
    baseline_rows = collect_sorted_rows(mark_latest(df, "is_last", ["key"], ["id"]))
    with settings(spark, {SKEW_THRESHOLD_SETTING: "16k"}):
        skew_aware_df = mark_latest(df, "is_last", ["key"], ["id"])
        assert "Union" in get_physical_plan(skew_aware_df)
        assert collect_sorted_rows(skew_aware_df) == baseline_rows
    assert [row[:2] for row in baseline_rows if row[2]] == collect_sorted_rows(
        keep_latest(df, ["key"], ["id"])
    )
