"""Tests that fact table builds shuffle as little data as possible. All test data is synthetic."""

import re

from permitlake.jobs import layers
from permitlake.plans import star
from permitlake.plans.bronze import typed
from tests.support import (
    RUN,
    get_physical_plan,
    make_raw_feeds,
    collect_sorted_rows,
    settings,
)


def test_fact_table_adds_date_key_after_last_shuffle(spark, warehouse):
    classes = [
        ("7", "Teorica", "2", "Vega", "2025-01-02"),
        ("9", "Teorica", "2", None, "2025-01-01"),
    ]
    for spec, typed_df in make_raw_feeds(spark, classes).map(typed).items():
        layers.store_silver(warehouse, typed_df, spec, RUN)
    layers.build_dimensions(warehouse, RUN)
    dimensions = layers.read_gold(
        warehouse, ["dim_subject", "dim_date", "dim_instructor"]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        fact_df = star.build_fact_classes(
            warehouse.read("silver/classes"), *dimensions.values()
        )
        assert re.findall(r"Join \[(\w+)", get_physical_plan(fact_df)) == [
            "event_date",
            "subject_id",
            "instructor",
        ]
    assert collect_sorted_rows(
        fact_df, "class_key", "subject_key", "date_key", "instructor_key"
    ) == [(1, 1, 2, 1), (2, 2, 1, None)]
