"""Tests that per-subject data is shuffled only once. All test data is synthetic."""

import re

from permitlake.jobs import layers
from permitlake.plans import quality
from tests.support import get_physical_plan, collect_sorted_rows


def test_referential_integrity_scans_each_parent_key_once_and_checks_children_independently(
    spark,
):
    def make_key_table(key_expr: str, num_rows: int):
        return spark.range(num_rows).selectExpr(
            *{f"{key_expr} AS {column}" for _, _, column in quality.FOREIGN_KEYS}
        )

    parents = {parent: make_key_table("id", 7) for _, parent, _ in quality.FOREIGN_KEYS}
    children = {
        child: make_key_table("id % 2", 5) for child, _, _ in quality.FOREIGN_KEYS
    }
    report_df = quality.check_referential_integrity(
        {**parents, **children, "fact_exams": make_key_table("nullif(id + 4, 4)", 5)}
    )
    assert get_physical_plan(report_df).count("Range (0, 7,") == 4
    assert collect_sorted_rows(report_df) == sorted(
        (
            child,
            parent,
            *((5, 1, 2, 5, 1) if child == "fact_exams" else (5, 0, 0, 5, 3)),
        )
        for child, parent, _ in quality.FOREIGN_KEYS
    )
