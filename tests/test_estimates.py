"""Tests that sketch-based estimates stay within their error bounds."""

import numpy as np
import pytest
from permitlake.plans.sketches import estimate_frequent_keys


@pytest.fixture(params=["larger_data", "awkward_data", "empty_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def approx_estimate(exact: int):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_finds_frequent_keys_when_cardinality_exceeds_sketch_capacity(spark):
    subject_id_expr = "CASE WHEN id % 100 = 0 THEN '007' WHEN id % 201 = 1 THEN '8' ELSE string(id + 10) END"
    raw_df = spark.range(0, 300_000, 1, 12).selectExpr(
        f"{subject_id_expr} AS subject_id", "string(NULL) AS instructor"
    )
    assert estimate_frequent_keys(raw_df).collect() == [
        ("subject", "7", pytest.approx(3_000, abs=1_500), 300_000)
    ]
