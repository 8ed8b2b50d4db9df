"""Tests that operators with shuffles can recompute their results from shared storage alone."""

import pytest

from permitlake.llm import queries
from tests.support import (
    approx_rows,
    simulate_executor_loss,
    collect_sorted_rows,
    settings,
)


@pytest.mark.parametrize(
    "query",
    [queries.near_duplicates, queries.language_model_scores, queries.repeated_passages],
)
def test_recomputes_same_result_after_executor_loss(spark, sample_data, query):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = query(spark, sample_data)
        rows_before = collect_sorted_rows(result_df)
        simulate_executor_loss(spark)
        assert collect_sorted_rows(result_df) == approx_rows(rows_before) != []
