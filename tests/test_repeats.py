"""Tests for duplicate detection and storage efficiency during ingestion. All test data is synthetic."""

from pathlib import Path

import pytest

from permitlake.operators import repeats
from permitlake.operators.dedup import flag_possible_duplicates
from tests.support import collect_sorted_rows, settings, measure_shuffle_bytes


def test_duplicate_detection_shuffles_under_five_bytes_per_row(spark):
    df = spark.range(0, 400_000, 1, 4)
    assert (
        measure_shuffle_bytes(
            spark, lambda: flag_possible_duplicates(df, "doubtful", ["id"])
        )
        < 5 * 400_000
    )


@pytest.mark.parametrize("allowed", [-1, 0, 1, 3, 2**31 - 1])
def test_duplicate_counts_are_exact_across_batches_and_tasks(spark, allowed):
    df = spark.range(0, 6000, 1, 3).selectExpr(
        "if(id % 50 = 0, NULL, xxhash64(id) % 1500) AS key"
    )
    hashed_df = repeats.with_key_hash(df, ["key"])
    expected_df = (
        hashed_df.groupBy(repeats.KEY_HASH).count().filter(f"count > {allowed}")
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert collect_sorted_rows(
            repeats.find_duplicate_hashes(hashed_df, allowed)
        ) == collect_sorted_rows(expected_df, repeats.KEY_HASH)


def test_duplicates_are_aggregated_before_shuffle(spark):
    hashed_df = repeats.with_key_hash(
        spark.range(0, 2_000_000, 1, 2).selectExpr("id % 2 AS key"), ["key"]
    )
    duplicates_df = repeats.find_duplicate_hashes(hashed_df)
    assert 0 < measure_shuffle_bytes(spark, duplicates_df.collect) < 2000
    assert len(duplicates_df.collect()) == 2


def test_sequential_ids_are_stored_compactly_unless_parquet_version_is_overridden(
    spark, warehouse
):
    def measure_bytes_per_row(table_name: str) -> float:
        assert warehouse.write(table_name, spark.range(0, 100_000, 1, 1)).toArrow()[
            "id"
        ].to_pylist() == [*range(100_000)]
        return (
            sum(
                file.stat().st_size
                for file in Path(warehouse.path(table_name)).glob("*.parquet")
            )
            / 100_000
        )

    assert measure_bytes_per_row("by_default") < 0.1
    with settings(spark, {"parquet.writer.version": "v1"}):
        assert measure_bytes_per_row("by_choice") > 0.5
