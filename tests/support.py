"""Helpers for building small test inputs and comparing results."""

import json
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, suppress
from datetime import UTC, datetime
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from permitlake.config import RunContext
from permitlake.feeds import CLASSES, EXAMS, FEEDS, REGISTRY, Feeds, FeedSpec
from permitlake.operators.frames import create_literal_df
from permitlake.queries import plain_sql


def parse_utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


RUN = RunContext(parse_utc_timestamp("2026-04-01"), "test-run")
DEFAULT_LOAD_TIME = parse_utc_timestamp("2026-03-01")

TABLE_SCHEMAS = {
    "class_feed": CLASSES.raw_schema,
    "exam_feed": EXAMS.raw_schema,
    "exam_reload": EXAMS.raw_schema,
    "registry_feed": REGISTRY.raw_schema,
    "feed_files": "file_id bigint, feed string, file_name string, received_at timestamp, csv_text string",
    "case_reviews": "review_id bigint, subject_id string, reviewed_at timestamp, fraud_confirmed boolean",
    "alert_policies": "policy_id bigint, policy_name string, min_span_days int, max_daily_classes int",
    "quality_rules": """
        rule_id bigint, feed string, field_name string, check_kind string, allowed_values array<string>,
        min_number int, max_number int, min_date date, max_date date, max_fail_share double
    """,
}


def make_raw_feed(
    spark: SparkSession, spec: FeedSpec, rows: Iterable[Sequence], first_seq: int = 1
) -> DataFrame:
    """Build sequentially numbered raw rows from text fields. Each row may end with an optional load timestamp."""
    num_fields = len(spec.fields)
    numbered_rows = [
        (seq, (*row, DEFAULT_LOAD_TIME)[num_fields], *row[:num_fields])
        for seq, row in enumerate(rows, first_seq)
    ]
    return create_literal_df(spark, numbered_rows, spec.raw_schema)


def make_raw_feeds(spark: SparkSession, classes=(), exams=(), registry=()) -> Feeds:
    return Feeds(
        *(
            make_raw_feed(spark, *feed)
            for feed in zip(FEEDS, (classes, exams, registry), strict=True)
        )
    )


def write_data_folder(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables as Parquet; omitted tables are empty. Requires an active session to parse the schemas."""
    for name, ddl in TABLE_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def approx_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Wrap each row's floats in pytest.approx to tolerate floating-point error."""
    return [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in rows
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action on the DataFrame, this is the final AQE plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the total size of its shuffle files. Requires a local session."""
    block_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = [Path(local_dir) for local_dir in block_manager.localDirsString()]

    def get_shuffle_file_sizes() -> dict[str, int]:
        sizes = {}
        for file in (
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        ):
            # Spark may clean up shuffle files from earlier jobs at any time.
            with suppress(FileNotFoundError):
                sizes[file.name] = file.stat().st_size
        return sizes

    existing_files = get_shuffle_file_sizes()
    action()
    return sum(
        size
        for name, size in get_shuffle_file_sizes().items()
        if name not in existing_files
    )


def simulate_executor_loss(spark: SparkSession) -> None:
    """Discard all shuffle output and cached blocks to simulate losing every executor."""
    jsc = spark.sparkContext._jsc
    jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(
        jsc.sc().env().executorId()
    )
    for rdd in jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@cache
def _connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named reference SQL statement in DuckDB against a data directory."""
    return (
        _connect_duckdb(data_dir).sql(plain_sql.render_statement(name)).to_arrow_table()
    )


def assert_same_table(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that columns, types and rows match, ignoring row order and small floating-point differences."""
    actual_table, expected_table = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert actual_table.column_names == expected_table.column_names
    assert [dtype.id for dtype in actual_table.schema.types] == [
        dtype.id for dtype in expected_table.schema.types
    ]
    assert actual_table.num_rows == expected_table.num_rows

    def non_float_sort_key(row: dict) -> str:
        return json.dumps(
            [value for value in row.values() if not isinstance(value, float)],
            default=str,
        )

    def values_match(left: object, right: object) -> bool:
        both_floats = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-12)
            if both_floats
            else left == right
        )

    for row, expected_row in zip(
        *(
            sorted(table.to_pylist(), key=non_float_sort_key)
            for table in (actual_table, expected_table)
        ),
        strict=True,
    ):
        assert all(
            map(values_match, row.values(), expected_row.values())
        ), f"{row} != {expected_row}"
