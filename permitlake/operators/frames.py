"""General-purpose DataFrame helpers."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, isnotnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from permitlake.session import get_setting_bytes

# The default of `spark.sql.files.openCostInBytes`.
_MIN_SPLIT_BYTES = 4 << 20
# Approximate ratio of in-memory row size to Parquet row size.
_MEMORY_EXPANSION_FACTOR = 16


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from literal rows. They are embedded in the plan, so no Python worker is started."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def quoted(name: str) -> str:
    """Quote a column name so that dots and backticks in it are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def select_existing_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given columns in order, skipping any that do not exist."""
    existing_columns = set(df.columns)
    return df.select(*(name for name in columns if name in existing_columns))


def compute_and_filter_not_null(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Set a column to an expensive expression and keep the rows where it is not null.

    Catalyst would inline the expression into the filter and evaluate it twice. It does not push filters
    through a generator, so the value is wrapped in a single-element `explode`.
    """
    return df.withColumn(name, explode(array(expr))).where(isnotnull(name))


def get_source_bytes(df: DataFrame) -> int:
    """Return the total size of a plan's input files from Spark's file listing, without triggering a job."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )


def estimate_partition_count(df: DataFrame) -> int | None:
    """Estimate how many partitions a plan's input needs for each to take about one file split's size in memory.

    Return None, leaving the choice to Spark, if one partition per core is enough or a source's size is unknown.
    """
    spark = df.sparkSession
    source_bytes = get_source_bytes(df)
    if source_bytes >= get_setting_bytes(spark, "spark.sql.defaultSizeInBytes"):
        return None
    num_partitions = math.ceil(
        source_bytes
        * _MEMORY_EXPANSION_FACTOR
        / get_setting_bytes(spark, "spark.sql.files.maxPartitionBytes")
    )
    return (
        num_partitions
        if num_partitions > spark.sparkContext.defaultParallelism
        else None
    )


def repartition_small_scan(
    df: DataFrame, unique_key: str, min_bytes: int = 2 << 20
) -> DataFrame:
    """Repartition a scan across all cores if it is at least `min_bytes` but too small for Spark to split.

    A large scan already has enough splits and is returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    has_few_splits = (
        min_bytes <= get_source_bytes(df) < num_cores * _MIN_SPLIT_BYTES // 2
    )
    return df.repartition(num_cores, unique_key) if has_few_splits else df
