"""Utilities for passing texts and models from Spark to Python tasks in size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator
from itertools import starmap
from typing import Generic, TypeVar

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)

from permitlake.llm.arrays import slice_by_size

T = TypeVar("T")

# Spark limits batches by row count, but intermediate arrays need tens of bytes per byte of text.
SUB_BATCH_BYTES = 2 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to about two sub-batches, unless a size is already configured.

    The default is 64 MB, and the JVM and the worker each hold several off-heap copies. The setting is read at
    execution time, so jobs call this once per session; operators never do.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 2 * SUB_BATCH_BYTES)


def sanitise_text(text: Column | str) -> Column:
    """Make text safe to decode by replacing invalid UTF-8 and converting null to an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def release_memory() -> None:
    """Release unused memory to the OS. Spark keeps idle workers alive, and each would otherwise retain its peak."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _slice_by_bytes(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SUB_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into sub-batches with about `target_bytes` of `text` each. A single text is never split."""
    yield from (
        batch[rows]
        for batch in batches
        for rows in _slice_by_bytes(batch["text"], target_bytes)
    )
    release_memory()


def apply_text_udf(
    factory: Callable[[], Callable[..., pa.Array]],
    return_type: str,
    text: Column,
    *extra_cols: Column,
) -> Column:
    """Apply an Arrow UDF to a text column and any extra columns, one sub-batch at a time.

    `factory` is called once per task and returns the function applied to the Arrow arrays, which can therefore keep
    a per-task cache.
    """

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from starmap(
            factory(),
            (
                batch[rows].flatten()
                for batch in batches
                for rows in _slice_by_bytes(batch.field(0), SUB_BATCH_BYTES)
            ),
        )
        release_memory()

    arguments = (
        column.alias(f"_{index}") for index, column in enumerate([text, *extra_cols])
    )
    return arrow_udf(evaluate, return_type)(struct(*arguments))


class BroadcastHandle(Generic[T]):
    """Broadcasts an object of bounded size, serialised with its class. Tasks call the handle to get their own copy."""

    def __init__(self, spark: SparkSession, value: T) -> None:
        self._broadcast = spark.sparkContext.broadcast(
            zstandard.compress(cloudpickle.dumps(value), 1)
        )

    def __call__(self) -> T:
        return cloudpickle.loads(zstandard.decompress(self._broadcast.value))

    def release(self) -> None:
        """Destroy the broadcast on all nodes. Call only when no pending task or retry can need it."""
        self._broadcast.destroy()


def clean_up_shuffle_files(spark: SparkSession) -> None:
    """Trigger a JVM GC so Spark can delete unused shuffle files without waiting for its 30-minute periodic GC."""
    spark._jvm.System.gc()


def is_sampled(key: Column, fraction: Column | float) -> Column:
    """Return whether a row is in a hash-based sample that depends only on its key, not on partitioning."""
    return pmod(xxhash64(key, lit("sample")), 1 << 52) < lit(fraction) * (1 << 52)
