"""Detection of possible duplicates among mostly unique keys, shuffling only four bytes per row.

The upper 32 bits of a key's hash identify its bucket. Tasks emit the lower 32 bits as one list per bucket,
which takes about a third of the space of one row and count per hash.
"""

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    explode,
    flatten,
    get,
    lit,
    pmod,
    shiftleft,
    sort_array,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from permitlake.operators.frames import get_source_bytes

KEY_HASH = "_key_hash"

# The bucket count scales with source size, so each bucket holds tens of thousands of keys and collisions are rare.
_SOURCE_BYTES_PER_BUCKET = 512 << 10
_FEWEST_BUCKETS = 256
_MOST_BUCKETS = 1 << 30
# About a million hashes at Spark's default Arrow batch size.
_MAX_BUFFERED_BATCHES = 100
_HASH_HALVES_TYPE = pa.list_(pa.field("element", pa.int32(), nullable=False))
_BUCKET_SCHEMA = pa.schema({"bucket": pa.int64(), "halves": _HASH_HALVES_TYPE})


def with_key_hash(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Add a hash of the key columns as `KEY_HASH`. Its range depends on the source size, so never publish it."""
    num_buckets = min(
        max(get_source_bytes(df) // _SOURCE_BYTES_PER_BUCKET, _FEWEST_BUCKETS),
        _MOST_BUCKETS,
    )
    return df.withColumn(KEY_HASH, pmod(xxhash64(*key_cols), lit(num_buckets << 32)))


def find_duplicate_hashes(hashed_df: DataFrame, max_occurrences: int = 1) -> DataFrame:
    """Return the distinct `KEY_HASH` values that occur more than `max_occurrences` times.

    Each list holds a hash at most `max_occurrences + 1` times, so a heavily duplicated key does not skew its bucket.
    """
    threshold = max(max_occurrences, 0) + 1

    def bucket_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hash_arrays = (batch.column(0).to_numpy() for batch in batches)
        while buffer := list(islice(hash_arrays, _MAX_BUFFERED_BATCHES)):
            unique_hashes, counts = np.unique(
                np.concatenate(buffer), return_counts=True
            )
            hashes = np.repeat(unique_hashes, np.minimum(counts, threshold))
            buckets, offsets = np.unique(hashes >> 32, return_index=True)
            low_bits = pa.ListArray.from_arrays(
                np.append(offsets, len(hashes)),
                hashes.astype(np.int32),
                _HASH_HALVES_TYPE,
            )
            yield pa.record_batch([buckets, low_bits], schema=_BUCKET_SCHEMA)

    bucketed_df = hashed_df.select(KEY_HASH).mapInArrow(
        bucket_hashes, from_arrow_schema(_BUCKET_SCHEMA)
    )
    merged_df = bucketed_df.groupBy("bucket").agg(
        sort_array(flatten(collect_list("halves"))).alias("halves")
    )
    duplicate_low_bits = F.filter(
        "halves", lambda x, i: x == get("halves", i - (threshold - 1))
    )
    duplicates_df = merged_df.select(
        "bucket", explode(array_distinct(duplicate_low_bits)).alias("half")
    )
    return duplicates_df.select(
        shiftleft("bucket", 32)
        .bitwiseOR(col("half").bitwiseAND(0xFFFFFFFF))
        .alias(KEY_HASH)
    )
