"""Shuffle billions of word pairs to their shards in compressed blocks, using a few bytes per pair instead of a row.

Words are encoded as integers: a small id for a common word, or a negative hash for a rare one. A block is a row
with a `shard` and its packed `pairs`, each a context code, a word code and an integer value. If the block has
`doc_ids`, the value is an index into that list, identifying the document in which the pair occurs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import pmod, xxhash64

from permitlake.llm.arrays import (
    splitmix64,
    sizes_to_offsets,
    pack_columns,
    find_run_offsets,
    unpack_columns,
)


def pack_pairs(contexts: np.ndarray, words: np.ndarray, values: np.ndarray) -> bytes:
    """Pack pairs into a block, storing the long rare-word hashes separately. Sort by context for best compression."""
    return pack_columns(
        np.diff(contexts, prepend=0), np.maximum(words + 1, 0), words[words < 0], values
    )


def iter_unpacked_blocks(blocks: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
    """Yield each non-null block as a matrix whose rows are its contexts, words and values."""
    for block in blocks.drop_null():
        context_deltas, words, rare_words, values = unpack_columns(block.as_py())
        words -= 1
        words[words < 0] = rare_words
        yield np.array([np.cumsum(context_deltas), words, values])


def unpack_blocks(blocks: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.hstack([np.empty((3, 0), np.int64), *iter_unpacked_blocks(blocks)])


@dataclass(frozen=True)
class PairPartitioner:
    """Hash-partitions pairs into `count` shards, keyed by their rare word (if any) to co-locate that word's pairs.

    To avoid tiny blocks, each stage splits its pairs into at most `fan_out` blocks. With more shards than that,
    blocks are first routed to shard ranges, where they are merged and repartitioned.
    """

    count: int
    fan_out: int

    @property
    def _first_width(self) -> int:
        width = 1
        while width * self.fan_out < self.count:
            width *= self.fan_out
        return width

    def deal(
        self,
        pairs: np.ndarray,
        doc_ids: pa.Array | None = None,
        width: int | None = None,
    ) -> pa.Table:
        """Partition a matrix of pairs into one block per range of `width` shards, to be routed by `deliver`."""
        contexts, words, values = pairs
        shard_keys = np.where(
            contexts < 0, contexts, np.where(words < 0, words, contexts << 32 | words)
        )
        shards = ((splitmix64(shard_keys) & 0xFFFFFFFF) * self.count >> 32).astype(
            np.min_scalar_type(self.count)
        )
        ranges = shards // (width or self._first_width)
        order = np.argsort(ranges, kind="stable")
        offsets = find_run_offsets(ranges[order])
        blocks = []
        doc_indices = [np.empty(0, np.int64)]
        for indices in (order[start:end] for start, end in pairwise(offsets)):
            block_values = values[indices]
            if doc_ids is not None:
                block_values, block_doc_indices = pd.factorize(block_values, sort=True)
                doc_indices.append(block_doc_indices)
            blocks.append(pack_pairs(contexts[indices], words[indices], block_values))
        columns = {
            "shard": ranges[order[offsets[:-1]]].astype(np.int64),
            "pairs": pa.array(blocks, pa.binary()),
        }
        if doc_ids is not None:
            doc_offsets = np.cumsum([len(indices) for indices in doc_indices])
            columns["doc_ids"] = pa.ListArray.from_arrays(
                doc_offsets, doc_ids.take(np.concatenate(doc_indices))
            )
        return pa.table(columns)

    def group(self, df: DataFrame, *keys: str) -> GroupedData:
        """Group by `keys` with a fixed partition count.

        Compressed blocks take far more work than their size suggests, so their partitions must not be coalesced.
        """
        return df.repartition(self.count, *keys).groupBy(*keys)

    def deliver(self, df: DataFrame, width: int | None = None) -> DataFrame:
        """Repartition blocks until each targets a single shard. Rows without pairs are spread across all shards."""
        width = width or self._first_width
        if width == 1:
            return df

        def repartition_blocks(blocks: pa.Table) -> pa.Table:
            return self._relay(width // self.fan_out, blocks)

        salted_groups = self.group(
            df.withColumn("lane", pmod(xxhash64(*df.columns), width)), "shard", "lane"
        )
        return self.deliver(
            salted_groups.applyInArrow(repartition_blocks, df.schema),
            width // self.fan_out,
        )

    def _relay(self, width: int, blocks: pa.Table) -> pa.Table:
        pair_blocks = blocks.filter(blocks["pairs"].is_valid())
        passthrough = blocks.filter(blocks["pairs"].is_null())
        matrices = list(iter_unpacked_blocks(pair_blocks["pairs"]))
        doc_ids = None
        if "doc_ids" in pair_blocks.column_names:
            doc_id_lists = pair_blocks["doc_ids"].combine_chunks()
            doc_ids = doc_id_lists.flatten()
            for matrix, offset in zip(
                matrices, sizes_to_offsets(doc_id_lists.value_lengths().to_numpy())
            ):
                matrix[2] += offset
        pairs = np.hstack([np.empty((3, 0), np.int64), *matrices])
        next_shards = (
            passthrough["shard"].to_numpy() * self.fan_out
            + passthrough["lane"].to_numpy() % self.fan_out
        )
        passthrough = passthrough.drop_columns(["shard", "lane"]).append_column(
            "shard", pa.array(next_shards)
        )
        repartitioned = [
            self.deal(pairs[:, np.argsort(pairs[0])], doc_ids, width),
            passthrough,
        ]
        return pa.concat_tables(repartitioned, promote_options="default")
