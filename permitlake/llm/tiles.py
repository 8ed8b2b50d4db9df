"""Connect similar members within groups of any size, without materialising all pairs.

Members are compared within a task, in *tiles* of bounded weight. Each tile returns one row per member with the root
of its connected component in that tile. A group too large for one tile is hash-partitioned into blocks, and a few
*anchors* are replicated to every block. Members that share the most common root are already connected and need no
further comparison with each other, so a very large group of near-duplicates takes linear work. Only the remaining
*unmatched* members (`is_stray`) are then compared against every block.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    col,
    count,
    desc,
    explode,
    get,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from permitlake.llm.arrays import rebatch_by_key
from permitlake.llm.tasks import release_memory
from permitlake.operators.joins import join_dimension
from permitlake.storage.scratch import materialize

# Maps the payloads of a tile's members to their symmetric adjacency matrix.
Linker = Callable[[pa.Array], np.ndarray]

_NUM_ANCHORS = 8


def find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest node index in each node's connected component, given a symmetric adjacency matrix."""
    if adjacency[0, 1:].all():
        return np.zeros(len(adjacency), np.int64)
    roots = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if roots[node] < 0 else []
        while len(frontier):
            roots[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def _find_tile_roots(members_df: DataFrame, tiles: Column, linker: Linker) -> DataFrame:
    """Replicate each member to the given `tiles` of its group and find its `root` in each, preferring anchors."""

    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in rebatch_by_key(batches, "tile"):
            payloads = batch["payload"]
            roots = [
                start + find_component_roots(linker(payloads[start:end]))
                for start, end in pairwise(offsets.tolist())
            ]
            yield batch.select(["group", "node", "blocks"]).append_column(
                "root", batch["node"].take(np.concatenate(roots))
            )
        release_memory()

    return (
        members_df.withColumn("tile", explode(tiles))
        .select(
            xxhash64("group", "tile").alias("tile"),
            "group",
            "node",
            "blocks",
            "is_anchor",
            "payload",
        )
        .repartition("tile")
        .sortWithinPartitions("tile", desc("is_anchor"), "node")
        .mapInArrow(find_roots, "group bigint, node bigint, blocks bigint, root bigint")
    )


def _assign_block(num_blocks_col: str) -> Column:
    return pmod(xxhash64("node"), col(num_blocks_col))


def _all_block_ids(num_blocks_col: str) -> Column:
    return sequence(lit(0), col(num_blocks_col) - 1)


def _find_unmatched_roots(
    members_df: DataFrame, split_roots_df: DataFrame, linker: Linker
) -> DataFrame:
    """Compare a split group's unmatched members with all its members. Each tile pairs an unmatched block with a group block."""
    component_sizes_df = split_roots_df.groupBy("group", "root").count()
    top_roots_df = component_sizes_df.groupBy("group").agg(
        F.max(struct("count", "root")).root.alias("commonest")
    )
    flags_df = join_dimension(split_roots_df, top_roots_df, "group").selectExpr(
        "group", "node", "blocks", "root != commonest AS is_stray"
    )
    flagged_df = materialize(members_df.join(flags_df.distinct(), ["group", "node"]))
    unmatched_blocks_df = (
        flagged_df.filter("is_stray")
        .groupBy("group")
        .agg(ceil(F.sum("weight")).alias("stray_blocks"))
    )
    num_blocks = col("blocks")
    member_tiles = transform(
        _all_block_ids("stray_blocks"),
        lambda row: row * num_blocks + _assign_block("blocks"),
    )
    unmatched_tiles = transform(
        _all_block_ids("blocks"),
        lambda column: _assign_block("stray_blocks") * num_blocks + column,
    )
    tiles = when(col("is_stray"), array_union(member_tiles, unmatched_tiles)).otherwise(
        member_tiles
    )
    unresolved_df = join_dimension(
        flagged_df, unmatched_blocks_df, "group", "inner"
    ).withColumn("is_anchor", ~col("is_stray"))
    return _find_tile_roots(unresolved_df, tiles, linker)


def build_spanning_edges(members_df: DataFrame, linker: Linker) -> DataFrame:
    """Return edges (`src`, `dst`) that form the same connected components as all linked pairs within groups.

    `members_df` has `group`, `node`, the `payload` that `linker` compares, and a positive `weight`: the fraction of
    a block that the member occupies. It is read more than once, so it should be cheap to recompute.
    """
    anchors = array(
        *(F.min(xxhash64("node", lit(seed))) for seed in range(_NUM_ANCHORS))
    )
    groups_df = members_df.groupBy("group").agg(
        count("*").alias("size"),
        ceil(F.sum("weight")).alias("blocks"),
        anchors.alias("anchors"),
    )
    large_groups_df = materialize(groups_df.filter("size > 1 AND blocks > 1"))
    is_anchor = greatest(
        *(
            xxhash64("node", lit(seed)) == get("anchors", seed)
            for seed in range(_NUM_ANCHORS)
        )
    )
    joined_df = members_df.join(large_groups_df, "group", "left").withColumn(
        "is_anchor", is_anchor
    )
    tiles = when(col("is_anchor"), _all_block_ids("blocks")).otherwise(
        array(_assign_block("blocks"))
    )
    roots_df = materialize(
        _find_tile_roots(
            joined_df.fillna({"blocks": 1, "is_anchor": False}), tiles, linker
        )
    )
    if not large_groups_df.isEmpty():
        roots_df = roots_df.unionByName(
            _find_unmatched_roots(members_df, roots_df.filter("blocks > 1"), linker)
        )
    return roots_df.filter("node != root").selectExpr("node AS src", "root AS dst")
