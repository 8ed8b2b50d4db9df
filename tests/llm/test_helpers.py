"""Tests for the array helpers and tiling, checked against plain Python."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from permitlake.llm.arrays import (
    slice_by_size,
    build_time_major_layout,
    sizes_to_offsets,
    pack_columns,
    unpack_columns,
    rebatch_by_key,
)
from permitlake.llm.tiles import build_spanning_edges
from permitlake.llm.words import TokenisedTexts, split_alphanumeric_words, split_words
from permitlake.operators.components import connected_components
from tests.llm.support import words_of


def decode_words(words: TokenisedTexts) -> list[list[str]]:
    return [
        list(words.spellings()[words.ids[start:end]])
        for start, end in pairwise(words.offsets)
    ]


@given(st.lists(st.text("ab ñ\n\t\x1c\xa0中", max_size=12), max_size=6))
def test_splits_words_on_ascii_whitespace_only(texts):
    sliced = pa.array(["before", *texts], pa.string())[1:]
    assert decode_words(split_words(sliced)) == [words_of(text) for text in texts]


def test_split_alphanumeric_words_lowercases_and_strips_punctuation():
    assert decode_words(
        split_alphanumeric_words(pa.array(["Ñu,ÑU!! -- a1", "", "..."]))
    ) == [["ñu", "ñu", "a1"], [], []]


@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1)), min_size=1, max_size=4))
def test_pack_columns_round_trips(columns):
    packed = pack_columns(*(np.array(column, np.int64) for column in columns))
    assert [column.tolist() for column in unpack_columns(packed)] == columns


@given(st.lists(st.integers(0, 5)))
def test_time_major_layout_places_each_element_one_step_after_its_predecessor(sizes):
    order, step_offsets = build_time_major_layout(
        sizes_to_offsets(np.array(sizes, np.int64))
    )
    assert sorted(order) == list(range(sum(sizes)))
    for start, middle, end in zip(step_offsets, step_offsets[1:], step_offsets[2:]):
        assert (order[middle:end] == order[start : start + end - middle] + 1).all()


@given(st.lists(st.integers(0, 4)).map(sorted), st.integers(1, 4))
def test_rebatch_by_key_keeps_each_key_in_one_batch(keys, batch_size):
    batches = rebatch_by_key(
        pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_size), "key"
    )
    groups = [
        batch["key"][start:end].to_pylist()
        for batch, offsets in batches
        for start, end in pairwise(offsets)
    ]
    assert groups == [[key] * keys.count(key) for key in sorted(set(keys))]


def test_oversized_row_ends_its_slice():
    assert list(slice_by_size(np.array([4, 4, 25, 1, 1]), 10)) == [
        slice(0, 3),
        slice(3, 5),
    ]


def test_chain_spanning_multiple_blocks_forms_one_component(spark):
    node_ids = [*range(40), *range(100, 130), 500]
    members_df = spark.createDataFrame(pa.table({"node": node_ids})).selectExpr(
        "0L AS group", "node", "node AS payload", "0.2D AS weight"
    )
    edges_df = build_spanning_edges(
        members_df,
        lambda payloads: abs(payloads.to_numpy()[:, None] - payloads.to_numpy()) <= 1,
    )
    component_sizes_df = connected_components(edges_df).groupBy("component").count()
    assert sorted(row["count"] for row in component_sizes_df.collect()) == [30, 40]


def test_clique_produces_about_one_edge_per_node(spark):
    members_df = spark.range(3000).selectExpr(
        "0L AS group", "id AS node", "id AS payload", "0.005D AS weight"
    )
    assert (
        build_spanning_edges(
            members_df, lambda payloads: np.ones((len(payloads),) * 2, bool)
        ).count()
        < 3200
    )
