"""Tests for generic operators against brute-force results, with data spread across many partitions."""

import random
from datetime import date, timedelta
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, count, desc

from permitlake.operators.changes import diff_by_key
from permitlake.operators.components import connected_components
from permitlake.operators.dedup import keep_latest
from permitlake.operators.frames import create_literal_df, select_existing_columns
from permitlake.operators.groups import group_with_total
from permitlake.operators.joins import (
    as_of_join,
    semi_join_keys,
    salted_join,
    null_safe_anti_join,
)
from permitlake.operators.near_matches import hash_text, find_single_edit_edges
from permitlake.operators.ordering import (
    number_by_position,
    with_dense_keys,
    with_sort_position,
)
from permitlake.operators.running import (
    SKEW_THRESHOLD_SETTING,
    find_skewed_keys,
    with_running_total,
)
from permitlake.storage.scratch import materialize
from tests.support import collect_sorted_rows, settings


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small shuffles keep multiple partitions."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def brute_force_components(edges) -> set[frozenset]:
    """Find the connected components of an edge list by brute force, excluding singletons."""
    components: list[set] = []
    for edge in map(set, edges):
        overlapping = [component for component in components if component & edge]
        components = [component for component in components if not component & edge] + [
            edge.union(*overlapping)
        ]
    return {frozenset(component) for component in components if len(component) > 1}


def test_keep_latest_treats_null_as_a_key(spark):
    df = create_literal_df(
        spark,
        [(None, 1, 9), (None, 2, 1), (None, 2, 2), ("", 0, 0)],
        "k string, t int, n int",
    )
    assert collect_sorted_rows(keep_latest(df, ["k"], ["t", "n"])) == [
        (None, 2, 2),
        ("", 0, 0),
    ]


@pytest.mark.parametrize("partitions", [1, 13])
def test_dense_keys_do_not_depend_on_partitioning(spark, many_partitions, partitions):
    values = random.Random(1).sample(range(-5_000, 5_000), 2_000)
    df = create_literal_df(
        spark, [(value,) for value in values], "value int"
    ).repartition(partitions)
    keyed_df = with_dense_keys(df, "key", [desc("value")], start=5)
    assert collect_sorted_rows(keyed_df, "key", "value") == list(
        enumerate(sorted(values, reverse=True), start=5)
    )


@pytest.mark.parametrize("split_crowded", [False, True])
def test_splitting_skewed_key_preserves_running_totals_and_order(
    spark, many_partitions, split_crowded
):
    rng = random.Random(2)
    keys = [7] * 700 + [rng.randrange(100) for _ in range(1_400)]
    rows = sorted(
        (key, rng.randrange(30), tiebreaker, rng.choice([None, -1, 2, 5]))
        for tiebreaker, key in enumerate(keys)
    )
    input_df = materialize(
        create_literal_df(spark, rows, "key int, day int, tie int, value int")
    )
    with settings(spark, {SKEW_THRESHOLD_SETTING: "40k" if split_crowded else "256m"}):
        skewed_keys = find_skewed_keys(input_df, "key")
    assert skewed_keys == [7] * split_crowded

    totals_df = with_running_total(
        input_df, "total", col("value"), ["key", "day", "tie"], skewed_keys
    )
    output_df = materialize(with_sort_position(totals_df))
    expected = [
        (
            *row,
            sum(
                preceding[3] or 0
                for preceding in rows[:position]
                if preceding[0] == row[0]
            ),
            position,
        )
        for position, row in enumerate(rows, start=1)
    ]
    assert collect_sorted_rows(number_by_position(output_df, "place")) == expected
    skewed_key_task_count = (
        output_df.filter("key = 7").select("_metadata.file_name").distinct().count()
    )
    assert (skewed_key_task_count > 1) == split_crowded


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    rng = random.Random(4)
    edges = [
        *pairwise(range(300)),
        *((1_000, leaf) for leaf in range(1_001, 1_200)),
        *(
            (rng.randrange(2_000, 2_150), rng.randrange(2_000, 2_150))
            for _ in range(100)
        ),
        *[(3_000, 3_001), (3_001, 3_000), (3_000, 3_001), (4_000, 4_000)],
    ]
    actual = collect_sorted_rows(
        connected_components(create_literal_df(spark, edges, "src int, dst int"))
    )
    expected = brute_force_components(edges)
    assert len(actual) == sum(map(len, expected))
    assert {
        frozenset(n for n, c in actual if c == component) for _, component in actual
    } == expected


def test_single_edit_edges_yield_same_components_as_pairwise_comparison(spark):
    rng = random.Random(5)

    def make_single_edits(text: str, pos: int) -> list[str]:
        return [
            text[:pos] + "\N{AUTOMOBILE}" + text[pos:],
            text[:pos] + "ñ" + text[pos + 1 :],
            text[:pos] + text[pos + 1 :],
        ]

    def is_within_one_edit(shorter: str, longer: str) -> bool:
        length_diff = len(longer) - len(shorter)
        positions = range(len(longer))
        return length_diff <= 1 and any(
            shorter[:i] == longer[:i]
            and shorter[i + 1 - length_diff :] == longer[i + 1 :]
            for i in positions
        )

    texts = {"".join(rng.choices("ab1:", k=rng.randrange(7))) for _ in range(60)}
    for length, pos in [
        (63, 62),
        (64, 63),
        (64, 64),
        (65, 64),
        (128, 0),
        (128, 127),
        (129, 128),
        (3_000, 1_700),
    ]:
        for edit_type in range(3):
            text = "".join(rng.choices("abc", k=length))
            texts |= {text, make_single_edits(text, pos)[edit_type], "xx" + text[2:]}

    names_df = create_literal_df(spark, [(text,) for text in texts], "name string")
    text_by_hash = {
        bytes(key): text
        for key, text in names_df.select(hash_text("name"), "name").collect()
    }
    edges = [
        (text_by_hash[bytes(src)], text_by_hash[bytes(dst)])
        for src, dst in find_single_edit_edges(names_df, "name").collect()
    ]
    assert brute_force_components(edges) == brute_force_components(
        pair
        for pair in combinations(sorted(texts, key=len), 2)
        if is_within_one_edit(*pair)
    )


def test_as_of_join_returns_latest_state_on_or_before_date(spark):
    rng = random.Random(6)
    key_dates = [
        (key, date(2025, 1, 1) + timedelta(day))
        for key in range(5)
        for day in range(12)
    ]
    states = sorted(
        (*key_date, rng.choice(["on", "off", None]))
        for key_date in rng.sample(key_dates[12:], 15)
    )
    lookups = rng.choices(key_dates, k=150)
    joined_df = as_of_join(
        create_literal_df(spark, lookups, "key int, day date"),
        create_literal_df(spark, states, "key int, day date, status string"),
        "key",
        "day",
        "state",
    )
    assert collect_sorted_rows(joined_df) == [
        (
            key,
            day,
            max(
                (state for state in states if state[0] == key and state[1] <= day),
                default=None,
            ),
        )
        for key, day in sorted(lookups)
    ]


def test_salted_join_matches_unsalted_join(spark):
    left_df = spark.range(60).selectExpr(
        "if(id < 20, 0, id % 7) AS key", "id % 30 AS a"
    )
    right_df = spark.range(90).selectExpr("if(id < 30, 0, id % 5) AS key", "id AS b")
    assert collect_sorted_rows(
        salted_join(left_df, right_df, "key", col("b") % 4)
    ) == collect_sorted_rows(left_df.join(right_df, "key"))


def test_semi_join_with_bitmap_prefilter_matches_left_semi_join(spark):
    history_df = spark.range(-30_000, 30_000).selectExpr(
        "id DIV 3 AS person", "string(id % 2) AS kind", "id"
    )
    keys_df = spark.range(-12_000, 12_000, 7).selectExpr(
        "int(id) AS person", "'0' AS kind"
    )
    expected_df = history_df.join(keys_df, ["person", "kind"], "left_semi")
    assert (
        collect_sorted_rows(semi_join_keys(history_df, keys_df, screen_above_bytes=0))
        == collect_sorted_rows(expected_df)
        != []
    )


def test_diff_and_anti_join_match_null_keys(spark):
    old_df = create_literal_df(
        spark,
        [(None, 1), ("gone", 1), ("same", None), ("set", None)],
        "k string, v int",
    )
    new_df = create_literal_df(
        spark,
        [(None, 2), ("same", None), ("set", 0), ("young", None)],
        "k string, v int",
    )
    assert collect_sorted_rows(
        diff_by_key(old_df, new_df, ["k"], ["v"]), "k", "change_kind"
    ) == [
        (None, "changed"),
        ("gone", "removed"),
        ("set", "changed"),
        ("young", "added"),
    ]
    assert collect_sorted_rows(null_safe_anti_join(old_df, new_df, ["k"])) == [
        ("gone", 1)
    ]


def test_total_row_exists_even_without_data(spark):
    df = create_literal_df(spark, [(None, 1), ("a", 2)], "k string, v int")
    assert collect_sorted_rows(group_with_total(df, "k").agg(count("v"))) == [
        ("ALL", 2),
        ("NONE", 1),
        ("a", 1),
    ]
    assert collect_sorted_rows(group_with_total(df.limit(0), "k").agg(count("v"))) == [
        ("ALL", 0)
    ]


def test_select_existing_columns_skips_missing_columns(spark):
    assert select_existing_columns(
        create_literal_df(spark, [], "a int, b int"), ["b", "x", "a"]
    ).columns == ["b", "a"]
