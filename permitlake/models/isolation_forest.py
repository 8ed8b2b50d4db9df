"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies take fewer random splits to isolate than normal records.

Spark draws the samples, grows the trees in parallel and scores every partition. The model's size
depends only on its settings.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    lit,
    pandas_udf,
    row_number,
    sequence,
    xxhash64,
)

from permitlake.functions.numbers import fill_null
from permitlake.operators.frames import create_literal_df, repartition_small_scan
from permitlake.operators.quantiles import exact_medians
from permitlake.plans.features import FEATURES
from permitlake.session import register_pickle_by_value
from permitlake.storage.warehouse import Warehouse

register_pickle_by_value(__name__)

_SETTINGS_SCHEMA = "trees int, sample_size int, max_depth int, seed int, features array<string>, medians array<double>"
_CANDIDATE_MARGIN = 1_000
_TREE_SCHEMA = (
    "tree int, feature array<int>, threshold array<double>, path_length array<double>"
)


@dataclass(frozen=True)
class ForestSettings:
    trees: int = 200
    sample_size: int = 256
    max_depth: int = 8
    seed: int = 1


class Tree(NamedTuple):
    """A full binary tree in which node n has the children 2n + 1 and 2n + 2.

    Internal nodes hold a feature and a threshold, and the deepest level holds the path lengths. Below an
    early leaf the thresholds are infinite, so all its points end up in its leftmost descendant.
    """

    feature: np.ndarray
    threshold: np.ndarray
    path_length: np.ndarray


def expected_depth(num_points: int) -> float:
    """Return the mean number of further splits needed to isolate one of `num_points` points."""
    return (
        max(num_points - 1, 0)
        if num_points <= 2
        else 2 * (math.log(num_points - 1) + np.euler_gamma)
        - 2 * (num_points - 1) / num_points
    )


def grow_tree(points: np.ndarray, max_depth: int, rng: np.random.Generator) -> Tree:
    """Split random non-constant features at uniform thresholds, stopping at identical points or `max_depth`."""
    num_internal_nodes = 2**max_depth - 1
    feature = np.zeros(num_internal_nodes, dtype=np.int32)
    threshold = np.full(num_internal_nodes, np.inf)
    path_length = np.zeros(num_internal_nodes + 1)
    stack = [(0, 0, points)]
    while stack:
        node, depth, node_points = stack.pop()
        varying_features = np.flatnonzero((node_points != node_points[0]).any(axis=0))
        if depth == max_depth or not varying_features.size:
            leftmost_descendant = ((node + 1) << (max_depth - depth)) - 1
            path_length[leftmost_descendant - num_internal_nodes] = (
                depth + expected_depth(len(node_points))
            )
            continue
        feature[node] = varying_features[rng.integers(varying_features.size)]
        values = node_points[:, feature[node]]
        threshold[node] = min(
            rng.uniform(values.min(), values.max()), np.nextafter(values.max(), -np.inf)
        )
        is_right = values > threshold[node]
        stack += [
            (2 * node + 1, depth + 1, node_points[~is_right]),
            (2 * node + 2, depth + 1, node_points[is_right]),
        ]
    return Tree(feature, threshold, path_length)


def mean_path_length(points: np.ndarray, trees: Sequence[Tree]) -> np.ndarray:
    """Return each point's mean path length, using a vectorised level-by-level traversal of each tree."""
    flat_values = points.ravel()
    row_offsets = np.arange(len(points)) * points.shape[1]
    total_length = np.zeros(len(points))
    for feature, threshold, path_length in trees:
        node = np.zeros(len(points), dtype=np.intp)
        for _ in range(len(feature).bit_length()):
            node = (
                2 * node
                + 1
                + (flat_values[row_offsets + feature[node]] > threshold[node])
            )
        total_length += path_length[node - len(feature)]
    return total_length / len(trees)


def _build_feature_vector(names: Sequence[str], medians: Sequence[float]) -> Column:
    return array(
        *(
            fill_null(col(name).cast("double"), median)
            for name, median in zip(names, medians, strict=True)
        )
    )


def filter_pool_candidates(
    df: DataFrame, num_rows: int, pool_size: int, seed: int
) -> DataFrame:
    """Prefilter to about twice `pool_size` rows with the lowest hash (`lot`), which almost surely include the pool.

    Without this, every partition would send `pool_size` rows to the task that computes the global limit.
    """
    fraction = (2 * pool_size + _CANDIDATE_MARGIN) / max(num_rows, 1)
    hashed = df.withColumn("lot", xxhash64(lit(seed), "subject_id"))
    return hashed.where(col("lot") / 2.0**64 + 0.5 <= fraction)


def _assign_tree_samples(
    df: DataFrame, num_rows: int, settings: ForestSettings
) -> DataFrame:
    """Assign each `tree` a uniform sample, in one scan.

    A pool just large enough for all trees is sampled by hash and split into disjoint samples. If there are
    too few rows for that, the pool is permuted and split again as often as needed.
    """
    pool_size = min(num_rows, settings.trees * settings.sample_size)
    trees_per_round = max(pool_size // settings.sample_size, 1)
    pool = (
        filter_pool_candidates(df, num_rows, pool_size, settings.seed)
        .orderBy("lot", "subject_id")
        .limit(pool_size)
    )
    window = Window.partitionBy("deal").orderBy(
        xxhash64(lit(settings.seed), "deal", "subject_id"), "subject_id"
    )
    return (
        pool.withColumn(
            "deal",
            explode(sequence(lit(0), lit((settings.trees - 1) // trees_per_round))),
        )
        .repartition("deal")
        .withColumn(
            "hand", floor((row_number().over(window) - 1) / settings.sample_size)
        )
        .withColumn("tree", (col("deal") * trees_per_round + col("hand")).cast("int"))
        .where((col("hand") < trees_per_round) & (col("tree") < settings.trees))
    )


def train_forest(
    stored_features: DataFrame,
    model_store: Warehouse,
    settings: ForestSettings = ForestSettings(),
    names: Sequence[str] = FEATURES,
) -> None:
    """Train a forest and save it with its settings. Nulls are imputed with the feature's median."""
    spark = stored_features.sparkSession
    num_rows = stored_features.count()
    medians = [
        median or 0.0 for median in exact_medians(stored_features, names).values()
    ]
    points = stored_features.select(
        "subject_id", _build_feature_vector(names, medians).alias("point")
    )

    def fit_tree(sample: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(sample["tree"].iloc[0])
        tree = grow_tree(
            np.stack(sample["point"]),
            settings.max_depth,
            np.random.default_rng([settings.seed, tree_id]),
        )
        return pd.DataFrame([{"tree": tree_id, **tree._asdict()}])

    samples = _assign_tree_samples(points, num_rows, settings).select("tree", "point")
    num_partitions = min(settings.trees, spark.sparkContext.defaultParallelism)
    model_store.write(
        "trees",
        samples.repartition(num_partitions, "tree")
        .groupBy("tree")
        .applyInPandas(fit_tree, _TREE_SCHEMA),
    )
    effective_settings = asdict(settings) | {
        "sample_size": min(settings.sample_size, num_rows)
    }
    model_store.write_json(
        "settings",
        create_literal_df(
            spark,
            [(*effective_settings.values(), list(names), medians)],
            _SETTINGS_SCHEMA,
        ),
    )


def score_with_forest(features: DataFrame, model_store: Warehouse) -> DataFrame:
    """Return each person's `anomaly_score` from a saved forest: 0 to 1, with normal records at about 0.5 or less."""
    settings = model_store.read_json("settings", _SETTINGS_SCHEMA).first()
    trees = [
        Tree(*(np.array(row[name]) for name in Tree._fields))
        for row in sorted(model_store.read("trees").collect())
    ]
    baseline_depth = expected_depth(settings.sample_size)

    @pandas_udf("double")
    def anomaly_score(points: pd.Series) -> pd.Series:
        return pd.Series(
            2 ** (-mean_path_length(np.stack(points), trees) / baseline_depth)
        )

    score = (
        anomaly_score(_build_feature_vector(settings.features, settings.medians))
        if baseline_depth
        else lit(0.5)
    )
    return repartition_small_scan(features, "subject_id", min_bytes=256 << 10).select(
        "subject_id", score.alias("anomaly_score")
    )
