"""Tests for model scores, using a reference implementation, injected anomalies and held-out labels."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from permitlake.models.autoencoder import (
    AutoencoderSettings,
    Network,
    make_minibatches,
    score_with_autoencoder,
    train_autoencoder,
)
from permitlake.models.classifier import (
    label_people,
    read_classifier,
    score_with_classifier,
    train_classifier,
)
from permitlake.models.isolation_forest import (
    filter_pool_candidates,
    score_with_forest,
    train_forest,
)
from permitlake.models.scoring import flag_top_percent
from permitlake.operators.frames import create_literal_df
from tests.support import (
    TABLE_SCHEMAS,
    parse_utc_timestamp,
    collect_sorted_rows,
    run_reference_sql,
)

FEATURE_NAMES = ("a", "b", "c")
SCHEMA = "subject_id bigint, a double, b double, c double"


def load_features(data_dir: str) -> pd.DataFrame:
    features = (
        run_reference_sql("subject_features", data_dir)
        .to_pandas()
        .set_index("subject_id")
        .astype(float)
    )
    return features.fillna(features.median())


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def reference_isolation_scores(points: np.ndarray, num_trees: int) -> np.ndarray:
    """Compute isolation forest scores recursively, using exact harmonic numbers."""
    rng = np.random.default_rng(0)
    path_lengths = np.zeros(len(points))
    avg_path_lengths = [
        0,
        *(
            2 * sum(1 / k for k in range(1, size)) - 2 * (size - 1) / size
            for size in range(1, 257)
        ),
    ]

    def isolate(sample: np.ndarray, indices: np.ndarray, depth: int) -> None:
        low, high = sample.min(axis=0), sample.max(axis=0)
        if depth == 8 or (low == high).all():
            path_lengths[indices] += depth + avg_path_lengths[len(sample)]
            return
        feature = rng.choice(np.flatnonzero(low < high))
        threshold = rng.uniform(low[feature], high[feature])
        for compare in (np.less, np.greater_equal):
            isolate(
                sample[compare(sample[:, feature], threshold)],
                indices[compare(points[indices, feature], threshold)],
                depth + 1,
            )

    for _ in range(num_trees):
        isolate(rng.permutation(points)[:256], np.arange(len(points)), 0)
    return 2 ** (-path_lengths / num_trees / avg_path_lengths[min(len(points), 256)])


def test_forest_is_independent_of_partitioning_and_imputes_nulls_with_median(
    spark, warehouse
):
    rows = [(i, i % 3, i % 5, None) for i in range(600)] + [
        (600, None, 2, None),
        (601, 1, 2, None),
    ]
    results = []
    for num_partitions in (1, 7):
        features_df = create_literal_df(spark, rows, SCHEMA).repartition(num_partitions)
        train_forest(features_df, warehouse, names=FEATURE_NAMES)
        results.append(
            dict(collect_sorted_rows(score_with_forest(features_df, warehouse)))
        )
    assert results[0] == results[1]
    assert results[0][600] == results[0][601]


@pytest.mark.parametrize("size", [0, 1, 3])
def test_models_handle_empty_and_tiny_datasets(spark, warehouse, size):
    features_df = create_literal_df(
        spark, [(subject_id, 1, None, -1) for subject_id in range(size)], SCHEMA
    )
    train_forest(features_df, warehouse, names=FEATURE_NAMES)
    assert (
        collect_sorted_rows(score_with_forest(features_df, warehouse), "anomaly_score")
        == [pytest.approx((0.5,))] * size
    )
    train_autoencoder(
        features_df, warehouse, AutoencoderSettings(passes=1), FEATURE_NAMES
    )
    assert (
        collect_sorted_rows(
            score_with_autoencoder(features_df, warehouse), "anomaly_score"
        )
        == [pytest.approx((0,), abs=1e-3)] * size
    )


def test_flag_top_percent_rounds_up_and_breaks_ties_by_id(spark):
    scores_df = spark.range(201).selectExpr(
        "id AS subject_id", "if(id = 150, 0.9, 0.5) AS anomaly_score"
    )
    assert collect_sorted_rows(
        flag_top_percent(scores_df).where("is_anomaly"), "subject_id"
    ) == [(0,), (1,), (150,)]


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = Network(3, (4, 2, 4))
    points = rng.normal(size=(20, 3)) * 2
    network.randomise(rng)

    def huber_loss(weights: np.ndarray) -> float:
        error = np.sqrt(Network(3, (4, 2, 4), weights).squared_errors(points))
        return np.where(error < 1, error**2 / 2, error - 0.5).mean()

    perturbations = np.eye(len(network.weights)) * 1e-6
    expected = [
        (huber_loss(network.weights + delta) - huber_loss(network.weights - delta))
        / 2e-6
        for delta in perturbations
    ]
    assert network.gradient(points) == pytest.approx(expected, abs=1e-7)


def test_autoencoder_learns_feature_relationship_across_shards_and_detects_anomalies(
    spark, warehouse
):
    values = np.random.default_rng(2).uniform(1, 100, 2_200).tolist()
    normal_rows = [
        (subject_id, value, 2 * value, 100 / value)
        for subject_id, value in enumerate(values)
    ]
    # Each feature value is common on its own; only the combination is anomalous.
    anomalous_rows = [(-1, 10, 180, 10), (-2, 90, 180, 10)]
    settings = AutoencoderSettings(hidden=(8, 1, 8), shard_size=500)
    train_autoencoder(
        create_literal_df(spark, normal_rows[:2_000], SCHEMA),
        warehouse,
        settings,
        FEATURE_NAMES,
    )
    holdout_scores_df = score_with_autoencoder(
        create_literal_df(spark, anomalous_rows + normal_rows[2_000:], SCHEMA),
        warehouse,
    )
    errors = [
        error
        for _, error in collect_sorted_rows(
            holdout_scores_df, "subject_id", "anomaly_score"
        )
    ]
    assert np.mean(errors[2:]) < 0.02
    assert min(errors[:2]) > max(errors[2:])


def test_label_uses_latest_non_null_review_outcome(spark):
    cutoff = parse_utc_timestamp("2025-10-01")
    before_cutoff = parse_utc_timestamp("2025-09-30 23:59:59")
    review_rows = [
        *[
            (1, "01", before_cutoff, True),
            (2, " 1", before_cutoff, False),
            (2, " 1", before_cutoff, False),
            (3, "1", cutoff, None),
        ],
        *[
            (4, "2", before_cutoff, False),
            (5, "2", cutoff, True),
            (6, "x", cutoff, True),
            (7, "99", cutoff, True),
        ],
    ]
    reviews_df = create_literal_df(spark, review_rows, TABLE_SCHEMAS["case_reviews"])
    labelled_df = label_people(spark.range(1, 4).toDF("subject_id"), reviews_df, cutoff)
    assert collect_sorted_rows(labelled_df) == [
        (1, False, "train"),
        (2, True, "test"),
        (3, None, "unlabelled"),
    ]


def test_held_out_labels_affect_metrics_but_not_predictions(spark, warehouse):
    features_df = spark.range(120).selectExpr(
        "id AS subject_id", "id AS a", "id % 7 AS b", "nullif(id % 2, 0) AS c"
    )
    split_df = features_df.withColumn(
        "data_split", expr("if(subject_id % 3 = 0, 'test', 'train')")
    )
    results = []
    for label_expr in ("a > 80", "(a > 80) != (data_split = 'test')"):
        train_classifier(
            split_df.withColumn("label", expr(label_expr)), warehouse, FEATURE_NAMES
        )
        scores = dict(
            collect_sorted_rows(
                score_with_classifier(split_df, warehouse),
                "subject_id",
                "fraud_probability",
            )
        )
        results.append((scores, read_classifier(warehouse).first().test_auc))
    (baseline_scores, baseline_auc), (flipped_scores, flipped_auc) = results
    assert baseline_scores == flipped_scores
    assert baseline_auc > 0.95 and flipped_auc < 0.05


@pytest.mark.parametrize(("split", "probability"), [("train", 1.0), ("test", 0.0)])
def test_classifier_falls_back_to_fraud_base_rate_without_both_classes(
    spark, warehouse, split, probability
):
    rows = [(1, 1, 2, 3, True, split), (2, 4, 5, 6, None, "unlabelled")]
    labelled_df = create_literal_df(
        spark, rows, f"{SCHEMA}, label boolean, data_split string"
    )
    train_classifier(labelled_df, warehouse, FEATURE_NAMES)
    assert (
        collect_sorted_rows(
            score_with_classifier(labelled_df, warehouse), "fraud_probability"
        )
        == [(probability,)] * 2
    )


@pytest.mark.parametrize("people", [1, 38_400, 250_000])
def test_minibatches_cover_all_rows_at_any_shard_size(people):
    assert (
        len(
            np.unique(
                make_minibatches(
                    people, AutoencoderSettings(), np.random.default_rng(0)
                )
            )
        )
        == people
    )


def test_forest_pool_candidate_count_is_independent_of_partition_count(spark):
    subject_dfs = (
        spark.range(0, 500_000, 1, num_partitions).toDF("subject_id")
        for num_partitions in (2, 40)
    )
    (candidate_count,) = {
        filter_pool_candidates(df, 500_000, 5_000, seed=1).count() for df in subject_dfs
    }
    assert 10_000 < candidate_count < 12_000
