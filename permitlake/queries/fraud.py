"""Fraud analysis beyond fixed rules: network analysis, features and model scores."""

from pyspark.sql import DataFrame, SparkSession

from permitlake.feeds import CLASSES, EXAMS
from permitlake.models.autoencoder import score_with_autoencoder, train_autoencoder
from permitlake.models.classifier import (
    label_people,
    score_with_classifier,
    train_classifier,
)
from permitlake.models.isolation_forest import score_with_forest, train_forest
from permitlake.models.robust import compute_robust_scores
from permitlake.models.scoring import flag_top_percent
from permitlake.plans import features, networks
from permitlake.plans.compliance import assess_compliance_status
from permitlake.plans.history import get_latest_daily_updates
from permitlake.plans.silver import current
from permitlake.queries.inputs import (
    HOLDOUT_START,
    read_cleaned_feeds,
    read_current_feed,
    new_warehouse,
    materialize_cleaned_tables,
)
from permitlake.sources.tables import read_table
from permitlake.storage.scratch import materialize


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect potential fraud rings: subjects with suspiciously fast training, linked by overloaded instructors."""
    return networks.fraud_rings(
        *materialize_cleaned_tables(read_current_feed(spark, data_dir, CLASSES))
    )


def risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each instructor by propagating risk from their students and those students' other instructors."""
    cleaned = read_cleaned_feeds(spark, data_dir)
    return networks.risk_propagation(
        current(cleaned.classes, CLASSES), assess_compliance_status(cleaned)
    )


def instructor_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group spelling variants of instructor names and map each group to a canonical name."""
    return networks.instructor_aliases(read_current_feed(spark, data_dir, CLASSES))


def alert_overload_by_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which an instructor recorded more than ten classes across all their aliases."""
    (classes,) = materialize_cleaned_tables(read_current_feed(spark, data_dir, CLASSES))
    return networks.detect_overload_by_alias(
        classes, networks.instructor_aliases(classes)
    )


def subject_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the nine per-subject features used by all fraud scoring models."""
    cleaned = read_cleaned_feeds(spark, data_dir)
    classes, exams = materialize_cleaned_tables(
        current(cleaned.classes, CLASSES), current(cleaned.exams, EXAMS)
    )
    return features.subject_features(
        classes, exams, get_latest_daily_updates(cleaned.registry)
    )


def anomaly_robust_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an interpretable anomaly score: each subject's most extreme feature and its deviation."""
    return compute_robust_scores(materialize(subject_features(spark, data_dir)))


def anomaly_isolation_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score anomalies with an isolation forest, which needs no labels, and flag the top 1%."""
    feature_table = materialize(subject_features(spark, data_dir))
    model_store = new_warehouse(spark)
    train_forest(feature_table, model_store)
    return flag_top_percent(score_with_forest(feature_table, model_store))


def anomaly_autoencoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score anomalous feature combinations with an autoencoder and flag the top 1%."""
    feature_table = materialize(subject_features(spark, data_dir))
    model_store = new_warehouse(spark)
    train_autoencoder(feature_table, model_store)
    return flag_top_percent(score_with_autoencoder(feature_table, model_store))


def fraud_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each subject's fraud probability with a classifier trained on past case reviews."""
    reviews = read_table(spark, data_dir, "case_reviews")
    model_store = new_warehouse(spark)
    dataset = materialize(
        label_people(subject_features(spark, data_dir), reviews, HOLDOUT_START)
    )
    train_classifier(dataset, model_store)
    return score_with_classifier(dataset, model_store).select(
        "subject_id", "label", "data_split", "fraud_probability"
    )
