"""Fraud analysis on the graph of subjects and instructors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    length,
    lower,
    negative,
    regexp_replace,
    struct,
)

from permitlake.config import DEFAULT_POLICY, Policy
from permitlake.functions.text import WHITESPACE, unaccent
from permitlake.operators.components import with_component
from permitlake.operators.joins import join_dimension
from permitlake.operators.near_matches import hash_text, find_single_edit_edges
from permitlake.operators.ordering import with_dense_keys
from permitlake.plans.alerts import (
    detect_fast_training,
    aggregate_instructor_days,
    detect_instructor_overload,
    get_student_instructor_pairs,
)
from permitlake.plans.compliance import CRITICAL
from permitlake.storage.scratch import materialize

# Beyond this many iterations, optimising the query plan costs more than materializing the result.
_ITERATIONS_PER_PLAN = 3


def fraud_rings(
    stored_classes: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find rings of subjects who trained too fast, connected through classes on their instructors' overloaded days.

    Each subject's instructors are linked to one anchor instructor, so connected components run on instructors only.
    """
    fast_classes = join_dimension(
        stored_classes,
        detect_fast_training(stored_classes, policy),
        "subject_id",
        "left_semi",
    )
    flagged_classes = join_dimension(
        fast_classes,
        detect_instructor_overload(stored_classes, policy),
        ["instructor", "event_date"],
        "left_semi",
    )
    pairs = materialize(flagged_classes.select("subject_id", "instructor").distinct())
    anchors = pairs.groupBy("subject_id").agg(F.min("instructor").alias("anchor"))
    pairs_with_anchor = join_dimension(pairs, anchors, "subject_id")
    edges = pairs_with_anchor.select(
        col("instructor").alias("src"), col("anchor").alias("dst")
    )
    members = materialize(with_component(pairs_with_anchor, "anchor", edges))
    is_anchor = col("instructor") == col("anchor")
    rings = members.groupBy("component").agg(
        F.min("subject_id").alias("ring_id"),
        count_if(is_anchor).alias("ring_subjects"),
        count_distinct("instructor").alias("ring_instructors"),
    )
    return join_dimension(
        members.filter(is_anchor).select("subject_id", "component"), rings, "component"
    ).drop("component")


def risk_propagation(
    classes: DataFrame, subjects: DataFrame, iterations: int = 10
) -> DataFrame:
    """Score instructors by propagating critical risk through the subject-instructor graph.

    Subjects start at a base score: 1 for critical risk, else 0. Each iteration sets an instructor's score to the
    mean of their subjects' scores, then a subject's score to half their base plus half their instructors' mean.
    """
    base_scores = subjects.select(
        "subject_id", (col("risk_tier") == CRITICAL).cast("int").alias("base")
    )
    named_edges = materialize(
        join_dimension(get_student_instructor_pairs(classes), base_scores, "subject_id")
    )
    subject_counts = named_edges.groupBy("instructor").agg(
        count("*").alias("subjects"), F.sum("base").alias("critical_subjects")
    )
    # Use integer keys to reduce shuffle size: names can be long, and the edges are joined twice per iteration.
    instructors = with_dense_keys(subject_counts, "node", ["instructor"])
    edges = materialize(
        named_edges.join(instructors, "instructor").select("subject_id", "node", "base")
    )

    scores = instructors.selectExpr(
        "node", "critical_subjects / subjects AS risk_score"
    )
    for iteration in range(1, iterations):
        subject_score = avg((col("base") + col("risk_score")) / 2).alias("person_score")
        scored_subjects = (
            join_dimension(edges, scores, "node")
            .groupBy("subject_id")
            .agg(subject_score)
        )
        scores = (
            join_dimension(edges, scored_subjects, "subject_id")
            .groupBy("node")
            .agg(avg("person_score").alias("risk_score"))
        )
        if iteration % _ITERATIONS_PER_PLAN == 0:
            scores = materialize(scores)
    return instructors.join(scores, "node").drop("node")


def instructor_aliases(classes: DataFrame, min_length: int = 12) -> DataFrame:
    """Map each spelling of an instructor's name to a canonical name: the spelling with the most classes.

    Names match if they are equal after normalising case, accents and whitespace, or if both normalised names are
    at least `min_length` long and at edit distance 1. Matches are grouped transitively.
    """
    normalised_name = regexp_replace(
        unaccent(lower("instructor")), f"[{WHITESPACE}]+", " "
    )
    names = materialize(
        classes.filter(isnotnull("instructor"))
        .groupBy("instructor")
        .agg(count("*").alias("classes"))
        .withColumn("plain", normalised_name)
    )
    edges = find_single_edit_edges(names.filter(length("plain") >= min_length), "plain")
    members = materialize(
        with_component(names.withColumn("plain", hash_text("plain")), "plain", edges)
    )
    groups = members.groupBy("component").agg(
        F.min(struct(negative("classes"), "instructor"))["instructor"].alias(
            "canonical_name"
        ),
        count("*").alias("group_names"),
        F.sum("classes").alias("group_classes"),
    )
    return join_dimension(members, groups, "component").drop("component", "plain")


def detect_overload_by_alias(
    classes: DataFrame, aliases: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find overloaded days per canonical name. `hidden` flags days where no single spelling exceeds the limit."""
    return (
        join_dimension(
            aggregate_instructor_days(classes),
            aliases.select("instructor", "canonical_name"),
            "instructor",
        )
        .groupBy("canonical_name", "event_date")
        .agg(
            F.sum("classes").alias("classes"),
            count("*").alias("spellings"),
            (F.max("classes") <= policy.max_daily_classes).alias("hidden"),
        )
        .filter(col("classes") > policy.max_daily_classes)
    )
