"""Reconciliation of each subject's exams and training with the licence registry."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    equal_null,
    isnotnull,
    least,
    lit,
    when,
)

from permitlake.config import DEFAULT_POLICY, Policy, RunContext
from permitlake.feeds import EXAMS, REGISTRY, Feeds
from permitlake.functions.numbers import fill_null, total
from permitlake.operators.frames import union_by_name
from permitlake.plans.silver import current, days_since

# Risk tiers, from low to critical. Consumers of the compliance table depend on these values.
LOW, MEDIUM, HIGH, CRITICAL = RISK_TIERS = ("BAJO", "MEDIO", "ALTO", "CRITICO")

_EXAM_TYPE_FLAGS = ("has_medical", "has_psychological", "has_coordination")
EXAM_COLUMNS = (
    *_EXAM_TYPE_FLAGS,
    "exams",
    "passed_exams",
    "failed_exams",
    "last_exam_date",
    "has_all_types",
    "all_passed",
    "exams_complete",
)
CLASS_COLUMNS = (
    "theory_classes",
    "practice_classes",
    "total_hours",
    "last_class_date",
    "training_complete",
)
COMPLIANCE_COLUMNS = (
    "subject_key",
    "subject_id",
    *EXAM_COLUMNS,
    *CLASS_COLUMNS,
    "licence_status",
    "is_active",
    "days_since_update",
    "process_complete",
    "inconsistent",
    "risk_tier",
)


def summarise_exams(exams: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Aggregate exams per subject. Completion requires all three exam types and no failures, even if later retaken."""
    summary_df = exams.groupBy("subject_id").agg(
        *(
            bool_or(equal_null("exam_type", lit(exam_type))).alias(flag)
            for flag, exam_type in zip(
                _EXAM_TYPE_FLAGS, policy.required_exams, strict=True
            )
        ),
        count("*").alias("exams"),
        count_if("passed").alias("passed_exams"),
        count_if(~col("passed")).alias("failed_exams"),
        F.min("event_date").alias("first_exam_date"),
        F.max("event_date").alias("last_exam_date"),
    )
    has_all_types = least(*_EXAM_TYPE_FLAGS)
    all_passed = col("failed_exams") == 0
    return summary_df.withColumns(
        {
            "has_all_types": has_all_types,
            "all_passed": all_passed,
            "exams_complete": has_all_types & all_passed,
        }
    )


def summarise_classes(classes: DataFrame) -> DataFrame:
    """Aggregate classes per subject. Completion requires at least one theory and one practice class of any length."""
    return classes.groupBy("subject_id").agg(
        count("*").alias("classes"),
        count_if("is_theory").alias("theory_classes"),
        count_if("is_practice").alias("practice_classes"),
        total("class_hours").alias("total_hours"),
        F.max("event_date").alias("last_class_date"),
        datediff(F.max("event_date"), F.min("event_date")).alias("span_days"),
        (bool_or("is_theory") & bool_or("is_practice")).alias("training_complete"),
    )


def risk_tier(is_complete: Column, is_active: Column) -> Column:
    """Derive the risk tier from two non-null flags. An active licence with an incomplete process is critical."""
    return (
        when(is_complete & is_active, LOW)
        .when(is_complete, HIGH)
        .when(is_active, CRITICAL)
        .otherwise(MEDIUM)
    )


def assess_compliance(
    silver: Feeds, policy: Policy = DEFAULT_POLICY, is_materialized: bool = False
) -> DataFrame:
    """Return one row per subject in any feed, with exam and class summaries, current licence and compliance status.

    Each input is reduced to one row per subject before the joins, so a placeholder ID cannot cause skew.
    If a subject is missing from a feed, that feed's columns are null, except for the completion flags.

    The output of a full outer join must be reshuffled for the next join. If silver is materialized and so cheap to
    read twice, the inputs are instead left-joined to the distinct subject IDs, which stay partitioned by subject.
    """
    licences = silver.registry.select(
        "subject_id",
        "licence_status",
        "is_active",
        col("event_date").alias("licence_date"),
    )
    join_inputs = [
        summarise_exams(silver.exams, policy),
        licences,
        summarise_classes(silver.classes),
    ]
    if is_materialized:
        join_inputs.insert(
            0, union_by_name(df.select("subject_id") for df in silver).distinct()
        )
    joined_df = reduce(
        lambda left, right: left.join(
            right, "subject_id", "left" if is_materialized else "full"
        ),
        join_inputs,
    )
    subjects = joined_df.fillna(False, ["exams_complete", "training_complete"])
    is_complete = col("exams_complete") & col("training_complete")
    is_active = fill_null("is_active", False)
    return subjects.withColumns(
        {
            "in_classes": isnotnull("last_class_date"),
            "in_exams": isnotnull("last_exam_date"),
            "in_registry": isnotnull("licence_date"),
            "process_complete": is_complete,
            "inconsistent": is_complete != is_active,
            "risk_tier": risk_tier(is_complete, is_active),
        }
    )


def apply_exam_and_registry_corrections(cleaned: Feeds) -> Feeds:
    """Apply corrections to exams and licences but not to classes, to avoid shuffling the largest feed.

    Corrections never change a class's subject, type or date, so the result is safe for any job that only
    needs to know who attended which type of class on which date.
    """
    return Feeds(
        cleaned.classes,
        current(cleaned.exams, EXAMS),
        current(cleaned.registry, REGISTRY),
    )


def assess_compliance_status(
    cleaned: Feeds, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Run a much cheaper `assess_compliance` that omits class counts and hours. Expects uncorrected rows."""
    assessed_df = assess_compliance(
        apply_exam_and_registry_corrections(cleaned), policy
    )
    return assessed_df.drop(
        "classes", "theory_classes", "practice_classes", "total_hours"
    )


def build_compliance_table(assessed_df: DataFrame, run: RunContext) -> DataFrame:
    """Build the published compliance table from assessed subjects that already have a `subject_key`."""
    enriched_df = assessed_df.withColumn(
        "days_since_update", days_since("licence_date", run)
    )
    return enriched_df.select(*COMPLIANCE_COLUMNS)
