"""Silver layer: normalised, deduplicated rows with valid event dates.

There are three steps, and each job uses only those it needs:

1. `clean` applies row-level transformations, so it also runs on streams. It is sufficient for existence checks.
2. `current` deduplicates to the latest record per key, with one shuffle. Counts, results and statuses require it.
3. `build_silver_table` does both and adds running totals and the sort position, still with one shuffle.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    contains,
    datediff,
    isnotnull,
    isnull,
    lit,
    nullif,
    when,
)

from permitlake.config import DEFAULT_POLICY, Policy, RunContext
from permitlake.feeds import (
    CLASSES,
    EXAMS,
    REGISTRY,
    FeedSpec,
    get_arrival_order_columns,
)
from permitlake.functions.numbers import fill_null
from permitlake.functions.parsing import parse_date
from permitlake.functions.text import (
    clean_category,
    clean_name,
    fold_accents,
    is_not_blank,
    is_one_of,
    row_hash,
)
from permitlake.operators.dedup import keep_latest
from permitlake.operators.frames import (
    compute_and_filter_not_null,
    quoted,
    estimate_partition_count,
)
from permitlake.operators.ordering import with_sort_position
from permitlake.operators.running import (
    Deduplicator,
    find_skewed_keys,
    with_running_total,
)
from permitlake.plans.bronze import typed

# Columns of each silver table exposed to consumers. The stored tables also keep raw text and lineage.
PUBLISHED_COLUMNS = {
    CLASSES: ("row_seq", *CLASSES.fields, "is_practice", "running_hours"),
    EXAMS: ("row_seq", *EXAMS.fields, "passed", "running_passes"),
    REGISTRY: (
        "subject_id",
        "row_seq",
        "licence_status",
        "event_date",
        "is_active",
        "days_since_update",
    ),
}


def _normalised_fields(spec: FeedSpec, policy: Policy) -> dict[str, Column]:
    """Return the expressions that derive each normalised text field from its `raw_` column."""

    def normalise_type(name: str) -> Column:
        return (
            fold_accents(clean_category(name))
            if policy.fold_accents
            else clean_category(name)
        )

    if spec == CLASSES:
        return {
            "class_type": normalise_type("raw_class_type"),
            "instructor": clean_name("raw_instructor"),
        }
    if spec == EXAMS:
        return {
            "exam_type": normalise_type("raw_exam_type"),
            "exam_result": clean_category("raw_exam_result"),
        }
    return {"licence_status": clean_category("raw_licence_status")}


def _flags(spec: FeedSpec, policy: Policy) -> dict[str, Column]:
    if spec == CLASSES:
        return {
            "is_theory": fill_null(
                contains("class_type", lit(policy.theory_marker)), False
            ),
            "is_practice": is_one_of("class_type", policy.practice_types),
        }
    if spec == EXAMS:
        return {"passed": is_one_of("exam_result", policy.pass_results)}
    return {"is_active": is_one_of("licence_status", policy.active_statuses)}


def clean(
    bronze: DataFrame, spec: FeedSpec, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Drop rows without a parseable event date, normalise text fields and add non-null flags.

    The original text of each transformed field is preserved in a `raw_` column.
    """
    normalised = _normalised_fields(spec, policy)
    raw_columns = {f"raw_{name}": col(name) for name in (*normalised, "event_date")}
    valid_rows = compute_and_filter_not_null(
        bronze.withColumns(raw_columns), "event_date", parse_date("event_date")
    )
    return valid_rows.withColumns(normalised).withColumns(_flags(spec, policy))


def clean_raw(
    raw: DataFrame, spec: FeedSpec, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Clean raw rows directly, skipping the bronze shuffle because `current` drops exact duplicates anyway."""
    return clean(typed(raw, spec), spec, policy)


def undated_rows(bronze: DataFrame) -> DataFrame:
    """Return the rows that `clean` drops, with a `reason` column marking the date as 'missing' or 'unreadable'."""
    reason = when(is_not_blank("event_date"), "unreadable").otherwise("missing")
    return bronze.filter(isnull(parse_date("event_date"))).withColumn("reason", reason)


def make_deduplicator(cleaned: DataFrame) -> Deduplicator:
    """Return the deduplication function used by `current`, so a running total can apply it in its own shuffle."""
    return partial(
        keep_latest, order=["event_date", *get_arrival_order_columns(cleaned)]
    )


def current(cleaned: DataFrame, spec: FeedSpec) -> DataFrame:
    """Return the latest record per subject, type and date, or per subject for the registry."""
    return make_deduplicator(cleaned)(cleaned, spec.grain)


def with_running_hours(
    classes: DataFrame,
    skewed_keys: Sequence[int] = (),
    deduplicator: Deduplicator | None = None,
    num_partitions: int | None = None,
    recomputed: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add a running total of class hours per subject. The total is null where `class_hours` is null."""
    hours = col("class_hours")
    totals = with_running_total(
        classes,
        "running_hours",
        hours,
        CLASSES.grain,
        skewed_keys,
        deduplicator,
        num_partitions,
        recomputed,
    )
    return totals.withColumn(
        "running_hours", when(isnotnull("class_hours"), col("running_hours"))
    )


def with_running_passes(
    exams: DataFrame,
    skewed_keys: Sequence[int] = (),
    deduplicator: Deduplicator | None = None,
    num_partitions: int | None = None,
    recomputed: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add a running count of passed exams per subject."""
    passes = col("passed").cast("int")
    return with_running_total(
        exams,
        "running_passes",
        passes,
        EXAMS.grain,
        skewed_keys,
        deduplicator,
        num_partitions,
        recomputed,
    )


def days_since(date_column: str, run: RunContext) -> Column:
    """Return the number of days from `date_column` to the run date, negative for later dates."""
    return datediff(lit(run.run_day), date_column)


def _derived_text_columns(
    cleaned: DataFrame, spec: FeedSpec, policy: Policy
) -> dict[str, Column]:
    """Return expressions for wide non-grain columns that are cheaper to recompute from raw text than to shuffle."""
    derived = {
        name: expr
        for name, expr in _normalised_fields(spec, policy).items()
        if name not in spec.grain
    }
    if {"feed", "ingested_at", "row_hash"} <= set(cleaned.columns):
        derived["row_hash"] = row_hash([f"raw_{name}" for name in spec.fields])
    return derived


def build_silver_table(
    bronze: DataFrame, spec: FeedSpec, run: RunContext, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Build the silver table for one feed, ready to be written.

    Classes and exams are sorted by subject, date and type and include their sort position,
    so the fact tables can derive surrogate keys without sorting again. The partition count scales
    with the feed size to keep partitions from growing.
    """
    cleaned = clean(bronze, spec, policy)
    derived = _derived_text_columns(cleaned, spec, policy)
    # Compute flags after the shuffle, except `passed`, which the exam running total needs.
    flags = {} if spec == EXAMS else _flags(spec, policy)
    # Shuffle raw number and date strings only if non-canonical. This is lossless: null text implies a null value.
    parsed_fields = (
        name
        for name in ("subject_id", "event_date", "class_hours")
        if name in spec.fields
    )
    canonical = {f"raw_{name}": col(name).cast("string") for name in parsed_fields}
    non_canonical = {name: nullif(col(name), text) for name, text in canonical.items()}
    pruned = cleaned.drop(*derived, *flags).withColumns(non_canonical)
    if spec == REGISTRY:
        latest = current(pruned, spec).withColumn(
            "days_since_update", days_since("event_date", run)
        )
    else:
        with_totals = with_running_hours if spec == CLASSES else with_running_passes
        skewed_keys = find_skewed_keys(bronze, "subject_id")
        type_columns = {
            name: expr
            for name, expr in _normalised_fields(spec, policy).items()
            if name in spec.grain
        }
        latest = with_sort_position(
            with_totals(
                pruned,
                skewed_keys,
                make_deduplicator(pruned),
                estimate_partition_count(bronze),
                type_columns,
            )
        )
    restored = latest.withColumns(
        {name: coalesce(name, text) for name, text in canonical.items()}
    ).withColumns(derived)
    return restored.withColumns(flags).select(
        *map(quoted, dict.fromkeys([*cleaned.columns, *latest.columns]))
    )


def exam_conflicts(cleaned_exams: DataFrame) -> DataFrame:
    """Find each subject, exam type and date recorded as both passed and failed, which deduplication would hide."""
    return (
        cleaned_exams.groupBy(*EXAMS.grain)
        .agg((bool_or("passed") & ~bool_and("passed")).alias("conflicting"))
        .filter("conflicting AND exam_type IS NOT NULL")
        .drop("conflicting")
    )
