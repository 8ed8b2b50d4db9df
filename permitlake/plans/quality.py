"""Data quality checks: metrics, profiling, declarative rules, referential integrity and row count reconciliation."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
)

from permitlake.config import DEFAULT_POLICY, Policy
from permitlake.feeds import (
    CLASSES,
    EXAMS,
    FEEDS,
    REGISTRY,
    Feeds,
    FeedSpec,
    get_arrival_order_columns,
)
from permitlake.functions.dates import month_start, to_utc_date
from permitlake.functions.numbers import (
    fill_null,
    percentage,
    total,
    round_two_decimals,
)
from permitlake.functions.parsing import parse_date, parse_id, parse_integer, repair_id
from permitlake.functions.text import clean_category, is_not_blank, is_one_of
from permitlake.operators.frames import (
    compute_and_filter_not_null,
    create_literal_df,
    union_by_name,
)
from permitlake.operators.groups import ALL, NONE, group_including_empty
from permitlake.operators.joins import join_dimension
from permitlake.operators.profile import completeness, numeric_statistics
from permitlake.plans.bronze import restore_raw_fields, deduplicate_raw_rows
from permitlake.plans.silver import clean_raw, current, undated_rows

_COMMON_METRICS = ("rows", "subjects", "bad_dates")
_FEED_METRICS = {
    CLASSES: ("pct_practice", "mean_hours"),
    EXAMS: ("pct_passed", "invalid_types"),
    REGISTRY: ("pct_active",),
}
# Feeds that also get row counts per category, mapped to (metric name, grouping column).
BREAKDOWNS = {
    EXAMS: ("type_rows", "exam_type"),
    REGISTRY: ("status_rows", "licence_status"),
}

# (child table, parent table, join key)
FOREIGN_KEYS = (
    ("fact_classes", "dim_subject", "subject_key"),
    ("fact_classes", "dim_date", "date_key"),
    ("fact_classes", "dim_instructor", "instructor_key"),
    ("fact_exams", "dim_subject", "subject_key"),
    ("fact_exams", "dim_date", "date_key"),
    ("dim_registry", "dim_subject", "subject_key"),
    ("dim_registry", "dim_date", "date_key"),
    ("compliance_table", "dim_subject", "subject_key"),
    ("fraud_alerts", "dim_subject", "subject_id"),
)


def count_bad_dates(bronze: DataFrame, spec: FeedSpec) -> int:
    """Count bronze rows that silver drops for a bad date. Exact duplicates count once, even if still in bronze."""
    file_columns = [
        name for name in get_arrival_order_columns(bronze) if name == "file_id"
    ]
    return (
        undated_rows(restore_raw_fields(bronze, spec))
        .select(*spec.fields, *file_columns)
        .distinct()
        .count()
    )


def compute_silver_metrics(
    silver: DataFrame, spec: FeedSpec, bad_dates: int, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute one row of summary metrics for a silver table."""
    metric_exprs = {
        "rows": count("subject_id"),
        "subjects": count_distinct("subject_id"),
        "bad_dates": lit(bad_dates),
        "pct_practice": percentage(count_if("is_practice"), count("subject_id")),
        "mean_hours": round_two_decimals(avg("class_hours")),
        "pct_passed": percentage(count_if("passed"), count("subject_id")),
        "invalid_types": count("subject_id")
        - count_if(is_one_of("exam_type", policy.required_exams)),
        "pct_active": percentage(count_if("is_active"), count("subject_id")),
    }
    return silver.agg(
        lit(spec.name).alias("feed"),
        *(
            metric_exprs[name].alias(name)
            for name in (*_COMMON_METRICS, *_FEED_METRICS[spec])
        ),
    )


def compute_breakdown(silver: DataFrame, spec: FeedSpec) -> DataFrame:
    """Count rows per type or status. These are free text, so counts are returned as rows, not in a single record."""
    metric, column = BREAKDOWNS[spec]
    labelled = silver.filter(isnotnull(column)).select(
        lit(spec.name).alias("feed"),
        lit(metric).alias("metric"),
        col(column).alias("label"),
    )
    return labelled.groupBy("feed", "metric", "label").agg(
        count("*").alias("metric_value")
    )


def unpivot_metrics(metrics: DataFrame, breakdowns: DataFrame) -> DataFrame:
    """Combine metrics and breakdowns in long format: `feed`, `metric`, `label` and `metric_value`."""
    overall_metrics = (
        metrics.filter(col("feed") == spec.name)
        .withColumn("label", lit(ALL))
        .unpivot(
            ["feed", "label"],
            [*_COMMON_METRICS, *_FEED_METRICS[spec]],
            "metric",
            "metric_value",
        )
        for spec in FEEDS
    )
    return union_by_name([*overall_metrics, breakdowns]).select(
        "feed", "metric", "label", col("metric_value").cast("double")
    )


def find_exam_type_violations(
    exams: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count exams and subjects per unrecognised exam type. These rows are reported, not removed."""
    return (
        exams.filter(~is_one_of("exam_type", policy.required_exams))
        .groupBy(fill_null("exam_type", NONE).alias("exam_type"))
        .agg(count("*").alias("exams"), count_distinct("subject_id").alias("subjects"))
    )


def raw_profile(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Profile duplicate rows and nulls in a feed's text fields, before any cleaning."""
    return completeness(raw.select(*spec.fields)).select(
        lit(spec.name).alias("feed"), "*"
    )


def profile_table(table_name: str, stored_table: DataFrame) -> DataFrame:
    """Profile nulls, duplicates and exact statistics, one row per column. An empty table yields one 'ALL' row."""
    statistics = broadcast(numeric_statistics(stored_table))
    profile = (
        completeness(stored_table)
        .drop("mean_pct_null")
        .join(statistics, "column_name", "left")
    )
    if stored_table.isEmpty():
        placeholder_row = create_literal_df(
            stored_table.sparkSession,
            [(ALL, 0)],
            "column_name string, row_count bigint",
        )
        profile = union_by_name([profile.limit(0), placeholder_row])
    return profile.select(lit(table_name).alias("table_name"), "*")


def _rule_failure_conditions() -> dict[str, Column]:
    """Map each check kind to a condition that is true when `value` fails the check."""

    def fails_range_check(parsed: Column, min_col: str, max_col: str) -> Column:
        return isnotnull("value") & (
            isnull(parsed) | (parsed < col(min_col)) | (parsed > col(max_col))
        )

    is_allowed = fill_null(
        array_contains("allowed_values", clean_category("value")), False
    )
    return {
        "not_null": ~is_not_blank("value"),
        "valid_id": isnull(parse_id("value")),
        "one_of": isnotnull("value") & ~is_allowed,
        "number_between": fails_range_check(
            parse_integer("value"), "min_number", "max_number"
        ),
        "date_between": fails_range_check(parse_date("value"), "min_date", "max_date"),
    }


def check_rules(raw: Feeds, rules: DataFrame) -> DataFrame:
    """Evaluate a table of declarative rules against the raw feeds.

    Each feed is scanned once and reduced to value counts per field, so a rule is evaluated once per
    distinct value, not once per row. Rules with an unknown field or check kind are marked 'invalid'.
    """
    field_values = union_by_name(
        df.withColumn("feed", lit(spec.name)).unpivot(
            "feed", list(spec.fields), "field_name", "value"
        )
        for spec, df in raw.items()
    )
    known_fields = [(spec.name, name, None) for spec in FEEDS for name in spec.fields]
    grouped = group_including_empty(
        field_values.withColumn("cell", lit(1)),
        ["feed", "field_name", "value"],
        known_fields,
    )
    value_counts = grouped.agg(count("cell").alias("rows"))
    failure_conditions = _rule_failure_conditions()
    is_failure = coalesce(
        *(
            when(col("check_kind") == kind, cond)
            for kind, cond in failure_conditions.items()
        )
    )
    rule_stats = (
        value_counts.join(
            rules.filter(col("check_kind").isin(*failure_conditions)),
            ["feed", "field_name"],
        )
        .groupBy("rule_id")
        .agg(
            F.sum("rows").alias("checked_rows"),
            total(when(is_failure, col("rows"))).alias("failed_rows"),
        )
        .withColumn(
            "fail_share", fill_null(try_divide("failed_rows", "checked_rows"), 0.0)
        )
    )
    outcome = (
        when(isnull("fail_share"), "invalid")
        .when(col("fail_share") > fill_null("max_fail_share", 0.0), "failed")
        .otherwise("passed")
    )
    return rules.join(rule_stats, "rule_id", "left").select(
        *rule_stats.columns, outcome.alias("outcome")
    )


def check_referential_integrity(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report null keys, orphan rows, unreferenced parents and the maximum fan-out of each foreign key.

    A parent and all the tables that reference one of its columns are counted per key in one aggregation, so its
    keys are shuffled once. There is no join for a hot key to skew.
    """

    def count_rows_per_key(parent: str, column: str) -> DataFrame:
        children = [
            child for child, *target in FOREIGN_KEYS if target == [parent, column]
        ]
        sources = {
            "parents": tables[parent],
            **{child: tables[child] for child in children},
        }
        tagged_keys = union_by_name(
            df.selectExpr(f"{column} AS key", f"1 AS {source}")
            for source, df in sources.items()
        )
        counts = tagged_keys.groupBy("key").agg(
            *(count(source).alias(source) for source in sources)
        )
        child_counts = counts.unpivot(
            ["key", "parents"], children, "child_table", "children"
        )
        return child_counts.withColumn("parent_table", lit(parent))

    targets = dict.fromkeys((parent, column) for _, parent, column in FOREIGN_KEYS)
    key_counts = union_by_name(count_rows_per_key(*target) for target in targets)
    table_pairs = [(child, parent) for child, parent, _ in FOREIGN_KEYS]
    return group_including_empty(
        key_counts, ["child_table", "parent_table"], table_pairs
    ).agg(
        total("children").alias("child_rows"),
        total(expr("if(key IS NULL, children, 0)")).alias("null_keys"),
        total(expr("if(key IS NOT NULL AND parents = 0, children, 0)")).alias(
            "orphan_rows"
        ),
        total(expr("if(children = 0, parents, 0)")).alias("unused_parents"),
        F.max(expr("if(key IS NOT NULL, children, 0)")).alias("max_children"),
    )


def reconcile_layers(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Reconcile a feed's row counts from raw to silver, per load month.

    Dropped rows are derived by subtracting the counts of consecutive stages, which avoids a row-level join.
    """
    load_month = month_start(to_utc_date("loaded_at")).alias("load_month")
    has_id = isnotnull(parse_id("subject_id"))
    has_date = isnotnull(parse_date("event_date"))
    stage_flags = union_by_name(
        [
            raw.select(
                load_month, lit(True).alias("received"), has_id.alias("identified")
            ),
            deduplicate_raw_rows(raw, spec).select(
                load_month,
                has_id.alias("in_bronze"),
                (has_id & has_date).alias("dated"),
            ),
            current(clean_raw(raw, spec), spec).select(
                load_month, lit(True).alias("in_silver")
            ),
        ]
    )
    raw_count, valid_id_count, bronze_count, valid_date_count, silver_count = (
        count_if(name) for name in stage_flags.columns[1:]
    )
    return (
        stage_flags.groupBy("load_month")
        .agg(
            raw_count.alias("raw_rows"),
            (raw_count - valid_id_count).alias("invalid_id_rows"),
            (valid_id_count - bronze_count).alias("duplicate_rows"),
            (bronze_count - valid_date_count).alias("bad_date_rows"),
            (valid_date_count - silver_count).alias("superseded_rows"),
            silver_count.alias("silver_rows"),
        )
        .select(lit(spec.name).alias("feed"), "*")
    )


def recoverable_ids(raw: Feeds) -> DataFrame:
    """Find rows rejected only for id formatting, with the repaired id and whether it matches a known subject."""
    raw_ids = union_by_name(
        feed.select(
            lit(spec.name).alias("feed"),
            "row_seq",
            col("subject_id").alias("raw_subject_id"),
        )
        for spec, feed in raw.items()
    )
    known_ids = raw_ids.select(
        parse_id("raw_subject_id").alias("subject_id"), lit(True).alias("is_known")
    ).distinct()
    rejected = raw_ids.filter(isnull(parse_id("raw_subject_id")))
    repaired = compute_and_filter_not_null(
        rejected, "subject_id", repair_id("raw_subject_id")
    )
    return (
        join_dimension(repaired, known_ids, "subject_id")
        .select(*repaired.columns, "is_known")
        .fillna(False)
    )


def compute_feed_coverage(subjects: DataFrame) -> DataFrame:
    """Count total, inconsistent and critical subjects for each combination of feeds they appear in."""
    return subjects.groupBy("in_classes", "in_exams", "in_registry").agg(
        count("*").alias("subjects"),
        count_if("inconsistent").alias("inconsistent_subjects"),
        count_if(col("inconsistent") & col("is_active")).alias("critical_subjects"),
    )


def find_completion_changes(
    baseline: DataFrame, variant: DataFrame, prefix: str
) -> DataFrame:
    """Find subjects whose exam or training completion differs under another policy, with both verdicts."""
    verdict_columns = ("exams_complete", "training_complete", "risk_tier")
    prefixed_variant = variant.select(
        "subject_id", *(col(name).alias(f"{prefix}_{name}") for name in verdict_columns)
    )
    return (
        baseline.select("subject_id", *verdict_columns)
        .join(prefixed_variant, "subject_id")
        .filter(
            f"exams_complete != {prefix}_exams_complete OR training_complete != {prefix}_training_complete"
        )
    )
