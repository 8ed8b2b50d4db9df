"""Bronze layer: deduplicated, typed rows with a valid ID and lineage columns. Rejected rows are quarantined."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit, when

from permitlake.config import RunContext
from permitlake.feeds import FeedSpec
from permitlake.functions.parsing import parse_id, parse_integer
from permitlake.functions.text import row_hash
from permitlake.operators.dedup import (
    flag_possible_duplicates,
    keep_latest,
    mark_latest,
)
from permitlake.operators.frames import compute_and_filter_not_null

# Rejection reasons. Consumers of the quarantine table depend on these values.
INVALID_ID = "ID_ciudadano inválido o nulo"
EXACT_DUPLICATE = "Duplicado exacto – descartado"
MALFORMED_LINE = "Línea con más campos que la cabecera"


def with_lineage(raw_df: DataFrame, spec: FeedSpec, run: RunContext) -> DataFrame:
    """Add lineage columns: the feed name, the ingestion time and a hash of the raw fields."""
    return raw_df.withColumns(
        {
            "feed": lit(spec.name),
            "ingested_at": lit(run.run_time),
            "row_hash": row_hash(spec.fields),
        }
    )


def typed(raw_df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Parse the ID and hours as numbers and drop rows with an invalid ID. `raw_` columns keep the original strings."""
    columns = {"raw_subject_id": col("subject_id")}
    if "class_hours" in spec.fields:
        columns |= {
            "raw_class_hours": col("class_hours"),
            "class_hours": parse_integer("class_hours"),
        }
    return compute_and_filter_not_null(
        raw_df.withColumns(columns), "subject_id", parse_id("subject_id")
    )


def restore_raw_fields(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Restore the fields of typed or cleaned rows to their original source strings."""
    return df.withColumns(
        {
            name: col(f"raw_{name}")
            for name in spec.fields
            if f"raw_{name}" in df.columns
        }
    )


def deduplicate_raw_rows(raw_df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Deduplicate a row feed on all raw fields, keeping the most recently loaded row."""
    return keep_latest(raw_df, spec.fields, ["loaded_at", "row_seq"])


def bronze_rows(raw_df: DataFrame, spec: FeedSpec, run: RunContext) -> DataFrame:
    """Build the bronze table for a row feed. Rows with unparseable dates or hours are not rejected at this stage."""
    return typed(with_lineage(deduplicate_raw_rows(raw_df, spec), spec, run), spec)


def _error_reason(raw_df: DataFrame, is_duplicate: Column) -> Column:
    reason = when(isnull(parse_id("subject_id")), INVALID_ID).when(
        is_duplicate, EXACT_DUPLICATE
    )
    if "malformed_line" in raw_df.columns:
        return when(isnotnull("malformed_line"), MALFORMED_LINE).otherwise(reason)
    return reason


def find_rejected_rows(
    raw_df: DataFrame, spec: FeedSpec, run: RunContext, bronze_df: DataFrame
) -> DataFrame:
    """Return a row feed's raw rows that are missing from `bronze_df`, with lineage and an `error_reason` added."""
    rejected_df = raw_df.join(bronze_df.select("row_seq"), "row_seq", "left_anti")
    return with_lineage(rejected_df, spec, run).withColumn(
        "error_reason", _error_reason(raw_df, lit(True))
    )


def split_for_validation(
    raw_df: DataFrame, spec: FeedSpec
) -> tuple[DataFrame, DataFrame]:
    """Split a row feed into rows known to be valid and rows that need validation by `with_error_reason`."""
    flagged_df = flag_possible_duplicates(raw_df, "_may_be_copy", spec.fields)
    needs_validation = col("_may_be_copy") | isnull(parse_id("subject_id"))
    return flagged_df.filter(~needs_validation).drop("_may_be_copy"), flagged_df.filter(
        needs_validation
    ).drop("_may_be_copy")


def with_error_reason(
    raw_df: DataFrame,
    dedup_cols: Sequence[str],
    order: Sequence[str],
    skew_candidates: DataFrame | None = None,
) -> DataFrame:
    """Add an `error_reason` that is null for valid rows, so that bronze and the quarantine share one shuffle.

    Rows that match on `dedup_cols` are duplicates, and only the latest by `order` can be accepted.
    """
    flagged_df = mark_latest(raw_df, "_is_last", dedup_cols, order, skew_candidates)
    return flagged_df.withColumn(
        "error_reason", _error_reason(raw_df, ~col("_is_last"))
    ).drop("_is_last")


def get_accepted_rows(
    validated_df: DataFrame, spec: FeedSpec, run: RunContext
) -> DataFrame:
    return typed(
        with_lineage(
            validated_df.filter("error_reason IS NULL").drop(
                "error_reason", "malformed_line"
            ),
            spec,
            run,
        ),
        spec,
    )


def get_quarantined_rows(
    validated_df: DataFrame, spec: FeedSpec, run: RunContext
) -> DataFrame:
    return with_lineage(validated_df.filter("error_reason IS NOT NULL"), spec, run)


def count_validation_outcomes(
    validated_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count raw, valid and rejected rows, with a breakdown by error reason; `raw_rows = valid_rows + error_rows`."""
    reason = col("error_reason")
    return validated_df.groupBy(*group_cols).agg(
        count("*").alias("raw_rows"),
        count_if(isnull(reason)).alias("valid_rows"),
        count(reason).alias("error_rows"),
        count_if(reason == MALFORMED_LINE).alias("malformed_rows"),
        count_if(reason == INVALID_ID).alias("invalid_id_rows"),
        count_if(reason == EXACT_DUPLICATE).alias("duplicate_rows"),
    )
