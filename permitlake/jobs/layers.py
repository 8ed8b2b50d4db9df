"""Jobs that build the silver layer from bronze and the gold layer from silver."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from permitlake.config import DEFAULT_POLICY, Policy, RunContext
from permitlake.feeds import EXAMS, FeedSpec
from permitlake.operators.joins import prefilter_by_keys
from permitlake.plans import quality, star
from permitlake.plans.silver import clean, exam_conflicts, build_silver_table
from permitlake.session import run_concurrently
from permitlake.storage.scratch import materialize
from permitlake.storage.warehouse import Warehouse

METRICS_LOG = "logs/metrics"
METRICS_SCHEMA = """
    run_key string, evaluated_at timestamp, feed string, rows bigint, subjects bigint, bad_dates bigint,
    pct_practice double, mean_hours double, pct_passed double, invalid_types bigint, pct_active double
"""
BREAKDOWN_LOG = "logs/metric_breakdowns"
BREAKDOWN_SCHEMA = """
    run_key string, evaluated_at timestamp, feed string, metric string, label string, metric_value bigint
"""
EXAM_CONFLICTS = "silver/exam_conflicts"


def store_silver(
    warehouse: Warehouse,
    bronze: DataFrame,
    spec: FeedSpec,
    run: RunContext,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Overwrite one feed's silver table and return the stored result."""
    return warehouse.write(
        f"silver/{spec.name}", build_silver_table(bronze, spec, run, policy)
    )


def store_exam_conflicts(
    warehouse: Warehouse, bronze_exams_df: DataFrame, policy: Policy = DEFAULT_POLICY
) -> None:
    """Write the conflicting exam results that silver resolves to a separate table for the fraud rules.

    Every conflict includes a failed result, so most exams with only passing results are filtered out before grouping.
    """
    exams_df = clean(bronze_exams_df, EXAMS, policy)
    failed_keys_df = materialize(exams_df.filter("NOT passed").select(*EXAMS.grain))
    warehouse.write(
        EXAM_CONFLICTS,
        exam_conflicts(
            prefilter_by_keys(exams_df, failed_keys_df, failed_keys_df.count())
        ),
    )


def refine_feed(
    warehouse: Warehouse,
    bronze: DataFrame,
    spec: FeedSpec,
    run: RunContext,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Run `store_silver`, log the feed's quality metrics and, for exams, report unknown exam types."""
    silver_df, bad_date_count = run_concurrently(
        warehouse.spark,
        partial(store_silver, warehouse, bronze, spec, run, policy),
        partial(quality.count_bad_dates, bronze, spec),
    )
    audit_columns = {"run_key": lit(run.run_key), "evaluated_at": lit(run.run_time)}

    def write_log(log_name: str, records_df: DataFrame) -> None:
        warehouse.append_log(
            log_name,
            f"{run.run_key}-{spec.name}",
            records_df.withColumns(audit_columns),
        )

    report_tasks = [
        partial(
            write_log,
            METRICS_LOG,
            quality.compute_silver_metrics(silver_df, spec, bad_date_count, policy),
        )
    ]
    if spec in quality.BREAKDOWNS:
        report_tasks.append(
            partial(
                write_log, BREAKDOWN_LOG, quality.compute_breakdown(silver_df, spec)
            )
        )
    if spec == EXAMS:
        violations_df = quality.find_exam_type_violations(silver_df, policy)
        report_tasks.append(
            partial(warehouse.write_json, "reports/unknown_exam_types", violations_df)
        )
    run_concurrently(warehouse.spark, *report_tasks)
    return silver_df


def build_silver(
    warehouse: Warehouse, run: RunContext, policy: Policy = DEFAULT_POLICY
) -> None:
    """Rebuild silver from stored bronze."""
    bronze = warehouse.read_layer("bronze")
    run_concurrently(
        warehouse.spark,
        *(
            partial(refine_feed, warehouse, df, spec, run, policy)
            for spec, df in bronze.items()
        ),
        partial(store_exam_conflicts, warehouse, bronze.exams, policy),
    )


def read_metrics(warehouse: Warehouse, run: RunContext) -> DataFrame:
    """Return the metrics logged by a run, in long format."""
    run_filter = col("run_key") == run.run_key
    return quality.unpivot_metrics(
        warehouse.read_log(METRICS_LOG, METRICS_SCHEMA).filter(run_filter),
        warehouse.read_log(BREAKDOWN_LOG, BREAKDOWN_SCHEMA).filter(run_filter),
    )


def build_dimensions(warehouse: Warehouse, run: RunContext) -> None:
    """Rebuild the subject, date and instructor dimensions from stored silver."""
    silver = warehouse.read_layer("silver")
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.write("gold/dim_subject", star.dim_subject(silver, run)),
        lambda: warehouse.write("gold/dim_date", star.dim_date(silver)),
        lambda: warehouse.write(
            "gold/dim_instructor", star.dim_instructor(silver.classes)
        ),
    )


def build_facts(warehouse: Warehouse) -> None:
    """Rebuild both fact tables and the licence dimension, which reference the tables from `build_dimensions`."""
    silver = warehouse.read_layer("silver")
    subjects_df, dates_df, instructors_df = read_gold(
        warehouse, ["dim_subject", "dim_date", "dim_instructor"]
    ).values()
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.write(
            "gold/fact_classes",
            star.build_fact_classes(
                silver.classes, subjects_df, dates_df, instructors_df
            ),
        ),
        lambda: warehouse.write(
            "gold/fact_exams", star.fact_exams(silver.exams, subjects_df, dates_df)
        ),
        lambda: warehouse.write(
            "gold/dim_registry",
            star.build_dim_registry(silver.registry, subjects_df, dates_df),
        ),
    )


def build_gold(warehouse: Warehouse, run: RunContext) -> None:
    """Rebuild the six star schema tables from stored silver."""
    build_dimensions(warehouse, run)
    build_facts(warehouse)


def rebuild_from_bronze(
    warehouse: Warehouse, run: RunContext, policy: Policy = DEFAULT_POLICY
) -> None:
    """Rebuild silver and gold without re-ingesting the sources, e.g. after a policy change. Bronze is not modified."""
    build_silver(warehouse, run, policy)
    build_gold(warehouse, run)


def read_gold(
    warehouse: Warehouse, names: Iterable[str] = star.STAR_KEYS
) -> dict[str, DataFrame]:
    """Return gold tables keyed by name, defaulting to the six star schema tables."""
    return {name: warehouse.read(f"gold/{name}") for name in names}
