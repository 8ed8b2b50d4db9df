"""Star schema: four dimensions and two fact tables, each with dense, deterministic surrogate keys."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    datediff,
    dayofmonth,
    desc,
    isnotnull,
    lit,
    month,
    quarter,
    struct,
    when,
    year,
)

from permitlake.config import RunContext
from permitlake.feeds import CLASSES, Feeds
from permitlake.functions.dates import is_weekend, month_start
from permitlake.functions.numbers import total
from permitlake.functions.parsing import LAST_YEAR
from permitlake.operators.frames import union_by_name
from permitlake.operators.ordering import POSITION, number_by_position, with_dense_keys

# Surrogate key column of each star schema table.
STAR_KEYS = {
    "dim_subject": "subject_key",
    "dim_date": "date_key",
    "dim_instructor": "instructor_key",
    "dim_registry": "registry_key",
    "fact_classes": "class_key",
    "fact_exams": "exam_key",
}


def subject_precedence() -> Column:
    """Return the leading sort key for subjects, derived from `in_classes`, `in_exams` and `licence_date`.

    Students sort first, then other examinees, then registry-only subjects by descending licence date.
    """
    age_days = datediff(lit(f"{LAST_YEAR}-12-31").cast("date"), "licence_date")
    return when(col("in_classes"), 0).when(col("in_exams"), 1).otherwise(age_days + 2)


def with_subject_keys(subjects: DataFrame) -> DataFrame:
    """Add `subject_key`. The input must contain all subjects and the columns required by `subject_precedence`."""
    return with_dense_keys(
        subjects, "subject_key", [subject_precedence(), "subject_id"]
    )


def dim_subject(silver: Feeds, run: RunContext) -> DataFrame:
    """Build the subject dimension from all silver tables, with audit columns for the run."""
    subject_records = union_by_name(
        [
            silver.classes.select("subject_id", lit(True).alias("in_classes")),
            silver.exams.select("subject_id", lit(True).alias("in_exams")),
            silver.registry.select(
                "subject_id", col("event_date").alias("licence_date")
            ),
        ]
    )
    subjects = subject_records.groupBy("subject_id").agg(
        *(
            F.max(name).alias(name)
            for name in ("in_classes", "in_exams", "licence_date")
        )
    )
    audit_columns = {"run_id": lit(run.run_id), "created_at": lit(run.run_time)}
    return (
        with_subject_keys(subjects)
        .select("subject_id", "subject_key")
        .withColumns(audit_columns)
    )


def dim_date(silver: Feeds) -> DataFrame:
    """Build the date dimension from the distinct event dates in the silver tables, with calendar attributes."""
    dates = union_by_name(df.select("event_date") for df in silver).distinct()
    return with_calendar(with_dense_keys(dates, "date_key", ["event_date"]))


def with_calendar(days: DataFrame) -> DataFrame:
    return days.withColumns(
        {
            "year_no": year("event_date"),
            "month_no": month("event_date"),
            "day_no": dayofmonth("event_date"),
            "quarter_no": quarter("event_date"),
            "month_name": date_format(month_start("event_date"), "MMMM"),
            "is_weekend": is_weekend("event_date"),
        }
    )


def dim_instructor(classes: DataFrame) -> DataFrame:
    """Build the instructor dimension from silver classes, assigning keys in order of first appearance."""
    # The stored silver position encodes the grain order as a single number, which can be aggregated without a sort.
    sort_key = col(POSITION) if POSITION in classes.columns else struct(*CLASSES.grain)
    first_classes = classes.groupBy("instructor").agg(
        F.min(sort_key).alias("first_class")
    )
    instructors = first_classes.filter(isnotnull("instructor"))
    return with_dense_keys(instructors, "instructor_key", ["first_class"]).drop(
        "first_class"
    )


def _with_subject_and_date_keys(
    df: DataFrame, subjects: DataFrame, dates: DataFrame
) -> DataFrame:
    """Look up both keys. Spark picks the subject join by size; the bounded date table is broadcast after any shuffle."""
    with_subject_key = df.join(
        subjects.select("subject_id", "subject_key"), "subject_id", "left"
    )
    return with_subject_key.join(
        broadcast(dates.select("event_date", "date_key")), "event_date", "left"
    )


def build_dim_registry(
    registry: DataFrame, subjects: DataFrame, dates: DataFrame
) -> DataFrame:
    """Build the registry dimension with each subject's current licence, assigning keys by descending update date."""
    attributes = ("licence_status", "is_active", "days_since_update")
    licences = registry.select("subject_id", "event_date", *attributes)
    keyed = with_dense_keys(
        licences, "registry_key", [desc("event_date"), "subject_id"]
    )
    return _with_subject_and_date_keys(keyed, subjects, dates).select(
        "registry_key", "subject_key", "date_key", *attributes
    )


def build_fact_classes(
    stored_classes: DataFrame,
    subjects: DataFrame,
    dates: DataFrame,
    instructors: DataFrame,
) -> DataFrame:
    """Build one fact row per stored silver class. `instructor_key` is null for classes without an instructor."""
    keys = ("class_key", "subject_key", "date_key", "instructor_key")
    # Shuffle data compresses better when columns that repeat per subject are adjacent to the row's trailing string data.
    payload_columns = (
        "class_type",
        "is_practice",
        "class_hours",
        "running_hours",
        "event_date",
        "class_key",
    )
    classes = number_by_position(stored_classes, "class_key").select(
        *payload_columns, "subject_id", "instructor"
    )
    # Instructor names can be long, so replace them with surrogate keys before shuffling by subject.
    with_instructor_key = classes.join(instructors, "instructor", "left")
    return _with_subject_and_date_keys(with_instructor_key, subjects, dates).select(
        *keys, "class_type", "class_hours", "is_practice", "running_hours", "event_date"
    )


def fact_exams(
    stored_exams: DataFrame, subjects: DataFrame, dates: DataFrame
) -> DataFrame:
    """Build one fact row per stored silver exam."""
    return _with_subject_and_date_keys(
        number_by_position(stored_exams, "exam_key"), subjects, dates
    ).select(
        "exam_key",
        "subject_key",
        "date_key",
        "exam_type",
        "passed",
        "running_passes",
        "event_date",
    )


def summarise_star(star: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count, surrogate key range and distinct subject, date and instructor counts."""
    distinct_count_keys = {
        "distinct_subjects": "subject_key",
        "distinct_days": "date_key",
        "distinct_instructors": "instructor_key",
    }
    return union_by_name(
        table.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            F.min(STAR_KEYS[name]).alias("min_key"),
            F.max(STAR_KEYS[name]).alias("max_key"),
            *(
                count_distinct(key).alias(label)
                for label, key in distinct_count_keys.items()
                if key in table.columns
            ),
        )
        for name, table in star.items()
    )


def aggregate_monthly_activity(star: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate classes, exams and the licence update per subject and month, joining on surrogate keys."""
    keys = ("subject_key", "date_key")
    events = union_by_name(
        [
            star["fact_classes"].select(*keys, "class_key", "class_hours"),
            star["fact_exams"].select(*keys, "exam_key", "passed"),
            star["dim_registry"].select(*keys, "registry_key"),
        ]
    )
    months = star["dim_date"].select(
        "date_key", month_start("event_date").alias("month_start")
    )
    activity = (
        events.join(broadcast(months), "date_key")
        .groupBy("subject_key", "month_start")
        .agg(
            count("class_key").alias("classes"),
            total("class_hours").alias("total_hours"),
            count("exam_key").alias("exams"),
            count_if("passed").alias("passed_exams"),
            count("registry_key").alias("updates"),
        )
    )
    subjects = star["dim_subject"].select("subject_key", "subject_id")
    licences = star["dim_registry"].select("subject_key", "licence_status")
    return (
        subjects.join(activity, "subject_key")
        .join(licences, "subject_key", "left")
        .withColumn("licence_status", when(col("updates") > 0, col("licence_status")))
        .drop("subject_key", "updates")
    )
