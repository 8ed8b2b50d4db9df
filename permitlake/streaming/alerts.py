"""Streaming fraud rules that raise and withdraw alerts as new records arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from permitlake.feeds import CLASSES, EXAMS, REGISTRY
from permitlake.functions.numbers import total
from permitlake.incremental.classes import CLASS_SCHEMA
from permitlake.operators.changes import ADDED, REMOVED, diff_by_key
from permitlake.operators.frames import union_by_name
from permitlake.operators.joins import null_safe_join_condition
from permitlake.plans.alerts import (
    CONFLICTING_RESULTS,
    LICENCE_WITHOUT_EXAMS,
    describe_conflicting_results,
)
from permitlake.plans.silver import current, exam_conflicts
from permitlake.storage.batches import BatchLog, KeyedTable
from permitlake.streaming.job import AggregatingStreamJob, StreamJob
from permitlake.streaming.status import registry_update


class OpenAlerts:
    """Stores open alerts in `table` and logs 'opened', 'updated' and 'withdrawn' events in `events`."""

    def __init__(
        self, spark: SparkSession, root: str, schema: str, key: Sequence[str]
    ) -> None:
        self.table = KeyedTable(spark, f"{root}/open_alerts", schema, key)
        self.events = BatchLog(
            spark, f"{root}/alert_events", f"{schema}, event string, batch_no bigint"
        )

    def revise(
        self, batch_id: int, evaluated_df: DataFrame, flagged_df: DataFrame
    ) -> None:
        """Upsert the alerts in `flagged_df` and withdraw alerts for all other keys in `evaluated_df`."""
        key_cols = self.table.key
        open_df = self.table.read(before=batch_id, among=evaluated_df.select(*key_cols))
        value_cols = [name for name in open_df.columns if name not in key_cols]
        kind = col("change_kind")
        event = (
            when(kind == ADDED, "opened")
            .when(kind == REMOVED, "withdrawn")
            .otherwise("updated")
        )
        changes_df = diff_by_key(
            open_df, flagged_df.select(*open_df.columns), key_cols, value_cols
        )
        events_df = self.events.append(
            batch_id,
            changes_df.withColumn("alert", coalesce("new", "old")).select(
                *key_cols,
                "alert.*",
                event.alias("event"),
                lit(batch_id).alias("batch_no"),
            ),
        )
        self.table.merge(
            batch_id,
            events_df.filter("event != 'withdrawn'"),
            events_df.filter("event = 'withdrawn'"),
        )


class ConflictingResults(AggregatingStreamJob):
    """Appends a single alert when the same exam has both a passing and a failing result.

    The state store holds two flags per exam.
    """

    def __post_init__(self) -> None:
        schema = "subject_id bigint, exam_type string, event_date date, severity string, detail string"
        self.alerts = BatchLog(self.spark, f"{self.root}/alerts", schema)
        self._raised = KeyedTable(
            self.spark,
            f"{self.root}/raised",
            schema,
            ["event_date", "subject_id", "exam_type"],
        )

    def stream(self) -> DataFrame:
        conflicts_df = describe_conflicting_results(
            exam_conflicts(self.cleaned_stream(EXAMS))
        )
        return conflicts_df.withColumn("severity", lit(CONFLICTING_RESULTS.severity))

    def absorb(self, batch_id: int, batch_df: DataFrame) -> None:
        self.alerts.append(batch_id, self._raised.add_new(batch_id, batch_df))

    def read(self) -> DataFrame:
        return self.alerts.read()


class LicenceWithoutExams(AggregatingStreamJob):
    """Keeps an alert open while a person has an active licence but no exam records.

    The state store holds one registry update and one flag per person; a stream-stream join would retain every row.
    """

    def __post_init__(self) -> None:
        schema = "subject_id bigint, event_date date, severity string"
        self.alerts = OpenAlerts(self.spark, self.root, schema, ["subject_id"])

    def stream(self) -> DataFrame:
        updates_df = self.cleaned_stream(REGISTRY).select(
            "subject_id", registry_update().alias("licence")
        )
        exams_df = self.cleaned_stream(EXAMS).select(
            "subject_id", lit(True).alias("examined")
        )
        return (
            union_by_name([updates_df, exams_df])
            .groupBy("subject_id")
            .agg(F.max("licence").alias("licence"), F.max("examined").alias("examined"))
        )

    def absorb(self, batch_id: int, batch_df: DataFrame) -> None:
        flagged_df = batch_df.filter("licence.is_active AND examined IS NULL").select(
            "subject_id",
            "licence.event_date",
            lit(LICENCE_WITHOUT_EXAMS.severity).alias("severity"),
        )
        self.alerts.revise(batch_id, batch_df, flagged_df)

    def read(self) -> DataFrame:
        return self.alerts.table.read()


class InstructorOverload(StreamJob):
    """Maintains daily class totals per instructor and alerts on days that exceed the limit.

    A correction subtracts the class from the old instructor's daily totals and adds it to the new one's,
    so totals are updated incrementally from deltas and never recomputed.
    """

    _DAY = ("event_date", "instructor")
    _DAY_SCHEMA = (
        "instructor string, event_date date, classes bigint, total_hours bigint"
    )

    def __post_init__(self) -> None:
        schema = f"{CLASS_SCHEMA}, old_instructor string, old_hours int"
        key_cols = ["event_date", "subject_id", "class_type"]
        self._classes = KeyedTable(self.spark, f"{self.root}/classes", schema, key_cols)
        self.days = KeyedTable(
            self.spark, f"{self.root}/instructor_days", self._DAY_SCHEMA, self._DAY
        )
        self.alerts = OpenAlerts(self.spark, self.root, self._DAY_SCHEMA, self._DAY)

    def stream(self) -> DataFrame:
        return self.cleaned_stream(CLASSES).select(
            "row_seq", "loaded_at", *CLASSES.fields
        )

    def absorb(self, batch_id: int, batch_df: DataFrame) -> None:
        incoming_df = self.staging.write("classes", current(batch_df, CLASSES))
        stored_df = self._classes.read(
            before=batch_id,
            among=incoming_df.select("event_date", "subject_id").distinct(),
        )
        upserts_df = (
            incoming_df.alias("new")
            .join(
                stored_df.alias("old"),
                null_safe_join_condition("new", "old", CLASSES.grain),
                "left",
            )
            .filter(
                "old.row_seq IS NULL OR (new.loaded_at, new.row_seq) > (old.loaded_at, old.row_seq)"
            )
            .selectExpr(
                "new.*",
                "old.instructor AS old_instructor",
                "old.class_hours AS old_hours",
            )
        )
        totals_df = self.days.merge(
            batch_id,
            self._adjusted_days(batch_id, self._classes.merge(batch_id, upserts_df)),
        )
        self.alerts.revise(
            batch_id,
            totals_df,
            totals_df.filter(col("classes") > self.policy.max_daily_classes),
        )

    def _adjusted_days(self, batch_id: int, upserts_df: DataFrame) -> DataFrame:
        """Return updated totals for each instructor and date affected by the upserts."""
        additions_df = upserts_df.selectExpr(
            "instructor", "event_date", "1 AS classes", "class_hours AS total_hours"
        )
        retractions_df = upserts_df.selectExpr(
            "old_instructor", "event_date", "-1", "-bigint(old_hours)"
        )
        deltas_df = additions_df.union(retractions_df).filter(isnotnull("instructor"))
        return (
            self.days.read(
                before=batch_id, among=deltas_df.select(*self._DAY).distinct()
            )
            .unionByName(deltas_df)
            .groupBy(*self._DAY)
            .agg(
                total("classes").alias("classes"),
                total("total_hours").alias("total_hours"),
            )
        )

    def read(self) -> DataFrame:
        return self.alerts.table.read()
