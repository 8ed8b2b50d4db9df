"""Incremental star schema load with stable surrogate keys."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit

from permitlake.config import DEFAULT_POLICY, Policy
from permitlake.feeds import CLASSES, EXAMS, REGISTRY, Feeds, FeedSpec
from permitlake.incremental.dimensions import AppendOnlyDimension
from permitlake.incremental.loads import IncrementalJob
from permitlake.operators.frames import union_by_name
from permitlake.operators.joins import join_dimension
from permitlake.operators.running import Deduplicator, find_skewed_keys
from permitlake.plans.silver import (
    clean_raw,
    make_deduplicator,
    current,
    with_running_hours,
    with_running_passes,
)
from permitlake.plans.star import with_calendar
from permitlake.session import run_concurrently
from permitlake.storage.batches import KeyedTable

_CALENDAR_SCHEMA = "year_no int, month_no int, day_no int, quarter_no int, month_name string, is_weekend boolean"
_EVENT_SCHEMA = "subject_key bigint, date_key bigint, event_date date, loaded_at timestamp, row_seq bigint, load_no int"
_CLASS_FACT_SCHEMA = "instructor_key bigint, class_type string, class_hours int, is_practice boolean, running_hours bigint"
_EXAM_FACT_SCHEMA = "exam_type string, passed boolean, running_passes bigint"


class StarLoad(IncrementalJob):
    """Incrementally load three append-only dimensions, both fact tables and the licence dimension.

    Each batch appends its new subjects, dates and instructors, then recomputes fact rows for affected subjects only.
    Rows are upserted if they are new, corrected or have a changed running total. `load_no` is the ingesting batch.
    """

    def __init__(
        self, spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY
    ) -> None:
        super().__init__(spark, root, policy)
        self.subjects = AppendOnlyDimension(
            spark, f"{root}/dim_subject", "subject_id bigint, subject_key bigint"
        )
        self.dates = AppendOnlyDimension(
            spark,
            f"{root}/dim_date",
            f"event_date date, date_key bigint, {_CALENDAR_SCHEMA}",
            with_calendar,
        )
        self.instructors = AppendOnlyDimension(
            spark, f"{root}/dim_instructor", "instructor string, instructor_key bigint"
        )
        self.classes, self.exams = (
            KeyedTable(
                spark,
                f"{root}/fact_{spec.name}",
                f"{_EVENT_SCHEMA}, {fact_schema}",
                ["subject_key", *spec.grain[1:]],
            )
            for spec, fact_schema in (
                (CLASSES, _CLASS_FACT_SCHEMA),
                (EXAMS, _EXAM_FACT_SCHEMA),
            )
        )
        self.licences = KeyedTable(
            spark,
            f"{root}/dim_registry",
            f"{_EVENT_SCHEMA}, licence_status string, is_active boolean",
            ["subject_key"],
            newest_by=["event_date", "loaded_at", "row_seq"],
        )

    def merge(self, batch_id: int, *raw_dfs: DataFrame) -> None:
        spark = self._staging.spark
        staged_feeds = Feeds(
            *run_concurrently(
                spark,
                *(partial(self._stage, *feed) for feed in Feeds(*raw_dfs).items()),
            )
        )
        subjects_df, dates_df, instructors_df = run_concurrently(
            spark,
            partial(
                self.subjects.extend,
                batch_id,
                union_by_name(df.select("subject_id") for df in staged_feeds),
            ),
            partial(
                self.dates.extend,
                batch_id,
                union_by_name(df.select("event_date") for df in staged_feeds),
            ),
            partial(self.instructors.extend, batch_id, staged_feeds.classes),
        )

        def with_surrogate_keys(df: DataFrame) -> DataFrame:
            dated_df = df.join(broadcast(dates_df), "event_date").withColumn(
                "load_no", lit(batch_id)
            )
            return join_dimension(dated_df, subjects_df, "subject_id").drop(
                "subject_id"
            )

        classes_df = with_surrogate_keys(
            join_dimension(staged_feeds.classes, instructors_df, "instructor").drop(
                "instructor"
            )
        )
        run_concurrently(
            spark,
            partial(
                self._revise,
                batch_id,
                self.classes,
                classes_df,
                CLASSES,
                with_running_hours,
            ),
            partial(
                self._revise,
                batch_id,
                self.exams,
                with_surrogate_keys(staged_feeds.exams),
                EXAMS,
                with_running_passes,
            ),
            partial(
                self.licences.merge,
                batch_id,
                with_surrogate_keys(staged_feeds.registry),
            ),
        )

    def _stage(self, spec: FeedSpec, raw_df: DataFrame) -> DataFrame:
        current_df = current(
            clean_raw(
                raw_df.select("row_seq", "loaded_at", *spec.fields), spec, self.policy
            ),
            spec,
        )
        return self._staging.write(
            spec.name, current_df.drop(*(f"raw_{name}" for name in spec.fields))
        )

    def _revise(
        self,
        batch_id: int,
        fact_table: KeyedTable,
        incoming_df: DataFrame,
        spec: FeedSpec,
        with_totals: Callable[[DataFrame, Sequence[int], Deduplicator], DataFrame],
    ) -> None:
        """Upsert a batch into a fact table, recomputing running totals for the affected subjects.

        The running total must be the table's last column. `subject_key` is aliased to `subject_id` to compute it.
        """
        # Materialize both inputs because they are join results that are read several times.
        incoming_df = self._staging.write(f"keyed_{spec.name}", incoming_df)
        affected_df = fact_table.read(
            before=batch_id, among=incoming_df.select("subject_key").distinct()
        )
        existing_df = self._staging.write(f"affected_{spec.name}", affected_df)
        total_col = existing_df.columns[-1]
        combined_df = union_by_name(
            [
                existing_df.withColumnRenamed(total_col, "stored_total"),
                incoming_df.select(*existing_df.columns[:-1]),
            ]
        )
        events_df = combined_df.withColumnRenamed("subject_key", "subject_id")
        recomputed_df = with_totals(
            events_df,
            find_skewed_keys(events_df, "subject_id"),
            make_deduplicator(events_df),
        )
        changed_df = recomputed_df.filter(
            f"load_no = {batch_id} OR NOT ({total_col} <=> stored_total)"
        )
        fact_table.merge(
            batch_id, changed_df.withColumnRenamed("subject_id", "subject_key")
        )

    def events(self) -> DataFrame:
        """Return all fact and licence rows, tagged by `feed` and joined to their subject, date and instructor."""
        dfs_by_feed = {
            CLASSES: self.classes.read().withColumnRenamed(
                "running_hours", "running_total"
            ),
            EXAMS: self.exams.read().withColumnRenamed(
                "running_passes", "running_total"
            ),
            REGISTRY: self.licences.read(),
        }
        events_df = union_by_name(
            df.withColumn("feed", lit(spec.name)) for spec, df in dfs_by_feed.items()
        ).drop("event_date")
        dated_df = events_df.join(broadcast(self.dates.keys()), "date_key", "left")
        return join_dimension(
            join_dimension(dated_df, self.subjects.keys(), "subject_key"),
            self.instructors.keys(),
            "instructor_key",
        )
