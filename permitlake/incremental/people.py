"""Incrementally maintained subject-level tables: surrogate keys, licence history and compliance status."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from permitlake.config import DEFAULT_POLICY, Policy
from permitlake.feeds import FEEDS, REGISTRY, Feeds
from permitlake.functions.numbers import fill_null
from permitlake.incremental.dimensions import AppendOnlyDimension
from permitlake.incremental.loads import IncrementalJob
from permitlake.operators.changes import diff_by_key
from permitlake.operators.dedup import keep_latest
from permitlake.operators.frames import union_by_name
from permitlake.plans.compliance import assess_compliance_status
from permitlake.plans.history import get_latest_daily_updates, build_licence_history
from permitlake.plans.silver import clean_raw
from permitlake.storage.batches import KeyedTable

_ARRIVAL_ORDER_COLUMNS = ("loaded_at", "row_seq")


class StableSubjectKeys(IncrementalJob):
    """Maintains an append-only subject dimension. New subjects get sequential surrogate keys in `subject_id` order."""

    def __init__(
        self, spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY
    ) -> None:
        super().__init__(spark, root, policy)
        self._subjects = AppendOnlyDimension(
            spark, f"{root}/dim_subject", "subject_id bigint, subject_key bigint"
        )
        self.table = self._subjects.table

    def merge(self, batch_id: int, *raw_dfs: DataFrame) -> None:
        cleaned = Feeds(*raw_dfs).map(clean_raw, self.policy)
        self._subjects.extend(
            batch_id, union_by_name(df.select("subject_id") for df in cleaned)
        )


class LicenceHistory(IncrementalJob):
    """Maintains the SCD Type 2 licence history.

    Daily updates are also stored: a late-arriving update can split a version at a date no longer in the history.
    """

    _UPDATES = "subject_id bigint, event_date date, loaded_at timestamp, row_seq bigint, licence_status string"
    _VERSIONS = """
        subject_id bigint, valid_from date, valid_to date, licence_status string, is_current boolean,
        changed_in_batch int
    """

    def __init__(
        self, spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY
    ) -> None:
        super().__init__(spark, root, policy)
        self._updates = KeyedTable(
            spark,
            f"{root}/updates",
            self._UPDATES,
            ["subject_id", "event_date"],
            _ARRIVAL_ORDER_COLUMNS,
        )
        self.table = KeyedTable(
            spark, f"{root}/history", self._VERSIONS, ["subject_id", "valid_from"]
        )

    def merge(self, batch_id: int, raw_df: DataFrame) -> None:
        incoming = self._updates.merge(
            batch_id, get_latest_daily_updates(clean_raw(raw_df, REGISTRY, self.policy))
        )
        affected_ids = incoming.select("subject_id").distinct()
        versions = build_licence_history(
            self._updates.read(before=batch_id + 1, among=affected_ids)
        )
        changes = diff_by_key(
            self.table.read(before=batch_id, among=affected_ids),
            versions.withColumn("changed_in_batch", lit(batch_id)),
            self.table.key,
            ["valid_to", "licence_status"],
        )
        self.table.apply(batch_id, changes)


_EVIDENCE_COLUMNS = {
    "feed": "string",
    "subject_id": "bigint",
    "event_date": "date",
    "loaded_at": "timestamp",
    "row_seq": "bigint",
    "class_type": "string",
    "class_hours": "int",
    "is_theory": "boolean",
    "is_practice": "boolean",
    "exam_type": "string",
    "passed": "boolean",
    "licence_status": "string",
    "is_active": "boolean",
}


def evidence(raw_feeds: Feeds, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Clean and union all feeds, selecting the columns used to assess compliance. Supports streaming DataFrames."""
    cleaned = raw_feeds.map(clean_raw, policy)
    labelled = (df.withColumn("feed", lit(spec.name)) for spec, df in cleaned.items())
    return union_by_name(labelled).select(*_EVIDENCE_COLUMNS)


class ComplianceRefresh(IncrementalJob):
    """Maintains compliance status per subject. Each batch reassesses affected subjects from their full history."""

    _VERDICTS = """
        subject_id bigint, exams_complete boolean, training_complete boolean, is_active boolean,
        inconsistent boolean, risk_tier string, refreshed_in_batch int, tier_changes int
    """

    def __init__(
        self, spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY
    ) -> None:
        super().__init__(spark, root, policy)
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in _EVIDENCE_COLUMNS.items()
        )
        grain = ["subject_id", "event_date", "feed", "class_type", "exam_type"]
        self.evidence = KeyedTable(
            spark, f"{root}/evidence", schema, grain, _ARRIVAL_ORDER_COLUMNS
        )
        self.table = KeyedTable(
            spark, f"{root}/compliance", self._VERDICTS, ["subject_id"]
        )

    def merge(self, batch_id: int, *raw_dfs: DataFrame) -> None:
        self.merge_evidence(batch_id, evidence(Feeds(*raw_dfs), self.policy))

    def merge_evidence(self, batch_id: int, new_evidence: DataFrame) -> None:
        """Merge a batch of rows already transformed by `evidence`."""
        incoming = self.evidence.merge(
            batch_id,
            keep_latest(new_evidence, self.evidence.key, _ARRIVAL_ORDER_COLUMNS),
        )
        affected_ids = incoming.select("subject_id").distinct()
        history = self.evidence.read(before=batch_id + 1, among=affected_ids)
        statuses = assess_compliance_status(
            Feeds(*(history.filter(col("feed") == spec.name) for spec in FEEDS)),
            self.policy,
        )
        previous = self.table.read(before=batch_id, among=affected_ids).select(
            "subject_id", "tier_changes", col("risk_tier").alias("previous_tier")
        )
        tier_changes = col("tier_changes") + (
            col("risk_tier") != col("previous_tier")
        ).cast("int")
        audit_cols = {
            "refreshed_in_batch": lit(batch_id),
            "tier_changes": fill_null(tier_changes, 0),
        }
        self.table.merge(
            batch_id,
            statuses.join(previous, "subject_id", "left").withColumns(audit_cols),
        )
