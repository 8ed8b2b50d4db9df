"""Apply a full snapshot of the exams feed as inserts, updates and deletes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, when

from permitlake.config import DEFAULT_POLICY, Policy
from permitlake.feeds import EXAMS
from permitlake.functions.text import row_hash
from permitlake.operators.changes import ADDED, REMOVED, diff_by_key
from permitlake.operators.frames import union_by_name
from permitlake.operators.joins import null_safe_anti_join
from permitlake.operators.running import find_skewed_keys
from permitlake.plans.bronze import typed
from permitlake.plans.silver import clean_raw, current, with_running_passes
from permitlake.storage.batches import KeyedTable
from permitlake.storage.scratch import materialize

_SCHEMA = """
    subject_id bigint, exam_type string, event_date date, exam_result string, passed boolean,
    running_passes bigint, merge_action string, row_hash string
"""


def fingerprinted_exams(
    raw_df: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the latest record for each exam in a snapshot, with the hash of its raw source row."""
    exams = current(
        clean_raw(raw_df.withColumn("row_hash", row_hash(EXAMS.fields)), EXAMS, policy),
        EXAMS,
    )
    return exams.select(*EXAMS.grain, "exam_result", "passed", "row_hash")


def diff_exams(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff two exam snapshots by key. Compares raw row hashes, so spelling-only edits count as changes."""
    return diff_by_key(old_df, new_df, EXAMS.grain, ["row_hash"])


class ExamReload:
    """Maintains the silver exams table. `merge_action` records each row's last change, or 'kept' for initial rows."""

    def __init__(
        self, spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY
    ) -> None:
        self.policy = policy
        self.table = KeyedTable(spark, f"{root}/exams", _SCHEMA, EXAMS.grain)

    def initialise(self, raw_df: DataFrame) -> None:
        """Load the initial snapshot. No-op if the table is already initialised."""
        skewed_keys = find_skewed_keys(typed(raw_df, EXAMS), "subject_id")
        exams = with_running_passes(
            fingerprinted_exams(raw_df, self.policy), skewed_keys
        )
        self.table.merge(0, exams.withColumn("merge_action", lit("kept")))

    def reload(self, raw_df: DataFrame) -> None:
        """Sync the table to a full snapshot, writing only changed rows. Idempotent for a given snapshot."""
        changes = materialize(
            diff_exams(
                self.table.read(), fingerprinted_exams(raw_df, self.policy)
            ).drop("old")
        )
        action = when(col("change_kind") == ADDED, "inserted").otherwise("updated")
        incoming = changes.filter(isnotnull("new")).select(
            *EXAMS.grain, "new.*", action.alias("merge_action")
        )
        affected = self.table.read(among=changes.select("subject_id").distinct())
        unchanged = null_safe_anti_join(
            affected, changes, EXAMS.grain
        ).withColumnRenamed("running_passes", "stored_passes")
        skewed_keys = find_skewed_keys(
            union_by_name([affected, incoming]), "subject_id"
        )
        recomputed = with_running_passes(
            union_by_name([unchanged, incoming]), skewed_keys
        )
        self.table.merge(
            self.table.next_batch(),
            upserts=recomputed.filter("NOT (running_passes <=> stored_passes)"),
            deletes=changes.filter(col("change_kind") == REMOVED),
        )
