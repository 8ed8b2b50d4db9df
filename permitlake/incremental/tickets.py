"""Track one ticket per distinct alert across runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, isnotnull, when

from permitlake.functions.dates import format_date
from permitlake.functions.numbers import fill_null
from permitlake.storage.batches import KeyedTable

_SCHEMA = "ticket_ref string, severity string, detail string, first_run int, last_run int, is_open boolean"


def build_ticket_ref() -> Column:
    """Build a stable ticket key for a finding.

    Subject-level findings (null `topic`) omit the date, so their key stays the same when the event date changes.
    """
    date_part = when(isnotnull("topic"), format_date("event_date"))
    return concat_ws("|", "alert_type", "subject_id", "topic", date_part)


class AlertTickets:
    """Tickets that open when an alert is raised, close when it clears and reopen if it recurs. They are never deleted."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.table = KeyedTable(spark, f"{root}/tickets", _SCHEMA, ["ticket_ref"])

    def record_run(self, run_no: int, findings_df: DataFrame) -> None:
        """Upsert tickets from a run's complete set of findings. Recording a run is idempotent."""
        raised_df = findings_df.select(
            build_ticket_ref().alias("ticket_ref"), "severity", "detail"
        ).alias("raised")
        stored_df = self.table.read(before=run_no).alias("stored")
        is_raised = isnotnull("raised.severity")
        tickets_df = raised_df.join(stored_df, "ticket_ref", "full").filter(
            is_raised | col("is_open")
        )
        self.table.merge(
            run_no,
            tickets_df.select(
                "ticket_ref",
                coalesce("raised.severity", "stored.severity").alias("severity"),
                coalesce("raised.detail", "stored.detail").alias("detail"),
                fill_null("first_run", run_no).alias("first_run"),
                when(is_raised, run_no).otherwise(col("last_run")).alias("last_run"),
                is_raised.alias("is_open"),
            ),
        )
