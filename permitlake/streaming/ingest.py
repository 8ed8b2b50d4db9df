"""Streaming ingestion of CSV files and raw rows, and monitoring of incoming feeds."""

from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    isnull,
    lit,
    min_by,
    sha2,
    struct,
    to_json,
    unhex,
)

from permitlake.config import RunContext
from permitlake.feeds import CLASSES, FEEDS, FeedSpec
from permitlake.functions.dates import to_utc_date
from permitlake.functions.numbers import fill_null
from permitlake.functions.parsing import parse_date, parse_id
from permitlake.jobs.ingest import stage_scan, staged_files, store_scan
from permitlake.operators.dedup import flag_possible_duplicates
from permitlake.operators.frames import create_literal_df, union_by_name
from permitlake.operators.joins import flag_possible_matches, null_safe_anti_join
from permitlake.plans.bronze import (
    bronze_rows,
    deduplicate_raw_rows,
    find_rejected_rows,
    with_lineage,
    typed,
)
from permitlake.session import run_concurrently
from permitlake.sources.csv_lines import scan_lines
from permitlake.sources.deliveries import STANDARD_LAYOUT, DeliveryFolder, Layout
from permitlake.storage.batches import BatchLog, KeyedTable
from permitlake.streaming.job import AggregatingStreamJob, StreamJob

LATE_AFTER_DAYS = 7
# Deduplication key date for rows with a missing or unparseable date; later than any date that parses.
_MISSING_DATE_SENTINEL = date(9999, 1, 1)


@dataclass
class FileIngest(StreamJob):
    """Ingests incoming CSV files into `bronze/<feed>` and `quarantine/<feed>`, deduplicated by content hash.

    `deliveries` logs every file, `audit` logs each distinct file per feed, and `refused` logs the distinct
    files with an invalid header or feed, along with their paths.
    """

    layout: Layout = STANDARD_LAYOUT

    _CONTENT = ("feed", "file_hash")
    _FILE = "file_id bigint, feed string, file_name string, file_path string, received_at timestamp, file_hash string"
    _COUNTS = """
        raw_rows bigint, valid_rows bigint, error_rows bigint,
        malformed_rows bigint, invalid_id_rows bigint, duplicate_rows bigint
    """

    def __post_init__(self) -> None:
        self.folder = DeliveryFolder(self.spark, self.landing, self.layout)
        self.deliveries = BatchLog(
            self.spark,
            f"{self.root}/deliveries",
            f"{self._FILE}, is_redelivery boolean",
        )
        self.audit = BatchLog(
            self.spark,
            f"{self.root}/audit",
            f"{self._FILE}, accepted boolean, {self._COUNTS}",
        )
        self.refused = BatchLog(
            self.spark,
            f"{self.root}/refused",
            f"{self._FILE}, missing_columns array<string>",
        )
        contents_schema = "file_hash string, feed string, file_path string"
        self._contents = KeyedTable(
            self.spark, f"{self.root}/contents", contents_schema, ["file_hash", "feed"]
        )

    def stream(self) -> DataFrame:
        return self.folder.watch(self.max_files_per_batch)

    def absorb(self, batch_id: int, batch_df: DataFrame) -> None:
        listed_files = self.folder.landed(self.checkpoint, batch_id)
        files_df = self.staging.write("files", batch_df)
        empty_df = self.staging.write(
            "empty_files",
            self.folder.empty_files(listed_files, files_df.select("file_path")),
        )
        incoming_df = files_df.unionByName(empty_df)
        earliest_path = min_by(
            "file_path", struct("received_at", "file_id", "file_path")
        ).alias("file_path")
        first_seen_df = self._contents.add_new(
            batch_id, incoming_df.groupBy(*self._CONTENT).agg(earliest_path)
        )
        flagged_df = incoming_df.join(
            first_seen_df.selectExpr("file_path", "false AS is_redelivery"),
            "file_path",
            "left",
        )
        new_files_df = incoming_df.join(first_seen_df, "file_path", "left_semi")

        def append_to_table(name: str, df: DataFrame) -> None:
            BatchLog(self.spark, f"{self.root}/{name}", df.schema).append(batch_id, df)

        staged_scan = stage_scan(
            scan_lines(self.folder, listed_files, new_files_df, self.staging),
            self.staging,
        )
        run_concurrently(
            self.spark,
            lambda: self.deliveries.append(
                batch_id, flagged_df.fillna(True, ["is_redelivery"])
            ),
            lambda: self.refused.append(
                batch_id, staged_files(staged_scan).filter("NOT accepted")
            ),
            lambda: self.audit.append(
                batch_id,
                store_scan(staged_scan, RunContext(datetime.now(UTC)), append_to_table),
            ),
        )

    def read(self) -> DataFrame:
        """Return the delivery count and stored row counts per feed and file hash."""
        counts_df = (
            self.deliveries.read()
            .groupBy(*self._CONTENT)
            .agg(count("*").alias("deliveries"))
        )
        row_counts = (
            fill_null(name, 0).alias(name) for name in ("valid_rows", "error_rows")
        )
        return counts_df.join(self.audit.read(), list(self._CONTENT)).select(
            *counts_df.columns, "accepted", *row_counts
        )


@dataclass
class BronzeIngest(StreamJob):
    """Appends each distinct valid row of one feed to `bronze`, and every other row to `quarantine`.

    Rows are deduplicated against a table of SHA-256 digests, partitioned by event month. This catches
    duplicates however late they arrive, without keeping a second copy of the feed in the state store.
    """

    spec: FeedSpec = CLASSES

    def __post_init__(self) -> None:
        spec = self.spec
        run = RunContext(datetime.now(UTC))
        empty_df = create_literal_df(self.spark, [], spec.raw_schema)
        valid_df = bronze_rows(empty_df, spec, run)
        rejected_df = find_rejected_rows(empty_df, spec, run, empty_df)
        self.bronze = BatchLog(
            self.spark, f"{self.root}/bronze/{spec.name}", valid_df.schema
        )
        self.quarantine = BatchLog(
            self.spark, f"{self.root}/quarantine/{spec.name}", rejected_df.schema
        )
        seen_schema = "event_day date, digest binary, row_seq bigint"
        self._seen = KeyedTable(
            self.spark,
            f"{self.root}/seen/{spec.name}",
            seen_schema,
            ["event_day", "digest"],
        )

    def stream(self) -> DataFrame:
        return self.raw_stream(self.spec)

    def absorb(self, batch_id: int, batch_df: DataFrame) -> None:
        spec = self.spec
        run = RunContext(datetime.now(UTC))
        maybe_dup = col("_doubtful")
        checked_df = flag_possible_duplicates(
            batch_df, "_doubtful", spec.fields, partial(self.staging.write, "hashes")
        )
        deduped_df = checked_df.filter(~maybe_dup).unionByName(
            deduplicate_raw_rows(checked_df.filter(maybe_dup), spec)
        )
        # Duplicates share an event date, so only the month partitions present in this batch are scanned.
        digests_df = deduped_df.select(
            fill_null(parse_date("event_date"), _MISSING_DATE_SENTINEL).alias(
                "event_day"
            ),
            unhex(sha2(to_json(array(*spec.fields)), 256)).alias("digest"),
            "row_seq",
        )
        first_seen_df = self._seen.add_new(
            batch_id, self.staging.write("marks", digests_df)
        )
        dups_df = self.staging.write(
            "repeats",
            batch_df.select("row_seq").join(first_seen_df, "row_seq", "left_anti"),
        )
        # Shuffle full rows only if they might be rejected. All other rows are written without a shuffle.
        flagged_df = flag_possible_matches(
            batch_df, "_doubtful", dups_df, dups_df.count()
        )
        new_df = flagged_df.filter(~maybe_dup).unionByName(
            null_safe_anti_join(flagged_df.filter(maybe_dup), dups_df, ["row_seq"])
        )
        bronze_df = self.bronze.append(
            batch_id, typed(with_lineage(new_df, spec, run), spec)
        )
        reject_candidates_df = flagged_df.filter(
            maybe_dup | isnull(parse_id("subject_id"))
        )
        self.quarantine.append(
            batch_id, find_rejected_rows(reject_candidates_df, spec, run, bronze_df)
        )

    def read(self) -> DataFrame:
        return self.bronze.read()


class FeedMonitor(AggregatingStreamJob):
    """Tracks row volume, invalid rows and late arrivals per feed and UTC load date."""

    def __post_init__(self) -> None:
        schema = """
            feed string, load_date date, raw_rows bigint, invalid_id_rows bigint, bad_date_rows bigint,
            late_rows bigint, future_rows bigint, max_delay_days int
        """
        self.table = KeyedTable(
            self.spark, f"{self.root}/daily_figures", schema, ["feed", "load_date"]
        )

    def stream(self) -> DataFrame:
        raw_df = union_by_name(
            self.raw_stream(spec).withColumn("feed", lit(spec.name)) for spec in FEEDS
        )
        parsed_df = raw_df.select(
            "feed",
            to_utc_date("loaded_at").alias("load_date"),
            parse_id("subject_id").alias("subject_id"),
            datediff(to_utc_date("loaded_at"), parse_date("event_date")).alias("delay"),
        )
        return parsed_df.groupBy("feed", "load_date").agg(
            count("*").alias("raw_rows"),
            count_if(isnull("subject_id")).alias("invalid_id_rows"),
            count_if(isnull("delay")).alias("bad_date_rows"),
            count_if(col("delay") > LATE_AFTER_DAYS).alias("late_rows"),
            count_if(col("delay") < 0).alias("future_rows"),
            F.max("delay").alias("max_delay_days"),
        )

    def absorb(self, batch_id: int, batch_df: DataFrame) -> None:
        self.table.merge(batch_id, batch_df)

    def read(self) -> DataFrame:
        return self.table.read()
