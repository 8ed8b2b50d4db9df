"""Tests that streaming results are independent of arrival order, batch size and crashes. All test data is synthetic."""

import os
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from permitlake.cli import main
from permitlake.config import Policy
from permitlake.feeds import CLASSES, EXAMS, FEEDS, REGISTRY
from permitlake.operators.frames import union_by_name
from permitlake.sources.tables import read_feed, read_table
from permitlake.streaming.alerts import (
    ConflictingResults,
    InstructorOverload,
    LicenceWithoutExams,
)
from permitlake.streaming.ingest import FileIngest
from permitlake.streaming.replay import land_rows
from permitlake.streaming.status import RegistryState
from tests.support import (
    assert_same_table,
    make_raw_feed,
    collect_sorted_rows,
    settings,
    run_reference_sql,
)


@pytest.fixture
def new_job(spark, tmp_path):
    """Return a factory for jobs that share landing and output directories, to simulate application restarts."""
    return lambda job_class, **options: job_class(
        spark, f"{tmp_path}/in [box]", f"{tmp_path}/out", **options
    )


def crash_after_first_batch(job) -> None:
    """Fail the job after it writes its first batch but before Spark commits that batch to the checkpoint."""
    process_batch = job.absorb

    def process_batch_and_fail(batch_id, batch_df):
        process_batch(batch_id, batch_df)
        raise OSError("stopped on purpose")

    job.absorb = process_batch_and_fail
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        job.catch_up()


def run_out_of_order_with_restart(new_job, job_class, data_dir, feeds):
    """Land an arbitrary half of the rows, crash the job, then land the remaining rows and restart."""
    job = new_job(job_class)
    for bucket in (0, 1):
        for spec in feeds:
            land_rows(
                job.landing,
                spec,
                read_feed(job.spark, data_dir, spec).filter(
                    f"pmod(hash(row_seq), 2) = {bucket}"
                ),
            )
        if bucket == 0:
            crash_after_first_batch(new_job(job_class))
    job.catch_up()
    return job


def run_single_row_batches(job, *events) -> None:
    """Process each (feed spec, row) pair as a separate micro-batch."""
    query = job.start(interval="0 seconds")
    try:
        for seq, (spec, row) in enumerate(events):
            land_rows(job.landing, spec, make_raw_feed(job.spark, spec, [row], seq))
            query.processAllAvailable()
    finally:
        query.stop()


def test_file_ingest_logs_files_and_stores_content_exactly_once(
    spark, new_job, awkward_data
):
    feed_files_df = read_table(spark, awkward_data, "feed_files")
    failing_job = new_job(FileIngest)
    job = new_job(FileIngest)
    failing_job.folder.max_whole_bytes = job.folder.max_whole_bytes = 2_500
    failing_job.folder.restore(feed_files_df.filter("file_id % 3 = 0"))
    crash_after_first_batch(failing_job)
    job.folder.restore(feed_files_df.filter("file_id % 3 != 0"))
    job.catch_up()

    expected = run_reference_sql("stream_file_ingest", awkward_data)
    assert_same_table(job.read(), expected)
    assert collect_sorted_rows(job.deliveries.read(), "file_id") == collect_sorted_rows(
        feed_files_df, "file_id"
    )
    assert job.refused.read().count() == expected["accepted"].to_pylist().count(False)
    for layer, column in (("bronze", "valid_rows"), ("quarantine", "error_rows")):
        stored_row_count = sum(
            spark.read.parquet(f"{job.root}/{layer}/{spec.name}").count()
            for spec in FEEDS
        )
        assert stored_row_count == sum(expected[column].to_pylist())


def test_micro_batch_processes_only_its_own_files_regardless_of_size(
    spark, new_job, tmp_path
):
    job = new_job(FileIngest, max_files_per_batch=1)
    job.folder.max_whole_bytes = 10
    (landing_dir := tmp_path / "in [box]/registry").mkdir(parents=True)
    for i, content in enumerate(
        ["subject_id,licence_status,event_date\n1", "", "large but refused"]
    ):
        (landing_dir / f"{i}.csv").write_text(content)
        os.utime(landing_dir / f"{i}.csv", (i, i))
    with settings(spark, {"spark.sql.streaming.fileSource.log.compactInterval": "2"}):
        original_conf = spark.conf.getAll
        job.catch_up()
        assert spark.conf.getAll == original_conf
    logged_batches = [
        job.deliveries.read_batches([batch_id]) for batch_id in job.deliveries.batches()
    ]
    assert [
        collect_sorted_rows(
            batch_df.selectExpr("file_name", "unix_seconds(received_at)")
        )
        for batch_df in logged_batches
    ] == [[(f"{i}.csv", i)] for i in range(3)]
    assert collect_sorted_rows(job.read(), "valid_rows") == [(0,), (0,), (1,)]


def test_job_uses_rocksdb_state_store(spark, new_job):
    job = new_job(RegistryState)
    land_rows(
        job.landing,
        REGISTRY,
        make_raw_feed(spark, REGISTRY, [("1", "Activa", "2025-01-01")]),
    )
    query = job.start()
    query.awaitTermination()
    assert any(
        name.startswith("rocksdb")
        for name in query.lastProgress.stateOperators[0].customMetrics
    )


def test_cli_processes_available_data_and_exits(spark, new_job):
    job = new_job(RegistryState)
    land_rows(
        job.landing,
        REGISTRY,
        make_raw_feed(spark, REGISTRY, [("1", "Activa", "2025-01-01")]),
    )
    main(["stream", "registry", f"--landing={job.landing}", f"--output={job.root}"])
    assert collect_sorted_rows(job.read(), "subject_id", "is_active") == [(1, True)]


def test_conflict_alert_is_emitted_only_in_first_conflicting_batch(new_job):
    job = new_job(ConflictingResults)
    run_single_row_batches(
        job,
        *(
            (EXAMS, ("1", "Medico", result, "2025-01-01"))
            for result in ("Aprobado", None, "No")
        ),
    )
    assert [
        job.alerts.read_batches([batch_id]).count() for batch_id in job.alerts.batches()
    ] == [0, 1, 0]


def test_late_arriving_exam_withdraws_alert(new_job):
    job = new_job(LicenceWithoutExams)
    run_single_row_batches(
        job,
        (REGISTRY, ("1", "Activa", "2035-01-01")),
        (REGISTRY, ("1", "Cancelada", "2025-01-01")),
        (EXAMS, ("001", None, None, "1900-01-01")),
    )
    assert collect_sorted_rows(job.alerts.events.read(), "batch_no", "event") == [
        (0, "opened"),
        (2, "withdrawn"),
    ]
    assert job.read().isEmpty()


def test_correction_reassigns_class_to_another_instructor(new_job):
    job = new_job(InstructorOverload, policy=Policy(max_daily_classes=0))
    run_single_row_batches(
        job,
        *((CLASSES, ("1", None, "2", name, "2025-01-01")) for name in ("Vega", "Soto")),
    )
    assert collect_sorted_rows(
        job.alerts.events.read(), "batch_no", "instructor", "event"
    ) == [
        (0, "Vega", "opened"),
        (1, "Soto", "opened"),
        (1, "Vega", "withdrawn"),
    ]
    assert collect_sorted_rows(job.read()) == [("Soto", date(2025, 1, 1), 1, 2)]
