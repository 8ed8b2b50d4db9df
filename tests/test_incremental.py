"""Tests for incremental jobs: minimal writes, idempotency and failure recovery. All test data is synthetic."""

from datetime import date
from pathlib import Path

import pytest

from permitlake.feeds import CLASSES, EXAMS, REGISTRY
from permitlake.incremental.classes import ClassUpsert, MonthlyClasses
from permitlake.incremental.exams import ExamReload
from permitlake.incremental.loads import LoadCursor
from permitlake.incremental.people import (
    ComplianceRefresh,
    LicenceHistory,
    StableSubjectKeys,
)
from permitlake.incremental.star import StarLoad
from permitlake.incremental.tickets import AlertTickets
from permitlake.operators.frames import create_literal_df
from tests.support import (
    parse_utc_timestamp,
    make_raw_feed,
    make_raw_feeds,
    collect_sorted_rows,
)

FIRST, SECOND, THIRD = (parse_utc_timestamp(f"2025-0{month}-01") for month in (6, 7, 8))


def test_cursor_replays_interrupted_batch_before_loading_newer_rows(spark, tmp_path):
    raw_df = make_raw_feed(
        spark,
        REGISTRY,
        [("1", "x", "y", loaded_at) for loaded_at in (FIRST, SECOND, THIRD)],
    )
    merge_calls, failures = [], [OSError("stopped")]

    def merge(batch_id, df):
        merge_calls.append((batch_id, collect_sorted_rows(df, "row_seq")))
        if batch_id == 2 and failures:
            raise failures.pop()

    def advance(until=None):
        LoadCursor(spark, str(tmp_path)).advance([raw_df], merge, until)

    advance(SECOND)
    advance(SECOND)
    with pytest.raises(OSError, match="stopped"):
        advance(THIRD)
    advance()
    advance()
    assert merge_calls == [(1, [(1,)]), (2, [(2,)]), (2, [(2,)]), (3, [(3,)])]


def test_boundary_lagging_feed_and_late_rows_are_loaded_exactly_once(
    spark, tmp_path, caplog
):
    def make_class_row(subject_id: str, day: int, loaded_at):
        return (subject_id, "Teorica", "2", "Vega", f"2025-01-0{day}", loaded_at)

    raw_feeds = make_raw_feeds(
        spark,
        classes=[
            make_class_row("7", 2, FIRST),
            make_class_row("7", 3, THIRD),
            make_class_row("3", 1, THIRD),
            make_class_row("7", 1, FIRST),
        ],
        exams=[("5", "Medico", "Aprobado", "2025-01-01", SECOND)],
    )
    job = StarLoad(spark, str(tmp_path))
    job.load(
        raw_feeds.classes.filter("row_seq <= 2"),
        raw_feeds.exams.limit(0),
        raw_feeds.registry,
    )
    initial_date_keys = collect_sorted_rows(job.dates.keys())
    job.load(*raw_feeds)
    job.load(*raw_feeds)
    assert "2 rows showed up" in caplog.text
    assert collect_sorted_rows(
        job.events(),
        "feed",
        "row_seq",
        "subject_id",
        "subject_key",
        "running_total",
        "load_no",
    ) == [
        ("classes", 1, 7, 1, 4, 1),
        ("classes", 2, 7, 1, 6, 1),
        ("classes", 3, 3, 2, 2, 2),
        ("classes", 4, 7, 1, 2, 2),
        ("exams", 1, 5, 3, 1, 2),
    ]
    assert collect_sorted_rows(job.dates.keys()) == [
        (date(2025, 1, 1), 3),
        *initial_date_keys,
    ]


def test_late_class_updates_later_running_hours_and_writes_only_changed_rows(
    spark, tmp_path
):
    raw_df = make_raw_feed(
        spark,
        CLASSES,
        [
            ("1", None, "1", "Vega", "2025-01-01", FIRST),
            ("1", None, "2", "Vega", "2025-01-03", FIRST),
            ("1", None, "4", "Vega", "2025-01-04", FIRST),
            ("2", None, "5", "Vega", "2025-01-01", FIRST),
            ("1", None, "10", "Vega", "2025-01-02", SECOND),
            ("1", None, "20", "Vega", "2025-01-03", SECOND),
        ],
    )
    job = ClassUpsert(spark, str(tmp_path))
    job.load(raw_df, until=SECOND)
    job.load(raw_df)
    job.merge(2, raw_df)
    assert collect_sorted_rows(
        job.table.read(), "row_seq", "running_hours", "first_batch", "last_batch"
    ) == [
        (1, 1, 1, 1),
        (3, 35, 1, 1),
        (4, 5, 1, 1),
        (5, 11, 2, 2),
        (6, 31, 1, 2),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "classes/changes/slot=1")), "row_seq"
    ) == [(3,), (5,), (6,)]


def test_surrogate_keys_are_stable_across_loads(spark, tmp_path):
    raw_feeds = make_raw_feeds(
        spark,
        exams=[("9", "x", "y", "2025-01-01", FIRST), ("5", "x", "y", "undated", FIRST)],
        registry=[
            ("009", "x", "2025-01-01", THIRD),
            ("5", "x", "2025-01-01", THIRD),
            ("10", "x", "2025-01-01", THIRD),
        ],
    )
    job = StableSubjectKeys(spark, str(tmp_path))
    for until in (SECOND, THIRD, None):
        job.load(*raw_feeds, until=until)
    job.merge(3, *raw_feeds)
    assert collect_sorted_rows(
        job.table.read(), "subject_key", "subject_id", "first_batch"
    ) == [(1, 9, 1), (2, 5, 3), (3, 10, 3)]


def test_late_update_splits_validity_interval_and_correction_merges_it(spark, tmp_path):
    updates = [
        ("Activa", 1, FIRST),
        ("Activa", 9, FIRST),
        ("Suspendida", 5, SECOND),
        ("Activa", 5, THIRD),
    ]
    raw_df = make_raw_feed(
        spark,
        REGISTRY,
        [
            ("1", status, f"2025-01-0{day}", loaded_at)
            for status, day, loaded_at in updates
        ],
    )
    job = LicenceHistory(spark, str(tmp_path))

    def load_and_collect_history(until):
        job.load(raw_df, until=until)
        return collect_sorted_rows(
            job.table.read().selectExpr(
                "day(valid_from)", "day(valid_to)", "changed_in_batch"
            )
        )

    assert load_and_collect_history(SECOND) == [(1, None, 1)]
    assert load_and_collect_history(THIRD) == [(1, 5, 2), (5, 9, 2), (9, None, 2)]
    assert load_and_collect_history(None) == [(1, None, 3)]


def test_refresh_interrupted_between_table_writes_counts_tier_change_once(
    spark, tmp_path, monkeypatch
):
    results = {
        "Medico": "Reprobado",
        "Psicologico": "Aprobado",
        "Coordinacion": "Aprobado",
    }
    raw_feeds = make_raw_feeds(
        spark,
        classes=[
            ("1", class_type, "1", "Vega", "2025-01-01", FIRST)
            for class_type in ("Teorica", "Practica")
        ],
        exams=[
            ("1", exam_type, result, "2025-01-02", FIRST)
            for exam_type, result in results.items()
        ]
        + [("1", "Medico", "Aprobado", "2025-01-02", SECOND)],
        registry=[("2", "Activa", "2025-01-03", FIRST)],
    )
    interrupted_job = ComplianceRefresh(spark, str(tmp_path))
    interrupted_job.load(*raw_feeds, until=SECOND)
    monkeypatch.setattr(interrupted_job.table, "merge", None)
    with pytest.raises(TypeError):
        interrupted_job.load(*raw_feeds)

    resumed_job = ComplianceRefresh(spark, str(tmp_path))
    resumed_job.load(*raw_feeds)
    columns = ("subject_id", "risk_tier", "refreshed_in_batch", "tier_changes")
    assert collect_sorted_rows(resumed_job.table.read(), *columns) == [
        (1, "ALTO", 2, 1),
        (2, "CRITICO", 1, 0),
    ]


def test_exam_reload_is_idempotent(spark, tmp_path):
    initial_rows = [("1", None, "Aprobado", f"2025-01-0{day}") for day in (1, 2, 3)] + [
        ("2", "x", "y", "2025-01-01")
    ]
    reload_rows = [
        initial_rows[1],
        ("1", None, "APROBADO", "2025-01-03"),
        ("1", None, "No", "2025-01-04"),
    ]
    job = ExamReload(spark, str(tmp_path))
    job.initialise(make_raw_feed(spark, EXAMS, initial_rows))
    for _ in range(2):
        job.reload(make_raw_feed(spark, EXAMS, reload_rows))
        stored_df = job.table.read().selectExpr(
            "subject_id", "day(event_date)", "running_passes", "merge_action"
        )
        assert collect_sorted_rows(stored_df) == [
            (1, 2, 1, "kept"),
            (1, 3, 2, "updated"),
            (1, 4, 2, "inserted"),
        ]


def test_ticket_closes_when_alert_clears_and_reopens_when_it_recurs(spark, tmp_path):
    tickets = AlertTickets(spark, str(tmp_path))

    def run_and_collect_tickets(run_no, *details):
        schema = "alert_type string, subject_id bigint, topic string, event_date date, severity string, detail string"
        alerts = [
            ("T", 7, None, date(2025, 1, run_no), "ALTA", detail) for detail in details
        ]
        tickets.record_run(run_no, create_literal_df(spark, alerts, schema))
        return collect_sorted_rows(tickets.table.read().drop("severity"))

    assert run_and_collect_tickets(1, "first") == [("T|7", "first", 1, 1, True)]
    assert run_and_collect_tickets(2) == [("T|7", "first", 1, 1, False)]
    assert (
        run_and_collect_tickets(3, "again")
        == run_and_collect_tickets(3, "again")
        == [("T|7", "again", 1, 3, True)]
    )


def test_backfill_rewrites_only_affected_partitions_and_recovers_from_interrupted_swap(
    spark, tmp_path, monkeypatch
):
    def list_partition_files(month: str) -> set[Path]:
        return set(
            (tmp_path / f"classes/month_start=2025-{month}-01").glob("*.parquet")
        )

    job = MonthlyClasses(spark, str(tmp_path))
    job.backfill(
        make_raw_feed(
            spark,
            CLASSES,
            [("1", "x", "1", "V", day) for day in ("2025-01-05", "2025-02-05")],
        )
    )
    january_files = list_partition_files("01")
    late_df = make_raw_feed(
        spark, CLASSES, [("2", "x", "3", "V", "2025-02-09")], first_seq=3
    )

    def delete_february_files_and_fail():
        for file in list_partition_files("02"):
            file.unlink()
        raise OSError("stopped")

    monkeypatch.setattr(job.table, "_publish", delete_february_files_and_fail)
    with pytest.raises(OSError, match="stopped"):
        job.backfill(late_df)

    resumed_job = MonthlyClasses(spark, str(tmp_path))
    assert resumed_job.backfill(late_df) == [date(2025, 2, 1)]
    assert collect_sorted_rows(resumed_job.monthly_totals()) == [
        (date(2025, 1, 1), 1, 1),
        (date(2025, 2, 1), 2, 4),
    ]
    assert list_partition_files("01") == january_files
