"""Tests for business rules on small inputs with hand-computed results. All test data is synthetic."""

from datetime import date, datetime

import pytest

from permitlake.config import Policy, RunContext
from permitlake.feeds import CLASSES, EXAMS, REGISTRY
from permitlake.operators.frames import create_literal_df
from permitlake.plans import alerts, history, measures, quality
from permitlake.plans.bronze import (
    EXACT_DUPLICATE,
    INVALID_ID,
    get_accepted_rows,
    bronze_rows,
    count_validation_outcomes,
    get_quarantined_rows,
    find_rejected_rows,
    with_error_reason,
    typed,
)
from permitlake.plans.compliance import assess_compliance, summarise_exams
from permitlake.plans.silver import (
    clean_raw,
    current,
    exam_conflicts,
    build_silver_table,
    undated_rows,
)
from tests.support import (
    RUN,
    parse_utc_timestamp,
    make_raw_feed,
    make_raw_feeds,
    collect_sorted_rows,
)

LATER_LOAD_TIME = parse_utc_timestamp("2026-03-02")


def make_complete_training(subject_id: str) -> list[tuple]:
    return [
        (subject_id, "Teorica", "2", "Vega", "2025-01-10"),
        (subject_id, "Practica", "3", "Vega", "2025-01-20"),
    ]


def make_passed_exams(subject_id: str) -> list[tuple]:
    return [
        (subject_id, exam_type, "Aprobado", "2025-02-01")
        for exam_type in ("Medico", "Psicologico", "Coordinacion")
    ]


def make_current_rows(spark, spec, rows):
    return current(clean_raw(make_raw_feed(spark, spec, rows), spec), spec)


def make_silver_table(spark, spec, rows):
    return build_silver_table(typed(make_raw_feed(spark, spec, rows), spec), spec, RUN)


def test_raw_rows_are_split_between_bronze_and_quarantine(spark):
    raw_df = make_raw_feed(
        spark,
        REGISTRY,
        [
            ("7", None, "never", LATER_LOAD_TIME),
            ("7", None, "never"),
            ("007", None, "never"),
            ("7", "nan", "never"),
            (None, "Activa", "2025-01-01"),
            ("x", "Activa", "2025-01-01"),
            ("x", "Activa", "2025-01-01"),
        ],
    )
    bronze_df = bronze_rows(raw_df, REGISTRY, RUN)
    rejected_df = find_rejected_rows(raw_df, REGISTRY, RUN, bronze_df)
    assert collect_sorted_rows(bronze_df, "row_seq", "subject_id", "feed") == [
        (seq, 7, "registry") for seq in (1, 3, 4)
    ]
    assert bronze_df.select("row_hash").distinct().count() == 2
    assert collect_sorted_rows(
        rejected_df, "row_seq", "subject_id", "error_reason"
    ) == [
        (2, "7", EXACT_DUPLICATE),
        (5, None, INVALID_ID),
        (6, "x", INVALID_ID),
        (7, "x", INVALID_ID),
    ]
    validated_df = with_error_reason(raw_df, REGISTRY.fields, ["loaded_at", "row_seq"])
    assert collect_sorted_rows(
        get_accepted_rows(validated_df, REGISTRY, RUN)
    ) == collect_sorted_rows(bronze_df)
    assert collect_sorted_rows(
        get_quarantined_rows(validated_df, REGISTRY, RUN), *rejected_df.columns
    ) == collect_sorted_rows(rejected_df)
    assert collect_sorted_rows(count_validation_outcomes(validated_df)) == [
        (7, 3, 4, 0, 3, 1)
    ]


def test_undated_rows_include_reason(spark):
    raw_df = make_raw_feed(
        spark,
        REGISTRY,
        [("1", "x", raw_date) for raw_date in (None, " ", "soon", "2025-01-01")],
    )
    assert collect_sorted_rows(undated_rows(raw_df), "row_seq", "reason") == [
        (1, "missing"),
        (2, "missing"),
        (3, "unreadable"),
    ]


def test_deduplication_keeps_latest_by_load_time_then_row_seq(spark):
    rows = [
        ("1", "Teorica", "99", "vega", "2025-01-10", LATER_LOAD_TIME),
        ("01", " TEORICA", "2", "Vega", "01/10/2025"),
        ("2", "Práctica", "3", None, "2025-01-10"),
        ("2", "práctica", "4", None, "2025-01-10"),
    ]
    columns = (
        "subject_id",
        "class_type",
        "class_hours",
        "instructor",
        "is_practice",
        "raw_instructor",
    )
    assert collect_sorted_rows(make_silver_table(spark, CLASSES, rows), *columns) == [
        (1, "teorica", 99, "Vega", False, "vega"),
        (2, "práctica", 4, None, True, None),
    ]


def test_running_hours_skip_nulls_and_break_date_ties_by_class_type(spark):
    rows = [
        ("1", "Teorica", "3", "V", "2025-01-01"),
        ("1", "Teorica", "many", "V", "2025-01-02"),
        ("1", "Teorica", "4", "V", "2025-01-03"),
        ("1", None, "1", "V", "2025-01-03"),
    ]
    assert collect_sorted_rows(
        make_silver_table(spark, CLASSES, rows), "row_seq", "running_hours"
    ) == [(1, 3), (2, None), (3, 8), (4, 4)]


def test_null_or_unrecognised_exam_result_counts_as_failure(spark):
    rows = [
        ("1", "Medico", result, f"2025-01-0{day}")
        for day, result in enumerate([None, " APROBADA", "Apto"], 1)
    ]
    expected = [(1, False, 0), (2, True, 1), (3, False, 1)]
    assert (
        collect_sorted_rows(
            make_silver_table(spark, EXAMS, rows), "row_seq", "passed", "running_passes"
        )
        == expected
    )


def test_registry_keeps_latest_event_date_regardless_of_load_order(spark):
    rows = [
        ("1", None, "2026-04-03"),
        ("1", "Activa", "2025-01-01", LATER_LOAD_TIME),
        ("2", "ACTIVA", "2026-03-31"),
    ]
    columns = ("subject_id", "licence_status", "is_active", "days_since_update")
    assert collect_sorted_rows(make_silver_table(spark, REGISTRY, rows), *columns) == [
        (1, None, False, -2),
        (2, "activa", True, 1),
    ]


def test_risk_tiers_and_kpis(spark):
    cleaned_feeds = make_raw_feeds(
        spark,
        classes=make_complete_training("1")
        + make_complete_training("2")
        + make_complete_training("3")[:1],
        exams=make_passed_exams("1")
        + make_passed_exams("2")
        + make_passed_exams("3")[:2],
        registry=[
            ("1", "Activa", "2025-03-01"),
            ("3", "Suspendida", "2025-03-01"),
            ("4", "Activa", "2025-03-01"),
        ],
    ).map(clean_raw)
    compliance_df = assess_compliance(cleaned_feeds.map(current))
    assert collect_sorted_rows(
        compliance_df,
        "subject_id",
        "exams",
        "exams_complete",
        "is_active",
        "inconsistent",
        "risk_tier",
    ) == [
        (1, 3, True, True, False, "BAJO"),
        (2, 3, True, None, True, "ALTO"),
        (3, 2, False, False, False, "MEDIO"),
        (4, None, False, True, True, "CRITICO"),
    ]
    findings_df = alerts.build_findings(
        cleaned_feeds.map(current), exam_conflicts(cleaned_feeds.exams)
    )
    assert collect_sorted_rows(findings_df, "subject_id", "alert_type") == [
        (3, "F2_CEA_MUY_RAPIDO"),
        (4, "F3_LICENCIA_SIN_CRC"),
    ]
    assert collect_sorted_rows(measures.compute_kpis(compliance_df, findings_df)) == [
        (4, 50.0, 50.0, 50.0, 2, 50.0, 1, 1, 1, 1, 2, 1)
    ]


def test_earlier_exam_failure_blocks_completion_unless_corrected(spark):
    failures = [
        ("1", "Medico", "Reprobado", "2025-01-25"),
        ("2", "Medico", "Reprobado", "2025-02-01"),
    ]
    exams_df = make_current_rows(
        spark, EXAMS, failures + make_passed_exams("1") + make_passed_exams("2")
    )
    assert collect_sorted_rows(
        summarise_exams(exams_df), "subject_id", "exams_complete"
    ) == [(1, False), (2, True)]
    assert collect_sorted_rows(history.summarise_exam_retakes(exams_df)) == [
        (1, "medico", 2, 1, date(2025, 1, 25), 7, True, True)
    ]


@pytest.mark.parametrize(
    ("policy", "flagged"),
    [
        (Policy(), [0, 2, 9]),
        (Policy(min_span_days=1), [0, 9]),
        (Policy(fast_training_needs_completion=True), [0, 2]),
    ],
)
def test_fast_training_detection_respects_policy(spark, policy, flagged):
    rows = [(str(span), "Teorica", "1", "V", "2025-01-01") for span in (0, 2, 3, 9)]
    rows += [
        (str(span), "Practica", "1", "V", f"2025-01-0{1 + span}") for span in (0, 2, 3)
    ]
    findings_df = alerts.detect_fast_training(
        make_current_rows(spark, CLASSES, rows), policy
    )
    assert [
        subject_id for (subject_id,) in collect_sorted_rows(findings_df, "subject_id")
    ] == flagged


def test_overload_requires_at_least_eleven_classes_and_non_null_instructor(spark):
    instructors = ["Ten"] * 10 + ["eleven"] * 11 + [None] * 11
    rows = [
        (str(subject_id), "Practica", "1", name, "2025-01-01")
        for subject_id, name in enumerate(instructors)
    ]
    findings_df = alerts.detect_instructor_overload(
        make_current_rows(spark, CLASSES, rows + rows)
    )
    assert collect_sorted_rows(findings_df, "detail") == [
        ("Instructor Eleven con 11 clases el 2025-01-01",)
    ]


@pytest.mark.parametrize("enabled", [True, False])
def test_conflicting_results_raise_one_alert_unless_disabled(spark, enabled):
    exams = [
        ("1", exam_type, result, "2025-01-01")
        for exam_type in ("Medico", None)
        for result in ("Aprobado", None, "No")
    ]
    cleaned_feeds = make_raw_feeds(spark, exams=exams).map(clean_raw)
    policy = Policy(flag_conflicting_results=enabled)
    findings_df = alerts.build_findings(
        cleaned_feeds.map(current), exam_conflicts(cleaned_feeds.exams), policy
    )
    assert (
        collect_sorted_rows(findings_df, "detail")
        == [("Examen medico con resultados contradictorios el 2025-01-01",)] * enabled
    )


def test_licence_history_merges_consecutive_identical_statuses(spark):
    statuses = [None, None, "Activa", "activa ", "Suspendida", "Activa"]
    raw_df = make_raw_feed(
        spark,
        REGISTRY,
        [("1", status, f"2025-01-0{day}") for day, status in enumerate(statuses, 1)],
    )
    history_df = history.build_licence_history(
        history.get_latest_daily_updates(clean_raw(raw_df, REGISTRY))
    )
    columns = (
        "version_no",
        "licence_status",
        "day(valid_from)",
        "day(valid_to)",
        "updates",
    )
    assert collect_sorted_rows(history_df.selectExpr(*columns)) == [
        (1, None, 1, 3, 2),
        (2, "activa", 3, 5, 2),
        (3, "suspendida", 5, 6, 1),
        (4, "activa", 6, None, 1),
    ]


def test_referential_integrity_check_detects_orphans(spark):
    def make_keys_df(*keys):
        schema = "subject_id int, subject_key int, date_key int, instructor_key int"
        return create_literal_df(spark, [(key,) * 4 for key in keys], schema)

    tables = {parent: make_keys_df(1, 2, 3) for _, parent, _ in quality.FOREIGN_KEYS}
    tables |= {
        child: make_keys_df(1, 1, 1, 9, 9, None, None, None, None)
        for child, _, _ in quality.FOREIGN_KEYS
    }
    assert [
        row[2:]
        for row in collect_sorted_rows(quality.check_referential_integrity(tables))
    ] == [(9, 4, 2, 2, 3)] * 9


def test_executive_summary_defaults_missing_kpis_to_zero(spark):
    kpis_df = create_literal_df(
        spark,
        [(3, None, 3)],
        "subjects bigint, pct_inconsistent double, risk_high bigint",
    )
    assert collect_sorted_rows(measures.build_executive_summary(kpis_df)) == [
        (3, 0.0, 0.0, 0.0, 0, 0.0, 0, 0, (0, 0, 3, 0))
    ]


def test_policy_parses_json_and_rejects_invalid_settings():
    assert Policy.from_json('{"min_span_days": 5, "pass_results": ["apto"]}') == Policy(
        min_span_days=5, pass_results=("apto",)
    )
    with pytest.raises(TypeError, match="min_span"):
        Policy.from_json('{"min_span": 5}')
    with pytest.raises(TypeError, match="pass_results"):
        Policy.from_json('{"pass_results": "apto"}')


def test_run_context_normalises_to_utc():
    run = RunContext(datetime.fromisoformat("2026-03-31T19:00:00-05:00"))
    assert (run.run_day, run.run_id) == (date(2026, 4, 1), "20260401000000")
    with pytest.raises(ValueError, match="time zone"):
        RunContext(datetime(2026, 4, 1))
