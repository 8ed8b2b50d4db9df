"""Tests for queries on small synthetic datasets, with results hand-computed from each query's specification."""

from datetime import date

import pytest
from permitlake.plans.alerts import build_alerts_table
from permitlake.queries.catalog import QUERIES
from tests.support import (
    approx_rows,
    parse_utc_timestamp,
    collect_sorted_rows,
    write_data_folder,
)

EARLY = parse_utc_timestamp("2025-06-15")
LATE = parse_utc_timestamp("2026-02-15")
REQUIRED_EXAM_TYPES = ("Medico", "Psicologico", "Coordinacion")


def parse_month_day(month_day: str) -> date:
    return date.fromisoformat(f"2025-{month_day}")


def feed(*rows: tuple) -> list[tuple]:
    """Prefix each row with a sequence number and a load time: `EARLY`, unless the row ends in a `LATE` marker."""
    return [
        (seq, LATE, *row[:-1]) if row[-1] == LATE else (seq, EARLY, *row)
        for seq, row in enumerate(rows, start=1)
    ]


@pytest.fixture(scope="module")
def town(spark, tmp_path_factory) -> str:
    """Write a dataset where subject 1 meets all requirements and is licensed, 2 meets them only after a late correction,
    3 is licensed after one class, 4 failed an exam and lost the licence, and 5 is licensed with no other records.
    """
    return write_data_folder(
        tmp_path_factory.mktemp("town"),
        class_feed=feed(
            ("1", "Teorica", "2", "Vega", "2025-01-06"),
            ("1", "Practica", "3", "Soto", "2025-01-11"),
            ("2", "Teorica", "1", " vega", "2025-01-06"),
            ("2", "Practica", None, "Vega", "2025-01-07"),
            ("3", "Taller", "4", "Soto", "2025-01-07"),
            ("3", "Taller", "4", "Soto", "2025-01-07"),
            ("CC 3", "Teorica", "9", "Soto", "2025-01-08"),
            ("1.234", "Teorica", "x", " ", "2025-01-08"),
            ("1", "Teorica", "2", None, "someday"),
        ),
        exam_feed=feed(
            *(
                ("1", exam_type, "Aprobado", "2025-02-03")
                for exam_type in REQUIRED_EXAM_TYPES
            ),
            ("2", "Medico", "Aprobado", "2025-01-07"),
            ("2", "Psicologico", "Aprobado", "2025-01-07"),
            ("2", "Coordinacion", "Reprobado", "2025-02-13"),
            ("2", "Coordinacion", "Aprobado", "2025-02-13", LATE),
            ("4", "Medico", "Reprobado", "2025-02-03"),
        ),
        registry_feed=feed(
            ("1", "Activa", "2025-01-20"),
            ("1", "Activa", "2026-03-22", LATE),
            ("3", "Activa", "2026-03-02", LATE),
            ("4", "Activa", "2025-03-01"),
            ("4", "Cancelada", "2025-04-01"),
            ("5", "Activa", "2026-03-12", LATE),
        ),
        alert_policies=[
            (1, "usual", None, None),
            (2, "strict", 6, 0),
            (3, "mixed", 1, 1),
        ],
        quality_rules=[
            (
                1,
                "classes",
                "instructor",
                "not_null",
                None,
                None,
                None,
                None,
                None,
                0.25,
            ),
            (
                2,
                "classes",
                "subject_id",
                "valid_id",
                None,
                None,
                None,
                None,
                None,
                None,
            ),
            (
                3,
                "classes",
                "class_hours",
                "number_between",
                None,
                2,
                8,
                None,
                None,
                0.3,
            ),
            (
                4,
                "exams",
                "exam_result",
                "one_of",
                ["aprobado"],
                None,
                None,
                None,
                None,
                0.25,
            ),
            (
                5,
                "registry",
                "event_date",
                "date_between",
                None,
                None,
                None,
                None,
                parse_month_day("12-31"),
                0.4,
            ),
            (6, "exams", "instructor", "not_null", None, None, None, None, None, None),
        ],
    )


LICENCE_ALERT = "Licencia RUNT activa pero sin ningún examen CRC registrado"
EXPECTED_TOWN_RESULTS = {
    "measures_general": [
        ("ALL", 5, 2, 2 / 5, 2, 1, 1, 1),
        ("NONE", 1, 1, 1.0, 0, 1, 0, 0),
        ("activa", 3, 1, 1 / 3, 2, 0, 0, 1),
        ("cancelada", 1, 0, 0.0, 0, 0, 1, 0),
    ],
    "measures_exams": [
        ("ALL", 2, 2 / 5, 7, 6, 6 / 7),
        ("ALTO", 1, 1.0, 3, 3, 1.0),
        ("BAJO", 1, 1.0, 3, 3, 1.0),
        ("CRITICO", 0, 0.0, 0, 0, None),
        ("MEDIO", 0, 0.0, 1, 0, 0.0),
    ],
    "measures_classes": [
        ("ALL", 2, 2 / 5, 5, 10, 2, 2),
        ("ALTO", 1, 1.0, 2, 1, 1, 1),
        ("BAJO", 1, 1.0, 2, 5, 1, 1),
        ("CRITICO", 0, 0.0, 1, 4, 0, 0),
        ("MEDIO", 0, 0.0, 0, 0, 0, 0),
    ],
    "measures_registry": [
        ("ALL", 3, 3 / 5, 3, (10 + 30 + 365 + 20) / 4),
        ("NONE", 1, 1.0, 0, None),
        ("activa", 2, 2 / 3, 3, 20.0),
        ("cancelada", 0, 0.0, 0, 365.0),
    ],
    "measures_alerts": [
        ("2025-01-07", 2, 0, 2, 0, 2),
        ("2025-02-13", 1, 1, 0, 0, 1),
        ("2026-03-02", 1, 1, 0, 0, 1),
        ("2026-03-12", 1, 1, 0, 0, 1),
        ("ALL", 5, 3, 2, 0, 3),
    ],
    "measures_by_calendar": [
        *(
            row
            for period in ("ALL", "2025", "2025-Q1")
            for row in (
                (period, "ALL", 5, 2, 10, 7, 6, 6 / 7, 4),
                (period, "weekday", 4, 1, 7, 7, 6, 6 / 7, 4),
                (period, "weekend", 1, 1, 3, 0, 0, None, 1),
            )
        ),
        ("2025-01", "ALL", 5, 2, 10, 2, 2, 1.0, 3),
        ("2025-01", "weekday", 4, 1, 7, 2, 2, 1.0, 3),
        ("2025-01", "weekend", 1, 1, 3, 0, 0, None, 1),
        ("2025-02", "ALL", 0, 0, 0, 5, 4, 4 / 5, 3),
        ("2025-02", "weekday", 0, 0, 0, 5, 4, 4 / 5, 3),
    ],
    "measures_by_instructor": [
        ("Soto", 2, 0, 1, 7, 2, 2, 1, parse_month_day("01-07")),
        ("Vega", 3, 2, 1, 3, 2, 2, 2, parse_month_day("01-06")),
    ],
    "measures_over_time": [
        (parse_month_day("01-06"), 2, 0, 2, 3, None, 0),
        (parse_month_day("01-07"), 2, 2, 4, 7, 1.0, 0),
        (parse_month_day("01-11"), 1, 0, 5, 10, 1.0, 0),
        (parse_month_day("02-03"), 0, 4, 0, 10, 5 / 6, 0),
        (parse_month_day("02-13"), 0, 1, 0, 10, 4 / 5, 0),
    ],
    "risk_transitions": [
        ("BAJO", "BAJO", 1, 0, 0),
        ("MEDIO", "ALTO", 1, 0, 1),
        ("MEDIO", "CRITICO", 1, 1, 0),
        ("MEDIO", "MEDIO", 1, 0, 0),
        ("NEW", "CRITICO", 1, 1, 0),
    ],
    "process_speed_cohorts": [
        (parse_month_day("01-01"), 3, 2, 28, 33.0, 37.0),
        (parse_month_day("02-01"), 1, 0, None, None, None),
    ],
    "licence_before_completion": [
        (1, parse_month_day("01-20"), False, True, True),
        (3, date(2026, 3, 2), False, False, False),
        (4, parse_month_day("03-01"), False, False, False),
        (5, date(2026, 3, 12), False, False, False),
    ],
    "alert_policy_comparison": [
        (1, 3, 10, 2, 0, 0),
        (2, 6, 0, 3, 4, 2),
        (3, 1, 1, 1, 1, 1),
    ],
    "alert_digests": [
        (1, "daily", parse_month_day("01-07"), 2, 2, "CEA completado en 1 días"),
        (3, "immediate", date(2026, 3, 2), 1, 1, LICENCE_ALERT),
        (4, "immediate", date(2026, 3, 12), 1, 1, LICENCE_ALERT),
        (
            5,
            "immediate",
            parse_month_day("02-13"),
            1,
            1,
            "Examen coordinacion con resultados contradictorios el 2025-02-13",
        ),
    ],
    "investigation_queue": [
        (1, 3, 1, 1, 0, date(2026, 3, 2)),
        (2, 5, 1, 0, 0, date(2026, 3, 12)),
    ],
    "quality_rule_checks": [
        (1, 9, 2, 2 / 9, "passed"),
        (2, 9, 2, 2 / 9, "failed"),
        (3, 9, 3, 3 / 9, "failed"),
        (4, 8, 2, 2 / 8, "passed"),
        (5, 6, 3, 3 / 6, "failed"),
        (6, None, None, None, "invalid"),
    ],
    "layer_reconciliation": [
        ("classes", parse_month_day("06-01"), 9, 2, 1, 1, 0, 5),
        ("exams", parse_month_day("06-01"), 7, 0, 0, 0, 1, 6),
        ("exams", date(2026, 2, 1), 1, 0, 0, 0, 0, 1),
        ("registry", parse_month_day("06-01"), 3, 0, 0, 0, 2, 1),
        ("registry", date(2026, 2, 1), 3, 0, 0, 0, 0, 3),
    ],
    # The two scores always sum to 1/2. Their difference starts at 1/2 and gets 4x closer to 1/3 with each iteration.
    "risk_propagation": [
        ("Soto", 2, 1, (1 / 2 + (1 / 3 + 4**-9 / 6)) / 2),
        ("Vega", 2, 0, (1 / 2 - (1 / 3 + 4**-9 / 6)) / 2),
    ],
    "recoverable_ids": [
        ("classes", 7, "CC 3", 3, True),
        ("classes", 8, "1.234", 1234, False),
    ],
    "completion_gaps": [
        (subject_id, tier, ["no_theory_class", "no_practice_class", *exam_gaps])
        for subject_id, tier, exam_gaps in (
            (
                3,
                "CRITICO",
                ["no_medical_exam", "no_psychological_exam", "no_coordination_exam"],
            ),
            (
                4,
                "MEDIO",
                ["no_psychological_exam", "no_coordination_exam", "failed_exam"],
            ),
            (
                5,
                "CRITICO",
                ["no_medical_exam", "no_psychological_exam", "no_coordination_exam"],
            ),
        )
    ],
}


@pytest.fixture(scope="module")
def school(spark, tmp_path_factory) -> str:
    """Write a dataset where Ruiz and Ruis each teach 11 classes in one day and share subject 11, while Marta teaches
    12 classes in one day under three spellings of her name."""

    def make_class_rows(
        instructor: str, subject_ids: range, month_day: str
    ) -> list[tuple]:
        return [
            (str(subject_id), "Teorica", "1", instructor, f"2025-{month_day}")
            for subject_id in subject_ids
        ]

    exam_results = {
        1: "Aprobado",
        2: "Aprobado",
        11: "Reprobado",
        12: "Aprobado",
        31: "Reprobado",
        50: "Reprobado",
    }
    return write_data_folder(
        tmp_path_factory.mktemp("school"),
        class_feed=feed(
            *make_class_rows("Ruiz", range(1, 12), "03-04"),
            *make_class_rows("Ruis", range(11, 22), "03-05"),
            *make_class_rows("Ruis", range(21, 22), "03-14"),
            *make_class_rows("Marta Jimenez", range(31, 36), "03-04"),
            *make_class_rows("Marta Jiménez", range(36, 40), "03-04"),
            *make_class_rows("Marta Gimenez", range(40, 43), "03-04"),
        ),
        exam_feed=feed(
            *(
                (str(subject_id), "Medico", result, "2025-03-20")
                for subject_id, result in exam_results.items()
            )
        ),
    )


EXPECTED_SCHOOL_RESULTS = {
    "fraud_rings": [(subject_id, 1, 20, 2) for subject_id in range(1, 21)],
    "instructor_aliases": [
        ("Marta Gimenez", 3, "Marta Jimenez", 3, 12),
        ("Marta Jimenez", 5, "Marta Jimenez", 3, 12),
        ("Marta Jiménez", 4, "Marta Jimenez", 3, 12),
        ("Ruis", 12, "Ruis", 1, 12),
        ("Ruiz", 11, "Ruiz", 1, 11),
    ],
    "alert_overload_by_alias": [
        ("Marta Jimenez", parse_month_day("03-04"), 12, 3, True),
        ("Ruis", parse_month_day("03-05"), 11, 1, False),
        ("Ruiz", parse_month_day("03-04"), 11, 1, False),
    ],
    "alert_instructor_collusion": [("Ruiz", parse_month_day("03-20"), 3, 3, 2, 2 / 3)],
    "instructor_pass_outliers": [
        ("Marta Jimenez", 1, 0, -1.0, False),
        ("Ruis", 2, 1, 0.0, False),
        ("Ruiz", 3, 2, 3**-0.5, False),
    ],
}


@pytest.mark.parametrize(
    ("folder", "name", "expected"),
    [
        pytest.param(fixture_name, query_name, rows, id=query_name)
        for fixture_name, cases in (
            ("town", EXPECTED_TOWN_RESULTS),
            ("school", EXPECTED_SCHOOL_RESULTS),
        )
        for query_name, rows in cases.items()
    ],
)
def test_query_returns_expected_rows(spark, request, folder, name, expected):
    assert collect_sorted_rows(
        QUERIES[name](spark, request.getfixturevalue(folder))
    ) == approx_rows(sorted(expected))


def test_month_end_risk_is_based_on_event_dates(spark, town):
    rows = collect_sorted_rows(QUERIES["risk_month_ends"](spark, town))
    assert len(rows) == 72
    for month_end, expected_counts in {
        date(2024, 12, 31): {},
        parse_month_day("01-31"): {"CRITICO": 1, "MEDIO": 2},
        parse_month_day("02-28"): {"BAJO": 1, "ALTO": 1, "MEDIO": 2},
        parse_month_day("03-31"): {"BAJO": 1, "ALTO": 1, "MEDIO": 1, "CRITICO": 1},
        date(2026, 2, 28): {"BAJO": 1, "ALTO": 1, "MEDIO": 2},
        date(2026, 3, 31): {"BAJO": 1, "ALTO": 1, "MEDIO": 1, "CRITICO": 2},
    }.items():
        assert {
            tier: count
            for snapshot_date, tier, count in rows
            if snapshot_date == month_end and count
        } == expected_counts


def test_robust_scores_are_scaled_distances_from_median(spark, tmp_path):
    hours_by_subject = {1: "1", 2: "2", 3: "3", 4: "5", 5: "40"}
    classes = feed(
        *(
            (str(subject_id), "Teorica", hours, "Vega", "2025-01-06")
            for subject_id, hours in hours_by_subject.items()
        )
    )
    scores_df = QUERIES["anomaly_robust_scores"](
        spark, write_data_folder(tmp_path, class_feed=classes)
    )
    assert collect_sorted_rows(scores_df.filter("subject_id != 3")) == [
        (
            subject_id,
            pytest.approx(distance / (2 * 1.4826)),
            "total_hours",
            subject_id == 5,
        )
        for subject_id, distance in ((1, 2), (2, 1), (4, 2), (5, 37))
    ]
