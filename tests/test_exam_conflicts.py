"""Tests that conflicting results are detected without aggregating every exam. All test data is synthetic."""

from datetime import date

from permitlake.feeds import EXAMS
from permitlake.jobs import layers
from permitlake.plans.bronze import typed
from permitlake.plans.silver import exam_conflicts
from tests.support import make_raw_feed, collect_sorted_rows


def test_prefilter_skips_most_passed_exams_without_missing_conflicts(
    spark, warehouse, monkeypatch
):
    input_counts = []

    def count_and_find_conflicts(exams_df):
        input_counts.append(exams_df.count())
        return exam_conflicts(exams_df)

    monkeypatch.setattr(layers, "exam_conflicts", count_and_find_conflicts)
    exams = [
        *(
            (str(subject_id), "Medico", "Aprobado", "2025-01-02")
            for subject_id in range(1000)
        ),
        (" 01", "MEDICO ", "Reprobado", "01/02/2025"),
        ("2", "Medico", None, "2025-01-02"),
        ("3", "Medico", "Reprobado", "2025-01-01"),
        ("4", None, "Reprobado", "2025-01-02"),
        ("4", None, "Aprobado", "2025-01-02"),
    ]
    layers.store_exam_conflicts(
        warehouse, typed(make_raw_feed(spark, EXAMS, exams), EXAMS)
    )
    assert collect_sorted_rows(warehouse.read(layers.EXAM_CONFLICTS)) == [
        (subject_id, date(2025, 1, 2), "medico") for subject_id in (1, 2)
    ]
    assert max(input_counts) < 50
