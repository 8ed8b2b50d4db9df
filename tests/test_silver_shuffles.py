"""Tests that the silver layer does not shuffle derivable columns. All test data is synthetic."""

import re

import pytest

from permitlake.feeds import CLASSES, EXAMS
from permitlake.plans.bronze import typed
from permitlake.plans.silver import build_silver_table
from permitlake.storage.scratch import materialize
from tests.support import RUN, make_raw_feed, collect_sorted_rows


@pytest.mark.parametrize("spec", [CLASSES, EXAMS], ids=lambda spec: spec.name)
def test_shuffle_excludes_columns_derived_from_raw_type(spark, capsys, spec):
    build_silver_table(
        materialize(typed(make_raw_feed(spark, spec, []), spec)), spec, RUN
    ).explain("formatted")
    (shuffled_columns,) = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    type_columns = [
        name
        for name in re.findall(r"(\w+)#", shuffled_columns)
        if name.endswith("_type") or name.startswith("is_")
    ]
    assert type_columns == [f"raw_{spec.grain[-1]}"]


def test_silver_preserves_raw_hours_and_derives_type_flags(spark):
    raw_to_parsed_hours = {"2": 2, "02": 2, "3.0": 3, "2h": None, "": None, None: None}
    classes = [
        (str(subject_id), " PRACTICA", raw_hours, "Vega", "2025-01-01")
        for subject_id, raw_hours in enumerate(raw_to_parsed_hours)
    ]
    silver_df = build_silver_table(
        typed(make_raw_feed(spark, CLASSES, classes), CLASSES), CLASSES, RUN
    )
    columns = (
        "subject_id",
        "raw_class_hours",
        "class_hours",
        "class_type",
        "is_practice",
        "is_theory",
    )
    assert collect_sorted_rows(silver_df, *columns) == [
        (subject_id, *hours_pair, "practica", True, False)
        for subject_id, hours_pair in enumerate(raw_to_parsed_hours.items())
    ]
