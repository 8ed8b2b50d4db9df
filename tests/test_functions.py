"""Tests for column expressions, using edge cases and Python reference results. All test data is synthetic."""

import csv
import hashlib
import io
import re
from datetime import date
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit
from permitlake.functions.dates import is_weekend, period_labels, to_utc_date
from permitlake.functions.numbers import percentage, round_two_decimals
from permitlake.functions.parsing import parse_date, parse_id, parse_integer, repair_id
from permitlake.functions.text import (
    WHITESPACE,
    clean_category,
    clean_name,
    fold_accents,
    row_hash,
)
from permitlake.operators.frames import create_literal_df
from tests.support import parse_utc_timestamp

few_examples = settings(max_examples=15, deadline=None, database=None, derandomize=True)


def evaluate(spark, expression, values, data_type="string") -> list:
    df = create_literal_df(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def assert_expression_results(
    spark, expression, cases: dict, data_type="string"
) -> None:
    assert (
        dict(zip(cases, evaluate(spark, expression, cases, data_type), strict=True))
        == cases
    )


def test_parse_id_accepts_only_ascii_digits_within_int64_range(spark):
    valid = {
        "123": 123,
        "007": 7,
        " 7\t": 7,
        "7\n": 7,
        "\xa07": 7,
        "0" * 40 + "1": 1,
        str(2**63 - 1): 2**63 - 1,
    }
    invalid = [
        None,
        "",
        " ",
        "abc",
        "-1",
        "+1",
        "1.0",
        "1e3",
        "1 2",
        "１２",
        "٣",
        str(2**63),
    ]
    assert_expression_results(spark, parse_id("x"), valid | dict.fromkeys(invalid))


def test_repair_id_recovers_formatted_ids_unless_digits_were_lost(spark):
    repairable = [
        "DOC1234567",
        "cc 1234567",
        "+1234567",
        "1.234.567",
        " 1234567.0",
        "１２３４５６７",
    ]
    unrepairable = [
        None,
        "",
        "sin documento",
        "1.234E+6",
        "1234567.5",
        "12.34.567",
        "DOC" + "9" * 20,
    ]
    assert_expression_results(
        spark,
        repair_id("x"),
        dict.fromkeys(repairable, 1_234_567) | dict.fromkeys(unrepairable),
    )


def test_parse_integer_accepts_only_whole_numbers_within_int32_range(spark):
    valid = {
        "3": 3,
        "-2": -2,
        "+1": 1,
        "3.0": 3,
        "1e1": 10,
        "20E-1": 2,
        " 02\t": 2,
        "4.": 4,
        "-0.0": 0,
        "0e999": 0,
    }
    bounds = {
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
        "2147483648": None,
        "-2147483649": None,
    }
    invalid = [
        None,
        "",
        ".",
        "1.5",
        "2h",
        "2,5",
        "2d",
        "0x10",
        "NaN",
        "Infinity",
        "1e999",
    ]
    beyond_double_precision = ["2.0000000000000000001", "1e-400"]
    assert_expression_results(
        spark,
        parse_integer("x"),
        valid | bounds | dict.fromkeys(invalid + beyond_double_precision),
    )


@few_examples
@given(
    st.lists(
        st.from_regex(r"[+-]?[0-9]{1,11}(\.0{0,20}[0-9]?)?(e-?[0-9])?", fullmatch=True),
        min_size=20,
    )
)
def test_parse_integer_matches_python_decimal(spark, texts):
    numbers = map(Decimal, texts)
    expected = [
        int(n) if n == int(n) and -(2**31) <= n < 2**31 else None for n in numbers
    ]
    assert evaluate(spark, parse_integer("x"), texts) == expected


def test_parse_date_accepts_only_valid_dates_in_supported_formats(spark):
    same_day = [
        "2025-01-02",
        "01/02/2025",
        " 2025-01-02\t",
        "2025-01-02 00:00:00",
        "2025-01-02T23:59:59",
    ]
    edge_cases = {
        "1678-01-01": date(1678, 1, 1),
        "12/31/2261": date(2261, 12, 31),
        "2024-02-29": date(2024, 2, 29),
    }
    invalid_dates = [
        "2025-02-30",
        "1900-02-29",
        "31/12/2025",
        "0000-00-00",
        "1677-12-31",
        "2262-01-01",
        "9999-12-31",
    ]
    malformed = [
        None,
        "",
        "2025",
        "2025-1-2",
        "1/2/2025",
        "2025-01-02 aprox",
        "２０２５-01-02",
        "45568",
    ]
    invalid_times = [
        "2025-01-02 24:00:00",
        "2025-01-02 10:00",
        "2025-01-02 10:00:60",
        "01/02/2025 10:00:00",
    ]
    cases = (
        dict.fromkeys(same_day, date(2025, 1, 2))
        | edge_cases
        | dict.fromkeys(invalid_dates + malformed + invalid_times)
    )
    assert_expression_results(spark, parse_date("x"), cases)


def test_clean_category_only_lowercases_and_trims_unicode_whitespace(spark):
    padded = {text: "a" for space in WHITESPACE for text in (f"{space}A", f"A{space}")}
    assert_expression_results(
        spark,
        clean_category("x"),
        padded | {None: None, "": "", " ": "", "PRÁCTICA": "práctica", "É  B": "é  b"},
    )


def test_clean_name_converts_to_title_case(spark):
    cases = {
        "\to'neil DE-la cruz\t": "O'Neil De-La Cruz",
        "Ana Paz-Ruiz": "Ana Paz-Ruiz",
        "AnaPaz": "Anapaz",
        'ÑANDÚ  "él",x2y': 'Ñandú  "Él",X2Y',
        " ": "",
        None: None,
    }
    assert_expression_results(spark, clean_name("x"), cases)


@few_examples
@given(st.lists(st.text("abÑéZ '-\t\xa0.1", max_size=12), min_size=20))
def test_clean_name_matches_python_strip_and_title(spark, names):
    assert evaluate(spark, clean_name("x"), names) == [
        name.strip().title() for name in names
    ]


def test_fold_accents_handles_composed_and_decomposed_characters(spark):
    assert_expression_results(
        spark,
        fold_accents("x"),
        {
            "médico": "medico",
            "me\N{COMBINING ACUTE ACCENT}dico": "medico",
            "ñü à": "nu à",
        },
    )


def test_row_hash_encodes_nulls_as_nan(spark):
    hashes = evaluate(spark, row_hash(["x", "x"]), [None, "é"])
    assert hashes == [
        hashlib.md5(text.encode()).hexdigest() for text in ("nan|nan", "é|é")
    ]


def test_rounding_is_half_to_even(spark):
    assert_expression_results(
        spark, percentage(col("x"), lit(800)), {1: 0.12, 3: 0.38, 800: 100.0}, "bigint"
    )
    assert_expression_results(
        spark, percentage(lit(1), col("x")), {3: 33.33, 0: None}, "bigint"
    )
    assert_expression_results(
        spark, round_two_decimals(col("x")), {0.125: 0.12, 0.375: 0.38}, "double"
    )


def test_date_functions_ignore_session_time_zone(spark):
    utc_dates = {
        parse_utc_timestamp("2026-01-01 00:00"): date(2026, 1, 1),
        parse_utc_timestamp("1969-12-31 23:59:59.5"): date(1969, 12, 31),
    }
    assert_expression_results(spark, to_utc_date("x"), utc_dates, "timestamp")
    assert_expression_results(
        spark,
        is_weekend("x"),
        {date(2025, 3, day): day in (1, 2) for day in range(1, 8)},
        "date",
    )
    assert_expression_results(
        spark,
        array(*period_labels("x")),
        {date(1900, 4, 1): ["1900-04", "1900-Q2", "1900"]},
        "date",
    )
