"""Strict parsers for ids, hours and dates. Each returns null for invalid input and never raises.

Spark's casts are too permissive ('+7' as an id, '2025' as a date), so a regex validates the format first.
Each parser starts with a fast path for the common, unpadded format, which covers nearly every row.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from permitlake.functions.text import build_trim_sql

# Valid dates fall within these years. This limits the calendar to 213,301 days and 7,008 months,
# which bounds the size of every per-day window, array and broadcast in this library.
FIRST_YEAR, LAST_YEAR = 1678, 2261

_DIGITS = r"^[0-9]+\z"
# A number with an optional document prefix or sign, dot thousands separators, or spreadsheet-style '.0' suffix.
_FORMATTED_ID = (
    r"^(?:[A-Za-z]{1,3} ?|[+-])?([0-9]{1,3}(?:\.[0-9]{3})+|[0-9]+)(?:\.0)?\z"
)
_DECIMAL = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_COMMON_ISO_DATE = r"^20[0-9]{2}-[0-9]{2}-[0-9]{2}\z"
_ISO_DATE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"
_MONTH_FIRST_DATE = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z"


def parse_id(col_name: str) -> Column:
    """Parse a subject id. The trimmed string must contain only ASCII digits and fit a signed 64-bit integer."""
    trimmed = build_trim_sql(col_name)
    return expr(f"""
        try_cast(CASE
            WHEN {col_name} RLIKE r'{_DIGITS}' THEN {col_name}
            WHEN {trimmed} RLIKE r'{_DIGITS}' THEN {trimmed}
        END AS bigint)
    """)


def repair_id(col_name: str) -> Column:
    """Extract the numeric id from values such as 'DOC123', '+123', '1.234.567' or '123.0'. Accepts full-width digits.

    Scientific notation such as '1.2E+10' has lost precision, so it returns null.
    """
    normalised = (
        f"translate({build_trim_sql(col_name)}, '０１２３４５６７８９', '0123456789')"
    )
    return expr(
        f"try_cast(replace(nullif(regexp_extract({normalised}, r'{_FORMATTED_ID}'), ''), '.') AS bigint)"
    )


def parse_integer(col_name: str) -> Column:
    """Parse a whole number that fits a 32-bit integer: '3', '-2', '3.0' or '1e1', but not '1.5'.

    Valid values have at most ten significant digits. At that precision, casting to double cannot lose
    a fractional part, except by underflowing to zero.
    """
    trimmed = build_trim_sql(col_name)
    value = f"try_cast({trimmed} AS double)"
    significant_digits = (
        f"length(btrim(regexp_replace({trimmed}, '[eE].*|[^0-9]', ''), '0'))"
    )
    return expr(f"""
        CASE
            WHEN {col_name} RLIKE r'{_DIGITS}' THEN try_cast({col_name} AS int)
            WHEN {trimmed} NOT RLIKE r'{_DECIMAL}' THEN NULL
            WHEN {significant_digits} > if({value} = 0, 0, 10) THEN NULL
            WHEN {value} % 1 = 0 THEN try_cast({value} AS int)
        END
    """)


def parse_date(col_name: str) -> Column:
    """Parse a valid calendar date in `yyyy-MM-dd` (optionally followed by `HH:mm:ss`) or `MM/dd/yyyy` format."""
    year_first = f"regexp_replace({build_trim_sql(col_name)}, r'{_MONTH_FIRST_DATE}', '$3-$1-$2')"
    iso_date = f"regexp_extract({year_first}, r'{_ISO_DATE}')"
    return expr(f"""
        try_cast(CASE
            WHEN {col_name} RLIKE r'{_COMMON_ISO_DATE}' THEN {col_name}
            WHEN {iso_date} BETWEEN '{FIRST_YEAR}-01-01' AND '{LAST_YEAR}-12-31' THEN {iso_date}
        END AS date)
    """)
