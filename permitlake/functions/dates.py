"""Date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    date_from_unix_date,
    floor,
    lpad,
    month,
    quarter,
    trunc,
    unix_seconds,
    weekday,
)

_SECONDS_PER_DAY = 86_400


def to_utc_date(timestamp_col: Column | str) -> Column:
    """Convert a timestamp to its UTC date."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp_col) / _SECONDS_PER_DAY).cast("int")
    )


def month_start(date_col: Column | str) -> Column:
    return trunc(date_col, "month")


def is_weekend(date_col: Column | str) -> Column:
    return weekday(date_col) >= 5


def format_date(col_name: str) -> Column:
    """Format a date column as yyyy-MM-dd."""
    return col(col_name).cast("string")


def period_labels(date_col: Column | str) -> list[Column]:
    """Return a date's month, quarter and year labels, e.g. '2025-01', '2025-Q1' and '2025'."""
    year = F.year(date_col).cast("string")
    return [
        concat_ws("-", year, lpad(month(date_col).cast("string"), 2, "0")),
        concat_ws("-Q", year, quarter(date_col).cast("string")),
        year,
    ]
