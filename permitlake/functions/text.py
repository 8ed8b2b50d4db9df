"""Normalisation and hashing of manually entered text.

Expressions used in every plan are written as SQL strings, so each needs only one JVM call.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, regexp_replace, translate

# The characters with Unicode's White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_NORMALISED_NAME = r"^\p{Lu}\p{Ll}*(?:[ -]\p{Lu}\p{Ll}*)*+\z"


def build_trim_sql(col_name: str) -> str:
    """Return a SQL expression that trims leading and trailing Unicode whitespace from a column."""
    return f"btrim({col_name}, '{WHITESPACE}')"


def is_not_blank(col_name: str) -> Column:
    """Check whether the column contains a non-whitespace character. Returns false for null."""
    return expr(f"({build_trim_sql(col_name)} != '') IS TRUE")


def clean_category(col_name: str) -> Column:
    """Trim and lowercase a categorical value such as a type, result or status.

    Checking the first and last byte is several times cheaper than trimming, and most values need no trim.
    """
    is_trimmed = f"{col_name} >= '!' AND {col_name} < '~' AND substr(binary({col_name}), -1) BETWEEN X'21' AND X'7E'"
    return expr(f"lower(if({is_trimmed}, {col_name}, {build_trim_sql(col_name)}))")


def clean_name(col_name: str) -> Column:
    """Trim a person's name and title-case each run of letters: "o'neil DE-la" becomes "O'Neil De-La".

    `initcap` only treats spaces as word boundaries, so names with other separators get a temporary space
    before each run of letters. Names that are already normalised are returned unchanged.
    """
    trimmed = build_trim_sql(col_name)
    return expr(rf"""
        CASE
            WHEN {col_name} RLIKE r'{_NORMALISED_NAME}' THEN {col_name}
            WHEN {col_name} RLIKE r'^[\pL ]*\z' THEN initcap(trim({col_name}))
            ELSE regexp_replace(initcap(regexp_replace({trimmed}, r'\pL+', ' $0')), r' (?=\pL)', '')
        END
    """)


def unaccent(text: Column | str) -> Column:
    """Replace Spanish accented letters with their ASCII equivalents. Expects lowercase input."""
    return translate(text, "áéíóúüñ", "aeiouun")


def fold_accents(text: Column | str) -> Column:
    """Apply `unaccent` and also remove combining diacritical marks."""
    return regexp_replace(unaccent(text), r"[\x{300}-\x{36f}]", "")


def is_one_of(col_name: str, values: Sequence[str]) -> Column:
    """Check whether the column value is in `values`. Returns false for null."""
    return coalesce(col(col_name).isin(*values), lit(False))


def row_hash(fields: Sequence[str]) -> Column:
    """Return the MD5 of the raw fields joined by '|', with nulls encoded as 'nan'.

    The separator is not escaped, so different rows can share a hash: never deduplicate on it.
    """
    fields_sql = ", ".join(f"coalesce({field}, 'nan')" for field in fields)
    return expr(f"md5(concat_ws('|', {fields_sql}))")
