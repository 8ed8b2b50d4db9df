"""Change detection between two versions of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, isnotnull, isnull, struct, when

from permitlake.operators.joins import null_safe_join_condition

ADDED = "added"
REMOVED = "removed"
CHANGED = "changed"


def diff_by_key(
    old: DataFrame, new: DataFrame, key_cols: Sequence[str], compare_cols: Sequence[str]
) -> DataFrame:
    """Return one row per key that was added, removed, or changed in any of `compare_cols`. Comparisons are null-safe.

    The result has the key columns, `change_kind`, and each side's other columns as the structs `old` and `new`,
    null for a missing side. Each side must have at most one row per key, so the join cannot be skewed.
    """

    def pack_values(df: DataFrame, side: str) -> DataFrame:
        values = struct(*(name for name in df.columns if name not in key_cols))
        return df.select(*key_cols, values.alias(side)).alias(f"{side}_rows")

    joined = pack_values(old, "old").join(
        pack_values(new, "new"),
        null_safe_join_condition("old_rows", "new_rows", key_cols),
        "full",
    )
    change_kind = (
        when(isnull("old"), ADDED)
        .when(isnull("new"), REMOVED)
        .when(~null_safe_join_condition("old", "new", compare_cols), CHANGED)
    )
    return joined.select(
        *(
            coalesce(f"old_rows.{name}", f"new_rows.{name}").alias(name)
            for name in key_cols
        ),
        change_kind.alias("change_kind"),
        "old",
        "new",
    ).filter(isnotnull("change_kind"))
