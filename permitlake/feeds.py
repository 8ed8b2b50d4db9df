"""The three feeds: driving-school classes, fitness exams and licence registry updates."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class FeedSpec:
    """A feed's required string fields and its grain: the key columns on which newer rows replace older ones."""

    name: str
    fields: tuple[str, ...]
    grain: tuple[str, ...]

    @property
    def raw_schema(self) -> str:
        """DDL schema for raw rows: source sequence number, load timestamp, and every field as a string."""
        return ", ".join(
            [
                "row_seq bigint",
                "loaded_at timestamp",
                *(f"{f} string" for f in self.fields),
            ]
        )


CLASSES = FeedSpec(
    "classes",
    fields=("subject_id", "class_type", "class_hours", "instructor", "event_date"),
    grain=("subject_id", "event_date", "class_type"),
)
EXAMS = FeedSpec(
    "exams",
    fields=("subject_id", "exam_type", "exam_result", "event_date"),
    grain=("subject_id", "event_date", "exam_type"),
)
REGISTRY = FeedSpec(
    "registry",
    fields=("subject_id", "licence_status", "event_date"),
    grain=("subject_id",),
)
FEEDS = (CLASSES, EXAMS, REGISTRY)

# Lineage columns propagated through all layers for CSV sources. Row feeds must not use these reserved names.
FILE_LINEAGE_COLUMNS = ("file_id", "file_hash", "extra_columns")


class Feeds(NamedTuple):
    """One DataFrame per feed, all at the same stage of processing."""

    classes: DataFrame
    exams: DataFrame
    registry: DataFrame

    def items(self) -> Iterator[tuple[FeedSpec, DataFrame]]:
        return zip(FEEDS, self, strict=True)

    def map(self, transform: Callable[..., DataFrame], *args) -> "Feeds":
        """Apply `transform(df, spec, *args)` to each feed."""
        return Feeds(*(transform(df, spec, *args) for spec, df in self.items()))


def get_arrival_order_columns(df: DataFrame) -> list[str]:
    """Return the columns that define arrival order. For CSV sources, `row_seq` is numbered per file."""
    return (
        ["loaded_at", "file_id", "row_seq"]
        if set(FILE_LINEAGE_COLUMNS) <= set(df.columns)
        else ["loaded_at", "row_seq"]
    )
