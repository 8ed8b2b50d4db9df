"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from permitlake.operators.frames import create_literal_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"
# Column names that the operators use internally.
CLASHING_NAMES = """
    at count digest found_in group host item_id kept n_words node rank row score shard spans template tokens toxic
    weight window words _hash _0
""".split()


def prose(seed: object, num_words: int, vocabulary: int = 5000) -> str:
    """Generate deterministic nonsense text with a Zipf-like word frequency distribution."""
    rng = random.Random(str(seed))
    ranks = (int(vocabulary ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join("ba ke di mo lu ra se ti ño vu".split()[int(digit)] for digit in str(r))
        for r in ranks
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return words_of((text or "").encode().lower().decode())


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_literal_df(spark, enumerate(texts), DOCUMENT_SCHEMA)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CLASHING_NAMES if name not in df.columns}
    )


LONG_TEXT = prose("long", 450_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f"),
    (4, "one"),
    (5, prose("repeated", 60)),
    (5, prose("repeated", 60)),
    (None, prose("no id", 60)),
    (
        6,
        "Ünï\N{NO-BREAK SPACE}çode \N{AUTOMOBILE} 中文 \x00 \N{LOWER ONE EIGHTH BLOCK} İ\x1c\x85end",
    ),
    (7, LONG_TEXT),
    (8, "x" * 100_000),
    (-(2**63), prose("smallest id", 30)),
]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with nulls, blank and very long texts, a duplicate row, and clashing extra columns."""
    return with_clashing_columns(
        create_literal_df(spark, EDGE_CASE_ROWS, DOCUMENT_SCHEMA)
    )


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict[int | None, Row]:
    return {row[id_col]: row for row in df.collect()}
