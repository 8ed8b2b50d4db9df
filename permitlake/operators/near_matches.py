"""Fuzzy matching of strings at edit distance 1, without pairwise comparison.

Each string is expanded into patterns by replacing one character with a wildcard or inserting a wildcard.
Two distinct strings share a pattern if and only if they differ by one substitution or insertion. Linking each
string to the minimum node of each of its patterns gives the same connected components as linking all matching pairs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, sha2, unhex

# Patterns are built from blocks of this many characters plus a hash of the surrounding text,
# so that a long string is not copied once per character.
_BLOCK_SIZE = 64


def hash_text(text: Column | str) -> Column:
    """Return the binary SHA-256 hash of a string column."""
    return unhex(sha2(text, 256))


def find_single_edit_edges(df: DataFrame, text_col: str) -> DataFrame:
    """Return edges (`src`, `dst`) between the `hash_text` values of strings that differ by one code point."""
    # The data is about to grow a hundredfold. An explicit partition count stops Spark from coalescing it first.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = (
        df.select(col(text_col).alias("text"))
        .repartition(num_partitions, "text")
        .distinct()
        .withColumn("node", hash_text("text"))
        .withColumn("blanked", explode(lit([0, 1])))
        .filter("length(text) >= blanked")
        .withColumn(
            "start",
            expr(f"explode(sequence(0, length(text) - blanked, {_BLOCK_SIZE}))"),
        )
        .selectExpr(
            "node",
            "blanked",
            f"substr(text, start + 1, {_BLOCK_SIZE - 1} + blanked) AS block",
            f"sha2(concat(start, ':', left(text, start), substr(text, start + {_BLOCK_SIZE} + blanked)), 256) AS around",
        )
    )
    pattern = expr(
        "concat(around, at, ':', left(block, at), substr(block, at + 1 + blanked))"
    )
    patterns = blocks.withColumn(
        "at", expr("explode(sequence(0, length(block) - blanked))")
    ).select("node", hash_text(pattern).alias("pattern"))
    # Distinct strings that share a pattern differ in one character, so the alphabet size bounds this window.
    min_node = F.min("node").over(Window.partitionBy("pattern"))
    return patterns.select(col("node").alias("src"), min_node.alias("dst")).filter(
        "src != dst"
    )
