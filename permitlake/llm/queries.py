"""Predefined queries that apply each corpus operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, sha2, size

from permitlake.llm.decontamination import flag_contamination
from permitlake.llm.extraction import extract_main_text
from permitlake.llm.language_model import score_documents
from permitlake.llm.near_duplicates import group_near_duplicates
from permitlake.llm.pieces import PieceVocabulary
from permitlake.llm.pii import PATTERN_KINDS, detect_pii, fit_tagger, format_spans
from permitlake.llm.pii_examples import create_synthetic_examples
from permitlake.llm.quality import REPETITIVE, TOO_SHORT, apply_quality_rules
from permitlake.llm.segmentation import encode_pieces
from permitlake.llm.substrings import remove_repeated_passages
from permitlake.llm.tasks import configure_arrow_batch_size
from permitlake.llm.token_counts import WordPieceCounter, count_tokens
from permitlake.llm.toxicity import fit_toxicity
from permitlake.operators.frames import repartition_small_scan
from permitlake.sources.tables import read_table

TOXICITY_THRESHOLD = 0.7


def _read_documents(
    spark: SparkSession, data_dir: str, table: str = "documents", key: str = "doc_id"
) -> DataFrame:
    configure_arrow_batch_size(spark)
    return repartition_small_scan(read_table(spark, data_dir, table), key)


def _is_in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document is in the given fold, based on the CRC32 of its ID. Null IDs match no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each document holds a benchmark item, even with other numbers, names or units, and which one."""
    return flag_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the group's retained representative."""
    return group_near_duplicates(_read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a third of the labels for evaluation."""
    docs = _read_documents(spark, data_dir)
    is_held_out = _is_in_fold(1, 3)
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored_df = docs.select(
        "doc_id", is_held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a reproducible SentencePiece encoding of each document, with a round-trip decoding check."""
    return encode_pieces(_read_documents(spark, data_dir), PieceVocabulary.load())


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, whether it is too short or repetitive, and whether it passes all rules."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    quality_df = apply_quality_rules(
        _read_documents(spark, data_dir), report=count_columns
    )
    signals = {name: col(name) for name in count_columns}
    base_failed = TOO_SHORT.verdict(signals) | REPETITIVE.verdict(signals)
    return quality_df.select(
        "doc_id",
        *count_columns,
        base_failed.alias("base_failed"),
        "kept",
        "rejected_by",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document, returning counts and a digest of the pattern matches, plus all detected spans."""
    pii_df = detect_pii(
        _read_documents(spark, data_dir), fit_tagger(create_synthetic_examples(spark))
    )
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return pii_df.select(
        "doc_id",
        *map(count_spans, PATTERN_KINDS),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words and greedy WordPiece tokens using the default SentencePiece vocabulary."""
    return count_tokens(
        _read_documents(spark, data_dir),
        WordPieceCounter.from_sentence_pieces(PieceVocabulary.load()),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's probability and perplexity under a corpus model trained with one seventh held out."""
    is_held_out = _is_in_fold(2, 7)
    scored_df = score_documents(
        _read_documents(spark, data_dir).withColumn("training", ~is_held_out),
        "training",
    )
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), *scored_df.columns[1:]
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus from each document, and report the removed ranges."""
    return remove_repeated_passages(_read_documents(spark, data_dir))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main content as plain text, with its character count."""
    articles_df = extract_main_text(
        _read_documents(spark, data_dir, "pages", "page_id")
    )
    return articles_df.withColumn("n_chars", length("text").cast("bigint"))
