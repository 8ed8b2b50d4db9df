"""Prepare training tokens from raw documents: toxicity filtering, deduplication, decontamination, redaction, encoding.

Each stage takes the session, the previous stage's output, and the data directory containing the `labels` and
`benchmark` tables. All stages but the last preserve their input columns, including extra ones. Every stage accepts
empty input and nulls in any column; null or empty text is never flagged as a near-duplicate or as contaminated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, struct, xxhash64

from permitlake.llm.decontamination import find_benchmark_matches
from permitlake.llm.near_duplicates import group_near_duplicates
from permitlake.llm.pieces import PieceVocabulary
from permitlake.llm.pii import fit_tagger, redact_pii
from permitlake.llm.pii_examples import create_synthetic_examples
from permitlake.llm.queries import TOXICITY_THRESHOLD
from permitlake.llm.segmentation import encode_pieces
from permitlake.llm.tasks import configure_arrow_batch_size
from permitlake.llm.toxicity import fit_toxicity
from permitlake.operators.frames import repartition_small_scan
from permitlake.operators.joins import null_safe_anti_join
from permitlake.sources.tables import read_table
from permitlake.storage.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents scored as toxic by a model fitted on the labelled ones. Drops nothing if there are no labels."""
    configure_arrow_batch_size(spark)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return docs.filter(model.score("text") < TOXICITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group, then deduplicate on id and text."""
    configure_arrow_batch_size(spark)
    duplicate_ids = materialize(
        group_near_duplicates(docs).filter("NOT kept").select("doc_id")
    )
    canonical_docs = null_safe_anti_join(docs, duplicate_ids, ["doc_id"])
    hashed_docs = canonical_docs.select(
        "doc_id", xxhash64("text").alias("digest"), struct("*").alias("row")
    )
    return hashed_docs.dropDuplicates(["doc_id", "digest"]).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that hold no benchmark item. Rows that share an id, null included, stay or go together."""
    leaked_ids = materialize(
        find_benchmark_matches(docs, read_table(spark, data_dir, "benchmark"))
        .select("doc_id")
        .distinct()
    )
    return null_safe_anti_join(docs, leaked_ids, ["doc_id"])


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace PII with placeholders such as `[EMAIL]` in every row, and recompute `n_chars` if present."""
    configure_arrow_batch_size(spark)
    redacted = redact_pii(docs, fit_tagger(create_synthetic_examples(spark)))
    return (
        redacted.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else redacted
    )


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise each row, returning `doc_id`, sampled `piece_ids`, `n_pieces` and a `lossless` round-trip flag."""
    configure_arrow_batch_size(spark)
    return encode_pieces(docs, PieceVocabulary.load())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materialising each stage's output as Parquet."""
    docs = repartition_small_scan(read_table(spark, sf_dir, "documents"), "doc_id")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
