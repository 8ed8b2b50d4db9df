"""Row-level lineage from each subject's verdict to the source file lines that support it."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    lit,
    struct,
    when,
)

from permitlake.config import DEFAULT_POLICY, Policy
from permitlake.feeds import Feeds
from permitlake.operators.frames import union_by_name


def _explode_finding_citations(
    df: DataFrame, findings: Mapping[str, Column]
) -> DataFrame:
    matched_findings = array_compact(
        array(*(when(condition, name) for name, condition in findings.items()))
    )
    source_location = ("file_id", col("row_seq").alias("line_no"))
    citation = struct(
        "event_date", "loaded_at", *source_location, "file_hash", "row_hash"
    )
    return df.select(
        "subject_id",
        explode(matched_findings).alias("finding"),
        citation.alias("citation"),
    )


def build_verdict_lineage(
    silver: Feeds, verdicts: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the `risk_tier`, `evidence_rows` count and source of the latest row for each subject and finding.

    The findings are each required exam, 'failed_exam', 'theory', 'practice' and 'licence'. The silver tables must
    be built from files. They exclude rejected and superseded rows, so those are never counted or cited.
    """
    exam_findings = {
        name: col("exam_type") == name for name in policy.required_exams
    } | {"failed_exam": ~col("passed")}
    evidence = union_by_name(
        [
            _explode_finding_citations(
                silver.classes,
                {"theory": col("is_theory"), "practice": col("is_practice")},
            ),
            _explode_finding_citations(silver.exams, exam_findings),
            _explode_finding_citations(silver.registry, {"licence": lit(True)}),
        ]
    )
    return (
        evidence.groupBy("subject_id", "finding")
        .agg(count("*").alias("evidence_rows"), F.max("citation").alias("citation"))
        .join(verdicts.select("subject_id", "risk_tier"), "subject_id")
        .select("subject_id", "finding", "risk_tier", "evidence_rows", "citation.*")
        .drop("loaded_at")
    )
