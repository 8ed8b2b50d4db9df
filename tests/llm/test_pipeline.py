"""Tests for each stage of the corpus pipeline. All texts, insults and addresses are synthetic."""

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from permitlake.llm.pieces import PieceVocabulary
from permitlake.llm.segmentation import decode_pieces
from permitlake.operators.frames import create_literal_df
from permitlake.storage.scratch import materialize
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    make_documents,
    prose,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows

BENCHMARK_TEXT = prose("benchmark item", 30)
CLEAN_DOCS = [(doc_id, prose(doc_id, 80)) for doc_id in range(100, 160)]
TOXIC_DOCS = [
    (doc_id, " gronk ".join(prose((doc_id, part), 20) for part in range(4)))
    for doc_id in range(200, 230)
]
NEAR_DUPLICATE_DOCS = [(300, CLEAN_DOCS[0][1]), (301, f"{CLEAN_DOCS[1][1]} more")]
CONTAMINATED_DOCS = [(400, f"{prose('before', 40)} {BENCHMARK_TEXT}")]
PII_DOCS = [(500, f"{prose('private', 40)} mail someone@mail.example.com")]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    label_rows = [
        (doc_id, int(doc_id >= 200)) for doc_id, _ in CLEAN_DOCS[:50] + TOXIC_DOCS[:20]
    ]
    docs_df = create_literal_df(
        spark,
        CLEAN_DOCS
        + TOXIC_DOCS
        + NEAR_DUPLICATE_DOCS
        + CONTAMINATED_DOCS
        + PII_DOCS
        + EDGE_CASE_ROWS,
        DOCUMENT_SCHEMA,
    )
    enriched_df = docs_df.selectExpr(
        "*", "string(NULL) AS lang", "bigint(length(text)) AS n_chars"
    )
    tables = {
        "documents": with_clashing_columns(enriched_df),
        "labels": create_literal_df(spark, label_rows, "doc_id bigint, toxic int"),
        "benchmark": create_literal_df(
            spark, [(0, BENCHMARK_TEXT)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, data_dir):
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    remaining_ids = [doc_id for doc_id, *_ in collect_sorted_rows(docs_df)]
    for (_, stage), dropped_docs in zip(
        corpus_pipeline.STAGES,
        (TOXIC_DOCS, [*NEAR_DUPLICATE_DOCS, (5, "its repeat")], CONTAMINATED_DOCS, []),
    ):
        result_df = materialize(stage(spark, docs_df, data_dir))
        for doc_id, _ in dropped_docs:
            remaining_ids.remove(doc_id)
        assert [
            doc_id for (doc_id,) in collect_sorted_rows(result_df, "doc_id")
        ] == remaining_ids
        assert result_df.dtypes == docs_df.dtypes
        docs_df = result_df
    assert docs_df.filter("NOT n_chars <=> length(text)").isEmpty()


def test_pipeline_output_decodes_to_redacted_texts(spark, data_dir):
    encoded_df = corpus_pipeline.run(spark, data_dir)
    texts = dict(
        collect_sorted_rows(
            encoded_df.select(
                "doc_id", decode_pieces(spark, col("piece_ids"), PieceVocabulary.load())
            )
        )
    )
    assert texts == dict(CLEAN_DOCS + EDGE_CASE_ROWS) | {
        500: f"{prose('private', 40)} mail [EMAIL]"
    }


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_empty_input(spark, data_dir, stage):
    assert stage(spark, make_documents(spark, []), data_dir).collect() == []
