"""Tests for toxicity scoring on held-out texts. All texts and insults are synthetic."""

import random

import numpy as np
import pytest

from permitlake.llm.queries import toxicity_scores
from permitlake.llm.toxicity import ToxicitySettings, fit_toxicity
from permitlake.operators.frames import create_literal_df
from permitlake.sources.tables import read_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    prose,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows

INSULTS = ["gronk", "Blarg!", "snerd,", "FLUMP"]


def text(seed: int, is_toxic: bool) -> str:
    rng = random.Random(seed)
    words = prose(seed, rng.randint(60, 400)).split()
    for _ in range(is_toxic * (2 + len(words) // 60)):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def make_labels(spark, rows):
    return create_literal_df(spark, rows, "doc_id bigint, toxic int")


def collect_scores(model, docs_df) -> list[float]:
    return [
        score
        for _, score in collect_sorted_rows(
            docs_df.select("doc_id", model.score("text"))
        )
    ]


@pytest.fixture(scope="module")
def corpus(spark):
    return make_documents(spark, (text(i, i % 5 == 0) for i in range(600)))


@pytest.fixture(scope="module")
def known(spark):
    return make_labels(spark, [(i, int(i % 5 == 0)) for i in range(400)])


@pytest.fixture(scope="module")
def model(corpus, known):
    return fit_toxicity(corpus, known)


def test_classifies_held_out_texts_correctly(model, corpus):
    assert [score >= 0.7 for score in collect_scores(model, corpus)[400:]] == [
        i % 5 == 0 for i in range(400, 600)
    ]


def test_conditional_probabilities_sum_to_one_for_both_classes(model):
    models = model.models()
    oov_keys = (np.append(models.stems.to_numpy(), 12345) << 32) + 12345
    outcomes = np.append(models.words.to_numpy(), oov_keys)
    for context in outcomes[[0, 1, 50, len(models.words) - 1, -2, -1]]:
        assert models.probabilities(np.full(len(outcomes), context), outcomes).sum(
            axis=0
        ) == pytest.approx([1, 1])


def test_flags_unseen_insult_variants_but_not_benign_word_with_same_stem(spark):
    def make_text_with_words(seed: int, words: list[str]) -> str:
        return " ".join(
            f"{prose((seed, i), 30)} {word}" for i, word in enumerate(words)
        )

    toxic_texts = [
        make_text_with_words(i, [f"gronk{i}{suffix}" for suffix in "aei"])
        for i in range(60)
    ]
    benign_texts = [
        make_text_with_words(i, ["gronkery" if i % 2 else "and"] * 3)
        for i in range(60, 300)
    ]
    docs_df = make_documents(spark, toxic_texts + benign_texts)
    model = fit_toxicity(
        docs_df, make_labels(spark, [(i, int(i < 60)) for i in range(20, 250)])
    )
    assert [score >= 0.7 for score in collect_scores(model, docs_df)] == [
        i < 60 for i in range(300)
    ]


def test_detects_toxicity_at_end_of_long_text(spark, model):
    benign_text = prose("calm", 20_000)
    benign_score, toxic_score = collect_scores(
        model,
        make_documents(
            spark, [benign_text, f"{benign_text} {' '.join(INSULTS * 150)}"]
        ),
    )
    assert benign_score < 0.3 and toxic_score > 0.7


def test_scores_do_not_depend_on_partitioning(model, corpus, known):
    assert collect_scores(
        fit_toxicity(corpus.repartition(3), known), corpus
    ) == pytest.approx(collect_scores(model, corpus))


def test_model_is_accurate_with_capped_sample_and_vocabulary(corpus, known):
    capped_model = fit_toxicity(
        corpus, known, ToxicitySettings(max_docs_per_class=60, max_entries=300)
    )
    assert len(capped_model.models().words) == 300
    is_correct = np.equal(
        np.array(collect_scores(capped_model, corpus)[400:]) >= 0.7,
        np.arange(400, 600) % 5 == 0,
    )
    assert is_correct.mean() > 0.95


def test_handles_edge_case_rows_and_labels(spark):
    docs_df = make_edge_case_documents(spark)
    labels_df = make_labels(
        spark, [(1, 0), (2, 1), (4, None), (5, 0), (5, 1), (None, 1), (7, 0), (99, 1)]
    )
    scores = collect_scores(
        fit_toxicity(docs_df, with_clashing_columns(labels_df)), docs_df
    )
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for score in scores
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], 0.5), ([(0, 0), (1, 0)], 0.25), ([(0, 1), (1, 1)], 0.75)],
)
def test_scores_are_constant_when_a_class_is_missing(spark, rows, expected):
    docs_df = make_documents(spark, ["a b", "c", None])
    assert collect_scores(
        fit_toxicity(docs_df, make_labels(spark, rows)), docs_df
    ) == pytest.approx([expected] * 3)


def test_handles_empty_input(spark, known):
    assert (
        collect_scores(
            fit_toxicity(make_documents(spark, []), known), make_documents(spark, [])
        )
        == []
    )


def test_query_is_accurate_on_held_out_split(spark, larger_data):
    held_out_df = toxicity_scores(spark, larger_data).filter("held_out")
    labelled_df = held_out_df.join(read_table(spark, larger_data, "labels"), "doc_id")
    labels, predictions = np.array(
        collect_sorted_rows(labelled_df, "toxic", "predicted")
    ).T
    assert (
        predictions[labels == 1].mean() > 0.5 and predictions[labels == 0].mean() < 0.05
    )
