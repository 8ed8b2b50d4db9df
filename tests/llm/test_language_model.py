"""Tests for Pitman-Yor sampling against exact distributions, and scoring against unigram counts and held-out text."""

import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from permitlake.llm.arrays import splitmix64
from permitlake.llm.language_model import PitmanYorSettings, score_documents
from permitlake.llm.queries import language_model_scores
from permitlake.llm.seating import TableSampler, sample_gamma, log_stirling_numbers
from permitlake.operators.frames import create_literal_df
from permitlake.sources.tables import read_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents,
    split_lowercase_words,
    make_edge_case_documents,
    prose,
)
from tests.support import collect_sorted_rows

KEYS = splitmix64(np.arange(40_000))
FAST_PITMAN_YOR = PitmanYorSettings(burn_in=0, samples=2)
FLAGGED_DOCUMENT_SCHEMA = "doc_id bigint, text string, learn boolean"


def test_stirling_numbers_match_enumerated_seatings():
    seatings = {(): 1.0}
    for _ in range(6):
        next_seatings = Counter()
        for sizes, weight in seatings.items():
            next_seatings[(*sizes, 1)] += weight
            for i, size in enumerate(sizes):
                next_seatings[(*sizes[:i], size + 1, *sizes[i + 1 :])] += weight * (
                    size - 0.3
                )
        seatings = next_seatings
    expected = [
        sum(weight for sizes, weight in seatings.items() if len(sizes) == n_tables)
        for n_tables in range(7)
    ]
    assert np.exp(log_stirling_numbers(0.3, 6)[6]) == pytest.approx(expected)


@pytest.mark.parametrize("rate", [0.01, 2.0, 60.0, 3000.0])
@pytest.mark.parametrize(
    ("customers", "tolerance"), [(2, 0.02), (37, 0.02), (256, 0.02), (900, 0.06)]
)
def test_sampled_table_counts_match_exact_distribution(customers, tolerance, rate):
    table_counts = np.arange(customers + 1)
    log_weights = log_stirling_numbers(0.85, customers)[
        customers
    ] + table_counts * math.log(rate)
    pmf = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    samples = TableSampler(0.85).draw(
        np.full(len(KEYS), customers), np.full(len(KEYS), rate), KEYS
    )
    assert samples.mean() == pytest.approx(pmf @ table_counts, rel=tolerance)
    assert samples.std() == pytest.approx(
        math.sqrt(pmf @ (table_counts - pmf @ table_counts) ** 2),
        rel=3 * tolerance,
        abs=0.12,
    )


@pytest.mark.parametrize("shape", [0.5, 3.0, 1e6])
def test_gamma_samples_have_expected_mean_and_variance(shape):
    samples = sample_gamma(np.full(len(KEYS), shape), KEYS)
    assert (samples.mean(), samples.var()) == pytest.approx((shape, shape), rel=0.06)


def test_model_learns_word_order(spark):
    """Check conditional probabilities using the scores of held-out texts of up to two words."""
    rng = random.Random(0)
    words = ["a", "b", "c", "unseen"]
    train_texts = [
        " ".join(rng.choices(["a b", "c"], k=rng.randint(1, 9))) for _ in range(300)
    ]
    eval_texts = [
        "",
        *words,
        *(f"a {word}" for word in words),
        *(f"{word} a" for word in words),
    ]
    rows = [
        (i, text, i >= len(eval_texts))
        for i, text in enumerate(eval_texts + train_texts)
    ]
    scores_by_id = collect_by_id(
        score_documents(
            create_literal_df(spark, rows, FLAGGED_DOCUMENT_SCHEMA),
            "learn",
            FAST_PITMAN_YOR,
        )
    )
    probs = {text: 10 ** scores_by_id[i].score for i, text in enumerate(eval_texts)}
    assert probs["a b"] > 100 * probs["b a"] and probs["a b"] > 100 * probs["a c"] > 0
    assert probs["c"] == pytest.approx(0.5 * 0.2, rel=0.2)


def test_text_probabilities_sum_to_one(spark):
    texts = [""]
    for length in range(11):
        texts += [
            f"{text} {word}"
            for text in texts
            if text.count(" ") == length
            for word in ("a", "unseen")
        ]
    rows = (
        [(i, text, False) for i, text in enumerate(texts)]
        + [(-1, "", True)] * 400
        + [(-1, "a", True)] * 60
    )
    model_settings = replace(FAST_PITMAN_YOR, parent_strength=1.0, head_size=1)
    scores_df = score_documents(
        create_literal_df(spark, rows, FLAGGED_DOCUMENT_SCHEMA), "learn", model_settings
    ).filter("doc_id >= 0")
    assert sum(
        10**score for (score,) in collect_sorted_rows(scores_df, "score")
    ) == pytest.approx(1, abs=1e-4)


def test_head_size_shards_and_partitions_do_not_change_scores(spark):
    docs_df = make_documents(spark, (prose(i, 150, vocabulary=400) for i in range(200)))
    expected = collect_sorted_rows(score_documents(docs_df, model=FAST_PITMAN_YOR))
    sharded_settings = replace(
        FAST_PITMAN_YOR, head_size=20, shard_tokens=2000, fan_out=3
    )
    actual = collect_sorted_rows(
        score_documents(docs_df.repartition(3), model=sharded_settings)
    )
    assert np.array(actual) == pytest.approx(np.array(expected), rel=1e-9)


def test_handles_edge_case_rows(spark):
    expected_counts = Counter()
    for doc_id, text in EDGE_CASE_ROWS:
        expected_counts[doc_id] += len(split_lowercase_words(text)) + 1
    scores_by_id = collect_by_id(
        score_documents(
            make_edge_case_documents(spark), model=replace(FAST_PITMAN_YOR, samples=1)
        )
    )
    assert {
        doc_id: row.n_tokens for doc_id, row in scores_by_id.items()
    } == expected_counts
    assert all(
        row.n_known == row.n_tokens and 1 < row.perplexity < math.inf
        for row in scores_by_id.values()
    )


@pytest.mark.parametrize("rows", [[], [(1, "a b", None)]])
def test_handles_empty_training_set(spark, rows):
    scores_df = score_documents(
        create_literal_df(spark, rows, FLAGGED_DOCUMENT_SCHEMA),
        "learn",
        replace(FAST_PITMAN_YOR, samples=1),
    )
    assert collect_sorted_rows(scores_df) == [(1, 3, 0, 0, 0.0, 0.0, 1.0)] * len(rows)


def test_query_reproduces_unigram_baseline_and_outperforms_it_on_held_out_texts(
    spark, larger_data
):
    texts = collect_sorted_rows(
        read_table(spark, larger_data, "documents"), "doc_id", "text"
    )
    tokens_by_id = {
        doc_id: [*split_lowercase_words(text), None] for doc_id, text in texts
    }
    held_out_ids = {
        doc_id for doc_id in tokens_by_id if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id in tokens_by_id.keys() - held_out_ids
        for token in tokens_by_id[doc_id]
    )
    total = counts.total()
    scores_by_id = collect_by_id(language_model_scores(spark, larger_data))
    assert scores_by_id.keys() == tokens_by_id.keys()
    for doc_id, tokens in tokens_by_id.items():
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        n_known = sum(token in counts for token in tokens)
        assert scores_by_id[doc_id][1:6] == (
            doc_id in held_out_ids,
            len(tokens),
            n_known,
            total,
            pytest.approx(base_score),
        )
    assert (
        sum(
            scores_by_id[doc_id].score - scores_by_id[doc_id].base_score
            for doc_id in held_out_ids
        )
        > 0
    )
