"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import random

import pytest

from permitlake.llm.near_duplicates import SimilaritySettings, group_near_duplicates
from permitlake.llm.queries import near_duplicates
from permitlake.sources.tables import read_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    split_lowercase_words,
    make_edge_case_documents,
    prose,
)
from tests.support import collect_sorted_rows


def make_shingles(text: str | None) -> set[tuple[str, ...]]:
    words = split_lowercase_words(text)
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_clusters(texts: dict[int, str | None]) -> list[tuple]:
    shingles, components = {
        doc_id: make_shingles(text) for doc_id, text in texts.items()
    }, {doc_id: doc_id for doc_id in texts}
    for left_id, left_shingles in shingles.items():
        for right_id, right_shingles in shingles.items():
            overlap = len(left_shingles & right_shingles) if left_id < right_id else 0
            if overlap and 100 * overlap >= 75 * (
                len(left_shingles) + len(right_shingles) - overlap
            ):
                low, high = sorted((components[left_id], components[right_id]))
                components = {
                    doc_id: low if label == high else label
                    for doc_id, label in components.items()
                }
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            components[doc_id],
            doc_id == components[doc_id],
        )
        for doc_id in sorted(texts)
    ]


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(6)}"
    return " ".join(words)


@pytest.mark.parametrize(
    "similarity",
    [SimilaritySettings(), SimilaritySettings(block_docs=16)],
    ids=["whole", "in blocks"],
)
def test_clusters_match_brute_force_near_similarity_threshold(spark, similarity):
    rng = random.Random(1)
    base_text = prose("family", 110)
    chain_words = prose("chain", 400).split()
    texts = [apply_random_edits(base_text, rng.randint(1, 4), rng) for _ in range(150)]
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 300, 10)]
    texts += [f"{prose('boilerplate', 30)} {prose(i, 30)}" for i in range(60)]
    texts += ["A b", "a\tB", "a b c", "É", "é", None, "", *[prose("copy", 20)] * 40]
    rng.shuffle(texts)
    assert collect_sorted_rows(
        group_near_duplicates(make_documents(spark, texts), similarity)
    ) == brute_force_clusters(dict(enumerate(texts)))


def test_jaccard_threshold_is_inclusive(spark):
    def make_numbered_text(prefix: str, n_shingles: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 4))

    texts = [
        make_numbered_text("a", 100),
        make_numbered_text("a", 75),
        make_numbered_text("b", 100),
        make_numbered_text("b", 74),
    ]
    assert collect_sorted_rows(
        group_near_duplicates(make_documents(spark, texts)), "component_id"
    ) == [(0,), (0,), (2,), (3,)]


def test_min_collisions_allows_for_sampling_variance():
    assert SimilaritySettings().min_collisions == 30


def test_keeps_all_edge_case_rows(spark):
    expected = [
        (doc_id, len(make_shingles(text)), doc_id, True)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sorted(
        collect_sorted_rows(group_near_duplicates(make_edge_case_documents(spark))),
        key=str,
    ) == sorted(expected, key=str)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_input_without_shingles(spark, texts):
    assert collect_sorted_rows(
        group_near_duplicates(make_documents(spark, texts))
    ) == brute_force_clusters(dict(enumerate(texts)))


def test_query_matches_brute_force(spark, sample_data):
    texts = dict(
        collect_sorted_rows(
            read_table(spark, sample_data, "documents"), "doc_id", "text"
        )
    )
    assert collect_sorted_rows(
        near_duplicates(spark, sample_data)
    ) == brute_force_clusters(texts)
