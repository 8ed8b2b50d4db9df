"""Tests for subword sampling using enumeration and round trips, and for token counts against a WordPiece tokenizer."""

import math
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from permitlake.llm.arrays import splitmix64
from permitlake.llm.pieces import PieceVocabulary
from permitlake.llm.queries import sampled_pieces, token_counts
from permitlake.llm.segmentation import PieceSampler, decode_pieces, encode_pieces
from permitlake.llm.token_counts import WordPieceCounter, count_tokens
from permitlake.sources.tables import read_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    prose,
    words_of,
)
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def vocabulary() -> PieceVocabulary:
    return PieceVocabulary.load()


@pytest.fixture(scope="module")
def sampler(vocabulary) -> PieceSampler:
    return PieceSampler(vocabulary, alpha=0.1)


def test_sampled_segmentations_match_exact_distribution(vocabulary, sampler):
    piece_to_id = {piece: piece_id for piece_id, piece in vocabulary.spellings.items()}

    def iter_segmentations(text: str) -> Iterator[tuple[int, ...]]:
        if not text:
            yield ()
        for end in range(1, len(text) + 1):
            if text[:end] in piece_to_id:
                yield from (
                    (piece_to_id[text[:end]], *rest)
                    for rest in iter_segmentations(text[end:])
                )

    weights = {
        segmentation: math.exp(
            0.1 * sum(map(vocabulary.log_probabilities.get, segmentation))
        )
        for segmentation in iter_segmentations(" then a")
    }
    n_samples = 40_000
    encoded = sampler.encode(
        pa.array(["then a"] * n_samples), pa.array(splitmix64(np.arange(n_samples)))
    )
    observed = Counter(map(tuple, encoded.to_pylist()))
    assert set(observed) == set(weights)
    for segmentation, weight in weights.items():
        expected = n_samples * weight / sum(weights.values())
        assert abs(observed[segmentation] - expected) < 4.5 * math.sqrt(expected)


@settings(deadline=None)
@given(
    st.lists(
        st.text(max_size=30) | st.text(" ▁a\n=", max_size=60), min_size=1, max_size=4
    )
)
def test_encoding_is_lossless_and_independent_of_batching(vocabulary, sampler, texts):
    encodings = vocabulary.encodings()
    seeds = pa.array(splitmix64(np.arange(len(texts))))
    encoded_batch = sampler.encode(pa.array(texts), seeds).to_pylist()
    assert [
        b"".join(encodings[piece_id] for piece_id in piece_ids).decode()[1:]
        for piece_ids in encoded_batch
    ] == texts
    assert (
        sampler.encode(pa.array(texts[-1:]), seeds[-1:]).to_pylist()
        == encoded_batch[-1:]
    )


def test_sampling_depends_only_on_doc_id_and_seed(spark, vocabulary):
    docs_df = make_documents(spark, [prose("same", 50)] * 6)
    baseline = collect_sorted_rows(encode_pieces(docs_df, vocabulary))
    assert (
        collect_sorted_rows(encode_pieces(docs_df.repartition(2), vocabulary))
        == baseline
    )
    assert collect_sorted_rows(encode_pieces(docs_df, vocabulary, seed=1)) != baseline
    assert len({tuple(piece_ids) for _, piece_ids, *_ in baseline}) == 6


def test_edge_case_rows_round_trip(spark, vocabulary):
    encoded_df = encode_pieces(make_edge_case_documents(spark), vocabulary)
    rows = encoded_df.select(
        "doc_id", decode_pieces(spark, "piece_ids", vocabulary), "n_pieces", "lossless"
    ).collect()
    assert Counter(tuple(row[:2]) for row in rows) == Counter(EDGE_CASE_ROWS)
    assert all(row.lossless and bool(row.n_pieces) == bool(row[1]) for row in rows)


def test_sentencepiece_decodes_query_output(spark, sample_data):
    model = sentencepiece.SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    )
    decoded = [
        (doc_id, model.decode(piece_ids))
        for doc_id, piece_ids, *_ in collect_sorted_rows(
            sampled_pieces(spark, sample_data)
        )
    ]
    assert decoded == collect_sorted_rows(
        read_table(spark, sample_data, "documents"), "doc_id", "text"
    )


def make_word_piece_model(pieces: list[str]) -> WordPiece:
    piece_to_id = {
        piece: i for i, piece in enumerate(dict.fromkeys(["[UNK]", *pieces]))
    }
    return WordPiece(
        piece_to_id,
        unk_token="[UNK]",
        max_input_chars_per_word=10**6,
        continuing_subword_prefix="\t",
    )


@given(
    st.lists(st.from_regex("\t?[abc]{1,4}", fullmatch=True), max_size=14),
    st.text("abc", min_size=1, max_size=14),
)
@settings(max_examples=500, deadline=None)
def test_counter_agrees_with_longest_match_first_tokenizer(pieces, word):
    tokens = [token.value for token in make_word_piece_model(pieces).tokenize(word)]
    assert WordPieceCounter.from_word_pieces(pieces, "\t").count(word) == (
        0 if tokens == ["[UNK]"] else len(tokens)
    )


def test_query_counts_match_word_piece_tokenizer(spark, sample_data, vocabulary):
    vocab_pieces = vocabulary.spellings.values()
    word_pieces = [
        piece[1:] if piece[0] == " " else f"\t{piece}" for piece in vocab_pieces
    ]
    model = make_word_piece_model(
        word_pieces + [piece for piece in vocab_pieces if len(piece) == 1]
    )
    expected = []
    for doc_id, text in collect_sorted_rows(
        read_table(spark, sample_data, "documents"), "doc_id", "text"
    ):
        tokens = [
            token.value for word in words_of(text) for token in model.tokenize(word)
        ]
        expected.append(
            (doc_id, len(words_of(text)), len(tokens), tokens.count("[UNK]"))
        )
    assert collect_sorted_rows(token_counts(spark, sample_data)) == expected


def test_counts_tokens_in_edge_case_rows(spark):
    counts_df = count_tokens(
        make_edge_case_documents(spark),
        WordPieceCounter.from_word_pieces(["on", "##e", "x", "##xxx"]),
    )
    assert Counter(collect_sorted_rows(counts_df, "doc_id", "n_words")) == Counter(
        (doc_id, len(words_of(text))) for doc_id, text in EDGE_CASE_ROWS
    )
    rows_by_id = collect_by_id(counts_df)
    assert [rows_by_id[doc_id][2:] for doc_id in (1, 2, 3, 4, 5, 8)] == [
        (0, 0),
        (0, 0),
        (0, 0),
        (2, 0),
        (60, 60),
        (33_334, 0),
    ]


def test_handles_empty_input(spark, vocabulary):
    assert encode_pieces(make_documents(spark, []), vocabulary).collect() == []
    assert (
        count_tokens(make_documents(spark, []), WordPieceCounter([], [])).collect()
        == []
    )
