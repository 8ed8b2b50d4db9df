"""Sample SentencePiece segmentations by forward filtering and backward sampling (Kudo, 2018), and decode them.

A segmentation is sampled with probability proportional to the product of its piece probabilities, each raised to
the power `alpha`. No piece spans a word and the following space, so a text's lattice is the concatenation of its
word lattices. Forward filtering runs once per distinct word in a batch, and sampling runs once per occurrence.
Each random draw is a hash of the row key and text position, so results are independent of batching, partitioning
and retries.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit, make_valid_utf8, xxhash64

from permitlake.llm.arrays import (
    slice_by_size,
    build_time_major_layout,
    sizes_to_offsets,
    offsets_to_group_ids,
    uniform,
)
from permitlake.llm.pieces import PieceVocabulary
from permitlake.llm.tasks import SUB_BATCH_BYTES, BroadcastHandle, apply_text_udf
from permitlake.llm.words import strings_from_offsets, to_utf8_bytes

_CODE_POINT_BITS = 21
_NO_PIECE = -1
_LATTICE_CHARACTERS = 1 << 16


class PieceSampler:
    """Encodes batches of texts using a trie of pieces, with edge lookups vectorised across all characters."""

    def __init__(self, vocabulary: PieceVocabulary, alpha: float) -> None:
        if any(" " in piece.lstrip(" ") for piece in vocabulary.spellings.values()):
            raise ValueError("pieces that span several words are not supported")
        transitions: dict[int, int] = {}
        piece_id_by_node = {}
        for piece_id, piece in vocabulary.spellings.items():
            node = 0
            for character in piece:
                node = transitions.setdefault(
                    node << _CODE_POINT_BITS | ord(character), len(transitions) + 1
                )
            piece_id_by_node[node] = piece_id
        self._edges = pd.Index(list(transitions))
        self._piece_at = np.array(
            [
                piece_id_by_node.get(node, _NO_PIECE)
                for node in range(len(transitions) + 1)
            ],
            np.int32,
        )
        # The extra trailing entry gives `_NO_PIECE` (index -1) a weight of zero.
        self._weights = np.zeros(vocabulary.size + 1)
        log_probs = vocabulary.log_probabilities
        self._weights[list(log_probs)] = np.exp(
            alpha * np.array(list(log_probs.values()))
        )
        self._fallback_weight = self._weights[list(log_probs)].min()
        self._byte_ids = np.array(vocabulary.byte_ids, np.int32)

    def _lattice(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the piece IDs indexed by length and end position, and the boundary offsets that no piece crosses."""
        word_ends = offsets[1:][offsets_to_group_ids(offsets)]
        positions = np.arange(len(code_points))
        nodes = np.zeros(len(code_points), np.int64)
        pieces_by_length, max_ends = [], positions + 1
        while len(positions):
            nodes = (
                self._edges.get_indexer(
                    nodes << _CODE_POINT_BITS | code_points[positions]
                )
                + 1
            )
            pieces = np.full(len(code_points), _NO_PIECE, np.int32)
            pieces[positions] = self._piece_at[nodes]
            end_positions = positions[pieces[positions] != _NO_PIECE]
            max_ends[end_positions - len(pieces_by_length)] = end_positions + 1
            pieces_by_length.append(pieces)
            can_extend = (nodes > 0) & (positions + 1 < word_ends[positions])
            positions = positions[can_extend] + 1
            nodes = nodes[can_extend]
        boundaries = (
            np.flatnonzero(
                np.maximum.accumulate(max_ends) == np.arange(1, len(max_ends) + 1)
            )
            + 1
        )
        return np.array(pieces_by_length), np.concatenate([[0], boundaries])

    def _filter_forward(self, lattice: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the cumulative distribution over the lengths of the pieces ending at each character.

        `forward_sums` holds the sums at recent positions, normalised by the latest to avoid underflow on long words.
        """
        order, steps = build_time_major_layout(offsets)
        terms = self._weights[lattice[:, order]]
        terms[0, terms[0] == 0] = self._fallback_weight
        forward_sums = np.zeros((len(lattice), steps[1]))
        forward_sums[0] = 1
        for start, end in pairwise(steps.tolist()):
            forward_sums = forward_sums[:, : end - start]
            partial_sums = np.cumsum(terms[:, start:end] * forward_sums, axis=0)
            terms[:, start:end] = partial_sums / partial_sums[-1]
            forward_sums[1:] = forward_sums[:-1] / partial_sums[-1]
        cdf = np.empty_like(terms)
        cdf[:, order] = terms
        return cdf

    def _sample_backward(
        self, words: pa.Array, word_ids: np.ndarray, keys: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Sample pieces backward through each word occurrence, yielding (occurrence, position in word, piece ID) arrays."""
        code_points = np.frombuffer(
            to_utf8_bytes(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        offsets = sizes_to_offsets(pc.utf8_length(words).to_numpy())
        lattice, boundaries = self._lattice(code_points, offsets)
        cdf = self._filter_forward(lattice, boundaries)
        occurrences = np.arange(len(word_ids))
        starts = offsets[word_ids]
        positions = np.diff(offsets)[word_ids] - 1
        while len(occurrences):
            char_indices = starts + positions
            draws = uniform(keys[occurrences] + positions)
            length_indices = np.zeros(len(char_indices), np.int64)
            pending = np.flatnonzero(draws > cdf[0][char_indices])
            for length_index in range(1, len(lattice)):
                length_indices[pending] = length_index
                pending = pending[
                    draws[pending] > cdf[length_index][char_indices[pending]]
                ]
            yield occurrences, positions, lattice[length_indices, char_indices]
            positions = positions - length_indices - 1
            active = np.flatnonzero(positions >= 0)
            occurrences = occurrences[active]
            starts = starts[active]
            positions = positions[active]

    def encode(self, texts: pa.Array, seeds: pa.Array) -> pa.Array:
        data, text_offsets = to_utf8_bytes(texts.fill_null(""))
        is_non_empty = np.diff(text_offsets) > 0
        data = np.insert(data, text_offsets[:-1][is_non_empty], ord(" "))
        text_offsets = text_offsets + sizes_to_offsets(is_non_empty)
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        encoded = strings_from_offsets(data, word_offsets).dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        lengths = pc.utf8_length(encoded.dictionary).to_numpy()
        first_words = np.searchsorted(word_offsets, text_offsets)
        word_starts = sizes_to_offsets(lengths[word_ids])
        text_starts = word_starts[first_words]
        keys = (seeds.to_numpy() - text_starts[:-1])[
            offsets_to_group_ids(first_words)
        ] + word_starts[:-1]

        piece_id_by_end = np.empty(word_starts[-1], np.int32)
        is_piece_end = np.zeros(word_starts[-1], bool)
        for word_slice in slice_by_size(lengths, _LATTICE_CHARACTERS):
            selected = np.flatnonzero(
                (word_ids >= word_slice.start) & (word_ids < word_slice.stop)
            )
            starts = word_starts[selected]
            samples = self._sample_backward(
                encoded.dictionary[word_slice],
                word_ids[selected] - word_slice.start,
                keys[selected],
            )
            for occurrences, positions, pieces in samples:
                char_indices = starts[occurrences] + positions
                piece_id_by_end[char_indices], is_piece_end[char_indices] = pieces, True
        end_positions = np.flatnonzero(is_piece_end)
        ids, end_positions = self._with_fallback(
            piece_id_by_end[end_positions], end_positions, data
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(end_positions, text_starts).astype(np.int32),
            ids,
            mask=texts.is_null(),
        )

    def _with_fallback(
        self, ids: np.ndarray, end_positions: np.ndarray, data: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply byte fallback, encoding out-of-vocabulary characters as their UTF-8 bytes."""
        text = data.tobytes().decode()
        unknown_indices = np.flatnonzero(ids == _NO_PIECE)
        fallback_bytes = [
            text[position].encode()
            for position in end_positions[unknown_indices].tolist()
        ]
        repeats = np.ones(len(ids), np.int64)
        repeats[unknown_indices] = [len(char_bytes) for char_bytes in fallback_bytes]
        ids = np.repeat(ids, repeats)
        ids[ids == _NO_PIECE] = self._byte_ids[
            np.frombuffer(b"".join(fallback_bytes), np.uint8)
        ]
        return ids, np.repeat(end_positions, repeats)


def _decode(encodings: pa.Array, ids: pa.Array) -> pa.Array:
    data, offsets = to_utf8_bytes(encodings.take(ids.flatten()).fill_null(b""))
    bounds = offsets[
        sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
    ].tolist()
    texts = [
        data[start:end].tobytes().decode(errors="replace").removeprefix(" ")
        for start, end in pairwise(bounds)
    ]
    return pa.array(
        texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False)
    )


def decode_pieces(
    spark: SparkSession, piece_ids: Column | str, vocabulary: PieceVocabulary
) -> Column:
    """Decode an array of piece IDs to text. A null array decodes to null; null and control IDs are skipped."""
    broadcast = BroadcastHandle(
        spark, pa.array(vocabulary.encodings(), pa.large_binary())
    )

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encodings = broadcast()
        for ids in batches:
            for rows in slice_by_size(
                ids.value_lengths().fill_null(0).to_numpy(), SUB_BATCH_BYTES
            ):
                yield _decode(encodings, ids[rows])

    return arrow_udf(decode, "string")(piece_ids)


def encode_pieces(
    docs: DataFrame, vocabulary: PieceVocabulary, alpha: float = 0.3, seed: int = 0
) -> DataFrame:
    """Return each row's `doc_id`, sampled `piece_ids`, `n_pieces` and `lossless` (whether the text round-trips).

    A smaller `alpha` gives more varied segmentations, and each `seed` gives a new sample, e.g. one per epoch. Texts
    are not normalised and get the standard leading space. An empty text has no pieces; a null text has null
    `piece_ids` and a count of zero. Rows with the same `doc_id` (including null) and text get the same pieces. Other
    columns are ignored, empty input gives empty output, and no shuffle is required.
    """
    codec = PieceSampler(vocabulary, alpha), pa.array(
        vocabulary.encodings(), pa.large_binary()
    )
    broadcast = BroadcastHandle(docs.sparkSession, codec)

    def create_encoder() -> Callable[[pa.Array, pa.Array], pa.Array]:
        sampler, encodings = broadcast()

        def encode(texts: pa.Array, seeds: pa.Array) -> pa.Array:
            ids = sampler.encode(texts, seeds)
            counts = ids.value_lengths().fill_null(0).cast(pa.int64())
            lossless = pc.equal(_decode(encodings, ids), texts).fill_null(True)
            return pa.StructArray.from_arrays(
                [ids, counts, lossless], ["piece_ids", "n_pieces", "lossless"]
            )

        return encode

    result_schema = "piece_ids array<int>, n_pieces bigint, lossless boolean"
    encoded = apply_text_udf(
        create_encoder,
        result_schema,
        make_valid_utf8("text"),
        xxhash64("doc_id", lit(seed)),
    )
    return docs.select("doc_id", encoded.alias("encoded")).select("doc_id", "encoded.*")
