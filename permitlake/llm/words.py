"""Batch tokenisation, dictionary-encoded so that per-word work is done once per distinct word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from permitlake.llm.arrays import sizes_to_offsets

# Words are delimited by ASCII whitespace: space, and tab through carriage return.
WHITESPACE_CLASS = r"\x20\x09-\x0D"


class TokenisedTexts(NamedTuple):
    """Text `i` consists of the words `vocabulary[ids[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    def vocabulary_hashes(self) -> np.ndarray:
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        ).view(np.int64)

    def spellings(self) -> np.ndarray:
        """Return the vocabulary as Python strings."""
        return self.vocabulary.to_numpy(zero_copy_only=False)

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum `values`, one integer per vocabulary entry, over the tokens of each text."""
        return np.diff(sizes_to_offsets(values[self.ids])[self.offsets])

    def bigrams(
        self, codes: np.ndarray, boundary: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the previous tokens, current tokens and text offsets. `boundary` starts and ends every text."""
        tokens = np.insert(codes[self.ids], self.offsets[1:], boundary)
        return np.roll(tokens, 1), tokens, self.offsets + np.arange(len(self.offsets))


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and byte offsets of `texts`, which must not contain nulls."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from the bytes between consecutive offsets."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) != 0x80


def locate_words(texts: pa.Array) -> tuple[TokenisedTexts, np.ndarray]:
    """Return the words and their start offsets in `to_utf8_bytes(texts)`. `texts` must not contain nulls."""
    data, text_offsets = to_utf8_bytes(texts)
    in_word = ~is_space(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    encoded = strings_from_offsets(
        data[in_word], sizes_to_offsets(ends + 1 - starts)
    ).dictionary_encode()
    return (
        TokenisedTexts(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(starts, text_offsets),
        ),
        starts,
    )


def split_words(texts: pa.Array) -> TokenisedTexts:
    return locate_words(texts)[0]


def split_lowercase_words(texts: pa.Array) -> TokenisedTexts:
    """Split on whitespace, lowercasing ASCII letters only."""
    return split_words(pc.ascii_lower(texts))


def split_alphanumeric_words(texts: pa.Array) -> TokenisedTexts:
    """Split into lowercased runs of letters and digits."""
    words = split_words(texts)
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"[^\pL\pM\pN]+", " "
    )
    parts = split_words(normalised)
    part_ids = pa.LargeListArray.from_arrays(parts.offsets, parts.ids).take(words.ids)
    return TokenisedTexts(
        parts.vocabulary,
        part_ids.values.to_numpy(),
        part_ids.offsets.to_numpy()[words.offsets],
    )
