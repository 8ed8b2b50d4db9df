"""Detect and redact PII using validated regex patterns and a conditional random field (CRF) over word shapes.

The patterns are exact for well-formed emails, IP addresses, card numbers and international phone numbers. The
tagger learns other cases from labelled examples, such as local phone formats, mistyped card numbers, secrets and
names that follow a context keyword.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    concat_ws,
    make_valid_utf8,
    transform,
    xxhash64,
)

from permitlake.llm.arrays import offsets_to_group_ids, find_run_offsets
from permitlake.llm.crf import ChainCrf
from permitlake.llm.tasks import BroadcastHandle, apply_text_udf, sanitise_text
from permitlake.llm.words import (
    TokenisedTexts,
    locate_words,
    is_utf8_start_byte,
    to_utf8_bytes,
)

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "by_pattern": pa.bool_(),
        }
    )
)
_OUTSIDE_LABEL = 0
_WORD_CACHE_SIZE = 1 << 18


class Span(NamedTuple):
    """A PII span in code point offsets, from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int
    by_pattern: bool


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _is_valid_ip(match: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in match.split(".")
    )


def _is_valid_card_number(match: str) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


# Pattern and validator for each PII kind. `(*SKIP)` avoids rescanning a long run from each of its characters.
_PATTERNS: dict[str, tuple[regex.Pattern, Callable[[str], bool]]] = {
    "email": (
        regex.compile(r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
        bool,
    ),
    "ip": (regex.compile(r"[0-9]+(*SKIP)(\.[0-9]+){3}"), _is_valid_ip),
    "card": (regex.compile(r"[0-9]([ -]?[0-9])+"), _is_valid_card_number),
    "phone": (
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 10 <= len(_extract_digits(match)) <= 15,
    ),
}
PATTERN_KINDS = tuple(_PATTERNS)
_PREFILTER_PATTERN = "[0-9@]"

_WORD_CORE = regex.compile(r"[+(]?[\p{L}\p{N}](?:.*[\p{L}\p{M}\p{N}])?", regex.DOTALL)
_SHAPE_RUNS = regex.compile(
    r"(?P<A>\p{Lu}+)|(?P<a>[\p{Ll}\p{Lo}\p{Lm}\p{Lt}\p{M}]+)|(?P<d>\p{N}+)"
)
_HEXADECIMAL = regex.compile("[0-9a-fA-F]{16,}")


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each PII pattern that pass its validator."""
    return [
        Span(kind, *match.span(), by_pattern=True)
        for kind, (pattern, is_valid) in _PATTERNS.items()
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def extract_word_features(word: str) -> list[str]:
    """Return a word's shape, punctuation, length, digit and spelling features.

    The shape excludes surrounding punctuation, so `555-0100,` has the shape `d-d`.
    """
    start, end = core.span() if (core := _WORD_CORE.search(word)) else (0, len(word))
    shape = _SHAPE_RUNS.sub(lambda run: run.lastgroup, word[start:end])
    features = [
        "bias",
        f"shape={shape}",
        f"before={word[:start][-1:]}",
        f"after={word[end : end + 1]}",
    ]
    if "d" in shape:
        features += [
            f"digits={shape}/{sum(map(str.isdigit, word))}",
            f"size={min(end - start, 32) // 4}",
        ]
        features += ["hexadecimal"] * bool(_HEXADECIMAL.search(word)) + ["mixed"] * (
            "a" in shape.lower()
        )
    elif end - start > 1:
        features.append(f"word={word.lower()}")
    return features + [f"has={symbol}" for symbol in "@:" if symbol in shape]


class _Tokens(NamedTuple):
    """Tokenised texts with each word's code point offsets within its text. Each line is one CRF sequence."""

    words: TokenisedTexts
    starts: np.ndarray
    ends: np.ndarray
    line_offsets: np.ndarray


def _tokenise(texts: pa.Array) -> _Tokens:
    words, byte_starts = locate_words(texts)
    data, text_offsets = to_utf8_bytes(texts)
    continuation_offsets = np.flatnonzero(~is_utf8_start_byte(data))
    starts, text_starts = (
        pos - np.searchsorted(continuation_offsets, pos)
        for pos in (byte_starts, text_offsets)
    )
    starts -= text_starts[offsets_to_group_ids(words.offsets)]
    line_offsets = np.union1d(
        words.offsets, np.searchsorted(byte_starts, np.flatnonzero(data == ord("\n")))
    )
    return _Tokens(
        words,
        starts,
        starts + pc.utf8_length(words.vocabulary).to_numpy()[words.ids],
        line_offsets,
    )


@dataclass(frozen=True)
class Tagger:
    """A trained CRF tagger. Label 0 is non-PII text, and label `i` is `kinds[i - 1]`."""

    kinds: tuple[str, ...]
    crf: ChainCrf


def fit_tagger(examples: DataFrame, max_examples: int = 5000) -> Tagger:
    """Train a tagger on a small DataFrame of short `text`s and their `spans` (`kind`, `start`, `end` in code points).

    Larger inputs are pseudo-randomly sampled down to `max_examples` distinct rows. Null texts are treated as empty,
    and null or incomplete spans are ignored. A tagger trained without any spans detects nothing.
    """
    deduplicated = examples.select(
        sanitise_text("text").alias("text"), "spans"
    ).distinct()
    table = (
        deduplicated.orderBy(xxhash64("text", "spans")).limit(max_examples).toArrow()
    )
    tokens = _tokenise(table["text"].combine_chunks())
    labelled_spans = [
        (row, span)
        for row, spans in enumerate(table["spans"].to_pylist())
        for span in spans or []
        if span and None not in (span["kind"], span["start"], span["end"])
    ]
    kinds = tuple(sorted({span["kind"] for _, span in labelled_spans}))
    labels = np.full(len(tokens.starts), _OUTSIDE_LABEL)
    for row, span in labelled_spans:
        row_slice = slice(*tokens.words.offsets[row : row + 2])
        overlaps_span = (tokens.starts[row_slice] < span["end"]) & (
            tokens.ends[row_slice] > span["start"]
        )
        labels[row_slice][overlaps_span] = kinds.index(span["kind"]) + 1
    features = [extract_word_features(word) for word in tokens.words.spellings()]
    return Tagger(
        kinds, ChainCrf.fit(features, tokens.words.ids, tokens.line_offsets, labels)
    )


class SpanFinder:
    """Applies the patterns and a tagger to batches of texts, with an LRU cache of word features."""

    def __init__(self, tagger: Tagger) -> None:
        self._tagger = tagger
        self._known_features = lru_cache(_WORD_CACHE_SIZE)(
            lambda word: tagger.crf.known(extract_word_features(word))
        )

    def _tagged(self, texts: pa.Array) -> Iterator[tuple[int, Span]]:
        """Yield (row index, span) for each run of words with the same PII label, trimming surrounding punctuation."""
        words, starts, ends, line_offsets = _tokenise(texts)
        spellings = words.spellings()
        labels = self._tagger.crf.decode(
            map(self._known_features, spellings), words.ids, line_offsets
        )
        tagged = np.flatnonzero(labels != _OUTSIDE_LABEL)
        rows = offsets_to_group_ids(words.offsets)
        runs = find_run_offsets(
            tagged - np.arange(len(tagged)),
            labels[tagged],
            offsets_to_group_ids(line_offsets)[tagged],
        )
        for first, last in (
            (tagged[start], tagged[end - 1]) for start, end in pairwise(runs)
        ):
            cores = [
                (i, core)
                for i in range(first, last + 1)
                if (core := _WORD_CORE.search(spellings[words.ids[i]]))
            ]
            if cores:
                (first, first_core), (last, last_core) = cores[0], cores[-1]
                kind = self._tagger.kinds[labels[first] - 1]
                yield rows[first], Span(
                    kind,
                    starts[first] + first_core.start(),
                    starts[last] + last_core.end(),
                    False,
                )

    def find(self, texts: pa.Array) -> list[list[Span]]:
        spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
        pattern_masks: dict[int, np.ndarray] = {}
        for row in np.flatnonzero(pc.match_substring_regex(texts, _PREFILTER_PATTERN)):
            text = texts[row].as_py()
            spans_by_row[row], pattern_masks[row] = find_pattern_spans(text), np.zeros(
                len(text), bool
            )
            for span in spans_by_row[row]:
                pattern_masks[row][span.start : span.end] = True
        for row, span in self._tagged(texts):
            if (
                row not in pattern_masks
                or not pattern_masks[row][span.start : span.end].all()
            ):
                spans_by_row[row].append(span)
        kinds = (*PATTERN_KINDS, *self._tagger.kinds)
        return [
            sorted(spans, key=lambda span: (span.start, kinds.index(span.kind)))
            for spans in spans_by_row
        ]

    def spans(self, texts: pa.Array) -> pa.Array:
        return pa.array(self.find(texts), _ARROW_SPANS_TYPE)

    def redacted(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact, texts.to_pylist(), self.find(texts.fill_null(""))), pa.string()
        )


def _redact(text: str | None, spans: list[Span]) -> str | None:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]]) if spans else text


def detect_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Return `doc_id` and the PII `spans` (`kind`, `start`, `end`, `by_pattern`) found in each row's full text.

    Spans are sorted by start, then by kind with `PATTERN_KINDS` first. Pattern spans are always kept, and a tagger
    span is added unless they fully cover it. Null or empty texts have no spans. Detection depends only on the text,
    so null and duplicate ids pass through. Other columns are ignored, and empty input produces empty output.
    """
    broadcast_tagger = BroadcastHandle(docs.sparkSession, tagger)
    spans = apply_text_udf(
        lambda: SpanFinder(broadcast_tagger()).spans, _SPANS_TYPE, sanitise_text("text")
    )
    return docs.select("doc_id", spans.alias("spans"))


def redact_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each PII span in `text` with a placeholder for its kind, such as `[EMAIL]`, without a shuffle.

    All rows and columns are preserved. Overlapping spans merge into one placeholder with the first span's kind.
    Null texts stay null.
    """
    broadcast_tagger = BroadcastHandle(docs.sparkSession, tagger)
    redacted = apply_text_udf(
        lambda: SpanFinder(broadcast_tagger()).redacted,
        "string",
        make_valid_utf8("text"),
    )
    return docs.withColumn("text", redacted)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of `kind:start:end` entries."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )
