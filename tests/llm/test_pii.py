"""Tests for PII detection and redaction. All names, numbers, addresses and secrets are synthetic."""

import hashlib
import re
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from permitlake.llm.arrays import build_time_major_layout, sizes_to_offsets
from permitlake.llm.crf import viterbi
from permitlake.llm.pii import (
    SpanFinder,
    detect_pii,
    fit_tagger,
    find_pattern_spans,
    redact_pii,
)
from permitlake.llm.pii_examples import (
    EXAMPLE_SCHEMA,
    generate_labelled_lines,
    create_synthetic_examples,
)
from permitlake.llm.queries import personal_data
from permitlake.operators.frames import create_literal_df
from permitlake.sources.tables import read_table
from tests.llm.support import EDGE_CASE_ROWS, make_documents, make_edge_case_documents
from tests.support import collect_sorted_rows


def passes_luhn(digits: str) -> bool:
    doubled = "".join(
        str(int(digit) * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
    )
    return sum(map(int, doubled)) % 10 == 0


def brute_force_pii_spans(text: str) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, match: str) -> bool:
        digits = re.sub("[^0-9]", "", match)
        if kind == "ip":
            return all(int(octet) <= 255 for octet in match.split("."))
        if kind == "card":
            return 14 <= len(digits) <= 19 and passes_luhn(digits)
        return kind == "email" or 10 <= len(digits) <= 15

    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    matches = (
        (kind, match)
        for kind, pattern in patterns.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger(create_synthetic_examples(spark))


FRAGMENTS = [
    *"a@.+- (é",
    "1",
    "0255",
    "256",
    "1.2.3",
    "@b.c",
    "+1 555",
    "4111111111111111",
    "\N{AUTOMOBILE}",
]


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=16).map("".join))
def test_pattern_spans_match_brute_force(text):
    assert [span[:3] for span in find_pattern_spans(text)] == brute_force_pii_spans(
        text
    )


def test_long_runs_are_searched_in_linear_time():
    assert find_pattern_spans("7" * 500_000 + " a" + "a" * 500_000 + "@") == []
    assert [span.kind for span in find_pattern_spans("0" * 5000 + "1.2.3.4")] == ["ip"]


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(0)
    offsets = sizes_to_offsets(rng.integers(0, 6, 40))
    emissions = rng.normal(size=(offsets[-1], 3))
    transitions = rng.normal(size=(3, 3))
    order, step_offsets = build_time_major_layout(offsets)
    labels = np.empty(offsets[-1], int)
    labels[order] = viterbi(emissions[order], transitions, step_offsets)
    for start, end in pairwise(offsets):
        scores = {
            path: sum(emissions[start + i, label] for i, label in enumerate(path))
            + sum(transitions[label_pair] for label_pair in pairwise(path))
            for path in product(range(3), repeat=end - start)
        }
        assert tuple(labels[start:end]) == max(scores, key=scores.get)


def test_tagger_is_accurate_on_held_out_lines(tagger):
    texts, expected_spans = zip(*generate_labelled_lines(900, seed=99))
    predicted_spans = [
        {span[:3] for span in spans}
        for spans in SpanFinder(tagger).find(pa.array(texts))
    ]
    assert (
        np.mean(
            [
                set(expected) <= predicted
                for expected, predicted in zip(expected_spans, predicted_spans)
                if expected
            ]
        )
        > 0.93
    )
    assert (
        np.mean(
            [
                not predicted
                for expected, predicted in zip(expected_spans, predicted_spans)
                if not expected
            ]
        )
        > 0.97
    )


def test_redacts_pattern_and_tagger_spans_and_preserves_other_text(spark, tagger):
    cases = {
        "Écrivez à añoño.7@mail.example.com, merci": "Écrivez à [EMAIL], merci",
        "ring us on (202) 555-0143 or +1 202 555 0188.": "ring us on [PHONE] or [PHONE].",
        "the mistyped card 4111111111111112 was refused": "the mistyped card [CARD] was refused",
        'set token = "0123abcd0123abcd0123abcd0123abcd0123abcd" first': 'set token = "[SECRET]" first',
        "ask Dr. Quilla Marbeck about it": "ask Dr. [NAME] about it",
        "In 2019 The Grand Hotel had 1,250 guests. Version 2.0 came out.": None,
    }
    redacted = collect_sorted_rows(redact_pii(make_documents(spark, cases), tagger))
    assert [text for _, text in redacted] == [
        after or before for before, after in cases.items()
    ]


def test_tagger_learns_new_entity_types_from_custom_examples(spark):
    rows = [
        (f"see ticket AB-{number} now", [("ticket", 11, 17)])
        for number in range(100, 130)
    ]
    edge_case_rows = [
        (None, None),
        ("plain words", [None, (None, 0, 5)]),
        ("", [("ticket", 3, 9)]),
    ]
    finder = SpanFinder(
        fit_tagger(create_literal_df(spark, rows + edge_case_rows, EXAMPLE_SCHEMA))
    )
    assert finder.find(pa.array(["see ticket XY-555 now"])) == [
        [("ticket", 11, 17, False)]
    ]


def test_handles_edge_case_rows_and_empty_input(spark, tagger):
    assert collect_sorted_rows(
        detect_pii(make_edge_case_documents(spark), tagger), "spans"
    ) == [([],)] * len(EDGE_CASE_ROWS)
    assert collect_sorted_rows(
        redact_pii(make_edge_case_documents(spark), tagger)
    ) == collect_sorted_rows(make_edge_case_documents(spark))
    assert detect_pii(make_documents(spark, []), tagger).collect() == []
    untrained_finder = SpanFinder(
        fit_tagger(create_literal_df(spark, [], EXAMPLE_SCHEMA))
    )
    assert untrained_finder.find(pa.array(["a@b.c 555-0100"])) == [
        [("email", 0, 5, True)]
    ]


def test_query_keeps_every_pattern_span(spark, larger_data):
    texts = dict(
        collect_sorted_rows(
            read_table(spark, larger_data, "documents"), "doc_id", "text"
        )
    )
    for row in personal_data(spark, larger_data).collect():
        spans = sorted(
            brute_force_pii_spans(texts[row.doc_id]), key=lambda span: span[1]
        )
        serialised_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialised_spans).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            [span[0] for span in spans].count(kind)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert set(serialised_spans) <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9@]", texts[row.doc_id])
