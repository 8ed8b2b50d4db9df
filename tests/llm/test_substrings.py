"""Tests for content-defined chunking and passage deduplication."""

from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from permitlake.llm.queries import repeated_passages
from permitlake.llm.substrings import (
    GEAR_TABLE,
    ChunkingSettings,
    compute_gear_hashes,
    remove_repeated_passages,
)
from permitlake.sources.tables import read_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    prose,
)
from tests.support import collect_sorted_rows


def split_into_chunks(*texts: str) -> list[str]:
    data, _, boundaries = ChunkingSettings().cuts(pa.array(texts, pa.string()))
    return [data[start:end].tobytes().decode() for start, end in pairwise(boundaries)]


def deduplicate_sequentially(texts: list[str]) -> list[str]:
    """Deduplicate texts in order, dropping runs of previously seen chunks that span at least `min_run_bytes`."""
    seen, deduplicated = set(), []
    for text in texts:
        flagged_chunks = [
            (chunk in seen or seen.add(chunk), chunk)
            for chunk in split_into_chunks(text)
        ]
        runs = [
            (is_duplicate, "".join(chunk for _, chunk in run))
            for is_duplicate, run in groupby(flagged_chunks, lambda pair: pair[0])
        ]
        deduplicated.append(
            "".join(
                run
                for is_duplicate, run in runs
                if not is_duplicate
                or len(run.encode()) < ChunkingSettings().min_run_bytes
            )
        )
    return deduplicated


@given(st.binary(max_size=80))
def test_gear_hashes_match_rolling_reference(data):
    rolling_hash, expected = 0, []
    for byte in data:
        rolling_hash = (2 * rolling_hash + int(GEAR_TABLE[byte])) % 2**16
        expected.append(rolling_hash)
    assert compute_gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


@given(st.lists(st.text("ab ñ中\N{AUTOMOBILE}", max_size=200), min_size=1, max_size=4))
def test_chunking_respects_character_boundaries_and_ignores_adjacent_texts(texts):
    assert "".join(split_into_chunks(*texts)) == "".join(texts)
    assert split_into_chunks(*texts) == [
        chunk for text in texts for chunk in split_into_chunks(text)
    ]


def test_insertion_changes_only_nearby_chunks():
    text = prose("shift", 2000)
    assert (
        len(
            set(split_into_chunks(f"{text[:5000]} a few new words {text[5000:]}"))
            - set(split_into_chunks(text))
        )
        <= 4
    )


def test_keeps_only_first_occurrence_of_repeated_passage(spark):
    passage = prose("passage", 70)
    cjk_text = "".join(chr(0x4E00 + i * 37 % 5000) for i in range(200))
    texts = [f"{prose(i, 40 + i)} {passage} {prose(-i - 1, 40)}" for i in range(30)]
    texts += [
        f"{prose(i, 50)} see you at the same place tomorrow" for i in range(30, 40)
    ]
    texts += [
        cjk_text,
        f"新{cjk_text}",
        f"{prose('twice', 80)} and {prose('twice', 80)}",
        "spam " * 500,
    ]
    rows_by_id = collect_by_id(remove_repeated_passages(make_documents(spark, texts)))
    assert [i for i in range(len(texts)) if rows_by_id[i].removed_chars] == [
        *range(1, 30),
        41,
        42,
        43,
    ]
    assert [rows_by_id[i].text for i in range(len(texts))] == deduplicate_sequentially(
        texts
    )
    for i, text in enumerate(texts):
        removed_positions = {
            pos for start, end in rows_by_id[i].removed for pos in range(start, end)
        }
        assert (
            "".join(
                char for pos, char in enumerate(text) if pos not in removed_positions
            )
            == rows_by_id[i].text
        )
        assert len(removed_positions) == rows_by_id[i].removed_chars


def test_handles_edge_case_rows_and_empty_input(spark):
    expected = Counter(
        (doc_id, "x" * 80 if doc_id == 8 else text) for doc_id, text in EDGE_CASE_ROWS
    )
    assert (
        Counter(
            collect_sorted_rows(
                remove_repeated_passages(make_edge_case_documents(spark)),
                "doc_id",
                "text",
            )
        )
        == expected
    )
    assert remove_repeated_passages(make_documents(spark, [])).collect() == []


def test_query_matches_sequential_deduplication(spark, larger_data):
    doc_ids, texts = zip(
        *collect_sorted_rows(
            read_table(spark, larger_data, "documents"), "doc_id", "text"
        )
    )
    assert collect_sorted_rows(
        repeated_passages(spark, larger_data), "doc_id", "text"
    ) == list(zip(doc_ids, deduplicate_sequentially(texts)))
