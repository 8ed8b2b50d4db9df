"""Finding benchmark items. The questions and people are made up."""

import re

import pytest

from permitlake.llm.decontamination import find_benchmark_matches, flag_contamination
from permitlake.llm.queries import benchmark_contamination
from permitlake.operators.frames import create_literal_df
from permitlake.sources.tables import read_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    prose,
    with_clashing_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows

QUESTION_TEMPLATE = (
    "{a} walks {n} {unit} to the market and meets {b}, who has come {m} {unit} by bike. "
    "How much further than {a2} has {b2} travelled?"
)


def make_question(
    a="Tom", b="Mary", n="3", m="7.5", unit="miles", a2=None, b2=None
) -> str:
    return QUESTION_TEMPLATE.format(
        a=a, b=b, n=n, m=m, unit=unit, a2=a2 or a, b2=b2 or b
    )


def items(spark, *rows):
    return create_literal_df(spark, rows, "item_id bigint, text string")


def test_flags_only_copies_and_consistent_variants(spark):
    cases = {
        make_question(): (True, False),
        make_question().upper(): (True, False),
        make_question().title(): (True, False),
        re.sub("[,?]", "", make_question().lower()).replace(" ", " \n "): (True, False),
        make_question(a="Ana", b="Luis", n="twelve", m="1,200", unit="km"): (
            True,
            True,
        ),
        make_question().replace("market", "harbour"): (True, False),
        make_question(a="Ana", b="Luis", a2="Eva", b2="Omar"): (False, False),
        make_question(a="Ana", b="Ana", n="4", m="4"): (False, False),
        "Tom walks 3 miles to the market and": (False, False),
        "": (False, False),
    }
    docs_df = make_documents(
        spark,
        (f"{prose(i, 40)} {text} {prose(-i, 40)}" for i, text in enumerate(cases)),
    )
    results = collect_by_id(
        flag_contamination(docs_df, items(spark, (7, make_question())))
    )
    assert [
        (results[i].contaminated, results[i].reparameterised) for i in range(len(cases))
    ] == list(cases.values())
    assert (results[3].item_id, results[3].matched_tokens, results[3].coverage) == (
        7,
        25,
        1.0,
    )


def test_items_of_mostly_parameters_match_only_on_exact_values(spark):
    table, other_table = (
        " ".join(f"{number} km" for number in range(start, start + 30))
        for start in (0, 100)
    )
    equations = "3x + 2y = 17, 5x - 4y = 21"
    other_equations = "6x + 9y = 12, 8x - 7y = 30"
    zeros = "0 " * 30
    docs_df = make_documents(
        spark,
        [
            table,
            other_table,
            f"Solve {equations} now",
            f"Solve {other_equations} now",
            zeros,
        ],
    )
    matches_df = find_benchmark_matches(
        docs_df, items(spark, (1, table), (2, equations), (3, zeros))
    )
    assert collect_sorted_rows(matches_df, "doc_id", "item_id", "coverage") == [
        (0, 1, 1.0),
        (2, 2, 1.0),
    ]


def test_items_shorter_than_window_require_full_token_match(spark):
    benchmark_df = items(
        spark,
        (1, "What is the capital of Norland?"),
        (2, "Who wrote the Blue Harbour in 1851?"),
    )
    texts = [
        "What is the capital of Norland?",
        f"{prose(1, 40)} who wrote the blue harbour in 1851",
        f"{prose(2, 40)} WHAT IS THE CAPITAL OF NORLAND {make_question()}",
        "What is the capital of Sudland?",
        "Who wrote the Blue Harbour in a week?",
        "Is that true or false?",
    ]
    matches_df = find_benchmark_matches(
        make_documents(spark, texts),
        benchmark_df.union(items(spark, (3, "true or false"), (4, make_question()))),
    )
    assert collect_sorted_rows(matches_df, "doc_id", "item_id", "matched_tokens") == [
        (0, 1, 6),
        (1, 2, 7),
        (2, 1, 6),
        (2, 4, 25),
    ]


def test_handles_edge_case_documents_and_items(spark):
    leaked_text = prose("repeated", 60)
    benchmark_df = items(
        spark,
        (9, leaked_text),
        (4, leaked_text),
        (1, None),
        (2, ""),
        (3, "one"),
        (None, prose("no id", 60)),
    )
    result = flag_contamination(
        make_edge_case_documents(spark), with_clashing_columns(benchmark_df)
    ).toArrow()
    assert result.num_rows == len(EDGE_CASE_ROWS)
    flagged = [
        (row["doc_id"], row["item_id"], row["n_items"])
        for row in result.to_pylist()
        if row["contaminated"]
    ]
    assert sorted(flagged, key=str) == [(5, 4, 1), (5, 4, 1), (None, None, 1)]


@pytest.mark.parametrize(
    ("texts", "rows"), [([], [(1, make_question())]), ([make_question()], [])]
)
def test_handles_empty_corpus_or_benchmark(spark, texts, rows):
    assert collect_sorted_rows(
        flag_contamination(make_documents(spark, texts), items(spark, *rows)), "n_items"
    ) == [(0,)] * len(texts)


def test_query_matches_substring_search_without_python_udfs(spark, larger_data):
    def read_normalised_texts(table: str) -> dict[int, str]:
        rows = read_table(spark, larger_data, table).collect()
        return {row[0]: " ".join(re.findall(r"\w+", row.text.upper())) for row in rows}

    passages = read_normalised_texts("benchmark").values()
    expected = [
        (doc_id,)
        for doc_id, text in read_normalised_texts("documents").items()
        if any(item in text for item in passages)
    ]
    result_df = benchmark_contamination(spark, larger_data)
    assert (
        collect_sorted_rows(result_df.filter("contaminated"), "doc_id")
        == sorted(expected)
        != []
    )
    assert not re.findall(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(result_df)
    )
