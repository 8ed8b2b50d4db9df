"""Tests for quality signals against plain Python, and for rule ordering and short-circuiting in the cascade."""

import random
import re
from collections import Counter

from pyspark.sql.functions import raise_error, when

from permitlake.llm.quality import (
    REPETITIVE,
    STANDARD_RULES,
    TOO_SHORT,
    QualityRule,
    apply_quality_rules,
    plan_cascade,
)
from permitlake.llm.queries import quality_verdicts
from permitlake.sources.tables import read_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    prose,
    words_of,
)
from tests.support import get_physical_plan, collect_sorted_rows

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def brute_force_counts(text: str | None) -> tuple[int, ...]:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_signals_match_brute_force_on_random_texts(spark):
    rng = random.Random(3)
    fragments = [
        "a ",
        "a ",
        "a ",
        "a\n",
        "b\t",
        "#",
        "\n",
        "\r\n",
        "\N{AUTOMOBILE}\xa0",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(300)
    ] + ["a " * 8, "a " * 9]
    result_df = apply_quality_rules(make_documents(spark, texts), report=COUNT_COLUMNS)
    assert collect_sorted_rows(result_df, "doc_id", *COUNT_COLUMNS) == [
        (i, *brute_force_counts(text)) for i, text in enumerate(texts)
    ]


def test_each_rule_rejects_matching_low_quality_text(spark):
    words = prose("clean", 80).split()
    failing_texts = {
        "too_short": " ".join(words[:19]),
        "repetitive": " ".join(words + words[:20]),
        "symbols": " | ".join(words),
        "repeated_lines": "\n".join(f"{word}\nhome\nback" for word in words),
        "stuttering": " ".join(f"{word} {word}" for word in words),
        "shouting": " ".join(words).upper(),
        "few_letters": " ".join(map(str, range(100, 180))),
        "word_length": " ".join(word * 9 for word in words),
    }
    docs_df = make_documents(spark, [" ".join(words), *failing_texts.values()])
    for doc_id, rule in enumerate(STANDARD_RULES, start=1):
        rejected_by = dict(
            collect_sorted_rows(
                apply_quality_rules(docs_df, [rule]), "doc_id", "rejected_by"
            )
        )
        assert (rejected_by[0], rejected_by[doc_id]) == (
            None,
            list(failing_texts)[doc_id - 1],
        )


def test_rules_are_ordered_by_conditional_rejection_rate_per_cost(spark):
    uppercase_texts = [prose(i, 50).upper() for i in range(10)]
    docs_df = make_documents(
        spark,
        ["short"] * 5
        + uppercase_texts
        + [text * 2 for text in uppercase_texts]
        + ["# $ " * 3 + prose(0, 20)],
    )
    cascade = plan_cascade(docs_df)
    assert [step.rule.name for step in cascade[:3]] == [
        "too_short",
        "shouting",
        "symbols",
    ]
    assert [step.selectivity for step in cascade[:3]] == [5 / 26, 20 / 21, 1]
    assert plan_cascade(docs_df, known=["n_repeat_words"])[0].rule == REPETITIVE


def test_cascade_short_circuits_after_first_rejection(spark):
    raising_rule = QualityRule(
        "trap",
        ("n_words",),
        lambda n_words: when(n_words < 20, raise_error("evaluated")).otherwise(False),
    )
    result_df = apply_quality_rules(
        make_documents(spark, ["short", prose(1, 30)]).repartition(1),
        [TOO_SHORT, raising_rule],
        sample_size=0,
    )
    assert collect_sorted_rows(result_df) == [(0, False, "too_short"), (1, True, None)]


def test_handles_edge_case_rows_and_empty_input(spark):
    result_df = apply_quality_rules(
        make_edge_case_documents(spark), report=COUNT_COLUMNS
    )
    passing_ids = {5, None, 7, -(2**63)}
    expected = Counter(
        (doc_id, *brute_force_counts(text), doc_id in passing_ids)
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert (
        Counter(collect_sorted_rows(result_df, "doc_id", *COUNT_COLUMNS, "kept"))
        == expected
    )
    assert apply_quality_rules(make_documents(spark, [])).collect() == []


def test_query_matches_brute_force_without_python_udfs_or_shuffles(spark, sample_data):
    result_df = quality_verdicts(spark, sample_data)
    texts = collect_sorted_rows(
        read_table(spark, sample_data, "documents"), "doc_id", "text"
    )
    counts = [(doc_id, *brute_force_counts(text)) for doc_id, text in texts]
    expected = [(*row, row[1] < 20 or 100 * row[5] > 30 * row[1]) for row in counts]
    assert (
        collect_sorted_rows(result_df, "doc_id", *COUNT_COLUMNS, "base_failed")
        == expected
    )
    assert not any(row.kept and row.base_failed for row in result_df.collect())
    assert not re.findall("Python|Arrow|Exchange", get_physical_plan(result_df))
