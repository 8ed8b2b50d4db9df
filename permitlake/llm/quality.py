"""Apply quality rules as a short-circuit cascade, using only built-in functions and without shuffling the texts.

A document is kept if no rule rejects it, so rule order affects the cost but not which documents are kept. Each
rule's cost and rejections are estimated on a sample. The rule with the most rejections per unit of cost runs first,
then the best rule for the remaining documents, and so on (the greedy ordering of Babu et al., 2004).
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    get,
    isnull,
    least,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from permitlake.llm.tasks import is_sampled, sanitise_text
from permitlake.llm.words import WHITESPACE_CLASS

REPEAT_WINDOW = 8
_WORD = f"[^{WHITESPACE_CLASS}]+"

Signals = Mapping[str, Column]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, however often `body` uses it, and only when this expression is reached."""
    return transform(array(value), lambda bound: body(bound))[0]


def _count_characters(text: Column, character_class: str) -> Column:
    return length(regexp_replace(text, f"[^{character_class}]+", ""))


def _count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return _let(values, lambda bound: size(bound) - size(array_distinct(bound)))


def _find_repeated_positions(ngrams: Column) -> Column:
    """Return the positions of repeated n-grams in ascending order. `ngrams` must be sorted by their words."""

    def is_duplicate(ngram: Column, i: Column) -> Column:
        return (get(ngrams, i - 1).words == ngram.words) | (
            get(ngrams, i + 1).words == ngram.words
        )

    return sort_array(F.filter(ngrams, is_duplicate).place)


def _count_covered_words(positions: Column) -> Column:
    increments = transform(
        positions, lambda pos, i: least(pos - get(positions, i - 1), lit(REPEAT_WINDOW))
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    A hash check rules out most texts in linear time; only the rest have their n-grams sorted and compared.
    """
    positions = sequence(lit(1), size(words) - (REPEAT_WINDOW - 1))
    hashes = transform(
        positions, lambda pos: xxhash64(F.slice(words, pos, REPEAT_WINDOW))
    )

    def build_ngram(pos: Column) -> Column:
        return struct(
            concat_ws(" ", F.slice(words, pos, REPEAT_WINDOW)).alias("words"),
            pos.alias("place"),
        )

    covered = _let(
        _let(sort_array(transform(positions, build_ngram)), _find_repeated_positions),
        _count_covered_words,
    )
    return (
        when(size(words) <= REPEAT_WINDOW, 0)
        .when(_count_duplicates(hashes) == 0, 0)
        .otherwise(covered)
    )


def _tokenise_documents(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, the sanitised `text` and its `words`, which every rule needs."""
    texts = docs.select("doc_id", sanitise_text("text").alias("text"))
    return texts.withColumn("words", regexp_extract_all("text", lit(_WORD), 0))


def _build_signals() -> dict[str, Column]:
    text, words = col("text"), col("words")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD))
    signals = {
        "n_bytes": octet_length(text),
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": _count_characters(text, "#*$%&|<>"),
        "n_letters": _count_characters(text, r"\p{L}\p{M}"),
        "n_capitals": _count_characters(text, r"\p{Lu}"),
        "n_lines": size(lines),
        "n_dup_lines": _count_duplicates(lines),
        "n_stutters": size(F.filter(words, lambda word, i: word == get(words, i - 1))),
        "n_repeat_words": _count_repeated_words(words),
    }
    return {name: signal.cast("bigint") for name, signal in signals.items()}


def _estimate_signal_costs(signals: Signals) -> dict[str, Column]:
    """Estimate each signal's cost per text in bytes scanned. A regex match or array element counts as ten bytes."""
    scan_cost = signals["n_bytes"]
    word_cost = 10 * signals["n_words"]
    line_cost = 10 * signals["n_lines"]
    return {
        "n_bytes": lit(0),
        "n_words": lit(0),
        "word_chars": word_cost,
        "n_symbols": scan_cost + 10 * signals["n_symbols"],
        "n_letters": scan_cost + word_cost,
        "n_capitals": scan_cost + 10 * signals["n_capitals"],
        "n_lines": scan_cost + line_cost,
        "n_dup_lines": scan_cost + 2 * line_cost,
        "n_stutters": word_cost,
        "n_repeat_words": word_cost
        * REPEAT_WINDOW
        * when(signals["n_repeat_words"] > 0, 3).otherwise(1),
    }


@dataclass(frozen=True)
class QualityRule:
    """A quality filter whose `rejects` predicate receives the columns named in `signals`, in that order.

    The available signals are `n_bytes`, `n_words`, `n_lines` (non-blank lines), the code point counts `word_chars`,
    `n_symbols`, `n_letters` and `n_capitals`, `n_dup_lines` (duplicates of an earlier line), `n_stutters` (words
    equal to the previous word) and `n_repeat_words` (words covered by any occurrence of a repeated 8-gram).
    """

    name: str
    signals: tuple[str, ...]
    rejects: Callable[..., Column]

    def verdict(self, signals: Signals) -> Column:
        return coalesce(
            self.rejects(*(signals[name] for name in self.signals)), lit(False)
        )


TOO_SHORT = QualityRule("too_short", ("n_words",), lambda words: words < 20)
REPETITIVE = QualityRule(
    "repetitive",
    ("n_repeat_words", "n_words"),
    lambda repeated, words: 100 * repeated > 30 * words,
)
STANDARD_RULES = (
    TOO_SHORT,
    REPETITIVE,
    QualityRule(
        "symbols",
        ("n_symbols", "n_words"),
        lambda symbols, words: 100 * symbols > 20 * words,
    ),
    QualityRule(
        "repeated_lines",
        ("n_dup_lines", "n_lines"),
        lambda repeated, lines: 100 * repeated > 50 * lines,
    ),
    QualityRule(
        "stuttering",
        ("n_stutters", "n_words"),
        lambda repeated, words: 100 * repeated > 30 * words,
    ),
    QualityRule(
        "shouting",
        ("n_capitals", "word_chars"),
        lambda uppercase, chars: 100 * uppercase > 50 * chars,
    ),
    QualityRule(
        "few_letters",
        ("n_letters", "word_chars"),
        lambda letters, chars: 100 * letters < 50 * chars,
    ),
    QualityRule(
        "word_length",
        ("word_chars", "n_words"),
        lambda chars, words: ~chars.between(2 * words, 15 * words),
    ),
)


@dataclass(frozen=True)
class CascadeStep:
    """A rule with its mean cost and rejection rate over the sampled documents that reach it."""

    rule: QualityRule
    cost: float
    selectivity: float


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule] = STANDARD_RULES,
    known: Sequence[str] = (),
    sample_size: int = 2000,
) -> list[CascadeStep]:
    """Order the rules by rejections per unit of cost on about `sample_size` documents. Ties keep the input order.

    Signals in `known` are computed regardless, so they add no cost. Costs are estimated from counts rather than
    timings, so the order is deterministic. One row per combination of rule outcomes is collected to the driver.
    """
    fraction = sample_size / max(docs.count(), 1)
    sample = _tokenise_documents(
        docs.filter(is_sampled(struct("doc_id", octet_length("text")), fraction))
    )
    sample_signals = sample.select(
        *(signal.alias(name) for name, signal in _build_signals().items())
    )
    signals = {name: col(name) for name in sample_signals.columns}
    costs = _estimate_signal_costs(signals)
    rule_costs = (
        F.sum(sum((costs[name] for name in rule.signals if name not in known), lit(1)))
        for rule in rules
    )
    outcomes = (
        sample_signals.groupBy(
            array(*(rule.verdict(signals) for rule in rules)).alias("rejected")
        )
        .agg(count("*").alias("docs"), array(*rule_costs).alias("work"))
        .collect()
    )

    def estimate_step(i: int) -> CascadeStep:
        n_docs = sum(outcome.docs for outcome in outcomes)
        if not n_docs:
            return CascadeStep(rules[i], cost=1.0, selectivity=0.0)
        n_rejected = sum(outcome.docs for outcome in outcomes if outcome.rejected[i])
        return CascadeStep(
            rules[i],
            sum(outcome.work[i] for outcome in outcomes) / n_docs,
            n_rejected / n_docs,
        )

    cascade, remaining = [], list(range(len(rules)))
    while remaining:
        steps = {i: estimate_step(i) for i in remaining}
        best = max(
            remaining,
            key=lambda i: (steps[i].selectivity / steps[i].cost, -steps[i].cost),
        )
        cascade.append(steps[best])
        remaining.remove(best)
        outcomes = [outcome for outcome in outcomes if not outcome.rejected[best]]
    return cascade


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = STANDARD_RULES,
    report: Sequence[str] = (),
    sample_size: int = 2000,
) -> DataFrame:
    """Evaluate the rules, returning `doc_id`, the signals in `report`, `kept` and `rejected_by` for every row.

    `rejected_by` names the first rule to reject the row; later rules are not evaluated. Sampling affects only rule
    order, never `kept`. Null texts are treated as empty and are therefore too short. Each row is evaluated only on
    its full text, so null and duplicate ids pass through. Other columns are ignored, and empty input produces
    empty output.
    """
    cascade = plan_cascade(docs, rules, report, sample_size)
    signals = _build_signals()
    docs_with_signals = _tokenise_documents(docs).withColumns(
        {name: signals[name] for name in report}
    )
    signals.update({name: col(name) for name in report})
    rejections = (when(step.rule.verdict(signals), step.rule.name) for step in cascade)
    evaluated_docs = docs_with_signals.withColumn(
        "rejected_by", coalesce(*rejections, lit(None).cast("string"))
    )
    return evaluated_docs.select(
        "doc_id", *report, isnull("rejected_by").alias("kept"), "rejected_by"
    )
