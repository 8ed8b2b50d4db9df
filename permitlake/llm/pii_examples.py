"""Synthetic training data for the PII tagger, for users without labelled data of their own.

All names, numbers and addresses are fictitious. Values are surrounded by random words, so the tagger learns their
shapes and a few context keywords rather than a particular language. Non-PII look-alikes serve as hard negatives.
"""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from permitlake.operators.frames import create_literal_df

EXAMPLE_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"

# Template placeholders: 9 is a digit, ^ a hexadecimal digit, * a letter or digit, ~ a word and & a capitalised word.
# Braces enclose alternatives, and angle brackets enclose the labelled span.
_PII_TEMPLATES = {
    "email": (
        "<~@~.{com|org|net}>",
        "<~.~@~.~.{com|org}>",
        "<{~|&}.99@~9.~.{com|org}>",
        "<~ [at] ~ [dot] {com|org}>",
    ),
    "ip": (
        "<{9|99|199}.{9|99|199}.{9|99|199}.{9|99|199}>",
        "<^^^^:^^^:^^^^:^:^^^^:^^^^:^^^:^^^^>",
    ),
    "card": (
        "<9999999999999999>",
        "<9999 9999 9999 9999>",
        "<9999-9999-9999-9999>",
        "<9999 999999 99999>",
    ),
    "phone": (
        "<{+9 |}(999) 999-9999>",
        "<+99 {99|999} {999|9999} 9999>",
        "<999-999-9999>",
        "<999.999.9999>",
        "{phone|Phone:|tel.|Tel:|call|fax} <{999 999 9999|9999999999|999-9999}>",
    ),
    "id_number": (
        "{SSN |}<999-99-9999>",
        "{passport|Passport:|licence|license|account} {no.|number} <999999999>",
    ),
    "secret": (
        '{token|key|secret|api_key} = "<{'
        + "^" * 32
        + "|"
        + "^" * 40
        + "|"
        + "*" * 32
        + '}>"',
        "{token:|key:|secret:|Bearer} <{"
        + "^" * 40
        + "|"
        + "*" * 24
        + "|"
        + "*" * 40
        + "}>",
        "<{password|token|api_key|SECRET_KEY}={"
        + "^" * 20
        + "|"
        + "*" * 12
        + "|"
        + "*" * 32
        + "}>",
        "<{sk-|key_|}" + "*" * 20 + "{|" + "*" * 16 + "}>",
        "{password:|Password:|password =|passwd:} <{&99|~999|*********9}>",
    ),
    "name": (
        "{Mr.|Mrs.|Ms.|Dr.|Prof.|Mr|Mrs|Dr|Sr.|Sra.|Herr|Frau|Mme} <{&|& &}>",
        "{my name is|My name is|Name:|Dear|Signed:|Contact:} <& &>",
    ),
    "address": ("<{9|99|999|9999} {&|& &} {Street|Avenue|Road|Lane|Boulevard|Drive}>",),
}
_CAPITALISED_KINDS = ("name", "address")
_NON_PII_TEMPLATES = (
    "{9|99|999|9999|99999|999999}",
    "{9.9|99.99|9,999|9,999,999|99%|$99.99|9.99999}",
    "{9999-99-99|99/99/9999|99.99.9999|99:99|99:99:99|9999-9999|99-99}",
    "{version|Version|release} {9|9.9|9.99.9}",
    "{(9999)|(99)|[99]|9999 9999|99 999|9 9 9}",
    "{&|& &|& & &|99 &|& 9999|9999 & &}",
    "{&. &|&. &. &|&. &. &. &. &|&. & &|&: &|&: & &|&, &, &, &|is & &|~ is & &}",
    "&. {&|&.|&,}",
    "{& & & &|& & & & & & &|& & & & & & & & & & & & & &}",
    "{~.com|www.~.org|https://~.com/~/999|~.~|~-~|~_~|~9|@~}",
    "{name|is|my|key|token|secret|number|call|phone|account|license|road|street|at|dot|password} {~|&}",
    '~ = {"~"|99|~}',
    "{commit|checksum|sha1} " + "^" * 40,
)
_ENDINGS = ("",) * 24 + (
    ".",
    ".",
    ".",
    ",",
    ",",
    ",",
    ":",
    ";",
    "?",
    "!",
    "!!",
    "...",
    "###",
    "***",
    "%%%",
    " |",
    " -",
)
_RUN_STYLES = ("~", "~", "~", "&", "&", "&", "Is", "Name")
_ALPHABETS = {
    "9": string.digits,
    "^": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}


def _generate_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(1, 14)))


def _fill_template(template: str, rng: random.Random) -> str:
    def fill_placeholder(match: re.Match) -> str:
        if match[0] in _ALPHABETS:
            return rng.choice(_ALPHABETS[match[0]])
        return (
            _generate_word(rng) if match[0] == "~" else _generate_word(rng).capitalize()
        )

    return re.sub(
        r"[9^*~&]",
        fill_placeholder,
        re.sub(r"\{(.*?)\}", lambda m: rng.choice(m[1].split("|")), template),
    )


def _generate_filler_words(rng: random.Random) -> list[str]:
    """Generate a few mixed words or, occasionally, a long run in one style to mimic headlines, lists and spam."""
    if rng.random() < 0.1:
        style = rng.choice(_RUN_STYLES) + rng.choice(_ENDINGS)
        return [_fill_template(style, rng) for _ in range(rng.randint(6, 30))]
    templates = rng.choices(
        ["~", "&", *_NON_PII_TEMPLATES],
        [40, 14, *[1] * len(_NON_PII_TEMPLATES)],
        k=rng.randint(0, 5),
    )
    return [
        _fill_template(template, rng) + rng.choice(_ENDINGS) for template in templates
    ]


def generate_labelled_lines(
    count: int, seed: int = 0
) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """Generate lines with one labelled span, or occasionally two adjacent ones. Every third line is a hard negative.

    Some lines are uppercased, but never those with a span that is identified by its capitalisation.
    """
    rng, lines = random.Random(seed), []
    templates = [
        (kind, template)
        for kind, kind_templates in _PII_TEMPLATES.items()
        for template in kind_templates
    ]
    weights = [3 if kind in _CAPITALISED_KINDS else 1 for kind, _ in templates]
    for line_index in range(count):
        chosen = (
            dict(rng.choices(templates, weights, k=1 + (rng.random() < 0.2)))
            if line_index % 3
            else {}
        )
        values = (
            _fill_template(template, rng) + rng.choice(_ENDINGS)
            for template in chosen.values() or [rng.choice(_NON_PII_TEMPLATES)]
        )
        annotated_line = " ".join(
            [*_generate_filler_words(rng), *values, *_generate_filler_words(rng)]
        )
        if chosen.keys().isdisjoint(_CAPITALISED_KINDS) and rng.random() < 0.12:
            annotated_line = annotated_line.upper()
        annotations = enumerate(zip(chosen, re.finditer("<.*?>", annotated_line)))
        spans = [
            (kind, match.start() - 2 * i, match.end() - 2 * (i + 1))
            for i, (kind, match) in annotations
        ]
        lines.append((re.sub("[<>]", "", annotated_line), spans))
    return lines


def create_synthetic_examples(spark: SparkSession, count: int = 4000) -> DataFrame:
    return create_literal_df(spark, generate_labelled_lines(count), EXAMPLE_SCHEMA)
