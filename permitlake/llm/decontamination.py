"""Find benchmark items in documents, also when their numbers, names or units have been exchanged.

Texts become *templates*: lower-case words without punctuation, in which every number, name and unit is a typed
slot. Windows of the documents' templates are hash-joined with those of the items. The windows that put an item
at one place of a document form an *alignment*, which counts only if it fills the slots consistently: where the
item says Tom twice the document may say Ana twice, but not Ana and then Luis. A window that is nearly all slots,
as in an equation or a title, would fit too many texts as a template, and is joined by its own values instead.

Only built-in functions are used. Document windows are screened where they are made, against a bitmap of fixed
size, so only likely matches are shuffled however large the benchmark is.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations, starmap
from operator import and_, ne

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    explode,
    get,
    greatest,
    initcap,
    isnotnull,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    upper,
    when,
    xxhash64,
    zip_with,
)

from permitlake.llm.tasks import sanitise_text
from permitlake.operators.joins import prefilter_by_keys
from permitlake.storage.scratch import materialize

NUMBER, NAME, UNIT = SLOTS = ("<number>", "<name>", "<unit>")

# English numerals.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time, money and proportion.
UNIT_WORDS = """
    mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres inch inches foot feet ft
    yard yards mile miles mph
    mg g kg gram grams kilogram kilograms ounce ounces oz pound pounds lb lbs ton tons
    ml l liter liters litre litres cup cups gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    $ € £ ¥ cent cents dollar dollars euro euros peso pesos
    % percent ° degree degrees
""".split()

_TOKEN = r"[\p{L}\p{M}]++|\p{N}++(?:[.,:/]\p{N}++){0,8}|[$€£¥%°]"
# A window with fewer distinct words matches too many texts to indicate contamination.
_MIN_DISTINCT_WORDS = 3


@dataclass(frozen=True)
class MatchRule:
    """Match thresholds: consistent alignments must cover `min_tokens` of an item's tokens, or `min_share` of them.

    An alignment's consistency is 1 if the item and document slot values map one-to-one, and decreases with every
    value bound to more than one counterpart. It must be at least `min_consistency`.

    An item shorter than `window` matches only in full and with its original slot values, and must have at least
    `min_item_tokens` tokens.
    """

    window: int = 8
    min_tokens: int = 13
    min_share: float = 0.6
    min_consistency: float = 0.85
    min_item_tokens: int = 5


def _canonicalise_token(token: Column, folded: Column) -> Column:
    return (
        when(folded.isin(UNIT_WORDS), UNIT)
        .when(folded.isin(NUMBER_WORDS) | token.rlike(r"^\p{N}"), NUMBER)
        .when((token != folded) & token.rlike(r"^\p{Lu}\p{M}*\p{Ll}"), NAME)
        .otherwise(folded)
    )


def _is_informative(window: Column) -> Column:
    return size(array_except(window, lit(list(SLOTS)))) >= _MIN_DISTINCT_WORDS


def _explode_windows(texts_df: DataFrame, widths: Column, max_width: int) -> DataFrame:
    """Explode `text` into sliding windows, each with its offset `at`, `template`, join key `window` and raw `tokens`."""
    passthrough_cols = [name for name in texts_df.columns if name != "text"]
    tokenised_df = texts_df.select(
        *passthrough_cols, regexp_extract_all("text", lit(_TOKEN), 0).alias("tokens")
    )
    templated_df = tokenised_df.withColumn(
        "template", zip_with("tokens", transform("tokens", lower), _canonicalise_token)
    )
    start, width = col("at"), col("width")
    start_offsets = when(
        size("tokens") >= width, sequence(lit(0), size("tokens") - width)
    )
    exploded_df = templated_df.withColumn("width", explode(widths)).withColumn(
        "at", explode(start_offsets)
    )

    def get_window_elements(array_col: str) -> list[Column]:
        return [when(width > i, get(array_col, start + i)) for i in range(max_width)]

    template = F.slice("template", start + 1, width)
    literal_hash = xxhash64(width, *map(lower, get_window_elements("tokens")))
    # Fast path: most windows start with enough distinct words, which is much cheaper to check than building a set.
    prefix = get_window_elements("template")[:_MIN_DISTINCT_WORDS]
    prefix_checks = [
        *(~token.isin(*SLOTS) for token in prefix),
        *starmap(ne, combinations(prefix, 2)),
    ]
    is_informative = reduce(and_, prefix_checks) | _is_informative(template)
    return exploded_df.select(
        *passthrough_cols,
        start,
        size("tokens").alias("n_tokens"),
        when(is_informative, xxhash64(*get_window_elements("template")))
        .otherwise(literal_hash)
        .alias("window"),
        template.alias("template"),
        F.slice("tokens", start + 1, width).alias("tokens"),
    )


def _build_item_windows(items_df: DataFrame, rule: MatchRule) -> DataFrame:
    """Return the informative windows of each distinct item.

    Original, lower, upper and title case variants are included because casing decides which tokens become name slots.
    """
    distinct_items_df = items_df.groupBy("text").agg(F.min("item_id").alias("item_id"))
    case_variants = array_distinct(
        array("text", lower("text"), upper("text"), initcap("text"))
    )
    variants_df = distinct_items_df.select(
        xxhash64("text").alias("item"), "item_id", explode(case_variants).alias("text")
    )
    width = least(greatest(size("tokens"), lit(rule.min_item_tokens)), lit(rule.window))
    return (
        _explode_windows(variants_df, array(width), rule.window)
        .filter(_is_informative(col("tokens")))
        # A window joined on its literal tokens has no slots to bind, whichever case variant it came from.
        .withColumn(
            "template",
            when(_is_informative(col("template")), col("template")).otherwise(
                col("tokens")
            ),
        )
        .dropDuplicates(["item", "at", "window"])
        .withColumnsRenamed(
            {"at": "item_at", "tokens": "item_tokens", "n_tokens": "item_length"}
        )
    )


def _aggregate_alignments(matches_df: DataFrame) -> DataFrame:
    """Aggregate the `covered` item tokens and slot bindings for each alignment of an item with a document.

    A group has at most one element per item token, however long or repetitive the document is.
    """
    tokens_df = matches_df.select("*", posexplode("template").alias("step", "slot"))
    token_index = col("step")
    binding = struct(
        upper(get("item_tokens", token_index)).alias("asked"),
        upper(get("tokens", token_index)).alias("given"),
    )
    alignments_df = tokens_df.groupBy(
        "doc_id", "item", "item_id", "item_length", col("at") - col("item_at")
    ).agg(
        collect_set(col("item_at") + token_index).alias("covered"),
        collect_set(when(col("slot").isin(*SLOTS), binding)).alias("bindings"),
    )
    min_distinct_values = least(
        *(size(array_distinct(f"bindings.{side}")) for side in ("asked", "given"))
    )
    return alignments_df.withColumns(
        {
            "consistency": coalesce(
                try_divide(min_distinct_values, size("bindings")), lit(1.0)
            ),
            "reparameterised": exists(
                "bindings", lambda pair: pair.asked != pair.given
            ),
        }
    )


def find_benchmark_matches(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return one row per matching pair of document (`doc_id`, `text`) and benchmark item (`item_id`, `text`).

    The output columns are `doc_id`, `item_id`, `matched_tokens`, `coverage` (the fraction of item tokens matched)
    and `reparameterised` (whether any slot value was substituted). Any capitalised word may be treated as a name.

    Null texts are treated as empty, and documents or items shorter than `min_item_tokens` never match. Items with
    duplicate text are reported under their smallest ID. Rows that share a `doc_id`, including null, are treated as
    one document. Other columns are ignored, and either input may be empty.
    """
    item_windows_df = materialize(
        _build_item_windows(
            benchmark_df.select("item_id", sanitise_text("text").alias("text")), rule
        )
    )
    widths = item_windows_df.agg(collect_set(size("template"))).first()[0] or [
        rule.window
    ]
    doc_windows_df = _explode_windows(
        docs_df.select("doc_id", sanitise_text("text").alias("text")),
        lit(widths),
        rule.window,
    )
    matches_df = prefilter_by_keys(
        doc_windows_df.select("doc_id", "at", "window", "tokens"),
        item_windows_df.select("window"),
    ).join(item_windows_df, "window")
    coverage_df = (
        _aggregate_alignments(matches_df)
        .filter(col("consistency") >= rule.min_consistency)
        .filter((col("item_length") >= rule.window) | ~col("reparameterised"))
        .withColumn("token", explode("covered"))
        .groupBy("doc_id", "item", "item_id", "item_length")
        .agg(
            size(collect_set("token")).cast("bigint").alias("matched_tokens"),
            bool_or("reparameterised").alias("reparameterised"),
        )
        .withColumn("coverage", col("matched_tokens") / col("item_length"))
    )
    is_match = (col("matched_tokens") >= rule.min_tokens) | (
        col("coverage") >= rule.min_share
    )
    return coverage_df.filter(is_match).select(
        "doc_id", "item_id", "matched_tokens", "coverage", "reparameterised"
    )


def flag_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` and the best match from `find_benchmark_matches` for every input row.

    The best match has the highest coverage, with ties broken by the smallest item ID. Uncontaminated rows have a
    null `item_id` and zero-valued metrics.
    """
    sort_key = struct(
        -col("coverage"), "item_id", "matched_tokens", "coverage", "reparameterised"
    )
    matches_by_doc = find_benchmark_matches(docs_df, benchmark_df, rule).groupBy(
        col("doc_id").alias("found_in")
    )
    best_matches_df = matches_by_doc.agg(
        count("*").alias("n_items"), F.min(sort_key).alias("best")
    )
    return (
        docs_df.select("doc_id")
        .join(best_matches_df, col("doc_id").eqNullSafe(col("found_in")), "left")
        .select(
            "doc_id",
            isnotnull("n_items").alias("contaminated"),
            "n_items",
            *(
                f"best.{name}"
                for name in ("item_id", "matched_tokens", "coverage", "reparameterised")
            ),
        )
        .fillna(
            {
                "n_items": 0,
                "matched_tokens": 0,
                "coverage": 0.0,
                "reparameterised": False,
            }
        )
    )
