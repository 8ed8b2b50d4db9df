"""Extract the main text of web pages using templates inferred from equivalence classes (Arasu and Garcia-Molina, 2003).

A page's *tokens* are its elements and text blocks, distinguished by their position in the DOM tree. Tokens generated
by the same part of a template occur equally often on every page of the host, so they share an *occurrence vector* and
form an equivalence class. A class is *valid* if it is frequent, contains markup, and is properly nested (has at most
one parent class). The valid classes make up the template, and all other text fills its *slots*. The article is the
subtree whose slots contain most of the prose across the host's pages.

Occurrence vectors are reduced to additive hashes on the map side, so a host's pages never need to be collected in one
task, however many there are.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    isnotnull,
    lower,
    map_from_entries,
    regexp_extract,
    size,
    struct,
    when,
    xxhash64,
)

from permitlake.llm.arrays import hash_pair
from permitlake.llm.markup import HEADING_TAGS, Block, Element, Page
from permitlake.llm.tasks import split_batches, apply_text_udf, sanitise_text
from permitlake.storage.scratch import materialize

_ROOT = 0
_TOKEN_SCHEMA = "host bigint, token bigint, parent bigint, tag string, uses bigint, prose bigint, vector bigint"
_RECORD_TAGS = ("article", "div", "li", "section")
# Minimum share of an element's prose that a child needs to replace it as the article root, for a child that contains
# the headline, a named child, and an unnamed child (which may be just one of several sections).
_HEADLINE_SHARE = 0.2
_NAMED_SHARE = 0.5
_PLAIN_SHARE = 0.7


@dataclass(frozen=True)
class TemplateSettings:
    """Thresholds for inferring and broadcasting templates.

    A class is frequent if it appears on at least two pages and at least `min_share` of its host's pages. This limits
    a template to 1 / `min_share` times the tokens of an average page. A few articles may share a line by chance, so
    a class's text is removed from articles only if it appears on at least `min_pages` pages. Templates use a
    broadcast join if they total at most `broadcast_tokens` tokens, and a shuffle join otherwise.
    """

    min_pages: int = 5
    min_share: float = 0.05
    broadcast_tokens: int = 2_000_000


@dataclass(frozen=True)
class Template:
    """A host's `fixed` text tokens, the roles of its repeated `records`, and the mean prose of each role's `slots`."""

    fixed: frozenset[int] = frozenset()
    records: frozenset[int] = frozenset()
    slots: dict[int, float] = field(default_factory=dict)


def _hash_host(url: Column) -> Column:
    """Return a hash of the URL's hostname, or null if it has none."""
    hostname = regexp_extract(
        lower(url), r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:\s]+)", 1
    )
    return when(hostname != "", xxhash64(hostname))


def _collect_page_tokens(page: Page) -> dict[int, list]:
    """Map each distinct token to its parent, tag (None for text), occurrence count, and direct prose length."""
    tokens: dict[int, list] = {}
    for element in page.elements:
        tokens.setdefault(
            element.role, [(element.parent or element).role, element.tag, 0, 0]
        )[2] += 1
    for block in page.blocks:
        stats = tokens.setdefault(block.token, [block.element.role, None, 0, 0])
        stats[2] += 1
        stats[3] += block.prose
        tokens[block.element.role][3] += block.prose
    return tokens


def _count_token_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        rows = []
        for host, html in zip(batch["host"].to_pylist(), batch["text"].to_pylist()):
            page_key = xxhash.xxh3_64_intdigest(html.encode()) >> 1
            rows += [
                (host, token, *stats, page_key)
                for token, stats in _collect_page_tokens(Page(html)).items()
            ]
        *columns, page_keys = map(pa.array, zip(*rows))
        # Truncate the hashes so that summing them across pages does not overflow 64 bits.
        terms = hash_pair(page_keys.to_numpy(), columns[4].to_numpy()) >> 36
        yield pa.record_batch(
            [*columns, terms],
            ["host", "token", "parent", "tag", "uses", "prose", "vector"],
        )


def _find_frequent_tokens(pages: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return each host's frequent tokens with their totals. Tokens in the same `class` share an occurrence vector."""
    totals = materialize(
        pages.mapInArrow(_count_token_occurrences, _TOKEN_SCHEMA)
        .groupBy("host", "token", "parent", "tag")
        .agg(
            count("*").alias("pages"),
            *(F.sum(name).alias(name) for name in ("uses", "prose", "vector")),
        )
        .filter("pages > 1")
    )
    hosts = totals.filter(col("token") == _ROOT).selectExpr(
        "host", "pages AS host_pages"
    )
    frequent = totals.join(hosts, "host").filter(
        col("pages") >= settings.min_share * col("host_pages")
    )
    return frequent.withColumn("class", xxhash64("vector", "pages", "uses"))


def infer_templates(
    pages: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Infer a template for each host with multiple pages, from the `url` and `html` columns.

    Returns one row per host, with the hashed `host` and the fields of `Template`. A record is a container that can
    repeat within a page and has two or more non-heading slots, such as a comment or teaser.
    """
    host_pages = pages.select(
        _hash_host(col("url")).alias("host"), sanitise_text("html").alias("text")
    ).dropna()
    tokens = materialize(_find_frequent_tokens(host_pages, settings))
    parents = tokens.selectExpr(
        "host", "token AS parent", "class AS outer_class", "uses AS outer_uses"
    )
    is_markup = isnotnull("tag")
    is_class_root = col("outer_class") != col("class")
    class_window = Window.partitionBy("host", "class")
    is_nested = (
        size(collect_set(when(is_class_root, col("outer_class"))).over(class_window))
        <= 1
    )
    is_valid = is_nested & bool_or(is_markup).over(class_window)
    classified = tokens.join(parents, ["host", "parent"]).withColumn(
        "is_valid", is_valid
    )

    is_fixed = col("is_valid") & ~is_markup
    role_window = Window.partitionBy(
        "host", when(is_markup, col("token")).otherwise(col("parent"))
    )
    fixed_prose = F.sum(when(is_fixed, col("prose")).otherwise(0)).over(role_window)
    with_slots = classified.withColumn(
        "slot_prose", when(is_markup, (col("prose") - fixed_prose) / col("pages"))
    )
    field_count = count_if(
        (col("slot_prose") > 0) & ~col("tag").isin(*HEADING_TAGS)
    ).over(class_window)
    is_repeated = (
        is_class_root & (col("uses") > col("pages")) & col("tag").isin(*_RECORD_TAGS)
    )
    return (
        with_slots.withColumn(
            "is_record", col("is_valid") & is_repeated & (field_count >= 2)
        )
        .groupBy("host")
        .agg(
            collect_list(
                when(is_fixed & (col("pages") >= settings.min_pages), col("token"))
            ).alias("fixed"),
            collect_list(when(col("is_record"), col("token"))).alias("records"),
            map_from_entries(
                collect_list(when(is_markup, struct("token", "slot_prose")))
            ).alias("slots"),
        )
    )


def _sum_subtrees(
    page: Page, weights: dict[Element, float], excluded: set[Element]
) -> dict[Element, float]:
    sums = defaultdict(float, weights)
    for element in reversed(page.elements[1:]):
        if element in excluded:
            sums[element] = 0
        sums[element.parent] += sums[element]
    return sums


def _find_boilerplate(page: Page) -> set[Element]:
    """Find boilerplate from markup alone. Suspect elements that wrap the article or all the page's prose are kept."""
    definite = {element for element in page.elements if element.is_furniture}
    candidates = [element for element in page.elements if element.is_suspect]
    direct_prose: dict[Element, float] = defaultdict(float)
    for block in page.blocks:
        direct_prose[block.element] += block.prose
    prose = _sum_subtrees(page, direct_prose, definite)
    landmark_flags = {
        element: 1 for element in page.elements if element.tag in ("h1", "main")
    }
    landmarks = _sum_subtrees(page, landmark_flags, set())
    total = prose[page.elements[0]]

    def is_wrapper(node: Element) -> bool:
        return bool(node.children) and (
            prose[node] == total or (landmarks[node] and 2 * prose[node] > total)
        )

    return definite | {element for element in candidates if not is_wrapper(element)}


def _compute_slot_weights(page: Page, template: Template) -> dict[Element, float]:
    """Estimate each element's direct prose: its share of the role's mean, or its actual prose for an unknown role."""
    role_counts = Counter(element.role for element in page.elements)
    weights = {
        element: template.slots.get(element.role, 0) / role_counts[element.role]
        for element in page.elements
    }
    for block in page.blocks:
        if block.element.role not in template.slots:
            weights[block.element] += block.prose
    return weights


def _infer_page_records(page: Page) -> set[int]:
    """Infer record roles from a single page, using only that page's counts as the occurrence vectors."""
    role_counts = Counter(element.role for element in page.elements)
    fields = defaultdict(set)
    class_roots = {}
    for element in page.elements[1:]:
        is_class_root = role_counts[element.role] != role_counts[element.parent.role]
        class_roots[element] = (
            element if is_class_root else class_roots.get(element.parent)
        )
    for block in page.blocks:
        class_root = class_roots.get(block.element)
        if (
            class_root
            and class_root.tag in _RECORD_TAGS
            and block.prose
            and block.element.tag not in HEADING_TAGS
        ):
            fields[class_root.role].add(block.element.role)
    return {role for role, field_roles in fields.items() if len(field_roles) >= 2}


def _find_article_root(page: Page, weights: dict[Element, float]) -> Element:
    """Descend until the prose splits across children, an <article> is reached, or the top child has <p> siblings."""

    def sum_tag_weights(*tags: str) -> dict[Element, float]:
        return _sum_subtrees(
            page,
            {node: weights[node] for node in page.elements if node.tag in tags},
            set(),
        )

    semantic_weights = sum_tag_weights("article", "main")
    headline_weights = sum_tag_weights("h1")

    def select_child(root: Element) -> Element | None:
        ranked = sorted(
            (child for child in root.children if weights[child]),
            key=weights.__getitem__,
            reverse=True,
        )
        for child in ranked:
            has_body = (
                weights[child] - headline_weights[child]
                >= _HEADLINE_SHARE * weights[root]
            )
            if headline_weights[child] and (semantic_weights[child] or has_body):
                return child
        if (
            len(
                semantic_children := [
                    child for child in ranked if semantic_weights[child]
                ]
            )
            == 1
        ):
            return semantic_children[0]
        if (
            not ranked
            or not ranked[0].children
            or (root.parent and any(child.tag == "p" for child in ranked))
        ):
            return None
        has_unique_role = not any(child.role == ranked[0].role for child in ranked[1:])
        min_share = _NAMED_SHARE if ranked[0].is_named else _PLAIN_SHARE
        return (
            ranked[0]
            if has_unique_role and weights[ranked[0]] >= min_share * weights[root]
            else None
        )

    root = page.elements[0]
    while root.tag != "article" and (next_root := select_child(root)):
        root = next_root
    return root


def _find_descendants(
    page: Page, root: Element, excluded: set[Element]
) -> set[Element]:
    descendants = {root}
    for element in page.elements:
        if element.parent in descendants and element not in excluded:
            descendants.add(element)
    return descendants


def _is_link_heavy(block: Block) -> bool:
    return 2 * block.prose < len(block.text) and block.element.tag not in (
        "p",
        *HEADING_TAGS,
    )


def extract_article_text(html: str, template: Template = Template()) -> str:
    """Return a page's article text. Without a template, all text is slot content, weighted by the page's own prose."""
    page = Page(html)
    page_root = page.elements[0]
    boilerplate = _find_boilerplate(page)
    records = template.records | {
        role for role in _infer_page_records(page) if role not in template.slots
    }
    excluded = boilerplate | {
        element for element in page.elements if element.role in records
    }
    weights = _sum_subtrees(page, _compute_slot_weights(page, template), excluded)
    if not weights[page_root]:
        # The host's pages are duplicates or lists of records, so ignore the template and exclude only boilerplate.
        template, excluded = Template(), boilerplate
        weights = _sum_subtrees(page, _compute_slot_weights(page, template), excluded)
    root = _find_article_root(page, weights)
    subtree = _find_descendants(page, root, excluded)
    article = [
        block
        for block in page.blocks
        if block.element in subtree and not _is_link_heavy(block)
    ]

    # The headline may be in the article's header, or just before the element that contains its body.
    headers = {
        node
        for node in boilerplate
        if node.parent in subtree or node.parent is root.parent is not page_root
    }
    nearby = _find_descendants(page, root.parent or root, excluded - headers)
    start = page.blocks.index(article[0]) if article else 0
    if not any(block.element.tag == "h1" for block in article):
        headlines = [
            block
            for block in page.blocks[:start]
            if block.element.tag == "h1" and block.element in nearby
        ]
        article[:0] = headlines[-1:]

    slot_texts = [block.text for block in article if block.token not in template.fixed]
    # If most of an article looks fixed, the host has many versions of it, so none of it is treated as template text.
    is_mostly_fixed = (
        sum(len(block.text) for block in article if block.token in template.fixed)
        > weights[root]
    )
    return "\n\n".join(
        [block.text for block in article] if is_mostly_fixed else slot_texts
    )


def _make_extractor() -> Callable[[pa.Array, pa.Array, pa.Array], pa.Array]:
    def extract(html_pages: pa.Array, hosts: pa.Array, templates: pa.Array) -> pa.Array:
        template_cache, texts = {}, []
        for row, (html, host) in enumerate(
            zip(html_pages.to_pylist(), hosts.to_pylist())
        ):
            if host not in template_cache:
                fixed, records, slots = (
                    value or () for value in templates[row].as_py().values()
                )
                template_cache[host] = Template(
                    frozenset(fixed), frozenset(records), dict(slots)
                )
            texts.append(extract_article_text(html, template_cache[host]))
        return pa.array(texts, pa.string())

    return extract


def extract_main_text(
    pages: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Extract the article from each row's full `html`, returning `page_id`, `url` and `text`.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined by a
    blank line. Null or empty HTML, or a page without an article, yields an empty string. A page is extracted from its
    own markup alone if its URL is null or has no host, or if its host has no other pages or only duplicates of it.
    Null and duplicate IDs pass through, other columns are ignored, and empty input returns an empty DataFrame.
    """
    templates = materialize(infer_templates(pages, settings))
    n_tokens = (
        templates.agg(F.sum(size("fixed") + size("records") + size("slots"))).first()[0]
        or 0
    )
    keyed = pages.select(
        "page_id",
        "url",
        sanitise_text("html").alias("html"),
        _hash_host(col("url")).alias("host"),
    )
    joined = keyed.join(
        broadcast(templates) if n_tokens <= settings.broadcast_tokens else templates,
        "host",
        "left",
    )
    text = apply_text_udf(
        _make_extractor,
        "string",
        col("html"),
        col("host"),
        struct("fixed", "records", "slots"),
    )
    return joined.select("page_id", "url", text.alias("text"))
