"""Parse HTML into a tree of block elements and their text, tolerating malformed markup as browsers do."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import xxhash

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that start a new block of text. All others are inline.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header li main menu nav ol p pre section select summary table td th tr ul""".split()
)
# Start tags that implicitly close an open element whose end tag is optional.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Tags, ARIA roles and class/id keywords that mark an element as boilerplate rather than main content.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer header menu nav select".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer header masthead menu nav navbar navigation newsletter notice pagination popup
    promo related replies share sidebar social sponsor sponsored subscribe widget""".split()
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|))*+"""
_MARKUP = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
    |(script|style|title|textarea|noscript|template|svg|iframe)(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</\1\s*>|\Z))
    |(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?
    |[!?][^>]*+>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_PARTS = re.compile("(?<![a-z0-9])[A-Z]?[a-z]++(?![0-9]+[a-z])|[A-Z][a-z]+|[A-Z]+")
_SERIAL_NUMBER = re.compile(r"[-_][0-9]{3,}\b")
_OVERLONG_REFERENCE = re.compile("&#0*([0-9]{1,8})[0-9]*")


def _decode_references(text: str) -> str:
    """Decode HTML character references, truncating decimal references to eight significant digits.

    Python rejects integers with thousands of digits, and eight digits are already outside the Unicode range.
    """
    return (
        html.unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
    )


def _fingerprint(text: str, seed: int) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


@dataclass(slots=True, eq=False)
class Element:
    """A block element. `role` hashes its path of tags and class names, so it is stable across similar pages."""

    tag: str
    role: int
    parent: "Element | None" = None
    is_named: bool = False
    is_furniture: bool = False
    is_suspect: bool = False
    children: list["Element"] = field(default_factory=list)
    plain_boxes: int = 0


@dataclass(slots=True)
class Block:
    """A text block. `token` is a hash of its role and text, and `prose` is the number of non-link characters."""

    element: Element
    text: str
    token: int
    prose: int


def _open(parent: Element, tag: str, attributes: str) -> Element:
    """Create an element and append it to `parent`.

    `is_furniture` marks definite boilerplate: a boilerplate tag or a hidden element. `is_suspect` marks possible
    boilerplate: a form, or an element with a boilerplate keyword in its class, id or ARIA role.
    """
    attrs = (
        {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attributes)
        }
        if attributes
        else {}
    )
    names = (
        _SERIAL_NUMBER.sub("", attrs.get("class") or attrs.get("id", "")).split()
        if attrs
        else []
    )
    path_segment = " ".join([tag, *names])
    if not names and tag in ("div", "tr", "td"):
        # Containers without a class or id can only be distinguished by position.
        parent.plain_boxes += 1
        path_segment = f"{tag} {parent.plain_boxes}"
    labels = (attrs[key] for key in ("class", "id", "role") if key in attrs)
    has_keyword = any(
        part.lower() in _BOILERPLATE_WORDS
        for label in labels
        for part in _NAME_PARTS.findall(label)
    )
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    element = Element(
        tag,
        _fingerprint(path_segment, parent.role),
        parent,
        is_named=bool(names),
        is_furniture=is_hidden or tag in _BOILERPLATE_TAGS,
        is_suspect=tag == "form" or (has_keyword and tag not in ("main", "h1")),
    )
    parent.children.append(element)
    return element


class Page:
    """A parsed HTML page, with `elements` in pre-order (root first) and text `blocks` in document order."""

    def __init__(self, markup: str) -> None:
        self.elements, self.blocks = [Element("", 0)], []
        self._open = [self.elements[0]]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._link_chars, in_link, cursor = 0, False, 0
        for match in _MARKUP.finditer(markup):
            if match.start() > cursor:
                self._parts.append(markup[cursor : match.start()])
                self._link_chars += in_link * (match.start() - cursor)
            cursor = match.end()
            tag = (match[3] or "").lower()
            if tag in _BLOCK_TAGS:
                self._end_block()
                self._end(tag) if match[2] else self._start(tag, match[4])
            elif tag == "a":
                in_link = not match[2] and "href" in match[4].lower()
            elif tag == "br":
                self._parts.append(" ")
            elif tag == "hr":
                self._end_block()
        self._parts.append(markup[cursor:])
        self._end_block()

    def _end_block(self) -> None:
        if not self._parts:
            return
        if text := " ".join("".join(map(_decode_references, self._parts)).split()):
            element = self._open[-1]
            non_link_chars = max(len(text) - self._link_chars, 0)
            self.blocks.append(
                Block(
                    element,
                    text,
                    _fingerprint(f"<{text}", element.role),
                    non_link_chars,
                )
            )
        self._parts, self._link_chars = [], 0

    def _pop(self) -> str:
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        return tag

    def _start(self, tag: str, attributes: str) -> None:
        while (
            (top := self._open[-1].tag) == "p"
            or top in HEADING_TAGS
            or top in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._pop()
        self.elements.append(_open(self._open[-1], tag, attributes))
        self._open.append(self.elements[-1])
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        while self._open_tags[tag] and self._pop() != tag:
            continue
