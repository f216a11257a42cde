"""Parse HTML pages into flat lists of text blocks with features for boilerplate classification."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

# HTML element categories: inline, void, not rendered as text, and headings.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q rp rt ruby "
    "s samp small source span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object select svg template video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements with optional end tags, keyed by the start tag that implicitly closes them. Any block element closes a <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
# Tags, and keywords in a class, id or role, that conventionally indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert aside banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright dialog discussion foot footer header login masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies reply respond search share sharing "
    "side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Boilerplate markers that are ignored inside an article, where they indicate its title block.
TITLE_MARKERS = frozenset({"header"})
# Keywords indicating that a class describes the layout or topic, as in "has-sidebar" or "tag-social".
LAYOUT_KEYWORDS = frozenset("category has layout no tag with without".split())
# Content container tags and roles. A higher rank means a more specific container.
CONTAINER_RANKS = {"main": 1, "article": 2}

BLOCKS_ARROW_TYPE = pa.list_(
    pa.struct(
        [("text", pa.string()), ("words", pa.int32()), ("link_density", pa.float64())]
        + [(name, pa.int32()) for name in ("heading", "furniture", "container")]
    )
)
# Every alternative also accepts end of input, so unterminated markup never fails to match after a long scan.
_MARKUP_RE = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<raw>script|style|textarea|title)(?=[\s>])(?![^>]*/>).*?(?:</(?P=raw)\s*>|\Z)
           | (?P<end>/)?(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
           | [!?/][^>]*+>? )""",
    re.VERBOSE | re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)|'([^']*)|(\S*))["']?)?"""
)
# Python raises an error on integers with thousands of digits, and no valid code point is that long.
_OVERLONG_CHAR_REF_RE = re.compile("&#[0-9]{100,};?")
_NAME_PART_RE = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_DISPLAY_NONE_RE = re.compile(r"display\s*:\s*none", re.IGNORECASE)


class _OpenElement(NamedTuple):
    """An open element and the properties inherited by its text."""

    tag: str = ""
    block: str = ""
    unshown: bool = False
    link: bool = False
    heading: bool = False
    furniture: bool = False
    container: int = 0


def _marks(tag: str, attrs: dict[str, str]) -> set[str]:
    """Return the boilerplate markers found in an element's tag and attributes."""
    markers = {tag} & BOILERPLATE_TAGS
    if attrs and tag not in ("html", "body", "main"):
        # A heading's id is usually a slug of its text, so it does not indicate the element's role.
        attr_names = (
            ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
        )
        for name in " ".join(
            attrs.get(attr_name, "") for attr_name in attr_names
        ).split():
            tokens = {token.lower() for token in _NAME_PART_RE.findall(name)}
            if not tokens & LAYOUT_KEYWORDS:
                markers |= tokens & BOILERPLATE_KEYWORDS
    return markers


class _TextBlockParser:
    """Parser that tracks the stack of open elements and collects their text into blocks."""

    def __init__(self):
        self.blocks: list[tuple] = []
        self._scopes = [_OpenElement()]
        self._open = Counter()
        self._has_article = False
        self._parts: list[str] = []
        self._linked: list[str] = []

    def start_tag(self, tag: str, attrs: dict[str, str]) -> None:
        is_block = tag not in INLINE_TAGS and tag not in NON_TEXT_TAGS
        if is_block and not self._scopes[-1].unshown:
            self.end_block()
        if tag in VOID_TAGS:
            return
        while is_block and (
            (block := self._scopes[-1].block) == "p"
            or block in IMPLIED_END_TAGS.get(tag, ())
        ):
            self._close(block)
        if tag == "h1" and self._scopes[-1].furniture and self._is_in_lead_article():
            self._scopes = [scope._replace(furniture=False) for scope in self._scopes]
        self._scopes.append(self._inside(tag, attrs, is_block))
        self._open[tag] += 1

    def _is_in_lead_article(self) -> bool:
        """Return whether an ``h1`` here is the main article's title, meaning its ancestors are not boilerplate."""
        is_peripheral = any(self._open[tag] for tag in ("aside", "footer", "nav"))
        return (
            bool(self._open["article"]) and not is_peripheral and not self._has_article
        )

    def _inside(self, tag: str, attrs: dict[str, str], is_block: bool) -> _OpenElement:
        _, block, hidden, link, heading, boilerplate, container = self._scopes[-1]
        hidden = hidden or tag in NON_TEXT_TAGS or "hidden" in attrs
        if style := attrs.get("style"):
            hidden = hidden or bool(_DISPLAY_NONE_RE.search(style))
        if is_block:
            element_rank = CONTAINER_RANKS.get(tag) or CONTAINER_RANKS.get(
                attrs.get("role"), 0
            )
            markers = _marks(tag, attrs) - (
                TITLE_MARKERS if container == CONTAINER_RANKS["article"] else set()
            )
            # Ancestors of the main element are layout wrappers, so it does not inherit their boilerplate flag.
            boilerplate = (
                boilerplate or bool(markers)
            ) and element_rank != CONTAINER_RANKS["main"]
            heading = tag in HEADING_TAGS
            container = max(container, element_rank)
        link = link or tag == "a" and "href" in attrs
        return _OpenElement(
            tag,
            block if tag in INLINE_TAGS else tag,
            hidden,
            link,
            heading,
            boilerplate,
            container,
        )

    def end_tag(self, tag: str) -> None:
        if (
            tag not in INLINE_TAGS
            and tag not in NON_TEXT_TAGS
            and not self._scopes[-1].unshown
        ):
            self.end_block()
        if self._open[tag]:
            self._close(tag)

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._scopes.pop().tag
            self._open[closed_tag] -= 1

    def add_text(self, escaped_text: str) -> None:
        scope = self._scopes[-1]
        if escaped_text and not scope.unshown:
            self._parts.append(text := unescape(escaped_text))
            if scope.link:
                self._linked.append(text)

    def end_block(self) -> None:
        if not self._parts:
            return
        if words := "".join(self._parts).split():
            scope = self._scopes[-1]
            link_density = min(len(" ".join(self._linked).split()) / len(words), 1.0)
            self.blocks.append(
                (" ".join(words), len(words), link_density, *map(int, scope[-3:]))
            )
            self._has_article |= (
                scope.container == CONTAINER_RANKS["article"] and not scope.furniture
            )
        self._parts, self._linked = [], []


def flatten(html: str) -> list[tuple]:
    """Return a page's non-empty text blocks in document order, with the fields of ``BLOCKS_ARROW_TYPE``.

    Block-level elements and line breaks end a block. Malformed markup is parsed on a best-effort basis, and a tag
    or comment truncated by the end of the input is dropped.
    """
    html = _OVERLONG_CHAR_REF_RE.sub("\N{REPLACEMENT CHARACTER}", html)
    parser, offset = _TextBlockParser(), 0
    for match in _MARKUP_RE.finditer(html):
        parser.add_text(html[offset : match.start()])
        offset, (_, end_slash, tag, attr_str) = match.end(), match.groups()
        if tag and not end_slash:
            attrs = (
                {
                    key.lower(): "".join(value)
                    for key, *value in _ATTRIBUTE_RE.findall(attr_str)
                }
                if attr_str
                else {}
            )
            parser.start_tag(tag.lower(), attrs)
        if (
            end_slash
            or tag
            and attr_str.endswith("/")
            and tag.lower() not in INLINE_TAGS
        ):
            parser.end_tag(tag.lower())
    parser.add_text(html[offset:])
    parser.end_block()
    return parser.blocks


def extract_text_blocks(html_col: str) -> Column:
    """Apply ``flatten`` to an HTML column. Null values produce an empty array."""

    def parse_blocks(pages: pa.Array) -> pa.Array:
        return pa.array(
            (flatten(page.as_py() or "") for page in pages),
            BLOCKS_ARROW_TYPE,
            size=len(pages),
        )

    return arrow_udf(parse_blocks, from_arrow_type(BLOCKS_ARROW_TYPE))(html_col)
