"""Parse an HTML page into text blocks annotated with markup metadata. Malformed HTML is tolerated."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Tags that delimit a block, void tags (no end tag), and tags whose content is not rendered as prose.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
# Maps an open element's tag to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
}
_IMPLICITLY_CLOSED_BY |= {"td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
# Boilerplate tags, and the keywords in class, id and role attributes that identify page sections.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_MAIN_CONTENT_WORDS = frozenset(
    "article articlebody content entry main post story".split()
)
_ADVERT_WORDS = frozenset("ad ads advert advertisement promo sponsor sponsored".split())
_BOILERPLATE_WORDS = _ADVERT_WORDS.union(
    "alert aside banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "copyright dialog disclaimer footer form header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup related replies share sidebar social subscribe widget".split()
)
_KNOWN_WORDS = _MAIN_CONTENT_WORDS | _BOILERPLATE_WORDS

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe) (?=[\s/>]) .*? (?:</\1\s*>|\Z)
           | (/?) ([a-z][^\s/>]*+) ((?: =\s*"[^"]*" | =\s*'[^']*' | [^>=]+ | = )*+) (?:>|\Z)
           | [!?/][^>]*>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NAME_PATTERN = re.compile("(?<![a-z0-9])([a-z]++)[0-9]*+(?![a-z])", re.IGNORECASE)
_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INLINE_ATTRIBUTE_PATTERN = re.compile("class|hidden|style", re.IGNORECASE)
_LONG_CHAR_REF_PATTERN = re.compile("&#([0-9]{9,})")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element.

    `class_share` is the highest `boilerplate_share` among its classes and roles, and `id_share` is that of its id.
    """

    tag: str
    parent: Element | None = None
    classes: str = ""
    class_share: float = 0.0
    id_share: float = 0.0
    is_main: bool = False
    is_frame: bool = False
    is_advert: bool = False
    is_silent: bool = False
    depth: int = 0
    scope: str = ""
    last_child: int = -1

    def describe(self, attributes: str) -> None:
        """Populate fields from raw attributes. Inline element ids are ignored, as they are usually link targets."""
        attrs = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        self.is_silent = "hidden" in attrs or bool(
            _HIDDEN_STYLE_PATTERN.search(attrs.get("style", "").lower())
        )
        if self.tag not in ("html", "body"):
            self.classes, element_id = attrs.get("class", ""), (
                attrs.get("id", "") if _is_block(self.tag) else ""
            )
            custom_tag = self.tag if "-" in self.tag else ""
            names = " ".join(
                [
                    custom_tag,
                    self.classes,
                    attrs.get("role", ""),
                    attrs.get("itemprop", ""),
                ]
            )
            self.class_share = max(map(boilerplate_share, names.split()), default=0.0)
            self.id_share, self.is_advert = boilerplate_share(
                element_id
            ), not _ADVERT_WORDS.isdisjoint(_split_identifier(names))
            self.is_main |= any(
                words and words <= _MAIN_CONTENT_WORDS
                for words in map(_split_identifier, [*names.split(), element_id])
            )

    def forget_names(self) -> None:
        """Strip semantic tags and class and id hints to simulate a page without semantic markup."""
        if self.is_main or self.is_frame:
            self.tag = "div"
        self.classes, self.class_share, self.id_share, self.is_main, self.is_frame = (
            "",
            0.0,
            0.0,
            False,
            False,
        )


class Block(NamedTuple):
    """A block of text.

    `hops` is the DOM tree distance from the previous block. `sibling` is the index of the most recent block with the
    same parent, or -1 if there is none.
    """

    text: str
    element: Element
    n_words: int
    link_share: float
    hops: int
    sibling: int


def _split_identifier(name: str) -> set[str]:
    """Split an identifier into lowercase words.

    CamelCase names such as `commentList` are split unless they are known keywords, such as `sideBar`. Generated names
    such as `1ad2x` produce no words.
    """
    tokens = _NAME_PATTERN.findall(name)
    return {
        word.lower()
        for token in tokens
        for word in (
            [token]
            if token.lower() in _KNOWN_WORDS
            else _NAME_PART_PATTERN.findall(token)
        )
    }


def boilerplate_share(name: str) -> float:
    """Return the fraction of boilerplate keywords in a name, e.g. 1 for `cookie-notice` and 0.5 for `has-sidebar`."""
    words = _split_identifier(name)
    return len(words & _BOILERPLATE_WORDS) / (len(words) or 1)


def _is_block(tag: str) -> bool:
    """Check whether a tag is block-level. Custom tags with a boilerplate keyword, such as `<cookie-banner>`, count."""
    return tag in _BLOCK_TAGS or (
        "-" in tag and not _BOILERPLATE_WORDS.isdisjoint(tag.split("-"))
    )


def _unescape_html(text: str) -> str:
    """Decode character references, truncating overlong numeric ones first.

    Python rejects integer strings with thousands of digits, and eight digits already exceed the Unicode range.
    """
    return unescape(
        _LONG_CHAR_REF_PATTERN.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", text)
    )


class _PageParser:
    """HTML parser that tracks only the relevant open elements: blocks and elements that hide text.

    An element's `scope` is the tag whose implicit close also closes it, so an unclosed span ends with its paragraph.
    """

    def __init__(self):
        self.current = Element("")
        self.elements = [self.current]
        self.n_open = Counter()
        self.blocks = []
        self.parts = []
        self.link_chars = 0
        self.in_link = False
        self.last_depth = self.lowest_depth = 0

    def text(self, text: str) -> None:
        if not self.current.is_silent:
            self.parts.append(_unescape_html(text))
            self.link_chars += self.in_link and len(self.parts[-1].strip())

    def start(self, tag: str, attributes: str) -> None:
        is_block = _is_block(tag)
        element = Element(tag, is_main=tag in ("article", "main"))
        if "-" in tag or (
            attributes and (is_block or _INLINE_ATTRIBUTE_PATTERN.search(attributes))
        ):
            element.describe(attributes)
        if is_block:
            self.end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self.current.scope, ()):
                self._close()
        elif tag == "a":
            self.in_link = "href" in attributes.lower()
        # Only ad keywords apply to inline elements. Others are ambiguous there, e.g. `comment` in highlighted code.
        is_inline_ad = not is_block and element.is_advert
        # Track a span nested in a hidden span too, or its end tag would close the outer one.
        is_nested = not is_block and self.n_open[tag] > 0
        is_hidden = (
            element.is_silent or is_inline_ad or is_nested or tag in _IGNORED_TAGS
        )
        is_hidden &= not attributes.endswith("/")
        if tag in _VOID_TAGS or not (is_block or is_hidden):
            return
        is_content_header = tag == "header" and (
            self.n_open["article"] or self.n_open["main"]
        )
        element.parent, element.depth = self.current, self.current.depth + 1
        element.is_frame = tag in _BOILERPLATE_TAGS and not is_content_header
        element.is_silent = is_hidden or self.current.is_silent
        element.scope = (
            tag
            if is_block or (tag in _IGNORED_TAGS and tag != "label")
            else self.current.scope
        )
        self.current = element
        self.elements.append(element)
        self.n_open[tag] += 1

    def end(self, tag: str) -> None:
        if is_block := _is_block(tag):
            self.end_block()
        self.in_link &= tag != "a" and not is_block
        remaining = self.n_open[tag] - 1
        while self.n_open[tag] > remaining >= 0:
            self._close()

    def _close(self) -> None:
        self.n_open[self.current.tag] -= 1
        self.current = self.current.parent
        self.lowest_depth = min(self.lowest_depth, self.current.depth)

    def end_block(self) -> None:
        if self.parts and (words := "".join(self.parts).split()):
            text, element = " ".join(words), self.current
            hops = self.last_depth + element.depth - 2 * self.lowest_depth
            container = element.parent or element
            link_density = min(self.link_chars / len(text), 1.0)
            self.blocks.append(
                Block(
                    text, element, len(words), link_density, hops, container.last_child
                )
            )
            container.last_child = len(self.blocks) - 1
            self.last_depth = self.lowest_depth = element.depth
        self.parts, self.link_chars = [], 0


def parse_page(html: str | None) -> tuple[list[Element], list[Block]]:
    """Return the page's elements and text blocks in document order. The first element is a synthetic root."""
    parser = _PageParser()
    parts = _MARKUP_PATTERN.split((html or "").removeprefix("\N{BYTE ORDER MARK}"))
    parser.text(parts[0])
    for is_end_tag, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if is_end_tag:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
        if text:
            parser.text(text)
    parser.end_block()
    return parser.elements, parser.blocks
