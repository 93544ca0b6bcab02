"""Classifier features for each block of a page, based on its text, DOM position and ancestors' class and id names.

Position and name features are relative to the page's *core*, the element with the highest prose density. Ancestors
of the core contain the whole article, so their names carry no signal about individual blocks.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Sequence, Set
from itertools import compress, pairwise
from typing import NamedTuple

from wattloom.llm.html_blocks import Block, Element

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tags that provide structure within a text, so their content counts fully toward the parent element.
_INNER_TAGS = HEADING_TAGS.union(
    "blockquote caption dd dl dt figcaption figure header hgroup li ol p pre section".split(),
    "table tbody th thead tr ul".split(),
)
_COMMENTS_HEADING_PATTERN = re.compile(
    r"[\W\d]*(?:comments?|replies)[\W\d]*", re.IGNORECASE
)
_SENTENCE_TERMINATORS = '.!?"”。'
_PROSE_WORDS, _LINE_WORDS = 10, 35
_ALL_LINKS_THRESHOLD = 0.8


class BlockFeatures(NamedTuple):
    """The feature vector of one block, or the model weight of each feature."""

    constant: float = 1.0
    # Text features.
    length: float = 0.0
    link_share: float = 0.0
    is_all_links: float = 0.0
    ends_sentence: float = 0.0
    is_paragraph: float = 0.0
    is_heading: float = 0.0
    is_legal_line: float = 0.0
    # Position features: the share of the page's prose under the parent, and the location relative to the core.
    density: float = 0.0
    in_core: float = 0.0
    in_sure_core: float = 0.0
    is_headline: float = 0.0
    beside_article: float = 0.0
    is_appended: float = 0.0
    in_entry: float = 0.0
    # Name features of the elements between the block and the core.
    in_frame: float = 0.0
    named_boilerplate: float = 0.0
    partly_named: float = 0.0


class _InheritedContext(NamedTuple):
    """Context that an element propagates to its descendants."""

    in_core: bool = False
    in_article: bool = False
    is_appended: bool = False
    in_entry: bool = False
    in_frame: bool = False
    naming: float = 0.0


class _SubtreeStats:
    """Subtree aggregates for a page's elements, which must be in document order."""

    def __init__(self, elements: Sequence[Element], blocks: Sequence[Block]):
        self.elements, self.blocks = elements, blocks
        self.own = Counter()
        self.first = {}
        self.last = {}
        for i, block in enumerate(blocks):
            self.own[block.element] += len(block.text) * (1 - block.link_share)
            self.first.setdefault(block.element, i)
            self.last[block.element] = i
        self.total = self.own.copy()
        for element in reversed(elements[1:]):
            if element in self.first:
                parent = element.parent
                self.total[parent] += self.total[element]
                self.first[parent] = min(
                    self.first.get(parent, math.inf), self.first[element]
                )
                self.last[parent] = max(self.last.get(parent, 0), self.last[element])
        self.filled = [element for element in elements[1:] if element in self.first]
        # If boilerplate filtering leaves no heading followed by prose, retry wrapper detection with any heading level.
        for headline_tags in ({"h1", "main"}, HEADING_TAGS | {"main"}):
            self.headed = self._holders(headline_tags)
            self.trust = self._trust()
            is_content = (
                self.trust[block.element] and (_is_heading(block) or _is_prose(block))
                for block in blocks
            )
            self.telling = list(compress(range(len(blocks)), is_content))
            if any(
                _is_heading(blocks[i]) and _is_prose(blocks[j])
                for i, j in pairwise(self.telling)
            ):
                break
        self.entries = self._repeated_entries()
        self.reach = self._reach()
        self.core = self._densest()

    def _holders(self, tags: Set[str]) -> set[Element]:
        containers = set()
        for element in reversed(self.filled):
            if element in containers or element.tag in tags:
                containers |= {element, element.parent}
        return containers

    def begins_with_heading(self, element: Element) -> bool:
        return _is_heading(self.blocks[self.first[element]])

    def is_wrapper(self, element: Element) -> bool:
        """Check whether the element contains the headline and most of the prose, e.g. a form wrapping the page."""
        wraps_page = (
            element in self.headed
            and 2 * self.total[element] > self.total[self.elements[0]]
        )
        return wraps_page and element.tag not in ("aside", "footer", "header", "nav")

    def blocks_in(self, element: Element) -> Sequence[Block]:
        return self.blocks[self.first[element] : self.last[element] + 1]

    def naming(self, element: Element) -> float:
        """Score how strongly the element's class and id indicate boilerplate."""
        # A titled section's id is a link anchor derived from its topic, so a partial boilerplate match is ignored.
        is_anchor = element.id_share < 1 and (
            element.tag == "section" or self.begins_with_heading(element)
        )
        share = max(element.class_share, 0 if is_anchor else element.id_share)
        return (
            0.0
            if self.is_wrapper(element) or (element.is_main and share < 1)
            else share
        )

    def _repeated_entries(self) -> set[Element]:
        """Find comment-like entries: similar multi-block siblings with a short first or last line.

        Elements that begin with a heading are excluded.
        """
        groups = defaultdict(list)
        for element in self.filled:
            first = self.first[element]
            last = self.last[element]
            if (
                first < last
                and element.tag in ("div", "li")
                and not self.begins_with_heading(element)
            ):
                has_byline = (
                    min(self.blocks[first].n_words, self.blocks[last].n_words)
                    < _PROSE_WORDS
                )
                groups[_sibling_group_key(element)] += [element] * has_byline
        return {
            element
            for siblings in groups.values()
            if len(siblings) > 1
            for element in siblings
        }

    def _trust(self) -> dict[Element, float]:
        """Weight each element: 0 inside a frame, otherwise discounted by each boilerplate name on its root path."""
        weights = {self.elements[0]: 1.0}
        for element in self.filled:
            is_frame = element.is_frame and not self.is_wrapper(element)
            weights[element] = (
                weights[element.parent]
                * (not is_frame)
                * math.sqrt(1 - self.naming(element))
            )
        return weights

    def _reach(self) -> Counter:
        """Propagate prose length up the tree, halving it at each container and stopping at frame elements."""
        scores = self.own.copy()
        for element in reversed(self.filled):
            decay = (
                0.02
                if element in self.entries
                else 1 if element.tag in _INNER_TAGS else 0.5
            )
            scores[element.parent] += (
                scores[element]
                * decay
                * (self.trust[element] > 0)
                * (1 - self.naming(element))
            )
        return scores

    def has_title(self, element: Element) -> bool:
        """Check whether the element has a heading before any of its prose."""
        start = bisect_left(self.telling, self.first[element])
        return any(
            i <= self.last[element] and _is_heading(self.blocks[i])
            for i in self.telling[start : start + 1]
        )

    def _densest(self) -> Element:
        """Select the core by prose score, boosted by a title and by main-content markup on or above the element."""
        root = self.elements[0]
        markup_boost = {root: 0}
        outer_article = {root: None}
        for element in self.filled:
            markup_boost[element] = max(
                markup_boost[element.parent],
                element.is_main + (element.tag == "article"),
            )
            outer_article[element] = outer_article[element.parent] or (
                element if element.tag == "article" else None
            )

        def score(element: Element) -> float:
            title_boost = (1 + 2 * self.has_title(element)) * (
                1 + 0.25 * (element in self.headed)
            )
            return (
                math.sqrt(self.reach[element])
                * self.trust[element]
                * title_boost
                * (1 + markup_boost[element])
            )

        best = max(
            [root, *(e for e in self.filled if e.tag not in _INNER_TAGS)], key=score
        )
        return outer_article[best] or best

    def places(self) -> dict[Element, _InheritedContext]:
        root, (appended, entries) = self.elements[0], self._after_the_text()
        core_path, element = {root}, self.core
        while element is not root:
            core_path.add(element)
            element = element.parent
        contexts = {root: _InheritedContext(root is self.core)}
        for element in self.filled:
            holds_title = self.first[element] == self.first[
                self.core
            ] and self.begins_with_heading(element)
            inherited = contexts[element.parent]
            use_names = element not in core_path and (
                self.core is root or not holds_title
            )
            contexts[element] = _InheritedContext(
                inherited.in_core or self._is_core_or_twin(element),
                inherited.in_article or element.tag == "article",
                inherited.is_appended or element in appended,
                inherited.in_entry or element in entries,
                inherited.in_frame
                or (use_names and element.is_frame and not self.is_wrapper(element)),
                max(inherited.naming, use_names * self.naming(element)),
            )
        return contexts

    def _is_core_or_twin(self, element: Element) -> bool:
        """Check whether the element is the core or a sibling that continues it.

        Text interrupted by an ad often resumes in a sibling that has the same classes or begins with a heading.
        """
        core = self.core
        if element is core or (element.parent, element.tag) != (core.parent, core.tag):
            return element is core
        if element.classes == core.classes and (core.classes or core.tag == "article"):
            return True
        is_next = (
            self.first[element] > self.last[core]
            and self.begins_with_heading(element)
            and core.parent.is_main
        )
        return is_next and not any(
            block.link_share > _ALL_LINKS_THRESHOLD for block in self.blocks_in(element)
        )

    def _after_the_text(self) -> tuple[set[Element], set[Element]]:
        """Return the untitled containers and the repeated entries that follow the core's own paragraphs.

        If the core is an article, everything in it is content except nested articles after its first prose block,
        which are treated as replies.
        """
        if self.core.tag == "article":
            prose_indices = (
                i
                for i in self.telling
                if i >= self.first[self.core] and _is_prose(self.blocks[i])
            )
            start = next(prose_indices, math.inf)
            end = self.last[self.core]
            return set(), {
                e
                for e in self.filled
                if e.tag == "article" and start < self.first[e] <= end
            }
        body = {self.core}
        for element in self.filled:
            if element.parent in body and element.tag in _INNER_TAGS - {
                "section",
                "li",
            }:
                body.add(element)
        prose_indices = [
            i
            for i, block in enumerate(self.blocks)
            if block.element in body and _is_prose(block)
        ]
        if not prose_indices:
            return set(), set()
        trailing = {
            e
            for e in self.filled
            if self.first[e] > prose_indices[-1] and not self.begins_with_heading(e)
        }
        # A container with more prose than everything before it is the main text after a lead, not appended content.
        lead_size = sum(len(self.blocks[i].text) for i in prose_indices) * min(
            len(prose_indices) / 2, 1
        )
        appended = {
            e
            for e in trailing
            if e.parent in body
            and e.tag not in _INNER_TAGS
            and self.reach[e] < lead_size
        }
        is_closing_note = (
            self.core.tag == "main"
            and sum(len(self.blocks_in(element)) for element in appended) == 1
        )
        return set() if is_closing_note else appended, trailing & self.entries

    def under_reply_headings(self) -> set[int]:
        """Return the indices of the blocks from a heading such as "3 comments" up to the next heading."""
        indices, in_comments = set(), False
        for i, block in enumerate(self.blocks):
            if _is_heading(block):
                in_comments = i > self.first[self.core] and bool(
                    _COMMENTS_HEADING_PATTERN.fullmatch(block.text)
                )
            indices.update([i] * in_comments)
        return indices

    def headline(self, contexts: dict[Element, _InheritedContext]) -> int | None:
        """For an untitled core, return the block index of the heading right before it or the nearest preceding h1."""
        if self.has_title(self.core):
            return None
        start = self.first[self.core]
        for i in reversed(range(start)):
            element = self.blocks[i].element
            if not contexts[element].in_frame and (
                element.tag == "h1" or (element.tag in HEADING_TAGS and i == start - 1)
            ):
                return i
        return None


def _is_heading(block: Block) -> bool:
    return block.element.tag in HEADING_TAGS


def _is_prose(block: Block) -> bool:
    min_words = (
        _PROSE_WORDS // 2 if block.text[-1] in _SENTENCE_TERMINATORS else _PROSE_WORDS
    )
    n_non_link_words = block.n_words * (1 - block.link_share)
    return (
        n_non_link_words >= min_words
        and not _is_heading(block)
        and not _is_copyright_notice(block)
    )


def _is_copyright_notice(block: Block) -> bool:
    text = block.text.lower() if block.n_words <= _LINE_WORDS else ""
    return text.startswith(("©", "(c) ", "copyright ")) or text.rstrip(".").endswith(
        "all rights reserved"
    )


def _sibling_group_key(element: Element) -> tuple:
    return element.parent, element.tag, element.classes


def extract_block_features(
    elements: Sequence[Element], blocks: Sequence[Block]
) -> list[BlockFeatures]:
    if not blocks:
        return []
    stats = _SubtreeStats(elements, blocks)
    contexts = stats.places()
    headline_idx = stats.headline(contexts)
    total_length = stats.total[elements[0]] or 1
    is_confident = (
        stats.core.is_main or stats.has_title(stats.core) or headline_idx is not None
    )
    is_confident |= sum(map(_is_prose, stats.blocks_in(stats.core))) > 1
    reply_indices = stats.under_reply_headings()

    def build_features(i: int, block: Block) -> BlockFeatures:
        element = block.element
        context = contexts[block.element]
        is_near_end = i + 3 >= len(blocks) and not context.in_article
        return BlockFeatures(
            length=math.log1p(block.n_words),
            link_share=block.link_share,
            is_all_links=block.link_share > _ALL_LINKS_THRESHOLD
            and element.tag != "h1",
            ends_sentence=block.text[-1] in _SENTENCE_TERMINATORS,
            is_paragraph=element.tag in ("p", "blockquote", "pre"),
            is_heading=_is_heading(block),
            is_legal_line=is_near_end and _is_copyright_notice(block),
            density=stats.total[element.parent or element] / total_length,
            in_core=context.in_core,
            in_sure_core=context.in_core and is_confident,
            is_headline=i == headline_idx,
            beside_article=is_confident and not context.in_core and i != headline_idx,
            is_appended=context.is_appended and element.tag in ("p", "div"),
            in_entry=context.in_entry or i in reply_indices,
            in_frame=context.in_frame,
            named_boilerplate=context.naming == 1,
            partly_named=0 < context.naming < 1,
        )

    return [build_features(i, block) for i, block in enumerate(blocks)]
