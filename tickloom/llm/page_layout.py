"""Detect the main content of a single page and extract its text with boilerplate subtrees removed."""

from collections import Counter
from collections.abc import Container, Iterable
from itertools import accumulate
from typing import NamedTuple

from tickloom.llm.html_tree import Element, parse


class PageDraft(NamedTuple):
    """A page's text before site template removal.

    Each entry in ``subtrees`` holds a digest, start and stop offsets into ``raw_text``, and a flag that is true
    when the subtree does not overlap the main content.
    """

    raw_text: str
    subtrees: list[tuple[int, int, int, bool]]

    def text(
        self,
        recurring_digests: Container[int] = (),
        site_wide_digests: Container[int] = (),
    ) -> str:
        """Return the text without site-wide subtrees, or recurring subtrees outside the main content.

        Recurring subtrees within the content are kept because articles can legitimately share a paragraph.
        """
        removed_spans = [
            span
            for digest, *span, outside_content in self.subtrees
            if digest in (recurring_digests if outside_content else site_wide_digests)
        ]
        fragments, cursor = [], 0
        for start, stop in sorted(removed_spans):
            fragments.append(self.raw_text[cursor:start])
            cursor = max(cursor, stop)
        return " ".join("".join([*fragments, self.raw_text[cursor:]]).split())


class Page:
    """A parsed HTML page. Semantic tags and class names are ignored when ``use_markup`` is false."""

    def __init__(self, html: str, seed: int = 0, use_markup: bool = True):
        self._pieces, self.elements = parse(html, seed)
        self._wrappers = _find_main_content_wrappers(self.elements)
        self._furniture = {
            e
            for e in self.elements
            if use_markup and e.is_furniture and e not in self._wrappers
        }
        self._visible = _exclude_subtrees(self.elements, self._furniture)
        self._marked = self._marked_articles() if use_markup else []
        self._content = self._marked or self._densest()

    @property
    def layout(self) -> int:
        """A seeded hash of the tag path to the main content, or 0 if the page has no content."""
        return min((element.path for element in self._content), default=0)

    def draft(self) -> PageDraft:
        """Build a draft without marked-up boilerplate, restricted to the article elements if the page has any."""
        keep_mask = bytearray([not self._marked]) * len(self._pieces)
        for flag, elements in (
            (b"\1", self._marked),
            (b"\0", _find_outermost(self.elements, self._furniture)),
        ):
            for element in elements:
                keep_mask[element.start : element.stop] = flag * (
                    element.stop - element.start
                )
        fragments = [
            fragment if is_kept else ""
            for fragment, is_kept in zip(self._pieces, keep_mask)
        ]
        offsets = list(accumulate(map(len, fragments), initial=0))

        content = self._content
        start = min((e.start for e in content), default=0)
        stop = max((e.stop for e in content), default=0)
        subtrees = [
            (
                e.digest,
                offsets[e.start],
                offsets[e.stop],
                e.stop <= start or e.start >= stop,
            )
            for e in self.elements
            if offsets[e.start] < offsets[e.stop]
        ]
        return PageDraft("".join(fragments), subtrees)

    def _marked_articles(self) -> list[Element]:
        """Return the ``article`` elements, falling back to ``main``, unless they are only teasers next to other text."""
        visible_chars = sum(element.own_chars for element in self._visible)
        for tag in ("article", "main"):
            candidates = _find_outermost(
                self._visible,
                {element for element in self._visible if element.tag == tag},
            )
            wrappers = [element for element in candidates if element in self._wrappers]
            if (
                wrappers
                or candidates
                and 4 * sum(element.chars for element in candidates) >= visible_chars
            ):
                return wrappers or candidates
        return []

    def _densest(self) -> list[Element]:
        """Return the element with the most text in itself and its direct children, if any."""
        char_counts: Counter[Element] = Counter()
        for element in self._visible:
            char_counts[element] += element.own_chars
            if element.parent:
                char_counts[element.parent] += element.own_chars
        return [element for element, _ in char_counts.most_common(1)]


def _with_ancestors(elements: Iterable[Element]) -> set[Element]:
    visited = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited


def _find_main_content_wrappers(elements: list[Element]) -> set[Element]:
    """Return elements exempt from boilerplate markup: ``main``, articles or forms with an ``h1``, and their ancestors."""
    elements_with_h1 = _with_ancestors(
        element for element in elements if element.tag == "h1"
    )
    return _with_ancestors(
        e
        for e in elements
        if e.tag == "main" or e.tag in ("article", "form") and e in elements_with_h1
    )


def _exclude_subtrees(elements: list[Element], roots: set[Element]) -> list[Element]:
    """Return ``elements`` without ``roots`` and their descendants."""
    excluded = set(roots)
    for element in reversed(elements):
        if element.parent in excluded:
            excluded.add(element)
    return [element for element in elements if element not in excluded]


def _find_outermost(elements: list[Element], candidates: set[Element]) -> list[Element]:
    outside_elements = {None, *_exclude_subtrees(elements, candidates)}
    return [element for element in candidates if element.parent in outside_elements]
