"""Parses an HTML page into text fragments and the hashed element subtrees that span them.

The parser accepts any string: end tags may be missing or unmatched, and an unclosed tag or comment extends to the
end of the page. Parsing is iterative, so nesting depth is unlimited.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

import xxhash

# Block-level elements, followed by tags that separate text without opening a subtree.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
_BREAK_TAGS = frozenset("body br hr".split())
_NON_CONTAINER_TAGS = _BREAK_TAGS | frozenset(
    "area base col embed head html img input link meta source track wbr".split()
)

# Raw text elements, whose content is neither markup nor visible page text.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}

# Open elements that each start tag implicitly closes. Every block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

# Tags, and keywords in a class, id or role, that mark an element as boilerplate rather than main content.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav select svg template video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu nav navbar navigation newsletter notice pagination popup promo "
    "related replies reply share sidebar social sponsor sponsored subscribe widget".split()
)
_LAYOUT_WORDS = frozenset("has no with without".split())

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?|!--.*?(?:-->|\Z)|[!?/][^>]*>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Python refuses to parse integers with thousands of digits, and eight digits already put a character reference
# outside the Unicode range.
_LONG_NUMBER = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Element:
    """A subtree spanning the text fragments from ``start`` (inclusive) to ``stop`` (exclusive).

    ``digest`` hashes the ancestor tags and the tags and words in the subtree, but no attributes.
    ``is_furniture`` marks the element as boilerplate.
    """

    tag: str
    parent: "Element | None"
    is_furniture: bool
    path: int
    hasher: xxhash.xxh64
    start: int
    stop: int = 0
    own_chars: int = 0
    chars: int = 0
    digest: int = 0


def parse(html: str, seed: int = 0) -> tuple[list[str], list[Element]]:
    """Return the page's decoded text fragments and, in post-order, the elements that contain text.

    Block boundaries add a space to the fragments. Inline elements are kept only if they are boilerplate.
    """
    builder = _TreeBuilder(seed)
    position = 0
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            builder.add_text(html[position : markup.start()])
        position = markup.end()
        is_end_tag, tag, attributes = markup.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if is_end_tag:
            builder.end(tag)
        elif tag in _RAW_TEXT_END_PATTERNS:
            position = (
                position
                if attributes.endswith("/")
                else _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
            )
        else:
            builder.start(tag, attributes)
    builder.add_text(html[position:])
    return builder.finish()


class _TreeBuilder:
    def __init__(self, seed: int):
        self._pieces: list[str] = []
        self._closed: list[Element] = []
        self._open_tags: Counter[str] = Counter()
        self._current = Element("body", None, False, seed, xxhash.xxh64(seed=seed), 0)
        self._blocks = ["body"]

    def add_text(self, raw: str) -> None:
        text = unescape(_LONG_NUMBER.sub(r"&#\1", raw)) if "&" in raw else raw
        self._pieces.append(text)
        if words := " ".join(text.split()):
            self._current.own_chars += len(words)
            self._current.hasher.update(words.encode())

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            while self._blocks[-1] in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self.end(self._blocks[-1])
            self._pieces.append(" ")
            self._blocks.append(tag)
            self._open(tag, self._is_furniture(tag, attributes))
        elif tag in _BREAK_TAGS:
            self._pieces.append(" ")
        elif tag not in _NON_CONTAINER_TAGS and not attributes.endswith("/"):
            is_boilerplate = self._is_furniture(tag, attributes)
            # Track a regular inline element only so its end tag cannot close a boilerplate ancestor with the same tag.
            if is_boilerplate or self._open_tags.get(tag):
                self._open(tag, is_boilerplate)

    def end(self, tag: str) -> None:
        if self._open_tags.get(tag):
            while self._close() != tag:
                pass
        elif tag in _BLOCK_TAGS or tag in _BREAK_TAGS:
            self._pieces.append(" ")

    def finish(self) -> tuple[list[str], list[Element]]:
        while self._current:
            self._close()
        return self._pieces, self._closed

    def _is_furniture(self, tag: str, attributes: str) -> bool:
        if (
            tag in _BOILERPLATE_TAGS
            or tag == "header"
            and not (self._open_tags["article"] or self._open_tags["main"])
        ):
            return True
        return bool(attributes) and _has_boilerplate_attributes(attributes)

    def _open(self, tag: str, is_boilerplate: bool) -> None:
        path_hash = xxhash.xxh64_intdigest(tag.encode(), self._current.path)
        self._current = Element(
            tag,
            self._current,
            is_boilerplate,
            path_hash,
            xxhash.xxh64(seed=path_hash),
            len(self._pieces),
        )
        self._open_tags[tag] += 1

    def _close(self) -> str:
        element = self._current
        parent = self._current.parent
        element.stop = len(self._pieces)
        element.chars += element.own_chars
        if element.chars:
            digest = element.hasher.digest()
            element.digest = int.from_bytes(digest, "big", signed=True)
            self._closed.append(element)
            if parent:
                parent.chars += element.chars
                parent.hasher.update(digest)
        if element.tag in _BLOCK_TAGS:
            self._blocks.pop()
            self._pieces.append(" ")
        self._open_tags[element.tag] -= 1
        self._current = parent
        return element.tag


def _has_boilerplate_attributes(attributes: str) -> bool:
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if (
            name == "hidden"
            or name == "style"
            and "display:none" in value.replace(" ", "").lower()
        ):
            return True
        if name in ("class", "id", "role"):
            for label in value.split():
                words = [word.lower() for word in _NAME_WORD.findall(label)]
                if _LAYOUT_WORDS.isdisjoint(
                    words
                ) and not _BOILERPLATE_WORDS.isdisjoint(words):
                    return True
    return False
