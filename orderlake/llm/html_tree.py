"""A lenient HTML tree builder that implements the implied-tag rules relevant to text layout.

Runs in linear time on any input: each token is read once, and open elements are indexed by tag.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field


def tags(names: str) -> frozenset[str]:
    """Build a set of tag names from a whitespace-separated string."""
    return frozenset(names.split())


# Element categories from the HTML standard.
HEADING_TAGS = tags("h1 h2 h3 h4 h5 h6")
CELL_TAGS = tags("td th")
ROW_GROUP_TAGS = tags("thead tbody tfoot")
LIST_TAGS = tags("dir menu ol ul")
BLOCK_TAGS = (HEADING_TAGS | LIST_TAGS) | tags(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure"
    " footer form header hgroup hr li listing main nav p pre search section summary table xmp"
)
_VOID_TAGS = tags(
    "area base br col embed frame hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = tags(
    "iframe noembed noframes noscript script style textarea title xmp"
)
_FOREIGN_TAGS = tags("math svg")
_DOCUMENT_TAGS = tags("html head body")
_TABLE_CONTAINER_TAGS = ROW_GROUP_TAGS | tags("table tr")
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | tags("caption col colgroup tr")
_TABLE_SCOPE = tags("table template")
_SCOPE = CELL_TAGS | _TABLE_SCOPE | tags("button caption object")
_ITEM_SCOPE = _SCOPE | BLOCK_TAGS - tags("address div p")
_INLINE_SCOPE = _SCOPE | BLOCK_TAGS

# Start tag -> (tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "a": (tags("a"), _INLINE_SCOPE),
    "li": (tags("li"), _ITEM_SCOPE),
    "dd": (tags("dd dt"), _ITEM_SCOPE),
    "dt": (tags("dd dt"), _ITEM_SCOPE),
    "option": (tags("option"), _INLINE_SCOPE),
    "optgroup": (tags("optgroup"), _INLINE_SCOPE),
    "rp": (tags("rp rt"), _INLINE_SCOPE),
    "rt": (tags("rp rt"), _INLINE_SCOPE),
}

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"?|=\s*+'[^']*+'?|=)*+)(?:>|\Z)"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}


@dataclass
class Element:
    """An HTML element with its tag, raw attribute string and child nodes in document order."""

    tag: str
    source: str = ""
    children: list[Element | str] = field(default_factory=list)

    def attributes(self) -> dict[str, str]:
        """Return attributes keyed by lowercase name, keeping the first of any duplicates."""
        matches = reversed(_ATTRIBUTE.findall(self.source))
        return {name.lower(): "".join(value) for name, *value in matches}


def parse(markup: str) -> Element:
    """Parse HTML into a tree, merging ``html``, ``head`` and ``body`` into a single root."""
    builder = _TreeBuilder()
    for token in _tokenize(
        markup.replace("\r\n", "\n").replace("\r", "\n").replace("\0", "")
    ):
        if isinstance(token, str):
            builder.text(token)
        elif token.tag.startswith("/"):
            builder.end(token.tag[1:])
        else:
            builder.start(token)
    return builder.root


def _tokenize(markup: str) -> Iterator[Element | str]:
    """Yield text and tag tokens. End tag names are prefixed with a slash."""
    pos = 0
    while match := _MARKUP.search(markup, pos):
        if match.start() > pos:
            yield _decode_entities(markup[pos : match.start()])
        pos = match.end()
        if match[2]:
            tag = match[1] + match[2].lower()
            yield Element(tag, match[3])
            if tag in _RAW_TEXT_TAGS:
                end = _RAW_TEXT_END_PATTERNS[tag].search(markup, pos).start()
                yield (
                    _decode_entities(markup[pos:end])
                    if tag == "textarea"
                    else markup[pos:end]
                )
                pos = end
    yield _decode_entities(markup[pos:])


def _decode_entities(text: str) -> str:
    """Decode character references, replacing oversized decimal references with U+FFFD."""
    if "&" not in text:
        return text
    text = re.sub(r"&#0+(?=[0-9])", "&#", text)
    return html.unescape(re.sub(r"&#[0-9]{8,};?", "\N{REPLACEMENT CHARACTER}", text))


class _TreeBuilder:
    def __init__(self) -> None:
        self.root = Element("body")
        # An element closed before its descendants leaves a None placeholder to keep their depths valid.
        self._open: list[Element | None] = [self.root]
        self._depths_by_tag: defaultdict[str, list[int]] = defaultdict(list)

    def text(self, text: str) -> None:
        if self._open[-1].tag not in _TABLE_CONTAINER_TAGS or text.strip():
            self._open[-1].children.append(text)

    def start(self, element: Element) -> None:
        tag = element.tag
        if tag in _DOCUMENT_TAGS or (
            tag in _TABLE_PART_TAGS and not self._make_room_in_table(tag)
        ):
            return
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._close(("p",), _SCOPE)
        if tag in HEADING_TAGS and self._open[-1].tag in HEADING_TAGS:
            self._close_from(len(self._open) - 1)
        if tag == "table" and self._open[-1].tag in _TABLE_CONTAINER_TAGS:
            self._close(("table",), _TABLE_SCOPE)
        self._insert(element)

    def end(self, tag: str) -> None:
        if tag == "br":
            self._insert(Element(tag))
        elif tag == "p":
            if not self._close((tag,), _SCOPE):
                self._open[-1].children.append(Element(tag))
        elif tag in _TABLE_PART_TAGS or tag == "table":
            self._close((tag,), _TABLE_SCOPE)
        elif tag in _FOREIGN_TAGS or tag == "template":
            self._close((tag,), ())
        elif tag == "li":
            self._close((tag,), _SCOPE | LIST_TAGS)
        elif tag in _INLINE_SCOPE:
            self._close(HEADING_TAGS if tag in HEADING_TAGS else (tag,), _SCOPE)
        elif not self._close((tag,), _INLINE_SCOPE) and (
            depth := self._find((tag,), _SCOPE)
        ):
            # Misnested tags: close this inline element but leave the block inside it open.
            self._open[depth] = None
            self._depths_by_tag[tag].pop()

    def _make_room_in_table(self, tag: str) -> bool:
        """Prepare to insert ``tag`` by closing the open cell or row and adding any implied ``tr``.

        Return False if no table is in scope, or if the tag is ``col`` or ``colgroup``.
        """
        if not self._find(("table",), _TABLE_SCOPE) or tag in ("col", "colgroup"):
            return False
        parent_tags = {"table"}
        if tag in CELL_TAGS or tag == "tr":
            parent_tags = _TABLE_CONTAINER_TAGS - {tag}
        self._close_from(self._find(parent_tags, _TABLE_SCOPE) + 1)
        if tag in CELL_TAGS and self._open[-1].tag != "tr":
            self._insert(Element("tr"))
        return True

    def _insert(self, element: Element) -> None:
        self._open[-1].children.append(element)
        self_closing = element.source.endswith("/") and (
            element.tag in _FOREIGN_TAGS or self._find(_FOREIGN_TAGS, ())
        )
        if element.tag not in _VOID_TAGS and not self_closing:
            self._depths_by_tag[element.tag].append(len(self._open))
            self._open.append(element)

    def _find(self, target_tags, scope_tags) -> int:
        """Return the depth of the innermost matching open element in scope, or 0 if there is none."""
        if self._open[-1].tag in target_tags:
            return len(self._open) - 1
        depth = self._innermost(target_tags)
        return depth if depth and depth >= self._innermost(scope_tags) else 0

    def _innermost(self, target_tags) -> int:
        innermost_depths = [
            depths[-1] for depths in map(self._depths_by_tag.get, target_tags) if depths
        ]
        return max(innermost_depths) if innermost_depths else 0

    def _close(self, target_tags, scope_tags) -> bool:
        if depth := self._find(target_tags, scope_tags):
            self._close_from(depth)
        return depth > 0

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth or self._open[-1] is None:
            if element := self._open.pop():
                self._depths_by_tag[element.tag].pop()
