"""Resolve the CSS cascade of a page's embedded stylesheets for properties affecting visible text.

Supports selectors for a tag, a class, an id, or a tag with one class or id. Other rules, such as
descendant selectors and media queries, can unhide an element but never hide it, so text is kept
when its visibility is uncertain.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping

from orderlake.llm.html_tree import Element

_HIDDEN_VALUES = frozenset({"none", "hidden", "collapse"})

_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_UP_TO_BRACE = re.compile(r"([^{}]*+)([{}]|\Z)")
_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space)\s*+:\s*+([a-z-]++)\s*+(!\s*+important)?"
)
_SIMPLE_SELECTOR = re.compile(r"([\w-]*+)([.#][\w-]++|)")
_INTERACTIVE_OR_PSEUDO_ELEMENT = re.compile(
    r":(?::|hover|focus|active|target|before|after)"
)
_SELECTOR_CONDITION = re.compile(r":[\w-]++(?:\([^()]*+\))?|\[[^\[\]]*+\]")
_SELECTOR_NAME = re.compile(r"[.#]?[\w-]++")


class Styles:
    """CSS rules from all ``style`` elements under a root, indexed by tag and class or id."""

    def __init__(self, root: Element):
        self._rules: dict[tuple[str, str], dict[str, tuple]] = {}
        rules = (
            rule
            for stylesheet in _iter_stylesheets(root)
            for rule in _rules(stylesheet)
        )
        for source_order, (selectors, block, is_conditional) in enumerate(rules):
            if declarations := _parse_declarations(block):
                for selector in selectors.split(","):
                    self._add(
                        selector.strip(), declarations, is_conditional, source_order
                    )

    def of(self, tag: str, attributes: Mapping[str, str]) -> dict[str, str]:
        """Return the cascaded value of each property set by a stylesheet or inline style."""
        if not self._rules and "style" not in attributes:
            return {}
        classes = attributes.get("class", "").split()
        qualifiers = [
            "",
            f"#{attributes.get('id', '')}",
            *(f".{name}" for name in classes),
        ]
        keys = (
            (selector_tag, qualifier)
            for selector_tag in ("", tag)
            for qualifier in qualifiers
        )
        candidates = [
            entry for key in keys for entry in self._rules.get(key, {}).items()
        ]
        for name, (important, value) in _parse_declarations(
            attributes.get("style", "")
        ).items():
            candidates.append((name, (important, (math.inf,), 0, value)))
        return {name: ranked_value[-1] for name, ranked_value in sorted(candidates)}

    def _add(
        self,
        selector: str,
        declarations: Mapping,
        is_conditional: bool,
        source_order: int,
    ) -> None:
        names = _SELECTOR_NAME.findall(_SELECTOR_CONDITION.sub("", selector))
        if not names or _INTERACTIVE_OR_PSEUDO_ELEMENT.search(selector):
            return
        simple_match = _SIMPLE_SELECTOR.fullmatch(selector)
        tag, qualifier = (
            simple_match or _SIMPLE_SELECTOR.fullmatch(names[-1])
        ).groups()
        specificity = selector.count("#"), sum(map(selector.count, ".:[")), len(names)
        always_applies = simple_match and not is_conditional
        cascaded = self._rules.setdefault((tag.lower(), qualifier), {})
        for name, (important, value) in declarations.items():
            if always_applies or value not in _HIDDEN_VALUES:
                ranked_value = (
                    important,
                    specificity,
                    source_order,
                    value if always_applies else "",
                )
                cascaded[name] = max(ranked_value, cascaded.get(name, ranked_value))


def _iter_stylesheets(element: Element) -> Iterator[str]:
    """Yield stylesheets in document order, wrapping media-specific ones in an ``@media`` rule."""
    stack = element.children[::-1]
    while stack:
        child = stack.pop()
        if isinstance(child, str) or child.tag == "template":
            continue
        if child.tag != "style":
            stack += reversed(child.children)
        elif child.attributes().get("media", "").strip().lower() in (
            "",
            "all",
            "screen",
        ):
            yield _get_direct_text(child)
        else:
            yield f"@media {{{_get_direct_text(child)}}}"


def _get_direct_text(element: Element) -> str:
    return "".join(child for child in element.children if isinstance(child, str))


def _rules(stylesheet: str) -> Iterator[tuple[str, str, bool]]:
    """Yield each rule's selectors, its declaration block, and whether it is nested."""
    selector_stack = []
    for text, brace in _UP_TO_BRACE.findall(_COMMENT.sub("", stylesheet)):
        if brace == "{":
            selector_stack.append(text.rpartition(";")[2])
        elif selector_stack:
            yield selector_stack.pop(), text, bool(selector_stack)


def _parse_declarations(block: str) -> dict[str, tuple[bool, str]]:
    """Map each property to ``(important, value)``. At equal importance, the last one applies."""
    declarations = sorted(
        _DECLARATION.findall(block.lower()), key=lambda groups: bool(groups[2])
    )
    return {name: (bool(important), value) for name, value, important in declarations}
