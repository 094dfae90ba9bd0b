"""Resolve the CSS cascade for `display`, `visibility` and `white-space`, which control whether and how text is rendered.

Supports tag, class, ID and compound selectors, with descendant and child combinators. Other selectors, such as
`:hover`, and rules inside conditional at-rules are ignored because they may not apply to a page in its default state.
"""

import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

_COMMENT_PATTERN = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_DECLARATION_PATTERN = re.compile(
    r"(?<![\w-])(display|visibility|white-space)\s*:\s*([a-z-]+)(\s*!\s*important)?"
)
_COMPOUND_SELECTOR_PATTERN = r"(?:\*|[.#]?[\w-]++)(?:[.#][\w-]++)*+"
_SELECTOR_PATTERN = re.compile(
    rf"{_COMPOUND_SELECTOR_PATTERN}(?:(?:\s*+>\s*+|\s++){_COMPOUND_SELECTOR_PATTERN})*+"
)
_SELECTOR_STEP_PATTERN = re.compile(rf"\s*+(>?)\s*+({_COMPOUND_SELECTOR_PATTERN})")
_SIMPLE_SELECTOR_PATTERN = re.compile(r"\*|[.#]?[\w-]+")

Declarations = list[tuple[str, str, str]]


class SelectorMatches(NamedTuple):
    """IDs of the selector steps matched by an element (`own`), and by the element or any ancestor (`inherited`)."""

    own: frozenset[int] = frozenset()
    inherited: frozenset[int] = frozenset()


class _SelectorStep(NamedTuple):
    """A compound selector requiring all `names` on a descendant (or direct `child`) of a match for step `after`."""

    names: frozenset[str]
    after: int | None
    child: bool

    def accepts(self, names: set[str], parent: SelectorMatches) -> bool:
        ancestor_step_ids = parent.own if self.child else parent.inherited
        return self.names <= names and (
            self.after is None or self.after in ancestor_step_ids
        )


def _parse_rules(css: str) -> Iterator[tuple[str, Declarations]]:
    depth, selectors = 0, ""
    for text, brace in re.findall(r"([^{}]*)([{}]|\Z)", _COMMENT_PATTERN.sub("", css)):
        if (
            brace == "}"
            and depth == 1
            and (declarations := _DECLARATION_PATTERN.findall(text.lower()))
        ):
            yield from (
                (selector.strip(), declarations) for selector in selectors.split(",")
            )
        selectors = text.rpartition(";")[2] if brace == "{" else ""
        depth = depth + 1 if brace == "{" else max(depth - 1, 0)


class StyleSheet:
    """CSS rules matched top-down from the root, which avoids traversing each element's ancestors."""

    def __init__(self, css: str) -> None:
        self.numbers: dict[_SelectorStep, int] = {}
        self.declared: dict[int, list[tuple[list[int], int, Declarations]]] = {}
        for order, (selector, declarations) in enumerate(_parse_rules(css)):
            if _SELECTOR_PATTERN.fullmatch(selector):
                self._add(selector, order, declarations)
        # Index each step by one of its simple selectors, preferring an ID, then a class.
        self.steps: dict[str, list[_SelectorStep]] = {}
        for step in self.numbers:
            self.steps.setdefault(min(step.names), []).append(step)

    def _add(self, selector: str, order: int, declarations: Declarations) -> None:
        step_id, n_tags = None, 0
        for combinator, compound in _SELECTOR_STEP_PATTERN.findall(selector):
            names = frozenset(
                name if name[0] in ".#" else name.lower()
                for name in _SIMPLE_SELECTOR_PATTERN.findall(compound)
            )
            step_id = self.numbers.setdefault(
                _SelectorStep(names, step_id, bool(combinator)), len(self.numbers)
            )
            n_tags += compound[0] not in "*.#"
        specificity = [selector.count("#"), selector.count("."), n_tags]
        self.declared.setdefault(step_id, []).append((specificity, order, declarations))

    def match(
        self, tag: str, attributes: Mapping[str, str], parent: SelectorMatches
    ) -> SelectorMatches:
        if not self.steps:
            return parent
        classes = (f".{name}" for name in attributes.get("class", "").split())
        names = {"*", tag, f"#{attributes.get('id', '')}", *classes}
        candidates = (step for name in names for step in self.steps.get(name, ()))
        step_ids = frozenset(
            self.numbers[step] for step in candidates if step.accepts(names, parent)
        )
        return SelectorMatches(
            step_ids,
            (
                parent.inherited
                if step_ids <= parent.inherited
                else parent.inherited | step_ids
            ),
        )

    def style(self, matches: SelectorMatches, inline_style: str) -> dict[str, str]:
        """Return each property's cascaded value. Precedence is `!important`, inline style, specificity, source order."""
        rules = sorted(
            rule for step_id in matches.own for rule in self.declared.get(step_id, ())
        )
        declarations = [
            declaration
            for *_, rule_declarations in rules
            for declaration in rule_declarations
        ] + _DECLARATION_PATTERN.findall(inline_style.lower())
        return {
            name: value
            for name, value, _ in sorted(
                declarations, key=lambda declaration: bool(declaration[2])
            )
        }
