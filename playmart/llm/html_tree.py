"""Lenient HTML parser that builds a tree of a page's visible elements.

Omitted optional tags are inferred, unmatched end tags are ignored, and content that a browser would not
render is pruned during tree construction.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from itertools import pairwise

from playmart.llm.html_style import SelectorMatches, StyleSheet


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the HTML standard and its default stylesheet.
HEADING_TAGS = _tag_set("h1 h2 h3 h4 h5 h6")
LIST_TAGS = _tag_set("ul ol menu dir")
CELL_TAGS = _tag_set("td th")
ROW_GROUP_TAGS = _tag_set("thead tbody tfoot")
PREFORMATTED_TAGS = _tag_set("pre listing xmp textarea")
SPACED_BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | PREFORMATTED_TAGS
    | _tag_set("p blockquote dl figure hr table")
)
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | _tag_set("tr caption")
BLOCK_TAGS = (
    SPACED_BLOCK_TAGS
    | _TABLE_PART_TAGS
    | _tag_set(
        """address article aside center dd details dialog div dt fieldset figcaption footer form header hgroup legend
    li main nav option section summary"""
    )
)
_VOID_TAGS = _tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = _tag_set(
    "script style title textarea xmp iframe noembed noframes noscript"
)
_NON_RENDERED_TAGS = _RAW_TEXT_TAGS - PREFORMATTED_TAGS | _tag_set(
    "template datalist svg canvas audio video rp"
)
_SCOPE_TAGS = CELL_TAGS | _tag_set("table caption template button object")
_TABLE_SCOPE_TAGS = _tag_set("table template")

# Start tag -> (tags to close, scope tags). Close the innermost match unless a scope tag is open inside it.
_IMPLIED_END_TAGS = {
    "a": (_tag_set("a"), BLOCK_TAGS),
    "li": (_tag_set("li"), LIST_TAGS | _SCOPE_TAGS),
    "option": (_tag_set("option"), _SCOPE_TAGS),
    "tr": (_tag_set("tr caption"), _TABLE_SCOPE_TAGS),
    **dict.fromkeys(("rp", "rt"), (_tag_set("rp rt"), BLOCK_TAGS)),
    **dict.fromkeys(("dt", "dd"), (_tag_set("dt dd"), _SCOPE_TAGS | {"dl"})),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, BLOCK_TAGS)),
    **dict.fromkeys(CELL_TAGS, (CELL_TAGS | {"caption"}, _TABLE_SCOPE_TAGS)),
    **dict.fromkeys(ROW_GROUP_TAGS, (ROW_GROUP_TAGS | {"caption"}, _TABLE_SCOPE_TAGS)),
}
_IMPLIED_PARENTS = {
    "tr": ("tbody", ROW_GROUP_TAGS),
    **dict.fromkeys(CELL_TAGS, ("tr", _tag_set("tr"))),
}

# As in browsers, elements nested beyond this depth are flattened into their ancestor without losing text.
_MAX_DEPTH = 128

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !-- (?: -?> | .*? (?: --!?> | \Z ) )                      # a comment
      | (/?) ([a-zA-Z][^\s/>]*+)                                  # a start or end tag
        ( (?: =\s*+"[^"]*+" | =\s*+'[^']*+' | [^>] )*+ ) >?       # and its attributes
      | [!?/] [^>]*+ >?                                           # a doctype or the like
    )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_SCREEN_MEDIA_PATTERN = re.compile(
    r"(?:^|,)\s*(?:only )?(?:all|screen)\s*(?:,|$)", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)
    matches: SelectorMatches = SelectorMatches()
    style: dict[str, str] = field(default_factory=dict)
    # `display: none` hides the entire subtree, whereas descendants can override `visibility: hidden`.
    displayed: bool = True
    visible: bool = True

    def shows(self, child_tag: str = "") -> bool:
        is_collapsed = self.tag == "details" and "open" not in self.attributes
        return self.displayed and (not is_collapsed or child_tag == "summary")


def _decode_entities(text: str) -> str:
    return (
        unescape(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", text)) if "&" in text else text
    )


def _tokenize(html: str) -> Iterator[tuple[str, str, str]]:
    """Yield `text`, `start` and `end` events as (event, tag, text or raw attributes) tuples."""
    pos = 0
    while match := _MARKUP_PATTERN.search(html, pos):
        if match.start() > pos:
            yield "text", "", _decode_entities(html[pos : match.start()])
        pos = match.end()
        if tag := (match[2] or "").lower():
            yield "end" if match[1] else "start", tag, match[3]
            if tag in _RAW_TEXT_TAGS and not match[1]:
                text_end = (
                    re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
                    .search(html, pos)
                    .start()
                )
                yield "text", tag, (
                    _decode_entities(html[pos:text_end])
                    if tag == "textarea"
                    else html[pos:text_end]
                )
                pos = text_end
    yield "text", "", _decode_entities(html[pos:])


def _attributes(raw_attributes: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value)
        for name, *value in reversed(_ATTRIBUTE_PATTERN.findall(raw_attributes))
    }


def _extract_screen_styles(tokens: list[tuple[str, str, str]]) -> Iterator[str]:
    for (event, tag, raw_attributes), (_, _, css) in pairwise(tokens):
        if (
            tag == "style"
            and event == "start"
            and _SCREEN_MEDIA_PATTERN.search(
                _attributes(raw_attributes).get("media") or "all"
            )
        ):
            yield css


def _create_body_element(
    tokens: list[tuple[str, str, str]], sheet: StyleSheet
) -> Element:
    """Create the root element. It is always visible, since pages only hide it until their scripts have run."""
    matches = SelectorMatches()
    for root_tag in ("html", "body"):
        raw_attributes = next(
            (
                text
                for event, tag, text in tokens
                if tag == root_tag and event == "start"
            ),
            "",
        )
        matches = sheet.match(root_tag, _attributes(raw_attributes), matches)
    return Element("body", matches=matches)


class _TreeBuilder:
    def __init__(self, sheet: StyleSheet, body: Element) -> None:
        self.sheet = sheet
        self.stack = [body]
        self.depths: dict[str, list[int]] = {}

    def innermost(self, tags: frozenset[str] | set[str]) -> int:
        return max(
            (self.depths[tag][-1] for tag in tags.intersection(self.depths)), default=0
        )

    def close(
        self, tags: frozenset[str] | set[str], scope_tags: frozenset[str]
    ) -> bool:
        depth = self.innermost(tags)
        if not depth or depth < self.innermost(scope_tags):
            return False
        while len(self.stack) > depth:
            tag = self.stack.pop().tag
            self.depths[tag].pop()
            if not self.depths[tag]:
                del self.depths[tag]
        return True

    def styled(self, tag: str, attributes: dict[str, str], parent: Element) -> Element:
        matches = self.sheet.match(tag, attributes, parent.matches)
        style = (
            self.sheet.style(matches, attributes.get("style", ""))
            if matches.own or "style" in attributes
            else {}
        )
        if "hidden" in attributes or tag == "dialog" and "open" not in attributes:
            style.setdefault("display", "none")
        displayed = (
            parent.shows(tag)
            and tag not in _NON_RENDERED_TAGS
            and style.get("display") != "none"
        )
        visible = {"visible": True, "hidden": False, "collapse": False}.get(
            style.get("visibility"), parent.visible
        )
        return Element(tag, attributes, [], matches, style, displayed, visible)

    def start(self, tag: str, raw_attributes: str = "") -> None:
        if tag in ("html", "head", "body", "colgroup"):
            return
        if tag in BLOCK_TAGS and tag not in ("option", "textarea"):
            self.close({"p"}, _SCOPE_TAGS)
        if tag in _IMPLIED_END_TAGS:
            self.close(*_IMPLIED_END_TAGS[tag])
        if tag in _IMPLIED_PARENTS and self.innermost(
            _IMPLIED_PARENTS[tag][1]
        ) < self.innermost({"table"}):
            self.start(_IMPLIED_PARENTS[tag][0])
        parent = self.stack[-1]
        element = self.styled(tag, _attributes(raw_attributes), parent)
        if element.displayed and len(self.stack) <= _MAX_DEPTH:
            parent.children.append(element)
        elif element.displayed:
            parent.children.append(
                Element(tag if tag == "br" else "div" if tag in BLOCK_TAGS else "span")
            )
            element.children = parent.children
        if tag not in _VOID_TAGS and not (
            tag in ("svg", "math") and raw_attributes.endswith("/")
        ):
            self.depths.setdefault(tag, []).append(len(self.stack))
            self.stack.append(element)

    def end(self, tag: str) -> None:
        if tag in _NON_RENDERED_TAGS:
            scope_tags = frozenset()
        elif tag in _TABLE_PART_TAGS or tag == "table":
            scope_tags = _TABLE_SCOPE_TAGS
        else:
            scope_tags = (
                LIST_TAGS | _SCOPE_TAGS
                if tag == "li"
                else (
                    _SCOPE_TAGS
                    if tag in BLOCK_TAGS or tag in _SCOPE_TAGS
                    else BLOCK_TAGS
                )
            )
        if not self.close({tag}, scope_tags) and tag in ("p", "br"):
            self.start(tag)
            self.close({tag}, scope_tags)

    def text(self, text: str) -> None:
        if self.stack[-1].visible and self.stack[-1].shows():
            self.stack[-1].children.append(text)


def parse_visible_tree(html: str) -> Element:
    """Parse `html` and return its body element with the page's embedded screen stylesheets applied."""
    tokens = list(
        _tokenize(re.sub(r"\r\n?", "\n", html.removeprefix("\ufeff").replace("\0", "")))
    )
    sheet = StyleSheet("".join(_extract_screen_styles(tokens)))
    builder = _TreeBuilder(sheet, _create_body_element(tokens, sheet))
    for event, tag, text in tokens:
        if event == "start":
            builder.start(tag, text)
        elif event == "end":
            builder.end(tag)
        else:
            builder.text(text)
    return builder.stack[0]
