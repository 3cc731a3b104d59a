"""Parse HTML, including malformed markup, into a tree of visible content.

Omitted tags are inferred per the HTML standard, and misplaced table content is moved before the table
(foster parenting). Content hidden by its tag, attributes, inline style or a simple CSS rule is excluded.
Scripts are not executed and external resources are not fetched. Runtime is linear in the page length.
"""

import re
from collections import Counter
from collections.abc import Iterator, Set
from dataclasses import dataclass, field
from html import unescape
from itertools import takewhile

# Element categories from the HTML standard and its default stylesheet.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
HIDDEN_TAGS = set(
    "audio canvas datalist defs desc iframe noembed noframes noscript rp script style template title"
    " video".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = {"dir", "menu", "ol", "ul"}
CELL_TAGS = {"td", "th"}
ROW_GROUP_TAGS = {"tbody", "tfoot", "thead"}
TABLE_PART_TAGS = {"caption", "tr", *ROW_GROUP_TAGS, *CELL_TAGS}
PARAGRAPH_CLOSING_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | set(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure"
        " footer form header hgroup hr li main nav p pre search section summary table xmp".split()
    )
)
BLOCK_TAGS = (
    PARAGRAPH_CLOSING_TAGS
    | TABLE_PART_TAGS
    | {"legend", "optgroup", "option", "textarea"}
)
NON_TEXT_INPUT_TYPES = set(
    "checkbox color file hidden image password radio range".split()
)

# Deeper elements are flattened, as in browsers. Their text and line breaks are preserved.
MAX_DEPTH = 100

# Head content is already hidden by its own tags, and any other content implicitly starts the body.
# Body attributes are ignored because pages only hide the whole body while loading.
_IGNORED_TAGS = {"html", "head", "body", "colgroup"}

_SCOPE_TAGS = {"button", "caption", "object", "table", "template", *CELL_TAGS}
_TABLE_SCOPE_TAGS = {"table", "template"}
_TABLE_STRUCTURE_TAGS = {"table", "tr", *ROW_GROUP_TAGS}
_TABLE_SECTION_TAGS = {"caption", *ROW_GROUP_TAGS}

# Start tag -> (open tags it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _SCOPE_TAGS | LIST_TAGS),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"optgroup"}, {"select"}),
    "tr": ({"tr", "caption"}, _TABLE_SCOPE_TAGS),
    "a": ({"a"}, BLOCK_TAGS),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _SCOPE_TAGS | {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, {"ruby"})),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, BLOCK_TAGS)),
    **dict.fromkeys(CELL_TAGS, (CELL_TAGS | {"caption"}, _TABLE_SCOPE_TAGS)),
    **dict.fromkeys(_TABLE_SECTION_TAGS, (_TABLE_SECTION_TAGS, _TABLE_SCOPE_TAGS)),
}

_MARKUP = re.compile(
    r"""<(?:(/?[a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL,
)
_RAW_TEXT_DELIMITERS = {
    tag: re.compile(rf"<!(?=--)|-->|</?{tag}[\s/>]", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_DECLARATION = re.compile(
    r"(?<![\w-])(display|visibility|white-space)\s*+:\s*+([\w-]++)\s*+(!)?"
)
_OVERLONG_REFERENCE = re.compile(r"&#0*+\d{8,}+;?|(&#)0+(?=\d)")


@dataclass(slots=True)
class Element:
    """A node in the page tree. Children are elements and text strings, in reading order."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)
    is_block: bool = False
    keeps_spaces: bool = False
    is_displayed: bool = True
    is_visible: bool = True
    depth: int = 0


def parse(html: str) -> tuple[str | None, Element]:
    """Return a page's title (``None`` if missing) and the tree of its visible body."""
    tokens = list(
        _tokenize(re.sub(r"\r\n?", "\n", html.removeprefix("\ufeff")).replace("\0", ""))
    )
    stylesheets = (
        text
        for tag, attributes, text in tokens
        if tag == "style"
        and _parse_attributes(attributes).get("media", "all") in ("all", "screen")
    )
    builder = _TreeBuilder(_parse_style_rules("\n".join(stylesheets)))
    for tag, attributes, text in tokens:
        if tag.startswith("/"):
            builder.end(tag[1:])
        elif tag:
            builder.start(
                tag,
                _parse_attributes(attributes),
                closes_itself=attributes.endswith("/"),
            )
        if text:
            builder.text(
                text.removeprefix("\n") if tag in ("pre", "textarea") else text
            )
    tokens_before_svg = takewhile(lambda token: token[0] != "svg", tokens)
    title = next((text for tag, _, text in tokens_before_svg if tag == "title"), None)
    return title and " ".join(title.split()), builder.body


def _tokenize(html: str) -> Iterator[tuple[str, str, str]]:
    """Yield each tag's name, its unparsed attributes, and the text up to the next tag or comment."""
    tag, attributes, start = "", "", 0
    while True:
        is_raw_text = tag in RAW_TEXT_TAGS and not attributes.endswith("/")
        match = _MARKUP.search(
            html, _find_raw_text_end(html, start, tag) if is_raw_text else start
        )
        text = html[start : match and match.start()]
        yield tag, attributes, (
            text if tag in ("script", "style", "xmp") else _unescape(text)
        )
        if not match:
            return
        tag = (match[1] or "").lower()
        attributes = match[2] or ""
        start = match.end()


def _find_raw_text_end(html: str, start: int, tag: str) -> int:
    """Return the offset where raw text ends, skipping end tags of scripts nested inside a comment."""
    in_comment = in_nested_script = False
    for delimiter in _RAW_TEXT_DELIMITERS[tag].finditer(html, start):
        if delimiter[0].startswith("</") and not in_nested_script:
            return delimiter.start()
        in_comment = {"<!": True, "-->": False}.get(delimiter[0], in_comment)
        in_nested_script = in_comment and delimiter[0].lower().startswith("<script")
    return len(html)


def _unescape(text: str) -> str:
    # int() rejects strings with thousands of digits, and no code point needs eight or more digits.
    if "&#" in text:
        text = _OVERLONG_REFERENCE.sub(lambda match: match[1] or "\ufffd", text)
    return unescape(text)


def _parse_attributes(source: str) -> dict[str, str]:
    matches = reversed(_ATTRIBUTE.findall(source))
    return {name.lower(): _unescape("".join(value)) for name, *value in matches}


def _parse_style_rules(stylesheet: str) -> dict[str, dict[str, tuple]]:
    """Map each selector and property to its cascade priority and value. At-rules are skipped."""
    rules, preludes, text = {}, [], ""
    tokens = re.split(
        r"([{}])", re.sub(r"/\*.*?(?:\*/|\Z)", "", stylesheet, flags=re.DOTALL)
    )
    for order, token in enumerate(tokens):
        if token == "{":
            preludes.append(text.rpartition(";")[2])
        elif token == "}" and preludes:
            selectors = preludes.pop().split(",")
            declarations = {
                name: rest for name, *rest in _DECLARATION.findall(text.lower())
            }
            for selector in map(
                str.strip, selectors if declarations and not preludes else []
            ):
                specificity = ("#" in selector, "." in selector, selector[:1].isalpha())
                properties = rules.setdefault(selector, {})
                for name, (value, important) in declarations.items():
                    properties[name] = max(
                        properties.get(name, ()), (important, specificity, order, value)
                    )
        text = token
    return rules


class _TreeBuilder:
    """Builds the element tree from tokens using a stack of open elements."""

    def __init__(self, rules: dict[str, dict[str, tuple]]):
        self.body = Element("body", is_block=True)
        self._rules = rules
        self._open = [self.body]
        self._open_tags = Counter()
        # One foster parent per open table, inserted before the table to hold its misplaced content.
        self._strays = []

    def start(
        self, tag: str, attributes: dict[str, str], closes_itself: bool = False
    ) -> None:
        """Open an element after applying any end and start tags it implies."""
        if tag in _IGNORED_TAGS or (tag in TABLE_PART_TAGS and not self._strays):
            return
        if tag == "table" and self._open[-1].tag in _TABLE_STRUCTURE_TAGS:
            self.end("table")
        if tag in PARAGRAPH_CLOSING_TAGS:
            self._close({"p"}, _SCOPE_TAGS)
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in TABLE_PART_TAGS:
            while (
                self._open[-1].tag not in _TABLE_STRUCTURE_TAGS
                and self._open[-1].tag != "template"
            ):
                self._pop()
            if tag in CELL_TAGS and self._open[-1].tag != "tr":
                self.start("tr", {})
            elif tag == "tr" and self._open[-1].tag == "table":
                self.start("tbody", {})
        self._push(self._styled(tag, attributes))
        if (
            tag == "input"
            and attributes.get("type", "").lower() not in NON_TEXT_INPUT_TYPES
        ):
            self.text(f" {attributes.get('value', '')} ")
        can_self_close = (
            tag in RAW_TEXT_TAGS or self._open_tags["svg"] or self._open_tags["math"]
        )
        if tag in VOID_TAGS or (closes_itself and can_self_close):
            self._pop()

    def end(self, tag: str) -> None:
        """Close an element and its open descendants. Most unmatched end tags are ignored."""
        if tag == "br":
            self.start(tag, {})
        elif tag == "template":
            self._close({tag}, set())
        elif tag == "table" or tag in TABLE_PART_TAGS:
            self._close({tag}, _TABLE_SCOPE_TAGS)
        elif (
            tag in BLOCK_TAGS
            or tag in HIDDEN_TAGS
            or tag in ("button", "object", "select")
        ):
            scope = _SCOPE_TAGS | LIST_TAGS if tag == "li" else _SCOPE_TAGS
            if (
                not self._close(HEADING_TAGS if tag in HEADING_TAGS else {tag}, scope)
                and tag == "p"
            ):
                self.start(tag, {})
                self._pop()
        elif not self._close({tag}, BLOCK_TAGS) and (
            index := self._find({tag}, _SCOPE_TAGS)
        ):
            # Closing an inline element from inside a nested block leaves that block open.
            self._open_tags[self._open.pop(index).tag] -= 1

    def text(self, text: str) -> None:
        """Append text to the innermost open element, unless it would be hidden."""
        parent = self._open[-1]
        is_table_whitespace = parent.tag in _TABLE_STRUCTURE_TAGS and text.isspace()
        is_rendered = (
            parent.is_displayed and parent.is_visible and not _is_collapsed(parent)
        )
        if is_rendered and not is_table_whitespace:
            self._siblings(is_table_part=False).append(text)

    def _styled(self, tag: str, attributes: dict[str, str]) -> Element:
        parent = self._open[-1]
        style = self._style(tag, attributes)
        is_hidden = "hidden" in attributes or (
            tag == "dialog" and "open" not in attributes
        )
        default_display = "block" if tag in BLOCK_TAGS else "inline"
        display = style.get("display", "none" if is_hidden else default_display)
        white_space = style.get("white-space") or (
            "pre" if tag in ("pre", "textarea", "xmp") else None
        )
        visibility = {"visible": True, "hidden": False, "collapse": False}.get(
            style.get("visibility")
        )
        is_force_hidden = tag in HIDDEN_TAGS or (
            _is_collapsed(parent) and tag != "summary"
        )
        return Element(
            tag,
            attributes,
            is_block=not display.startswith(("inline", "contents")),
            keeps_spaces=(
                white_space.startswith("pre") if white_space else parent.keeps_spaces
            ),
            is_displayed=parent.is_displayed
            and display != "none"
            and not is_force_hidden,
            is_visible=parent.is_visible if visibility is None else visibility,
            depth=parent.depth + 1,
        )

    def _style(self, tag: str, attributes: dict[str, str]) -> dict[str, str]:
        """Resolve the CSS cascade across tag, single-class and ID selectors and the inline style."""
        declarations = []
        if self._rules:
            selectors = [f".{name}" for name in attributes.get("class", "").split()]
            selectors += [f"#{attributes['id']}"] if "id" in attributes else []
            for selector in (tag, *selectors, *(tag + suffix for suffix in selectors)):
                declarations += [
                    (*entry, name)
                    for name, entry in self._rules.get(selector, {}).items()
                ]
        if "style" in attributes:
            inline_style = enumerate(_DECLARATION.findall(attributes["style"].lower()))
            declarations += [
                (important, (2,), order, value, name)
                for order, (name, value, important) in inline_style
            ]
        return {name: value for *_, value, name in sorted(declarations)}

    def _siblings(self, is_table_part: bool) -> list[Element | str]:
        parent = self._open[-1]
        needs_foster_parent = parent.tag in _TABLE_STRUCTURE_TAGS and not is_table_part
        return self._strays[-1].children if needs_foster_parent else parent.children

    def _push(self, element: Element) -> None:
        siblings = (
            self._siblings(element.tag in TABLE_PART_TAGS)
            if element.is_displayed
            else []
        )
        nodes = [element]
        if element.tag == "table":
            self._strays.append(Element("span"))
            nodes = [self._strays[-1], element]
        if (
            element.depth <= MAX_DEPTH
            or element.tag in VOID_TAGS
            or self._is_in_boxed_table(element)
        ):
            siblings += nodes
        else:
            siblings.append(Element("span", is_block=element.is_block))
            for node in nodes:
                node.children = siblings
        self._open.append(element)
        self._open_tags[element.tag] += 1

    def _is_in_boxed_table(self, element: Element) -> bool:
        """Return whether this is part of an unflattened table, which keeps its rows and cells at any depth."""
        return (
            element.tag in TABLE_PART_TAGS
            and self._strays[-1].children is not self._open[-1].children
        )

    def _pop(self) -> None:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element.tag == "table":
            self._strays.pop()
        if element.is_block and element.children is self._open[-1].children:
            element.children.append(Element("span", is_block=True))

    def _find(self, tags: Set[str], scope: Set[str]) -> int | None:
        if any(map(self._open_tags.get, tags)):
            for index in range(
                len(self._open) - 1, max(len(self._open) - 1 - MAX_DEPTH, 0), -1
            ):
                if self._open[index].tag in tags:
                    return index
                if self._open[index].tag in scope:
                    break
        return None

    def _close(self, tags: Set[str], scope: Set[str]) -> bool:
        index = self._find(tags, scope)
        while index and len(self._open) > index:
            self._pop()
        return index is not None


def _is_collapsed(element: Element) -> bool:
    return element.tag == "details" and "open" not in element.attributes
