"""Parse HTML into a tree of visible content, handling implied start and end tags."""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html import unescape

# Content nested deeper than this is attached to its ancestor at this depth, much as in browsers.
MAX_DEPTH = 128

# Element groups, based on the HTML standard's parsing and default rendering rules.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("dir menu ol ul".split())
CELLS = frozenset(("td", "th"))
ROW_GROUPS = frozenset(("tbody", "tfoot", "thead"))
BLOCKS = (
    HEADINGS
    | LISTS
    | frozenset(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption "
        "figure footer form header hgroup hr legend li listing main nav p pre search section summary "
        "table xmp".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_PREFORMATTED_TAGS = frozenset("listing pre textarea xmp".split())
_NON_RENDERED_TAGS = frozenset(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style "
    "template title video".split()
)
_TABLE_SCOPE = ("table", "template")
_SCOPE = (*_TABLE_SCOPE, "applet", "button", "caption", "marquee", "object", "td", "th")
_TABLE_PARTS = CELLS | ROW_GROUPS | {"caption", "colgroup", "tr"}
# Maps a start tag to the open tags it implicitly closes and the scope tags that bound the search.
_IMPLIED_END_TAGS = {
    "a": (("a",), _SCOPE),
    "dd": (("dd", "dt"), (*_SCOPE, "dl")),
    "dt": (("dd", "dt"), (*_SCOPE, "dl")),
    "li": (("li",), (*_SCOPE, *LISTS)),
    "option": (("option",), (*_SCOPE, "select")),
    "rp": (("rp", "rt"), (*_SCOPE, "ruby")),
    "rt": (("rp", "rt"), (*_SCOPE, "ruby")),
}

# Unterminated markup matches to the end of the page, so no input is scanned twice.
_MARKUP_RE = re.compile(
    r"""<(?: (/?)([a-zA-Z][^\s/>]*+) ((?:[^>=]++ | =\s*+(?:"[^"]*+"? | '[^']*+'?)?)*+) >?
        | !--(?:-?> | .*?(?:--!?> | \Z))
        | [!?/][^>]*+>? )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_CSS_DECLARATION_RE = re.compile(
    r"(?:^|;)\s*(display|visibility|white-space)\s*:\s*([a-z-]+)\s*(!?)"
)
_CSS_TOKEN_RE = re.compile(r"/\*.*?(?:\*/|\Z)|[{}]|[^{}/]+|/", re.DOTALL)


class Element:
    """An HTML element whose ``children`` are elements and text nodes.

    If ``shown`` is false, the element and its descendants are excluded from layout. If ``visible``
    is false, its text is omitted, but descendants can override that. ``white_space`` holds the
    CSS ``white-space`` value.
    """

    __slots__ = (
        "tag",
        "attributes",
        "display",
        "shown",
        "visible",
        "white_space",
        "children",
    )

    def __init__(
        self, tag: str, attributes: dict, style: dict, parent: "Element | None"
    ):
        self.tag = tag
        self.attributes = attributes
        self.children = []
        is_hidden = (
            "hidden" in attributes or tag == "dialog" and "open" not in attributes
        )
        self.display = style.get("display", "none" if is_hidden else None)
        self.shown = self.display != "none" and tag not in _NON_RENDERED_TAGS
        self.visible, self.white_space = True, "normal"
        if parent:
            self.shown = self.shown and parent.shows(tag)
            self.visible = parent.visible
            self.white_space = parent.white_space
        if style.get("visibility") in ("visible", "hidden", "collapse"):
            self.visible = style["visibility"] == "visible"
        white_space = style.get(
            "white-space", "pre" if tag in _PREFORMATTED_TAGS else "inherit"
        )
        if white_space != "inherit":
            self.white_space = white_space

    def shows(self, child_tag: str | None) -> bool:
        """Return whether a child element, or a text node (``None``), is rendered.

        A collapsed ``details`` element renders only its ``summary``.
        """
        is_collapsed = self.tag == "details" and "open" not in self.attributes
        return self.shown and (not is_collapsed or child_tag == "summary")


def parse(html: str) -> Element:
    """Parse a page into a tree of its visible content. Malformed markup never raises."""
    tokens = list(_tokenise(html))
    sheets = (
        next_token[1]
        for token, next_token in zip(tokens, tokens[1:])
        if token[0] == "style"
    )
    builder = _TreeBuilder(_parse_style_rules(sheets))
    for tag, content in tokens:
        if not tag:
            builder.text(content)
        elif tag[0] == "/":
            builder.end(tag[1:])
        else:
            builder.start(tag, content)
    return builder.root


def _tokenise(html: str) -> Iterator[tuple[str, str]]:
    """Yield (``tag`` or ``/tag``, raw attributes) for tags and ``("", text)`` for text."""
    html = (
        html.removeprefix("\ufeff")
        .replace("\0", "")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
    )
    pos = 0
    while markup := _MARKUP_RE.search(html, pos):
        if markup.start() > pos:
            yield "", _unescape_entities(html[pos : markup.start()])
        slash, tag, attributes = markup.groups()
        pos = markup.end()
        if not tag:
            continue
        tag = slash + tag.lower()
        yield tag, attributes
        if tag in ("listing", "pre", "textarea") and html.startswith("\n", pos):
            pos += 1
        if tag in _RAW_TEXT_TAGS:
            start = pos
            pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
            yield "", (
                _unescape_entities(html[start:pos])
                if tag == "textarea"
                else html[start:pos]
            )
    yield "", _unescape_entities(html[pos:])


def _unescape_entities(text: str) -> str:
    if "&" not in text:
        return text
    # Python rejects integers with thousands of digits; eight already exceed the Unicode range.
    return unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))


def _parse_declarations(css: str) -> dict[str, str]:
    """Map CSS properties to values, prefixing ``!important`` property names with ``!``."""
    return {
        priority + name: value
        for name, value, priority in _CSS_DECLARATION_RE.findall(css)
    }


def _parse_style_rules(sheets: Iterable[str]) -> dict[str, dict]:
    """Return text-related declarations by selector, ignoring nested rules such as in @media."""
    rules = defaultdict(dict)
    for sheet in sheets:
        depth, selectors, buffer = 0, "", []
        for token in _CSS_TOKEN_RE.findall(sheet.lower()):
            if token == "{":
                depth, selectors, buffer = (
                    depth + 1,
                    "" if depth else "".join(buffer),
                    [],
                )
            elif token == "}":
                declarations = _parse_declarations("".join(buffer))
                for selector in (
                    selectors.rpartition(";")[2].split(",") if declarations else ()
                ):
                    rules[selector.strip()] |= declarations
                depth = max(depth - 1, 0)
                selectors = ""
                buffer = []
            elif not token.startswith("/*"):
                buffer.append(token)
    return rules


class _TreeBuilder:
    """Builds the tree using a stack of open elements, indexed by tag to avoid linear scans."""

    def __init__(self, rules: dict[str, dict]):
        self.root = Element("body", {}, {}, None)
        self._rules, self._open, self._places = rules, [self.root], defaultdict(list)

    def start(self, tag: str, raw_attrs: str = "") -> None:
        """Open an element after applying any end and start tags that it implies."""
        if tag in ("html", "head", "body"):
            return
        if tag in _TABLE_PARTS and not self._make_room_in_table(tag):
            return
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCKS:
            self._close(("p",), _SCOPE)
        if tag in HEADINGS and self._open[-1].tag in HEADINGS:
            self._close_from(len(self._open) - 1)
        matches = reversed(_ATTRIBUTE_RE.findall(raw_attrs))
        attributes = {name.lower(): "".join(values) for name, *values in matches}
        element = Element(tag, attributes, self._style(tag, attributes), self._open[-1])
        if element.shown:
            self._append(element)
        self_closed = raw_attrs.endswith("/") and (
            tag == "svg" or self._innermost(("svg", "math"))
        )
        if tag not in _VOID_TAGS and not self_closed:
            self._places[tag].append(len(self._open))
            self._open.append(element)

    def end(self, tag: str) -> None:
        """Close an element and its open descendants. An inline end tag never closes a block."""
        if tag == "br":
            self.start(tag)
        elif tag in _TABLE_PARTS or tag == "table":
            self._close((tag,), _TABLE_SCOPE)
        elif tag == "template":
            self._close((tag,), ())
        elif tag in BLOCKS or tag in _SCOPE or tag in _NON_RENDERED_TAGS:
            scope = _IMPLIED_END_TAGS["li"][1] if tag == "li" else _SCOPE
            if (
                not self._close(HEADINGS if tag in HEADINGS else (tag,), scope)
                and tag == "p"
            ):
                self.start(tag)
                self.end(tag)
        else:
            self._close((tag,), (*_SCOPE, *BLOCKS))

    def text(self, text: str) -> None:
        """Append a text node if it is visible."""
        if text and self._open[-1].visible and self._open[-1].shows(None):
            self._append(text)

    def _append(self, child: Element | str) -> None:
        self._open[min(len(self._open), MAX_DEPTH) - 1].children.append(child)

    def _style(self, tag: str, attributes: dict) -> dict:
        """Resolve styles in increasing precedence: tag, class, id, inline, ``!important``."""
        style = {}
        if self._rules:
            names = [f".{name}" for name in attributes.get("class", "").lower().split()]
            names.append(f"#{attributes.get('id', '').lower()}")
            for selector in (
                tag,
                *(prefix + name for name in names for prefix in ("", tag)),
            ):
                style.update(self._rules.get(selector, ()))
        if "style" in attributes:
            style.update(_parse_declarations(attributes["style"].lower()))
        return style | {
            name[1:]: value for name, value in style.items() if name[0] == "!"
        }

    def _make_room_in_table(self, tag: str) -> bool:
        """Close the current cell or row as needed, and open an implied row for a cell.

        Returns False outside a table.
        """
        if not self._innermost(_TABLE_SCOPE):
            return False
        parents = {
            "tr": ROW_GROUPS,
            "td": {"tr", *ROW_GROUPS},
            "th": {"tr", *ROW_GROUPS},
        }
        self._close_from(self._innermost((*parents.get(tag, ()), *_TABLE_SCOPE)) + 1)
        if tag in CELLS and self._open[-1].tag != "tr":
            self.start("tr")
        return True

    def _innermost(self, tags: Iterable[str]) -> int:
        """Return the stack index of the innermost open element matching ``tags``, or 0."""
        return max(
            (indices[-1] for tag in tags if (indices := self._places.get(tag))),
            default=0,
        )

    def _close(self, tags: Iterable[str], scope: Iterable[str]) -> bool:
        index = len(self._open) - 1
        if not index or self._open[index].tag not in tags:
            index = self._innermost(tags)
            if not index or index < self._innermost(scope):
                return False
        self._close_from(index)
        return True

    def _close_from(self, index: int) -> None:
        while len(self._open) > index:
            self._places[self._open.pop().tag].pop()
