"""Walk an HTML document as an HTML5 parser nests it.

``walk(html)`` yields properly nested events, whatever the markup leaves open:

* ``("open", name, attributes)`` and ``("close", name, None)`` for every
  element that gives the page its structure; ``attributes`` is the raw text;
* ``("text", text, linked)`` for character data with its references decoded;
  ``linked`` tells whether it stands inside an ``a`` element;
* ``("break", "br", None)`` for a line break.

Formatting elements (``b``, ``i``, ``span`` ...) raise no events: HTML lets
them overlap other elements, and no reader here needs them.  Comments,
scripts, styles and the raw text of ``title`` or ``textarea`` are no markup;
their content is dropped.  Tables keep misplaced text where it stands instead
of moving it before the table.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW_TEXT = frozenset("iframe noembed noframes noscript script style textarea title xmp".split())
FORMATTING = frozenset(
    "a abbr b bdi bdo big cite code data dfn em font i kbd label mark nobr q s samp small span strike strong sub sup "
    "time tt u var".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CLOSES_PARAGRAPH = frozenset(
    "address article aside blockquote center details dialog dir div dl dd dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr li listing main menu nav ol p plaintext pre search section summary table "
    "ul".split()
)
#: Elements that an end tag inside them cannot reach past.
SCOPES = frozenset("applet caption html marquee object table td template th".split())
#: A start tag closes the nearest open element of the first set, unless one of the second stands in between.
CLOSES_LIKE = {
    "li": ({"li"}, {"ol", "ul", "menu", "dir"} | SCOPES),
    "dd": ({"dd", "dt"}, {"dl"} | SCOPES),
    "dt": ({"dd", "dt"}, {"dl"} | SCOPES),
    "option": ({"option"}, {"select", "datalist"} | SCOPES),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "tbody": ({"tbody", "thead", "tfoot", "caption"}, {"table"}),
    "tfoot": ({"tbody", "thead", "tfoot", "caption"}, {"table"}),
}
#: Elements outside the HTML vocabulary's special ones: their end tags give up at the first special element.
ORDINARY = frozenset("button canvas del ins map meter output progress ruby svg math video audio picture".split())

TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?>[^>"']+|"[^"]*"|'[^']*')*+)>""")
LOOSE_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)([^>]*)>")


def walk(html: str) -> Iterator[tuple[str, str, object]]:
    """The events of ``html`` in document order; see the module's description."""
    stack: list[str] = []
    opened = Counter()  # elements on the stack, by name
    links = 0  # open ``a`` elements
    at, size = 0, len(html)

    def closing(depth: int):
        while len(stack) > depth:
            name = stack.pop()
            opened[name] -= 1
            yield "close", name, None

    def open_at(names, barriers) -> int:
        """Depth of the innermost open element of ``names`` that no barrier hides, or -1."""
        if any(opened[name] for name in names):
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth] in names:
                    return depth
                if stack[depth] in barriers:
                    break
        return -1

    while at < size:
        lt = html.find("<", at)
        if lt < 0:
            lt = size
        if lt > at:
            yield "text", unescape(html[at:lt]), links > 0
        if lt == size:
            break
        mark = html[lt + 1 : lt + 2]
        if mark == "!" or mark == "?" or (mark == "/" and not html[lt + 2 : lt + 3].isalpha()):
            if html.startswith("<!--", lt):
                # "<!-->" and "<!--->" are whole comments.
                short = next((len(x) for x in ("<!-->", "<!--->") if html.startswith(x, lt)), 0)
                end = lt + short if short else html.find("-->", lt + 4) + 3
                at = end if short or end > 2 else size
            else:
                at = html.find(">", lt) + 1 or size
            continue
        tag = TAG.match(html, lt) or (LOOSE_TAG.match(html, lt) if mark.isascii() and (mark.isalpha() or mark == "/") else None)
        if tag is None:
            if mark.isascii() and mark.isalpha():  # the page ends inside a tag
                break
            yield "text", "<", links > 0
            at = lt + 1
            continue
        at = tag.end()
        ends, name, attributes = tag[1], tag[2].lower(), tag[3]
        if not ends:
            if name in RAW_TEXT:
                end = re.compile(rf"</{name}(?=[\s/>])", re.I).search(html, at)
                at = (html.find(">", end.start()) + 1 or size) if end else size
                continue
            if name in FORMATTING:
                links += name == "a" and not links  # a second ``a`` closes the first
                continue
            if name in CLOSES_PARAGRAPH:
                depth = open_at({"p"}, SCOPES | {"button"})
                if depth >= 0:
                    yield from closing(depth)
            if name in HEADINGS and stack and stack[-1] in HEADINGS:
                yield from closing(len(stack) - 1)
            if name in CLOSES_LIKE:
                depth = open_at(*CLOSES_LIKE[name])
                if depth >= 0:
                    yield from closing(depth)
            if name == "br":
                yield "break", name, None
            elif name not in VOID:
                yield "open", name, attributes
                stack.append(name)
                opened[name] += 1
                if attributes.endswith("/") and name in ("svg", "math", "path"):
                    yield from closing(len(stack) - 1)
            continue
        if name in FORMATTING:
            links -= name == "a" and links > 0
            continue
        if name == "br":
            yield "break", name, None
            continue
        if name in ("body", "html"):  # what follows still belongs to the body
            continue
        if name in HEADINGS:
            depth = open_at(HEADINGS, SCOPES)
        elif name in ("table", "td", "th", "tr", "tbody", "thead", "tfoot", "caption"):
            depth = open_at({name}, {"html"} if name == "table" else {"table"})
        elif name in ORDINARY:
            depth = len(stack) - 1 if stack and stack[-1] == name else open_at({name}, CLOSES_PARAGRAPH | SCOPES)
        else:
            depth = open_at({name}, SCOPES - {name})
        if depth >= 0:
            yield from closing(depth)
    yield from closing(0)
