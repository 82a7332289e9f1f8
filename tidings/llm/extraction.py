"""Main text of web pages, found by scoring the page's tree.

Every paragraph earns points for its length and its commas and passes them to
the elements around it, the more distant the less.  Text in links earns
nothing, and an element's score falls with its share of linked text.  The
element with the best score holds the article; siblings with a good share of
that score, or with much unlinked text of their own, belong to it too.
Menus, headers, footers, side columns, notices, adverts, forms and comment
threads, told by their element or their class and id, do not take part.  A
class or id can also speak of the layout or the access to what it wraps, so an
element that is only named like them does take part if it holds most of the
page's text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tidings.llm.arrow import batch_with, schema_with, slices
from tidings.sources.htmltree import HEADINGS, walk

#: Elements whose content is never part of an article.
LEFT_OUT = frozenset(
    "annotation annotation-xml aside audio button canvas datalist dialog embed footer form head map menu nav object "
    "option search select svg template video".split()
)
#: Those of them that stand within a line of text.
WITHIN_LINE = frozenset(
    "annotation annotation-xml audio button canvas datalist embed map object option select svg template video".split()
)
#: Words in a class, id or role that mark a part beside the article.
BESIDE = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|adsense|banner|breadcrumbs?|comments?|commentlist|consent|cookies?|disqus|"
    r"disclaimer|footer|gdpr|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|notification|outbrain|"
    r"pager|pagination|paywall|popup|promo|promoted|promotion|related|replies|respond|share|sharing|sidebar|"
    r"side-?bar|skip|social|sponsor\w*|subscribe|subscription|taboola|toolbar|widget|alert|complementary|"
    r"contentinfo|search|login|signup)(?:$|[\s_\d-])"
)
#: Those of them that name text which can be longer than the article beside it.
LONG_BESIDE = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|adsense|breadcrumbs?|comments?|commentlist|consent|cookies?|disclaimer|"
    r"disqus|footer|gdpr|menu|nav|navbar|navigation|newsletter|outbrain|related|replies|respond|taboola|"
    r"contentinfo)(?:$|[\s_\d-])"
)
#: Characters that a page without its article may well have left, such as a title.
LITTLE = 100
#: Words that keep a part although another word speaks against it.
ARTICLE = re.compile(r"(?:^|[\s_-])(?:article|articlebody|entry-content|main|post-content|story)(?:$|[\s_-])")
NAMES = re.compile(r"""(?:^|\s)(class|id|role|hidden|aria-hidden)\s*(?:=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)

#: Elements that hold running text of their own.
PARAGRAPHS = frozenset("p pre blockquote td li dd figcaption".split())


class Element:
    __slots__ = ("name", "parent", "first", "last", "points", "chars", "linked")

    def __init__(self, name: str, parent: Element | None, first: int) -> None:
        self.name, self.parent, self.first, self.last = name, parent, first, first
        self.points = 0.0
        self.chars = self.linked = 0  # of all text inside

    def score(self) -> float:
        return self.points * (1 - self.linked / self.chars) if self.chars else 0.0


def _beside(name: str, attributes: str, in_article: bool) -> str | None:
    """An element's names if they mark it as beside the article, empty if it is so without them, or else None."""
    if name in LEFT_OUT or (name == "header" and not in_article):
        return ""
    if not attributes or name in ("body", "html", "article", "main") and "omment" not in attributes:
        return None
    said = {m[1].lower(): (m[2] or "").strip("\"'").lower() for m in NAMES.finditer(attributes)}
    if "hidden" in said or said.get("aria-hidden") == "true":
        return ""
    words = " ".join(said.get(k, "") for k in ("class", "id", "role"))
    return words if BESIDE.search(words) and not ARTICLE.search(words) else None


def _wrappers(html: str) -> frozenset[int]:
    """Elements, by their number on the page, that hold most of the text though named like a part beside the article."""
    stack: list[tuple[int, str | None, int, int, bool]] = []  # number, names, texts before, whether an article
    held = []
    number = total = skip = articles = 0
    told = 0  # text in elements that call themselves the article
    for kind, value, more in walk(html):
        if kind == "text":
            if not skip and not more:
                size = len(" ".join(value.split()))
                total += size
                told += size if articles else 0
        elif kind == "open":
            number += 1
            names = None if skip else _beside(value, more, articles > 0)
            stack.append((number, names, total, told, value == "article"))
            articles += value == "article"
            if names == "":
                skip = len(stack)
        elif kind == "close":
            if skip == len(stack):
                skip = 0
            opened, names, before, told_before, article = stack.pop()
            articles -= article
            if names:
                held.append((opened, names, total - before, told - told_before))
    return frozenset(
        opened
        for opened, names, size, inside in held
        if size > LITTLE
        and 2 * size > total
        and (total - size < LITTLE and told == inside or not LONG_BESIDE.search(names))
    )


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, one to a line; empty if there is none.

    White space inside a block, line breaks included, becomes one space.
    """
    html = html or ""
    found, kept, named = _article(html, frozenset())
    if named > kept:
        wrappers = _wrappers(html)
        if wrappers:
            found = _article(html, wrappers)[0]
    return found


def _article(html: str, wrappers: frozenset[int]) -> tuple[str, int, int]:
    """The article, and the size of unlinked text that took part and that was left out for the names of its element.

    ``wrappers`` take part whatever their names.
    """
    root = at = Element("", None, 0)
    elements, blocks = [root], []
    text: list[str] = []  # of the open block
    linked = 0
    skip = depth = articles = 0  # skip: depth of the left-out element around, if any
    formula = 0  # depth of the formula around, if any, whose elements are part of the running text
    number = taken = named = 0
    by_name = False

    def end_block() -> None:
        nonlocal linked
        block = " ".join("".join(text).split())
        text.clear()
        if block:
            blocks.append(block)
            size = len(block)
            link = min(linked, size)
            if at.name in PARAGRAPHS or at.name in ("div", "section", "article", "main"):
                earned = (1 + min(size / 100, 3) + block.count(",")) * (1 - link / size)
                around, share = at if at.name not in PARAGRAPHS else at.parent, 1.0
                while around is not None and share > 0.1:
                    around.points += earned * share
                    around, share = around.parent, share / 2
            at.chars += size
            at.linked += link
        linked = 0

    for kind, value, more in walk(html):
        if kind == "text":
            if not skip:
                text.append(value)
                if more:
                    linked += len(value.strip())
                else:
                    taken += len(value.strip())
            elif by_name and not more:
                named += len(value)
        elif kind == "break":
            text.append(" ")
        elif kind == "open":
            depth += 1
            number += 1
            if not skip:
                names = _beside(value, more, articles > 0)
                if names is not None and number not in wrappers:
                    skip, by_name = depth, names != ""
                    if formula:
                        pass
                    elif value in WITHIN_LINE:
                        text.append(" ")
                    else:
                        end_block()
                elif value == "math" or formula:
                    formula = formula or depth
                else:
                    end_block()
                    at = Element(value, at, len(blocks))
                    elements.append(at)
                    articles += value == "article"
        else:
            if skip:
                if skip == depth:
                    skip = 0
            elif formula:
                if formula == depth:
                    formula = 0
            else:
                end_block()
                at.last = len(blocks)
                articles -= at.name == "article"
                at.parent.chars += at.chars
                at.parent.linked += at.linked
                at = at.parent
            depth -= 1
    end_block()
    root.last = len(blocks)

    best = max(elements, key=Element.score)
    if not blocks or best.score() <= 0:
        # No paragraph earned anything: an element that calls itself the article still is one.
        called = [e for e in elements if e.name in ("article", "main") and e.last > e.first]
        return "\n".join(blocks[called[0].first : called[0].last]) if called else "", taken, named
    around = best
    while around is not None:  # an article's own sections and headings stay together
        if around.name in ("article", "main"):
            best = around
            break
        around = around.parent
    enough = 0.2 * best.score()
    kept = [
        e
        for e in elements
        if e is best
        or e.parent is best.parent
        and e.parent is not None
        and (
            e.score() >= enough
            or e.name == "p" and e.chars > 80 and e.linked < 0.25 * e.chars
            or e.name in HEADINGS and e.last == best.first and not e.linked  # its title
        )
    ]
    return "\n".join(block for e in kept for block in blocks[e.first : e.last]), taken, named


def extract(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of each in ``text_col``, which replaces a column of that name.

    Null and empty pages give an empty text.  Every row is handled by itself,
    so repeated rows repeat their result.
    """
    schema = schema_with(pages.schema, T.StructField(text_col, T.StringType(), False))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            html = batch.column(html_col)
            for low, high in slices(html):
                texts = [main_text(x) for x in html.slice(low, high - low).to_pylist()]
                yield batch_with(batch.slice(low, high - low), **{text_col: pa.array(texts, pa.string())})

    return pages.mapInArrow(run, schema)
