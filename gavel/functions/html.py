"""Reading fields out of archived HTML pages, by element.

Spark has no function that follows nested markup, so ``read_pages`` gives each
page to a small Python reader, in Arrow batches and where the page is read,
and keeps only what the reader returns: the page text never reaches a shuffle.

A ``Selector`` finds elements by tag name and attributes.  An element ends at
its own closing tag, past nested elements of the same name (at the end of the
text when it is never closed).  Its text is that of all its descendants, with
character references decoded.
"""

from __future__ import annotations

import html as references
import re
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from gavel.session import ship_package

# The rest of a tag after its name: a '>' inside a quoted value doesn't end it.
ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
MARKUP = re.compile(rf"<{ATTRIBUTES}>")
UNSEEN = re.compile(r"<(script|style)\b[^>]*>.*?</\1\s*>|<!--.*?-->", re.I | re.S | re.A)
CLOSING_HTML = re.compile(r"</html\s*>", re.I | re.A)

# Few, as Python's garbage collector goes through all that was read and not yet handed on.
PAGES_AT_ONCE = 500


class Selector:
    """Elements with the given tag name, words in their class and texts in their attributes.

    ``classes`` are whole words, adjacent and in order; ``contained`` maps an
    attribute to text that its value contains; ``identifier`` is the whole id.
    """

    def __init__(self, name: str | None = None, classes: str | None = None,
                 contained: dict[str, str] | None = None, identifier: str | None = None):
        conditions = [rf"""\s{attribute}\s*=\s*(?:"[^"]*{re.escape(text)}|'[^']*{re.escape(text)})"""
                      for attribute, text in (contained or {}).items()]
        self.needed = list((contained or {}).values())
        if classes:
            words = r"\s+".join(map(re.escape, classes.split()))
            conditions.append(rf"""\sclass\s*=\s*(?:"(?:[^"]*\s)?{words}[\s"]|'(?:[^']*\s)?{words}[\s'])""")
            self.needed += classes.split()
        if identifier:
            conditions.append(rf"""\sid\s*=\s*["']?{re.escape(identifier)}["'\s>]""")
            self.needed.append(identifier)
        looks = "".join(rf"(?=[^>]*?{condition})" for condition in conditions)
        # An element that holds text alone is matched whole, others by their opening tag.  Of a given name, those
        # that hold none of that name are matched whole too, as no further one can begin inside.
        inner = r"(?:<(?!/?(?P=name)\b)[^<]*+)*+" if name else ""
        self.opening = re.compile(rf"<(?P<name>{name or '[A-Za-z][A-Za-z0-9]*'})\b{looks}(?P<attributes>{ATTRIBUTES})>"
                                  rf"(?:(?P<text>[^<]*+{inner})</(?P=name)\s*>)?", re.I)

    def tags(self, html: str) -> Iterator[re.Match]:
        """Opening tags of the elements in the text, in page order."""
        return self.opening.finditer(html) if all(text in html for text in self.needed) else iter(())

    def contents(self, html: str) -> Iterator[str]:
        """Markup inside each of the elements."""
        for tag in self.tags(html):
            text = tag["text"]
            yield _content(html, tag) if text is None else text

    def first(self, html: str | None) -> str | None:
        """Markup inside the first of the elements, None when there is none."""
        return next(self.contents(html or ""), None)

    def within(self, html: str) -> bool:
        """Whether the text has such an element."""
        return next(self.tags(html), None) is not None


@cache
def _tags_named(name: str) -> re.Pattern:
    return re.compile(rf"<(/?){re.escape(name)}\b[^>]*>", re.I)


def _content(html: str, opening: re.Match) -> str:
    depth = 1
    for tag in _tags_named(opening["name"].lower()).finditer(html, opening.end()):
        depth += -1 if tag[1] else 1
        if depth == 0:
            return html[opening.end():tag.start()]
    return html[opening.end():]


def attribute(tag: re.Match, name: str) -> str | None:
    """The value of a tag's attribute, None when it has none of that name."""
    value = re.search(rf"""\s{name}\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", tag["attributes"], re.I)
    return references.unescape("".join(filter(None, value.groups()))) if value else None


def text_of(markup: str | None) -> str | None:
    """Text of a piece of markup: tags removed, then character references decoded."""
    if markup and "<" in markup:
        markup = MARKUP.sub("", markup)
    return references.unescape(markup) if markup else markup


def without_scripts(html: str) -> str:
    """The page with scripts, style sheets and comments removed."""
    return UNSEEN.sub("", html)


def has_closing_html(html: str) -> bool:
    """Whether the page has a closing ``</html>`` tag (any case)."""
    return CLOSING_HTML.search(html) is not None


def read_pages(pages: DataFrame, read: Callable[[str], object], column: str, type_: T.DataType) -> DataFrame:
    """Replace the ``html`` column by what ``read`` finds in each page.

    ``read`` returns a value of the Spark type ``type_`` (a dict for a
    struct).  A NULL page is read as an empty one.
    """
    ship_package(pages.sparkSession)
    kept = [f for f in pages.schema.fields if f.name != "html"]
    names = [f.name for f in kept]
    arrow_type = to_arrow_type(type_)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, PAGES_AT_ONCE) for b in batches for at in range(0, b.num_rows, PAGES_AT_ONCE)):
            found = pa.array([read(text or "") for text in batch.column("html").to_pylist()], arrow_type)
            yield pa.RecordBatch.from_arrays([batch.column(n) for n in names] + [found], [*names, column])

    return pages.mapInArrow(run, T.StructType([*kept, T.StructField(column, type_)]))
