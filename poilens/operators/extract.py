"""Text of chosen elements in stored web pages.

Pages are parsed with the standard library's tolerant HTML tokenizer inside
``mapInPandas``, so parsing runs in parallel over Arrow batches of pages. The
tokenizer treats the content of ``script`` and ``style`` as text, decodes
character entities and does not stop at malformed markup such as unclosed
paragraphs. Each matched element yields its full text, descendants included,
untrimmed, with ``pos`` its 0-based order in the page.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from poilens.functions.pages import PageParser
from poilens.session import ship_package

EXTRACT_SCHEMA = "page_id long, pos long, text string"


#: Elements whose end tag may be left out: a new one ends the last, unless one of these lies between.
_SIBLINGS = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "td": ("table",), "th": ("table",), "tr": ("table",), "p": ("table", "div", "li", "td")}
_FORMATTING = frozenset("a b big code em font i nobr s small strike strong tt u".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())


class _ElementText(PageParser):
    """Collects the text of every ``tag`` element whose class holds ``css_class``.

    An element that is never closed ends with the element around it."""

    def __init__(self, tag: str, css_class: str | None):
        super().__init__()
        self.tag, self.css_class = tag, css_class
        self.open: list[tuple[str, int | None]] = []  # tag, and the slot of a wanted element
        self.count: Counter[str] = Counter()  # open elements by tag
        self.wanted: dict[int, list[str]] = {}  # parts of open wanted elements by slot
        self.found: list[str] = []

    def _matches(self, attrs) -> bool:
        if self.css_class is None:
            return True
        for key, value in attrs:
            if key == "class" and value and self.css_class in value.split():
                return True
        return False

    def _end(self, at: int) -> None:
        tag, slot = self.open.pop(at)
        self.count[tag] -= 1
        if slot is not None:
            self.found[slot] = "".join(self.wanted.pop(slot))

    def handle_starttag(self, tag, attrs):
        if self.count[tag] and tag in _SIBLINGS:
            at = len(self.open) - 1
            while self.open[at][0] != tag and self.open[at][0] not in _SIBLINGS[tag]:
                at -= 1
            if self.open[at][0] == tag:
                while len(self.open) > at:
                    self._end(-1)
        if tag in _VOID:
            return
        slot = None
        if tag == self.tag and self._matches(attrs):
            slot = len(self.found)
            self.found.append("")
            self.wanted[slot] = []
        self.open.append((tag, slot))
        self.count[tag] += 1

    def handle_endtag(self, tag):
        if not self.count[tag]:
            return
        if tag in _FORMATTING:  # ends alone, as in <b><span>x</b></span>
            self._end(max(i for i, (name, _) in enumerate(self.open) if name == tag))
            return
        while self.open[-1][0] != tag:
            self._end(-1)
        self._end(-1)

    def handle_data(self, data):
        for parts in self.wanted.values():
            parts.append(data)

    def results(self) -> list[str]:
        self.close()
        while self.open:
            self._end(-1)
        return self.found


class _TableColumn(PageParser):
    """Collects the text of the ``index``-th ``td`` of every table row.

    Cells close implicitly at the next cell or row, rows at the next row or the
    end of their table, as browsers do. ``th`` cells are not counted.
    """

    def __init__(self, index: int):
        super().__init__()
        self.index = index
        self.table_depth = 0
        self.rows: list[dict] = []   # open rows, innermost last
        self.done: list[tuple[int, str]] = []
        self.started = 0

    def _close_cell(self, row):
        if row["cell"] is not None:
            kind, parts = row["cell"]
            row["cells"].append((kind, "".join(parts)))
            row["cell"] = None

    def _close_row(self, row):
        self._close_cell(row)
        tds = [text for kind, text in row["cells"] if kind == "td"]
        if len(tds) > self.index:
            self.done.append((row["order"], tds[self.index]))

    def _close_rows_from(self, depth):
        while self.rows and self.rows[-1]["table"] >= depth:
            self._close_row(self.rows.pop())

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.table_depth += 1
        elif tag == "tr":
            self._close_rows_from(self.table_depth)
            self.rows.append({"order": self.started, "table": self.table_depth,
                              "cells": [], "cell": None})
            self.started += 1
        elif tag in ("td", "th") and self.rows:
            row = self.rows[-1]
            self._close_cell(row)
            row["cell"] = (tag, [])

    def handle_endtag(self, tag):
        if tag in ("td", "th") and self.rows:
            self._close_cell(self.rows[-1])
        elif tag == "tr" and self.rows:
            self._close_row(self.rows.pop())
        elif tag == "table" and self.table_depth > 0:
            self._close_rows_from(self.table_depth)
            self.table_depth -= 1

    def handle_data(self, data):
        for row in self.rows:
            if row["cell"] is not None:
                row["cell"][1].append(data)

    def results(self) -> list[str]:
        self.close()
        self._close_rows_from(0)
        return [text for _, text in sorted(self.done, key=lambda r: r[0])]


def element_texts(html: str | None, tag: str = "span", css_class: str | None = "toctext") -> list[str]:
    """Texts of the matching elements of one page, in document order."""
    if not html:
        return []
    parser = _ElementText(tag, css_class)
    parser.feed(html)
    return parser.results()


def table_column_texts(html: str | None, index: int = 1) -> list[str]:
    """Texts of the ``index``-th ``td`` of each table row with enough cells."""
    if not html:
        return []
    parser = _TableColumn(index)
    parser.feed(html)
    return parser.results()


def _explode_pages(batches: Iterator[pd.DataFrame], extract) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        ids, poss, texts = [], [], []
        for page_id, html in zip(pdf["page_id"], pdf["html"]):
            for pos, text in enumerate(extract(html)):
                ids.append(page_id)
                poss.append(pos)
                texts.append(text)
        yield pd.DataFrame({"page_id": pd.Series(ids, dtype="int64"),
                            "pos": pd.Series(poss, dtype="int64"),
                            "text": pd.Series(texts, dtype=object)})


def extract_elements(pages: DataFrame, tag: str = "span", css_class: str | None = "toctext") -> DataFrame:
    """``page_id, pos, text`` for each matching element of each page."""
    def run(batches):
        return _explode_pages(batches, lambda h: element_texts(h, tag, css_class))
    ship_package(pages.sparkSession)
    return pages.select("page_id", "html").mapInPandas(run, EXTRACT_SCHEMA)


def extract_table_column(pages: DataFrame, index: int = 1) -> DataFrame:
    """``page_id, pos, text`` for the ``index``-th td of each table row."""
    def run(batches):
        return _explode_pages(batches, lambda h: table_column_texts(h, index))
    ship_package(pages.sparkSession)
    return pages.select("page_id", "html").mapInPandas(run, EXTRACT_SCHEMA)
