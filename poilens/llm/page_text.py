"""Main text of web pages: a linear-chain conditional random field over leaf blocks.

A page is cut into leaf blocks, the runs of text between block-level tags. Each
block has features of its ancestors (tags, words of their class, id and role)
and of its text (length, share of links, ending). The field scores each block as
main text or not and each change from one block to the next, is trained on
labelled pages, and decodes a page by Viterbi, so a short paragraph between long
ones stays and a lone sentence in a menu does not.

Text in scripts, styles and the head is never a block. Character references are
decoded and white space inside a block is one space. A null or empty page has an
empty text.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from poilens.functions.pages import PageParser
from poilens.llm.labelled_pages import labelled_pages
from poilens.llm.tables import free_name, map_texts
from poilens.sources.tables import load_table

INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head iframe noscript object script style svg template title".split())
IN_HEAD = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
LABEL = "data-main"  # attribute of elements that hold main text, in labelled pages


class Block(NamedTuple):
    text: str
    features: tuple[str, ...]
    main: bool


class _Open(NamedTuple):
    """An open element; `block` is the innermost block-level tag up to it."""

    tag: str
    names: tuple[str, ...]
    main: bool
    block: str


class _Blocks(PageParser):
    """Collects the leaf blocks of a page.

    What holds for the open elements together is counted as they open and close, so
    deeply nested pages take no longer than flat ones."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self.open: list[_Open] = []
        self.tags: Counter[str] = Counter()
        self.names: Counter[str] = Counter()
        self.hidden = self.main = 0
        self.parts: list[str] = []
        self.linked = 0

    def _count(self, element: _Open, by: int) -> None:
        self.tags[element.tag] += by
        self.hidden += by * (element.tag in HIDDEN)
        self.main += by * element.main
        for name in set(element.names):
            self.names[name] += by
            if not self.names[name]:
                del self.names[name]

    def _close(self, at: int = -1) -> None:
        """End the open elements from a place on."""
        for element in self.open[at:]:
            self._count(element, -1)
        del self.open[at:]

    def end_head(self) -> None:
        """What cannot stand in a head ends it, since its end tag may be left out."""
        if self.open and self.open[-1].tag == "head":
            self._close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self.end_head()
        if tag not in INLINE:
            self.flush()
            if tag != "p" or self.open and self.open[-1].tag == "p":
                while self.open and (self.open[-1].tag == "p" or self.open[-1].tag in INLINE):
                    self._close()  # a block ends an open paragraph
        elif tag == "br":
            self.parts.append(" ")
        if tag not in VOID:
            named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
            words = tuple(f"class {w}" for w in re.findall("[a-z]+", named.lower()))
            block = tag if tag not in INLINE else self.open[-1].block if self.open else "page"
            self.open.append(_Open(tag, (f"in {tag}", *words), any(k == LABEL for k, _ in attrs), block))
            self._count(self.open[-1], 1)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        if not self.tags[tag]:
            return
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at].tag == tag:
                self._close(at)
                break
            if tag in INLINE and self.open[at].tag not in INLINE:
                break

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head()
        self.parts.append(data)
        if self.tags["a"]:
            self.linked += len(data)

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text and not self.hidden:
            features = set(self.names)
            features.add(f"length {min(len(text), 2000).bit_length() // 2}")
            features.add(f"linked {min(3, 4 * self.linked // len(text))}")
            features.add("sentence" if text[-1] in ".!?:\"')»”" else "no sentence")
            features.add(f"directly in {self.open[-1].block if self.open else 'page'}")
            self.blocks.append(Block(text, tuple(sorted(features)), self.main > 0))
        self.parts, self.linked = [], 0


def leaf_blocks(html: str | None) -> list[Block]:
    """The leaf blocks of a page, in order."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    return parser.blocks


class Field(NamedTuple):
    """Weights: of each feature for main text, and of each change of label."""

    features: dict[str, float]
    changes: np.ndarray

    def scores(self, blocks: list[Block]) -> np.ndarray:
        return np.array([sum(self.features.get(f, 0.0) for f in b.features) for b in blocks])


def train(pages: list[str], rounds: int = 60, rate: float = 0.3, pull: float = 0.002) -> Field:
    """Maximise the likelihood of labelled pages, by gradient steps scaled per weight."""
    field = Field(defaultdict(float), np.zeros((2, 2)))
    seen, seen_changes = defaultdict(lambda: 1e-2), np.full((2, 2), 1e-2)
    examples = [b for b in map(leaf_blocks, pages) if b]
    for _ in range(rounds):
        for blocks in examples:
            unary = np.column_stack([np.zeros(len(blocks)), field.scores(blocks)])
            truth = np.array([int(b.main) for b in blocks])
            forward, backward = unary.copy(), np.zeros_like(unary)
            for i in range(1, len(blocks)):
                forward[i] += np.logaddexp.reduce(forward[i - 1][:, None] + field.changes, axis=0)
            for i in range(len(blocks) - 2, -1, -1):
                backward[i] = np.logaddexp.reduce(field.changes + unary[i + 1] + backward[i + 1], axis=1)
            total = np.logaddexp.reduce(forward[-1])
            errors = truth - np.exp(forward + backward - total)[:, 1]
            gradient: dict[str, float] = defaultdict(float)
            for block, error in zip(blocks, errors, strict=True):
                for f in block.features:
                    gradient[f] += error
            for f, g in gradient.items():
                g -= pull * field.features[f]
                seen[f] += g * g
                field.features[f] += rate * g / seen[f] ** 0.5
            both = np.exp(forward[:-1, :, None] + field.changes + (unary + backward)[1:, None, :] - total).sum(axis=0)
            observed = np.zeros((2, 2))
            np.add.at(observed, (truth[:-1], truth[1:]), 1)
            step = observed - both - pull * field.changes
            seen_changes += step * step
            field.changes[...] += rate * step / np.sqrt(seen_changes)
    return Field(dict(field.features), field.changes)


def main_text(html: str | None, field: Field) -> str:
    """The blocks that the best labelling of the page calls main text, one on each line."""
    blocks = leaf_blocks(html)
    if not blocks:
        return ""
    unary = field.scores(blocks)
    best, back = np.array([0.0, unary[0]]), []
    for score in unary[1:]:
        ways = best[:, None] + field.changes
        back.append(ways.argmax(axis=0))
        best = ways.max(axis=0) + np.array([0.0, score])
    label = int(best.argmax())
    labels = [label]
    for step in reversed(back):
        label = int(step[label])
        labels.append(label)
    return "\n".join(b.text for b, main in zip(blocks, reversed(labels), strict=True) if main)


def add_main_text(pages: DataFrame, field: Field, html: str = "html", name: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add the main text of each page and its length, `n_chars`. Names that the table
    has already get underscores. A null page has an empty text; no rows give none."""
    taken = pages.columns if keep is None else keep
    name = free_name(taken, name)
    length = free_name([*taken, name], "n_chars")

    def extract(column: pa.Array) -> dict[str, object]:
        texts = [main_text(page.as_py(), field) for page in column]
        return {name: pa.array(texts, pa.string()), length: np.array([len(t) for t in texts], dtype=np.int64)}

    return map_texts(pages, html, f"`{name}` string, `{length}` bigint", extract, keep)


@cache
def trained_field() -> Field:
    """The field that the built-in labelled pages give, fitted once in a process."""
    return train(labelled_pages())


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every row of the `pages` table."""
    return add_main_text(load_table(spark, data_dir, "pages"), trained_field(), keep=["page_id", "url"])
