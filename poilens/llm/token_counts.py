"""Token counts of whole texts under a unigram tokenizer, without the tokens.

A unigram tokenizer splits a word into the pieces whose scores add up highest.
Only the number of pieces is wanted here. An Aho-Corasick automaton lists every
vocabulary piece that occurs in a word, and one pass over the word's places
carries the best score and its piece count. Ties go as in the tokenizer: places
are filled from earlier starts to later ones, and only a higher score replaces
a lower one, so of equally good ways the one whose last piece is longest stays.
A character that no piece covers costs the lowest score and ten more, and
counts as its UTF-8 bytes.

Words are what single spaces separate, with the mark U+2581 before each. They
repeat so often that each worker remembers a bounded number of them.

Null and empty texts have no tokens. Tables without rows give none.
"""

from __future__ import annotations

import math
import os
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from poilens.llm.tables import free_name, map_texts
from poilens.sources.tables import load_table

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
REMEMBERED = 400_000  # words whose counts a worker keeps


class Vocabulary(NamedTuple):
    """Pieces and their scores; `name` tells vocabularies apart in a worker."""

    name: str
    pieces: tuple[str, ...]
    scores: tuple[float, ...]


def load_vocabulary(path: str) -> Vocabulary:
    """The text pieces of a sentencepiece model file.

    A unigram model has log probabilities as scores. Other models store ranks as
    scores 0, -1, -2, ...; these become log probabilities by Zipf's law, where
    the piece of rank r is 1/(r + 1) as frequent as the first."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_unknown(i) or model.is_control(i) or model.is_byte(i) or model.is_unused(i))]
    pieces, scores = tuple(model.id_to_piece(i) for i in ids), [model.get_score(i) for i in ids]
    if all(s == int(s) for s in scores):
        total = math.log(sum(1 / (1 - s) for s in scores))
        scores = [-math.log(1 - s) - total for s in scores]
    return Vocabulary(os.path.basename(path), pieces, tuple(scores))


class Counter:
    """Counts the pieces of words."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.pieces = ahocorasick.Automaton()
        for piece, score in zip(vocabulary.pieces, vocabulary.scores, strict=True):
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.single = {p for p in vocabulary.pieces if len(p) == 1}
        self.unknown = min(vocabulary.scores) - UNKNOWN_PENALTY
        self.known: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        """Pieces of the best split of one word."""
        best, count = [0.0] + [-math.inf] * len(word), [0] * (len(word) + 1)
        matches: list[list[tuple[int, float]]] = [[] for _ in word]
        for last, match in self.pieces.iter(word):
            matches[last].append(match)
        for last, found in enumerate(matches):
            end = last + 1
            found.sort(reverse=True)  # the earliest start first
            for length, score in found:
                if best[end - length] + score > best[end]:
                    best[end], count[end] = best[end - length] + score, count[end - length] + 1
            char = word[last]
            if char not in self.single and best[last] + self.unknown > best[end]:
                best[end], count[end] = best[last] + self.unknown, count[last] + len(char.encode("utf-8", "replace"))
        return count[-1]

    def count(self, text: str) -> int:
        """Pieces of a whole text."""
        if not text:
            return 0
        words = text.replace(SPACE, " ").split(" ")
        if not words[0]:
            del words[0]
        total, known = 0, self.known
        for word in words:
            n = known.get(word)
            if n is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                n = self.count_word(SPACE + word)
                if len(word) < 100:
                    known[word] = n
            total += n
        return total


_COUNTERS: dict[str, Counter] = {}


def with_token_counts(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", name: str = "n_tokens", keep: list[str] | None = None) -> DataFrame:
    """Add the number of tokens of each text, as `name` or, if taken, with underscores added."""
    name = free_name(docs if keep is None else keep, name)

    def count(texts: pa.Array) -> dict[str, np.ndarray]:
        counter = _COUNTERS.get(vocabulary.name) or _COUNTERS.setdefault(vocabulary.name, Counter(vocabulary))
        return {name: np.fromiter((counter.count(t.as_py() or "") for t in texts), dtype=np.int64, count=len(texts))}

    return map_texts(docs, text, f"`{name}` bigint", count, keep)


def count_document_tokens(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Tokens of every document. The model file is by default the sentencepiece
    model in the folder that the environment variable TOKENIZER_DIR names."""
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = load_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return with_token_counts(docs, load_vocabulary(path), keep=["doc_id", "source"])
