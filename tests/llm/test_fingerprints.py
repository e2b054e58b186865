"""Fingerprints of texts. All texts are made up for the test."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from poilens.llm import fingerprints as fp


def _text(n: int, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("etaoinshrdlué", k=draw.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def ranks(spark):
    rows = [(_text(300, i),) for i in range(50)] + [(None,), ("",), ("short",), ("-" * 5000,)]
    return fp.window_ranks(spark.createDataFrame(rows, "text string"))


def test_entropy_classes_equal_plain_entropy():
    data = (_text(60, 1) + "-" * 50 + "ab" * 30).encode()
    got = fp._entropy_classes(np.frombuffer(data, dtype=np.uint8))
    for i in range(len(data) - fp.WINDOW + 1):
        sums = sum(round(1024 * n * math.log2(n)) for n in Counter(data[i : i + fp.WINDOW]).values())
        assert got[i] == sums * (fp.CLASSES - 1) // (1024 * fp.WINDOW * 5)


def test_fingerprints_do_not_depend_on_neighbours(ranks):
    """Also selects the features that plain counting of wins selects."""
    texts = [t.encode() for t in ("", "a", _text(3, 2), _text(400, 3), "x" * 31, "x" * 32, _text(5, 4), "y" * 33, _text(3000, 5), "")]
    together = fp.fingerprints(texts, ranks)
    assert together == [fp.fingerprints([t], ranks)[0] for t in texts]
    assert [len(f) > 0 for f in together] == [len(t) > 0 for t in texts]
    data = texts[3]
    keys = [(ranks[c], i) for i, c in enumerate(fp._entropy_classes(np.frombuffer(data, dtype=np.uint8)))]
    wins = Counter(min(keys[max(0, i) : i + fp.WINDOW])[1] for i in range(1 - fp.WINDOW, len(keys)))
    start, _ = fp._features(np.frombuffer(data, dtype=np.uint8), np.array([0, len(data)]), np.array(ranks))
    assert start.tolist() == sorted(i for i, n in wins.items() if n >= fp.LEAST_WINS)


def test_likeness_follows_the_shared_part(ranks):
    for words in (100, 1000, 8000):
        text, other = _text(words, 6), _text(words, 7)
        mine, theirs = (fp.fingerprints([t.encode()], ranks)[0] for t in (text, other))
        assert fp.likeness(mine, theirs) < 0.1
        for share in (0.25, 0.5, 0.9):
            at = int(len(text) * share)
            mixed = fp.fingerprints([(text[:at] + other[at:]).encode()], ranks)[0]
            assert fp.likeness(mine, mixed) == pytest.approx(share, abs=0.2)
    assert fp.likeness(b"", b"") == 1 and fp.likeness(b"", mine) == 0


def test_columns(spark, ranks):
    rows = [(1, "a text", "a text", "x"), (2, None, "", "y"), (2, None, "", "y"), (3, _text(90, 1), _text(90, 2), None)]
    df = spark.createDataFrame(rows, "id int, text string, other string, near string")
    got = fp.add_fingerprints(df, {"text": "id", "other": "print"}, ranks, {"near": ("text", "other")})
    assert got.columns == ["id", "near", "id_", "print", "near_"]
    assert [r[4] for r in got.orderBy("id").collect()] == [1.0, 1.0, 1.0, pytest.approx(0, abs=0.2)]
    assert fp.add_fingerprints(df.limit(0), {"text": "a"}, fp.window_ranks(df.limit(0))).count() == 0
