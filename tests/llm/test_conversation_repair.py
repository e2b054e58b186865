"""Repair of conversations, held against a search through all repairs. All turns are made up for the test."""

import hashlib
import itertools
import random
import re
from collections import defaultdict

import pytest

from poilens.llm import conversation_repair as repair

LEGAL = re.compile("(s?(ua)+)?")


def _cheapest(turns: list[tuple]) -> tuple[int, str, str]:
    """Try every way to keep, rerole or delete each turn with up to three inserted ones."""
    best = None
    per_turn = []
    for role, text, fault in turns:
        options = [("D", 2, None)]
        if fault not in ("blank", "duplicate"):
            extra = 5 * (fault == "truncated")
            options += [("K", extra, (role, text))] + [("R", 1 + extra, (r, text)) for r in ("user", "assistant")]
        per_turn.append(options)
    inserts = [(), ("user",), ("assistant",)]
    for chosen in itertools.product(*per_turn):
        for gaps in itertools.product(inserts, repeat=len(turns) + 1):
            cost = sum(c[1] for c in chosen) + 5 * sum(map(len, gaps))
            if best and cost > best[0]:
                continue
            audit, out = "", []
            for i, gap in enumerate(gaps):
                audit += "I" * len(gap)
                out += [(r, "") for r in gap]
                if i < len(chosen):
                    audit += chosen[i][0]
                    out += [chosen[i][2]] if chosen[i][2] else []
            if LEGAL.fullmatch("".join((r or "?")[0] for r, _ in out)) and (best is None or (cost, audit) < best[:2]):
                best = cost, audit, "\n".join(f"{r}:{t}" for r, t in out)
    return best


def test_repairs_equal_a_full_search():
    draw = random.Random(4)
    for _ in range(400):
        turns = [(draw.choice(("user", "assistant", "system", "tool", None)), f"t{i}", draw.choice((None, None, None, "truncated", "blank"))) for i in range(draw.randint(0, 4))]
        work = repair.Repair()
        edits = [e for turn in turns for e in work.add(*turn)]
        cost, last = work.finish()
        edits += last
        text = "\n".join(f"{e.role}:{e.text}" for e in edits if e.edit != "D")
        assert (cost, "".join(e.edit for e in edits), text) == _cheapest(turns), turns


def test_open_edits_stay_few():
    """Of a long conversation only the last turns are held."""
    draw = random.Random(5)
    work, out = repair.Repair(), 0
    for i in range(20_000):
        out += len(work.add(draw.choice(("user", "assistant", "assistant", "system")), "text", draw.choice((None, None, "blank", "truncated"))))
        assert i - out < 200


ROWS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello."), (1, 5, "user", "So"), (1, 6, "assistant", "So it is."),
    (2, None, "user", "First."), (2, 3, "user", " \n"), (2, 3, "user", "Again."), (2, 3, "user", "Again."), (2, 7, None, None), (2, 8, "", "Odd."),
    (None, 1, "assistant", "No id!  "), (3, None, "assistant", None), (4, 1, "user", "Long. " * 50_000),
]


@pytest.fixture(scope="module")
def turns(spark):
    return spark.createDataFrame(ROWS, "conv_id bigint, turn int, role string, text string")


def _faults(rows: list[tuple]) -> list[tuple]:
    seen, out = set(), []
    for _, turn, role, text in sorted(rows, key=lambda r: tuple((v is not None, v) for v in r[1:])):
        plain = re.sub("[ \t-\r]", "", text or "")
        fault = "blank" if not plain else "duplicate" if (role, text) in seen else "truncated" if plain[-1] not in ".!?" else None
        seen.add((role, text))
        out.append((turn, role, text, fault))
    return out


def test_reports_equal_plain_counts(turns):
    groups = defaultdict(list)
    for row in ROWS:
        groups[row[0]].append(row)
    got = {r.conv_id: r for r in repair.report_repairs(turns.withColumn("fault", turns.role)).collect()}
    assert got.keys() == groups.keys()
    for conv_id, rows in groups.items():
        plain, r = _faults(rows), got[conv_id]
        assert (r.blank, r.duplicate, r.truncated) == tuple(sum(p[3] == f for p in plain) for f in ("blank", "duplicate", "truncated"))
        numbers = {p[0] for p in plain} - {None}
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        initials = [(p[1] or "")[:1] for p in plain]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials))
        if len(plain) < 6:
            cost, audit, text = _cheapest([p[1:] for p in plain])
            assert (r.cost, r.audit, r.repaired_sha256) == (cost, audit, hashlib.sha256(text.encode()).hexdigest())


def test_repaired_turns(turns):
    rows = sorted(r for r in repair.repair_turns(turns).collect() if r.conv_id == 1)
    assert [(r.place, r.edit, r.role) for r in rows] == [(0, "K", "system"), (1, "K", "user"), (2, "D", "assistant"), (3, "D", "user"), (4, "K", "assistant")]


def test_no_turns(turns):
    assert repair.report_repairs(turns.limit(0)).count() == repair.repair_turns(turns.limit(0)).count() == 0
