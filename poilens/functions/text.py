"""Folding names to plain lower-case ASCII, as a native Spark expression.

Latin letters with diacritics are mapped to their base letter with
``translate``; the table is generated at import time from Unicode's canonical
decompositions, so it is a rule rather than a hand-made list. Letters that
have no decomposition but a conventional plain spelling are expanded with
``replace``. Other scripts are only lower-cased.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Blocks whose precomposed letters are folded: Latin-1 Supplement, Latin
# Extended-A and -B, and Latin Extended Additional.
_LATIN_BLOCKS = ((0x00C0, 0x024F), (0x1E00, 0x1EFF))
# Combining diacritical marks, dropped wherever they stand.
_COMBINING = (0x0300, 0x036F)

# Letters without a canonical decomposition and their plain spellings.
EXPANSIONS = {
    "ß": "ss", "ẞ": "SS",
    "æ": "ae", "Æ": "AE",
    "œ": "oe", "Œ": "OE",
    "ø": "o", "Ø": "O",
    "ł": "l", "Ł": "L",
}

# Typographic punctuation and its plain form: single quotes and primes,
# double quotes, then hyphens, dashes and the minus sign.
PUNCTUATION = {
    "‘": "'", "’": "'", "‚": "'", "‛": "'", "′": "'",
    "“": '"', "”": '"', "„": '"', "‟": '"', "″": '"',
    "‐": "-", "‑": "-", "‒": "-", "–": "-", "—": "-", "―": "-", "−": "-",
}


def _build_translation() -> tuple[str, str]:
    src, dst = [], []
    for lo, hi in _LATIN_BLOCKS:
        for cp in range(lo, hi + 1):
            ch = chr(cp)
            if ch in EXPANSIONS:
                continue
            base = "".join(c for c in unicodedata.normalize("NFD", ch)
                           if not unicodedata.combining(c))
            if base != ch and len(base) == 1:
                src.append(ch)
                dst.append(base)
    for ch, plain in PUNCTUATION.items():
        src.append(ch)
        dst.append(plain)
    # Characters listed after the replacement string runs out are deleted.
    marks = "".join(chr(cp) for cp in range(_COMBINING[0], _COMBINING[1] + 1))
    return "".join(src) + marks, "".join(dst)


TRANSLATE_FROM, TRANSLATE_TO = _build_translation()


def fold_name(col="name") -> Column:
    """Drop diacritics, spell special letters plainly, map typographic
    punctuation, then lower-case. White space is kept as it is; null stays null.
    Folding twice gives the same result as folding once.
    """
    c = F.col(col) if isinstance(col, str) else col
    out = F.translate(c, TRANSLATE_FROM, TRANSLATE_TO)
    for ch, plain in EXPANSIONS.items():
        out = F.replace(out, F.lit(ch), F.lit(plain))
    return F.lower(out)


def fold_text(text: str | None) -> str | None:
    """The same folding for a Python string (used to fold small parameters)."""
    if text is None:
        return None
    table = {ord(a): b for a, b in zip(TRANSLATE_FROM, TRANSLATE_TO)}
    table.update({ord(a): None for a in TRANSLATE_FROM[len(TRANSLATE_TO):]})
    out = text.translate(table)
    for ch, plain in EXPANSIONS.items():
        out = out.replace(ch, plain)
    return out.lower()
