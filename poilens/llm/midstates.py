"""SHA-256 of runs of digests, resumed from states that were kept on the way.

A digest in hexadecimal has 64 characters, which is one block of SHA-256. A
parent that hashes its children's digests therefore stands between two blocks
before each child, and what has to be kept to go on from there are eight 32-bit
words. All functions work on many parents at once.
"""

from __future__ import annotations

import numpy as np

FAN_OUT = 16  # children of a parent
BLOCK = 64  # bytes

_PRIMES = [p for p in range(2, 312) if all(p % q for q in range(2, p))]
_START = np.array([int(p**0.5 * 2**32) % 2**32 for p in _PRIMES[:8]], dtype=np.uint32)
_ROUNDS = np.array([int(p ** (1 / 3) * 2**32) % 2**32 for p in _PRIMES], dtype=np.uint32)
_HEX = np.frombuffer(b"0123456789abcdef", dtype=np.uint8)


def _last_blocks() -> np.ndarray:
    """The padding that ends a message of 0 to `FAN_OUT` blocks."""
    out = np.zeros((FAN_OUT + 1, BLOCK), dtype=np.uint8)
    out[:, 0] = 0x80
    out[:, -8:] = (np.arange(FAN_OUT + 1) * (8 * BLOCK)).astype(">u8").view(np.uint8).reshape(-1, 8)
    return out


_ENDS = _last_blocks()


def _turn(x: np.ndarray, *bits: int) -> np.ndarray:
    """XOR of `x` rotated right by each of `bits`."""
    out = np.zeros_like(x)
    for b in bits:
        out ^= (x >> np.uint32(b)) | (x << np.uint32(32 - b))
    return out


def absorb(states: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """The states (n, 8) after one more block (n, 64) each."""
    w = list(np.ascontiguousarray(blocks).view(">u4").astype(np.uint32).T.copy())
    for i in range(16, 64):
        near, far = w[i - 2], w[i - 15]
        w.append(w[i - 16] + w[i - 7] + (_turn(far, 7, 18) ^ (far >> np.uint32(3))) + (_turn(near, 17, 19) ^ (near >> np.uint32(10))))
    a, b, c, d, e, f, g, h = states.T.copy()
    for k, word in zip(_ROUNDS, w, strict=True):
        one = h + _turn(e, 6, 11, 25) + (g ^ (e & (f ^ g))) + k + word
        two = _turn(a, 2, 13, 22) + ((a & b) | (c & (a | b)))
        a, b, c, d, e, f, g, h = one + two, a, b, c, d + one, e, f, g
    return states + np.stack([a, b, c, d, e, f, g, h], axis=1)


def as_hex(states: np.ndarray) -> np.ndarray:
    """The final states (n, 8) as hexadecimal characters (n, 64)."""
    data = states.astype(">u4").view(np.uint8).reshape(len(states), 32)
    return np.stack([_HEX[data >> 4], _HEX[data & 15]], axis=2).reshape(len(states), BLOCK)


def fold(children: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash the children (n, 16, 64) of n parents, `counts` of each: the states
    before each child (n, 16, 8) and the digests (n, 64)."""
    kept = np.zeros((len(children), FAN_OUT, 8), dtype=np.uint32)
    state = np.tile(_START, (len(children), 1))
    for slot in range(int(counts.max(initial=0))):
        on = np.flatnonzero(counts > slot)
        kept[on, slot] = state[on]
        state[on] = absorb(state[on], children[on, slot])
    return kept, as_hex(absorb(state, _ENDS[counts]))


def refold(kept: np.ndarray, children: np.ndarray, counts: np.ndarray, parent: np.ndarray, slot: np.ndarray, digests: np.ndarray) -> np.ndarray:
    """The digest of `parent` (an index) with the child at `slot` replaced, for
    each of m replacements. Hashing resumes before the replaced child, so only
    it and its right siblings are read."""
    state = kept[parent, slot]
    of = counts[parent]
    for at in range(int(of.max(initial=0))):
        on = np.flatnonzero((slot <= at) & (at < of))
        blocks = np.where((slot[on] == at)[:, None], digests[on], children[parent[on], at])
        state[on] = absorb(state[on], blocks)
    return as_hex(absorb(state, _ENDS[of]))
