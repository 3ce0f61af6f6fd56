"""Word shingles as sorted 64-bit hashes, and SuperMinHash signatures of them."""

from __future__ import annotations

import hashlib

import numpy as np

SHINGLE_WORDS = 5
_MASK = (1 << 64) - 1
#: An odd base, so that its powers can be inverted modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.frombuffer(hashlib.shake_128(b"byte values").digest(2048), np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly (an invertible mixing step)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_known: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_known.get("up", ())) < n:
        size = max(1 << 16, 1 << n.bit_length())
        _known["up"], _known["down"] = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
    return _known["up"][:n], _known["down"][:n]


def shingle_set(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words, A-Z in lower case.

    With fewer words the whole sequence is the one shingle; without words there
    is none. A running hash over the bytes gives every run by one subtraction.
    """
    joined = b" ".join((text or "").encode("utf-8", "replace").lower().split())
    if not joined:
        return np.empty(0, np.uint64)
    data = np.frombuffer(joined, np.uint8)
    up, down = _power_tables(len(data) + 1)
    running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[data] * up[:-1], dtype=np.uint64)])
    gaps = np.flatnonzero(data == 32)
    starts, ends = np.concatenate([[0], gaps + 1]), np.concatenate([gaps, [len(data)]])
    if len(starts) > words:
        starts, ends = starts[:len(starts) - words + 1], ends[words - 1:]
    else:
        starts, ends = starts[:1], ends[-1:]
    return np.unique(mix((running[ends] - running[starts]) * down[starts]))


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sets share at least ``percent`` per cent of their union; empty sets never do."""
    if not len(a) or not len(b) or 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def superminhash(sets: list[np.ndarray], size: int) -> np.ndarray:
    """SuperMinHash signatures, one row of ``size`` values per set.

    Every element walks a random permutation of the positions; its j-th step
    offers j plus a random fraction to the j-th position, and each position keeps
    its least offer. Once all positions of a set hold less than the next step
    could offer, the set's walk ends. All sets step together. Equal elements
    walk alike, so two sets agree at a position with a probability equal to
    their similarity. An empty set's row is infinite.
    """
    lengths = np.array([len(s) for s in sets], np.int64)
    best = np.full(len(sets) * size, np.inf)
    if not lengths.sum():
        return best.reshape(-1, size)
    owner = np.repeat(np.arange(len(sets)), lengths)
    state = np.concatenate(sets)
    order = np.tile(np.arange(size, dtype=np.uint16), (len(state), 1))
    for step in range(size):
        state = mix(state + np.uint64(_BASE))
        fraction = (state >> np.uint64(11)) * 2.0 ** -53
        pick = step + (mix(state) % np.uint64(size - step)).astype(np.int64)
        row = np.arange(len(state))
        position = order[row, pick]
        order[row, pick] = order[:, step]
        np.minimum.at(best, owner * size + position, step + fraction)
        going = best.reshape(-1, size).max(1)[owner] >= step + 1
        if not going.any():
            break
        if not going.all():
            owner, state, order = owner[going], state[going], order[going]
    return best.reshape(-1, size)


def band_keys(signatures: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` neighbouring signature values."""
    values = np.ascontiguousarray(signatures).view(np.uint64).reshape(len(signatures), -1, rows)
    keys = np.broadcast_to(mix(np.arange(1, values.shape[1] + 1, dtype=np.uint64)), values.shape[:2])
    for k in range(rows):
        keys = mix(keys ^ values[:, :, k]) * np.uint64(_BASE)
    return keys
