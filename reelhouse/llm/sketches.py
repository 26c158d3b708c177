"""Sets of word shingles, and sketches that agree more often the more similar two sets are.

A sketch has SIZE coordinates.  Round by round, every member of a set is
hashed to one coordinate and competes there with a hashed value; a coordinate
belongs to the earliest round that reached it, and within it to the smallest
value.  A large set fills its sketch in a round or two.  From round SIZE on,
round SIZE + n sends every member to coordinate n, so that the smallest set
fills its sketch as well.  Two sets agree in a coordinate with a probability
equal to their similarity, and the share of agreeing coordinates is at least
as concentrated around it as with independent coordinates.
"""

from __future__ import annotations

import numpy as np
import xxhash

from reelhouse.functions.shipping import ship_by_value

ship_by_value(__name__)

SIZE = 120
EMPTY = np.uint64(2**64 - 1)
COLUMNS = 32_768


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's runs of ``words`` words; a shorter text is one run."""
    parts = (text or "").encode().lower().split()  # bytes: only A-Z and ASCII white space count
    span = min(words, len(parts))
    if not span:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, parts), np.uint64, len(parts))
    runs = np.full(len(parts) - span + 1, span, np.uint64)
    for n in range(span):
        runs = mixed(runs ^ hashes[n:n + len(runs)])
    return np.unique(runs)


def sketch(members: np.ndarray, size: int = SIZE) -> np.ndarray:
    """The 16-bit coordinates of a set that is not empty."""
    best = np.full(size, EMPTY)
    step = max(1, 4 * size // len(members))
    for first in range(0, 2 * size, step):
        rounds = np.arange(first, min(first + step, 2 * size), dtype=np.uint64)[:, None]
        hashed = mixed(members[None, :] ^ mixed(rounds + np.uint64(1)))
        places = np.where(rounds < size, hashed % np.uint64(size), rounds - np.uint64(size))
        np.minimum.at(best, places.ravel().astype(np.int64), (rounds << np.uint64(48) | hashed >> np.uint64(16)).ravel())
        if (best != EMPTY).all():
            break
    return best.astype(np.uint16)


def shared_members(sets: list[np.ndarray]) -> np.ndarray:
    """How many members each two sets have in common, exactly.

    Members are numbered and laid out as rows of zeros and ones, a slice of
    the numbers at a time, whose product counts the common ones.
    """
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, numbers, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    often = np.flatnonzero(times > 1)
    renumbered = np.full(len(values), -1)
    renumbered[often] = np.arange(len(often))
    numbers = renumbered[numbers]
    order = np.argsort(numbers, kind="stable")
    numbers, owners = numbers[order], owners[order]
    counts = np.zeros((len(sets), len(sets)), np.int64)
    for first in range(0, len(often), COLUMNS):
        start, end = np.searchsorted(numbers, [first, first + COLUMNS])
        held = np.zeros((len(sets), min(COLUMNS, len(often) - first)), np.float32)
        held[owners[start:end], numbers[start:end] - first] = 1
        counts += (held @ held.T).astype(np.int64)
    np.fill_diagonal(counts, [len(s) for s in sets])
    return counts
