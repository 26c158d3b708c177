"""An adaptive range coder for token ids, in blocks that stand alone.

Three predictions are mixed for every id.  Order 2 names the id that has most
often followed the same two ids in the block, order 1 the one that has most
often followed the same id.  Order 0 spreads the rest over all ids, by how
often the block has used each.  The shares of the three follow from how often
each was right where the two guesses were as sure as here.

A block is coded in parallel lanes: consecutive stretches of the ids, advanced
one id at a time in step, each with a range coder of its own.  All lanes share
the model, which learns anew from the ids so far whenever there are four times as many.
This suits array operations, and the decoder can repeat it exactly.  Every
block starts from an empty model and carries a checksum of its ids, so blocks
can be read alone and in any order.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

from reelhouse.functions.shipping import ship_by_value

ship_by_value(__name__)

LANES = 8192
LEAST_STEPS = 128
PAIRS = 1 << 18
# The model learns from so many of the latest ids at most.
HISTORY = 1 << 21
# Steps whose intervals are found together.
AT_ONCE = 16
MIX_BITS = 8
SURE = 8  # how finely the sureness of a guess is told apart
HEADER = "<IIIII"  # ids, vocabulary, lanes, words, CRC-32 of the ids
U32, WORD = np.uint64(32), np.uint64(0xFFFFFFFF)


def spread_bits(vocabulary: int) -> int:
    return max(8, (4 * vocabulary - 1).bit_length())


def likeliest(contexts: np.ndarray, ids: np.ndarray, size: int, id_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """For each context the id that follows most often, -1 if none has, and how sure that is (0 to SURE - 1)."""
    keys = np.sort(contexts << id_bits | ids)
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    times = np.diff(starts, append=len(keys))
    context, follower = keys[starts] >> id_bits, keys[starts] & ((1 << id_bits) - 1)
    # Sorted by how often they follow, each context's best comes last and stays.
    order = np.sort(times << 32 | np.arange(len(times))) & 0xFFFFFFFF
    best, most = np.full(size, -1, np.int32), np.zeros(size, np.int64)
    best[context[order]], most[context[order]] = follower[order], times[order]
    return best, (most * (SURE - 1) // np.maximum(np.bincount(contexts, minlength=size), 1)).astype(np.int8)


class Model:
    """What the encoder and the decoder know after the same steps; ``seen`` holds one row of ids per step."""

    def __init__(self, vocabulary: int, seen: np.ndarray, right: np.ndarray):
        now, last, before = seen[2:].reshape(-1), seen[1:-1].reshape(-1), seen[:-2].reshape(-1)
        id_bits = vocabulary.bit_length()
        self.after_pair, self.sure_pair = likeliest(self.pair(before, last), now, PAIRS, id_bits)
        self.after_id, self.sure_id = likeliest(last, now, vocabulary, id_bits)
        counts = np.bincount(now, minlength=vocabulary) if len(now) else np.ones(vocabulary, np.int64)
        self.spread_bits = spread_bits(vocabulary)
        # Every id keeps one part, the others follow the counts.
        ends = np.arange(1, vocabulary + 1) + np.cumsum(counts) * ((1 << self.spread_bits) - vocabulary) // int(counts.sum())
        self.widths = np.diff(ends, prepend=0)
        # One more entry stands for a right guess, which needs no spreading.
        self.starts = np.append(ends - self.widths, 0)
        self.id_at = np.repeat(np.arange(vocabulary, dtype=np.int32), self.widths)
        self.widths = np.append(self.widths, 1 << self.spread_bits)
        shares = 1 + right * ((1 << MIX_BITS) - 3) // right.sum(axis=1, keepdims=True)
        shares[:, 2] = (1 << MIX_BITS) - shares[:, 0] - shares[:, 1]
        self.shares = shares.reshape(-1)
        self.share_starts = (np.cumsum(shares, axis=1) - shares).reshape(-1) << self.spread_bits

    @staticmethod
    def pair(before: np.ndarray, last: np.ndarray) -> np.ndarray:
        return (before * 40503 + last * 2654435761 >> 8) & (PAIRS - 1)

    def look(self, last: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Both guesses, and the first of the three cases that tell which prediction is right."""
        pair = self.pair(before, last)
        return self.after_pair[pair], self.after_id[last], (self.sure_pair[pair] * np.int64(SURE) + self.sure_id[last]) * 3

    def mixed(self, case: np.ndarray, entry: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width in the mixed distribution."""
        share = self.shares[case]
        return self.share_starts[case] + share * self.starts[entry], share * self.widths[entry]

    def intervals(self, ids: np.ndarray, last: np.ndarray, before: np.ndarray):
        """Start and width of each id, and the case that codes it."""
        by_pair, by_id, case = self.look(last, before)
        missed = ids != by_pair
        neither = missed & (ids != by_id)
        case += missed
        case += neither
        return *self.mixed(case, np.where(neither, ids, len(self.widths) - 1)), case

    def ids_at(self, place: np.ndarray, last: np.ndarray, before: np.ndarray):
        """The ids whose intervals hold ``place``, and what ``intervals`` says of them."""
        by_pair, by_id, case = self.look(last, before)
        missed, neither = place >= self.share_starts[case + 1], place >= self.share_starts[case + 2]
        case += missed
        case += neither
        ids = self.id_at[(place - self.share_starts[case]) // self.shares[case]]
        ids = np.where(neither, ids, np.where(missed, by_id, by_pair))
        return ids, *self.mixed(case, np.where(neither, ids, len(self.widths) - 1)), case


def stretches(vocabulary: int, grid: np.ndarray):
    """The model for each stretch of steps, as (model, first step, end, counts to add the coded cases to).

    Two rows of zeros stand before the first step.
    """
    steps, most = len(grid) - 2, max(1, HISTORY // grid.shape[1])
    right, first = np.ones((SURE * SURE, 3), np.int64), 0
    while first < steps:
        end = min(steps, first + max(1, min(3 * first, most)))
        yield Model(vocabulary, grid[max(0, first - most):first + 2], right), first, end, right
        first = end


def _narrow(low: np.ndarray, span: np.ndarray) -> np.ndarray:
    """Lanes whose range has become too small; their leading word is settled, if need be by cutting the range."""
    small = np.flatnonzero(span <= WORD)
    at, width = low[small], span[small]
    open_word = (at ^ (at + width)) >> U32 != 0
    span[small] = np.where(open_word, (~at + np.uint64(1)) & WORD, width)
    return small


def encode_block(ids: np.ndarray, vocabulary: int) -> bytes:
    ids = np.ascontiguousarray(ids, "<u4")
    lanes = int(np.clip(len(ids) // LEAST_STEPS, 1, LANES))
    steps = -(-len(ids) // lanes)
    padded = np.zeros(lanes * steps, np.int64)
    padded[:len(ids)] = ids
    grid = np.concatenate([np.zeros((2, lanes), np.int64), padded.reshape(lanes, steps).T])
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    total_bits = np.uint64(MIX_BITS + spread_bits(vocabulary))
    out_lanes, out_words = [], []
    for model, first, end, right in stretches(vocabulary, grid):
        for at in range(first, end, AT_ONCE):
            rows = (grid[at + n:min(at + AT_ONCE, end) + n].reshape(-1) for n in (2, 1, 0))
            starts, widths, cases = model.intervals(*rows)
            right += np.bincount(cases, minlength=right.size).reshape(right.shape)
            for start, width in zip(starts.astype(np.uint64).reshape(-1, lanes), widths.astype(np.uint64).reshape(-1, lanes)):
                unit = span >> total_bits
                low += unit * start
                span = unit * width
                small = _narrow(low, span)
                out_lanes.append(small)
                out_words.append(low[small] >> U32)
                low[small] <<= U32
                span[small] <<= U32
    every = np.arange(lanes)
    where = np.concatenate([*out_lanes, every, every])
    words = np.concatenate([*out_words, low >> U32, low & WORD]).astype("<u4")[np.argsort(where, kind="stable")]
    sizes = np.bincount(where, minlength=lanes).astype("<u4")
    return struct.pack(HEADER, len(ids), vocabulary, lanes, len(words), zlib.crc32(ids)) + sizes.tobytes() + words.tobytes()


def decode_block(block: bytes) -> np.ndarray:
    """The block's ids; raises ValueError if they do not match their checksum."""
    n_ids, vocabulary, lanes, n_words, checksum = struct.unpack_from(HEADER, block)
    sizes = np.frombuffer(block, "<u4", lanes, struct.calcsize(HEADER)).astype(np.int64)
    words = np.frombuffer(block, "<u4", n_words, struct.calcsize(HEADER) + 4 * lanes).astype(np.uint64)
    next_word = np.cumsum(sizes) - sizes + 2
    code = (words[next_word - 2] << U32) | words[next_word - 1]
    words = np.append(words, np.uint64(0))
    grid = np.zeros((-(-n_ids // lanes) + 2, lanes), np.int64)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    total_bits = np.uint64(MIX_BITS + spread_bits(vocabulary))
    most = (np.uint64(1) << total_bits) - np.uint64(1)
    for model, first, end, right in stretches(vocabulary, grid):
        for step in range(first, end):
            unit = span >> total_bits
            place = np.minimum((code - low) // unit, most).astype(np.int64)
            grid[step + 2], start, width, cases = model.ids_at(place, grid[step + 1], grid[step])
            right += np.bincount(cases, minlength=right.size).reshape(right.shape)
            low += unit * start.astype(np.uint64)
            span = unit * width.astype(np.uint64)
            small = _narrow(low, span)
            code[small] = (code[small] << U32) | words[np.minimum(next_word[small], n_words)]
            next_word[small] += 1
            low[small] <<= U32
            span[small] <<= U32
    ids = np.ascontiguousarray(grid[2:].T).reshape(-1)[:n_ids].astype("<u4")
    if zlib.crc32(ids) != checksum:
        raise ValueError("a token block does not match its checksum")
    return ids
