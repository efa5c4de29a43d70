"""Token ids as an adaptive range code in independent, checksummed blocks.

Three models guess each id: how frequent it is in its block so far, what mostly
followed the id before it, and what mostly followed the two ids before it. How
far each guess is trusted is learned as well. The mixed chances drive an
arithmetic coder. A block is cut into lanes of equal length, and numpy codes one
id of every lane in one step. The lanes share the block's models, which so stay
small and learn from all of them.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

#: Ids in a block, at most.
BLOCK = 1 << 22
#: Ids in a lane, at least, unless the block has fewer, and lanes in a block, at most.
STEPS, LANES = 1024, 4096

_MAGIC = b"TRC2"
_HEAD = "<4sQI"
_BLOCK_HEAD = "<IIIII"
_WORD = 31
_MASK = (1 << _WORD) - 1
_PAIRS = 1 << 18
#: What the frequencies add up to, about.
_TOTAL = 1 << 18
#: How much surer a guess gets, by how sure it was and whether it was right.
_CHANGE = np.array([0, 1] + [-1, 1] * 6 + [-1, 0], np.int32)


class _Lanes:
    """Coder and models of a block whose lanes move on together, one id of each at a time.

    ``start`` are the frequencies to begin with. ``words`` are the code to
    read, a row for each word of the lanes, or None to write.
    """

    def __init__(self, lanes: int, start: np.ndarray, words: np.ndarray | None = None, steps: int = 0):
        self.lanes, self.counts, self.steps = lanes, start, 0
        self.ids: list[np.ndarray] = []
        self.outcomes: list[np.ndarray] = []
        self.after_one = np.zeros(len(start), np.int32)
        self.after_two = np.zeros(_PAIRS, np.int32)
        # For each kind of guesses, how often none was right, the second, the first, and both.
        self.hits = np.tile(np.array([4, 1, 1, 1]), 128)
        self.reads = words is not None
        self.learn()
        self.one = self.two = np.zeros(lanes, np.int64)
        self.range = np.full(lanes, (1 << 2 * _WORD) - 1, np.int64)
        # Word w of lane b lies at w * lanes + b.
        self.words = words.ravel() if self.reads else np.zeros((steps + 3) * lanes, np.int64)
        self.at = np.arange(lanes)
        self.low = np.zeros(lanes, np.int64)
        if self.reads:
            self.low = self.words[self.at] << _WORD | self.words[self.at + lanes]
            self.at += 2 * lanes

    def learn(self) -> None:
        """Take the steps since the last call into the frequencies and into the trust in guesses."""
        if self.ids:
            self.counts = self.counts + 8 * np.bincount(np.concatenate(self.ids), minlength=len(self.counts))
            self.hits = self.hits + np.bincount(np.concatenate(self.outcomes), minlength=len(self.hits))
            self.ids, self.outcomes = [], []
        self.shares = np.maximum(1, self.counts * _TOTAL // self.counts.sum())
        ends = np.cumsum(self.shares)
        self.starts, self.total = ends - self.shares, int(ends[-1])
        if self.reads:
            self.cells = np.repeat(np.arange(len(ends), dtype=np.int32), self.shares)
        # Of 4096 parts of the range, the second guess has the first ones, then comes the first guess, then the rest.
        none, two, one, both = self.hits.reshape(-1, 4).T
        end_two = np.clip((two + both << 12) // (none + two + one + both), 4, 4032)
        end_one = end_two + np.clip((4096 - end_two) * one // (none + one), 4, 4080 - end_two)
        bounds = np.stack([0 * end_two, end_two, end_one, 0 * end_two + 4096], 1)
        self.begins, self.widths = bounds.ravel(), np.diff(bounds, append=4096).ravel()
        self.end_two, self.end_one = end_two, end_one

    def step(self, ids: np.ndarray | None = None) -> np.ndarray:
        """Write the next id of every lane, or read it; ``low`` is then the code's distance from the range's start."""
        if self.steps & (self.steps - 1 if self.steps < 32 else 31) == 0:
            self.learn()
        self.steps += 1
        after_one, after_two = self.after_one.take(self.one), self.after_two.take(self.two)
        guess_one, guess_two = after_one >> 3, after_two >> 3
        kind = (after_two & 7) << 4 | (after_one & 7) << 1 | (guess_one == guess_two)
        part = self.range >> 12
        if self.reads:
            miss_two, miss = self.low >= part * self.end_two.take(kind), self.low >= part * self.end_one.take(kind)
            ids = guess_two.astype(np.int64)
            np.copyto(ids, guess_one, where=miss_two)
        else:
            miss_two = ids != guess_two
            miss = miss_two & (ids != guess_one)
        share = (kind << 2) + miss_two + miss
        start = part * self.begins.take(share)
        self.range = part * self.widths.take(share)
        self.low = self.low - start if self.reads else self.low + start

        rest = np.flatnonzero(miss)
        part, low = self.range.take(rest) // self.total, self.low.take(rest)
        if self.reads:
            found = self.cells.take(np.minimum(low // part, self.total - 1))
            ids[rest] = found
        else:
            found = ids.take(rest)
        shift = part * self.starts.take(found)
        self.low[rest] = low - shift if self.reads else low + shift
        self.range[rest] = part * self.shares.take(found)

        short = np.flatnonzero(self.range <= _MASK)
        at, low = self.at.take(short), self.low.take(short)
        if self.reads:
            self.low[short] = low << _WORD | self.words[at]
        else:
            self.words[at] = low >> _WORD  # a carry may stand above the word
            self.low[short] = (low & _MASK) << _WORD
        self.range[short] <<= _WORD
        self.at[short] = at + self.lanes

        hit_one, hit_two = ids == guess_one, ids == guess_two
        self.outcomes.append((kind << 2) + hit_two + hit_one + hit_one)
        self.ids.append(ids)
        fresh = (ids << 3).astype(np.int32)
        self.after_one[self.one] = _followed(after_one, hit_one, fresh)
        self.after_two[self.two] = _followed(after_two, hit_two, fresh)
        self.two = (self.one * 0x9E3779B1 + ids * 0x85EBCA6B >> 12) & (_PAIRS - 1)
        self.one = ids
        return ids

    def close(self) -> tuple[np.ndarray, np.ndarray]:
        """The written words, a row for each word of the lanes, and how many of them each lane has."""
        # One word is enough: the range is wider than what the next one could add, and zeros follow.
        self.words[self.at] = self.low + _MASK >> _WORD
        words = self.words.reshape(-1, self.lanes)
        for i in range(len(words) - 1, 0, -1):
            words[i - 1] += words[i] >> _WORD
            words[i] &= _MASK
        return words, self.at // self.lanes + 1


def _followed(guess: np.ndarray, hit: np.ndarray, fresh: np.ndarray) -> np.ndarray:
    """Guesses, with how sure they are in the last three bits, after they were right or not."""
    sure = guess & 7
    after = guess + _CHANGE.take(sure << 1 | hit)
    np.copyto(after, fresh, where=(sure | hit) == 0)
    return after


def _encode_block(ids: np.ndarray) -> bytes:
    counts = np.bincount(ids)
    known = np.flatnonzero(counts)
    levels = np.frexp(counts[known])[1].astype(np.uint8) - np.uint8(1)
    number = np.zeros(len(counts), np.int64)
    number[known] = np.arange(len(known))
    lanes = min(LANES, -(-len(ids) // STEPS))
    steps = -(-len(ids) // lanes)
    padded = np.zeros(lanes * steps, np.int64)
    padded[:len(ids)] = number[ids]
    coder = _Lanes(lanes, np.left_shift(1, levels.astype(np.int64)), steps=steps)
    for column in np.ascontiguousarray(padded.reshape(lanes, steps).T):
        coder.step(column)
    words, used = coder.close()
    code = words.T[np.arange(len(words)) < used[:, None]].astype("<u4")
    return b"".join([struct.pack(_BLOCK_HEAD, len(ids), len(known), lanes, zlib.crc32(code), zlib.crc32(ids.astype("<u4"))),
                     known.astype("<u4").tobytes(), levels.tobytes(), used.astype("<u4").tobytes(), code.tobytes()])


def encode(ids: np.ndarray) -> bytes:
    """``ids`` (from 0 up to a tokenizer's last id) as bytes that :func:`decode` turns back."""
    starts = range(0, len(ids), BLOCK)
    return b"".join([struct.pack(_HEAD, _MAGIC, len(ids), len(starts)), *(_encode_block(ids[i:i + BLOCK]) for i in starts)])


def decode(data: bytes) -> np.ndarray:
    """The ids in ``data``; a block that doesn't fit its checksum is an error."""
    magic, length, blocks = struct.unpack_from(_HEAD, data)
    if magic != _MAGIC:
        raise ValueError("not a token file")
    at, out = struct.calcsize(_HEAD), [np.zeros(0, np.uint32)]

    def take(kind: str, n: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(data, kind, n, at)
        at += found.nbytes
        return found

    for block in range(blocks):
        size, distinct, lanes, packed, plain = take("<u4", 5).tolist()
        known, levels, used = take("<u4", distinct), take("u1", distinct), take("<u4", lanes)
        steps, code = -(-size // lanes), take("<u4", int(used.sum()))
        if zlib.crc32(code) != packed:
            raise ValueError(f"block {block} is damaged")
        words = np.zeros((lanes, steps + 3), np.int64)
        words[np.arange(steps + 3) < used[:, None]] = code
        coder = _Lanes(lanes, np.left_shift(1, levels.astype(np.int64)), np.ascontiguousarray(words.T))
        found = np.empty((steps, lanes), np.uint32)
        for step in range(steps):
            found[step] = known[coder.step()]
        ids = found.T.ravel()[:size]
        if zlib.crc32(ids.astype("<u4")) != plain:
            raise ValueError(f"block {block} is damaged")
        out.append(ids)
    return np.concatenate(out)
