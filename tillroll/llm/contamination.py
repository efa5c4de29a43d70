"""Benchmark passages inside documents, found through shared q-grams and banded alignment."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MATCH = "array<struct<item_id:long,edits:int,start:int,end:int>>"

#: A text is searched in pieces of so many characters, each continued by what a passage can span.
PIECE = 1 << 20


def squeezed(text: str | None) -> str:
    """``text`` in lower case with single spaces; passages are compared in this form."""
    return " ".join((text or "").lower().split())


def characters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def gram_codes(chars: np.ndarray, q: int) -> np.ndarray:
    """A 64-bit hash of the ``q`` characters at each position."""
    factor = np.uint64(0x9E3779B97F4A7C15)
    count = max(0, len(chars) - q + 1)
    codes = np.zeros(count, np.uint64)
    for i in range(q):
        codes = codes * factor + chars[i:i + count]
    return codes * factor


def banded_alignment(item: np.ndarray, text: np.ndarray, low: int, width: int) -> tuple[int, int]:
    """Fewest edits that turn ``item`` into a part of ``text``, and where that part ends.

    Only alignments on the ``width`` diagonals from ``low`` on count; a
    diagonal is a position in the text less one in the item.
    """
    padded = np.zeros(len(item) + width, np.int64)
    first, last = max(0, low), min(len(text), low + len(padded))
    padded[first - low:last - low] = text[first:last]
    steps = np.arange(width)
    cost = np.zeros(width, np.int64)
    for i, char in enumerate(item.tolist()):
        through = cost + (padded[i:i + width] != char)
        through[:-1] = np.minimum(through[:-1], cost[1:] + 1)
        cost = np.minimum.accumulate(through - steps) + steps
    best = int(cost.argmin())
    return int(cost[best]), low + len(item) + best


class PassageIndex:
    """The q-grams of a block of items, and the bounds that the q-gram lemma gives for each.

    An occurrence of an item of ``m`` characters with at most ``k`` edits
    shares at least ``m + 1 - q - k q`` q-grams with it, all on ``k + 1``
    neighbouring diagonals. Bands of twice that width overlap by half, so one
    band holds them all.
    """

    def __init__(self, items: list[tuple[int, str]], q: int = 8, edit_share: float = 0.1):
        self.q = q
        kept = [(i, characters(t)) for i, t in ((i, squeezed(t)) for i, t in items) if len(t) >= q]
        self.ids = [i for i, _ in kept]
        self.chars = [c for _, c in kept]
        lengths = np.array([len(c) for c in self.chars], np.int64)
        self.edits = np.minimum((lengths * edit_share).astype(np.int64), (lengths - q) // q)
        self.least = lengths + 1 - q - self.edits * q
        self.span = int(2 * lengths.max(initial=0))
        codes = [gram_codes(c, q) for c in self.chars]
        grams = np.concatenate([np.zeros(0, np.uint64), *codes])
        order = np.argsort(grams, kind="stable")
        self.item = np.repeat(np.arange(len(kept)), [len(c) for c in codes])[order]
        self.at = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(c)) for c in codes)])[order]
        self.grams, self.first, self.count = np.unique(grams[order], return_index=True, return_counts=True)
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.grams >> np.uint64(44)] = True

    def _bands(self, chars: np.ndarray) -> np.ndarray:
        """``(item, lowest diagonal)`` of each band with enough shared q-grams."""
        codes = gram_codes(chars, self.q)
        place = np.flatnonzero(self.seen[codes >> np.uint64(44)])
        gram = np.searchsorted(self.grams, codes[place])
        known = self.grams[np.minimum(gram, len(self.grams) - 1)] == codes[place]
        place, gram = place[known], gram[known]
        count = self.count[gram]
        posting = np.repeat(self.first[gram] - np.cumsum(count) + count, count) + np.arange(count.sum())
        item = self.item[posting]
        step = self.edits[item] + 1
        band = (np.repeat(place, count) - self.at[posting] + self.span) // step
        both = np.concatenate([item << 32 | band, item << 32 | (band - 1)])
        found, hits = np.unique(both, return_counts=True)
        found = found[hits >= self.least[found >> 32]]
        if len(found):
            # Repetitive texts hit one q-gram of an item again and again; it counts once.
            inside = np.isin(both, found)
            once = np.unique(np.searchsorted(found, both[inside]) << 32 | np.tile(self.at[posting], 2)[inside])
            found = found[np.bincount(once >> 32) >= self.least[found >> 32]]
        item, band = found >> 32, found & 0xFFFFFFFF
        return np.stack([item, band * (self.edits[item] + 1) - self.span], axis=1)

    def find(self, text: str | None) -> list[dict]:
        """An occurrence of each item in the whole text, the first of those with the fewest edits in its piece.

        Its place is that in the squeezed text.
        """
        chars, best = characters(squeezed(text)), {}
        for offset in range(0, len(chars) if self.ids else 0, PIECE):
            piece = chars[offset:offset + PIECE + self.span]
            for i, low in self._bands(piece).tolist():
                if i in best and best[i][0] == 0:
                    continue
                item, width = self.chars[i], 2 * (int(self.edits[i]) + 1)
                edits, end = banded_alignment(item, piece, low, width)
                if edits > self.edits[i]:
                    continue
                part = piece[:end][::-1]
                _, back = banded_alignment(item[::-1], part, -int(self.edits[i]), width)
                at = (edits, offset + max(0, len(part) - back), offset + min(end, len(piece)))
                best[i] = min(best.get(i, at), at)
        return [{"item_id": self.ids[i], "edits": e, "start": s, "end": t} for i, (e, s, t) in sorted(best.items())]


def gram_length(length: int, edit_share: float, most: int) -> int:
    """The longest q-gram, of ``most`` characters at most, that an item keeps whole under all edits it may have."""
    return min(most, length // (int(length * edit_share) + 1))


def indexes(items: list[tuple[int, str]], q: int = 8, edit_share: float = 0.1, shortest: int = 5) -> list[PassageIndex]:
    """An index for each q-gram length that the items need: ``q`` for all but the short ones."""
    by_length: dict[int, list[tuple[int, str]]] = {}
    for item, text in items:
        if (length := len(squeezed(text))) >= shortest:
            by_length.setdefault(gram_length(length, edit_share, q), []).append((item, text))
    return [PassageIndex(some, length, edit_share) for length, some in sorted(by_length.items())]


def _search(items: list[tuple[int, str]], q: int, edit_share: float, shortest: int):
    @F.pandas_udf(MATCH)
    def search(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        found = indexes(items, q, edit_share, shortest)
        for texts in parts:
            yield texts.map(lambda text: [match for index in found for match in index.find(text)], na_action=None)

    return search.asNondeterministic()


def passages(text: Column, items: DataFrame, item_id: str = "item_id", item_text: str = "text",
             q: int = 8, edit_share: float = 0.1, shortest: int = 5, block_chars: int = 4_000_000) -> Column:
    """The items that occur in ``text`` with edits to at most ``edit_share`` of their characters.

    A column of ``(item_id, edits, start, end)`` structs, one for each item
    found. Case and white space don't count. Items travel to the tasks in
    blocks of about ``block_chars`` characters, so a benchmark of any size
    passes through bounded memory. Items of fewer than ``shortest`` characters
    stand in any text by chance and name no passage. A NULL text holds none, and
    without items nothing is found.
    """
    size = items.agg(F.sum(F.length(item_text))).first()[0] or 0
    blocks = size // block_chars + 1
    found = []
    for block in range(blocks):
        chosen = items.where(F.pmod(F.xxhash64(item_id, item_text), F.lit(blocks)) == block)
        rows = [tuple(r) for r in chosen.select(F.col(item_id).cast("long"), item_text).distinct().collect()]
        found.append(_search(rows, q, edit_share, shortest)(text))
    return F.concat(*found)


def contaminated(docs: DataFrame, items: DataFrame, id: str = "doc_id", text: str = "text", **how) -> DataFrame:
    """``(id, item_id, edits, start, end)``: one row for each document and benchmark item found in it."""
    found = docs.select(id, passages(F.col(text), items, **how).alias("_found"))
    return found.select(id, F.explode("_found").alias("_found")).select(id, "_found.*")


def uncontaminated(docs: DataFrame, items: DataFrame, text: str = "text", **how) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item occurs, with all their columns."""
    return (docs.select(F.struct("*").alias("_row"), passages(F.col(text), items, **how).alias("_found"))
            .where(F.size("_found") == 0).select("_row.*"))
