"""Likelihood of texts under a hidden Markov model of words.

A word table grows with the corpus, so it is never sent to every task. It lies
in parts by the words' hash. Texts are kept in blocks of numbered words; each
block is given what its own words need from every part. Words are compared once,
to number them; from then on only arrays of counts travel.
"""

from __future__ import annotations

import logging
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.settings import settings
from tillroll.llm.samples import bounded_sample
from tillroll.sources.tables import work_folder

log = logging.getLogger(__name__)

#: The token after the last word of a text; no word is empty.
END = b""
#: Added to the count of every word, and to that of an unknown one.
EXTRA = 0.1
#: Words of a text that are worked on as one row of a matrix.
STRETCH = 128
#: Rows that are worked on at a time.
ROWS = 1024
#: Words of a text that is counted in one piece, words counted at a time, and steps until chances are scaled up again.
LONG, TOGETHER, SCALED = 32 * STRETCH, 1 << 19, 8
#: Tokens of a block of texts.
BLOCK = 4_000_000
#: Every pass shuffles all texts; what it shuffled is deleted when it ends, not whenever Spark's driver collects garbage.
TIDY = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def tokens(text: str | None) -> list[bytes]:
    """The words of a text with ASCII letters in lower case, split at ASCII white space, and the end."""
    return [*(text or "").encode("utf-8", "replace").lower().split(), END]


def stretches(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All word numbers in rows of ``STRETCH``, the rest of a text's last row -1; and each text's first row."""
    sizes = np.array([len(t) for t in texts])
    rows = -(-sizes // STRETCH)
    first = np.cumsum(rows) - rows
    out = np.full(int(rows.sum()) * STRETCH, -1, np.int32)
    out[np.arange(sizes.sum()) + np.repeat(first * STRETCH - np.cumsum(sizes) + sizes, sizes)] = np.concatenate(texts)
    return out.reshape(-1, STRETCH), first


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers of 32 bits, compressed with like bytes side by side."""
    # Words hardly ever recur in the same order, so looking for repeats would only take time.
    coder = zlib.compressobj(1, strategy=zlib.Z_HUFFMAN_ONLY)
    return coder.compress(numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()) + coder.flush()


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), np.uint8).reshape(4, -1).T.copy().view("<i4").ravel()


def numbering() -> defaultdict[bytes, int]:
    """A dictionary that numbers words in the order in which they are looked up first."""
    index: defaultdict[bytes, int] = defaultdict()
    index.default_factory = index.__len__
    return index


class Chain:
    """Hidden states: the distribution before a text, and the moves from one word's state to the next's."""

    def __init__(self, start: np.ndarray, moves: np.ndarray):
        self.start, self.moves = start, moves

    def steps(self, rows: np.ndarray, chances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The product of each row's steps as a matrix, up to a factor, and the factor's logarithm.

        The end of a short row counts as words that are certain in every state; they change no result.
        """
        states = len(self.start)
        products, scales = np.empty((len(rows), states, states)), np.zeros(len(rows))
        for at in range(0, len(rows), ROWS):
            seen = by_place(rows[at:at + ROWS], chances)
            now = np.repeat(np.eye(states)[:, :, None], seen.shape[2], axis=2)
            for t, chance in enumerate(seen):
                now = (self.moves.T @ now.reshape(states, -1)).reshape(now.shape) * chance[:, None]
                if t % 8 == 7 or t == len(seen) - 1:
                    size = now.max(axis=(0, 1))
                    now /= size
                    scales[at:at + ROWS] += np.log10(size)
            products[at:at + ROWS] = now.transpose(2, 1, 0)
        return products, scales

    def through(self, first: np.ndarray, products: np.ndarray, scales: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The states before each row, run through text by text, and the log-likelihood of each text."""
        last = np.append(first[1:], len(products))
        state, total = np.tile(self.start, (len(first), 1)), np.zeros(len(first))
        before = np.empty((len(products), len(self.start)))
        for turn in range(int((last - first).max(initial=0))):
            on = np.flatnonzero(first + turn < last)
            before[first[on] + turn] = state[on]
            now = np.einsum("ns,nst->nt", state[on], products[first[on] + turn])
            size = now.sum(axis=1)
            state[on] = now / size[:, None]
            total[on] += np.log10(size) + scales[first[on] + turn]
        return before, total

    def expected(self, texts: list[np.ndarray], chances: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
        """Baum-Welch counts over whole texts, and the texts' log-likelihood.

        Counted are the states per word, the moves, and the states before a text.
        ``chances`` has each word's chance in each state, up to a factor of the word's own.
        """
        states = len(self.start)
        of_words, of_moves = np.zeros((states, len(chances))), np.zeros((states, states))
        short, long = [t for t in texts if 0 < len(t) <= LONG], [t for t in texts if len(t) > LONG]
        opened, total = self.count(short, np.tile(self.start, (len(short), 1)), np.ones((len(short), states)), chances,
                                   of_words, of_moves)
        of_starts = opened.sum(axis=0)
        if long:
            rows, first = stretches(long)
            products, scales = self.steps(rows, chances)
            before, found = self.through(first, products, scales)
            total += found.sum()
            last = np.append(first[1:], len(rows))
            after = np.ones_like(before)
            for turn in range(int((last - first).max()) - 1, 0, -1):
                on = first[first + turn < last] + turn
                now = np.einsum("nst,nt->ns", products[on], after[on])
                after[on - 1] = now / now.sum(axis=1, keepdims=True)
            opened, _ = self.count([r[r >= 0] for r in rows], before, after, chances, of_words, of_moves)
            of_starts += opened[first].sum(axis=0)
        return of_words.T, of_moves, of_starts, float(total)

    def count(self, pieces: list[np.ndarray], before: np.ndarray, after: np.ndarray, chances: np.ndarray,
              of_words: np.ndarray, of_moves: np.ndarray) -> tuple[np.ndarray, float]:
        """Add the counts of ``pieces``, given the states before each and the chances of what comes after it.

        Pieces of like length move on together. Gives the expected states before
        each piece and the log-likelihood of all pieces.
        """
        opened = np.zeros_like(before)
        if not pieces:
            return opened, 0.0
        sizes, words = np.array([len(p) for p in pieces]), np.concatenate(pieces)
        order = np.argsort(-sizes, kind="stable")
        places, sizes = (np.cumsum(sizes) - sizes)[order], sizes[order]
        top = chances.max(axis=1)
        chances = chances / top[:, None]
        total = np.log10(top) @ np.bincount(words, minlength=len(top))
        ends, back_moves, ones = np.cumsum(sizes), np.ascontiguousarray(self.moves.T), np.ones_like(self.moves)
        room = np.empty((3, min(len(words), TOGETHER + int(sizes[0])), len(self.start)))
        at = 0
        while at < len(sizes):
            to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + TOGETHER, "right")))
            place, own = places[at:to], sizes[at:to]
            on = len(own) - np.searchsorted(own[::-1], np.arange(own[0]), "right")
            cuts = np.append(0, np.cumsum(on)).tolist()
            steps = [slice(*x) for x in zip(cuts, cuts[1:])]
            part = np.empty(cuts[-1], np.int64)
            for t, step in enumerate(steps):
                part[step] = words[place[:on[t]] + t]
            ahead, reached, seen = room[:, :len(part)]
            chances.take(part, axis=0, out=seen, mode="clip")
            ahead[steps[0]] = before[order[at:to]]
            last, scales = np.empty((len(own), len(self.start))), []
            for t, step in enumerate(steps):
                now = np.dot(ahead[step], self.moves, out=reached[step])
                now *= seen[step]
                if t % SCALED == SCALED - 1:
                    scales.append(now @ ones)
                    now /= scales[-1]
                    total += np.log10(scales[-1][:, 0]).sum()
                left = on[t + 1] if t + 1 < len(on) else 0
                last[left:len(now)] = now[left:]
                if left:
                    ahead[steps[t + 1]] = now[:left]
            total += np.log10(last.sum(axis=1)).sum()
            back = after[order[at:to]]
            back /= (last * back).sum(axis=1, keepdims=True)
            for t in range(len(steps) - 1, -1, -1):
                now, step = back[:on[t]], steps[t]
                reached[step] *= now
                if t % SCALED == SCALED - 1:
                    now /= scales[t // SCALED]
                seen[step] *= now
                np.dot(seen[step], back_moves, out=now)
            opened[order[at:to]] = ahead[steps[0]] * back
            of_moves += self.moves * (ahead.T @ seen)
            for s in range(len(of_words)):
                of_words[s] += np.bincount(part, reached[:, s], len(chances))
            at = to
        return opened, float(total)

    def log10(self, texts: list[np.ndarray], chances: np.ndarray) -> np.ndarray:
        """The exact log-likelihood of each text by the scaled forward recursion."""
        rows, first = stretches(texts)
        return self.through(first, *self.steps(rows, chances))[1]


def by_place(rows: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """The chances of the words of ``rows`` by place, state and row; 1 where a row has ended."""
    found = chances[rows.T]
    found[rows.T < 0] = 1
    return np.ascontiguousarray(found.transpose(0, 2, 1), np.float64)


def smoothed(counts: np.ndarray, sums: np.ndarray, words: int) -> np.ndarray:
    """Each word's chance in each state, given its counts there, the states' sums and the number of known words.

    An unknown word is as likely in every state as in the whole corpus.
    """
    share = np.maximum(sums / sums.sum(), 1e-9) if sums.sum() else np.full(len(sums), 1 / len(sums))
    return (counts + EXTRA * share) / (sums + EXTRA * (words + 1) * share)


class FirstModel:
    """A model fitted to a bounded number of stretches; it tells the states of the words it knows apart."""

    def __init__(self, texts: list[list[bytes]], states: int, turns: int = 15):
        draw = np.random.default_rng(4)
        self.words = numbering()
        coded = [np.fromiter(map(self.words.__getitem__, t), np.int32, len(t)) for t in texts]
        self.words.default_factory = None
        self.chain = Chain(np.full(states, 1 / states), np.full((states, states), 0.1 / states) + 0.9 * np.eye(states))
        self.weights = draw.uniform(0.5, 1.5, (len(self.words), states))
        for _ in range(turns if texts else 0):
            counts, moves, starts, _ = self.chain.expected(coded, self.weights)
            self.chain = normal(starts, moves)
            self.weights = smoothed(counts, counts.sum(axis=0), len(self.words))

    def weigh(self, words: list[bytes]) -> np.ndarray:
        """The chances of ``words`` in each state; unknown words tell nothing about it."""
        at = np.fromiter((self.words.get(w, -1) for w in words), np.int64, len(words))
        return np.concatenate([self.weights, np.ones((1, len(self.chain.start)))])[at]


def normal(starts: np.ndarray, moves: np.ndarray) -> Chain:
    return Chain((starts + 1) / (starts + 1).sum(), (moves + 1) / (moves + 1).sum(axis=1, keepdims=True))


def first_model(docs: DataFrame, id: str, text: str, states: int, sample: int) -> FirstModel:
    def draw(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for value in part["text"]:
                words = tokens(value)
                places = np.random.default_rng(len(words)).integers(0, max(1, len(words) - STRETCH + 1), 2)
                yield pd.DataFrame({"words": [b" ".join(words[p:p + STRETCH]) for p in set(places.tolist())]})

    rows = bounded_sample(docs, id, sample).select(F.col(text).alias("text")).mapInPandas(draw, "words binary").collect()
    return FirstModel([bytes(r.words).split() for r in sorted(rows)], states)


def scored(docs: DataFrame, learn: Column, id: str = "doc_id", text: str = "text", states: int = 4,
           sample: int = 2000, least_gain: float = 0.001) -> DataFrame:
    """The likelihood of every text under a model learned from the rows where ``learn`` holds.

    A model of about ``sample`` texts is the start. Baum-Welch passes over all
    texts to learn from then count every word in every state, and the summed
    counts make the next model, until a pass raises the log10 likelihood by less
    than ``least_gain`` per token. Gives one row per document: the id, ``learned``,
    ``n_tokens`` (words and the end), ``n_known`` (those that occur in the
    learned texts), ``train_tokens``, ``base_score`` (log10 probability by the
    words' frequencies alone) and ``score`` (by the model). A NULL text is
    empty and has one token. With nothing to learn from, all scores are 0.
    """
    spark, learn, kind = docs.sparkSession, F.coalesce(learn, F.lit(False)), docs.schema[id].dataType
    model = first_model(docs.where(learn), id, text, states, sample)
    source = docs.select(F.col(id).cast("string").alias("id"), learn.alias("learned"), F.col(text).alias("text"))
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), source.rdd.getNumPartitions())
    folder = work_folder(spark, "word-counts")

    def blocks(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, held, size, index = TaskContext.get().partitionId() << 32, [], 0, numbering()

        def closed() -> pd.DataFrame:
            words, out = list(index), []
            part = np.fromiter((zlib.crc32(w) % parts for w in words), np.int32, len(words))
            for learned in (True, False):
                if some := [h for h in held if h[1] == learned]:
                    out.append({"block": number, "learned": learned, "ids": [h[0] for h in some], "lengths": [len(h[2]) for h in some],
                                "codes": packed(np.concatenate([h[2] for h in some])), "parts": packed(part)})
            known = [codes for _, learned, codes in held if learned]
            here = np.bincount(np.concatenate(known), minlength=len(words)) if known else np.zeros(len(words), np.int64)
            found, moves, starts, _ = model.chain.expected(known, model.weigh(words))
            # The first model knows only some words, so its likelihood can't be compared with that of later ones.
            for own, row in by_part(number, part, found, [*starts, *moves.ravel(), -np.inf]):
                out.append(row | {"here": packed(here[own]), "words": zlib.compress(b"\n".join([words[i] for i in own]), 1)})
            return table(out, BLOCKS)

        for some in rows:
            for key, learned, value in zip(some["id"], some["learned"], some["text"]):
                words = tokens(value)
                held.append((key, bool(learned), np.fromiter(map(index.__getitem__, words), np.int32, len(words))))
                size += len(words)
                if size >= BLOCK:
                    yield closed()
                    number, held, size, index = number + 1, [], 0, numbering()
        if held:
            yield closed()

    def numbered(rows: pd.DataFrame) -> pd.DataFrame:
        """The words of one part by number: a row for each block, and one with the words' counts and first sums."""
        index, places = numbering(), {}
        for block, words in zip(rows["block"], rows["words"]):
            words = zlib.decompress(words).split(b"\n")
            places[block] = np.fromiter(map(index.__getitem__, words), np.int32, len(words))
        counts, part = np.zeros(len(index), np.int64), int(rows["part"].iloc[0])
        for block, here in zip(rows["block"], rows["here"]):
            counts[places[block]] += unpacked(here)
        out = [{"part": part, "block": block, "numbers": packed(place)} for block, place in places.items()]
        return table([*out, {"part": part, "counts": counts.tobytes()} | summed(counts, places, rows)], NUMBERS)

    def summed(counts: np.ndarray, places: dict[int, np.ndarray], rows: pd.DataFrame) -> dict:
        """A part's words in each state over all blocks, and what is to be added up over all parts."""
        sums, added = np.zeros((len(counts), states)), np.zeros(states * (states + 1) + 1)
        for block, found, more in zip(rows["block"], rows["sums"], rows["added"]):
            sums[places[block]] += floats(found, states)
            if more is not None:
                added += more
        return {"sums": sums.astype("<f4").tobytes(), "added": [*sums.sum(axis=0), *added, np.count_nonzero(counts), counts.sum()]}

    def spread(found: pd.DataFrame, numbers: pd.DataFrame) -> pd.DataFrame:
        """What each block needs to know of one part's words."""
        sums, counts, places = floats(found["sums"].iloc[0], states), *placed(numbers)
        return table([{"block": block, "part": found["part"].iloc[0], "sums": sums[place].tobytes(), "counts": counts[place].tobytes() if last else None}
                      for block, place in places.items()], GIVEN)

    def count(texts: pd.DataFrame, given: pd.DataFrame) -> pd.DataFrame:
        out = []
        for row in texts.itertuples():
            part = unpacked(row.parts)
            chances = smoothed(joined(part, given, "sums", "<f4").reshape(-1, states), per_state, distinct)
            found, moves, starts, total = chain.expected(cut(row), chances)
            out += [r for _, r in by_part(row.block_, part, found, [*starts, *moves.ravel(), total])]
        return table(out, COUNTED)

    def add(found: pd.DataFrame, numbers: pd.DataFrame) -> pd.DataFrame:
        return table([{"part": numbers["part_"].iloc[0]} | summed(*placed(numbers), found)], SUMS)

    def score(texts: pd.DataFrame, given: pd.DataFrame) -> pd.DataFrame:
        out = []
        for row in texts.itertuples():
            part, codes = unpacked(row.parts), cut(row)
            chances = smoothed(joined(part, given, "sums", "<f4").reshape(-1, states), per_state, distinct)
            count = joined(part, given, "counts", "<i8")
            base = np.log10((count + EXTRA) / (learned_tokens + EXTRA * (distinct + 1)))
            out.append(pd.DataFrame({
                "id": row.ids, "learned": row.learned, "n_tokens": row.lengths, "n_known": [int((count[c] > 0).sum()) for c in codes],
                "train_tokens": learned_tokens, "base_score": [base[c].sum() for c in codes], "score": chain.log10(codes, chances)}))
        return pd.concat(out)

    with settings(spark, TIDY):
        source.mapInPandas(blocks, BLOCKS).write.parquet(f"{folder}/0")
        kept = spark.read.parquet(f"{folder}/0")
        words = kept.where("words is not null").select("block", "part", "words", "here", "sums", "added")
        kept.where("codes is not null").select("block", "learned", "ids", "lengths", "codes", "parts").unionByName(
            words.groupBy("part").applyInPandas(numbered, NUMBERS), allowMissingColumns=True).write.parquet(f"{folder}/texts")
    kept = spark.read.parquet(f"{folder}/texts")
    texts = kept.where("codes is not null").select(F.col("block").alias("block_"), "learned", "ids", "lengths", "codes", "parts")
    numbers = kept.where("numbers is not null or counts is not null").select(F.col("part").alias("part_"), F.col("block").alias("block_"), "numbers", "counts")
    found, before, turn, last = kept.where("sums is not null").select("part", "sums", "added"), -np.inf, 0, False
    while not last:
        # A pass reads the sums of the one before it and replaces those of the one before that.
        place, turn = f"{folder}/{turn % 2}", turn + 1
        with settings(spark, TIDY):
            found.write.mode("overwrite").parquet(place)
        found = spark.read.parquet(place)
        added = found.agg(*[F.coalesce(F.sum(F.col("added")[i]), F.lit(0.0)) for i in range(states * (states + 2) + 3)]).first()
        per_state, starts, moves = np.split(np.array(added[:-3]), [states, 2 * states])
        likelihood, distinct, learned_tokens = added[-3], int(added[-2]), int(added[-1])
        chain = normal(starts, moves.reshape(states, states))
        if np.isfinite(likelihood):
            log.info("log10 likelihood per token: %.5f", likelihood / max(1, learned_tokens))
        last = not learned_tokens or likelihood - before < least_gain * learned_tokens
        before = likelihood
        given = found.groupBy("part").cogroup(numbers.groupBy("part_")).applyInPandas(spread, GIVEN).groupBy("block")
        if not last:
            counted = texts.where("learned").groupBy("block_").cogroup(given).applyInPandas(count, COUNTED)
            found = counted.groupBy("part").cogroup(numbers.groupBy("part_")).applyInPandas(add, SUMS)
    return texts.groupBy("block_").cogroup(given).applyInPandas(
        score, "id string, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    ).withColumn("id", F.col("id").cast(kind)).withColumnRenamed("id", id)


#: What the steps hand on: sums of a part's words in each state, the same for one block, and what a block is given.
SUMS = "part int, sums binary, added array<double>"
COUNTED = f"block long, {SUMS}"
GIVEN = "block long, part int, sums binary, counts binary"
#: Texts of a block as numbered words with each word's part, and lists of a block's words in one part.
BLOCKS = f"learned boolean, ids array<string>, lengths array<int>, codes binary, parts binary, words binary, here binary, {COUNTED}"
#: A part's words of a block by number, or all its words' counts.
NUMBERS = f"numbers binary, counts binary, {COUNTED}"


def table(rows: list[dict], schema: str) -> pd.DataFrame:
    """``rows`` with all columns of ``schema``; what a row lacks is NULL."""
    names = [c.split()[0] for c in schema.split(", ")]
    return pd.DataFrame({n: pd.Series([r.get(n) for r in rows], dtype=object) for n in names})


def floats(data: bytes, states: int) -> np.ndarray:
    return np.frombuffer(data, "<f4").reshape(-1, states)


def by_part(block: int, part: np.ndarray, found: np.ndarray, added: list[float]) -> Iterator[tuple[np.ndarray, dict]]:
    """The words of each part and a row with their counts in each state; the first row also has ``added``."""
    order = np.argsort(part, kind="stable")
    cuts = np.flatnonzero(np.diff(part[order], prepend=-1, append=-1))
    for start, end in zip(cuts, cuts[1:]):
        own = order[start:end]
        yield own, {"block": block, "part": int(part[own[0]]), "sums": found[own].astype("<f4").tobytes(), "added": None if start else added}


def joined(part: np.ndarray, given: pd.DataFrame, column: str, kind: str) -> np.ndarray:
    """What all parts give to a block, in the order of its words."""
    values = np.frombuffer(b"".join(given.sort_values("part")[column]), kind).reshape(len(part), -1)
    out = np.empty_like(values)
    out[np.argsort(part, kind="stable")] = values
    return out.squeeze(axis=1) if out.shape[1] == 1 else out


def placed(numbers: pd.DataFrame) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """The counts of a part's words, and the numbers of those in each block."""
    has = numbers["numbers"].notna()
    places = {int(b): unpacked(n) for b, n in zip(numbers["block_"][has], numbers["numbers"][has])}
    return np.frombuffer(numbers["counts"][~has].iloc[0], "<i8"), places


def cut(texts: tuple) -> list[np.ndarray]:
    return np.split(unpacked(texts.codes), np.cumsum(texts.lengths)[:-1])
