"""Tokenized corpora as compressed files of token ids, and their reader."""

from __future__ import annotations

import string
from array import array
from collections.abc import Callable, Iterator, Sequence
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm import rangecoder

#: Ids that are coded together, unless a single document has more.
RUN = 1 << 22
#: Texts that are tokenized together.
ROWS = 2048


# What each byte of a text is: white space, a sign that stands apart from letters, a letter, or something else.
_SPACE, _SIGN, _LETTER, _OTHER = range(4)
_KINDS = np.full(256, _OTHER, np.uint8)
_KINDS[list(b" \t\n\v\f\r")] = _SPACE
_KINDS[list(b'!"#$%&()*+,-./:;=?@[]^_`{}~')] = _SIGN
_KINDS[list(string.ascii_letters.encode())] = _LETTER
# Letters from U+00C0 to U+00FF are this byte and another one.
_LATIN = 0xC3
_KINDS[_LATIN] = _LETTER
_SMALL = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_SMALL_LATIN = np.arange(256, dtype=np.uint8)
_SMALL_LATIN[0x80:0x9F] += 0x20


class _Words(dict):
    """The ids of words seen lately, as bytes: at most twice ``size`` words, none of them long."""

    def __init__(self, encode: Callable[[str], bytes], size: int = 1 << 19):
        self.encode, self.size, self.older = encode, size, {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self.encode(word)
        if len(word) <= 40:
            if len(self) >= self.size:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids


def _pieces(texts: Sequence[str], parted: bool) -> tuple[pa.Array, np.ndarray]:
    """The texts cut at white space, which is kept, and the number of pieces before each text's end.

    With ``parted``, words of Latin letters and signs are also cut between
    the two and get small letters.
    """
    # One more text, so that there is always something to cut.
    _, offsets, data = pa.array([*texts, " "], pa.large_string()).buffers()
    offsets, data = np.frombuffer(offsets, np.int64, len(texts) + 2), np.frombuffer(data, np.uint8)
    data = data[:offsets[-1]]
    kinds = _KINDS[data]
    cut = np.ones(len(data) + 1, bool)
    space = kinds == _SPACE
    np.not_equal(space[1:], space[:-1], out=cut[1:-1])
    cut[offsets] = True
    if parted:
        small, second = _SMALL[data], np.flatnonzero(data == _LATIN) + 1
        small[second] = _SMALL_LATIN[data[second]]
        # The signs for times and divided by stand among the letters.
        kinds[second] = np.where(data[second] & 0xDF == 0x97, _OTHER, _LETTER)
        words = np.flatnonzero(cut)
        plain = np.repeat(np.maximum.reduceat(kinds, words[:-1]) != _OTHER, np.diff(words))
        data = np.where(plain, small, data)
        cut[1:-1] |= (kinds[1:] != kinds[:-1]) & plain[1:]
    cuts = np.flatnonzero(cut)
    return (pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)),
            np.searchsorted(cuts, offsets[1:-1]))


@cache
def batch_tokenizer(definition: str) -> Callable[[Sequence[str]], list[np.ndarray]]:
    """A function from texts to the ids of each, for a tokenizer given as the JSON text of its file.

    Where white space only parts words, each different word of the texts is
    tokenized once, and those that a worker has seen lately are looked up.
    Where case doesn't matter either and signs are parted from letters, so are
    the letters alone, and fewer words are new.
    """
    from tokenizers import Tokenizer

    model = Tokenizer.from_str(definition)
    encode = lambda text: model.encode(text, add_special_tokens=False).ids
    if not model.pre_tokenizer or encode(" a a\na\ta\r\na\va\fa ") != encode("a") * 7:
        return lambda texts: [np.array(encode(text), np.uint32) for text in texts]
    bpe, latin = model.model, "".join(c for c in map(chr, range(0xC0, 0x250)) if c.islower())
    # The model reads bytes that are written as letters.
    written = dict(zip(latin.encode(), "".join(piece for piece, _ in model.pre_tokenizer.pre_tokenize_str(latin))))

    def whole(piece: str) -> bytes:
        return array("I", encode(piece)).tobytes()

    def letters(piece: str) -> bytes:
        """Latin small letters need no normalizing; the model can have them at once."""
        if not (piece.isalpha() and piece.islower() and max(piece) < "\u0250"):
            return whole(piece)
        if not piece.isascii():
            piece = piece.encode().decode("latin-1").translate(written)
        return array("I", [token.id for token in bpe.tokenize(piece)]).tobytes()

    def by_pieces(known: _Words, parted: bool) -> Callable[[Sequence[str]], list[np.ndarray]]:
        def tokenize(texts: Sequence[str]) -> list[np.ndarray]:
            pieces, bounds = _pieces(texts, parted)
            pieces = pieces.dictionary_encode()
            found = list(map(known.__getitem__, pieces.dictionary.to_pylist()))
            sizes, pool = np.fromiter(map(len, found), np.int64, len(found)) // 4, np.frombuffer(b"".join(found), np.uint32)
            which = pieces.indices.to_numpy()
            lengths = sizes[which]
            ends = np.concatenate([[0], np.cumsum(lengths)])
            # From a piece's place in the texts to that in the pool.
            shift = (np.cumsum(sizes) - sizes)[which] - ends[:-1]
            return np.split(pool[np.arange(ends[-1]) + np.repeat(shift, lengths)], ends[bounds])[:-1]

        return tokenize

    fast, signs = by_pieces(_Words(letters), True), bytes(np.flatnonzero(_KINDS == _SIGN).tolist()).decode()
    trials = ["Abcdefghijklm nopqrstuvwxyZ", latin, latin.upper(), f"{signs}Ab{signs}", *(f"{s}É{s}e{s}{s}" for s in signs),
              *(token.content for token in model.get_added_tokens_decoder().values())]
    same = all(found.tolist() == encode(text) for found, text in zip(fast(trials), trials))
    return fast if same else by_pieces(_Words(whole), False)


def tokenizer(definition: str) -> Callable[[str], np.ndarray]:
    """A function from one text to its ids, as :func:`batch_tokenizer` finds them."""
    return lambda text: batch_tokenizer(definition)([text])[0]


def write_tokens(docs: DataFrame, path: str, definition: str, end: int, id: str = "doc_id", text: str = "text") -> None:
    """Write the ids of all texts, each followed by ``end``, to ``path`` in ascending order of ``id``.

    Files are Parquet. A row holds a run of whole documents: its range
    partition, the ids before it there, the documents' keys and lengths, and
    their ids as :func:`rangecoder.encode` packs them. NULL texts are empty
    and NULL keys come last. Rows with equal keys are ordered by their text. An
    empty table gives files without rows. A lost task is repeated alone, and
    only whole tasks' rows are kept.
    """
    key = F.col("id").asc_nulls_last()
    ordered = (docs.select(F.col(id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
               .repartitionByRange(key, F.xxhash64("text")).sortWithinPartitions(key, F.xxhash64("text"))
               .withColumn("part", F.spark_partition_id()))

    def pack(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, before, part = batch_tokenizer(definition), 0, 0
        keys, found, waiting = [], [], 0

        def run() -> pd.DataFrame:
            ids = np.concatenate(found)
            return pd.DataFrame({"part": [part], "before": [before], "ids": [keys], "lengths": [[len(f) for f in found]],
                                 "data": [rangecoder.encode(ids)]})

        for rows in (some.iloc[i:i + ROWS] for some in parts for i in range(0, len(some), ROWS)):
            part = int(rows["part"].iloc[0])
            for key, ids in zip(rows["id"].astype(object).where(rows["id"].notna(), None), encode(rows["text"])):
                ids = np.append(ids, np.uint32(end))
                if waiting and waiting + len(ids) > RUN:
                    yield run()
                    before, waiting, keys, found = before + waiting, 0, [], []
                keys.append(key)
                found.append(ids)
                waiting += len(ids)
        if waiting:
            yield run()

    kind = docs.schema[id].dataType.simpleString()
    ordered.mapInPandas(pack, f"part int, before long, ids array<{kind}>, lengths array<long>, data binary").write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``(id, start, ids)`` for each document that :func:`write_tokens` wrote to ``path``.

    ``start`` counts the ids of all documents before it and ``ids`` are its
    own as little-endian unsigned 32-bit numbers, end id included. A damaged
    block is an error. The offsets of the range partitions, one row for each,
    are broadcast.
    """
    files = spark.read.parquet(path)
    sizes = files.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))

    def unpack(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in parts:
            for start, keys, lengths, data in zip(rows["start"], rows["ids"], rows["lengths"], rows["data"]):
                ids = rangecoder.decode(data).astype("<u4").tobytes()
                ends = np.cumsum(lengths)
                yield pd.DataFrame({"id": keys, "start": start + ends - lengths,
                                    "ids": [ids[4 * (e - n):4 * e] for e, n in zip(ends, lengths)]})

    kind = files.schema["ids"].dataType.elementType.simpleString()
    placed = files.join(F.broadcast(offsets), "part").withColumn("start", F.col("before") + F.col("offset"))
    return placed.select("start", "ids", "lengths", "data").mapInPandas(unpack, f"id {kind}, start long, ids binary")
