"""Text quality by the votes of similar labelled documents in a latent semantic space."""

from __future__ import annotations

import string
from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.samples import bounded_sample

#: Character classes: other bytes 0, each small letter, any capital, any digit, each punctuation mark, white space.
CLASSES = np.zeros(256, np.int64)
for _i, _c in enumerate(string.ascii_lowercase + "A0" + string.punctuation + " \n", 1):
    CLASSES[ord(_c)] = _i
CLASSES[[ord(c) for c in string.ascii_uppercase]] = CLASSES[ord("A")]
CLASSES[[ord(c) for c in string.digits]] = CLASSES[ord("0")]
SIZE = int(CLASSES.max()) + 1
TERMS = SIZE * SIZE + 1


def term_rates(text: str | None) -> np.ndarray:
    """Square roots of the rates of a whole text's terms.

    Terms are pairs of neighbouring character classes and, last, a word that
    repeats the word before it.
    """
    data = (text or "").encode("utf-8", "replace")
    kinds = CLASSES[np.frombuffer(data, np.uint8)]
    counts = np.bincount(kinds[:-1] * SIZE + kinds[1:], minlength=TERMS) / max(1, len(kinds) - 1)
    words = data.split()
    counts[-1] = sum(map(eq, words, words[1:])) / max(1, len(words) - 1)
    return np.sqrt(counts).astype(np.float32)


class Neighbours:
    """Labelled texts as unit vectors of latent semantic dimensions.

    Term rates are weighted by rarity among the labelled texts; the
    dimensions are the leading singular vectors of the result, found by
    subspace iteration.
    """

    def __init__(self, texts: list[str], labels: list[int], dimensions: int = 48, votes: int = 15):
        rates = np.stack([term_rates(t) for t in texts])
        rarity = np.log((1 + len(texts)) / (1 + (rates > 0).sum(axis=0))) + 1
        weighted = rates * rarity
        basis = np.random.default_rng(2).normal(size=(TERMS, min(dimensions, len(texts)))).astype(np.float32)
        for _ in range(6):
            basis = np.linalg.qr(weighted.T @ (weighted @ basis))[0]
        self.project = (rarity[:, None] * basis).astype(np.float32)
        self.labels, self.votes = np.array(labels, np.float32), min(votes, len(labels))
        self.vectors = self.embed(rates)

    def embed(self, rates: np.ndarray) -> np.ndarray:
        found = rates @ self.project
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)

    def score(self, texts: list[str | None], block: int = 512) -> np.ndarray:
        """The share of label 1 among the nearest labelled texts, weighted by cosine."""
        out = np.empty(len(texts))
        for i in range(0, len(texts), block):
            near = self.embed(np.stack([term_rates(t) for t in texts[i:i + block]])) @ self.vectors.T
            best = np.argpartition(-near, self.votes - 1, axis=1)[:, :self.votes]
            weight = np.maximum(np.take_along_axis(near, best, axis=1), 1e-6)
            out[i:i + block] = (weight * self.labels[best]).sum(axis=1) / weight.sum(axis=1)
        return np.clip(out, 0, 1)


def train(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "quality",
          sample: int = 4000) -> Neighbours | None:
    """Neighbours from about ``sample`` labelled documents.

    The sample is drawn from the labels, whose bounded number then selects the
    documents. Rows without a label are skipped; None if no row is left.
    """
    chosen = bounded_sample(labels.where(F.col(label).isNotNull()), id, sample).select(id, F.col(label).alias("_label"))
    rows = docs.select(id, text).join(F.broadcast(chosen), id).select(text, F.col("_label").cast("int")).collect()
    rows = sorted((r[0] or "", r[1]) for r in rows)
    return Neighbours([t for t, _ in rows], [y for _, y in rows]) if rows else None


def quality(text: Column, neighbours: Neighbours | None) -> Column:
    """A whole text's score from 0 to 1. NULL counts as empty; without labelled texts the score is 0.5."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(neighbours.score(texts.tolist()) if neighbours else 0.5, index=texts.index)

    return score.asNondeterministic()(text)
