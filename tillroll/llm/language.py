"""Language identification with a convolutional network over bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.samples import sample_of_each

UNDETERMINED = "und"
WIDTHS = (2, 3, 4)


def text_windows(text: str, length: int) -> np.ndarray:
    """The whole text's lower-case UTF-8 bytes in rows of ``length``.

    The last row of a longer text ends with the text and overlaps the row
    before it; a shorter text is one row filled up with zeros.
    """
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
    if len(data) < length:
        return np.pad(data, (0, length - len(data)))[None]
    full = data[:len(data) // length * length].reshape(-1, length)
    return full if len(data) % length == 0 else np.concatenate([full, data[None, -length:]])


class ByteNetwork:
    """Filters of two, three and four bytes, the maximum of each over a window, and a softmax.

    Bytes enter as one-hot vectors, so a filter is one weight per byte value
    and position and applying it is a sum of table entries.
    """

    def __init__(self, labels: list[str], filters: int = 8, length: int = 256, seed: int = 3):
        draw = np.random.default_rng(seed)
        self.labels, self.length, self.filters = labels, length, filters
        self.weights = {f"f{w}": draw.normal(0, 0.1, (w, 256, filters)).astype(np.float32) for w in WIDTHS}
        self.weights |= {"bias": np.zeros(len(WIDTHS) * filters, np.float32),
                         "out": draw.normal(0, 0.1, (len(WIDTHS) * filters, len(labels))).astype(np.float32),
                         "out_bias": np.zeros(len(labels), np.float32)}

    def _gradients(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        w, n = self.weights, len(x)
        places = self.length - max(WIDTHS) + 1
        pooled, peaks = [], []
        for width in WIDTHS:
            sums = sum(w[f"f{width}"][k][x[:, k:k + places]] for k in range(width))
            peak = sums.argmax(axis=1)
            peaks.append(peak)
            pooled.append(np.take_along_axis(sums, peak[:, None], axis=1)[:, 0])
        hidden = np.maximum(np.concatenate(pooled, axis=1) + w["bias"], 0)
        wrong = softmax(hidden @ w["out"] + w["out_bias"])
        wrong[np.arange(n), y] -= 1
        wrong /= n
        back = (wrong @ w["out"].T) * (hidden > 0)
        found = {"out": hidden.T @ wrong, "out_bias": wrong.sum(axis=0), "bias": back.sum(axis=0)}
        for i, (width, peak) in enumerate(zip(WIDTHS, peaks)):
            part = back[:, i * self.filters:(i + 1) * self.filters]
            found[f"f{width}"] = grad = np.zeros_like(w[f"f{width}"])
            for k in range(width):
                np.add.at(grad[k], (np.take_along_axis(x, peak + k, axis=1), np.arange(self.filters)), part)
        return found

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = 600, batch: int = 128, rate: float = 0.01,
            seed: int = 5) -> ByteNetwork:
        """Adam on batches in which every label is equally frequent."""
        draw = np.random.default_rng(seed)
        chance = 1 / np.bincount(y, minlength=len(self.labels))[y]
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            chosen = draw.choice(len(x), batch, p=chance / chance.sum())
            for k, g in self._gradients(x[chosen], y[chosen]).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                self.weights[k] -= (rate * mean[k] / (1 - 0.9 ** step)
                                    / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8))
        return self

    def scorer(self):
        """A function from windows to log-probabilities that looks up two bytes at a time."""
        f2, f3, f4 = (self.weights[f"f{w}"] for w in WIDTHS)
        pairs = lambda a, b: (a[:, None] + b[None]).reshape(65536, -1)
        head = np.concatenate([pairs(f[0], f[1]) for f in (f2, f3, f4)], axis=1)
        tail = np.concatenate([pairs(f3[2], np.zeros_like(f3[2])), pairs(f4[2], f4[3])], axis=1)
        w, n = self.weights, self.filters

        def score(x: np.ndarray) -> np.ndarray:
            pooled = np.empty((len(x), len(WIDTHS) * n), np.float32)
            for i in range(0, len(x), 128):
                pair = x[i:i + 128, :-1].astype(np.uint16) << 8 | x[i:i + 128, 1:]
                sums = head[pair[:, :-2]]
                sums[:, :, n:] += tail[pair[:, 2:]]
                pooled[i:i + 128] = sums.max(axis=1)
            return np.log(softmax(np.maximum(pooled + w["bias"], 0) @ w["out"] + w["out_bias"]) + 1e-12)

        return score


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(labelled: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang",
          sample: int = 4000, windows: int = 4, length: int = 256) -> ByteNetwork | None:
    """A network fitted to about ``sample`` labelled texts, up to ``windows`` windows from each.

    Every label has texts in the sample, however rare it is.
    One window of each text is cut short, so that short texts are known too.
    Rows without a text or label are skipped; without any others there is no
    network.
    """
    usable = labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    rows = sample_of_each(usable, id, lang, sample).select(F.col(lang).alias("lang"), F.col(text).alias("text")).collect()
    if not rows:
        return None
    labels, draw, x, y = sorted({r.lang for r in rows}), np.random.default_rng(1), [], []
    for r in sorted(rows):
        cut = text_windows(r.text, length)
        cut = cut[draw.permutation(len(cut))[:windows]].copy()
        cut[0, draw.integers(8, length + 1):] = 0
        x.append(cut)
        y += [labels.index(r.lang)] * len(cut)
    return ByteNetwork(labels, length=length).fit(np.concatenate(x), np.array(y))


def language(text: Column, network: ByteNetwork | None) -> Column:
    """``(lang, score)`` of a whole text: the label with the highest mean log-probability over all its windows.

    ``score`` is that label's probability. A text that is NULL or has no
    letter is ``und`` with score 0.
    """
    @F.pandas_udf("lang string, score double")
    def predict(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        score = network.scorer() if network else None
        for texts in parts:
            out = [(UNDETERMINED, 0.0)] * len(texts)
            for i, text in enumerate(texts):
                if network and text and any(map(str.isalpha, text)):
                    chance = softmax(score(text_windows(text, network.length)).mean(axis=0, keepdims=True))[0]
                    out[i] = network.labels[chance.argmax()], float(min(1.0, chance.max()))
            yield pd.DataFrame(out, columns=["lang", "score"])

    return predict.asNondeterministic()(text)


def in_known_language(docs: DataFrame, network: ByteNetwork | None, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text can be in one of the network's languages, with all their columns.

    Only texts that are NULL or have no letter go: the network gives every
    other text the nearest of its languages. Without a network, all texts with
    a letter stay.
    """
    if network is None:
        return docs.where(F.col(text).rlike(r"\p{L}"))
    return (docs.select(F.struct("*").alias("_row"), language(F.col(text), network).alias("_found"))
            .where(F.col("_found.lang") != UNDETERMINED).select("_row.*"))
