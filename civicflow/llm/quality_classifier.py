"""Tell good documents from junk with trusted examples and unlabelled text.

There are positives one can trust, and the corpus, which mixes both kinds. The
network minimises the non-negative unbiased risk: the corpus counts as
negative, minus what the positives in it (their share is the class prior)
contribute, and that difference is kept from falling below zero.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm import statistics
from civicflow.llm.bpe import slices
from civicflow.llm.common import map_batches, texts_of

#: Most labelled and most unlabelled documents that training takes.
LABELLED, UNLABELLED = 20_000, 20_000


def shape(counts: np.ndarray) -> np.ndarray:
    """Features of a text from its counts (``statistics.NAMES``); all are rates, none depends on a vocabulary."""
    c = dict(zip(statistics.NAMES, counts.T.astype(np.float64)))
    n, chars = c["n_words"] + 5, c["word_chars"] + 25
    return np.column_stack([
        np.log(n), np.log(chars / n), np.log1p(10 * c["n_symbols"] / n), np.log1p(4 * c["marks"] / n),
        np.log1p(10 * c["upper"] / chars), np.log1p(20 * c["digits"] / chars), c["n_repeat_words"] / n,
        c["doubled_words"] / n, c["n_dup_lines"] / n, np.log((c["distinct_words"] + 5) / n)])


@dataclass
class Network:
    """One hidden layer over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh(np.clip((x - self.mean) / self.scale, -8, 8) @ w1 + b1) @ w2 + b2

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x), -30, 30)))


def train(positive: np.ndarray, corpus: np.ndarray, prior: float, hidden: int = 24, steps: int = 3000,
          rate: float = 0.01, seed: int = 7) -> Network:
    """Minimise the non-negative unbiased risk with the logistic loss."""
    random = np.random.default_rng(seed)
    mean, scale = corpus.mean(0), corpus.std(0) + 1e-3
    net = Network(mean, scale, [random.normal(0, 0.4, (positive.shape[1], hidden)), np.zeros(hidden),
                                random.normal(0, 0.4, hidden), np.zeros(())])
    moment, square = ([np.zeros_like(w) for w in net.layers] for _ in range(2))
    for step in range(1, steps + 1):
        p, u = (x[random.integers(0, len(x), 512)] for x in (positive, corpus))
        x = np.clip((np.concatenate((p, u)) - mean) / scale, -8, 8)
        h = np.tanh(x @ net.layers[0] + net.layers[1])
        z = np.clip(h @ net.layers[2] + net.layers[3], -30, 30)
        s = 1 / (1 + np.exp(-z))
        as_negative = np.logaddexp(0, z)
        negative = as_negative[512:].mean() - prior * as_negative[:512].mean()
        if negative >= 0:
            slope = np.r_[prior * (s[:512] - 1) - prior * s[:512], s[512:]] / 512
        else:  # the negative part overfits: step back along it alone
            slope = np.r_[prior * s[:512], -s[512:]] / 512
        back = np.outer(slope, net.layers[2]) * (1 - h * h)
        for i, g in enumerate((x.T @ back, back.sum(0), h.T @ slope, slope.sum())):
            g = g + 1e-4 * net.layers[i]
            moment[i] = 0.9 * moment[i] + 0.1 * g
            square[i] = 0.999 * square[i] + 0.001 * g * g
            net.layers[i] = net.layers[i] - rate * (1 - step / steps) * (moment[i] / (1 - 0.9 ** step)) / (
                np.sqrt(square[i] / (1 - 0.999 ** step)) + 1e-8)
    return net


def _measured(docs: DataFrame) -> DataFrame:
    def start():
        def work(batch):
            for part in slices(batch, 2048):
                yield {"label": part.column("label"),
                       "counts": np.array([statistics.measure(t) for t in texts_of(part)]).tolist()}
        return work

    return map_batches(docs.select("label", "text"), start, "label int, counts array<long>")


def fit(docs: DataFrame, labels: DataFrame) -> Network | None:
    """Train on documents and ``labels`` (``doc_id``, ``label`` 0 or 1); None without a positive.

    At most ``LABELLED`` labelled and ``UNLABELLED`` other documents are taken,
    by hash of their ids. Labels of 0 serve only to estimate the class prior.
    """
    by_hash = F.xxhash64("doc_id")
    known = docs.join(labels.where("label IS NOT NULL").orderBy(by_hash).limit(LABELLED), "doc_id")
    share = min(1.0, 1.2 * UNLABELLED / max(docs.count(), 1))
    corpus = docs.where((by_hash.bitwiseAND(0xFFFFF)) < int(share * 0x100000)).limit(UNLABELLED)
    rows = _measured(known.select("label", "text").union(corpus.select(F.lit(None).cast("int"), "text"))).toPandas()
    if not (rows["label"] == 1).any():
        return None
    x = shape(np.array(rows["counts"].tolist()))
    prior = float(rows["label"].mean())
    return train(x[rows["label"] == 1], x[rows["label"].isna()], prior)


def score(docs: DataFrame, model: Network | None) -> DataFrame:
    """All columns of ``docs`` and ``quality_score``, the probability that the text is good.

    A null text counts as empty and gets the score of an empty text. Without a
    model every text scores 0.5. An input column of that name is replaced.
    """
    docs = docs.drop("quality_score")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)

    def start():
        def work(batch):
            for part in slices(batch, 2048):
                x = shape(np.array([statistics.measure(t) for t in texts_of(part)]))
                yield dict(zip(docs_columns, part.columns)) | {
                    "quality_score": model.score(x) if model else np.full(len(x), 0.5)}
        return work

    docs_columns = docs.columns
    return map_batches(docs, start, f"{fields}, quality_score double")
