"""Score documents by how well each word follows from the words on both sides.

A window network sees two words before and two after a hidden word and predicts
the hidden word's class in two steps: one of eight branches, then one of the
branch's eight classes. A class holds words that keep like company in all
documents; how probable a word is in its class comes from its count. A
document's score is the mean logarithm over all its words. The network starts
from a bounded sample; then every partition of the corpus trains a copy on all
words of its documents, and the copies are averaged: a word's vector over the
partitions that have the word.

An empty table gives no rows. Equal texts get equal scores, also under one id.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.bpe import slices
from civicflow.llm.common import map_batches, texts_of
from civicflow.session import cut_lineage

#: Occurrences from which a word is known by name; all rarer ones share one probability.
LEAST_COUNT = 5
WIDTH, HIDDEN = 8, 32
#: Kinds of company that words are split by, twice: the first splits lead to a branch, the others to a class.
COMPANY = ["before", "after", "around"]
BRANCHES = 2 ** len(COMPANY)
SIDES = (-2, -1, 1, 2)
#: Documents for the starting network, and the distance between the words of them that it learns to predict.
SAMPLE, STRIDE = 2_000, 4
#: Examples that the starting network sees at least; a small sample is gone through more often.
LEAST_EXAMPLES = 400_000


def word_hashes(text: str) -> np.ndarray:
    """Hashes of the text's words, A-Z as a-z, separated by ASCII white space."""
    words = text.encode().lower().split()
    return np.fromiter(map(hash, words), np.int64, len(words))


def word_counts(docs: DataFrame) -> DataFrame:
    """How often every word of the corpus occurs, by hash, and in which company.

    The company of a word is three sums over its occurrences: each takes one
    bit of the hash of the word before, after or both as 1 or -1, and no word as 0.
    Words that stand next to the same words have like sums for their number.
    """
    def start():
        def work(batch):
            texts = [word_hashes(t) for t in texts_of(batch)]
            hashes, ends = np.concatenate(texts), np.cumsum([len(t) for t in texts])
            words, at, n = np.unique(hashes, return_inverse=True, return_counts=True)
            columns = {"word": words, "n": n}
            inner = np.ones(len(hashes) + 1, bool)
            inner[np.r_[0, ends]] = False
            signs = [((hashes >> bit) & 1) * 2 - 1 for bit in (20, 21, 22, 23)]
            before, other_before = (np.r_[0, s[:-1]][:len(at)] * inner[:-1] for s in signs[:2])
            after, other_after = (np.r_[s[1:], 0][:len(at)] * inner[1:] for s in signs[2:])
            for name, near in zip(COMPANY, (before, after, other_before + other_after)):
                columns[name] = np.bincount(at, near, len(words)).astype(np.int64)
            yield columns
        return work

    sums = ["n", *COMPANY]
    return map_batches(docs.select("text"), start, "word long, " + ", ".join(f"{c} long" for c in sums)).groupBy("word").agg(
        *(F.sum(c).alias(c) for c in sums))


@dataclass
class Words:
    """Known words by hash, their class, and the logarithm of their share of the class."""

    known: np.ndarray
    group: np.ndarray
    share: np.ndarray

    def __post_init__(self) -> None:
        # Hashes are spread evenly, so their leading bits lead close to the word's place among the sorted ones.
        self.bits = max(len(self.known).bit_length(), 1)
        self.starts = np.r_[0, np.cumsum(np.bincount(self._leading(self.known), minlength=2 ** self.bits))].astype(np.int32)

    def _leading(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - self.bits)) + 2 ** (self.bits - 1)

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers of words; an unknown one gets the last number."""
        if not len(self.known):
            return np.zeros(len(hashes), np.int64)
        at = self.starts.take(self._leading(hashes))
        rest = np.flatnonzero(self.known.take(at, mode="clip") < hashes)
        while len(rest):
            at[rest] += 1
            rest = rest[(at[rest] < len(self.known)) & (self.known.take(at[rest], mode="clip") < hashes[rest])]
        return np.where(self.known.take(at, mode="clip") == hashes, at, len(self.known))


def company_classes(n: np.ndarray, company: np.ndarray) -> np.ndarray:
    """Class of each word: halve all occurrences by each kind of company in turn, twice."""
    group = np.zeros(len(n), np.int64)
    for sums in [*company.T] * 2:
        order = np.lexsort((sums / np.maximum(n, 1), group))
        upto = np.cumsum(n[order]) - n[order] / 2
        total = np.bincount(group, n)
        middle = (np.cumsum(total) - total / 2)[group[order]]
        group[order] = 2 * group[order] + (upto > middle)
    return group


def vocabulary(counts: DataFrame) -> Words:
    """All words but the rarest, in classes of like company; the rarest together are one word of the same kind."""
    sums = ["n", *COMPANY]
    top = counts.where(F.col("n") >= LEAST_COUNT).toArrow()
    rare = counts.where(F.col("n") < LEAST_COUNT).agg(F.count("*"), *(F.coalesce(F.sum(c), F.lit(0)) for c in sums)).first()
    order = np.argsort(top["word"].to_numpy())
    table = np.column_stack([np.r_[top[c].to_numpy()[order], r] for c, r in zip(sums, rare[1:])]).astype(float)
    n = np.maximum(table[:, 0], 1)
    group = company_classes(n, table[:, 1:])
    share = np.log(n / np.bincount(group, n)[group])
    share[-1] -= np.log(max(rare[0], 1))
    return Words(top["word"].to_numpy()[order], group, share.astype(np.float32))


def new_network(words: Words, seed: int = 3) -> list[np.ndarray]:
    """Word vectors, the hidden layer, the output layer for both steps, and what the branch adds to the second."""
    random = np.random.default_rng(seed)
    sizes = ((len(words.group) + 1, WIDTH), (len(SIDES) * WIDTH, HIDDEN), (HIDDEN,), (HIDDEN, 2 * BRANCHES), (2 * BRANCHES,),
             (BRANCHES, BRANCHES))
    spread = (0.5, (len(SIDES) * WIDTH) ** -0.5, 0, HIDDEN ** -0.5, 0, 0)
    return [random.normal(0, k, s).astype(np.float32) for k, s in zip(spread, sizes)]


def _outputs(net: list[np.ndarray], h: np.ndarray, branch: np.ndarray) -> np.ndarray:
    """Unscaled logarithms of both steps, the second given the true branch."""
    bias = np.tile(net[4], (BRANCHES, 1))
    bias[:, BRANCHES:] += net[5]
    return (h @ net[3] + bias.take(branch, axis=0)).reshape(-1, 2, BRANCHES)


def _stream(texts, words: Words) -> np.ndarray:
    """Word numbers of all texts in one row, with two edges before, between and after the texts."""
    hashes = [word_hashes(text) for text in texts]
    sizes = [len(h) for h in hashes]
    stream = np.full(sum(sizes) + 2 * len(sizes) + 2, len(words.group), np.int32)
    if hashes:
        stream[np.arange(sum(sizes)) + np.repeat(np.arange(2, 2 * len(sizes) + 2, 2), sizes)] = words.look_up(np.concatenate(hashes))
    return stream


def train(net: list[np.ndarray], stream: np.ndarray, group: np.ndarray, rate: float, stride: int = 1, batch: int = 256) -> int:
    """One pass of gradient descent over the stream's words in random order.

    Changes ``net`` and returns how many words it has predicted.
    """
    places = np.flatnonzero(stream < len(group))[::stride]
    order = np.random.default_rng(len(places)).permutation(places)
    vectors, sides, columns = net[0].reshape(-1), np.array(SIDES)[:, None], np.arange(WIDTH)[:, None]
    classes, one = group.take(stream, mode="clip"), np.eye(BRANCHES, dtype=np.float32)
    # The branch and the leaf of every class, each as a row with a single 1.
    truth = np.hstack((one.repeat(BRANCHES, 0), np.tile(one, (BRANCHES, 1))))
    ones = np.ones(max(batch, BRANCHES), np.float32)
    for at in range(0, len(order), batch):
        chosen = order[at:at + batch]
        around, own = stream.take(chosen + sides).astype(np.int64), classes.take(chosen)
        x = net[0].take(around.T.ravel(), axis=0).reshape(len(chosen), -1)
        h = np.tanh(x @ net[1] + net[2])
        slope = np.exp(_outputs(net, h, own // BRANCHES)).reshape(-1, BRANCHES)
        slope /= (slope @ ones[:BRANCHES])[:, None]
        slope, true = slope.reshape(len(chosen), -1), truth.take(own, axis=0)
        slope -= true
        step, all_rows = rate / len(chosen), ones[:len(chosen)]
        net[5] -= step * (true[:, :BRANCHES].T @ slope[:, BRANCHES:])
        back = slope @ net[3].T * (1 - h * h)
        inputs = step * 8 * (net[1] @ back.T)
        net[3] -= step * (h.T @ slope)
        net[4] -= step * (all_rows @ slope)
        net[1] -= step * (x.T @ back)
        net[2] -= step * (all_rows @ back)
        # One number at a time: NumPy is several times slower at adding up whole rows.
        np.subtract.at(vectors, (around[:, None] * WIDTH + columns).ravel(), inputs.ravel())
    return len(order)


def fit(docs: DataFrame) -> tuple[Words, list[np.ndarray]]:
    """Count the words of all documents and train the network on all of them.

    Each partition returns its copy of the weights in rows of ``WIDTH``: those
    of the words it has met and those of the layers. Spark averages the rows,
    weighted by the words that they were trained on.
    """
    spark = docs.sparkSession
    words = vocabulary(cut_lineage(spark, word_counts(docs), "word-counts"))
    net = new_network(words)
    known = spark.sparkContext.broadcast(words)

    def streams():
        def work(batch):
            yield {"stream": [_stream(texts_of(batch), known.value).tobytes()]}
        return work

    # Words are hashed in tasks only: the driver's Python may hash differently.
    sample = map_batches(docs.select("text").where("length(text) < 20000").limit(SAMPLE), streams, "stream binary").collect()
    stream = np.frombuffer(b"".join(r.stream for r in sample), np.int32)
    passes = 1 + LEAST_EXAMPLES * STRIDE // max(int((stream < len(words.group)).sum()), STRIDE)
    for i in range(passes if len(stream) else 0):
        train(net, stream, words.group, 0.5 * (1 - i / passes), STRIDE)
    shared = spark.sparkContext.broadcast((words, net))
    columns = [f"w{i}" for i in range(WIDTH)]

    def start():
        words, first = shared.value
        own = [w.copy() for w in first]
        met, trained = np.zeros(len(own[0]), np.int64), 0

        def work(batch):
            nonlocal trained
            if batch is not None:
                for part in slices(batch, 1024):
                    stream = _stream(texts_of(part), words)
                    trained += train(own, stream, words.group, 0.1)
                    np.add.at(met, stream, 1)
            elif trained:
                layers = np.concatenate([w.reshape(-1, WIDTH) for w in own[1:]])
                rows = np.flatnonzero(met)
                for row, n, weights in ((rows, met[rows], own[0][rows]),
                                        (len(met) + np.arange(len(layers)), np.full(len(layers), trained), layers)):
                    yield {"row": row, "n": n} | dict(zip(columns, weights.T.copy()))
        return work

    copies = map_batches(docs.select("text"), start, "row long, n long, " + ", ".join(f"{c} float" for c in columns), at_end=True)
    means = copies.groupBy("row").agg(*((F.sum(F.col(c) * F.col("n").cast("double")) / F.sum("n")).cast("float").alias(c)
                                        for c in columns)).toArrow()
    weights = np.concatenate([w.reshape(-1, WIDTH) for w in net])
    weights[means["row"].to_numpy()] = np.column_stack([means[c].to_numpy() for c in columns])
    ends = np.cumsum([w.size // WIDTH for w in net])[:-1]
    return words, [part.reshape(w.shape) for part, w in zip(np.split(weights, ends), net)]


def score(docs: DataFrame, model: tuple[Words, list[np.ndarray]]) -> DataFrame:
    """Pseudo-likelihood of every whole text.

    Returns ``doc_id``, ``n_words``, ``log_likelihood`` (the sum over all words
    of the logarithm of each word's probability given its neighbours) and
    ``mean_log_likelihood``. A text without words sums to 0 and has no mean.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        words, net = shared.value
        sides = [(2 + side, net[1][i * WIDTH:(i + 1) * WIDTH]) for i, side in enumerate(SIDES)]

        ones, starts = np.ones(BRANCHES, np.float32), np.arange(4096) * 2 * BRANCHES

        def log_p(ids: np.ndarray) -> float:
            total, edge = 0.0, [len(words.group)] * 2
            padded = np.concatenate((edge, ids, edge))
            for at in range(0, len(ids), 4096):
                chosen, near = ids[at:at + 4096], net[0].take(padded[at:at + 4100], axis=0)
                h = np.tanh(sum(near[i:i + len(chosen)] @ w for i, w in sides) + net[2])
                branch, leaf = np.divmod(words.group.take(chosen), BRANCHES)
                z, first = _outputs(net, h, branch), starts[:len(chosen)]
                total += float((z.take(first + branch) + z.take(first + BRANCHES + leaf) + words.share.take(chosen)
                                - np.log(np.exp(z).reshape(-1, BRANCHES) @ ones).reshape(-1, 2).sum(1)).sum(dtype=np.float64))
            return total

        def work(batch):
            for part in slices(batch, 1024):
                hashes = [word_hashes(t) for t in texts_of(part)]
                ids = np.split(words.look_up(np.concatenate(hashes)), np.cumsum([len(h) for h in hashes])[:-1])
                sums = [log_p(i) for i in ids]
                yield {"doc_id": part.column("doc_id"), "n_words": [len(i) for i in ids], "log_likelihood": sums,
                       "mean_log_likelihood": [s / len(i) if len(i) else None for s, i in zip(sums, ids)]}
        return work

    return map_batches(docs.select("doc_id", "text"), start,
                       "doc_id long, n_words long, log_likelihood double, mean_log_likelihood double")
