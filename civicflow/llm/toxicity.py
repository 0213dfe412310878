"""Find abusive texts: misspelled terms of a learned lexicon, weighed by their context.

The lexicon holds word beginnings and whole words that labelled toxic texts use
and others do not. Its trie is intersected with Levenshtein automata for one
typing error: a state is a set of trie nodes with the errors spent to get
there. States are built when a text first needs them, so that a word costs a
few table look-ups. Terms that stand between quotation marks or near a word of
reporting count apart from abuse that is addressed to somebody.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.bpe import slices
from civicflow.llm.common import map_batches, texts_of
from civicflow.session import cut_lineage

WORD = re.compile(r"\w+")
QUOTES = "\"“”„«»"
#: Words of reporting that mark a term nearby as cited.
REPORTING = frozenset("said says wrote called quote quoted quotes word term dit cita dijo sagte schrieb zitat".split())
#: Characters on each side of a term that are its context.
CONTEXT = 60

#: Most labelled documents that the lexicon and the weights are learned from.
SAMPLE = 20_000
#: Beginnings of words that can be terms, in characters.
SHORTEST, LONGEST = 4, 8
#: Toxic texts that must have a term, and the least likelihood ratio (G) of its
#: counts: chance gives a term as much once in 25,000. Higher values miss the terms of rare languages.
LEAST_TEXTS, LEAST_RATIO = 4, 17.0
#: Shortest term in which one error is allowed.
FUZZY = 5

FEATURES = ("exact", "fuzzy", "cited", "density")
#: Where the weights of the features (and the constant) are pulled to when labels say little.
PRIOR = np.array([2.0, 0.3, -1.0, 0.0, -3.0])


class Lexicon:
    """Trie of terms, matched with at most one error. A term that ends in ``$`` is a whole word."""

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.kind: list[str] = [""]  # "", "begin" or "word"
        self.fuzzy: list[bool] = [False]
        for term in terms:
            node = 0
            for char in term.removesuffix("$"):
                if char not in self.children[node]:
                    self.children[node][char] = len(self.kind)
                    self.children.append({}), self.kind.append(""), self.fuzzy.append(False)
                node = self.children[node][char]
            self.kind[node] = "word" if term.endswith("$") else "begin"
            self.fuzzy[node] = len(term.removesuffix("$")) >= FUZZY
        self.states: list[frozenset] = []
        self.of_state: dict[frozenset, int] = {}
        self.steps: list[dict[str, int]] = []
        self.start = self._state({(0, 0)})

    def _state(self, pairs: set[tuple[int, int]]) -> int:
        """Number of a state; a term's letter may also be missing from the text."""
        pairs = pairs | {(child, 1) for node, errors in pairs if not errors for child in self.children[node].values()}
        key = frozenset((n, e) for n, e in pairs if not e or (n, 0) not in pairs)
        if key not in self.of_state:
            self.of_state[key] = len(self.states)
            self.states.append(key), self.steps.append({})
        return self.of_state[key]

    def _step(self, state: int, char: str) -> int:
        after = set()
        for node, errors in self.states[state]:
            if char in self.children[node]:
                after.add((self.children[node][char], errors))
            if not errors:  # a letter too many, or a wrong one
                after |= {(node, 1), *((child, 1) for child in self.children[node].values())}
        self.steps[state][char] = found = self._state(after) if after else -1
        return found

    def _found(self, state: int, kinds: tuple[str, ...]) -> int:
        """2 if a term of these kinds ends here, 1 if it does with an error, else 0."""
        return max((2 - errors for node, errors in self.states[state]
                    if self.kind[node] in kinds and (not errors or self.fuzzy[node])), default=0)

    def match(self, word: str) -> int:
        """2 if the word is or begins with a term, 1 if it does so with one error, else 0."""
        state, best = self.start, 0
        for char in word:
            state = self.steps[state].get(char) if char in self.steps[state] else self._step(state, char)
            if state < 0:
                return best
            best = max(best, self._found(state, ("begin",)))
            if best == 2:
                return 2
        return max(best, self._found(state, ("word",)))


class Detector:
    """Lexicon and weights; remembers the words it has seen."""

    def __init__(self, terms: list[str], weights: np.ndarray):
        self.terms, self.weights = terms, weights
        self.lexicon, self.known = Lexicon(terms), {}

    def __reduce__(self):
        return Detector, (self.terms, self.weights)

    def matches(self, word: str) -> int:
        found = self.known.get(word)
        if found is None:
            if len(self.known) >= 500_000:
                self.known.clear()
            found = self.known[word] = self.lexicon.match(word)
        return found

    def features(self, text: str) -> tuple[float, ...]:
        """Terms met exactly, with an error, and cited, each as a logarithm, and terms per hundred words."""
        text = text.lower()
        words = WORD.findall(text)
        hits = {w for w in set(words) if self.matches(w)}
        if not hits:
            return 0.0, 0.0, 0.0, 0.0
        counts = Counter()
        for found in WORD.finditer(text):
            if found[0] in hits:
                kind = self.matches(found[0])
                counts["cited" if kind == 2 and cited(text, *found.span()) else "fuzzy exact".split()[kind - 1]] += 1
        return (*(float(np.log1p(counts[k])) for k in ("exact", "fuzzy", "cited")),
                min(5.0, 100 * counts["exact"] / (len(words) + 20)))

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(x @ self.weights[:-1] + self.weights[-1], -30, 30)))


def cited(text: str, start: int, end: int) -> bool:
    """Whether the term stands between quotation marks of its line or next to a word of reporting."""
    before = text[max(0, start - CONTEXT):start].rpartition("\n")[2]
    after = text[end:end + CONTEXT].partition("\n")[0]
    if sum(map(before.count, QUOTES)) % 2 and any(q in after for q in QUOTES):
        return True
    return not REPORTING.isdisjoint(WORD.findall(before)[-3:] + WORD.findall(after)[:3])


def learn_lexicon(labelled: DataFrame) -> list[str]:
    """Terms that toxic texts surely have more often than chance gives, and nearly no other text has.

    How many toxic texts there are in all does not matter, so the terms of a
    rare language or group are found as well. Copies of a text count once.
    """
    labelled = labelled.dropDuplicates(["label", "text"])

    def start():
        def work(batch):
            seen = {0: Counter(), 1: Counter()}
            for label, text in zip(batch.column("label").to_pylist(), texts_of(batch)):
                words = {w for w in WORD.findall(text.lower()) if len(w) >= SHORTEST and not w.isdigit()}
                seen[label].update({w + "$" for w in words} | {w[:n] for w in words for n in range(
                    SHORTEST, min(LONGEST, len(w)) + 1)})
            for label, terms in seen.items():
                if terms:
                    yield {"label": [label] * len(terms), "term": list(terms), "n": list(terms.values())}
        return work

    totals = {r.label: r["count"] for r in labelled.groupBy("label").count().collect()}
    toxic, others = totals.get(1, 0), totals.get(0, 0)
    if not toxic:
        return []
    counts = map_batches(labelled, start, "label int, term string, n long").groupBy("term").agg(
        F.sum(F.col("n") * F.col("label")).alias("toxic"), F.sum(F.col("n") * (1 - F.col("label"))).alias("others"))
    share = toxic / (toxic + others)
    part = lambda n, share: F.when(F.col(n) > 0, F.col(n) * F.log(F.col(n) / ((F.col("toxic") + F.col("others")) * share))).otherwise(0.0)
    ratio = 2 * (part("toxic", share) + part("others", 1 - share))
    found = {r.term for r in counts.where(
        (F.col("toxic") >= LEAST_TEXTS) & (F.col("others") * toxic * 50 <= F.col("toxic") * max(others, 1))
        & (ratio >= LEAST_RATIO)).select("term").collect()}
    # A longer term adds nothing to a beginning that is itself a term.
    return sorted(t for t in found if not any(t.removesuffix("$")[:n] in found for n in range(SHORTEST, len(t.removesuffix("$"))))
                  and not (t.endswith("$") and t[:-1] in found))


def fit(docs: DataFrame, labels: DataFrame) -> Detector:
    """Learn lexicon and weights from ``labels`` (``doc_id``, ``label`` 0 or 1).

    At most ``SAMPLE`` labelled documents are taken, by hash of their ids.
    Without a toxic one the lexicon is empty and every text scores low.
    """
    chosen = labels.where("label IS NOT NULL").orderBy(F.xxhash64("doc_id")).limit(SAMPLE)
    # At most SAMPLE short rows, so they go to the texts and not the texts to them.
    labelled = cut_lineage(docs.sparkSession, docs.join(F.broadcast(chosen), "doc_id").select("label", "text"), "labelled-texts")
    detector = Detector(learn_lexicon(labelled), PRIOR)
    rows = _features(labelled, detector, "label").toPandas()
    if not len(rows):
        return detector
    x = np.column_stack([*(rows[f] for f in FEATURES), np.ones(len(rows))])
    y, w = rows["label"].to_numpy(float), PRIOR.copy()
    for _ in range(50):  # Newton steps on the penalised likelihood
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + (w - PRIOR)
        w = w - np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.eye(len(w)), slope)
    return Detector(detector.terms, w)


def _features(docs: DataFrame, detector: Detector, carry: str) -> DataFrame:
    kind = dict(docs.dtypes)[carry]

    def start():
        def work(batch):
            for part in slices(batch, 1024):
                x = np.array([detector.features(t) for t in texts_of(part)])
                yield {carry: part.column(carry), "score": detector.scores(x)} | dict(zip(FEATURES, x.T))
        return work

    return map_batches(docs.select(carry, "text"), start, f"{carry} {kind}, score double, "
                       + ", ".join(f"{f} double" for f in FEATURES))


def score(docs: DataFrame, detector: Detector) -> DataFrame:
    """``doc_id``, toxicity ``score`` from 0 to 1 and its features for every whole text.

    A null or empty text has no terms and gets the score of such a text.
    """
    return _features(docs, detector, "doc_id")
