"""Find and collapse passages that repeat the same words over and over.

A run is a stretch of words in which each equals the word one period earlier. Runs are
caught by the squares in them. The text is cut into blocks of 1, 2, 4, 8, ... words. When
two neighbouring blocks are complete, a catcher waits for the same words to end again
within the following block: the first such suffix closes a square, and squares of the
same period that touch merge into one run. Per block size this compares every word
once, in numpy over many texts at a time, so n words take n log n steps.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from civicflow.llm.common import map_batches, texts_of

MIX = 0x9E3779B97F4A7C15
#: Texts are searched together until they have this many words.
WORDS_AT_ONCE = 200_000
NO_RUNS = np.zeros((0, 3), np.int64)


def find_runs(words: np.ndarray, min_length: int = 6, min_repeats: int = 4) -> np.ndarray:
    """Rows of (start, length, period) of all runs, by start and period.

    ``words`` are 64-bit numbers, equal for equal words. A run's period is its smallest, and
    its length at least ``min_length`` and ``min_repeats`` periods, which must be 4 or more
    for every run to hold two blocks and their repetition.
    """
    if min_repeats < 4 or min_length < 3:
        raise ValueError("runs need at least four repeats and three words")
    found, block, suffixes = [NO_RUNS], 1, words.astype(np.uint64)
    while min_repeats * block <= len(words):
        # From here on suffixes[i] stands for the 2 * block words from i; periods are block to 2 * block - 1.
        suffixes = suffixes[:-block] * np.uint64(MIX + 2 * block) + suffixes[block:]
        suffixes ^= suffixes >> np.uint64(31)
        caught = _catch(suffixes, block)
        if len(caught):
            found.append(_merge(words, caught, block, min_length, min_repeats))
        block *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _catch(suffixes: np.ndarray, block: int) -> np.ndarray:
    """(block number, period) of every pair of blocks whose words first recur a period of this size later."""
    whole = len(suffixes) // block * block
    rows = suffixes[:whole].reshape(-1, block)
    same = rows[1:] == rows[:-1, :1]
    at = np.flatnonzero(same.any(axis=1))
    period = block + same[at].argmax(axis=1)
    rest = suffixes[whole:]
    if len(rest) and whole:
        last = np.flatnonzero(rest == rows[-1, 0])
        if len(last):
            at, period = np.append(at, len(rows) - 1), np.append(period, block + last[0])
    # Words that recur sooner have a smaller period and were caught with smaller blocks.
    first = ~(rows[at, 1:] == rows[at, :1]).any(axis=1)
    return np.stack([at[first], period[first]], axis=1)


def _merge(words: np.ndarray, caught: np.ndarray, block: int, min_length: int, min_repeats: int) -> np.ndarray:
    """Join the squares of neighbouring blocks into runs and let these grow to both sides."""
    at, period = caught.T
    new = np.r_[True, (np.diff(at) != 1) | (np.diff(period) != 0)]
    start, period = at[new] * block, period[new]
    end = at[np.r_[new[1:], True]] * block + 2 * block + period
    least = np.maximum(min_length, min_repeats * period)
    # A run reaches less than a block beyond its squares, or another square would have been caught.
    long = end - start + 2 * (block - 1) >= least
    start, end, period, least = start[long], end[long], period[long], least[long]
    steps = np.arange(block - 1)
    left = start[:, None] - 1 - steps
    grows = (left >= 0) & (words[np.maximum(left, 0)] == words[np.maximum(left, 0) + period[:, None]])
    start = start - np.logical_and.accumulate(grows, axis=1).sum(axis=1)
    right = end[:, None] + steps
    inside = np.minimum(right, len(words) - 1)
    grows = (right < len(words)) & (words[inside] == words[inside - period[:, None]])
    end = end + np.logical_and.accumulate(grows, axis=1).sum(axis=1)
    runs = np.stack([start, end - start, period], axis=1)
    return runs[end - start >= least]


def _runs_of_each(texts: list[list[bytes]]) -> Iterator[np.ndarray]:
    """The runs of every text, searched in one array in which a number of its own follows each text."""
    ends = np.cumsum([len(words) + 1 for words in texts])
    joined = np.fromiter((h for i, words in enumerate(texts) for h in (*map(hash, words), hash((i, "end")))), np.int64, ends[-1])
    runs = find_runs(joined)
    cuts = np.searchsorted(runs[:, 0], ends)
    for first, last, end, words in zip(np.r_[0, cuts[:-1]], cuts, ends, texts):
        yield runs[first:last] - [end - len(words) - 1, 0, 0] if last > first else NO_RUNS


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by blanks, of every run only its first period."""
    if len(runs):
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return b" ".join(words)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and the collapsed ``text`` for every row of ``docs``.

    ``runs`` is an array of (start, length, period) in words, by start and period. Words are
    separated by ASCII white space. A text without words, or null, has no runs and becomes
    empty. Repeated rows are handled each; other columns are ignored. A text must fit into
    a task's memory as a list of words.
    """
    def start():
        def work(batch: pa.RecordBatch) -> Iterable[dict]:
            waiting, size, first = [], 0, 0
            for row, text in enumerate(texts_of(batch), 1):
                waiting.append(text.encode().split())
                size += len(waiting[-1])
                if size >= WORDS_AT_ONCE or row == batch.num_rows:
                    runs = list(_runs_of_each(waiting))
                    yield {"doc_id": batch["doc_id"].slice(first, row - first),
                           "runs": [[dict(zip(("start", "length", "period"), run)) for run in found.tolist()] for found in runs],
                           "text": [collapse(*pair).decode() for pair in zip(waiting, runs)]}
                    waiting, size, first = [], 0, row
        return work

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), start,
                       f"doc_id {doc_id}, runs array<struct<start: bigint, length: bigint, period: bigint>>, text string")
