"""Similarity digests of texts from their most improbable byte windows.

How rare a window is follows from the information in its bytes under the byte
pairs of the whole corpus. A window is a feature if no window around it is
rarer, so the same passage gives the same features wherever it stands. Features
go into a chain of small Bloom filters, each closed when it is full, and two
digests are compared by the overlap of their filters' bits, normalised between
what chance gives and the most there can be.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.bpe import slices
from civicflow.llm.common import map_batches, texts_of

#: Bytes in a window and the windows around it that it must outdo; the same for
#: short texts, which add finer features, and the bytes below which a text is short.
WINDOW, FINE_WINDOW, SHORT = 32, 8, 512
#: A Bloom filter's bits, the bits set by a feature, and the features it takes.
FILTER_BITS, HASHES, FEATURES = 2048, 4, 128

MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def byte_pairs(data: bytes) -> np.ndarray:
    raw = np.frombuffer(data, np.uint8).astype(np.uint16)
    return (raw[:-1] << 8) | raw[1:]


def surprise(docs: DataFrame) -> np.ndarray:
    """Bits of information in the second byte of every byte pair, from all documents."""
    def start():
        def work(batch):
            counts = np.zeros(65_536, np.int64)
            for part in slices(batch):
                pairs = np.concatenate([byte_pairs(t.encode()) for t in texts_of(part)])
                counts += np.bincount(pairs, minlength=65_536)
            seen = np.flatnonzero(counts)
            yield {"pair": seen, "n": counts[seen]}
        return work

    # At most one row per byte pair reaches the driver.
    rows = map_batches(docs.select("text"), start, "pair int, n long").groupBy("pair").agg(
        F.sum("n").alias("n")).toPandas()
    counts = np.ones(65_536)
    counts[rows["pair"].to_numpy(np.int64)] += rows["n"].to_numpy(np.float64)
    counts = counts.reshape(256, 256)
    return -np.log2(counts / counts.sum(1, keepdims=True)).astype(np.float32).ravel()


def features(data: bytes, bits: np.ndarray) -> np.ndarray:
    """Distinct hashes of the text's rarest windows, in order of appearance; an empty text has none."""
    if not data:
        return np.empty(0, np.uint64)
    mixed = _rarest(data, bits, WINDOW)
    if len(data) < SHORT:
        mixed = np.concatenate((mixed, _rarest(data, bits, FINE_WINDOW)))
    return mixed[np.sort(np.unique(mixed, return_index=True)[1])]


def _rarest(data: bytes, bits: np.ndarray, window: int) -> np.ndarray:
    data = data.ljust(window, b"\0")
    total = np.cumsum(bits[byte_pairs(data)], dtype=np.float64)
    # Whole 256ths of a bit, so that equal windows tie wherever they stand.
    rare = np.round((total[window - 2:] - np.concatenate(([0.0], total[:1 - window]))) * 256).astype(np.int32)
    edge = np.full(window // 2, -1, np.int32)
    most, span = np.concatenate((edge, rare, edge)), 1
    while span < window + 1:  # a running maximum over ever wider spans
        step = min(span, window + 1 - span)
        most, span = np.maximum(most[:-step], most[step:]), span + step
    at = np.flatnonzero(rare == most)
    words = np.frombuffer(data, np.uint8)[at[:, None] + np.arange(window)].view(np.uint64)
    mixed = np.full(len(at), window, np.uint64)
    for i in range(words.shape[1]):
        mixed = (mixed ^ words[:, i]) * MIX[i]
        mixed ^= mixed >> np.uint64(29)
    return mixed


def digest(data: bytes, bits: np.ndarray) -> np.ndarray:
    """The text's Bloom filters, one row of 64-bit words each."""
    found = features(data, bits)
    chain = np.zeros((-(-len(found) // FEATURES), FILTER_BITS), np.uint8)
    for i in range(HASHES):
        chain[np.arange(len(found)) // FEATURES, (found >> np.uint64(11 * i + 20)) % np.uint64(FILTER_BITS)] = 1
    return np.packbits(chain, axis=1).view(np.uint64)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Overlap of two digests from 0 (as by chance) to 1.

    Each filter of the shorter chain is held against the one that suits it
    best. Two empty digests are alike, an empty and another are not.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    a, b = sorted((a, b), key=len)
    ones, size, score = np.bitwise_count(b).sum(1, dtype=np.int64), 0, 0.0
    for row in a:
        own = int(np.bitwise_count(row).sum())
        common = np.bitwise_count(b & row).sum(1, dtype=np.int64)
        chance, most = own * ones / FILTER_BITS, np.minimum(own, ones)
        # A filter with few features fits into any full one; the fuller of two sets the scale for short texts.
        most = np.maximum(own, ones) if len(b) == 1 else most
        score += own * float(np.clip((common - chance) / np.maximum(most - chance, 1e-9), 0, 1).max())
        size += own
    return score / size


def as_text(chain: np.ndarray) -> str:
    return base64.b64encode(chain.tobytes()).decode()


def from_text(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), np.uint64).reshape(-1, FILTER_BITS // 64)


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every whole text; equal texts have equal ones.

    A null or empty text has the empty fingerprint.
    """
    shared = docs.sparkSession.sparkContext.broadcast(surprise(docs))

    def start():
        def work(batch):
            yield {"doc_id": batch.column("doc_id"),
                   "fingerprint": [as_text(digest(t.encode(), shared.value)) for t in texts_of(batch)]}
        return work

    return map_batches(docs.select("doc_id", "text"), start, "doc_id long, fingerprint string")


def _in_order(docs: DataFrame, buckets: int) -> DataFrame:
    """Documents sorted by id in buckets; each bucket ends with the document that follows it.

    Only ids are read to set the buckets' bounds. The added rows have ``guest``
    set. After the last document comes the first.
    """
    bounds = sorted(set(docs.approxQuantile("doc_id", [i / buckets for i in range(1, buckets)], 0.25 / buckets)))
    inside = F.size(F.filter(F.lit(bounds) if bounds else F.array().cast("array<double>"), lambda b: b <= F.col("doc_id")))
    bucketed = docs.withColumn("bucket", F.when(F.col("doc_id").isNull(), -1).otherwise(inside))
    firsts = sorted(((r.bucket, r.id) for r in bucketed.groupBy("bucket").agg(F.min("doc_id").alias("id")).collect()))
    follows = docs.sparkSession.createDataFrame(
        [(firsts[i - 1][0], id_) for i, (_, id_) in enumerate(firsts)], "bucket int, first_id long")
    # One document for each bucket; rows that share its id are ordered by text.
    guests = docs.join(F.broadcast(follows), F.col("doc_id").eqNullSafe(F.col("first_id"))).groupBy("bucket").agg(
        F.first("doc_id").alias("doc_id"), F.min(F.coalesce("text", F.lit(""))).alias("text"))
    return (bucketed.select("bucket", "doc_id", F.coalesce("text", F.lit("")).alias("text"), F.lit(False).alias("guest"))
            .union(guests.select("bucket", "doc_id", "text", F.lit(True)))
            .repartition("bucket").sortWithinPartitions("bucket", "guest", "doc_id", "text"))


def edit_likeness(docs: DataFrame, buckets: int = 256) -> DataFrame:
    """How well fingerprints survive an edit: compare each text with an edited one and with the next.

    The edited text has its last quarter of characters replaced by the first
    characters of the next document, by ascending id. Returns ``doc_id``,
    ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next``. Null texts count as empty, null ids come
    first, and rows that share an id are ordered by text.
    """
    docs = docs.select("doc_id", "text")
    shared = docs.sparkSession.sparkContext.broadcast(surprise(docs))

    def start():
        bits, last = shared.value, None

        def work(batch):
            nonlocal last
            for part in slices(batch):
                rows = []
                for bucket, doc_id, text, guest in zip(*(part.column(i).to_pylist() for i in range(4))):
                    now = bucket, doc_id, text, digest(text.encode(), bits)
                    if last and last[0] == bucket:
                        rows.append(compare(*last[1:], *now[2:], bits))
                    last = None if guest else now
                if rows:
                    yield dict(zip(("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                                    "near_edited", "near_next"), zip(*rows)))
        return work

    return map_batches(_in_order(docs, buckets), start,
                       "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                       "edited_fingerprint string, near_edited double, near_next double")


def compare(doc_id, text: str, own: np.ndarray, following: str, next_digest: np.ndarray, bits: np.ndarray) -> tuple:
    quarter = len(text) // 4
    edited = (text[:len(text) - quarter] + following[:quarter]).encode()
    other = digest(edited, bits)
    return (doc_id, len(text), hashlib.sha256(edited).hexdigest(), as_text(own), as_text(other),
            likeness(own, other), likeness(own, next_digest))
