"""Exact near-duplicate groups: a Jaccard join over sets of word shingles.

Two sets that are similar enough share one of their rarest shingles, so an
index of those (the prefixes) finds every pair. Three rules skip work without
losing a link:

* An index list is walked only where a partner can be: lists are ordered by
  set size and position, and blocks whose sizes or remaining positions cannot
  reach the threshold are passed over.
* Equal sets are one entry; a set linked with a highly similar one takes over
  that one's answers. Each list first links its members to its most typical
  set, and only members that are still in different groups are compared.
* A parity signature of each set bounds how much two sets can share before
  their shingles are fetched.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.llm.bpe import slices
from civicflow.llm.common import map_batches, texts_of
from civicflow.llm.components import connected_components
from civicflow.session import cut_lineage

MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
SIGNATURE_WORDS = 8

#: Most frequent shingles that are ranked by their count; the others are ranked
#: by hash. This only steers how long index lists get, never which links exist.
RANKED_SHINGLES = 100_000


def shingles(text: str, words: int) -> np.ndarray:
    """Distinct hashes of the text's word shingles, sorted.

    Words are separated by ASCII white space and A-Z count as a-z. A text with
    fewer words is one shingle; one without words has none.
    """
    found = text.encode().lower().split()
    if not found:
        return np.empty(0, np.uint64)
    # PySpark fixes PYTHONHASHSEED for its workers, so equal words hash alike everywhere.
    h = np.fromiter(map(hash, found), np.int64, len(found)).view(np.uint64)
    n = min(words, len(h))
    out = h[:len(h) - n + 1].copy()
    for i in range(1, n):
        out = out * MIX[i % 2] + h[i:len(h) - n + 1 + i]
    out ^= out >> np.uint64(29)
    out *= MIX[0]
    out ^= out >> np.uint64(32)
    out.sort()
    return out[np.r_[True, out[1:] != out[:-1]]]


def set_id(items: np.ndarray) -> int:
    """Order-free 64-bit digest of a set."""
    mixed = (items ^ (items >> np.uint64(31))) * MIX[1]
    return int((mixed ^ (mixed >> np.uint64(30))).sum(dtype=np.uint64).view(np.int64))


def signature(items: np.ndarray, words: int = SIGNATURE_WORDS) -> np.ndarray:
    """Parity bits: bit i tells whether an odd number of shingles hash to i."""
    bits = 64 * words
    hits = np.bincount(((items >> np.uint64(40)) % np.uint64(bits)).astype(np.int64), minlength=bits)
    return np.packbits((hits & 1).astype(np.uint8)).view(np.uint64)


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    values = np.concatenate(arrays).view(np.int64) if arrays else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def _profiles(docs: DataFrame, words: int) -> DataFrame:
    """Per document its set's size and digest; also shingles met three times or more in a batch."""
    def start():
        def work(batch):
            for part in slices(batch, 4096):
                sets = [shingles(t, words) for t in texts_of(part)]
                yield {"doc_id": part.column("doc_id"), "n": [len(s) for s in sets],
                       "set_id": [set_id(s) if len(s) else None for s in sets], "shingle": [None] * len(sets)}
                found, counts = np.unique(np.concatenate(sets), return_counts=True)
                often = counts >= 3
                if often.any():
                    n = int(often.sum())
                    yield {"doc_id": [None] * n, "n": counts[often], "set_id": [None] * n,
                           "shingle": found[often].view(np.int64)}
        return work

    return map_batches(docs, start, "doc_id long, n long, set_id long, shingle long")


def _prefixes(docs: DataFrame, words: int, percent: int, ranked: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Per set its rarest shingles: as many as a similar set cannot all miss."""
    shared = docs.sparkSession.sparkContext.broadcast(ranked)

    def start():
        frequent, counts = shared.value
        seen: set[int] = set()

        def rarest(items: np.ndarray) -> np.ndarray:
            keep = len(items) - -(-percent * len(items) // 100) + 1
            if len(frequent):
                at = np.minimum(np.searchsorted(frequent, items), len(frequent) - 1)
                rank = np.where(frequent[at] == items, counts[at], 0)
                items = items[np.argsort(rank, kind="stable")]
            return items[:keep]

        def work(batch):
            for part in slices(batch, 1024):
                ids, sizes, signatures, prefixes = [], [], [], []
                for text in texts_of(part):
                    items = shingles(text, words)
                    key = set_id(items) if len(items) else None
                    if key is None or key in seen:
                        continue
                    if len(seen) >= 1_000_000:
                        seen.clear()
                    seen.add(key)
                    ids.append(key), sizes.append(len(items))
                    signatures.append(signature(items)), prefixes.append(rarest(items))
                yield {"set_id": ids, "n": sizes, "signature": _lists(signatures), "prefix": _lists(prefixes)}
        return work

    return map_batches(docs, start, "set_id long, n int, signature array<long>, prefix array<long>")


def sketch(items: np.ndarray, percent: int) -> np.ndarray:
    """A signature that grows with the set, so that long sets are told apart as well as short ones.

    Similar sets of n shingles differ in at most 2 n (100 - percent) / (100 + percent).
    With five times as many bits, unlike sets differ in more than twice as many. The number
    of 64-bit words is a power of two: a signature whose parts are combined by exclusive or is a shorter one.
    """
    bits = 10 * len(items) * (100 - percent) / (100 + percent)
    return signature(items, 1 << max(0, int(np.ceil(np.log2(max(bits, 1) / 64)))))


def _sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Whole sets of shingles and their sketches."""
    def start():
        def work(batch):
            for part in slices(batch, 256):
                sets = [shingles(t, words) for t in texts_of(part)]
                yield {"set_id": [set_id(s) for s in sets], "n": [len(s) for s in sets], "items": _lists(sets),
                       "sketch": _lists([sketch(s, percent) for s in sets])}
        return work

    return map_batches(docs, start, "set_id long, n int, items array<long>, sketch array<long>")


def sketch_difference(a: str, b: str) -> Column:
    """Bits in which two sketches differ, the longer one folded to the length of the other."""
    def word(x: str) -> str:
        return f"aggregate(sequence(i, size({x}) - 1, least(size({a}), size({b}))), 0L, (bits, j) -> bits ^ {x}[j])"

    return F.expr(f"aggregate(sequence(0, least(size({a}), size({b})) - 1), 0, (n, i) -> n + bit_count({word(a)} ^ {word(b)}))")


def _may_link(percent: int) -> Column:
    """Whether sets ``a`` and ``b`` can be similar enough, by size and signature.

    Sets of n and m shingles link when they share at least
    percent / (100 + percent) of n + m, so their signatures differ in few bits.
    """
    differ = reduce(lambda x, y: x + y, (
        F.bit_count(F.col("a.signature")[i].bitwiseXOR(F.col("b.signature")[i])) for i in range(SIGNATURE_WORDS)))
    return (F.expr(f"a.set_id <> b.set_id AND 100L * least(a.n, b.n) >= {percent}L * greatest(a.n, b.n)")
            & (differ * (100 + percent) <= F.expr(f"{100 - percent}L * (a.n + b.n)")))


def _reaches(percent: int) -> Column:
    """Whether entries ``a`` and ``b`` of one index list leave room for enough common shingles around theirs."""
    return F.expr(f"{100 + percent}L * (least(a.n - a.position, b.n - b.position) + least(a.position, b.position))"
                  f" >= {percent}L * (a.n + b.n)")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose whole sets are similar enough.

    Sketches are compared first: sets whose sketches differ too much differ
    too much, and their shingles need not be fetched. Pairs are
    written before sets are fetched for them, so that Spark knows how many
    there are and moves only the sets that are in a pair while those are few.
    """
    spark = pairs.sparkSession

    def compared(pairs: DataFrame, part: str, by: Column) -> DataFrame:
        pairs = cut_lineage(spark, pairs, "shingle-pairs")
        a, b = (sets.select(F.col("set_id").alias(k), F.col("n").alias(f"{k}_n"), F.col(part).alias(f"{k}_part")) for k in "ab")
        a = a.join(pairs.select("a").distinct(), "a", "left_semi")
        return pairs.join(b, "b").join(a, "a").select(
            "a", "b", (F.col("a_n") + F.col("b_n")).alias("total"), by.alias("found"))

    near = compared(pairs, "sketch", sketch_difference("a_part", "b_part")).where(
        f"{100 + percent}L * found <= {100 - percent}L * total").select("a", "b")
    return compared(near, "items", F.size(F.array_intersect("a_part", "b_part"))).where(
        f"100L * found >= {percent}L * (total - found)").select("a", "b")


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents that are connected by similar texts.

    Two documents link when their sets of ``words``-word shingles overlap by at
    least ``percent`` per cent of their union. Returns ``doc_id``,
    ``n_shingles`` (set size) and ``component_id``, the smallest ``doc_id``
    reachable by links, for every row.

    A text without words, empty or null has no shingles and links with
    nothing. Every row counts by its own text, also where ids repeat. A row
    with a null id takes its group's smallest id, null if there is none.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    profile = cut_lineage(spark, _profiles(docs, words), "shingle-profiles")
    members = profile.where("shingle IS NULL").drop("shingle")
    top = (profile.where("shingle IS NOT NULL").groupBy("shingle").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "shingle").limit(RANKED_SHINGLES).toPandas().sort_values("shingle"))
    order = np.argsort(top["shingle"].to_numpy(np.int64).view(np.uint64))
    ranked = top["shingle"].to_numpy(np.int64).view(np.uint64)[order], top["n"].to_numpy(np.int64)[order]

    prefixes = cut_lineage(spark, _prefixes(docs, words, percent, ranked), "shingle-prefixes")
    index = prefixes.select("set_id", "n", F.posexplode("prefix").alias("position", "shingle"))
    same_list = F.expr(f"a.shingle = b.shingle AND a.set_id <> b.set_id AND "
                       f"100L * least(a.n, b.n) >= {percent}L * greatest(a.n, b.n)") & _reaches(percent)
    # Only entries with a possible partner in their list go on, and only their texts are read again.
    index = cut_lineage(spark, index.alias("a").join(index.alias("b"), same_list, "left_semi"), "shingle-index")
    signatures = prefixes.select("set_id", "signature").dropDuplicates(["set_id"])
    entries = cut_lineage(spark, index.distinct().join(signatures, "set_id"), "shingle-entries")
    entries = cut_lineage(spark, entries.alias("a").join(
        entries.alias("b"), same_list & _may_link(percent), "left_semi"), "shingle-candidates")
    # Written first, so that Spark knows its size and moves the texts only if it is too large to broadcast.
    wanted = cut_lineage(spark, entries.select("set_id").distinct().join(
        members.groupBy("set_id").agg(F.min("doc_id").alias("wanted")), "set_id").select("wanted").distinct(), "shingle-texts")
    sets = cut_lineage(spark, _sets(docs.join(
        wanted, docs.doc_id.eqNullSafe(wanted.wanted), "left_semi"), words, percent), "shingle-sets")

    # The most typical set of a list has the most entries in shared lists for its size.
    typical = entries.groupBy("set_id").agg((F.count("*") / F.max("n")).alias("typical"))
    by_type = Window.partitionBy("shingle").orderBy(F.desc("typical"), "set_id")
    near = entries.select("shingle", "set_id").join(typical, "set_id").withColumns(
        {"first": F.first("set_id").over(by_type), "previous": F.lag("set_id").over(by_type)})
    near = (near.select("set_id", F.explode(F.array("first", "previous")).alias("other")).where("other <> set_id")
            .selectExpr("least(set_id, other) AS first_id", "greatest(set_id, other) AS other_id").distinct())
    known = entries.select("set_id", "n", "signature").dropDuplicates(["set_id"])
    near = near.join(known.alias("a"), F.expr("first_id = a.set_id")).join(
        known.alias("b"), F.expr("other_id = b.set_id") & _may_link(percent)).selectExpr("first_id AS a", "other_id AS b")
    links = cut_lineage(spark, _linked(near, sets, percent), "shingle-links")

    groups = connected_components(links).withColumnRenamed("id", "set_id")
    entries = entries.join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    late = entries.alias("a").join(entries.alias("b"), same_list & F.expr(
        "a.component <> b.component AND a.set_id < b.set_id") & _may_link(percent)).selectExpr(
        "a.set_id AS a", "b.set_id AS b").distinct()
    links = cut_lineage(spark, links.union(_linked(late, sets, percent)), "shingle-links")

    groups = members.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("doc_id")).join(
        connected_components(links).withColumnRenamed("id", "set_id"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    smallest = groups.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    groups = groups.join(smallest, "component").select("set_id", "component_id")
    return members.join(groups, "set_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def keep_one_per_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with only the document of smallest id of every group of similar texts.

    Rows that share an id are one document, of which one row stays. Rows
    without an id cannot be told apart and all stay.
    """
    groups = similar_groups(docs, words, percent)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns).union(
        docs.where("doc_id IS NULL"))
