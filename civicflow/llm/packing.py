"""Pack tokenised documents into as few fixed-size sequences as possible.

Only lengths matter for the plan, and there are no more different lengths than
a sequence has tokens. So the plan is made from a histogram: take the longest
piece left, look for a single length, a pair or a triple that fills the gap
exactly, and repeat that combination as often as its lengths last. Gaps that
nothing fills exactly get the longest piece that fits. The pieces then look up
their place in the plan by length and rank, in parallel.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.llm.bpe import WordEncoder, encoder
from civicflow.llm.common import map_batches, texts_of
from civicflow.session import cut_lineage

END_OF_DOCUMENT = bytes(4)


def exact_fill(left: np.ndarray, gap: int) -> list[int] | None:
    """One, two or three lengths that are still there and add up to ``gap``."""
    if left[gap]:
        return [gap]

    def pair(total: int) -> list[int] | None:
        # Longest partner first; two of one length need two pieces.
        high = np.arange(total - 1, (total + 1) // 2 - 1, -1)
        found = (left[high] > 0) & (left[total - high] > (high * 2 == total))
        return [int(high[found.argmax()]), int(total - high[found.argmax()])] if found.any() else None

    if two := pair(gap):
        return two
    for longest in np.flatnonzero(left[:gap - 1])[::-1]:
        if longest * 3 < gap:
            return None
        left[longest] -= 1
        two = pair(gap - int(longest))
        left[longest] += 1
        if two:
            return [int(longest), *two]
    return None


def plan_sequences(lengths: dict[int, int], size: int) -> Iterator[tuple[list[int], int]]:
    """Yield (lengths in one sequence, number of such sequences) until no piece is left.

    Every step uses up at least one length, so there are at most ``size`` steps.
    """
    left = np.zeros(size + 1, np.int64)
    for length, n in lengths.items():
        left[length] = n
    while left.any():
        bins, gap = [], size
        while gap and left[1:gap + 1].any():
            fill = exact_fill(left, gap) if bins else None
            fill = fill or [int(np.flatnonzero(left[:gap + 1])[-1])]
            for length in fill:
                left[length] -= 1
            bins += fill
            gap -= sum(fill)
        uses = Counter(bins)
        times = 1 + min(int(left[length]) // n for length, n in uses.items())
        for length, n in uses.items():
            left[length] -= (times - 1) * n
        yield sorted(bins, reverse=True), times


def places(lengths: dict[int, int], size: int) -> list[tuple[int, int, int, int, int, int]]:
    """The plan by length: (length, first rank, last rank, first sequence, offset, pieces in a row).

    Pieces of one length that lie side by side in a sequence share an entry.
    """
    out, used, sequence = [], Counter(), 0
    for bins, times in plan_sequences(lengths, size):
        offset = 0
        for length, n in Counter(bins).items():
            out.append((length, used[length], used[length] + n * times - 1, sequence, offset, n))
            used[length] += n * times
            offset += n * length
        sequence += times
    return out


def token_pieces(docs: DataFrame, vocabulary: str, size: int = 2048) -> DataFrame:
    """Documents as pieces of at most ``size`` tokens, each document ended by id 0.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (packed
    little-endian unsigned 32-bit). Only documents longer than ``size`` are cut.
    """
    return map_batches(docs, _pieces(vocabulary, size, lambda ids: ids),
                       "doc_id long, piece int, start long, length long, ids binary", at_end=True)


def _pieces(vocabulary: str, size: int, of_ids):
    def start():
        words = encoder(WordEncoder, vocabulary)

        def work(batch):
            if batch is None:
                return words.forget()
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch)):
                ids = words.encode(text) + END_OF_DOCUMENT
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at:at + 4 * size]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, of_ids(part)))
                if len(rows) >= 4096:
                    yield dict(zip(("doc_id", "piece", "start", "length", "ids"), zip(*rows)))
                    rows = []
            if rows:
                yield dict(zip(("doc_id", "piece", "start", "length", "ids"), zip(*rows)))
        return work
    return start


def pack_pieces(pieces: DataFrame, size: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``piece`` and ``length``.

    Places are gapless from 0 in every sequence. Pieces of equal length are
    numbered by id, so repeated rows and ties each get a place of their own.
    """
    spark = pieces.sparkSession
    order = ["length", "doc_id", "piece"]
    row = F.monotonically_increasing_id()
    numbered = cut_lineage(spark, pieces.repartitionByRange(*order).sortWithinPartitions(*order)
                           .withColumn("_row", row), "packing-order")
    part, within = F.shiftright("_row", 33), F.col("_row").bitwiseAND((1 << 33) - 1)
    # One row per partition, so a single window over them is small.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = numbered.groupBy(part.alias("_part")).count().select(
        "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    lengths = {r.length: r["count"] for r in numbered.groupBy("length").count().collect()}
    shorter, total = {}, 0
    for length in sorted(lengths):
        shorter[length], total = total, total + lengths[length]
    plan = spark.createDataFrame(
        [(length, shorter[length] + a, shorter[length] + b, *rest) for length, a, b, *rest in places(lengths, size)],
        "length long, _from long, _to long, _sequence long, _offset long, _n long")
    ranked = numbered.withColumn("_part", part).join(F.broadcast(parts), "_part").withColumn(
        "_rank", within + F.col("_before"))
    # The plan has a few entries per length, and lengths end at the sequence size.
    placed = ranked.join(F.broadcast(plan), (ranked.length == plan.length) & F.expr("_rank BETWEEN _from AND _to"))
    return placed.select(
        *(ranked[c] for c in pieces.columns), F.expr("_sequence + (_rank - _from) DIV _n").alias("sequence_id"),
        (F.col("_offset") + (F.col("_rank") - F.col("_from")) % F.col("_n") * ranked.length).alias("offset"))


def pack_documents(docs: DataFrame, vocabulary: str, size: int = 2048) -> DataFrame:
    """Tokenise and pack whole documents; one row per piece.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``. A null or empty text is one piece that
    holds only the end mark; an empty table gives no rows.
    """
    pieces = map_batches(docs.select("doc_id", "text"), _pieces(vocabulary, size, zlib.crc32),
                         "doc_id long, piece int, start long, length long, ids long", at_end=True)
    # Packing reads the lengths more than once; the texts are tokenised once.
    pieces = cut_lineage(docs.sparkSession, pieces.withColumnRenamed("ids", "ids_crc32"), "token-pieces")
    return pack_pieces(pieces, size)
