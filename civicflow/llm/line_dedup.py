"""Remove lines that many documents share, without moving their text.

Only hashes of lines travel: they are dealt out by range and sorted by hash,
document and position, so that a line that a third of all documents hold still
spreads over many tasks and its first occurrence is the first row met. What
comes back to a document is a compressed bitmap of the lines it keeps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.session import cut_lineage

BLANKS = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends, A-Z as a-z."""
    key = F.btrim(line, F.lit(BLANKS))
    return F.when(F.char_length(key) == F.octet_length(key), F.lower(key)).otherwise(F.translate(key, UPPER, LOWER))


def line_bitmaps(docs: DataFrame, min_documents: int = 10, min_chars: int = 1, keep_first: bool = False) -> DataFrame:
    """Which lines each document keeps, for documents that lose any.

    Lines whose key has at least ``min_chars`` characters and stands in at
    least ``min_documents`` documents go; with ``keep_first`` the first
    occurrence, by document and position, stays. Returns ``doc_id``,
    ``text_hash``, ``n_dropped`` and ``keep``: a map from word number to 64
    bits, bit i of word w for line 64 w + i; absent words keep all their lines.
    Rows with equal id and text are one document.
    """
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                        F.posexplode(F.split("text", "\n", -1)).alias("position", "line"))
    keyed = lines.withColumn("key", line_key(F.col("line"))).where(F.char_length("key") >= min_chars)
    # Two seeds give 128 bits, enough for any number of lines.
    hashed = keyed.select("doc_id", "text_hash", "position", F.xxhash64("key").alias("h1"),
                          F.xxhash64(F.lit(1), "key").alias("h2"))
    hashed = cut_lineage(docs.sparkSession, hashed, "line-hashes")

    document = ["doc_id", "text_hash"]
    ranged = hashed.repartitionByRange("h1", "h2", *document).sortWithinPartitions("h1", "h2", *document, "position")
    once = ranged.groupBy("h1", "h2", *document).agg(F.min("position").alias("position"))
    common = once.groupBy("h1", "h2").agg(
        F.count("*").alias("documents"), F.min(F.struct(*document, "position")).alias("first")).where(
        F.col("documents") >= min_documents)
    dropped = hashed.join(common, ["h1", "h2"])
    if keep_first:
        dropped = dropped.where(~F.struct(*document, "position").eqNullSafe(F.col("first")))
    bit = F.expr("shiftleft(1L, CAST(position % 64 AS INT))")
    words = dropped.dropDuplicates([*document, "position"]).groupBy(
        *document, F.expr("CAST(position DIV 64 AS INT)").alias("word")).agg(
        F.bitwise_not(F.bit_or(bit)).alias("bits"), F.count("*").alias("n"))
    return words.groupBy(*document).agg(
        F.sum("n").alias("n_dropped"), F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("keep"))


def drop_common_lines(docs: DataFrame, min_documents: int = 10, min_chars: int = 1,
                      keep_first: bool = False) -> DataFrame:
    """``docs`` with its texts freed of common lines, plus ``n_lines`` and ``n_dropped``.

    Parameters are those of ``line_bitmaps``. A text is split at line feeds; a
    null or empty text is one empty line and comes back empty. Input columns
    called ``n_lines`` or ``n_dropped`` are replaced; all others stay.
    """
    columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    docs = docs.select(*columns).withColumn("text", F.coalesce("text", F.lit("")))
    bitmaps = line_bitmaps(docs, min_documents, min_chars, keep_first).select(
        F.struct("doc_id", "text_hash").alias("_document"), F.col("n_dropped").alias("_dropped"), F.col("keep").alias("_keep"))
    marked = docs.withColumn("_document", F.struct("doc_id", F.xxhash64("text").alias("text_hash"))).join(
        bitmaps, "_document", "left")
    lines = F.split("text", "\n", -1)
    kept = F.filter(lines, lambda _, i: F.coalesce(
        F.getbit(F.element_at("_keep", F.floor(i / 64).cast("int")), i % 64), F.lit(1)) == 1)
    return marked.select(
        *(F.when(F.col("_keep").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias(c) if c == "text" else c
          for c in columns),
        F.size(lines).cast("long").alias("n_lines"), F.coalesce("_dropped", F.lit(0)).cast("long").alias("n_dropped"))
