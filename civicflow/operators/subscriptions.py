"""Match keyed samples against any number of key patterns at once.

Patterns of one shape (where their wildcards stand) differ only in their plain chunks. So
a key needs no comparison with single patterns: for each shape its chunks at the plain
places are looked up among the patterns of that shape. Samples are added up by these
chunks first, so that a pattern that most keys match still joins one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.functions import keys as K
from civicflow.session import cut_lineage
from civicflow.sources.tables import distinct_messages

WILDCARDS = ("*", "**")


def is_plain_key(key: Column) -> Column:
    """A valid key none of whose chunks is a wildcard."""
    return K.is_valid_key(key) & ~F.arrays_overlap(F.split(key, "/"), F.array(*map(F.lit, WILDCARDS)))


def shape_of(pattern: Column) -> Column:
    """The pattern with every plain chunk as 'x'."""
    return F.array_join(F.transform(F.split(pattern, "/"), lambda c: F.when(c.isin(*WILDCARDS), c).otherwise("x")), "/")


def _plain_places(shape: str) -> tuple[list[int], int]:
    """Numbers of the plain chunks before the first ``**`` from 1 and after the last from -1, and the least number of chunks."""
    chunks = shape.split("/")
    first = chunks.index("**") if "**" in chunks else len(chunks)
    last = len(chunks) - chunks[::-1].index("**") if "**" in chunks else len(chunks)
    places = [i + 1 for i, c in enumerate(chunks[:first]) if c == "x"]
    return places + [i - len(chunks) for i in range(last, len(chunks)) if chunks[i] == "x"], len(chunks) - chunks.count("**")


def _chunks_at(text: str, places: str) -> Column:
    return F.expr(f"array_join(transform({places}, i -> element_at(split({text}, '/'), i)), '/')")


def _pattern_regex() -> Column:
    """``functions.keys.pattern_regex`` for a column of patterns."""
    quoted = lambda c: F.concat(F.lit(r"/\Q"), F.replace(c, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    parts = F.transform(F.split("pattern", "/"), lambda c: F.when(c == "**", "(?:/[^/]+)*").when(c == "*", "/[^/]+").otherwise(quoted(c)))
    return F.concat(F.lit("^"), F.array_join(parts, ""), F.lit(r"\z"))


def deliveries(samples: DataFrame, patterns: DataFrame) -> DataFrame:
    """What each distinct ``pattern`` receives of ``samples`` (``seq``, ``key``): ``messages`` and ``last_seq``.

    ``*`` stands for one chunk, ``**`` for any number, both at any place; other chunks stand for
    themselves. Samples that share a seq are one message. Keys with an empty chunk or a
    wildcard for a chunk match nothing. A pattern that receives nothing has 0 messages
    and no last seq. Null patterns are left out. Shapes, not patterns, pass through the driver.
    """
    spark = samples.sparkSession
    patterns = patterns.select("pattern").where("pattern IS NOT NULL").distinct().withColumn("shape", shape_of(F.col("pattern")))
    shapes = {row.shape: _plain_places(row.shape) for row in patterns.select("shape").distinct().collect()}
    if not shapes:
        return spark.createDataFrame([], "pattern string, messages long, last_seq long")
    kinds = F.array(*(F.struct(
        F.lit(shape).alias("shape"), F.array(*map(F.lit, places)).cast("array<int>").alias("places"), F.lit(least).alias("least"),
        F.lit(shape.split("/").count("**")).alias("open")) for shape, (places, least) in shapes.items()))
    table = spark.range(1).select(F.inline(kinds))
    patterns = patterns.join(table, "shape").withColumn("plain", _chunks_at("pattern", "places"))

    per_key = cut_lineage(spark, distinct_messages(samples.select("seq", "key").where(is_plain_key(F.col("key")))).groupBy("key").agg(
        F.count("*").alias("messages"), F.max("seq").alias("last_seq")), "messages-per-key")
    looked_up = per_key.withColumn("kind", F.explode(kinds)).select("key", "messages", "last_seq", "kind.*").where(
        "size(split(key, '/')) = least OR open > 0 AND size(split(key, '/')) > least").withColumn("plain", _chunks_at("key", "places"))
    totals = [F.sum("messages").alias("messages"), F.max("last_seq").alias("last_seq")]
    found = looked_up.where("open < 2").groupBy("shape", "plain").agg(*totals).join(patterns, ["shape", "plain"]).select(
        "pattern", "messages", "last_seq")
    if any(shape.split("/").count("**") > 1 for shape in shapes):
        # Chunks between two ** can stand anywhere, so these patterns are tested on each key that fits their ends.
        middle = looked_up.where("open > 1").join(patterns.select("shape", "plain", "pattern", _pattern_regex().alias("regex")), ["shape", "plain"])
        found = found.union(middle.where("concat('/', key) RLIKE regex").groupBy("pattern").agg(*totals))
    return patterns.select("pattern").join(found, "pattern", "left").select(
        "pattern", F.coalesce("messages", F.lit(0)).alias("messages"), "last_seq")
