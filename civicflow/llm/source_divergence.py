"""Which sources of a language use words differently, and which words set each of them apart.

A count vectorizer learns, for every language, the terms that enough of its documents
have, and turns each document into an exact sparse vector. The vectors are summed per
source. Two sources are compared term by term only where both have the term. Where one
lacks it, its share is the same for all such terms, so their part follows from how often
each count occurs in the other source. Shares are whole billionths and all sums exact.
"""

from __future__ import annotations

from collections.abc import Iterable
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.llm.common import map_batches, texts_of
from civicflow.session import cut_lineage

#: ASCII letters as lower case, other ASCII characters as blanks; bytes of all other characters stay.
TERM_BYTES = bytes(b if b > 127 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))
ALL_TERMS = 2**31 - 1


def language_terms(docs: DataFrame) -> DataFrame:
    """``lang``, ``source`` and ``terms``: the text's terms as ``language|term``, in order, joined by blanks.

    Terms are runs of letters and non-ASCII characters, A-Z as a-z. The language is quoted,
    so that it has no blank.
    """
    def start():
        def name(text: str, lang: str) -> str:
            words = text.encode().translate(TERM_BYTES).split()
            mark = quote(lang, safe="").encode() + b"|"
            return (mark + (b" " + mark).join(words)).decode() if words else ""

        def work(batch: pa.RecordBatch) -> Iterable[dict]:
            yield {"lang": batch["lang"], "source": batch["source"],
                   "terms": list(map(name, texts_of(batch), batch["lang"].to_pylist()))}
        return work

    return map_batches(docs.select("lang", "source", "text"), start, "lang string, source string, terms string")


def share(count: str, total: str) -> Column:
    """Smoothed share of a term in billionths, at least 1. ``total`` includes 2 for every term."""
    return F.expr(f"1 + (1000000000BD * (CAST({count} AS DECIMAL(20, 0)) + 2)) DIV CAST({total} AS DECIMAL(20, 0))")


def difference(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) DIV ({p} + {q})")


def term_counts(docs: DataFrame, min_documents: int) -> tuple[DataFrame, DataFrame]:
    """(``lang``, ``source``, ``term_no``, ``n``) and (``term_no``, ``term``) of all terms kept.

    ``term_no`` stands for a term of one language. The vocabulary passes through the driver.
    """
    spark = docs.sparkSession
    # Terms carry their language, so one vectorizer holds a vocabulary for each. Both its passes read the written terms.
    named = cut_lineage(spark, language_terms(docs), "language-terms").where("terms <> ''").withColumn("terms", F.split("terms", " "))
    # An empty term in just enough rows, since a vocabulary must not be empty.
    filler = spark.range(min_documents).select(F.array(F.lit("")).alias("terms"))
    model = CountVectorizer(inputCol="terms", outputCol="vector", minDF=float(min_documents), vocabSize=ALL_TERMS).fit(
        named.select("terms").union(filler))
    vector = F.unwrap_udt("vector")
    counts = model.transform(named).select("lang", "source", F.explode(
        F.arrays_zip(vector["indices"].alias("term_no"), vector["values"].alias("n"))).alias("entry"))
    counts = counts.groupBy("lang", "source", "entry.term_no").agg(F.sum("entry.n").cast("long").alias("n"))
    terms = pd.DataFrame({"term": [term.rpartition("|")[2] for term in model.vocabulary]}).rename_axis("term_no").reset_index()
    return cut_lineage(spark, counts, "term-counts"), cut_lineage(
        spark, spark.createDataFrame(terms, "term_no int, term string"), "terms")


def _common_terms(counts: DataFrame) -> DataFrame:
    """For sources ``a`` and ``b``, what terms that both have add beyond their parts as one-sided terms.

    ``counts`` has a number ``no``, the share ``p`` and the share of absent terms ``absent``
    of each source. Every term is one row with an array of at most all sources. Tasks add up the
    pairs of many terms at once, so no pair of a single term is ever a row.
    """
    by_term = counts.groupBy("lang", "term_no").agg(F.sort_array(F.collect_list(F.struct("no", "p", "absent"))).alias("sources"))

    def start():
        def f(p, q):
            return (p - q) ** 2 // (p + q)

        def work(batch: pa.RecordBatch) -> Iterable[dict]:
            lists = batch["sources"]
            no, p, absent = (lists.flatten().field(i).to_numpy() for i in range(3))
            sizes = lists.value_lengths().to_numpy()
            left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(no))
            lang = np.repeat(np.array(batch["lang"].to_pylist(), object), sizes)
            for step in range(1, sizes.max()):
                a = np.flatnonzero(left > step)
                b = a + step
                extra = f(p[a], p[b]) - f(p[a], absent[b]) - f(absent[a], p[b]) + f(absent[a], absent[b])
                sums = pd.DataFrame({"lang": lang[a], "a": no[a], "b": no[b], "value": extra}).groupby(
                    ["lang", "a", "b"], as_index=False)["value"].sum()
                yield {c: sums[c].to_numpy() for c in sums}
        return work

    found = map_batches(by_term.select("lang", "sources"), start, "lang string, a int, b int, value bigint")
    return found.union(found.select("lang", "b", "a", "value"))


def audit(docs: DataFrame, min_documents: int = 10, top_terms: int = 10) -> DataFrame:
    """Compare the sources of each language in ``docs`` (``text``, ``lang``, ``source``; null counts as empty).

    Terms in at least ``min_documents`` documents of their language are kept. A term's
    share p of a source or language is 1 + floor(10^9 (count + 2) / (all counts + 2 terms)), and
    two shares differ by floor((p - q)^2 / (p + q)). Returns ``lang``, ``source``, ``part``,
    ``item``, ``value`` and ``rank``. Part ``pair`` holds every other source of the language, with
    the difference summed over all terms. Part ``term`` holds the ``top_terms`` terms that the source
    uses more than its language does. Largest values come first, equal ones by item. A
    source without terms is compared like any other; an empty table gives no rows. Other
    columns are ignored, and repeated rows count each.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts, terms = term_counts(docs, min_documents)
    of_language = counts.groupBy("lang", "term_no").agg(F.sum("n").alias("n"))
    languages = of_language.groupBy("lang").agg(F.count("*").alias("terms"), (F.sum("n") + 2 * F.count("*")).alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    sources = docs.select("lang", "source").distinct().join(languages, "lang", "left").join(totals, ["lang", "source"], "left")
    sources = sources.select(
        "lang", "source", "lang_total", F.coalesce("terms", F.lit(0)).alias("terms"),
        F.row_number().over(Window.partitionBy("lang").orderBy("source")).alias("no"),
        (F.coalesce("n", F.lit(0)) + 2 * F.col("terms")).alias("total")).withColumn("absent", share("0", "total"))
    sources = cut_lineage(docs.sparkSession, sources, "sources")
    shares = cut_lineage(docs.sparkSession, counts.join(sources, ["lang", "source"]).withColumn("p", share("n", "total")), "shares")

    other = sources.select("lang", F.col("no").alias("b"), F.col("absent").alias("other_absent"))
    neither = sources.withColumnRenamed("no", "a").join(other, "lang").where("a <> b").select(
        "lang", "a", "b", F.coalesce(F.col("terms") * difference("absent", "other_absent"), F.lit(0)).alias("value"))
    same_count = shares.groupBy("lang", F.col("no").alias("a"), "p", "absent").agg(F.count("*").alias("times"))
    one = same_count.join(other, "lang").where("a <> b").groupBy("lang", "a", "b").agg(F.sum(
        F.col("times") * (difference("p", "other_absent") - difference("absent", "other_absent"))).alias("value"))
    sums = neither.union(one).union(one.select("lang", "b", "a", "value")).union(_common_terms(shares)).groupBy(
        "lang", "a", "b").agg(F.sum("value").alias("value"))
    names = sources.select("lang", "no", "source")
    pairs = sums.join(names.withColumnRenamed("no", "a"), ["lang", "a"]).join(
        names.select("lang", F.col("no").alias("b"), F.col("source").alias("item")), ["lang", "b"])

    compared = shares.join(of_language.withColumnRenamed("n", "lang_n"), ["lang", "term_no"]).withColumn(
        "q", share("lang_n", "lang_total")).where("p > q").withColumn("value", difference("p", "q"))
    group = Window.partitionBy("lang", "source")
    # Equal values all pass here; their terms' names decide below.
    best = compared.withColumn("place", F.rank().over(group.orderBy(F.desc("value")))).where(F.col("place") <= top_terms)
    best = best.join(terms, "term_no").withColumnRenamed("term", "item")

    rank = F.row_number().over(group.orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).withColumn("rank", rank).select(columns).union(
        best.withColumn("part", F.lit("term")).withColumn("rank", rank).where(F.col("rank") <= top_terms).select(columns))
