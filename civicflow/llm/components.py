"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every id in ``links`` (columns ``a`` and ``b``).

    Alternates large-star and small-star rounds: every node points its larger,
    then its smaller neighbours to the smallest node it knows, until the links
    form stars. Rounds grow with the logarithm of the longest path. Minima are
    aggregations, so a node with very many links does not fill one task.
    Returns ``id`` and ``component``; ids without links are not listed.
    """
    spark = links.sparkSession
    edges = links.where("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct()
    edges, before = cut_lineage(spark, edges, "components"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.selectExpr("a AS id", "b AS component").union(
                edges.selectExpr("b AS id", "b AS component").distinct())
        before = state
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").selectExpr("b AS a", "m AS b").where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").selectExpr("b AS a", "m AS b").union(least.selectExpr("a", "m AS b"))
        edges = cut_lineage(spark, small.where("a <> b").distinct(), "components")
