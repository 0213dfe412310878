"""Reject documents whose statistics are far from what is usual for their language and source.

"Usual" is a minimum-covariance-determinant estimate: the mean and covariance
of the most concentrated part of each group, found by repeatedly keeping the
documents nearest to the last estimate. Junk in a source cannot pull it along.
The estimate of every source is drawn towards that of its language, the less the
more documents it has.
All steps are aggregations over one narrow table, so a source with a third of
all documents is summed in parallel.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.llm import statistics
from civicflow.llm.bpe import slices
from civicflow.llm.common import map_batches, texts_of
from civicflow.session import cut_lineage

#: Transformed statistics, and the least standard deviation each is given: a
#: source whose clean texts all lack symbols must not reject a text for one.
FEATURES = {
    "word_length": ("ln((word_chars + 50) / (n_words + 10))", 0.10),
    "symbols": ("ln(1 + 10 * n_symbols / (n_words + 10))", 0.25),
    "marks": ("ln(1 + 4 * marks / (n_words + 10))", 0.20),
    "upper": ("ln(1 + 10 * upper / (word_chars + 50))", 0.12),
    "repeated": ("n_repeat_words / (n_words + 10)", 0.06),
    "doubled": ("doubled_words / (n_words + 10)", 0.04),
}
#: Part of a group that its estimate rests on.
CORE = 0.75
#: Squared distances beyond this are outliers. Six normal statistics exceed it once in 10^9 texts.
CUTOFF = 55.0
#: Median of the squared distance of six normal statistics, to which distances are scaled.
MEDIAN = 5.348
#: The language's estimate counts as much as so many documents of the source.
PRIOR_DOCUMENTS = 20
STEPS = 3


def text_statistics(docs: DataFrame) -> DataFrame:
    """``statistics.measure`` of every whole text beside ``doc_id``, ``lang`` and ``source``."""
    def start():
        def work(batch):
            for part in slices(batch, 2048):
                counts = np.array([statistics.measure(t) for t in texts_of(part)])
                yield {c: part.column(c) for c in ("doc_id", "lang", "source")} | dict(zip(statistics.NAMES, counts.T))
        return work

    return map_batches(docs.select("doc_id", "lang", "source", "text"), start, "doc_id long, lang string, source string, "
                       + ", ".join(f"{c} long" for c in statistics.NAMES))


def _distance() -> Column:
    """Squared Mahalanobis distance from the columns ``centre`` and ``precision``."""
    gaps = [F.col(c) - F.col("centre")[i] for i, c in enumerate(FEATURES)]
    n = len(gaps)
    return sum((gaps[i] * gaps[j] * F.col("precision")[i * n + j] for i in range(n) for j in range(n)), F.lit(0.0))


def _estimates(moments: DataFrame) -> DataFrame:
    """Centre and inverse covariance of every group, from its means and covariances."""
    floor = np.diag([least ** 2 for _, least in FEATURES.values()])
    n = len(FEATURES)

    def start():
        def work(batch):
            centre = np.array(batch.column("centre").to_pylist(), float).reshape(-1, n)
            spread = np.nan_to_num(np.array(batch.column("spread").to_pylist(), float).reshape(-1, n, n))
            yield {"grp": batch.column("grp"), "centre": centre.tolist(), "spread": spread.reshape(-1, n * n).tolist(),
                   "precision": np.linalg.inv(spread + floor).reshape(-1, n * n).tolist()}
        return work

    return map_batches(moments, start, "grp string, centre array<double>, spread array<double>, precision array<double>")


def _moments(rows: DataFrame) -> DataFrame:
    names = list(FEATURES)
    return rows.groupBy("grp").agg(
        F.array(*(F.avg(c) for c in names)).alias("centre"),
        F.array(*(F.covar_pop(a, b) for a in names for b in names)).alias("spread"))


def judge(stats: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``distance`` and ``kept`` to a table of statistics.

    A text fails the base rules if it has fewer than 20 words or if over 30 %
    of its words stand in repeated windows. It is kept if it passes them and is
    no outlier of its group. Null languages and sources are groups of their own.
    """
    spark = stats.sparkSession
    rows = stats.withColumns({c: F.expr(formula) for c, (formula, _) in FEATURES.items()}).withColumn(
        "base_failed", F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words"))
    rows = cut_lineage(spark, rows.withColumns({
        "grp": F.to_json(F.struct("lang", "source")), "pool": F.concat(F.lit("all of "), F.to_json(F.struct("lang")))}),
        "quality-statistics")
    good = rows.where("NOT base_failed")
    usable = good.withColumn("grp", F.explode(F.array("grp", "pool")))

    middle = usable.groupBy("grp").agg(*(F.percentile_approx(c, 0.5, 1000).alias(c) for c in FEATURES))
    n = len(FEATURES)
    spread = F.lit([0.0] * (n * n))
    model = _estimates(middle.select("grp", F.array(*FEATURES).alias("centre"), spread.alias("spread")))
    for _ in range(STEPS):
        model = cut_lineage(spark, model, "quality-estimates")
        near = usable.join(model, "grp").withColumn("distance", _distance())
        core = near.groupBy("grp").agg(F.percentile_approx("distance", CORE, 1000).alias("edge"))
        model = _estimates(_moments(near.join(core, "grp").where("distance <= edge")))
    model = cut_lineage(spark, model, "quality-estimates")
    # How much a source's own estimate counts grows smoothly with its documents.
    sources = good.groupBy("grp", "pool").agg((F.count("*") / (F.count("*") + PRIOR_DOCUMENTS)).alias("own"))
    common = model.select(F.col("grp").alias("pool"), F.col("centre").alias("_centre"), F.col("spread").alias("_spread"))
    drawn = lambda c: F.zip_with(c, "_" + c, lambda a, b: F.col("own") * a + (1 - F.col("own")) * b).alias(c)
    both = cut_lineage(spark, sources.join(model, "grp").join(common, "pool").select("grp", "pool", "own", drawn("centre"), drawn("spread")),
                       "quality-sources")
    model = cut_lineage(spark, _estimates(both.select("grp", "centre", "spread")), "quality-estimates")
    far = usable.withColumnRenamed("grp", "_of").withColumn("grp", F.to_json(F.struct("lang", "source"))).join(
        model, "grp").withColumn("distance", _distance())
    scales = cut_lineage(spark, far.groupBy("_of").agg(
        F.greatest(F.percentile_approx("distance", 0.5, 1000) / MEDIAN, F.lit(1.0)).alias("scale")), "quality-scales")
    scale = both.select("grp", "pool", "own").join(scales.withColumnRenamed("_of", "grp"), "grp").join(
        scales.select(F.col("_of").alias("pool"), F.col("scale").alias("_scale")), "pool").select(
        "grp", (F.col("own") * F.col("scale") + (1 - F.col("own")) * F.col("_scale")).alias("scale"))
    judged = rows.join(model.join(scale, "grp"), "grp", "left").withColumn("distance", _distance() / F.col("scale"))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= CUTOFF)).select(
        *stats.columns, "base_failed", "distance", "kept")


def apply_quality_rules(docs: DataFrame) -> DataFrame:
    """Statistics and verdict of every document (``doc_id``, ``text``, ``lang``, ``source``).

    A null or empty text has no words and fails; repeated rows are judged alike.
    """
    return judge(text_statistics(docs))
