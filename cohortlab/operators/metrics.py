"""Ranking metrics per group: ROC points, AUROC, precision-recall areas, confusion counts.

Scores are first reduced to one row per (group, distinct score) with positive and
negative counts, a map-side aggregate. Running totals from the highest score down
come from `running_within`, so one group with millions of distinct scores is still
spread over many tasks. Neighbouring points are paired by a join on position, not
by a window over the whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.columns import safe_ratio
from cohortlab.operators.ranking import running_within


def score_points(df: DataFrame, by: list[str], score: str = "score", label: str = "status") -> DataFrame:
    """Per group and distinct score, in descending score order: counts, running totals, class sizes.

    Columns: by..., threshold, pos, neg, tp, fp (rows with score >= threshold), idx (1-based), P, N.
    """
    if not by:
        raise ValueError("score_points needs at least one grouping column")
    rows = df.where(F.col(score).isNotNull())
    grouped = rows.groupBy(*by, F.col(score).alias("threshold")).agg(
        F.sum(F.col(label).cast("long")).alias("pos"),
        F.sum((1 - F.col(label)).cast("long")).alias("neg"))
    ranked = running_within(grouped, by, [F.desc("threshold")], {"tp": "pos", "fp": "neg"}, index="idx")
    totals = grouped.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return ranked.join(totals, by, "inner")


def roc_curve(df: DataFrame, by: list[str], score: str = "score", label: str = "status") -> DataFrame:
    """(by..., threshold, fpr, tpr): the origin plus one point per distinct score.

    A point between the first and the last threshold is dropped when its false and
    true positive increments equal those of the next point (collinear points).
    """
    pts = score_points(df, by, score, label)
    nxt = pts.select(*by, (F.col("idx") - 1).alias("idx"), F.col("pos").alias("_npos"), F.col("neg").alias("_nneg"))
    last = pts.groupBy(*by).agg(F.max("idx").alias("_last"))
    marked = pts.join(nxt, by + ["idx"], "left").join(last, by, "inner")
    collinear = (F.col("_npos") == F.col("pos")) & (F.col("_nneg") == F.col("neg"))
    keep = (F.col("idx") == 1) | (F.col("idx") == F.col("_last")) | ~F.coalesce(collinear, F.lit(False))
    points = marked.where(keep).select(*by, F.col("threshold").cast("double"),
                                       safe_ratio(F.col("fp"), F.col("N")).alias("fpr"),
                                       safe_ratio(F.col("tp"), F.col("P")).alias("tpr"))
    origin = pts.select(*by).distinct().select(*by, F.lit(None).cast("double").alias("threshold"),
                                               F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return origin.unionByName(points)


def auroc(df: DataFrame, by: list[str], score: str = "score", label: str = "status") -> DataFrame:
    """Exact area under the ROC curve with ties counted half; null for a one-class group.

    AUROC = sum over scores of pos(s) * (negatives below s + neg(s) / 2) / (P * N).
    """
    pts = score_points(df, by, score, label)
    term = F.col("pos") * ((F.col("N") - F.col("fp")) + F.col("neg") / F.lit(2.0))
    agg = pts.groupBy(*by).agg(F.sum(term).alias("_s"), F.first("P").alias("P"), F.first("N").alias("N"))
    return agg.select(*by, F.col("P").alias("positives"), (F.col("P") + F.col("N")).alias("n"),
                      F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_s") / (F.col("P") * F.col("N")))
                      .alias("auroc"))


def auprc(df: DataFrame, by: list[str], score: str = "score", label: str = "status") -> DataFrame:
    """Trapezoid area from (recall 0, precision 1) and step-wise average precision; null without positives."""
    pts = score_points(df, by, score, label).withColumn("_prec", F.col("tp") / (F.col("tp") + F.col("fp")))
    prev = pts.select(*by, (F.col("idx") + 1).alias("idx"), F.col("_prec").alias("_pprec"))
    joined = pts.join(prev, by + ["idx"], "left").withColumn("_pprec", F.coalesce("_pprec", F.lit(1.0)))
    step = safe_ratio(F.col("pos"), F.col("P"))
    agg = joined.groupBy(*by).agg(
        F.sum(step * (F.col("_prec") + F.col("_pprec")) / F.lit(2.0)).alias("auprc_trapezoid"),
        F.sum(step * F.col("_prec")).alias("average_precision"),
        F.first("P").alias("P"))
    return agg.select(*by, *[F.when(F.col("P") > 0, F.col(c)).alias(c) for c in ("auprc_trapezoid",
                                                                                  "average_precision")])


def lower_median(df: DataFrame, by: list[str], score: str = "score") -> DataFrame:
    """Per group, the lower middle value of the scores (the median of an odd count)."""
    return (df.where(F.col(score).isNotNull()).groupBy(*by)
            .agg(F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {score})").alias("threshold")))


def confusion_matrix(df: DataFrame, by: list[str], thresholds: DataFrame, score: str = "score",
                     label: str = "status") -> DataFrame:
    """Four rows per group (truth, predicted in 1/0, positives first), zeros included."""
    rows = df.where(F.col(score).isNotNull()).join(thresholds, by, "inner")
    pred = (F.col(score) >= F.col("threshold")).cast("int")
    counts = rows.groupBy(*by).agg(
        F.count_if((F.col(label) == 1) & (pred == 1)).alias("tp"),
        F.count_if((F.col(label) == 1) & (pred == 0)).alias("fn"),
        F.count_if((F.col(label) == 0) & (pred == 1)).alias("fp"),
        F.count_if((F.col(label) == 0) & (pred == 0)).alias("tn"))
    cells = F.array(
        F.struct(F.lit(1).alias("truth"), F.lit(1).alias("predicted"), F.col("tp").alias("n")),
        F.struct(F.lit(1).alias("truth"), F.lit(0).alias("predicted"), F.col("fn").alias("n")),
        F.struct(F.lit(0).alias("truth"), F.lit(1).alias("predicted"), F.col("fp").alias("n")),
        F.struct(F.lit(0).alias("truth"), F.lit(0).alias("predicted"), F.col("tn").alias("n")))
    return (counts.select(*by, F.explode(cells).alias("c"))
            .select(*by, F.col("c.truth").cast("int").alias("truth"), F.col("c.predicted").cast("int").alias("predicted"),
                    F.col("c.n").cast("long").alias("n")))


def threshold_metrics(confusion: DataFrame, by: list[str]) -> DataFrame:
    """F1, accuracy, balanced accuracy, precision and recall from confusion counts."""
    def cell(t, p):
        return F.sum(F.when((F.col("truth") == t) & (F.col("predicted") == p), F.col("n")).otherwise(0))
    c = confusion.groupBy(*by).agg(cell(1, 1).alias("tp"), cell(1, 0).alias("fn"),
                                   cell(0, 1).alias("fp"), cell(0, 0).alias("tn"))
    recall = safe_ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    specificity = safe_ratio(F.col("tn"), F.col("tn") + F.col("fp"))
    return c.select(*by,
                    safe_ratio(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")).alias("f1"),
                    safe_ratio(F.col("tp") + F.col("tn"), F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn"))
                    .alias("accuracy"),
                    ((recall + specificity) / F.lit(2.0)).alias("balanced_accuracy"),
                    safe_ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
                    recall.alias("recall"))


def roc_at_fpr(roc: DataFrame, by: list[str], probes: list[float]) -> DataFrame:
    """Per curve and probe: the smallest point fpr >= probe, and the lowest and highest tpr there."""
    exploded = (roc.where(F.col("fpr").isNotNull())
                .withColumn("probe", F.explode(F.array(*[F.lit(float(p)) for p in probes])))
                .where(F.col("fpr") >= F.col("probe")))
    at = exploded.groupBy(*by, "probe").agg(F.min("fpr").alias("fpr_at"))
    return (exploded.join(at, by + ["probe"]).where(F.col("fpr") == F.col("fpr_at"))
            .groupBy(*by, "probe", "fpr_at").agg(F.min("tpr").alias("tpr_low"), F.max("tpr").alias("tpr_high")))
