"""Classification metrics over scored rows (label, prediction, score), optionally per model.

Class 1 is the positive class.  Counts come from one aggregation pass;
precision, recall and F1 are 0 on a zero denominator.  ROC points and the AUC
are exact: scores are reduced to distinct values with their positive and
negative counts, and cumulative counts come from :mod:`parcelwise.operators.ranking`,
never from a single-task window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelwise.functions import safe_ratio
from parcelwise.operators.ranking import running_totals


def _counts(scored: DataFrame, label: str, prediction: str, by: Sequence[str]) -> DataFrame:
    y, p = F.col(label), F.col(prediction)
    return scored.groupBy(*by).agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    )


def _rates() -> dict[str, Column]:
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return {
        "accuracy": safe_ratio(tp + tn, tp + fp + fn + tn),
        "precision": safe_ratio(tp, tp + fp),
        "recall": safe_ratio(tp, tp + fn),
        "f1": safe_ratio(2 * tp, 2 * tp + fp + fn),
    }


def threshold_metrics(
    scored: DataFrame, label: str = "label", prediction: str = "prediction", by: Sequence[str] = ()
) -> DataFrame:
    """Accuracy and class-1 precision, recall and F1 (one row per ``by`` group)."""
    rates = _rates()
    return _counts(scored, label, prediction, by).select(*by, *[rates[k].alias(k) for k in rates])


def confusion_matrix(
    scored: DataFrame, label: str = "label", prediction: str = "prediction", by: Sequence[str] = ()
) -> DataFrame:
    """Four rows per group, one per (label, prediction) cell, zero cells included.

    One aggregation produces the four counts; ``stack`` turns them into rows,
    so no grid join is needed.
    """
    counts = _counts(scored, label, prediction, by)
    cells = "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (label, prediction, n)"
    return counts.select(*by, F.expr(cells)).select(
        *by, F.col("label").cast("int"), F.col("prediction").cast("int"), F.col("n").cast("bigint")
    )


def classification_report(
    scored: DataFrame, label: str = "label", prediction: str = "prediction", by: Sequence[str] = ()
) -> DataFrame:
    """Per-class precision, recall, F1 and support, plus accuracy, macro and weighted averages."""
    c = _counts(scored, label, prediction, by)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    p1, r1 = safe_ratio(tp, tp + fp), safe_ratio(tp, tp + fn)
    p0, r0 = safe_ratio(tn, tn + fn), safe_ratio(tn, tn + fp)
    f1_1, f1_0 = safe_ratio(2 * tp, 2 * tp + fp + fn), safe_ratio(2 * tn, 2 * tn + fn + fp)
    s1, s0 = tp + fn, tn + fp
    stats = c.select(
        *by,
        p0.alias("p0"), r0.alias("r0"), f1_0.alias("f0"), s0.alias("s0"),
        p1.alias("p1"), r1.alias("r1"), f1_1.alias("f1"), s1.alias("s1"),
        safe_ratio(tp + tn, n).alias("acc"), n.alias("n"),
    )

    def weighted(a: str, b: str) -> Column:
        return safe_ratio(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("n"))

    null = F.lit(None).cast("double")

    def row(name: str, p: Column, r: Column, f: Column, support: Column) -> Column:
        return F.struct(F.lit(name).alias("row_name"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        support.cast("bigint").alias("support"))

    rows = F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        row("accuracy", null, null, F.col("acc"), F.col("n")),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1")) / 2, F.col("n")),
        row("weighted avg", weighted("p0", "p1"), weighted("r0", "r1"), weighted("f0", "f1"), F.col("n")),
    )
    out = stats.select(*by, F.inline(rows))
    return out.select(
        *by, "row_name", F.col("precision").cast("double"), F.col("recall").cast("double"),
        F.col("f1").cast("double"), F.col("support").cast("bigint"),
    )


def _score_counts(scored: DataFrame, label: str, score: str, by: Sequence[str]) -> DataFrame:
    """Distinct (group, score) rows with their positive and negative counts."""
    y = F.col(label)
    return scored.groupBy(*by, F.col(score).cast("double").alias("threshold")).agg(
        F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg")
    )


def roc_auc(scored: DataFrame, label: str = "label", score: str = "score", by: Sequence[str] = ()) -> DataFrame:
    """Exact ROC AUC per group: the share of (positive, negative) pairs ranked correctly, ties half.

    Computed as sum over distinct scores of pos x (negatives below + neg / 2),
    divided by P x N; null when either class is absent.
    """
    points = _score_counts(scored, label, score, by)
    ranked = running_totals(points, "threshold", ["neg"], by=by)
    agg = ranked.groupBy(*by).agg(
        F.sum(F.col("pos").cast("double") * (F.col("neg_before") + F.col("neg") / 2.0)).alias("_pairs"),
        F.sum("pos").alias("_p"),
        F.sum("neg").alias("_n"),
    )
    auc = F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_pairs") / (F.col("_p") * F.col("_n")))
    return agg.select(*by, auc.cast("double").alias("roc_auc"))


def _curve_points(scored: DataFrame, label: str, score: str, by: Sequence[str]) -> DataFrame:
    """One row per distinct score: ``threshold, fp, tp`` and its 1-based number ``_i`` from the top."""
    points = _score_counts(scored, label, score, by).withColumn("_desc", -F.col("threshold")).withColumn(
        "_one", F.lit(1)
    )
    ranked = running_totals(points, "_desc", ["pos", "neg", "_one"], by=by)
    return ranked.select(
        *by, "threshold",
        (F.col("neg_before") + F.col("neg")).cast("bigint").alias("fp"),
        (F.col("pos_before") + F.col("pos")).cast("bigint").alias("tp"),
        (F.col("_one_before") + 1).cast("bigint").alias("_i"),
    )


def _with_rates(curve: DataFrame, scored: DataFrame, label: str, by: Sequence[str]) -> DataFrame:
    """Add the origin row per group and the false- and true-positive rates."""
    y = F.col(label)
    totals = scored.groupBy(*by).agg(F.count_if(y == 1).alias("_P"), F.count_if(y == 0).alias("_N"))
    origin = totals.select(*by, F.lit(None).cast("double").alias("threshold"),
                           F.lit(0).cast("bigint").alias("fp"), F.lit(0).cast("bigint").alias("tp"))
    full = curve.select(*by, "threshold", "fp", "tp").unionByName(origin)
    joined = full.join(F.broadcast(totals), list(by)) if by else _with_totals(full, totals)
    return joined.select(
        *by, "threshold", "fp", "tp",
        F.try_divide(F.col("fp").cast("double"), F.col("_N").cast("double")).alias("fpr"),
        F.try_divide(F.col("tp").cast("double"), F.col("_P").cast("double")).alias("tpr"),
    )


def roc_curve(scored: DataFrame, label: str = "label", score: str = "score", by: Sequence[str] = ()) -> DataFrame:
    """One row per distinct score: counts and rates of rows scored at least that high, plus the origin."""
    return _with_rates(_curve_points(scored, label, score, by), scored, label, by)


def _with_totals(curve: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach the single-row class totals to every curve row through a constant key."""
    key = "_one"
    return curve.withColumn(key, F.lit(1)).join(F.broadcast(totals.withColumn(key, F.lit(1))), key).drop(key)


def thinned_roc_curve(
    scored: DataFrame, label: str = "label", score: str = "score", by: Sequence[str] = ()
) -> DataFrame:
    """The ROC curve without interior points whose step in equals their step out; ends and origin kept.

    Points are numbered in descending-threshold order by the same exact
    running count that builds the curve, and each point meets its
    neighbours through equi-joins on the number, so no global window is needed.
    """
    by = list(by)
    pts = _curve_points(scored, label, score, by)
    prev = pts.select(*by, (F.col("_i") + 1).alias("_i"), F.col("fp").alias("_pfp"), F.col("tp").alias("_ptp"))
    nxt = pts.select(*by, (F.col("_i") - 1).alias("_i"), F.col("fp").alias("_nfp"), F.col("tp").alias("_ntp"))
    joined = pts.join(prev, [*by, "_i"], "left").join(nxt, [*by, "_i"], "left")
    turn = ((F.col("_pfp") - 2 * F.col("fp") + F.col("_nfp")) != 0) | (
        (F.col("_ptp") - 2 * F.col("tp") + F.col("_ntp")) != 0
    )
    keep = F.col("_pfp").isNull() | F.col("_nfp").isNull() | turn
    return _with_rates(joined.where(keep), scored, label, by)


def model_metrics(
    scored: DataFrame, label: str = "label", prediction: str = "prediction", score: str = "score",
    by: Sequence[str] = ("model",),
) -> DataFrame:
    """One row per group with accuracy, precision, recall, F1 and ROC AUC."""
    rates = threshold_metrics(scored, label, prediction, by)
    auc = roc_auc(scored, label, score, by)
    if by:
        return rates.join(auc, list(by), "left")
    return _with_totals(rates, auc)
