"""Classifier evaluation over a scored table.

Input rows carry ``y_true`` (0/1), ``y_pred`` (0/1) and ``y_prob`` plus any
group keys (model, split, fold). Every metric is a grouped aggregate, so a
group with no rows of some kind still gets its zero counts, and every ratio is
guarded (0 on a zero denominator, never an error).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.efficiency import div0
from courtside.operators.ordering import running_sums

EPS = 2.220446049250313e-16  # float64 machine epsilon, the probability clip for log loss


def confusion_counts(scored: DataFrame, by: list[str]) -> DataFrame:
    t, p = F.col("y_true"), F.col("y_pred")
    return scored.groupBy(*by).agg(
        F.count_if((t == 0) & (p == 0)).alias("tn"),
        F.count_if((t == 0) & (p == 1)).alias("fp"),
        F.count_if((t == 1) & (p == 0)).alias("fn"),
        F.count_if((t == 1) & (p == 1)).alias("tp"),
    )


def metric_columns() -> dict[str, Column]:
    tn, fp, fn, tp = (F.col(c).cast("double") for c in ("tn", "fp", "fn", "tp"))
    return {
        "accuracy": div0(tp + tn, tp + tn + fp + fn),
        "precision": div0(tp, tp + fp),
        "recall": div0(tp, tp + fn),
        "f1": div0(2 * tp, 2 * tp + fp + fn),
        "specificity": div0(tn, tn + fp),
    }


def classification_metrics(scored: DataFrame, by: list[str]) -> DataFrame:
    return confusion_counts(scored, by).withColumns(metric_columns())


def roc_auc(scored: DataFrame, by: list[str]) -> DataFrame:
    """Exact ROC AUC per group: the share of (positive, negative) pairs ranked
    correctly, ties counting half; null when a class is absent.

    Rows collapse to one per (group, score) first; the count of negatives
    below each score is a running sum computed bucket by bucket, so neither a
    large group nor the whole table passes through one task.
    """
    per_score = scored.groupBy(*by, "y_prob").agg(
        F.count_if(F.col("y_true") == 1).alias("pos"), F.count_if(F.col("y_true") == 0).alias("neg")
    )
    ranked = running_sums(per_score, by, ["y_prob"], ["neg"])
    pairs = F.col("pos") * (F.col("neg_cum") - F.col("neg") + 0.5 * F.col("neg"))
    agg = ranked.groupBy(*by).agg(
        F.sum(pairs).alias("_num"), F.sum("pos").alias("positives"), F.sum("neg").alias("negatives")
    )
    denom = F.col("positives") * F.col("negatives")
    return agg.select(
        *by,
        F.when(denom > 0, F.col("_num") / denom).alias("roc_auc"),
        F.col("positives").cast("long").alias("positives"),
        F.col("negatives").cast("long").alias("negatives"),
    )


def approx_roc_auc(scored: DataFrame, by: list[str], quantiles: int = 500, k: int = 8192) -> DataFrame:
    """ROC AUC from rank sketches of each group's positive and negative scores.

    One aggregate reads the rows once and merges the sketches across tasks, at
    about 200 kB each. The share of correctly ranked pairs is then taken over
    ``quantiles`` evenly spaced scores of either class, ties counting half.
    The expected error is at most 1 / quantiles plus both sketches' rank errors,
    which hold with high probability: together below 0.004 with the defaults.
    """
    label, ranks = F.col("y_true"), F.array(*(F.lit((i + 0.5) / quantiles) for i in range(quantiles)))
    sketched = scored.groupBy(*by).agg(
        *(F.kll_sketch_agg_double(F.when(label == y, F.col("y_prob")), F.lit(k)).alias(f"_{y}") for y in (0, 1)),
        F.count_if(label == 1).alias("positives"), F.count_if(label == 0).alias("negatives"))
    both = (F.col("positives") > 0) & (F.col("negatives") > 0)
    spread = sketched.select(*by, "positives", "negatives", *(
        F.when(both, F.kll_sketch_get_quantile_double(f"_{y}", ranks)).alias(f"_{y}") for y in (0, 1)))

    def below(score: Column) -> Column:
        return F.size(F.filter("_0", lambda q: q < score)) + F.size(F.filter("_0", lambda q: q <= score))

    wins = F.aggregate("_1", F.lit(0).cast("long"), lambda total, score: total + below(score))
    return spread.select(*by, F.when(both, wins / (2.0 * quantiles * quantiles)).alias("roc_auc"), "positives", "negatives")


def mean_log_loss(prob: str) -> Column:
    """Aggregate: mean log loss of the probabilities in ``prob``; null while a class is absent."""
    p = F.least(F.greatest(F.col(prob), F.lit(EPS)), F.lit(1 - EPS))
    y = F.col("y_true").cast("double")
    both = (F.count_if(F.col("y_true") == 1) > 0) & (F.count_if(F.col("y_true") == 0) > 0)
    return F.when(both, F.avg(-(y * F.ln(p) + (1 - y) * F.ln(1 - p))))


def log_loss(scored: DataFrame, by: list[str]) -> DataFrame:
    return scored.groupBy(*by).agg(mean_log_loss("y_prob").alias("log_loss"), F.count(F.lit(1)).alias("n"))


def implied_chance(odds: Column) -> Column:
    """The chance at which a bet at these American odds breaks even."""
    return F.when(odds < 0, -odds / (100 - odds)).otherwise(100 / (100 + odds))


def payout(odds: Column, stake: float) -> Column:
    """What a won bet pays beyond its stake at American odds."""
    return F.when(odds < 0, stake * 100 / F.abs(odds)).otherwise(stake * odds / 100)


def class_report(scored: DataFrame, by: list[str]) -> DataFrame:
    """Per-class precision, recall, F1 and support plus macro and weighted means."""
    c = confusion_counts(scored, by)
    tn, fp, fn, tp = (F.col(x).cast("double") for x in ("tn", "fp", "fn", "tp"))

    def f1(p: Column, r: Column) -> Column:
        return div0(2 * p * r, p + r)

    p1, r1 = div0(tp, tp + fp), div0(tp, tp + fn)
    p0, r0 = div0(tn, tn + fn), div0(tn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    n = s0 + s1

    def row(label: str, p: Column, r: Column, f: Column, support: Column) -> Column:
        return F.struct(
            F.lit(label).alias("class_label"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
            support.alias("support"),
        )

    rows = F.array(
        row("0", p0, r0, f1(p0, r0), s0),
        row("1", p1, r1, f1(p1, r1), s1),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1(p0, r0) + f1(p1, r1)) / 2, n),
        row(
            "weighted avg", div0(p0 * s0 + p1 * s1, n), div0(r0 * s0 + r1 * s1, n),
            div0(f1(p0, r0) * s0 + f1(p1, r1) * s1, n), n,
        ),
    )
    return c.select(*by, F.inline(rows)).withColumn("support", F.col("support").cast("long"))


def betting_backtest(scored: DataFrame, by: list[str], confidence: float = 0.6, odds: float = -110,
                     stake: float = 100.0) -> DataFrame:
    """Bet where ``y_prob > confidence``; a bet wins when the prediction was right."""
    payout = stake * 100 / abs(odds) if odds < 0 else stake * odds / 100
    bet = F.col("y_prob") > confidence
    agg = scored.groupBy(*by).agg(
        F.count_if(bet).alias("bets"), F.count_if(bet & (F.col("y_pred") == F.col("y_true"))).alias("wins")
    )
    bets, wins = F.col("bets").cast("double"), F.col("wins").cast("double")
    profit = wins * payout - (bets - wins) * stake
    return agg.select(
        *by, "bets", "wins", (F.col("bets") - F.col("wins")).alias("losses"),
        (bets * stake).alias("wagered"), profit.alias("profit"),
        div0(100 * profit, bets * stake).alias("roi"), div0(100 * wins, bets).alias("win_rate"),
    )


def threshold_grid(scored: DataFrame, by: list[str], thresholds: list[float] | None = None) -> DataFrame:
    """Metrics at each decision threshold (predict 1 when ``y_prob >= t``) and
    the best threshold by F1 per group, the smallest winning ties."""
    thresholds = thresholds or [round(0.05 * k, 2) for k in range(1, 20)]
    grid = scored.withColumn("threshold", F.explode(F.array(*[F.lit(t) for t in thresholds])))
    grid = grid.withColumn("y_pred", (F.col("y_prob") >= F.col("threshold")).cast("int"))
    m = classification_metrics(grid, [*by, "threshold"])
    # One row per group and threshold: a bounded window.
    w = Window.partitionBy(*by).orderBy(F.desc("f1"), F.asc("threshold"))
    return m.select(*by, "threshold", "accuracy", "precision", "recall", "f1", (F.row_number().over(w) == 1).alias("is_best"))


def calibration(scored: DataFrame, by: list[str], bins: int = 10) -> DataFrame:
    b = F.least(F.floor(F.col("y_prob") * bins).cast("int") + 1, F.lit(bins))
    return scored.groupBy(*by, b.alias("bin")).agg(
        F.count(F.lit(1)).alias("games"), F.avg("y_prob").alias("mean_prob"),
        F.avg(F.col("y_true").cast("double")).alias("positive_rate"),
    )


def ranked(metrics: DataFrame, key: str, metric: str, name: str) -> Column:
    w = Window.orderBy(F.desc_nulls_last(metric), F.asc(key))
    return F.row_number().over(w).alias(name)
