"""Distributed ranking metrics.

The exact AUC is the Mann-Whitney statistic: for every positive row, the
negatives with a lower score plus half of those with an equal score. Rows
are first collapsed to one row per (group, distinct score) with positive and
negative counts, which also absorbs heavy ties; the negatives below each
score then come from bucketed prefix sums, so no group is sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.operators.cumulative import prefix_sums

LOGLOSS_EPS = 1e-15


def score_histogram(scored: DataFrame, group: Sequence[str], score: str = "pred",
                    label: str = "target", weight: str | None = None) -> DataFrame:
    """One row per (group, distinct score): ``n_pos`` and ``n_neg``."""
    w = F.col(weight) if weight else F.lit(1)
    return (scored.groupBy(*group, score)
            .agg(F.sum(F.when(F.col(label) == 1, w).otherwise(0)).alias("n_pos"),
                 F.sum(F.when(F.col(label) == 0, w).otherwise(0)).alias("n_neg")))


def auc_from_histogram(hist: DataFrame, group: Sequence[str], score: str = "pred",
                       ranges: int | None = None, bucket: str | None = None) -> DataFrame:
    """``group``, n, n_pos, n_neg and auc (null unless both classes occur).
    ``bucket`` as in :func:`~podium.operators.cumulative.prefix_sums`."""
    ranked = prefix_sums(hist, group, [F.col(score)], ["n_neg"], ranges, bucket=bucket)
    # Twice the Mann-Whitney count stays integral: 2 * below + ties.
    twice = F.col("n_pos") * (2 * F.col("n_neg_before") + F.col("n_neg"))
    agg = ranked.groupBy(*group).agg(
        F.sum(F.col("n_pos") + F.col("n_neg")).alias("n"),
        F.sum("n_pos").alias("n_pos"),
        F.sum("n_neg").alias("n_neg"),
        F.sum(twice.cast("decimal(38,0)")).alias("_twice"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("_twice").cast("double") / (2.0 * F.col("n_pos") * F.col("n_neg")))
    return agg.withColumn("auc", auc).drop("_twice")


def auc_by_group(scored: DataFrame, group: Sequence[str], score: str = "pred",
                 label: str = "target", ranges: int | None = None) -> DataFrame:
    """Exact AUC (ties count one half) of ``score`` against a 0/1 ``label``
    per group, with n, n_pos and n_neg."""
    return auc_from_histogram(score_histogram(scored, group, score, label), group, score, ranges)


def clipped_logloss(pred: str = "pred", label: str = "target"):
    """Per-row log loss with the prediction limited to [1e-15, 1 - 1e-15]."""
    p = F.least(F.greatest(F.col(pred), F.lit(LOGLOSS_EPS)), F.lit(1 - LOGLOSS_EPS))
    y = F.col(label)
    return -(y * F.log(p) + (1 - y) * F.log(1 - p))
