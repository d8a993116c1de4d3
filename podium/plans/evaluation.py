"""Scoring of the contestants' held-out predictions against the train labels.

Every metric starts from the same scored rows: the latest upload per run and
member, with a prediction, for labelled train members. Rank metrics (AUC,
F1 over thresholds, gains) work on a per-run histogram of distinct scores,
which absorbs ties and is walked with bucketed prefix sums instead of one
sorted task per run.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.functions.clean import clean_country
from podium.operators.cumulative import prefix_sums
from podium.operators.dedupe import latest_predictions
from podium.operators.metrics import auc_by_group, auc_from_histogram, clipped_logloss, score_histogram
from podium.plans.folds import TRAIN
from podium.session import materialize
from podium.sources.tables import Tables


def scored_predictions(preds: DataFrame, members: DataFrame, extra_member_cols: tuple[str, ...] = ()) -> DataFrame:
    """Latest non-null prediction per (run, member) for labelled train members."""
    labelled = members.filter((F.col("split") == TRAIN) & F.col("target").isNotNull()) \
        .select("member_id", "target", *extra_member_cols)
    latest = latest_predictions(preds, require_pred=True)
    return latest.join(labelled, "member_id") \
        .select("run_id", "member_id", "fold", "pred", "target", *extra_member_cols)


def oof_auc_by_run_frame(preds: DataFrame, members: DataFrame) -> DataFrame:
    res = auc_by_group(scored_predictions(preds, members), ["run_id"])
    return res.filter(F.col("auc").isNotNull()).select("run_id", "n", "n_pos", "auc")


def oof_auc_by_run(spark: SparkSession, base: str) -> DataFrame:
    """Cross-validated AUC of each run's held-out predictions."""
    t = Tables(spark, base)
    return oof_auc_by_run_frame(t.preds, t.members)


def fold_metrics_frame(preds: DataFrame, members: DataFrame) -> DataFrame:
    scored = scored_predictions(preds, members).filter(F.col("fold").isNotNull())
    hist = score_histogram(scored, ["run_id", "fold"])
    # Log loss also only needs the histogram: each distinct score contributes
    # its positives' and negatives' losses times their counts.
    p = F.least(F.greatest(F.col("pred"), F.lit(1e-15)), F.lit(1 - 1e-15))
    loss = hist.groupBy("run_id", "fold").agg(
        F.sum(-(F.col("n_pos") * F.log(p) + F.col("n_neg") * F.log(1 - p))).alias("_loss"))
    auc = auc_from_histogram(hist, ["run_id", "fold"])
    out = auc.join(loss, ["run_id", "fold"])
    return out.select("run_id", "fold", "n", "n_pos", "auc", (F.col("_loss") / F.col("n")).alias("logloss"))


def fold_metrics(spark: SparkSession, base: str) -> DataFrame:
    """AUC and log loss per run and fold."""
    t = Tables(spark, base)
    return fold_metrics_frame(t.preds, t.members)


def classification_metrics_frame(preds: DataFrame, members: DataFrame, threshold: float = 0.5) -> DataFrame:
    s = scored_predictions(preds, members)
    pos, y = F.col("pred") >= threshold, F.col("target") == 1
    agg = s.groupBy("run_id").agg(
        F.count_if(pos & y).alias("tp"), F.count_if(pos & ~y).alias("fp"),
        F.count_if(~pos & ~y).alias("tn"), F.count_if(~pos & y).alias("fn"),
        F.count(F.lit(1)).alias("_n"), F.avg(clipped_logloss()).alias("logloss"))
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    return agg.select("run_id", "tp", "fp", "tn", "fn",
                      F.try_divide(tp, tp + fp).alias("precision"), F.try_divide(tp, tp + fn).alias("recall"),
                      F.try_divide(2 * tp, 2 * tp + fp + fn).alias("f1"),
                      F.try_divide(tp + tn, F.col("_n")).alias("accuracy"), "logloss")


def classification_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Confusion counts, precision, recall, F1, accuracy at 0.5 and log loss per run."""
    t = Tables(spark, base)
    return classification_metrics_frame(t.preds, t.members)


def best_f1_threshold_frame(preds: DataFrame, members: DataFrame) -> DataFrame:
    hist = score_histogram(scored_predictions(preds, members), ["run_id"])
    walked = prefix_sums(hist, ["run_id"], [F.col("pred")], ["n_pos", "n_neg"])
    totals = hist.groupBy("run_id").agg(F.sum("n_pos").alias("_P"), F.sum("n_neg").alias("_N"))
    walked = walked.join(totals, "run_id").filter(F.col("_P") > 0)
    tp = F.col("_P") - F.col("n_pos_before")
    fp = F.col("_N") - F.col("n_neg_before")
    fn = F.col("n_pos_before")
    cand = walked.select("run_id", F.col("pred").alias("threshold"),
                         F.try_divide(2 * tp, 2 * tp + fp + fn).alias("f1"),
                         F.try_divide(tp, tp + fp).alias("precision"), F.try_divide(tp, tp + fn).alias("recall"))
    best = cand.groupBy("run_id").agg(F.max(F.struct("f1", "threshold", "precision", "recall")).alias("b"))
    return best.select("run_id", "b.threshold", "b.f1", "b.precision", "b.recall")


def best_f1_threshold(spark: SparkSession, base: str) -> DataFrame:
    """Per run, the threshold with the highest F1 (ties to the larger threshold)."""
    t = Tables(spark, base)
    return best_f1_threshold_frame(t.preds, t.members)


def calibration_bins_frame(preds: DataFrame, members: DataFrame, bins: int = 10) -> DataFrame:
    s = scored_predictions(preds, members)
    b = F.least(F.floor(F.col("pred") * bins), F.lit(bins - 1)).cast("int")
    return s.groupBy("run_id", b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("pred").alias("mean_pred"), F.avg("target").cast("double").alias("pos_rate"))


def calibration_bins(spark: SparkSession, base: str) -> DataFrame:
    """Per run, mean prediction against positive rate in ten probability bins."""
    t = Tables(spark, base)
    return calibration_bins_frame(t.preds, t.members)


def gain_table_frame(preds: DataFrame, members: DataFrame, groups: int = 10) -> DataFrame:
    s = scored_predictions(preds, members).withColumn("_one", F.lit(1))
    numbered = prefix_sums(s, ["run_id"], [F.col("pred").desc(), F.col("member_id").asc()], ["_one"])
    sizes = s.groupBy("run_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("target").alias("_P"))
    numbered = numbered.join(sizes, "run_id")
    decile = (1 + F.floor(F.lit(groups) * F.col("_one_before") / F.col("_n"))).cast("int")
    d = numbered.groupBy("run_id", decile.alias("decile"), "_n", "_P").agg(
        F.count(F.lit(1)).alias("n"), F.sum("target").cast("bigint").alias("n_pos"))
    # At most ``groups`` rows per run: the running total is over a tiny table.
    w = Window.partitionBy("run_id").orderBy("decile").rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_cum", F.sum("n_pos").over(w))
    pos_rate = F.col("n_pos") / F.col("n")
    return d.select("run_id", "decile", "n", "n_pos", pos_rate.alias("pos_rate"),
                    F.when(F.col("_P") > 0, F.col("_cum") / F.col("_P")).alias("cum_gain"),
                    F.when(F.col("_P") > 0, pos_rate / (F.col("_P") / F.col("_n"))).alias("lift"))


def gain_table(spark: SparkSession, base: str) -> DataFrame:
    """Per run, decile gain and lift of the held-out predictions, best scores first."""
    t = Tables(spark, base)
    return gain_table_frame(t.preds, t.members)


def segment_auc_frame(preds: DataFrame, members: DataFrame) -> DataFrame:
    m = members.withColumn("country", clean_country())
    res = auc_by_group(scored_predictions(preds, m, ("country",)), ["run_id", "country"])
    return res.filter(F.col("auc").isNotNull()).select("run_id", "country", "n", "n_pos", "auc")


def segment_auc(spark: SparkSession, base: str) -> DataFrame:
    """Held-out AUC per run and member country."""
    t = Tables(spark, base)
    return segment_auc_frame(t.preds, t.members)


# Quantiles of a run's scores that bound the bins of its histogram. Each bin
# holds about this share of the rows, so ties within bins move the AUC by less
# than half of it.
QUANTILES = 4096


def binned_scores(scored: DataFrame, quantiles: int) -> DataFrame:
    """Add ``_bin``, the place of ``pred`` among its run's own quantiles.

    A score equal to a quantile has a bin of its own. The driver holds the
    quantiles of each run, however many rows there are.
    """
    steps = [i / quantiles for i in range(quantiles + 1)]
    found = scored.groupBy("run_id").agg(F.percentile_approx("pred", steps, 10 * quantiles).alias("q")).collect()
    edges = {r.run_id: np.unique(r.q) for r in found}

    @F.pandas_udf("int")
    def place(run: pd.Series, pred: pd.Series) -> pd.Series:
        out = pd.Series(0, index=run.index)
        for run_id, part in pred.groupby(run):
            q = edges[run_id]
            out[part.index] = np.searchsorted(q, part, "left") + np.searchsorted(q, part, "right")
        return out

    return scored.withColumn("_bin", place("run_id", "pred"))


def approx_auc_frame(preds: DataFrame, members: DataFrame, quantiles: int = QUANTILES) -> DataFrame:
    """AUC from a histogram of bounded size per run; only pairs that share a
    bin are counted as ties."""
    s = materialize(scored_predictions(preds, members).select("run_id", "pred", "target"))
    hist = score_histogram(binned_scores(s, quantiles), ["run_id"], "_bin").withColumn("_all", F.lit(0))  # a run's bins fit in one task
    res = auc_from_histogram(hist, ["run_id"], "_bin", bucket="_all")
    return res.filter(F.col("auc").isNotNull()).select("run_id", "n", "n_pos", F.col("auc").alias("auc_approx"))


def approx_auc(spark: SparkSession, base: str) -> DataFrame:
    """Per run, an AUC from a bounded score histogram, for very large prediction sets."""
    t = Tables(spark, base)
    return approx_auc_frame(t.preds, t.members)


BOOTSTRAP_QUANTILES = 1024
BOOTSTRAP_RESAMPLES = 2000


def _bootstrap_group(resamples: int, seed: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_bin")
        pos = pdf["n_pos"].to_numpy(dtype=np.float64)
        neg = pdf["n_neg"].to_numpy(dtype=np.float64)
        run_id = int(pdf["run_id"].iloc[0])
        rng = np.random.default_rng([seed, run_id])
        aucs = []
        for start in range(0, resamples, 50):
            k = min(50, resamples - start)
            # n rows drawn with replacement fall into the bins of both classes.
            rows = np.concatenate([pos, neg])
            drawn = rng.multinomial(int(rows.sum()), rows / rows.sum(), size=k).astype(np.float64)
            wp, wn = drawn[:, :pos.size], drawn[:, pos.size:]
            below = np.cumsum(wn, axis=1) - wn
            num = (wp * (below + 0.5 * wn)).sum(axis=1)
            den = wp.sum(axis=1) * wn.sum(axis=1)
            aucs.append(np.where(den > 0, num / np.where(den > 0, den, 1), np.nan))
        a = np.concatenate(aucs)
        a = a[~np.isnan(a)]
        return pd.DataFrame({"run_id": [run_id], "lo": [float(np.quantile(a, 0.025))],
                             "hi": [float(np.quantile(a, 0.975))], "n_resamples": [int(resamples)]})
    return run


def bootstrap_auc_interval_frame(preds: DataFrame, members: DataFrame, resamples: int = BOOTSTRAP_RESAMPLES,
                                 quantiles: int = BOOTSTRAP_QUANTILES, seed: int = 20260701) -> DataFrame:
    """95% bootstrap interval of each run's AUC.

    Spark reduces each run to a histogram over its own score quantiles; the
    resampling then runs per run on that bounded histogram with NumPy, so its
    cost does not grow with the number of rows.
    """
    s = materialize(scored_predictions(preds, members).select("run_id", "pred", "target"))
    # A run whose scored members are all of one class has no AUC.
    exact = materialize(auc_by_group(s, ["run_id"]).filter(F.col("auc").isNotNull()).select("run_id", "auc"))
    hist = score_histogram(binned_scores(s, quantiles), ["run_id"], "_bin").join(exact.select("run_id"), "run_id")
    intervals = hist.groupBy("run_id").applyInPandas(
        _bootstrap_group(resamples, seed), "run_id bigint, lo double, hi double, n_resamples int")
    return exact.join(intervals, "run_id").select("run_id", "auc", "lo", "hi", "n_resamples")


def bootstrap_auc_interval(spark: SparkSession, base: str) -> DataFrame:
    """Per run, a 95% bootstrap confidence interval of the held-out AUC."""
    t = Tables(spark, base)
    return bootstrap_auc_interval_frame(t.preds, t.members)


def cv_public_agreement_frame(preds: DataFrame, members: DataFrame, submissions: DataFrame) -> DataFrame:
    subs = submissions.filter((F.col("status") == "complete") & F.col("run_id").isNotNull()
                              & F.col("public_score").isNotNull())
    per_run = subs.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_subs"), F.max("public_score").alias("best_public"),
                                         F.max("private_score").alias("best_private"))
    cv = oof_auc_by_run_frame(preds, members).select("run_id", F.col("auc").alias("cv_auc"))
    return per_run.join(cv, "run_id", "left").select("run_id", "cv_auc", "n_subs", "best_public", "best_private")


def cv_public_agreement(spark: SparkSession, base: str) -> DataFrame:
    """Per run: cross-validated AUC beside the best public and private scores of its submissions."""
    t = Tables(spark, base)
    return cv_public_agreement_frame(t.preds, t.members, t.submissions)


def run_coverage_report_frame(preds: DataFrame, members: DataFrame, runs: DataFrame) -> DataFrame:
    raw = preds.groupBy("run_id").agg(F.count(F.lit(1)).alias("_rows"), F.count_distinct("fold").alias("n_folds_seen"))
    distinct_rows = preds.distinct().groupBy("run_id").agg(F.count(F.lit(1)).alias("_distinct"))
    pairs = preds.select("run_id", "member_id", "written_ts").distinct().groupBy("run_id").agg(
        F.count(F.lit(1)).alias("_pairs"), F.count_distinct("member_id").alias("_members"))
    split = members.select("member_id", "split")
    latest = latest_predictions(preds).join(split, "member_id", "left")
    has = F.col("pred").isNotNull()
    cover = latest.groupBy("run_id").agg(
        F.count_if(has & (F.col("split") == "train")).alias("_train"),
        F.count_if(has & (F.col("split") == "test")).alias("_test"),
        F.count_if(~has).alias("n_null"))
    sizes = members.agg(F.count_if(F.col("split") == "train").alias("_n_train"),
                        F.count_if(F.col("split") == "test").alias("_n_test"))
    out = runs.select("run_id").join(raw, "run_id", "left").join(distinct_rows, "run_id", "left") \
        .join(pairs, "run_id", "left").join(cover, "run_id", "left")
    out = out.withColumn("_one", F.lit(1)).join(F.broadcast(sizes.withColumn("_one", F.lit(1))), "_one")

    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0))

    return out.select(
        "run_id",
        F.coalesce(F.try_divide(z("_train"), F.col("_n_train")), F.lit(0.0)).alias("train_coverage"),
        F.coalesce(F.try_divide(z("_test"), F.col("_n_test")), F.lit(0.0)).alias("test_coverage"),
        z("n_null").cast("bigint").alias("n_null"),
        (z("_pairs") - z("_members")).cast("bigint").alias("n_superseded"),
        (z("_rows") - z("_distinct")).cast("bigint").alias("n_copies"),
        z("n_folds_seen").cast("bigint").alias("n_folds_seen"))


def run_coverage_report(spark: SparkSession, base: str) -> DataFrame:
    """Per run: member coverage, nulls, superseded uploads, copies and folds seen."""
    t = Tables(spark, base)
    return run_coverage_report_frame(t.preds, t.members, t.runs)


def run_feature_set_ablation_frame(preds: DataFrame, members: DataFrame, runs: DataFrame) -> DataFrame:
    """Within each model, runs with a feature set against the model's other runs."""
    auc = oof_auc_by_run_frame(preds, members).select("run_id", "auc")
    sets = runs.join(auc, "run_id", "left").groupBy("model", "feature_set").agg(F.count("auc").alias("n"), F.sum("auc").alias("total"))
    model = Window.partitionBy("model")  # a row for each feature set
    rest_n, rest = F.sum("n").over(model) - F.col("n"), F.sum("total").over(model) - F.col("total")
    change = F.when((F.col("n") > 0) & (rest_n > 0), F.col("total") / F.col("n") - F.try_divide(rest, rest_n))
    return sets.withColumn("change", change).groupBy("feature_set").agg(
        F.sum("n").alias("n_runs"), F.try_divide(F.sum("total"), F.sum("n")).alias("mean_auc"),
        F.count("change").alias("n_models"), F.avg("change").alias("auc_change"))


def run_feature_set_ablation(spark: SparkSession, base: str) -> DataFrame:
    """Per feature set: how much better runs with it score than other runs of the same model."""
    t = Tables(spark, base)
    return run_feature_set_ablation_frame(t.preds, t.members, t.runs)
