"""Contest leaderboards from the submission log.

Per-team picks (best submission, two best public scores) are aggregations
with a struct ordering key, so they combine partially before the shuffle
and a team with a huge number of submissions is no harder than a small one.
Global ranks come from bucketed prefix sums over the score, not from one
window over all teams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.functions.clean import micros
from podium.operators.cumulative import prefix_sums, value_counts_below
from podium.operators.sequence import HOUR_US, with_neighbors
from podium.sources.tables import Tables

CONTEST_LAST_DAY = "2026-06-30"


def global_rank(df: DataFrame, score: str, ts: str, sub_id: str, out: str) -> DataFrame:
    """1..n by ``score`` descending, then ``ts`` and ``sub_id`` ascending."""
    ranked = prefix_sums(df.withColumn("_one", F.lit(1)), [],
                         [F.col(score).desc(), F.col(ts).asc(), F.col(sub_id).asc()], ["_one"])
    return ranked.withColumn(out, (F.col("_one_before") + 1).cast("int")).drop("_one", "_one_before")


def leaderboard_standings_frame(submissions: DataFrame) -> DataFrame:
    s = submissions.filter((F.col("status") == "complete") & F.col("public_score").isNotNull())
    best = F.min(F.struct((-F.col("public_score")).alias("k"), F.col("submitted_ts").alias("ts"),
                          F.col("sub_id").alias("id"), F.col("public_score").alias("score")))
    teams = s.groupBy("team_id").agg(best.alias("b"), F.count(F.lit(1)).alias("n_complete"))
    teams = teams.select("team_id", F.col("b.score").alias("best_public"), F.col("b.id").alias("best_sub_id"),
                         F.col("b.ts").alias("best_ts"), "n_complete")
    return global_rank(teams, "best_public", "best_ts", "best_sub_id", "public_rank")


def leaderboard_standings(spark: SparkSession, base: str) -> DataFrame:
    """Public leaderboard: best public score per team and its rank."""
    return leaderboard_standings_frame(Tables(spark, base).submissions)


def final_standings_frame(submissions: DataFrame) -> DataFrame:
    s = submissions.filter((F.col("status") == "complete") & F.col("public_score").isNotNull()
                           & F.col("private_score").isNotNull())
    by_public = F.struct((-F.col("public_score")).alias("k"), F.col("submitted_ts").alias("ts"),
                         F.col("sub_id").alias("id"), F.col("private_score").alias("private"))
    first = s.groupBy("team_id").agg(F.min(by_public).alias("p1"))
    second = s.join(first, "team_id").filter(F.col("sub_id") != F.col("p1.id")) \
        .groupBy("team_id").agg(F.min(by_public).alias("p2"))
    by_private = F.struct((-F.col("private_score")).alias("k"), F.col("submitted_ts").alias("ts"),
                          F.col("sub_id").alias("id"), F.col("private_score").alias("private"))
    chosen = s.filter(F.col("selected")).groupBy("team_id").agg(
        F.min(by_private).alias("sel"), F.count(F.lit(1)).alias("n_sel"))
    teams = first.join(second, "team_id", "left").join(chosen, "team_id", "left")

    def as_private(c: str):
        return F.struct((-F.col(f"{c}.private")).alias("k"), F.col(f"{c}.ts").alias("ts"),
                        F.col(f"{c}.id").alias("id"), F.col(f"{c}.private").alias("private"))

    top2 = F.when(F.col("p2").isNull(), as_private("p1")).otherwise(F.least(as_private("p1"), as_private("p2")))
    final = F.when(F.col("sel").isNotNull(), F.col("sel")).otherwise(top2)
    n_cand = F.when(F.col("sel").isNotNull(), F.col("n_sel")).otherwise(F.when(F.col("p2").isNull(), 1).otherwise(2))
    teams = teams.select("team_id", n_cand.cast("int").alias("n_candidates"), final.alias("f"))
    teams = teams.select("team_id", "n_candidates", F.col("f.id").alias("final_sub_id"),
                         F.col("f.private").alias("private_score"), F.col("f.ts").alias("_ts"))
    ranked = global_rank(teams, "private_score", "_ts", "final_sub_id", "private_rank")
    return ranked.select("team_id", "n_candidates", "final_sub_id", "private_score", "private_rank")


def final_standings(spark: SparkSession, base: str) -> DataFrame:
    """Private leaderboard from selected submissions, or the two best public ones."""
    return final_standings_frame(Tables(spark, base).submissions)


def shakeup_analysis_frame(submissions: DataFrame) -> DataFrame:
    pub = leaderboard_standings_frame(submissions).select("team_id", "public_rank")
    prv = final_standings_frame(submissions).select("team_id", "private_rank")
    out = pub.join(prv, "team_id")
    return out.select("team_id", "public_rank", "private_rank",
                      (F.col("public_rank") - F.col("private_rank")).cast("int").alias("rank_change"))


def shakeup_analysis(spark: SparkSession, base: str) -> DataFrame:
    """Per team, the move from its public rank to its private rank."""
    return shakeup_analysis_frame(Tables(spark, base).submissions)


def team_progress_curve_frame(submissions: DataFrame, last_day: str = CONTEST_LAST_DAY) -> DataFrame:
    s = submissions.select("team_id", F.to_date("submitted_ts").alias("day"), "public_score",
                           ((F.col("status") == "complete") & F.col("public_score").isNotNull()).alias("_counted"))
    s = s.filter(F.col("day") <= F.to_date(F.lit(last_day)))
    daily = s.groupBy("team_id", "day").agg(
        F.max(F.when(F.col("_counted"), F.col("public_score"))).alias("_best"),
        F.count(F.lit(1)).alias("_n"))
    spans = s.groupBy("team_id").agg(F.min("day").alias("_first_any"),
                                     F.min(F.when(F.col("_counted"), F.col("day"))).alias("_first"))
    spans = spans.filter(F.col("_first").isNotNull())
    grid = spans.select("team_id", "_first",
                        F.explode(F.sequence(F.col("_first_any"), F.to_date(F.lit(last_day)))).alias("day"))
    g = grid.join(daily, ["team_id", "day"], "left")
    # One row per team and calendar day: the window's partitions are bounded by the contest length.
    w = Window.partitionBy("team_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    g = g.withColumn("best_so_far", F.max("_best").over(w)) \
        .withColumn("n_subs_so_far", F.coalesce(F.sum("_n").over(w), F.lit(0)).cast("bigint"))
    return g.filter(F.col("day") >= F.col("_first")).select("team_id", "day", "best_so_far", "n_subs_so_far")


def team_progress_curve(spark: SparkSession, base: str) -> DataFrame:
    """Each team's best public score so far at the end of every contest day."""
    return team_progress_curve_frame(Tables(spark, base).submissions)


def team_submission_cadence_frame(submissions: DataFrame, daily_limit: int = 5) -> DataFrame:
    """Gaps come from neighbours within short spans of time, and their medians
    from counts of equal gaps, so that a very busy team is spread over tasks."""
    s = submissions.select("team_id", "submitted_ts", "sub_id")
    gaps = with_neighbors(s, "team_id", "submitted_ts", "sub_id").filter(F.col("prev_ts").isNotNull()).select(
        "team_id", (micros("submitted_ts") - micros("prev_ts")).alias("gap"))
    counts = value_counts_below(gaps, ["team_id"], "gap")
    holds = lambda place: (F.col("n_below") <= place) & (place < F.col("n_below") + F.col("n_at"))
    n = F.col("n_total")
    middle = lambda place: F.max(F.when(holds(F.floor(place)), F.col("gap")))
    hour = F.lit(float(HOUR_US))
    gaps = counts.groupBy("team_id").agg(
        (F.sum(F.col("gap") * F.col("n_at")) / F.sum("n_at") / hour).alias("mean_gap_h"),
        ((middle((n - 1) / 2) + middle(n / 2)) / 2 / hour).alias("median_gap_h"), (F.max("gap") / hour).alias("max_gap_h"))
    days = s.groupBy("team_id", F.to_date("submitted_ts").alias("day")).agg(F.count("*").alias("n"))
    teams = days.groupBy("team_id").agg(F.sum("n").alias("n_subs"), F.count("*").alias("n_days"),
                                        F.count_if(F.col("n") >= daily_limit).alias("n_limit_days"))
    return teams.join(gaps, "team_id", "left").select(
        "team_id", "n_subs", "mean_gap_h", "median_gap_h", "max_gap_h", "n_days", "n_limit_days",
        (F.col("n_limit_days") / F.col("n_days")).alias("limit_share"))


def team_submission_cadence(spark: SparkSession, base: str) -> DataFrame:
    """Per team: gaps between its submissions, and the share of days at the daily limit."""
    return team_submission_cadence_frame(Tables(spark, base).submissions)
