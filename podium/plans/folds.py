"""Validation folds and samples of the train members.

Folds come from a hash of the member's own id (or household), never from
row order or ``rand()``, so a member keeps its fold across runs, partitionings
and data sizes. Numbering within a class (stratified folds, samples) uses
bucketed prefix sums over the hash, so the two target classes are not each
sorted in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.clean import md5_bucket, md5_prefix_value, ts_literal
from podium.operators.cumulative import prefix_sums
from podium.sources.tables import Tables

N_FOLDS = 5
TRAIN = "train"
TEST = "test"


def id_fold(member_id: str = "member_id", k: int = N_FOLDS):
    """The id-based fold of a member: MD5 of its decimal id, modulo ``k``."""
    return md5_bucket(F.col(member_id).cast("string"), k)


def kfold_assign_frame(members: DataFrame, k: int = N_FOLDS) -> DataFrame:
    return members.filter(F.col("split") == TRAIN).select("member_id", id_fold("member_id", k).alias("fold"))


def kfold_assign(spark: SparkSession, base: str) -> DataFrame:
    """A stable fold 0..4 for every train member, from its id alone."""
    return kfold_assign_frame(Tables(spark, base).members)


def with_id_fold(members: DataFrame, k: int = N_FOLDS) -> DataFrame:
    """Members with ``fold``: the id-based fold for train members, null for test."""
    return members.withColumn("fold", F.when(F.col("split") == TRAIN, id_fold("member_id", k)))


def number_within(df: DataFrame, group: list[str], hash_col: str, tiebreak: str, out: str) -> DataFrame:
    """0-based position of each row within its group, ordered by
    (``hash_col``, ``tiebreak``); both must make the order unique."""
    ranked = prefix_sums(df.withColumn("_one", F.lit(1)), group, [F.col(hash_col), F.col(tiebreak)], ["_one"])
    return ranked.withColumnRenamed("_one_before", out).drop("_one")


def stratified_kfold_assign_frame(members: DataFrame, k: int = N_FOLDS) -> DataFrame:
    m = members.filter((F.col("split") == TRAIN) & F.col("target").isNotNull()) \
        .select("member_id", "target", md5_prefix_value(F.col("member_id").cast("string")).alias("_h"))
    m = number_within(m, ["target"], "_h", "member_id", "_i")
    return m.select("member_id", "target", F.pmod(F.col("_i"), F.lit(k)).cast("int").alias("fold"))


def stratified_kfold_assign(spark: SparkSession, base: str) -> DataFrame:
    """Five folds holding the same share of each target class, up to one member."""
    return stratified_kfold_assign_frame(Tables(spark, base).members)


def group_kfold_assign_frame(members: DataFrame, k: int = N_FOLDS) -> DataFrame:
    key = F.when(F.col("household_id").isNotNull(), F.concat(F.lit("h"), F.col("household_id").cast("string"))) \
        .otherwise(F.concat(F.lit("m"), F.col("member_id").cast("string")))
    m = members.filter(F.col("split") == TRAIN).select("member_id", key.alias("group_key"))
    return m.withColumn("fold", md5_bucket(F.col("group_key"), k))


def group_kfold_assign(spark: SparkSession, base: str) -> DataFrame:
    """Five folds that never split a household."""
    return group_kfold_assign_frame(Tables(spark, base).members)


# Validation windows on cutoff_ts of the expanding-window folds, and the gap
# kept between the training members and the window.
TIME_FOLDS = [
    (0, "2026-04-01", "2026-04-16"),
    (1, "2026-04-16", "2026-05-01"),
    (2, "2026-05-01", "2026-05-16"),
    (3, "2026-05-16", "2026-06-01"),
]
TIME_FOLD_GAP_DAYS = 7


def time_series_folds_frame(members: DataFrame) -> DataFrame:
    windows = F.array(*[F.struct(F.lit(f).alias("fold"), ts_literal(s).alias("start"), ts_literal(e).alias("end"))
                        for f, s, e in TIME_FOLDS])
    m = members.filter(F.col("split") == TRAIN).select("member_id", "cutoff_ts", F.explode(windows).alias("w"))
    c, start, end = F.col("cutoff_ts"), F.col("w.start"), F.col("w.end")
    role = F.when((c >= start) & (c < end), F.lit("valid")) \
        .when(c < start - F.expr(f"INTERVAL {TIME_FOLD_GAP_DAYS} DAYS"), F.lit("train"))
    return m.select(F.col("w.fold").alias("fold"), "member_id", role.alias("role")).filter(F.col("role").isNotNull())


def time_series_folds(spark: SparkSession, base: str) -> DataFrame:
    """Four expanding-window folds on the cutoff, with a seven-day gap."""
    return time_series_folds_frame(Tables(spark, base).members)


def stratified_sample_frame(members: DataFrame, share: float = 0.1, seed: int = 17) -> DataFrame:
    """Exactly round(share * c) members of each class of c members (halves
    up), chosen by a seeded hash of the id: every member of a class has the
    same chance and the same seed always gives the same sample."""
    m = members.filter((F.col("split") == TRAIN) & F.col("target").isNotNull()).select("member_id", "target")
    h = md5_prefix_value(F.concat(F.lit(f"{seed}:"), F.col("member_id").cast("string")))
    m = number_within(m.withColumn("_h", h), ["target"], "_h", "member_id", "_i")
    sizes = m.groupBy("target").agg(F.count(F.lit(1)).alias("_c"))
    m = m.join(sizes, "target")
    take = F.floor(F.col("_c") * F.lit(share) + F.lit(0.5))
    return m.filter(F.col("_i") < take).select("member_id", "target")


def stratified_sample(spark: SparkSession, base: str) -> DataFrame:
    """A seeded 10% sample of train members that keeps each class share exactly."""
    return stratified_sample_frame(Tables(spark, base).members)


def fold_balance_report_frame(members: DataFrame) -> DataFrame:
    m = members.filter(F.col("split") == TRAIN).select(id_fold().alias("fold"), "target")
    return (m.groupBy("fold")
            .agg(F.count(F.lit(1)).alias("n_members"), F.count("target").alias("n_labelled"),
                 F.count_if(F.col("target") == 1).alias("n_positive"))
            .withColumn("target_rate", F.try_divide(F.col("n_positive"), F.col("n_labelled"))))


def fold_balance_report(spark: SparkSession, base: str) -> DataFrame:
    """Members, labelled members and target rate per id-based fold."""
    return fold_balance_report_frame(Tables(spark, base).members)


def household_split_overlap_frame(members: DataFrame) -> DataFrame:
    m = with_id_fold(members.filter(F.col("household_id").isNotNull()).select("household_id", "member_id", "split"))
    out = m.groupBy("household_id").agg(
        F.count_if(F.col("split") == TRAIN).alias("n_train"),
        F.count_if(F.col("split") == TEST).alias("n_test"),
        F.count_distinct("fold").alias("n_train_folds"))
    return out.filter((F.col("n_train") > 0) & (F.col("n_test") > 0))


def household_split_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Households with members on both sides of the split, and their fold spread."""
    return household_split_overlap_frame(Tables(spark, base).members)
