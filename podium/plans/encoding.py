"""Feature encodings of the member attributes and the product text.

Category statistics are computed as small grouped tables (one row per
distinct value) and joined back; no encoding partitions the members by a
category value, which would send the most common country to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.functions.clean import clean_country, clean_income, age, norm_text
from podium.operators.cumulative import average_rank, value_counts_below
from podium.operators.joins import attach_scalars, join_null_safe
from podium.plans.folds import TRAIN, with_id_fold
from podium.sources.tables import Tables


def value_frequencies(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Per distinct value of ``column`` (nulls as one value): ``<prefix>_count``
    and ``<prefix>_freq``, the share of all rows."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias(f"{prefix}_count"))
    total = F.sum(f"{prefix}_count").over(Window.partitionBy())
    return counts.withColumn(f"{prefix}_freq", F.col(f"{prefix}_count") / total)


def frequency_encode_frame(members: DataFrame) -> DataFrame:
    m = members.select("member_id", clean_country().alias("country"), norm_text("channel").alias("channel"),
                       F.col("plan"))
    out = m
    for c in ["country", "channel", "plan"]:
        out = join_null_safe(out, value_frequencies(m, c, c), [c], "left")
    return out.select("member_id", "country_count", "country_freq", "channel_count", "channel_freq",
                      "plan_count", "plan_freq")


def frequency_encode(spark: SparkSession, base: str) -> DataFrame:
    """Count and share of each member's country, channel and plan among all members."""
    return frequency_encode_frame(Tables(spark, base).members)


TE_SMOOTHING = 20.0


def target_encode_oof_frame(members: DataFrame, smoothing: float = TE_SMOOTHING) -> DataFrame:
    """Smoothed target mean of the country, from the other folds only.

    Sums and counts per (category, fold) form a small table; the statistics
    of "all folds but f" are the totals minus fold f, so each member is
    encoded with one lookup and no pass over its own fold's labels.
    """
    m = with_id_fold(members.select("member_id", "split", clean_country().alias("country"), "target"))
    contrib = m.filter((F.col("split") == TRAIN) & F.col("target").isNotNull())
    by_cf = contrib.groupBy("country", "fold").agg(F.sum("target").alias("s_cf"), F.count(F.lit(1)).alias("n_cf"))
    by_c = by_cf.groupBy("country").agg(F.sum("s_cf").alias("s_c"), F.sum("n_cf").alias("n_c"))
    by_f = by_cf.groupBy("fold").agg(F.sum("s_cf").alias("s_f"), F.sum("n_cf").alias("n_f"))
    grand = by_cf.agg(F.sum("s_cf").alias("s_all"), F.sum("n_cf").alias("n_all"))

    out = join_null_safe(m, by_cf, ["country", "fold"], "left")
    out = join_null_safe(out, by_c, ["country"], "left")
    out = out.join(by_f, "fold", "left")
    out = attach_scalars(out, grand)

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0))

    s = z("s_c") - z("s_cf")
    n = z("n_c") - z("n_cf")
    prior = F.try_divide(z("s_all") - z("s_f"), z("n_all") - z("n_f"))
    te = (s + F.lit(smoothing) * prior) / (n + F.lit(smoothing))
    return out.select("member_id", "split", "fold", "country", te.cast("double").alias("te"))


def target_encode_oof(spark: SparkSession, base: str) -> DataFrame:
    """Out-of-fold smoothed target mean of each member's country."""
    return target_encode_oof_frame(Tables(spark, base).members)


def frequency_codes(df: DataFrame, column: str, out: str) -> DataFrame:
    """Per non-null value: code 0 for the most frequent, ties by value."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    order = Window.orderBy(F.col("_n").desc(), F.col(column).asc())
    return counts.select(column, (F.row_number().over(order) - 1).cast("int").alias(out))


def label_encode_frame(members: DataFrame) -> DataFrame:
    m = members.select("member_id", clean_country().alias("country"), norm_text("channel").alias("channel"))
    out = m.join(frequency_codes(m, "country", "country_code"), "country", "left")
    out = out.join(frequency_codes(m, "channel", "channel_code"), "channel", "left")
    return out.select("member_id", F.coalesce("country_code", F.lit(-1)).alias("country_code"),
                      F.coalesce("channel_code", F.lit(-1)).alias("channel_code"))


def label_encode(spark: SparkSession, base: str) -> DataFrame:
    """Integer codes of country and channel in order of frequency; -1 for null."""
    return label_encode_frame(Tables(spark, base).members)


# The known values of the one-hot encoded fields, in output column order.
CHANNELS = ["web", "app", "store", "partner"]
PLANS = ["basic", "plus", "pro"]


def one_hot_encode_frame(members: DataFrame) -> DataFrame:
    ch, pl = norm_text("channel"), norm_text("plan")
    cols = [F.coalesce((ch == v).cast("int"), F.lit(0)).alias(f"ch_{v}") for v in CHANNELS]
    cols += [F.coalesce((pl == v).cast("int"), F.lit(0)).alias(f"pl_{v}") for v in PLANS]
    return members.select("member_id", *cols)


def one_hot_encode(spark: SparkSession, base: str) -> DataFrame:
    """Indicator columns for the known channels and plans."""
    return one_hot_encode_frame(Tables(spark, base).members)


def quantile_bin_income_frame(members: DataFrame, bins: int = 10) -> DataFrame:
    m = members.select("member_id", clean_income().alias("income"))
    counts = value_counts_below(m, [], "income").select(
        "income", F.floor(F.lit(bins) * F.col("n_below") / F.col("n_total")).cast("int").alias("income_bin"))
    return m.join(counts, "income", "left").select("member_id", "income_bin")


def quantile_bin_income(spark: SparkSession, base: str) -> DataFrame:
    """Equal-frequency income deciles; equal incomes share a bin."""
    return quantile_bin_income_frame(Tables(spark, base).members)


def standard_scale_frame(members: DataFrame) -> DataFrame:
    m = members.select("member_id", "split", clean_income().alias("income"), age().cast("double").alias("age"))
    stats = m.filter(F.col("split") == TRAIN).agg(
        F.avg("income").alias("mu_i"), F.stddev_samp("income").alias("sd_i"),
        F.avg("age").alias("mu_a"), F.stddev_samp("age").alias("sd_a"))
    out = attach_scalars(m, stats)

    def z(x: str, mu: str, sd: str) -> Column:
        return F.when(F.col(sd) > 0, (F.col(x) - F.col(mu)) / F.col(sd))

    return out.select("member_id", z("income", "mu_i", "sd_i").alias("income_z"), z("age", "mu_a", "sd_a").alias("age_z"))


def standard_scale(spark: SparkSession, base: str) -> DataFrame:
    """Income and age standardised with train mean and sample deviation."""
    return standard_scale_frame(Tables(spark, base).members)


# Coefficients of the rational approximations of the standard normal quantile
# function in Wichura's algorithm AS 241 (PPND16), accurate to about 1e-16.
AS241_A = [3.387132872796366608, 133.14166789178437745, 1971.5909503065514427, 13731.693765509461125,
           45921.953931549871457, 67265.770927008700853, 33430.575583588128105, 2509.0809287301226727]
AS241_B = [1.0, 42.313330701600911252, 687.1870074920579083, 5394.1960214247511077,
           21213.794301586595867, 39307.89580009271061, 28729.085735721942674, 5226.495278852545925]
AS241_C = [1.42343711074968357734, 4.6303378461565452959, 5.7694972214606914055, 3.64784832476320460504,
           1.27045825245236838258, 0.24178072517745061177, 0.0227238449892691845833, 7.7454501427834140764e-4]
AS241_D = [1.0, 2.05319162663775882187, 1.6763848301838038494, 0.68976733498510000455,
           0.14810397642748007459, 0.0151986665636164571966, 5.475938084995344946e-4, 1.05075007164441684324e-9]
AS241_E = [6.6579046435011037772, 5.4637849111641143699, 1.7848265399172913358, 0.29656057182850489123,
           0.026532189526576123093, 0.0012426609473880784386, 2.71155556874348757815e-5, 2.01033439929228813265e-7]
AS241_F = [1.0, 0.59983220655588793769, 0.13692988092273580531, 0.014875361290850615025,
           7.8686913114561329059e-4, 1.8463183175100546818e-5, 1.4215117583164458887e-7, 2.04426310338993978564e-15]


def _poly(coefs: list[float], x: Column) -> Column:
    acc = F.lit(coefs[-1])
    for c in reversed(coefs[:-1]):
        acc = acc * x + F.lit(c)
    return acc


def normal_quantile(p: Column) -> Column:
    """Inverse of the standard normal distribution function, for 0 < p < 1,
    as a plain Spark expression (no Python in the row path)."""
    q = p - 0.5
    r_mid = F.lit(0.180625) - q * q
    central = q * _poly(AS241_A, r_mid) / _poly(AS241_B, r_mid)
    r = F.sqrt(-F.log(F.least(p, 1 - p)))
    near = _poly(AS241_C, r - 1.6) / _poly(AS241_D, r - 1.6)
    far = _poly(AS241_E, r - 5.0) / _poly(AS241_F, r - 5.0)
    tail = F.when(r <= 5.0, near).otherwise(far)
    tail = F.when(q < 0, -tail).otherwise(tail)
    return F.when(p.isNull(), F.lit(None)).when(F.abs(q) <= 0.425, central).otherwise(tail)


def rank_gauss_frame(members: DataFrame) -> DataFrame:
    m = members.select("member_id", clean_income().alias("income"))
    ranked = average_rank(m, [], "income", "r")
    u = (F.col("r") - 0.5) / F.col("n")
    return ranked.select("member_id", normal_quantile(u).alias("income_g"))


def rank_gauss(spark: SparkSession, base: str) -> DataFrame:
    """Income mapped through its ranks onto a standard normal shape."""
    return rank_gauss_frame(Tables(spark, base).members)


def combo_count_encode_frame(members: DataFrame) -> DataFrame:
    m = members.select("member_id", "split", clean_country().alias("country"), norm_text("channel").alias("channel"),
                       F.col("plan"))
    keys = ["country", "channel", "plan"]
    counts = m.groupBy(*keys).agg(F.count(F.lit(1)).alias("combo_count"),
                                  F.count_if(F.col("split") == TRAIN).alias("combo_train_count"))
    return join_null_safe(m, counts, keys, "left").select("member_id", "combo_count", "combo_train_count")


def combo_count_encode(spark: SparkSession, base: str) -> DataFrame:
    """Members sharing each member's country, channel and plan, in all and in train."""
    return combo_count_encode_frame(Tables(spark, base).members)


# Tokens are maximal runs of Unicode letters and decimal digits.
TOKEN_PATTERN = r"[\p{L}\p{Nd}]+"


def description_tfidf_frame(products: DataFrame) -> DataFrame:
    tokens = F.transform(F.regexp_extract_all(F.col("description"), F.lit(TOKEN_PATTERN), 0), lambda t: F.lower(t))
    docs = products.filter(F.col("description").isNotNull()) \
        .select("product_id", tokens.alias("tokens")).filter(F.size("tokens") > 0)
    n_docs = docs.agg(F.count(F.lit(1)).alias("_n"))
    docs = docs.select("product_id", F.size("tokens").alias("_len"), F.explode("tokens").alias("token"))
    tf = docs.groupBy("product_id", "token", "_len").agg(F.count(F.lit(1)).alias("_occ"))
    df = tf.groupBy("token").agg(F.count(F.lit(1)).alias("_df"))
    out = attach_scalars(tf.join(df, "token"), n_docs)
    idf = F.log(F.col("_n") / F.col("_df"))
    return out.select("product_id", "token", (F.col("_occ") / F.col("_len")).alias("tf"), idf.alias("idf"),
                      ((F.col("_occ") / F.col("_len")) * idf).alias("tfidf"))


def description_tfidf(spark: SparkSession, base: str) -> DataFrame:
    """TF-IDF weights of the tokens of every product description."""
    return description_tfidf_frame(Tables(spark, base).products)
