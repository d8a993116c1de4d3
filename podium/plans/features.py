"""Member features from the activity log, as known at each member's cutoff.

All features read the deduplicated log (first delivery of each event). The
join of events to member cutoffs is left to Spark, which splits a partition
that the house account makes too large. Per-member aggregates
combine partially before the shuffle, so a hot member costs no more than a
cold one. Sequence features (lags, rolling windows, sessions) are cut into
time buckets so that no busy member's history is sorted in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.functions.clean import (ACTIONS, age, clean_action, clean_country, clean_income, days_between,
                                    money, norm_text, seconds_between, sum_money, ts_literal)
from podium.operators.cumulative import value_counts_below
from podium.operators.dedupe import first_arrivals
from podium.operators.sequence import BUCKET_US, DAY_US, HOUR_US, busy_keys, sums_before, with_neighbors, with_running_sum
from podium.plans.cleaning import catalog
from podium.session import materialize, new_output_dir
from podium.sources.tables import Tables


def zero_money() -> Column:
    return F.lit(0).cast("decimal(18,2)")


def member_cutoffs(members: DataFrame) -> DataFrame:
    return members.select("member_id", "cutoff_ts")


def clean_events(activity: DataFrame, columns: list[str]) -> DataFrame:
    """Deduplicated events with the cleaned ``action``; rows with another
    action are dropped."""
    cols = list(dict.fromkeys(["member_id", "event_ts", "action", *columns]))
    ev = first_arrivals(activity, cols)
    return ev.withColumn("action", clean_action()).filter(F.col("action").isNotNull())


def events_before_cutoff(activity: DataFrame, members: DataFrame, columns: list[str],
                         known_at_cutoff: bool = False) -> DataFrame:
    """Clean events of known members that happened before the member's cutoff
    (and, with ``known_at_cutoff``, also arrived before it)."""
    ev = clean_events(activity, columns + (["arrival_ts"] if known_at_cutoff else []))
    ev = ev.join(member_cutoffs(members), "member_id").filter(F.col("event_ts") < F.col("cutoff_ts"))
    if known_at_cutoff:
        ev = ev.filter(F.col("arrival_ts") < F.col("cutoff_ts"))
    return ev


def is_action(*names: str) -> Column:
    return F.col("action").isin(*names)


def all_members(members: DataFrame, features: DataFrame, zeros: dict[str, Column]) -> DataFrame:
    """Every member, with ``zeros`` filling the features of members without events."""
    out = members.select("member_id").join(features, "member_id", "left")
    for c, z in zeros.items():
        out = out.withColumn(c, F.coalesce(F.col(c), z))
    return out


# ------------------------------------------------------------ aggregates


def member_activity_aggregates_frame(members: DataFrame, activity: DataFrame) -> DataFrame:
    ev = events_before_cutoff(activity, members, ["product_id", "amount"])
    agg = ev.groupBy("member_id").agg(
        *[F.count_if(is_action(a)).alias(f"n_{a}") for a in ACTIONS],
        F.coalesce(sum_money(F.when(is_action("buy"), F.col("amount"))), zero_money()).alias("spend"),
        F.coalesce(sum_money(F.when(is_action("return"), F.col("amount"))), zero_money()).alias("refund"),
        F.count_distinct(F.when(is_action("view", "cart", "buy"), F.col("product_id"))).alias("n_products"),
        F.count_distinct(F.to_date("event_ts")).alias("n_active_days"),
        F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts"))
    zeros = {f"n_{a}": F.lit(0).cast("bigint") for a in ACTIONS}
    zeros.update({"spend": zero_money(), "refund": zero_money(), "n_products": F.lit(0).cast("bigint"),
                  "n_active_days": F.lit(0).cast("bigint")})
    out = all_members(members, agg, zeros)
    return out.select("member_id", *[f"n_{a}" for a in ACTIONS], "spend", "refund", "n_products",
                      "n_active_days", "first_ts", "last_ts")


def member_activity_aggregates(spark: SparkSession, base: str) -> DataFrame:
    """Per member: events by action, money spent and refunded, breadth and span before the cutoff."""
    t = Tables(spark, base)
    return member_activity_aggregates_frame(t.members, t.activity)


WINDOW_DAYS = [7, 30, 90]


def action_window_counts_frame(members: DataFrame, activity: DataFrame) -> DataFrame:
    ev = events_before_cutoff(activity, members, [])
    widest = max(WINDOW_DAYS)
    ev = ev.filter(F.col("event_ts") >= F.col("cutoff_ts") - F.expr(f"INTERVAL {widest} DAYS"))
    cols = []
    for w in WINDOW_DAYS:
        inside = F.col("event_ts") >= F.col("cutoff_ts") - F.expr(f"INTERVAL {w} DAYS")
        cols += [F.count_if(inside & is_action(a)).alias(f"n_{a}_{w}d") for a in ACTIONS]
    agg = ev.groupBy("member_id").agg(*cols)
    names = [f"n_{a}_{w}d" for w in WINDOW_DAYS for a in ACTIONS]
    out = all_members(members, agg, {c: F.lit(0).cast("bigint") for c in names})
    return out.select("member_id", *names)


def action_window_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per member: events by action in the 7, 30 and 90 days before the cutoff."""
    t = Tables(spark, base)
    return action_window_counts_frame(t.members, t.activity)


def quintile_score(df: DataFrame, value: str, out: str, larger_is_better: bool) -> DataFrame:
    """1 + floor(5 * w / n), w counting rows with a strictly worse value."""
    counts = value_counts_below(df, [], value)
    worse = F.col("n_below") if larger_is_better else F.col("n_total") - F.col("n_below") - F.col("n_at")
    scores = counts.select(value, (1 + F.floor(5 * worse / F.col("n_total"))).cast("int").alias(out))
    return df.join(scores, value, "left")


def rfm_scores_frame(members: DataFrame, activity: DataFrame) -> DataFrame:
    ev = events_before_cutoff(activity, members, ["amount"]).filter(is_action("buy"))
    rfm = ev.groupBy("member_id", "cutoff_ts").agg(
        days_between(F.max("event_ts"), F.col("cutoff_ts")).alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(sum_money("amount"), zero_money()).alias("monetary"))
    rfm = materialize(rfm)  # each score reads it twice
    rfm = quintile_score(rfm, "recency_days", "r_score", larger_is_better=False)
    rfm = quintile_score(rfm, "frequency", "f_score", larger_is_better=True)
    rfm = quintile_score(rfm, "monetary", "m_score", larger_is_better=True)
    return rfm.select("member_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")


def rfm_scores(spark: SparkSession, base: str) -> DataFrame:
    """Recency, frequency and money of each member's buys, with quintile scores."""
    t = Tables(spark, base)
    return rfm_scores_frame(t.members, t.activity)


# ------------------------------------------------------------- sequences


def sequence_events(activity: DataFrame, columns: list[str]) -> DataFrame:
    """Clean events with a member, over the whole log."""
    return clean_events(activity, columns).filter(F.col("member_id").isNotNull())


def event_lag_features_frame(activity: DataFrame, bucket_us: int = BUCKET_US) -> DataFrame:
    ev = sequence_events(activity, ["amount"]).select("event_id", "member_id", "event_ts", "action", "amount")
    ev = with_neighbors(ev, "member_id", "event_ts", "event_id", ["action", "amount"], bucket_us)
    return ev.select("event_id", "member_id", "event_ts", "action", "seq", "prev_action", "prev_amount",
                     seconds_between("prev_ts", "event_ts").alias("prev_gap_s"),
                     seconds_between("event_ts", "next_ts").alias("next_gap_s"))


def event_lag_features(spark: SparkSession, base: str) -> DataFrame:
    """Per event: the member's previous and next event, and the gaps to them."""
    return event_lag_features_frame(Tables(spark, base).activity)


ROLLING_WINDOWS_US = {"24h": 24 * HOUR_US, "7d": 7 * DAY_US}


def rolling_window_features_frame(activity: DataFrame, bucket_us: int = HOUR_US) -> DataFrame:
    ev = sequence_events(activity, ["amount"])
    ev = ev.select("event_id", "member_id", "event_ts", F.lit(1).cast("bigint").alias("n"),
                   F.coalesce(money(F.when(is_action("buy"), F.col("amount"))), zero_money()).alias("buy"))
    sums = sums_before(ev, "member_id", "event_ts", "event_id", ["n", "buy"], ROLLING_WINDOWS_US, bucket_us,
                       carry=["event_ts"], busy=busy_keys(activity, "member_id"))
    return sums.select("event_id", "member_id", "event_ts", F.col("n_24h").alias("n_24h"),
                       F.col("n_7d").alias("n_7d"), F.col("buy_7d").cast("decimal(18,2)").alias("buy_amount_7d"))


def rolling_window_features(spark: SparkSession, base: str) -> DataFrame:
    """Per event: the member's events in the 24 hours and 7 days before it, and its buy amount in 7 days."""
    return rolling_window_features_frame(Tables(spark, base).activity)


SESSION_GAP_S = 30 * 60


def sessionize_frame(activity: DataFrame, gap_s: int = SESSION_GAP_S, bucket_us: int = BUCKET_US) -> DataFrame:
    ev = sequence_events(activity, []).select("event_id", "member_id", "event_ts", "action")
    ev = with_neighbors(ev, "member_id", "event_ts", "event_id", [], bucket_us)
    starts = (F.col("prev_ts").isNull() | (seconds_between("prev_ts", "event_ts") > gap_s)).cast("bigint")
    ev = with_running_sum(ev.withColumn("_start", starts), "member_id", ["event_ts", "event_id"], "_start",
                          "session_no")
    s = ev.groupBy("member_id", "session_no").agg(
        F.min("event_ts").alias("start_ts"), F.max("event_ts").alias("end_ts"),
        F.count(F.lit(1)).alias("n_events"), F.count_if(is_action("buy")).alias("n_buy"))
    return s.select("member_id", "session_no", "start_ts", "end_ts",
                    seconds_between("start_ts", "end_ts").alias("duration_s"), "n_events", "n_buy")


def sessionize(spark: SparkSession, base: str) -> DataFrame:
    """Sessions per member, split at gaps over 30 minutes, with their span and buys."""
    return sessionize_frame(Tables(spark, base).activity)


# --------------------------------------------------------- catalog-based


def category_affinity_frame(members: DataFrame, activity: DataFrame, products: DataFrame) -> DataFrame:
    ev = events_before_cutoff(activity, members, ["product_id"]).filter(is_action("view", "cart", "buy"))
    ev = ev.join(catalog(products, "category"), "product_id")
    per = ev.groupBy("member_id", "category").agg(F.count(F.lit(1)).alias("n_events"),
                                                  F.count_if(is_action("buy")).alias("n_buy"))
    # One row per (member, category): a member's rows are bounded by the catalog's categories.
    w = Window.partitionBy("member_id")
    per = per.withColumn("share", F.col("n_events") / F.sum("n_events").over(w))
    per = per.withColumn("rank", F.row_number().over(w.orderBy(F.col("n_events").desc(), F.col("category"))).cast("int"))
    return per.select("member_id", "category", "n_events", "n_buy", "share", "rank")


def category_affinity(spark: SparkSession, base: str) -> DataFrame:
    """Per member and category: product events before the cutoff, share and rank."""
    t = Tables(spark, base)
    return category_affinity_frame(t.members, t.activity, t.products)


def member_price_profile_frame(members: DataFrame, activity: DataFrame, products: DataFrame) -> DataFrame:
    ev = events_before_cutoff(activity, members, ["product_id", "qty", "amount"]).filter(is_action("view", "buy"))
    ev = ev.join(catalog(products, "price"), "product_id")
    usable = is_action("buy") & F.col("amount").isNotNull() & (F.col("qty") > 0)
    discounted = F.col("amount") < F.col("price") * F.col("qty") - 0.005
    return ev.groupBy("member_id").agg(
        F.avg(F.when(is_action("view"), F.col("price"))).alias("mean_view_price"),
        F.max(F.when(is_action("view"), F.col("price"))).alias("max_view_price"),
        F.avg(F.when(is_action("buy"), F.col("price"))).alias("mean_buy_price"),
        F.avg(F.when(usable, discounted.cast("double"))).alias("discount_share"))


def member_price_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per member: catalog price level of views and buys, and the share of discounted buys."""
    t = Tables(spark, base)
    return member_price_profile_frame(t.members, t.activity, t.products)


def time_of_day_profile_frame(members: DataFrame, activity: DataFrame) -> DataFrame:
    ev = events_before_cutoff(activity, members, [])
    hour = F.hour("event_ts")
    dow = F.dayofweek("event_ts")
    agg = ev.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(hour < 6).alias("_night"), F.count_if((hour >= 6) & (hour < 12)).alias("_morning"),
        F.count_if((hour >= 12) & (hour < 18)).alias("_afternoon"), F.count_if(hour >= 18).alias("_evening"),
        F.count_if(dow.isin(1, 7)).alias("_weekend"))
    n = F.col("n_events")
    return agg.select("member_id", "n_events", (F.col("_night") / n).alias("share_night"),
                      (F.col("_morning") / n).alias("share_morning"), (F.col("_afternoon") / n).alias("share_afternoon"),
                      (F.col("_evening") / n).alias("share_evening"), (F.col("_weekend") / n).alias("weekend_share"))


def time_of_day_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per member: shares of events by part of day and on weekends, before the cutoff."""
    t = Tables(spark, base)
    return time_of_day_profile_frame(t.members, t.activity)


# ---------------------------------------------------------- model table


FEATURE_COLUMNS = ["country", "channel", "plan", "age", "income", "tenure_days", "n_events", "n_buy", "n_return",
                   "spend", "n_products", "n_sessions", "days_since_last"]


def member_feature_table_frame(members: DataFrame, activity: DataFrame) -> DataFrame:
    ev = events_before_cutoff(activity, members, ["product_id", "amount", "session_id"], known_at_cutoff=True)
    agg = ev.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("n_events"), F.count_if(is_action("buy")).alias("n_buy"),
        F.count_if(is_action("return")).alias("n_return"),
        F.coalesce(sum_money(F.when(is_action("buy"), F.col("amount"))), zero_money()).alias("spend"),
        F.count_distinct(F.when(is_action("view", "cart", "buy"), F.col("product_id"))).alias("n_products"),
        F.count_distinct("session_id").alias("n_sessions"),
        F.max("event_ts").alias("_last"))
    m = members.select("member_id", "split", "target", clean_country().alias("country"),
                       norm_text("channel").alias("channel"), "plan", age().alias("age"),
                       clean_income().alias("income"), days_between("joined_ts", "cutoff_ts").alias("tenure_days"),
                       "cutoff_ts")
    out = m.join(agg, "member_id", "left")
    for c in ["n_events", "n_buy", "n_return", "n_products", "n_sessions"]:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0).cast("bigint")))
    out = out.withColumn("spend", F.coalesce(F.col("spend"), zero_money()))
    out = out.withColumn("days_since_last", days_between("_last", "cutoff_ts"))
    return out.select("member_id", "split", "target", *FEATURE_COLUMNS)


def write_member_feature_table(spark: SparkSession, members: DataFrame, activity: DataFrame,
                               path: str | None = None) -> DataFrame:
    """Build the model table, write it as Parquet and return it read back."""
    path = path or new_output_dir(spark, "member_feature_table")
    member_feature_table_frame(members, activity).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def member_feature_table(spark: SparkSession, base: str) -> DataFrame:
    """The model table: cleaned attributes and activity known at the cutoff, for every member."""
    t = Tables(spark, base)
    return write_member_feature_table(spark, t.members, t.activity)


# ------------------------------------------------------- shared orders


def customer_training_table_frame(customer: DataFrame, orders: DataFrame, cutoff: str = "2000-01-01",
                                  horizon_end: str = "2000-07-01") -> DataFrame:
    o = orders.filter(F.col("o_custkey").isNotNull() & F.col("o_orderdate").isNotNull())
    before = F.col("o_orderdate") < ts_literal(cutoff)
    after = (F.col("o_orderdate") >= ts_literal(cutoff)) & (F.col("o_orderdate") < ts_literal(horizon_end))
    agg = o.groupBy("o_custkey").agg(
        F.count_if(before).alias("n_orders"),
        F.coalesce(sum_money(F.when(before, F.col("o_totalprice"))), zero_money()).alias("spend"),
        F.max(after.cast("int")).alias("target"))
    out = customer.select("c_custkey", "c_mktsegment").join(
        agg.withColumnRenamed("o_custkey", "c_custkey"), "c_custkey", "left")
    return out.select("c_custkey", "c_mktsegment", F.coalesce("n_orders", F.lit(0).cast("bigint")).alias("n_orders"),
                      F.coalesce("spend", zero_money()).alias("spend"),
                      F.coalesce("target", F.lit(0)).cast("int").alias("target"))


def customer_training_table(spark: SparkSession, base: str) -> DataFrame:
    """Per customer: orders and spend before 2000-01-01, and whether it ordered in the next six months."""
    t = Tables(spark, base)
    return customer_training_table_frame(t.customer, t.orders)


# ----------------------------------------------------------------- drift


DRIFT_FEATURES = ["income", "age", "tenure_days", "n_events"]
PSI_FLOOR = 0.0001


def feature_drift_psi_frame(table: DataFrame, features: list[str] = DRIFT_FEATURES, bins: int = 10) -> DataFrame:
    """Population stability index between train and test members per feature.

    Bin edges are train deciles found from value counts and running
    positions; each feature's nine edges form a short array that every
    member's value is compared with, so no value list is gathered.
    """
    long = table.select("member_id", "split", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])).alias("f"))
    long = long.select("member_id", "split", "f.feature", "f.value")
    train = long.filter((F.col("split") == "train") & F.col("value").isNotNull())
    counts = value_counts_below(train, ["feature"], "value")
    reach = counts.select("feature", "value", (F.col("n_below") + F.col("n_at")).alias("_le"), "n_total",
                          F.explode(F.sequence(F.lit(1), F.lit(bins - 1))).alias("k"))
    edges = reach.filter(F.col("_le") * bins >= F.col("k") * F.col("n_total")) \
        .groupBy("feature", "k").agg(F.min("value").alias("edge"))
    # Nine edges per feature.
    edges = edges.groupBy("feature").agg(F.collect_list("edge").alias("_edges"))
    binned = long.join(F.broadcast(edges), "feature", "left")
    b = F.when(F.col("value").isNull(), F.lit(bins)).otherwise(
        F.size(F.filter(F.coalesce(F.col("_edges"), F.array().cast("array<double>")), lambda e: e < F.col("value"))))
    binned = binned.withColumn("bin", b)
    sizes = binned.groupBy("feature", "split").agg(F.count(F.lit(1)).alias("_n"))
    per = binned.groupBy("feature", "split", "bin").agg(F.count(F.lit(1)).alias("_c"))
    grid = sizes.select("feature", "split", "_n", F.explode(F.sequence(F.lit(0), F.lit(bins))).alias("bin"))
    shares = grid.join(per, ["feature", "split", "bin"], "left").select(
        "feature", "split", "bin", "_n",
        F.greatest(F.coalesce(F.col("_c"), F.lit(0)) / F.col("_n"), F.lit(0.0)).alias("_s"))
    shares = shares.withColumn("_s", F.when(F.col("_s") == 0, F.lit(PSI_FLOOR)).otherwise(F.col("_s")))
    tr = shares.filter(F.col("split") == "train").select("feature", "bin", F.col("_s").alias("s_train"),
                                                          F.col("_n").alias("n_train"))
    te = shares.filter(F.col("split") == "test").select("feature", "bin", F.col("_s").alias("s_test"),
                                                         F.col("_n").alias("n_test"))
    j = tr.join(te, ["feature", "bin"])
    term = (F.col("s_test") - F.col("s_train")) * F.log(F.col("s_test") / F.col("s_train"))
    return j.groupBy("feature").agg(F.first("n_train").alias("n_train"), F.first("n_test").alias("n_test"),
                                    F.sum(term).alias("psi"))


def feature_drift_psi(spark: SparkSession, base: str) -> DataFrame:
    """Population stability index of income, age, tenure and activity between train and test."""
    t = Tables(spark, base)
    return feature_drift_psi_frame(member_feature_table_frame(t.members, t.activity))
