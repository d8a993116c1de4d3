"""Recommendation candidates and their evaluation, in the style of a
"predict next week's purchases" contest: repurchases, the week's popular
products, a top-12 list per member, MAP@12 on the holdout week, basket
co-occurrence and similar products by buyer overlap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.functions.clean import clean_action, ts_literal
from podium.operators.dedupe import first_arrivals
from podium.operators.joins import attach_scalars
from podium.plans.cleaning import catalog
from podium.sources.tables import Tables

HOLDOUT_START, HOLDOUT_END = "2026-06-24", "2026-07-01"
REPURCHASE_START = "2026-05-27"
POPULAR_START = "2026-06-17"
TOP_K = 12


def buys(activity: DataFrame, columns: list[str] = ()) -> DataFrame:
    """Deduplicated buy events."""
    ev = first_arrivals(activity, ["action", "member_id", "product_id", "event_ts", *columns])
    return ev.filter(clean_action() == "buy")


def in_period(start: str, end: str):
    return (F.col("event_ts") >= ts_literal(start)) & (F.col("event_ts") < ts_literal(end))


def repurchase_candidates_frame(activity: DataFrame, start: str = REPURCHASE_START, end: str = HOLDOUT_START,
                                k: int = TOP_K) -> DataFrame:
    b = buys(activity).filter(F.col("member_id").isNotNull() & F.col("product_id").isNotNull() & in_period(start, end))
    per = b.groupBy("member_id", "product_id").agg(F.count(F.lit(1)).alias("n_buys"), F.max("event_ts").alias("_last"))
    # One row per (member, product): a member's partition is bounded by the catalog.
    w = Window.partitionBy("member_id").orderBy(F.col("n_buys").desc(), F.col("_last").desc(), F.col("product_id"))
    ranked = per.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("member_id", "rank", "product_id", "n_buys")


def repurchase_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Per member, up to twelve products it bought in the four weeks before the holdout week."""
    return repurchase_candidates_frame(Tables(spark, base).activity)


def popular_products_week_frame(activity: DataFrame, products: DataFrame, start: str = POPULAR_START,
                                end: str = HOLDOUT_START, k: int = TOP_K) -> DataFrame:
    b = buys(activity, ["qty"]).filter(F.col("member_id").isNotNull() & in_period(start, end))
    b = b.join(catalog(products), "product_id")
    per = b.groupBy("product_id").agg(F.count_distinct("member_id").alias("n_buyers"),
                                      F.sum(F.coalesce(F.col("qty"), F.lit(0))).cast("bigint").alias("units"))
    # A global top-k: each task keeps its own best k before the final merge.
    top = per.orderBy(F.col("n_buyers").desc(), F.col("units").desc(), F.col("product_id")).limit(k)
    w = Window.orderBy(F.col("n_buyers").desc(), F.col("units").desc(), F.col("product_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "product_id", "n_buyers", "units")


def popular_products_week(spark: SparkSession, base: str) -> DataFrame:
    """The twelve products with the most distinct buyers in the week before the holdout."""
    t = Tables(spark, base)
    return popular_products_week_frame(t.activity, t.products)


def recommend_top12_frame(activity: DataFrame, products: DataFrame, cutoff: str = HOLDOUT_START,
                          k: int = TOP_K) -> DataFrame:
    ev = first_arrivals(activity, ["action", "member_id", "event_ts"])
    served = ev.filter(F.col("member_id").isNotNull() & clean_action().isNotNull()
                       & (F.col("event_ts") < ts_literal(cutoff))).select("member_id").distinct()
    rep = repurchase_candidates_frame(activity, k=k)
    # At most k products per member and k popular products: both lists are bounded.
    rep_lists = rep.groupBy("member_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "product_id"))), lambda s: s["product_id"])
        .alias("_rep"))
    pop = popular_products_week_frame(activity, products, k=k).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "product_id"))), lambda s: s["product_id"])
        .alias("_pop"))
    m = attach_scalars(served.join(rep_lists, "member_id", "left"), pop)
    rep_col = F.coalesce(F.col("_rep"), F.array().cast("array<bigint>"))
    pop_col = F.coalesce(F.col("_pop"), F.array().cast("array<bigint>"))
    fill = F.filter(pop_col, lambda p: ~F.array_contains(rep_col, p))
    merged = F.slice(F.concat(rep_col, fill), 1, k)
    out = m.select("member_id", F.posexplode(merged).alias("_pos", "product_id"))
    return out.select("member_id", (F.col("_pos") + 1).cast("int").alias("rank"), "product_id")


def recommend_top12(spark: SparkSession, base: str) -> DataFrame:
    """Twelve products per active member: its repurchases, then the week's popular products."""
    t = Tables(spark, base)
    return recommend_top12_frame(t.activity, t.products)


def map_at_12_frame(activity: DataFrame, products: DataFrame, k: int = TOP_K, recs: DataFrame | None = None) -> DataFrame:
    """Score ``recs`` (``member_id``, ``rank``, ``product_id``), by default those of :func:`recommend_top12`."""
    actual = buys(activity).filter(F.col("member_id").isNotNull() & F.col("product_id").isNotNull()
                                   & in_period(HOLDOUT_START, HOLDOUT_END)) \
        .select("member_id", "product_id").distinct()
    sizes = actual.groupBy("member_id").agg(F.count(F.lit(1)).alias("_size"))
    recs = recommend_top12_frame(activity, products, k=k) if recs is None else recs
    recs = recs.join(sizes, "member_id")
    recs = recs.join(actual.withColumn("_rel", F.lit(1)), ["member_id", "product_id"], "left") \
        .withColumn("_rel", F.coalesce("_rel", F.lit(0)))
    # At most k rows per member.
    w = Window.partitionBy("member_id").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    recs = recs.withColumn("_hits", F.sum("_rel").over(w))
    ap = recs.groupBy("member_id", "_size").agg(
        F.sum(F.col("_hits") / F.col("rank") * F.col("_rel")).alias("_s"))
    ap = sizes.join(ap.drop("_size"), "member_id", "left").select(
        (F.coalesce(F.col("_s"), F.lit(0.0)) / F.least(F.col("_size"), F.lit(k))).alias("_ap"))
    return ap.agg(F.count(F.lit(1)).alias("n_members"), F.avg("_ap").alias("map12"))


def map_at_12(spark: SparkSession, base: str) -> DataFrame:
    """Mean average precision at 12 of the recommendations on the holdout week."""
    t = Tables(spark, base)
    return map_at_12_frame(t.activity, t.products)


def product_cooccurrence_frame(activity: DataFrame) -> DataFrame:
    """Sessions whose set of bought products holds both products of a pair.

    The pairs of a session are formed by a self-join on the session id;
    adaptive execution splits a partition that a very large session makes
    skewed, and the pair counts combine partially before their shuffle.
    """
    b = buys(activity, ["session_id"]).filter(F.col("product_id").isNotNull()) \
        .select("session_id", "product_id").distinct()
    a = b.select("session_id", F.col("product_id").alias("product_a"))
    c = b.select("session_id", F.col("product_id").alias("product_b"))
    pairs = a.join(c, "session_id").filter(F.col("product_a") < F.col("product_b"))
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n_sessions"))


def product_cooccurrence(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of products bought in the same session, counted over sessions."""
    return product_cooccurrence_frame(Tables(spark, base).activity)


def product_substitution_pairs_frame(activity: DataFrame) -> DataFrame:
    """In a session, a product replaces another that was viewed but not bought
    when it was bought after the first view of the other.

    Each session is first reduced to one row for each product, so that only
    products viewed in vain meet products bought.
    """
    ev = first_arrivals(activity, ["action", "product_id", "event_ts", "session_id"]).withColumn("action", clean_action())
    at = lambda action: F.when(F.col("action") == action, F.col("event_ts"))
    seen = ev.filter(F.col("product_id").isNotNull() & F.col("action").isin("view", "buy")).groupBy("session_id", "product_id").agg(
        F.min(at("view")).alias("viewed"), F.max(at("buy")).alias("bought"))
    left = seen.filter(F.col("bought").isNull()).select("session_id", F.col("product_id").alias("x"), "viewed")
    taken = seen.filter(F.col("bought").isNotNull()).select("session_id", F.col("product_id").alias("y"), "bought")
    swaps = left.join(taken, "session_id").filter(F.col("bought") > F.col("viewed"))
    upward = F.col("x") < F.col("y")
    return swaps.groupBy(F.least("x", "y").alias("product_a"), F.greatest("x", "y").alias("product_b")).agg(
        F.count_if(upward).alias("n_b_for_a"), F.count_if(~upward).alias("n_a_for_b"), F.count("*").alias("n_sessions"))


def product_substitution_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of products of which one was viewed and the other bought, counted over sessions each way."""
    return product_substitution_pairs_frame(Tables(spark, base).activity)


MINHASH_BANDS, MINHASH_ROWS = 50, 3
MIN_BUYERS = 5


def similar_products_approx_frame(activity: DataFrame, min_similarity: float = 0.5, bands: int = MINHASH_BANDS,
                                  rows: int = MINHASH_ROWS, min_buyers: int = MIN_BUYERS,
                                  min_estimate: float = 0.2) -> DataFrame:
    """Product pairs with similar buyer sets, found by MinHash banding.

    Signatures are per-product minima of seeded hashes of the buyers, an
    aggregation that combines partially, so no buyer set is ever gathered.
    Products that agree on all hashes of some band become candidates (with
    3 rows and 50 bands a pair at similarity 0.6 is missed with probability
    about 4e-5); candidates are then checked with their exact Jaccard
    similarity, and pairs at or above ``min_similarity`` are kept.
    """
    b = buys(activity).filter(F.col("member_id").isNotNull() & F.col("product_id").isNotNull()) \
        .select("product_id", "member_id").distinct()
    sizes = b.groupBy("product_id").agg(F.count(F.lit(1)).alias("_size")).filter(F.col("_size") >= min_buyers)
    b = b.join(sizes.select("product_id"), "product_id")
    n_hash = bands * rows
    sig = b.groupBy("product_id").agg(*[F.min(F.xxhash64(F.col("member_id"), F.lit(i))).alias(f"h{i}")
                                        for i in range(n_hash)])
    sig = sig.select("product_id", F.array(*[F.col(f"h{i}") for i in range(n_hash)]).alias("sig"))
    band_keys = F.array(*[F.struct(F.lit(j).alias("band"),
                                   F.xxhash64(F.slice(F.col("sig"), j * rows + 1, rows)).alias("key"))
                          for j in range(bands)])
    keyed = sig.select("product_id", F.explode(band_keys).alias("k")).select("product_id", "k.band", "k.key")
    cand = keyed.select(F.col("product_id").alias("product_a"), "band", "key") \
        .join(keyed.select(F.col("product_id").alias("product_b"), "band", "key"), ["band", "key"]) \
        .filter(F.col("product_a") < F.col("product_b")).select("product_a", "product_b").distinct()
    # Skip the exact check for candidates whose signatures agree on under a
    # fifth of the hashes: with this many hashes their similarity is below
    # 0.3 except with negligible probability, and such pairs are never listed.
    same = F.zip_with(F.col("sig_a"), F.col("sig_b"), lambda x, y: (x == y).cast("int"))
    agree = F.aggregate(same, F.lit(0), lambda acc, v: acc + v) / float(n_hash)
    if min_estimate > 0:
        cand = cand.join(sig.select(F.col("product_id").alias("product_a"), F.col("sig").alias("sig_a")), "product_a") \
            .join(sig.select(F.col("product_id").alias("product_b"), F.col("sig").alias("sig_b")), "product_b") \
            .filter(agree >= min_estimate).select("product_a", "product_b")
    inter = cand.join(b.select(F.col("product_id").alias("product_a"), "member_id"), "product_a") \
        .join(b.select(F.col("product_id").alias("product_b"), "member_id"), ["product_b", "member_id"]) \
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("_inter"))
    sa = sizes.select(F.col("product_id").alias("product_a"), F.col("_size").alias("_sa"))
    sb = sizes.select(F.col("product_id").alias("product_b"), F.col("_size").alias("_sb"))
    j = inter.join(sa, "product_a").join(sb, "product_b")
    j = j.select("product_a", "product_b",
                 (F.col("_inter") / (F.col("_sa") + F.col("_sb") - F.col("_inter"))).alias("jaccard_est"))
    return j.filter(F.col("jaccard_est") >= min_similarity)


def similar_products_approx(spark: SparkSession, base: str) -> DataFrame:
    """Product pairs with similar buyer sets, by MinHash candidates and exact checks."""
    return similar_products_approx_frame(Tables(spark, base).activity)
