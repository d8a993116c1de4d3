"""A trained ranking of products for each member.

Candidates come from three sources: what the member has dealt with before, what
is often bought together with that, and what sells best at the time. A model
learned on the purchases of earlier weeks puts them in order.

A member's history is needed as it was before each of several weeks. Events are
therefore summed up by member, product and week first, and only these sums are
added up for every later week.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.functions.clean import DAY_MICROS, clean_action, micros, ts_literal
from podium.operators.dedupe import first_arrivals
from podium.plans.cleaning import catalog
from podium.plans.modelling import logistic
from podium.plans.recommend import HOLDOUT_START, TOP_K
from podium.session import materialize
from podium.sources.tables import Tables

#: The model learns from the purchases of this many weeks before the one to predict.
TRAINING_WEEKS = 6
#: "Recent" means this many weeks.
RECENT_WEEKS = 4
POPULAR_PRODUCTS = 60
PARTNERS = 5
#: One in so many candidates that weren't bought is learned from.
NOT_BOUGHT_ONE_IN = 4
#: The best sellers of all members that one task adds are about so many rows.
ROWS_OF_A_TASK = 1_000_000

_WEEK = 7 * DAY_MICROS
COUNTS = ("view", "cart", "buy", "return")


def weekly_touches(activity: DataFrame, products: DataFrame, start: str) -> DataFrame:
    """How often each member dealt with each product of the catalog before
    ``start``, by week: 0 for the last one, -1 for the one before and so on.
    All weeks that are only part of long histories count as one."""
    ev = first_arrivals(activity.filter(F.col("event_ts") < ts_literal(start)), ["action", "member_id", "product_id", "event_ts"])
    ev = ev.withColumn("action", clean_action()).filter(F.col("member_id").isNotNull() & F.col("action").isin(*COUNTS))
    oldest = -(TRAINING_WEEKS + RECENT_WEEKS)
    week = F.greatest(-F.ceil((micros(ts_literal(start)) - micros("event_ts")) / _WEEK) + 1, F.lit(oldest)).cast("int")
    return ev.join(catalog(products), "product_id").groupBy("member_id", "product_id", week.alias("week")).agg(
        *[F.count_if(F.col("action") == a).alias(a) for a in COUNTS])


def _histories(weekly: DataFrame, weeks: list[int]) -> DataFrame:
    """``weekly`` added up before each of ``weeks``; week 1 is the one to predict."""
    later = F.explode(F.filter(F.array(*[F.lit(w) for w in weeks]), lambda w: w > F.col("week")))
    rows = weekly.withColumn("before", later)
    recent = F.col("week") >= F.col("before") - RECENT_WEEKS
    touches = F.col("view") + F.col("cart") + F.col("buy")
    return rows.groupBy("before", "member_id", "product_id").agg(
        *[F.sum(a).alias(a) for a in COUNTS], F.sum(F.when(recent, touches).otherwise(0)).alias("recent"),
        F.max(F.col("week") - F.col("before")).alias("last"))


def _popularity(weekly: DataFrame, products: DataFrame, weeks: list[int]) -> DataFrame:
    """Recent buyers and people interested in each product before each week."""
    rows = weekly.withColumn("before", F.explode(F.filter(F.array(*[F.lit(w) for w in weeks]), lambda w: w > F.col("week"))))
    rows = rows.filter(F.col("week") >= F.col("before") - RECENT_WEEKS)
    facts = rows.groupBy("before", "product_id").agg(F.count_if(F.col("buy") > 0).alias("buyers"), F.count("*").alias("interested"))
    every = catalog(products).withColumn("before", F.explode(F.array(*[F.lit(w) for w in weeks])))
    return every.join(facts, ["before", "product_id"], "left").fillna(0, ["buyers", "interested"])


def _best_sellers(members: DataFrame, popular: DataFrame) -> DataFrame:
    """The most popular products of the time for each of ``members``.

    Members are so few bytes that Spark would hand them all to one task, which
    then made all rows. They are dealt out by the number of rows they become."""
    best_first = Window.partitionBy("before").orderBy(F.col("buyers").desc(), F.col("interested").desc(), "product_id")
    best = popular.withColumn("place", F.row_number().over(best_first)).filter(F.col("place") <= POPULAR_PRODUCTS).select("before", "product_id")
    tasks = 1 + members.count() * POPULAR_PRODUCTS // ROWS_OF_A_TASK
    return members.repartition(tasks, "before", "member_id").join(F.broadcast(best), "before")  # a fixed number of rows


def _partners(weekly: DataFrame, until: int) -> DataFrame:
    """For each product the few that members buy together with it most: ``with_id`` and the share ``together``.

    A basket is what a member buys in a week. Very large ones say nothing about pairs."""
    bought = weekly.filter((F.col("buy") > 0) & (F.col("week") < until) & (F.col("week") > -(TRAINING_WEEKS + RECENT_WEEKS)))
    baskets = bought.groupBy("member_id", "week").agg(F.collect_set("product_id").alias("basket")).filter(F.size("basket").between(2, 20))
    pairs = baskets.select(F.explode("basket").alias("product_id"), "basket").select("product_id", F.explode("basket").alias("with_id"))
    counts = pairs.groupBy("product_id", "with_id").agg(F.count("*").alias("n"))
    alone = counts.filter("product_id = with_id").select("product_id", F.col("n").alias("all"))
    shares = counts.filter("product_id != with_id AND n > 1").join(alone, "product_id").withColumn("together", F.col("n") / (F.col("all") + 2))
    first = Window.partitionBy("product_id").orderBy(F.col("together").desc(), "with_id")
    return shares.withColumn("_n", F.row_number().over(first)).filter(F.col("_n") <= PARTNERS).select("product_id", "with_id", "together")


def _candidates(members: DataFrame, histories: DataFrame, popular: DataFrame, partners: DataFrame) -> DataFrame:
    """Candidates of ``members`` (``before``, ``member_id``) from all sources, with the model's inputs."""
    own = histories.join(members, ["before", "member_id"], "left_semi")
    beside = (own.select("before", "member_id", "product_id").join(partners, "product_id")
              .select("before", "member_id", F.col("with_id").alias("product_id"), "together"))
    rows = own.unionByName(beside, allowMissingColumns=True).unionByName(_best_sellers(members, popular), allowMissingColumns=True)
    facts = rows.groupBy("before", "member_id", "product_id").agg(
        *[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in (*COUNTS, "recent", "together")], F.max("last").alias("last"))
    # How much of what a member does is about this product.
    totals = own.groupBy("before", "member_id").agg(F.sum(F.col("view") + F.col("cart") + F.col("buy")).alias("total"))
    return facts.join(popular, ["before", "product_id"]).join(totals, ["before", "member_id"], "left")


def model_inputs() -> dict[str, Column]:
    log = lambda c: F.log1p(F.col(c).cast("double"))
    touches = F.col("view") + F.col("cart") + F.col("buy")
    share = F.coalesce(F.try_divide(touches, F.col("total")), F.lit(0.0))
    return {**{f"x_{c}": log(c) for c in (*COUNTS, "recent", "buyers", "interested")},
            "x_touches": F.log1p(touches.cast("double")), "x_known": (touches > 0).cast("double"), "x_together": F.col("together").cast("double"),
            "x_share": share, "x_sqrt_share": F.sqrt(share), "x_last": F.log1p(-F.coalesce("last", F.lit(-30)).cast("double"))}


def recommendation_ranker_frame(activity: DataFrame, products: DataFrame, start: str = HOLDOUT_START, k: int = TOP_K) -> DataFrame:
    """``k`` products for each member with an event before ``start``, ordered
    by the chance that the member buys them in the week from then on.

    The model learns from members who bought something in one of the weeks
    before: which of their candidates it was. Members without a history get
    the best sellers. Without any purchase to learn from, products are ordered by
    the member's own interest and then by that of others.
    """
    weekly = materialize(weekly_touches(activity, products, start))
    past = list(range(1 - TRAINING_WEEKS, 1))
    histories, popular = _histories(weekly, [*past, 1]), materialize(_popularity(weekly, products, [*past, 1]))
    inputs = model_inputs()
    assemble = VectorAssembler(inputCols=list(inputs), outputCol="features")

    bought = weekly.filter(F.col("buy") > 0).select(F.col("week").alias("before"), "member_id", "product_id").filter(F.col("before").isin(past))
    buyers = materialize(bought.select("before", "member_id").distinct())
    seen = _candidates(buyers, histories.filter("before < 1"), popular.filter("before < 1"), _partners(weekly, past[0]))
    seen = seen.join(bought.withColumn("label", F.lit(1.0)), ["before", "member_id", "product_id"], "left").fillna(0.0, ["label"])
    sampled = F.pmod(F.xxhash64("before", "member_id", "product_id"), F.lit(NOT_BOUGHT_ONE_IN)) == 0
    learned = materialize(seen.filter((F.col("label") == 1) | sampled).select("label", *[c.alias(n) for n, c in inputs.items()]))

    ev = first_arrivals(activity.filter(F.col("event_ts") < ts_literal(start)), ["action", "member_id"])
    served = materialize(ev.filter(F.col("member_id").isNotNull() & clean_action().isNotNull()).select("member_id").distinct().withColumn("before", F.lit(1)))
    now = _candidates(served, histories.filter("before = 1"), popular.filter("before = 1"), _partners(weekly, 1))
    now = now.select("member_id", "product_id", *[c.alias(n) for n, c in inputs.items()])
    if learned.agg(F.count_distinct("label")).first()[0] == 2:
        model = logistic().fit(assemble.transform(learned))
        scored = model.transform(assemble.transform(now)).withColumn("score", vector_to_array("probability")[1])
    else:
        scored = now.withColumn("score", F.col("x_touches") + F.col("x_interested") / 1000)
    best_first = Window.partitionBy("member_id").orderBy(F.col("score").desc(), "product_id")  # at most the catalog
    ranked = scored.withColumn("rank", F.row_number().over(best_first).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("member_id", "rank", "product_id", "score")


def recommendation_ranker(spark: SparkSession, base: str) -> DataFrame:
    """Twelve products for each active member, ordered by a model of what members bought in earlier weeks."""
    t = Tables(spark, base)
    return recommendation_ranker_frame(t.activity, t.products)
