"""Factors of members and products, learned from who dealt with what.

A member's factors times those of a product say how likely the two go
together. They serve as model features and to find candidate products.
"""

from __future__ import annotations

import os

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.clean import clean_action, ts_literal
from podium.operators.cumulative import prefix_sums
from podium.operators.dedupe import first_arrivals
from podium.plans.cleaning import catalog
from podium.plans.recommend import HOLDOUT_START
from podium.session import materialize, new_output_dir
from podium.sources.tables import Tables

#: What an event says about a member's interest in a product.
WEIGHTS = {"view": 1.0, "cart": 3.0, "buy": 5.0}
RANK = 32


def interactions(activity: DataFrame, products: DataFrame, end: str) -> DataFrame:
    """``weight`` of each member and product of the catalog with an event before ``end``."""
    ev = first_arrivals(activity, ["action", "member_id", "product_id", "event_ts"]).withColumn("action", clean_action())
    ev = ev.filter(F.col("member_id").isNotNull() & F.col("action").isin(*WEIGHTS) & (F.col("event_ts") < ts_literal(end)))
    weight = F.coalesce(*[F.when(F.col("action") == a, F.lit(w)) for a, w in WEIGHTS.items()])
    return ev.join(catalog(products), "product_id").groupBy("member_id", "product_id").agg(F.sum(weight).alias("weight"))


def numbered(pairs: DataFrame, key: str, number: str) -> DataFrame:
    """The values of ``key``, numbered from 0: the learner takes no longer ids than 32 bits."""
    ids = pairs.select(key).distinct().withColumn("one", F.lit(1))
    return materialize(prefix_sums(ids, [], [F.col(key)], ["one"]).select(key, F.col("one_before").cast("int").alias(number)))


def interaction_factors_frame(activity: DataFrame, products: DataFrame, end: str = HOLDOUT_START, rank: int = RANK, seed: int = 11) -> DataFrame:
    """``rank`` learned factors and one for popularity of every member and
    product that had to do with each other before ``end``.

    The last factor is 1 for members; for products it is their share of the
    interested members on a scale from 0 to 1. It orders products of which the
    other factors say little.
    """
    pairs = materialize(interactions(activity, products, end))
    schema = "kind string, id bigint, factors array<double>"
    if pairs.isEmpty():
        return pairs.sparkSession.createDataFrame([], schema)
    members, items = numbered(pairs, "member_id", "m"), numbered(pairs, "product_id", "p")
    rated = pairs.join(members, "member_id").join(items, "product_id").select("m", "p", F.log1p("weight").cast("float").alias("weight"))
    model = ALS(rank=rank, maxIter=8, regParam=0.1, alpha=10.0, implicitPrefs=True, userCol="m", itemCol="p", ratingCol="weight", seed=seed,
                checkpointInterval=4).fit(rated)
    interest = rated.groupBy("p").agg(F.log1p(F.count("*")).alias("interest"))
    most = interest.agg(F.max("interest")).first()[0]
    learned = F.col("features").cast("array<double>")
    of_members = model.userFactors.join(members, F.col("id") == F.col("m")).select(
        F.lit("member").alias("kind"), F.col("member_id").alias("id"), F.array_append(learned, F.lit(1.0)).alias("factors"))
    of_items = model.itemFactors.join(items, F.col("id") == F.col("p")).join(interest, "p").select(
        F.lit("product").alias("kind"), F.col("product_id").alias("id"), F.array_append(learned, F.col("interest") / most).alias("factors"))
    return of_members.unionByName(of_items)


def interaction_factors(spark: SparkSession, base: str) -> DataFrame:
    """Factors of members and products from their interactions, written as a table."""
    t = Tables(spark, base)
    path = os.path.join(new_output_dir(spark, "interaction_factors"), "factors")
    factors = interaction_factors_frame(t.activity, t.products)
    factors.write.parquet(path)
    return spark.read.schema(factors.schema).parquet(path)
