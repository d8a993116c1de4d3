"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.session import materialize


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id it is linked with over any
    number of links, for every id in ``links`` (columns ``a`` and ``b``).

    Each round links every id to the smallest one it knows of and hands that
    one on to its neighbours (the large-star and small-star steps), so chains
    shrink by half or better, and no row ever holds all links of an id.
    """
    edges = materialize(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        # Large star: the greater neighbours of an id get its smallest one.
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Small star: the smaller neighbours of an id get its smallest one, as does the id.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b"))))
                                              .alias("e")).select("e.*").filter("a != b").distinct()
        after = materialize(small)
        same = [F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")]
        if after.agg(*same).first() == edges.agg(*same).first():
            return after.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                after.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        edges = after
