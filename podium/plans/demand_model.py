"""One model that forecasts the demand of all products for seven days.

Most products sell rarely, so their own last weeks say little. The model weighs
short and long averages of a product, its weekday, how much it was looked at
lately and how its category sells. It is fitted to earlier weeks, each forecast
from its own first day, and never sees a day from the forecast's start on.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.functions.clean import ts_literal
from podium.plans.cleaning import catalog
from podium.plans.demand import FORECAST_START, SERIES_END, SERIES_START, daily_product_demand_frame, product_events
from podium.session import materialize
from podium.sources.tables import Tables

HORIZON = 7
#: Earlier weeks that the model learns from.
TRAINING_WEEKS = 10
#: Days that the averages known at a forecast's first day reach back.
AVERAGES = (7, 28, 84)
#: Weeks back of the average over the same weekday.
WEEKDAY_WEEKS = 8
INPUTS = [*[f"mean_{d}" for d in AVERAGES], "viewed", "carted", "weekday", "category_mean", "category_weekday"]


def forecast_inputs(activity: DataFrame, products: DataFrame, start: str = FORECAST_START) -> DataFrame:
    """``INPUTS`` for each product and day of the weeks up to the one that
    begins at ``start``, with the ``units`` sold on that day.

    All inputs come from days before the first of the row's week (``origin``).
    """
    interest = product_events(activity.filter(F.col("event_ts") < ts_literal(start)), []).groupBy("product_id", F.to_date("event_ts").alias("day")).agg(
        F.count_if(F.col("action") == "view").alias("n_view"), F.count_if(F.col("action") == "cart").alias("n_cart"))
    series = daily_product_demand_frame(activity, products, SERIES_START, SERIES_END).join(interest, ["product_id", "day"], "left").fillna(0, ["n_view", "n_cart"])
    # A product's partition holds one row for each calendar day.
    days = Window.partitionBy("product_id").orderBy("day")
    before = lambda c, n: F.coalesce(F.avg(c).over(days.rowsBetween(-n, -1)), F.lit(0.0))
    same_weekday = [F.coalesce(F.lag("units", 7 * w).over(days), F.lit(0)) for w in range(1, WEEKDAY_WEEKS + 1)]
    from_start = F.datediff("day", F.lit(start))
    rows = series.join(catalog(products, "category"), "product_id").select(
        "product_id", "category", "day", "units", F.date_sub("day", F.pmod(from_start, F.lit(HORIZON)).cast("int")).alias("origin"),
        *[before("units", n).alias(f"mean_{n}") for n in AVERAGES], before("n_view", 28).alias("viewed"), before("n_cart", 28).alias("carted"),
        (sum(same_weekday[1:], same_weekday[0]) / float(WEEKDAY_WEEKS)).alias("weekday"))
    rows = materialize(rows.filter(from_start.between(-HORIZON * TRAINING_WEEKS, HORIZON - 1)))
    known = rows.filter(F.col("day") == F.col("origin")).select("product_id", "origin", *[f"mean_{n}" for n in AVERAGES], "viewed", "carted")
    by_category = rows.groupBy("category", "day").agg(F.avg("mean_84").alias("category_mean"), F.avg("weekday").alias("category_weekday"))
    first = by_category.select("category", F.col("day").alias("origin"), "category_mean")
    out = rows.select("product_id", "category", "day", "origin", "units", "weekday").join(known, ["product_id", "origin"])
    return out.join(first, ["category", "origin"]).join(by_category.drop("category_mean"), ["category", "day"]).select(
        "product_id", "day", "units", (F.col("origin") < F.lit(start).cast("date")).alias("past"), *INPUTS)


def demand_forecast_model_frame(activity: DataFrame, products: DataFrame, start: str = FORECAST_START) -> DataFrame:
    """``forecast`` and ``actual`` units of each product on the seven days from
    ``start`` on. A forecast is never below 0."""
    rows = materialize(forecast_inputs(activity, products, start))
    assemble = VectorAssembler(inputCols=INPUTS, outputCol="features")
    coming = assemble.transform(rows.filter(~F.col("past")))
    past = rows.filter("past")
    if past.isEmpty():
        return coming.select("product_id", "day", F.lit(0.0).alias("forecast"), F.col("units").alias("actual"))
    model = LinearRegression(labelCol="units", regParam=1e-4, maxIter=50).fit(assemble.transform(past))
    return model.transform(coming).select("product_id", "day", F.greatest("prediction", F.lit(0.0)).alias("forecast"), F.col("units").alias("actual"))


def demand_forecast_model(spark: SparkSession, base: str) -> DataFrame:
    """Units of every catalog product on each of the last seven days of the log, forecast by a trained model."""
    t = Tables(spark, base)
    return demand_forecast_model_frame(t.activity, t.products)
