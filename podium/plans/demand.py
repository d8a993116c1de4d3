"""Product demand: weekly engagement, the daily demand series of every
catalog product, lag features for forecasting, and a seasonal-naive baseline
with its error.

The daily series is a dense (product, day) grid. Each product's days are
generated from the catalog row itself (``sequence`` over the log's date
range), so no cross join is planned; windows over the series are partitioned
by product and hold one row per calendar day, a size fixed by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.functions.clean import clean_action
from podium.operators.dedupe import first_arrivals
from podium.plans.cleaning import catalog
from podium.sources.tables import Tables

SERIES_START, SERIES_END = "2026-01-01", "2026-06-30"
FORECAST_START = "2026-06-24"
SEASONAL_LAGS = [7, 14, 21, 28]


def product_events(activity: DataFrame, columns: list[str]) -> DataFrame:
    ev = first_arrivals(activity, ["action", "product_id", "event_ts", *columns])
    return ev.withColumn("action", clean_action()).filter(F.col("action").isNotNull())


def product_weekly_stats_frame(activity: DataFrame) -> DataFrame:
    ev = product_events(activity, ["member_id", "qty"]).filter(
        F.col("product_id").isNotNull() & F.col("action").isin("view", "cart", "buy", "return"))
    ev = ev.withColumn("week", F.trunc(F.to_date("event_ts"), "week"))
    buy = F.col("action") == "buy"
    agg = ev.groupBy("product_id", "week").agg(
        *[F.count_if(F.col("action") == a).alias(f"n_{a}") for a in ("view", "cart", "buy", "return")],
        F.count_distinct(F.when(buy, F.col("member_id"))).alias("n_buyers"),
        F.coalesce(F.sum(F.when(buy, F.col("qty"))), F.lit(0)).cast("bigint").alias("units"))
    return agg.withColumn("return_rate", F.try_divide(F.col("n_return"), F.col("n_buy")))


def product_weekly_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per product and week: views, carts, buys, returns, buyers, units, return rate."""
    return product_weekly_stats_frame(Tables(spark, base).activity)


def daily_product_demand_frame(activity: DataFrame, products: DataFrame, start: str = SERIES_START,
                               end: str = SERIES_END) -> DataFrame:
    buys = product_events(activity, ["qty"]).filter(F.col("action") == "buy") \
        .select("product_id", F.to_date("event_ts").alias("day"), "qty")
    daily = buys.groupBy("product_id", "day").agg(F.count(F.lit(1)).alias("_n"), F.sum("qty").alias("_u"))
    grid = products.select("product_id", F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
                           .alias("day"))
    out = grid.join(daily, ["product_id", "day"], "left")
    return out.select("product_id", "day", F.coalesce("_n", F.lit(0)).cast("bigint").alias("n_buy"),
                      F.coalesce("_u", F.lit(0)).cast("bigint").alias("units"))


def daily_product_demand(spark: SparkSession, base: str) -> DataFrame:
    """Buys and units of every catalog product on every day of the log, zeros filled."""
    t = Tables(spark, base)
    return daily_product_demand_frame(t.activity, t.products)


def demand_lag_features_frame(series: DataFrame) -> DataFrame:
    w = Window.partitionBy("product_id").orderBy("day")
    out = series.select(
        "product_id", "day", F.dayofweek("day").alias("_dow"),
        *[F.lag("units", k).over(w).alias(f"lag_{k}") for k in (7, 14, 28)],
        F.avg("units").over(w.rowsBetween(-7, -1)).alias("mean_7"),
        F.avg("units").over(w.rowsBetween(-28, -1)).alias("mean_28"))
    dow = ((F.col("_dow") + 5) % 7 + 1).cast("int")
    return out.select("product_id", "day", dow.alias("dow"), "lag_7", "lag_14", "lag_28", "mean_7", "mean_28")


def demand_lag_features(spark: SparkSession, base: str) -> DataFrame:
    """Lagged and trailing-mean units on the daily product series."""
    t = Tables(spark, base)
    return demand_lag_features_frame(daily_product_demand_frame(t.activity, t.products))


def forecast_baseline_frame(series: DataFrame, start: str = FORECAST_START) -> DataFrame:
    w = Window.partitionBy("product_id").orderBy("day")
    lags = [F.lag("units", k).over(w) for k in SEASONAL_LAGS]
    forecast = sum(lags[1:], lags[0]) / float(len(SEASONAL_LAGS))
    out = series.select("product_id", "day", forecast.alias("forecast"), F.col("units").alias("actual"))
    return out.filter(F.col("day") >= F.to_date(F.lit(start)))


def forecast_baseline(spark: SparkSession, base: str) -> DataFrame:
    """Seasonal-naive forecast of the last seven days per product, beside actual units."""
    t = Tables(spark, base)
    return forecast_baseline_frame(daily_product_demand_frame(t.activity, t.products))


def forecast_error_metrics_frame(forecast: DataFrame, products: DataFrame) -> DataFrame:
    f = forecast.join(catalog(products, "category"), "product_id")
    err = F.col("forecast") - F.col("actual")
    denom = F.abs(F.col("forecast")) + F.abs(F.col("actual"))
    sm = F.when(denom == 0, F.lit(0.0)).otherwise(2 * F.abs(err) / denom)
    f = f.select("category", (err * err).alias("_se"), F.abs(err).alias("_ae"), sm.alias("_sm"))
    metrics = [F.count(F.lit(1)).alias("n"), F.sqrt(F.avg("_se")).alias("rmse"), F.avg("_ae").alias("mae"),
               F.avg("_sm").alias("smape")]
    per = f.groupBy("category").agg(*metrics)
    overall = f.agg(*metrics).select(F.lit("all").alias("category"), "n", "rmse", "mae", "smape")
    return per.unionByName(overall)


def forecast_error_metrics(spark: SparkSession, base: str) -> DataFrame:
    """RMSE, MAE and SMAPE of the seasonal-naive forecast per category and overall."""
    t = Tables(spark, base)
    fc = forecast_baseline_frame(daily_product_demand_frame(t.activity, t.products))
    return forecast_error_metrics_frame(fc, t.products)
