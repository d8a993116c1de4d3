"""Data-quality jobs on the raw contest tables: deduplicating the activity
log, standardising member categories, filling and clipping values, and
profiling lateness, orphans, payloads and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.functions.clean import (clean_action, clean_country, clean_income, age, norm_text,
                                    seconds_between)
from podium.operators.cumulative import value_counts_below
from podium.operators.dedupe import first_arrivals, first_arrivals_with_copies
from podium.operators.joins import attach_scalars
from podium.sources.tables import Tables


def catalog(products: DataFrame, *cols: str) -> DataFrame:
    """The product columns a job needs."""
    return products.select("product_id", *cols)


# ---------------------------------------------------------------- activity


def dedupe_activity_frame(activity: DataFrame) -> DataFrame:
    return first_arrivals_with_copies(activity)


def dedupe_activity(spark: SparkSession, base: str) -> DataFrame:
    """Every event once, as first delivered, with the number of deliveries."""
    return dedupe_activity_frame(Tables(spark, base).activity)


def late_event_report_frame(activity: DataFrame) -> DataFrame:
    lag = seconds_between("event_ts", "arrival_ts")
    return (activity.select(F.to_date("event_ts").alias("event_date"), lag.alias("lag"))
            .groupBy("event_date")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count(F.when(F.col("lag") > 3600, 1)).alias("n_late"),
                 F.count(F.when(F.col("lag") < 0, 1)).alias("n_skewed"),
                 F.max("lag").alias("max_lag_s"))
            .withColumn("p_late", F.col("n_late") / F.col("n_rows")))


def late_event_report(spark: SparkSession, base: str) -> DataFrame:
    """Per event date: rows, rows over an hour late, clock-skewed rows, worst lag."""
    return late_event_report_frame(Tables(spark, base).activity)


def orphan_reference_report_frame(activity: DataFrame, members: DataFrame, products: DataFrame) -> DataFrame:
    """Null and unknown references, with the distinct offending ids.

    The distinct counts avoid expanding every event: rows are first grouped
    by the offending ids, which are null for all valid references, so
    nearly all events fall into one group and combine before the shuffle;
    the distinct ids are then counted on that small grouped table.
    """
    ev = first_arrivals(activity, ["member_id", "product_id"])
    ev = ev.join(members.select("member_id", F.lit(True).alias("_m_known")), "member_id", "left")
    ev = ev.join(catalog(products).withColumn("_p_known", F.lit(True)), "product_id", "left")
    unknown_member = F.col("member_id").isNotNull() & F.col("_m_known").isNull()
    unknown_product = F.col("product_id").isNotNull() & F.col("_p_known").isNull()
    keyed = ev.select(F.when(unknown_member, F.col("member_id")).alias("_um"),
                      F.when(unknown_product, F.col("product_id")).alias("_up"),
                      F.col("member_id").isNull().cast("long").alias("_null"))
    groups = keyed.groupBy("_um", "_up").agg(F.sum("_null").alias("_null"), F.count(F.lit(1)).alias("_n"))
    wide = groups.agg(
        F.sum("_null").alias("n_null"),
        F.sum(F.when(F.col("_um").isNotNull(), F.col("_n")).otherwise(0)).alias("n_um"),
        F.count_distinct("_um").alias("d_um"),
        F.sum(F.when(F.col("_up").isNotNull(), F.col("_n")).otherwise(0)).alias("n_up"),
        F.count_distinct("_up").alias("d_up"))
    rows = [("member_null", "n_null", None), ("member_unknown", "n_um", "d_um"), ("product_unknown", "n_up", "d_up")]
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("check"), F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias("n_events"),
                 (F.col(d) if d else F.lit(0)).cast("bigint").alias("n_distinct_ids"))
        for name, n, d in rows])))


def orphan_reference_report(spark: SparkSession, base: str) -> DataFrame:
    """Events with a null member, an unknown member or an unknown product."""
    t = Tables(spark, base)
    return orphan_reference_report_frame(t.activity, t.members, t.products)


def parse_payload_frame(activity: DataFrame) -> DataFrame:
    ev = first_arrivals(activity, ["payload"])
    v = F.expr("try_parse_json(payload)")
    ev = ev.select("event_id", "payload", v.alias("_v"))
    is_obj = F.expr("schema_of_variant(_v)").startswith("OBJECT")
    # Followed by another element, a payload that is one value gives a list of two;
    # text behind the first value doesn't.
    alone = F.expr("size(try_variant_get(try_parse_json(concat('[', payload, ',0]')), '$', 'array<variant>')) = 2")
    valid = F.when(F.col("payload").isNotNull(), F.coalesce(is_obj & alone, F.lit(False)))

    def typed(path: str, kind: str, as_type: str):
        ok = F.expr(f"schema_of_variant(variant_get(_v, '$.{path}'))") == kind
        return F.when(valid & ok, F.expr(f"try_variant_get(_v, '$.{path}', '{as_type}')"))

    tags_ok = F.expr("schema_of_variant(variant_get(_v, '$.tags'))").startswith("ARRAY")
    n_tags = F.when(valid & tags_ok, F.size(F.expr("try_variant_get(_v, '$.tags', 'array<variant>')")))
    return ev.select("event_id", valid.alias("valid"),
                     typed("src", "STRING", "string").alias("src"),
                     typed("ab", "STRING", "string").alias("ab"),
                     typed("lat_ms", "BIGINT", "bigint").alias("lat_ms"),
                     n_tags.cast("int").alias("n_tags"))


def parse_payload(spark: SparkSession, base: str) -> DataFrame:
    """Typed fields of each event's JSON payload, with a validity flag."""
    return parse_payload_frame(Tables(spark, base).activity)


def flag_amount_outliers_frame(activity: DataFrame, products: DataFrame) -> DataFrame:
    ev = first_arrivals(activity, ["member_id", "product_id", "action", "qty", "amount"])
    ev = ev.filter(clean_action().isin("buy", "return") & F.col("amount").isNotNull() & (F.col("qty") > 0))
    ev = ev.join(catalog(products, "price"), "product_id")
    expected = F.col("price") * F.col("qty")
    ratio = F.try_divide(F.abs(F.col("amount")), expected)
    out = ev.select("event_id", "member_id", "product_id", "amount", expected.alias("expected"),
                    ratio.alias("ratio"))
    return out.filter((F.col("ratio") > 10) | (F.col("ratio") < 0.1))


def flag_amount_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Buys and returns whose amount is far from catalog price times quantity."""
    t = Tables(spark, base)
    return flag_amount_outliers_frame(t.activity, t.products)


# ----------------------------------------------------------------- members


def rare_to_other(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Replace values held by fewer than ``min_share`` of all rows with 'other'.

    Value counts are a small grouped table; the total comes from a window
    over that table, not over the rows.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn("_total", F.sum("_n").over(Window.partitionBy()))
    rare = counts.filter(F.col(column).isNotNull() & (F.col("_n") < F.col("_total") * min_share)) \
        .select(column, F.lit(True).alias("_rare"))
    out = df.join(rare, column, "left")
    return out.withColumn(column, F.when(F.col("_rare"), F.lit("other")).otherwise(F.col(column))).drop("_rare")


def normalize_categories_frame(members: DataFrame, min_share: float = 0.01) -> DataFrame:
    m = members.select("member_id", clean_country().alias("country"),
                       norm_text("channel").alias("channel"), norm_text("plan").alias("plan"))
    return rare_to_other(m, "country", min_share).select("member_id", "country", "channel", "plan")


def normalize_categories(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned country (rare values folded into 'other'), channel and plan."""
    return normalize_categories_frame(Tables(spark, base).members)


def exact_median(values: DataFrame, column: str, alias: str) -> DataFrame:
    """One-row frame with the exact median of ``column`` (mean of the two
    middle values for an even count), found from value counts and running
    positions rather than by gathering the values."""
    counts = value_counts_below(values, [], column)
    n = F.col("n_total")
    lo_pos = F.floor((n + 1) / 2)
    hi_pos = F.floor(n / 2) + 1

    def covers(pos):
        return (F.col("n_below") < pos) & (F.col("n_below") + F.col("n_at") >= pos)

    picked = counts.filter(covers(lo_pos) | covers(hi_pos)).select(
        F.when(covers(lo_pos), F.col(column)).alias("_lo"), F.when(covers(hi_pos), F.col(column)).alias("_hi"))
    return picked.agg(((F.max("_lo") + F.max("_hi")) / 2.0).alias(alias))


def _empty_safe(scalars: DataFrame, columns: list[str]) -> DataFrame:
    """A global aggregate over an empty input still gives one row."""
    return scalars.agg(*[F.max(c).alias(c) for c in columns])


def impute_missing_frame(members: DataFrame) -> DataFrame:
    m = members.select("member_id", "split", clean_income().alias("income"),
                       age().cast("double").alias("age"), norm_text("channel").alias("channel"))
    train = m.filter(F.col("split") == "train")
    med_income = exact_median(train.select("income"), "income", "fill_income")
    med_age = exact_median(train.select("age"), "age", "fill_age")
    mode = (train.filter(F.col("channel").isNotNull()).groupBy("channel").agg(F.count(F.lit(1)).alias("n"))
            .agg(F.min_by("channel", F.struct((-F.col("n")).alias("k"), F.col("channel"))).alias("fill_channel")))
    fills = _empty_safe(attach_scalars(attach_scalars(med_income, med_age), mode),
                        ["fill_income", "fill_age", "fill_channel"])
    out = attach_scalars(m, fills)
    return out.select(
        "member_id",
        F.coalesce("income", "fill_income").alias("income"),
        F.coalesce("age", "fill_age").alias("age"),
        F.coalesce("channel", "fill_channel").alias("channel"),
        F.col("income").isNull().cast("int").alias("income_missing"),
        F.col("age").isNull().cast("int").alias("age_missing"),
        F.col("channel").isNull().cast("int").alias("channel_missing"))


def impute_missing(spark: SparkSession, base: str) -> DataFrame:
    """Income, age and channel with gaps filled from train statistics, and fill flags."""
    return impute_missing_frame(Tables(spark, base).members)


def lower_quantile(values: DataFrame, column: str, share_num: int, share_den: int, alias: str) -> DataFrame:
    """One-row frame: the smallest value v with at least share_num/share_den
    of the values at most v (exact, in integer arithmetic)."""
    counts = value_counts_below(values, [], column)
    reached = (F.col("n_below") + F.col("n_at")) * share_den >= F.col("n_total") * share_num
    return counts.filter(reached).agg(F.min(column).alias(alias))


def winsorize_income_frame(members: DataFrame) -> DataFrame:
    m = members.select("member_id", "split", clean_income().alias("income"))
    train = m.filter(F.col("split") == "train").select("income")
    bounds = _empty_safe(attach_scalars(lower_quantile(train, "income", 1, 100, "lo"),
                                        lower_quantile(train, "income", 99, 100, "hi")), ["lo", "hi"])
    out = attach_scalars(m, bounds)
    w = F.least(F.greatest(F.col("income"), F.col("lo")), F.col("hi"))
    return out.select("member_id", F.when(F.col("income").isNotNull(), w).alias("income_w"), "lo", "hi")


def winsorize_income(spark: SparkSession, base: str) -> DataFrame:
    """Income clipped to the 1st and 99th percentiles of train income."""
    return winsorize_income_frame(Tables(spark, base).members)


MEMBER_COLUMNS = ["member_id", "split", "household_id", "joined_ts", "cutoff_ts", "country", "channel",
                  "plan", "birth_year", "income", "target"]
NUMERIC_TYPES = ("bigint", "int", "double", "float", "smallint", "tinyint")


def column_profile_frame(members: DataFrame) -> DataFrame:
    types = dict(members.dtypes)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in members.columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__null"))
        aggs.append(F.count_distinct(F.col(c)).alias(f"{c}__distinct"))
        if types[c] in NUMERIC_TYPES:
            aggs.append(F.min(c).cast("double").alias(f"{c}__min"))
            aggs.append(F.max(c).cast("double").alias(f"{c}__max"))
    wide = members.agg(*aggs)
    rows = []
    for c in members.columns:
        numeric = types[c] in NUMERIC_TYPES
        rows.append(F.struct(
            F.lit(c).alias("column_name"), F.col("n_rows").alias("n_rows"),
            F.col(f"{c}__null").alias("n_null"), F.col(f"{c}__distinct").alias("n_distinct"),
            (F.col(f"{c}__min") if numeric else F.lit(None).cast("double")).alias("min_num"),
            (F.col(f"{c}__max") if numeric else F.lit(None).cast("double")).alias("max_num")))
    return wide.select(F.inline(F.array(*rows)))


def column_profile(spark: SparkSession, base: str) -> DataFrame:
    """Nulls, distinct values and numeric range of every member column."""
    return column_profile_frame(Tables(spark, base).members)


# ------------------------------------------------------------- submissions


def submission_rate_limit_frame(submissions: DataFrame, daily_limit: int = 5) -> DataFrame:
    s = submissions.select("sub_id", "team_id", "submitted_ts", F.to_date("submitted_ts").alias("day"))
    w = Window.partitionBy("team_id", "day").orderBy("submitted_ts", "sub_id")
    s = s.withColumn("position", F.row_number().over(w).cast("int"))
    return s.filter(F.col("position") > daily_limit).select("sub_id", "team_id", "day", "position")


def submission_rate_limit(spark: SparkSession, base: str) -> DataFrame:
    """Submissions beyond five per team and calendar day."""
    return submission_rate_limit_frame(Tables(spark, base).submissions)
