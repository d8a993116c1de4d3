"""Model training on the member feature table with MLlib: cross-fitted
predictions, adversarial validation, segments, feature importance and a
settings search.

Every model is fitted on Spark (MLlib's distributed optimisers and tree
learners); the driver only holds fitted models and per-fold scores.
Out-of-fold predictions come from one model per fold that never saw the
fold's labels.
"""

from __future__ import annotations

import json

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.clean import md5_prefix_value
from podium.operators.cumulative import prefix_sums
from podium.operators.metrics import auc_by_group
from podium.plans.encoding import CHANNELS, PLANS
from podium.plans.features import write_member_feature_table
from podium.plans.folds import N_FOLDS, TRAIN, id_fold
from podium.session import new_output_dir, work_dir
from podium.sources.tables import Tables

SEED = 20260601

# Numeric columns of the feature table and how they enter a model: counts and
# money on a log scale, the rest as they are; missing values become 0 with a
# separate indicator.
LOG_FEATURES = ["n_events", "n_buy", "n_return", "spend", "n_products", "n_sessions"]
PLAIN_FEATURES = ["age", "income", "tenure_days", "days_since_last"]
# Countries are dealt to this many indicators by a hash.
COUNTRY_INPUTS = 16


def model_inputs(table: DataFrame) -> tuple[DataFrame, list[str]]:
    """Numeric model inputs from the member feature table (its attributes
    and activity features; never split or target)."""
    cols: list[Column] = []
    names: list[str] = []
    for c in LOG_FEATURES:
        cols.append(F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))).alias(f"f_{c}"))
        names.append(f"f_{c}")
    for c in PLAIN_FEATURES:
        v = F.col(c).cast("double")
        if c == "income":
            v = F.log1p(v)
        cols.append(F.coalesce(v, F.lit(0.0)).alias(f"f_{c}"))
        cols.append(F.col(c).isNull().cast("double").alias(f"f_{c}_missing"))
        names += [f"f_{c}", f"f_{c}_missing"]
    for v in CHANNELS:
        cols.append((F.coalesce(F.col("channel"), F.lit("")) == v).cast("double").alias(f"f_ch_{v}"))
        names.append(f"f_ch_{v}")
    for v in PLANS:
        cols.append((F.coalesce(F.col("plan"), F.lit("")) == v).cast("double").alias(f"f_pl_{v}"))
        names.append(f"f_pl_{v}")
    for v in range(COUNTRY_INPUTS):
        cols.append(F.coalesce(F.pmod(F.xxhash64("country"), F.lit(COUNTRY_INPUTS)) == v, F.lit(False)).cast("double").alias(f"f_co_{v}"))
        names.append(f"f_co_{v}")
    return table.select("*", *cols), names


def member_feature(name: str) -> str:
    """The column of the feature table that the model input ``name`` is made from."""
    by_value = {"f_ch_": "channel", "f_pl_": "plan", "f_co_": "country"}
    return by_value.get(name[:5]) or name.removeprefix("f_").removesuffix("_missing")


def logistic() -> LogisticRegression:
    return LogisticRegression(maxIter=50, tol=1e-5, regParam=1e-3, elasticNetParam=0.0)


def cross_fitted_predictions(table: DataFrame, feats: list[str], label: str, n_folds: int = N_FOLDS,
                             make_model=None) -> DataFrame:
    """Out-of-fold predictions: for each fold f a model is fitted on the
    rows of the other folds whose ``_fit`` flag is set, and scores the rows
    of fold f and the rows without a fold; rows without a fold get the mean
    of all fold models. Returns member_id, fold and pred."""
    assembler = VectorAssembler(inputCols=feats, outputCol="features", handleInvalid="keep")
    data = assembler.transform(table).select("member_id", "fold", F.col(label).cast("double").alias("label"),
                                             "features", "_fit")
    work_dir(table.sparkSession)
    data = data.checkpoint(eager=True)
    outputs = []
    for f in range(n_folds):
        train = data.filter(F.col("_fit") & (F.col("fold") != f))
        model = (make_model or logistic)().fit(train)
        scored = model.transform(data.filter((F.col("fold") == f) | F.col("fold").isNull()))
        outputs.append(scored.select("member_id", "fold", vector_to_array("probability")[1].alias("pred")))
    allp = outputs[0]
    for o in outputs[1:]:
        allp = allp.unionByName(o)
    return allp.groupBy("member_id", "fold").agg(F.avg("pred").alias("pred"))


def feature_table(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return write_member_feature_table(spark, t.members, t.activity)


# ------------------------------------------------------------ prediction


CV_RUN_ID = 990000


def cv_train_predict_frame(table: DataFrame) -> DataFrame:
    x, feats = model_inputs(table)
    x = x.withColumn("fold", F.when(F.col("split") == TRAIN, id_fold())) \
        .withColumn("_fit", (F.col("split") == TRAIN) & F.col("target").isNotNull()) \
        .withColumn("_label", F.when(F.col("split") == TRAIN, F.col("target")).otherwise(F.lit(0)))
    p = cross_fitted_predictions(x, feats, "_label")
    out = table.select("member_id", "split").join(p, "member_id", "left")
    return out.select("member_id", "split", F.col("fold").cast("int").alias("fold"),
                      F.coalesce("pred", F.lit(0.5)).alias("pred"))


def record_run(spark: SparkSession, run_id: int, model: str, params: dict, n_folds: int, feature_set: str,
               path: str) -> None:
    """Write the run's description in the layout of the runs table."""
    row = [(run_id, model, SEED, feature_set, "kfold", n_folds, json.dumps(params, sort_keys=True))]
    df = spark.createDataFrame(row, "run_id bigint, model string, random_state int, feature_set string, "
                                    "cv_scheme string, n_folds int, params string")
    df = df.select("*", F.localtimestamp().alias("started_ts"), F.lit(None).cast("string").alias("notes"))
    df.write.mode("overwrite").parquet(path)


def write_predictions(spark: SparkSession, pred_frame: DataFrame, run_id: int, path: str | None = None) -> DataFrame:
    """Predictions table in the layout of the uploads: run_id, member_id,
    fold, pred, written_ts."""
    path = path or new_output_dir(spark, f"predictions-{run_id}")
    out = pred_frame.select(F.lit(run_id).cast("bigint").alias("run_id"), "member_id", "fold", "pred",
                            F.localtimestamp().alias("written_ts"))
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def cv_train_predict(spark: SparkSession, base: str) -> DataFrame:
    """Five-fold logistic model on the member feature table; held-out
    predictions for train members, fold-averaged ones for test members. The
    predictions and the run record are written as tables."""
    out_dir = new_output_dir(spark, "cv_train_predict")
    table = feature_table(spark, base)
    preds = cv_train_predict_frame(table)
    written = write_predictions(spark, preds, CV_RUN_ID, f"{out_dir}/preds")
    record_run(spark, CV_RUN_ID, "logreg", {"regParam": 1e-3, "maxIter": 50}, N_FOLDS, "member_feature_table",
               f"{out_dir}/runs")
    return written.join(table.select("member_id", "split"), "member_id").select("member_id", "split", "fold", "pred")


def adversarial_validation_frame(table: DataFrame) -> DataFrame:
    x, feats = model_inputs(table.drop("target"))
    x = x.withColumn("fold", id_fold()).withColumn("_fit", F.lit(True)) \
        .withColumn("_is_test", (F.col("split") == "test").cast("int"))
    p = cross_fitted_predictions(x, feats, "_is_test")
    out = table.select("member_id", "split").join(p, "member_id", "left")
    return out.select("member_id", "split", F.col("fold").cast("int").alias("fold"),
                      F.coalesce("pred", F.lit(0.5)).alias("p_test"))


def adversarial_validation(spark: SparkSession, base: str) -> DataFrame:
    """Held-out probability that each member belongs to the test split."""
    return adversarial_validation_frame(feature_table(spark, base))


# -------------------------------------------------------------- segments


SEGMENT_FEATURES = ["f_n_events", "f_n_buy", "f_n_return", "f_spend", "f_n_products", "f_n_sessions",
                    "f_days_since_last", "f_days_since_last_missing"]


def kmeans_member_segments_frame(table: DataFrame, k: int = 8) -> DataFrame:
    x, _ = model_inputs(table)
    x = VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="raw").transform(x)
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(x)
    x = scaler.transform(x)
    model = KMeans(k=k, seed=SEED, maxIter=50).fit(x)
    scored = model.transform(x)
    centers = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in model.clusterCenters()])
    own = F.element_at(centers, F.col("prediction") + 1)
    sq = F.zip_with(vector_to_array("features"), own, lambda a, b: (a - b) * (a - b))
    dist = F.sqrt(F.aggregate(sq, F.lit(0.0), lambda acc, v: acc + v))
    return scored.select("member_id", "split", F.col("prediction").cast("int").alias("segment"),
                         dist.alias("distance"))


def kmeans_member_segments(spark: SparkSession, base: str) -> DataFrame:
    """Eight k-means segments of members on standardised activity features."""
    return kmeans_member_segments_frame(feature_table(spark, base))


# ------------------------------------------------------------ importance


def gbdt() -> GBTClassifier:
    return GBTClassifier(maxIter=10, maxDepth=3, stepSize=0.3, seed=SEED)


def gbdt_feature_importance_frame(spark: SparkSession, table: DataFrame) -> DataFrame:
    x, feats = model_inputs(table)
    x = x.filter((F.col("split") == TRAIN) & F.col("target").isNotNull()).withColumn("fold", id_fold())
    data = VectorAssembler(inputCols=feats, outputCol="features").transform(x) \
        .select("member_id", "fold", F.col("target").cast("double").alias("label"), "features")
    work_dir(spark)
    data = data.checkpoint(eager=True)
    rows = []
    scored = []
    for f in range(N_FOLDS):
        model = gbdt().fit(data.filter(F.col("fold") != f))
        imp = model.featureImportances.toArray()
        rows += [(member_feature(c), f, float(v)) for c, v in zip(feats, imp)]
        scored.append(model.transform(data.filter(F.col("fold") == f))
                      .select("fold", vector_to_array("probability")[1].alias("pred"), F.col("label").alias("target")))
    allp = scored[0]
    for s in scored[1:]:
        allp = allp.unionByName(s)
    cv_auc = auc_by_group(allp.withColumn("_all", F.lit(1)), ["_all"]).select("auc").collect()[0][0]
    imp = spark.createDataFrame(rows, "feature string, fold int, importance double")
    # A feature has all that its inputs add to a model.
    agg = imp.groupBy("feature", "fold").agg(F.sum("importance").alias("importance")).groupBy("feature").agg(F.avg("importance").alias("importance"),
                                     F.stddev_samp("importance").alias("importance_sd"))
    ranked = prefix_sums(agg.withColumn("_one", F.lit(1)), [], [F.col("importance").desc(), F.col("feature")],
                         ["_one"])
    return ranked.select("feature", "importance", "importance_sd", (F.col("_one_before") + 1).cast("int").alias("rank"),
                         F.lit(float(cv_auc) if cv_auc is not None else None).cast("double").alias("cv_auc"))


def gbdt_feature_importance(spark: SparkSession, base: str) -> DataFrame:
    """Features ranked by mean gradient-boosted importance over five fold models."""
    return gbdt_feature_importance_frame(spark, feature_table(spark, base))


def _position(df: DataFrame, key: Column, out: str) -> DataFrame:
    """0-based position of each member in the order of a hash key (ties by id)."""
    ranked = prefix_sums(df.withColumn("_k", key).withColumn("_one", F.lit(1)), [],
                         [F.col("_k"), F.col("member_id")], ["_one"])
    return ranked.withColumnRenamed("_one_before", out).drop("_one", "_k")


def permutation_importance_frame(spark: SparkSession, table: DataFrame, seed: int = SEED) -> DataFrame:
    """Drop in held-out AUC when one feature's values are permuted across the
    train members.

    Members are placed in a seeded hash order and each takes its donor
    values from the member a fixed, seeded number of places further along
    (cyclically): a random pairing made by one equi-join, never by gathering
    rows. Each feature is permuted with all its inputs while the others keep
    their values. The fold models are logistic, so the permuted held-out scores
    are the fitted linear scores with one term swapped, computed for all
    features in the same pass; nothing is refitted.
    """
    x, feats = model_inputs(table)
    x = x.filter((F.col("split") == TRAIN) & F.col("target").isNotNull()).withColumn("fold", id_fold())
    x = x.select("member_id", "fold", "target", *feats)
    work_dir(spark)
    x = x.checkpoint(eager=True)
    assembler = VectorAssembler(inputCols=feats, outputCol="features")
    data = assembler.transform(x)
    models = [logistic().fit(data.filter(F.col("fold") != f).select(F.col("target").cast("double").alias("label"),
                                                                      "features")) for f in range(N_FOLDS)]
    n = x.count()
    if n < 2:
        return spark.createDataFrame([], "feature string, auc_base double, auc_permuted double, auc_drop double")
    shift = 1 + int(md5_hex_int(f"{seed}:shift") % (n - 1))
    pos = _position(x.select("member_id"), md5_prefix_value(F.concat(F.lit(f"{seed}:"), F.col("member_id")
                                                                      .cast("string"))), "_i")
    x = x.join(pos, "member_id")
    donors = x.select(F.col("_i").alias("_d"), *[F.col(c).alias(f"d_{c}") for c in feats])
    x = x.withColumn("_d", F.pmod(F.col("_i") + F.lit(shift), F.lit(n))).join(donors, "_d")

    coef = F.array(*[F.array(*[F.lit(float(v)) for v in m.coefficients.toArray()]) for m in models])
    icpt = F.array(*[F.lit(float(m.intercept)) for m in models])
    w = F.element_at(coef, F.col("fold") + 1)
    z = F.element_at(icpt, F.col("fold") + 1)
    for i, c in enumerate(feats):
        z = z + F.element_at(w, i + 1) * F.col(c)
    x = x.withColumn("_z", z)
    scores = [F.struct(F.lit("").alias("feature"), F.col("_z").alias("score"))]
    for feature in dict.fromkeys(map(member_feature, feats)):
        swapped = F.col("_z")
        for i, c in enumerate(feats):
            if member_feature(c) == feature:
                swapped = swapped + F.element_at(w, i + 1) * (F.col(f"d_{c}") - F.col(c))
        scores.append(F.struct(F.lit(feature).alias("feature"), swapped.alias("score")))
    long = x.select("target", F.explode(F.array(*scores)).alias("s")).select("s.feature", "s.score", "target")
    aucs = auc_by_group(long, ["feature"], "score").select("feature", "auc")
    base_auc = aucs.filter(F.col("feature") == "").select(F.col("auc").alias("auc_base"))
    per = aucs.filter(F.col("feature") != "").withColumnRenamed("auc", "auc_permuted")
    per = per.withColumn("_one", F.lit(1)).join(F.broadcast(base_auc.withColumn("_one", F.lit(1))), "_one").drop("_one")
    return per.select("feature", "auc_base", "auc_permuted", (F.col("auc_base") - F.col("auc_permuted")).alias("auc_drop"))


def md5_hex_int(text: str) -> int:
    import hashlib
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16)


def permutation_importance(spark: SparkSession, base: str) -> DataFrame:
    """Per feature, the drop in held-out AUC of the logistic fold models when it is permuted."""
    return permutation_importance_frame(spark, feature_table(spark, base))


# ---------------------------------------------------------------- search


SEARCH_GRID = [
    {"regParam": 1e-4, "elasticNetParam": 0.0},
    {"regParam": 1e-2, "elasticNetParam": 0.0},
    {"regParam": 1e-2, "elasticNetParam": 0.5},
    {"regParam": 1e-1, "elasticNetParam": 0.0},
]


def hyperparameter_search_frame(spark: SparkSession, table: DataFrame, grid: list[dict] = SEARCH_GRID) -> DataFrame:
    """Cross-validated AUC of each setting of the logistic model; the held-out
    predictions of all settings are scored in one grouped AUC pass."""
    x, feats = model_inputs(table)
    x = x.filter((F.col("split") == TRAIN) & F.col("target").isNotNull()).withColumn("fold", id_fold())
    data = VectorAssembler(inputCols=feats, outputCol="features").transform(x) \
        .select("member_id", "fold", F.col("target").cast("double").alias("label"), "features")
    work_dir(spark)
    data = data.checkpoint(eager=True)
    parts = []
    for s, params in enumerate(grid):
        for f in range(N_FOLDS):
            model = LogisticRegression(maxIter=50, tol=1e-5, **params).fit(data.filter(F.col("fold") != f))
            parts.append(model.transform(data.filter(F.col("fold") == f)).select(
                F.lit(s).alias("setting"), F.lit(f).alias("fold"),
                vector_to_array("probability")[1].alias("pred"), F.col("label").alias("target")))
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    per_fold = auc_by_group(allp, ["setting", "fold"]).select("setting", "fold", "auc")
    mean = per_fold.groupBy("setting").agg(F.avg("auc").alias("mean_auc"))
    settings = spark.createDataFrame([(i, json.dumps(p, sort_keys=True)) for i, p in enumerate(grid)],
                                     "setting int, params string")
    ranked = prefix_sums(mean.withColumn("_one", F.lit(1)), [], [F.col("mean_auc").desc(), F.col("setting")],
                         ["_one"])
    ranked = ranked.select("setting", "mean_auc", (F.col("_one_before") + 1).cast("int").alias("rank"))
    out = per_fold.join(ranked, "setting").join(settings, "setting")
    return out.select("setting", "params", "fold", F.col("auc").alias("fold_auc"), "mean_auc", "rank",
                      (F.col("rank") == 1).alias("is_best"))


def hyperparameter_search(spark: SparkSession, base: str) -> DataFrame:
    """Cross-validated AUC of a grid of logistic-model settings, with the best marked."""
    return hyperparameter_search_frame(spark, feature_table(spark, base))
