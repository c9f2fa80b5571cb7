"""Churn: who was active in a 14-day window and did not log in over the next 14 days.

For run date D (business days, UTC+8):

* training features: snapshots D-30 .. D-17, registered before D-17;
* label window: logins from the midnight of D-16 to the midnight of D-2, both included;
* scoring features: snapshots D-14 .. D-1, registered before D-14.

Both sides are aggregated to one row per account before the label join, so
the join is between two key-unique sides and no account can skew it.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timefmt import DEFAULT_RUN_DATE, as_date, local_midnight

WINDOW_DAYS = 14
SNAPSHOT_COLUMNS = ["account_id", "vip", "register_time", "factor", "online_time"]
MODEL_FEATURES = ["nums", "atime"]
MODELS = {"two": MODEL_FEATURES, "three": [*MODEL_FEATURES, "afire"]}


def union_daily(snapshots: DataFrame, start, days: int = WINDOW_DAYS, columns=SNAPSHOT_COLUMNS) -> DataFrame:
    """All snapshot rows of ``days`` days from ``start``, duplicates kept (a UNION ALL of daily tables)."""
    first = as_date(start)
    last = first + dt.timedelta(days=days - 1)
    return (snapshots.where(F.col("day").between(F.lit(first), F.lit(last)))
            .select("day", *columns))


def union_daily_back(snapshots: DataFrame, run_date=DEFAULT_RUN_DATE, days: int = WINDOW_DAYS) -> DataFrame:
    """The variant counting ``days`` days back from yesterday."""
    return union_daily(snapshots, as_date(run_date) - dt.timedelta(days=days), days)


def activity_features(snapshots: DataFrame, start, cutoff, days: int = WINDOW_DAYS) -> DataFrame:
    """Per account registered before the local midnight of ``cutoff``: max vip, max factor, rows, mean online time and shots."""
    rows = union_daily(snapshots, start, days, [*SNAPSHOT_COLUMNS, "fire_times"]).where(F.col("register_time") < local_midnight(cutoff))
    return (rows.groupBy(F.col("account_id").alias("id"))
            .agg(F.max("vip").alias("vip"), F.max("factor").alias("factor"),
                 F.count("*").alias("nums"), F.avg("online_time").alias("atime"), F.avg("fire_times").alias("afire")))


def returning_accounts(logins: DataFrame, lo, hi) -> DataFrame:
    """Distinct accounts with a login between the local midnights of ``lo`` and ``hi``, both included."""
    return (logins.where(F.col("event_time").between(local_midnight(lo), local_midnight(hi)))
            .select("account_id").distinct())


def training_set(snapshots: DataFrame, logins: DataFrame, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    d = as_date(run_date)
    feats = activity_features(snapshots, d - dt.timedelta(days=30), d - dt.timedelta(days=17))
    back = (returning_accounts(logins, d - dt.timedelta(days=16), d - dt.timedelta(days=2))
            .withColumnRenamed("account_id", "id"))
    return (feats.join(back.withColumn("_back", F.lit(1)), "id", "left")
            .withColumn("la", F.col("_back").isNull().cast("int"))
            .drop("_back"))


def scoring_set(snapshots: DataFrame, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    d = as_date(run_date)
    return activity_features(snapshots, d - dt.timedelta(days=14), d - dt.timedelta(days=14))


def _assembled(rows: DataFrame, features=MODEL_FEATURES) -> DataFrame:
    """Rows that have every feature, with the feature vector."""
    for f in features:
        rows = rows.where(F.col(f).isNotNull())
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(
        rows.withColumn("nums", F.col("nums").cast("double")))


def fit_churn_model(train: DataFrame, max_iter: int = 20, features=MODEL_FEATURES) -> LogisticRegressionModel:
    """Unregularised logistic regression of ``la`` on the features, each row weighted by nums."""
    rows = _assembled(train, features).withColumn("w", F.col("nums"))
    lr = LogisticRegression(featuresCol="features", labelCol="la", weightCol="w",
                            maxIter=max_iter, regParam=0.0, elasticNetParam=0.0)
    return lr.fit(rows.withColumn("la", F.col("la").cast("double")))


def model_summary(model: LogisticRegressionModel, train: DataFrame) -> DataFrame:
    spark = train.sparkSession
    coef = model.coefficients.toArray().tolist()
    n = train.where(F.col("atime").isNotNull()).count()
    return spark.createDataFrame(
        [(float(model.intercept), coef[0], coef[1], int(model.summary.totalIterations), n)],
        "intercept double, coef_nums double, coef_atime double, iterations int, rows bigint")


def score(model: LogisticRegressionModel, rows: DataFrame, features=MODEL_FEATURES) -> DataFrame:
    """Probability of churn (la = 1) and a 0/1 prediction for rows that have every feature the model was fitted on."""
    scored = model.transform(_assembled(rows, features))
    probs = vector_to_array("probability")
    return (scored.withColumn("p0", probs[0]).withColumn("probability", probs[1])
            .withColumn("prediction", (F.col("probability") > 0.5).cast("int"))
            .withColumn("nums", F.col("nums").cast("bigint"))
            .drop("features", "rawPrediction"))


def churn_scores(snapshots: DataFrame, logins: DataFrame, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    model = fit_churn_model(training_set(snapshots, logins, run_date))
    return score(model, scoring_set(snapshots, run_date))


def validate_models(train: DataFrame, folds: int = 5) -> DataFrame:
    """Each training row scored by every model of ``MODELS``, fitted on the other folds only.

    An account's fold follows from its id.  ``train`` is read many times, so it should be stored.
    Accounts without one of the features take no part.
    """
    rows = train.dropna(subset=["atime", "afire"]).withColumn("fold", F.pmod(F.xxhash64("id"), F.lit(folds)).cast("int"))
    present = sorted(r[0] for r in rows.select("fold").distinct().collect())
    scored = []
    for fold in present if len(present) > 1 else ():
        for name, features in MODELS.items():
            model = fit_churn_model(rows.where(F.col("fold") != fold), features=features)
            scored.append(score(model, rows.where(F.col("fold") == fold), features).withColumn("model", F.lit(name)))
    columns = ["id", "model", "nums", "atime", "afire", "la", "fold", "probability"]
    if not scored:
        return rows.where("false").withColumns({"model": F.lit(""), "probability": F.lit(0.0)}).select(*columns)
    return reduce(DataFrame.unionByName, scored).select(*columns)


def held_out_quality(validated: DataFrame) -> dict[str, float]:
    """Area under the ROC curve of each validated model, accounts weighted by their active days."""
    rows = validated.withColumns({c: F.col(c).cast("double") for c in ("la", "nums")})
    area = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="la", weightCol="nums")
    return {name: area.evaluate(rows.where(F.col("model") == name)) for name in MODELS}


def score_margin(scored: DataFrame) -> DataFrame:
    return scored.select("id", "probability",
                         F.round(F.col("probability") - F.col("p0"), 6).alias("margin"))


def tier_report(scored: DataFrame, tiers=range(10)) -> DataFrame:
    """Per listed VIP tier, empty tiers included: counts and four-decimal ratios (NULL on a zero divisor)."""
    spark = scored.sparkSession
    pred, la = F.col("prediction") == 1, F.col("la") == 1
    counts = (scored.where(F.col("vip").isin(list(tiers)))
              .groupBy("vip")
              .agg(F.count("*").alias("v"), F.count_if(la).alias("l"), F.count_if(pred).alias("p"),
                   F.count_if(pred & la).alias("lp")))
    def ratio(a, b):
        return F.round(F.try_divide(F.col(a), F.col(b)), 4)

    listed = spark.createDataFrame([(int(t),) for t in tiers], "vip int")
    return (listed.join(counts, "vip", "left").na.fill(0, ["v", "l", "p", "lp"])
            .select("vip", "v", "l", "p", "lp", ratio("lp", "p").alias("precision"),
                    ratio("lp", "l").alias("recall"), ratio("p", "v").alias("predicted_rate"),
                    ratio("l", "v").alias("churn_rate")))


def at_risk(scored: DataFrame, tier=None) -> DataFrame:
    rows = scored.where(F.col("prediction") == 1)
    if tier is not None:
        rows = rows.where(F.col("vip") == tier)
    return rows.select("id", "vip", "factor", "nums", "atime")


def write_at_risk(scored: DataFrame, path: str, tier=None) -> None:
    """Comma-separated text sorted by tier, then id (part files in name order are in sort order)."""
    at_risk(scored, tier).orderBy("vip", "id").write.mode("overwrite").csv(path)


def lost_player_rows(scored: DataFrame, run_date, scored_at: int) -> DataFrame:
    """The rows the daily job appends for predicted churners."""
    text = F.concat(F.lit("["), F.col("p0").cast("string"), F.lit(","),
                    F.col("probability").cast("string"), F.lit("]"))
    return (scored.where(F.col("prediction") == 1)
            .select(F.lit(scored_at).cast("bigint").alias("scored_at"),
                    F.lit(as_date(run_date)).alias("run_date"), "id", "vip", "factor", "nums", "atime",
                    text.alias("probability"), F.lit(1.0).alias("prediction")))


def run_churn_job(spark: SparkSession, snapshots: DataFrame, logins: DataFrame, lost_player: str,
                  run_date=DEFAULT_RUN_DATE, scored_at: int | None = None, jdbc: dict | None = None) -> dict:
    """The daily job: fit on last month, score the last two weeks, append churners to ``lost_player``.

    ``lost_player`` is a Parquet folder partitioned by run date, or, with
    ``jdbc`` (``url`` and ``properties``), the name of a database table that
    receives the rows in batches of at most 1000.  Returns the status and the
    job time stamped on the rows.
    """
    import time
    scored_at = int(time.time()) if scored_at is None else scored_at
    try:
        model = fit_churn_model(training_set(snapshots, logins, run_date))
        rows = lost_player_rows(score(model, scoring_set(snapshots, run_date)), run_date, scored_at)
        if jdbc:
            (rows.write.mode("append").option("batchsize", 1000)
             .jdbc(jdbc["url"], lost_player, properties=jdbc.get("properties", {})))
        else:
            rows.write.mode("append").partitionBy("run_date").parquet(lost_player)
        return {"status": "ok", "scored_at": scored_at}
    except Exception as exc:
        return {"status": f"failed: {exc}", "scored_at": scored_at}
