"""Label indexing, elastic-net logistic regressions and per-class quality."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHURN_NET_FEATURES = ["vip", "factor", "nums", "atime"]
TIER_FEATURES = ["gold", "diamond", "lottery", "level", "exp", "time", "factor", "energy", "energy_factor"]


def index_labels(rows: DataFrame, column: str) -> DataFrame:
    """Distinct label texts with their counts and frequency index (ties by text, ascending).

    The window runs over the aggregated labels only, one row per distinct label.
    """
    counts = (rows.where(F.col(column).isNotNull())
              .groupBy(F.col(column).cast("string").alias("label")).agg(F.count("*").alias("rows")))
    order = Window.orderBy(F.col("rows").desc(), F.col("label").asc())
    return counts.withColumn("index", (F.row_number().over(order) - 1).cast("double"))


def binary_elastic_net(train: DataFrame, features=CHURN_NET_FEATURES, label: str = "la",
                       max_iter: int = 10, reg: float = 0.3, mix: float = 0.8) -> DataFrame:
    """Fit on the complete rows and predict them: id, label, its index, predicted index and label."""
    rows = train.na.drop(subset=list(features)).withColumn("_label_text", F.col(label).cast("string"))
    indexer = StringIndexer(inputCol="_label_text", outputCol="label_index", stringOrderType="frequencyDesc")
    assembler = VectorAssembler(inputCols=[f for f in features], outputCol="_features")
    lr = LogisticRegression(featuresCol="_features", labelCol="label_index", maxIter=max_iter,
                            regParam=reg, elasticNetParam=mix)
    model = Pipeline(stages=[indexer, assembler, lr]).fit(
        rows.withColumn("nums", F.col("nums").cast("double")) if "nums" in rows.columns else rows)
    labels = model.stages[0].labelsArray[0]
    back = IndexToString(inputCol="prediction", outputCol="_predicted_text", labels=labels)
    scored = back.transform(model.transform(
        rows.withColumn("nums", F.col("nums").cast("double")) if "nums" in rows.columns else rows))
    return scored.select("id", F.col(label).cast("int").alias(label), "label_index", "prediction",
                         F.col("_predicted_text").cast("int").alias(f"predicted_{label}"))


# A constant row weight: MLlib divides the loss by the weight sum, so the problem and its
# solution are unchanged, but its starting intercepts log(1 + weighted class count) become
# the exact log class frequencies, the optimum of an intercepts-only model.
UNIFORM_WEIGHT = 1e9


def fit_multinomial(points: DataFrame, label: str = "vip", features=TIER_FEATURES, max_iter: int = 10,
                    reg: float = 0.3, mix: float = 0.8):
    """Multinomial elastic-net logistic regression, started from the class-frequency intercepts.

    With strong regularisation every coefficient can stay zero, and then the
    best reachable objective is that of the intercepts-only model; starting
    there means a short run never ends above it.
    """
    vec = (VectorAssembler(inputCols=list(features), outputCol="_features").transform(points)
           .withColumn("_w", F.lit(UNIFORM_WEIGHT)))
    lr = LogisticRegression(featuresCol="_features", labelCol=label, family="multinomial", weightCol="_w",
                            maxIter=max_iter, regParam=reg, elasticNetParam=mix)
    return lr.fit(vec), vec


def multinomial_summary(points: DataFrame, label: str = "vip", features=TIER_FEATURES, max_iter: int = 10,
                        reg: float = 0.3, mix: float = 0.8) -> DataFrame:
    """One row per class present: intercept, coefficients in feature order, and the objective history."""
    model, _ = fit_multinomial(points, label, features, max_iter, reg, mix)
    spark = points.sparkSession
    matrix = model.coefficientMatrix.toArray()
    intercepts = model.interceptVector.toArray()
    history = [float(x) for x in model.summary.objectiveHistory]
    rows = [(float(c), float(intercepts[c]), [float(x) for x in matrix[c]], history)
            for c in range(matrix.shape[0])]
    table = spark.createDataFrame(rows, "class double, intercept double, coefficients array<double>, "
                                        "objective_history array<double>")
    present = points.select(F.col(label).cast("double").alias("class")).distinct()
    return table.join(present, "class", "left_semi")


def multinomial_predictions(points: DataFrame, label: str = "vip", features=TIER_FEATURES, max_iter: int = 10,
                            reg: float = 0.3, mix: float = 0.8) -> DataFrame:
    model, vec = fit_multinomial(points, label, features, max_iter, reg, mix)
    return model.transform(vec).select(F.col(label).cast("double").alias("label"), "prediction")


def class_metrics(predictions: DataFrame) -> DataFrame:
    """Per class: confusion counts and rates; one more row (class NULL) with accuracy and weighted means.

    Only the confusion matrix (classes squared cells) is aggregated further.
    """
    cells = predictions.groupBy("label", "prediction").agg(F.count("*").alias("n"))
    hit = F.col("label") == F.col("prediction")
    parts = F.array(
        F.struct(F.col("label").alias("class"), F.when(hit, F.col("n")).otherwise(0).alias("tp"),
                 F.when(~hit, F.col("n")).otherwise(0).alias("fn"), F.lit(0).cast("bigint").alias("fp")),
        F.struct(F.col("prediction").alias("class"), F.lit(0).cast("bigint").alias("tp"),
                 F.lit(0).cast("bigint").alias("fn"), F.when(~hit, F.col("n")).otherwise(0).alias("fp")))
    total = Window.partitionBy()
    per = (cells.select(F.explode(parts).alias("p")).select("p.*")
           .groupBy("class").agg(F.sum("tp").alias("tp"), F.sum("fn").alias("fn"), F.sum("fp").alias("fp"))
           .where((F.col("tp") + F.col("fn")) > 0)
           .withColumn("rows", F.sum(F.col("tp") + F.col("fn")).over(total))
           .withColumn("tn", F.col("rows") - F.col("tp") - F.col("fn") - F.col("fp")))

    def ratio(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    precision, recall = ratio(tp, tp + fp), ratio(tp, tp + fn)
    per = (per.withColumn("tpr", recall).withColumn("fpr", ratio(fp, fp + tn))
           .withColumn("precision", precision).withColumn("recall", recall)
           .withColumn("f1", ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
           .withColumn("accuracy", F.lit(None).cast("double")))
    weight = (F.col("tp") + F.col("fn")) / F.col("rows")
    overall = per.agg(
        F.lit(None).cast("double").alias("class"), F.lit(None).cast("bigint").alias("tp"),
        F.lit(None).cast("bigint").alias("fp"), F.lit(None).cast("bigint").alias("fn"),
        F.lit(None).cast("bigint").alias("tn"),
        *[F.sum(weight * F.col(c)).alias(c) for c in ("tpr", "fpr", "precision", "recall", "f1")],
        (F.sum("tp") / F.max("rows")).alias("accuracy"))
    cols = ["class", "tp", "fp", "fn", "tn", "tpr", "fpr", "precision", "recall", "f1", "accuracy"]
    return per.select(*cols).unionByName(overall.select(*cols))
