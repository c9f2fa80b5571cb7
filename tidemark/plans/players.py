"""Jobs over the daily player snapshots and logins: churn, retention, activity, label index."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timefmt import DEFAULT_RUN_DATE
from tidemark.operators import churn, classify, telemetry
from tidemark.session import job_dir
from tidemark.sources.tables import load

log = logging.getLogger(__name__)

SCORE_COLUMNS = ["id", "vip", "factor", "nums", "atime"]


def _snap(spark, root):
    return load(spark, root, "active_player")


def _logins(spark, root):
    return load(spark, root, "login_flow")


def churn_training_set(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    return churn.training_set(_snap(spark, root), _logins(spark, root), run_date).select(*SCORE_COLUMNS, "la")


def churn_scoring_set(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    return churn.scoring_set(_snap(spark, root), run_date).select(*SCORE_COLUMNS)


def returning_accounts(spark: SparkSession, root: str, lo="2026-03-16", hi="2026-03-30") -> DataFrame:
    return churn.returning_accounts(_logins(spark, root), lo, hi)


def union_daily(spark: SparkSession, root: str, start="2026-03-02", days: int = 14) -> DataFrame:
    return churn.union_daily(_snap(spark, root), start, days)


def churn_model_fit(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    train = churn.training_set(_snap(spark, root), _logins(spark, root), run_date)
    return churn.model_summary(churn.fit_churn_model(train), train)


def _scores(spark, root, run_date):
    return churn.churn_scores(_snap(spark, root), _logins(spark, root), run_date)


def churn_score(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    return _scores(spark, root, run_date).select(*SCORE_COLUMNS, "probability", "prediction")


def score_margin(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    return churn.score_margin(_scores(spark, root, run_date))


def vip_tier_report(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE, tiers=range(10)) -> DataFrame:
    """The model's quality per tier, on its own training rows."""
    train = churn.training_set(_snap(spark, root), _logins(spark, root), run_date)
    model = churn.fit_churn_model(train)
    return churn.tier_report(churn.score(model, train), tiers)


def at_risk_export(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE, tier=None) -> DataFrame:
    """Predicted churners written as sorted comma-separated text, read back."""
    out = job_dir(spark, "at_risk") + "/csv"
    churn.write_at_risk(_scores(spark, root, run_date), out, tier)
    return spark.read.schema("id bigint, vip int, factor int, nums bigint, atime double").csv(out)


def churn_prediction(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """The daily job end to end; returns the rows it appended to ``lost_player``."""
    lost_player = job_dir(spark, "lost_player") + "/lost_player"
    outcome = churn.run_churn_job(spark, _snap(spark, root), _logins(spark, root), lost_player, run_date)
    if outcome["status"] != "ok":
        raise RuntimeError(outcome["status"])
    schema = ("scored_at bigint, id bigint, vip int, factor int, nums bigint, atime double, probability string, "
              "prediction double, run_date date")  # stated, since a day without churners leaves no file to infer it from
    appended = spark.read.schema(schema).parquet(lost_player).where(F.col("scored_at") == outcome["scored_at"])
    return appended.select("scored_at", "run_date", "id", "vip", "factor", "nums", "atime", "probability",
                           "prediction")


def daily_retention(spark: SparkSession, root: str) -> DataFrame:
    return telemetry.daily_retention(_snap(spark, root), _logins(spark, root))


def daily_active_accounts(spark: SparkSession, root: str) -> DataFrame:
    return telemetry.daily_active_accounts(_snap(spark, root))


def revenue_by_tier(spark: SparkSession, root: str) -> DataFrame:
    return telemetry.revenue_by_tier(_snap(spark, root))


def cohort_revenue(spark: SparkSession, root: str, first_day="2026-03-01", last_day="2026-03-31") -> DataFrame:
    return telemetry.cohort_revenue(_snap(spark, root), first_day, last_day)


def churn_model_validation(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Held-out churn probabilities of the models with and without shots; their quality goes to the log."""
    stored = job_dir(spark, "churn_training")
    train = churn.training_set(_snap(spark, root), _logins(spark, root), run_date)
    train.write.parquet(stored)
    validated = churn.validate_models(spark.read.schema(train.schema).parquet(stored))
    log.info("held-out area under the ROC curve: %s", churn.held_out_quality(validated))
    return validated


def index_labels(spark: SparkSession, root: str) -> DataFrame:
    return classify.index_labels(_snap(spark, root), "vip")


def binary_elastic_net(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    train = churn.training_set(_snap(spark, root), _logins(spark, root), run_date)
    return classify.binary_elastic_net(train)
