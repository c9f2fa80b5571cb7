"""Churn windows, label polarity, probabilities and the tier report on the given tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark.operators import churn
from tidemark.plans import players
from tidemark.sources.tables import load


def test_model_quality_and_polarity(spark, medium):
    fit = players.churn_model_fit(spark, medium).first()
    assert fit.coef_nums < 0 and fit.rows > 0 and 1 <= fit.iterations <= 20
    scored = players.churn_score(spark, medium)
    assert scored.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    assert scored.where((F.col("probability") > 0.5) != (F.col("prediction") == 1)).count() == 0


def test_margin_law(spark, medium):
    rows = players.score_margin(spark, medium).collect()
    assert rows and all(abs(r.margin - round(2 * r.probability - 1, 6)) <= 1.5e-6 for r in rows)


def test_tier_report_lists_empty_tiers(spark, small):
    report = {r.vip: r for r in players.vip_tier_report(spark, small, tiers=list(range(13))).collect()}
    assert set(report) == set(range(13))
    for r in report.values():
        if r.v == 0:
            assert r.predicted_rate is None and r.churn_rate is None


def test_prediction_rows_are_scoring_accounts(spark, small):
    appended = players.churn_prediction(spark, small)
    scoring = players.churn_scoring_set(spark, small)
    assert appended.join(scoring, "id", "left_anti").count() == 0
    assert appended.where(F.col("prediction") != 1.0).count() == 0
    assert players.at_risk_export(spark, small).count() == players.churn_score(spark, small).where("prediction = 1").count()


def test_login_exactly_at_window_end_counts(spark):
    logins = spark.createDataFrame([(1, churn.local_midnight("2026-03-30")), (2, churn.local_midnight("2026-03-30") + 1),
                                    (3, churn.local_midnight("2026-03-16") - 1)], "account_id bigint, event_time bigint")
    got = {r.account_id for r in churn.returning_accounts(logins, "2026-03-16", "2026-03-30").collect()}
    assert got == {1}


def test_training_cutoff_is_the_window_end(spark, small):
    snap = load(spark, small, "active_player")
    train = churn.training_set(snap, load(spark, small, "login_flow"))
    late = snap.where(F.col("register_time") >= churn.local_midnight("2026-03-15")).select(F.col("account_id").alias("id"))
    early = snap.where(F.col("register_time") < churn.local_midnight("2026-03-15")).select(F.col("account_id").alias("id"))
    assert train.join(late.join(early, "id", "left_anti"), "id", "left_semi").count() == 0


def test_model_with_three_features(spark, medium):
    train = churn.training_set(load(spark, medium, "active_player"), load(spark, medium, "login_flow"))
    features = ["nums", "atime", "factor"]
    model = churn.fit_churn_model(train, features=features)
    complete = train.where("atime is not null and factor is not null").count()
    assert len(model.coefficients) == 3 and churn.score(model, train, features).count() == complete
