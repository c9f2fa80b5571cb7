"""Daily figures from log lines, held-out churn models and the ingest's speed."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from tidemark.operators import churn, telemetry
from tidemark.operators.catalog import tenant_catalog
from tidemark.plans import logs, players, streams
from tidemark.sources.tables import load


def test_player_days_count_each_message_once(spark):
    # Made-up lines: a redelivery, ill-typed and missing values, and rows without an account or event time.
    made = dt.datetime(2026, 1, 1)
    tables = {"logout_flow": [("account_id", "bigint"), ("online_seconds", "bigint")],
              "recharge_flow": [("account_id", "bigint"), ("amount", "double")], "bullet_fire_flow": [("account_id", "bigint")]}
    catalog = spark.createDataFrame(
        [("t1", table, c, i, t, None, made) for table, columns in tables.items()
         for i, (c, t) in enumerate([("event_time", "bigint"), *columns], 1)],
        "table_schema string, table_name string, column_name string, ordinal_position int, data_type string, "
        "column_default string, table_created timestamp")
    values = ["logout_flow|1772370000|5|60", "logout_flow|1772370001|5|x", "recharge_flow|1772370002|5|2.5", "recharge_flow|1772370003|5|-1",
              "bullet_fire_flow|1772370004|5", "bullet_fire_flow|1772370005|", "bullet_fire_flow||5", "recharge_flow|1772467200|6|",
              "bullet_fire_flow|9223372036854775807|5", "bullet_fire_flow|1772370009|five", None]
    rows = [("t1", 0, i, v) for i, v in enumerate(values)]
    lines = spark.createDataFrame([*rows, rows[2], rows[4]], "tenant string, kafka_partition int, kafka_offset bigint, value string")
    got = {(str(r.day), r.account_id): tuple(r)[3:] for r in telemetry.player_days(lines, tenant_catalog(catalog)).collect()}
    assert got == {("2026-03-01", 5): (5, 1, 60.0, 1.5), ("2026-03-03", 6): (1, 0, 0.0, 0.0)}


def test_player_days_cover_every_loaded_message(spark, small):
    days = logs.player_day_from_logs(spark, small)
    assert days.count() == days.select("tenant", "day", "account_id").distinct().count() > 0
    loaded = streams.stream_ingest(spark, small).dropDuplicates(["tenant", "kafka_partition", "kafka_offset"])
    known = loaded.where("event_time is not null and try_cast(try_element_at(fields, 'account_id') as bigint) is not null")
    assert days.groupBy().sum("events").first()[0] == known.count()


def test_models_are_scored_on_accounts_they_were_not_fitted_on(spark, medium):
    validated = players.churn_model_validation(spark, medium)
    rows = validated.collect()
    folds = defaultdict(set)
    for r in rows:
        folds[r.id].add(r.fold)
    assert all(len(f) == 1 for f in folds.values()) and len(rows) == 2 * len(folds)
    shares = [sum(f == {i} for f in folds.values()) / len(folds) for i in range(5)]
    assert min(shares) >= 0.1 and max(shares) <= 0.3
    assert min(churn.held_out_quality(validated).values()) >= 0.65


def test_models_need_two_folds(spark):
    none = spark.createDataFrame([], "id bigint, nums bigint, atime double, afire double, la int")
    assert churn.validate_models(none).count() == 0


def test_ingest_speed_covers_every_line(spark, small):
    rows = streams.ingest_throughput(spark, small, interval=0.0).collect()
    assert sum(r.lines for r in rows) == load(spark, small, "tslog_lines").count()
    assert sum(r.loaded for r in rows) == streams.stream_ingest(spark, small).count()
    assert all(r.seconds > 0 and not r.on_time and abs(r.lines_per_second * r.seconds - r.lines) < 1e-6 * r.lines for r in rows)
