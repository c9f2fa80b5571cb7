"""Jobs over the player history store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import history
from tidemark.session import job_dir
from tidemark.sources.tables import load


def _store_cells(spark, root):
    return load(spark, root, "player_history")


def _winning(spark: SparkSession, store: str, base: DataFrame) -> DataFrame:
    return history.latest_cells(history.read_store(spark, store, base)).select(*history.KEY, "value")


def history_cells(spark: SparkSession, root: str) -> DataFrame:
    return history.history_cells(load(spark, root, "active_player"))


def history_upsert(spark: SparkSession, root: str, start="2026-03-01", end="2026-03-07") -> DataFrame:
    store, base = job_dir(spark, "history"), _store_cells(spark, root)
    snap = load(spark, root, "active_player").where(
        F.col("day").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    history.upsert(spark, store, history.history_cells(snap), base=base)
    return _winning(spark, store, base)


def history_backfill(spark: SparkSession, root: str, start="2026-03-01", end="2026-04-01") -> DataFrame:
    store, base = job_dir(spark, "history"), _store_cells(spark, root)
    history.backfill(spark, store, load(spark, root, "active_player"), start, end, base)
    return _winning(spark, store, base)


def history_lookup(spark: SparkSession, root: str, start="2026-02-17", end="2026-03-08",
                   keys: DataFrame | None = None) -> DataFrame:
    return history.lookup(_store_cells(spark, root), start, end, keys)


def history_range_scan(spark: SparkSession, root: str, start_key="1772", stop_key="1773",
                       pattern: str | None = None) -> DataFrame:
    return history.range_scan(_store_cells(spark, root), start_key, stop_key, pattern)


def history_latest_cells(spark: SparkSession, root: str) -> DataFrame:
    return history.latest_cells(_store_cells(spark, root))


def history_wide_view(spark: SparkSession, root: str) -> DataFrame:
    return history.wide_view(_store_cells(spark, root))
