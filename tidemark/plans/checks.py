"""Jobs comparing the primary event database with its copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import reconcile
from tidemark.sources.tables import load


def _both(spark, root):
    return load(spark, root, "flow_primary"), load(spark, root, "flow_replica")


def time_slice(spark: SparkSession, root: str, table_name=reconcile.DEFAULT_TABLE, now=reconcile.DEFAULT_NOW,
               lag=reconcile.DEFAULT_LAG, width=reconcile.DEFAULT_WIDTH) -> DataFrame:
    return reconcile.time_slice(load(spark, root, "flow_primary"), table_name, now, lag, width)


def reconcile_counts(spark: SparkSession, root: str, table_name=reconcile.DEFAULT_TABLE,
                     now=reconcile.DEFAULT_NOW, lag=reconcile.DEFAULT_LAG,
                     width=reconcile.DEFAULT_WIDTH) -> DataFrame:
    return reconcile.reconcile_counts(*_both(spark, root), table_name, now, lag, width)


def reconcile_sweep(spark: SparkSession, root: str, width: int = 3600) -> DataFrame:
    return reconcile.reconcile_sweep(*_both(spark, root), width)


def reconcile_rows(spark: SparkSession, root: str, table_name=reconcile.DEFAULT_TABLE, now=reconcile.DEFAULT_NOW,
                   lag=reconcile.DEFAULT_LAG, width=reconcile.DEFAULT_WIDTH, n: int = 10) -> DataFrame:
    return reconcile.reconcile_rows(*_both(spark, root), table_name, now, lag, width, n)


def reconcile_keyed_diff(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.keyed_diff(*_both(spark, root))


def replica_freshness(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.freshness(*_both(spark, root))
