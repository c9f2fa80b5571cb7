"""Web traffic jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import traffic
from tidemark.session import job_dir
from tidemark.sources.tables import load


def web_hit_table(spark: SparkSession, root: str) -> DataFrame:
    return traffic.web_hit_table(load(spark, root, "web_hits"))


def web_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """Flags written to a table, with the parsed hits kept beside them for later first-seen checks."""
    hits = load(spark, root, "web_hits")
    base = job_dir(spark, "web_first_seen")
    traffic.usable_hits(hits).write.mode("overwrite").partitionBy("day").parquet(f"{base}/hits")
    traffic.first_seen_flags(hits).write.mode("overwrite").partitionBy("day").parquet(f"{base}/flags")
    return spark.read.parquet(f"{base}/flags").select(
        "kafka_partition", "kafka_offset", "uvid", "ssid", "sstime", "cip", "day", "pv", "uv", "vv", "newip",
        "newcust")


def hourly_traffic_stats(spark: SparkSession, root: str) -> DataFrame:
    return traffic.hourly_stats(traffic.first_seen_flags(load(spark, root, "web_hits")))


def approx_daily_visitors(spark: SparkSession, root: str) -> DataFrame:
    return traffic.approx_daily_visitors(load(spark, root, "web_hits"))


def web_sessions(spark: SparkSession, root: str) -> DataFrame:
    return traffic.web_sessions(load(spark, root, "web_hits"))
