"""Reconciling a primary event database against its copy.

Both copies are tagged and unioned so that every comparison is one
aggregation over both sides, with partial aggregation before the shuffle,
rather than two aggregations and a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_TABLE = "gold_change_flow"
DEFAULT_NOW = 1774972800
DEFAULT_LAG = 1800
DEFAULT_WIDTH = 60
ROW_FIELDS = ["event_time", "account_id", "amount", "detail"]


def slice_bounds(now: int = DEFAULT_NOW, lag: int = DEFAULT_LAG, width: int = DEFAULT_WIDTH) -> tuple[int, int]:
    return now - lag - width, now - lag


def time_slice(rows: DataFrame, table_name: str = DEFAULT_TABLE, now: int = DEFAULT_NOW,
               lag: int = DEFAULT_LAG, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Rows of one table with ``event_time`` in ``[now - lag - width, now - lag]``."""
    lo, hi = slice_bounds(now, lag, width)
    return rows.where((F.col("table_name") == table_name) & F.col("event_time").between(lo, hi))


def _tagged(primary: DataFrame, replica: DataFrame) -> DataFrame:
    cols = ["table_name", "pid", *ROW_FIELDS]
    return (primary.select(*cols, F.lit(True).alias("_primary"))
            .unionByName(replica.select(*cols, F.lit(False).alias("_primary"))))


def reconcile_counts(primary: DataFrame, replica: DataFrame, table_name: str = DEFAULT_TABLE,
                     now: int = DEFAULT_NOW, lag: int = DEFAULT_LAG, width: int = DEFAULT_WIDTH) -> DataFrame:
    lo, hi = slice_bounds(now, lag, width)
    both = time_slice(_tagged(primary, replica), table_name, now, lag, width)
    return (both.agg(F.count_if("_primary").alias("primary_rows"), F.count_if(~F.col("_primary")).alias("replica_rows"))
            .select(F.lit(table_name).alias("table_name"), F.lit(lo).cast("bigint").alias("lo"),
                    F.lit(hi).cast("bigint").alias("hi"), "primary_rows", "replica_rows",
                    (F.col("primary_rows") - F.col("replica_rows")).alias("diff")))


def reconcile_sweep(primary: DataFrame, replica: DataFrame, width: int = 3600) -> DataFrame:
    """Counts of every table in every time bucket on both sides, in one pass."""
    bucket = (F.floor(F.col("event_time") / width) * width).cast("bigint")
    return (_tagged(primary, replica).groupBy("table_name", bucket.alias("bucket_start"))
            .agg(F.count_if("_primary").alias("primary_rows"), F.count_if(~F.col("_primary")).alias("replica_rows"))
            .withColumn("diff", F.col("primary_rows") - F.col("replica_rows")))


def reconcile_rows(primary: DataFrame, replica: DataFrame, table_name: str = DEFAULT_TABLE,
                   now: int = DEFAULT_NOW, lag: int = DEFAULT_LAG, width: int = DEFAULT_WIDTH,
                   n: int = 10) -> DataFrame:
    """The first ``n`` slice rows of each copy by pid (then the other fields), paired by position."""
    order = [F.col(c).asc_nulls_first() for c in ["pid", *ROW_FIELDS]]

    def sample(rows: DataFrame, prefix: str) -> DataFrame:
        top = time_slice(rows, table_name, now, lag, width).orderBy(*order).limit(n)
        numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*order)))
        return numbered.select("position", *[F.col(c).alias(prefix + c) for c in ["pid", *ROW_FIELDS]])

    return sample(primary, "p_").join(sample(replica, "r_"), "position").orderBy("position")


def keyed_diff(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """Every key that is missing, extra, changed or repeated in the copy.

    Rows are grouped by their full content first (NULLs group together, so
    comparison is null-safe and exact); a second grouping by key then knows
    how many replica rows equal the primary row.
    """
    by_content = (_tagged(primary, replica)
                  .groupBy("table_name", "pid", *ROW_FIELDS)
                  .agg(F.count_if("_primary").alias("p_n"), F.count_if(~F.col("_primary")).alias("r_n")))
    per_key = (by_content.groupBy("table_name", "pid")
               .agg((F.sum("p_n") > 0).alias("in_primary"),
                    F.sum("r_n").cast("int").alias("replica_copies"),
                    F.sum(F.when(F.col("p_n") > 0, F.col("r_n")).otherwise(0)).alias("equal")))
    status = (F.when(F.col("replica_copies") == 0, F.lit("missing"))
              .when(~F.col("in_primary"), F.lit("extra"))
              .when(F.col("replica_copies") > F.col("equal"), F.lit("changed"))
              .when(F.col("replica_copies") > 1, F.lit("repeated")))
    return (per_key.withColumn("status", status).where(F.col("status").isNotNull())
            .select("table_name", "pid", "status", "replica_copies"))


def freshness(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """Per table: row counts and latest event time on each side, and how far the copy lags."""
    p = F.col("_primary")
    return (_tagged(primary, replica).groupBy("table_name")
            .agg(F.count_if(p).alias("primary_rows"), F.count_if(~p).alias("replica_rows"),
                 F.max(F.when(p, F.col("event_time"))).alias("primary_max"),
                 F.max(F.when(~p, F.col("event_time"))).alias("replica_max"))
            .withColumn("lag_seconds", F.col("primary_max") - F.col("replica_max")))
