"""Column catalog: each tenant table's ordered columns, read from ``information_schema``-style rows.

The catalog is metadata (tables times columns), not data, so it is small and
its size does not grow with the event volume.  Joins against it broadcast it
behind an explicit row-count check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SURROGATE_KEY = "pid"
# Broadcast a lookup side only up to this many rows; past it, joins shuffle.
BROADCAST_ROW_LIMIT = 200_000


def bounded_broadcast(df: DataFrame, limit_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``limit_rows`` rows, else leave it to shuffle."""
    n = df.limit(limit_rows + 1).count()
    return F.broadcast(df) if n <= limit_rows else df


def column_catalog(columns: DataFrame, exclude: str = SURROGATE_KEY) -> DataFrame:
    """One row per (table_schema, table_name): ordered column names without ``exclude``.

    Also carries the matching ``data_types`` array and ``has_pid``.  Names
    compare case-sensitively; catalog rows may arrive in any order.
    """
    ordered = (columns
               .dropDuplicates(["table_schema", "table_name", "column_name"])
               .groupBy("table_schema", "table_name")
               .agg(F.sort_array(F.collect_list(F.struct(
                   F.col("ordinal_position").alias("pos"),
                   F.col("column_name").alias("name"),
                   F.lower(F.col("data_type")).alias("type")))).alias("cols"),
                   F.max((F.col("column_name") == exclude).cast("int")).alias("_key"),
                   F.min("table_created").alias("table_created")))
    kept = F.filter("cols", lambda c: c["name"] != F.lit(exclude))
    return (ordered
            .withColumn("kept", kept)
            .select("table_schema", "table_name",
                    F.transform("kept", lambda c: c["name"]).alias("columns"),
                    F.transform("kept", lambda c: c["type"]).alias("data_types"),
                    F.size("kept").alias("n_columns"),
                    (F.col("_key") == 1).alias("has_pid"),
                    "table_created"))


def keyed_catalog(columns: DataFrame, key: str = SURROGATE_KEY) -> DataFrame:
    """The catalog of only the tables that carry the surrogate key, with their other columns ordered."""
    keyed = (columns.where(F.col("column_name") == key)
             .select("table_schema", "table_name").distinct())
    return (column_catalog(columns.join(keyed, ["table_schema", "table_name"], "left_semi"), key)
            .select("table_schema", "table_name", "columns"))


def tenant_catalog(columns: DataFrame) -> DataFrame:
    """The catalog keyed for joining log lines: (tenant, table_name, columns, data_types, n_columns)."""
    return (column_catalog(columns)
            .select(F.col("table_schema").alias("tenant"), "table_name", "columns", "data_types",
                    "n_columns", "table_created"))
