"""File exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def json_export_by(df: DataFrame, path: str, column: str) -> None:
    """JSON lines with one folder per value of ``column`` (NULL its own folder) and one file per folder.

    Hash-repartitioning by the column sends each value to a single task, so
    every folder gets exactly one file; earlier output at ``path`` is replaced.
    """
    df.repartition(column).write.mode("overwrite").partitionBy(column).json(path)


def read_json_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read the export back with the table's schema; the partition column is restored from the folders."""
    return spark.read.schema(schema).json(path).select(*schema.fieldNames())


def write_statements(statements: DataFrame, path: str) -> None:
    """SQL statements as text, one file set per tenant, each table's statements adjacent.

    Ranges also run over the topic offsets, so a large table is split over tasks and
    files, which follow each other in name order.
    """
    order = ["tenant", "table_name", "kafka_partition", "kafka_offset"]
    (statements.repartitionByRange(*order).sortWithinPartitions(*order)
     .select("statement", "tenant").write.mode("overwrite").partitionBy("tenant").text(path))
