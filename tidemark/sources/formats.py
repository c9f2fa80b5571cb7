"""Readers for the text exports the jobs consume: delimited, header-prefixed, whitespace, LIBSVM, dumps.

Schemas are always declared; nothing is inferred from the data.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.timefmt import local_day
from tidemark.operators.catalog import bounded_broadcast


def delimited_scan(spark: SparkSession, path: str, schema: T.StructType | str, sep: str = ",") -> DataFrame:
    """Headerless separated text read by position with a declared schema; no quoting; empty is NULL."""
    return (spark.read.schema(schema).option("sep", sep).option("quote", "").option("escape", "")
            .option("header", "false").option("mode", "PERMISSIVE").csv(path))


def skip_leading_lines(spark: SparkSession, path: str, n: int = 2) -> DataFrame:
    """Lines of text files without the first ``n`` lines of each file.

    A file's first lines sit at the start of its first split, and row ids
    from ``monotonically_increasing_id`` rise by one per row inside a task.
    So each file's header lines are the ``n`` ids following the smallest id
    seen in its first split: one small aggregate per file, no sort or window
    over the data.  The per-file table grows with the number of files only
    and is broadcast behind a size check.
    """
    lines = (spark.read.text(path)
             .select("value", F.col("_metadata.file_path").alias("_file"),
                     F.col("_metadata.file_block_start").alias("_start"),
                     F.monotonically_increasing_id().alias("_id")))
    firsts = (lines.where(F.col("_start") == 0).groupBy("_file").agg(F.min("_id").alias("_first")))
    keep = (lines.join(bounded_broadcast(firsts), "_file", "left")
            .where(~((F.col("_start") == 0) & (F.col("_id") >= F.col("_first"))
                     & (F.col("_id") < F.col("_first") + n))))
    return keep.select("value")


def parse_delimited_lines(lines: DataFrame, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Split text lines by a literal separator and cast each position to the schema's type."""
    parts = F.split("value", "\\" + sep if sep in r".|*+?^$()[]{}\\" else sep, -1)
    cols = []
    for i, field in enumerate(schema.fields):
        raw = F.get(parts, i)
        cols.append(F.when(raw == "", F.lit(None)).otherwise(raw).try_cast(field.dataType).alias(field.name))
    return lines.select(*cols)


def whitespace_scan(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Whitespace-separated numbers; a lone dot, a missing token or a non-number is NULL."""
    tokens = F.split(F.regexp_replace("value", r"\A\s+|\s+\z", ""), r"\s+", -1)
    lines = spark.read.text(path)
    cols = []
    for i, name in enumerate(columns):
        tok = F.get(tokens, i)
        number = F.when(tok.rlike(r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"), tok.try_cast("double"))
        cols.append(number.alias(name))
    return lines.select(*cols)


def libsvm_scan(spark: SparkSession, path: str, num_features: int) -> DataFrame:
    """Labelled sparse vectors, with the features as a dense array."""
    df = spark.read.format("libsvm").option("numFeatures", num_features).load(path)
    return df.select("label", vector_to_array("features").alias("features"))


def export_dump_by_day(spark: SparkSession, path: str, unit: str = "ms") -> DataFrame:
    """Records of a whitespace-separated dump: the local day of field 0 and the text between the outer commas."""
    records = (spark.read.text(path)
               .select(F.explode(F.split("value", r"\s+")).alias("r")).where(F.col("r") != ""))
    first = F.regexp_extract("r", r"\A([^,]*)", 1).try_cast("bigint")
    seconds = F.floor(first / 1000) if unit == "ms" else first
    return records.select(local_day(seconds).alias("day"),
                          F.regexp_extract("r", r"\A[^,]*,(.*),[^,]*\z", 1).alias("middle"))


def jdbc_scan(spark: SparkSession, url: str, table: str, column: str | None = None, num_partitions: int = 8,
              properties: dict | None = None) -> DataFrame:
    """A table or ``(query) alias`` read over JDBC, split into ``num_partitions`` ranges of ``column``.

    Bounds come from one ``min/max`` query on the database.  Spark's range
    predicates are half-open except at the ends, so each row is read once.
    """
    props = dict(properties or {})
    if column is None:
        return spark.read.jdbc(url, table, properties=props)
    bounds = spark.read.jdbc(url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b",
                             properties=props).first()
    if bounds is None or bounds[0] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=column, lowerBound=int(bounds[0]), upperBound=int(bounds[1]) + 1,
                           numPartitions=num_partitions, properties=props)
