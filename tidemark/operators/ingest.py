"""Judging, binding and decoding tagged log lines against the tenant catalogs.

``judge_lines`` is the one parser that batch replay, the streaming ingest,
the audit and the exports share.  It is a single map-side pass: the catalog
is broadcast (its size is checked), so no line shuffles to be parsed.

Rules, in order:

* ``malformed``: value NULL, holds CR or LF, or has no strict tag and pipe;
* ``unknown_table``: the tag is not a table of the line's tenant (case-sensitive);
* ``empty_payload``: nothing after the tag once trailing pipes are removed.

A loaded line pairs its first ``min(fields, columns)`` fields with the first
columns.  Kept fields are URL-decoded; if any one fails, all stay raw.  The
check runs once on the kept fields joined by pipes: an escape is made of
``%`` and hex digits only, so no match can span two fields and the joined
text decodes exactly when every field does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.lines import decodable, payload_fields, strict_line, tag_of, url_decode
from tidemark.operators.catalog import bounded_broadcast

INT_TEXT = r"\A[+-]?[0-9]+\z"
DOUBLE_TEXT = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
DATE_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DATETIME_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

REJECTIONS = ("malformed", "unknown_table", "empty_payload")


def value_fits(x: Column, data_type: Column) -> Column:
    """Whether a decoded, non-empty text value fits a catalog data type."""
    as_double = x.try_cast("double")
    return (F.when(x == "", F.lit(True))
            .when(data_type == "int", x.rlike(INT_TEXT) & x.try_cast("int").isNotNull())
            .when(data_type == "bigint", x.rlike(INT_TEXT) & x.try_cast("bigint").isNotNull())
            .when(data_type == "double", x.rlike(DOUBLE_TEXT) & as_double.isNotNull()
                  & ~as_double.isin(float("inf"), float("-inf")))
            .when(data_type == "date", x.rlike(DATE_TEXT) & F.try_to_date(x, "yyyy-MM-dd").isNotNull())
            .otherwise(F.lit(True)))


def spread_lines(lines: DataFrame, most_rows: int = 200_000) -> DataFrame:
    """Raw lines dealt out evenly, about ``most_rows`` to a task at most, before parsing makes them several times as large.

    One task reads a whole row group of a file, and Spark does not split what is persisted.  So without
    this a job that keeps the judged lines would keep as many in one piece as the largest row group has.
    """
    pieces = max(lines.sparkSession.sparkContext.defaultParallelism, -(-lines.count() // most_rows))
    return lines.repartition(pieces, "kafka_partition", "kafka_offset")


def judge_lines(lines: DataFrame, catalog: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Every input row with its verdict.

    Adds ``table_name`` (the tag of a strict line), ``reason`` (one of
    ``REJECTIONS`` or NULL when loaded), ``n_fields`` (fields after the tag),
    and for loaded rows the paired ``columns``, ``data_types`` and
    ``values`` arrays plus ``raw`` (true when the row stays undecoded);
    ``n_columns`` is the catalog's column count for known tables.

    With ``as_of`` (an epoch-second column), a table counts only if it was
    created before that instant, which gives each row the catalog as it was
    at, say, the local midnight starting its day.
    """
    cat = bounded_broadcast(catalog.select(
        F.col("tenant").alias("_cat_tenant"), F.col("table_name").alias("_cat_table"),
        F.col("columns").alias("_cat_columns"), F.col("data_types").alias("_cat_types"),
        F.col("n_columns").alias("_cat_n"), F.unix_seconds("table_created").alias("_cat_created")))
    value = F.col("value")
    df = (lines
          .withColumn("_strict", strict_line(value))
          .withColumn("table_name", F.when(F.col("_strict"), tag_of(value)))
          .withColumn("_fields", F.when(F.col("_strict"), payload_fields(value))))
    cond = (F.col("tenant") == F.col("_cat_tenant")) & (F.col("table_name") == F.col("_cat_table"))
    if as_of is not None:
        cond = cond & (F.col("_cat_created") < as_of)
    df = df.join(cat, cond, "left")
    reason = (F.when(~F.col("_strict"), F.lit("malformed"))
              .when(F.col("_cat_table").isNull(), F.lit("unknown_table"))
              .when(F.size("_fields") == 0, F.lit("empty_payload")))
    k = F.least(F.size("_fields"), F.col("_cat_n"))
    df = df.withColumn("reason", reason).withColumn("n_fields", F.size("_fields"))
    loaded = F.col("reason").isNull()
    kept = F.slice("_fields", 1, k)
    df = (df
          .withColumn("_kept", F.when(loaded, kept))
          .withColumn("columns", F.when(loaded, F.slice("_cat_columns", 1, k)))
          .withColumn("data_types", F.when(loaded, F.slice("_cat_types", 1, k)))
          .withColumn("raw", F.when(loaded, ~decodable(F.array_join("_kept", "|"))))
          .withColumn("values", F.when(F.col("raw"), F.col("_kept"))
                      .when(loaded, F.transform("_kept", url_decode))))
    return (df.withColumn("n_columns", F.col("_cat_n"))
            .drop("_strict", "_fields", "_kept", "_cat_tenant", "_cat_table", "_cat_columns",
                  "_cat_types", "_cat_n", "_cat_created"))


def with_fields(judged: DataFrame) -> DataFrame:
    """Loaded rows only, with ``fields`` (column to value) and ``event_time``."""
    fields = F.map_from_arrays("columns", "values")
    et = F.try_element_at(fields, F.lit("event_time"))
    return (judged.where(F.col("reason").isNull())
            .withColumn("fields", fields)
            .withColumn("event_time", F.when(et.rlike(INT_TEXT), et.try_cast("bigint"))))


def loaded_rows(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """The rows the ingest loads: tenant, table, offsets, event_time and the bound fields."""
    return (with_fields(judge_lines(lines, catalog))
            .select("tenant", "table_name", "kafka_partition", "kafka_offset", "event_time", "fields"))


def audit_reason(judged: DataFrame) -> Column:
    """The first reason that applies to a row, or NULL: rejections, then flags of loaded rows."""
    bad_value = F.exists(F.zip_with("values", "data_types", lambda x, t: ~value_fits(x, t)), lambda b: b)
    return (F.when(F.col("reason").isNotNull(), F.col("reason"))
            .when(F.col("raw"), F.lit("decode_error"))
            .when(bad_value, F.lit("bad_value"))
            .when(F.coalesce(F.col("value").contains("'"), F.lit(False)), F.lit("quote")))


def ingest_audit(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every line the ingest rejects or flags, with the first reason that applies."""
    judged = judge_lines(lines, catalog)
    return (judged.withColumn("audit", audit_reason(judged))
            .where(F.col("audit").isNotNull())
            .select("tenant", "kafka_partition", "kafka_offset", F.col("audit").alias("reason"), "value"))


def bind_fields(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Loaded rows in long form: one row per paired column, with 1-based ordinal."""
    judged = judge_lines(lines, catalog).where(F.col("reason").isNull())
    pairs = F.arrays_zip(F.col("columns").alias("column_name"), F.col("values").alias("value"))
    return (judged.select("tenant", "kafka_partition", "kafka_offset", "table_name", "raw",
                          F.posexplode(pairs).alias("pos", "pair"))
            .select("tenant", "kafka_partition", "kafka_offset", "table_name",
                    (F.col("pos") + 1).alias("ordinal"),
                    F.col("pair.column_name").alias("column_name"),
                    F.col("pair.value").alias("value"), "raw"))


def insert_statements(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """One ``insert into`` statement per loaded row; apostrophes escaped after decoding."""
    judged = judge_lines(lines, catalog).where(F.col("reason").isNull())
    cols = F.array_join(F.transform("columns", lambda c: F.concat(F.lit("`"), c, F.lit("`"))), ",")
    vals = F.array_join(F.transform("values", lambda v: F.concat(
        F.lit("'"), F.replace(v, F.lit("'"), F.lit("\\'")), F.lit("'"))), ",")
    statement = F.concat(F.lit("insert into "), F.col("table_name"), F.lit("("), cols,
                         F.lit(") values ("), vals, F.lit(");"))
    return judged.select("tenant", "kafka_partition", "kafka_offset", "table_name",
                         statement.alias("statement"))


def field_count_drift(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per tenant table: how many strict, known lines carry fewer, equal or more fields than columns."""
    judged = judge_lines(lines, catalog).where(
        F.col("reason").isNull() | (F.col("reason") == "empty_payload"))
    n, c = F.col("n_fields"), F.col("n_columns")
    return (judged.groupBy("tenant", "table_name")
            .agg(F.max("n_columns").cast("int").alias("columns"),
                 F.count("*").alias("lines"),
                 F.count_if(n < c).alias("short"),
                 F.count_if(n == c).alias("exact"),
                 F.count_if(n > c).alias("long")))


def typed_value_quality(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per tenant table column: non-empty values received, values stored typed, and values rejected.

    A value is stored typed when it fits its catalog type (text types take
    anything non-empty; ``datetime`` takes ``yyyy-MM-dd HH:mm:ss``); empty and
    ill-typed values are stored as NULL.  Rows that stay raw are judged on
    their raw text, as they are stored.
    """
    judged = judge_lines(lines, catalog).where(F.col("reason").isNull())
    pairs = F.arrays_zip(F.col("columns").alias("c"), F.col("data_types").alias("t"), F.col("values").alias("v"))
    cells = judged.select("tenant", "table_name", F.explode(pairs).alias("p")).select(
        "tenant", "table_name", F.col("p.c").alias("column_name"), F.col("p.t").alias("data_type"),
        F.col("p.v").alias("v"))
    v, t = F.col("v"), F.col("data_type")
    stored = (F.when(t == "datetime", v.rlike(DATETIME_TEXT)
                     & F.try_to_timestamp(v, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull())
              .otherwise((v != "") & value_fits(v, t)))
    return (cells.groupBy("tenant", "table_name", "column_name", "data_type")
            .agg(F.count_if(v != "").alias("values"), F.count_if(stored).alias("stored"),
                 F.count_if(v == "").alias("empty"))
            .withColumn("rejected", F.col("values") - F.col("stored")))
