"""Landing loaded log rows: the event dataset, the audit and the per-batch metrics.

Tenants have a couple of hundred event tables between them.  Writing each
table separately would mean hundreds of Spark jobs per micro-batch, so a
batch is landed in **one** write: an event dataset partitioned by tenant,
table and batch.  Each row keeps its bound ``fields`` map (the text as
received) and one typed column per catalog column, named ``column__type``
(``gold_after__bigint``), so columns of different tables never clash and a
column's stored type never changes.  Parquet stores the other tables' empty
columns almost for free.  A tenant table is then a partition-pruned read
that renames its own typed columns back (``read_event_table``).

Writes replace only the partitions they produce, so replaying a batch (or a
raw-lake folder) replaces its own rows instead of adding to them.  A JDBC
target instead gets one append per table present, at most 1000 rows per
database batch; that path stays at-least-once unless the database
deduplicates.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.ingest import DATETIME_TEXT, value_fits

LOG_COLUMNS = ["tenant", "table_name", "kafka_partition", "kafka_offset", "kafka_ts", "report_day",
               "event_time", "raw", "fields"]
STORAGE_TYPES = {"int": "int", "bigint": "bigint", "double": "double", "date": "date", "datetime": "timestamp"}


def storage_type(data_type: str) -> str:
    """The Spark type a catalog type is stored as; text-like and unknown types are strings."""
    return STORAGE_TYPES.get(data_type, "string")


def stored_name(column: str, data_type: str) -> str:
    return f"{column}__{storage_type(data_type)}"


def typed_text(x: Column, data_type: Column, target: str) -> Column:
    """``x`` as ``target`` when its row's catalog type stores as ``target``; empty or ill-typed is NULL."""
    ok = (x != "") & value_fits(x, data_type)
    if target == "int":
        return F.when((data_type == "int") & ok, x.try_cast("int"))
    if target == "bigint":
        return F.when((data_type == "bigint") & ok, x.try_cast("bigint"))
    if target == "double":
        return F.when((data_type == "double") & ok, x.try_cast("double"))
    if target == "date":
        return F.when((data_type == "date") & ok, F.try_to_date(x, "yyyy-MM-dd"))
    if target == "timestamp":
        return F.when((data_type == "datetime") & x.rlike(DATETIME_TEXT),
                      F.try_to_timestamp(x, F.lit("yyyy-MM-dd HH:mm:ss")))
    return F.when(~data_type.isin(list(STORAGE_TYPES)) & (x != ""), x)


def wide_columns(catalog: DataFrame) -> list[tuple[str, str]]:
    """Every (column, storage type) pair of the catalog; metadata-sized, so collected."""
    pairs = set()
    for r in catalog.select("columns", "data_types").collect():
        pairs.update((c, storage_type(t)) for c, t in zip(r.columns, r.data_types))
    return sorted(pairs)


def with_typed_columns(rows: DataFrame, wide: list[tuple[str, str]]) -> DataFrame:
    """Add one typed column per (column, storage type), read from the row's own paired columns.

    Each row's paired fields are converted once per storage type (one
    ``transform`` each); the wide columns are then positional lookups, so the
    generated code stays small however many tables the catalog has.
    """
    targets = sorted({t for _, t in wide})
    pairs = F.arrays_zip(F.col("values").alias("v"), F.col("data_types").alias("t"))

    def convert(target):
        return lambda e: typed_text(e["v"], e["t"], target)

    staged = rows.withColumns({f"_as_{t}": F.transform(pairs, convert(t)) for t in targets})
    names = sorted({c for c, _ in wide})
    staged = staged.withColumns({f"_pos_{i}": F.array_position("columns", c).cast("int")
                                 for i, c in enumerate(names)})
    index = {c: i for i, c in enumerate(names)}
    typed = {f"{c}__{t}": F.when(F.col(f"_pos_{index[c]}") > 0,
                                 F.try_element_at(f"_as_{t}", F.col(f"_pos_{index[c]}"))) for c, t in wide}
    return (staged.withColumns(typed)
            .drop(*[f"_as_{t}" for t in targets], *[f"_pos_{i}" for i in range(len(names))]))


def _overwrite(df: DataFrame, path: str, parts: list[str], fmt: str = "parquet") -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*parts).format(fmt).save(path))


def write_events(judged_loaded: DataFrame, path: str, catalog: DataFrame, batch_col: str) -> None:
    """Land loaded rows (with their ``columns``, ``data_types`` and ``values``) in one write.

    The rebalance exchange that spreads the write comes before the typed
    columns are computed, so it moves the narrow rows and the typing runs in
    parallel after it.
    """
    cols = [c for c in LOG_COLUMNS if c in judged_loaded.columns and c != batch_col]
    wide = wide_columns(catalog)
    narrow = (judged_loaded.select(*cols, "columns", "data_types", "values", batch_col)
              .hint("rebalance", "tenant", "table_name", batch_col))
    rows = with_typed_columns(narrow, wide).select(*cols, *[f"{c}__{t}" for c, t in wide], batch_col)
    _overwrite(rows, path, ["tenant", "table_name", batch_col])


def read_events(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_event_table(spark: SparkSession, path: str, tenant: str, table: str, columns: list[str],
                     data_types: list[str], batch_col: str = "batch_id") -> DataFrame:
    """One tenant table with its catalog column names and types, pruned to its own partition folders."""
    stored = [(c, stored_name(c, t), storage_type(t)) for c, t in zip(columns, data_types)]
    events = spark.read.option("mergeSchema", "true").parquet(path)
    present = set(events.columns)
    picked = [F.col(s).alias(c) if s in present else F.lit(None).cast(st).alias(c) for c, s, st in stored]
    return (events.where((F.col("tenant") == tenant) & (F.col("table_name") == table))
            .select(*picked, "kafka_partition", "kafka_offset", batch_col))


def write_event_tables_jdbc(spark: SparkSession, events: str, catalog: DataFrame, present: list[tuple[str, str]],
                            url: str, properties: dict, batch_col: str, batch_value, threads: int = 8) -> None:
    """Append one batch of each present tenant table to its database, at most 1000 rows per round trip.

    ``url`` may name ``{tenant}``; the tables run concurrently from a small thread pool.
    """
    specs = {(r.tenant, r.table_name): (list(r.columns), list(r.data_types))
             for r in catalog.select("tenant", "table_name", "columns", "data_types").collect()}

    def one(key):
        cols, types = specs[key]
        table = (read_event_table(spark, events, key[0], key[1], cols, types, batch_col)
                 .where(F.col(batch_col) == batch_value).select(*cols))
        table.write.mode("append").option("batchsize", 1000).jdbc(url.format(tenant=key[0]), key[1],
                                                                  properties=properties)

    with ThreadPoolExecutor(max_workers=threads) as pool:
        list(pool.map(one, [k for k in sorted(present) if k in specs]))


def table_row_counts(spark: SparkSession, events: str, catalog: DataFrame) -> DataFrame:
    """Rows and typed column count of every tenant table present in the event dataset."""
    counts = read_events(spark, events).groupBy("tenant", "table_name").agg(F.count("*").alias("rows"))
    return counts.join(catalog.select("tenant", "table_name", F.col("n_columns").cast("int").alias("columns")),
                       ["tenant", "table_name"])


def write_audit(judged_with_reason: DataFrame, path: str, batch_col: str) -> None:
    _overwrite(judged_with_reason, path, [batch_col])


def write_metrics(counts: DataFrame, path: str, batch_col: str) -> None:
    _overwrite(counts, path, [batch_col])
