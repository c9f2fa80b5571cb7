"""Player history: a sparse store of one JSON cell per player and day.

The store keeps ``row_key, family, value, written_at`` by ``qualifier`` (the day),
sorted by key; the latest ``written_at`` of a (row_key, family, qualifier) wins on
read.  An upsert reads and writes only the days it touches, and a version file then
puts them in place of the old ones in one step.  A store may start on top of cells that
lie elsewhere: their days are read from there until they are written for the first time.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.timefmt import plain_decimal_text
from tidemark.operators.catalog import bounded_broadcast
from tidemark.sinks.snapshots import SnapshotStore, Version

FAMILY = "active_info"
KEY = ["row_key", "family", "qualifier"]
# JSON keys of a history cell, in order, each with its snapshot column; the last one is the day.
CELL_FIELDS = [
    ("accountId", "account_id"), ("uid", "uid"), ("channelId", "channel_id"),
    ("registerTime", "register_time"), ("payAmount", "pay_amount"), ("todayPayAmount", "today_pay_amount"),
    ("factor", "factor"), ("energyFactor", "energy_factor"), ("gold", "gold"), ("payGold", "pay_gold"),
    ("diamond", "diamond"), ("lottery", "lottery"), ("energy", "energy"), ("level", "level"),
    ("vip", "vip"), ("redPacket", "red_packet"), ("bankruptcyNum", "bankruptcy_num"),
    ("roomId", "room_id"), ("fire_times", "fire_times"), ("date", None),
]
STORE_SCHEMA = "row_key string, family string, qualifier string, value string, written_at timestamp"
KEY_INDEX = {"parquet.bloom.filter.enabled#row_key": "true", "parquet.block.size": str(16 * 2**20)}
FEW_KEYS, PUSHED_KEYS = 200, 10  # Spark hands lists of up to 10 values to the Parquet reader as they are
CELL_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name, _ in CELL_FIELDS])


def _text(df: DataFrame, column: str):
    c = F.col(column)
    if isinstance(df.schema[column].dataType, (T.DoubleType, T.FloatType)):
        return plain_decimal_text(c)
    return c.cast("string")


def history_cells(snapshot: DataFrame) -> DataFrame:
    """One cell per snapshot row: key ``registerTime_channelId_account`` (account padded to 11), JSON value."""
    account = F.col("account_id").cast("string")
    padded = F.when(F.length(account) >= 11, account).otherwise(F.lpad(account, 11, "0"))
    key = F.concat_ws("_", *[F.coalesce(c, F.lit("null")) for c in
                             (F.col("register_time").cast("string"), F.col("channel_id"), padded)])
    qualifier = F.date_format("day", "yyyy-MM-dd")
    record = F.struct(*[(_text(snapshot, src) if src else qualifier).alias(name) for name, src in CELL_FIELDS])
    return snapshot.select(key.alias("row_key"), F.lit(FAMILY).alias("family"), qualifier.alias("qualifier"),
                           F.to_json(record, {"ignoreNullFields": "false"}).alias("value"))


def open_store(spark: SparkSession, path: str) -> SnapshotStore:
    return SnapshotStore(spark, path, STORE_SCHEMA, ["qualifier"])


def write_store(cells: DataFrame, path: str) -> None:
    """Put ``cells`` in place of the days that they hold.

    Sorted files have narrow key ranges, and with a Bloom filter for each row group a lookup
    skips those without its keys.
    """
    store = open_store(cells.sparkSession, path)
    before = store.version()
    written = store.write(cells.repartitionByRange("qualifier", "row_key").sortWithinPartitions("qualifier", "row_key"), KEY_INDEX)
    store.commit(Version(before.number, before.folders | {day: [folder] for day, folder in written.items()}))


def read_store(spark: SparkSession, path: str, base: DataFrame | None = None, days: list[str] | None = None) -> DataFrame:
    """The store's cells, of all or some days; days never written are those of ``base``."""
    store = open_store(spark, path)
    version = store.version()
    cells = store.read(version, None if days is None else [f"qualifier={d}" for d in days])
    if base is None:
        return cells
    older = base.where(~F.col("qualifier").isin([p.split("=", 1)[1] for p in version.folders]))
    return (older if days is None else older.where(F.col("qualifier").isin(days))).select(*cells.columns).unionByName(cells)


def latest_cells(cells: DataFrame) -> DataFrame:
    """The latest version of each cell; on equal times the larger value wins, so the result is deterministic."""
    top = F.max(F.struct("written_at", "value"))
    return (cells.groupBy(*KEY).agg(top.alias("_top"))
            .select(*KEY, F.col("_top.value").alias("value"), F.col("_top.written_at").alias("written_at")))


def upsert(spark: SparkSession, store: str, cells: DataFrame, written_at=None, base: DataFrame | None = None) -> list[str]:
    """Write new cells so the latest write per cell wins and untouched days stay as they are.

    New cells are stamped after every stored version of the days they touch
    (only those days can hold the same cells).  The list of those days, which
    the calendar bounds, is returned.
    """
    days = sorted(r[0] for r in cells.select("qualifier").distinct().collect())
    if not days:
        return []
    touched = read_store(spark, store, base, days)
    newest = touched.agg(F.max("written_at")).first()[0]
    stamp = written_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    if newest is not None and stamp <= newest:
        stamp = newest + dt.timedelta(seconds=1)
    fresh = cells.withColumn("written_at", F.lit(stamp).cast("timestamp"))
    write_store(latest_cells(touched.unionByName(fresh.select(*touched.columns))), store)
    return days


def backfill(spark: SparkSession, store: str, snapshots: DataFrame, start, end, base: DataFrame | None = None) -> list[str]:
    """Upsert every day in ``[start, end)`` in one job."""
    rows = snapshots.where((F.col("day") >= F.lit(str(start)).cast("date"))
                           & (F.col("day") < F.lit(str(end)).cast("date")))
    return upsert(spark, store, history_cells(rows), base=base)


def with_keys(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """The cells of the given row keys; a few of them are looked up in the files' own indexes."""
    few = [r[0] for r in keys.where("row_key is not null").select("row_key").distinct().limit(FEW_KEYS + 1).collect()]
    if len(few) > FEW_KEYS:
        return cells.join(bounded_broadcast(keys.select("row_key").distinct()), "row_key", "left_semi")
    lists = [F.col("row_key").isin(few[i:i + PUSHED_KEYS]) for i in range(0, len(few), PUSHED_KEYS)]
    return cells.where(reduce(lambda a, b: a | b, lists, F.lit(False)))


def lookup(store_cells: DataFrame, start, end, keys: DataFrame | None = None) -> DataFrame:
    """Decoded latest records of the given row keys for days in ``[start, end)``, one row per key and day."""
    rows = store_cells.where((F.col("qualifier") >= str(start)) & (F.col("qualifier") < str(end)))
    if keys is not None:
        rows = with_keys(rows, keys)
    decoded = latest_cells(rows).withColumn("_rec", F.from_json("value", CELL_SCHEMA))
    return decoded.select("row_key", "qualifier", *[F.col(f"_rec.{n}").alias(n) for n, _ in CELL_FIELDS])


def range_scan(store_cells: DataFrame, start_key: str, stop_key: str, pattern: str | None = None) -> DataFrame:
    """Every stored version with ``start_key <= row_key < stop_key`` (byte order), optionally matching ``pattern``."""
    rows = store_cells.where((F.col("row_key") >= start_key) & (F.col("row_key") < stop_key))
    if pattern:
        rows = rows.where(F.col("row_key").rlike(pattern))
    return rows


def wide_view(store_cells: DataFrame) -> DataFrame:
    """One row per row key with a map from day to that day's latest value."""
    latest = latest_cells(store_cells)
    return (latest.groupBy("row_key")
            .agg(F.map_from_entries(F.collect_list(F.struct("qualifier", "value"))).alias("cells"))
            .withColumn("days", F.size("cells")))
