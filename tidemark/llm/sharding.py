"""Equal-sized training shards by histogram sort.

Rows are ordered by a key.  Candidate boundaries (probes) are refined in passes:
every pass counts, exactly and in all partitions, the bytes below each probe, until
the boundaries split the bytes evenly.  Only then do the rows move, once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from tidemark.llm.common import materialise

KEY_END = 2**63 - 1


def spread_key(id_column: str, text_column: str) -> Column:
    """A 63-bit order in which equal texts are neighbours and yet can be parted by id.

    40 bits come from the text and 23 from the id, so that even a third of all rows
    with one text can be cut in pieces.
    """
    text = F.shiftrightunsigned(F.xxhash64(text_column), 24)
    return F.shiftleft(text, 23).bitwiseOR(F.shiftrightunsigned(F.xxhash64(id_column), 41))


def count_below(keys: DataFrame, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact bytes and rows with a key below each probe (ascending)."""

    def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size, rows = np.zeros(len(probes) + 1, np.int64), np.zeros(len(probes) + 1, np.int64)
        for b in batches:
            at = np.searchsorted(probes, b["key"].to_numpy(), side="right")
            np.add.at(size, at, b["size"].to_numpy())
            rows += np.bincount(at, minlength=len(rows))
        hit = np.flatnonzero(rows)
        yield pd.DataFrame({"cell": hit, "size": size[hit], "rows": rows[hit]})

    size, rows = np.zeros(len(probes) + 1, np.int64), np.zeros(len(probes) + 1, np.int64)
    found = keys.select("key", "size").mapInPandas(cells, "cell long, size long, rows long")
    for r in found.groupBy("cell").agg(F.sum("size").alias("size"), F.sum("rows").alias("n")).collect():
        size[r["cell"]], rows[r["cell"]] = r["size"], r["n"]
    return np.cumsum(size)[:-1], np.cumsum(rows)[:-1]


def find_splitters(keys: DataFrame, targets: np.ndarray, tolerance: np.ndarray, total: int, rows: int,
                   fan: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """For each target number of bytes, a key with about that many below it, and the rows below it.

    A bracket around each target shrinks ``fan``-fold a pass.  It ends within the
    tolerance, or where no row is left to move across (one very long text).
    """
    low = [(0, 0, 0)] * len(targets)
    high = [(KEY_END, total, rows)] * len(targets)
    best = [min(a, b, key=lambda x: abs(x[1] - t)) for a, b, t in zip(low, high, targets)]
    while open_ := [i for i, t in enumerate(targets) if abs(best[i][1] - t) > tolerance[i]
                    and high[i][0] - low[i][0] > 1 and high[i][2] - low[i][2] > 1]:
        probes = sorted({low[i][0] + max(1, (high[i][0] - low[i][0]) * k // (fan + 1))
                         for i in open_ for k in range(1, fan + 1)})
        below, count = count_below(keys, np.array(probes, np.int64))
        for i in open_:
            k = int(np.searchsorted(below, targets[i], side="right"))
            if k > 0:
                low[i] = max(low[i], (probes[k - 1], int(below[k - 1]), int(count[k - 1])))
            if k < len(probes):
                high[i] = min(high[i], (probes[k], int(below[k]), int(count[k])))
            best[i] = min(low[i], high[i], key=lambda x: abs(x[1] - targets[i]))
    order = sorted(best)
    return np.array([x[0] for x in order], np.int64), np.array([x[2] for x in order], np.int64)


def shard_by_bytes(docs: DataFrame, shards: int = 24, id_column: str = "doc_id", text_column: str = "text",
                   tolerance: float = 0.001, piece_bytes: int = 128 << 20) -> DataFrame:
    """All rows and columns of ``docs`` with ``size``, ``shard`` (from 0) and ``slot`` (gapless in a shard).

    Shards hold nearly equal bytes: each boundary is off by ``tolerance`` of a shard, or
    by less than one row.  A row's size is the UTF-8 bytes of its text plus 8; a null text
    has none.  Equal texts stay together unless a boundary falls within them.  Rows equal
    in id and text can't be parted.  An empty table gives an empty result.  Columns named
    ``size``, ``shard`` or ``slot`` are replaced.  Tasks sort pieces of ``piece_bytes``,
    not whole shards.
    """
    docs = docs.drop("size", "shard", "slot")
    sized = docs.withColumn("size", F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long") + 8)
    key = spread_key(id_column, text_column)
    keys = materialise(sized.select(key.alias("key"), "size"), "shard-keys")
    total, rows = keys.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    pieces = max(1, math.ceil(total / shards / piece_bytes))
    step = total / (shards * pieces)
    at = np.arange(1, shards * pieces)
    loose = np.where(at % pieces == 0, tolerance * step * pieces, step / 4)
    bounds, below = find_splitters(keys, at * step, loose, total, rows)
    starts = np.concatenate([[0], below])

    @F.pandas_udf("piece long, shard int, before long")
    def place(key: pd.Series) -> pd.DataFrame:
        piece = np.searchsorted(bounds, key.to_numpy(), side="right")
        shard = piece // pieces
        return pd.DataFrame({"piece": piece, "shard": shard.astype("int32"),
                             "before": starts[piece] - starts[shard * pieces]})

    names = sized.columns
    placed = sized.select(F.struct(*names).alias("row"), key.alias("key")).withColumn("at", place("key"))
    order = Window.partitionBy("at.piece").orderBy("key", F.col(f"row.{id_column}"))
    slot = F.col("at.before") + F.row_number().over(order) - 1
    return placed.select("row", "at", slot.alias("slot")).select("row.*", "at.shard", "slot")
