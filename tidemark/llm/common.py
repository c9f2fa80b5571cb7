"""What the corpus operators share: cutting lineage, row keys, word hashes."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from tidemark.session import job_dir

ODD = np.uint64(0x9E3779B97F4A7C15)


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once into the shared folder and go on from the files.

    The result survives lost executors, is never computed twice, and has a size
    that the planner knows when it chooses between join methods.
    """
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def bucketed(df: DataFrame, key: str, name: str) -> Iterator[DataFrame]:
    """One row of ``df`` for each ``key``, stored in buckets of it for as long as the block lasts, so that joins on it don't move it again."""
    spark = df.sparkSession
    table = f"{name}_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.repartition(buckets, key).dropDuplicates([key]).write.bucketBy(buckets, key).option("path", job_dir(spark, name)).saveAsTable(table)
    try:
        yield spark.table(table)
    finally:
        spark.sql(f"DROP TABLE {table}")


def row_key(id_column: str, text_column: str) -> Column:
    """A key made of a row's values, so that repeated or null ids do no harm."""
    return F.xxhash64(F.lit(1), F.col(id_column), F.lit(2), F.col(text_column))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (xor-shift and multiply)."""
    h = values.astype(np.uint64, copy=True)
    h ^= h >> np.uint64(32)
    h *= ODD
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(32)
    return h


def powers(n: int, base: int) -> np.ndarray:
    """base**0 to base**(n-1) modulo 2**64."""
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


class WordHasher:
    """64-bit hashes of the words of a text: lower-cased in A-Z, parted by ASCII white space."""

    BASE = 0x9E3779B97F4A7C15 | 1

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, text: str | None) -> np.ndarray:
        b = np.frombuffer((text or "").encode("utf-8", "replace").lower(), np.uint8)
        if len(b) + 1 > len(self.up):
            self.up = powers(2 * len(b) + 1, self.BASE)
            self.down = powers(2 * len(b) + 1, pow(self.BASE, -1, 2**64))
        inside = np.concatenate([[False], (b != 32) & ((b < 9) | (b > 13)), [False]])
        edge = np.flatnonzero(inside[1:] != inside[:-1])
        start, end = edge[::2], edge[1::2]
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((b.astype(np.uint64) + np.uint64(1)) * self.up[:len(b)])])
        return mix((total[end] - total[start]) * self.down[start] + (end - start).astype(np.uint64))


def shingles(words: np.ndarray, size: int = 5) -> np.ndarray:
    """Distinct hashes of every ``size`` words in a row; a shorter text is one shingle, none is none."""
    if not len(words):
        return words
    width, factor = min(size, len(words)), powers(size, 0xD6E8FEB86659FD93)
    rows = np.lib.stride_tricks.sliding_window_view(words, width)
    return np.unique(mix((rows * factor[:width]).sum(1, dtype=np.uint64) + np.uint64(width)))


def connect(links: DataFrame, name: str = "components") -> DataFrame:
    """``node, root`` for every node of the links ``a, b``: the smallest node it can reach.

    Stars are contracted in turns: neighbours above a node move to its smallest neighbour,
    then those below.  Long chains shrink by a factor each round, and a node with very many
    links is only ever aggregated, never gathered.
    """
    edges = materialise(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), name)
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        small = small.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        edges = materialise(small.unionByName(least.select("a", F.col("low").alias("b"))).distinct(), name)
        now = edges.agg(F.count("*"), F.sum(F.hash("a", "b")), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            roots = edges.select(F.col("b").alias("node")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots.withColumn("root", F.col("node")))
        before = now
