"""Approximate nearest neighbours by an adaptive scan over the dimensions."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from tidemark.llm.common import materialise

BLOCK = 16


def nearest_lists(vectors: np.ndarray, centres: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` nearest centres of each vector, nearest first."""
    distance = (centres**2).sum(1) - 2 * vectors @ centres.T
    return np.argsort(distance, axis=1, kind="stable")[:, :n]


def fit_centres(sample: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Lloyd's k-means; a centre that loses all its points stays where it was."""
    centres = sample[np.random.default_rng(0).choice(len(sample), k, replace=False)]
    for _ in range(rounds):
        own = nearest_lists(sample, centres, 1)[:, 0]
        total = np.zeros_like(centres)
        np.add.at(total, own, sample)
        n = np.bincount(own, minlength=k)[:, None]
        centres = np.where(n > 0, total / np.maximum(n, 1), centres)
    return centres


def first_limit(vec_id: int, v: np.ndarray, ids: np.ndarray, sample: np.ndarray, k: int) -> float:
    """The distance of the ``k``-th nearest sampled row: the ``k``-th nearest of all rows is no farther."""
    other = np.flatnonzero(ids != vec_id)
    if len(other) < k:
        return np.inf
    distance = np.sqrt(np.partition(((sample[other] - v) ** 2).sum(1), k - 1)[k - 1])
    return distance if np.isfinite(distance) else np.inf


def scan(query: np.ndarray, rows: np.ndarray, alive: np.ndarray, limit: float, confidence: float) -> np.ndarray:
    """Which of the rows ``alive`` (rotated, like the query) may be nearer than ``limit``, judged block by block.

    After a random rotation the distance over d of all D dimensions, scaled by D / d, estimates
    the whole one.  A row is given up once the estimate is beyond the limit by more than chance
    allows at this d; the more dimensions are read, the less that is.
    """
    width, part = rows.shape[1], np.zeros(len(alive))
    for at in range(0, width, BLOCK):
        part = part + ((rows[alive, at:at + BLOCK] - query[at:at + BLOCK]) ** 2).sum(1)
        done = min(at + BLOCK, width)
        slack = (1 + confidence / np.sqrt(done)) ** 2 if done < width else 1 + 1e-6
        keep = part * width / done <= limit**2 * slack + 1e-9
        alive, part = alive[keep], part[keep]
    return alive


def search(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", every: int = 100, k: int = 10,
           list_rows: int = 1000, sample_rows: int = 20_000, confidence: float = 2.1, piece_rows: int = 20_000) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest rows found for each id divisible by ``every``.

    Vectors that are null or zero, hold a null or non-finite component, or differ in length
    from most of the sample take no part.  Repeated rows count once; a query never finds its
    own id.  Centres and the first limit of each query come from about ``sample_rows`` rows
    chosen by hash; every row is indexed.  A query passes over a list only if the list's centre
    and radius prove that all its rows are beyond the limit, so vectors without clusters are
    searched as a whole.  The index is stored in pieces of about ``piece_rows`` rows, each with a
    share of every list, so equal vectors in large numbers don't meet in one task.  Distances are
    Euclidean, in double precision, on the vectors as given.
    """
    fine = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) \
        & F.exists(vector_column, lambda x: x != 0)
    rows = vectors.where(fine & F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<double>").alias("v"))
    total = rows.count()
    schema = "query_id long, rank int, vec_id long, score double"
    if not total:
        return vectors.sparkSession.createDataFrame([], schema)
    chosen = F.pmod(F.xxhash64("vec_id", "v"), F.lit(1_000_000)) < 1_000_000 * min(1.0, sample_rows / total)
    drawn = rows.where(chosen).distinct().collect() or [rows.first()]
    width = int(np.bincount([len(r["v"]) for r in drawn]).argmax())
    drawn = [r for r in drawn if len(r["v"]) == width]
    sample, sample_ids = np.array([r["v"] for r in drawn]), np.array([r["vec_id"] for r in drawn])
    centres = fit_centres(sample, max(1, min(total // list_rows, len(sample) // 10)))
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(width, width)))[0]

    @F.pandas_udf("list int, far double")
    def place(v: pd.Series) -> pd.DataFrame:
        own = np.stack(v.to_numpy())
        near = nearest_lists(own, centres, 1)[:, 0]
        return pd.DataFrame({"list": near.astype("int32"), "far": np.sqrt(((own - centres[near]) ** 2).sum(1))})

    @F.pandas_udf("double")
    def limit_of(vec_id: pd.Series, v: pd.Series) -> pd.Series:
        return pd.Series([first_limit(i, x, sample_ids, sample, k) for i, x in zip(vec_id, v)], dtype="float64")

    rows = rows.where(F.size("v") == width).distinct()
    indexed = materialise(rows.withColumn("place", place("v")).select("vec_id", "v", "place.*"), "vector-lists")
    radius = np.zeros(len(centres))
    for r in indexed.groupBy("list").agg(F.max("far").alias("far")).collect():
        radius[r["list"]] = r["far"]
    pieces = -(-total // piece_rows)
    stored = indexed.withColumn("piece", F.pmod(F.xxhash64("vec_id", "v"), F.lit(pieces)))
    asked = indexed.where(F.col("vec_id") % every == 0).groupBy("vec_id").agg(F.min("v").alias("v")) \
        .withColumn("limit", limit_of("vec_id", "v")) \
        .withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(pieces - 1).cast("long"))))

    def look(stored: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if stored.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        own, ids, lists = np.stack(stored["v"].to_numpy()), stored["vec_id"].to_numpy(), stored["list"].to_numpy()
        turned, found = own @ turn, []
        for query, v, limit in zip(asked["vec_id"], asked["v"], asked["limit"]):
            beyond = np.sqrt(((centres - v) ** 2).sum(1)) - radius > limit * (1 + 1e-6) + 1e-9
            near = np.flatnonzero(~beyond[lists] & (ids != query))
            if limit < np.inf:
                near = scan(v @ turn, turned, near, limit, confidence)
            score = np.sqrt(((own[near] - v) ** 2).sum(1))
            best = np.lexsort((ids[near], score))[:k]
            found.append(pd.DataFrame({"query_id": query, "vec_id": ids[near[best]], "score": score[best]}))
        return pd.concat(found)

    found = stored.groupBy("piece").cogroup(asked.groupBy("piece")) \
        .applyInPandas(look, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
