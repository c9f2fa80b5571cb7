"""Player segmentation on profile features: k-means and density-based clustering.

K-means starts from MLlib's k-means|| model and then runs Lloyd steps until
no point changes cluster, so every point ends at the nearest mean of its own
cluster.  The assignment is one generated expression over at most ``k``
literal centres (the model size, not the data size), so no join is needed.

DBSCAN follows Ester et al. (KDD 1996) with distance ``<= eps`` and a point
counting itself.  Identical points are collapsed first (one hot coordinate
cannot blow up into all pairs), candidate neighbours come from a grid of
side ``eps`` over the few features that vary most, and core points are linked by
labels that jump to their label's label, with the lineage cut each round.
"""

from __future__ import annotations

import itertools
import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import shared_dir

log = logging.getLogger(__name__)

PROFILE_FEATURES = ["gold", "pay_gold", "diamond", "lottery", "level", "exp", "vip", "time", "factor",
                    "last_sign", "charged", "energy", "vip_exp", "energy_factor"]


def profile_features(profile: DataFrame) -> DataFrame:
    """An id and the 14 segmentation features; ``time`` is t_end - t_start."""
    cols = [F.col("uid").cast("bigint").alias("id")]
    for f in PROFILE_FEATURES:
        cols.append((F.col("t_end") - F.col("t_start")).alias("time") if f == "time" else F.col(f).cast("double"))
    return profile.select(*cols)


def complete_profiles(features: DataFrame) -> DataFrame:
    """Only rows without a NULL in the id or any feature."""
    return features.na.drop(subset=["id", *PROFILE_FEATURES])


def nearest_centre(centres: dict[int, list[float]], features=PROFILE_FEATURES) -> Column:
    """The label of the nearest centre; ties go to the first listed (smallest label).

    The centres are one constant array (k x d values, the model's size), and
    the distances one ``transform`` over it, so the expression stays small
    for any k and needs no new generated code when the centres change.
    """
    labels = sorted(centres)
    point = F.array(*[F.col(f).cast("double") for f in features])
    table = F.array(*[F.array(*[F.lit(float(x)) for x in centres[c]]) for c in labels])

    def sq_dist(centre):
        return F.aggregate(F.zip_with(centre, point, lambda a, b: (a - b) * (a - b)), F.lit(0.0),
                           lambda acc, x: acc + x)

    dists = F.transform(table, sq_dist)
    pos = F.array_position(dists, F.array_min(dists)).cast("int")
    return F.element_at(F.array(*[F.lit(c) for c in labels]), pos)


def kmeans_segments(points: DataFrame, k: int = 35, seed: int = 1, features=PROFILE_FEATURES,
                    max_iter: int = 300) -> DataFrame:
    """``id`` and ``cluster`` in 0..k-1 for every point, at a fixed point of Lloyd's algorithm.

    MLlib runs its Lloyd iterations to convergence (``tol=0``), then each
    check round is two small jobs over the persisted points: the means of the
    current assignment (at most ``k`` rows reach the driver) and the number of
    points whose nearest mean differs from their cluster.  Usually one round
    confirms the fixed point; otherwise the rounds continue from those means.
    The assignment depends only on the points and literal centres, so the plan
    does not grow from round to round.
    """
    features = list(features)
    shared_dir(points.sparkSession)
    pts = points.select("id", *features).persist()
    try:
        vec = VectorAssembler(inputCols=features, outputCol="_v").transform(pts)
        model = KMeans(k=k, seed=seed, featuresCol="_v", maxIter=max_iter, tol=0.0).fit(vec)
        centres = {i: list(map(float, c)) for i, c in enumerate(model.clusterCenters())}
        for rounds in itertools.count(1):
            current = nearest_centre(centres, features)
            means = (pts.groupBy(current.alias("cluster"))
                     .agg(*[F.avg(f).alias(f) for f in features]).collect())
            nxt = {r["cluster"]: [r[f] for f in features] for r in means}
            changed = pts.where(current != nearest_centre(nxt, features)).count()
            centres = nxt
            if changed == 0:
                log.info("k-means settled after %d Lloyd rounds", rounds)
                break
        return pts.select("id", nearest_centre(centres, features).cast("int").alias("cluster")).checkpoint()
    finally:
        pts.unpersist()


def cluster_sizes(assigned: DataFrame) -> DataFrame:
    return assigned.groupBy("cluster").agg(F.count("*").alias("size"))


def linked_roots(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``g, root`` for every node ``g``: the smallest node that ``links`` (``g, h``, listed both ways) reach.

    Each round a node, and its root with it, moves to the smallest root of a root among
    its neighbours, so a chain settles in a logarithmic number of rounds.
    """
    roots = nodes.select("g", F.col("g").alias("root")).checkpoint()
    while True:
        above = roots.select(F.col("g").alias("root"), F.col("root").alias("top"))
        tops = roots.join(above, "root").select("g", "root", "top")
        near = (links.join(tops.select(F.col("g").alias("h"), F.col("top").alias("near")), "h")
                .groupBy("g").agg(F.min("near").alias("near")))
        best = tops.join(near, "g", "left").select("g", "root", F.least("top", "near").alias("best"))
        moved = (best.select("g", "best").unionByName(best.select(F.col("root").alias("g"), "best"))
                 .groupBy("g").agg(F.min("best").alias("root")).checkpoint())
        if moved.join(roots, ["g", "root"], "left_anti").isEmpty():
            return moved
        roots = moved


def dbscan_segments(points: DataFrame, eps: float = 0.0005, min_points: int = 30,
                    features=PROFILE_FEATURES, grid_dims: int = 3) -> DataFrame:
    """``id``, ``cluster`` (smallest core id of its component, -1 for noise) and ``kind`` per point."""
    spark = points.sparkSession
    shared_dir(spark)
    features = list(features)
    cells = points.agg(*[F.approx_count_distinct(F.floor(F.col(f) / eps)).alias(f) for f in features]).first()
    grid = sorted(features, key=lambda f: -cells[f])[:grid_dims]
    groups = (points.groupBy(*features).agg(F.count("*").alias("w"), F.min("id").alias("gid"))
              .withColumn("g", F.monotonically_increasing_id())
              .withColumns({f"_c{i}": F.floor(F.col(f) / eps).cast("bigint") for i, f in enumerate(grid)})
              .checkpoint())
    offsets = F.array(*[F.array(*[F.lit(o) for o in combo])
                        for combo in itertools.product((-1, 0, 1), repeat=len(grid))])
    probe = (groups.select("g", *features, *[f"_c{i}" for i in range(len(grid))], F.explode(offsets).alias("_o"))
             .select("g", *[F.col(f).alias(f"_a_{f}") for f in features],
                     *[(F.col(f"_c{i}") + F.col("_o")[i]).alias(f"_c{i}") for i in range(len(grid))]))
    other = groups.select(F.col("g").alias("h"), F.col("w").alias("hw"), F.col("gid").alias("hid"),
                          *features, *[f"_c{i}" for i in range(len(grid))])
    dist2 = sum(((F.col(f"_a_{f}") - F.col(f)) ** 2 for f in features), F.lit(0.0))
    edges = (probe.join(other, [f"_c{i}" for i in range(len(grid))])
             .where((F.col("g") != F.col("h")) & (dist2 <= eps * eps))
             .select("g", "h", "hw").checkpoint())
    counts = (groups.select("g", "w", "gid")
              .join(edges.groupBy("g").agg(F.sum("hw").alias("nw")), "g", "left")
              .withColumn("core", (F.col("w") + F.coalesce(F.col("nw"), F.lit(0))) >= min_points)
              .select("g", "gid", "core").checkpoint())
    cores = counts.where("core").select("g", F.col("gid").alias("label"))
    core_edges = (edges.join(cores.select("g"), "g", "left_semi")
                  .join(cores.select(F.col("g").alias("h")), "h", "left_semi").select("g", "h").checkpoint())
    roots = linked_roots(cores, core_edges)
    lowest = roots.join(cores, "g").groupBy("root").agg(F.min("label").alias("label"))
    labels = roots.join(lowest, "root").select("g", "label")
    border = (edges.join(counts.where(~F.col("core")).select("g"), "g", "left_semi")
              .join(labels.withColumnRenamed("g", "h").withColumnRenamed("label", "hl"), "h")
              .groupBy("g").agg(F.min("hl").alias("blabel")))
    assigned = (counts.join(labels, "g", "left").join(border, "g", "left")
                .select("g", F.when(F.col("core"), F.col("label")).when(F.col("blabel").isNotNull(), F.col("blabel"))
                        .otherwise(F.lit(-1)).cast("bigint").alias("cluster"),
                        F.when(F.col("core"), "core").when(F.col("blabel").isNotNull(), "border")
                        .otherwise("noise").alias("kind")))
    keyed = groups.select("g", *features).join(assigned, "g")
    return points.join(keyed, features).select("id", "cluster", "kind")
