"""K-means settles at a Lloyd fixed point; DBSCAN equals an all-pairs brute force."""

from __future__ import annotations

import math
import random

from tidemark.operators import segments


def _brute_dbscan(points, eps, min_points):
    n = len(points)
    nb = [[j for j in range(n) if math.dist(points[i][1:], points[j][1:]) <= eps] for i in range(n)]
    core = [len(nb[i]) >= min_points for i in range(n)]
    label = {}
    for i in range(n):
        if core[i] and i not in label:
            comp, stack = [], [i]
            seen = {i}
            while stack:
                k = stack.pop()
                comp.append(k)
                for j in nb[k]:
                    if core[j] and j not in seen:
                        seen.add(j)
                        stack.append(j)
            lab = min(points[k][0] for k in comp)
            for k in comp:
                label[k] = lab
    out = {}
    for i in range(n):
        if core[i]:
            out[i] = (label[i], "core")
        else:
            near = [label[j] for j in nb[i] if core[j]]
            out[i] = (min(near), "border") if near else (-1, "noise")
    return out


def test_dbscan_matches_brute_force(spark):
    rnd = random.Random(7)
    pts = []
    for cx, cy in [(0, 0), (10, 10), (0, 10)]:
        for _ in range(12):
            pts.append((cx + rnd.randint(-2, 2), cy + rnd.randint(-2, 2)))
    pts += [(30, 30), (5, 5), (5, 5), (5, 5), (20, 0)]
    rows = [(i + 1, float(x), float(y)) for i, (x, y) in enumerate(pts)]
    df = spark.createDataFrame(rows, "id bigint, x double, y double")
    got = {r.id: (r.cluster, r.kind) for r in
           segments.dbscan_segments(df, eps=1.5, min_points=3, features=["x", "y"], grid_dims=2).collect()}
    want = {rows[i][0]: v for i, v in _brute_dbscan(rows, 1.5, 3).items()}
    assert got == want


def test_kmeans_is_a_lloyd_fixed_point(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.gauss(c, 1.0), rnd.gauss(-c, 2.0)) for i in range(300) for c in [rnd.choice([0, 10, 30])]]
    rows += [(1000, 5.0, 5.0), (1001, 5.0, 5.0)]
    df = spark.createDataFrame(rows, "id bigint, a double, b double")
    out = segments.kmeans_segments(df, k=4, seed=1, features=["a", "b"])
    assign = {r.id: r.cluster for r in out.collect()}
    assert assign[1000] == assign[1001]
    coords = {r[0]: r[1:] for r in rows}
    groups = {}
    for i, c in assign.items():
        groups.setdefault(c, []).append(coords[i])
    centres = {c: tuple(sum(v) / len(v) for v in zip(*ps)) for c, ps in groups.items()}
    for i, c in assign.items():
        own = math.dist(coords[i], centres[c])
        best = min(math.dist(coords[i], m) for m in centres.values())
        assert own <= best * (1 + 1e-9) + 1e-12
    assert set(assign.values()) <= set(range(4))


def test_profile_features_time_and_nulls(spark):
    df = spark.createDataFrame([(1, 5.0, 10.0, 4.0), (2, None, 3.0, None)], "uid bigint, t_start double, t_end double, gold double")
    full = df.select("uid", *[(df.gold if f == "gold" else df.t_start * 0).alias(f) for f in
                              segments.PROFILE_FEATURES if f != "time"], "t_start", "t_end")
    rows = {r.id: r for r in segments.profile_features(full).collect()}
    assert rows[1].time == 5.0 and rows[2].time is None
    complete = segments.complete_profiles(segments.profile_features(full)).collect()
    assert [r.id for r in complete] == [1]


def test_a_long_chain_of_core_points_is_one_cluster(spark):
    order = list(range(1, 1001))
    random.Random(5).shuffle(order)
    df = spark.createDataFrame([(i, 7.0, float(x)) for x, i in enumerate(order)] + [(5000, 7.0, 9999.0)], "id bigint, x double, y double")
    got = segments.dbscan_segments(df, eps=1.5, min_points=2, features=["x", "y"], grid_dims=1)
    assert {(r["cluster"], r["kind"]): r["count"] for r in got.groupBy("cluster", "kind").count().collect()} == \
        {(1, "core"): 1000, (-1, "noise"): 1}
