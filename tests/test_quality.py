"""Quality bars of the model and approximate jobs, checked on the given tables."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tidemark.operators import churn, classify, segments, telemetry, traffic
from tidemark.plans import logs
from tidemark.sources.tables import load


def test_churn_model_weighted_auc(spark, medium):
    train = churn.training_set(load(spark, medium, "active_player"), load(spark, medium, "login_flow"))
    model = churn.fit_churn_model(train)
    scored = churn.score(model, train).withColumn("w", F.col("nums").cast("double")) \
        .withColumn("la", F.col("la").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="la", weightCol="w",
                                        metricName="areaUnderROC").evaluate(scored)
    assert auc >= 0.65 and model.coefficients[0] < 0


def test_binary_elastic_net_beats_the_majority_share(spark, medium):
    train = churn.training_set(load(spark, medium, "active_player"), load(spark, medium, "login_flow"))
    rows = classify.binary_elastic_net(train).collect()
    share = max(Counter(r.la for r in rows).values()) / len(rows)
    accuracy = sum(r.predicted_la == r.la for r in rows) / len(rows)
    assert accuracy >= share - 1e-12
    freq = Counter(r.la for r in rows)
    top = sorted(freq, key=lambda v: (-freq[v], str(v)))[0]
    assert all((r.label_index == 0.0) == (r.la == top) for r in rows)


def test_multinomial_objective_bounds(spark, medium):
    points = segments.complete_profiles(segments.profile_features(load(spark, medium, "player_profile")))
    summary = classify.multinomial_summary(points).collect()
    history = summary[0].objective_history
    counts = Counter(r.vip for r in points.select("vip").collect())
    n = sum(counts.values())
    entropy = -sum(c / n * math.log(c / n) for c in counts.values())
    assert history[-1] <= history[0] + 1e-12 and history[-1] <= entropy + 1e-9
    assert {r["class"] for r in summary} == set(counts)


def test_approx_delay_quantiles_within_rank_error(spark, medium):
    loaded = telemetry.with_delay(logs._loaded(spark, medium))
    delays = defaultdict(list)
    for r in loaded.select("tenant", "delay").collect():
        delays[r.tenant].append(r.delay)
    for r in telemetry.approx_delay_quantiles(logs._loaded(spark, medium)).collect():
        values = sorted(delays[r.tenant])
        n = len(values)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= 0.01 * n


def test_approx_visitors_within_five_percent(spark, medium):
    hits = load(spark, medium, "web_hits")
    exact = {r.day: r for r in traffic.usable_hits(hits).groupBy("day").agg(
        F.count("*").alias("hits"), F.count_distinct("uvid").alias("visitors"),
        F.count_distinct("cip").alias("addresses")).collect()}
    for r in traffic.approx_daily_visitors(hits).collect():
        e = exact[r.day]
        assert r.hits == e.hits
        assert abs(r.visitors - e.visitors) <= 0.05 * e.visitors
        assert abs(r.addresses - e.addresses) <= 0.05 * e.addresses


def _profile_points(spark, root):
    pts = segments.complete_profiles(segments.profile_features(load(spark, root, "player_profile")))
    rows = pts.collect()
    return pts, rows


def test_kmeans_quality_on_profiles(spark, medium):
    import numpy as np
    pts, rows = _profile_points(spark, medium)
    out = segments.kmeans_segments(pts, 35, 1).collect()
    assert len(out) == len(rows)
    by_id = defaultdict(list)
    for r in rows:
        by_id[r.id].append([r[f] for f in segments.PROFILE_FEATURES])
    # Points of one id can repeat; assign by matching the output order of ids to their coordinates.
    coords = {r.id: np.array([r[f] for f in segments.PROFILE_FEATURES]) for r in rows}
    assert all(len({tuple(c) for c in v}) == 1 for v in by_id.values())
    labels = np.array([r.cluster for r in out])
    x = np.array([coords[r.id] for r in out])
    centres = {c: x[labels == c].mean(axis=0) for c in set(labels)}
    keys = sorted(centres)
    dist = np.array([[np.sum((p - centres[c]) ** 2) for c in keys] for p in x])
    own = dist[np.arange(len(x)), [keys.index(c) for c in labels]]
    assert np.all(own <= dist.min(axis=1) * (1 + 1e-9) + 1e-9)
    assert labels.min() >= 0 and labels.max() < 35
    assert own.sum() <= np.sum((x - x.mean(axis=0)) ** 2)


def test_dbscan_on_profiles_matches_brute_force(spark, small):
    import numpy as np
    pts, rows = _profile_points(spark, small)
    got = Counter((r.id, r.cluster, r.kind) for r in segments.dbscan_segments(pts).collect())
    x = np.array([[r[f] for f in segments.PROFILE_FEATURES] for r in rows])
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    nb = d <= 0.0005
    core = nb.sum(axis=1) >= 30
    assert not core.any()
    assert got == Counter((r.id, -1, "noise") for r in rows)
