"""First-seen flags on odd made-up hits, and reconciliation on planted differences."""

from __future__ import annotations

from tidemark.operators import reconcile, traffic


def _hit(p, o, uvid, ssid, ms, ip, fields=16):
    parts = ["/u", "page", "t", "UTF-8", "1x1", "24", "en", "0", "1", "", "0.5", "", "agent", uvid,
             f"{ssid}_0_{ms}", ip]
    return (p, o, "|".join(parts[:fields]))


def test_first_seen_flags(spark):
    # Made-up hits: same-millisecond pair, a repeat delivery, a truncated line and a broken session field.
    rows = [_hit(0, 1, "001", "s1", 1000, "a"), _hit(0, 2, "001", "s1", 1000, "a"), _hit(0, 2, "001", "s1", 1000, "a"),
            _hit(1, 1, "01", "s2", 500, "a"), _hit(0, 3, "001", "s1", 86400000 * 2, "b"),
            _hit(0, 4, "002", "s9", 10, "c", fields=10), (0, 5, "x|" * 14 + "bad_field|ip"), (0, 6, None)]
    df = spark.createDataFrame(rows, "kafka_partition int, kafka_offset bigint, value string")
    got = {(r.kafka_partition, r.kafka_offset): (r.pv, r.uv, r.vv, r.newip, r.newcust)
           for r in traffic.first_seen_flags(df).collect()}
    assert got == {(1, 1): (1, 1, 1, 1, 1), (0, 1): (1, 1, 1, 0, 1), (0, 2): (1, 0, 0, 0, 0),
                   (0, 3): (1, 1, 1, 1, 0)}


def test_keyed_diff_finds_planted_differences(spark):
    cols = "table_name string, pid bigint, event_time bigint, account_id bigint, amount bigint, detail string"
    primary = spark.createDataFrame([("t", 1, 10, 1, 5, None), ("t", 2, 10, 1, 5, "x"), ("t", 3, 10, 1, 5, "y"),
                                     ("t", 4, 10, 1, 5, "z"), ("u", 1, 10, 1, 5, "")], cols)
    replica = spark.createDataFrame([("t", 1, 10, 1, 5, None), ("t", 2, 10, 1, 6, "x"), ("t", 3, 10, 1, 5, "y"),
                                     ("t", 3, 10, 1, 5, "y"), ("t", 9, 10, 1, 5, "n"), ("u", 1, 10, 1, 5, "")], cols)
    got = {(r.table_name, r.pid): (r.status, r.replica_copies) for r in reconcile.keyed_diff(primary, replica).collect()}
    assert got == {("t", 2): ("changed", 1), ("t", 3): ("repeated", 2), ("t", 4): ("missing", 0),
                   ("t", 9): ("extra", 1)}
    counts = reconcile.reconcile_counts(primary, replica, "t", now=1810, lag=1800, width=0).first()
    assert (counts.lo, counts.hi, counts.primary_rows, counts.replica_rows, counts.diff) == (10, 10, 4, 5, -1)
    fresh = {r.table_name: r.lag_seconds for r in reconcile.freshness(primary, replica).collect()}
    assert fresh == {"t": 0, "u": 0}
    pairs = reconcile.reconcile_rows(primary, replica, "t", now=1810, lag=1800, width=0, n=3).collect()
    assert [(r.position, r.p_pid, r.r_pid) for r in pairs] == [(1, 1, 1), (2, 2, 2), (3, 3, 3)]
