"""The Spark parser against a brute-force Python statement of the ingest rules, on whole tables."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

from ingest_rules import audit, catalog_of, event_time, fits, judge, url_decode
from tidemark.operators import ingest
from tidemark.operators.catalog import tenant_catalog
from tidemark.plans import logs, streams


def _tables(root):
    lines = pq.read_table(f"{root}/tslog_lines.parquet").to_pylist()
    catalog = catalog_of(pq.read_table(f"{root}/schema_columns.parquet").to_pylist())
    return lines, catalog


@pytest.mark.parametrize("folder", ["small", "medium", "odd"])
def test_loaded_rows_match_brute_force(spark, request, folder):
    root = request.getfixturevalue(folder)
    lines, catalog = _tables(root)
    want = Counter()
    for r in lines:
        reason, cols, values, raw = judge(r["tenant"], r["value"], catalog)
        if reason is None:
            fields = tuple(sorted(zip([c for c, _ in cols], values)))
            want[(r["tenant"], r["value"].split("|", 1)[0], r["kafka_partition"],
                  r["kafka_offset"], event_time(cols, values), fields)] += 1
    got = Counter((x.tenant, x.table_name, x.kafka_partition, x.kafka_offset, x.event_time,
                   tuple(sorted(x.fields.items()))) for x in streams.stream_ingest(spark, root).collect())
    assert got == want


@pytest.mark.parametrize("folder", ["small", "medium", "odd"])
def test_audit_matches_brute_force(spark, request, folder):
    root = request.getfixturevalue(folder)
    lines, catalog = _tables(root)
    want = Counter()
    for r in lines:
        reason = audit(r["tenant"], r["value"], catalog)
        if reason:
            want[(r["tenant"], r["kafka_partition"], r["kafka_offset"], reason, r["value"])] += 1
    got = Counter(tuple(x) for x in logs.ingest_audit(spark, root).collect())
    assert got == want


def test_bind_fields_ordinals_run_without_gaps(spark, small):
    rows = logs.bind_fields(spark, small).collect()
    per_line = {}
    for r in rows:
        per_line.setdefault((r.tenant, r.kafka_partition, r.kafka_offset), []).append(r.ordinal)
    for ords in per_line.values():
        distinct = sorted(set(ords))
        assert distinct == list(range(1, len(distinct) + 1))


def test_batch_replay_totals_equal_streaming_rows(spark, small):
    replay = Counter()
    for r in logs.batch_replay_load(spark, small).collect():
        replay[(r.tenant, r.table_name)] += r.loaded
    stream = Counter((r.tenant, r.table_name) for r in streams.stream_ingest(spark, small).collect())
    assert replay == stream


def test_odd_lines(spark):
    # Made-up catalog and lines exercising every rejection and flag.
    cat_rows = [("t1", "coin_flow", "pid", 1, "bigint"), ("t1", "coin_flow", "event_time", 2, "bigint"),
                ("t1", "coin_flow", "account_id", 3, "bigint"), ("t1", "coin_flow", "note", 4, "varchar"),
                ("t1", "coin_flow", "day", 5, "date")]
    catalog = tenant_catalog(spark.createDataFrame(
        [(*r, None, None) for r in cat_rows],
        "table_schema string, table_name string, column_name string, ordinal_position int, data_type string, "
        "column_default string, table_created timestamp"))
    values = ["coin_flow|1|2|a+b%7C%E4%B8%AD|2026-03-01", "coin_flow|1|2|100%", "coin_flow|1|2|%E4%B8",
              "coin_flow|1|x|ok", "coin_flow|1|2|it's", "coin_flow|||", "coin_flow", "Coin_flow|1",
              "coin_flow|1|2\r", None, "", "other_flow|1", "coin_flow|1||note|2026-02-30|extra|",
              "coin_flow|1|2|a|2026-03-01||"]
    lines = spark.createDataFrame([("t1", 0, i, v) for i, v in enumerate(values)],
                                  "tenant string, kafka_partition int, kafka_offset bigint, value string")
    reasons = {r.kafka_offset: r.reason for r in ingest.ingest_audit(lines, catalog).collect()}
    assert reasons == {1: "decode_error", 2: "decode_error", 3: "bad_value", 4: "quote", 5: "empty_payload",
                       6: "malformed", 7: "malformed", 8: "malformed", 9: "malformed", 10: "malformed",
                       11: "unknown_table", 12: "bad_value"}
    loaded = {r.kafka_offset: r for r in ingest.loaded_rows(lines, catalog).collect()}
    assert loaded[0].fields == {"event_time": "1", "account_id": "2", "note": "a b|中", "day": "2026-03-01"}
    assert loaded[1].fields["note"] == "100%"
    assert loaded[12].fields == {"event_time": "1", "account_id": "", "note": "note", "day": "2026-02-30"}
    assert loaded[13].fields == {"event_time": "1", "account_id": "2", "note": "a", "day": "2026-03-01"}
    assert set(loaded) == {0, 1, 2, 3, 4, 12, 13}


def test_url_decode_reference():
    assert url_decode("a+b%7C%E4%B8%AD%27") == "a b|中'"
    for bad in ["100%", "%E4%B8", "%zz", "%+1", "%ED%A0%80"]:
        with pytest.raises((ValueError, UnicodeDecodeError)):
            url_decode(bad)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_typed_value_quality_matches_brute_force(spark, request, folder):
    root = request.getfixturevalue(folder)
    lines, catalog = _tables(root)
    want = Counter()
    for r in lines:
        reason, cols, values, raw = judge(r["tenant"], r["value"], catalog)
        if reason is None:
            tag = r["value"].split("|", 1)[0]
            for (c, t), v in zip(cols, values):
                key = (r["tenant"], tag, c, t)
                want[key + ("values",)] += v != ""
                want[key + ("stored",)] += v != "" and fits(v, t) and t != "datetime"
                want[key + ("empty",)] += v == ""
    got = Counter()
    for x in logs.typed_value_quality(spark, root).collect():
        key = (x.tenant, x.table_name, x.column_name, x.data_type)
        got[key + ("values",)] += x.values
        got[key + ("stored",)] += x.stored
        got[key + ("empty",)] += x.empty
        assert x.rejected == x.values - x.stored
    assert +got == +want


def _loaded_python(root):
    import datetime as dt
    lines, catalog = _tables(root)
    for r in lines:
        reason, cols, values, raw = judge(r["tenant"], r["value"], catalog)
        if reason is None:
            ts = r["kafka_ts"]
            secs = (ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(seconds=1)
            yield r, r["value"].split("|", 1)[0], event_time(cols, values), secs


def test_late_line_report_matches_brute_force(spark, medium):
    want = {}
    for r, table, et, secs in _loaded_python(medium):
        if et is None:
            continue
        d = secs - et
        k = (r["tenant"], table, r["report_day"])
        lines, late, very, neg, mx = want.get(k, (0, 0, 0, 0, None))
        want[k] = (lines + 1, late + (d > 300), very + (d > 86400), neg + (d < 0), d if mx is None else max(mx, d))
    got = {(x.tenant, x.table_name, x.report_day): (x.lines, x.late, x.very_late, x.negative, x.max_delay)
           for x in logs.late_line_report(spark, medium).collect()}
    assert got == want


def test_stream_table_counts_match_brute_force(spark, small):
    import datetime as dt
    want = Counter()
    for r, table, et, _ in _loaded_python(small):
        day = None if et is None else dt.date(1970, 1, 1) + dt.timedelta(days=(et + 28800) // 86400)
        want[(r["tenant"], table, day)] += 1
    got = {(x.tenant, x.table_name, x.event_day): x.rows for x in streams.stream_table_counts(spark, small).collect()}
    assert got == dict(want)
