"""Lines and reruns that once broke jobs: very long tags, upserts that follow each other."""

from __future__ import annotations

from tidemark.functions.lines import strict_line
from tidemark.operators import history


def test_strict_tags_of_any_length(spark):
    cases = {"a_" * 10_000 + "a|1": True, "a_b|": True, "ab_cd_e|x": True, "ab|x": False, "_a_b|x": False, "a_b_|x": False,
             "a__b|x": False, "a_B|x": False, "a_b": False, "ab|c_d": False, "": False}
    rows = spark.createDataFrame([(k,) for k in cases], "value string")
    assert {r["value"]: r["ok"] for r in rows.select("value", strict_line(rows.value).alias("ok")).collect()} == cases


def test_later_upserts_bring_nothing_back(spark, scratch):
    def cells(day: str, value: str):
        return spark.createDataFrame([("k", "active_info", day, value)], "row_key string, family string, qualifier string, value string")

    store = f"{scratch}/store"
    first = cells("2026-03-01", "old").selectExpr("*", "timestamp'2026-03-01 00:00:00' as written_at")
    history.write_store(first, store)
    for day, value in (("2026-03-01", "v1"), ("2026-03-01", "v2"), ("2026-03-02", "w")):
        history.upsert(spark, store, cells(day, value))
    found = history.latest_cells(history.read_store(spark, store)).collect()
    assert {str(r["qualifier"]): r["value"] for r in found} == {"2026-03-01": "v2", "2026-03-02": "w"}
