"""Line rules and decoding on generated text, and the text readers on small made-up files."""

from __future__ import annotations

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ingest_rules import url_decode
from tidemark.functions.timefmt import plain_decimal_text
from tidemark.functions.lines import decodable, has_pipe, loose_line, strict_line, url_decode as spark_decode
from tidemark.sources import formats

PIECES = st.lists(st.sampled_from(["%", "%2", "%41", "%e4%b8%ad", "%E4%B8", "%ff", "%c3%a9", "%ED%A0%80", "+", "a",
                                   "|", "'", "中", "%f0%9f%98%80", "%C0%80", "%F4%90%80%80"]), max_size=8)


@settings(max_examples=60, deadline=None)
@given(st.lists(PIECES.map("".join), min_size=1, max_size=30))
def test_decoding_agrees_with_reference(spark, texts):
    rows = spark.createDataFrame([(t,) for t in texts], "v string").select(
        "v", decodable(F.col("v")).alias("ok"), spark_decode(F.col("v")).alias("d")).collect()
    for r in rows:
        try:
            want = url_decode(r.v)
        except (ValueError, UnicodeDecodeError):
            want = None
        assert r.ok == (want is not None), r.v
        if want is not None:
            assert r.d == want


def test_line_rules(spark):
    cases = {"gold_flow|1": (True, True, True), "Gold_flow|1": (False, True, True), "pay_h5_flow|1": (False, True, True),
             "flow|1": (False, True, True), " gold_flow|1": (False, False, True), "gold_flow|1\r": (False, False, True),
             "no pipe": (False, False, False), "": (False, False, False), None: (False, False, False),
             "a_b|": (True, True, True), "a-b|x": (False, False, True)}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r.v: (r.s, r.l, r.p) for r in df.select("v", strict_line(F.col("v")).alias("s"),
                                                   loose_line(F.col("v")).alias("l"),
                                                   has_pipe(F.col("v")).alias("p")).collect()}
    assert got == cases


def test_skip_leading_lines_drops_two_lines_per_file(spark, scratch):
    # Made-up files: one where a data line looks like a header, one with a single line.
    files = {"a.txt": ["h1", "h2", "1,x", "h1", "2,y"], "b.txt": ["h1", "h2"], "c.txt": ["only"],
             "d.txt": ["h1", "h2"] + [f"{i},z" for i in range(3, 50)]}
    for name, lines in files.items():
        with open(os.path.join(scratch, name), "w") as fh:
            fh.write("\n".join(lines) + "\n")
    got = sorted(r.value for r in formats.skip_leading_lines(spark, scratch, 2).collect())
    want = sorted(x for lines in files.values() for x in lines[2:])
    assert got == want


def test_delimited_whitespace_libsvm_and_dump(spark, scratch):
    with open(f"{scratch}/t.tsv", "w") as fh:
        fh.write("1\t2.5\t\n2\t\t\"q\"\n")
    rows = formats.delimited_scan(spark, f"{scratch}/t.tsv", "a bigint, b double, c string", "\t").collect()
    assert [tuple(r) for r in rows] == [(1, 2.5, None), (2, None, '"q"')]
    with open(f"{scratch}/w.txt", "w") as fh:
        fh.write(" 1 \t 1.5  .\n 2 x\n")
    rows = formats.whitespace_scan(spark, f"{scratch}/w.txt", ["a", "b", "c"]).collect()
    assert [tuple(r) for r in rows] == [(1.0, 1.5, None), (2.0, None, None)]
    with open(f"{scratch}/s.libsvm", "w") as fh:
        fh.write("3 1:2 3:0.5\n0\n")
    rows = formats.libsvm_scan(spark, f"{scratch}/s.libsvm", 3).collect()
    assert [(r.label, list(r.features)) for r in rows] == [(3.0, [2.0, 0.0, 0.5]), (0.0, [0.0, 0.0, 0.0])]
    with open(f"{scratch}/d.txt", "w") as fh:
        fh.write("1772294400000,1,2,3 \t1772380799000,4,5,6\n\n  1772380800000,7,8,9")
    rows = formats.export_dump_by_day(spark, f"{scratch}/d.txt").collect()
    assert sorted((str(r.day), r.middle) for r in rows) == [("2026-03-01", "1,2"), ("2026-03-01", "4,5"),
                                                          ("2026-03-02", "7,8")]


def test_raw_text_folders(spark, scratch):
    from tidemark.sources.raw_logs import read_raw_folder, read_raw_lake
    for day, text in {"2026-03-30": "a_b|1\nx\n", "2026-03-31": "c_d|2\r\ne_f|3\n"}.items():
        os.makedirs(f"{scratch}/t1_tslog/reportTime={day}")
        with open(f"{scratch}/t1_tslog/reportTime={day}/t1-gs1.log", "w", newline="") as fh:
            fh.write(text)
    got = sorted((r.source_file, r.value) for r in read_raw_folder(spark, scratch, "t1").collect())
    assert got == [("t1-gs1.log", "c_d|2"), ("t1-gs1.log", "e_f|3")]
    days = sorted((str(r.report_day), r.value) for r in read_raw_lake(spark, scratch, "t1").collect())
    assert days[0] == ("2026-03-30", "a_b|1") and len(days) == 4


def test_large_doubles_have_no_exponent(spark):
    rows = spark.createDataFrame([(1e21,), (-2.5e20,), (1.5e8,), (0.5,)], "x double")
    assert [r[0] for r in rows.select(plain_decimal_text(rows.x)).collect()] == \
        ["1000000000000000000000.0", "-250000000000000000000.0", "150000000.0", "0.5"]
