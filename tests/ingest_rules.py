"""A plain-Python statement of the ingest rules, used as a brute-force check of the Spark parser."""

from __future__ import annotations

import datetime as dt
import math
import re

STRICT = re.compile(r"([a-z]+_)+[a-z]+\|")
INT = re.compile(r"[+-]?[0-9]+")
DOUBLE = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
HEX = set("0123456789abcdefABCDEF")
RANGES = {"int": (-2**31, 2**31 - 1), "bigint": (-2**63, 2**63 - 1)}


def url_decode(s: str) -> str:
    """Percent-decoding as UTF-8 with '+' as a space; raises on a bad escape or invalid UTF-8."""
    out, i, n = [], 0, len(s)
    while i < n:
        c = s[i]
        if c == "+":
            out.append(" ")
            i += 1
        elif c == "%":
            buf = bytearray()
            while i < n and s[i] == "%":
                h = s[i + 1:i + 3]
                if len(h) < 2 or not set(h) <= HEX:
                    raise ValueError(s)
                buf.append(int(h, 16))
                i += 3
            out.append(buf.decode("utf-8"))
        else:
            out.append(c)
            i += 1
    return "".join(out)


def fits(x: str, t: str) -> bool:
    if x == "":
        return True
    if t in RANGES:
        lo, hi = RANGES[t]
        return bool(INT.fullmatch(x)) and lo <= int(x) <= hi
    if t == "double":
        return bool(DOUBLE.fullmatch(x)) and math.isfinite(float(x))
    if t == "date":
        if not DATE.fullmatch(x):
            return False
        try:
            dt.date(int(x[:4]), int(x[5:7]), int(x[8:]))
            return True
        except ValueError:
            return False
    return True


def judge(tenant, value, catalog):
    """(reason, columns, values, raw) for one line; catalog maps (tenant, table) to [(column, type)]."""
    if value is None or "\r" in value or "\n" in value or not STRICT.match(value):
        return "malformed", None, None, None
    tag = value.split("|", 1)[0]
    cols = catalog.get((tenant, tag))
    if cols is None:
        return "unknown_table", None, None, None
    parts = re.sub(r"\|+\Z", "", value).split("|")[1:]
    if not parts:
        return "empty_payload", None, None, None
    k = min(len(parts), len(cols))
    kept = parts[:k]
    try:
        values, raw = [url_decode(x) for x in kept], False
    except (ValueError, UnicodeDecodeError):
        values, raw = kept, True
    return None, cols[:k], values, raw


def audit(tenant, value, catalog):
    reason, cols, values, raw = judge(tenant, value, catalog)
    if reason:
        return reason
    if raw:
        return "decode_error"
    if any(not fits(v, t) for (c, t), v in zip(cols, values)):
        return "bad_value"
    if "'" in value:
        return "quote"
    return None


def catalog_of(rows) -> dict:
    cols = {}
    for r in rows:
        cols.setdefault((r["table_schema"], r["table_name"]), []).append(
            (r["ordinal_position"], r["column_name"], r["data_type"].lower()))
    return {k: [(n, t) for _, n, t in sorted(v) if n != "pid"] for k, v in cols.items()}


def event_time(cols, values):
    m = dict(zip([c for c, _ in cols], values))
    et = m.get("event_time")
    if et is not None and INT.fullmatch(et) and RANGES["bigint"][0] <= int(et) <= RANGES["bigint"][1]:
        return int(et)
    return None
