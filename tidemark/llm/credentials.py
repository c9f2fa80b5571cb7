"""Credentials in text: known forms, and strings that pass tests of randomness."""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from tidemark.llm.common import materialise

ASSIGN = re.compile(
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}")

KINDS = ["assign", "access", "hex", "random"]
HEX_DIGITS = "0123456789abcdef"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
ENCODINGS = [HEX_DIGITS, BASE32, BASE64]
BINS = 20


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every known form, leftmost and not overlapping within a kind."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    return sorted(found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)])


def encoding_of(token: str) -> tuple[int, np.ndarray]:
    """The narrowest encoding that can have made a token, and the token's symbols as numbers."""
    for k, (alphabet, own) in enumerate(((HEX_DIGITS, token.lower()), (BASE32, token), (BASE64, token.translate({45: 43, 95: 47})))):
        codes = np.array([alphabet.find(c) for c in own])
        if codes.min() >= 0:
            return k, codes
    raise ValueError("candidates hold symbols of base 64 only")


def randomness(token: str) -> tuple[int, float]:
    """Encoding and p-value of a token under "its symbols are drawn evenly and independently".

    Three tests, corrected for their number: chi-squared of the alphabet's use (one-sided),
    runs above and below the middle, and serial correlation (both two-sided).
    """
    kind, x = encoding_of(token)
    n, k = len(x), len(ENCODINGS[kind])
    chi = (np.bincount(x, minlength=k) ** 2).sum() * k / n - n
    tail = [0.5 * math.erfc((chi - (k - 1)) / math.sqrt(2 * (k - 1) * (1 - 1 / n)) / math.sqrt(2))]
    upper = x >= k // 2
    a, b = int(upper.sum()), int(n - upper.sum())
    mean = 2 * a * b / n + 1
    spread = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 0))
    runs = 1 + int((upper[1:] != upper[:-1]).sum())
    tail.append(math.erfc(abs(runs - mean) / spread / math.sqrt(2)) if spread else 2 * 0.5**n)
    d = x - x.mean()
    r = (d[1:] * d[:-1]).sum() / ((d * d).sum() or 1)
    tail.append(math.erfc(abs(r * n + 1) / math.sqrt(n) / math.sqrt(2)) if d.any() else 0.0)
    return kind, 1 - (1 - min(1.0, *tail)) ** 3


def scan(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int, int]]]:
    """Known spans, and (start, end, band, bin) of further candidates: band by encoding and length."""
    base, more = known_spans(text), []
    for m in CANDIDATE.finditer(text):
        if not any(s < m.end() and m.start() < e for s, _, e in base):
            kind, p = randomness(m[0])
            band = kind * 100 + int(2 * math.log2(len(m[0]) / 20))
            more.append((m.start(), m.end(), band, min(BINS - 1, int(p * BINS))))
    return base, more


def discovery_cuts(counts: dict[tuple[int, int], int], rate: float) -> dict[int, int]:
    """For each band the first p-value bin from which candidates count as random.

    p-values of random strings are even over 0 to 1 and those of words lie near 0, so the
    upper half tells how many random ones there are.  What a cut lets through beyond these
    is false; a cut may let through ``rate`` of false ones.  Short strings, which the tests
    tell apart badly, so get a stricter cut than long ones.
    """
    cuts = {}
    for band in {b for b, _ in counts}:
        n = [counts.get((band, i), 0) for i in range(BINS)]
        each = sum(n[BINS // 2:]) / (BINS - BINS // 2)
        false = [sum(n[i:]) - each * (BINS - i) for i in range(BINS)]
        cuts[band] = next((i for i in range(BINS) if false[i] <= rate * sum(n[i:])), BINS)
    return cuts


def find_secrets(docs: DataFrame, text_column: str = "text", rate: float = 0.05) -> DataFrame:
    """``docs`` without its text, with ``base`` and ``spans``: arrays of (start, kind, end).

    ``base`` has the known forms of `known_spans`; ``spans`` adds strings of 20 or more symbols
    that look random, at a false-discovery rate of ``rate`` in each band of encoding and length.
    Offsets count code points, ends are exclusive and kinds index `KINDS`.  Whole texts are
    read; null and empty texts have no spans; each input row gives one row.  Input columns
    named ``base``, ``more`` or ``spans`` are replaced.
    """
    docs = docs.drop("base", "more", "spans")

    @F.pandas_udf("base array<struct<start:int,kind:int,end:int>>, "
                  "more array<struct<start:int,end:int,band:int,bin:int>>")
    def look(texts: pd.Series) -> pd.DataFrame:
        found = [scan(t) if t else ([], []) for t in texts]
        return pd.DataFrame({
            "base": [[dict(zip(("start", "kind", "end"), s)) for s in b] for b, _ in found],
            "more": [[dict(zip(("start", "end", "band", "bin"), s)) for s in m] for _, m in found]})

    others = [c for c in docs.columns if c != text_column]
    found = materialise(docs.withColumn("found", look(text_column)).select(*others, "found.base", "found.more"), "secrets")
    bins = found.select(F.explode("more").alias("m")).groupBy("m.band", "m.bin").count().collect()
    cuts = discovery_cuts({(r["band"], r["bin"]): r["count"] for r in bins}, rate)
    cut = F.create_map(*[F.lit(x) for pair in (cuts or {-1: BINS}).items() for x in pair])
    extra = F.transform(F.filter("more", lambda m: m["bin"] >= cut[m["band"]]),
                        lambda m: F.struct(m["start"].alias("start"), F.lit(3).alias("kind"), m["end"].alias("end")))
    return found.select(*others, "base", F.array_sort(F.concat("base", extra)).alias("spans"))

