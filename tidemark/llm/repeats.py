"""Removal of long byte strings that occur more than once, by a hash-compared suffix sort.

Sorting every suffix of a corpus is out of reach, and needless.  Each window of ``length``
bytes is represented by one anchor inside it, chosen by the window's bytes alone, so equal
windows have equal anchors at equal places.  Windows in a row that share an anchor form a
segment.  Segments that are equal as a whole repeat entirely; only those that share an
anchor and differ around it need their suffixes sorted.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import cmp_to_key
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from tidemark.llm.common import materialise, mix, powers, row_key

BASE = 0x2545F4914F6CDD1D
INVERSE = pow(BASE, -1, 2**64)
MASK = 2**64 - 1


class Prefixes:
    """Polynomial hashes of a byte string's prefixes, from which that of any part follows."""

    up = down = np.ones(1, np.uint64)

    def __init__(self, data: bytes) -> None:
        n = len(data) + 1
        if n > len(Prefixes.up):
            Prefixes.up, Prefixes.down = powers(2 * n, BASE), powers(2 * n, INVERSE)
        b = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)
        self.total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(b * Prefixes.up[:n - 1])])

    def part(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.total[end] - self.total[start]) * Prefixes.down[start]


def segments(data: bytes, length: int) -> np.ndarray | None:
    """Rows of (anchor hash, segment hash, first start, last start, anchor place) for a text's windows."""
    starts, gram = len(data) - length + 1, length // 2
    if starts < 1:
        return None
    hashes = Prefixes(data)
    at = np.arange(len(data) - gram + 1)
    grams = mix(hashes.part(at, at + gram))
    # the lowest hash in each window wins, the leftmost of equals
    low, width, reach = grams >> np.uint64(32) << np.uint64(32) | at.astype(np.uint64), length - gram + 1, 1
    while 2 * reach <= width:
        low, reach = np.minimum(low[:-reach], low[reach:]), 2 * reach
    low = np.minimum(low[:starts], low[width - reach:][:starts]) & np.uint64(0xFFFFFFFF)
    cut = np.flatnonzero(low[1:] != low[:-1]) + 1
    first, last = np.concatenate([[0], cut]), np.concatenate([cut, [starts]]) - 1
    anchor = low[first].astype(np.int64)
    shape = ((anchor - first) * 65_537 + last - first).astype(np.uint64)
    whole = mix(hashes.part(first, last + length) + mix(shape))
    return np.array([grams[anchor].view(np.int64), whole.view(np.int64), first, last, anchor])


class Context:
    """A segment's bytes and where its anchor stands in them.

    Groups have thousands of these at once, so the hashes are kept in eight bytes each.
    """

    def __init__(self, data: bytes, anchor: int) -> None:
        self.data, self.anchor, self.total = data, anchor, array("Q", Prefixes(data).total.tobytes())


def common(a: Context, b: Context, back: int, down: list[int]) -> int:
    """Length of the common prefix of two suffixes that start ``back`` bytes before the anchors.

    Binary search over hashes; the bytes found equal are compared, and an unlucky hash is
    answered by comparing bytes all the way.
    """
    i, j = a.anchor - back, b.anchor - back
    low, high = 0, min(len(a.data) - i, len(b.data) - j)
    x, y, p, q = a.total, b.total, down[i], down[j]
    while low < high:
        n = (low + high + 1) // 2
        if (x[i + n] - x[i]) * p & MASK == (y[j + n] - y[j]) * q & MASK:
            low = n
        else:
            high = n - 1
    if a.data[i:i + low] != b.data[j:j + low]:
        return next(n for n in range(low) if a.data[i + n] != b.data[j + n])
    return low


def reaches(group: list[Context], back: int, down: list[int]) -> array:
    """For each member, how far past its anchor another one agrees with it, from ``back`` before the anchor on.

    The suffixes are merge-sorted; the longest agreement of each is with a neighbour.
    """
    has = [i for i, c in enumerate(group) if c.anchor >= back]

    def compare(i: int, j: int) -> int:
        a, b, n = group[i], group[j], common(group[i], group[j], back, down)
        x, y = a.data[a.anchor - back + n:][:1], b.data[b.anchor - back + n:][:1]
        return (x > y) - (x < y)

    order = sorted(has, key=cmp_to_key(compare))
    out = array("i", [-1]) * len(group)
    for i, j in zip(order, order[1:]):
        n = common(group[i], group[j], back, down) - back
        out[i], out[j] = max(out[i], n), max(out[j], n)
    return out


def repeated_starts(group: list[Context], length: int) -> list[list[tuple[int, int]]]:
    """For each member of one anchor's group, ranges of window starts (last included) that recur in another.

    The farther left a window starts, the less far right it can agree, so ``reaches`` never
    rises with the distance to the anchor.  Between two distances with the same reach all is
    known; others are halved.
    """
    down, known = powers(max(len(c.data) for c in group) + 1, INVERSE).tolist(), {}

    def at(back: int) -> array:
        if back not in known:
            known[back] = reaches(group, back, down)
        return known[back]

    out = []
    for i, c in enumerate(group):
        found, todo = [], [(max(0, c.anchor - (len(c.data) - length)), c.anchor)]
        while todo:
            near, far = todo.pop()
            most, least = at(near)[i], at(far)[i]
            if most < length - far:
                continue
            if most == least or least >= length - near:
                found.append((c.anchor - far, c.anchor - max(near, length - least)))
            elif far - near > 1:
                middle = (near + far) // 2
                todo += [(near, middle), (middle + 1, far)]
            else:
                found += [(c.anchor - d, c.anchor - d) for d in (near, far) if at(d)[i] >= length - d]
        out.append(found)
    return out


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 400,
                   group_limit: int = 20_000) -> DataFrame:
    """The id, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the bytes that stay) of every row.

    A byte goes if a string of ``length`` bytes that covers it also starts anywhere else in the
    corpus, the same text included.  Strings never cross texts and are judged on the input; all
    their occurrences go.  Null texts count as empty; repeated rows repeat each other.

    Groups of more than ``group_limit`` differing segments with one anchor are not sorted in a
    task: their windows are hashed and counted instead, which pre-aggregates.
    """
    texts = docs.select(F.col(id_column), F.col(text_column).alias("text"), row_key(id_column, text_column).alias("row"))
    place = "row long, anchor long, whole long, first int, last int, at int"

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = [(row, segments(text.encode(), length)) for row, text in zip(b["row"], b["text"]) if text]
            found = [(row, s) for row, s in found if s is not None]
            if found:
                s = np.concatenate([s for _, s in found], axis=1)
                yield pd.DataFrame({"row": np.repeat([r for r, _ in found], [s.shape[1] for _, s in found]), "anchor": s[0],
                                    "whole": s[1], "first": s[2], "last": s[3], "at": s[4]})

    rows = materialise(texts.select("row", "text").mapInPandas(split, place), "segments")
    shared = rows.groupBy("anchor").count().where("count > 1").select("anchor")
    rows = materialise(rows.join(shared, "anchor"), "shared-segments")
    wholes = materialise(rows.groupBy("anchor", "whole").agg(F.count("*").alias("n"), F.min(F.struct("row", "first", "last", "at")).alias("s")), "wholes")
    full = rows.join(wholes.where("n > 1").select("anchor", "whole"), ["anchor", "whole"]) \
        .select("row", F.col("first").alias("start"), (F.col("last") + length).alias("end"))

    groups = wholes.groupBy("anchor").agg(F.count("*").alias("members"), F.min("n").alias("least")).where("members > 1 and least = 1")
    wanted = wholes.join(groups.select("anchor", "members"), "anchor").groupBy("s.row").agg(
        F.collect_list(F.struct("anchor", "members", "n", "s.first", "s.last", "s.at")).alias("wanted"))
    parts = "row long, anchor long, members long, n long, first int, at int, data binary"

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            pieces = ((row, anchor, members, n, first, at - first, data[first:last + length])
                      for row, text, *segs in b.itertuples(index=False) for data in [text.encode()]
                      for anchor, members, n, first, last, at in zip(*segs))
            # segments overlap and hold a text several times over, so few are kept at once
            for some in batched(pieces, 5_000):
                yield pd.DataFrame(some, columns=["row", "anchor", "members", "n", "first", "at", "data"])

    one_each = texts.select("row", "text").join(wanted, "row").dropDuplicates(["row"])
    fields = [F.col(f"wanted.{name}").alias(f"_{name}") for name in ("anchor", "members", "n", "first", "last", "at")]
    contexts = materialise(one_each.select("row", "text", *fields).mapInPandas(cut, parts), "contexts")

    def sort_suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for b in batches:
            rest = b if rest is None else pd.concat([rest, b])
            done = rest["anchor"] != rest["anchor"].iloc[-1]
            yield judged(rest[done])
            rest = rest[~done]
        if rest is not None:
            yield judged(rest)

    def judged(part: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, g in part.groupby("anchor", sort=False):
            ranges = repeated_starts([Context(d, a) for d, a in zip(g["data"], g["at"])], length)
            for row, first, n, own in zip(g["row"], g["first"], g["n"], ranges):
                out += [(row, first + a, first + z + length) for a, z in own if n == 1]
        return pd.DataFrame(out, columns=["row", "start", "end"])

    spans = "row long, start int, end int"
    sorted_ = contexts.where(F.col("members") <= group_limit).repartition("anchor").sortWithinPartitions("anchor") \
        .mapInPandas(sort_suffixes, spans)

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for row, first, n, data in zip(b["row"], b["first"], b["n"], b["data"]):
                at = np.arange(len(data) - length + 1)
                yield pd.DataFrame({"window": mix(Prefixes(data).part(at, at + length)).view(np.int64), "row": row, "start": first + at, "n": n})

    single = contexts.where(F.col("members") > group_limit).mapInPandas(windows, "window long, row long, start int, n long")
    again = single.groupBy("window").agg(F.sum("n").alias("all")).where("all > 1")
    counted = single.where("n = 1").join(again, "window").select("row", "start", (F.col("start") + length).alias("end"))
    gone = full.unionByName(sorted_).unionByName(counted).distinct().groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("gone"))

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def keep(texts: pd.Series, gone: pd.Series) -> pd.DataFrame:
        out = []
        for text, spans in zip(texts, gone):
            data, kept, end, runs = (text or "").encode(), [], 0, 0
            for s in sorted((s["start"], s["end"]) for s in spans) if spans is not None else ():
                if s[0] > end or not runs:
                    kept.append(data[end:s[0]])
                    runs += 1
                end = max(end, s[1])
            kept = b"".join([*kept, data[end:]])
            out.append((len(data), len(data) - len(kept), runs, kept))
        return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    return texts.join(gone, "row", "left").select(id_column, keep("text", "gone").alias("k")).select(id_column, "k.*")
