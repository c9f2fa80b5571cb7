"""Packing documents into training sequences of fixed length.

The lengths' histogram is all that the plan needs, so the plan's cost doesn't grow with
the data.  A configuration is a set of lengths that fills a sequence.  Which ones to use,
and how often, is a linear program; prices of lengths are raised for those that lag behind
(multiplicative weights), and a knapsack program finds the dearest configurations.
"""

from __future__ import annotations

import base64
import os
import re
from collections import Counter
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window, functions as F
from tokenizers import Tokenizer

from tidemark.llm.common import materialise

#: How the byte-level vocabulary splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
#: Runs of white space that tiktoken's pattern matcher has no room for; tokenizers splits them alike.
LONG_BLANKS = re.compile(r"\s{50000}")
CUTS = "array<struct<piece:int,start:long,length:long,ids:binary>>"


@cache
def encoder(ranks_file: str) -> tiktoken.Encoding:
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


@cache
def patient_encoder(vocabulary_file: str) -> Tokenizer:
    return Tokenizer.from_file(vocabulary_file)


def encode(text: str, ranks_file: str) -> list[int]:
    """The ids of a text; special tokens written out in it have ids of their own."""
    if len(text) > 50_000 and LONG_BLANKS.search(text):
        return patient_encoder(ranks_file.removesuffix(".tiktoken") + ".json").encode(text, add_special_tokens=False).ids
    return encoder(ranks_file).encode(text, allowed_special="all")


def tokenise(docs: DataFrame, ranks_file: str | None = None, capacity: int = 2048, end_id: int = 0,
             text_column: str = "text") -> DataFrame:
    """A row for each piece of each document: ``piece``, ``start``, ``length``, ``ids`` (little-endian 32-bit).

    A document's ids end with ``end_id``, so a null or empty text is one piece of one id.
    Only documents of more than ``capacity`` ids are cut; the first piece takes what is left
    over and all others are full.  ``ranks_file`` is a byte-level BPE vocabulary; by default
    ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.  Texts with very long white
    space are read by the ``.json`` file of that name beside it.  The text itself is dropped; input columns with the names of the new ones are replaced.
    """
    docs = docs.drop("piece", "start", "length", "ids")

    @F.pandas_udf(CUTS)
    def cut(texts: pd.Series) -> pd.Series:
        ranks = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        out = []
        for text in texts:
            ids = np.array([*encode(text or "", ranks), end_id], "<u4")
            first = len(ids) % capacity or capacity
            at = [0, *range(first, len(ids) + 1, capacity)]
            out.append([{"piece": k, "start": a, "length": b - a, "ids": ids[a:b].tobytes()}
                        for k, (a, b) in enumerate(zip(at, at[1:]))])
        return pd.Series(out)

    rest = [c for c in docs.columns if c != text_column]
    return docs.select(F.struct(*rest).alias("row"), F.explode(cut(text_column)).alias("cut")).select("row.*", "cut.*")


def knapsack(values: np.ndarray, capacity: int) -> np.ndarray:
    """For each size up to ``capacity``, the length to take first when filling it exactly at the highest value.

    ``values[n]`` is that of one item of length n (0: not to be had); 0 marks sizes that nothing fills.
    """
    lengths = np.flatnonzero(values > 0)
    worth, best, take = values[lengths], np.full(capacity + 1, -np.inf), np.zeros(capacity + 1, np.int64)
    best[0] = 0
    for size in range(lengths[0] if len(lengths) else capacity + 1, capacity + 1):
        fit = np.searchsorted(lengths, size, side="right")
        total = best[size - lengths[:fit]] + worth[:fit]
        k = int(total.argmax())
        if total[k] > -np.inf:
            best[size], take[size] = total[k], lengths[k]
    return take


def fill(take: np.ndarray, reach: np.ndarray, first: int, room: int, slack: int) -> Counter | None:
    """The dearest configuration that starts with ``first`` and leaves as little of ``room`` as can be, if that is at most ``slack``."""
    out, size = Counter([first]), reach[room]  # the largest size up to ``room`` that can be filled
    if room - size > slack:
        return None
    while size:
        out[int(take[size])] += 1
        size -= int(take[size])
    return out


def plan_sequences(counts: dict[int, int], capacity: int, rate: float = 1.0, share: float = 0.5) -> list[tuple[Counter, int]]:
    """Configurations with how many sequences use each; together they hold every item once.

    Each round prices the lengths, solves the knapsack and takes, for each length, its dearest
    configuration for up to ``share`` of what is left, in whole sequences.  At first only full
    configurations count; when there are none left, the room that they may leave doubles.  The few
    items for which no priced configuration is at hand are filled in largest first.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    demand, used = np.maximum(left, 1), []

    def use(config: Counter, times: int) -> None:
        used.append((config, times))
        for length, n in config.items():
            left[length] -= n * times

    if left[capacity]:
        use(Counter([capacity]), int(left[capacity]))
    size, slack = np.arange(capacity + 1) / capacity, 0
    while slack <= capacity:
        price = np.where(left > 0, size**1.25 * np.exp(rate * left / demand), 0)
        take, found = knapsack(price, capacity), False
        reach = np.maximum.accumulate(np.where(take > 0, np.arange(capacity + 1), 0))
        for length in np.flatnonzero(left)[::-1]:
            config = fill(take, reach, int(length), capacity - int(length), slack) if left[length] else None
            times = min(left[k] // n for k, n in config.items()) if config else 0
            if times:
                use(config, max(1, int(times * share)))
                found = True
        if not found:
            slack = 2 * slack or 1
    while left.any():
        config, room = Counter(), capacity
        while len(fit := np.flatnonzero(left[:room + 1] > [config[k] for k in range(room + 1)])):
            config[int(fit[-1])] += 1
            room -= int(fit[-1])
        use(config, int(min(left[k] // n for k, n in config.items())))
    return used


def pack(pieces: DataFrame, order: list[str], capacity: int = 2048, group_rows: int = 500_000) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each stands, without gaps, in a sequence.

    ``pieces`` has a ``length`` from 1 to ``capacity`` and should be stored, since it is read
    twice; ``order`` lists columns that tell its rows apart.  Items of one length are numbered
    in groups of about ``group_rows``, so a length that a third of all rows share stays split.
    An empty table gives an empty result.
    """
    groups = {r["length"]: -(-r["count"] // group_rows) for r in pieces.groupBy("length").count().collect()}
    if not groups:
        return pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    large = F.create_map(*[F.lit(x) for pair in groups.items() if pair[1] > 1 for x in pair] or [F.lit(0), F.lit(1)])
    grouped = pieces.withColumn("group", F.pmod(F.xxhash64(*order), F.coalesce(large[F.col("length").cast("int")], F.lit(1))))
    sizes = pd.DataFrame([tuple(r) for r in grouped.groupBy("length", "group").count().collect()],
                         columns=["length", "group", "n"]).sort_values(["length", "group"])
    sizes["before"] = sizes.groupby("length")["n"].cumsum() - sizes["n"]
    before = {(a, b): c for a, b, c in zip(sizes["length"], sizes["group"], sizes["before"])}

    rows, taken, sequence = [], Counter(), 0
    for config, times in plan_sequences(sizes.groupby("length")["n"].sum().to_dict(), capacity):
        at = 0
        for length, n in config.items():
            rows.append((length, taken[length], n, sequence, at))
            taken[length] += n * times
            at += n * length
        sequence += times
    layout = {k: g.to_numpy().T for k, g in pd.DataFrame(rows, columns=["length", "item", "each", "sequence", "at"]).groupby("length")}

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, group: pd.Series, number: pd.Series) -> pd.DataFrame:
        out = np.zeros((2, len(length)), np.int64)
        item = number.to_numpy() + np.array([before[x] for x in zip(length, group)], np.int64)
        for k in length.unique():
            own = np.flatnonzero(length.to_numpy() == k)
            _, first, each, sequence, at = layout[k]
            use = np.searchsorted(first, item[own], side="right") - 1
            nth = item[own] - first[use]
            out[0, own] = sequence[use] + nth // each[use]
            out[1, own] = at[use] + nth % each[use] * k
        return pd.DataFrame({"sequence_id": out[0], "offset": out[1]})

    number = F.row_number().over(Window.partitionBy("length", "group").orderBy(*order)) - 1
    numbered = grouped.withColumn("number", number)
    return numbered.withColumn("place", place("length", "group", "number")).select(*pieces.columns, "place.*")


def pack_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", ranks_file: str | None = None,
                   capacity: int = 2048) -> DataFrame:
    """Where each piece of each document goes, with the checksum of its ids instead of the ids."""
    pieces = tokenise(docs.select(id_column, text_column), ranks_file, capacity, text_column=text_column)
    stored = materialise(pieces.select(id_column, "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pieces")
    return pack(stored, [id_column, "piece", "ids_crc32"], capacity)
