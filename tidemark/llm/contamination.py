"""Benchmark passages in training documents, also with some words changed.

Edit distance is costly to compare at every place.  The random-walk embedding (CGK) reads a
passage word by word and repeats a word or moves on as a hash of step and word says, so that
passages a few edits apart come out equal at most steps.  Sampling some steps gives keys that
such passages share; enough repetitions reach the recall asked for.  Exact edit distances
confirm what the keys propose.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from tidemark.llm.common import mix

WORD = re.compile(r"\w+")
LEAKS = "array<struct<item_id:long,start_word:int,end_word:int,edits:int>>"


def walk(words: np.ndarray, starts: np.ndarray, steps: list[int], seed: int, allowed: list[np.ndarray] | None = None
         ) -> tuple[np.ndarray, np.ndarray]:
    """Walk from each start; which starts (by index) stay alive, and the words they meet at ``steps``.

    A walk ends early once it meets a word that no item has at that step.
    """
    at, alive, seen = starts, np.arange(len(starts)), np.zeros((len(starts), 0), np.int64)
    for step in range(steps[-1] + 1):
        now = words[np.minimum(at, len(words) - 1)]
        if step == steps[seen.shape[1]]:
            seen = np.column_stack([seen, now])
            if allowed is not None:
                keep = allowed[seen.shape[1] - 1][now]
                at, alive, seen, now = at[keep], alive[keep], seen[keep], now[keep]
        if step == steps[-1] or not len(alive):
            break
        moves = mix(now.astype(np.uint64) * np.uint64(0x10001) + np.uint64(step * 7_919 + seed * 104_729_001))
        at = at + (moves & np.uint64(1)).astype(np.int64)
    return alive, seen


def edits(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Least word edits between an item and a prefix of ``text``, and that prefix's length."""
    at = np.arange(len(text) + 1)
    row = at.copy()
    for i, w in enumerate(item):
        new = np.concatenate([[i + 1], np.minimum(row[1:] + 1, row[:-1] + (text != w))])
        row = np.minimum.accumulate(new - at) + at
    end = int(row.argmin())
    return int(row[end]), end


@dataclass
class LengthClass:
    """Items of similar length with their keys for every repetition."""

    shortest: int
    most_edits: int
    samples: list[tuple[int, list[int], np.ndarray, dict[tuple, list[int]]]]


def index_items(items: list[np.ndarray], vocabulary: int, share: float, recall: float, sampled: int = 3) -> list[LengthClass]:
    """Keys of all items, with as many repetitions as passages with the most edits need for ``recall``."""
    rng, classes, left = np.random.default_rng(7), [], sorted(range(len(items)), key=lambda i: len(items[i]))
    while left:
        shortest = len(items[left[0]])
        own = [i for i in left if len(items[i]) <= 1.25 * shortest]
        left = left[len(own):]
        trials, samples, origin = [], [], np.zeros(1, np.int64)
        for i in rng.choice(own, 200):  # made-up passages with the most edits, to measure the recall
            x = items[i].tolist()
            for _ in range(int(share * len(x))):
                at, (gone, new) = int(rng.integers(len(x))), [(1, 1), (1, 0), (0, 1)][int(rng.integers(3))]
                x[at:at + gone] = [0] * new
            trials.append((i, np.array([*x, *[0] * 2 * shortest])))
        found = np.zeros(len(trials), bool)
        while found.mean() < recall and len(samples) < 400:
            seed, steps = len(samples), sorted(rng.choice(int(1.5 * shortest), sampled, replace=False).tolist())
            met = [tuple(walk(np.pad(items[i], (0, 2 * shortest)), origin, steps, seed)[1][0].tolist()) for i in own]
            keys, allowed = {}, np.zeros((sampled, vocabulary), bool)
            for i, words in zip(own, met):
                keys.setdefault(words, []).append(i)
                allowed[range(sampled), words] = True
            samples.append((seed, steps, allowed, keys))
            for t in np.flatnonzero(~found):
                i, x = trials[t]
                found[t] = i in keys.get(tuple(walk(x, origin, steps, seed)[1][0].tolist()), ())
        classes.append(LengthClass(shortest, int(share * len(items[own[-1]])), samples))
    return classes


def find_leaks(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", item_column: str = "item_id",
               item_text: str = "text", share: float = 0.1, recall: float = 0.95, least_words: int = 8,
               block_items: int = 20_000) -> DataFrame:
    """``docs`` with ``leaks``: item, first word, end word and edits of every benchmark passage found.

    Words are runs of letters, digits and underscores in lower case.  A passage counts if at most
    ``share`` of the item's words are inserted, deleted or replaced.  Passages with the most edits
    are found with a chance of ``recall``, unchanged ones always.  Items of fewer than
    ``least_words`` words can't be told from chance and take no part, nor do null ones.  Null and
    empty texts have no leaks.  Each item counts once per place.  An input column ``leaks`` is
    replaced.  The benchmark is handled in blocks of about ``block_items`` items, so what is sent
    to the tasks stays small however large it is; no document moves.
    """
    docs = docs.drop("leaks")
    items = benchmark.select(F.col(item_column).cast("long").alias("id"), F.col(item_text).alias("text")).dropna().distinct()
    blocks = max(1, math.ceil(items.count() / block_items))
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect()
        split = [(r["id"], w) for r in sorted(rows) if len(w := WORD.findall(r["text"].lower())) >= least_words]
        if split:
            found.append(leak_finder(split, share, recall)(text_column))
    return docs.withColumn("leaks", F.concat(*found) if found else F.array().cast(LEAKS))


def leak_finder(split: list[tuple[int, list[str]]], share: float, recall: float):
    """A column function from texts to leaks of one block of items."""
    number = {w: i for i, w in enumerate(sorted({w for _, words in split for w in words}), 1)}
    names, items = [i for i, _ in split], [np.array([number[w] for w in words], np.int64) for _, words in split]
    classes = index_items(items, len(number) + 1, share, recall)
    gap = np.zeros(2 * max(map(len, items)), np.int64)

    def candidates(words: np.ndarray) -> set[tuple[int, int]]:
        """(start, item) that some key proposes."""
        known, out = np.concatenate([[0], np.cumsum(words > 0)]), set()
        for c in classes:
            # a passage has only so many words that no item knows
            n = c.shortest
            starts = np.flatnonzero(known[n:] - known[:-n] >= n - c.most_edits)
            for seed, steps, allowed, keys in c.samples if len(starts) else ():
                alive, seen = walk(words, starts, steps, seed, allowed)
                out |= {(int(starts[a]), i) for a, met in zip(alive, seen.tolist()) for i in keys.get(tuple(met), ())}
        return out

    @F.pandas_udf(LEAKS)
    def look(texts: pd.Series) -> pd.Series:
        parts, begin = [], [0]
        for text in texts:
            found = WORD.findall(text.lower()) if text else []
            parts += [np.fromiter(map(number.get, found, repeat(0)), np.int64, len(found)), gap]
            begin.append(begin[-1] + len(found) + len(gap))
        words, out = np.concatenate(parts) if parts else gap, [[] for _ in texts]
        exact = lambda c: (c[1], not np.array_equal(words[c[0]:c[0] + len(items[c[1]])], items[c[1]]), c[0])
        taken: dict[int, list[tuple[int, int]]] = {}
        for start, i in sorted(candidates(words), key=exact):
            if any(a < start + len(items[i]) and start < b for a, b in taken.get(i, ())):
                continue
            most = int(share * len(items[i]))
            near = lambda at: (*edits(items[i], words[at:at + len(items[i]) + most]), at)
            n, size, start = near(start)
            if n and n <= most:  # a start some words off matches too; take the best
                n, size, start = min(near(at) for at in range(max(0, start - most), start + most + 1))
            if n <= most:
                taken.setdefault(i, []).append((start, start + size))
                doc = int(np.searchsorted(begin, start, side="right")) - 1
                out[doc].append({"item_id": names[i], "start_word": start - begin[doc], "end_word": start - begin[doc] + size, "edits": n})
        return pd.Series([sorted(x, key=lambda s: (s["start_word"], s["item_id"])) for x in out])

    return look
