"""Phrases whose words belong together, counted as pairs of frequency-ranked ids in tiles."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import repeat
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from tidemark.llm.common import materialise

BREAKS = ",;:!?\n\v\f\r"  # end a piece, as a full stop does
PLAIN = bytes.maketrans((ascii_uppercase + BREAKS).encode(), (ascii_lowercase + "." * len(BREAKS)).encode())
BREAK, RARE, UNRANKED = -3, -2, -1  # what stands in place of a rank
TILES, FILTER, FACTOR = 256, 2**26, 999_983
BUFFER = 2**21


def tokens(text: str | None) -> list[bytes]:
    """The words of a text, lower-cased in A-Z, with a full stop wherever a piece ends."""
    return (text or "").encode("utf-8", "replace").translate(PLAIN).replace(b".", b" . ").split()


def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``lang, phrase, n`` of every word, summed over as much of the input as fits a buffer."""
    counts = defaultdict(Counter)
    table = lambda: pd.DataFrame([(lang, word.decode(), n) for lang, c in counts.items() for word, n in c.items() if word != b"."],
                                 columns=["lang", "phrase", "n"])
    for batch in batches:
        for text, lang in zip(batch["text"], batch["lang"]):
            counts[lang].update(tokens(text))
        if sum(map(len, counts.values())) > BUFFER // 8:
            yield table()
            counts.clear()
    yield table()


def count_tiles(keys: np.ndarray, side: int) -> tuple[np.ndarray, np.ndarray]:
    """How often each key ``left << 32 | right`` occurs.

    Ranks part the pairs into square tiles.  A tile with many pairs is counted by direct address,
    the thin ones together as sorted coordinates.
    """
    left, right = keys >> 32, keys & 0xFFFFFFFF
    tile = (left // side * TILES + right // side).astype(np.uint16)
    order, size = np.argsort(tile, kind="stable"), np.bincount(tile, minlength=TILES * TILES)
    end, full = np.cumsum(size), np.flatnonzero(size >= side * side // 4)
    found, counts, thin = [], [], np.ones(len(keys), bool)
    for t in full:
        at = order[end[t] - size[t]:end[t]]
        thin[at] = False
        cells = np.bincount(left[at] % side * side + right[at] % side, minlength=side * side)
        hit = np.flatnonzero(cells)
        found.append((t // TILES * side + hit // side) << 32 | (t % TILES * side + hit % side))
        counts.append(cells[hit])
    rest = np.unique(keys[thin], return_counts=True)
    return np.concatenate([*found, rest[0]]), np.concatenate([*counts, rest[1]])


def passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return (bits[hashes >> 5] >> (hashes & 31).astype(np.uint32) & 1).astype(bool)


@dataclass
class Ranking:
    """Frequent phrases by length: the most frequent ones have ranks, a bit filter knows the others."""

    words: dict[str, dict[bytes, int]] = field(default_factory=dict)
    names: list[tuple[str, str]] = field(default_factory=list)
    hashes: np.ndarray | None = None
    keys: list[np.ndarray] = field(default_factory=list)
    orders: list[np.ndarray] = field(default_factory=list)
    filters: list[np.ndarray] = field(default_factory=list)

    def add(self, frequent: DataFrame, ranked: int) -> None:
        """Rank the frequent phrases of the next length."""
        top, bits = rank(frequent, ranked, *(["key"] if self.words else ["lang", "phrase"]))
        self.filters.append(bits)
        if self.words:
            self.keys.append(top["key"].to_numpy(np.int64))
            self.orders.append(np.argsort(self.keys[-1]))
            return
        self.names = list(zip(top["lang"], top["phrase"]))
        self.hashes = np.array([zlib.crc32(word.encode()) % FILTER for _, word in self.names] + [0] * -BREAK, np.int64)  # ranks below 0 take the last
        for number, (lang, word) in enumerate(self.names):
            self.words.setdefault(lang, {b".": BREAK})[word.encode()] = number

    def units(self, lang: str, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ranks of the words, and of the longest phrases known so far that start at each of them."""
        known = self.words.get(lang, {})
        ranks = np.fromiter(map(known.get, words, repeat(RARE)), np.int64, len(words))
        hashes = None
        if any(map(len, self.filters)):
            hashes = self.hashes[ranks]
            other = np.flatnonzero(ranks == RARE)
            hashes[other] = [zlib.crc32(words[i]) % FILTER for i in other]
        if len(self.filters[0]):
            ranks[(ranks == RARE) & passes(self.filters[0], hashes)] = UNRANKED
        units, total = ranks, hashes
        for keys, order, bits in zip(self.keys, self.orders, self.filters[1:]):
            last = ranks[len(ranks) - len(units) + 1:]
            both = (units[:-1] >= UNRANKED) & (units[1:] >= UNRANKED)
            next_units = np.full(len(both), RARE)
            if len(keys):
                key = np.where(both & (units[:-1] >= 0) & (last >= 0), units[:-1] << 32 | last, -1)
                at = order[np.searchsorted(keys, key, sorter=order).clip(max=len(keys) - 1)]
                next_units = np.where(keys[at] == key, at, RARE)
            if total is not None:
                total = (total[:-1] * FACTOR + hashes[len(hashes) - len(total) + 1:]) % FILTER
                if len(bits):
                    next_units[both & (next_units == RARE) & passes(bits, total)] = UNRANKED
            units = next_units
        return ranks, units

    def name(self, key: int, length: int) -> tuple[str, str]:
        """Language and text of a phrase of ``length`` words."""
        left, right = key >> 32, key & 0xFFFFFFFF
        lang, start = self.names[left] if length == 2 else self.name(int(self.keys[length - 3][left]), length - 1)
        return lang, f"{start} {self.names[right][1]}"


def phrase_hash(phrase: Column) -> Column:
    step = lambda h, word: (h * FACTOR + F.crc32(word) % FILTER) % FILTER
    return F.aggregate(F.split(phrase, " "), F.lit(0).cast("long"), step)


def rank(frequent: DataFrame, ranked: int, *columns: str) -> tuple[pd.DataFrame, np.ndarray]:
    """``columns`` of at most ``ranked`` of the most frequent phrases that have a key, in order, and a filter that the others pass."""
    steps = frequent.where("key >= 0").groupBy(F.floor(F.log2("n") * 16).alias("step")) \
        .agg(F.count("*").alias("size"), F.min("n").alias("least")).orderBy(F.desc("step")).toArrow().to_pandas()
    fit = steps[steps["size"].cumsum() <= ranked]
    chosen = (F.col("key") >= 0) & (F.col("n") >= (int(fit["least"].min()) if len(fit) else 2**62))
    top = frequent.where(chosen).select("n", *columns).toArrow().to_pandas().sort_values(["n", *columns], ascending=[False, *[True] * len(columns)])
    h = phrase_hash(F.col("phrase"))
    rows = frequent.where(~chosen).select(h.alias("h")).selectExpr("h div 32 as word", "shiftleft(1L, cast(h % 32 as int)) as bit")
    rows = rows.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow().to_pandas()
    if not len(rows):
        return top, np.zeros(0, np.uint32)
    bits = np.zeros(FILTER // 32, np.uint32)
    bits[rows["word"]] = rows["bits"]
    return top, bits


def count_phrases(docs: DataFrame, ranking: Ranking, length: int, ranked: int, min_count: int) -> DataFrame:
    """``lang, phrase, n, key`` of the phrases of ``length`` words that occur ``min_count`` times."""
    shared = docs.sparkSession.sparkContext.broadcast(ranking)
    side = -(-ranked // TILES)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, held, texts = [], 0, defaultdict(Counter)

        def tables() -> Iterator[pd.DataFrame]:
            found, n = count_tiles(np.concatenate([*keys, np.zeros(0, np.int64)]), side)
            yield pd.DataFrame({"key": found, "lang": None, "phrase": None, "n": n})
            yield pd.DataFrame([(-1, lang, p.decode(), k) for lang, c in texts.items() for p, k in c.items()],
                               columns=["key", "lang", "phrase", "n"])

        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                words = tokens(text)
                if len(words) < length:
                    continue
                ranks, units = shared.value.units(lang, words)
                last = ranks[length - 1:]
                both = (units[:-1] >= UNRANKED) & (units[1:] >= UNRANKED)
                exact = both & (units[:-1] >= 0) & (last >= 0)
                keys.append(units[:-1][exact] << 32 | last[exact])
                texts[lang].update(b" ".join(words[i:i + length]) for i in np.flatnonzero(both & ~exact))
                held += int(both.sum())
                if held > BUFFER:
                    yield from tables()
                    keys, held = [], 0
                    texts.clear()
        yield from tables()

    def name(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = [(lang, phrase) if key < 0 else shared.value.name(key, length)
                     for key, lang, phrase in zip(batch["key"], batch["lang"], batch["phrase"])]
            yield pd.DataFrame({"lang": [p[0] for p in pairs], "phrase": [p[1] for p in pairs], "n": batch["n"], "key": batch["key"]})

    counts = docs.mapInPandas(count, "key long, lang string, phrase string, n long")
    frequent = counts.groupBy("key", "lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    named = materialise(frequent.mapInPandas(name, "lang string, phrase string, n long, key long"), f"phrases-of-{length}")
    shared.unpersist()
    return named


def mine_collocations(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", min_count: int = 10,
                      longest: int = 3, covered: float = 0.5, top: int = 2000, ranked: int = 2**18) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase stands within one piece of a text, which punctuation and line ends part, and occurs
    ``a >= min_count`` times.  Cut in two, its parts occur ``l`` and ``r`` times, and the cut with the
    lowest ``floor(10**6 * a * a / (l * r))`` gives its score; ``n`` words were counted in its language.
    Phrases that stand within a longer one in at least ``covered`` of their occurrences are left out.

    Words are numbered by frequency, pairs of numbers are counted in tiles, and frequent pairs get
    numbers of their own to be counted with the next word.  The ``ranked`` most frequent phrases of
    each length have numbers, which bounds what every task holds; phrases with a part beyond them
    are counted by their text, so none is lost.

    Null languages count as ``und``; null, empty and blank texts say nothing; repeated rows count
    each time; other columns are ignored.  Without a frequent phrase the result is empty.
    """
    docs = docs.select(F.col(text_column).alias("text"), F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"))
    words = materialise(docs.mapInPandas(count_words, "lang string, phrase string, n long")
                        .groupBy("lang", "phrase").agg(F.sum("n").alias("n")), "words")
    parts, ranking = [words.where(F.col("n") >= min_count).withColumn("key", F.lit(0))], Ranking()
    for length in range(2, longest + 1):
        ranking.add(parts[-1], ranked)
        parts.append(count_phrases(docs, ranking, length, ranked, min_count))
    phrases = reduce(DataFrame.unionByName, parts[1:]).drop("key")
    counted = parts[0].drop("key").unionByName(phrases)
    return best_phrases(phrases, counted, words.groupBy("lang").agg(F.sum("n").alias("words")), covered, top)


def best_phrases(phrases: DataFrame, counted: DataFrame, totals: DataFrame, covered: float, top: int) -> DataFrame:
    """Score ``phrases`` by their weakest cut, leave out covered ones and rank the rest."""
    split, size = F.split("phrase", " "), F.size(F.split("phrase", " "))
    piece = lambda start, length: F.array_join(F.slice(split, start, length), " ")
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k")) \
        .withColumns({"first": piece(F.lit(1), F.col("k")), "rest": piece(F.col("k") + 1, size - F.col("k"))})
    part = lambda name, count: counted.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    exact = {c: F.col(c).cast("decimal(19,0)") for c in ("a", "l", "r")}
    scored = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).withColumns(exact) \
        .withColumn("score", F.expr("cast(a * a * cast(1000000 as decimal(7,0)) as decimal(38,0)) div (l * r)"))
    weakest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut")).select("lang", "phrase", "cut.*")

    spans = F.transform(F.sequence(F.lit(2), size - 1), lambda length: F.transform(F.sequence(F.lit(1), size - length + 1), lambda i: piece(i, length)))
    inner = phrases.where(size > 2).select("lang", "n", F.explode(F.flatten(spans)).alias("phrase")) \
        .groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    kept = weakest.join(inner, ["lang", "phrase"], "left") \
        .where(F.coalesce(F.col("longer") * 100 < F.col("a") * round(100 * covered), F.lit(True)))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(32))  # first the best of each part, so that no task ranks all of a language
    best = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= top) \
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return best.join(totals, "lang").select(
        "lang", "rank", "phrase", *[F.col(c).cast("long").alias(c) for c in ("a", "l", "r")], F.col("words").alias("n"), "score")
