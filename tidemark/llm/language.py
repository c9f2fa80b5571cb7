"""Language identification by nearest centroid over character n-grams."""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from tidemark.llm.common import mix

DIMENSIONS = 4096
SNIPPETS = (24, 96, 384)
BANDS = 12


@cache
def letter_table() -> np.ndarray:
    """Whether a code point is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Counts of a text's letter unigrams to trigrams, hashed; None without a letter.

    Case is ignored, and whatever is not a letter parts words like a space.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    letters = letter_table()[codes]
    if not letters.any():
        return None
    x = np.concatenate([[0], np.where(letters, codes, 0), [0]]).astype(np.uint64)
    x = x[np.concatenate([[True], (x[1:] != 0) | (x[:-1] != 0)])]
    two = x[:-1] << np.uint64(21) | x[1:]
    grams = np.concatenate([x[x != 0], two, two[:-1] << np.uint64(21) | x[2:]])
    return np.bincount((mix(grams) >> np.uint64(52)).astype(np.int64), minlength=DIMENSIONS)


@dataclass
class Centroids:
    """Fitted model: inverse document frequencies, unit centroids, their languages, and the least similarity by length."""

    idf: np.ndarray
    centres: np.ndarray
    languages: list[str]
    floors: np.ndarray

    def similarity(self, counts: list[np.ndarray] | np.ndarray) -> np.ndarray:
        return unit(np.log1p(np.array(counts, np.float32)) * self.idf) @ self.centres.T


def band(counts: np.ndarray) -> np.ndarray:
    """Length band of each row of counts: four times the n-grams are one band more."""
    return np.minimum(np.log2(np.maximum(counts.sum(-1), 1)) // 2, BANDS - 1).astype(int)


def unpack(packed: list[bytes]) -> np.ndarray:
    """A row of counts for each compressed vector."""
    out = np.empty((len(packed), DIMENSIONS), np.float32)
    for row, data in zip(out, packed):
        row[:] = np.frombuffer(zlib.decompress(data), np.float32)
    return out


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def cluster(rows: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 15) -> np.ndarray:
    """Unit centroids of unit rows by k-means on the sphere, without those of less than 2 % of the rows.

    A few wrongly labelled texts would otherwise have a centroid that draws all of their true language.
    """
    centres = rows[rng.choice(len(rows), min(k, len(rows)), replace=False)]
    for _ in range(rounds):
        own = (rows @ centres.T).argmax(1)
        centres = unit(np.array([rows[own == i].sum(0) if (own == i).any() else c for i, c in enumerate(centres)]))
    return centres[np.bincount((rows @ centres.T).argmax(1), minlength=len(centres)) >= 0.02 * len(rows)]


def least_similarity(bands: np.ndarray, scores: np.ndarray, enough: int = 20) -> np.ndarray:
    """For each length band half of what a language's held-out texts usually reach, or what 95 % of them do if that is less.

    Neither moves with a few odd or wrongly labelled texts, and unusual ones, such as one word
    over and over, still pass.
    A band with fewer than ``enough`` of them takes the value of the next shorter one, as
    similarity grows with length.  Texts shorter than any such band are too short to tell.
    """
    out = np.zeros(BANDS, np.float32)
    for i in range(BANDS):
        own = scores[bands == i]
        out[i] = min(np.median(own) / 2, np.quantile(own, 0.05)) if len(own) >= enough else out[max(i - 1, 0)]
    return out


def fit_languages(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang",
                  sample_per_language: int = 400, centroids: int = 4) -> Centroids:
    """Fit on about ``sample_per_language`` different texts of each language, chosen by a hash.

    Copies count once.  Rows without a language or without a letter teach nothing.  The least similarity that
    still counts as a language is learned for each language and length: from whole texts and
    pieces of them, each compared with centroids of the other half of the sample.
    """
    known = labelled.select(F.col(text_column).alias("text"), F.col(lang_column).alias("lang")).dropna().where(F.col("text").rlike(r"\p{L}"))
    pick = F.xxhash64(F.lit("sample"), "text")
    counts = {r["lang"]: r["count"] for r in known.select("lang", pick.alias("pick")).distinct().groupBy("lang").count().collect()}
    nothing = Centroids(np.ones(DIMENSIONS), np.zeros((0, DIMENSIONS)), [], np.zeros((0, BANDS)))
    if not counts:
        return nothing
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, sample_per_language / n))])
    drawn = F.pmod(pick, F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000

    @F.pandas_udf("array<binary>")
    def vectors(texts: pd.Series) -> pd.Series:
        out = []
        for t in texts:
            pieces = [t[(len(t) - n) // 2:(len(t) + n) // 2] for n in SNIPPETS if n < len(t)]
            out.append([zlib.compress(v.astype(np.float32).tobytes(), 1) for v in map(ngram_counts, [t, *pieces]) if v is not None])
        return pd.Series(out)

    rows = known.where(drawn).distinct().select("lang", vectors("text").alias("v")).collect()
    rows = sorted((r for r in rows if r["v"]), key=lambda r: (r["lang"], r["v"]))
    if not rows:
        return nothing
    names, rng = np.array([r["lang"] for r in rows]), np.random.default_rng(0)
    whole = unpack([r["v"][0] for r in rows])
    np.log1p(whole, out=whole)
    idf = (np.log((1 + len(whole)) / (1 + (whole > 0).sum(0))) + 1).astype(np.float32)
    whole *= idf
    whole /= np.maximum(np.linalg.norm(whole, axis=1, keepdims=True), 1e-12)
    centres, languages, floors = [], [], []
    for lang in sorted(set(names)):
        at = np.flatnonzero(names == lang)
        own = cluster(whole[at], centroids, rng)
        centres.append(own)
        languages += [lang] * len(own)
        bands, scores = [np.zeros(0, int)], [np.zeros(0)]
        for half, rest in ((at[::2], at[1::2]), (at[1::2], at[::2])):
            others = Centroids(idf, cluster(whole[rest], centroids, rng), [], floors) if len(rest) else None
            for i in half if others else []:
                counts = unpack(rows[i]["v"])
                bands.append(band(counts))
                scores.append(others.similarity(counts).max(1))
        floors += [least_similarity(np.concatenate(bands), np.concatenate(scores))] * len(own)
    return Centroids(idf, np.concatenate(centres).astype(np.float32), languages, np.array(floors))


def identify_language(docs: DataFrame, model: Centroids, text_column: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (cosine to the nearest centroid) and ``rejected``.

    Whole texts are read.  A text that is null or has no letter gets ``und``, score 0 and is
    rejected, as is every text if the model knows no language.  A text farther from its nearest
    centroid than texts of that language and length are is rejected too but keeps the language.  Input columns with the names of
    the new ones are replaced.
    """

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"lang_pred": "und", "score": 0.0, "rejected": True}, index=range(len(texts)))
        for at in range(0, len(texts) if model.languages else 0, 256):
            counts = [ngram_counts(t) for t in texts[at:at + 256]]
            rows = [i for i, c in enumerate(counts) if c is not None]
            if rows:
                found = np.array([counts[i] for i in rows])
                near = model.similarity(found)
                best = near.max(1).clip(0, 1)
                where = [at + i for i in rows]
                out.loc[where, "lang_pred"] = [model.languages[i] for i in near.argmax(1)]
                out.loc[where, "score"] = best.astype(float)
                out.loc[where, "rejected"] = best < model.floors[near.argmax(1), band(found)]
        return out

    docs = docs.drop("lang_pred", "score", "rejected")
    return docs.select(F.struct(*docs.columns).alias("row"), predict(text_column).alias("new")).select("row.*", "new.*")
