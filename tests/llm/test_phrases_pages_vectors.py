"""Phrases, page texts and whitened vectors against plain readings of what they promise."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from corpus import SCHEMA, made_up_rows

from tidemark.llm import collocations, queries, whitening
from tidemark.llm.main_text import extract_main_text, main_text


def plain_phrases(rows: list[tuple], min_count: int, top: int) -> list[tuple]:
    counts, words = {}, Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall(r"[^ \t]+", piece)
            words[lang] += len(w)
            for k in (1, 2, 3):
                counts.setdefault(lang, Counter()).update(tuple(w[i:i + k]) for i in range(len(w) - k + 1))
    out = []
    for lang, c in counts.items():
        frequent = {p: a for p, a in c.items() if len(p) > 1 and a >= min_count}
        found = []
        for p, a in frequent.items():
            score, _, l, r = min((10**6 * a * a // (c[p[:k]] * c[p[k:]]), k, c[p[:k]], c[p[k:]]) for k in range(1, len(p)))
            if not any(len(q) > len(p) and p in (q[:2], q[1:]) and 2 * b >= a for q, b in frequent.items()):
                found.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, words[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top])]
    return sorted(out)


@pytest.mark.parametrize("ranked", [2**18, 40, 1])
def test_phrases_equal_plain_counts(spark, ranked):
    rows = made_up_rows() + [(900 + i, "New York, the big apple; new york\tcity. New\nYork " * 3, ("en", None, "und")[i % 3], None, 1) for i in range(9)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = collocations.mine_collocations(docs, min_count=3, top=50, ranked=ranked)
    want = plain_phrases([(r[1], r[2]) for r in rows], 3, 50)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 50


def test_tiles_count_like_a_dictionary():
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 40, 20_000) << 32 | rng.integers(0, 90, 20_000)
    keys = np.concatenate([keys, rng.integers(0, 4_000, 500) << 32 | rng.integers(0, 4_000, 500)])
    found, n = collocations.count_tiles(keys, 16)
    assert dict(zip(found.tolist(), n.tolist())) == Counter(keys.tolist()) and len(found) == len(set(found.tolist()))


def test_nothing_gives_no_phrases(spark):
    assert collocations.mine_collocations(spark.createDataFrame([], SCHEMA)).collect() == []
    assert collocations.mine_collocations(spark.createDataFrame([(1, None, None, None, None)], SCHEMA)).collect() == []


# Made-up pages; each stands beside the text that a reader would call its article.
STORY = ["A first paragraph, with a fair amount of text.", "Another one; it goes on & on, as texts do.", "Short."]
PARAGRAPHS = f"<p>{STORY[0]}</p><p><b>Another one; <a href=x>it goes on</a> &amp; on,<br>as\n texts do.<p>{STORY[2]}"
MENU = "<nav><ul><li><a href=/>Home</a><li><a href=/n>News, and more.</a></ul></nav>"
PAGES = [
    (f"<html><title>x</title><script>var a='</p>,,,,'</script><body>{MENU}<!-- <p>no</p> --><article><h1>Title</h1>{PARAGRAPHS}</article>"
     "<footer>All rights reserved, by us. And by others, too.", "\n".join(["Title", *STORY])),
    (f"<body class='has-sidebar'><div id=menu>Start</div><div class=post><h1>Title</h1><div class=text>{PARAGRAPHS}</div></div>"
     f"<div class='user-comments'><p>{STORY[0] * 9}</div><div class=cookieNotice>We use cookies, as all do.</div>", "\n".join(["Title", *STORY])),
    (f"<main><header><h2>Title</h2></header>{PARAGRAPHS}<form><p>Your address, please:</form><aside>{STORY[0] * 3}</aside></main>",
     "\n".join(["Title", *STORY])),
    ("words only", "words only"), ("<p>cut off &lt;here", "cut off <here"), ("", ""), (None, ""), ("<nav><a href=/>Home</a></nav>", ""),
    ("<div>" * 20_000 + "deep", "deep"), ("<p title='" * 5_000, ""), (f"<article><p>{'long text, ' * 100_000}</article>", ("long text, " * 100_000).strip()),
]


def test_articles_are_found(spark):
    for html, text in PAGES:
        assert main_text(html) == text, (html or "")[:80]
    pages = spark.createDataFrame([(i, html, "an old text") for i, (html, _) in enumerate(PAGES)], "page_id long, html string, text string")
    assert {r["page_id"]: r["text"] for r in extract_main_text(pages).collect()} == dict(enumerate(text for _, text in PAGES))
    assert extract_main_text(pages.limit(0)).collect() == []


def test_page_texts_of_a_table(spark, small):
    rows = queries.page_texts(spark, small).collect()
    assert rows and all(r["n_chars"] == len(r["text"]) and "<" not in r["text"] and "©" not in r["text"] for r in rows)


@pytest.mark.parametrize("spread", [1.0, 1e-2, 1e12])
def test_whitened_vectors_equal_a_plain_decomposition(spark, spread):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * spread).tolist()
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6, [1.0]]
    rows = list(enumerate(vectors + vectors[:50] + odd))
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)).toPandas()
    x = np.floor(np.array(vectors + vectors[:50]) * 256)
    fit = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = ((x - fit.mean(0)) @ axes / np.sqrt(values))[:, :1:-1]
    found = got.sort_values(["vec_id", "component"])["whitened"].to_numpy().reshape(350, 4)
    assert np.allclose(np.abs(found), np.abs(want), atol=1e-7)
    assert np.allclose(got["explained"][:4], (values / values.sum())[:1:-1]) and got["identity_error"].max() < 1e-12
    whole = [[int(v) for v in row] for row in x]
    sums, n = [sum(int(v) for v in column) for column in fit.T], len(fit)
    exact = {i: sum((n * v - s) ** 2 for v, s in zip(row, sums)) for i, row in enumerate(whole)}
    if spread == 1e12:
        assert got["deviation"].isna().all()
    else:
        assert dict(zip(got["vec_id"], got["deviation"])) == exact


def test_equal_variances_and_none(spark):
    corners = spark.createDataFrame([(i, [float(i == k) for k in range(5)]) for i in range(5)], "vec_id long, embedding array<double>")
    found = whitening.whiten(corners).toPandas().pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(found.T @ found / 5, np.eye(4))
    assert whitening.whiten(corners.where("vec_id = 1")).collect() == [] and whitening.whiten(corners.limit(0)).collect() == []
