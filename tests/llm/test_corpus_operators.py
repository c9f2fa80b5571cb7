"""Operators against brute-force readings of what they promise, on small made-up rows."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from corpus import SCHEMA, made_up_rows, words
from tokenizers import Tokenizer

from tidemark.llm import (common, contamination, credentials, language, line_templates, neighbours, packing, repeats,
                          sharding, similarity, url_rules)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def shingle_set(text: str | None) -> frozenset:
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()


def components(sets: list[frozenset]) -> list[int]:
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                root = [root[j] if r == root[i] else r for r in root]
    return root


def test_shards_are_even_and_gapless(docs):
    rows = sharding.shard_by_bytes(docs.withColumn("shard", docs.doc_id), shards=4).collect()
    assert Counter(r["text"] for r in rows) == Counter(r["text"] for r in docs.collect())
    size = Counter()
    for r in rows:
        assert r["size"] == len((r["text"] or "").encode()) + 8
        size[r["shard"]] += r["size"]
    assert set(size) == {0, 1, 2, 3} and max(size.values()) - min(size.values()) <= 2 * max(r["size"] for r in rows)
    for s in size:
        assert sorted(r["slot"] for r in rows if r["shard"] == s) == list(range(sum(r["shard"] == s for r in rows)))


def test_shards_stay_even_when_most_rows_are_copies(spark):
    rows = spark.createDataFrame([(i, "the same text" if i % 3 else f"text {i}") for i in range(3_000)], "doc_id long, text string")
    whole = sharding.shard_by_bytes(rows, shards=6).groupBy("shard").sum("size").collect()
    assert max(r[1] for r in whole) - min(r[1] for r in whole) <= 50
    small = sharding.shard_by_bytes(rows, shards=6, piece_bytes=2_000).collect()
    assert len({(r["shard"], r["slot"]) for r in small}) == 3_000


def test_ids_of_odd_texts_equal_the_tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    reference = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for text in ("a <|endoftext|> b<|endoftext|>", "x" + " " * 1_000_000 + "\n\n y", "<|endoftext", "\t" * 60_000, "é\u00a0" * 9, "ab" * 30_000):
        assert packing.encode(text, os.path.join(folder, "byte_bpe_50k.tiktoken")) == reference.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("counts, least", [({1044: 6, 552: 6, 532: 6, 471: 12}, 9), ({1025: 5}, 5), ({1000: 7, 2048: 2, 1: 3}, 6), ({683: 30}, 15)])
def test_plans_use_few_sequences(counts, least):
    plan = packing.plan_sequences(counts, 2048)
    assert sum(times for _, times in plan) == least and all(sum(k * n for k, n in c.items()) <= 2048 for c, _ in plan)
    held = Counter()
    for config, times in plan:
        held.update({length: n * times for length, n in config.items()})
    assert held == counts


def test_packing_round_trip(docs):
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    capacity = 128
    pieces = common.materialise(packing.tokenise(docs, capacity=capacity), "test-pieces")
    rows = packing.pack(pieces, ["doc_id", "piece", "ids"], capacity, group_rows=5).collect()
    expected = Counter()
    for r in docs.collect():
        ids = np.array([*reference.encode(r["text"] or "", add_special_tokens=False).ids, 0], "<u4")
        first = len(ids) % capacity or capacity
        for k, (a, b) in enumerate(zip([0, *range(first, len(ids), capacity)], range(first, len(ids) + 1, capacity))):
            expected[r["doc_id"], k, a, ids[a:b].tobytes()] += 1
    assert Counter((r["doc_id"], r["piece"], r["start"], bytes(r["ids"])) for r in rows) == expected
    places = sorted((r["sequence_id"], r["offset"], r["length"]) for r in rows)
    end = {}
    for sequence, offset, length in places:
        assert offset == end.get(sequence, 0)
        end[sequence] = offset + length
    assert max(end.values()) <= capacity and len(end) <= -(-sum(end.values()) // capacity) + 2


def test_plan_uses_every_item_once_and_few_sequences():
    rng = np.random.default_rng(3)
    for counts in ({7: 1}, {100: 5, 60: 9}, dict(Counter(rng.integers(1, 101, 5_000).tolist())), {51: 1_000, 49: 400}):
        used = packing.plan_sequences(counts, 100)
        total = Counter()
        for config, times in used:
            assert sum(k * n for k, n in config.items()) <= 100
            total.update({k: n * times for k, n in config.items()})
        assert total == Counter(counts)
        bound = max(-(-sum(k * n for k, n in counts.items()) // 100), sum(n for k, n in counts.items() if k > 50))
        assert sum(t for _, t in used) <= 1.01 * bound + 1


def test_known_secret_forms():
    # invented credentials
    text = 'Token: "abc123" secret=x password = hunter22 AKIA' + "Q7" * 8 + " " + "0af9" * 6 + " api_key:tok"
    found = [(credentials.KINDS[k], text[s:e]) for s, k, e in credentials.known_spans(text)]
    assert found == [("assign", 'Token: "abc123'), ("assign", "password = hunter22"), ("access", "AKIA" + "Q7" * 8), ("hex", "0af9" * 6)]


def test_random_strings_are_found_and_words_are_not(spark):
    rng = random.Random(5)
    keys = ["".join(rng.choice(credentials.BASE64[:62]) for _ in range(40)) for _ in range(60)]  # made up for the test
    rows = [(i, f"é see {k} here") for i, k in enumerate(keys)] + [(100 + i, "thereisnothing" * 3 + " inthisvery" * 4) for i in range(60)]
    rows += [(900, None), (901, "")]
    found = credentials.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    hits = {r["doc_id"]: [(s["start"], s["end"]) for s in r["spans"]] for r in found if r["spans"]}
    assert all(i < 100 and s == [(6, 46)] for i, s in hits.items()) and len(hits) >= 50


def test_repeats_equal_brute_force(docs):
    rows = docs.collect()
    data = [(r["text"] or "").encode() for r in rows]
    for length, limit in ((400, 20_000), (60, 20_000), (60, 1)):
        seen = Counter(b[i:i + length] for b in data for i in range(len(b) - length + 1))
        expected = Counter()
        for r, b in zip(rows, data):
            gone = bytearray(len(b))
            for i in range(len(b) - length + 1):
                if seen[b[i:i + length]] > 1:
                    gone[i:i + length] = b"\1" * length
            kept = bytes(x for x, y in zip(b, gone) if not y)
            expected[r["doc_id"], len(b), sum(gone), len(re.findall(b"\1+", bytes(gone))), kept] += 1
        found = repeats.remove_repeats(docs, length=length, group_limit=limit).collect()
        assert Counter((*r[:4], bytes(r[4])) for r in found) == expected


def test_suffix_order_survives_hash_collisions(monkeypatch):
    monkeypatch.setattr(repeats.Prefixes, "part", lambda self, a, b: np.zeros(len(a), np.uint64))
    a, b = repeats.Context(b"xxabcdefgh", 2), repeats.Context(b"xxabcdeZgh", 2)
    a.total = b.total = [0] * 11  # every part collides
    assert repeats.common(a, b, 2, [1] * 11) == 7


def test_sorting_a_large_group_takes_little_memory():
    rng = random.Random(3)
    core = rng.randbytes(300)
    texts = [rng.randbytes(150) + core + rng.randbytes(150) for _ in range(300)]  # made up for the test
    tracemalloc.start()
    try:
        found = repeats.repeated_starts([repeats.Context(t, 200) for t in texts], 290)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    starts = [{s for a, z in own for s in range(a, z + 1)} for own in found]
    assert all(set(range(150, 161)) <= s for s in starts)
    assert peak < 15 * sum(map(len, texts))


def test_language_accuracy_and_odd_texts(spark):
    rng = random.Random(2)
    stems = {"xx": "an er th in on", "yy": "ou eau ai qu é", "zz": "ich sch ung ü ei"}
    rows = [(i, " ".join(words(rng, rng.randint(3, 80), stems[k])), k) for i in range(300) for k in [rng.choice(list(stems))]]
    train = spark.createDataFrame(rows[:200] + [(900, None, "xx"), (901, "text", None), (902, "12 !", "yy")], "doc_id long, text string, lang string")
    model = language.fit_languages(train)
    test = spark.createDataFrame(rows[200:] + [(903, None, None), (904, "", "xx"), (905, "123 ...", "yy")], train.schema)
    found = {r["doc_id"]: r for r in language.identify_language(test.withColumn("score", test.doc_id), model).collect()}
    assert sum(found[i]["lang_pred"] == k for i, _, k in rows[200:]) >= 97
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert {i for i, r in found.items() if r["rejected"]} == {903, 904, 905} == {i for i, r in found.items() if r["lang_pred"] == "und"}
    untaught = language.identify_language(test, language.fit_languages(train.where("lang is null")))
    assert {r["lang_pred"] for r in untaught.collect()} == {"und"}


def test_neighbours_recall_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 24))
    vectors = [(i, (centres[i % 12] + 0.4 * rng.normal(size=24)).tolist()) for i in range(3_000)]
    vectors += [(i, vectors[0][1]) for i in range(3_000, 4_000)]  # copies of a query
    odd = [(5_000, None), (5_100, [0.0] * 24), (5_200, [float("nan")] * 24), (5_300, [None] * 24), (5_400, [1.0]), (None, [1.0] * 24), vectors[0]]
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    found = neighbours.search(df, list_rows=150, piece_rows=300).collect()
    x, ids, hits = np.array([v for _, v in vectors]), np.array([i for i, _ in vectors]), 0
    assert {r["query_id"] for r in found} == set(range(0, 4_000, 100)) and len(found) == 400
    for q in range(0, 4_000, 100):
        distance = np.sqrt(((x - x[q]) ** 2).sum(1))
        best = [i for i in np.lexsort((ids, distance)) if ids[i] != q][:10]
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == q)
        assert [r for r, _, _ in own] == list(range(1, 11)) and all(abs(s - distance[i]) < 1e-9 for _, i, s in own)
        hits += len({i for _, i, _ in own} & set(best))
    assert hits >= 0.9 * 400
    assert neighbours.search(df.where("vec_id is null")).count() == 0


def test_neighbours_of_vectors_without_clusters(spark):
    x = np.random.default_rng(5).normal(size=(6_000, 48))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = {(r["query_id"], r["vec_id"]) for r in neighbours.search(df, list_rows=100, piece_rows=2_500).collect()}
    best = {(q, int(i)) for q in range(0, 6_000, 100) for i in np.argsort(((x - x[q]) ** 2).sum(1))[1:11]}
    assert len(found) == 600 and len(found & best) >= 0.97 * 600


def test_leaks_whole_changed_and_none(spark):
    rng = random.Random(6)
    items = [(i, " ".join(words(rng, rng.randint(15, 60)))) for i in range(30)] + [(90, None), (91, "a b"), (92, "")]
    rows, changed = [(0, None), (1, ""), (2, " ".join(words(rng, 500)))], 0
    for i, text in items[:30]:
        w = text.upper().split()
        rows.append((100 + i, " ".join([*words(rng, 30), *w, *words(rng, 30)])))
        w[rng.randrange(len(w))] = "changed"
        rows.append((200 + i, ", ".join([*words(rng, 7), *w])))
    found = contamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                                     spark.createDataFrame(items, "item_id long, text string"), block_items=20)
    leaks = {(r["doc_id"], s["item_id"], s["edits"]) for r in found.collect() for s in r["leaks"]}
    assert {(100 + i, i, 0) for i in range(30)} <= leaks
    assert len(leaks & {(200 + i, i, 1) for i in range(30)}) >= 28 and all(d % 100 == i for d, i, _ in leaks)


def test_similar_documents_equal_brute_force(docs):
    rows = docs.collect()
    found = similarity.link_similar(docs).collect()
    sets = [shingle_set(r["text"]) for r in rows]
    root = components(sets)
    lowest = {k: min((r["doc_id"] for r, x in zip(rows, root) if x == k and r["doc_id"] is not None), default=None) for k in set(root)}
    expected = Counter((r["doc_id"], len(s), lowest[k] if s else r["doc_id"]) for r, s, k in zip(rows, sets, root))
    assert Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in found) == expected
    kept = similarity.one_of_each(docs).collect()
    blank = sum(not s for s in sets)
    assert len(kept) == blank + len({k for k, s in zip(root, sets) if s})


def test_similar_documents_through_chains_and_clouds(spark):
    """Copies with random edits: many pairs lie on either side of the bound."""
    rng = random.Random(9)
    base, texts = words(rng, 120), []
    for i in range(150):
        w = list(base)
        for _ in range(rng.randrange(9)):
            w[rng.randrange(len(w))] = f"new{rng.random()}"
        texts.append(" ".join(w))
    found = similarity.link_similar(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    root = components([shingle_set(t) for t in texts])
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: root.index(k) for i, k in enumerate(root)}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 901), (950, 950)], "a long, b long")
    found = {r["node"]: r["root"] for r in common.connect(links).collect()}
    assert found == {**dict.fromkeys(range(301), 0), 900: 900, 901: 900}


def test_recurring_lines_go_and_copies_stay(spark):
    rng = random.Random(8)
    rows = [(i, f"{' '.join(words(rng, 9))}\nCopyright 20{10 + i} by the  owners of this text\n{' '.join(words(rng, 9))}") for i in range(30)]
    same = "\n".join(" ".join(words(rng, 9)) for _ in range(5))
    rows += [(100 + i, same) for i in range(30)] + [(200, None), (201, ""), (202, "\n\n"), rows[0]]
    found = line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = Counter((i, "\n".join(t.split("\n")[::2]) if i < 30 else t, int(i < 30)) for i, t in rows)
    assert Counter(tuple(r) for r in found) == expected


def test_copies_neither_save_nor_lose_recurring_lines(spark):
    rng = random.Random(9)
    line = lambda: " ".join(words(rng, 12))
    footer, page, changed = line(), [line() for _ in range(6)], [line() for _ in range(6)]
    rows = [(i, [line(), line(), footer]) for i in range(20)] + [(100 + i, [*page, footer]) for i in range(60)]
    for i in range(60):
        copy = [x.split() for x in changed]
        copy[rng.randrange(6)][rng.randrange(12)] = f"changed{'abcdefghij'[i % 10] * (1 + i // 10)}"
        rows.append((200 + i, [" ".join(x) for x in copy]))
    found = line_templates.drop_recurring_lines(spark.createDataFrame([(i, "\n".join(t)) for i, t in rows], "doc_id long, text string"))
    assert {r["doc_id"]: r["text"] for r in found.collect()} == {i: "\n".join(x for x in t if x != footer) for i, t in rows}


@pytest.mark.parametrize("shared, own", [(10, 5), (2, 3)])
def test_boilerplate_of_several_lines_goes_whole(spark, shared, own):
    rng = random.Random(10)
    for _ in range(3):
        header = [" ".join(words(rng, 12)) for _ in range(shared)]
        texts = [[" ".join(words(rng, 12)) for _ in range(own)] for _ in range(60)]
        docs = spark.createDataFrame([(i, "\n".join(header + t)) for i, t in enumerate(texts)], "doc_id long, text string")
        found = line_templates.drop_recurring_lines(docs).collect()
        assert {r["doc_id"]: r["text"] for r in found} == {i: "\n".join(t) for i, t in enumerate(texts)}


def without_lines(spark, texts: list[list[str]]) -> list[list[str]]:
    docs = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in line_templates.drop_recurring_lines(docs).collect()}
    return [found[i].split("\n") for i in range(len(texts))]


def test_several_families_of_lines_share_a_leaf(spark):
    rng = random.Random(11)
    line, name = lambda: " ".join(words(rng, 12)), lambda: "".join(words(rng, 3))
    families = ["Posted by user {} on our site today at noon", "Posted by user {} from the old archive of letters", "Posted by user {} in reply to {} some weeks ago"]
    texts = [[line(), family.format(name(), name()), line()] for family in families for _ in range(20)]
    texts += [[line(), "Posted by user nobody and by nobody else so far", line()]] * 3
    assert without_lines(spark, texts) == [t[::2] if i < 60 else t for i, t in enumerate(texts)]


def test_pages_that_are_mostly_menu_lose_it(spark):
    rng = random.Random(12)
    menu = [" ".join(words(rng, 6)) for _ in range(100)]
    texts = [[*menu, *(" ".join(words(rng, 6)) for _ in range(4))] for _ in range(10)]
    assert without_lines(spark, texts) == [t[100:] for t in texts]


def test_texts_of_very_many_lines(spark):
    rng = random.Random(13)
    notes = [f"A note that stands in many {w} texts" for w in ("long", "short", "old")]
    texts = [[f"line {''.join(words(rng, 3))} of text {''.join(words(rng, 3))}" for _ in range(50_000 if i < 3 else 20)] for i in range(12)]
    mixed = [[x for k, line in enumerate(t) for x in ([notes[k % 3]] if k % 5 == 0 else []) + [line]] for t in texts]
    assert without_lines(spark, mixed) == texts


RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/es/ok", "allow"), ("a.example.org", "/es/ok/no", "block"),
         ("com", "/fr/", "allow"), ("com", "/", "block"), ("example.com", "/fr", "block")]


def test_url_rules_equal_brute_force(spark):
    rng = random.Random(3)
    hosts = ["example.org", "a.example.org", "A.Example.ORG", "xexample.org", "org", "b.example.com", "com", "net", ""]
    urls = [None, "", "no scheme", "http://", "http://org", "x://com?q=/fr/"] + [
        f"http{rng.choice(['', 's'])}://{rng.choice(hosts)}{rng.choice(['', '/', '/es/', '/es/ok', '/es/ok/no/1', '/fr/2', '/fr', '/é'])}{rng.choice(['', '?a=://b', '#/es/'])}"
        for _ in range(400)]
    pages = spark.createDataFrame([(i % 390, u) for i, u in enumerate(urls)], "page_id long, url string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    expected = Counter()
    for i, u in enumerate(urls):
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", u or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fits = [(len(h + p), len(h), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        best = max(fits, default=(0, 0, None, "allow"))
        expected[i % 390, u, host, path, best[2], best[3]] += 1
    found = url_rules.judge_urls(pages, rules).select("page_id", "url", "host", "path", "rule", "verdict").collect()
    assert Counter(tuple(r) for r in found) == expected


def test_word_hashes_follow_the_words():
    hasher = common.WordHasher()
    a, b = hasher("One\ttwo  É one"), hasher("two\x0bONE")
    assert len(a) == 4 and a[0] == a[3] == b[1] and a[1] == b[0] and len(set(a.tolist())) == 3
    assert len(hasher(None)) == len(hasher(" \n")) == 0


def test_empty_tables_give_empty_results(spark, nothing):
    benchmark = spark.createDataFrame([(1, "a b c d e f g h i j")], "item_id long, text string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    for df in (sharding.shard_by_bytes(nothing), packing.pack_documents(nothing), credentials.find_secrets(nothing),
               repeats.remove_repeats(nothing), language.identify_language(nothing, language.fit_languages(nothing)),
               contamination.find_leaks(nothing, benchmark), contamination.find_leaks(nothing, benchmark.where("false")),
               similarity.link_similar(nothing), similarity.one_of_each(nothing), line_templates.drop_recurring_lines(nothing),
               url_rules.judge_urls(nothing.withColumnRenamed("text", "url"), rules)):
        assert df.collect() == []


def test_labelled_texts_without_letters_teach_nothing(spark):
    docs = spark.createDataFrame([(1, "123", "en"), (2, "", "de"), (3, None, "fr")], "doc_id long, text string, lang string")
    model = language.fit_languages(docs)
    assert model.languages == []
    found = language.identify_language(docs, model).collect()
    assert {(r.lang_pred, r.rejected) for r in found} == {("und", True)}


def test_unknown_languages_and_noise_are_rejected(spark):
    rng = random.Random(4)
    stems = {"xx": "an er th in on re", "yy": "ou eau ai qu é il", "zz": "ich sch ung ü ei af"}
    text = lambda lang: " ".join(words(rng, rng.randint(20, 200), stems[lang]))
    half = text("xx")[:80]
    odd = (half + " 0 " * 14 + "w" + " 0 " * 14 + half, "xx")  # a text with an odd middle, made up for this test
    known = [(text(k), k) for k in ("xx", "yy") for _ in range(100)] + [odd]
    model = language.fit_languages(spark.createDataFrame(known, "text string, lang string"))
    noise = ["".join(rng.choices("bcdfghjklmnpqrstvwxz ", k=300)) for _ in range(50)]  # garbled text made up for this test
    rows = [(text(k), k == "zz") for k in stems for _ in range(50)] + [(t, True) for t in noise]
    found = language.identify_language(spark.createDataFrame(rows, "text string, foreign boolean"), model)
    assert found.where("rejected != foreign").count() == 0


def test_a_much_copied_text_does_not_hide_its_language(spark):
    rng = random.Random(5)
    stems = {"xx": "an er th in on re", "yy": "ou eau ai qu é il"}
    rows = [(" ".join(words(rng, 40, stems[k])), k) for k in stems for _ in range(60)]
    docs = spark.createDataFrame(rows + [rows[0]] * 20_000, "text string, lang string")
    found = language.identify_language(docs, language.fit_languages(docs, sample_per_language=40))
    assert found.where("lang_pred != lang").count() == 0
