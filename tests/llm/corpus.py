"""A small made-up corpus for the operator tests, odd rows included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng: random.Random, n: int, stems: str = "an er th in on re ed nd ha at") -> list[str]:
    return ["".join(rng.choice(stems.split()) for _ in range(rng.randint(1, 4))) for _ in range(n)]


def made_up_rows(seed: int = 1) -> list[tuple]:
    """Plain texts, exact and near copies, shared passages, and rows with nulls, blanks and repeats."""
    rng = random.Random(seed)
    texts = [" ".join(words(rng, rng.randint(1, 300))) for _ in range(60)]
    passage = " ".join(words(rng, 90))
    texts += [f"{t}\n{passage}\n{' '.join(words(rng, 40))}" for t in texts[:12]]
    texts += [texts[3]] * 9
    for edits in range(1, 14):
        copy = texts[5].split()
        for _ in range(edits):
            copy[rng.randrange(len(copy))] = "changed"
        texts.append(" ".join(copy))
    texts += ["", " \n\t ", "a", "x" * 3_000, "Ünïcödé ‰ 漢字 " * 200, "one two three four", "one two three four"]
    rows = [(i, t, "en", "src", len(t)) for i, t in enumerate(texts)]
    return rows + [rows[7], rows[7], (None, texts[8], None, None, None), (500, None, "en", "src", None), (500, None, "en", "src", None),
                   (3, "another text under a known id", "en", None, 29)]
