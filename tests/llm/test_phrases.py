"""Collocations against a plain count of every phrase, on texts made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from headroom.llm import phrases

WORDS = "Red fox runs over the old stone wall and river é雪".split()


def plain_phrases(rows, min_count, top):
    found = defaultdict(Counter)
    for text, lang in rows:
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 6):
                found[lang or "und"].update(tuple(words[i: i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, counts in found.items():
        n = sum(c for p, c in counts.items() if len(p) == 1)
        common = {p: a for p, a in counts.items() if len(p) > 1 and a >= min_count}
        inside = {p for q, a in common.items() for size in range(2, len(q)) for i in range(len(q) - size + 1)
                  if (p := q[i: i + size]) in common and a >= common[p]}
        scored = []
        for p, a in common.items():
            score, k = min((1000 * a * n // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
            if p not in inside:
                scored.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, n, -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def texts():
    rng = random.Random(3)
    rows = [("".join(rng.choice(WORDS) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", " "])
                     for _ in range(rng.randint(0, 120))), rng.choice(["en", "en", "de", None])) for _ in range(300)]
    passage = "every good boy deserves fine weather today, " * 3
    return rows + [(passage, "en")] * 40 + [(None, "en"), ("", None), (" . ", "en"), ("fox " * 5000, "de")]


@pytest.mark.parametrize("options", [{}, {"spacing": 3, "block_bytes": 4000}])
def test_phrases_match_a_plain_count(spark, options):
    docs = spark.createDataFrame([(t, lang, 1, 2) for t, lang in texts()], "text string, lang string, phrase int, a int")
    got = phrases.mine_phrases(docs, top=60, min_count=30, **options).collect()
    assert sorted(map(tuple, got)) == plain_phrases(texts(), 30, 60)


def test_scores_stay_exact_beyond_64_bits(spark):
    a, left, right, n = 3 * 10**12 + 1, 4 * 10**12 + 7, 5 * 10**12 + 3, 9 * 10**13 + 11
    rows = [("en", "x y", 2, a), ("en", "x", 1, left), ("en", "y", 1, right), ("en", "z", 1, n - left - right)]
    got = phrases.score_phrases(spark.createDataFrame(rows, "lang string, phrase string, size int, a long")).first()
    assert (got.n, got.score) == (n, 1000 * a * n // (left * right))


def test_no_texts_give_no_phrases(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "text string, lang string")).count() == 0
