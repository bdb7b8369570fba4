"""Periodic runs against a search of every period, on texts made up for the tests."""

import hashlib
import random

import pytest

from headroom.llm import repeats


def plain_runs(words):
    """Every maximal stretch with a period of at most a quarter of it."""
    n, periods = len(words), {}
    for q in range(n // 4, 0, -1):
        start = 0
        for i in range(n - q + 1):
            if i == n - q or words[i] != words[i + q]:
                length = i - start + q
                if length >= max(6, 4 * q):
                    periods[start, length] = q
                start = i + 1
    return sorted((start, length, q) for (start, length), q in periods.items())


#: Texts too long for the plain search, and their runs.
LONG = {
    "x " * 30000: [(0, 30000, 1)],
    "one two three " * 5000: [(0, 15000, 3)],
    " ".join([*(f"w{i}" for i in range(2500)), "tick tock " * 700, *(f"w{i}" for i in range(2500))]): [(2500, 1400, 2)],
}


def random_words(rng):
    words = []
    for _ in range(rng.randint(0, 6)):
        part = [str(rng.randrange(rng.choice([1, 2, 3, 20]))) for _ in range(rng.randint(1, 7))]
        words += part * rng.choice([1, 1, 2, 4, 5, 9])
        if rng.random() < 0.3 and len(words) < 300:
            words = words * rng.choice([1, 2, 4])
    return words


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    texts = [" ".join(random_words(rng)) for _ in range(1200)]
    texts += [None, "", " \n\t ", "a", "ho " * 5, "ho " * 6, "A a " * 8, "é 雪\n" * 9, *LONG]
    return texts + texts[:30]


def test_runs_match_a_plain_search(spark, texts):
    docs = spark.createDataFrame([(i % 1200, t, i, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs int, start string")
    got = repeats.periodic_runs(docs).collect()
    assert len(got) == len(texts)
    rows = sorted((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in got)
    wanted = []
    for i, t in enumerate(texts):
        words = (t or "").split()
        runs = LONG.get(t) or plain_runs(words)
        dropped = {k for start, length, q in runs for k in range(start + q, start + length)}
        wanted.append((i % 1200, runs, " ".join(w for k, w in enumerate(words) if k not in dropped)))
    assert rows == sorted(wanted)


def test_summary_picks_the_most_repeated_run(spark):
    text = "a b a b a b a b a , c c c c c c c . d e d e d e d e d e d e d e"
    row = repeats.summarised_runs(repeats.periodic_runs(spark.createDataFrame(
        [(1, text), (2, None)], "doc_id long, text string"))).orderBy("doc_id").collect()
    runs = plain_runs(text.split())
    assert (row[0].n_runs, row[0].start, row[0].length, row[0].period, row[0].exponent_milli) == (3, 10, 7, 1, 7000)
    assert row[0].runs_sha256 == hashlib.sha256("".join("%d,%d,%d\n" % r for r in runs).encode()).hexdigest()
    assert row[0].collapsed_sha256 == hashlib.sha256(b"a b , c . d e").hexdigest()
    nothing = hashlib.sha256(b"").hexdigest()
    assert tuple(row[1]) == (2, 0, None, None, None, None, nothing, nothing)


def test_no_texts_give_no_rows(spark):
    assert repeats.periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
