"""Source mixing against plain water-filling, on documents made up for the tests."""

import random
from collections import Counter, defaultdict

import pytest

from headroom.llm import mixing

SCHEMA = "doc_id long, source string, text string, size string, target int"


def documents(shares, seed=1):
    rng = random.Random(seed)
    rows = [(source, " ".join("w" * rng.randint(1, 3) for _ in range(rng.randint(0, 40))))
            for source, n in shares.items() for _ in range(n)]
    return [(i, s, t, "x", 7) for i, (s, t) in enumerate(rows)]


def plain_targets(sizes, weights, budget, limit):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free, left = {}, set(names), budget * sum(sizes.values())
    while free:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if weight[s] * level > limit * sizes[s]}
        if not over:
            return target | {s: weight[s] * level for s in free}
        target |= {s: limit * sizes[s] for s in over}
        left, free = left - sum(target[s] for s in over), free - over
    return target


@pytest.mark.parametrize("shares,budget,limit", [
    ({"b": 300, "a": 20, "é": 90, None: 40, "Z": 1}, 1.5, 2.0), ({"a": 50, "b": 50}, 0.3, 4.0), ({"a": 9, "b": 30}, 3.0, 2.0)])
def test_mix_meets_targets(spark, shares, budget, limit):
    rows = documents(shares) + [(9000, "a", None, "x", 7), (9001, "a", "", "x", 7), (9002, "b", "long " * 3000, "x", 7)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mixing.mix_sources(docs, budget=budget, max_epochs=limit)
    got = mixed.collect()
    sizes, taken = Counter(), defaultdict(int)
    for _, source, text, *_ in rows:
        sizes[source] += len((text or "").split())
    wanted = plain_targets(sizes, mixing.WEIGHTS, budget, limit)
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    for r in got:
        words = r.passes * r["size"] + r.part
        taken[r.source] += words
        assert 0 <= r.part <= r["size"] and words <= limit * r["size"]
        assert (r.source_size, r.target) == (sizes[r.source], pytest.approx(wanted[r.source]))
    assert all(abs(taken[s] - wanted[s]) <= 1 for s in wanted)
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix_sources(docs.repartition(3), budget=budget, max_epochs=limit).collect()))
    texts = mixing.mixed_texts(docs, mixed).collect()
    assert sum(len((t.text or "").split()) for t in texts) == sum(taken.values())


def test_repeated_rows_and_an_empty_table(spark):
    rows = [(1, "a", "one two three", "x", 7)] * 4 + [(2, "b", "four", "x", 7)]
    got = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 5 and {r.source: r.source_size for r in got} == {"a": 12, "b": 1}
    assert mixing.mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    assert all(r.target == 0 for r in mixing.mix_sources(spark.createDataFrame([(1, None, None, "x", 7)], SCHEMA)).collect())
