"""Rebalanced pools hold no change that would improve them, checked by full rescoring."""

import random
from collections import defaultdict

import pytest

from headroom.operators import rebalance

SLOTS = "pool string, slot_id long, cpu long, ram long, disk long, cost long"
DEMANDS = "pool string, process_id long, cpu long, ram long, disk long, slot_id long"


def fleet(seed, tight):
    """Made-up pools of different sizes; tight ones can't hold all their processes."""
    rng = random.Random(seed)
    slots, demands = [], []
    for pool, size in (("a", 12), ("b", 3), ("c", 1), ("d", 30)):
        slots += [(pool, s, *(rng.randint(4, 12) for _ in range(3)), rng.choice([0, 50, 100, 100])) for s in range(size)]
        demands += [(pool, p, *(rng.randint(0, 5 if tight else 2) for _ in range(3)), rng.randrange(size))
                    for p in range(size * 3)]
    return slots, demands


def score(slots, placement, sizes):
    used, hard, soft = defaultdict(lambda: [0, 0, 0]), 0, 0
    for p, s in placement.items():
        for r in range(3):
            used[s][r] += sizes[p][r]
    for s, (*capacity, cost) in slots.items():
        hard += sum(min(0, c - u) for c, u in zip(capacity, used[s])) if s in used else 0
        soft -= cost if s in used else 0
    return hard, soft


def neighbours(slots, placement, wide):
    """Every placement one change away."""
    for p, s in placement.items():
        for t in slots:
            yield placement | {p: t}
        if wide:
            for q, t in placement.items():
                yield placement | {p: t, q: s}
    if wide:
        for s in slots:
            for t in slots:
                yield {p: t if at == s else at for p, at in placement.items()}
                yield {p: t if at == s else s if at == t else at for p, at in placement.items()}


@pytest.mark.parametrize("seed,tight,wide", [(1, True, False), (2, False, False), (3, True, True), (4, False, True)])
def test_no_change_improves_a_rebalanced_pool(spark, monkeypatch, seed, tight, wide):
    monkeypatch.setattr(rebalance, "SLOTS_PER_TASK", 20_000 if seed % 2 else 4)
    slots, demands = fleet(seed, tight)
    final = rebalance.rebalance_pools(spark.createDataFrame(slots, SLOTS), spark.createDataFrame(demands, DEMANDS),
                                      whole_slots=wide, exchanges=wide).collect()
    assert sorted((r.pool, r.process_id) for r in final) == sorted((d[0], d[1]) for d in demands)
    for pool in "abcd":
        own = {s[1]: s[2:] for s in slots if s[0] == pool}
        sizes = {d[1]: d[2:5] for d in demands if d[0] == pool}
        home = {d[1]: d[5] for d in demands if d[0] == pool}
        placed = {r.process_id: r.slot_id for r in final if r.pool == pool}
        reached = score(own, placed, sizes)
        assert reached > score(own, home, sizes) or placed == home
        assert all(score(own, other, sizes) <= reached for other in neighbours(own, placed, wide))


def test_exchanges_relieve_what_moves_cannot(spark):
    # Two full slots: only exchanging the large and the small process removes the overload.
    slots = [("p", 0, 10, 9, 9, 5), ("p", 1, 6, 9, 9, 5)]
    demands = [("p", 1, 5, 1, 1, 0), ("p", 2, 3, 1, 1, 0), ("p", 3, 7, 1, 1, 1)]
    s, d = spark.createDataFrame(slots, SLOTS), spark.createDataFrame(demands, DEMANDS)
    stuck = {r.process_id: r.slot_id for r in rebalance.rebalance_pools(s, d).collect()}
    assert stuck == {1: 0, 2: 0, 3: 1}
    freed = {r.process_id: r.slot_id for r in rebalance.rebalance_pools(s, d, exchanges=True).collect()}
    assert freed == {1: 1, 2: 0, 3: 0}


def test_whole_slots_are_emptied_to_save_cost(spark):
    slots = [("p", s, 10, 10, 10, 100) for s in range(4)]
    demands = [("p", p, 1, 1, 1, p % 4) for p in range(8)]
    s, d = spark.createDataFrame(slots, SLOTS), spark.createDataFrame(demands, DEMANDS)
    assert len({r.slot_id for r in rebalance.rebalance_pools(s, d).collect()}) == 4
    assert len({r.slot_id for r in rebalance.rebalance_pools(s, d, whole_slots=True).collect()}) == 1


def test_short_lists_of_many_pools_come_from_a_few_tasks(spark, monkeypatch):
    rng = random.Random(5)
    columns = "pool string, slot_id long, cpu_free long, ram_free long, disk_free long, opening long"
    rows = [(f"p{i % 40}", i, *(rng.randint(-2, 6) for _ in range(3)), rng.choice([0, 50])) for i in range(1200)]
    room = spark.createDataFrame(rows, columns)

    def worth(r):
        return (*(max(0, v) for v in r[2:5]), -r[5])

    wanted = {r[1] for r in rows if sum(
        o[0] == r[0] and all(a >= b for a, b in zip(worth(o), worth(r))) and (worth(o) != worth(r) or o[1] < r[1])
        for o in rows) < 2}
    for slots_per_task in (20_000, 4):
        monkeypatch.setattr(rebalance, "SLOTS_PER_TASK", slots_per_task)
        short = rebalance.unsurpassed_slots(room, 30)
        assert {r.slot_id for r in short.collect()} == wanted
        # One Python call for each group of slots would cost more than the search itself.
        assert "InPandas" in (plan := short._jdf.queryExecution().optimizedPlan().toString())
        assert "FlatMapGroups" not in plan


def test_no_table_of_a_fleet_passes_through_the_driver(spark):
    slots, demands = fleet(2, True)
    s, d = spark.createDataFrame(slots, SLOTS), spark.createDataFrame(demands, DEMANDS)
    room = rebalance.slot_room(s, d)
    for changes in (rebalance.propose_moves(room, d, len(slots), 30, 1, 1, True), rebalance.propose_exchanges(room, d, 1)):
        after = rebalance.apply_changes(d, rebalance.first_on_both_slots(changes))
        after.collect()
        assert "BroadcastExchange" not in after._jdf.queryExecution().executedPlan().toString()


def test_pools_of_one_block_need_no_rounds(spark, monkeypatch):
    # Many processes want the same large slot, which takes one a round: rounds would be as many as processes.
    slots = [(f"p{k}", s, 100 if s == 9 else 1, 100, 100, 0) for k in range(5) for s in range(10)]
    demands = [(f"p{k}", p, 2, 1, 1, p % 9) for k in range(5) for p in range(18)]

    def no_rounds(*_):
        raise AssertionError("a round of joins over the whole fleet")

    monkeypatch.setattr(rebalance, "propose_moves", no_rounds)
    final = rebalance.rebalance_pools(spark.createDataFrame(slots, SLOTS), spark.createDataFrame(demands, DEMANDS)).collect()
    assert len(final) == len(demands) and {r.slot_id for r in final} == {9}


def test_a_crowded_slot_of_a_large_pool_is_relieved_in_few_rounds(spark, monkeypatch):
    # Each of 30 processes on slot 0 fits on one of 90 others; blocks of 8 slots have room for few of them.
    slots = [("p", s, 2, 9, 9, 0) for s in range(91)]
    demands = [("p", p, 2, 1, 1, 0) for p in range(30)]
    rounds, short_list = [], rebalance.unsurpassed_slots

    def counted(*arguments):
        rounds.append(arguments)
        return short_list(*arguments)

    monkeypatch.setattr(rebalance, "BLOCK_SLOTS", 8)
    monkeypatch.setattr(rebalance, "unsurpassed_slots", counted)
    final = rebalance.rebalance_pools(spark.createDataFrame(slots, SLOTS), spark.createDataFrame(demands, DEMANDS)).collect()
    assert len(final) == len({r.slot_id for r in final}) == 30
    assert len(rounds) <= 10


def test_rare_slots_with_room_are_found_together(spark, monkeypatch):
    # Only 40 of 641 slots have room, each for one of the 40 processes on slot 0.
    slots = [("p", s, 2 if s <= 40 else 0, 9, 9, 0) for s in range(641)]
    demands = [("p", p, 2, 1, 1, 0) for p in range(40)]
    searches, room = [], rebalance.slot_room

    def counted(*arguments):
        searches.append(arguments)
        return room(*arguments)

    monkeypatch.setattr(rebalance, "BLOCK_SLOTS", 100)
    monkeypatch.setattr(rebalance, "slot_room", counted)
    final = rebalance.rebalance_pools(spark.createDataFrame(slots, SLOTS), spark.createDataFrame(demands, DEMANDS)).collect()
    assert len({r.slot_id for r in final}) == 40 and max(r.slot_id for r in final) <= 40
    assert len(searches) <= 3


@pytest.mark.parametrize("seed,tight,wide", [(1, True, False), (2, False, False), (3, True, True)])
def test_moves_are_found_across_blocks(spark, monkeypatch, seed, tight, wide):
    monkeypatch.setattr(rebalance, "BLOCK_SLOTS", 4)
    test_no_change_improves_a_rebalanced_pool(spark, monkeypatch, seed, tight, wide)


def test_processes_without_a_known_slot_stay(spark):
    slots = spark.createDataFrame([("p", 1, 1, 1, 1, 5), ("p", 2, 9, 9, 9, 5)], SLOTS)
    demands = spark.createDataFrame([("p", 1, 2, 1, 1, None), ("p", 2, 2, 1, 1, 7), ("q", 1, 2, 1, 1, 1), ("p", 3, 3, 1, 1, 1)], DEMANDS)
    final = {(r.pool, r.process_id): r.slot_id for r in rebalance.rebalance_pools(slots, demands).collect()}
    assert final == {("p", 1): None, ("p", 2): 7, ("q", 1): 1, ("p", 3): 2}
