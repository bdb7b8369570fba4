"""Placement scores, search laws and what-if edits on small hand-made problems."""

import datetime as dt

from headroom.operators import placement as pl
from headroom.operators import search
from headroom.operators.rebalance import best_moves
from headroom.operators import whatif as wi

SLOTS = "pool string, slot_id long, cpu long, ram long, disk long, cost long"
DEMANDS = "pool string, process_id long, cpu long, ram long, disk long, home_slot_id long, slot_id long"


def two_slots(spark, placed=(None, None, None)):
    slots = spark.createDataFrame([("p", 0, 4, 8, 2, 140), ("p", 1, 4, 16, 2, 300)], SLOTS)
    demands = spark.createDataFrame([("p", i, 3, 2, 1, s, s) for i, s in enumerate(placed)], DEMANDS)
    return slots, demands


def score(slots, demands):
    r = pl.score_placement(slots, demands).collect()[0]
    return r.hard, r.soft, r.unplaced


def test_score_and_violations_agree(spark):
    slots, demands = two_slots(spark, (0, 0, 1))
    hard, soft, unplaced = score(slots, demands)
    # slot 0 carries cpu 6 of 4 and disk 2 of 2: hard -2; both slots in use: soft -440
    assert (hard, soft, unplaced) == (-2, -440, 0)
    pen = sum(r.penalty for r in pl.capacity_violations(pl.slot_load(slots, demands)).collect())
    assert pen == hard


def test_unplaced_add_nothing(spark):
    slots, demands = two_slots(spark, (None, None, 1))
    assert score(slots, demands) == (0, -300, 2)
    load = {r.slot_id: r for r in pl.slot_load(slots, demands).collect()}
    assert load[None].processes == 2 and load[None].cpu_free == -6 and not load[None].over
    assert load[0].processes == 0 and not load[0].in_use


def test_rebalance_reaches_best_for_small_problem(spark):
    slots, demands = two_slots(spark)
    final = search.rebalance(slots, demands, place_first="decreasing")
    placed = demands.drop("slot_id").join(final, ["pool", "process_id"])
    hard, soft, unplaced = score(slots, placed)
    assert unplaced == 0 and (hard, soft) == (-2, -440)


def test_rebalance_laws_on_random_problem(spark):
    import random
    rnd = random.Random(7)
    slots = [("q", i, rnd.randint(4, 20), rnd.randint(8, 64), rnd.randint(2, 12), rnd.choice([100, 400, 900]))
             for i in range(6)]
    demands = [("q", i, rnd.randint(1, 6), rnd.randint(1, 16), rnd.randint(1, 4), s, s)
               for i, s in enumerate(rnd.choice([0, 1, 2]) for _ in range(20))]
    s_df = spark.createDataFrame(slots, SLOTS)
    d_df = spark.createDataFrame(demands, DEMANDS)
    before = score(s_df, d_df)
    final = search.rebalance(s_df, d_df)
    placed = d_df.drop("slot_id").join(final, ["pool", "process_id"])
    after = score(s_df, placed)
    assert final.count() == 20 and after[2] == 0
    assert (after[0], after[1]) >= (before[0], before[1])
    moves = best_moves(s_df, placed, k=1000).collect()
    assert not any(m.delta_hard > 0 or (m.delta_hard == 0 and m.delta_soft > 0) for m in moves)
    # every scored move equals a full re-score
    m = moves[0]
    moved = pl.apply_moves(placed, spark.createDataFrame([("q", m.process_id, m.to_slot_id)],
                                                         "pool string, process_id long, to_slot_id long"))
    again = score(s_df, moved.drop("moved"))
    assert (again[0] - after[0], again[1] - after[1]) == (m.delta_hard, m.delta_soft)


def test_initial_placement_prefers_home_on_ties(spark):
    slots = spark.createDataFrame([("p", 0, 10, 10, 10, 0), ("p", 1, 10, 10, 10, 0)], SLOTS)
    demands = spark.createDataFrame([("p", 0, 1, 1, 1, 1, None), ("p", 1, 1, 1, 1, None, None)], DEMANDS)
    got = {r.process_id: r.slot_id for r in search.initial_placement(slots, demands, "id").collect()}
    assert got == {0: 1, 1: 0}


def test_ranks(spark):
    slots = spark.createDataFrame([("p", 0, 2, 2, 2, 100), ("p", 1, 2, 2, 2, 300), ("p", 2, 1, 1, 1, 5)], SLOTS)
    got = {r.slot_id: r.rank for r in pl.rank_slots(slots).collect()}
    assert got == {2: 1, 1: 2, 0: 3}


def test_replay_of_edits_reuses_freed_top_id(spark):
    slots = spark.createDataFrame([("p", 0, 4, 4, 4, 10), ("p", 1, 4, 4, 4, 10)], SLOTS)
    demands = spark.createDataFrame([("p", 0, 1, 1, 1, 1, 1)], DEMANDS)
    t = dt.datetime(2026, 1, 10)
    edits = spark.createDataFrame([
        (1, "p", t, "remove_computer", 1, None, None, None, None, None),
        (2, "p", t + dt.timedelta(hours=1), "add_computer", None, None, 8, None, None, None),
        (3, "p", t + dt.timedelta(hours=2), "remove_process", None, 7, None, None, None, None),
        (4, "nowhere", t, "add_computer", None, None, None, None, None, None),
    ], "edit_id long, problem_file string, edited_at timestamp_ntz, action string, computer_id long, "
       "process_id long, cpu_power long, memory long, network_bandwidth long, cost long")
    pools = spark.createDataFrame([("p",)], "pool string")
    s2, d2, counts = wi.apply_edits(slots, demands, edits, pools)
    assert sorted((r.slot_id, r.cpu, r.ram, r.cost) for r in s2.collect()) == [(0, 4, 4, 10), (1, 8, 32, 1400)]
    assert [(r.process_id, r.slot_id) for r in d2.collect()] == [(0, None)]
    assert [r.edits for r in counts.collect()] == [3]
    bulk = wi.add_slots(slots, edits, pools).where("edit_id IS NOT NULL").collect()
    assert [(r.slot_id, r.cpu, r.ram, r.disk, r.cost) for r in bulk] == [(2, 8, 32, 12, 1400)]
