"""Queries without an SQL statement, checked against brute-force versions and laws."""

import math
import os
import random

import pytest

from headroom.operators import placement as pl
from headroom.operators import search
from headroom.operators.rebalance import best_moves, rebalance_pools
from headroom.plans import forecast as pf
from headroom.plans import ingest as pi
from headroom.plans import placement as pp
from headroom.sources import problems as pr

from datasets import data_dir

SLOTS = "pool string, slot_id long, cpu long, ram long, disk long, cost long"
DEMANDS = "pool string, process_id long, cpu long, ram long, disk long, home_slot_id long, slot_id long"


def full_score(slots, placement, req):
    """Score of a placement by recomputing every slot (the rule stated plainly)."""
    hard = soft = 0
    for s, (cpu, ram, disk, cost) in slots.items():
        on = [p for p, t in placement.items() if t == s]
        used = [sum(req[p][i] for p in on) for i in range(3)]
        hard += sum(min(0, cap - u) for cap, u in zip((cpu, ram, disk), used))
        soft -= cost if on else 0
    return hard, soft


def brute_greedy(slots, req, start, order, home):
    placement = dict(start)
    for p in order:
        best = None
        for s in sorted(slots):
            trial = dict(placement)
            trial[p] = s
            key = (full_score(slots, trial, req), s == home.get(p), -s)
            if best is None or key > best[0]:
                best = (key, s)
        placement[p] = best[1]
    return placement


def random_problem(seed, n_slots=5, n_demands=14):
    rnd = random.Random(seed)
    slots = {i: (rnd.randint(2, 12), rnd.randint(4, 30), rnd.randint(1, 8), rnd.choice([0, 100, 250, 900]))
             for i in range(n_slots)}
    req, start = {}, {}
    for p in range(n_demands):
        req[p] = (rnd.randint(0, 5), rnd.randint(0, 12), rnd.randint(0, 4))
        start[p] = rnd.choice([None, None] + list(slots))
    return slots, req, start


def frames(spark, slots, req, start, pool="r"):
    s = spark.createDataFrame([(pool, k, *v) for k, v in slots.items()], SLOTS)
    d = spark.createDataFrame([(pool, p, *req[p], start[p], start[p]) for p in req], DEMANDS)
    return s, d


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("order", ["id", "decreasing"])
def test_greedy_matches_brute_force(spark, seed, order):
    slots, req, start = random_problem(seed)
    s, d = frames(spark, slots, req, start)
    got = {r.process_id: r.slot_id for r in search.initial_placement(s, d, order).collect()}
    unplaced = [p for p in req if start[p] is None]
    if order == "id":
        seq = sorted(unplaced)
    else:
        seq = sorted(unplaced, key=lambda p: (req[p][0] * req[p][1] * req[p][2], p), reverse=True)
    fixed = {p: t for p, t in start.items() if t is not None}
    want = brute_greedy(slots, req, fixed, seq, {p: start[p] for p in req})
    assert got == want


@pytest.mark.parametrize("seed", [4, 5])
def test_best_moves_match_full_rescoring(spark, seed):
    slots, req, start = random_problem(seed)
    s, d = frames(spark, slots, req, start)
    base = full_score(slots, {p: t for p, t in start.items()}, req)
    moves = best_moves(s, d, k=1000).collect()
    assert len(moves) == len(slots) * len(req) - sum(1 for t in start.values() if t is not None)
    for m in moves:
        trial = dict(start)
        trial[m.process_id] = m.to_slot_id
        after = full_score(slots, trial, req)
        assert (m.delta_hard, m.delta_soft) == (after[0] - base[0], after[1] - base[1])
    keys = [(-m.delta_hard, -m.delta_soft, m.process_id, m.to_slot_id) for m in moves]
    assert keys == sorted(keys) and [m.rank for m in moves] == list(range(1, len(moves) + 1))


def test_solved_problems_obey_the_laws(spark):
    folder = data_dir("sf0.1")
    solved = pp.solve_placement_problems(spark, folder).collect()
    demands = pp.problem_demands(spark, folder)
    assert len(solved) == demands.count()
    assert all(r.slot_id is not None for r in solved)
    start = {r.pool: (r.hard, r.soft) for r in pl.score_placement(
        pp.problem_slots(spark, folder),
        demands.drop("slot_id").join(pp.initial_placement_decreasing(spark, folder), ["pool", "process_id"])).collect()}
    for r in solved:
        assert (r.hard, r.soft) >= start[r.pool]
    final = demands.drop("slot_id").join(pp.rebalance_placements(spark, folder), ["pool", "process_id"])
    moves = best_moves(pp.problem_slots(spark, folder), final, k=1).collect()
    assert not any(m.delta_hard > 0 or (m.delta_hard == 0 and m.delta_soft > 0) for m in moves)


def test_best_plan_is_a_complete_top_plan(spark):
    folder = data_dir("sf0.1")
    best = {r.pool: r for r in pp.best_plan(spark, folder).collect()}
    assert best and all(r.plan in ("home", "first_fit", "decreasing", "rebalanced") for r in best.values())
    rebal = pl.score_placement(pp.problem_slots(spark, folder),
                               pp.problem_demands(spark, folder).drop("slot_id")
                               .join(pp.rebalance_placements(spark, folder), ["pool", "process_id"])).collect()
    for r in rebal:
        assert (best[r.pool].hard, best[r.pool].soft) >= (r.hard, r.soft)


def test_problem_export_round_trips(spark):
    folder = data_dir("sf0.1")
    exported = pp.export_placement_problems(spark, folder)
    for a, b in [(pr.problem_slots(exported), pp.problem_slots(spark, folder)),
                 (pr.problem_demands(exported), pp.problem_demands(spark, folder))]:
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_quantiles_are_observed_values_within_rank(spark):
    folder = data_dir("sf0.01")
    clean = pf.clean_counter_samples(spark, folder).toPandas()
    got = pf.approx_used_quantiles(spark, folder).toPandas()
    for r in got.itertuples():
        values = sorted(clean[(clean.worker == r.worker) & (clean.counter == r.counter)].used)
        assert len(values) == r.n
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            exact = math.ceil(q * r.n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - exact) for k in ranks) <= 0.01 * r.n + 1e-9


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_counter_log_line_is_parsed_or_rejected(spark, scale):
    folder = data_dir(scale)
    lines = spark.read.parquet(os.path.join(folder, "log_lines.parquet")).where(
        "file_name LIKE '%/cpu.csv' OR file_name LIKE '%/RAM.csv' OR file_name LIKE '%/DISK.csv'")
    parsed = pi.ingest_cpu_log(spark, folder).unionByName(pi.ingest_ram_log(spark, folder)) \
        .unionByName(pi.ingest_disk_log(spark, folder)).select("file_name", "line_no")
    rejected = pi.log_line_rejects(spark, folder).where("file_name NOT LIKE '%-RAM.csv' AND "
                                                        "file_name NOT LIKE '%-DISK.csv'").select("file_name", "line_no")
    assert parsed.intersect(rejected).count() == 0
    both = parsed.unionByName(rejected)
    assert both.count() == lines.count() and both.distinct().count() == lines.count()


def test_fleet_recommendation_laws(spark):
    from headroom.plans import recommendation as prc

    folder = data_dir("sf0.01")
    slots, demands = prc._from_samples(spark, folder)
    final = rebalance_pools(slots, demands)
    placed = demands.drop("slot_id").join(final, ["pool", "process_id"])
    assert final.count() == demands.count() and final.where("slot_id IS NULL").count() == 0
    home = {r.pool: (r.hard, r.soft) for r in pl.score_placement(slots, demands).collect()}
    after = {r.pool: (r.hard, r.soft) for r in pl.score_placement(slots, placed).collect()}
    moved = {r.pool for r in prc.recommend(slots, demands).collect()}
    for pool, score in after.items():
        assert score >= home[pool]
        if pool in moved:
            assert score > home[pool]
    moves = best_moves(slots, placed, k=1).collect()
    assert not any(m.delta_hard > 0 or (m.delta_hard == 0 and m.delta_soft > 0) for m in moves)
    left = prc.remaining_overload(spark, folder)
    assert left.count() == pl.capacity_violations(pl.slot_load(slots, placed)).count()


def test_wide_report_follows_the_long_report(spark):
    from headroom.plans import attribution as pa

    folder = data_dir("sf0.01")
    long = pa.attribution_report(spark, folder).toPandas()
    wide = pa.contribution_wide(spark, folder).toPandas()
    assert len(wide) == long.groupby(["worker", "counter", "period"]).ngroups
    for r in wide.itertuples():
        g = long[(long.worker == r.worker) & (long.counter == r.counter) & (long.period == r.period)]
        g = g.sort_values("position")
        assert list(r.processes) == list(g.process)
        for pct, frac in zip(r.percents, g.contribution):
            assert (pct is None and frac != frac) or abs(pct - 100 * frac) < 1e-9
        assert r.header.split(",")[:2] == ["worker", "period"] and r.line.split(",")[0] == r.worker


def test_worker_risk_overview_counts_its_inputs(spark):
    from headroom.plans import attribution as pa
    from headroom.plans import recommendation as prc

    folder = data_dir("sf0.01")
    verdicts = pf.threshold_crossed(spark, folder).toPandas()
    over = pa.overloaded_periods(spark, folder).toPandas()
    got = {r.worker: r for r in prc.worker_risk_overview(spark, folder).collect()}
    assert set(got) == set(verdicts.worker) | set(over.worker)
    for w, r in got.items():
        v = verdicts[(verdicts.worker == w) & verdicts.crossed]
        o = over[over.worker == w]
        assert r.crossed_series == len(v) and r.crossed_counters == sorted(set(v.counter))
        assert r.overloaded_groups == len(o) and r.overloaded_periods == sorted(set(o.period))


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_edit_replay_matches_plain_python(spark, scale):
    import pandas as pd

    from headroom.plans import whatif as pw

    from datasets import duck

    folder = data_dir(scale)
    con = duck(folder)
    problems = con.execute("SELECT problem_file, computer_list, process_list FROM placement_problems").fetchall()
    edits = con.execute("SELECT * FROM fleet_edits ORDER BY edited_at, edit_id").df()
    want = {}
    for pool, computers, processes in problems:
        slots = {c["id"]: (c["cpu_power"], c["memory"], c["network_bandwidth"], c["cost"]) for c in computers}
        req = {p["id"]: (p["required_cpu_power"], p["required_memory"], p["required_network_bandwidth"]) for p in processes}
        at = {p["id"]: (p["computer_id"] if p["computer_id"] in slots else None) for p in processes}
        mine = edits[edits.problem_file == pool]
        for e in mine.itertuples():
            def size(v, d):
                return d if pd.isna(v) else int(v)
            if e.action == "add_computer":
                slots[max(slots) + 1 if slots else 0] = (size(e.cpu_power, 12), size(e.memory, 32),
                                                         size(e.network_bandwidth, 12), size(e.cost, 1400))
            elif e.action == "remove_computer" and not pd.isna(e.computer_id) and int(e.computer_id) in slots:
                gone = int(e.computer_id)
                del slots[gone]
                at = {p: (None if t == gone else t) for p, t in at.items()}
            elif e.action == "add_process":
                new = max(req) + 1 if req else 0
                req[new] = (size(e.cpu_power, 3), size(e.memory, 8), size(e.network_bandwidth, 3))
                at[new] = None
            elif e.action == "remove_process" and not pd.isna(e.process_id):
                req.pop(int(e.process_id), None)
                at.pop(int(e.process_id), None)
        hard, soft = full_score(slots, at, req)
        unplaced = sum(1 for t in at.values() if t is None)
        want[pool] = (len(mine), len(slots), len(req), unplaced, hard, soft)
    got = {r.pool: (r.edits, r.slots, r.demands, r.unplaced, r.hard, r.soft)
           for r in pw.apply_fleet_edits(spark, folder).collect()}
    assert got == want
