"""Placement search per pool: greedy initial placement and local-search rebalancing.

Placing a process depends on every placement before it, so a pool is solved
as one unit: slots and demands are co-grouped by ``pool`` and each group runs
a vectorised NumPy evaluation of all its candidate moves. Pools are solved in
parallel across the cluster; a pool is one placement problem (one input row),
so a task holds exactly what its input row already held.

Scores follow ``headroom.operators.placement``: ``hard`` sums
``min(0, capacity - used)`` over slots and resources, ``soft`` is minus the cost
of the slots in use. Scores compare hard first, then soft; higher is better.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

RES = ["cpu", "ram", "disk"]

PLACEMENT_SCHEMA = "pool string, process_id long, slot_id long"

# Score used to mask moves that do not exist (a demand onto its own slot).
_NEVER = np.iinfo(np.int64).min // 4

# Candidate moves scored at once (demands x slots), to bound task memory.
MOVE_BLOCK = 2_000_000


class _Pool:
    """Slots and demands of one pool as arrays, with incremental loads."""

    def __init__(self, slots: pd.DataFrame, demands: pd.DataFrame):
        slots = slots.sort_values("slot_id", kind="stable").reset_index(drop=True)
        self.slot_ids = slots["slot_id"].to_numpy(dtype=np.int64)
        self.cap = slots[RES].to_numpy(dtype=np.int64) if len(slots) else np.zeros((0, 3), np.int64)
        self.cost = slots["cost"].fillna(0).to_numpy(dtype=np.int64)
        demands = demands.sort_values("process_id", kind="stable").reset_index(drop=True)
        self.demands = demands
        self.req = demands[RES].fillna(0).to_numpy(dtype=np.int64)
        index = {int(s): i for i, s in enumerate(self.slot_ids)}
        self.at = np.array([index.get(int(s), -1) if pd.notna(s) else -1 for s in demands["slot_id"]],
                           dtype=np.int64)
        self.home = np.array([index.get(int(s), -1) if pd.notna(s) else -1
                              for s in demands.get("home_slot_id", demands["slot_id"])], dtype=np.int64)
        self.used = np.zeros_like(self.cap)
        self.count = np.zeros(len(self.slot_ids), dtype=np.int64)
        placed = self.at >= 0
        np.add.at(self.used, self.at[placed], self.req[placed])
        np.add.at(self.count, self.at[placed], 1)

    def place(self, d: int, t: int) -> None:
        s = self.at[d]
        if s >= 0:
            self.used[s] -= self.req[d]
            self.count[s] -= 1
        if t >= 0:
            self.used[t] += self.req[d]
            self.count[t] += 1
        self.at[d] = t

    def gain_on(self, req: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Score change of adding ``req`` (rows) to every slot: (hard, soft), shape (len(req), S)."""
        free = self.cap - self.used                       # S x 3
        after = free[None, :, :] - req[:, None, :]        # D x S x 3
        hard = (np.minimum(after, 0) - np.minimum(free, 0)[None, :, :]).sum(axis=2)
        soft = np.where(self.count == 0, -self.cost, 0)[None, :].repeat(len(req), axis=0)
        return hard, soft

    def gain_off(self, ds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Score change of removing each demand in ``ds`` from its slot."""
        s = self.at[ds]
        hard = np.zeros(len(ds), dtype=np.int64)
        soft = np.zeros(len(ds), dtype=np.int64)
        on = s >= 0
        if on.any():
            free = self.cap[s[on]] - self.used[s[on]]
            hard[on] = (np.minimum(free + self.req[ds[on]], 0) - np.minimum(free, 0)).sum(axis=1)
            soft[on] = np.where(self.count[s[on]] == 1, self.cost[s[on]], 0)
        return hard, soft

    def move_table(self, ds: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """(delta_hard, delta_soft) of moving demands ``ds`` (default all) to every slot; own slot masked."""
        if ds is None:
            ds = np.arange(len(self.req))
        oh, os_ = self.gain_off(ds)
        # Targets other than the own slot do not hold the demand, so adding it
        # there is scored on the current loads; the own slot is masked.
        nh, ns = self.gain_on(self.req[ds])
        dh = nh + oh[:, None]
        dsf = ns + os_[:, None]
        own = self.at[ds][:, None] == np.arange(len(self.slot_ids))[None, :]
        dh = np.where(own, _NEVER, dh)
        dsf = np.where(own, _NEVER, dsf)
        return dh, dsf

    def movable(self) -> np.ndarray:
        """Demands that can have an improving move.

        Moving a demand changes hard only by relieving its own slot (it cannot
        raise hard elsewhere) and changes soft only by emptying its slot. So
        only demands on a slot overloaded in a resource they use, or alone on a
        slot with a cost, can improve; every other move scores <= (0, 0).
        """
        placed = self.at >= 0
        s = np.clip(self.at, 0, None)
        over = (self.cap - self.used) < 0
        relieves = (over[s] & (self.req > 0)).any(axis=1)
        empties = (self.count[s] == 1) & (self.cost[s] > 0)
        return np.flatnonzero(placed & (relieves | empties))

    def slot_of(self, positions: np.ndarray) -> pd.array:
        """Slot ids for slot positions, NA for -1 (unplaced)."""
        return pd.array([int(self.slot_ids[p]) if p >= 0 else None for p in positions], dtype="Int64")

    def result(self) -> pd.DataFrame:
        return pd.DataFrame({
            "pool": self.demands["pool"].to_numpy(),
            "process_id": self.demands["process_id"].to_numpy(dtype=np.int64),
            "slot_id": self.slot_of(self.at),
        })


def _best_index(dh: np.ndarray, dsf: np.ndarray, prefer: np.ndarray | None = None) -> int:
    """Index of the best (hard, soft) entry; ties to ``prefer`` then to the lowest index."""
    top_h = dh.max()
    cand = dh == top_h
    top_s = dsf[cand].max()
    cand &= dsf == top_s
    if prefer is not None and (cand & prefer).any():
        cand &= prefer
    return int(np.flatnonzero(cand)[0])


def _greedy(pool: _Pool, order: list[int]) -> None:
    """Place each listed demand on the slot that scores best at that moment."""
    if len(pool.slot_ids) == 0:
        return
    for d in order:
        h, s = pool.gain_on(pool.req[d:d + 1])
        prefer = np.arange(len(pool.slot_ids)) == pool.home[d]
        pool.place(d, _best_index(h[0], s[0], prefer))


def _unplaced_order(pool: _Pool, order: str) -> list[int]:
    free = np.flatnonzero(pool.at < 0)
    if order == "id":
        return list(free)
    if order == "decreasing":
        ids = pool.demands["process_id"].to_numpy(dtype=np.int64)
        difficulty = pool.req[:, 0] * pool.req[:, 1] * pool.req[:, 2]
        keys = sorted(free, key=lambda d: (int(difficulty[d]), int(ids[d])), reverse=True)
        return keys
    raise ValueError(f"unknown placement order: {order!r}")


def _best_targets(pool: _Pool, ds: np.ndarray):
    """Best target slot of each demand in ``ds``, with its deltas; scored in blocks."""
    n_slots = max(len(pool.slot_ids), 1)
    step = max(1, MOVE_BLOCK // n_slots)
    out_t, out_h, out_s = [], [], []
    for i in range(0, len(ds), step):
        block = ds[i:i + step]
        dh, dsf = pool.move_table(block)
        # Best per row: highest hard, then soft, then lowest slot position.
        top_h = dh.max(axis=1, keepdims=True)
        soft = np.where(dh == top_h, dsf, _NEVER)
        t = soft.argmax(axis=1)
        out_t.append(t)
        out_h.append(dh[np.arange(len(block)), t])
        out_s.append(dsf[np.arange(len(block)), t])
    return np.concatenate(out_t), np.concatenate(out_h), np.concatenate(out_s)


def _rebalance(pool: _Pool) -> None:
    """Rounds of strictly improving single moves until no move improves.

    Every round raises the score, which is bounded, so the search ends by itself.

    Each round scores the best target of every demand that can improve (see
    ``_Pool.movable``) and applies, best first, every such move whose two
    slots no earlier move of the round touched: moves on disjoint slots do
    not change each other's deltas, so the round's gain is their sum.
    """
    if len(pool.slot_ids) == 0 or len(pool.req) == 0:
        return
    while True:
        ds = pool.movable()
        if len(ds) == 0:
            return
        t, h, sf = _best_targets(pool, ds)
        good = (h > 0) | ((h == 0) & (sf > 0))
        if not good.any():
            return
        ds, t, h, sf = ds[good], t[good], h[good], sf[good]
        order = np.lexsort((t, ds, -sf, -h))
        touched = np.zeros(len(pool.slot_ids), dtype=bool)
        for k in order:
            src, dst = pool.at[ds[k]], t[k]
            if touched[src] or touched[dst]:
                continue
            pool.place(int(ds[k]), int(dst))
            touched[src] = touched[dst] = True


def settle(slots: pd.DataFrame, placed: pd.DataFrame) -> pd.DataFrame:
    """``placed`` with the slots that its processes have once no single move improves the score."""
    pool = _Pool(slots, placed)
    _rebalance(pool)
    known = pool.at >= 0
    moved = pool.demands.astype({"slot_id": "Int64"})
    moved.loc[known, "slot_id"] = pool.slot_ids[pool.at[known]]
    return moved


def _solve(order: str | None, rebalance: bool):
    def run(slots: pd.DataFrame, demands: pd.DataFrame) -> pd.DataFrame:
        if len(demands) == 0:
            return pd.DataFrame({"pool": [], "process_id": [], "slot_id": []})
        pool = _Pool(slots, demands)
        if order is not None:
            _greedy(pool, _unplaced_order(pool, order))
        if rebalance:
            _rebalance(pool)
        return pool.result()
    return run


def _cogroup(slots: DataFrame, demands: DataFrame, fn, schema: str) -> DataFrame:
    # Fresh aliases: slots and demands often share lineage (both built from the
    # same tables), and co-grouping needs two distinct key attributes.
    s = slots.selectExpr("pool AS pool", "slot_id", *RES, "cost")
    home = "home_slot_id" if "home_slot_id" in demands.columns else "slot_id"
    d = demands.selectExpr("pool AS pool", "process_id", *RES, "slot_id", f"{home} AS home_slot_id")
    return s.groupBy("pool").cogroup(d.groupBy("pool")).applyInPandas(fn, schema)


def initial_placement(slots: DataFrame, demands: DataFrame, order: str = "id") -> DataFrame:
    """Place every unplaced demand greedily (``order`` = 'id' or 'decreasing').

    Each goes to the slot with the best (hard, soft) given the placements so
    far; ties go to its home slot, then to the lowest slot id. Placed demands
    stay; everything is placed, fitting or not, when the pool has a slot.
    """
    if order not in ("id", "decreasing"):
        raise ValueError(f"unknown placement order: {order!r}")
    return _cogroup(slots, demands, _solve(order, False), PLACEMENT_SCHEMA)


def rebalance(slots: DataFrame, demands: DataFrame, place_first: str | None = None) -> DataFrame:
    """Improve each pool's placement by best improving single moves until none is left.

    The score never falls (only strictly improving moves are taken); when the
    search stops, no single move of one demand to another slot of its pool
    improves the score. For pools too large for one task see
    ``headroom.operators.rebalance``.
    """
    return _cogroup(slots, demands, _solve(place_first, True), PLACEMENT_SCHEMA)


PLANS_SCHEMA = "pool string, plan string, process_id long, slot_id long"


def candidate_plans(slots: DataFrame, demands: DataFrame) -> DataFrame:
    """First-fit, hardest-first and rebalanced placements of every pool in one pass.

    Rows: pool, plan ('first_fit', 'decreasing', 'rebalanced'), process_id, slot_id.
    The rebalanced plan starts from the hardest-first placement.
    """
    def run(slots_pdf: pd.DataFrame, demands_pdf: pd.DataFrame) -> pd.DataFrame:
        if len(demands_pdf) == 0:
            return pd.DataFrame({"pool": [], "plan": [], "process_id": [], "slot_id": []})
        out = []
        first = _Pool(slots_pdf, demands_pdf)
        _greedy(first, _unplaced_order(first, "id"))
        out.append(first.result().assign(plan="first_fit"))
        hardest = _Pool(slots_pdf, demands_pdf)
        _greedy(hardest, _unplaced_order(hardest, "decreasing"))
        out.append(hardest.result().assign(plan="decreasing"))
        _rebalance(hardest)
        out.append(hardest.result().assign(plan="rebalanced"))
        return pd.concat(out)[["pool", "plan", "process_id", "slot_id"]]
    return _cogroup(slots, demands, run, PLANS_SCHEMA)
