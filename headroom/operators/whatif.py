"""What-if edits to placement problems: add or remove computers and processes.

Edits are rows ``(edit_id, problem_file, edited_at, action, computer_id,
process_id, cpu_power, memory, network_bandwidth, cost)`` applied per pool
(``pool = problem_file``) in ``(edited_at, edit_id)`` order. Each bulk operator
handles one action as a set operation; ``apply_edits`` replays every action in
order, which is sequential within a pool (an id freed by a removal can be
reused by a later addition), so each pool is replayed in its own group.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headroom.functions.ranking import rank_within
from headroom.session import written

# Sizes given to added computers and processes when an edit leaves them out.
SLOT_DEFAULTS = {"cpu": 12, "ram": 32, "disk": 12, "cost": 1400}
DEMAND_DEFAULTS = {"cpu": 3, "ram": 8, "disk": 3}

_SLOTS = ["pool", "slot_id", "cpu", "ram", "disk", "cost"]
_DEMANDS = ["pool", "process_id", "cpu", "ram", "disk", "home_slot_id", "slot_id"]


def _edits_of(edits: DataFrame, action: str, pools: DataFrame) -> DataFrame:
    return edits.where(f"action = '{action}'").selectExpr("problem_file AS pool", "*") \
        .drop("problem_file").join(pools, "pool", "left_semi")


def add_slots(slots: DataFrame, edits: DataFrame, pools: DataFrame) -> DataFrame:
    """Slots after the queued ``add_computer`` edits, new ids continuing from the pool's max."""
    adds = _edits_of(edits, "add_computer", pools)
    ranked = rank_within(adds, ["pool"], ["edited_at", "edit_id"], name="_k", start=1)
    top = slots.groupBy("pool").agg(F.expr("max(slot_id) AS _top"))
    d = SLOT_DEFAULTS
    new = ranked.join(top, "pool", "left").selectExpr(
        "pool", "coalesce(_top, -1) + _k AS slot_id",
        f"coalesce(cpu_power, {d['cpu']}L) AS cpu", f"coalesce(memory, {d['ram']}L) AS ram",
        f"coalesce(network_bandwidth, {d['disk']}L) AS disk", f"coalesce(cost, {d['cost']}L) AS cost",
        "edit_id")
    return slots.selectExpr(*_SLOTS, "CAST(NULL AS BIGINT) AS edit_id").unionByName(new)


def remove_slots(slots: DataFrame, demands: DataFrame, edits: DataFrame,
                 pools: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(demands, remaining slots) after ``remove_computer`` edits; displaced demands become unplaced."""
    gone = _edits_of(edits, "remove_computer", pools).selectExpr(
        "pool AS g_pool", "computer_id AS g_slot").distinct()
    kept = slots.join(gone, F.expr("pool = g_pool AND slot_id = g_slot"), "left_anti")
    d = demands.join(gone, F.expr("pool = g_pool AND slot_id = g_slot"), "left").selectExpr(
        "pool", "process_id", "home_slot_id",
        "CASE WHEN g_slot IS NULL THEN slot_id END AS slot_id",
        "g_slot IS NOT NULL AS unplaced_by_edit")
    return d, kept


def add_processes(demands: DataFrame, edits: DataFrame, pools: DataFrame) -> DataFrame:
    """Demands after ``add_process`` edits: new, unplaced, ids continuing from the pool's max."""
    adds = _edits_of(edits, "add_process", pools)
    ranked = rank_within(adds, ["pool"], ["edited_at", "edit_id"], name="_k", start=1)
    top = demands.groupBy("pool").agg(F.expr("max(process_id) AS _top"))
    d = DEMAND_DEFAULTS
    new = ranked.join(top, "pool", "left").selectExpr(
        "pool", "coalesce(_top, -1) + _k AS process_id",
        f"coalesce(cpu_power, {d['cpu']}L) AS cpu", f"coalesce(memory, {d['ram']}L) AS ram",
        f"coalesce(network_bandwidth, {d['disk']}L) AS disk",
        "CAST(NULL AS BIGINT) AS home_slot_id", "CAST(NULL AS BIGINT) AS slot_id", "edit_id")
    return demands.selectExpr(*_DEMANDS, "CAST(NULL AS BIGINT) AS edit_id").unionByName(new)


def remove_processes(demands: DataFrame, edits: DataFrame, pools: DataFrame) -> DataFrame:
    """Demands left after ``remove_process`` edits (a twice-named process goes once)."""
    gone = _edits_of(edits, "remove_process", pools).selectExpr(
        "pool AS g_pool", "process_id AS g_id").distinct()
    return demands.join(gone, F.expr("pool = g_pool AND process_id = g_id"), "left_anti").select(*_DEMANDS)


_STATE_SCHEMA = ("pool string, kind string, id long, cpu long, ram long, disk long, cost long, "
                 "slot_id long, edits long")


def _replay(pdf: pd.DataFrame) -> pd.DataFrame:
    """Apply one pool's edits in order to its slots and demands."""
    pool = pdf["pool"].iloc[0]
    slots = {int(r.id): [r.cpu, r.ram, r.disk, r.cost] for r in pdf[pdf.kind == "slot"].itertuples()}
    procs = {int(r.id): [r.cpu, r.ram, r.disk, None if pd.isna(r.slot_id) else int(r.slot_id)]
             for r in pdf[pdf.kind == "demand"].itertuples()}
    edits = pdf[pdf.kind == "edit"].sort_values(["edited_at", "edit_id"], kind="stable")

    def size(v, default):
        return default if pd.isna(v) else int(v)

    for e in edits.itertuples():
        if e.action == "add_computer":
            new = max(slots) + 1 if slots else 0
            d = SLOT_DEFAULTS
            slots[new] = [size(e.cpu, d["cpu"]), size(e.ram, d["ram"]), size(e.disk, d["disk"]),
                          size(e.cost, d["cost"])]
        elif e.action == "remove_computer" and not pd.isna(e.computer_id):
            gone = int(e.computer_id)
            if slots.pop(gone, None) is not None:
                for p in procs.values():
                    if p[3] == gone:
                        p[3] = None
        elif e.action == "add_process":
            new = max(procs) + 1 if procs else 0
            d = DEMAND_DEFAULTS
            procs[new] = [size(e.cpu, d["cpu"]), size(e.ram, d["ram"]), size(e.disk, d["disk"]), None]
        elif e.action == "remove_process" and not pd.isna(e.process_id):
            procs.pop(int(e.process_id), None)

    rows = [(pool, "slot", k, *v, None, None) for k, v in slots.items()]
    rows += [(pool, "demand", k, v[0], v[1], v[2], None, v[3], None) for k, v in procs.items()]
    rows.append((pool, "meta", None, None, None, None, None, None, len(edits)))
    out = pd.DataFrame(rows, columns=["pool", "kind", "id", "cpu", "ram", "disk", "cost", "slot_id", "edits"])
    for c in ["id", "cpu", "ram", "disk", "cost", "slot_id", "edits"]:
        out[c] = out[c].astype("Int64")
    return out


def apply_edits(slots: DataFrame, demands: DataFrame, edits: DataFrame,
                pools: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Replay every edit in order per pool: (slots, demands, edit counts) after the edits."""
    e = edits.selectExpr("problem_file AS pool", "*").drop("problem_file").join(pools, "pool", "left_semi")
    cols = ("pool, kind, id, cpu, ram, disk, cost, slot_id, action, computer_id, process_id, "
            "edited_at, edit_id").split(", ")
    null_edit = ["CAST(NULL AS STRING) AS action", "CAST(NULL AS BIGINT) AS computer_id",
                 "CAST(NULL AS BIGINT) AS process_id", "CAST(NULL AS TIMESTAMP_NTZ) AS edited_at",
                 "CAST(NULL AS BIGINT) AS edit_id"]
    log = (
        slots.selectExpr("pool AS pool", "'slot' AS kind", "slot_id AS id", "cpu", "ram", "disk", "cost",
                         "CAST(NULL AS BIGINT) AS slot_id", *null_edit)
        .unionByName(demands.selectExpr("pool AS pool", "'demand' AS kind", "process_id AS id", "cpu", "ram",
                                        "disk", "CAST(NULL AS BIGINT) AS cost", "slot_id", *null_edit))
        .unionByName(e.selectExpr("pool", "'edit' AS kind", "CAST(NULL AS BIGINT) AS id", "cpu_power AS cpu",
                                  "memory AS ram", "network_bandwidth AS disk", "cost",
                                  "CAST(NULL AS BIGINT) AS slot_id", "action", "computer_id", "process_id",
                                  "CAST(edited_at AS TIMESTAMP_NTZ) AS edited_at", "edit_id"))
        .select(*cols)
    )
    # Every pool gets a row, so problems without any rows are still reported.
    marker = pools.selectExpr("pool AS pool", "'pool' AS kind", *[
        f"CAST(NULL AS {t}) AS {c}" for c, t in
        [("id", "BIGINT"), ("cpu", "BIGINT"), ("ram", "BIGINT"), ("disk", "BIGINT"), ("cost", "BIGINT"),
         ("slot_id", "BIGINT"), ("action", "STRING"), ("computer_id", "BIGINT"), ("process_id", "BIGINT"),
         ("edited_at", "TIMESTAMP_NTZ"), ("edit_id", "BIGINT")]])
    state = written(log.unionByName(marker).groupBy("pool").applyInPandas(_replay, _STATE_SCHEMA), "edited-problems")
    new_slots = state.where("kind = 'slot'").selectExpr(
        "pool", "id AS slot_id", "cpu", "ram", "disk", "cost")
    new_demands = state.where("kind = 'demand'").selectExpr(
        "pool", "id AS process_id", "cpu", "ram", "disk", "slot_id AS home_slot_id", "slot_id")
    counts = state.where("kind = 'meta'").selectExpr("pool", "edits")
    return new_slots, new_demands, counts
