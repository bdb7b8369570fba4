"""Placement reports over slots and demands: load, violations, cost, score, ranks.

``slots``: pool, slot_id, cpu, ram, disk, cost.
``demands``: pool, process_id, cpu, ram, disk, home_slot_id, slot_id (NULL = unplaced).

Scores follow the solver's rules: ``hard`` sums ``min(0, capacity - used)``
over every slot and resource, unweighted; ``soft`` is minus the cost of the
slots that host at least one process. All reports are grouped aggregates and
equi-joins on ``(pool, slot_id)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headroom.functions.ranking import rank_within

RESOURCES = ("cpu", "ram", "disk")


def _used(demands: DataFrame) -> DataFrame:
    return demands.groupBy("pool", "slot_id").agg(
        *[F.expr(f"sum({r}) AS {r}_used") for r in RESOURCES], F.expr("count(1) AS processes"))


_LOAD_COLUMNS = ["pool", "slot_id", *RESOURCES, *[f"{r}_used" for r in RESOURCES],
                 *[f"{r}_free" for r in RESOURCES], "processes", "in_use", "over"]


def slot_load(slots: DataFrame, demands: DataFrame) -> DataFrame:
    """Per slot: used, free, process count, in-use and over flags; plus an unplaced row per pool."""
    used = _used(demands)
    real = slots.join(used.where("slot_id IS NOT NULL"), ["pool", "slot_id"], "left").selectExpr(
        "pool", "slot_id", *RESOURCES,
        *[f"CAST(coalesce({r}_used, 0) AS BIGINT) AS {r}_used" for r in RESOURCES],
        "CAST(coalesce(processes, 0) AS BIGINT) AS processes",
    ).selectExpr(
        "*", *[f"{r} - {r}_used AS {r}_free" for r in RESOURCES], "processes > 0 AS in_use",
    ).selectExpr("*", "cpu_free < 0 OR ram_free < 0 OR disk_free < 0 AS over")

    pools = slots.select("pool").union(demands.select("pool")).distinct()
    unplaced = pools.join(used.where("slot_id IS NULL").drop("slot_id"), "pool", "left").selectExpr(
        "pool", "CAST(NULL AS BIGINT) AS slot_id", *[f"0L AS {r}" for r in RESOURCES],
        *[f"CAST(coalesce({r}_used, 0) AS BIGINT) AS {r}_used" for r in RESOURCES],
        "CAST(coalesce(processes, 0) AS BIGINT) AS processes",
    ).selectExpr(
        "*", *[f"-{r}_used AS {r}_free" for r in RESOURCES], "processes > 0 AS in_use", "false AS over")
    return real.select(*_LOAD_COLUMNS).unionByName(unplaced.select(*_LOAD_COLUMNS))


def capacity_violations(load: DataFrame) -> DataFrame:
    """One row per real slot and resource whose use exceeds capacity."""
    cells = "array(" + ", ".join(
        f"named_struct('resource', '{r}', 'capacity', {r}, 'demand', {r}_used)" for r in RESOURCES) + ")"
    return (
        load.where("slot_id IS NOT NULL")
        .selectExpr("pool", "slot_id", f"inline({cells})")
        .where("demand > capacity")
        .selectExpr("*", "capacity - demand AS penalty")
    )


def _pools(slots: DataFrame, demands: DataFrame) -> DataFrame:
    return slots.select("pool").union(demands.select("pool")).distinct()


def running_cost(slots: DataFrame, demands: DataFrame) -> DataFrame:
    """Per pool: slots hosting at least one process and their summed cost."""
    hosting = demands.where("slot_id IS NOT NULL").select("pool", "slot_id").distinct()
    used = slots.join(hosting, ["pool", "slot_id"], "left_semi")
    agg = used.groupBy("pool").agg(F.expr("count(1) AS slots_in_use"), F.expr("sum(cost) AS cost"))
    return _pools(slots, demands).join(agg, "pool", "left").selectExpr(
        "pool", "CAST(coalesce(slots_in_use, 0) AS BIGINT) AS slots_in_use",
        "CAST(coalesce(cost, 0) AS BIGINT) AS cost")


def score_from_load(load: DataFrame) -> DataFrame:
    """hard, soft and unplaced per pool from ``slot_load`` rows with a ``cost`` column."""
    hard = " + ".join(f"least(0, {r}_free)" for r in RESOURCES)
    return load.groupBy("pool").agg(
        F.expr(f"CAST(sum(CASE WHEN slot_id IS NOT NULL THEN {hard} ELSE 0 END) AS BIGINT) AS hard"),
        F.expr("CAST(-sum(CASE WHEN slot_id IS NOT NULL AND in_use THEN coalesce(cost, 0) ELSE 0 END) "
               "AS BIGINT) AS soft"),
        F.expr("CAST(sum(CASE WHEN slot_id IS NULL THEN processes ELSE 0 END) AS BIGINT) AS unplaced"),
    )


def load_with_cost(slots: DataFrame, demands: DataFrame) -> DataFrame:
    load = slot_load(slots, demands)
    return load.join(slots.select("pool", "slot_id", "cost"), ["pool", "slot_id"], "left")


def score_placement(slots: DataFrame, demands: DataFrame) -> DataFrame:
    """Hard and soft score of the current placement, and the unplaced count, per pool."""
    return score_from_load(load_with_cost(slots, demands))


def fleet_shortfall(slots: DataFrame, demands: DataFrame) -> DataFrame:
    """Per pool and resource: total capacity vs total demand (placed or not)."""
    cells = "inline(array(" + ", ".join(
        f"named_struct('resource', '{r}', 'v', {r})" for r in RESOURCES) + "))"
    cap = slots.selectExpr("pool", cells).groupBy("pool", "resource").agg(
        F.expr("sum(v) AS capacity"), F.expr("max(v) AS largest_slot"))
    dem = demands.selectExpr("pool", cells).groupBy("pool", "resource").agg(
        F.expr("sum(v) AS demand"), F.expr("max(v) AS largest_demand"))
    return cap.join(dem, ["pool", "resource"], "full").selectExpr(
        "pool", "resource",
        "CAST(coalesce(capacity, 0) AS BIGINT) AS capacity",
        "CAST(coalesce(demand, 0) AS BIGINT) AS demand",
        "CAST(greatest(coalesce(demand, 0) - coalesce(capacity, 0), 0) AS BIGINT) AS shortfall",
        "CAST(coalesce(largest_slot, 0) AS BIGINT) AS largest_slot",
        "CAST(coalesce(largest_demand, 0) AS BIGINT) AS largest_demand",
    )


def rank_processes(demands: DataFrame) -> DataFrame:
    """Difficulty cpu*ram*disk; rank 1 = easiest, ascending (difficulty, process_id) per pool."""
    d = demands.selectExpr("pool", "process_id", "cpu * ram * disk AS difficulty")
    return rank_within(d, ["pool"], ["difficulty", "process_id"], name="rank", start=1).select(
        "pool", "process_id", "difficulty", "rank")


def rank_slots(slots: DataFrame) -> DataFrame:
    """Strength cpu*ram*disk; rank by strength ascending, cost descending, slot_id ascending."""
    s = slots.selectExpr("pool", "slot_id", "cpu * ram * disk AS strength", "-cost AS _neg_cost")
    return rank_within(s, ["pool"], ["strength", "_neg_cost", "slot_id"], name="rank", start=1).select(
        "pool", "slot_id", "strength", "rank")


def placement_listing(demands: DataFrame) -> DataFrame:
    """'  Process <id> -> Computer <id>' (or '-> null') per demand."""
    return demands.selectExpr(
        "pool", "process_id",
        "concat('  Process ', CAST(process_id AS STRING), ' -> ', "
        "CASE WHEN slot_id IS NULL THEN 'null' ELSE concat('Computer ', CAST(slot_id AS STRING)) END) AS line",
    )


def recommend_moves(home: DataFrame, final: DataFrame) -> DataFrame:
    """Demands whose final slot differs (null-safely) from their home slot."""
    h = home.selectExpr("pool", "process_id", "home_slot_id AS from_slot_id")
    f = final.selectExpr("pool", "process_id", "slot_id AS to_slot_id")
    return h.join(f, ["pool", "process_id"]).where("NOT (from_slot_id <=> to_slot_id)")


def move_lines(moves: DataFrame) -> DataFrame:
    """One text line per move: 'Process <id>: Computer <from> -> Computer <to>' ('null' when unplaced)."""
    def computer(c: str) -> str:
        return f"CASE WHEN {c} IS NULL THEN 'null' ELSE concat('Computer ', CAST({c} AS STRING)) END"
    return moves.selectExpr(
        "pool", "process_id",
        f"concat('Process ', CAST(process_id AS STRING), ': ', {computer('from_slot_id')}, ' -> ', "
        f"{computer('to_slot_id')}) AS line")


def apply_moves(demands: DataFrame, moves: DataFrame) -> DataFrame:
    """Reassign demands named in ``moves`` (pool, process_id, to_slot_id); NULL target unplaces."""
    m = moves.selectExpr("pool", "process_id", "to_slot_id AS _to", "true AS _moved")
    cols = [c for c in demands.columns if c != "slot_id"]
    return demands.join(m, ["pool", "process_id"], "left").selectExpr(
        *cols, "CASE WHEN _moved THEN _to ELSE slot_id END AS slot_id", "coalesce(_moved, false) AS moved")
