"""Placement slots and demands built from usage samples and the worker inventory.

A slot is a worker in one part of the day that has data; a demand is one
process's mean use on a worker in a part of the day, in slot units (CPU
cores, RAM MB, disk GB). Pools come from the inventory (the worker's
cluster): processes may move among the slots of their pool.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headroom.functions.periods import period_id_sql, period_name_sql
from headroom.functions.ranking import rank_within
from headroom.operators.placement import RESOURCES, slot_load

# Unit conversions from sample values to slot units: CPU percent of the
# worker's cores, RAM bytes to MB, DISK bytes to GB.
CPU_PERCENT = 0.01
RAM_BYTES_PER_UNIT = 1e6
DISK_BYTES_PER_UNIT = 1e9

SLOT_COLUMNS = ["pool", "slot_id", "worker", "period", "cpu", "ram", "disk", "cost"]
DEMAND_COLUMNS = ["pool", "process_id", "worker", "period", "process", "cpu", "ram", "disk",
                  "home_slot_id", "slot_id"]


def build_slots(samples: DataFrame, workers: DataFrame) -> DataFrame:
    """One slot per listed worker and part of the day with at least one sample.

    A capacity counts only for counters the pair has samples of; the others
    stay 0. ``slot_id = 4 * worker_id + period_id``.
    """
    seen = samples.selectExpr(
        "worker", f"{period_name_sql('ts')} AS period", f"{period_id_sql('ts')} AS period_id", "counter",
    ).groupBy("worker", "period", "period_id").agg(
        *[F.expr(f"max(counter = '{c}') AS has_{c.lower()}") for c in ("CPU", "RAM", "DISK")])
    return seen.join(workers, "worker").selectExpr(
        "pool", "4 * worker_id + period_id AS slot_id", "worker", "period",
        "CASE WHEN has_cpu THEN cpu ELSE 0L END AS cpu",
        "CASE WHEN has_ram THEN ram ELSE 0L END AS ram",
        "CASE WHEN has_disk THEN disk ELSE 0L END AS disk",
        "coalesce(cost, 0L) AS cost",
    )


def build_demands(means: DataFrame, workers: DataFrame, legacy_disk: bool = False) -> DataFrame:
    """One demand per listed worker, part of the day and process, placed on its home slot.

    ``means`` is ``mean_demand`` output (per worker, counter, period, process).
    Counters are matched by process name; values are truncated toward zero.
    ``process_id`` numbers a pool's demands by (home slot, process name).

    ``legacy_disk`` is for disk tables that don't count bytes: the demand is then
    nine tenths of the mean.
    """
    disk = "m_disk / 10 * 9" if legacy_disk else f"m_disk / {DISK_BYTES_PER_UNIT!r}D"
    by_counter = means.groupBy("worker", "period", "period_id", "process").agg(
        *[F.expr(f"max(CASE WHEN counter = '{c}' THEN mean_value END) AS m_{c.lower()}")
          for c in ("CPU", "RAM", "DISK")])
    d = by_counter.join(workers, "worker").selectExpr(
        "pool", "worker", "period", "process",
        f"coalesce(CAST(m_cpu * {CPU_PERCENT!r}D * cpu AS BIGINT), 0L) AS cpu",
        f"coalesce(CAST(m_ram / {RAM_BYTES_PER_UNIT!r}D AS BIGINT), 0L) AS ram",
        f"coalesce(CAST({disk} AS BIGINT), 0L) AS disk",
        "4 * worker_id + period_id AS home_slot_id",
    )
    ranked = rank_within(d, ["pool"], ["home_slot_id", "process"], name="process_id", start=1)
    return ranked.selectExpr(*DEMAND_COLUMNS[:-1], "home_slot_id AS slot_id")


def home_placement_score(slots: DataFrame, demands: DataFrame) -> DataFrame:
    """Score of every pool with each demand on its home slot, with counts."""
    load = slot_load(slots.select("pool", "slot_id", *RESOURCES, "cost"),
                     demands.select("pool", "process_id", *RESOURCES, "home_slot_id", "slot_id"))
    real = load.where("slot_id IS NOT NULL").join(slots.select("pool", "slot_id", "cost"), ["pool", "slot_id"])
    hard = " + ".join(f"least(0, {r}_free)" for r in RESOURCES)
    agg = real.groupBy("pool").agg(
        F.expr(f"CAST(sum({hard}) AS BIGINT) AS hard"),
        F.expr("CAST(-sum(CASE WHEN in_use THEN cost ELSE 0 END) AS BIGINT) AS soft"),
        F.expr("count(1) AS slots"),
        F.expr("CAST(sum(processes) AS BIGINT) AS demands"),
        F.expr("count_if(over) AS overloaded_slots"),
    )
    return agg.select("pool", "hard", "soft", "slots", "demands", "overloaded_slots")


def moved_demands(slots: DataFrame, demands: DataFrame, final: DataFrame) -> DataFrame:
    """Demands whose final slot differs from home, with the new worker and period."""
    # Fresh aliases: the three inputs share lineage, so join keys are renamed.
    target = slots.selectExpr("pool AS t_pool", "slot_id AS t_slot", "worker AS new_worker",
                              "period AS new_period")
    f = final.selectExpr("pool AS f_pool", "process_id AS f_id", "slot_id AS f_slot")
    d = demands.selectExpr("pool AS d_pool", "process_id AS d_id", "worker AS d_worker",
                           "period AS d_period", "process AS d_process", "home_slot_id AS d_home")
    return (
        d.join(f.hint("merge"), F.expr("d_pool = f_pool AND d_id = f_id"))
        .where("NOT (f_slot <=> d_home)")
        .join(target.hint("merge"), F.expr("f_pool = t_pool AND f_slot = t_slot"))
        .selectExpr("d_pool AS pool", "d_worker AS worker", "d_period AS period", "d_process AS process",
                    "new_worker", "new_period")
    )


def final_placement(slots: DataFrame, demands: DataFrame, final: DataFrame) -> DataFrame:
    """Every demand with its size and the worker and period it ends on, moved or not."""
    target = slots.selectExpr("pool AS t_pool", "slot_id AS t_slot", "worker AS new_worker", "period AS new_period")
    f = final.selectExpr("pool AS f_pool", "process_id AS f_id", "slot_id AS f_slot")
    return demands.drop("slot_id").join(f.hint("merge"), F.expr("pool = f_pool AND process_id = f_id")).join(
        target.hint("merge"), F.expr("f_pool = t_pool AND f_slot = t_slot")).select(
        "pool", "worker", "period", "process", "cpu", "ram", "disk", "new_worker", "new_period")


def emptied_slots(slots: DataFrame, demands: DataFrame, final: DataFrame) -> DataFrame:
    """Slots in use before and empty afterwards, with the cost that this saves."""
    keys = ["pool", "slot_id"]
    before = demands.selectExpr("pool AS pool", "home_slot_id AS slot_id").distinct()
    after = final.select(*keys).distinct()
    return slots.join(before, keys, "left_semi").join(after, keys, "left_anti").select(*keys, "worker", "period", "cost")


def recommendation_lines(moves: DataFrame) -> DataFrame:
    """'Move process <p> from  worker <w> in <period> to <w2> in <period2>' per move."""
    return moves.selectExpr(
        "worker", "period", "process",
        "concat('Move process ', process, ' from  worker ', worker, ' in ', period, "
        "' to ', new_worker, ' in ', new_period) AS line",
    )
