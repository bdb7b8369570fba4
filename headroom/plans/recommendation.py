"""Recommendation jobs: which processes should move to which worker and part of the day."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headroom.operators import attribution as at
from headroom.operators import fleet_model as fm
from headroom.operators import placement as pl
from headroom.operators.rebalance import rebalance_pools
from headroom.plans import attribution as pa
from headroom.plans import forecast as pf
from headroom.plans.ingest import LOG_KEYS, load_log_lines, load_workers
from headroom.session import written
from headroom.sinks import writers
from headroom.sources import process_tables as pt
from headroom.sources.tables import read_table


def _fleet(spark: SparkSession, data_dir: str, samples: DataFrame, keys: list[str]):
    workers = load_workers(spark, data_dir)
    slots = fm.build_slots(samples, workers)
    demands = fm.build_demands(at.mean_demand(samples, keys), workers)
    return slots, demands


def _from_samples(spark: SparkSession, data_dir: str):
    return _fleet(spark, data_dir, at.distinct_samples(read_table(spark, data_dir, "process_samples")),
                  at.SAMPLE_ID)


def _from_logs(spark: SparkSession, data_dir: str):
    samples = pt.process_table_samples(load_log_lines(spark, data_dir), load_workers(spark, data_dir))
    return _fleet(spark, data_dir, samples, LOG_KEYS)


def build_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    return _from_samples(spark, data_dir)[0]


def build_demands(spark: SparkSession, data_dir: str) -> DataFrame:
    return _from_samples(spark, data_dir)[1]


def home_placement_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return fm.home_placement_score(*_from_samples(spark, data_dir))


def recommend(slots: DataFrame, demands: DataFrame, **changes: bool) -> DataFrame:
    """Rebalance every pool from home and list the demands that move."""
    slots, demands = written(slots, "fleet-slots"), written(demands, "fleet-demands")
    return fm.moved_demands(slots, demands, rebalance_pools(slots, demands, **changes))


def recommend_fleet_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend(*_from_samples(spark, data_dir))


def consolidate_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves that free whole slots and relieve overload, also by exchanges of processes and slots."""
    return recommend(*_from_samples(spark, data_dir), whole_slots=True, exchanges=True)


def recommendation_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return fm.recommendation_lines(recommend_fleet_moves(spark, data_dir))


def recommend_from_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend(*_from_logs(spark, data_dir))


def remaining_overload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overload left after rebalancing the fleet: every slot and resource still over capacity."""
    slots, demands = (written(t, "fleet") for t in _from_samples(spark, data_dir))
    final = rebalance_pools(slots, demands)
    placed = demands.drop("slot_id").join(final, ["pool", "process_id"])
    load = pl.slot_load(slots.select("pool", "slot_id", "cpu", "ram", "disk", "cost"),
                        placed.select("pool", "process_id", "cpu", "ram", "disk", "slot_id"))
    names = slots.selectExpr("pool AS pool", "slot_id AS slot_id", "worker", "period")
    return pl.capacity_violations(load).join(names, ["pool", "slot_id"]).select(
        "pool", "slot_id", "worker", "period", "resource", "capacity", "demand", "penalty")


def worker_risk_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per worker: forecast crossings and overloaded parts of the day side by side."""
    verdicts = pf.threshold_crossed(spark, data_dir)
    over = pa.overloaded_periods(spark, data_dir)
    v = verdicts.groupBy("worker").agg(
        F.expr("count_if(crossed) AS crossed_series"),
        F.expr("array_sort(collect_set(CASE WHEN crossed THEN counter END)) AS crossed_counters"))
    o = over.groupBy("worker").agg(
        F.expr("count(1) AS overloaded_groups"),
        F.expr("array_sort(collect_set(period)) AS overloaded_periods"))
    return v.join(o, "worker", "full").selectExpr(
        "worker",
        "coalesce(crossed_series, 0L) AS crossed_series",
        "coalesce(crossed_counters, CAST(array() AS ARRAY<STRING>)) AS crossed_counters",
        "coalesce(overloaded_groups, 0L) AS overloaded_groups",
        "coalesce(overloaded_periods, CAST(array() AS ARRAY<STRING>)) AS overloaded_periods",
    )


def run_recommendation_job(spark: SparkSession, slots: DataFrame, demands: DataFrame, out_dir: str,
                           consolidate: bool = False) -> DataFrame:
    """Rebalance, write one sentence per move and the overload that remains.

    ``consolidate`` also frees whole slots; ``emptied_slots`` then lists them with
    the cost that this saves.
    """
    slots, demands = written(slots, "fleet-slots"), written(demands, "fleet-demands")
    final = rebalance_pools(slots, demands, whole_slots=consolidate, exchanges=consolidate)
    if consolidate:
        fm.emptied_slots(slots, demands, final).write.mode("overwrite").parquet(os.path.join(out_dir, "emptied_slots"))
    moves = fm.moved_demands(slots, demands, final)
    writers.write_text_lines(fm.recommendation_lines(moves),
                             os.path.join(out_dir, "recommendations"), [], ["worker", "period", "process"])
    placed = demands.drop("slot_id").join(final, ["pool", "process_id"])
    pl.capacity_violations(pl.slot_load(slots.select("pool", "slot_id", "cpu", "ram", "disk", "cost"),
                                        placed.select("pool", "process_id", "cpu", "ram", "disk", "slot_id"))) \
        .write.mode("overwrite").parquet(os.path.join(out_dir, "remaining_overload"))
    return moves
