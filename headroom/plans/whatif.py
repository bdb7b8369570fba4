"""What-if jobs: queued edits applied to the placement problems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headroom.operators import placement as pl
from headroom.operators import whatif as wi
from headroom.sources import problems as pr
from headroom.sources.tables import read_table


def _inputs(spark: SparkSession, data_dir: str):
    problems = read_table(spark, data_dir, "placement_problems")
    edits = read_table(spark, data_dir, "fleet_edits")
    pools = problems.selectExpr("problem_file AS pool").distinct()
    return pr.problem_slots(problems), pr.problem_demands(problems), edits, pools


def add_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    slots, _, edits, pools = _inputs(spark, data_dir)
    return wi.add_slots(slots, edits, pools)


def remove_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    slots, demands, edits, pools = _inputs(spark, data_dir)
    return wi.remove_slots(slots, demands, edits, pools)[0]


def add_processes(spark: SparkSession, data_dir: str) -> DataFrame:
    _, demands, edits, pools = _inputs(spark, data_dir)
    return wi.add_processes(demands, edits, pools)


def remove_processes(spark: SparkSession, data_dir: str) -> DataFrame:
    _, demands, edits, pools = _inputs(spark, data_dir)
    return wi.remove_processes(demands, edits, pools)


def apply_fleet_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every problem after its edits in order: counts and score of the edited state."""
    slots, demands, edits, pools = _inputs(spark, data_dir)
    new_slots, new_demands, counts = wi.apply_edits(slots, demands, edits, pools)
    score = pl.score_placement(new_slots, new_demands)
    sizes = new_slots.groupBy("pool").agg(pl.F.expr("count(1) AS slots"))
    dem = new_demands.groupBy("pool").agg(pl.F.expr("count(1) AS demands"))
    return (
        counts.join(sizes, "pool", "left").join(dem, "pool", "left").join(score, "pool", "left")
        .selectExpr("pool", "edits", "coalesce(slots, 0L) AS slots", "coalesce(demands, 0L) AS demands",
                    "coalesce(unplaced, 0L) AS unplaced", "coalesce(hard, 0L) AS hard",
                    "coalesce(soft, 0L) AS soft")
    )
