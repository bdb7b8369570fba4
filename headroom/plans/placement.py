"""Placement jobs over the nested placement-problem table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headroom.operators import placement as pl
from headroom.operators import rebalance as rb
from headroom.operators import search
from headroom.session import written
from headroom.sinks import writers
from headroom.sources import problems as pr
from headroom.sources.tables import read_table


def _problems(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "placement_problems")


def _slots(spark, data_dir):
    return pr.problem_slots(_problems(spark, data_dir))


def _demands(spark, data_dir):
    return pr.problem_demands(_problems(spark, data_dir))


def problem_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    return _slots(spark, data_dir)


def problem_demands(spark: SparkSession, data_dir: str) -> DataFrame:
    return _demands(spark, data_dir)


def export_placement_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.export_problems(_slots(spark, data_dir), _demands(spark, data_dir))


def slot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return pl.slot_load(_slots(spark, data_dir), _demands(spark, data_dir))


def capacity_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return pl.capacity_violations(slot_load(spark, data_dir))


def running_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return pl.running_cost(_slots(spark, data_dir), _demands(spark, data_dir))


def score_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    return pl.score_placement(_slots(spark, data_dir), _demands(spark, data_dir))


def fleet_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    return pl.fleet_shortfall(_slots(spark, data_dir), _demands(spark, data_dir))


def rank_processes(spark: SparkSession, data_dir: str) -> DataFrame:
    return pl.rank_processes(_demands(spark, data_dir))


def rank_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    return pl.rank_slots(_slots(spark, data_dir))


def placement_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return pl.placement_listing(_demands(spark, data_dir))


def best_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return rb.best_moves(_slots(spark, data_dir), _demands(spark, data_dir), k=1000)


def apply_best_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pool's rank-1 move applied when it strictly improves the score."""
    demands = _demands(spark, data_dir)
    top = best_moves(spark, data_dir).where(
        (F.col("rank") == 1)
        & ((F.col("delta_hard") > 0) | ((F.col("delta_hard") == 0) & (F.col("delta_soft") > 0))))
    return pl.apply_moves(demands, top.select("pool", "process_id", "to_slot_id")).select(
        "pool", "process_id", "home_slot_id", "slot_id", "moved")


def initial_placement_first_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.initial_placement(_slots(spark, data_dir), _demands(spark, data_dir), "id")


def initial_placement_decreasing(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.initial_placement(_slots(spark, data_dir), _demands(spark, data_dir), "decreasing")


def rebalance_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hardest-first placement of the unplaced, then local search, per problem."""
    return search.rebalance(_slots(spark, data_dir), _demands(spark, data_dir), place_first="decreasing")


def recommend_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return pl.recommend_moves(_demands(spark, data_dir), rebalance_placements(spark, data_dir))


def _with_sizes(placement: DataFrame, demands: DataFrame) -> DataFrame:
    return demands.drop("slot_id").join(placement, ["pool", "process_id"])


def best_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best complete plan per problem among the alternatives (ties to the earlier plan)."""
    slots, demands = _slots(spark, data_dir), _demands(spark, data_dir)
    home = demands.selectExpr("pool", "'home' AS plan", "process_id", "slot_id")
    plans = home.unionByName(written(search.candidate_plans(slots, demands), "candidate-plans"))
    sized = demands.drop("slot_id").join(plans, ["pool", "process_id"])
    used = sized.groupBy("pool", "plan", "slot_id").agg(
        *[F.expr(f"sum({r}) AS {r}_used") for r in pl.RESOURCES], F.expr("count(1) AS processes"))
    s = slots.selectExpr("pool AS pool", "slot_id AS slot_id", "cpu", "ram", "disk", "cost")
    hard = " + ".join(f"least(0, {r} - coalesce({r}_used, 0))" for r in pl.RESOURCES)
    per_plan = plans.select("pool", "plan").distinct()
    grid = per_plan.join(s, "pool").join(used.where("slot_id IS NOT NULL"), ["pool", "plan", "slot_id"], "left")
    slot_scores = grid.groupBy("pool", "plan").agg(
        F.expr(f"CAST(sum({hard}) AS BIGINT) AS hard"),
        F.expr("CAST(-sum(CASE WHEN coalesce(processes, 0) > 0 THEN cost ELSE 0 END) AS BIGINT) AS soft"))
    unplaced = used.where("slot_id IS NULL").groupBy("pool", "plan").agg(F.expr("sum(processes) AS unplaced"))
    order = "CASE plan WHEN 'home' THEN 0 WHEN 'first_fit' THEN 1 WHEN 'decreasing' THEN 2 ELSE 3 END"
    scored = per_plan.join(slot_scores, ["pool", "plan"], "left").join(unplaced, ["pool", "plan"], "left") \
        .selectExpr("pool", "plan", f"{order} AS _order", "coalesce(hard, 0L) AS hard",
                    "coalesce(soft, 0L) AS soft", "coalesce(unplaced, 0L) AS unplaced")
    pick = "max_by(struct(plan, hard, soft), struct(hard, soft, -_order))"
    return scored.where("unplaced = 0").groupBy("pool").agg(F.expr(f"{pick} AS _b")).selectExpr(
        "pool", "_b.plan AS plan", "_b.hard AS hard", "_b.soft AS soft")


def solve_placement_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    slots, demands = _slots(spark, data_dir), _demands(spark, data_dir)
    return solve(slots, demands)


def solve(slots: DataFrame, demands: DataFrame) -> DataFrame:
    """Place the unplaced hardest first, rebalance, and attach each pool's final score."""
    final = written(search.rebalance(slots, demands, place_first="decreasing"), "rebalanced")
    score = pl.score_placement(slots, _with_sizes(final, demands)).select("pool", "hard", "soft")
    return final.join(score, "pool", "left").select("pool", "process_id", "slot_id", "hard", "soft")


def solve_xml_files(spark: SparkSession, in_dir: str, out_dir: str) -> DataFrame:
    """Solve a folder of XML problems and write one solved XML file for each.

    Returns pool, xml (the solved file's text) and the hard and soft score of its placement.
    """
    problems = written(pr.read_xml_problems(spark, in_dir), "xml-problems")
    slots, demands = pr.problem_slots(problems), pr.problem_demands(problems)
    final = written(search.rebalance(slots, demands, place_first="decreasing"), "rebalanced")
    pr.write_xml_problems(pr.with_placement(problems, final), out_dir)
    score = pl.score_placement(slots, _with_sizes(final, demands)).selectExpr("pool AS problem_file", "hard", "soft")
    return pr.read_xml_texts(spark, out_dir).join(score, "problem_file", "left").selectExpr(
        "problem_file AS pool", "xml", "coalesce(hard, 0L) AS hard", "coalesce(soft, 0L) AS soft")


def run_solve_job(spark: SparkSession, problems: DataFrame, out_dir: str) -> DataFrame:
    """Stand-alone placement job with its outputs.

    Writes, under ``out_dir``: ``listing`` (a 'Process <id> -> Computer <id>'
    text file per problem), ``moves`` (one line per process placed away from
    its current computer), ``solved`` (the solved problems in the input
    layout), ``scores`` (per problem) and ``overload`` (violations that
    remain). Returns the solved placement with scores.
    """
    slots, demands = pr.problem_slots(problems), pr.problem_demands(problems)
    solved = written(solve(slots, demands), "solved")
    placed = _with_sizes(solved.select("pool", "process_id", "slot_id"), demands)
    writers.write_text_lines(pl.placement_listing(placed), os.path.join(out_dir, "listing"),
                             ["pool"], ["process_id"])
    writers.write_text_lines(pl.move_lines(pl.recommend_moves(demands, solved)), os.path.join(out_dir, "moves"),
                             ["pool"], ["process_id"])
    pr.write_problems(pr.export_problems(slots, placed), os.path.join(out_dir, "solved"))
    solved.select("pool", "hard", "soft").distinct().write.mode("overwrite").parquet(
        os.path.join(out_dir, "scores"))
    pl.capacity_violations(pl.slot_load(slots, placed)).write.mode("overwrite").parquet(
        os.path.join(out_dir, "overload"))
    return solved
