"""Whole jobs with their outputs, and streams across restarts, on small inputs."""

import datetime as dt
import glob
import os
import shutil
import subprocess
import sys
import tempfile

import pytest
from datasets import data_dir
from pyspark.sql import functions as F

import headroom
from headroom.operators import samples as smp
from headroom.operators import trends
from headroom.plans import attribution as pa
from headroom.plans import forecast as pf
from headroom.sinks import writers

SAMPLES = ("sample_id long, worker string, counter string, ts timestamp_ntz, total double, used double, "
           "available double, received_at timestamp_ntz")
SETTINGS = "counter string, worker string, capacity double, threshold_pct double, step_size double"


def counter_rows(n=40, start_id=0, worker="w1"):
    t0 = dt.datetime(2026, 1, 20)
    return [(start_id + i, worker, "CPU", t0 + dt.timedelta(hours=i), 100.0, 30.0 + i, 70.0 - i,
             t0 + dt.timedelta(hours=i, minutes=5)) for i in range(n)]


def settings(spark):
    return spark.createDataFrame([("CPU", None, 100.0, 80.0, 0.001)], SETTINGS)


def test_forecast_job_rerun_replaces_its_date(spark):
    out = tempfile.mkdtemp(prefix="fc-")
    raw = spark.createDataFrame(counter_rows() + [(999, " ", "CPU", None, 100.0, 1.0, 1.0,
                                                   dt.datetime(2026, 1, 30))], SAMPLES)
    first = pf.run_forecast_job(spark, raw, settings(spark), out).count()
    second = pf.run_forecast_job(spark, raw, settings(spark), out).count()
    stored = spark.read.parquet(os.path.join(out, "forecasts")).count()
    assert first == second == stored > 0
    assert spark.read.parquet(os.path.join(out, "rejects")).count() == 1
    lines = spark.read.text(os.path.join(out, "threshold_report")).collect()
    # 40 hourly samples from 20 January fall in the Y, Q, M and F look-backs only
    assert all(r.value.startswith("Threshold crossed for CPU with ") for r in lines) and len(lines) == 4


def test_history_appends_and_never_rewrites(spark):
    out = tempfile.mkdtemp(prefix="hist-")
    report = spark.createDataFrame([("w1", "RAM", "day", 80.0, "p1", 1, 0.25)],
                                   "worker string, counter string, period string, rate double, process string, "
                                   "position int, contribution double")
    writers.append_contributions(report, out, "2026-02-01 00:00:00")
    writers.append_contributions(report, out, "2026-02-01 00:00:00")
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 2 and all(r.contribution == 0.25 for r in rows)


def test_attribution_job_writes_wide_reports(spark, tmp_path):
    procs = [("a", 70.0), ("b", 10.0)]
    rows = [(i, "w1", "RAM", dt.datetime(2026, 1, 5, 12, i), 100.0, procs) for i in range(3)]
    samples = spark.createDataFrame(rows, "sample_id long, worker string, counter string, ts timestamp_ntz, "
                                          "total double, processes array<struct<process:string,value:double>>")
    out = str(tmp_path)
    pa.run_attribution_job(spark, samples, out)
    pa.run_attribution_job(spark, samples, out)
    text = [r.value for r in spark.read.text(os.path.join(out, "reports")).collect()]
    assert sorted(text) == sorted(["worker,dateTime,period,a,b", "w1,02/01/2026 00:00:00.000,day,87.5,12.5"])
    assert spark.read.parquet(os.path.join(out, "history")).count() == 4


def _land(spark, rows, folder, name):
    spark.createDataFrame(rows, SAMPLES).coalesce(1).write.parquet(os.path.join(folder, name))


def test_unknown_algorithm_is_an_error(spark):
    import pytest

    raw = spark.createDataFrame(counter_rows(3), SAMPLES)
    with pytest.raises(ValueError):
        pf.forecast(smp.clean_counter_samples(raw), settings(spark), "2026-02-01 00:00:00", algo="cubic")


def test_solve_job_writes_listing_moves_and_problems(spark, tmp_path):
    from headroom.plans import placement as pp
    from headroom.sources import problems as pr

    problems = spark.createDataFrame(
        [("p1.xml", 0, [(0, 4, 8, 2, 140), (1, 4, 16, 2, 300)], [(0, 3, 2, 1, None), (1, 3, 2, 1, 0), (2, 3, 2, 1, 9)])],
        pr.PROBLEM_SCHEMA)
    out = str(tmp_path)
    solved = pp.run_solve_job(spark, problems, out).collect()
    assert len(solved) == 3 and all(r.slot_id is not None for r in solved)
    listing = sorted(r.value for r in spark.read.text(os.path.join(out, "listing")).collect())
    assert listing == sorted(f"  Process {r.process_id} -> Computer {r.slot_id}" for r in solved)
    assert spark.read.text(os.path.join(out, "moves")).count() >= 2
    back = pr.read_problems(spark, os.path.join(out, "solved"))
    assert back.count() == 1 and len(back.first().process_list) == 3


def test_recommendation_job_writes_sentences(spark, tmp_path):
    from headroom.plans import recommendation as prc

    slots = spark.createDataFrame([("c", 4, "w1", "mor", 4, 100, 10, 100), ("c", 5, "w1", "day", 4, 100, 10, 100)],
                                  "pool string, slot_id long, worker string, period string, cpu long, ram long, "
                                  "disk long, cost long")
    demands = spark.createDataFrame(
        [("c", 1, "w1", "mor", "db", 3, 10, 1, 4, 4), ("c", 2, "w1", "mor", "web", 3, 10, 1, 4, 4)],
        "pool string, process_id long, worker string, period string, process string, cpu long, ram long, "
        "disk long, home_slot_id long, slot_id long")
    moves = prc.run_recommendation_job(spark, slots, demands, str(tmp_path)).collect()
    assert len(moves) == 1 and moves[0].new_period == "day"
    (line,) = [r.value for r in spark.read.text(os.path.join(str(tmp_path), "recommendations")).collect()]
    assert line.startswith(f"Move process {moves[0].process} from  worker w1 in mor to w1 in day")
    assert spark.read.parquet(os.path.join(str(tmp_path), "remaining_overload")).count() == 0


def test_rerun_leaves_nothing_of_what_is_gone(spark, tmp_path):
    cpu = spark.createDataFrame(counter_rows(), SAMPLES)
    both = cpu.union(cpu.selectExpr("sample_id + 100", "worker", "'RAM'", "ts", "total", "used", "available", "received_at"))
    out = str(tmp_path)
    for day in ("2026-02-01", "2026-02-02"):
        pf.run_forecast_job(spark, both, settings(spark), out, as_of=f"{day} 00:00:00")
    rerun = pf.run_forecast_job(spark, cpu, settings(spark), out, as_of="2026-02-02 00:00:00")
    assert {r.counter for r in rerun.select("counter").distinct().collect()} == {"CPU"}
    stored = spark.read.parquet(os.path.join(out, "forecasts"))
    assert {(str(r.run_date), r.counter) for r in stored.select("run_date", "counter").distinct().collect()} == {
        ("2026-02-01", "CPU"), ("2026-02-01", "RAM"), ("2026-02-02", "CPU")}


def test_long_forecast_is_spread_over_tasks(spark):
    model = spark.createDataFrame([("w", "CPU", "1y", 1.0, 0.0, 1_000_000)],
                                  "worker string, counter string, flag string, slope double, intercept double, n long")
    assert trends.extrapolate_series(model).groupBy(F.spark_partition_id()).count().count() > 1


def test_placement_runs_from_another_folder(tmp_path):
    """The package reaches the Python workers although they can't find it by themselves."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(headroom.__file__)))
    code = (f"import sys; sys.path.insert(0, {root!r})\n"
            "from headroom.session import build_session\nfrom headroom.plans import placement\n"
            f"s = build_session(master='local[2]', shuffle_partitions=2)\n"
            f"print('rows', placement.solve_placement_problems(s, {data_dir('sf0.001')!r}).count())")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env=env, capture_output=True, text=True)
    assert "rows" in done.stdout, done.stderr[-2000:]
