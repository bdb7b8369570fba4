"""Forecasts repeated from saved files, and what became of a run's inputs."""

import datetime as dt
import math

import pytest

from headroom.plans import forecast as pf
from headroom.sources.tables import read_table

from datasets import data_dir

STEPS = {"CPU": 0.001, "RAM": 0.001, "DISK": 0.00002}
CAPACITY = {"CPU": 100.0, "RAM": 8e9, "DISK": 485445595136.0}


def plain_slope(ys, algorithm, step):
    n = len(ys)
    a, b = sum(x * x for x in range(n)) / n, sum(x * y for x, y in enumerate(ys)) / n
    w = 0.0
    for t in range(1, 101):
        h = step / math.sqrt(t)
        u = w - h * 2 * (a * w - b)
        w = {"ridge": u - h * 100 * w, "lasso": math.copysign(max(0.0, abs(u) - h * 100), u)}.get(algorithm, u)
    return w


def cutoffs(run):
    """Ends of the look-backs; days that a month lacks become its last."""
    def months(k):
        year, month = divmod(run.year * 12 + run.month - 1 - k, 12)
        last = (dt.date(year + month // 11, (month + 1) % 12 + 1, 1) - dt.timedelta(days=1)).day
        return run.replace(year=year, month=month + 1, day=min(run.day, last))
    days = {f: run - dt.timedelta(days=d) for f, d in (("F", 14), ("W", 7), ("D", 1))}
    return {"Y": months(12), "Q": months(3), "M": months(1)} | days


def test_saved_forecasts_job_writes_its_outputs(spark, tmp_path):
    # Made-up log lines, one of them without a worker.
    good = [f"w,01/02/2026 3:04:{s:02}.000,{s}" for s in range(5)]
    rows = [(7, "a/w/cpu.csv", "CPU", "w", dt.datetime(2026, 1, 3), "ridge", 1, [*good, ",,"])]
    inputs = spark.createDataFrame(rows, "input_id long, file_name string, counter string, worker string, "
                                         "run_time timestamp_ntz, algorithm string, interval_s long, lines array<string>")
    out = str(tmp_path / "out")
    assert pf.run_saved_forecasts_job(spark, inputs, out).where("run_date = '2026-01-03'").count() == 6 * 6
    assert [tuple(r) for r in spark.read.parquet(out + "/rejects").select("input_id", "file_name", "line_no", "line").collect()] == [
        (7, "a/w/cpu.csv", 6, ",,")]
    assert spark.read.text(out + "/threshold_report").count() == 6


def test_forecast_solvers(spark):
    folder = data_dir("sf0.001")
    clean, settings = pf._clean(spark, folder), read_table(spark, folder, "counter_settings")
    descent = pf.fit_models(clean, settings, pf.RUN_TIME, "lasso", solver="gd")
    assert descent.select("algo").distinct().collect() == [("lasso",)]
    flat = pf.forecast(clean, settings, pf.RUN_TIME, "linear", fit_intercept=True)
    assert flat.count() == pf.forecast(clean, settings, pf.RUN_TIME, "linear").count()
    with pytest.raises(ValueError):
        pf.fit_models(clean, settings, pf.RUN_TIME, "ridge", fit_intercept=True)


def test_saved_files_are_summed_once(spark):
    plan = pf.forecast_parity_files(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    # Three rows of settings are sent to the files, not the files to them.
    assert "rightHint=(strategy=broadcast)" in plan
    # What follows the first use of the step number is done in every step of the descent.
    step = "SQRT(cast(lambda t#"
    assert step in plan
    assert not any("aggregate(transform(" in line.partition(step)[2] for line in plan.splitlines())
