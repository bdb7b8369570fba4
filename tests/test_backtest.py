"""Replayed and back-tested forecasts against separate runs and a plain computation."""

import math
from collections import defaultdict

import pytest

from headroom.operators import series as ser
from headroom.operators import trends as tr
from headroom.plans import forecast as pf

from datasets import data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_one_pass_equals_separate_runs(spark, scale):
    clean = pf._clean(spark, data_dir(scale)).cache()
    runs = ["2025-03-31 12:34:56", "2025-12-31 00:00:00", "2026-01-01 00:00:00", "2026-02-01 00:00:00"]
    got = {(str(r.run_time), r.worker, r.counter, r.flag): (r.n, r.a, r.b) for r in ser.moments_by_run_time(clean, runs).collect()}
    wanted = {(run, r.worker, r.counter, r.flag): (r.n, r.a, r.b) for run in runs
              for r in ser.lookback_moments(clean.where(f"ts <= {ser.ts_sql(run)}"), run).collect()}
    assert wanted.keys() == got.keys()
    assert all(got[k] == pytest.approx(v, rel=1e-11) for k, v in wanted.items())


def test_a_warning_starts_once(spark):
    days = [(1, True), (2, True), (3, False), (4, True), (6, True)]
    rows = [(f"2026-01-0{d} 00:00:00", "w", "CPU", "Y", c) for d, c in days]
    verdicts = spark.createDataFrame(rows, "run_time string, worker string, counter string, flag string, crossed boolean")
    got = tr.verdicts_started(verdicts.withColumn("run_time", verdicts.run_time.cast("timestamp_ntz"))).orderBy("run_time")
    assert [r.started for r in got.collect()] == [True, False, False, True, True]


def test_backtest_matches_a_plain_computation(spark):
    folder = data_dir("sf0.001")
    clean = pf._clean(spark, folder)
    training = clean.where("ts <= TIMESTAMP_NTZ'2026-01-01 00:00:00'")
    samples, points = defaultdict(list), defaultdict(list)
    for r in clean.where("ts > TIMESTAMP_NTZ'2026-01-01 00:00:00'").orderBy("ts", "sample_id").collect():
        samples[r.worker, r.counter].append(r.used)
    for r in ser.index_series(training, pf.BACKTEST_TIME).collect():
        points[r.worker, r.counter, r.flag].append((r.x, r.y))
    limits = {(r.worker, r.counter): r.threshold_pct * r.capacity / 100 for r in pf._resolved(spark, folder).collect()}
    lines = {}
    for algo in ("linear", "ridge", "lasso"):
        for r in tr.fit_origin_trend(ser.lookback_moments(training, pf.BACKTEST_TIME), algo).collect():
            lines[r.worker, r.counter, r.flag, algo] = (r.slope, 0.0)
    for r in tr.fit_trend_intercept(ser.index_series(training, pf.BACKTEST_TIME)).collect():
        lines[r.worker, r.counter, r.flag, "intercept"] = (r.slope, r.intercept)
    wanted = {}
    for (worker, counter, flag, algo), (slope, level) in lines.items():
        n, later = len(points[worker, counter, flag]), samples[worker, counter]
        later = later[:n + 1]
        if later:
            rmse = math.sqrt(sum((slope * (n + k) + level - y) ** 2 for k, y in enumerate(later)) / len(later))
            limit = limits[worker, counter]
            wanted[worker, counter, flag, algo] = (
                n, len(later), pytest.approx(rmse, rel=1e-7), max(slope * n + level, slope * 2 * n + level) > limit, max(later) > limit)
    got = pf.backtest_forecasts(spark, folder).collect()
    assert {tuple(r[:4]): tuple(r[4:]) for r in got} == wanted and len(got) == len(wanted)


def test_errors_keep_their_digits_at_high_levels(spark):
    points = [("w", "DISK", "Y", x, 2e12 + 1000.0 * (x % 7) + x) for x in range(500)]
    fits = tr.fit_with_errors(spark.createDataFrame(points, "worker string, counter string, flag string, x long, y double"))
    for r in tr.fit_error_rmse(fits).join(fits.drop("n"), ser.LOOKBACK_SERIES).collect():
        slope = r[f"slope_{r.algo}"]
        plain = math.sqrt(sum((slope * x - y) ** 2 for *_, x, y in points) / len(points))
        assert r.rmse == pytest.approx(plain, rel=1e-9)
