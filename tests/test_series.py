"""Look-back windows, point indexing, smoothing, fits and ranking."""

import datetime as dt

import pytest

from headroom.functions.ranking import rank_within
from headroom.operators import series as ser
from headroom.operators import trends as tr


def test_moving_average_full_windows_only(spark):
    pts = spark.createDataFrame([("w", "CPU", "Y", i, float(v)) for i, v in enumerate([10, 20, 30, 40])],
                                "worker string, counter string, flag string, x bigint, y double")
    got = sorted((r.x, r.y) for r in ser.moving_average_series(pts, 3).collect())
    assert got == [(0, 20.0), (1, 30.0)]
    got = sorted((r.x, r.y) for r in ser.moving_average_series(pts, 10).collect())
    assert got == [(0, 10.0), (1, 20.0), (2, 30.0), (3, 40.0)]


def test_moving_average_across_buckets_matches_one_bucket(spark):
    rows = [("w", "CPU", "Y", i, float((i * 37) % 11)) for i in range(50)]
    pts = spark.createDataFrame(rows, "worker string, counter string, flag string, x bigint, y double")
    small = sorted((r.x, round(r.y, 9)) for r in ser.moving_average_series(pts, 4, bucket_rows=7).collect())
    whole = sorted((r.x, round(r.y, 9)) for r in ser.moving_average_series(pts, 4).collect())
    assert small == whole and len(whole) == 47


def test_lookback_cutoff_is_strict(spark):
    as_of = "2026-02-01 00:00:00"
    clean = spark.createDataFrame([
        (1, "w", "CPU", dt.datetime(2026, 1, 31, 0, 0, 0), 1.0),      # exactly on the D cutoff
        (2, "w", "CPU", dt.datetime(2026, 1, 31, 0, 0, 1), 2.0),
        (3, "w", "CPU", dt.datetime(2025, 11, 1, 0, 0, 0), 3.0),      # exactly on the Q cutoff
        (4, "w", "CPU", dt.datetime(2026, 3, 1, 0, 0, 0), 4.0),       # after as_of: no upper bound
    ], "sample_id long, worker string, counter string, ts timestamp_ntz, used double")
    flags = {}
    for r in ser.lookback_series(clean, as_of).collect():
        flags.setdefault(r.sample_id, set()).add(r.flag)
    assert "D" not in flags[1] and "D" in flags[2]
    assert "Q" not in flags[3] and "Y" in flags[3]
    assert flags[4] == {"Y", "Q", "M", "F", "W", "D"}


@pytest.mark.parametrize("keys", [["g"], []])
def test_spread_ranks_equal_a_plain_sort(spark, keys):
    # One dominant group, several small ones, ties in time broken by id.
    rows = [("hot", i // 3, i) for i in range(3000)] + [(f"g{k}", i, 10_000 + 100 * k + i)
                                                        for k in range(20) for i in range(7)]
    df = spark.createDataFrame(rows, "g string, t long, id long")
    got = {r.id: r.r for r in rank_within(df, keys, ["t", "id"], name="r", start=1, partitions=7).collect()}
    want, seen = {}, {}
    for g, _, i in sorted(rows, key=lambda r: (r[1], r[2])):
        group = g if keys else None
        want[i] = seen[group] = seen.get(group, 0) + 1
    assert got == want


def test_points_and_moments_equal_a_plain_row_number(spark):
    # One worker holds nearly all samples, ten to a moment, across every cutoff.
    as_of = dt.datetime(2026, 2, 1, 0, 30)
    rows = [(i, "hot", "CPU", as_of - dt.timedelta(hours=3 * (i // 10)), float(i * 37 % 101)) for i in range(4000)]
    rows += [(9000 + i, "w2", "RAM", as_of - dt.timedelta(days=i), 1e12 + i) for i in range(40)]
    clean = spark.createDataFrame(rows, "sample_id long, worker string, counter string, ts timestamp_ntz, used double")
    points = ser.lookback_series(clean, as_of).selectExpr(
        *ser.LOOKBACK_SERIES, "sample_id", "used AS y",
        "row_number() OVER (PARTITION BY worker, counter, flag ORDER BY ts, sample_id) - 1L AS x")
    want = {(r.worker, r.flag, r.sample_id): (r.x, r.y) for r in points.collect()}
    got = {(r.worker, r.flag, r.sample_id): (r.x, r.y) for r in ser.index_series(clean, as_of).collect()}
    assert got == want
    sums = {(r.worker, r.flag): r for r in tr.series_moments(points).collect()}
    moments = ser.lookback_moments(clean, as_of).collect()
    assert {(r.worker, r.flag) for r in moments} == sums.keys()
    for r in moments:
        w = sums[r.worker, r.flag]
        assert r.n == w.n and r.a == pytest.approx(w.a, rel=1e-12) and r.b == pytest.approx(w.b, rel=1e-12)


@pytest.mark.parametrize("algo, slope", [("linear", 16.0), ("ridge", 0.516129), ("lasso", 0.0)])
def test_fits_worked_by_hand(spark, algo, slope):
    points = spark.createDataFrame([("w", "CPU", "Y", x, y) for x, y in enumerate((10.0, 20.0, 30.0))],
                                   "worker string, counter string, flag string, x long, y double")
    model = tr.fit_origin_trend(tr.series_moments(points), algo).first()
    assert model.slope == pytest.approx(slope, abs=1e-6)


def test_moving_average_in_value_order(spark):
    rows = [("w", "CPU", "Y", x, y) for x, y in enumerate([40.0, 10.0, 30.0, 20.0])]
    points = spark.createDataFrame(rows, "worker string, counter string, flag string, x long, y double")
    got = ser.moving_average_series(points, window=3, order="value").orderBy("x").collect()
    assert [(r.x, r.y) for r in got] == [(0, 20.0), (1, 30.0)]
