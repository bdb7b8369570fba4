"""Attribution rules on hand-made process samples."""

import datetime as dt

from headroom.operators import attribution as at

SCHEMA = ("sample_id long, worker string, counter string, ts timestamp_ntz, total double, "
          "processes array<struct<process:string,value:double>>")


def sample(i, hour, total, values, worker="w1", counter="DISK"):
    procs = [(f"p{k}", None if v is None else float(v)) for k, v in enumerate(values, start=1)]
    return (i, worker, counter, dt.datetime(2015, 3, 23, hour, 0, i), float(total), procs)


def test_mean_of_shares_not_ratio_of_sums(spark):
    rows = [sample(1, 5, 100, [100, 300]), sample(2, 6, 100, [100, 120])]
    df = spark.createDataFrame(rows, SCHEMA)
    rep = {r.process: r for r in at.attribution_report(df).collect()}
    assert abs(rep["p1"].contribution - 0.3522727272727273) < 1e-12
    assert abs(rep["p2"].contribution - 0.6477272727272727) < 1e-12
    assert rep["p1"].period == "mor" and rep["p1"].rate == 100.0


def test_periods_by_hour(spark):
    rows = [sample(h, h, 100, [1]) for h in range(24)]
    got = {r.ts.hour: (r.period, r.period_id) for r in at.with_period(spark.createDataFrame(rows, SCHEMA)).collect()}
    for h in range(24):
        want = "mor" if 4 <= h < 10 else "day" if 10 <= h < 16 else "eve" if 16 <= h < 22 else "nig"
        assert got[h][0] == want


def test_rate_of_exactly_sixty_is_not_overloaded(spark):
    # capacity 100 from the first sample; 3 of 5 samples above 60
    rows = [sample(i, 12, 100, [70 if i < 3 else 10]) for i in range(5)]
    df = spark.createDataFrame(rows, SCHEMA)
    (rate,) = at.overload_rate(at.sample_load(df)).collect()
    assert (rate.samples, rate.flagged, rate.rate) == (5, 3, 60.0)
    assert at.overloaded_periods(at.overload_rate(at.sample_load(df))).count() == 0


def test_zero_and_blank_values_give_null_shares(spark):
    rows = [sample(1, 12, 100, [0.0, 0.0]), sample(2, 12, 100, [None, 5.0])]
    got = {(r.sample_id, r.position): r.share for r in at.process_share(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {(1, 1): None, (1, 2): None, (2, 1): None, (2, 2): 1.0}


def test_copies_count_once_and_first_sample_sets_capacity(spark):
    rows = [sample(1, 12, 100, [65]), sample(1, 12, 100, [65]), sample(2, 13, 1000, [65])]
    df = at.distinct_samples(spark.createDataFrame(rows, SCHEMA))
    (cap,) = at.period_capacity(df).collect()
    assert (cap.capacity, cap.samples) == (100.0, 2)
    (rate,) = at.overload_rate(at.sample_load(df)).collect()
    assert (rate.samples, rate.flagged) == (2, 2)
