"""Look-back windows, training points and smoothing for counter series.

A series is ``(worker, counter)``; cut to a look-back it becomes
``(worker, counter, flag)`` with ``flag`` one of ``Y Q M F W D``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headroom.functions.ranking import rank_within

# Look-back flags and their spans, widest first; spans are calendar intervals.
LOOKBACKS = (
    ("Y", "INTERVAL '1' YEAR"),
    ("Q", "INTERVAL '3' MONTH"),
    ("M", "INTERVAL '1' MONTH"),
    ("F", "INTERVAL '14' DAY"),
    ("W", "INTERVAL '7' DAY"),
    ("D", "INTERVAL '1' DAY"),
)

SERIES = ["worker", "counter"]
LOOKBACK_SERIES = ["worker", "counter", "flag"]
HOUR = [*SERIES, "depth", "day", "hour"]

# Rows per window partition in the bucketed moving average.
MOVING_AVERAGE_BUCKET = 1 << 20


def ts_sql(value: str | dt.datetime) -> str:
    """A zone-free timestamp literal as SQL (folded to a constant by the optimizer)."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return f"CAST('{value}' AS TIMESTAMP_NTZ)"


def ts_literal(value: str | dt.datetime) -> Column:
    return F.expr(ts_sql(value))


def lookback_cutoffs(as_of: str | dt.datetime, flags: list[str] | None = None) -> list[tuple[str, str]]:
    """(flag, cutoff SQL) pairs; a sample is in a look-back when ``ts > cutoff``."""
    wanted = flags or [f for f, _ in LOOKBACKS]
    unknown = set(wanted) - {f for f, _ in LOOKBACKS}
    if unknown:
        raise ValueError(f"unknown look-back flags: {sorted(unknown)}")
    base = ts_sql(as_of)
    return [(f, f"{base} - {span}") for f, span in LOOKBACKS if f in wanted]


def lookback_series(clean: DataFrame, as_of, flags: list[str] | None = None,
                    id_cols: list[str] | None = None) -> DataFrame:
    """One row per clean sample and look-back it belongs to.

    ``id_cols`` identify a sample (``sample_id`` by default; ``file_name,
    line_no`` for samples parsed from text) and break ties between equal times.
    The widest cutoff is a plain filter that reaches the parquet scan; the
    cutoffs then expand each surviving row at most six times.
    """
    cuts = lookback_cutoffs(as_of, flags)
    widest = cuts[0][1] if len(cuts) == 1 else "least(" + ", ".join(c for _, c in cuts) + ")"
    ids = id_cols or ["sample_id"]
    pairs = "array(" + ", ".join(f"named_struct('flag', '{f}', 'cutoff', {c})" for f, c in cuts) + ")"
    return (
        clean.where(f"ts > {widest}")
        .selectExpr("worker", "counter", *ids, "ts", "used", f"explode({pairs}) AS _lb")
        .where("ts > _lb.cutoff")
        .selectExpr("worker", "counter", "_lb.flag AS flag", *ids, "ts", "used")
    )


def _numbered_by_hour(clean: DataFrame, cuts: list[tuple[str, str]], ids: list[str]) -> DataFrame:
    """Each sample once, with its place among its series' samples of the same hour.

    ``depth`` counts the look-backs that hold the sample. They nest, so depth
    only grows with time and a sample of depth d is in the d widest ones.
    """
    depth = " + ".join(f"int(ts > {cut})" for _, cut in cuts)
    return _placed_in_hour(clean.where(f"ts > {cuts[0][1]}"), depth, ids)


def _placed_in_hour(samples: DataFrame, depth: str, ids: list[str]) -> DataFrame:
    place = f"row_number() OVER (PARTITION BY {', '.join(HOUR)} ORDER BY {', '.join(['ts', *ids])}) - 1L"
    return samples.selectExpr(
        *SERIES, f"{depth} AS depth", "CAST(ts AS DATE) AS day", "hour(ts) AS hour", *ids, "ts", "used",
    ).selectExpr("*", f"{place} AS place")


def _hour_sums(numbered: DataFrame) -> DataFrame:
    return numbered.groupBy(*HOUR).agg(
        F.expr("count(1) AS n"), F.expr("sum(place * used) AS place_used"), F.expr("sum(used) AS used"))


def hour_sums(clean: DataFrame, as_of, flags: list[str] | None = None, id_cols: list[str] | None = None) -> DataFrame:
    """What an hour of a series adds to the moments of its look-backs.

    An hour's sums depend on its own samples only, so a late sample changes
    one row of them.
    """
    return _hour_sums(_numbered_by_hour(clean, lookback_cutoffs(as_of, flags), id_cols or ["sample_id"]))


def month_sums(hours: DataFrame) -> DataFrame:
    """The rows of ``hour_sums`` added up to one per series, depth and month, dated its first day.

    They give the same moments: a month's samples are numbered through its hours.
    """
    month = [*SERIES, "depth", "CAST(trunc(day, 'MM') AS DATE) AS month"]
    earlier = f"sum(n) OVER (PARTITION BY {', '.join(SERIES)}, depth, month ORDER BY day, hour) - n AS start"
    return hours.selectExpr(*month, "day", "hour", "n", "place_used", "used").selectExpr("*", earlier).groupBy(
        *SERIES, "depth", "month").agg(
        F.expr("sum(n) AS n"), F.expr("sum(place_used + start * used) AS place_used"), F.expr("sum(used) AS used"),
    ).selectExpr(*SERIES, "depth", "0 AS hour", "n", "place_used", "used", "month AS day")


def _hour_starts(hours: DataFrame, cuts: list[tuple[str, str]]) -> DataFrame:
    """Per hour: its sums, and its first sample's number in every look-back that holds it.

    That number is the count of the series' earlier samples less those too old
    for the look-back. Running counts go over hours, of which a series has a
    few thousand a year however many samples it holds.
    """
    series = f"PARTITION BY {', '.join(SERIES)}"
    earlier = f"sum(n) OVER ({series} ORDER BY depth, day, hour) - n"
    starts = ", ".join(
        f"named_struct('flag', '{flag}', 'start', {earlier} - sum(IF(depth <= {wider}, n, 0L)) OVER ({series}))"
        for wider, (flag, _) in enumerate(cuts))
    return hours.selectExpr(*HOUR, "n", "place_used", "used", f"slice(array({starts}), 1, depth) AS starts")


def index_series(clean: DataFrame, as_of, flags: list[str] | None = None,
                 id_cols: list[str] | None = None) -> DataFrame:
    """Training points of every look-back series: ``x = 0..n-1`` by (ts, *id_cols), ``y = used``.

    Samples are sorted within their hour only, so a series that holds most of
    the samples is spread over many tasks.
    """
    return _indexed(clean, lookback_cutoffs(as_of, flags), id_cols or ["sample_id"])


def index_since(clean: DataFrame, start, id_cols: list[str] | None = None) -> DataFrame:
    """Every series' samples after ``start`` as points, numbered from 0 by (ts, *id_cols)."""
    return _indexed(clean, [("since", ts_sql(start))], id_cols or ["sample_id"]).drop("flag")


def _indexed(clean: DataFrame, cuts: list[tuple[str, str]], ids: list[str]) -> DataFrame:
    numbered = _numbered_by_hour(clean, cuts, ids)
    starts = _hour_starts(_hour_sums(numbered), cuts).select(*HOUR, "starts")
    same_hour = " AND ".join(f"s.{c} <=> h.{c}" for c in HOUR)
    return numbered.alias("s").join(starts.alias("h"), F.expr(same_hour)).selectExpr(
        *[f"s.{c}" for c in [*SERIES, *ids]], "place", "s.used AS y", "inline(starts)",
    ).selectExpr(*LOOKBACK_SERIES, *ids, "place + start AS x", "y")


def lookback_moments(clean: DataFrame, as_of, flags: list[str] | None = None,
                     id_cols: list[str] | None = None) -> DataFrame:
    """n, mean(x*x) and mean(x*y) of every look-back series, from hourly sums.

    Equals the moments of ``index_series`` without making its points: each
    sample is read, shuffled and summed once for all look-backs.
    """
    return moments_from_hours(hour_sums(clean, as_of, flags, id_cols), as_of, flags)


def moments_from_hours(hours: DataFrame, as_of, flags: list[str] | None = None) -> DataFrame:
    """The moments of ``lookback_moments`` from the rows of ``hour_sums`` or ``month_sums``."""
    return (
        _hour_starts(hours, lookback_cutoffs(as_of, flags))
        .selectExpr(*SERIES, "n", "place_used", "used", "inline(starts)")
        .groupBy(*LOOKBACK_SERIES)
        .agg(F.expr("sum(n) AS n"), F.expr("sum(place_used + start * used) AS xy"))
        .selectExpr(*LOOKBACK_SERIES, "n", "CAST(n - 1 AS DOUBLE) * CAST(2 * n - 1 AS DOUBLE) / 6 AS a", "xy / n AS b")
    )


def _part_sql(bounds: list[dt.datetime], low: int, high: int) -> str:
    """How many of the sorted ``bounds`` lie before ``ts``, by halving."""
    if low == high:
        return str(low)
    middle = (low + high) // 2
    return f"IF(ts > {ts_sql(bounds[middle])}, {_part_sql(bounds, middle + 1, high)}, {_part_sql(bounds, low, middle)})"


def moments_by_run_time(clean: DataFrame, run_times: list[str], flags: list[str] | None = None,
                        id_cols: list[str] | None = None) -> DataFrame:
    """The moments of ``lookback_moments`` for many run times, from one pass over the samples.

    The ends of all look-backs cut time into parts. A part's sums are made once,
    however many look-backs hold it, and a look-back adds up its parts: each
    continues the numbering of those before it. Samples later than a run time
    don't count for it.
    """
    ids = id_cols or ["sample_id"]
    wanted = [(t, flag, cut) for t in run_times for flag, cut in lookback_cutoffs(t, flags)]
    ends = clean.sparkSession.sql(f"SELECT array({', '.join(cut for *_, cut in wanted)}) AS cuts, "
                                  f"array({', '.join(ts_sql(t) for t, *_ in wanted)}) AS runs").first()
    bounds = sorted({*ends.cuts, *ends.runs})
    asked = ", ".join(
        f"named_struct('run_time', {ts_sql(run)}, 'flag', '{flag}', 'first', {bounds.index(cut) + 1}, 'last', {bounds.index(run)})"
        for (_, flag, _), cut, run in zip(wanted, ends.cuts, ends.runs))

    within = clean.where(f"ts > {ts_sql(bounds[0])} AND ts <= {ts_sql(bounds[-1])}")
    hours = _hour_sums(_placed_in_hour(within, _part_sql(bounds, 0, len(bounds) - 1), ids))
    part = f"PARTITION BY {', '.join(SERIES)}, depth ORDER BY day, hour"
    parts = hours.selectExpr("*", f"sum(n) OVER ({part}) - n AS start").groupBy(*SERIES, "depth").agg(
        F.expr("sum(n) AS n"), F.expr("sum(used) AS used"), F.expr("sum(place_used + start * used) AS xy"))
    series = parts.groupBy(*SERIES).agg(F.expr("array_sort(collect_list(struct(depth, n, used, xy))) AS parts"))
    total = ("aggregate(filter(parts, p -> p.depth BETWEEN first AND last), named_struct('n', 0L, 'xy', 0D), "
             "(t, p) -> named_struct('n', t.n + p.n, 'xy', t.xy + p.xy + t.n * p.used))")
    return series.selectExpr("*", f"inline(array({asked}))").selectExpr(
        "run_time", *LOOKBACK_SERIES, f"{total} AS t").where("t.n > 0").selectExpr(
        "run_time", *LOOKBACK_SERIES, "t.n AS n", "CAST(t.n - 1 AS DOUBLE) * CAST(2 * t.n - 1 AS DOUBLE) / 6 AS a", "t.xy / t.n AS b")


def moving_average_series(points: DataFrame, window: int = 3,
                          keys: list[str] | None = None,
                          bucket_rows: int = MOVING_AVERAGE_BUCKET, order: str = "time") -> DataFrame:
    """Trailing mean over full windows, re-indexed from 0, in time (``x``) order.

    ``order="value"`` averages neighbouring values instead, smallest first, as some
    older forecasts did.

    A series of ``n >= window`` points gives ``n - window + 1`` points, point
    ``j`` being the mean of ``y`` over ``x = j .. j + window - 1``; a shorter
    series is returned unchanged. Windows run inside ``(series, bucket)``
    partitions of at most ``bucket_rows + window - 1`` rows: the first
    ``window - 1`` points of each bucket are copied into the bucket before it,
    so no series needs a single task.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    if bucket_rows < window:
        raise ValueError("bucket_rows must be at least the window")
    if order not in ("time", "value"):
        raise ValueError(f"unknown order: {order!r}")
    keys = keys or LOOKBACK_SERIES
    if order == "value":
        points = rank_within(points.selectExpr(*keys, "y", "x AS at"), keys, ["y", "at"], name="x")
    k, b = int(window), int(bucket_rows)
    spread = points.selectExpr(
        *keys, "x", "y", f"x DIV {b} AS _home",
        f"explode(CASE WHEN x % {b} < {k - 1} AND x >= {b} THEN array(x DIV {b}, x DIV {b} - 1) "
        f"ELSE array(x DIV {b}) END) AS _bucket",
    )
    part = ", ".join([*keys, "_bucket"])
    frame = f"PARTITION BY {part} ORDER BY x ROWS BETWEEN CURRENT ROW AND {k - 1} FOLLOWING"
    framed = spread.selectExpr(
        "*", f"count(1) OVER ({frame}) AS _n", f"avg(y) OVER ({frame}) AS _mean",
        f"max(x) OVER (PARTITION BY {part}) AS _max_x",
    ).selectExpr("*", f"_bucket = 0 AND _max_x < {k - 1} AS _short")
    return framed.where(f"_home = _bucket AND (_n = {k} OR _short)").selectExpr(
        *keys, "x", "CASE WHEN _short THEN y ELSE _mean END AS y")
