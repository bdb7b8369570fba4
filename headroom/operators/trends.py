"""Trend fits, extrapolation, forecast rows and threshold verdicts.

A fit through the origin needs only the moments of a series: ``n``,
``mean(x*x)`` and ``mean(x*y)``. They come from ``series.lookback_moments``
for samples, or from ``series_moments`` for any points. Verdicts come from the end points of the
forecast line, so they need no expansion of the forecast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headroom.functions.trend import (
    ALGORITHMS,
    DEFAULT_LAMBDA,
    check_algorithm,
    finite_sql,
    gd_slope_sql,
    origin_slope_sql,
    trunc_sql,
)
from headroom.operators.samples import attach_settings
from headroom.operators.series import LOOKBACK_SERIES, LOOKBACKS, SERIES, ts_sql
from headroom.sources.counter_logs import samples_sql

# Relative size (about 8 units in the last place of a double) below which a
# fitted change over a whole series is rounding noise.
NOISE_ULPS = 2e-15

# Predictions per generated chunk when a forecast is expanded to rows.
EXTRAPOLATE_CHUNK = 1 << 16

def series_moments(points: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """n, mean(x*x), mean(x*y) per series."""
    keys = keys or LOOKBACK_SERIES
    return points.groupBy(*keys).agg(
        F.expr("count(1) AS n"),
        F.expr("avg(CAST(x AS DOUBLE) * CAST(x AS DOUBLE)) AS a"),
        F.expr("avg(CAST(x AS DOUBLE) * y) AS b"),
    )


def fit_origin_trend(moments: DataFrame, algo: str = "ridge", lam: float = DEFAULT_LAMBDA,
                     keys: list[str] | None = None) -> DataFrame:
    """Through-origin trend per series: worker, counter, flag, algo, n, slope, intercept 0."""
    check_algorithm(algo)
    keys = keys or LOOKBACK_SERIES
    return moments.selectExpr(
        *keys, f"'{algo}' AS algo", "n", f"{origin_slope_sql(algo, lam=lam)} AS slope", "0D AS intercept")


def fit_trend_gd(moments: DataFrame, resolved: DataFrame, lam: float = DEFAULT_LAMBDA,
                 steps: int = 100) -> DataFrame:
    """Fixed-step descent fits for all three algorithms, step size per series."""
    m = moments.join(
        resolved.select("worker", "counter", "step_size"), ["worker", "counter"], "left")
    models = "array(" + ", ".join(
        f"named_struct('algo', '{a}', 'slope', {gd_slope_sql(a, lam=lam, steps=steps)})"
        for a in ALGORITHMS) + ")"
    return m.selectExpr(*LOOKBACK_SERIES, "n", f"inline({models})").selectExpr(
        *LOOKBACK_SERIES, "algo", "n", "slope", "0D AS intercept")


def fit_trend_intercept(points: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Ordinary least squares with intercept (population covariance / variance)."""
    keys = keys or LOOKBACK_SERIES
    m = points.groupBy(*keys).agg(
        F.expr("count(1) AS n"),
        F.expr("var_pop(CAST(x AS DOUBLE)) AS vx"),
        F.expr("covar_pop(CAST(x AS DOUBLE), y) AS cxy"),
        F.expr("avg(CAST(x AS DOUBLE)) AS mx"),
        F.expr("avg(y) AS my"),
    )
    # A slope whose whole change over the series is within a few units in the
    # last place of the series' level is rounding noise of the covariance
    # (a flat series at 2e12 bytes); it is reported as the exact 0.
    raw = "CASE WHEN vx = 0 THEN 0D ELSE try_divide(cxy, vx) END"
    slope = finite_sql(f"CASE WHEN abs({raw}) * n <= {NOISE_ULPS!r}D * abs(my) THEN 0D ELSE {raw} END")
    return m.selectExpr("*", f"{slope} AS slope").selectExpr(
        *keys, "'linear' AS algo", "n", "slope", f"{finite_sql('my - slope * mx')} AS intercept")


def fit_with_errors(points: DataFrame, lam: float = DEFAULT_LAMBDA, keys: list[str] | None = None) -> DataFrame:
    """The three fits of every series side by side with their training errors, from one aggregate.

    Adds ``slope_<algo>`` and ``rmse_<algo>`` to n. The error of a line follows from
    the means, variances and covariance of the points, which Spark merges around
    their means: levels near 1e12 bytes cost no digits, and no point is joined to a
    model.
    """
    keys = keys or LOOKBACK_SERIES
    x = "CAST(x AS DOUBLE)"
    moments = points.groupBy(*keys).agg(*[F.expr(e) for e in (
        "count(1) AS n", f"avg({x} * {x}) AS a", f"avg({x} * y) AS b", f"avg({x}) AS mx", "avg(y) AS my",
        f"var_pop({x}) AS vx", "var_pop(y) AS vy", f"covar_pop({x}, y) AS cxy")])
    fitted = moments.selectExpr("*", *[f"{origin_slope_sql(a, lam=lam)} AS slope_{a}" for a in ALGORITHMS])
    error = "sqrt(greatest(0D, vy - 2 * {s} * cxy + {s} * {s} * vx + pow({s} * mx - my, 2))) AS rmse_{a}"
    return fitted.selectExpr(*keys, "n", *[f"slope_{a}" for a in ALGORITHMS],
                             *[error.format(s=f"slope_{a}", a=a) for a in ALGORITHMS])


def fit_error_rmse(fits: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Training RMSE of every fit with a slope, one row per series and algorithm."""
    rows = "array(" + ", ".join(f"named_struct('algo', '{a}', 'rmse', rmse_{a})" for a in ALGORITHMS) + ")"
    return fits.selectExpr(*(keys or LOOKBACK_SERIES), "n", f"inline({rows})").where("rmse IS NOT NULL").select(
        *(keys or LOOKBACK_SERIES), "algo", "n", "rmse")


def compare_trend_algorithms(fits: DataFrame) -> DataFrame:
    """Slopes and RMSE of the three fits side by side, and the best by RMSE."""
    # Errors within a relative 1e-12 of the smallest are ties (summation order
    # alone can move the last digits); ties go to the earlier algorithm.
    best = "least(" + ", ".join(f"rmse_{a}" for a in ALGORITHMS) + ")"
    pick = "CASE " + " ".join(f"WHEN rmse_{a} <= {best} * (1 + 1e-12) THEN '{a}'" for a in ALGORITHMS) + " END"
    return fits.selectExpr("*", f"{pick} AS best_algo")


def backtest(points: DataFrame, later: DataFrame, settings: DataFrame) -> DataFrame:
    """How every fit of ``points`` did on what came later.

    ``later`` holds each series' samples after the run time, numbered from 0; a
    forecast of n points reaches to the later sample n. Per series and fit (the
    three through the origin and ``intercept``): tested samples, rmse, and whether
    the limit was predicted to be passed and was.
    """
    algos = [*ALGORITHMS, "intercept"]
    free = fit_trend_intercept(points).selectExpr(
        *LOOKBACK_SERIES, "slope AS slope_intercept", "intercept AS level_intercept")
    fits = fit_with_errors(points).join(free, LOOKBACK_SERIES).selectExpr(
        "*", *[f"IF(slope_{a} IS NULL, NULL, 0D) AS level_{a}" for a in ALGORITHMS])
    fits = attach_settings(fits, settings).selectExpr("*", "threshold_pct * capacity / 100 AS limit")
    tested = fits.join(later.selectExpr(*SERIES, "x AS later_x", "y"), SERIES).where("later_x <= n")
    errors = [F.expr(f"sqrt(avg(pow(slope_{a} * CAST(n + later_x AS DOUBLE) + level_{a} - y, 2))) AS rmse_{a}") for a in algos]
    peaks = [F.expr(f"max(greatest(slope_{a} * CAST(n AS DOUBLE) + level_{a}, slope_{a} * CAST(2 * n AS DOUBLE) + level_{a}))"
                    f" AS peak_{a}") for a in algos]
    series = tested.groupBy(*LOOKBACK_SERIES, "n", "limit").agg(
        F.count("*").alias("tested"), F.expr("coalesce(max(y) > limit, false) AS actual"), *errors, *peaks)
    rows = ", ".join(f"named_struct('algo', '{a}', 'rmse', rmse_{a}, 'predicted', coalesce(peak_{a} > limit, false))" for a in algos)
    return series.selectExpr("*", f"inline(array({rows}))").where("rmse IS NOT NULL").select(
        *LOOKBACK_SERIES, "algo", "n", "tested", "rmse", "predicted", "actual")


def _spread(chunks: DataFrame, keys: list[str]) -> DataFrame:
    """Deal chunk rows over all tasks; a set number keeps these few bytes from being joined up again."""
    return chunks.repartition(int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys, "_c")


def extrapolate_series(models: DataFrame, chunk: int = EXTRAPOLATE_CHUNK,
                       keys: list[str] | None = None) -> DataFrame:
    """Predictions ``slope * x`` at ``x = n .. 2n`` (``n + 1`` rows per series).

    Long series are expanded in chunks of ``chunk`` steps: the chunk rows are
    spread across tasks first, so no task generates one whole long forecast.
    """
    keys = keys or LOOKBACK_SERIES
    c = int(chunk)
    chunks = models.where("slope IS NOT NULL").selectExpr(
        *keys, "slope", "intercept", "n", f"explode(sequence(0L, n DIV {c})) AS _c")
    return _spread(chunks, keys).selectExpr(
        *keys, "slope", "intercept",
        f"explode(sequence(n + _c * {c}, least(2 * n, n + _c * {c} + {c - 1}))) AS x",
    ).selectExpr(*keys, "x", "slope * CAST(x AS DOUBLE) + intercept AS prediction")


def with_limits(df: DataFrame, resolved: DataFrame) -> DataFrame:
    """Attach capacity and limit = threshold_pct * capacity / 100 per series."""
    cfg = resolved.selectExpr("worker", "counter", "capacity", "threshold_pct * capacity / 100 AS limit")
    return df.join(cfg, ["worker", "counter"], "left")


def threshold_crossed(models: DataFrame, resolved: DataFrame) -> DataFrame:
    """Per series: largest forecast over ``x = n .. 2n`` against the limit.

    The forecast is a line, so its maximum is at ``x = n`` or ``x = 2n``
    (floating multiplication is monotonic); no forecast rows are needed.
    """
    peak = ("greatest(slope * CAST(n AS DOUBLE) + intercept, "
            "slope * CAST(2 * n AS DOUBLE) + intercept) AS max_prediction")
    live = models.where("slope IS NOT NULL").selectExpr(*LOOKBACK_SERIES, peak)
    return with_limits(live, resolved).selectExpr(
        *LOOKBACK_SERIES, "max_prediction", "limit",
        "coalesce(max_prediction > limit, false) AS crossed")


def forecast_rows(predictions: DataFrame, resolved: DataFrame, as_of,
                  interval_seconds: int = 1) -> DataFrame:
    """Future sample rows: time, capacity as total, used and free amount.

    ``available = max(capacity - used, 0)`` (NULL without a capacity); DISK
    values are truncated toward zero after the subtraction, as whole bytes.
    """
    cfg = resolved.select("worker", "counter", "capacity")
    return predictions.join(cfg, ["worker", "counter"], "left").selectExpr(
        *LOOKBACK_SERIES, *_sample_columns(ts_sql(as_of), int(interval_seconds)))


def _sample_columns(run_time: str, interval_seconds: int | str) -> list[str]:
    """The columns of a forecast sample from x, prediction, counter and capacity."""
    avail = "CASE WHEN capacity IS NOT NULL THEN greatest(capacity - prediction, 0D) END"
    return [
        "x", f"timestampadd(SECOND, x * {interval_seconds}, {run_time}) AS ts", "capacity AS total",
        f"CASE WHEN counter = 'DISK' THEN {trunc_sql('prediction')} ELSE prediction END AS used",
        f"CASE WHEN counter = 'DISK' THEN {trunc_sql(avail)} ELSE {avail} END AS available",
    ]


def forecast_saved_files(inputs: DataFrame, settings: DataFrame) -> DataFrame:
    """Repeat forecasts from saved log files, each with its own run time and algorithm.

    A row of ``inputs`` is one file: input_id, counter, worker, run_time, algorithm,
    interval_s and its lines, which form one series in file order. Slopes come from
    the fixed-step descent; unknown algorithms mean linear, as they did in the runs
    to be repeated. The files are dealt over all tasks, and everything else happens
    within the row. ``settings`` are default rows of the counters (no worker).
    """
    cuts = ", ".join(f"named_struct('flag', '{flag}', 'cutoff', run_time - {span})" for flag, span in LOOKBACKS)
    # The descent reads the moments from a struct: a filter on its result then sums a series once, not in every step.
    slopes = {a: gd_slope_sql(a, a="m.a", b="m.b") for a in ALGORITHMS}
    slope = (f"CASE algorithm WHEN 'ridge' THEN {slopes['ridge']} WHEN 'lasso' THEN {slopes['lasso']} "
             f"ELSE {slopes['linear']} END")
    known = settings.where("worker IS NULL").select("counter", "capacity", "threshold_pct", "step_size")
    tasks = int(inputs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    files = inputs.repartition(tasks, "input_id").join(F.broadcast(known), "counter").selectExpr(
        "*", f"{samples_sql('counter', 'lines')} AS samples").drop("lines")
    series = files.selectExpr("*", f"inline(array({cuts}))").selectExpr(
        "*", "transform(filter(samples, s -> s.ts > cutoff), s -> s.used) AS ys").where("size(ys) > 0").selectExpr(
        "* EXCEPT (samples, cutoff, ys)", "CAST(size(ys) AS BIGINT) AS n",
        "aggregate(transform(ys, (y, i) -> y * i), 0D, (s, v) -> s + v) / size(ys) AS b").selectExpr(
        "*", "CAST(n - 1 AS DOUBLE) * CAST(2 * n - 1 AS DOUBLE) / 6 AS a").selectExpr(
        "*", f"element_at(transform(array(named_struct('a', a, 'b', b)), m -> {slope}), 1) AS slope",
    ).where("slope IS NOT NULL")
    return series.selectExpr(
        "*", "greatest(slope * n, slope * (2 * n)) > threshold_pct * capacity / 100 AS crossed", "explode(sequence(n, 2 * n)) AS x",
    ).selectExpr("*", "slope * CAST(x AS DOUBLE) AS prediction").selectExpr(
        "input_id", *LOOKBACK_SERIES, *_sample_columns("run_time", "interval_s"), "crossed")


def series_outlook(models: DataFrame, settings: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Models with capacity, limit, peak forecast and verdict attached (one row per series).

    Settings are looked up straight onto the model rows, so the models are
    computed once.
    """
    peak = ("greatest(slope * CAST(n AS DOUBLE) + intercept, "
            "slope * CAST(2 * n AS DOUBLE) + intercept)")
    live = models.where("slope IS NOT NULL").selectExpr(
        *(keys or LOOKBACK_SERIES), "n", "slope", "intercept", f"{peak} AS max_prediction")
    return attach_settings(live, settings).selectExpr(
        "*", "threshold_pct * capacity / 100 AS limit").selectExpr(
        "*", "coalesce(max_prediction > limit, false) AS crossed")


def forecast_from_models(models: DataFrame, settings: DataFrame, as_of,
                         interval_seconds: int = 1, chunk: int = EXTRAPOLATE_CHUNK) -> DataFrame:
    """Forecast rows with the series' verdict, expanded from the per-series table.

    Capacity and verdict are attached to the small per-series table first, so
    the expanded rows need no join.
    """
    c = int(chunk)
    outlook = series_outlook(models, settings)
    chunks = outlook.selectExpr(
        *LOOKBACK_SERIES, "slope", "intercept", "capacity", "crossed", "n",
        f"explode(sequence(0L, n DIV {c})) AS _c")
    rows = _spread(chunks, LOOKBACK_SERIES).selectExpr(
        *LOOKBACK_SERIES, "slope", "intercept", "capacity", "crossed",
        f"explode(sequence(n + _c * {c}, least(2 * n, n + _c * {c} + {c - 1}))) AS x",
    ).selectExpr("*", "slope * CAST(x AS DOUBLE) + intercept AS prediction")
    return rows.selectExpr(*LOOKBACK_SERIES, *_sample_columns(ts_sql(as_of), int(interval_seconds)), "crossed")


def verdicts_started(verdicts: DataFrame, every: str = "INTERVAL '1' DAY") -> DataFrame:
    """Add ``started``: a series' forecast crosses its limit and didn't one run earlier."""
    before = f"lag(struct(run_time, crossed)) OVER (PARTITION BY {', '.join(LOOKBACK_SERIES)} ORDER BY run_time)"
    return verdicts.selectExpr("*", f"{before} AS _before").selectExpr(
        "*", f"crossed AND NOT coalesce(_before.crossed AND _before.run_time = run_time - {every}, false) AS started").drop("_before")


def time_to_threshold(models: DataFrame, resolved: DataFrame, as_of,
                      interval_seconds: int = 1) -> DataFrame:
    """First forecast step above the limit for every crossing series.

    The first ``x`` with ``slope * x > limit`` is found by division and then
    checked against the strict comparison on both neighbours, so rounding
    cannot move it.
    """
    verdicts = threshold_crossed(models, resolved).where("crossed")
    live = models.where("slope IS NOT NULL").select(*LOOKBACK_SERIES, "n", "slope", "intercept")

    def pred(x: str) -> str:
        return f"(slope * CAST({x} AS DOUBLE) + intercept)"

    # Rising line: first x past (limit - c) / s; a falling line crossing at all does so at n.
    guess = ("CASE WHEN slope > 0 THEN greatest(n, least(2 * n, "
             "CAST(floor(try_divide(limit - intercept, slope)) AS BIGINT) + 1)) ELSE n END")
    first = (f"CASE WHEN _g > n AND {pred('_g - 1')} > limit THEN _g - 1 "
             f"WHEN {pred('_g')} > limit THEN _g ELSE least(_g + 1, 2 * n) END")
    return (
        verdicts.join(live, LOOKBACK_SERIES)
        .selectExpr("*", f"{guess} AS _g")
        .selectExpr("*", f"{first} AS first_x")
        .selectExpr(
            *LOOKBACK_SERIES, "first_x",
            f"timestampadd(SECOND, first_x * {int(interval_seconds)}, {ts_sql(as_of)}) AS first_ts",
            f"{pred('first_x')} AS first_used", "limit",
        )
    )


def fleet_risk_summary(verdicts: DataFrame) -> DataFrame:
    """Series and crossing counts per counter and look-back."""
    return verdicts.groupBy("counter", "flag").agg(
        F.expr("count(1) AS series"), F.expr("count_if(crossed) AS crossed"),
    ).selectExpr("*", "100D * crossed / series AS crossed_pct")


def threshold_report_lines(verdicts: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """'Threshold crossed for <counter> with <flag> data?: <true|false>' per verdict."""
    return verdicts.selectExpr(
        *(keys or []), *LOOKBACK_SERIES,
        "concat('Threshold crossed for ', counter, ' with ', flag, ' data?: ', "
        "CASE WHEN crossed THEN 'true' ELSE 'false' END) AS line",
    )
