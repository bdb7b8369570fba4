"""Forecast jobs over a folder of tables: will a series pass its threshold?

Each function takes ``(spark, data_dir)`` and returns a DataFrame; the run time
defaults to ``RUN_TIME`` and can be passed for live runs.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headroom.operators import samples as smp
from headroom.operators import series as ser
from headroom.operators import trends as tr
from headroom.session import written
from headroom.sinks import writers
from headroom.sources import counter_logs as cl
from headroom.sources.tables import read_table

# Run time of the packaged jobs: the end of the sample span.
RUN_TIME = "2026-02-01 00:00:00"
#: A month before, so that what happened since can be compared.
BACKTEST_TIME = "2026-01-01 00:00:00"
DEFAULT_ALGORITHM = "ridge"


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return smp.clean_counter_samples(read_table(spark, data_dir, "counter_samples"))


def _resolved(spark: SparkSession, data_dir: str, clean: DataFrame | None = None) -> DataFrame:
    clean = clean if clean is not None else _clean(spark, data_dir)
    return smp.counter_settings_resolved(clean, read_table(spark, data_dir, "counter_settings"))


def _points(spark, data_dir, as_of=RUN_TIME):
    return ser.index_series(_clean(spark, data_dir), as_of)


def _moments(spark: SparkSession, data_dir: str) -> DataFrame:
    return ser.lookback_moments(_clean(spark, data_dir), RUN_TIME)


def clean_counter_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir)


def sample_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return smp.sample_rejects(read_table(spark, data_dir, "counter_samples"))


def counter_settings_resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    return _resolved(spark, data_dir)


def approx_used_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return smp.approx_used_quantiles(_clean(spark, data_dir))


def lookback_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return ser.lookback_series(_clean(spark, data_dir), RUN_TIME)


def index_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return _points(spark, data_dir)


def moving_average_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return ser.moving_average_series(_points(spark, data_dir), window=3)


def fit_linear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir, "linear")


def fit_ridge_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir, "ridge")


def fit_lasso_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir, "lasso")


def fit_trend_gd(spark: SparkSession, data_dir: str) -> DataFrame:
    moments = _moments(spark, data_dir)
    return tr.fit_trend_gd(moments, _settings_for(spark, data_dir, moments)).drop("intercept")


def fit_trend_intercept(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.fit_trend_intercept(_points(spark, data_dir))


def fit_error_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.fit_error_rmse(tr.fit_with_errors(_points(spark, data_dir)))


def compare_trend_algorithms(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.compare_trend_algorithms(tr.fit_with_errors(_points(spark, data_dir)))


def backtest_forecasts(spark: SparkSession, data_dir: str, as_of: str = BACKTEST_TIME) -> DataFrame:
    """Forecasts as they were made at ``as_of``, against the samples since."""
    clean = _clean(spark, data_dir)
    points = ser.index_series(clean.where(f"ts <= {ser.ts_sql(as_of)}"), as_of)
    return tr.backtest(points, ser.index_since(clean, as_of), read_table(spark, data_dir, "counter_settings"))


def replay_daily_verdicts(spark: SparkSession, data_dir: str, last: str = RUN_TIME, days: int = 30) -> DataFrame:
    """The verdicts of the last daily runs, and on which day each series began to warn."""
    end = dt.datetime.fromisoformat(last)
    runs = [str(end - dt.timedelta(days=back)) for back in reversed(range(days))]
    keys = ["run_time", *ser.LOOKBACK_SERIES]
    models = tr.fit_origin_trend(ser.moments_by_run_time(_clean(spark, data_dir), runs), DEFAULT_ALGORITHM, keys=keys)
    outlook = tr.series_outlook(models, read_table(spark, data_dir, "counter_settings"), keys)
    return tr.verdicts_started(outlook.select(*keys, "n", "max_prediction", "limit", "crossed"))


def extrapolate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.extrapolate_series(_models(spark, data_dir))


def _models(spark: SparkSession, data_dir: str, algo: str = DEFAULT_ALGORITHM) -> DataFrame:
    return tr.fit_origin_trend(_moments(spark, data_dir), algo)


def _settings_for(spark: SparkSession, data_dir: str, models: DataFrame) -> DataFrame:
    """Settings of the series that have a model (the only ones a verdict needs)."""
    return smp.counter_settings_resolved(models, read_table(spark, data_dir, "counter_settings"))


def forecast_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    models = _models(spark, data_dir)
    return tr.forecast_rows(tr.extrapolate_series(models), _settings_for(spark, data_dir, models), RUN_TIME)


def threshold_crossed(spark: SparkSession, data_dir: str) -> DataFrame:
    models = _models(spark, data_dir)
    outlook = tr.series_outlook(models, read_table(spark, data_dir, "counter_settings"))
    return outlook.select(*ser.LOOKBACK_SERIES, "max_prediction", "limit", "crossed")


def time_to_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    models = _models(spark, data_dir)
    return tr.time_to_threshold(models, _settings_for(spark, data_dir, models), RUN_TIME)


def fleet_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.fleet_risk_summary(threshold_crossed(spark, data_dir))


def threshold_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.threshold_report_lines(threshold_crossed(spark, data_dir))


def fit_models(clean: DataFrame, settings: DataFrame, as_of, algo: str = DEFAULT_ALGORITHM, solver: str = "exact",
               fit_intercept: bool = False, smooth_window: int | None = None, id_cols: list[str] | None = None) -> DataFrame:
    """The trend of every series and look-back.

    ``solver`` is "exact", or "gd" for the fixed-step descent with each counter's
    step size, which reproduces old forecasts. ``fit_intercept`` fits an ordinary
    line instead of one through the origin (linear and exact only).
    ``smooth_window`` fits moving averages instead of the raw points; ``id_cols``
    identify a sample (default ``sample_id``).
    """
    tr.check_algorithm(algo)
    if solver not in ("exact", "gd"):
        raise ValueError(f"unknown solver: {solver!r}")
    if fit_intercept and (algo != "linear" or solver != "exact"):
        raise ValueError("an intercept needs the linear algorithm and the exact solver")
    if smooth_window or fit_intercept:
        points = ser.index_series(clean, as_of, id_cols=id_cols)
        points = ser.moving_average_series(points, window=smooth_window) if smooth_window else points
        if fit_intercept:
            return tr.fit_trend_intercept(points)
        moments = tr.series_moments(points)
    else:
        moments = ser.lookback_moments(clean, as_of, id_cols=id_cols)
    if solver == "gd":
        return tr.fit_trend_gd(moments, smp.counter_settings_resolved(moments, settings)).where(F.col("algo") == algo)
    return tr.fit_origin_trend(moments, algo)


def forecast(clean: DataFrame, settings: DataFrame, as_of, algo: str = DEFAULT_ALGORITHM,
             interval_seconds: int = 1, **options) -> DataFrame:
    """Forecast rows of every series and look-back, with the series' verdict; options as in ``fit_models``."""
    return tr.forecast_from_models(fit_models(clean, settings, as_of, algo, **options), settings, as_of, interval_seconds)


def write_forecast_outputs(models: DataFrame, settings: DataFrame, out_dir: str, as_of: str,
                           interval_seconds: int = 1) -> DataFrame:
    """Write ``forecasts`` and ``threshold_report`` from one set of models; returns the forecasts as written."""
    models = written(models, "models")
    run_date = as_of[:10]
    writers.write_forecasts(tr.forecast_from_models(models, settings, as_of, interval_seconds),
                            os.path.join(out_dir, "forecasts"), run_date)
    writers.write_threshold_report(tr.threshold_report_lines(tr.series_outlook(models, settings)),
                                   os.path.join(out_dir, "threshold_report"))
    return models.sparkSession.read.parquet(os.path.join(out_dir, "forecasts")).where(
        F.col("run_date") == run_date).drop("run_date")


def forecast_parity_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts repeated from saved log files, with the settings of their runs."""
    return tr.forecast_saved_files(read_table(spark, data_dir, "forecast_inputs"), smp.default_settings(spark))


def run_saved_forecasts_job(spark: SparkSession, inputs: DataFrame, out_dir: str) -> DataFrame:
    """Repeat saved forecasts and write them with their reports.

    Writes ``forecasts`` (per counter, look-back and run date), ``threshold_report``
    (one line per input and look-back) and ``rejects`` (invalid lines with their
    input). Returns the forecasts as written.
    """
    rows = tr.forecast_saved_files(inputs, smp.default_settings(spark)).join(
        inputs.selectExpr("input_id", "CAST(CAST(run_time AS DATE) AS STRING) AS run_date"), "input_id")
    path = os.path.join(out_dir, "forecasts")
    writers.write_run_forecasts(rows, path)
    stored = spark.read.parquet(path)
    verdicts = stored.select("input_id", *ser.LOOKBACK_SERIES, "crossed").distinct()
    writers.write_text_lines(tr.threshold_report_lines(verdicts, ["input_id"]), os.path.join(out_dir, "threshold_report"),
                             ["input_id"], ["counter", "flag"])
    lines = inputs.selectExpr("input_id", "file_name", "posexplode(lines) AS (line_no, line)").selectExpr(
        "concat(input_id, '/', file_name) AS file_name", "line_no + 1L AS line_no", "line")
    writers.write_rejects(cl.counter_log_rejects(lines).selectExpr(
        "CAST(substring_index(file_name, '/', 1) AS BIGINT) AS input_id", "substring(file_name, instr(file_name, '/') + 1) AS file_name",
        "line_no", "counter", "line"), os.path.join(out_dir, "rejects"))
    return stored


def forecast_fleet(spark: SparkSession, data_dir: str, algo: str = DEFAULT_ALGORITHM,
                   as_of: str = RUN_TIME) -> DataFrame:
    raw = read_table(spark, data_dir, "counter_samples")
    return forecast(smp.clean_counter_samples(raw), read_table(spark, data_dir, "counter_settings"),
                    as_of, algo)


def forecast_smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast(_clean(spark, data_dir), read_table(spark, data_dir, "counter_settings"),
                    RUN_TIME, DEFAULT_ALGORITHM, smooth_window=3)


def run_forecast_job(spark: SparkSession, samples: DataFrame, settings: DataFrame, out_dir: str,
                     as_of: str = RUN_TIME, algo: str = DEFAULT_ALGORITHM,
                     interval_seconds: int = 1, **options) -> DataFrame:
    """The whole forecast job with its outputs.

    Writes, under ``out_dir``: ``rejects`` (quarantined samples), ``samples``
    (clean samples per counter), ``forecasts`` (per counter, flag and run date;
    a same-day rerun replaces that date) and ``threshold_report`` (one line per
    series, per worker). Returns the forecast rows as written. Options as in
    ``fit_models``.
    """
    tr.check_algorithm(algo)
    clean = smp.clean_counter_samples(samples)
    writers.write_rejects(smp.sample_rejects(samples), os.path.join(out_dir, "rejects"))
    writers.write_samples(clean, os.path.join(out_dir, "samples"))
    stored = spark.read.parquet(os.path.join(out_dir, "samples"))
    return write_forecast_outputs(fit_models(stored, settings, as_of, algo, **options), settings, out_dir, as_of,
                                  interval_seconds)
