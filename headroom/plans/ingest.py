"""Ingest jobs over the exported text and inventory tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headroom.operators import attribution as at
from headroom.operators import series as ser
from headroom.operators import trends as tr
from headroom.plans.forecast import DEFAULT_ALGORITHM, RUN_TIME, fit_models, forecast, write_forecast_outputs
from headroom.sinks import writers
from headroom.sources import counter_logs as cl
from headroom.sources import process_tables as pt
from headroom.sources.tables import read_table
from headroom.sources.workers import ingest_workers as _ingest_workers

LOG_KEYS = ["file_name", "line_no"]


def load_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text lines of the exported counter logs."""
    return read_table(spark, data_dir, "log_lines").select("file_name", "line_no", "line")


def load_workers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed worker inventory."""
    return _ingest_workers(read_table(spark, data_dir, "fleet_workers"))


def ingest_cpu_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.parse_cpu_log(load_log_lines(spark, data_dir))


def ingest_ram_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.parse_ram_log(load_log_lines(spark, data_dir))


def ingest_disk_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.parse_disk_log(load_log_lines(spark, data_dir))


def ingest_workers(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_workers(spark, data_dir)


def ingest_process_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return pt.ingest_process_tables(load_log_lines(spark, data_dir), load_workers(spark, data_dir))


def log_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = load_log_lines(spark, data_dir)
    return cl.counter_log_rejects(lines).unionByName(
        pt.process_table_rejects(lines, load_workers(spark, data_dir)))


def forecast_from_logs(spark: SparkSession, data_dir: str, as_of: str = RUN_TIME) -> DataFrame:
    samples = cl.parse_counter_logs(load_log_lines(spark, data_dir))
    return forecast(samples, read_table(spark, data_dir, "counter_settings"), as_of,
                    DEFAULT_ALGORITHM, id_cols=LOG_KEYS)


def forecast_run_report(spark: SparkSession, data_dir: str, as_of: str = RUN_TIME) -> DataFrame:
    """What became of every input that a forecast run expects: one row per listed worker and counter.

    A worker's inputs are the files in a folder of its name. One that is missing,
    or has no valid line, is an outcome of the run and not an error.
    """
    lines, flags = load_log_lines(spark, data_dir), ", ".join(f"'{f}'" for f, _ in ser.LOOKBACKS)
    found = cl.line_outcomes(lines).selectExpr(
        "regexp_extract(file_name, '/([^/]+)/[^/]+$', 1) AS worker", "counter", "file_name", "valid").groupBy(
        "worker", "counter").agg(F.expr("count(DISTINCT file_name) AS files"), F.expr("count_if(valid) AS valid_lines"),
                                 F.expr("count_if(NOT valid) AS rejected_lines"))
    settings = read_table(spark, data_dir, "counter_settings")
    models = fit_models(cl.parse_counter_logs(lines), settings, as_of, id_cols=LOG_KEYS)
    verdicts = tr.series_outlook(models, settings).groupBy("worker", "counter").agg(
        F.collect_set("flag").alias("made"), F.expr("collect_set(IF(crossed, flag, NULL)) AS over"))
    expected = load_workers(spark, data_dir).select("worker").distinct().selectExpr(
        "worker", "explode(array('CPU', 'RAM', 'DISK')) AS counter")
    listed = f"filter(array({flags}), f -> coalesce(array_contains({{}}, f), false))"
    return expected.join(found, ["worker", "counter"], "left").join(verdicts, ["worker", "counter"], "left").selectExpr(
        "worker", "counter", *[f"coalesce({c}, 0L) AS {c}" for c in ("files", "valid_lines", "rejected_lines")],
        "CASE WHEN files IS NULL THEN 'missing' WHEN valid_lines = 0 THEN 'empty' ELSE 'read' END AS status",
        f"{listed.format('made')} AS forecasts", f"{listed.format('over')} AS crossed")


def attribution_from_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    samples = pt.process_table_samples(load_log_lines(spark, data_dir), load_workers(spark, data_dir))
    return at.attribution_report(samples, sample_keys=LOG_KEYS)


def run_log_ingest_job(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Parse the counter logs; write observed samples per counter and the quarantine."""
    samples = cl.parse_counter_logs(lines)
    writers.write_samples(samples, os.path.join(out_dir, "samples"))
    writers.write_rejects(cl.counter_log_rejects(lines), os.path.join(out_dir, "rejects"))
    return spark.read.parquet(os.path.join(out_dir, "samples"))


def run_process_table_ingest_job(spark: SparkSession, lines: DataFrame, workers: DataFrame, out_dir: str) -> DataFrame:
    """Read the listed workers' process tables; write their usage rows per counter and the quarantine."""
    writers.write_by_counter(pt.ingest_process_tables(lines, workers), os.path.join(out_dir, "usage"))
    writers.write_rejects(pt.process_table_rejects(lines, workers), os.path.join(out_dir, "rejects"))
    return spark.read.parquet(os.path.join(out_dir, "usage"))


def run_forecast_from_logs_job(spark: SparkSession, lines: DataFrame, settings: DataFrame,
                               out_dir: str, as_of: str = RUN_TIME,
                               algo: str = DEFAULT_ALGORITHM) -> DataFrame:
    """Parse, quarantine, store samples, forecast, write forecasts and the verdict lines."""
    tr.check_algorithm(algo)
    stored = run_log_ingest_job(spark, lines, out_dir)
    return write_forecast_outputs(fit_models(stored, settings, as_of, algo, id_cols=LOG_KEYS), settings, out_dir, as_of)
