"""Attribution jobs over a folder of tables: overloaded parts of the day and their causes."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from headroom.operators import attribution as at
from headroom.operators.series import ts_literal
from headroom.session import written
from headroom.sinks import writers
from headroom.sources.tables import read_table

# Run time of the packaged jobs: the end of the sample span.
RUN_TIME = "2026-02-01 00:00:00"


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return at.distinct_samples(read_table(spark, data_dir, "process_samples"))


def with_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return at.with_period(_samples(spark, data_dir))


def unpivot_processes(spark: SparkSession, data_dir: str) -> DataFrame:
    return at.unpivot_processes(_samples(spark, data_dir))


def period_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    return at.period_capacity(_samples(spark, data_dir))


def process_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return at.process_share(_samples(spark, data_dir))


def sample_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return at.sample_load(_samples(spark, data_dir))


def overload_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return at.overload_rate(at.sample_load(_samples(spark, data_dir)))


def overloaded_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return at.overloaded_periods(overload_rate(spark, data_dir))


def process_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    samples = _samples(spark, data_dir)
    over = at.overloaded_periods(at.overload_rate(at.sample_load(samples)))
    return at.process_contribution(samples, over)


def attribution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return at.attribution_report(_samples(spark, data_dir))


def contribution_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return at.contribution_wide(attribution_report(spark, data_dir))


def mean_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return at.mean_demand(_samples(spark, data_dir))


def top_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    return at.top_contributors(attribution_report(spark, data_dir))


def attribution_in_range(spark: SparkSession, data_dir: str, as_of: str = RUN_TIME) -> DataFrame:
    """The attribution report recomputed on the last month of samples only."""
    cutoff = f"CAST('{as_of}' AS TIMESTAMP_NTZ) - INTERVAL '1' MONTH"
    return at.attribution_report(at.samples_since(_samples(spark, data_dir), cutoff))


def append_contribution_history(spark: SparkSession, data_dir: str,
                                run_time: str = RUN_TIME) -> DataFrame:
    """The rows one run appends to the contribution history."""
    report = attribution_report(spark, data_dir)
    return report.select(
        "worker", "counter", ts_literal(run_time).alias("run_time"),
        "period", "process", "contribution")


def publish_attribution_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide report per overloaded group, stamped with the run time."""
    return at.contribution_wide(attribution_report(spark, data_dir), RUN_TIME).select(
        "worker", "counter", "period", "date_time", "processes", "percents")


def run_attribution_job(spark: SparkSession, samples: DataFrame, out_dir: str,
                        run_time: str = RUN_TIME, sample_keys: list[str] = at.SAMPLE_ID) -> DataFrame:
    """Whole attribution job with its outputs.

    Writes, under ``out_dir``: ``reports`` (a wide percent report per worker,
    counter, period and run date; a same-day rerun replaces that date) and
    ``history`` (fractions appended per counter, never rewritten). Returns the
    long report.
    """
    distinct = at.distinct_samples(samples, sample_keys)
    report = written(at.attribution_report(distinct, sample_keys), "attribution-report")
    writers.write_contribution_report(at.contribution_wide(report, run_time), os.path.join(out_dir, "reports"),
                                      run_time[:10])
    writers.append_contributions(report, os.path.join(out_dir, "history"), run_time)
    return report
