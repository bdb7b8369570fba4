"""Distributed writers for samples, forecasts, reports and placement output.

Parts of a report's file name (counter, flag, run date, worker) become
partition columns. A run replaces everything that an earlier run of the same output (and
run date, where the output keeps one) has left, also parts that it no longer
produces; histories are appended and never rewritten.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _replacing(df: DataFrame, partition_by: list[str]):
    """A writer that leaves nothing of the folder's earlier contents."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    return writer.partitionBy(*partition_by) if partition_by else writer


def write_samples(samples: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Observed or clean samples per counter, replacing all earlier output.

    DISK byte counts are whole numbers and are written as such.
    """
    out = samples.withColumn(
        "used", F.when(F.col("counter") == "DISK", F.col("used").cast("bigint").cast("double"))
        .otherwise(F.col("used")))
    _replacing(out, ["counter"]).format(fmt).save(path)


def write_forecasts(forecasts: DataFrame, path: str, run_date: str) -> None:
    """Forecast rows partitioned by run date, counter and flag; a rerun replaces its date."""
    _replacing(forecasts, ["counter", "flag"]).parquet(os.path.join(path, f"run_date={run_date}"))


def write_run_forecasts(forecasts: DataFrame, path: str) -> None:
    """Forecast rows of many runs, partitioned by their run date, counter and flag."""
    _replacing(forecasts, ["run_date", "counter", "flag"]).parquet(path)


def write_text_lines(lines: DataFrame, path: str, partition_by: list[str],
                     order_by: list[str] | None = None) -> None:
    """Write a ``line`` column as text files, one folder per partition value.

    Rows are sorted inside each output partition so file contents are stable.
    """
    cols = [*partition_by, *(order_by or [])]
    out = lines.select(*partition_by, *(order_by or []), "line")
    if partition_by:
        out = out.repartition(*[F.col(c) for c in partition_by])
    out = out.sortWithinPartitions(*cols) if cols else out
    _replacing(out.drop(*(order_by or [])), partition_by).text(path)


def write_threshold_report(lines: DataFrame, path: str) -> None:
    """One text line per verdict, files partitioned by worker."""
    write_text_lines(lines, path, ["worker"], ["counter", "flag"])


def write_contribution_report(wide: DataFrame, path: str, run_date: str) -> None:
    """Header line then the percent row, per run date, worker, counter and period."""
    keys = ["counter", "worker", "period"]
    rows = wide.select(
        *keys,
        F.explode(F.array(
            F.struct(F.lit(0).alias("ord"), F.col("header").alias("line")),
            F.struct(F.lit(1).alias("ord"), F.col("line").alias("line")),
        )).alias("_r"),
    ).select(*keys, F.col("_r.ord").alias("ord"), F.col("_r.line").alias("line"))
    write_text_lines(rows, os.path.join(path, f"run_date={run_date}"), keys, ["ord"])


def append_contributions(report: DataFrame, path: str, run_time: str) -> DataFrame:
    """Append one run's contributions (fractions) to the per-counter history."""
    rows = report.select(
        "worker", "counter", F.lit(run_time).cast("timestamp_ntz").alias("run_time"),
        "period", "process", "contribution")
    rows.write.mode("append").partitionBy("counter").parquet(path)
    return rows


def write_by_counter(rows: DataFrame, path: str) -> None:
    """A table partitioned by counter, replaced as a whole."""
    _replacing(rows, ["counter"]).parquet(path)


def write_rejects(rejects: DataFrame, path: str) -> None:
    """Quarantine table, replaced as a whole."""
    write_by_counter(rejects, path)
