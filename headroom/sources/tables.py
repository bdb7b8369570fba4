"""Reading the fleet's parquet tables from a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "counter_samples",
    "process_samples",
    "log_lines",
    "fleet_workers",
    "placement_problems",
    "fleet_edits",
    "counter_settings",
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the folder; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))
