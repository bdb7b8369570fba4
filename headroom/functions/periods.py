"""Parts of the day.

A day splits into four periods by wall-clock hour: ``mor`` 4-9, ``day`` 10-15,
``eve`` 16-21 and ``nig`` 22-3, numbered 0 to 3. Dates are pooled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Period names in id order.
PERIODS = ("mor", "day", "eve", "nig")


def period_id_sql(ts: str = "ts") -> str:
    """0..3 from the hour: shifting the clock by 20 hours puts 04:00 at 0."""
    return f"CAST(pmod(hour({ts}) + 20, 24) DIV 6 AS INT)"


def period_name_sql(ts: str = "ts") -> str:
    names = ", ".join(f"'{p}'" for p in PERIODS)
    return f"element_at(array({names}), {period_id_sql(ts)} + 1)"


def with_period_columns(df: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Add ``period`` and ``period_id`` for a timestamp column."""
    return df.selectExpr("*", f"{period_name_sql(ts_col)} AS period", f"{period_id_sql(ts_col)} AS period_id")
