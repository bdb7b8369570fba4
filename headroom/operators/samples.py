"""Validation of typed counter samples and per-series settings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headroom.functions.text import unquote_sql

CLEAN_COLUMNS = ["sample_id", "worker", "counter", "ts", "total", "used", "available", "flag"]

# Built-in counter settings: capacity (percent for CPU, bytes otherwise),
# threshold in percent of capacity, and the descent step size.
DEFAULT_SETTINGS = [
    ("CPU", None, 100.0, 80.0, 0.001),
    ("RAM", None, 8e9, 80.0, 0.001),
    ("DISK", None, 485445595136.0, 80.0, 0.00002),
]


_WORKER = unquote_sql("worker")
_REASON = (f"CASE WHEN {_WORKER} IS NULL OR {_WORKER} = '' THEN 'no_worker' "
           "WHEN ts IS NULL THEN 'no_ts' WHEN used IS NULL THEN 'no_used' END")


def clean_counter_samples(samples: DataFrame) -> DataFrame:
    """Normalise worker names, drop incomplete readings, keep each sample_id once.

    Copies of a reading repeat the whole row, so a whole-row ``distinct``
    keeps each reading once. It is a hash aggregate that combines map-side
    (a copy-heavy input shrinks before the shuffle) and, being deterministic,
    lets Spark reuse the de-duplicated rows across the branches of a plan.
    """
    good = samples.selectExpr(
        "sample_id", f"{_WORKER} AS worker", "counter", "ts", "total", "used", "available",
        f"{_REASON} AS reason",
    ).where("reason IS NULL")
    return good.drop("reason").distinct().selectExpr(*CLEAN_COLUMNS[:-1], "'R' AS flag")


def sample_rejects(samples: DataFrame) -> DataFrame:
    """Readings that fail validation, once per sample_id, with the reason."""
    return (
        samples.selectExpr("sample_id", "worker", "counter", "ts", "used", f"{_REASON} AS reason")
        .where("reason IS NOT NULL")
        .distinct()
    )


def default_settings(spark) -> DataFrame:
    return spark.createDataFrame(
        DEFAULT_SETTINGS,
        "counter string, worker string, capacity double, threshold_pct double, step_size double",
    )


def _one_per_key(cfg: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    """One settings row per key; conflicting rows resolve to the lowest limit.

    The most conservative row (smallest ``threshold_pct * capacity``, then
    capacity, threshold, step) wins, so a conflict never hides a risk.
    """
    pick = ("min_by(struct(capacity, threshold_pct, step_size), "
            "struct(threshold_pct * capacity, capacity, threshold_pct, step_size))")
    return cfg.groupBy(*keys).agg(F.expr(f"{pick} AS _s")).selectExpr(
        *keys, f"_s.capacity AS {prefix}_capacity", f"_s.threshold_pct AS {prefix}_threshold",
        f"_s.step_size AS {prefix}_step")


def counter_settings_resolved(clean: DataFrame, settings: DataFrame) -> DataFrame:
    """Capacity, threshold and step for every (worker, counter) series.

    A row naming the worker wins over the counter's default row (worker NULL).
    Both lookups are equi-joins against the settings table, which the planner
    broadcasts when it is small.
    """
    return attach_settings(clean.select("worker", "counter").distinct(), settings)


def attach_settings(pairs: DataFrame, settings: DataFrame) -> DataFrame:
    """``pairs`` (any rows with worker and counter) with their resolved settings attached."""
    cfg = settings.select("counter", "worker", "capacity", "threshold_pct", "step_size")
    override = _one_per_key(cfg.where("worker IS NOT NULL"), ["counter", "worker"], "o") \
        .selectExpr("*", "true AS o_hit")
    default = _one_per_key(cfg.where("worker IS NULL"), ["counter"], "d")
    joined = pairs.join(override, ["counter", "worker"], "left").join(default, ["counter"], "left")
    hit = "coalesce(o_hit, false)"
    rest = [c for c in pairs.columns if c not in ("worker", "counter")]
    return joined.selectExpr(
        "worker", "counter", *rest,
        f"CASE WHEN {hit} THEN o_capacity ELSE d_capacity END AS capacity",
        f"CASE WHEN {hit} THEN o_threshold ELSE d_threshold END AS threshold_pct",
        f"CASE WHEN {hit} THEN o_step ELSE d_step END AS step_size",
        f"{hit} AS overridden",
    )


def approx_used_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 95th and 99th percentile of ``used`` per series, from a sketch.

    ``percentile_approx`` merges fixed-size sketches per partition, so a hot
    series costs no more memory than a small one; its rank error is at most
    ``n / accuracy`` and every value returned is an observed one.
    """
    q = f"percentile_approx(used, array(0.5D, 0.95D, 0.99D), {int(accuracy)})"
    return (
        clean.groupBy("worker", "counter")
        .agg(F.expr("count(1) AS n"), F.expr(f"{q} AS _q"))
        .selectExpr("worker", "counter", "n", "_q[0] AS p50", "_q[1] AS p95", "_q[2] AS p99")
    )
