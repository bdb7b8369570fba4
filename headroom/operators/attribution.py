"""Which parts of the day overload a worker, and which processes cause it.

Input is one row per usage sample with its processes as an array
``processes: array<struct<process string, value double>>`` plus ``worker``,
``counter``, ``ts`` and ``total``. A sample is identified by ``sample_keys``
(``sample_id`` for the process-sample table, ``(file_name, line_no)`` for
process tables read from text). A group G is ``(worker, counter, period)``.

Per-sample sums and shares are array expressions on the sample row, so the
only shuffles are the de-duplication of samples and the grouped aggregates,
which combine map-side (a hot worker does not make a hot task).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headroom.functions.periods import period_id_sql, period_name_sql

GROUP = ["worker", "counter", "period"]
DEFAULT_LEVEL = 0.6
DEFAULT_RATE_PCT = 60

SAMPLE_ID = ["sample_id"]

# Summed usage of a sample: non-null process values, 0 when there are none.
SAMPLE_SUM = "aggregate(processes, 0D, (acc, p) -> acc + coalesce(p.value, 0D))"
PERIOD = f"{period_name_sql('ts')} AS period"
PERIOD_ID = f"{period_id_sql('ts')} AS period_id"


def distinct_samples(samples: DataFrame, sample_keys: list[str] = SAMPLE_ID) -> DataFrame:
    """One row per sample: copies repeat the whole row, so a whole-row distinct is exact.

    ``distinct`` is a deterministic hash aggregate, so plans that use the
    samples in several branches share one de-duplication.
    """
    cols = [*sample_keys, "worker", "counter", "ts", "total", "processes"]
    return samples.select(*cols).distinct()


def with_period(samples: DataFrame, sample_keys: list[str] = SAMPLE_ID) -> DataFrame:
    """Each sample with its part of the day."""
    return samples.selectExpr(*sample_keys, "worker", "counter", "ts", PERIOD, PERIOD_ID)


def unpivot_processes(samples: DataFrame, sample_keys: list[str] = SAMPLE_ID) -> DataFrame:
    """One long row per sample and process, with a 1-based position."""
    return samples.selectExpr(
        *sample_keys, "worker", "counter", "ts", "total", "posexplode(processes) AS (_pos, _p)",
    ).selectExpr(
        *sample_keys, "worker", "counter", "ts", "total", "_p.process AS process",
        "CAST(_pos + 1 AS INT) AS position", "_p.value AS value")


def period_capacity(samples: DataFrame, sample_keys: list[str] = SAMPLE_ID) -> DataFrame:
    """Capacity per G: the total of its first sample in (ts, sample key) order."""
    first = f"min_by(total, struct(ts, {', '.join(sample_keys)}))"
    return (
        samples.selectExpr("worker", "counter", "ts", "total", *sample_keys, PERIOD, PERIOD_ID)
        .groupBy(*GROUP)
        .agg(F.expr("first(period_id) AS period_id"), F.expr(f"{first} AS capacity"),
             F.expr("count(1) AS samples"))
    )


def process_share(samples: DataFrame, sample_keys: list[str] = SAMPLE_ID) -> DataFrame:
    """Each process's share of its sample's summed usage (NULL for blanks and zero sums)."""
    shares = ("transform(processes, p -> named_struct('process', p.process, 'share', "
              "CASE WHEN p.value IS NOT NULL AND _sum <> 0 THEN p.value / _sum END))")
    return (
        samples.selectExpr(*sample_keys, "worker", "counter", "ts", "processes", f"{SAMPLE_SUM} AS _sum")
        .selectExpr(*sample_keys, "worker", "counter", "ts", f"posexplode({shares}) AS (_pos, _s)")
        .selectExpr(*sample_keys, "worker", "counter", "ts", "_s.process AS process",
                    "CAST(_pos + 1 AS INT) AS position", "_s.share AS share")
    )


def sample_load(samples: DataFrame, sample_keys: list[str] = SAMPLE_ID,
                level: float = DEFAULT_LEVEL, capacity: DataFrame | None = None) -> DataFrame:
    """Per sample: summed usage, the group's capacity and whether load > level * capacity."""
    cap = capacity if capacity is not None else period_capacity(samples, sample_keys)
    rows = samples.selectExpr(*sample_keys, "worker", "counter", PERIOD, "ts", f"{SAMPLE_SUM} AS load")
    return rows.join(cap.select(*GROUP, "capacity"), GROUP).selectExpr(
        *sample_keys, "worker", "counter", "period", "ts", "load", "capacity",
        f"load > CAST({level!r} AS DOUBLE) * capacity AS flagged")


def overload_rate(load: DataFrame) -> DataFrame:
    """Share of flagged samples per G, in percent."""
    return load.groupBy(*GROUP).agg(
        F.expr("count(1) AS samples"), F.expr("count_if(flagged) AS flagged"),
    ).selectExpr("*", "100D * flagged / samples AS rate")


def overloaded_periods(rate: DataFrame, pct: int = DEFAULT_RATE_PCT) -> DataFrame:
    """Groups whose rate is strictly above ``pct``, decided in integers."""
    return rate.where(f"100 * flagged > {int(pct)} * samples")


def _contribution(samples: DataFrame, overloaded: DataFrame, sample_keys: list[str],
                  carry: list[str]) -> DataFrame:
    """Mean per-sample share per overloaded group and process, carrying group columns."""
    shares = ("transform(processes, (p, i) -> named_struct('process', p.process, 'position', i + 1, "
              "'share', CASE WHEN p.value IS NOT NULL AND _sum <> 0 THEN p.value / _sum END))")
    in_groups = samples.selectExpr("worker", "counter", "processes", PERIOD, f"{SAMPLE_SUM} AS _sum") \
        .join(overloaded.select(*GROUP, *carry), GROUP)
    return (
        in_groups.selectExpr(*GROUP, *carry, f"explode({shares}) AS _s")
        .groupBy(*GROUP, *carry, "_s.process")
        .agg(F.expr("CAST(min(_s.position) AS INT) AS position"), F.expr("avg(_s.share) AS contribution"))
    )


def process_contribution(samples: DataFrame, overloaded: DataFrame,
                         sample_keys: list[str] = SAMPLE_ID) -> DataFrame:
    """Mean per-sample share of every process in every overloaded group."""
    return _contribution(samples, overloaded, sample_keys, []).select(
        *GROUP, "process", "position", "contribution")


def attribution_report(samples: DataFrame, sample_keys: list[str] = SAMPLE_ID,
                       level: float = DEFAULT_LEVEL, pct: int = DEFAULT_RATE_PCT) -> DataFrame:
    """Overloaded groups with the rate and every process's contribution (fraction).

    The group's rate rides along the join that selects overloaded samples, so
    the groups are not joined back at the end.
    """
    load = sample_load(samples, sample_keys, level)
    over = overloaded_periods(overload_rate(load), pct)
    return _contribution(samples, over, sample_keys, ["rate"]).select(
        *GROUP, "rate", "process", "position", "contribution")


def contribution_wide(report: DataFrame, run_time: str | None = None) -> DataFrame:
    """One wide row per overloaded group: process names and percents in position order.

    Each group keeps its own column list (workers run different processes), so
    there is no fleet-wide pivot and no list of names gathered on the driver.
    ``header`` and ``line`` are the CSV text of the group's report; with a
    ``run_time`` both carry it as ``dateTime`` and the row as ``date_time``.
    """
    stamp = f"'{datetime.fromisoformat(run_time):%m/%d/%Y %H:%M:%S}.000' AS date_time" if run_time else ""
    names = "'worker', 'dateTime', 'period'" if run_time else "'worker', 'period'"
    values = "worker, date_time, period" if run_time else "worker, period"
    cells = "sort_array(collect_list(struct(position, process, contribution)))"
    return report.groupBy(*GROUP, "rate").agg(F.expr(f"{cells} AS _cells")).selectExpr(
        *GROUP, "rate",
        "transform(_cells, c -> c.process) AS processes",
        "transform(_cells, c -> c.contribution * 100D) AS percents",
        *([stamp] if stamp else []),
    ).selectExpr(
        "*",
        "concat_ws(',', concat(array(" + names + "), processes)) AS header",
        f"concat_ws(',', concat(array({values}), "
        "transform(percents, v -> coalesce(CAST(v AS STRING), '')))) AS line",
    )


def mean_demand(samples: DataFrame, sample_keys: list[str] = SAMPLE_ID) -> DataFrame:
    """Mean of every process's non-null values per G (all groups, not only overloaded)."""
    return (
        unpivot_processes(samples, sample_keys)
        .selectExpr("*", PERIOD, PERIOD_ID)
        .groupBy(*GROUP, "process")
        .agg(F.expr("first(period_id) AS period_id"), F.expr("avg(value) AS mean_value"),
             F.expr("count(value) AS samples"))
        .select(*GROUP, "period_id", "process", "mean_value", "samples")
    )


def top_contributors(report: DataFrame) -> DataFrame:
    """The largest non-null contribution per overloaded group (ties: position, then name)."""
    pick = "min_by(struct(process, contribution), struct(-contribution, position, process))"
    return (
        report.where("contribution IS NOT NULL")
        .groupBy(*GROUP, "rate")
        .agg(F.expr(f"{pick} AS _p"))
        .selectExpr(*GROUP, "rate", "_p.process AS process", "_p.contribution AS contribution")
    )


def samples_since(samples: DataFrame, cutoff_sql: str) -> DataFrame:
    """Samples strictly after ``cutoff_sql`` (an SQL expression)."""
    return samples.where(f"ts > {cutoff_sql}")
