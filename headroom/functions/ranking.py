"""Row numbering within groups that never holds a whole group in one task.

``row_number().over(Window.partitionBy(keys).orderBy(order))`` sorts each group
inside a single task, so one hot group (a pool with a third of all rows)
becomes one huge task. ``rank_within`` gives the same numbers with work spread
evenly over the cluster, by one plan for every size:

1. range-partition on ``(keys, order)``: Spark samples the data so every
   partition gets a similar share of rows, even when one group dominates;
2. number rows per ``(partition, keys)`` (these pieces are bounded by the
   partition size);
3. a group that spans several partitions continues from earlier partitions.
   The only facts needed for that are, per partition, its last group and how
   many of its rows belong to it: one row per partition. Running sums over
   that table give each partition's carry, which is joined back by broadcast
   (its size is bounded by the partition count, not by the data).

Steps 2 and 3 must see the same range bounds, which come from sampling, so the
rows numbered in step 2 are stored once in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headroom.session import written

_PART = "_rk_part"
_LOCAL = "_rk_local"


def _csv(cols: list[str]) -> str:
    return ", ".join(f"`{c}`" for c in cols)


def rank_within(df: DataFrame, keys: list[str], order: list[str], name: str = "rank",
                start: int = 0, partitions: int | None = None) -> DataFrame:
    """Add ``name`` = position of each row within its ``keys`` group, from ``start``.

    ``order`` lists column names, ascending, and must be a total order within
    each group (end it with a unique id).
    """
    n_parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = df.repartitionByRange(n_parts, *keys, *order).withColumn(_PART, F.expr("spark_partition_id()"))
    piece = f"PARTITION BY {_csv([_PART, *keys])} ORDER BY {_csv(order)}"
    local = written(spread.withColumn(_LOCAL, F.expr(f"row_number() OVER ({piece}) - 1")), "ranked-pieces")

    # One row per non-empty partition: its last group and that group's row count there.
    last = f"struct({_csv([*keys, *order])})"
    tails = local.groupBy(_PART).agg(
        F.expr(f"max_by({_LOCAL}, {last}) + 1 AS _rk_cnt"), F.expr(f"max({last}) AS _rk_last"),
    ).selectExpr(_PART, "_rk_cnt", *[f"_rk_last.`{k}` AS `{k}`" for k in keys])

    # Running count of each group over the partitions where it is the last
    # group; the next non-empty partition continues from there. Groups are
    # contiguous in range order, so those partitions form one unbroken chain.
    chain = f"PARTITION BY {_csv(keys)} " if keys else ""
    carry = tails.selectExpr(
        f"lead({_PART}) OVER (ORDER BY {_PART}) AS {_PART}", *[f"`{k}`" for k in keys],
        f"sum(_rk_cnt) OVER ({chain}ORDER BY {_PART}) AS _rk_carry",
    ).where(f"{_PART} IS NOT NULL")

    # The carry table has at most one row per partition: a bounded broadcast.
    same = " AND ".join(f"l.`{c}` <=> r.`{c}`" for c in [_PART, *keys])
    return local.alias("l").join(F.broadcast(carry).alias("r"), F.expr(same), "left").selectExpr(
        *[f"l.`{c}`" for c in df.columns],
        f"CAST(coalesce(r._rk_carry, 0) + l.{_LOCAL} + {int(start)} AS BIGINT) AS `{name}`")
