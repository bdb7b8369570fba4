"""Rebalancing of pools of any size, in blocks of slots and, for other changes, by rounds of joins.

A pool's slots are dealt into blocks of a set size. Processes move within their block
until no single move improves it, all blocks at once. A pool that is one block is then
finished, as far as single moves go. In larger pools the slots between which moves are
left are dealt into common blocks, with the slots of most room, and searched again,
until no pool has such moves.

Changes of other kinds go on in rounds over whole pools. Every round proposes changes
that raise the score, keeps those that come first on both slots they touch, and applies
them together: changes on different slots don't affect each other. A change moves one
process or all processes of a slot to another slot, or exchanges the contents of two
slots, one process each or all.

Where to look for a better slot:

* A few slots at random, dealt anew every round. This settles most of a fleet in a
  few rounds, as many slots change at once.
* The slots that matter: a slot is no better than one with at least its room and at
  most its opening cost. Leaving out all slots that two others surpass in this way
  leaves a short list, which holds the best target of every process whatever its
  size and its own slot. A search that finds nothing better there is finished.

Exchanges can only help where a slot is overloaded. They are looked for last, between
what stands on overloaded slots and what needs less of an overloaded resource.

Scores follow ``headroom.operators.placement``: overload first, then running cost.
No round limit is needed: each round raises a pool's score or ends its search.

Every table here grows with the fleet, so joins are merged: a broadcast would pass
a table whole through the driver, several times a round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headroom.operators.placement import RESOURCES
from headroom.operators.search import settle
from headroom.session import written

#: Slots of a pool that are searched as one block, on average; no larger pool is one block.
BLOCK_SLOTS = 500
#: Of a pool's slots, those that fewer others surpass come into the common blocks.
BLOCK_DEPTH = 64
#: Slots that are dealt into one group, on average, to try changes among them.
GROUP_SLOTS = 6
#: Slots of a pool that one task compares with each other.
SLOTS_PER_TASK = 20_000
KEYS = ["pool", "slot_id"]
PLACED = ["pool", "process_id", *RESOURCES, "slot_id"]
IMPROVES = "delta_hard > 0 OR delta_hard = 0 AND delta_soft > 0"


def _sum(term: str) -> str:
    return " + ".join(term.format(r=r) for r in RESOURCES)


def _any(term: str) -> str:
    return "(" + " OR ".join(term.format(r=r) for r in RESOURCES) + ")"


def slot_room(slots: DataFrame, placed: DataFrame) -> DataFrame:
    """Per slot: what is used and free of each resource, processes, cost, and the cost of opening it."""
    used = placed.where("slot_id IS NOT NULL").groupBy(*KEYS).agg(
        *[F.sum(r).alias(f"{r}_used") for r in RESOURCES], F.count("*").alias("processes"))
    return slots.join(used.hint("merge"), KEYS, "left").selectExpr(
        *KEYS, *[f"coalesce({r}_used, 0L) AS {r}_used" for r in RESOURCES],
        *[f"coalesce({r}, 0L) - coalesce({r}_used, 0L) AS {r}_free" for r in RESOURCES],
        "coalesce(processes, 0L) AS processes", "coalesce(cost, 0L) AS cost",
        "CASE WHEN processes > 0 THEN 0L ELSE coalesce(cost, 0L) END AS opening")


def movable_items(room: DataFrame, placed: DataFrame, whole_slots: bool) -> DataFrame:
    """What can raise the score by leaving its slot: single processes and, if asked for, all of a slot's.

    ``process_id`` is null for a whole slot; ``saved`` is the cost of a slot that
    the item leaves empty.
    """
    free = [f"{r}_free" for r in RESOURCES]
    on = placed.join(room.hint("merge"), KEYS).where(_any("{r}_free < 0 AND {r} > 0") + " OR processes = 1 AND cost > 0")
    items = on.selectExpr(*KEYS, "process_id", *RESOURCES, *free, "CASE WHEN processes = 1 THEN cost ELSE 0L END AS saved")
    if whole_slots:
        full = room.where("processes > 1 AND (cost > 0 OR " + _any("{r}_free < 0") + ")")
        items = items.unionByName(full.selectExpr(
            *KEYS, "CAST(NULL AS BIGINT) AS process_id", *[f"{r}_used AS {r}" for r in RESOURCES], *free, "cost AS saved"))
    return items


def unsurpassed_slots(room: DataFrame, largest_pool: int, depth: int = 2) -> DataFrame:
    """The slots of each pool that fewer than ``depth`` others surpass in room and opening cost.

    ``surpassed_by`` is the number of those others. Spark sorts the slots so that those
    which surpass a slot come before it. A task then goes through many pools in one pass
    and holds only one pool's short list.
    """
    columns = [*KEYS, *[f"{r}_free" for r in RESOURCES], "opening"]
    worth = " + ".join(f"double(greatest({r}_free, 0L))" for r in RESOURCES) + " - double(opening)"

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, best, n = None, np.empty((64, len(RESOURCES) + 1), dtype=np.int64), 0
        for slots in batches:
            counts = np.full(len(slots), depth)
            rows = np.column_stack([*[slots[f"{r}_free"].clip(lower=0) for r in RESOURCES], -slots["opening"]])
            for k, own in enumerate(zip(slots["pool"], slots["part"])):
                if own != group:
                    group, n = own, 0
                counts[k] = min(depth, (best[:n] >= rows[k]).all(axis=1).sum())
                if counts[k] < depth:
                    if n == len(best):
                        best = np.concatenate([best, np.empty_like(best)])
                    best[n], n = rows[k], n + 1
            yield slots.assign(surpassed_by=counts)[counts < depth]

    parts = max(1, largest_pool // SLOTS_PER_TASK)
    best = room.select(columns)
    while True:
        dealt = best.selectExpr(
            *columns, f"pmod(xxhash64(slot_id), {parts}) AS part", "0L AS surpassed_by").repartition("pool", "part")
        best = dealt.sortWithinPartitions("pool", "part", F.expr(worth).desc(), "slot_id").mapInPandas(keep, dealt.schema)
        if parts == 1:
            return best.drop("part")
        parts = max(1, parts // 16)


def score_moves(items: DataFrame, targets: DataFrame, on: list[str]) -> DataFrame:
    """The best improving move off each slot, among the targets that share the columns ``on``.

    The overload changes by what the item relieves on its slot and what it adds on
    the target; the cost by a slot left empty and one newly used.
    """
    t = targets.selectExpr(*on, "slot_id AS to_slot_id", *[f"{r}_free AS {r}_there" for r in RESOURCES], "opening")
    hard = _sum("least(0, {r}_free + {r}) - least(0, {r}_free) + least(0, {r}_there - {r}) - least(0, {r}_there)")
    scored = items.join(t.hint("merge"), on).where("slot_id <> to_slot_id").selectExpr(
        *KEYS, "process_id", "to_slot_id", "CAST(NULL AS BIGINT) AS other_id", "false AS exchange",
        f"{hard} AS delta_hard", "saved - opening AS delta_soft")
    return best_changes(scored)


def best_changes(scored: DataFrame) -> DataFrame:
    """The change of each slot that improves the score most; ties go to a hash, so that targets differ."""
    change = "struct(process_id, to_slot_id, other_id, exchange, delta_hard, delta_soft)"
    order = "struct(delta_hard, delta_soft, xxhash64(slot_id, to_slot_id, process_id, other_id))"
    return scored.where(IMPROVES).groupBy(*KEYS).agg(F.expr(f"max_by({change}, {order}) AS c")).select(*KEYS, "c.*")


def moves_to_short_list(items: DataFrame, short_list: DataFrame, spread: int) -> DataFrame:
    """The best improving move off each slot to a slot of its pool's short list."""
    # The short list is repeated for every part of a pool's items, so a large pool is scored by many tasks.
    targets = short_list.selectExpr("*", f"explode(sequence(0, {spread - 1})) AS part")
    return score_moves(items.selectExpr("*", f"int(pmod(xxhash64(slot_id), {spread})) AS part"), targets, ["pool", "part"])


def propose_moves(room: DataFrame, placed: DataFrame, n_slots: int, largest_pool: int, spread: int, turn: int,
                  whole_slots: bool) -> DataFrame:
    """Improving moves to a few slots at random and to the unsurpassed slots."""
    items = movable_items(room, placed, whole_slots)
    far = moves_to_short_list(items, unsurpassed_slots(room, largest_pool), spread)
    dealt = f"pmod(xxhash64(slot_id, {turn}), {max(1, n_slots // GROUP_SLOTS)}) AS part"
    near = score_moves(items.selectExpr("*", dealt), room.selectExpr("*", dealt), ["pool", "part"])
    return best_changes(near.unionByName(far))


def propose_exchanges(room: DataFrame, placed: DataFrame, spread: int) -> DataFrame:
    """Improving exchanges of two processes, or of all processes of two slots.

    One side stands on an overloaded slot; the other needs less of what is short there.
    """
    free = [f"{r}_free" for r in RESOURCES]
    single = placed.join(room.hint("merge"), KEYS).selectExpr(*KEYS, "process_id", *RESOURCES, *free)
    whole = room.where("processes > 0").selectExpr(
        *KEYS, "CAST(NULL AS BIGINT) AS process_id", *[f"{r}_used AS {r}" for r in RESOURCES], *free)
    both = single.unionByName(whole)
    short = both.where(_any("{r}_free < 0")).selectExpr("*", f"explode(sequence(0, {spread - 1})) AS part")
    others = both.selectExpr(
        "pool", f"int(pmod(xxhash64(slot_id), {spread})) AS part", "slot_id AS to_slot_id", "process_id AS other_id",
        *[f"{r} AS {r}_other" for r in RESOURCES], *[f"{r}_free AS {r}_there" for r in RESOURCES])
    hard = _sum("least(0, {r}_free + {r} - {r}_other) - least(0, {r}_free)"
                " + least(0, {r}_there + {r}_other - {r}) - least(0, {r}_there)")
    pairs = short.join(others.hint("merge"), ["pool", "part"]).where(
        "slot_id <> to_slot_id AND (process_id IS NULL) = (other_id IS NULL) AND "
        + _any("{r}_free < 0 AND {r}_other < {r}"))
    return best_changes(pairs.selectExpr(
        *KEYS, "process_id", "to_slot_id", "other_id", "true AS exchange", f"{hard} AS delta_hard", "0L AS delta_soft"))


def first_on_both_slots(changes: DataFrame) -> DataFrame:
    """Keep changes that no better one shares a slot with."""
    order = "struct(-delta_hard AS h, -delta_soft AS s, xxhash64(slot_id, to_slot_id) AS x, slot_id AS a)"
    ranked = changes.withColumn("place", F.expr(order))
    touched = ranked.selectExpr("pool", "explode(array(slot_id, to_slot_id)) AS touched", "place")
    first = touched.groupBy("pool", "touched").agg(F.min("place").alias("place")).groupBy("pool", "place").count()
    return ranked.join(first.where("count = 2").drop("count").hint("merge"), ["pool", "place"], "left_semi").drop("place")


def apply_changes(placed: DataFrame, changes: DataFrame) -> DataFrame:
    """Carry out changes of which no two share a slot."""
    leaving = changes.selectExpr(*KEYS, "process_id AS only", "to_slot_id AS target").unionByName(
        changes.where("exchange").selectExpr("pool", "to_slot_id AS slot_id", "other_id AS only", "slot_id AS target"))
    return placed.join(leaving.hint("merge"), KEYS, "left").selectExpr(
        *PLACED[:-1], "CASE WHEN target IS NOT NULL AND (only IS NULL OR only = process_id) THEN target ELSE slot_id END AS slot_id")


def settle_blocks(slots: DataFrame, placed: DataFrame) -> DataFrame:
    """Move single processes within blocks of slots until no move improves a block.

    Both tables have a column ``block``, by which a pool's slots are dealt.
    """
    def moved(slots: pd.DataFrame, placed: pd.DataFrame) -> pd.DataFrame:
        return settle(slots, placed)[PLACED]

    room = slots.selectExpr(*KEYS, *[f"coalesce({r}, 0L) AS {r}" for r in RESOURCES], "cost", "block")
    return room.groupBy("pool", "block").cogroup(placed.groupBy("pool", "block")).applyInPandas(
        moved, placed.select(PLACED).schema)


def deal_around_moves(slots: DataFrame, roomy: DataFrame, moves: DataFrame, turn: int) -> DataFrame:
    """Blocks of the slots that ``moves`` leave, their pool's ``roomy`` slots, and others at random to fill up.

    A move that comes first on both its slots has them in one block, so every pool
    with moves gets better. Slots of no such block are left out.
    """
    pairs = first_on_both_slots(moves).selectExpr(*KEYS, "to_slot_id AS partner")
    wanted = moves.select(KEYS).union(roomy.select(KEYS)).distinct().join(pairs.hint("merge"), KEYS, "left").selectExpr(
        *KEYS, "coalesce(partner, slot_id) AS beside")
    dealt = slots.join(wanted.hint("merge"), KEYS, "left")
    blocks = dealt.groupBy("pool").agg(F.expr(f"ceil(count(1) / {BLOCK_SLOTS}) AS blocks"),
                                       F.expr(f"ceil(count(beside) / {BLOCK_SLOTS}) AS searched"))
    return dealt.join(blocks, "pool").selectExpr(
        *slots.columns, "searched",
        f"pmod(xxhash64(coalesce(beside, slot_id), {turn}), IF(beside IS NULL, blocks, searched)) AS block",
    ).where("block < searched").drop("searched")


def settle_pools(slots: DataFrame, placed: DataFrame, spread: int) -> DataFrame:
    """Move single processes until no move to another slot of their pool improves its score."""
    sizes = written(slots.groupBy("pool").agg(F.count("*").alias("n_slots")), "pool-sizes")

    def dealt(rows: DataFrame) -> DataFrame:
        return rows.join(sizes, "pool", "left").selectExpr(
            *rows.columns, f"pmod(xxhash64(slot_id), ceil(n_slots / {BLOCK_SLOTS})) AS block")

    placed = written(settle_blocks(dealt(slots), dealt(placed)), "placement")
    pools, finished, turn = sizes.where(f"n_slots > {BLOCK_SLOTS}"), [], 0
    while largest_pool := pools.agg(F.max("n_slots")).first()[0]:
        # Processes never leave their pool, so one without improving moves is finished.
        finished.append(placed.join(pools, "pool", "left_anti"))
        placed = placed.join(pools, "pool", "left_semi")
        room = slot_room(slots.join(pools, "pool", "left_semi"), placed)
        # The best target of a process is on the short list; where many processes leave, the next best are needed as well.
        roomy = written(unsurpassed_slots(room, largest_pool, BLOCK_DEPTH), "roomy-slots")
        short_list = roomy.where("surpassed_by < 2")
        moves = written(moves_to_short_list(movable_items(room, placed, False), short_list, spread), "moves")
        if moves.isEmpty():
            break
        pools = sizes.join(moves, "pool", "left_semi")
        blocks = written(deal_around_moves(slots.join(pools, "pool", "left_semi"), roomy.join(pools, "pool", "left_semi"),
                                           moves, turn), "blocks")
        # A fresh alias: co-grouping needs two distinct block columns.
        on = placed.join(blocks.selectExpr(*KEYS, "block AS block").hint("merge"), KEYS, "left")
        placed = written(settle_blocks(blocks, on.where("block IS NOT NULL")).unionByName(
            on.where("block IS NULL").select(PLACED)), "placement")
        turn += 1
    for rows in finished:
        placed = placed.unionByName(rows)
    return placed


def rebalance_pools(slots: DataFrame, demands: DataFrame, whole_slots: bool = False, exchanges: bool = False) -> DataFrame:
    """Improve every pool's placement until no change of the allowed kinds improves it.

    Moves of single processes are always allowed; ``whole_slots`` adds moves of all
    that stands on a slot, and ``exchanges`` those of two processes or two slots'
    contents. Returns pool, process_id and slot_id; unplaced processes stay so.
    """
    spark = slots.sparkSession
    spread = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // 4)
    slots = written(slots.select(*KEYS, *RESOURCES, "cost"), "slots")
    placed = written(demands.selectExpr("pool", "process_id", *[f"coalesce({r}, 0L) AS {r}" for r in RESOURCES], "slot_id"),
                     "placement")
    placed, turn = settle_pools(slots, placed, spread), 0
    if not (whole_slots or exchanges):
        return placed.select("pool", "process_id", "slot_id")
    n_slots, largest_pool = slots.groupBy("pool").count().selectExpr("coalesce(sum(count), 0L)", "coalesce(max(count), 0L)").first()
    while True:
        room = slot_room(slots, placed)
        changes = written(first_on_both_slots(propose_moves(
            room, placed, n_slots, largest_pool, spread, turn, whole_slots)), "changes")
        if changes.isEmpty() and exchanges:
            changes = written(first_on_both_slots(propose_exchanges(room, placed, spread)), "changes")
        if changes.isEmpty():
            return placed.select("pool", "process_id", "slot_id")
        placed, turn = written(apply_changes(placed, changes), "placement"), turn + 1


def best_moves(slots: DataFrame, demands: DataFrame, k: int = 1000) -> DataFrame:
    """The ``k`` best moves of single processes in every pool, scored against the current placement.

    Ordered by delta_hard and delta_soft descending, then process and target slot.
    No move gains more than its process relieves and saves by leaving, whatever the
    target. So the processes that could gain most are scored first, and of the
    others only those that could still displace the last of their k best moves.
    """
    placed = demands.selectExpr("pool", "process_id", *[f"coalesce({r}, 0L) AS {r}" for r in RESOURCES], "slot_id")
    room = slot_room(slots.select(*KEYS, *RESOURCES, "cost"), placed)
    relieved = _sum("coalesce(least(0, {r}_free + {r}) - least(0, {r}_free), 0L)")
    leaving = placed.join(room, KEYS, "left").selectExpr(
        "pool", "process_id", "slot_id AS from_slot_id", *RESOURCES, f"{relieved} AS relieved",
        "IF(processes = 1, cost, 0L) AS saved")
    order = "PARTITION BY pool ORDER BY {} DESC, {} DESC, process_id"
    ranked = leaving.join(room.groupBy("pool").agg(F.count("*").alias("n_slots")), "pool").selectExpr(
        "*", f"row_number() OVER ({order.format('relieved', 'saved')}) AS place")
    targets = room.selectExpr("pool", "slot_id AS to_slot_id", *[f"{r}_free AS {r}_there" for r in RESOURCES], "opening")
    added = _sum("least(0, {r}_there - {r}) - least(0, {r}_there)")

    def top(items: DataFrame) -> DataFrame:
        moves = items.join(targets, "pool").where("NOT from_slot_id <=> to_slot_id").selectExpr(
            "pool", "process_id", "from_slot_id", "to_slot_id", f"relieved + {added} AS delta_hard", "saved - opening AS delta_soft")
        return moves.selectExpr(
            "*", f"row_number() OVER ({order.format('delta_hard', 'delta_soft')}, to_slot_id) AS rank").where(f"rank <= {int(k)}")

    last = top(ranked.where(f"place <= {2 * int(k)} div greatest(n_slots - 1, 1) + 1")).where(f"rank = {int(k)}").selectExpr(
        "pool", "struct(-delta_hard AS h, -delta_soft AS s, process_id AS p) AS last")
    able = ranked.join(last, "pool", "left").where(
        "last IS NULL OR struct(-relieved AS h, -saved AS s, process_id AS p) <= last")
    return top(able).selectExpr("pool", "CAST(rank AS BIGINT) AS rank", "process_id", "from_slot_id", "to_slot_id",
                                "delta_hard", "delta_soft")
