"""Near-duplicate vectors: random-hyperplane signatures, exact cosine check, components.

The signs of a vector's products with random directions form a signature; two
vectors at a small angle share it often. Several independent tables of
signatures make it near certain that a pair at the threshold meets in one of
them. Ids and signatures alone are sent to every table; vectors follow only where
a whole signature is close to another one that was not met before. There they are
compared exactly. Both steps work on blocks of bounded size, so a bucket that
holds a large share of all vectors is spread over many tasks.

Defined results: vectors that are null, empty, zero or hold null or non-finite
components link with nothing and stand for themselves; equal vectors link with
each other; vectors of different lengths never link. Only the id and the vector
column are read, so further columns never clash.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import acos, ceil, log, log2, pi, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headroom.llm.components import connected_components
from headroom.llm.tables import written
from headroom.sources.tables import read_table

MIN_COSINE = 0.95
#: Chance that a pair exactly at the threshold meets in at least one table.
RECALL = 0.995
BLOCK_VECTORS = 1024
#: Signature words that one step compares; bounds its memory.
COMPARED_AT_ONCE = 1 << 22


def signature_shape(vectors: int, min_cosine: float = MIN_COSINE, recall: float = RECALL) -> tuple[int, int]:
    """(bits, tables): buckets of some 16 unrelated vectors, enough tables for the recall."""
    bits = min(30, max(6, ceil(log2(max(2, vectors))) - 4))
    same = (1 - acos(min_cosine) / pi) ** bits
    return bits, ceil(log(1 - recall) / log(1 - same))


def rows_of(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    chunks = lists.chunks if isinstance(lists, pa.ChunkedArray) else [lists]
    return np.concatenate([c.flatten().to_numpy() for c in chunks]).reshape(-1, width)


def signatures(vectors: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """One whole number per vector and table; the directions depend on the length only."""
    planes = np.random.default_rng(vectors.shape[1]).standard_normal((vectors.shape[1], bits * tables))
    signs = (vectors @ planes > 0).reshape(len(vectors), tables, bits)
    return (signs @ (1 << np.arange(bits, dtype=np.int64))).astype(np.int32)


def most_differing_bits(bits: int, min_cosine: float) -> float:
    """Bits of a signature that a pair at the threshold exceeds about once in a billion cases."""
    apart = acos(min_cosine) / pi
    return bits * apart + 6 * sqrt(bits * apart * (1 - apart))


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, list[int]]]:
    """Deal batches sorted by ``keys`` out anew so that none cuts a group, with the places where groups begin and end."""
    rest = []
    for batch in batches:
        table = pa.Table.from_batches([*rest, batch])
        columns = np.stack([table[k].to_numpy() for k in keys])
        starts = np.flatnonzero((columns[:, 1:] != columns[:, :-1]).any(axis=0)) + 1
        if len(starts):
            yield table.slice(0, starts[-1]), [0, *starts.tolist()]
        rest = table.slice(starts[-1] if len(starts) else 0).to_batches()
    last = sum(batch.num_rows for batch in rest)
    if last:
        yield pa.Table.from_batches(rest), [0, last]


def with_likely_partner(signs: np.ndarray, block: np.ndarray, table: int, most: float) -> np.ndarray:
    """Which vectors of a bucket have a partner of few differing bits that they met in no earlier table.

    Where there are two blocks, only partners in the other one count.
    """
    found, at_once = np.zeros(len(signs), dtype=bool), max(1, COMPARED_AT_ONCE // signs.size)
    for first in range(0, len(signs), at_once):
        rows = slice(first, first + at_once)
        differing = np.bitwise_count(signs[rows, None] ^ signs[None])
        likely = (differing.sum(axis=2, dtype=np.int32) <= most) & (differing[:, :, :table] > 0).all(axis=2)
        if block.min() != block.max():
            likely &= block[rows, None] != block
        else:
            likely[np.arange(len(likely)), np.arange(first, first + len(likely))] = False
        found[rows] = likely.any(axis=1)
    return found


def linked_block(rows: dict[str, np.ndarray], cols: dict[str, np.ndarray], table: int, same: bool,
                 min_cosine: float) -> np.ndarray:
    """Which row and column vectors link, leaving out those that met in an earlier table."""
    near = rows["unit"] @ cols["unit"].T >= min_cosine
    if same:
        np.fill_diagonal(near, False)
    if near.any():
        for t in range(table):
            near &= rows["signs"][:, t, None] != cols["signs"][None, :, t]
    return near


def component_labels(near: np.ndarray) -> np.ndarray:
    """The smallest position reachable from each position over a symmetric matrix of links."""
    labels = np.arange(len(near))
    while True:
        lower = np.minimum(labels, np.where(near, labels, len(near)).min(axis=1, initial=len(near)))
        if (lower == labels).all():
            return labels
        labels = lower


def vector_links(distinct: DataFrame, count: int, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Compare distinct vectors (rep, copies, v) that share a signature.

    Returns stored rows (rep, links, other): links is how many vectors, copies
    included, rep was newly linked with; other ties rep to its neighbours.
    """
    bits, tables = signature_shape(count, min_cosine)
    most = most_differing_bits(bits * tables, min_cosine)
    place = ["number", "length", "bucket", "low", "high"]

    def sign(batches):
        for batch in batches:
            lengths = pc.list_value_length(batch["v"]).to_numpy()
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                signs = signatures(rows_of(part["v"], length), bits, tables)
                yield pa.record_batch([part["rep"], pa.array(np.full(len(signs), length, dtype=np.int32)),
                                       pa.array(list(signs), pa.list_(pa.int32()))], names=["rep", "length", "signs"])

    signed = written(distinct.mapInArrow(sign, "rep long, length int, signs array<int>"), "vector-signatures")
    spread = signed.selectExpr("rep", "length", "signs", "posexplode(signs) AS (number, bucket)")
    # A bucket of several blocks compares every two of them by themselves.
    blocks = (spread.groupBy("number", "length", "bucket").agg(F.count("*").alias("n")).where("n > 1")
              .selectExpr("number", "length", "bucket", f"int(ceil(n / {BLOCK_VECTORS})) AS blocks"))
    dealt = (spread.join(blocks, ["number", "length", "bucket"])
             .withColumn("block", F.expr("int(pmod(xxhash64(rep), blocks))"))
             .withColumn("against", F.explode(F.expr("sequence(0, blocks - 1)")))
             .selectExpr("number", "length", "bucket", "least(block, against) AS low", "greatest(block, against) AS high",
                         "block", "rep", "signs"))

    def sift(batches):
        for table, bounds in whole_groups(batches, place):
            signs, block, number = rows_of(table["signs"], tables), table["block"].to_numpy(), table["number"].to_numpy()
            found = [with_likely_partner(signs[a:b], block[a:b], number[a], most) for a, b in zip(bounds, bounds[1:])]
            yield from table.filter(pa.array(np.concatenate(found))).to_batches()

    # Only ids and signatures travel to all tables; vectors follow where a partner is likely.
    likely = written(dealt.repartition(*place).sortWithinPartitions(*place).mapInArrow(sift, dealt.schema), "likely-vectors")

    def compare(batches):
        for table, bounds in whole_groups(batches, place):
            rep, copies, block = (table[c].to_numpy() for c in ("rep", "copies", "block"))
            low, high, number, length = (table[c].to_numpy() for c in ("low", "high", "number", "length"))
            signs, vectors = rows_of(table["signs"], tables), table["v"]
            for a, b in zip(bounds, bounds[1:]):
                unit = rows_of(vectors.slice(a, b - a), length[a])
                own = {"unit": unit / np.linalg.norm(unit, axis=1, keepdims=True), "signs": signs[a:b]}
                near = linked_block(own, own, number[a], True, min_cosine)
                if low[a] != high[a]:
                    near &= block[a:b, None] != block[None, a:b]
                links = near @ copies[a:b]
                hit = links > 0
                if hit.any():
                    yield pa.record_batch([pa.array(rep[a:b][hit]), pa.array(links[hit]),
                                           pa.array(rep[a:b][component_labels(near)][hit])], names=["rep", "links", "other"])

    return written(likely.join(distinct, "rep").repartition(*place).sortWithinPartitions(*place).mapInArrow(
        compare, "rep long, links long, other long"), "vector-links")


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           min_cosine: float = MIN_COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row.

    n_links counts the other vectors found within the threshold; component_id
    is the smallest id reachable over links; one vector of each group is kept.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"),
                          F.col(vector_col).cast("array<double>").alias("v"))
    sound = F.expr("""coalesce(size(v) > 0 AND forall(v, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))
                      AND exists(v, x -> x <> 0), false)""")
    rows = rows.withColumn("v", F.when(sound, F.col("v")))
    distinct = rows.where("v IS NOT NULL").groupBy("v").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"))
    distinct = written(distinct, "distinct-vectors")
    found = vector_links(distinct, distinct.count(), min_cosine)
    linked = found.groupBy("rep").agg(F.sum("links").alias("links"))
    groups = connected_components(found.selectExpr("rep AS a", "other AS b"))
    classes = (distinct.join(linked, "rep", "left").join(groups.withColumnRenamed("node", "rep"), "rep", "left")
               .selectExpr("v", "coalesce(links, 0) + copies - 1 AS n_links", "coalesce(component, rep) AS component_id"))
    return (rows.join(classes, "v", "left")
            .selectExpr("vec_id", "coalesce(n_links, 0L) AS n_links", "coalesce(component_id, vec_id) AS component_id")
            .withColumn("kept", F.expr("vec_id = component_id")))


def deduplicated_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its number of near-duplicates and its group."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
