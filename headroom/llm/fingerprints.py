"""SimHash near-duplicates: fingerprints of word shingles, linked at few differing bits.

Two fingerprints differ in at most ``2 r`` bits exactly when some value differs
from both in at most ``r``. So every fingerprint emits all values within half
the radius and those that meet on one value are linked. The values are dealt
out by their leading bits: a fingerprint is sent once to each prefix that its
values have, and the rest of each value is written out where it is compared,
which keeps the shuffle small.

Defined results: a null or empty text has fingerprint 0, which links like any
other; a text of fewer words than a shingle is one shingle; repeated documents
share a fingerprint and so a component. Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

from itertools import combinations
from math import comb, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headroom.llm.components import connected_components
from headroom.llm.tables import written
from headroom.llm.words import spaced_words
from headroom.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
HASHES_AT_ONCE = 1 << 16
#: Values that one prefix should hold on average; sets the number of prefixes.
VALUES_PER_PREFIX = 1 << 19


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if it is set in more than half of the shingles' hashes."""
    words = spaced_words(text)
    if not words:
        return 0
    last = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, last, HASHES_AT_ONCE):
        end = min(last, start + HASHES_AT_ONCE)
        joined = map(b" ".join, zip(*(words[start + k: end + k] for k in range(shingle)))) \
            if len(words) >= shingle else [b" ".join(words)]
        digests = b"".join([xxhash.xxh64_digest(s, SEED) for s in joined])
        ones += np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > last).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits): every document's fingerprint as a signed 64-bit number."""
    def compute(batches):
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle) for t in batch["text"]], dtype=np.uint64)
            yield pa.record_batch([batch["doc_id"], pa.array(bits.view(np.int64))], names=["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        compute, "doc_id long, bits long")


def flips(positions: range, most: int) -> np.ndarray:
    """All 64-bit masks with at most ``most`` of the positions set."""
    return np.array([sum(1 << p for p in chosen) for n in range(most + 1) for chosen in combinations(positions, n)],
                    dtype=np.uint64)


def close_pairs(distinct: DataFrame, max_bits: int, size: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints (bits) that join all within ``max_bits``.

    Those that meet on one value are tied to the smallest of them, not paired
    with each other: all of them lie within the distance.
    """
    reach = max_bits // 2
    values = sum(comb(64, n) for n in range(reach + 1)) * size
    prefix = max(6, round(log2(max(1, values / VALUES_PER_PREFIX)) + 0.5))
    heads = flips(range(64 - prefix, 64), reach)
    tails = [flips(range(64 - prefix), n) for n in range(reach + 1)]

    def send(batches):
        for batch in batches:
            bits = batch["bits"].to_numpy().view(np.uint64)
            prefixes = (bits[:, None] ^ heads) >> np.uint64(64 - prefix)
            yield pa.record_batch([pa.array(prefixes.ravel().astype(np.int64)),
                                   pa.array(np.repeat(bits, len(heads)).view(np.int64))], names=["prefix", "bits"])

    def meet(key, table):
        bits = np.sort(table["bits"].to_numpy().view(np.uint64))
        used = np.bitwise_count((bits >> np.uint64(64 - prefix)) ^ np.uint64(key[0].as_py()))
        low = bits & np.uint64((1 << (64 - prefix)) - 1)
        values = np.concatenate([(low[used == n, None] ^ tails[reach - n]).ravel() for n in range(reach + 1)])
        owners = np.concatenate([np.repeat(np.flatnonzero(used == n), len(tails[reach - n])) for n in range(reach + 1)])
        ordered = np.sort(values)
        shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        where = np.searchsorted(shared, values) if shared.size else np.zeros(values.size, dtype=np.int64)
        hit = np.flatnonzero(shared[np.minimum(where, shared.size - 1)] == values) if shared.size else []
        where, owners = where[hit], owners[hit]
        least = np.full(shared.size, bits.size, dtype=np.int64)
        np.minimum.at(least, where, owners)
        pairs = np.unique(np.stack([least[where], owners]), axis=1)
        a, b = bits[pairs[0]], bits[pairs[1]]
        near = (a != b) & (np.bitwise_count(a ^ b) <= max_bits)
        return pa.table({"a": a[near].view(np.int64), "b": b[near].view(np.int64)})

    return (distinct.mapInArrow(send, "prefix long, bits long")
            .groupBy("prefix").applyInArrow(meet, "a long, b long").distinct())


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, bits, component_id) for every document.

    component_id is the smallest doc_id reachable over links of at most
    ``max_bits`` (an even number) differing bits.
    """
    if max_bits % 2:
        raise ValueError("half the radius must be a whole number of bits")
    marked = written(fingerprints(docs, shingle), "fingerprints")
    distinct = written(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    links = close_pairs(distinct.select("bits"), max_bits, distinct.count())
    groups = connected_components(links).selectExpr("node AS bits", "component")
    grouped = distinct.join(groups, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    firsts = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = grouped.join(firsts, "component").select("bits", "component_id")
    return marked.join(ids, "bits").select("doc_id", "bits", "component_id")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the near-duplicate group it belongs to."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
