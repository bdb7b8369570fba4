"""Benchmark decontamination by multi-pattern search over words.

Every run of ``WINDOW`` words of a benchmark item is a pattern; an item with
fewer words is one pattern as a whole. Documents are searched in the manner of
Wu and Manber: a shift table over pairs of words skips positions where no
pattern can end, the last pair's bucket lists the patterns that may, and the
words themselves are then compared.

Defined results: a null or empty text has no words and is never contaminated;
benchmark items without words match nothing; items that repeat a text are all
reported; items with a null id mark words as hit but are not listed. Only the
named columns are read, so further columns never clash.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import repeat
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headroom.llm.tables import written
from headroom.llm.words import plain_words
from headroom.sources.tables import read_table

WINDOW = 10
#: Patterns searched in one pass over the documents: what a task holds in memory.
PATTERNS_PER_PASS = 200_000


class PatternSearch:
    """Finds the patterns of one length in a list of words."""

    def __init__(self, length: int, patterns: Iterable[tuple[bytes, ...]]):
        self.length, self.block = length, min(2, length)
        self.far = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.ending = defaultdict(set)
        for pattern in patterns:
            for end in range(self.block, length + 1):
                block = pattern[end - self.block: end]
                self.shift[block] = min(self.shift.get(block, self.far), length - end)
            self.ending[pattern[-self.block:]].add(pattern)

    def find(self, words: list[bytes]) -> Iterator[tuple[int, tuple[bytes, ...]]]:
        """(start, pattern) of every occurrence, from left to right."""
        end, block, far, shift = self.length, self.block, self.far, self.shift.get
        last = len(words)
        while end <= last:
            key = tuple(words[end - block: end])
            skip = shift(key, far)
            if not skip:
                found = tuple(words[end - self.length: end])
                if found in self.ending[key]:
                    yield end - self.length, found
                skip = 1
            end += skip


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def benchmark_patterns(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every distinct pattern, as words joined by spaces, with the items that hold it."""
    schema = pa.schema([("pattern", pa.binary()), ("item_id", pa.string())])

    def patterns(batches):
        for batch in batches:
            rows = [(b" ".join(words[k: k + window]), item)
                    for item, text in zip(batch["item_id"].to_pylist(), batch["text"].to_pylist())
                    if (words := plain_words(text)) for k in range(max(1, len(words) - window + 1))]
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[], []], schema)],
                                  schema=schema)

    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    return (rows.mapInArrow(patterns, "pattern binary, item_id string")
            .groupBy("pattern").agg(F.collect_set("item_id").alias("items")))


def search_pass(docs: DataFrame, patterns: list[tuple[bytes, list[str]]], last: bool) -> DataFrame:
    """Search all documents for a bounded set of patterns and add what is found to each row.

    The text goes along to the next pass, so findings stay with their row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(patterns)
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("n_words", pa.int64()), ("spans", pa.list_(span)),
                        ("items", pa.list_(pa.string()))])

    def search(batches):
        items, by_length = {}, defaultdict(list)
        for text, ids in shared.value:
            pattern = tuple(text.split(b" "))
            items[pattern] = ids
            by_length[len(pattern)].append(pattern)
        searches = [PatternSearch(n, found) for n, found in by_length.items()]
        for batch in batches:
            rows = []
            known = zip(batch["spans"].to_pylist(), batch["items"].to_pylist()) if "spans" in batch.schema.names else repeat(([], []))
            for doc_id, text, (spans, ids) in zip(batch["doc_id"].to_pylist(), batch["text"], known):
                words = plain_words(text.as_py())
                found = [(start, start + s.length, pattern) for s in searches for start, pattern in s.find(words)]
                spans = merged([(s["start"], s["end"]) for s in spans] + [(a, b) for a, b, _ in found])
                rows.append((doc_id, None if last else text.as_py(), len(words), [{"start": a, "end": b} for a, b in spans],
                             sorted({*ids, *(i for _, _, p in found for i in items[p])})))
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * 5, schema)],
                                  schema=schema)

    return docs.mapInArrow(
        search, "doc_id long, text string, n_words long, spans array<struct<start:long,end:long>>, items array<string>")


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                       patterns_per_pass: int = PATTERNS_PER_PASS) -> DataFrame:
    """Where each document repeats a benchmark item.

    Returns doc_id, n_words, spans (word positions inside any occurrence, end
    exclusive) and items (ids of the items that occur). A benchmark with more
    patterns than one task should hold is searched in several passes; each adds
    its findings to the rows of the one before.
    """
    patterns = written(benchmark_patterns(benchmark, window), "benchmark-patterns")
    passes = max(1, -(-patterns.count() // patterns_per_pass))
    found = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    for k in range(passes):
        part = patterns.where(F.expr(f"pmod(xxhash64(pattern), {passes}) = {k}")).collect()
        found = search_pass(found, [(bytes(r["pattern"]), r["items"]) for r in part], k == passes - 1)
    return found.drop("text")


def hit_words() -> Column:
    """Number of words inside any span."""
    return F.expr("size(array_distinct(flatten(transform(spans, s -> sequence(s.start, s.end - 1)))))").cast("long")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat benchmark items, and which items."""
    found = find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", hit_words().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array("items"), ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"), "spans")
