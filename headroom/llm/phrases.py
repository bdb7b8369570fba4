"""Phrase collocations, counted on a prefix-free parse of the corpus.

Texts are cut where the hash of a few neighbouring words falls into one of
``SPACING`` classes, so equal passages are cut alike wherever they stand. Chunks
overlap by those words, and every phrase belongs to the chunk it starts in. The
distinct chunks form a dictionary with their frequencies, and phrases are counted
inside the dictionary, weighted by them: copies are read once.

A phrase can only be common if all its word pairs are. Blocks of the dictionary
therefore first ask which of their pairs are common, by hashes that can count a
pair too often but never too rarely, and then count longer phrases made of such
pairs, as text and exactly.

Defined results: a null or empty text has no words; a null language is ``und``;
repeated rows count once for each row; an empty table gives no phrases. Only the
named columns are read, so further columns never clash.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headroom.llm.scoring import packed, unpacked
from headroom.llm.tables import shuffle_partitions, written
from headroom.sources.tables import read_table

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2000
SPACING = 64
BLOCK_BYTES = 12 << 20
KEY_BITS = 48
NO_LANGUAGE = "und"
#: Ends a piece of text; no word holds it, as texts are split there.
BREAK = b"."
ENDS_PIECE = bytes(46 if b in b".,;:!?\n\x0b\x0c\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))
MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a bound."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 1_000_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def extended(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Keys of word sequences that are longer by one word."""
    keys = (keys ^ words) * MIX
    return keys ^ keys >> np.uint64(29)


def chunks_of(text: bytes, hashes: WordHashes, overlap: int, spacing: int) -> list[bytes]:
    """Overlapping chunks; each begins with the words on which the one before it ends."""
    words = text.translate(ENDS_PIECE).replace(BREAK, b" . ").split()
    n = len(words)
    if not n:
        return []
    words += [BREAK] * overlap
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    keys = np.zeros(n, np.uint64)
    for k in range(overlap):
        keys = extended(keys, values[k: k + n])
    starts = [0, *(np.flatnonzero(keys[1:] % np.uint64(spacing) == 0) + 1).tolist(), n]
    return [b" ".join(words[a: b + overlap]) for a, b in zip(starts, starts[1:])]


def parse_texts(docs: DataFrame, blocks: int, overlap: int = MAX_WORDS - 1, spacing: int = SPACING) -> DataFrame:
    """The dictionary of distinct chunks: lang, block, chunk, copies."""
    schema = pa.schema([("lang", pa.string()), ("chunk", pa.binary()), ("copies", pa.int64())])

    def parse(batches):
        hashes = WordHashes()
        for batch in batches:
            counts: dict[tuple, int] = {}
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                for chunk in chunks_of(text.as_py() or b"", hashes, overlap, spacing):
                    counts[lang, chunk] = counts.get((lang, chunk), 0) + 1
            langs, chunks = zip(*counts) if counts else ((), ())
            yield pa.record_batch([pa.array(langs, pa.string()), pa.array(chunks, pa.binary()),
                                   pa.array(counts.values(), pa.int64())], schema=schema)

    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"),
                        F.col("text").cast("string").cast("binary").alias("text"))
    dealt = texts.mapInArrow(parse, "lang string, chunk binary, copies long").withColumn(
        "block", F.expr(f"int(pmod(xxhash64(chunk), {blocks}))"))
    # Equal chunks share a block, so the dictionary is shuffled once for all that follows.
    return dealt.repartition("lang", "block").groupBy("lang", "block", "chunk").agg(F.sum("copies").alias("copies"))


class Block:
    """The words of a block of chunks as numbers, with what each phrase start counts for."""

    def __init__(self, chunks: pa.Table, overlap: int):
        texts = chunks["chunk"].to_pylist()
        lengths = np.array([t.count(b" ") + 1 for t in texts])
        numbers = {BREAK: 0}
        self.at = np.array([numbers.setdefault(w, len(numbers)) for t in texts for w in t.split()], dtype=np.int64)
        self.words = list(numbers)
        ends = lengths.cumsum()
        place = np.arange(len(self.at)) - np.repeat(ends - lengths, lengths)
        own = place < np.repeat(lengths - overlap, lengths)
        self.copies = np.where(own & (self.at > 0), np.repeat(chunks["copies"].to_numpy(), lengths), 0)
        hashes = np.array([xxhash.xxh64_intdigest(w) for w in self.words], dtype=np.uint64)[self.at]
        self.keys = extended(np.zeros(len(hashes), np.uint64), hashes)
        self.hashes = hashes
        self.paired = np.append((self.at[1:] > 0) & (self.at[:-1] > 0), False)
        self.paired[ends - 1] = False

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Where a pair of words starts, and its key."""
        at = np.flatnonzero(self.paired)
        return at, extended(self.keys[at], self.hashes[at + 1]) >> np.uint64(64 - KEY_BITS)


def ask_for_pairs(chunks: pa.Table, parts: int, overlap: int) -> pa.Table:
    """The distinct pairs of a block and their counts, cut by key into parts for summing."""
    block = Block(chunks, overlap)
    at, keys = block.pairs()
    keys, places = np.unique(keys, return_inverse=True)
    counts = np.bincount(places, block.copies[at], minlength=len(keys)).astype(np.uint64)
    cuts = np.searchsorted(keys, np.arange(parts + 1, dtype=np.uint64) * np.uint64(-(-2**KEY_BITS // parts)))
    rows = [(part, packed(np.diff(keys[a:b], prepend=np.uint64(0))), packed(counts[a:b]))
            for part, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
    part, gaps, counts = zip(*rows) if rows else ((), (), ())
    return pa.table({"part": pa.array(part, pa.int32()),
                     "lang": pa.array([chunks["lang"][0].as_py()] * len(rows), pa.string()),
                     "block": pa.array([chunks["block"][0].as_py()] * len(rows), pa.int32()),
                     "gaps": pa.array(gaps, pa.binary()), "counts": pa.array(counts, pa.binary())})


def answer_pairs(asked: pa.Table, min_count: int) -> pa.Table:
    """Tell every block which of its pairs are common in its language."""
    keys = [unpacked(g.as_py(), np.uint64).cumsum(dtype=np.uint64) for g in asked["gaps"]]
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.concatenate([unpacked(c.as_py(), np.uint64) for c in asked["counts"]])
    common = (np.bincount(at, counts, minlength=len(distinct)) >= min_count)[at]
    kept = [k[c].tobytes() for k, c in zip(keys, np.split(common, np.cumsum([len(k) for k in keys])[:-1]))]
    return pa.table({"lang": asked["lang"], "block": asked["block"], "common": pa.array(kept, pa.binary())})


def count_block(chunks: pa.Table, answers: pa.Table, overlap: int) -> pa.Table:
    """Counts of a block's words and of its phrases made of common pairs."""
    langs, phrases, sizes, totals = [], [], [], []
    if len(chunks):
        block = Block(chunks, overlap)
        common = np.frombuffer(b"".join(answers["common"].to_pylist()), np.uint64)
        at, keys = block.pairs()
        linked = np.zeros(len(block.at) + overlap, dtype=bool)
        linked[at[np.isin(keys, common)]] = True
        at, keys = np.flatnonzero(block.copies), block.keys
        for size in range(1, overlap + 2):
            if size > 1:
                at = at[linked[at + size - 2]]
                keys = keys.copy()
                keys[at] = extended(keys[at], block.hashes[at + size - 1])
            _, first, places = np.unique(keys[at], return_index=True, return_inverse=True)
            counts = np.bincount(places, block.copies[at], minlength=len(first)).astype(np.int64)
            phrases += [b" ".join([block.words[w] for w in block.at[i: i + size]]) for i in at[first].tolist()]
            sizes += [size] * len(first)
            totals += counts.tolist()
        langs = [chunks["lang"][0].as_py()] * len(phrases)
    return pa.table({"lang": pa.array(langs, pa.string()), "phrase": pa.array(phrases, pa.string()),
                     "size": pa.array(sizes, pa.int32()), "a": pa.array(totals, pa.int64())})


def count_phrases(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, spacing: int = SPACING,
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Counts of every word, and of every phrase that occurs ``min_count`` times: lang, phrase, size, a."""
    total = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    blocks = -(-total // block_bytes) or 1
    parts = max(blocks // 8, shuffle_partitions(docs.sparkSession))
    overlap = max_words - 1
    chunks = parse_texts(docs, blocks, overlap, spacing)
    asked = chunks.groupBy("lang", "block").applyInArrow(
        lambda table: ask_for_pairs(table, parts, overlap), "part int, lang string, block int, gaps binary, counts binary")
    answers = asked.groupBy("lang", "part").applyInArrow(
        lambda table: answer_pairs(table, min_count), "lang string, block int, common binary")
    counted = chunks.groupBy("lang", "block").cogroup(answers.groupBy("lang", "block")).applyInArrow(
        lambda left, right: count_block(left, right, overlap), "lang string, phrase string, size int, a long")
    return counted.groupBy("lang", "phrase", "size").agg(F.sum("a").alias("a")).where(f"size = 1 OR a >= {min_count}")


def score_phrases(counts: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Score every common phrase by its weakest cut into two parts.

    ``a`` counts the phrase, ``l`` and ``r`` the parts of that cut and ``n`` all
    words of the language; the score is floor(1000 a n / (l r)).
    """
    totals = counts.where("size = 1").groupBy("lang").agg(F.sum("a").alias("n"))
    common = counts.where(f"a >= {min_count}").select("lang", "phrase", "a")
    cuts = counts.where("size > 1").selectExpr(
        "lang", "phrase", "a", "split(phrase, ' ') AS words", "explode(sequence(1, size - 1)) AS k").selectExpr(
        "lang", "phrase", "a", "k", "array_join(slice(words, 1, k), ' ') AS first",
        "array_join(slice(words, k + 1, size(words)), ' ') AS rest")
    cuts = cuts.join(common.selectExpr("lang", "phrase AS first", "a AS l"), ["lang", "first"])
    cuts = cuts.join(common.selectExpr("lang", "phrase AS rest", "a AS r"), ["lang", "rest"]).join(totals, "lang")
    whole = "CAST({} AS DECIMAL(19, 0))"
    cuts = cuts.selectExpr("lang", "phrase", "a", "n", "k", "l", "r", "CAST(CAST(1000 * {} AS DECIMAL(38, 0)) * {} div ({} * {}) AS BIGINT) AS score".format(
        *(whole.format(x) for x in "anlr")))
    return cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def drop_contained(phrases: DataFrame) -> DataFrame:
    """Leave out phrases that only ever occur inside one longer phrase of the table."""
    inner = phrases.selectExpr("lang", "a AS longer", "split(phrase, ' ') AS words").where("size(words) > 2").selectExpr(
        "lang", "longer", "words", "explode(sequence(2, size(words) - 1)) AS size").selectExpr(
        "lang", "longer", "explode(transform(sequence(1, size(words) - size + 1), i -> array_join(slice(words, i, size), ' '))) AS phrase")
    inner = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    return phrases.join(inner, ["lang", "phrase"], "left").where("longer IS NULL OR longer < a").drop("longer")


def mine_phrases(docs: DataFrame, top: int = TOP, min_count: int = MIN_COUNT, **options) -> DataFrame:
    """The ``top`` collocations of each language, best first."""
    counts = written(count_phrases(docs, min_count=min_count, **options), "phrase-counts")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = drop_contained(score_phrases(counts, min_count)).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading collocations of each language in the documents table."""
    return mine_phrases(read_table(spark, data_dir, "documents"))
