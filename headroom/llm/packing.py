"""Best-fit packing: documents become token pieces that fill training sequences.

Texts are tokenised in parallel. Placing a piece depends on its length alone,
so the packing is planned once on the number of pieces of every length (at most
``max_tokens`` counts, whatever the corpus size) and every piece then finds its
place by its rank among the pieces of its length.

Defined results: a null or empty text is one piece holding only the separator
token; an empty table gives no rows; repeated document rows are packed once for
each row. Only ``doc_id`` and ``text`` are read, so further columns never clash.
"""

from __future__ import annotations

import base64
import os
import re
import struct
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headroom.llm.tables import shuffle_partitions, written
from headroom.sources.tables import read_table

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
#: How the vocabulary's tokenizer splits a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Stands for the first id after the ranks, wherever a text holds it.
ADDED_TOKEN = "<|endoftext|>"
MAX_TOKENS = 2048
SEPARATOR = 0
REMEMBERED_WORDS = 500_000
AFTER_SPACE = re.compile(r"\s ")
SPACE_AFTER_WORD = re.compile(r"(?<=\S) ")


class TokenBytes(dict):
    """Token ids of a word and the space before it, as little-endian 32-bit bytes.

    A byte-level vocabulary never merges across the start of white space, so a
    text's ids are those of its words joined. Frequent words are looked up here
    instead of being merged again; the table starts afresh when it is full.
    """

    def __init__(self, path: str):
        super().__init__()
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encode = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                        special_tokens={}).encode_ordinary
        self.added = struct.pack("<I", len(ranks))

    def plain(self, text: str) -> bytes:
        ids = self.encode(text)
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes:
        ids = self.plain(" " + word)
        if len(word) <= 40:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def text(self, text: str) -> bytes:
        if ADDED_TOKEN in text:
            return self.added.join(map(self.text, text.split(ADDED_TOKEN)))
        first, *words = SPACE_AFTER_WORD.split(text) if AFTER_SPACE.search(text) else text.split(" ")
        return self.plain(first) + b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def token_bytes(path: str) -> TokenBytes:
    return TokenBytes(path)


def cut(length: int, max_tokens: int) -> list[tuple[int, int]]:
    """(start, end) of each piece: full ones, before them the shorter rest."""
    first = length % max_tokens or max_tokens
    ends = range(min(first, length), length + 1, max_tokens)
    return [(max(0, end - max_tokens) if k else 0, end) for k, end in enumerate(ends)]


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None, max_tokens: int = MAX_TOKENS,
                 with_ids: bool = False) -> DataFrame:
    """Tokenise every text, end it with the separator and cut what is too long.

    Returns doc_id, piece, start, length and ids_crc32; ``with_ids`` adds the
    token ids themselves.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    end_mark = SEPARATOR.to_bytes(4, "little")
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                        ("length", pa.int64()), ("ids_crc32", pa.int64())]
                       + [("ids", pa.list_(pa.int32()))] * with_ids)

    def pieces(batches):
        encode = token_bytes(path).text
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py() or "") + end_mark
                for k, (start, end) in enumerate(cut(len(ids) // 4, max_tokens)):
                    part = ids[4 * start: 4 * end]
                    rows.append((doc_id, k, start, end - start, zlib.crc32(part))
                                + (np.frombuffer(part, "<i4"),) * with_ids)
            columns = zip(*rows) if rows else [[]] * len(schema)
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    out = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pieces, out)


def plan_best_fit(counts: dict[int, int], max_tokens: int = MAX_TOKENS, max_documents: int | None = None,
                  max_attention: int | None = None, weights=(1.0, 0.01, 0.01), rule: str = "norm") -> list[tuple]:
    """Vector best-fit of pieces, longest first, planned on counts by length.

    A sequence has three capacities: tokens, documents and attention cost (the
    sum of squared lengths). Of the open sequences that can take a piece under
    all three, ``rule`` picks the one with the smallest weighted norm of what
    would remain ("norm") or the largest weighted dot-product of the piece and
    what is free ("dot"). Sequences filled alike are kept as one run, so the
    work follows the number of lengths and not that of pieces.

    Returns (length, first_rank, pieces, per_sequence, first_sequence, offset)
    for each run of equal pieces laid into neighbouring sequences.
    """
    size = np.array([max_tokens, max_documents or max_tokens, max_attention or max_tokens**2], dtype=np.int64)
    weights = np.asarray(weights, dtype=float)
    free = np.zeros((0, 3), dtype=np.int64)
    first, number = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    opened, fills = 0, []
    for length in sorted(counts, reverse=True):
        item = np.array([length, 1, length * length], dtype=np.int64)
        if (item > size).any():
            raise ValueError(f"a piece of {length} tokens exceeds a capacity of an empty sequence")
        rank, left = 0, counts[length]
        while left:
            fits = np.flatnonzero((free >= item).all(axis=1))
            if fits.size:
                rest = (free[fits] - item) / size if rule == "norm" else free[fits] / size
                score = -(weights * rest**2).sum(axis=1) if rule == "norm" else (weights * rest * item / size).sum(axis=1)
                run = int(fits[score.argmax()])
            else:
                most = int((size // item).min()) if rule == "norm" else 1
                fresh = -(-left // most)
                free = np.vstack([free, size])
                first, number = np.append(first, opened), np.append(number, fresh)
                opened, run = opened + fresh, len(free) - 1
            each = min(int((free[run] // item).min()) if rule == "norm" else 1, left)
            used = min(int(number[run]), left // each)
            fills.append((length, rank, used * each, each, int(first[run]), int(max_tokens - free[run][0])))
            rank, left = rank + used * each, left - used * each
            if used < number[run]:
                free = np.vstack([free, free[run]])
                first, number = np.append(first, first[run] + used), np.append(number, number[run] - used)
                number[run] = used
            free[run] -= each * item
        full = free[:, 0] > 0
        free, first, number = free[full], first[full], number[full]
    return fills


def pack(pieces: DataFrame, max_tokens: int = MAX_TOKENS, **capacities) -> DataFrame:
    """Add sequence_id and offset to stored pieces (doc_id, piece, length, ...).

    Ranks are counted in slices of each length, so one length that holds a
    large share of all pieces is spread over many tasks.
    """
    spark = pieces.sparkSession
    slices = shuffle_partitions(spark)
    sliced = pieces.withColumn("slice", F.expr(f"pmod(xxhash64(doc_id, piece, start), {slices})"))
    sizes = sliced.groupBy("length", "slice").agg(F.count("*").alias("pieces"))
    sizes = written(sizes, "piece-counts")
    counts = {r["length"]: r["pieces"] for r in sizes.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    plans = [plan_best_fit(counts, max_tokens, rule=rule, **capacities) for rule in ("norm", "dot")]
    fills = min(plans, key=lambda fills: max((f[4] + -(-f[2] // f[3]) for f in fills), default=0))
    plan = spark.createDataFrame(fills, "length long, first_rank long, n long, each long, first_sequence long, place long")
    before = sizes.withColumn("before", F.sum("pieces").over(
        Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)))
    ranked = sliced.withColumn("rank", F.row_number().over(
        Window.partitionBy("length", "slice").orderBy("doc_id", "piece")) - 1)
    ranked = ranked.join(before.drop("pieces"), ["length", "slice"]).withColumn(
        "rank", F.col("rank") + F.coalesce("before", F.lit(0)))
    # The plan has a bounded number of rows for each of the max_tokens lengths.
    placed = ranked.join(F.broadcast(plan), "length").where("rank >= first_rank AND rank < first_rank + n")
    return placed.select(
        *pieces.columns,
        F.expr("first_sequence + (rank - first_rank) div each").alias("sequence_id"),
        F.expr("place + (rank - first_rank) % each * length").alias("offset"))


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of every sequence, from packed pieces that carry their ids."""
    laid = packed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    return laid.select("sequence_id", F.flatten("parts.ids").alias("ids"))


def pack_table(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    return pack(written(token_pieces(docs, tokenizer_dir), "token-pieces"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return pack_table(read_table(spark, data_dir, "documents"))
