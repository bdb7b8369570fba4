"""Language-model scores from a weighted backoff automaton over words.

N-grams counted over the whole training corpus become an automaton. Its states
are the contexts of up to ``n - 1`` words, with an arc for every word seen after
them in training; a failure arc leads from each state to that of the context
without its first word, and in the last one, the root, every word has an arc. A
text is scored in one pass from left to right that carries the state and adds up
log10 probabilities. With ``c`` counts, ``N`` tokens, ``V`` distinct ones, ``h``
a context, ``h'`` the same without its first word and ``m`` the context length's
entry in ``PRIORS``::

    p(w)     = (c(w) + 1) / (N + V + 1)
    p(w | h) = (c(h w) + m p(w | h')) / (c(h) + m)

so each state's arcs and failure arc share out a probability of one.

The corpus is dealt into blocks of about ``BLOCK_BYTES`` of text, so a task needs
the same memory for any corpus. A block sends its distinct n-grams to where they
are summed and gets the totals back in the same order, so no task ever holds the
whole model. Every block writes to every summing part: for a corpus beyond some
10 TB, pass larger blocks to keep the messages from getting small.

Defined results: a null or empty text is scored as its end alone; repeated
documents count and score once for each row; with no training text every token
is unknown. Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headroom.llm.words import spaced_words
from headroom.sources.tables import read_table

#: Weight of the shorter context's estimate in tokens, for contexts of one word, two words and so on.
PRIORS = (300.0, 3.0)
BLOCK_BYTES = 12 << 20
END = b"\n"


def packed(values: np.ndarray) -> bytes:
    """Bytes of whole numbers, those of equal weight together, compressed."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return planes.reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def gram_keys(words: np.ndarray, starts: np.ndarray, order: int) -> np.ndarray:
    """A key for the n-gram that ends at each token, one row per length.

    ``words`` are hashes. Texts begin as if start marks stood before them. Only
    keys of single words are odd. Longer n-grams keep 56 bits, which makes their
    sorted keys smaller to send: among 10^12 of them, one in 70,000 shares its key.
    """
    keys = [words | np.uint64(1)]
    for length in range(2, order + 1):
        context = np.concatenate([keys[-1][:1], keys[-1][:-1]])
        context[starts] = length
        mixed = (context ^ context >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + words
        mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        keys.append((mixed ^ mixed >> np.uint64(32)) & ~np.uint64(0xFF))
    return np.stack(keys)


@dataclass
class BlockGrams:
    """The distinct n-grams of a block of texts.

    ``keys`` are sorted, ``at`` finds the n-gram of each length (rows) that ends
    at each token (columns) among them, and ``starts`` are the texts' first tokens.
    """

    keys: np.ndarray
    at: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.ChunkedArray, order: int) -> BlockGrams:
        numbers = {END: 0}
        ids = [np.array([numbers.setdefault(w, len(numbers)) for w in spaced_words(t.as_py())] + [0], dtype=np.int32)
               for t in texts]
        starts = np.cumsum([0] + [len(x) for x in ids[:-1]])
        hashes = np.array([xxhash.xxh64_intdigest(w) for w in numbers], dtype=np.uint64)
        keys = gram_keys(hashes[np.concatenate(ids)], starts, order)
        distinct, at = np.unique(keys, return_inverse=True)
        return cls(distinct, at.reshape(keys.shape), starts)


def count_block(table: pa.Table, parts: int, order: int) -> pa.Table:
    """A block's n-grams and their training counts, cut by key into parts for summing."""
    grams = BlockGrams.of(table["text"], order)
    lengths = np.diff(np.append(grams.starts, grams.at.shape[1]))
    learned = np.repeat(table["train"].to_numpy(zero_copy_only=False), lengths)
    counts = np.bincount(grams.at[:, learned].ravel(), minlength=len(grams.keys)).astype(np.uint32)
    edges = np.arange(1, parts, dtype=np.uint64) * np.uint64((2**64 - 1) // parts)
    cuts = [0, *np.searchsorted(grams.keys, edges), len(grams.keys)]
    rows = [(packed(np.diff(grams.keys[a:b], prepend=np.uint64(0))), packed(counts[a:b])) for a, b in zip(cuts, cuts[1:])]
    gaps, counts = zip(*rows)
    return pa.table({"part": pa.array(range(parts), pa.int32()), "block": pa.array([table["block"][0].as_py()] * parts, pa.int32()),
                     "gaps": pa.array(gaps, pa.binary()), "counts": pa.array(counts, pa.binary())})


def sum_part(table: pa.Table) -> pa.Table:
    """Totals over all blocks, for each block in the order in which it asked."""
    keys = [unpacked(g.as_py(), np.uint64).cumsum(dtype=np.uint64) for g in table["gaps"]]
    counts = np.concatenate([unpacked(c.as_py(), np.uint32) for c in table["counts"]])
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(at, counts, minlength=len(distinct)).astype(np.uint64)
    answers = np.split(totals[at], np.cumsum([len(k) for k in keys])[:-1])
    words = totals[distinct & np.uint64(1) > 0]
    n = len(keys)
    return pa.table({"block": table["block"], "part": table["part"],
                     "totals": pa.array([packed(a) for a in answers], pa.binary()),
                     "tokens": pa.array([int(words.sum())] * n, pa.int64()),
                     "types": pa.array([int((words > 0).sum())] * n, pa.int64())})


class BackoffAutomaton:
    """The part of the automaton that a block's texts pass through.

    ``arcs[d][i]`` weighs the arc for token i from the state of the d words
    before it (NaN if training has none), ``failures[d][i]`` that state's failure arc.
    """

    def __init__(self, counts: np.ndarray, starts: np.ndarray, tokens: int, types: int, priors: tuple[float, ...]):
        texts = counts[0, -1]
        chance = (counts[0] + 1.0) / (tokens + types + 1)
        self.arcs, self.failures = [np.log10(chance)], [np.zeros(len(chance))]
        for shorter, longer, prior in zip(counts, counts[1:], priors):
            context = np.concatenate([shorter[:1], shorter[:-1]])
            context[starts] = texts
            chance = (longer + prior * chance) / (context + prior)
            self.arcs.append(np.where(longer > 0, np.log10(chance), np.nan))
            self.failures.append(np.log10(prior / (context + prior)))

    def scores(self, starts: np.ndarray, ends: np.ndarray) -> list[float]:
        """log10 probability of each text, in one traversal."""
        longest, found = len(self.arcs) - 1, []
        for first, last in zip(starts, ends):
            arcs, failures = ([x[first:last].tolist() for x in side] for side in (self.arcs, self.failures))
            total, depth = 0.0, longest
            for i in range(last - first):
                weight = arcs[depth][i]
                while weight != weight:
                    total += failures[depth][i]
                    depth -= 1
                    weight = arcs[depth][i]
                total += weight
                if depth < longest:
                    depth += 1
            found.append(total)
        return found


def score_block(table: pa.Table, answers: pa.Table, priors: tuple[float, ...]) -> pa.Table:
    grams = BlockGrams.of(table["text"], len(priors) + 1)
    answers = answers.sort_by("part")
    totals = np.concatenate([unpacked(t.as_py(), np.uint64) for t in answers["totals"]])
    tokens, types = sum(answers["tokens"].to_pylist()), sum(answers["types"].to_pylist())
    counts = totals[grams.at].astype(np.float64)
    automaton = BackoffAutomaton(counts, grams.starts, tokens, types, priors)
    ends = np.append(grams.starts[1:], counts.shape[1])
    return pa.table({"doc_id": table["doc_id"], "train": table["train"], "n_tokens": ends - grams.starts,
                     "n_known": np.add.reduceat((counts[0] > 0).astype(np.int64), grams.starts),
                     "train_tokens": np.full(len(ends), tokens),
                     "base_score": np.add.reduceat(automaton.arcs[0], grams.starts),
                     "score": automaton.scores(grams.starts, ends)})


def score_texts(docs: DataFrame, train: Column, priors: tuple[float, ...] = PRIORS,
                block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Score every text with a model of those where ``train`` holds.

    The model's n-grams are one word longer than ``priors`` has entries. Returns
    doc_id, train, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (single words only) and score.
    """
    size = docs.agg(F.expr("sum(octet_length(CAST(text AS STRING)) + 1)")).first()[0] or 0
    parts = -(-size // block_bytes) or 1
    dealt = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), train.alias("train"),
                        F.expr(f"int(pmod(xxhash64(doc_id, text), {parts}))").alias("block"))
    counted = dealt.groupBy("block").applyInArrow(
        lambda table: count_block(table, parts, len(priors) + 1), "part int, block int, gaps binary, counts binary")
    summed = counted.groupBy("part").applyInArrow(
        sum_part, "block int, part int, totals binary, tokens long, types long")
    return dealt.groupBy("block").cogroup(summed.groupBy("block")).applyInArrow(
        lambda texts, answers: score_block(texts, answers, priors),
        "doc_id long, train boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents; a seventh of them is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = score_texts(read_table(spark, data_dir, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
