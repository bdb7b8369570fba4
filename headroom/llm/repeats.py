"""Periodic runs: stretches of words that repeat themselves at least four times.

Texts are compressed into one grammar for each batch: Re-Pair joins neighbouring
words, the most frequent pairs first, until every stretch of text is one symbol.
A run lies across the boundary between the two halves of exactly one symbol of
its text, so runs are computed once for each symbol, translated to all places
where the symbol stands, and the longest interval of each period is kept.

A run holds each of its words at least four times and each of its word pairs at
least three times. Texts are cut where that can't be, which leaves little of
ordinary prose for the grammar.

Defined results: a null or empty text has no words and no runs; repeated rows
give equal results. Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headroom.sources.tables import read_table

MIN_WORDS = 6
MIN_REPEATS = 4
#: Words of suspicious stretches that are compressed together.
BATCH_WORDS = 1 << 19
MIX = np.uint64(0x9E3779B97F4A7C15)


def repeated_stretches(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(starts, ends) of the stretches in which runs may lie.

    Drops words that are rarer than a run needs them, and cuts between two words
    that stand side by side too rarely, until nothing changes.
    """
    starts, ends = np.array([0]), np.array([len(words)])
    while True:
        sizes = ends - starts
        starts, sizes = starts[sizes >= MIN_WORDS], sizes[sizes >= MIN_WORDS]
        if not len(starts):
            return starts, starts
        first = sizes.cumsum() - sizes
        at = np.arange(sizes.sum()) + np.repeat(starts - first, sizes)
        stretch = np.repeat(np.arange(len(starts)), sizes)
        # Colliding keys only raise a count, which never cuts a run.
        keys = (words[at].astype(np.uint64) * MIX + stretch.astype(np.uint64)) * MIX
        _, place, count = np.unique(keys, return_inverse=True, return_counts=True)
        kept = count[place] >= MIN_REPEATS
        pairs = (keys[:-1] ^ keys[1:] >> np.uint64(7)) * MIX
        _, place, count = np.unique(pairs, return_inverse=True, return_counts=True)
        linked = np.append(count[place] >= MIN_REPEATS - 1, False)
        linked[first + sizes - 1] = False
        linked &= kept & np.append(kept[1:], False)
        # A stretch goes on as long as its words are linked.
        before = np.append(False, linked[:-1])
        opens, closes = np.flatnonzero(linked & ~before), np.flatnonzero(before & ~linked)
        new = at[opens], at[closes] + 1
        if len(opens) == len(starts) and (new[0] == starts).all() and (new[1] - new[0] == sizes).all():
            return new
        starts, ends = new


class Equality:
    """Answers how far two places of a text agree, by names of blocks of 1, 2, 4, ... words."""

    def __init__(self, words: np.ndarray, longest: int):
        self.names = [words]
        while 2 << len(self.names) <= 2 * longest:
            half = 1 << len(self.names) - 1
            last = self.names[-1].astype(np.int64)
            pairs = last[:-half] * (int(last.max()) + 1) + last[half:]
            self.names.append(np.unique(pairs, return_inverse=True)[1].astype(np.int32))

    def forward(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Words that agree from a and b on."""
        length = np.zeros(len(a), dtype=np.int64)
        for level in range(len(self.names) - 1, -1, -1):
            names = self.names[level]
            # The longest blocks may fit several times; shorter ones fit once at most.
            while True:
                x, y = a + length, b + length
                fits = np.maximum(x, y) < len(names)
                fits[fits] = names[x[fits]] == names[y[fits]]
                length[fits] += 1 << level
                if level < len(self.names) - 1 or not fits.any():
                    break
        return length

    def backward(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Words that agree before a and b."""
        length = np.zeros(len(a), dtype=np.int64)
        for level in range(len(self.names) - 1, -1, -1):
            names = self.names[level]
            while True:
                x, y = a - length - (1 << level), b - length - (1 << level)
                fits = np.minimum(x, y) >= 0
                fits[fits] = names[x[fits]] == names[y[fits]]
                length[fits] += 1 << level
                if level < len(self.names) - 1 or not fits.any():
                    break
        return length


def re_pair(words: np.ndarray, gaps: np.ndarray):
    """Join neighbouring symbols round by round, frequent pairs before rare ones.

    ``gaps`` marks the words that only separate stretches. A round joins a pair
    wherever no more frequent pair overlaps it; frequencies count up to a power of
    two, ties are broken by a hash of the pair. Yields, for every round, where
    joined symbols stand, their numbers, and the lengths of their halves.
    """
    symbols, places, sizes, fixed = words.astype(np.int64), np.arange(len(words)), np.ones(len(words), np.int64), gaps
    rules: dict[int, int] = {}
    while True:
        open_pairs = ~(fixed[:-1] | fixed[1:])
        if not open_pairs.any():
            return
        keys = symbols[:-1] << 32 | symbols[1:]
        distinct, name, count = np.unique(np.where(open_pairs, keys, -1), return_inverse=True, return_counts=True)
        order = np.lexsort(((distinct.astype(np.uint64) * MIX) >> np.uint64(20), np.frexp(count)[1]))
        rank = np.empty(len(distinct), np.int64)
        rank[order] = np.arange(1, len(distinct) + 1)
        rank[distinct == -1] = 0
        rank = rank[name]
        # Equal neighbouring pairs ("a a a") form a group, in which every other pair is joined.
        heads = np.flatnonzero(np.append(True, name[1:] != name[:-1]))
        lengths = np.diff(np.append(heads, len(name)))
        around = np.concatenate([[0], rank[heads], [0]])
        best = (around[1:-1] > around[:-2]) & (around[1:-1] > around[2:])
        steps = np.arange(len(name)) - np.repeat(heads, lengths)
        joined = np.flatnonzero(np.repeat(best, lengths) & (steps % 2 == 0))
        pairs = keys[joined]
        numbers = np.array([rules.setdefault(k, len(words) + len(rules)) for k in pairs.tolist()], dtype=np.int64)
        yield places[joined], numbers, sizes[joined], sizes[joined + 1]
        symbols[joined] = numbers
        sizes[joined] += sizes[joined + 1]
        left = np.ones(len(symbols), dtype=bool)
        left[joined + 1] = False
        symbols, places, sizes, fixed = symbols[left], places[left], sizes[left], fixed[left]


def runs_across(equal: Equality, starts: np.ndarray, lefts: np.ndarray, sizes: np.ndarray):
    """Runs across the boundary of each symbol: (symbol, start in it, length, period)."""
    periods = sizes // MIN_REPEATS
    symbol = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(periods.sum()) - np.repeat(periods.cumsum() - periods, periods) + 1
    start, middle, end = starts[symbol], (starts + lefts)[symbol], (starts + sizes)[symbol]
    found = []
    # At least two periods lie to one side of the boundary; the word next to it must repeat there.
    for side in (1, -1):
        near = middle if side == 1 else middle - 1
        other = near + side * period
        may = (other >= start) & (other < end)
        may[may] = equal.names[0][near[may]] == equal.names[0][other[may]]
        s, p, m = symbol[may], period[may], middle[may]
        right = np.minimum(equal.forward(m, m + side * p), end[may] - m - (p if side == 1 else 0))
        left = np.minimum(equal.backward(m, m + side * p), m - start[may] - (p if side == -1 else 0))
        low = m - left - (p if side == -1 else 0)
        length = left + right + p
        whole = length >= np.maximum(MIN_WORDS, MIN_REPEATS * p)
        found.append((s[whole], (low - start[may])[whole], length[whole], p[whole]))
    return tuple(np.concatenate(x) for x in zip(*found))


def find_runs(words: np.ndarray, gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of all runs, none of which reaches across a gap.

    Words at gaps must differ from all others.
    """
    cuts = np.flatnonzero(np.concatenate([[True], gaps, [True]]))
    equal = Equality(np.unique(words, return_inverse=True)[1].astype(np.int32), max(1, int(np.diff(cuts).max())))
    starts, lengths, periods, known = [], [], [], 0
    runs = tuple(np.zeros(0, np.int64) for _ in range(4))
    for places, numbers, left, right in re_pair(words, gaps):
        distinct, first = np.unique(numbers, return_index=True)
        new = distinct >= len(words) + known
        if new.any():
            first, distinct = first[new], distinct[new]
            known = int(distinct.max()) + 1 - len(words)
            symbol, start, length, period = runs_across(equal, places[first], left[first], (left + right)[first])
            runs = tuple(np.concatenate(x) for x in zip(runs, (distinct[symbol], start, length, period)))
            order = runs[0].argsort(kind="stable")
            runs = tuple(x[order] for x in runs)
        # Every place where a symbol stands has the symbol's runs.
        low, high = np.searchsorted(runs[0], numbers), np.searchsorted(runs[0], numbers, side="right")
        many = high - low
        which = np.arange(many.sum()) + np.repeat(low - many.cumsum() + many, many)
        starts.append(np.repeat(places, many) + runs[1][which])
        lengths.append(runs[2][which])
        periods.append(runs[3][which])
    return longest_runs(*(np.concatenate([np.zeros(0, np.int64), *x]) for x in (starts, lengths, periods)))


def longest_runs(start: np.ndarray, length: np.ndarray, period: np.ndarray):
    """Keep the smallest period of every interval, then what lies in no longer interval of its period."""
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    new = np.append(True, (start[1:] != start[:-1]) | (length[1:] != length[:-1]))[:len(start)]
    start, length, period = start[new], length[new], period[new]
    order = np.lexsort((-length, start, period))
    start, length, period = start[order], length[order], period[order]
    if not len(start):
        return start, length, period
    reach = start + length + period * (int((start + length).max()) + 1)
    kept = np.append(True, reach[1:] > np.maximum.accumulate(reach)[:-1])
    order = np.lexsort((period[kept], start[kept]))
    return start[kept][order], length[kept][order], period[kept][order]


class RunFinder:
    """Collects the suspicious stretches of many texts and finds their runs together."""

    def __init__(self):
        self.numbers: dict[bytes, int] = {}
        self.parts: list[np.ndarray] = []
        self.places: list[tuple[int, int, int]] = []
        self.size = 0

    def add(self, row: int, words: list[bytes]) -> None:
        if len(words) < MIN_WORDS:
            return
        own: dict[bytes, int] = {}
        at = np.array([own.setdefault(w, len(own)) for w in words], dtype=np.int64)
        if np.bincount(at).max() < MIN_REPEATS:
            return
        for start, end in zip(*(x.tolist() for x in repeated_stretches(at))):
            self.places.append((self.size, row, start))
            self.parts.append(np.array([self.numbers.setdefault(w, len(self.numbers)) for w in words[start:end]] + [-1]))
            self.size += end - start + 1

    def runs(self) -> dict[int, list[tuple[int, int, int]]]:
        """The (start, length, period) of all runs for every row that has some, in order; starts afresh."""
        out: dict[int, list[tuple[int, int, int]]] = {}
        if self.parts:
            words = np.concatenate(self.parts)
            gaps = words < 0
            words[gaps] = len(self.numbers) + np.arange(gaps.sum())
            firsts = np.array([p[0] for p in self.places])
            start, length, period = find_runs(words, gaps)
            stretch = np.searchsorted(firsts, start, side="right") - 1
            for s, *run in zip(stretch.tolist(), start.tolist(), length.tolist(), period.tolist()):
                first, row, offset = self.places[s]
                out.setdefault(row, []).append((run[0] - first + offset, run[1], run[2]))
        self.__init__()
        return out


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """Keep the first period of every run."""
    dropped = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        dropped[start + period] += 1
        dropped[start + length] -= 1
    return [w for w, d in zip(words, dropped.cumsum().tolist()) if not d]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Find every text's runs and take their repetitions out.

    Returns doc_id, n_words, runs (start, length and period in words, by start and
    period) and collapsed: the words that stay, joined by single spaces.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("runs", pa.list_(run)), ("collapsed", pa.string())])

    def rows(ids, sizes, texts, finder):
        found = finder.runs()
        for row, runs in found.items():
            texts[row] = b" ".join(without_repeats(texts[row].split(), runs))
        runs = [[dict(zip(("start", "length", "period"), r)) for r in found.get(k, ())] for k in range(len(ids))]
        return pa.record_batch([pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(runs, schema.field("runs").type),
                                pa.array(texts, pa.string())], schema=schema)

    def find(batches):
        for batch in batches:
            ids, sizes, texts, finder, held = [], [], [], RunFinder(), 0
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                words = (text.as_py() or b"").split()
                finder.add(len(ids), words)
                ids.append(doc_id)
                sizes.append(len(words))
                texts.append(b" ".join(words))
                held += len(words)
                if finder.size >= BATCH_WORDS or held >= 8 * BATCH_WORDS:
                    yield rows(ids, sizes, texts, finder)
                    ids, sizes, texts, held = [], [], [], 0
            yield rows(ids, sizes, texts, finder)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text")).mapInArrow(
        find, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def summarised_runs(found: DataFrame) -> DataFrame:
    """One row per document: its runs counted, the one with most repetitions, and digests of runs and remaining text."""
    most = found.withColumn("most", F.expr(
        "reduce(runs, try_element_at(runs, 1), (best, run) -> "
        "IF(run.length * best.period > best.length * run.period, run, best))"))
    return most.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period AS exponent_milli"),
        F.expr("sha2(array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), ''), 256) AS runs_sha256"),
        F.expr("sha2(collapsed, 256) AS collapsed_sha256"))


def document_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periodic runs of every document."""
    return summarised_runs(periodic_runs(read_table(spark, data_dir, "documents")))
