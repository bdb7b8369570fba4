"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up single words; the factorization machine also learns a
weight for every pair of terms through short factor vectors, so that an insult
beside the mention of a group can count for more than both alone. Terms are
whole words and their first letters, which also catches inflected insults.

The model is fitted on a bounded sample of labelled rows (``SAMPLE_ROWS``);
every text is scored as a whole.

Defined results: a null or empty text gets the score of a text without known
terms; labels that are null or belong to no document are not learned from; with
no label to learn from every score is the neutral 0. Only the named columns are
read, so further columns never clash.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headroom.llm.words import plain_words
from headroom.sources.tables import read_table

SAMPLE_ROWS = 10_000
TOXIC_FROM = 0.7
SLOTS = 1 << 18
FACTORS = 4
STEM_BYTES = (4, 5)
#: Terms in fewer sampled texts are not learned from. Those spread over both labels as chance would have it
#: carry no weight of their own, but count in pairs.
MIN_TEXTS = 3
MIN_DEVIATION = 4.0
REMEMBERED_WORDS = 500_000


def word_slots(word: bytes) -> list[int]:
    terms = [word, *(word[:n] + b"*" for n in STEM_BYTES if len(word) >= n)]
    return [zlib.crc32(term) % SLOTS for term in terms]


def text_slots(text: str | None) -> list[int]:
    """The hashed terms of a text, each once."""
    return sorted({slot for word in set(plain_words(text)) for slot in word_slots(word)})


@dataclass
class FactorizationMachine:
    """score = sigmoid(bias + sum of weights + sum over pairs of factor products)."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, slots: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Logit of each text and its summed factors; text i holds slots[starts[i]:starts[i + 1]]."""
        v = self.factors[slots]
        ends = np.append(starts[1:], len(slots))

        def sums(x: np.ndarray) -> np.ndarray:
            running = np.concatenate([np.zeros((1, *x.shape[1:])), x.cumsum(axis=0)])
            return running[ends] - running[starts]

        total = sums(v)
        pairs = (total**2 - sums(v**2)).sum(axis=1) / 2
        return self.bias + sums(self.weights[slots]) + pairs, total


def telling_terms(texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Which slots differ between the labels by more standard deviations than chance allows."""
    toxic, clean = labels.sum(), len(labels) - labels.sum()
    each = np.repeat(labels, [len(t) for t in texts])
    slots = np.concatenate(texts)
    seen, bad = np.bincount(slots, minlength=SLOTS), np.bincount(slots, each, minlength=SLOTS)
    share = seen / len(labels)
    spread = np.sqrt(share * (1 - share) * (1 / max(toxic, 1) + 1 / max(clean, 1)))
    gap = np.abs(bad / max(toxic, 1) - (seen - bad) / max(clean, 1))
    return (seen >= MIN_TEXTS) & (gap > MIN_DEVIATION * spread)


def fit(texts: list[np.ndarray], labels: np.ndarray, epochs: int = 30, batch: int = 32, rate: float = 0.3,
        penalty: float = 1e-5, seed: int = 7, pair_epochs: int = 10, pair_penalty: float = 1e-3) -> FactorizationMachine:
    """Fit by mini-batches with AdaGrad steps; the penalties pull unneeded weights to exactly zero.

    Terms that tell the labels apart on their own come first. Then the factors
    of all common terms learn from what these leave unexplained.
    """
    rng = np.random.default_rng(seed)
    seen = np.bincount(np.concatenate(texts), minlength=SLOTS) >= MIN_TEXTS
    telling = telling_terms(texts, labels)
    common, texts = [t[seen[t]] for t in texts], [t[telling[t]] for t in texts]
    model = FactorizationMachine(float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
                                 np.zeros(SLOTS), rng.normal(0, 0.01, (SLOTS, FACTORS)) * seen[:, None])
    squares, factor_squares = np.full(SLOTS, 1e-6), np.repeat(np.where(telling, 1e-6, 1.0)[:, None], FACTORS, axis=1)
    shrink = np.where(telling, penalty, pair_penalty)
    for epoch in range(epochs + pair_epochs):
        if epoch == epochs:
            texts = common
        order = rng.permutation(len(texts))
        for chosen in np.array_split(order, max(1, len(order) // batch)):
            sizes = np.array([len(texts[i]) for i in chosen])
            slots = np.concatenate([texts[i] for i in chosen])
            logit, total = model.logits(slots, sizes.cumsum() - sizes)
            wrong = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels[chosen]) / len(chosen)
            each = np.repeat(wrong, sizes)
            touched, where = np.unique(slots, return_inverse=True)
            step = np.bincount(where, each)
            squares[touched] += step**2
            pace = rate / np.sqrt(squares[touched])
            moved = model.weights[touched] - pace * step
            model.weights[touched] = telling[touched] * np.sign(moved) * np.maximum(np.abs(moved) - pace * penalty, 0)
            pull = each[:, None] * (np.repeat(total, sizes, axis=0) - model.factors[slots])
            for f in range(FACTORS):
                step = np.bincount(where, pull[:, f])
                factor_squares[touched, f] += step**2
                pace = rate / 5 / np.sqrt(factor_squares[touched, f])
                moved = model.factors[touched, f] - pace * step
                model.factors[touched, f] = np.sign(moved) * np.maximum(np.abs(moved) - pace * shrink[touched], 0)
            model.bias -= rate * wrong.sum()
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashed terms and labels of at most ``rows`` labelled documents, picked by hash."""
    picked = (labels.where("toxic IS NOT NULL").selectExpr("CAST(doc_id AS long) AS doc_id", "int(toxic > 0) AS toxic")
              .orderBy(F.xxhash64("doc_id")).limit(rows))

    def terms(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([text_slots(t.as_py()) for t in batch["text"]], pa.list_(pa.int32())),
                                   batch["toxic"]], names=["slots", "toxic"])

    # The sample's ids are bounded by ``rows``.
    sample = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(F.broadcast(picked), "doc_id")
              .select("text", "toxic").mapInArrow(terms, "slots array<int>, toxic int").toArrow())
    return [np.asarray(s.values.to_numpy(zero_copy_only=False)) for s in sample["slots"]], sample["toxic"].to_numpy()


def learn_toxicity(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> FactorizationMachine | None:
    texts, marks = labelled_sample(docs, labels, rows)
    return fit(texts, marks.astype(float)) if len(texts) else None


def score_toxicity(docs: DataFrame, model: FactorizationMachine | None) -> DataFrame:
    """Add a toxicity score from 0 to 1 to every document, keeping its columns."""
    if model is None:
        return docs.withColumn("score", F.lit(0.0))
    used = np.flatnonzero((model.weights != 0) | (model.factors != 0).any(axis=1))
    small = (float(model.bias), used, model.weights[used], model.factors[used])
    shared = docs.sparkSession.sparkContext.broadcast(small)

    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd

        bias, used, weights, factors = shared.value
        place = {int(slot): k for k, slot in enumerate(used)}
        known: dict[bytes, list[int]] = {}
        out = np.empty(len(texts))
        for row, text in enumerate(texts):
            found = set()
            for word in set(plain_words(text)):
                slots = known.get(word)
                if slots is None:
                    if len(known) >= REMEMBERED_WORDS:
                        known.clear()
                    slots = known[word] = [place[s] for s in word_slots(word) if s in place]
                if slots:
                    found.update(slots)
            at = sorted(found)
            v = factors[at]
            logit = bias + weights[at].sum() + ((v.sum(axis=0) ** 2).sum() - (v**2).sum()) / 2
            out[row] = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
        return pd.Series(out)

    return docs.withColumn("score", score(F.col("text").cast("string")))


def held_out(doc_id: Column) -> Column:
    """The third of the documents whose labels are kept for testing."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    scored = score_toxicity(docs, learn_toxicity(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
