"""Document operators against plain-Python versions, on rows made up for the tests."""

import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from headroom.llm import decontamination, fingerprints, lines, packing, scoring, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, gone int, score int"
VOCABULARY = "the of and river stone cloud walks under bright seven green falls slowly near old bridge".split()


def prose(rng, words):
    return " ".join(rng.choices(VOCABULARY, k=words))


def documents():
    """Random texts with copies, near copies, repeated lines and odd rows."""
    rng = random.Random(5)
    texts = ["\n".join(prose(rng, rng.randint(1, 30)) for _ in range(rng.randint(1, 6))) for _ in range(60)]
    texts += [texts[3], texts[3] + " more", texts[4].replace("river", "lake", 1), texts[5] + "\n" + texts[6]]
    texts += [None, "", " ", "one", "a  b \n c", "<|endoftext|>", "a <|endoftext|><|endoftext|> b", "É x 雪 " * 3, prose(rng, 6000), "x" * 3000]
    return [(i, t, "en", "s", 0, 7, 7) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA)


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_packing_keeps_every_token_once(docs):
    pieces = packing.pack_table(docs).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc_id, text, *_ in documents():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], dtype="<u4")
        own = pieces[pieces.doc_id == doc_id].sort_values("piece")
        assert own.length.sum() == len(ids) and (own.length[1:] == 2048).all()
        for p in own.itertuples():
            assert zlib.crc32(ids[p.start: p.start + p.length].tobytes()) == p.ids_crc32
    pieces = pieces.sort_values(["sequence_id", "offset"]).reset_index(drop=True)
    laid = pieces.groupby("sequence_id").length
    assert (pieces.offset == laid.cumsum() - pieces.length).all()
    assert laid.sum().max() <= 2048 and laid.ngroups <= -(-pieces.length.sum() // 2048) + 1


def test_best_fit_respects_every_capacity():
    for rule in ("norm", "dot"):
        fills = packing.plan_best_fit({60: 5, 30: 9, 10: 40}, 100, max_documents=4, max_attention=5000, rule=rule)
        bins = {}
        for length, _, n, each, first, _ in fills:
            for k in range(n):
                bins.setdefault(first + k // each, []).append(length)
        assert sum(map(len, bins.values())) == 54
        assert all(sum(b) <= 100 and len(b) <= 4 and sum(x * x for x in b) <= 5000 for b in bins.values())


def test_sequences_hold_their_pieces(docs):
    packed = packing.pack(packing.written(packing.token_pieces(docs, with_ids=True), "pieces"))
    joined = {r.sequence_id: r.ids for r in packing.sequences(packed).collect()}
    for p in packed.collect():
        assert joined[p.sequence_id][p.offset: p.offset + p.length] == p.ids


def test_decontamination_finds_every_window(spark, docs):
    items = [(1, documents()[7][1]), (2, "one"), (3, None), (4, "!!"), (5, documents()[7][1]), (None, "cloud walks")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    words = decontamination.plain_words
    patterns = [(str(i) if i else None, w[k: k + 10]) for i, t in items if (w := words(t)) for k in range(max(1, len(w) - 9))]
    for limit in (200_000, 7):
        found = {r.doc_id: r for r in decontamination.find_contamination(docs, benchmark, patterns_per_pass=limit)
                 .withColumn("hit", decontamination.hit_words()).collect()}
        for doc_id, text, *_ in documents():
            own, hit, ids = words(text), set(), set()
            for item, pattern in patterns:
                for k in range(len(own) - len(pattern) + 1):
                    if own[k: k + len(pattern)] == pattern:
                        hit.update(range(k, k + len(pattern)))
                        ids |= {item} - {None}
            assert (found[doc_id].hit, found[doc_id]["items"]) == (len(hit), sorted(ids))


def test_fingerprints_link_all_close_ones(docs):
    got = fingerprints.near_duplicate_groups(docs, max_bits=4).toPandas().set_index("doc_id")
    bits = {}
    for doc_id, text, *_ in documents():
        words = lowered(text).replace("\n", " ").split(" ")
        words = [w for w in words if w]
        shingles = [" ".join(words[k: k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        bits[doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert int(got.bits[doc_id]) % 2**64 == bits[doc_id]
    group = {d: d for d in bits}
    for _ in bits:
        for a, b in combinations(bits, 2):
            if (bits[a] ^ bits[b]).bit_count() <= 4:
                group[a] = group[b] = min(group[a], group[b])
    assert group == got.component_id.to_dict()


def test_close_fingerprints_at_every_distance(spark):
    rng = random.Random(1)
    base = [rng.getrandbits(64) for _ in range(40)]
    bits = base + [b ^ sum(1 << p for p in rng.sample(range(64), k % 7)) for k, b in enumerate(base)]
    signed = sorted({b - 2**64 if b >= 2**63 else b for b in bits})
    pairs = fingerprints.close_pairs(spark.createDataFrame([(b,) for b in signed], "bits long"), 4, len(signed)).collect()
    got = {frozenset((p.a, p.b)) for p in pairs}
    want = {frozenset((a, b)) for a, b in combinations(signed, 2) if ((a ^ b) % 2**64).bit_count() <= 4}
    assert got == want


def within_one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def test_line_dedup_keeps_the_earliest(docs):
    got = {r.doc_id: r for r in lines.drop_repeated_lines(docs).collect()}
    seen = []
    for doc_id, text, *_ in documents():
        kept = []
        for line in (text or "").split("\n"):
            words = lowered(line).replace("\t", " ").split(" ")
            words = [w for w in words if w]
            long = len(words) >= lines.MIN_WORDS
            if not words or not any(words == s or long and len(s) >= lines.MIN_WORDS and within_one_edit(words, s) for s in seen):
                kept.append(line)
            seen.append(words)
        assert got[doc_id].text == (None if text is None else "\n".join(kept))
        assert got[doc_id].gone == 7


def test_short_lines_go_only_when_equal(spark):
    texts = ["Read more\n\none two three four", "read  more\n\none two three five\nRead", "Read more"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_dropped) for r in lines.drop_repeated_lines(docs).collect()}
    assert got == {0: (texts[0], 0), 1: ("\none two three five\nRead", 1), 2: ("", 1)}


@pytest.mark.parametrize(("priors", "block_bytes"), [((5.0,), 1 << 20), ((5.0, 2.0), 9000), ((5.0, 2.0, 0.5), 9000)])
def test_scores_are_log_probabilities(docs, priors, block_bytes):
    rows = {r.doc_id: r for r in scoring.score_texts(docs, docs.doc_id % 3 != 0, priors, block_bytes).collect()}
    texts = {d: re.findall(r"[^\x20\x09-\x0D]+", lowered(t)) + [None] for d, t, *_ in documents()}
    order, counts = len(priors) + 1, Counter()
    for d, words in texts.items():
        if d % 3:
            marked = ["<start>"] * (order - 1) + words
            for at in range(order - 1, len(marked)):
                counts.update(tuple(marked[at - k: at + 1]) for k in range(order))
    single = {gram: n for gram, n in counts.items() if len(gram) == 1}
    total = sum(single.values())

    def chance(context, word):
        if not context:
            return (counts[(word,)] + 1) / (total + len(single) + 1)
        seen = counts[(None,)] if context[-1] == "<start>" else counts[context]
        prior = priors[len(context) - 1]
        return (counts[(*context, word)] + prior * chance(context[1:], word)) / (seen + prior)

    for d, words in texts.items():
        marked = ["<start>"] * (order - 1) + words
        score = sum(np.log10(chance(tuple(marked[i: i + order - 1]), w)) for i, w in enumerate(words))
        assert rows[d].n_tokens == len(words) and rows[d].train_tokens == total
        assert rows[d].n_known == sum((w,) in single for w in words)
        assert np.isclose(rows[d].base_score, sum(np.log10(chance((), w)) for w in words))
        assert np.isclose(rows[d].score, score)


def test_scores_of_repeated_rows(spark):
    rows = [(1, "a b c"), (1, "a b c"), (1, None), (None, "a b c")]
    scored = scoring.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.lit(True)).collect()
    assert len(scored) == 4 and {r.train_tokens for r in scored} == {13}
    assert len({r.score for r in scored if r.n_tokens == 4}) == 1


def test_toxicity_on_held_out_texts(spark):
    """Made-up rule: "zorg" is an insult only beside "blips"."""
    rng = random.Random(3)
    rows = []
    for i in range(1200):
        extra = rng.sample(["zorg", "blips", "calm"], k=rng.randint(0, 2))
        rows.append((i, prose(rng, 20) + " " + " ".join(extra), int({"zorg", "blips"} <= set(extra))))
    texts = spark.createDataFrame([(i, t, 9) for i, t, _ in rows], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 800] + [(5000, 1), (1, None)], "doc_id long, toxic int")
    scored = {r.doc_id: r.score for r in toxicity.score_toxicity(texts, toxicity.learn_toxicity(texts, labels)).collect()}
    right = [(scored[i] >= 0.5) == bool(y) for i, _, y in rows if i >= 800]
    assert np.mean(right) > 0.98


def test_toxicity_of_pairs_that_tell_nothing_alone():
    """Made-up rule: "mimsy" and "borogove" are as common in toxic texts as in others, but only there together."""
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        toxic, draw = rng.random() < 0.3, rng.random()
        extra = (" mimsy borogove" if draw < 0.4 else " zorg") if toxic else " mimsy" if draw < 0.4 else " borogove" if draw < 0.8 else ""
        rows.append((np.array(toxicity.text_slots(prose(rng, 20) + extra)), float(toxic)))
    model = toxicity.fit([t for t, _ in rows[:2000]], np.array([y for _, y in rows[:2000]]))
    sizes = np.array([len(t) for t, _ in rows[2000:]])
    logits, _ = model.logits(np.concatenate([t for t, _ in rows[2000:]]), sizes.cumsum() - sizes)
    assert np.mean((logits > 0) == [y > 0 for _, y in rows[2000:]]) > 0.98


def test_empty_tables(spark, docs):
    none = docs.where("false")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert packing.pack_table(none).count() == 0
    assert fingerprints.near_duplicate_groups(none).count() == 0
    assert lines.drop_repeated_lines(none).count() == 0
    assert scoring.score_texts(none, docs.doc_id > 0).count() == 0
    assert decontamination.find_contamination(none, benchmark).count() == 0
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels)).where("score <> 0").count() == 0


def test_pipeline_stages_keep_columns_and_clean_documents(spark, docs, tmp_path):
    path = str(tmp_path)
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(9, documents()[7][1])], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    current = spark.read.parquet(f"{path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        current = stage(spark, current, path)
        assert current.columns == docs.columns, name
    kept = {r.doc_id for r in current.collect()}
    assert 7 not in kept and {0, 1, 2, 3, 8, 9} <= kept and 60 not in kept
    assert {r.doc_id for r in corpus_pipeline.run(spark, path).collect()} == kept


