"""Mixing sources to target weights by capped water-filling.

Sources share a budget of words by weight. One that would be repeated more than
``max_epochs`` times is clamped there and its excess goes to the others in
proportion to their weights, until no source is above its limit. Each source is
then taken in whole passes, and what is left of its target from its documents in
a seeded order, so that reruns agree; the document in which the target ends is
taken in part.

Sizes by source and slice of the seeded order are summed before anything is
joined, so a source that holds a third of all rows is spread over many tasks.

Defined results: null and empty texts have no words and are taken 0 times; a null
source is a source of its own; repeated rows count once for each row; an empty
table gives no rows. Only the named columns are read, so further columns never
clash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headroom.functions.ranking import rank_within
from headroom.llm.tables import written
from headroom.sources.tables import read_table

WEIGHTS = (5, 2, 1)
BUDGET = 1.5
MAX_EPOCHS = 2.0
SEED = 42
#: Slices of a source's seeded order; only the one in which its target ends is ranked.
SLICES = 1 << 12
#: Parts in which a source's documents meet its target.
SHARES = 64


def with_sizes(docs: DataFrame) -> DataFrame:
    """Add ``size``, the number of words between ASCII white space."""
    @F.pandas_udf("long")
    def words(texts):
        return texts.map(lambda t: len(t.split()) if t else 0).astype("int64")

    return docs.withColumn("size", words(F.col("text").cast("string").cast("binary")))


def weigh_by_rank(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Give the sources repeating weights in code point order, null last."""
    ranked = rank_within(sources.withColumn("unnamed", F.expr("source IS NULL")), [], ["unnamed", "source"])
    listed = F.array(*[F.lit(float(w)) for w in weights])
    return ranked.withColumn("weight", listed[(F.col("rank") % len(weights)).cast("int")]).drop("rank", "unnamed")


def fill_targets(sources: DataFrame, budget: float, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target``: the words to take from each source (source_size, weight).

    The targets add up to ``budget``, or to every source's limit if that is less.
    """
    limit = F.col("source_size") * max_epochs
    level, before = 0.0, None
    while True:
        clamped = limit <= F.col("weight") * level
        taken, open_weight, n_clamped = sources.agg(
            F.sum(F.when(clamped, limit).otherwise(0.0)), F.sum(F.when(~clamped, F.col("weight"))),
            F.count(F.when(clamped, 1))).first()
        if not open_weight:
            return sources.withColumn("target", limit)
        if n_clamped == before:
            return sources.withColumn("target", F.least(limit, F.col("weight") * level))
        level, before = (budget - taken) / open_weight, n_clamped


def take_words(sized: DataFrame, sources: DataFrame, seed: int = SEED) -> DataFrame:
    """Add how often each document is taken whole (``passes``) and how many of its words once more (``part``).

    ``sized`` holds doc_id, source, size, ``sources`` source, source_size, target.
    """
    ordered = sized.withColumn("place", F.xxhash64("doc_id", F.lit(seed))).withColumn(
        "slice", F.expr(f"shiftrightunsigned(place, 48) * {SLICES} div 65536"))
    wanted = sources.selectExpr("source AS name", "source_size", "target",
                                "CAST(coalesce(floor(try_divide(target, source_size)), 0) AS BIGINT) AS passes").selectExpr(
        "*", "CAST(round(target - passes * source_size) AS BIGINT) AS rest")
    by_place = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = ordered.groupBy("source", "slice").agg(F.sum("size").alias("words")).withColumn(
        "before", F.coalesce(F.sum("words").over(by_place), F.lit(0)))
    last = slices.join(wanted, F.expr("source <=> name")).where("before < rest AND rest <= before + words").selectExpr(
        "source AS cut_source", "slice AS cut", "before")
    wanted = wanted.join(last, F.expr("name <=> cut_source"), "left").drop("cut_source")

    # What a source gives is repeated for each share of its documents, so a large source is joined by many tasks.
    wanted = wanted.selectExpr("*", f"explode(sequence(0, {SHARES - 1})) AS share")
    rows = ordered.join(wanted, F.expr(f"source <=> name AND slice % {SHARES} = share")).drop("name", "share")
    columns = ["doc_id", "source", "size", "source_size", "target", "passes"]
    early = rows.where("cut IS NULL OR slice <> cut").selectExpr(
        *columns, "CASE WHEN slice < cut THEN size ELSE 0L END AS part")
    in_slice = Window.partitionBy("source").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    late = rows.where("slice = cut").withColumn(
        "left", F.col("rest") - F.col("before") - F.coalesce(F.sum("size").over(in_slice), F.lit(0)))
    return early.unionByName(late.selectExpr(*columns, "greatest(0L, least(size, left)) AS part"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET,
                max_epochs: float = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """How much of every document a mix of ``budget`` times all words takes.

    Returns doc_id, source, size, source_size, target, passes and part.
    """
    sized = written(with_sizes(docs.select("doc_id", "source", "text")).drop("text"), "document-sizes")
    sources = written(weigh_by_rank(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights), "sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    return take_words(sized, fill_targets(sources, budget * total, max_epochs), seed)


def mixed_texts(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The texts of the mix (doc_id, text), one row for each time a document is taken."""
    taken = docs.select("doc_id", "text").join(mix.select("doc_id", "passes", "part", "size"), "doc_id")
    whole = taken.selectExpr("doc_id", "text", "explode(array_repeat(1, int(passes + int(part = size AND size > 0)))) AS once")
    words = "array_remove(split(text, '[ \\\\t-\\\\r]+'), '')"
    partly = taken.where("part > 0 AND part < size").selectExpr(
        "doc_id", f"array_join(slice({words}, 1, int(part)), ' ') AS text")
    return whole.drop("once").unionByName(partly)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that the mix takes of every document."""
    return mix_sources(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id", "size", "source_size", "target", "passes * size + part AS taken")
