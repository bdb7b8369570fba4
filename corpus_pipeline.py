"""Clean a document corpus for language-model training and pack it into sequences.

Five stages, each working on what the one before it kept: toxic documents go,
lines that repeat earlier ones go, one document of each near-duplicate group
stays, documents that repeat benchmark items go, and the rest is packed.

A stage takes (spark, docs, data_dir) and returns a DataFrame; all but the last
return the columns of ``docs``.

Defined results for every stage: a null or empty text is kept as it is, as are
nulls in other columns; ties go to the smallest doc_id; an empty table stays empty.
Rows that repeat a doc_id count as copies, of which the near-duplicate stage keeps one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headroom.llm.decontamination import find_contamination
from headroom.llm.fingerprints import near_duplicate_groups
from headroom.llm.lines import drop_repeated_lines
from headroom.llm.packing import pack_table
from headroom.llm.tables import written
from headroom.llm.toxicity import TOXIC_FROM, held_out, learn_toxicity, score_toxicity
from headroom.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    scored = score_toxicity(docs.select(F.struct(*docs.columns).alias("doc"), "text"), learn_toxicity(docs, labels))
    return scored.where(F.col("score") < TOXIC_FROM).select("doc.*")


def drop_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without repeated lines; one whose every line repeats others goes as a whole."""
    left = drop_repeated_lines(docs.select("doc_id", "text", F.struct("*").alias("doc")))
    left = left.where("n_dropped = 0 OR trim(replace(text, '\\n', ' ')) <> ''")
    return left.select(F.col("doc").withField("text", F.col("text")).alias("doc")).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group; of repeated rows, one."""
    first = near_duplicate_groups(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that repeat no benchmark item."""
    found = find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return docs.join(found.where(F.size("spans") > 0).select("doc_id"), "doc_id", "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each remaining document lies in the training sequences."""
    return pack_table(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("simhash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is stored and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
