"""Line de-duplication by deletion neighbourhoods: repeated lines stay only where they come first.

Two lines of words are duplicates when they are equal or differ by one word
put in, left out or replaced. Every line emits a hashed key for each variant
with one word deleted; lines that share a key are a word apart. They are never
paired with each other: each learns the earliest line behind its keys, is
compared with that line word by word, and goes if the edit distance holds. Only
lines that share their first or their last half with another can be a word
apart, so the others emit no variants.

Lines of fewer than ``MIN_WORDS`` words are duplicates only when all their words
are equal: one word in five is the least similarity that counts as a
near-duplicate. Blank lines always stay. "Earliest" means the smallest (doc_id,
line number).

Defined results: null and empty texts stay as they are; rows that repeat a
doc_id count as one document; documents keep their other columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headroom.llm.tables import LOWER, UPPER, written
from headroom.sources.tables import read_table

MIN_WORDS = 5
#: Word hashes are cut to so many bits that the sum over a line can't overflow.
WORD_BITS = 40
PLACE_BITS = 1 << 26

LINES = "posexplode(split(text, '\\n')) AS (line_no, line)"
PLAIN = f"translate(line, '{UPPER}\\t\\r', '{LOWER}  ')"
WORDS = "array_remove(split(plain, ' '), '')"
# The lowest bit says which half: 0 for the first, 1 for the last.
HALVES = "array_distinct(array({}))".format(", ".join(
    f"shiftleft(xxhash64({k}, slice(words, {start}, {k})), 1) + {side}"
    for k in ("n div 2", "(n - 1) div 2") for side, start in enumerate(("1", f"n - {k} + 1"))))


def keyed_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, line_no, h1, h2, halves): hashes of each line's words and, from ``min_words`` words on, of its halves."""
    return (docs.selectExpr("CAST(doc_id AS long) AS doc_id", LINES)
            .selectExpr("doc_id", "line_no", f"{PLAIN} AS plain").selectExpr("*", f"{WORDS} AS words")
            .selectExpr("*", "size(words) AS n").where("n > 0")
            .selectExpr("doc_id", "line_no", "xxhash64(words) AS h1", "hash(words) AS h2",
                        f"IF(n >= {int(min_words)}, {HALVES}, NULL) AS halves"))


def sharing_halves(distinct: DataFrame) -> DataFrame:
    """(first, start, end) of the distinct lines that share their first half, their last half or both with another."""
    halves = distinct.select("first", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("lines")).where("lines > 1").select("half")
    return halves.join(shared, "half").groupBy("first").agg(
        F.expr("bool_or(half & 1 = 0) AS start"), F.expr("bool_or(half & 1 = 1) AS end"))


def variants(lines: DataFrame) -> DataFrame:
    """(first, key, role) for every variant of a line (first, words, start, end).

    A line that shares its start with others can differ from them only after
    it, and likewise for its end, so only the words there are taken out.

    Hashes of a word and its place add up to a line's key, so that taking one
    word out costs a subtraction. Role 0 keys meet lines with another word in
    the same place; role 1 is the whole line and meets role 2, longer lines
    with one word left out.
    """
    def placed(shift: int) -> str:
        return f"transform(words, (w, i) -> shiftrightunsigned(xxhash64(w, i - {shift}), {64 - WORD_BITS}))"

    def running(column: str) -> str:
        return f"aggregate({column}, array(0L), (sums, x) -> concat(sums, array(element_at(sums, -1) + x)))"

    return (lines.selectExpr("first", "size(words) AS n", "start", "end", f"{placed(0)} AS here", f"{placed(1)} AS left")
            .selectExpr("first", "n", "here", f"{running('here')} AS here_sums", f"{running('left')} AS left_sums",
                        """filter(sequence(0, n - 1), i -> start AND i >= (n - 1) div 2
                                  OR end AND i < n - (n - 1) div 2) AS places""")
            .selectExpr("first", """inline(concat(
                transform(places, i -> struct(xxhash64(n, i, here_sums[n] - here[i]) AS key, 0 AS role)),
                array(struct(xxhash64(n, -1, here_sums[n]) AS key, 1 AS role)),
                transform(places, i -> struct(
                    xxhash64(n - 1, -1, here_sums[i] + left_sums[n] - left_sums[i + 1]) AS key, 2 AS role))))"""))


WITHIN_ONE_EDIT = """abs(size(a) - size(b)) <= 1
    AND slice(a, same + 1 + int(size(a) >= size(b)), size(a)) = slice(b, same + 1 + int(size(b) >= size(a)), size(b))"""
SAME_START = """coalesce(nullif(array_position(zip_with(
    slice(a, 1, least(size(a), size(b))), slice(b, 1, least(size(a), size(b))), (x, y) -> x = y), false), 0) - 1,
    least(size(a), size(b)))"""


def earlier_neighbours(lines: DataFrame) -> DataFrame:
    """The lines (first, words) that have an earlier line one word apart: (first, earlier)."""
    keys = variants(lines)
    lowest = (keys.groupBy("key").agg(F.count("*").alias("n"), F.min(F.expr("IF(role < 2, first, NULL)")).alias("whole"),
                                      F.min(F.expr("IF(role = 2, first, NULL)")).alias("longer"))
              .where("n > 1").drop("n"))
    met = (keys.join(lowest, "key").withColumn("earlier", F.expr("IF(role = 1, longer, whole)"))
           .where("earlier < first").groupBy("first").agg(F.min("earlier").alias("earlier")))
    compared = (met.join(lines.selectExpr("first", "words AS a"), "first")
                .join(lines.selectExpr("first AS earlier", "words AS b"), "earlier"))
    return compared.withColumn("same", F.expr(SAME_START)).where(WITHIN_ONE_EDIT).select("first", "earlier")


def possibly_listed(lines: DataFrame, listed: DataFrame) -> DataFrame:
    """The lines whose hashed place is marked in a bitmap of the listed places.

    Keeps every listed line and few others, so that a join with the list moves
    little text. The bitmap has a fixed size of ``PLACE_BITS`` bits.
    """
    slot = f"pmod(xxhash64(CAST(doc_id AS long), line_no), {PLACE_BITS})"
    marks = (listed.selectExpr(f"{slot} AS slot").groupBy(F.expr("slot div 32768").alias("page"))
             .agg(F.bitmap_construct_agg(F.col("slot") % 32768).alias("marks")))
    placed = lines.selectExpr("*", f"{slot} AS slot").withColumn("page", F.expr("slot div 32768"))
    byte = "int(conv(hex(substring(marks, int(slot % 32768 div 8) + 1, 1)), 16, 10))"
    return (placed.join(F.broadcast(marks), "page").where(f"shiftright({byte}, int(slot % 8)) & 1 = 1")
            .select(*lines.columns))


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, line_no) of every line that repeats an earlier one."""
    lines = written(keyed_lines(docs, min_words), "line-keys")
    place = F.struct("doc_id", "line_no")
    distinct = written(lines.groupBy("h1", "h2").agg(
        F.min(place).alias("first"), F.max(place).alias("last"), F.first("halves").alias("halves")), "distinct-lines")
    near = written(sharing_halves(distinct).select("first.*", "start", "end"), "lines-sharing-halves")
    texts = possibly_listed(docs.selectExpr("CAST(doc_id AS long) AS doc_id", LINES), near)
    texts = texts.join(near, ["doc_id", "line_no"])
    texts = written(texts.selectExpr("struct(doc_id, line_no) AS first", "start", "end", f"{PLAIN} AS plain")
                    .selectExpr("first", "start", "end", f"{WORDS} AS words"), "lines-to-compare")
    edited = earlier_neighbours(texts.dropDuplicates(["first"]))
    repeated = (distinct.join(edited, "first", "left").where("earlier IS NOT NULL OR first < last")
                .selectExpr("h1", "h2", "IF(earlier IS NULL, first, NULL) AS stays"))
    return (lines.join(repeated, ["h1", "h2"]).where("stays IS NULL OR stays < struct(doc_id, line_no)")
            .select("doc_id", "line_no"))


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Documents without the lines that repeat an earlier one; adds (or replaces) n_dropped."""
    dropped = (repeated_lines(docs, min_words).groupBy("doc_id").agg(F.collect_set("line_no").alias("gone"))
               .withColumnRenamed("doc_id", "gone_from"))
    rows = docs.select(F.col("doc_id").cast("long").alias("gone_from"), F.col("text").alias("body"), F.struct("*").alias("row"))
    kept = F.expr("IF(gone IS NULL, body, array_join(filter(split(body, '\\n'), (x, i) -> NOT array_contains(gone, i)), '\\n'))")
    return rows.join(dropped, "gone_from", "left").select(
        *[kept.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c != "n_dropped"],
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line of any document."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
