"""Chat formatting by quotation linking: replies find the messages they quote.

Mail and forum replies repeat what they answer behind ``>`` marks, one mark for
each level. Every quoted line is normalised, hashed and joined to the message
that wrote it; a reply hangs below the message it quotes most of. Following
these links upwards gives whole conversations, in reply order and with the
quotes taken out.

A line that many messages wrote points to the nearest of them before the reply,
so a common line never pairs messages with each other. Between copies of one
message the deeper quotes decide: the right one quotes at its first level what
the reply quotes at its second, and so on. Links lead to earlier messages only.

Defined results: a null or empty text is a message without quotes; a message
that quotes nothing known starts a conversation of its own; repeated rows of one
message id count once; further columns are not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headroom.llm.tables import shuffle_partitions, written

#: Quote marks at the start of a line, with or without spaces between them.
MARKS = "^(?:[ \\\\t]*>)+"
LINES = "posexplode(split(text, '\\n')) AS (line_no, line)"


def quote_levels(messages: DataFrame) -> DataFrame:
    """(message_id, line_no, level, line, passage): each line with its quote level and hash.

    Level 0 is the message's own text. The hash ignores case and white space.
    """
    return (messages.selectExpr("message_id", LINES)
            .withColumn("marks", F.expr(f"regexp_extract(line, '{MARKS}', 0)"))
            .selectExpr("message_id", "line_no", "length(marks) - length(replace(marks, '>', '')) AS level",
                        "IF(marks = '', line, ltrim(substr(line, length(marks) + 1))) AS line")
            .withColumn("plain", F.expr("lower(regexp_replace(line, '[ \\\\t\\\\r]+', ''))"))
            .selectExpr("message_id", "line_no", "level", "line",
                        "IF(plain = '', NULL, xxhash64(plain, length(plain))) AS passage", "length(plain) AS size"))


def passage_keys(lines: DataFrame) -> DataFrame:
    """(key, message_id, writes, depth, size): what each message wrote, and what it quotes under the same keys.

    Depth 0 keys are single lines, and depth -1 keys are lines together with the
    whole next quote level. A key of depth n > 0 stands for n whole levels.
    """
    levels = (lines.where("passage IS NOT NULL").groupBy("message_id", "level")
              .agg(F.sort_array(F.collect_list(F.struct("line_no", "passage", "size"))).alias("said"))
              .selectExpr("message_id", "struct(level, xxhash64(said.passage) AS body, said) AS part")
              .groupBy("message_id").agg(F.sort_array(F.collect_list("part")).alias("parts")))
    sides = levels.selectExpr("message_id", "parts", "explode(array(0, 1)) AS top")
    return (sides.selectExpr("message_id", "top", "filter(parts, x -> x.level >= top) AS parts")
            .where("get(parts, 0).level = top")
            .selectExpr("*", "IF(get(parts, 1).level = top + 1, get(parts, 1).body, NULL) AS below")
            .selectExpr("message_id", "top = 0 AS writes", """inline(concat(
                transform(sequence(1, size(parts)), n -> struct(
                    xxhash64(n, transform(slice(parts, 1, n), x -> struct(x.level - top, x.body))) AS key,
                    n AS depth, 0 AS size)),
                transform(parts[0].said, x -> struct(x.passage AS key, 0 AS depth, x.size AS size)),
                transform(filter(parts[0].said, x -> below IS NOT NULL), x -> struct(
                    xxhash64(x.passage, below) AS key, -1 AS depth, x.size AS size))))""")
            .groupBy("key", "message_id").agg(
                F.expr("bool_or(writes) AS writes"), F.expr("max(IF(writes, NULL, depth)) AS depth"),
                F.expr("sum(IF(writes, NULL, size)) AS size")))


def nearest_writers(keys: DataFrame) -> DataFrame:
    """(message_id, depth, size, reply_to): for each quoted key the last earlier message that wrote it.

    A running maximum over (key, message_id) in ranges of similar size, so that
    a common key is spread over many tasks. Each range hands the last writer of
    its last key on to the next. The ranges come from sampling and are stored once.
    """
    parts = shuffle_partitions(keys.sparkSession)
    ranges = (keys.repartitionByRange(parts, "key", "message_id").withColumn("part", F.spark_partition_id())
              .withColumn("writer", F.expr("IF(writes, message_id, NULL)")))
    local = written(ranges.withColumn("nearest", F.expr("""max(writer) OVER (
        PARTITION BY part, key ORDER BY message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)""")), "quoted-keys")
    carry = (local.groupBy("part").agg(F.max(F.struct("key", "writer")).alias("last")).selectExpr(
        "lead(part) OVER (ORDER BY part) AS part", "last.key AS key",
        "max(last.writer) OVER (PARTITION BY last.key ORDER BY part) AS carried").where("part IS NOT NULL"))
    # One row per range at most.
    return (local.where("depth IS NOT NULL").join(F.broadcast(carry), ["part", "key"], "left")
            .selectExpr("message_id", "depth", "size", "coalesce(nearest, carried) AS reply_to")
            .where("reply_to IS NOT NULL"))


def reply_links(lines: DataFrame) -> DataFrame:
    """(message_id, reply_to): the earlier message that each message quotes.

    A message quoted as a whole comes first, by the most levels in common; else
    the one with most of the quoted text, counting lines with equal deeper quotes first.
    """
    shares = nearest_writers(passage_keys(lines)).groupBy("message_id", "reply_to").agg(
        F.expr("greatest(max(depth), 0) AS levels"), F.expr("coalesce(sum(IF(depth < 0, size, 0)), 0) AS in_place"),
        F.expr("coalesce(sum(IF(depth = 0, size, 0)), 0) AS quoted"))
    return shares.groupBy("message_id").agg(
        F.max_by("reply_to", F.struct("levels", "in_place", "quoted", "reply_to")).alias("reply_to"))


def conversation_depths(links: DataFrame) -> DataFrame:
    """(message_id, conversation_id, depth) for every reply.

    Each round doubles how far up a reply has looked, so a chain of n replies
    takes about log2(n) rounds. Replies that have reached their conversation's
    first message take no part in further rounds but as steps for others.
    """
    climbing = links.selectExpr("message_id", "reply_to AS up", "1L AS depth", "false AS arrived")
    arrived = climbing.where("arrived")
    while True:
        steps = arrived.unionByName(climbing).selectExpr(
            "message_id AS up", "up AS top", "depth AS more", "arrived AS at_top")
        raised = written(climbing.join(steps, "up", "left").selectExpr(
            "message_id", "coalesce(top, up) AS up", "depth + coalesce(more, 0L) AS depth",
            "coalesce(at_top, true) AS arrived"), "reply-chains")
        arrived, climbing = arrived.unionByName(raised.where("arrived")), raised.where("NOT arrived")
        if climbing.isEmpty():
            return arrived.selectExpr("message_id", "up AS conversation_id", "depth")


def conversations(messages: DataFrame) -> DataFrame:
    """Rebuild conversations from messages (message_id, role, text) that quote each other.

    message_id must grow with time. Returns a row per message with its
    conversation_id (the first message), reply_to, depth, role and its own text;
    sorted by conversation_id, depth and message_id, they read in reply order.
    """
    messages = messages.select("message_id", "role", "text").dropDuplicates(["message_id"])
    lines = quote_levels(messages)
    links = written(reply_links(lines), "reply-links")
    own = (lines.where("level = 0").groupBy("message_id")
           .agg(F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("own"))
           .selectExpr("message_id", "trim('\\n' FROM array_join(own.line, '\\n')) AS text"))
    return (messages.drop("text").join(own, "message_id", "left").join(links, "message_id", "left")
            .join(conversation_depths(links), "message_id", "left")
            .selectExpr("coalesce(conversation_id, message_id) AS conversation_id", "coalesce(depth, 0L) AS depth",
                        "message_id", "reply_to", "role", "coalesce(text, '') AS text"))
