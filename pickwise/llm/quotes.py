"""Chat formatting of mail-like threads: replies are linked by what they quote, and lose the quotes.

Lines that begin with one or more ">" are quotes, one level for each. Lines of one level up to a
blank line or another level are a passage. A quoted passage belongs to the latest earlier message of
the conversation that wrote it itself. A message answers the latest message that it quotes at level
one, or at the next level if nobody is known to have written those passages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pickwise.llm.components import stored

#: Turns of a conversation in which a quote's writer is sought at a time.
BLOCK = 1000
MARKS = r"^(?:[ \t]*>)+[ \t]?"


def _line(x: Column) -> Column:
    """Quote level of a line, and its text without marks, case and white space."""
    marks = F.coalesce(F.regexp_substr(x, F.lit(MARKS)), F.lit(""))
    return F.struct(
        F.char_length(F.regexp_replace(marks, "[^>]", "")).alias("level"),
        F.lower(F.regexp_replace(F.regexp_replace(x, MARKS, ""), r"\s+", "")).alias("words"),
    )


def passages(messages: DataFrame) -> DataFrame:
    """Rows (conv_id, turn, level, passage): hashes of each message's passages without case and white space."""
    rows = messages.where("conv_id is not null and turn is not null").select(
        "conv_id", "turn", F.transform(F.split(F.coalesce("text", F.lit("")), "\n"), _line).alias("lines")
    )
    # a change of level and a blank line both become a form feed, at which the message is cut
    marked = F.transform(
        "lines",
        lambda x, i: F.when(x["words"] == "", "\f").otherwise(
            F.concat(F.when((i > 0) & (F.get("lines", i - 1)["level"] != x["level"]), "\f").otherwise(""), F.concat(x["level"].cast("string"), F.lit(">"), x["words"], F.lit("\n")))
        ),
    )
    parts = rows.select("conv_id", "turn", F.explode(F.split(F.array_join(marked, ""), "\f")).alias("part")).where("part != ''")
    level = F.substring_index("part", ">", 1).cast("int")
    return parts.select("conv_id", "turn", level.alias("level"), F.xxhash64(F.regexp_replace("part", r"(?m)^\d+>|\n", "")).alias("passage"))


def reply_links(messages: DataFrame) -> DataFrame:
    """Rows (conv_id, turn, reply_to), once per message that quotes an earlier one.

    Each quote looks for its writer within a block of turns and takes the last one before the block if
    there is none, so that a passage which a long conversation repeats is not sought in one task.
    """
    found = passages(messages).distinct().withColumn("block", F.floor(F.col("turn") / BLOCK))
    writer, key = F.when(F.col("level") == 0, F.col("turn")), ["conv_id", "passage"]
    blocks = found.groupBy(*key, "block").agg(F.max(writer).alias("last"))
    earlier = Window.partitionBy(*key).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select(*key, "block", F.max("last").over(earlier).alias("before"))
    within = Window.partitionBy(*key, "block").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    quoted = found.withColumn("origin", F.max(writer).over(within)).where("level > 0").join(before, [*key, "block"])
    known = quoted.select("conv_id", "turn", "level", F.coalesce("origin", "before").alias("origin")).where("origin is not null")
    return known.groupBy("conv_id", "turn").agg(F.max(F.struct(-F.col("level"), "origin"))["origin"].alias("reply_to"))


def threads(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Rows (conv_id, turn, reply_to, thread): thread is the first message reached by following replies."""
    now = stored(spark, links.withColumn("thread", F.col("reply_to")), "threads")
    while True:
        further = now.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("further"))
        joined = now.join(further, ["conv_id", "thread"], "left")
        after = stored(spark, joined.select("conv_id", "turn", "reply_to", F.coalesce("further", "thread").alias("thread"), F.col("further").isNotNull().alias("moved")), "threads")
        if after.where("moved").isEmpty():
            return after.drop("moved")
        now = after.drop("moved")


def format_threads(spark: SparkSession, messages: DataFrame) -> DataFrame:
    """Rows (conv_id, thread, turn, reply_to, role, text, formatted), one per message.

    Ordered by conv_id, thread and turn, every reply follows what it answers. text has no quoted
    lines and no blank space at its ends; formatted is the message in chat markup. A message that
    quotes nothing known starts a thread. Null texts are empty, and null roles are "user". A row that
    is repeated under its turn stays repeated.
    """
    known = threads(spark, reply_links(messages)).toDF("_conv", "_turn", "reply_to", "thread")
    own = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda x: ~x.rlike(MARKS))
    plain = messages.select("conv_id", "turn", F.coalesce("role", F.lit("user")).alias("role"), F.btrim(F.array_join(own, "\n"), F.lit(" \t\n\r")).alias("text"))
    joined = plain.join(known, (F.col("conv_id") == F.col("_conv")) & (F.col("turn") == F.col("_turn")), "left")
    markup = F.concat(F.lit("<|"), F.col("role"), F.lit("|>\n"), F.col("text"), F.lit("\n"))
    return joined.select("conv_id", F.coalesce("thread", "turn").alias("thread"), "turn", "reply_to", "role", "text", markup.alias("formatted"))
