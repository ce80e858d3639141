"""Link quotations in chat messages to the messages they come from.

Messages quote with leading ``>`` marks, nested as deep as there are marks.  A
passage is a run of lines of one level.  Passages and their lines, normalised and
hashed, are looked up in what earlier messages of the conversation wrote
themselves.  Lines are there for passages that quote a message in part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.common import saved
from fleetlens.operators.relational import number_within_groups

MARKS = r"^((?:\s*>)+)"


def quote_level(line: Column) -> Column:
    return F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 1), r"[^>]", ""))


def normal_text(line: Column) -> Column:
    """A line without its marks, case and white space."""
    return F.regexp_replace(F.lower(F.regexp_replace(line, MARKS, "")), r"\s+", "")


def passages(messages: DataFrame) -> DataFrame:
    """Every passage of ``messages`` (conv, turn, message, text) and every line of one, as conv,
    turn, ``level`` (0: the message's own words), ``hash`` and ``size``.  Blank ones are left out."""
    lines = (messages.select("conv", "turn", "message", F.posexplode(F.split("text", "\n")).alias("at", "line"))
             .select("conv", "turn", "message", "at", quote_level(F.col("line")).alias("level"), normal_text(F.col("line")).alias("line")))
    # Blank lines without marks, which often stand between quotations, end no passage of the message's own words.
    lines = lines.filter("line != '' or level > 0")
    order = Window.partitionBy("conv", "turn", "message").orderBy("at")
    starts = (F.col("level") != F.lag("level", 1, -1).over(order)).cast("int")
    runs = lines.withColumn("starts", starts).withColumn("run", F.sum("starts").over(order))
    parts = F.transform(F.array_sort(F.collect_list(F.struct("at", "line"))), lambda x: x.line)
    whole = runs.groupBy("conv", "turn", "message", "run", "level").agg(parts.alias("parts"))
    pieces = F.explode(F.concat(F.array(F.array_join("parts", "")), "parts"))
    return (whole.select("conv", "turn", "level", pieces.alias("piece")).filter("piece != ''")
            .select("conv", "turn", "level", F.xxhash64("piece").alias("hash"), F.length("piece").alias("size")))


def answered(pieces: DataFrame) -> DataFrame:
    """``(conv, turn, reply_to)``: the message that each quoting message answers.

    A piece comes from the latest earlier message with the same words of its own.  Of a
    message's pieces with an origin, those of the lowest level count; the origin of
    most of their text is answered, the latest of equals.
    """
    earlier = Window.partitionBy("conv", "hash").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    origin = F.max(F.when(F.col("level") == 0, F.col("turn"))).over(earlier)
    quoted = pieces.withColumn("origin", origin).filter("level > 0 and origin is not null")
    return (quoted.groupBy("conv", "turn", "level", "origin").agg(F.sum("size").alias("size"))
            .groupBy("conv", "turn").agg(F.max_by("origin", F.struct(-F.col("level"), "size", "origin")).alias("reply_to")))


def thread_roots(answers: DataFrame) -> DataFrame:
    """``(conv, turn, root)`` for ``answers`` (conv, turn, reply_to): the first message up the chain.

    Each round follows a link twice as long, so the rounds grow with the logarithm of the depth.
    """
    links = saved(answers.select("conv", "turn", F.col("reply_to").alias("root")), "answers")
    while True:
        above = links.select("conv", F.col("turn").alias("root"), F.col("root").alias("above"))
        longer = saved(links.join(above, ["conv", "root"], "left"), "answers")
        links = longer.select("conv", "turn", F.coalesce("above", "root").alias("root"))
        if longer.filter("above is not null").isEmpty():
            return links


def order_by_replies(messages: DataFrame) -> DataFrame:
    """Conversations without quotations, in reply order.

    ``messages`` holds conv_id, turn, role and text.  Per different message:
    conv_id, ``position`` (from 1), turn, role, ``reply_to`` (the turn it answers, else
    null), ``quoted`` (lines quoted) and the ``text`` without them.  A conversation goes
    thread by thread, and each answer follows what it answers.

    Repeated rows count once; other columns are ignored.  Messages without a
    conversation or a turn answer nothing; a null text stays null.
    """
    conv = F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit(""))
    base = messages.select("conv_id", "turn", "role", "text").distinct()
    lines = F.split("text", "\n")
    own = F.filter(lines, lambda x: ~x.rlike(MARKS))
    base = base.select("*", conv.alias("conv"), F.xxhash64("conv_id", "turn", "role", "text").alias("message"))
    answers = answered(passages(base.filter("conv_id is not null and turn is not null")))
    answers = saved(answers, "answers")
    roots = thread_roots(answers)
    text = F.regexp_replace(F.array_join(own, "\n"), r"^\s+|\s+$", "")
    out = (base.join(answers, ["conv", "turn"], "left").join(roots, ["conv", "turn"], "left")
           .select("conv", "conv_id", "turn", "role", "reply_to", "message", F.coalesce("root", "turn").alias("thread"),
                   F.when(F.col("text").isNotNull(), F.size(lines) - F.size(own)).otherwise(0).alias("quoted"), text.alias("text")))
    return (number_within_groups(out, ["conv"], ["thread", "turn", "message"], "position")
            .select("conv_id", "position", "turn", "role", "reply_to", "quoted", "text"))
