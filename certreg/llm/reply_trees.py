"""Turn trees of replies into conversations: one per chosen path from a root to a leaf.

Paths are found by self-joins whose reach doubles in every round, so a thread of n replies
takes about log2(n) rounds.  A path's score is the sum of its messages' scores; the best
``per_tree`` paths of every tree are formatted, or all of them.

The format marks every turn as ``<|role|>text<|end|>`` and a line feed.  Inside roles and
texts a backslash is doubled and one is put after each ``<``, ``[`` and ``|``: no control
string, of this or another format, can then occur in a text, and ``unescape`` restores it.

Null texts and roles count as empty, null scores as zero.  A parent that is null or not in
the table makes its message a root.  If an id occurs more than once, its smallest row is
kept.  Messages that lead to no root, because their parents form a ring, are left out.
An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from certreg.session import materialize

END = "<|end|>\n"


def escape(text: Column) -> Column:
    """Break up anything that could read as a control string; ``unescape`` is its inverse."""
    for plain, held in (("\\", "\\\\"), ("<", "<\\"), ("[", "[\\"), ("|", "|\\")):
        text = F.replace(text, F.lit(plain), F.lit(held))
    return text


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[|])\\|\\(\\)", "$1$2")


def root_paths(messages: DataFrame) -> DataFrame:
    """(leaf, id, up) for every message id on the way from a leaf to its root, ``up`` replies above it.

    Two tables grow from round to round: the path entries found so far, and for every
    message its ancestor 1, 2, 4, ... steps above.  Both are written each round, which
    cuts the lineage.
    """
    held = materialize(messages.select("id", "parent_id"), "reply-links")
    known = held.select(F.col("id").alias("parent_id"))
    jump = materialize(held.join(known, "parent_id").select("id", F.col("parent_id").alias("above")), "reply-jumps")
    leaves = held.join(jump.select(F.col("above").alias("id")).distinct(), "id", "left_anti")
    paths = leaves.select(F.col("id").alias("leaf"), "id", F.lit(0).cast("long").alias("up"))
    step, most = 1, held.count()
    while step <= most and not jump.isEmpty():
        longer = paths.join(jump, "id").select("leaf", F.col("above").alias("id"), (F.col("up") + step).alias("up"))
        paths = materialize(paths.unionByName(longer), "reply-paths")
        jump = materialize(jump.alias("a").join(jump.alias("b"), F.col("a.above") == F.col("b.id"))
                           .select("a.id", "b.above"), "reply-jumps")
        step *= 2
    roots = held.join(known, "parent_id", "left_anti").select("id")
    rooted = paths.join(roots, "id").select("leaf").distinct()
    return paths.join(rooted, "leaf")


def format_paths(messages: DataFrame, per_tree: int | None = None) -> DataFrame:
    """Conversations of ``messages`` (id, parent_id, role, text, score).

    Returns leaf (id of the last message), root, score, rank (within the tree, from 1),
    formatted, and loss_spans: start (from 0) and length, in characters of ``formatted``,
    of each assistant text in its escaped form.
    """
    row = F.struct("parent_id", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
                   F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))
    messages = materialize(messages.groupBy("id").agg(F.min(row).alias("m")).select("id", "m.*"), "replies")
    paths = root_paths(messages)
    ranked = (paths.join(messages.select("id", "score"), "id").groupBy("leaf")
              .agg(F.sum("score").alias("score"), F.max_by("id", "up").alias("root"))
              .withColumn("rank", F.row_number().over(Window.partitionBy("root").orderBy(F.desc("score"), "leaf"))))
    if per_tree is not None:
        ranked = ranked.where(F.col("rank") <= per_tree)
    turn = (paths.join(ranked, "leaf").join(messages.select("id", "role", "text"), "id")
            .withColumn("head", F.concat(F.lit("<|"), escape(F.col("role")), F.lit("|>")))
            .withColumn("text", escape(F.col("text")))
            .withColumn("turn", F.concat("head", "text", F.lit(END))))
    before = F.sum(F.length("turn")).over(Window.partitionBy("leaf").orderBy(F.desc("up"))) - F.length("turn")
    span = F.when(F.col("role") == "assistant", F.struct((before + F.length("head")).alias("start"),
                                                         F.length("text").cast("long").alias("length")))
    turns = F.array_sort(F.collect_list(F.struct((-F.col("up")).alias("at"), "turn", "span")))
    return (turn.withColumn("span", span).groupBy("leaf").agg(
        F.first("root").alias("root"), F.first("score").alias("score"), F.first("rank").alias("rank"), turns.alias("turns"))
        .select("leaf", "root", "score", "rank", F.array_join("turns.turn", "").alias("formatted"),
                F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans")))


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation, as they were before formatting."""
    parts = F.split(formatted, r"<\|end\|>\n")
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda p: F.struct(
        unescape(F.regexp_extract(p, r"(?s)\A<\|(.*?)\|>", 1)).alias("role"),
        unescape(F.regexp_replace(p, r"(?s)\A<\|.*?\|>", "")).alias("text")))


def under_mask(formatted: Column, spans: Column) -> Column:
    """The text that the loss covers, unescaped, nothing between the spans."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(
        formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def thread_of_turns(conversations: DataFrame) -> DataFrame:
    """Messages of (conv_id, turn, role, text): each turn replies to the one before it.

    Rows that share a turn number follow each other by role and text, nulls first.
    """
    at = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    key = lambda n: F.struct("conv_id", n.alias("position"))
    return conversations.select("conv_id", "turn", "role", "text").withColumn("at", at).select(
        key(F.col("at")).alias("id"), F.when(F.col("at") > 1, key(F.col("at") - 1)).alias("parent_id"),
        "role", "text", F.lit(0.0).alias("score"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """One formatted conversation per conv_id with digests of what is read back from it."""
    paths = format_paths(thread_of_turns(conversations))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (paths.withColumn("turns", read_turns(F.col("formatted")))
            .withColumn("loss", under_mask(F.col("formatted"), F.col("loss_spans")))
            .select(F.col("leaf.conv_id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(turns, 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"),
                    F.sha2("loss", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars")))
