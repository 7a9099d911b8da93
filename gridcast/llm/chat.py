"""Training texts from conversations that may branch.

Messages form reply trees. Repeated self-joins, each of which doubles the distance covered,
find the way from every message up to its root; the best branch of each tree becomes one
text, with marks around its turns and a note of which parts a model should learn to write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.stored import stored

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Text that can't be taken for a mark: backslashes doubled, and one put inside each ``<|``."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """Undo ``escape``: only there does a single backslash stand between ``<`` and ``|``."""
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def linear_trees(conversations: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` as trees without branches: each row replies to the one before.

    Rows follow ``turn``, null first; rows of the same turn follow role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    nth = F.row_number().over(order).cast("long")
    return conversations.select("conv_id", nth.alias("node"), F.when(nth > 1, nth - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score"))


def _wrapped(nodes: DataFrame) -> DataFrame:
    """``conv_id`` inside a struct, which joins find equal where both ids are null."""
    return nodes.withColumn("conv_id", F.struct("conv_id"))


def best_paths(nodes: DataFrame, paths: int = 1) -> DataFrame:
    """``conv_id, leaf, node, back`` for the messages on the best root-to-leaf paths of each tree.

    ``nodes`` has unique ``conv_id, node`` with ``parent`` and ``score``; a message whose parent
    is null or missing is a root. Branches rank by the sum of their messages' scores, then by
    the smallest leaf; ``back`` counts steps up from the leaf. Parents in a circle are an error.
    Messages with a null ``conv_id`` form one tree.
    """
    return _paths(_wrapped(nodes), paths).withColumn("conv_id", F.col("conv_id.conv_id"))


def _paths(nodes: DataFrame, paths: int) -> DataFrame:
    """The same for wrapped ids."""
    known = nodes.select("conv_id", F.col("node").alias("parent"))
    score = F.coalesce("score", F.lit(0.0)).alias("score")
    up = nodes.join(known, ["conv_id", "parent"], "left_semi").select("conv_id", "node", "parent", score)
    level = stored(up.unionByName(nodes.join(up, ["conv_id", "node"], "left_anti").select(
        "conv_id", "node", F.lit(None).cast(nodes.schema["node"].dataType).alias("parent"), score)), "replies")
    most = max(1, level.count()).bit_length() + 1
    levels = [level]
    while level.where("parent is not null").limit(1).count():
        if len(levels) > most:
            raise ValueError("some messages reply to each other in a circle")
        above = level.select("conv_id", F.col("node").alias("parent"), F.col("parent").alias("next"), F.col("score").alias("more"))
        # Messages that have reached their root are done and take no part in the join.
        moved = level.where("parent is not null").join(above, ["conv_id", "parent"]).select(
            "conv_id", "node", F.col("next").alias("parent"), (F.col("score") + F.col("more")).alias("score"))
        level = stored(moved.unionByName(level.where("parent is null")), "replies")
        levels.append(level)
    leaves = level.join(levels[0].select("conv_id", F.col("parent").alias("node")).where("node is not null"), ["conv_id", "node"], "left_anti")
    if paths == 1:
        chosen = leaves.groupBy("conv_id").agg(F.min(F.struct((-F.col("score")).alias("rank"), "node")).alias("best")).select("conv_id", "best.node")
    else:
        rank = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.desc("score"), "node"))
        chosen = leaves.withColumn("rank", rank).where(F.col("rank") <= paths).select("conv_id", "node")
    way = chosen.select("conv_id", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("back"))
    for k, jump in enumerate(levels[:-1]):
        further = way.join(jump.where("parent is not null"), ["conv_id", "node"]).select("conv_id", "leaf", F.col("parent").alias("node"), F.col("back") + (1 << k))
        way = stored(way.unionAll(further), "paths")
    return way


def format_chats(nodes: DataFrame, paths: int = 1, learn_role: str = "assistant") -> DataFrame:
    """``conv_id, leaf, text, parts``: one text for each chosen path of ``nodes``.

    ``text`` is the ``parts`` one after another; those with ``learn`` true hold what
    ``learn_role`` said and nothing else. Marks inside messages are escaped, and null roles
    and texts count as empty. Messages with a null ``conv_id`` are one conversation, whose id
    stays null.
    """
    nodes = _wrapped(nodes)
    said = nodes.select("conv_id", "node", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("said"))
    turn = F.struct((-F.col("back")).alias("nth"), "role", "said")
    chats = _paths(nodes, paths).join(said, ["conv_id", "node"]).groupBy("conv_id", "leaf").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    part = lambda text, learn: F.struct(text.alias("text"), learn.alias("learn"))
    role = lambda t: F.replace(escape(t["role"]), F.lit("\n"), F.lit("<\\n|"))
    parts = F.flatten(F.transform("turns", lambda t: F.array(
        part(F.concat(F.lit(START), role(t), F.lit("\n")), F.lit(False)),
        part(escape(t["said"]), t["role"] == learn_role),
        part(F.lit(f"{END}\n"), F.lit(False)))))
    return chats.select("conv_id.conv_id", "leaf", parts.alias("parts")).withColumn("text", F.array_join(F.transform("parts", lambda p: p["text"]), ""))


def read_turns(text: Column) -> Column:
    """The ``role`` and ``text`` of each turn, read back from a formatted text."""
    turns = F.slice(F.split(text, r"<\|im_start\|>"), 2, 1 << 30)
    role = lambda t: F.substring_index(t, "\n", 1)
    rest = lambda t: F.substr(t, F.length(role(t)) + 2, F.length(t) - F.length(role(t)) - 2 - len(END))
    return F.transform(turns, lambda t: F.struct(
        unescape(F.replace(role(t), F.lit("<\\n|"), F.lit("\n"))).alias("role"), unescape(rest(t)).alias("text")))


def chat_digests(chats: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of what formatted texts hold, read back from them."""
    told = chats.select("conv_id", "text", read_turns(F.col("text")).alias("turns"),
                        F.array_join(F.transform(F.filter("parts", lambda p: p["learn"]), lambda p: unescape(p["text"])), "").alias("learned"))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return told.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("text").cast("long").alias("formatted_chars"))
