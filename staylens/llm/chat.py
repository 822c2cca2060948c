"""Chat training texts from reply trees.

Messages form trees: each answers an earlier one.  Self-joins that double their
reach each round give every message its path from the root.  The branches of a
tree are ranked by score, and each chosen path becomes one formatted
conversation in which only the assistant's words are trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.llm.storage import RunTables

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# The start and the rest of strings that chat templates use as controls: all that
# begin with "<|", and <s>, </s>, [INST], [/INST], <<SYS>> and <</SYS>>.
_START, _REST = r"([<\[])", r"(\||/?s>|/?INST\]|/?SYS>)"


def escape(text: Column) -> Column:
    """Put a backslash inside every control string, one more where some stand already."""
    return F.regexp_replace(text, _START + r"(\\*)" + _REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, _START + r"\\(\\*)" + _REST, "$1$2$3")


def branches(spark: SparkSession, messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """The ``per_tree`` best root-to-leaf paths of each tree.

    ``messages`` has ``tree, node, parent, score``; a node occurs once in its tree.
    Returns ``tree, leaf, rank, score, path``, the nodes from the leaf to the root.
    A branch scores the sum of its messages' scores (null: 0); ties go to the
    smaller leaf.  A message whose parent is missing is a root.  Messages that
    answer each other in a circle have no root and are left out.  Messages without
    a tree form one tree, named null.
    """
    # Inside a struct, a null equals a null.
    messages = messages.withColumn("tree", F.struct("tree"))
    run = RunTables(spark, "reply-trees")
    reach = run.store(messages.select("tree", "node", F.col("parent").alias("next"), F.array("node").alias("path"),
                                      F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score")), "reach0")
    step = 0
    while not reach.where("next is not null").isEmpty():
        ahead = reach.select("tree", F.col("node").alias("next"), F.col("next").alias("after"),
                             F.col("path").alias("more"), F.col("score").alias("gain"))
        longer = (reach.where("next is not null").join(ahead, ["tree", "next"], "left")
                  .select("tree", "node", F.col("after").alias("next"),
                          F.concat("path", F.coalesce("more", F.array().cast(reach.schema["path"].dataType))).alias("path"),
                          (F.col("score") + F.coalesce("gain", F.lit(0.0))).alias("score"))
                  .where(F.size("path") == F.size(F.array_distinct("path"))))
        step += 1
        reach = run.store(reach.where("next is null").union(longer), f"reach{step}")
        run.drop(f"reach{step - 1}")
    answered = messages.select("tree", F.col("parent").alias("node")).where("node is not null").distinct()
    leaves = reach.join(answered, ["tree", "node"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "node"))
    return (leaves.withColumn("rank", rank).where(F.col("rank") <= per_tree)
            .select("tree.tree", F.col("node").alias("leaf"), "rank", "score", "path"))


def format_turns(turns: Column, trained_role: str = "assistant") -> tuple[Column, Column]:
    """The conversation as one string, and the spans of it to train on.

    ``turns`` is an array of structs with ``role`` and ``text``, both already escaped.
    A span is a struct of ``start`` and ``length`` in characters and covers exactly the
    text of one turn of the trained role.
    """
    formatted = F.array_join(F.transform(turns, lambda t: F.concat(
        F.lit(TURN), t["role"], F.lit(TEXT), t["text"], F.lit(END))), "")
    none = F.array().cast("array<struct<start: int, length: int>>")

    def add(acc: Column, t: Column) -> Column:
        start = acc["at"] + len(TURN) + F.length(t["role"]) + len(TEXT)
        span = F.array(F.struct(start.alias("start"), F.length(t["text"]).alias("length")))
        return F.struct((start + F.length(t["text"]) + len(END)).alias("at"),
                        F.when(t["role"] == trained_role, F.concat(acc["spans"], span))
                        .otherwise(acc["spans"]).alias("spans"))
    spans = F.aggregate(turns, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda acc: acc["spans"])
    return formatted, spans


def read_turns(formatted: Column) -> Column:
    """The roles and texts of a formatted conversation."""
    def turn(part: Column) -> Column:
        halves = F.split(F.substring(part, F.lit(1), F.length(part) - len(END)), r"<\|text\|>", 2)
        return F.struct(unescape(halves[0]).alias("role"), unescape(halves[1]).alias("text"))
    parts = F.split(formatted, r"<\|turn\|>", -1)
    return F.transform(F.slice(parts, 2, F.size(parts)), turn)


def read_trained_text(formatted: Column, spans: Column) -> Column:
    """What the spans cover, with the original texts restored."""
    return F.array_join(F.transform(spans, lambda s: unescape(
        F.substring(formatted, s["start"] + 1, s["length"]))), "")


def format_conversations(spark: SparkSession, messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """One formatted conversation for each chosen branch of the reply trees.

    ``messages`` has ``tree, node, parent, score, role, text``.  Returns ``tree, leaf,
    rank, n_turns, formatted, trained_spans``.  Null roles and texts are empty.
    Messages without a tree form one tree, named null.
    """
    chosen = branches(spark, messages, per_tree)
    steps = chosen.select(F.struct("tree").alias("tree"), "leaf", "rank", F.posexplode(F.reverse("path")).alias("at", "node"))
    said = messages.select(F.struct("tree").alias("tree"), "node", escape(F.coalesce("role", F.lit(""))).alias("role"),
                           escape(F.coalesce("text", F.lit(""))).alias("text"))
    turns = (steps.join(said, ["tree", "node"]).groupBy("tree", "leaf", "rank")
             .agg(F.sort_array(F.collect_list(F.struct("at", "role", "text"))).alias("turns")))
    formatted, spans = format_turns(F.col("turns"))
    return turns.select("tree.tree", "leaf", "rank", F.size("turns").alias("n_turns"),
                        formatted.alias("formatted"), spans.alias("trained_spans"))
