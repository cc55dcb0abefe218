"""Reply trees as training conversations: every root-to-leaf path can become one.

Paths are found by self-joins that double their reach each time, so a thread of n turns needs
log2(n) joins. Branches are ranked by the sum of their turns' scores. A chosen path becomes one
text with marked turns; control strings inside turns are escaped, so the text can be read back.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import materialize

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
_BREAK = "<|newline|>"
FORMATTED = "text string, loss array<struct<start long, end long>>"
PARSED = "turns array<struct<role string, text string>>, learned string"


def escape(text: str) -> str:
    """Put a backslash into every ``<|``, and one more where backslashes stand between the two."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def format_turns(turns: list[dict], learn: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """Join turns into one text; returns it with the spans of the texts that ``learn`` wrote."""
    parts, loss, at = [], [], 0
    for turn in turns:
        head = OPEN + escape(turn["role"] or "").replace("\n", _BREAK) + "\n"
        body = escape(turn["text"] or "")
        if turn["role"] == learn:
            loss.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, CLOSE]
        at += len(head) + len(body) + len(CLOSE)
    return "".join(parts), loss


def read_turns(text: str) -> list[tuple[str, str]]:
    """Read the turns of a formatted text back."""
    turns = (part.partition("\n") for part in text.removesuffix(CLOSE).split(CLOSE + OPEN))
    return [(unescape(role.removeprefix(OPEN).replace(_BREAK, "\n")), unescape(body)) for role, _, body in turns] \
        if text else []


def _format(turns: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([format_turns(list(x)) for x in turns], columns=["text", "loss"])


def _parse(text: pd.Series, loss: pd.Series) -> pd.DataFrame:
    return pd.DataFrame({
        "turns": [read_turns(x) for x in text],
        "learned": ["".join(unescape(x[s["start"]:s["end"]]) for s in spans) for x, spans in zip(text, loss)]})


def parse_formatted(text: str, loss: str) -> Column:
    """Read formatted conversations back: ``turns``, and ``learned``, all text under the loss mask."""
    return F.pandas_udf(_parse, PARSED)(text, loss)


def reply_paths(messages: DataFrame) -> DataFrame:
    """List the messages on every path from a root to a leaf: ``leaf``, ``node``, ``above`` (steps over the leaf).

    ``messages`` has ``node`` and ``parent``. A parent that isn't in the table counts as none.
    """
    links = messages.select("node", "parent").join(
        messages.select(F.col("node").alias("parent"), F.lit(True).alias("there")), "parent", "left")
    jumps = materialize(links.select("node", F.when(F.col("there"), F.col("parent")).alias("up")))
    parents = jumps.where("up is not null").select(F.col("up").alias("node")).distinct()
    paths = materialize(jumps.join(parents, "node", "left_anti").select(
        F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("above")))
    reach = 1
    while (jumps := jumps.where("up is not null")).take(1):
        further = paths.join(jumps, "node").select("leaf", F.col("up").alias("node"), F.col("above") + reach)
        paths = materialize(paths.unionByName(further.toDF("leaf", "node", "above")))
        next_up = jumps.select(F.col("node").alias("up"), F.col("up").alias("next"))
        jumps = materialize(jumps.join(next_up, "up").select("node", F.col("next").alias("up")))
        reach *= 2
        if reach > 1 << 40:
            raise ValueError("messages reply to each other in a circle")
    return paths


def format_reply_trees(messages: DataFrame, best: int = 1) -> DataFrame:
    """Format the ``best`` highest-scoring branches of each tree as conversations.

    ``messages`` has ``tree``, ``node`` (unique), ``parent`` (null at a root), ``role``, ``text`` and
    ``score``. Returns ``tree``, ``rank``, ``text`` and ``loss``, the spans of assistant text in it.
    Null roles and texts are empty, null scores 0; ties go to the smallest leaf. Other columns
    are not read.
    """
    paths = reply_paths(messages)
    scored = paths.join(messages.select("node", "tree", F.coalesce("score", F.lit(0.0)).alias("score")), "node")
    leaves = scored.groupBy("tree", "leaf").agg(F.sum("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "leaf"))
    chosen = leaves.withColumn("rank", rank).where(F.col("rank") <= best).select("leaf", "rank")
    turns = paths.join(chosen, "leaf").join(messages.select("node", "tree", "role", "text"), "node")
    ordered = F.sort_array(F.collect_list(F.struct((-F.col("above")).alias("at"), "role", "text")))
    return (turns.groupBy("tree", "rank", "leaf").agg(ordered.alias("turns"))
            .withColumn("out", F.pandas_udf(_format, FORMATTED)("turns")).select("tree", "rank", "out.text", "out.loss"))


def chain_messages(conversations: DataFrame) -> DataFrame:
    """Turn plain conversations into trees with one branch, each row replying to the one before it.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``. Rows go by turn, null first;
    equal turns go by role and text.
    """
    at = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    name = lambda number: F.struct(F.col("conv_id"), number.alias("at"))
    return materialize(conversations.withColumn("at", at).select(
        F.col("conv_id").alias("tree"), name(F.col("at")).alias("node"),
        F.when(F.col("at") > 1, name(F.col("at") - 1)).alias("parent"), "role", "text", F.lit(1.0).alias("score")))


def format_branches(spark: SparkSession, sf_dir: str, best: int = 3) -> DataFrame:
    """The ``best`` branches of every tree of ``reply_messages`` as training conversations.

    Returns ``tree_id``, ``branch`` (1 for the highest sum of ratings), ``text`` and ``loss``. Roles are
    trimmed and lower-cased, copies of a message count once, and a reply whose parent is missing starts a branch.
    """
    messages = spark.read.parquet(f"{sf_dir}/reply_messages.parquet").dropDuplicates(["message_id"]).select(
        F.col("tree_id").alias("tree"), F.col("message_id").alias("node"), F.col("parent_id").alias("parent"),
        F.lower(F.trim("role")).alias("role"), "text", "score")
    return format_reply_trees(materialize(messages), best).select(
        F.col("tree").alias("tree_id"), F.col("rank").alias("branch"), "text", "loss")
