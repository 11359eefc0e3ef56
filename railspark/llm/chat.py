"""Formatting of reply trees as training conversations.

A thread is a tree of messages: each answers one other, and several may answer the same. Every path from the
root to a leaf is a possible conversation. The paths are ranked by score and the chosen ones are written as text
in which each turn is marked and the answers to learn from are given as spans.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railspark.llm.text import stored

TURN, BODY, END = "<|turn|>", "<|body|>", "<|end|>"

# Openings of strings that this template or common chat templates treat as control marks.
_CONTROL = re.compile(r"\\|<(?=\||/?s>)|\[(?=/?INST\])")
_ESCAPED = re.compile(r"\\\\|(?<=[<\[])\\")
_MARKED = re.compile(re.escape(TURN) + "(.*?)" + re.escape(BODY) + "(.*?)" + re.escape(END), re.DOTALL)

FORMATTED = "text string, loss array<struct<start: int, stop: int>>"


def escape(text: str) -> str:
    """Break up control marks: a backslash follows their first character, and backslashes are doubled."""
    return _CONTROL.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _ESCAPED.sub(lambda m: m[0][1:], text)


def render(turns: Iterable[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """(role, text) pairs as one string, and the spans of the assistant's texts in code points."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{BODY}", escape(text)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def parse(text: str) -> list[tuple[str, str]]:
    """The (role, text) pairs in a string that ``render`` made."""
    return [(unescape(role), unescape(body)) for role, body in _MARKED.findall(text)]


def best_paths(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """Root-to-leaf paths of the best leaves: (tree_id, leaf, node_id, depth), one row per message on a path.

    Takes tree_id, node_id (unique), parent_id and score. A branch scores the sum of its messages; ties go to
    the smaller leaf. A message whose parent is NULL or not in the table begins a tree. Each self-join doubles
    the reach of the links, so that a thread of n messages takes log2(n) of them. Messages whose parents form
    a circle, and answers to them, have no root and are left out.
    """
    known = messages.select(F.col("node_id").alias("parent_id"))
    nodes = messages.select("tree_id", "node_id", "parent_id", F.coalesce("score", F.lit(0.0)).alias("score"))
    links = [stored(nodes.select("node_id", "parent_id").join(known, "parent_id", "left_semi"), "reply-links")]
    n_messages = messages.count()
    while 2 ** (len(links) - 1) < n_messages and not links[-1].isEmpty():
        on = links[-1].select(F.col("node_id").alias("parent_id"), F.col("parent_id").alias("next"))
        links.append(stored(links[-1].join(on, "parent_id").select("node_id", F.col("next").alias("parent_id")), "reply-links"))
    # Only a circle has links that reach further than there are messages.
    endless = links.pop().select("node_id")
    answered = messages.select(F.col("parent_id").alias("node_id"))
    leaves = nodes.join(answered, "node_id", "left_anti").join(endless, "node_id", "left_anti")
    paths = leaves.select(F.col("node_id").alias("leaf"), "node_id", F.lit(0).alias("up"))
    for doubled, jumps in enumerate(links):
        further = paths.join(jumps, "node_id").select("leaf", F.col("parent_id").alias("node_id"), (F.col("up") + 2**doubled).alias("up"))
        paths = stored(paths.unionByName(further), "reply-paths")
    scored = paths.join(nodes.select("node_id", "tree_id", "score"), "node_id")
    branches = scored.groupBy("tree_id", "leaf").agg(F.sum("score").alias("branch_score"), F.max("up").alias("length"))
    ranked = Window.partitionBy("tree_id").orderBy(F.desc("branch_score"), "leaf")
    chosen = branches.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= per_tree)
    return paths.join(chosen.select("tree_id", "leaf", "length"), "leaf").select(
        "tree_id", "leaf", "node_id", (F.col("length") - F.col("up")).alias("depth")
    )


def format_trees(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """The best conversations of every tree: (tree_id, leaf, text, loss), loss being spans in code points.

    Takes the columns of ``best_paths`` with role and text; a NULL role or text counts as empty.
    """
    @F.pandas_udf(FORMATTED)
    def rendered(turns: pd.Series) -> pd.DataFrame:
        made = [render((t["role"], t["text"]) for t in row) for row in turns]
        return pd.DataFrame({"text": [m[0] for m in made], "loss": [[{"start": a, "stop": b} for a, b in m[1]] for m in made]})

    empty = F.lit("")
    said = messages.select("node_id", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    turns = F.sort_array(F.collect_list(F.struct("depth", "node_id", "role", "text")))
    whole = best_paths(messages, per_tree).join(said, "node_id").groupBy("tree_id", "leaf").agg(turns.alias("turns"))
    return whole.withColumn("made", rendered("turns")).select("tree_id", "leaf", "made.text", "made.loss")


def threads(conversations: DataFrame) -> DataFrame:
    """Plain conversations (conv_id, turn, role, text) as reply trees in which each row answers the one before.

    Rows go by turn, NULL first; rows with the same turn go by role and text, and repeated rows stay.
    """
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = conversations.select("conv_id", "role", "text", F.row_number().over(in_order).alias("n"))
    conv = F.coalesce(F.col("conv_id").cast("string"), F.lit("-"))
    node = lambda n: F.concat_ws(":", conv, n.cast("string"))
    return numbered.select(
        F.col("conv_id").alias("tree_id"),
        node(F.col("n")).alias("node_id"),
        F.when(F.col("n") > 1, node(F.col("n") - 1)).alias("parent_id"),
        F.lit(0.0).alias("score"),
        "role",
        "text",
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation and report what can be read back from the formatted text alone.

    conv_id, n_turns, turns_sha256 (role, line feed, text, line feed of each turn), loss_chars and loss_sha256 (the
    unescaped text under the loss spans) and formatted_chars; lengths are in code points.
    """
    columns = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    @F.pandas_udf(columns)
    def read_back(text: pd.Series, loss: pd.Series) -> pd.DataFrame:
        rows = []
        for one, spans in zip(text, loss, strict=True):
            turns = parse(one)
            learnt = "".join(unescape(one[s["start"] : s["stop"]]) for s in spans)
            said = "".join(f"{role}\n{body}\n" for role, body in turns)
            rows.append((len(turns), _sha256(said), len(learnt), _sha256(learnt), len(one)))
        return pd.DataFrame(rows, columns=[c.split()[0] for c in columns.split(", ")])

    return format_trees(threads(conversations)).select(F.col("tree_id").alias("conv_id"), read_back("text", "loss").alias("r")).select(
        "conv_id", "r.*"
    )


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
