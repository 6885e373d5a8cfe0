"""Reply trees: the best branch of each tree of messages, formatted as one conversation.

Iterative self-joins double the distance to a known ancestor in each step, so
a branch of n messages takes log2(n) joins. They give every leaf its length and
score; the same steps then mark the messages on the chosen branches.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nimbus.llm.frames import stored

#: A control string inside a text gets one more backslash after its first character.
CONTROL = re.compile(r"([\[<])(\\*)(/?INST|/?s>)")
ESCAPED = re.compile(r"([\[<])\\(\\*)(/?INST|/?s>)")
TURN = re.compile(r"<s>\[INST ([^\]]*)\] (.*?)\[/INST\]|<s> (.*?)</s>", re.DOTALL)
FORMATTED = "formatted string, loss_start array<long>, loss_end array<long>"
READ_BACK = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def thread_messages(conversations: DataFrame) -> DataFrame:
    """Conversations as trees in which each row answers the one before it, by turn.

    Rows with equal turns, repeated rows included, follow each other by role
    and text; a null turn comes first.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = conversations.select("conv_id", "turn", "role", "text").withColumn("node_id", F.row_number().over(order))
    parent = F.when(F.col("node_id") > 1, F.col("node_id") - 1)
    return rows.select(
        F.col("conv_id").alias("tree_id"),
        F.col("node_id").cast("long"),
        parent.cast("long").alias("parent_id"),
        "role",
        "text",
        F.lit(1.0).alias("score"),
    )


def best_branches(nodes: DataFrame, branches: int = 1) -> DataFrame:
    """The messages on the ``branches`` best root-to-leaf paths of each tree.

    ``nodes`` has tree_id, node_id (unique in its tree), parent_id (null, or of
    no such node, for a root), role, text and score (null counts as 0). Paths
    rank by summed score, then length, then smaller leaf id. Returns tree_id,
    leaf_id, position (1 at the root), role and text. Messages in a cycle have
    no root and are on no path. An empty table gives no rows.
    """
    nodes = nodes.select("tree_id", "node_id", "parent_id", "role", "text", F.coalesce("score", F.lit(0.0)).alias("score"))
    tree = F.xxhash64(F.coalesce(F.col("tree_id").cast("string"), F.lit("none"))).alias("tree")
    ids = nodes.select(tree, "tree_id", "node_id", "parent_id", "score")
    known = ids.select("tree", F.col("node_id").alias("up"))
    steps = ids.select("tree", "tree_id", "node_id", F.col("parent_id").alias("up"), "score").join(
        known.withColumn("there", F.lit(True)), ["tree", "up"], "left"
    )
    steps = steps.select(
        "tree", "tree_id", "node_id", F.when(F.col("there"), F.col("up")).alias("up"), F.lit(1).cast("long").alias("position"), "score"
    )
    levels = [stored(steps, "reply-steps")]
    count = levels[0].count()
    while (1 << (len(levels) - 1)) <= count and not levels[-1].where("up is not null").isEmpty():
        here, above = levels[-1].alias("a"), levels[-1].alias("b")
        met = (F.col("a.tree") == F.col("b.tree")) & (F.col("a.up") == F.col("b.node_id"))
        further = here.join(above, met, "left").select(
            "a.tree",
            "a.tree_id",
            "a.node_id",
            "b.up",
            (F.col("a.position") + F.coalesce("b.position", F.lit(0))).alias("position"),
            (F.col("a.score") + F.coalesce("b.score", F.lit(0.0))).alias("score"),
        )
        levels.append(stored(further, "reply-steps"))
    parents = levels[0].where("up is not null").select("tree", F.col("up").alias("node_id")).distinct()
    leaves = levels[-1].where("up is null").join(parents, ["tree", "node_id"], "left_anti")
    ranked = Window.partitionBy("tree").orderBy(F.desc("score"), F.desc("position"), "node_id")
    chosen = leaves.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= branches)
    path = chosen.select("tree", F.col("node_id").alias("leaf_id"), "node_id", "position")
    for i in reversed(range(len(levels) - 1)):
        jump = levels[i].where("up is not null").select("tree", "node_id", "up")
        above = path.join(jump, ["tree", "node_id"]).select(
            "tree", "leaf_id", F.col("up").alias("node_id"), (F.col("position") - (1 << i)).alias("position")
        )
        path = stored(path.unionByName(above), "reply-path")
    return nodes.withColumn("tree", tree).join(path, ["tree", "node_id"]).select("tree_id", "leaf_id", "position", "role", "text")


def format_turns(roles: list, texts: list) -> tuple[str, list[int], list[int]]:
    """One string for all turns, and where the assistant's texts start and end in it."""
    parts, starts, ends, at = [], [], [], 0
    for role, text in zip(roles, texts):
        body = CONTROL.sub(r"\1\\\2\3", text or "")
        if role == "assistant":
            head, tail = "<s> ", "</s>"
            starts.append(at + len(head))
            ends.append(at + len(head) + len(body))
        else:
            head, tail = f"<s>[INST {quote(role or '', safe='')}] ", "[/INST]"
        parts += [head, body, tail]
        at += len(head) + len(body) + len(tail)
    return "".join(parts), starts, ends


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of each turn of a formatted conversation."""
    turns = []
    for m in TURN.finditer(formatted):
        role, text = ("assistant", m[3]) if m[1] is None else (unquote(m[1]), m[2])
        turns.append((role, ESCAPED.sub(r"\1\2\3", text)))
    return turns


def format_branches(branches: DataFrame) -> DataFrame:
    """One row per branch with the formatted text and the spans that a loss is taken over."""
    turn = F.struct("position", F.col("role").alias("role"), F.col("text").alias("text"))
    rows = branches.groupBy("tree_id", "leaf_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def run(roles: Iterator) -> Iterator[pd.DataFrame]:
        for role, text in roles:
            yield pd.DataFrame([format_turns(r, t) for r, t in zip(role, text)], columns=["formatted", "loss_start", "loss_end"])

    run.__annotations__ = {"roles": Iterator[tuple[pd.Series, pd.Series]], "return": Iterator[pd.DataFrame]}
    made = F.pandas_udf(run, FORMATTED).asNondeterministic()(F.col("turns.role"), F.col("turns.text"))
    return rows.select("tree_id", "leaf_id", made.alias("made")).select("tree_id", "leaf_id", "made.*")


def describe_formatted(formatted: DataFrame) -> DataFrame:
    """Turns and loss text of each conversation, as read back from its formatted string."""

    def describe(text: str, starts: list, ends: list) -> tuple:
        turns = read_turns(text)
        whole = "".join(f"{role}\n{body}\n" for role, body in turns)
        loss = "".join(ESCAPED.sub(r"\1\2\3", text[s:e]) for s, e in zip(starts, ends))
        digests = [hashlib.sha256(x.encode("utf-8", "surrogatepass")).hexdigest() for x in (whole, loss)]
        return len(turns), digests[0], len(loss), digests[1], len(text)

    def run(batches: Iterator) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([describe(*row) for row in zip(*batch)], columns=[c.split()[0] for c in READ_BACK.split(", ")])

    run.__annotations__ = {"batches": Iterator[tuple[pd.Series, pd.Series, pd.Series]], "return": Iterator[pd.DataFrame]}
    read = F.pandas_udf(run, READ_BACK).asNondeterministic()("formatted", "loss_start", "loss_end")
    return formatted.select(F.col("tree_id").alias("conv_id"), read.alias("read")).select("conv_id", "read.*")


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Each conversation as its best branch, formatted and read back."""
    return describe_formatted(format_branches(best_branches(thread_messages(conversations))))
