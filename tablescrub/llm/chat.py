"""Turn reply trees into training conversations with a loss mask.

Messages point to the message they answer. Self-joins on ids alone, doubling the distance
each round, carry every message to its ancestors; every leaf then names one path from the
root. Paths are ranked by score, and each chosen path becomes one formatted text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablescrub.llm.tables import materialise

#: A turn is written as HEAD with the role, the text, and END.
HEAD, END = "<turn {}>", "</turn>\n"
PIECES = "tree long, path long, text string, mask array<struct<start:int,end:int>>"

_MARK = re.compile(r"<(\\*/?turn)")
_ESCAPED_MARK = re.compile(r"<\\(\\*/?turn)")


def escape(text: str) -> str:
    """Put a backslash into every turn mark that a text holds, so that none looks real."""
    return _MARK.sub(r"<\\\1", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPED_MARK.sub(r"<\1", text)


def format_turns(roles: list[str | None], texts: list[str | None]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and the spans (code points) that carry loss: the assistant's texts."""
    out, spans, at = [], [], 0
    for role, text in zip(roles, texts):
        head, body = HEAD.format((role or "").replace("\\", "\\\\").replace(">", "\\g").replace("<", "\\l")), escape(text or "")
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        out += head, body, END
        at += len(head) + len(body) + len(END)
    return "".join(out), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of each turn, read back from a formatted conversation."""
    turns = []
    for part in formatted.split(END)[:-1]:
        head, _, body = part.partition(">")
        role = re.sub(r"\\(.)", lambda m: {"g": ">", "l": "<"}.get(m[1], m[1]), head.removeprefix("<turn "))
        turns.append((role, unescape(body)))
    return turns


def leaf_paths(messages: DataFrame, max_rounds: int = 40) -> DataFrame:
    """(leaf, node, depth, score): for every leaf, the messages from its root down to it.

    ``messages`` holds unique node ids, parent ids (null: a root) and scores; a parent that
    is not there makes its child a root. Round k links a message to its ancestors up to 2**k
    steps away, so a chain of a thousand replies takes ten rounds. A cycle raises an error.
    """
    known = messages.select(F.col("node").alias("parent"))
    up = messages.where("parent is not null").join(known, "parent", "left_semi").select("node", "parent")
    leaves = messages.join(up.select(F.col("parent").alias("node")), "node", "left_anti").select(F.col("node").alias("leaf"))
    reach = leaves.select("leaf", F.col("leaf").alias("node"), F.lit(0).alias("up"))
    step = materialise(up, "chat-links")
    for k in range(max_rounds):
        if step.isEmpty():
            break
        higher = reach.join(step, "node").select("leaf", F.col("parent").alias("node"), (F.col("up") + F.lit(2**k)).alias("up"))
        reach = materialise(reach.unionByName(higher), "chat-paths")
        far = step.select(F.col("node").alias("parent"), F.col("parent").alias("top"))
        step = materialise(step.join(far, "parent").select("node", F.col("top").alias("parent")), "chat-links")
    else:
        raise ValueError("the reply links hold a cycle")
    scored = reach.join(messages.select("node", "score"), "node")
    return scored.select("leaf", "node", (-F.col("up")).alias("depth"), "score")


def format_trees(messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """One row (tree, path, text, mask) for each of a tree's best branches.

    ``messages``: node and parent (of one type, node ids unique), tree (long), role, text, score. A
    branch's rank is its mean score, then its length, then the smaller leaf id; null scores
    count 0. ``branches`` None keeps all. A null text is an empty turn, a null role an empty
    role. A tree without messages has no row. Only ids move while paths are enumerated.
    """
    ids = messages.select("node", "parent", "tree", F.coalesce("score", F.lit(0.0)).alias("score"))
    paths = leaf_paths(ids)
    ranked = paths.groupBy("leaf").agg(F.avg("score").alias("mean"), F.count("*").alias("turns")).join(
        ids.select(F.col("node").alias("leaf"), "tree"), "leaf"
    )
    order = Window.partitionBy("tree").orderBy(F.desc("mean"), F.desc("turns"), "leaf")
    chosen = ranked.withColumn("path", F.row_number().over(order).cast("long"))
    if branches is not None:
        chosen = chosen.where(F.col("path") <= branches)
    turns = paths.join(chosen.select("leaf", "tree", "path"), "leaf").select("node", "depth", "tree", "path")
    turn = F.struct("depth", "node", "role", "text")
    whole = turns.join(messages.select("node", "role", "text"), "node").groupBy("tree", "path").agg(
        F.array_sort(F.collect_list(turn)).alias("turns")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            made = [format_turns([t["role"] for t in r["turns"]], [t["text"] for t in r["turns"]]) for r in rows]
            mask = [[{"start": a, "end": b} for a, b in spans] for _, spans in made]
            spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("tree"), batch.column("path"), pa.array([m[0] for m in made], pa.string()), pa.array(mask, spans)],
                ["tree", "path", "text", "mask"],
            )

    return whole.mapInArrow(write, PIECES)


DIGEST = "tree long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def digest(formatted: DataFrame) -> DataFrame:
    """What a reader gets back from each formatted conversation, as counts and SHA-256 digests."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sha = lambda s: hashlib.sha256(s.encode("utf-8", "surrogatepass")).hexdigest()
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                turns = read_turns(row["text"])
                loss = "".join(unescape(row["text"][m["start"] : m["end"]]) for m in row["mask"])
                said = "".join(f"{role}\n{text}\n" for role, text in turns)
                out.append((row["tree"], len(turns), sha(said), len(loss), sha(loss), len(row["text"])))
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            columns = list(zip(*out)) or [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [c.split()[0] for c in DIGEST.split(", ")])

    return formatted.mapInArrow(read, DIGEST)


def conversation_messages(conversations: DataFrame) -> DataFrame:
    """Reply trees of a table (conv_id, turn, role, text): each turn answers the one before it.

    Turns order by turn, then role and text, so repeated turn numbers have a fixed order;
    every row stays. A node id is the conversation and the place in it.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", F.xxhash64("text"))
    placed = conversations.withColumn("place", F.row_number().over(order))
    node = lambda place: F.struct("conv_id", place.alias("place"))
    return placed.select(
        node(F.col("place")).alias("node"),
        F.when(F.col("place") > 1, node(F.col("place") - 1)).alias("parent"),
        F.col("conv_id").alias("tree"), "role", "text", F.lit(0.0).alias("score"),
    )
