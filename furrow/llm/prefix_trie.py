"""The trie of conversation beginnings: which conversations start alike, and what sharing those starts would save.

A node is a sequence of turns with which at least one conversation starts. Totals over each node's subtree are passed
from children to parents by time-forward processing: nodes are sorted by falling depth, and a child leaves its total in
a priority queue from which its parent, which comes later, takes it.

The trie is cut below the nodes that very many conversations share. What hangs below is a set of whole subtrees, each
of bounded size, which are shared out over tasks. Their totals then reach the few nodes above in a pass of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.frames import stored
from furrow.llm.spill_queue import SpillQueue

#: At most so many nodes lie above the cut, however large the trie is.
TOP_NODES = 1 << 14
#: Totals that a task keeps in memory for parents to come; more wait on its disk.
QUEUED = 1 << 18
#: The node of the empty beginning.
ROOT = bytes(16)

_TOTALS = ["n_children", "n_leaves", "saved"]


class Trie(NamedTuple):
    """``nodes`` has one row per node; ``ends`` the last ``node`` of each conversation (``conv_id``)."""

    nodes: DataFrame
    ends: DataFrame


def _paths(turns: DataFrame) -> DataFrame:
    """The node that each turn of a conversation leads to: a digest of all turns so far."""

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, depth, node = None, 0, ROOT
        for batch in batches:
            out = []
            for id, _, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if id != own or not depth:
                    own, depth, node = id, 0, ROOT
                role, text, parent = role.encode(), text.encode(), node
                node = hashlib.blake2b(b"%s%d:%s%s" % (parent, len(role), role, text), digest_size=16).digest()
                depth += 1
                out.append((id, depth, node, parent, len(text)))
            columns = zip(*out, strict=True) if out else [[]] * 5
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["id", "depth", "node", "parent", "size"])

    ordered = turns.repartition("id").sortWithinPartitions("id", F.col("turn").asc_nulls_first(), "role", "text")
    return ordered.mapInArrow(follow, "id long, depth long, node binary, parent binary, size long")


def _pass_up(nodes: DataFrame, queued: int) -> DataFrame:
    """Totals over each node's subtree, as far as it lies in the node's own task.

    ``nodes`` has ``top``, the uppermost node of each subtree, and in the columns of the totals what the node has
    received already. Rows must be sorted by falling depth, then by node.
    """

    def process(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue = SpillQueue(queued)
        for batch in batches:
            out = []
            for depth, node, parent, top, own, *totals in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                children, leaves, saved = totals
                while (waiting := queue.first()) and waiting[:2] == (-depth, node):
                    _, _, more_leaves, more_saved = queue.pop()
                    children, leaves, saved = children + 1, leaves + more_leaves, saved + more_saved
                leaves, saved = leaves if children else 1, saved + own
                if node != top:
                    queue.push((1 - depth, parent, leaves, saved))
                out.append((node, children, leaves, saved))
            columns = zip(*out, strict=True) if out else [[]] * 4
            kinds = [pa.binary(), *[pa.int64()] * 3]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["node", *_TOTALS])

    own = ((F.col("n_convs") - 1) * F.col("size")).alias("own")
    sorted_nodes = nodes.select("depth", "node", "parent", "top", own, *_TOTALS)
    return sorted_nodes.mapInArrow(process, "node binary, n_children long, n_leaves long, saved long")


def _totals(nodes: DataFrame, paths: DataFrame, top_nodes: int, queued: int) -> DataFrame:
    """``n_children``, ``n_leaves`` and ``saved`` of each node."""
    order = [F.col("depth").desc(), "node"]
    rows = nodes.agg(F.sum("n_convs")).first()[0] or 0
    # Each turn counts for one node, so at most top_nodes nodes can have more than this share of all turns.
    upper = nodes.filter(F.col("n_convs") > rows // top_nodes)
    above = F.broadcast(upper.select("node"))
    tops = paths.join(above, "node", "left_anti").groupBy("id").agg(F.min_by("node", "depth").alias("top"))
    lower = nodes.join(above, "node", "left_anti")
    lower = lower.join(tops, lower["conv_id"].eqNullSafe(tops["id"])).withColumns({c: F.lit(0).cast("long") for c in _TOTALS})
    below = stored(_pass_up(lower.repartition("top").sortWithinPartitions(*order), queued))

    received = lower.filter("node = top").select("node", "parent").join(below, "node").groupBy("parent")
    received = received.agg(F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved"))
    upper = upper.join(received.withColumnRenamed("parent", "node"), "node", "left").fillna(0, _TOTALS)
    upper = upper.withColumn("top", F.lit(ROOT)).repartition(1).sortWithinPartitions(*order)
    return below.unionByName(_pass_up(upper, queued))


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    top_nodes: int = TOP_NODES,
    queued: int = QUEUED,
) -> Trie:
    """The trie of all beginnings of conversations.

    ``conversations`` lists further ids whose conversations may have no turn. ``nodes`` has ``conv_id``, the smallest
    conversation that starts with the node's turns, ``depth``, the number of these turns, ``parent_conv_id``,
    ``n_convs``, the conversations that start so, ``n_children``, ``n_leaves``, the nodes without children in the
    subtree, and ``saved``, the bytes of text that would be saved if each node of the subtree were stored once.

    Ids are whole numbers. Turns are taken by number, null first, and those of one number by role and text. Null roles
    and texts count as empty. Rows without an id form one conversation, which names a node only if no other can.
    Without conversations there are no nodes.
    """
    rows = turns.select(F.col(id).cast("long").alias("id"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    ids = rows.select("id")
    if conversations is not None:
        ids = ids.union(conversations.select(F.col(id).cast("long")))
    starts = ids.distinct().select("id", F.lit(0).cast("long").alias("depth"), F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("size"))
    paths = stored(_paths(rows).unionByName(starts))
    same = [F.any_value(c).alias(c) for c in ("depth", "parent", "size")]
    nodes = stored(paths.groupBy("node").agg(*same, F.count("*").alias("n_convs"), F.min("id").alias("conv_id")))

    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    named = nodes.join(parents, "parent", "left").join(_totals(nodes, paths, top_nodes, queued), "node")
    ends = paths.groupBy("id").agg(F.max_by("node", "depth").alias("node")).withColumnRenamed("id", "conv_id")
    return Trie(named.select("node", "conv_id", "depth", "parent_conv_id", "n_convs", *_TOTALS), ends)
