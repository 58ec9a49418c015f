"""The prefix tree of conversations: what they share from their first turn on, and where they part.

Every different beginning of a conversation is a node, below the node one turn shorter.  Sums
over whole subtrees come from a centroid decomposition: a tree is cut at its centroid, the
parts are summed on their own, and the centroid's total is added along its path to the top.
However deep or wide a tree is, each node then takes part in a few cuts only.

The tree is first cut into pieces that single tasks can take.  Nodes with many turns at or
below them form the top piece; what hangs below it falls into many small ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quizlens.llm.common import stored, whole

#: Parts into which the conversations below a common node are dealt when they look it up.
DEALT = 16
#: Conversation ids are joined in blocks of this many.
BLOCK = 10_000


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation and depth: its node (``a``, ``b``), the node above and the turns from here on.

    A node is known by a 128-bit hash of all turns up to it, which a running window extends
    turn by turn; texts themselves aren't moved.  Depth 0 is the root, with hashes 0.
    """
    role, text = whole(F.col("role")), whole(F.col("text"))
    hashed = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.xxhash64(role, text).alias("x"), F.xxhash64(text, role, F.lit(1)).alias("y"),
        F.octet_length(text).cast("long").alias("size"))
    own = Window.partitionBy("conv_id")
    ordered = own.orderBy(F.col("turn").asc_nulls_first(), "x", "y")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, 0)
    placed = hashed.select("*", F.row_number().over(ordered).alias("depth"), F.count("*").over(own).alias("turns"))
    nodes = placed.select(
        "conv_id", "depth", "turns", "size",
        F.bit_xor(F.xxhash64("depth", "x", "y")).over(so_far).alias("a"),
        F.bit_xor(F.xxhash64("depth", "y", "x")).over(so_far).alias("b"))
    below = nodes.select(
        "conv_id", "depth", "a", "b", F.coalesce(F.lag("a").over(own.orderBy("depth")), F.lit(0)).alias("up_a"),
        F.coalesce(F.lag("b").over(own.orderBy("depth")), F.lit(0)).alias("up_b"), "size",
        (F.col("turns") - F.col("depth") + 1).alias("rest"))
    below = stored(below, "conversation-paths")
    roots = below.where("depth = 1").select("conv_id", (F.col("rest") + 1).alias("rest"))
    if conversations is not None:
        named = conversations.where(F.col("conv_id").isNotNull()).select("conv_id").distinct()
        roots = named.join(roots, "conv_id", "full").select("conv_id", F.coalesce("rest", F.lit(1)).alias("rest"))
    zero = F.lit(0).cast("long")
    return below.unionByName(roots.select("conv_id", F.lit(0).alias("depth"), *[zero.alias(c) for c in ("a", "b", "size")],
                                          *[F.lit(None).cast("long").alias(c) for c in ("up_a", "up_b")], "rest"))


def subtree_sums(parents: list[int], values: list[list[int]]) -> list[list[int]]:
    """For each list of ``values``, the sums over the subtree of every node of a forest.

    ``parents`` holds the place of each node's parent, which comes before it, or -1.
    """
    n = len(parents)
    sums = [list(v) for v in values]
    children: list[list[int]] = [[] for _ in range(n)]
    size = [1] * n
    for k in range(n - 1, -1, -1):
        if parents[k] >= 0:
            size[parents[k]] += size[k]
            children[parents[k]].append(k)
    apart = [False] * n

    def solve(top: int) -> list[int]:
        """Finish the sums in the part of the tree below ``top`` that isn't cut off; returns that part's total."""
        total = [0] * len(values)
        while True:
            half, centroid, heavy = size[top] / 2, -1, top
            while heavy != centroid:  # go down while more than half lies below
                centroid = heavy
                heavy = next((c for c in children[centroid] if not apart[c] and size[c] > half), centroid)
            apart[centroid] = True
            below = [0] * len(values)
            for child in children[centroid]:
                if not apart[child]:
                    below = [x + y for x, y in zip(below, solve(child))]
            for s, x in zip(sums, below):
                s[centroid] += x
            below = [x + v[centroid] for x, v in zip(below, values)]
            total = [x + y for x, y in zip(total, below)]
            node, cut = centroid, size[centroid]
            while node != top:
                node = parents[node]
                size[node] -= cut
                for s, x in zip(sums, below):
                    s[node] += x
            if centroid == top:
                return total

    for k in range(n):
        if parents[k] < 0:
            solve(k)
    return sums


_SUMMED = ("conv_id long, depth int, a long, b long, up_a long, up_b long, parent_conv_id long, n_convs long, "
           "n_children long, n_leaves long, saved_tokens long, is_top boolean")


def _summed(frame: pd.DataFrame) -> pd.DataFrame:
    """Children, leaves and savings of all nodes of some pieces.

    ``more_children``, ``more_leaves`` and ``more_saved`` come from pieces summed before that hang below a node.
    """
    frame = frame.sort_values("depth", kind="stable", ignore_index=True)
    own, up = (pd.MultiIndex.from_arrays([frame[x], frame[y]]) for x, y in (("a", "b"), ("up_a", "up_b")))
    parents = np.where(frame["depth"] > 0, own.get_indexer(up), -1)
    inside = parents >= 0
    children = np.bincount(parents[inside], minlength=len(frame)) + frame["more_children"].to_numpy()
    leaves = (children == 0) + frame["more_leaves"].to_numpy()
    saved = (frame["n_convs"] - 1) * frame["size"] + frame["more_saved"]
    sums = subtree_sums(parents.tolist(), [leaves.tolist(), saved.tolist()])
    above = pd.Series(frame["conv_id"].to_numpy()[parents], dtype="Int64").where(inside)
    return frame[["conv_id", "depth", "a", "b", "up_a", "up_b"]].assign(
        parent_conv_id=above, n_convs=frame["n_convs"], n_children=children, n_leaves=sums[0], saved_tokens=sums[1], is_top=~inside)


def _ends(paths: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node, in numeric order with commas between.

    Blocks of ids are joined first; then each node's blocks run through its hash one by one.
    """
    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, state = None, None
        for frame in frames:
            done = []
            for a, b, ids in zip(frame["a"], frame["b"], frame["ids"]):
                if (a, b) != key:
                    if key:
                        done.append((*key, state.hexdigest()))
                    key, state = (a, b), hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield pd.DataFrame(done, columns=["a", "b", "ends_sha256"])
        if key:
            yield pd.DataFrame([(*key, state.hexdigest())], columns=["a", "b", "ends_sha256"])

    return (paths.where("rest = 1").groupBy("a", "b", F.floor(F.col("conv_id") / BLOCK).alias("block"))
            .agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
            .repartition("a", "b").sortWithinPartitions("a", "b", "block").select("a", "b", "ids")
            .mapInPandas(digest, "a long, b long, ends_sha256 string"))


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The prefix tree of conversations, one row per node.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; a conversation's turns go by
    ``turn``, null first, rows with equal numbers by a hash of what they say.  Repeated rows
    are turns of their own, null roles and texts count as empty, rows without a ``conv_id``
    are ignored.  ``conversations`` may list all ``conv_id``, also those without turns.

    A node is told by ``conv_id``, its smallest member, and ``depth``, its turns; the root has
    depth 0.  ``parent_conv_id`` is the same of the node above.  ``n_convs`` counts the
    conversations that begin like this, ``n_children`` the ways they go on.  ``n_leaves`` counts
    the ends of the tree below, itself included.  ``saved_tokens`` is what storing each node's
    last text once saves in the whole subtree, in bytes of UTF-8.  ``ends_sha256`` is a digest of
    the conversations that end here.  Without conversations there is no node.

    A task holds at most about the square root of all turns times the longest conversation.
    """
    paths = stored(_paths(turns, conversations), "trie-paths")
    held, deepest = paths.agg(F.count("*"), F.max("depth")).first()
    piece = isqrt(held * ((deepest or 0) + 1)) + 1
    key, above = ["a", "b"], ["up_a", "up_b"]
    nodes = stored(paths.groupBy(*key).agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), *[F.first(c).alias(c) for c in ("size", *above)],
        F.count("*").alias("n_convs"), F.sum("rest").alias("weight")), "trie-nodes")
    is_heavy = (F.col("weight") > piece) | (F.col("depth") == 0)
    # At most ``piece`` nodes are heavy, but many conversations pass through them.
    heavy = stored(nodes.where(is_heavy), "trie-top")
    dealt = F.pmod(F.xxhash64("conv_id"), F.lit(DEALT)).alias("deal")
    copies = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(DEALT - 1).cast("long"))).alias("deal")
    tops = (paths.where("depth > 0").select("conv_id", "depth", *key, dealt).join(heavy.select(*key, copies), [*key, "deal"], "left_anti")
            .groupBy("conv_id").agg(F.min(F.struct("depth", *key)).alias("top")))
    nothing = [F.lit(0).cast("long").alias(c) for c in ("more_children", "more_leaves", "more_saved")]
    buckets = nodes.count() // piece + 1
    light = stored(nodes.where(~is_heavy).join(tops, "conv_id")
                   .select("conv_id", "depth", *key, *above, "size", "n_convs", *nothing,
                           F.pmod(F.xxhash64("top.a", "top.b"), F.lit(buckets)).alias("bucket"))
                   .groupBy("bucket").applyInPandas(_summed, _SUMMED), "trie-pieces")
    hanging = (light.where("is_top").groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b"))
               .agg(F.count("*").alias("more_children"), F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_saved")))
    top = (heavy.join(hanging, key, "left").fillna(0, ["more_children", "more_leaves", "more_saved"])
           .withColumn("bucket", F.lit(0)).groupBy("bucket").applyInPandas(_summed, _SUMMED))
    named = heavy.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("above"), copies)
    light = (light.select("*", F.when(F.col("is_top"), F.pmod(F.xxhash64("conv_id"), F.lit(DEALT))).alias("deal"))
             .join(named, [*above, "deal"], "left")
             .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")).drop("above", "deal"))
    return (light.unionByName(top).join(_ends(paths), key, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
