"""Link documents whose sets of word shingles overlap by at least four fifths.

Equal sets are joined into classes first, so copies cost nothing more.  Two linked sets must
share tokens among the few that come first in any fixed order.  That rules out most
documents by hash order, and of the rest nearly all that merely share a common passage by
order of rarity.  What shares a rare token then meets in a group.  Each group first compares
its members with one of them, which settles groups of near copies; where several components
remain, a signature tree finds all links between them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quizlens.llm.common import SHINGLE_WORDS, let, shingle_hashes, stored, whole
from quizlens.llm.components import components

#: Two documents link when the shared part of their united shingles is at least this, in percent.
LEAST_SHARED = 80
#: Comparisons of each group with one of its members before the signature trees.
LEADER_ROUNDS = 2
#: Members of a group that one task compares at once; larger groups meet in pairs of parts.
PART = 1_000
#: A part also holds about so many tokens at most, so groups of long texts fit in a task.
PART_TOKENS = 2_000_000
#: Documents in a leaf of a signature tree, and nodes below an inner one.
LEAF = 16
#: A side of a join with at most this many rows, counted first, is sent to every executor.
BROADCAST_ROWS = 1_000_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def shingle_set(text: Column, width: int = SHINGLE_WORDS) -> Column:
    """Sorted distinct hashes of the text's shingles, with A-Z in lower case."""
    return F.sort_array(F.array_distinct(shingle_hashes(F.translate(whole(text), _UPPER, _LOWER), width)))


def _set_key(tokens: Column) -> Column:
    """Hash that a shingle set is known by."""
    return F.xxhash64(tokens, F.size(tokens))


def _prefix(n: Column, shared: Column) -> Column:
    """How many first tokens of ``n`` hold at least ``shared`` tokens of any linked set."""
    return F.least(n, n - F.ceil(n * LEAST_SHARED / 100.0).cast("int") + shared)


def _also_shared(n: Column) -> Column:
    """Shared tokens to look for in the first filter; one in ten rules out documents with one common passage."""
    return F.greatest(F.lit(1), F.floor(n / 10.0).cast("int"))


def _possible(sketches: DataFrame) -> DataFrame:
    """One document (``id``, ``key``) of each class that may link with another class.

    A class whose first tokens include too few that other classes have can't link.  Tokens
    are counted before they are shuffled.
    """
    tokens = sketches.select("key", "id", "n", F.explode("first").alias("token"))
    common = stored(tokens.groupBy("token").agg(F.min("key").alias("least"), F.max("key").alias("most"))
                    .where("least != most").select("token"), "common-tokens")
    return (tokens.join(common, "token").groupBy("key", "id").agg(F.count("*").alias("found"), F.first("n").alias("n"))
            .where(F.col("found") >= _also_shared(F.col("n")))
            .groupBy("key").agg(F.min("id").alias("id")))


def _common_tokens(sets: DataFrame) -> DataFrame:
    """``key``, ``n`` and the ``tokens`` of every class that others have too, rarest first."""
    tokens = sets.select("key", "n", F.explode("tokens").alias("token"))
    spread = stored(tokens.groupBy("token").agg(F.count("*").alias("held")).where("held > 1"), "token-counts")
    return (tokens.join(spread, "token").groupBy("key", "n")
            .agg(F.sort_array(F.collect_list(F.struct("held", "token")))["token"].alias("tokens")))


def _groups(sets: DataFrame) -> DataFrame:
    """``token`` and ``key`` of every class in each group: its rarest tokens, as far as links need them."""
    alone = F.col("n") - F.size("tokens")
    use = F.greatest(F.lit(0), _prefix(F.col("n"), F.lit(1)) - alone)
    return sets.select("key", F.explode(F.slice("tokens", F.lit(1), use)).alias("token"))


def _leader_links(groups: DataFrame, labels: DataFrame, sets: DataFrame, turn: int) -> DataFrame:
    """Links between classes and the leader that most of their groups share."""
    order = F.xxhash64("key", F.lit(turn))
    leaders = stored(groups.groupBy("token").agg(F.min(F.struct(order.alias("o"), "key"))["key"].alias("leader")), "leaders")
    offers = (groups.join(leaders, "token").where("key != leader").groupBy("key", "leader").agg(F.count("*").alias("n"))
              .groupBy("key").agg(F.max(F.struct("n", "leader"))["leader"].alias("leader")))
    apart = (offers.join(labels, "key").join(labels.select(F.col("key").alias("leader"), F.col("label").alias("other")), "leader")
             .where("label != other").select("key", "leader"))
    two = (stored(apart, "offers").join(sets.select("key", "n", "tokens"), "key")
           .join(sets.select(F.col("key").alias("leader"), F.col("n").alias("m"), F.col("tokens").alias("others")), "leader"))
    both = F.size(F.array_intersect("tokens", "others"))
    return two.where(100 * both >= LEAST_SHARED * (F.col("n") + F.col("m") - both)).select(
        F.col("key").alias("a"), F.col("leader").alias("b"))


def _relabelled(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Labels after joining the components that the links connect."""
    ends = [labels.select(F.col("key").alias(c), F.col("label").alias(f"label_{c}")) for c in "ab"]
    merged = components(links.join(ends[0], "a").join(ends[1], "b").select(
        F.col("label_a").alias("a"), F.col("label_b").alias("b")))
    return stored(labels.join(merged, labels["label"] == merged["node"], "left")
                  .select("key", F.coalesce("component", "label").alias("label")), "set-labels")


class _Tree:
    """A signature tree: leaves of a few sets, each node with all tokens below it and their least and greatest size."""

    def __init__(self, bits: np.ndarray, sizes: np.ndarray):
        starts = np.arange(0, len(sizes), LEAF)
        self.levels = [(np.bitwise_or.reduceat(bits, starts), np.minimum.reduceat(sizes, starts), np.maximum.reduceat(sizes, starts))]
        while len(self.levels[-1][1]) > 1:
            below, least, most = self.levels[-1]
            starts = np.arange(0, len(least), LEAF)
            self.levels.append((np.bitwise_or.reduceat(below, starts), np.minimum.reduceat(least, starts), np.maximum.reduceat(most, starts)))

    def leaf_pairs(self) -> Iterator[tuple[int, int]]:
        """Pairs of leaves that may hold a link, from the root down, without those that can't overlap enough."""
        pairs = np.zeros((1, 2), dtype=np.int64)
        for depth in range(len(self.levels) - 1, -1, -1):
            tokens, least, most = self.levels[depth]
            kept = []
            for a, b in pairs:
                shared = np.minimum(np.bitwise_count(tokens[a] & tokens[b]).sum(), min(most[a], most[b]))
                if a == b or (100 + LEAST_SHARED) * shared >= LEAST_SHARED * (least[a] + least[b]):
                    kept.append((a, b))
            if depth == 0:
                yield from kept
                return
            count = len(self.levels[depth - 1][1])
            pairs = [(x, y) for a, b in kept for x in range(a * LEAF, min(count, a * LEAF + LEAF))
                     for y in range(max(x, b * LEAF), min(count, b * LEAF + LEAF))]


def tree_links(keys: np.ndarray, labels: np.ndarray, sizes: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect different components within one group, none where others already connect them.

    ``sets`` may lack tokens that no other set has; ``sizes`` counts them.  Tokens held by
    several sets get a bit each, so shared bits are shared tokens.
    """
    order = np.lexsort((labels, sizes))
    keys, labels, sizes, sets = keys[order], labels[order], sizes[order], [sets[i] for i in order]
    tokens, place, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.cumsum(held > 1) - 1
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    common = held[place] > 1
    owner, number = owner[common], number[place[common]]
    bits = np.zeros((len(sets), int((held > 1).sum()) // 64 + 1), dtype=np.uint64)
    np.bitwise_or.at(bits, (owner, number // 64), np.uint64(1) << (number % 64).astype(np.uint64))
    _, labels = np.unique(labels, return_inverse=True)
    found = []
    for a, b in _Tree(bits, sizes).leaf_pairs():
        x, y = np.arange(a * LEAF, min(len(sets), a * LEAF + LEAF)), np.arange(b * LEAF, min(len(sets), b * LEAF + LEAF))
        if (labels[x[0]] == labels[x]).all() and (labels[x[0]] == labels[y]).all():
            continue
        shared = np.bitwise_count(bits[x][:, None] & bits[y][None]).sum(axis=2, dtype=np.int64)
        linked = (100 + LEAST_SHARED) * shared >= LEAST_SHARED * (sizes[x][:, None] + sizes[y][None])
        for i, j in zip(*np.nonzero(linked & (labels[x][:, None] != labels[y][None]))):
            i, j = x[i], y[j]
            if labels[i] != labels[j]:
                found.append((int(keys[i]), int(keys[j])))
                labels[labels == labels[j]] = labels[i]
    return found


def _group_links(frame: pd.DataFrame) -> pd.DataFrame:
    frame = frame.drop_duplicates("key")
    columns = [frame[c].to_numpy() for c in ("key", "label", "n")]
    links = tree_links(*columns, list(frame["tokens"])) if len(frame) > 1 else []
    return pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)


def _remaining_links(groups: DataFrame, labels: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between components that still share a group.

    Of groups with the same members one is searched.  A group with many members or tokens is
    dealt into parts, and every pair of parts meets in a task of its own.
    """
    sized = labels.join(sets.select("key", "n"), "key")
    mixed = (groups.join(sized, "key").groupBy("token")
             .agg(F.count("*").alias("members"), F.sum("n").alias("size"), F.bit_xor(F.xxhash64("key")).alias("who"),
                  F.min("label").alias("least"), F.max("label").alias("most")).where("least != most")
             .groupBy("members", "size", "who").agg(F.min("token").alias("token")))
    parts = F.greatest(F.ceil(F.col("members") / PART), F.ceil(F.col("size") / PART_TOKENS)).cast("int")
    own = F.pmod(F.xxhash64("key", F.lit(-1)), parts).cast("int")
    met = F.transform(F.sequence(F.lit(0), parts - 1), lambda p: F.struct(F.least(p, own).alias("i"), F.greatest(p, own).alias("j")))
    dealt = groups.join(stored(mixed, "mixed-groups"), "token").select("token", "key", F.explode(met).alias("part"))
    return (stored(dealt, "group-members").join(labels, "key").join(sets.select("key", "n", "tokens"), "key")
            .groupBy("token", "part").applyInPandas(_group_links, "a long, b long"))


def similar_documents(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Documents link when the intersection of their shingle sets is at least 80% of the union.
    ``component_id`` is the smallest id that links lead to, the row's own included.  A null
    or wordless text has no shingles and no links; a null id is ignored when the smallest is
    sought.  Other columns are ignored.  Sets are known by 64-bit hashes.
    """
    return _keyed_components(docs, id_column, text_column).drop("key")


def _keyed_components(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The rows of ``similar_documents`` with the ``key`` of each one's shingle set."""
    tokens = shingle_set(F.col(text_column))
    key = _set_key(F.col("tokens"))
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    n = F.size("tokens")
    sketches = stored(rows.select("id", tokens.alias("tokens")).select(
        "id", n.alias("n"), key.alias("key"), F.slice("tokens", F.lit(1), _prefix(n, _also_shared(n))).alias("first")),
        "text-sketches")
    possible = stored(_possible(sketches.where("n > 0")), "possible-texts")
    side = F.broadcast(possible) if possible.count() <= BROADCAST_ROWS else possible
    chosen = side.select(F.col("id").alias("chosen"), F.col("key").alias("own"))
    chosen_sets = stored(rows.join(chosen, F.col("id").eqNullSafe(F.col("chosen"))).select("own", tokens.alias("tokens"))
                         .select("own", n.alias("n"), "tokens", key.alias("key")).where("own = key").drop("own")
                         .dropDuplicates(["key"]), "text-sets")
    sets = stored(_common_tokens(chosen_sets), "common-sets")
    groups = stored(_groups(sets), "text-groups")
    labels = stored(groups.select("key", F.col("key").alias("label")).distinct(), "set-labels")
    for turn in range(LEADER_ROUNDS):
        labels = _relabelled(labels, stored(_leader_links(groups, labels, sets, turn), "leader-links"))
    labels = _relabelled(labels, stored(_remaining_links(groups, labels, sets), "tree-links"))

    classes = sketches.where("n > 0").groupBy("key").agg(F.min("id").alias("least"))
    named = classes.join(labels, "key", "left").select("key", "least", F.coalesce("label", "key").alias("label"))
    smallest = stored(named.groupBy("label").agg(F.min("least").alias("component_id")), "component-ids")
    found = stored(named.join(smallest, "label").select("key", "component_id"), "text-components")
    return (sketches.join(found, "key", "left")
            .select("id", "key", F.col("n").cast("long").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")))


def without_near_copies(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents with one left of each component, the one with the smallest id; columns unchanged.

    A row delivered twice stays once.  Rows that share an id count as documents of their own:
    each is left out if its text is a near copy of one with a smaller id, or equals another
    with the same id.  Rows without an id are only left out when another one without has the
    same text.  Only the ids to leave out are joined, so most texts stay where they are.
    """
    found = stored(_keyed_components(docs, id_column, text_column), "near-copies")
    surplus = found.where("id != component_id").select("id", "key")
    repeated = found.groupBy("id").agg(F.count("*").alias("n")).where("n > 1 OR id IS NULL").select("id")
    apart = stored(surplus.select("id", F.lit(False).alias("again"))
                   .union(repeated.select("id", F.lit(True).alias("again")))
                   .groupBy("id").agg(F.bool_or("again").alias("again")), "ids-apart")
    if apart.count() <= BROADCAST_ROWS:
        apart = F.broadcast(apart)
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_column).alias("own_id"), F.col(text_column).alias("text"))
    single = rows.join(apart, F.col("own_id").eqNullSafe(F.col("id")), "left_anti").select("doc")
    copies = surplus.join(apart.where("again"), "id", "left_semi")
    several = (rows.join(apart.where("again"), F.col("own_id").eqNullSafe(F.col("id")), "left_semi")
               .withColumn("own_key", let(shingle_set(F.col("text")), _set_key))
               .join(copies, (F.col("own_id") == F.col("id")) & (F.col("own_key") == F.col("key")), "left_anti")
               .dropDuplicates(["own_id", "text"]).select("doc"))
    return single.union(several).select("doc.*")
