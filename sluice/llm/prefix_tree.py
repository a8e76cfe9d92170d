"""The tree of shared beginnings of conversations, for reusing what a model computed for them.

Conversations are sorted by their turns, so those that begin alike are neighbours.  For
two neighbours, count the turns that they share.  Any prefix then belongs to one interval
of conversations, inside of which no such count is smaller than its length: a sparse table
of minima over the counts lets every prefix find both ends of its interval by itself, with
a binary search to each side.  What is asked of a node is a sum over its interval.

Spark sorts by range, and tasks work on slices of the sorted rows.  A node that crosses
slices gets a part from each, and the parts add up: a turn or a leaf counts where it is
new in the order of all conversations, not just in its slice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import materialize

WIDTH = 16
WORD = r"[^\x20\x09-\x0D]+"
PARTS = "node binary, parent binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ended array<long>"


def shared(one: bytes, other: bytes) -> int:
    """The number of leading turns that two paths share."""
    a, b = (np.frombuffer(path, f"V{WIDTH}", min(len(one), len(other)) // WIDTH) for path in (one, other))
    differ = np.flatnonzero(a != b)
    return int(differ[0]) if len(differ) else len(a)


class Minima:
    """Least values of all stretches of an array whose lengths are powers of two."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 ** len(self.levels) <= len(values):
            last, half = self.levels[-1], 2 ** (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def least(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """The least value from each start up to, but without, its stop."""
        found = np.empty(len(start), self.levels[0].dtype)
        level = np.frexp(stop - start)[1] - 1
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self.levels[k][start[at]], self.levels[k][stop[at] - 2**k])
        return found

    def reach(self, start: np.ndarray, depth: np.ndarray, step: int) -> np.ndarray:
        """How far values of at least ``depth`` go on from each start: onwards (step 1) or backwards (-1)."""
        at = start.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            low = at if step > 0 else at - 2**k
            inside = (low >= 0) & (low < len(self.levels[k]))
            inside[inside] = self.levels[k][low[inside]] >= depth[inside]
            at[inside] += step * 2**k
        return at


def nodes_of_slice(paths: list[bytes], ids: np.ndarray, words: list[np.ndarray], before: int, behind: int) -> pd.DataFrame:
    """The parts of all nodes that a slice of the sorted conversations adds.

    ``before`` and ``behind`` are the turns shared with the conversation in front of the
    slice and with the one after it, -1 where there is none.
    """
    size = len(paths)
    depths = np.array([len(path) // WIDTH for path in paths])
    inner = np.array([shared(a, b) for a, b in zip(paths, paths[1:])], np.int64)
    common = np.concatenate([[before], inner])  # with the row in front
    opens = np.concatenate([[-1], inner])  # the same, as if nothing stood in front of the slice
    row = np.repeat(np.arange(size), depths - opens)
    depth = np.arange(len(row)) - np.repeat(np.cumsum(depths - opens) - (depths - opens), depths - opens) + opens[row] + 1

    minima = Minima(inner)
    first, last = minima.reach(row, depth, -1), minima.reach(row, depth, 1) + 1

    sums = [np.concatenate([[0], np.cumsum(w)]) for w in words]
    total = np.array([s[-1] for s in sums])
    new = np.array([s[-1] - s[max(c, 0)] for s, c in zip(sums, common)])
    leaf = (np.append(common[1:], behind) < depths).astype(np.int64)
    total_to, new_to, leaf_to = (np.concatenate([[0], np.cumsum(x)]) for x in (total, new, leaf))
    in_front = np.array([sums[r][max(d - 1, 0)] for r, d in zip(row, depth)])
    all_words = total_to[last] - total_to[first] - (last - first) * in_front
    # The first row adds only what is new at this depth or below it.
    own = np.array([sums[f][-1] - sums[f][max(d - 1, common[f], 0)] for f, d in zip(first, depth)])
    saved = all_words - own - (new_to[last] - new_to[first + 1])

    def count(keys: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rows from ``first`` to ``last`` whose value, in the sorted keys (value, row), is the depth."""
        return np.searchsorted(keys, depth * (size + 1) + last) - np.searchsorted(keys, depth * (size + 1) + at)

    rows = np.arange(size)
    branching = np.sort((common * (size + 1) + rows)[(common < depths) & (rows > 0)])
    children = count(branching, first + 1) + ((depths[first] > depth) & (common[first] <= depth))
    ended = count(np.sort(depths * (size + 1) + rows), first)

    names = []
    for r, path in enumerate(paths):
        digest = hashlib.blake2b(digest_size=WIDTH)
        chain = [None, digest.digest()]
        for k in range(0, len(path), WIDTH):
            digest.update(path[k : k + WIDTH])
            chain.append(digest.digest())
        names += zip(chain[opens[r] + 2 :], chain[opens[r] + 1 :])
    return pd.DataFrame({
        "node": [name for name, _ in names], "parent": [parent for _, parent in names], "depth": depth,
        "conv_id": Minima(ids).least(first, last), "n_convs": last - first, "n_children": children,
        "n_leaves": leaf_to[last] - leaf_to[first], "saved_tokens": saved,
        "ended": [ids[f : f + e] for f, e in zip(first, ended)],
    })


def sorted_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """conv_id, path (a digest for each turn, in order), words of each turn and partition, sorted by path."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    told = turns.filter("conv_id is not null").select("conv_id", F.struct("turn", digest.alias("digest"), F.regexp_count(text, F.lit(WORD)).alias("words")).alias("t"))
    if conversations is not None:
        told = told.unionByName(conversations.filter("conv_id is not null").select("conv_id", F.lit(None).cast(told.schema["t"].dataType).alias("t")))
    whole = told.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    paths = whole.select(F.col("conv_id").cast("long"), F.unhex(F.array_join("t.digest", "")).alias("path"), F.col("t.words").alias("words"))
    # The id is part of the range, so that many equal conversations spread over partitions.
    parts = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    return materialize(parts.withColumn("part", F.spark_partition_id()))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns are taken in order (null first, equal numbers by digest); null roles and texts
    count as empty.  ``conversations`` may name further ids, whose conversations have no
    turns.  Rows without an id are left out, other columns are ignored, and an empty table
    gives no rows.

    conv_id is the smallest member, parent_conv_id that of the node one turn shorter (null
    for the root, which has no turns); n_convs counts members, n_children the nodes one turn
    longer, n_leaves the nodes of the subtree that nothing extends; saved_tokens are the words
    that need no second reading if each turn of the subtree is read once; ended holds the ids
    of the members that end here, ascending.  A conversation's digests (16 bytes a turn) and
    the ids that end at one node have to fit into one task.
    """
    rows = sorted_paths(turns, conversations)
    # Two paths from each partition: all that a task has to know of its neighbours.
    edges = rows.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last")).orderBy("part").collect()
    links = [-1, *(shared(a["last"], b["first"]) for a, b in zip(edges, edges[1:])), -1]
    around = {edge["part"]: (links[k], links[k + 1]) for k, edge in enumerate(edges)}

    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, before = None, None
        for batch in batches:
            if not len(batch):
                continue
            if held is None:
                before = around[batch["part"].iloc[0]][0]
            else:
                behind = shared(held["path"].iloc[-1], batch["path"].iloc[0])
                yield nodes_of_slice(list(held["path"]), held["conv_id"].to_numpy(), list(held["words"]), before, behind)
                before = behind
            held = batch
        if held is not None:
            yield nodes_of_slice(list(held["path"]), held["conv_id"].to_numpy(), list(held["words"]), before, around[held["part"].iloc[0]][1])

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    nodes = materialize(
        rows.mapInPandas(parts, PARTS)
        .groupBy("node", "parent", "depth")
        .agg(F.min("conv_id").alias("conv_id"), *sums, F.sort_array(F.flatten(F.collect_list("ended"))).alias("ended"))
    )
    parents = nodes.filter("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, "parent", "left").select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ended")
