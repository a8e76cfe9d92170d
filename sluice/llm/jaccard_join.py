"""Exact links between texts that share most of their five-word runs.

Texts with equal sets of runs are taken once.  Of each set, a fifth of its runs, the rarest
first, goes into an index: two sets that are similar enough share one of these.  A long
index list is cut into blocks by the sizes of its sets, and an entry reaches the next block
only if enough of its set is left behind its position, so that blocks that cannot match are
skipped.  The smallest set of a block leads it, and all sets that meet the same leader are
compared in one place.  In short lists, pairs that share too few rare runs are left out.

There, the overlaps of one set with all others are counted once.  For each set that is
highly similar to it they are not counted again, but derived: only runs that one of the
two lacks change them.

How rare a run is comes from counts of all runs in a fixed number of buckets, 512 kB in
all.  Runs are 64-bit hashes.  Sets that meet in their thousands are cut into blocks, each
pair of which is compared in its own task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.simhash import components
from sluice.session import materialize

RUN = 5
BUCKETS = 2**16
#: Runs of all sets that are compared in one task; larger gatherings are cut into blocks of half as many.
MOST_RUNS = 2_000_000
#: Sets in an index list up to which they are paired off; longer lists go by blocks and leaders.
SHORT = 32

SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
LOWER = np.arange(256, dtype=np.uint64) + 32 * ((np.arange(256) >= 65) & (np.arange(256) <= 90)).astype(np.uint64) + np.uint64(1)
ODD = np.uint64(0x9E3779B97F4A7C15)
OTHER = np.uint64(0xC2B2AE3D27D4EB4F)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads each bit of 64-bit numbers over all others; different numbers stay different."""
    x = (x ^ (x >> np.uint64(32))) * ODD
    x = (x ^ (x >> np.uint64(29))) * OTHER
    return x ^ (x >> np.uint64(32))


def word_hashes(text: bytes) -> np.ndarray:
    """One hash per word; A to Z count as lower case."""
    letters = np.frombuffer(text, np.uint8)
    inside = np.concatenate([[False], ~SPACE[letters], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    powers = mixed(np.arange(1, lengths.max() + 1, dtype=np.uint64)) | np.uint64(1)
    values = LOWER[letters[inside[1:-1]]] * powers[place]
    return mixed(np.add.reduceat(values, np.cumsum(lengths) - lengths) + lengths.astype(np.uint64))


def run_set(text: str | None) -> np.ndarray:
    """The distinct runs of five words, as sorted hashes; fewer words are one run."""
    words = word_hashes((text or "").encode("utf-8", "surrogatepass"))
    if not len(words):
        return words
    width = min(RUN, len(words))
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        runs = mixed(runs * ODD + words[k : len(words) - width + 1 + k])
    return np.unique(runs)


def digest_of(runs: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(runs.tobytes())


def bucket(runs: np.ndarray) -> np.ndarray:
    return (runs % np.uint64(BUCKETS)).astype(np.int64)


def count_runs(texts: DataFrame) -> np.ndarray:
    """How often the runs of each bucket occur in all texts."""
    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += 0 if not text else np.bincount(bucket(run_set(text)), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    found = texts.select("text").mapInPandas(counts, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(BUCKETS, np.int64)
    total[found["bucket"]] = found["n"]
    return total


def with_signatures(docs: DataFrame, share: int) -> DataFrame:
    """doc_id, n_shingles, a digest of the set (null if empty) and its rarest runs, as many as any similar set must meet."""
    common = count_runs(docs)

    @F.pandas_udf("n_shingles long, digest binary, rare array<long>")
    def signatures(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            runs = run_set(text)
            if not len(runs):
                rows.append((0, None, []))
                continue
            order = np.lexsort((runs, common[bucket(runs)]))
            rare = runs[order[: len(runs) - -(-share * len(runs) // 100) + 1]]
            rows.append((len(runs), digest_of(runs), rare.view(np.int64)))
        return pd.DataFrame(rows, columns=["n_shingles", "digest", "rare"])

    return docs.select("doc_id", signatures("text").alias("s")).select("doc_id", "s.*")


def size_block(size: F.Column, share: int) -> F.Column:
    """Sets that are similar enough stand in the same or in neighbouring blocks."""
    return F.floor(F.log(size.cast("double")) / F.log(F.lit(100 / share)) + 1e-9)


def close_pairs(lists: DataFrame, share: int) -> DataFrame:
    """(leader, doc_id, n_shingles) of the pairs in short lists that share enough rare runs.

    Runs that both have are among the rare ones of both, or else behind all rare ones of
    one of them.  So a pair needs a number of common rare runs.  Its runs in long lists
    are not compared here; they all count as common.
    """
    in_long = lists.filter(F.col("n") > SHORT).groupBy("doc_id").agg(F.count("*").alias("long"))
    members = lists.filter(F.col("n") <= SHORT).groupBy("run").agg(F.sort_array(F.collect_list(F.struct("n_shingles", "doc_id"))).alias("m"))
    pairs = members.select(F.posexplode("m").alias("k", "x"), "m").select("x", F.explode(F.expr("slice(m, k + 2, size(m))")).alias("y"))
    pairs = pairs.filter(100 * F.col("x.n_shingles") >= share * F.col("y.n_shingles")).groupBy("x", "y").agg(F.count("*").alias("common"))
    for side in ("x", "y"):
        pairs = pairs.join(in_long.select(F.col("doc_id").alias(f"{side}_id"), F.col("long").alias(f"{side}_long")), F.col(f"{side}.doc_id") == F.col(f"{side}_id"), "left")
    small, large = F.col("x.n_shingles"), F.col("y.n_shingles")
    needed = F.ceil(share * (small + large) / (100 + share)) - F.ceil(share * large / 100) + 1
    most = F.col("common") + F.least(F.coalesce("x_long", F.lit(0)), F.coalesce("y_long", F.lit(0)))
    return pairs.filter(most >= needed).select(F.col("x").alias("leader"), F.explode(F.array("x", "y")).alias("s")).select("leader", "s.doc_id", "s.n_shingles")


def led_by_smallest(lists: DataFrame, share: int) -> DataFrame:
    """(leader, doc_id, n_shingles) of the long lists, block by block."""
    own = size_block(F.col("n_shingles"), share)
    # The largest set that can match from this position on.
    reach = size_block(F.floor((F.col("n_shingles") - F.col("place")) * 100 / share), share)
    blocks = F.explode(F.sequence(own, F.greatest(own, F.least(own + 1, reach)))).alias("block")
    entries = lists.filter(F.col("n") > SHORT).select("run", "doc_id", "n_shingles", blocks)
    leaders = entries.groupBy("run", "block").agg(F.min(F.struct("n_shingles", "doc_id")).alias("leader"), F.count("*").alias("n")).filter("n > 1")
    return entries.join(leaders, ["run", "block"]).select("leader", "doc_id", "n_shingles")


def meetings(marked: DataFrame, share: int) -> DataFrame:
    """(leader, doc_id, n_shingles): every two similar sets meet at one leader at least."""
    entries = marked.select("doc_id", F.posexplode("rare").alias("place", "run"), "n_shingles")
    shared_runs = entries.groupBy("run").agg(F.count("*").alias("n")).filter("n > 1")
    lists = materialize(entries.join(shared_runs, "run"))
    met = materialize(close_pairs(lists, share).union(led_by_smallest(lists, share)).distinct())
    # Copies of one text differ in their leaders.  A leader who has a smaller one passes all its sets on to that.
    smaller = met.groupBy("doc_id").agg(F.min("leader").alias("smaller")).withColumnRenamed("doc_id", "id")
    return met.join(smaller, F.col("leader.doc_id") == F.col("id")).select(F.col("smaller.doc_id").alias("leader"), "doc_id", "n_shingles").distinct()


def similar(sets: list[np.ndarray], share: int) -> Iterator[tuple[int, int]]:
    """Links (positions of sets) that join all sets that are similar enough, over others if need be."""
    sizes = np.array([len(s) for s in sets])
    if len(sets) < 2 or not sizes.any():
        return
    owner = np.repeat(np.arange(len(sets)), sizes)
    runs, number, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    kept = times[number] > 1  # a run of one set overlaps with none
    owner, number = owner[kept], number[kept]
    by_run = np.argsort(number, kind="stable")
    lists = np.split(owner[by_run], np.cumsum(np.bincount(number, minlength=len(runs)))[:-1])
    members = np.split(number, np.cumsum(np.bincount(owner, minlength=len(sets)))[:-1])

    leader = np.arange(len(sets))

    def lead(k: int) -> int:
        while leader[k] != k:
            leader[k] = k = leader[leader[k]]
        return k

    def answers(one: int, overlap: np.ndarray) -> np.ndarray:
        found = np.flatnonzero(100 * overlap >= share * (sizes + sizes[one] - overlap))
        return found[found != one]

    waiting = np.ones(len(sets), bool)
    for first in range(len(sets)):
        if not waiting[first]:
            continue
        overlap = np.zeros(len(sets), np.int64)
        for run in members[first]:
            overlap[lists[run]] += 1
        near = answers(first, overlap)
        found = [(first, near)]
        for one in near[waiting[near]]:
            derived = overlap.copy()
            for run in np.setdiff1d(members[one], members[first], True):
                derived[lists[run]] += 1
            for run in np.setdiff1d(members[first], members[one], True):
                derived[lists[run]] -= 1
            found.append((one, answers(one, derived)))
        for one, near in found:
            waiting[one] = False
            for other in near:
                a, b = lead(one), lead(other)
                if a != b:
                    leader[b] = a
                    yield one, other


def near_links(docs: DataFrame, marked: DataFrame, firsts: DataFrame, share: int) -> DataFrame:
    """Links (a, b) between the digests of sets that keep all similar ones connected; equal sets take part once."""
    met = materialize(meetings(marked, share).join(firsts.select("doc_id").distinct(), "doc_id", "left_semi"))
    sizes = met.groupBy("leader").agg(F.sum("n_shingles").alias("runs"), F.count("*").alias("sets")).filter("sets > 1")
    blocks = F.when(F.col("runs") <= MOST_RUNS, 1).otherwise(F.ceil(F.col("runs") * 2 / MOST_RUNS))
    mine = F.pmod(F.xxhash64("doc_id"), "blocks")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = (
        met.join(sizes, "leader").select("leader", "doc_id", blocks.cast("long").alias("blocks"))
        .select("leader", "doc_id", mine.alias("mine"), other.alias("other"))
        .groupBy("doc_id").agg(F.collect_set(F.struct("leader", F.least("mine", "other").alias("a"), F.greatest("mine", "other").alias("b"))).alias("places"))
    )
    texts = docs.join(placed, "doc_id").select("doc_id", "text", F.explode("places").alias("place"))

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows are sorted by place, so the sets of one place follow each other."""
        place, sets = None, []

        def done() -> pd.DataFrame:
            digests = [digest_of(runs) for runs in sets]
            return pd.DataFrame([(digests[a], digests[b]) for a, b in similar(sets, share)], columns=["a", "b"])

        for batch in batches:
            for row in batch.itertuples():
                if (row.leader, row.a, row.b) != place:
                    yield done()
                    place, sets = (row.leader, row.a, row.b), []
                sets.append(run_set(row.text))
        yield done()

    sorted_places = texts.select("place.*", "text").repartition("leader", "a", "b").sortWithinPartitions("leader", "a", "b")
    return sorted_places.mapInPandas(links, "a binary, b binary").filter("a != b").distinct()


def similar_texts(docs: DataFrame, share: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id that links reach, for every row of ``docs``.

    Two texts are linked if their common five-word runs are ``share`` percent or more of
    all their runs.  A null or empty text has no runs and is linked with nothing.  Rows
    that repeat an id are each taken by their own text; a row without an id names no
    component, and has a null one unless a linked text has an id.  Other columns are
    ignored; an empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    marked = materialize(with_signatures(docs, share))
    named = marked.filter("doc_id is not null and digest is not null").select("doc_id", "n_shingles", "digest", "rare")
    firsts = marked.filter("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    linked = components(near_links(docs, named, firsts, share)).withColumnRenamed("node", "digest")
    groups = firsts.join(linked, "digest", "left").filter("copies > 1 or component is not null").withColumn("component", F.coalesce("component", "digest"))
    names = groups.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = groups.join(names, "component").select("digest", "component_id")
    return marked.select("doc_id", "n_shingles", "digest").join(found, "digest", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
