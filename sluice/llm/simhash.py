"""Near-duplicate documents by SimHash fingerprints, BK-trees and connected components.

Fingerprints that differ in at most two bits agree in one of three blocks of bits,
and, in the rest, in one of three smaller blocks.  Each choice of blocks is a shard:
a BK-tree, whose children hang by their Hamming distance to the parent, searches it
and follows only the edges within the radius.  A tree links what it finds into a
star, never into all pairs.  The trees have no bound that would allow a broadcast,
so each is built where the shuffle brings its shard together.

Null and empty texts have fingerprint zero.  Rows with a null id are fingerprinted
and linked, but name no component unless nothing else does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import materialize

A_TO_Z = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
RADIUS = 2


def simhash(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """The 64 majority bits of the XXH64 of every run of ``shingle`` words, as a signed integer."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(A_TO_Z).split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[k:] for k in range(shingle)), strict=False)) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(run, seed) for run in runs], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 100_000):
        bits = np.unpackbits(hashes[at : at + 100_000].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, shingle: int = 3, text: str = "text", name: str = "fingerprint") -> DataFrame:
    @F.pandas_udf("long")
    def fingerprints(batch: pd.Series) -> pd.Series:
        return pd.Series([simhash(x, shingle) for x in batch], dtype="int64")

    return docs.withColumn(name, fingerprints(F.col(text)))


def block_masks() -> list[int]:
    """For each choice of a block and of a smaller block in the rest, the bits that must agree."""
    masks = []
    for block in np.array_split(np.arange(64), RADIUS + 1):
        rest = np.setdiff1d(np.arange(64), block)
        for part in np.array_split(rest, RADIUS + 1):
            mask = sum(1 << int(b) for b in [*block, *part])
            masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return masks


def linked_in_tree(fingerprints: list[int], radius: int = RADIUS) -> Iterator[tuple[int, int]]:
    """Links that join the fingerprints within the radius of each other, found in a BK-tree as it grows."""
    values = [x & 0xFFFFFFFFFFFFFFFF for x in fingerprints]
    children: list[dict[int, int]] = []
    leader = list(range(len(values)))

    def lead(k: int) -> int:
        while leader[k] != k:
            leader[k] = k = leader[leader[k]]
        return k

    for new, value in enumerate(values):
        children.append({})
        open_nodes = [0] if new else []
        while open_nodes:
            node = open_nodes.pop()
            apart = (values[node] ^ value).bit_count()
            if apart <= radius and lead(node) != lead(new):
                leader[lead(new)] = lead(node)
                yield fingerprints[node], fingerprints[new]
            edges = children[node]
            open_nodes += [edges[d] for d in range(apart - radius, apart + radius + 1) if d in edges]
        node = 0
        while new:
            apart = (values[node] ^ value).bit_count()
            if apart not in children[node]:
                children[node][apart] = new
                break
            node = children[node][apart]


def near_links(fingerprints: DataFrame) -> DataFrame:
    """Links (a, b) between distinct fingerprints that keep every near pair connected."""
    masks = F.array(*(F.struct(F.lit(k).alias("k"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for k, m in enumerate(block_masks())))
    shards = (
        fingerprints.select("fingerprint", F.explode(masks).alias("shard"))
        .groupBy("shard")
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter(F.size("members") > 1)
    )

    @F.pandas_udf("array<struct<a: long, b: long>>")
    def links(batch: pd.Series) -> pd.Series:
        return pd.Series([[{"a": a, "b": b} for a, b in linked_in_tree(sorted(x.tolist()))] for x in batch], dtype=object)

    return shards.select(F.inline(links("members"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links; a component is called by its smallest node.

    Each turn hangs a node's neighbours under the smallest of them, first the larger
    and then the smaller ones, until only stars are left.  Every turn is checkpointed.
    """
    def smallest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("a").agg(F.min("b").alias("m"))

    edges, before = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()), None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = smallest(both).select("a", F.least("a", "m").alias("m"))
        larger = both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = smallest(larger)
        smaller = larger.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.*")
        edges = materialize(smaller.filter("a > b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        before = now


def near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id, fingerprint and component_id, the smallest doc_id that links of two or fewer bits reach."""
    marked = materialize(with_fingerprints(docs.select("doc_id", "text"), shingle).drop("text"))
    found = components(near_links(marked.select("fingerprint").distinct()))
    per_fingerprint = (
        marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
        .join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
        .withColumn("component", F.coalesce("component", "fingerprint"))
    )
    names = per_fingerprint.groupBy("component").agg(F.min("first").alias("component_id"))
    named = per_fingerprint.join(names, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """The rows of ``docs`` whose id names its component: one document of each group.

    Rows that repeat an id are kept or dropped together, and rows without an id are kept.
    """
    dropped = near_duplicates(docs, shingle).filter("doc_id != component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti")
