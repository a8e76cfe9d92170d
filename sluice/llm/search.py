"""Exact top-k search by BM25 over a sharded inverted index with block-max pruning.

Each shard holds the postings of a bounded amount of text, in runs of one term in
one block of documents, with the highest impact of each run.  Terms that many documents
of a shard have make up most of the postings, so their part of the scores comes from one
matrix product for several queries.  That part and the maxima of the other terms give
every block an upper bound.  The most promising blocks are scored first; their k-th
score then rules out all blocks whose bound stays below it.  Terms weigh by how many
documents of the whole corpus hold them, so scores of different shards compare, and the
best k of all shards are the exact answer.  Shards are searched in a few rounds, each several
times as many as before, and return only what reaches the k-th score of the earlier rounds:
so a query's answers hardly grow in number with the shards.

Queries come in blocks of a bounded number of terms, each broadcast to all shards.
Null and empty texts match nothing.  Equal scores rank by document id.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.simhash import A_TO_Z
from sluice.session import materialize

#: Most documents and, on average, characters of a shard.
SHARD_DOCS, SHARD_CHARACTERS = 4_000, 16_000_000
BLOCK_DOCS = 64
#: A term is frequent if one in so many documents of a shard has it.
FREQUENT = 16
#: Queries that a shard answers together.
TOGETHER = 64
#: Each round of a search takes so many times the shards of all rounds before it.
ROUND_GROWTH = 8
#: Terms of the queries that are broadcast together.
QUERY_TERMS = 1_000_000
K1, B = 1.2, 0.75
SLICE = 65_536


def term_hashes(text: str | None) -> tuple[np.ndarray, np.ndarray, int]:
    """XXH64 of each distinct word, how often it occurs, and the number of words."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(A_TO_Z).split()
    counts = Counter(words)
    return np.array([xxhash.xxh64_intdigest(w) for w in counts], np.uint64), np.fromiter(counts.values(), np.int32, len(counts)), len(words)


def build_index(docs: DataFrame) -> DataFrame:
    """One row per shard: sorted terms, and per posting the place of the document and the count."""
    docs = docs.filter("doc_id is not null").select("doc_id", "text")
    size = docs.agg(F.count(F.lit(1)).alias("docs"), F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("characters")).first()
    shards = 1 + int(max(size["docs"] / SHARD_DOCS, size["characters"] / SHARD_CHARACTERS))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        found = [term_hashes(t) for t in rows["text"]]
        terms = np.concatenate([f[0] for f in found])
        places = np.repeat(np.arange(len(found), dtype=np.int32), [len(f[0]) for f in found])
        order = np.argsort(terms, kind="stable")
        columns = {
            "terms": terms[order], "places": places[order], "counts": np.concatenate([f[1] for f in found])[order],
            "lengths": np.array([f[2] for f in found], np.int32), "ids": rows["doc_id"].to_numpy(np.int64),
        }
        sizes = {"n_docs": len(rows), "n_words": int(columns["lengths"].sum()), "shard": int(rows["shard"].iloc[0])}
        return pd.DataFrame({k: [v.tobytes()] for k, v in columns.items()} | sizes)

    # A partition for each shard: no task holds two, and searches take them from there without another shuffle.
    dealt = docs.withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int")).repartitionById(shards, F.col("shard"))
    return materialize(dealt.groupBy("shard").applyInPandas(build, "terms binary, places binary, counts binary, lengths binary, ids binary, n_docs long, n_words long, shard int"))


class Shard:
    def __init__(self, row, mean_length: float):
        terms, self.places = np.frombuffer(row.terms, np.uint64), np.frombuffer(row.places, np.int32)
        counts, lengths = np.frombuffer(row.counts, np.int32), np.frombuffer(row.lengths, np.int32)
        self.ids = np.frombuffer(row.ids, np.int64)
        self.impacts = counts * (K1 + 1) / (counts + K1 * (1 - B + B * lengths[self.places] / mean_length))
        self.terms, first = np.unique(terms, return_index=True)
        blocks = self.places // BLOCK_DOCS
        new = np.ones(len(terms), bool)
        new[1:] = (terms[1:] != terms[:-1]) | (blocks[1:] != blocks[:-1])
        self.run_starts = np.flatnonzero(new)
        self.run_lengths = np.diff(np.r_[self.run_starts, len(terms)])
        self.run_blocks = blocks[self.run_starts]
        self.run_maxima = np.maximum.reduceat(self.impacts, self.run_starts) if len(terms) else np.zeros(0)
        self.term_runs = np.r_[np.searchsorted(self.run_starts, first), len(self.run_starts)]
        frequencies = np.diff(np.r_[first, len(terms)])
        frequent = np.flatnonzero(frequencies * FREQUENT >= len(self.ids))
        self.row_of = np.full(len(self.terms), -1)
        self.row_of[frequent] = np.arange(len(frequent))
        postings = spread(first[frequent], frequencies[frequent])
        self.frequent_impacts = np.zeros((len(frequent), len(self.ids)))
        self.frequent_impacts[np.repeat(np.arange(len(frequent)), frequencies[frequent]), self.places[postings]] = self.impacts[postings]

    def find(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the terms stand in this shard, and which of them it has."""
        at = np.minimum(np.searchsorted(self.terms, terms), max(len(self.terms) - 1, 0))
        return at, self.terms[at] == terms if len(self.terms) else np.zeros(len(terms), bool)

    def search(self, queries: list[tuple[np.ndarray, np.ndarray, float]], k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, terms of this shard with their weights and the least score wanted, the k best documents and their scores."""
        rows, chosen = [self.row_of[at] for at, _, _ in queries], np.zeros((len(queries), len(self.frequent_impacts)))
        for query, row, (_, weights, _) in zip(chosen, rows, queries, strict=True):
            query[row[row >= 0]] = weights[row >= 0]
        for scores, row, (at, weights, wanted) in zip(chosen @ self.frequent_impacts, rows, queries, strict=True):
            yield self.best(at[row < 0], weights[row < 0], scores, k, wanted)

    def best(self, at: np.ndarray, weights: np.ndarray, scores: np.ndarray, k: int, wanted: float) -> tuple[np.ndarray, np.ndarray]:
        """The k best documents with at least the score ``wanted``, and their scores, from those of the frequent terms and the other terms with their weights."""
        first, many = self.term_runs[at], self.term_runs[at + 1] - self.term_runs[at]
        runs, weight = spread(first, many), np.repeat(weights, many)
        blocks = self.run_blocks[runs]
        bounds = np.maximum.reduceat(scores, np.arange(0, len(scores), BLOCK_DOCS))
        bounds += np.bincount(blocks, weight * self.run_maxima[runs], len(bounds))

        def score(chosen: np.ndarray) -> None:
            some = np.flatnonzero(chosen[blocks])
            lengths = self.run_lengths[runs[some]]
            postings = spread(self.run_starts[runs[some]], lengths)
            scores[:] += np.bincount(self.places[postings], np.repeat(weight[some], lengths) * self.impacts[postings], len(scores))

        promising = np.zeros(len(bounds), bool)
        promising[np.argsort(-bounds)[: max(1, 2 * k // BLOCK_DOCS + 1)]] = True
        score(promising)
        least = max(wanted, np.partition(scores, -k)[-k] if len(scores) >= k else 0.0)
        score(~promising & (bounds >= least - 1e-6) & (bounds > 0))
        top = np.flatnonzero(scores >= (np.partition(scores, -k)[-k] if len(scores) >= k else 0) - 1e-6)
        ids, scores = self.ids[top], np.round(scores[top], 6)
        order = np.lexsort((ids, -scores))[:k]
        order = order[(scores[order] > 0) & (scores[order] >= wanted)]
        return ids[order], scores[order]


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length."""
    return np.repeat(starts - np.r_[0, np.cumsum(lengths)[:-1]], lengths) + np.arange(lengths.sum())


def query_blocks(queries: DataFrame) -> Iterator[list[tuple[int, np.ndarray]]]:
    """(id, terms) of the queries, read one partition at a time and cut by the number of terms."""
    @F.pandas_udf("binary")
    def terms(batch: pd.Series) -> pd.Series:
        return pd.Series([np.unique(term_hashes(t)[0]).tobytes() for t in batch], dtype=object)

    block, held = [], 0
    for row in queries.select("doc_id", terms("text").alias("terms")).toLocalIterator():
        block.append((row["doc_id"], np.frombuffer(row["terms"], np.uint64)))
        held += len(block[-1][1])
        if held >= QUERY_TERMS:
            yield block
            block, held = [], 0
    if block:
        yield block


def rounds(shards: int) -> Iterator[tuple[int, int]]:
    """The first and last shard of each round: few at first, then ``ROUND_GROWTH`` times as many."""
    ends = [shards]
    while ends[0] >= ROUND_GROWTH**2:
        ends.insert(0, -(-ends[0] // ROUND_GROWTH))
    yield from zip([0, *ends], [end - 1 for end in ends])


def kth_scores(found: DataFrame, k: int) -> dict[int, float]:
    """The k-th best score of each query that has k answers."""
    least = found.groupBy("query_id").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("least"))
    return {row["query_id"]: row["least"] for row in least.filter(F.col("n") >= k).collect()}


def top_k(queries: DataFrame, docs: DataFrame, k: int = 10) -> DataFrame:
    """query_id, rank, doc_id and score of the k best documents for each query text (doc_id, text)."""
    index = build_index(docs)
    size = index.agg(F.sum("n_docs").alias("docs"), F.sum("n_words").alias("words"), F.max("shard").alias("last")).first()
    n, mean_length = size["docs"] or 0, max(1.0, (size["words"] or 0) / max(1, size["docs"] or 0))
    context, schema = docs.sparkSession.sparkContext, "query_id long, doc_id long, score double"
    found = docs.sparkSession.createDataFrame([], schema)
    for block in query_blocks(queries):
        terms = np.unique(np.concatenate([t for _, t in block]))
        shared_terms = context.broadcast(terms)

        def count(batches: Iterator[pd.DataFrame], shared=shared_terms) -> Iterator[pd.DataFrame]:
            total = np.zeros(len(shared.value), np.int64)
            for row in (r for b in batches for r in b.itertuples()):
                held, frequencies = np.unique(np.frombuffer(row.terms, np.uint64), return_counts=True)
                at = np.minimum(np.searchsorted(held, shared.value), max(len(held) - 1, 0))
                total += np.where(held[at] == shared.value, frequencies[at], 0) if len(held) else 0
            yield pd.DataFrame([(s, total[s : s + SLICE].tobytes()) for s in range(0, len(total), SLICE)], columns=["slice", "counts"])

        def add(rows: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame({"slice": rows["slice"][:1], "counts": [sum(np.frombuffer(c, np.int64) for c in rows["counts"]).tobytes()]})

        sums = index.select("terms").mapInPandas(count, "slice long, counts binary").groupBy("slice").applyInPandas(add, "slice long, counts binary")
        frequencies = np.zeros(len(terms), np.int64)
        for row in sums.toLocalIterator():
            part = np.frombuffer(row["counts"], np.int64)
            frequencies[row["slice"] : row["slice"] + len(part)] = part
        weights = np.log(1 + (n - frequencies + 0.5) / (frequencies + 0.5))
        shared = context.broadcast((terms, weights, [(q, np.searchsorted(terms, t).astype(np.int32)) for q, t in block]))
        best, wanted = docs.sparkSession.createDataFrame([], schema), {}
        for first, last in rounds(1 + (size["last"] or 0)):

            def search(batches: Iterator[pd.DataFrame], shared=shared, wanted=wanted) -> Iterator[pd.DataFrame]:
                for row in (r for b in batches for r in b.itertuples()):
                    all_terms, weights, block = shared.value
                    shard = Shard(row, mean_length)
                    at, has = shard.find(all_terms)
                    for start in range(0, len(block), TOGETHER):
                        some = [(query, places[has[places]]) for query, places in block[start : start + TOGETHER]]
                        asked = [(at[places], weights[places], wanted.get(query, 0.0)) for query, places in some]
                        ids, scores = zip(*shard.search(asked, k), strict=True)
                        queries = np.repeat([query for query, _ in some], [len(x) for x in ids])
                        yield pd.DataFrame({"query_id": queries, "doc_id": np.concatenate(ids), "score": np.concatenate(scores)})

            more = index.filter(F.col("shard").between(first, last)).mapInPandas(search, schema)
            best = materialize(ranked(best.union(more), k).drop("rank"))
            # A block has a bounded number of terms, so its queries are few.
            wanted = kth_scores(best, k) if last < (size["last"] or 0) else {}
        found = found.union(best)
    return ranked(found, k).select("query_id", "rank", "doc_id", "score")


def ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
