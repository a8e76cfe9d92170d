"""Repeated passages: keeps the first occurrence in the corpus, removes the rest.

A passage is a whole line that is not blank, or any ``RUN`` words in a row, wherever
they stand in their lines.  Both are compared in lower case, whatever the white space,
by two 64-bit hashes, of which a run's anchor is one.  In scripts without spaces each character counts as a word.

Every run of words has an anchor: the least hash of its shorter runs.  Equal runs have
equal anchors, so only runs whose anchor occurs again are compared one by one, and none
that goes with its lines anyway.

Each task first settles what repeats among the texts it holds.  Only the first place it
has of each hash is compared with those of other tasks, so a line that a third of all
documents share costs one row a task, not one a document.

The first occurrence is the one with the smallest doc_id, then the smallest place.  Rows
equal in doc_id and text count as one and are treated alike.  A null text stays null;
null ids rank last.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.session import materialize

NULLS_LAST = (1 << 63) - 1
#: Words of a run that counts as a passage, and of the shorter runs that anchor it.
RUN, SHORT_RUN = 50, 25
#: Words of a line that goes although no line beside it is repeated.  Greetings, headings and
#: other short lines recur in texts that have nothing else in common.
TELLING_LINE = 10
#: Thai to Tibetan, Burmese, Khmer, and Chinese and Japanese with their punctuation.
UNSPACED = "฀-࿿က-႟ក-៿⺀-ㄯㆠ-꓏豈-﫿＀-ﾟ\U00020000-\U0003ffff"
WORD = re.compile(rf"[^\s{UNSPACED}]+|(?!\s)[{UNSPACED}]")
ODD = np.uint64(0x9E3779B97F4A7C15)
SOME_UNSPACED = re.compile(f"[{UNSPACED}]")
#: Characters of text that a task looks at side by side, and words whose hashes it remembers.
#: Words take many times the memory of their text.
CHARACTERS, REMEMBERED_WORDS = 1_000_000, 100_000
#: Stands for the place of an anchor, which is no line.
ANCHOR = -2
FOUND = "_doc long, _hash long, place int, words int, a long, b long, settled boolean"
RUNS = "_doc long, _hash long, start int, end int, anchor long, runs array<long>"


class WordHashes(dict):
    """The hash of each word, remembered."""

    def __missing__(self, word: str) -> int:
        self[word] = found = xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass"))
        return found


class Texts:
    """The words of several texts, end to end: their hashes, lines and texts."""

    def __init__(self, rows: pd.DataFrame, hashes: WordHashes):
        if len(hashes) > REMEMBERED_WORDS:
            hashes.clear()
        found, in_line, in_text = [], [], []
        for text in rows["text"]:
            spaced, lines, before = text.isascii() or not SOME_UNSPACED.search(text), len(in_line), len(found)
            for line in text.split("\n"):
                words = line.lower().split() if spaced else [w.lower() for w in WORD.findall(line)]
                if words:
                    found += words
                    in_line.append(len(words))
            in_text.append((len(in_line) - lines, len(found) - before))
        self.docs, self.text_hashes = rows["_doc"].to_numpy(np.int64), rows["_hash"].to_numpy(np.int64)
        self.words = np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))
        self.line_words = np.array(in_line, np.int64)
        lines, words = np.array(in_text, np.int64).reshape(-1, 2).T
        numbers = np.arange(len(rows))
        self.text_of_line, self.text_of_word = np.repeat(numbers, lines), np.repeat(numbers, words)
        self.first_line, self.first_word = np.cumsum(lines) - lines, np.cumsum(words) - words

    def least(self) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of all shorter runs, and the anchor of each run; 0 where a run would leave its text."""
        short = over_runs(self.words, SHORT_RUN, mixed)
        within = self.text_of_word[: 1 - RUN] == self.text_of_word[RUN - 1 :]
        return short, np.where(within, over_runs(short, RUN - SHORT_RUN + 1, np.minimum), np.uint64(0))


def side_by_side(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows in parts of about ``CHARACTERS`` characters of text."""
    for batch in batches:
        part = batch["text"].str.len().cumsum() // CHARACTERS
        for _, rows in batch.groupby(part, sort=False):
            yield rows


def over_runs(x: np.ndarray, n: int, both: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """``both`` folded over every ``n`` neighbours, from runs twice as long each time."""
    size = 1
    while size < n:
        step = min(size, n - size)
        x = both(x[:-step], x[step:])
        size += step
    return x


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    out = (a ^ (a >> np.uint64(31))) * ODD + b
    return (out ^ (out >> np.uint64(29))) * ODD


def in_order(a: np.ndarray, b: np.ndarray, doc: np.ndarray, text_hash: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order by hashes, then place in the corpus; and where in it each pair of hashes begins."""
    order = np.lexsort((place, text_hash, doc, b, a))
    return order, begins(a[order], b[order])


def begins(*columns: np.ndarray) -> np.ndarray:
    """For each row, the first of the neighbours that equal it in these columns."""
    n = len(columns[0])
    new = np.ones(n, bool)
    if n:
        new[1:] = np.logical_or.reduce([x[1:] != x[:-1] for x in columns])
    return np.maximum.accumulate(np.where(new, np.arange(n), 0))


def lines_and_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Hashes of the lines and anchors of each text (``FOUND``).

    ``settled`` are lines that an earlier place among these texts has, and anchors that
    another place has.  Those need no comparison, so their ``b`` only spreads them.
    """
    hashes = WordHashes()
    for rows in side_by_side(batches):
        texts = Texts(rows, hashes)
        if not len(texts.words):
            continue
        starts = np.cumsum(texts.line_words) - texts.line_words
        at = (np.arange(len(texts.words)) - np.repeat(starts, texts.line_words)).astype(np.uint64)
        line_a, line_b = (np.add.reduceat(mixed(texts.words + np.uint64(seed), at), starts) for seed in (0, 1))
        found = [(texts.text_of_line, np.arange(len(starts)) - texts.first_line[texts.text_of_line], texts.line_words, line_a, line_b)]
        if len(texts.words) >= RUN:
            short, least = texts.least()
            around = np.zeros(RUN - SHORT_RUN, np.uint64)
            anchors = np.flatnonzero(over_runs(np.concatenate([around, least, around]), RUN - SHORT_RUN + 1, np.maximum) == short)
            found.append((texts.text_of_word[anchors], anchors, np.zeros_like(anchors), short[anchors], np.zeros(len(anchors), np.uint64)))
        for kind, (text, place, words, a, b) in enumerate(found):
            doc, text_hash = texts.docs[text], texts.text_hashes[text]
            order, first = in_order(a, b, doc, text_hash, place)
            text, doc, text_hash, place, words, a, b = (x[order] for x in (text, doc, text_hash, place, words, a, b))
            later = (doc != doc[first]) | (text_hash != text_hash[first]) | (place != place[first])
            settled = later if kind == 0 else np.bincount(first, minlength=len(first))[first] > 1
            b = np.where(later, np.arange(1, len(b) + 1, dtype=np.uint64), b)
            rows = pd.DataFrame({"_doc": doc, "_hash": text_hash, "place": place, "words": words, "a": a.view(np.int64), "b": b.view(np.int64), "settled": settled})
            # An anchor is told once for each text.
            yield rows if kind == 0 else rows[begins(a, doc, text_hash) == np.arange(len(rows))].assign(place=ANCHOR)


def anchored_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The runs whose anchor is among ``_anchors`` and that are not all in ``_lines`` (``RUNS``).

    Neighbours with one anchor make one row, with a hash for each; ``start`` is that of the
    first.  Runs that an earlier place among these texts has need no comparison: neighbours
    are joined to the words that they cover, without hashes.  A run that overlaps its first
    occurrence in the text leaves that one whole.
    """
    hashes = WordHashes()
    for rows in side_by_side(batches):
        texts = Texts(rows, hashes)
        if len(texts.words) < RUN:
            continue
        least = texts.least()[1]
        gone = np.zeros(len(texts.line_words), bool)
        for first, lines in zip(texts.first_line, rows["_lines"], strict=True):
            gone[first + np.asarray(lines, np.int64)] = True
        wanted = np.isin(least.view(np.int64), np.concatenate(list(rows["_anchors"]))) & (least != 0)
        at = np.flatnonzero(wanted & ~over_runs(np.repeat(gone, texts.line_words), RUN, np.logical_and))
        a, b = over_runs(texts.words, RUN, mixed)[at], least[at]
        text = texts.text_of_word[at]
        place = at - texts.first_word[text]
        order, first = in_order(a, b, texts.docs[text], texts.text_hashes[text], place)
        text, place, at, a, b = (x[order] for x in (text, place, at, a, b))
        doc, text_hash = texts.docs[text], texts.text_hashes[text]
        settled = (doc != doc[first]) | (text_hash != text_hash[first]) | (place != place[first])
        here = place[begins(a, b, doc, text_hash)]
        start = np.where(place == here, place, np.maximum(place, here + RUN))
        found = pd.DataFrame({"_doc": doc, "_hash": text_hash, "start": start, "end": place + RUN, "anchor": b.view(np.int64), "at": at, "text": text, "run": a.view(np.int64)})
        new, again = (found[x].sort_values("at") for x in (~settled, settled))
        if len(new):
            cuts = np.flatnonzero((new["at"].diff() != 1) | (new["anchor"].diff() != 0) | (new["text"].diff() != 0))
            yield new.iloc[cuts][["_doc", "_hash", "start", "end", "anchor"]].assign(runs=np.split(new["run"].to_numpy(), cuts[1:]))
        if len(again):
            apart = (again["text"] != again["text"].shift()) | (again["start"] > again["end"].shift())
            joined = again.groupby(apart.cumsum()).agg({"_doc": "first", "_hash": "first", "start": "min", "end": "max", "run": "first"})
            # Any hash does for an anchor here: it only spreads the rows.
            yield joined.rename(columns={"run": "anchor"}).assign(runs=None)


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def cut(text: str, lines: np.ndarray | None, runs: np.ndarray | None) -> tuple[str, list[tuple[int, int]]]:
    """``text`` without the lines and runs of words of these numbers (blank lines have none), and the characters they took.

    Where white space stands on both sides of a cut, one of the two goes as well.
    """
    spans, at, wanted = [], 0, set(() if lines is None else lines)
    k = 0
    for line in text.split("\n") if wanted else ():
        if line and not line.isspace():
            if k in wanted:
                spans.append((at, at + len(line)))
            k += 1
        at += len(line) + 1
    if runs is not None:
        words = [m.span() for m in WORD.finditer(text)]
        spans += [(words[start][0], words[end - 1][1]) for start, end in merged([(r["start"], r["end"]) for r in runs])]
    spans, kept, at = merged(spans), [], 0
    for start, end in spans:
        after = end
        if text[end : end + 1].isspace() and (start == at or text[start - 1].isspace()):
            if start > at and text[end] == "\n" != text[start - 1]:
                start -= 1
            else:
                after += 1
        kept.append(text[at:start])
        at = after
    out = "".join([*kept, text[at:]])
    return (out[:-1] if spans[-1][1] == len(text) and out[-1:].isspace() else out), spans


def repeated_units(keyed: DataFrame, min_words: int) -> DataFrame:
    """_doc, _hash, the lines to take out (numbers among those not blank) and the anchors that occur again."""
    found = keyed.select("_doc", "_hash", "text").filter("text is not null").mapInPandas(lines_and_anchors, FOUND)
    equal, here = Window.partitionBy("a", "b"), F.struct("_doc", "_hash", "place")
    again = F.when(F.col("place") == ANCHOR, F.count("*").over(equal) > 1).otherwise(F.min(here).over(equal) != here)
    text = Window.partitionBy("_doc", "_hash").orderBy("place")
    beside = (F.lag("place").over(text) == F.col("place") - 1) | (F.lead("place").over(text) == F.col("place") + 1)
    # Rows that are equal in doc_id and text have each line twice.
    units = found.withColumn("again", F.col("settled") | again).filter("again").groupBy("_doc", "_hash", "place", "words").agg(F.collect_set("a").alias("a"))
    taken = (F.col("place") != ANCHOR) & ((F.col("words") >= min_words) | F.coalesce(beside, F.lit(False)))
    return materialize(
        units.withColumn("taken", taken).groupBy("_doc", "_hash")
        .agg(F.collect_list(F.when(F.col("taken"), F.col("place"))).alias("_lines"), F.first(F.when(F.col("place") == ANCHOR, F.col("a")), True).alias("_anchors"))
    )


def repeated_runs(keyed: DataFrame, units: DataFrame) -> DataFrame:
    """_doc, _hash and the words (start, end) of the runs that an earlier place has."""
    # All columns go along, so that the texts shuffled here serve the last join as well.
    texts = keyed.join(units.filter("_anchors is not null"), ["_doc", "_hash"])
    dealt = texts.mapInPandas(anchored_runs, RUNS).repartition("anchor")
    runs = dealt.select("_doc", "_hash", "start", "end", "anchor", F.posexplode_outer("runs").alias("k", "run"))
    place = F.col("start") + F.col("k")
    here = F.struct("_doc", "_hash", place.alias("place"))
    again = F.col("run").isNull() | (F.min(here).over(Window.partitionBy("anchor", "run")) != here)
    spans = runs.withColumn("again", again).filter("again").select(
        "_doc", "_hash", F.coalesce(place, "start").alias("start"), F.when(F.col("run").isNull(), F.col("end")).otherwise(place + RUN).alias("end")
    )
    return spans.groupBy("_doc", "_hash").agg(F.collect_set(F.struct("start", "end")).alias("_runs"))


def remove_repeated_lines(docs: DataFrame, min_words: int = 1) -> DataFrame:
    """``docs`` with ``text`` without repeats, and ``removed``: (start, end) of each passage taken out.

    Offsets are characters of the original text, whose length is ``original_chars``.
    Every line is compared, but one under ``min_words`` words is taken out only where a line
    next to it is repeated as well, or as part of a longer passage.
    """
    keyed = docs.withColumn("_doc", F.coalesce("doc_id", F.lit(NULLS_LAST))).withColumn("_hash", F.xxhash64("text"))
    units = repeated_units(keyed, min_words)
    repeats = units.select("_doc", "_hash", F.when(F.size("_lines") > 0, F.col("_lines")).alias("_lines")).join(repeated_runs(keyed, units), ["_doc", "_hash"], "left")

    @F.pandas_udf("struct<text: string, removed: array<struct<start: int, end: int>>>")
    def without(texts: pd.Series, lines: pd.Series, runs: pd.Series) -> pd.DataFrame:
        rows = []
        for text, places, words in zip(texts, lines, runs, strict=True):
            if text is None:
                rows.append((None, None))
                continue
            left, spans = cut(text, places, words)
            rows.append((left, [{"start": a, "end": b} for a, b in spans]))
        return pd.DataFrame(rows, columns=["text", "removed"])

    some = F.col("_lines").isNotNull() | F.col("_runs").isNotNull()
    return (
        keyed.join(repeats, ["_doc", "_hash"], "left")
        .withColumn("_cut", without(F.when(some, F.col("text")), "_lines", "_runs"))
        .withColumn("original_chars", F.length("text"))
        .withColumn("removed", F.coalesce("_cut.removed", F.array().cast("array<struct<start:int,end:int>>")))
        .withColumn("text", F.when(some, F.col("_cut.text")).otherwise(F.col("text")))
        .drop("_doc", "_hash", "_lines", "_runs", "_cut")
    )
