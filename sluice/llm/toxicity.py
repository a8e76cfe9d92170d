"""Toxicity by a weighted lexicon, matched with Aho-Corasick after undoing disguises.

Texts are lower-cased, look-alike letters and digits are folded to the letters they
stand for, and everything between words becomes one space.  The lexicon holds whole
words and word beginnings, weighted by how much more often toxic documents have them.
A match inside an exception phrase does not count.  A score follows from the sum of
the weights and from that sum against the text's length.

A null or empty text matches nothing and gets the lowest score.  Without labels of
both kinds there is no lexicon, and every score is that of a text without a match.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import materialize

#: Cyrillic and Greek letters and digits or signs that pass for Latin letters.
LOOK_ALIKES = str.maketrans("авекмнорстухіјѕԁαβεικνορτυχ013457@$", "abekmhopctyxijsdabeikvoptuxoieasta" + "s")
BETWEEN_WORDS = re.compile(r"[\W_]+")
#: Harmless phrases that hold a word which is toxic elsewhere.
EXCEPTIONS = ("trash can", "clown fish", "idiot proof", "lost trail")
STEM_LENGTHS = (4, 5, 6)
#: Steps in which a share of all rows can be picked.
PICKS = 1 << 40
#: Documents that score as much are rejected.
REJECTED = 0.7


def fold(text: str | None) -> str:
    """Words between single spaces, in lower case and without disguises."""
    return f" {BETWEEN_WORDS.sub(' ', (text or '').lower().translate(LOOK_ALIKES)).strip()} "


@dataclass(frozen=True)
class Lexicon:
    """Weights of entries (" word " or " stem") and the coefficients of the score."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    coefficients: tuple[float, float, float] = (-4.0, 1.0, 1.0)

    def automaton(self):
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(entry, (len(entry), weight))
        for phrase in self.exceptions:
            found.add_word(f" {phrase} ", (len(phrase) + 2, None))
        found.make_automaton()
        return found


def features(folded: str, automaton) -> tuple[float, float]:
    """The weight of the longest entry at each word, summed; and that sum against the length."""
    longest: dict[int, tuple[int, float]] = {}
    excepted: list[tuple[int, int]] = []
    for end, (length, weight) in automaton.iter(folded):
        start = end - length + 1
        if weight is None:
            excepted.append((start, end))
        elif length > longest.get(start, (0, 0))[0]:
            longest[start] = (length, weight)
    total = sum(w for at, (_, w) in longest.items() if not any(a <= at < b for a, b in excepted))
    return math.log1p(total), total / math.sqrt(20 + folded.count(" "))


def score_of(x: np.ndarray, coefficients) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ np.array(coefficients[1:]) + coefficients[0], -30, 30)))


def picked(rows: DataFrame, most: int) -> DataFrame:
    """About ``most`` rows, give or take a few in a hundred, picked by their hash; all, if they are no more."""
    share = min(1.0, most / max(1, rows.count()))
    return rows.filter(F.pmod(F.xxhash64(*rows.columns), F.lit(PICKS)) < round(share * PICKS))


def learn_from_labels(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000) -> Lexicon:
    """Learn from the texts of at most ``max_rows`` labels (doc_id, toxic), which are picked before any text is read.

    A document with several labels counts with each of them.
    """
    known = picked(labels.filter("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic"), max_rows)
    # At most max_rows ids and labels are sent to the texts, so no text is shuffled.
    return learn(docs.select("doc_id", "text").join(F.broadcast(materialize(known)), "doc_id"))


def learn_lexicon(labelled: DataFrame, max_rows: int = 10_000) -> Lexicon:
    """Learn from at most ``max_rows`` of the (text, toxic) rows."""
    return learn(picked(labelled.filter("toxic in (0, 1)"), max_rows))


def learn(labelled: DataFrame) -> Lexicon:
    """Entries and weights from counts over the rows (text, toxic), then the score's coefficients."""
    sample = materialize(labelled.filter(F.col("text").isNotNull()).select("text", "toxic"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                words = set(fold(text).split())
                counts[toxic].update({f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in STEM_LENGTHS if len(w) >= n})
                counts[toxic][""] += 1
        yield pd.DataFrame([(t, counts[1][t], counts[0][t]) for t in counts[0] | counts[1]], columns=["entry", "toxic", "clean"])

    counted = sample.mapInPandas(count, "entry string, toxic long, clean long").groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    size = counted.filter("entry = ''").first()
    if not size or not size["toxic"] or not size["clean"]:
        return Lexicon({})
    odds = F.log((F.col("toxic") + 0.5) / (size["toxic"] + 1)) - F.log((F.col("clean") + 0.5) / (size["clean"] + 1))
    entries = (
        counted.withColumn("weight", odds)
        .filter((F.col("entry") != "") & (F.col("toxic") >= 3) & (F.col("weight") > 3))
        .collect()
    )
    lexicon = Lexicon({r["entry"]: r["weight"] for r in entries})
    seen = score_features(sample, lexicon).select("x", "toxic").toPandas()
    x, y = np.c_[np.ones(len(seen)), np.stack(seen["x"])], seen["toxic"].to_numpy()
    w = np.zeros(3)
    for _ in range(25):  # Newton's steps of a logistic regression with a weak prior
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.1 * np.eye(3), x.T @ (y - p) - 0.1 * w)
    return Lexicon(lexicon.weights, lexicon.exceptions, tuple(map(float, w)))


def score_features(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    @F.pandas_udf("array<double>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = lexicon.automaton()
        for batch in batches:
            yield pd.Series([features(fold(x), automaton) for x in batch], dtype=object)

    return docs.withColumn("x", find("text"))


def with_toxicity(docs: DataFrame, lexicon: Lexicon, name: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1 for each whole text."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = lexicon.automaton()
        for batch in batches:
            found = np.array([features(fold(x), automaton) for x in batch]).reshape(-1, 2)
            yield pd.Series(score_of(found, lexicon.coefficients))

    return docs.withColumn(name, score("text"))
