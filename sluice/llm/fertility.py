"""Text quality from how public tokenizers take it: characters per token, bytes and entropy.

Each word is tokenized on its own, by a piece vocabulary that falls back to bytes and by
a byte-level one.  Ordinary text of a language lies in narrow bands of these measures;
symbol noise, shouting and foreign scripts do not.  The bands come from the corpus: per
language, the median and a margin of its spread, so they hold for any language in it.
Junk pulls a measure to one side, so the spread is taken from the quieter side of the
median: a source of junk widens no band while most texts of its language are ordinary.
Symbols per word have a band as well, as tokenizers take some runs of symbols like words.

Null texts have no words, and texts under ``MIN_WORDS`` words or with too many repeated
windows fail before any band applies.  A null language is a language of its own.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.bpe import REMEMBERED_PIECES, in_chunks, read_ranks
from sluice.session import materialize

MIN_WORDS = 50
#: A measure is out of its band beyond this many times the spread of the language, or this share of its median.
SPREADS, LEAST_MARGIN = 4.0, 0.04
#: Measures of short texts vary more: this share over the root of the number of words is added.
SHORT_MARGIN = 0.3
MEASURES = ("chars_per_token", "byte_bpe_chars_per_token", "token_entropy")
#: Measures with an upper end only, and their least margins.
SHARES = {"byte_share": 0.05, "symbols_per_word": 0.1}
SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes]) -> int:
    """Words in windows of three words that the text has twice or more."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    again = np.array([counts[w] > 1 for w in windows])
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[k : k + len(again)] |= again
    return int(covered.sum())


def base_counts(text: str) -> tuple[list[bytes], tuple[int, ...]]:
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    chars = len(text) - sum(map(text.count, " \t\n\v\f\r"))
    return words, (len(words), chars, len(data) - len(data.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words))


def with_measures(docs: DataFrame, pieces_path: str, ranks_path: str, text: str = "text") -> DataFrame:
    """``docs`` with the counts and the tokenizers' measures of each whole text."""
    fields = [f"{c}: long" for c in COUNTS] + [f"{c}: double" for c in (*MEASURES, "byte_share")]

    @F.pandas_udf(f"struct<{', '.join(fields)}>")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pieces = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        by_bytes = np.array([pieces.is_byte(k) for k in range(pieces.vocab_size())])
        ranks = tiktoken.Encoding("ranks", pat_str=r"(?s:.+)", mergeable_ranks=read_ranks(ranks_path), special_tokens={})
        known: dict[bytes, tuple[bytes, int]] = {}
        for batch in batches:
            rows = []
            for texts in in_chunks(batch.fillna("").tolist()):
                if len(known) > REMEMBERED_PIECES:
                    known.clear()
                counted = [base_counts(t) for t in texts]
                new = list(set().union(*(w for w, _ in counted)).difference(known))
                plain = [w.decode("utf-8", "replace") for w in new]
                for word, p, ids in zip(new, plain, pieces.encode(plain, num_threads=1), strict=True):
                    known[word] = np.array(ids, np.uint16).tobytes(), len(ranks.encode_ordinary(" " + p))
                for words, counts in counted:
                    found = list(map(known.__getitem__, words))
                    ids = np.frombuffer(b"".join([f[0] for f in found]), np.uint16)
                    if not len(ids):
                        rows.append((*counts, 0.0, 0.0, 0.0, 0.0))
                        continue
                    share = np.unique(ids, return_counts=True)[1] / len(ids)
                    # A text of n tokens can have log2(n) bits a token at most.
                    entropy = -(share * np.log2(share)).sum() / max(1.0, np.log2(min(len(ids), 1000)))
                    rows.append((*counts, counts[1] / len(ids), counts[1] / sum(f[1] for f in found), entropy, by_bytes[ids].mean()))
            yield pd.DataFrame(rows, columns=[*COUNTS, *MEASURES, "byte_share"])

    return docs.withColumn("_measures", measure(text)).select(*docs.columns, "_measures.*")


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def judge(docs: DataFrame, pieces_path: str, ranks_path: str) -> DataFrame:
    """The measures of every document (doc_id, lang, text), base_failed and kept."""
    measured = materialize(with_measures(docs.select("doc_id", "lang", "text"), pieces_path, ranks_path).drop("text").withColumn("base_failed", base_failed()))
    measured = measured.withColumn("symbols_per_word", F.col("n_symbols") / F.greatest("n_words", F.lit(1)))
    middles = measured.filter("not base_failed").groupBy("lang").agg(*(F.percentile_approx(m, [0.25, 0.5, 0.75], 1000).alias(f"_{m}") for m in (*MEASURES, *SHARES)))
    judged = measured.join(middles.withColumnRenamed("lang", "_lang"), F.col("lang").eqNullSafe(F.col("_lang")), "left")

    def margin(m: str, least: Column) -> Column:
        q = F.col(f"_{m}")
        return F.greatest(SPREADS * F.least(q[2] - q[1], q[1] - q[0]) / 0.675, least)

    inside = F.lit(True)
    for m, least in SHARES.items():
        inside &= F.col(m) <= F.col(f"_{m}")[1] + margin(m, F.lit(least))
    share = LEAST_MARGIN + SHORT_MARGIN / F.sqrt(F.greatest("n_words", F.lit(1)))
    for m in MEASURES:
        low = F.col(m) < F.col(f"_{m}")[1] - margin(m, share * F.col(f"_{m}")[1])
        high = F.col(m) > F.col(f"_{m}")[1] + margin(m, share * F.col(f"_{m}")[1])
        inside &= ~low & (~high if m != "token_entropy" else F.lit(True))
    return judged.select("doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & F.coalesce(inside, F.lit(True))).alias("kept"), *MEASURES, "byte_share")
