"""Byte-level BPE encoding and decoding from a file of ranked byte strings.

A text is split by the vocabulary's pattern, and each piece is merged on its own.
Over the bytes of a piece stands a segment tree whose leaves hold the rank of the
pair that starts there; its root is the leftmost pair of lowest rank.  A merge
rewrites three leaves (the merged pair, its left neighbour, the pair swallowed)
and their ancestors.  Pieces of similar length are merged side by side, one NumPy
row each, and every worker keeps the pieces it has met, as words repeat.
"""

from __future__ import annotations

import base64
import hashlib
import re
import sys
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Unicode's White_Space characters.
WHITE_SPACE = r"\t-\r \x85\xa0  -     　"
#: A worker forgets the pieces it has met beyond this many.
REMEMBERED_PIECES = 400_000
#: Cells of the segment trees that are merged side by side.
TREE_CELLS = 1 << 20
NO_PAIR = np.int64(1 << 62)


@lru_cache
def characters(category: str) -> np.ndarray:
    """The characters of a Unicode category by the tables of tiktoken, which are newer than Python's."""
    single = tiktoken.Encoding(category, pat_str=rf"\p{{{category}}}", mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    return np.frombuffer(bytes(single.encode_ordinary(every)).decode().encode("utf-32-le"), "<u4")


def _ranges(category: str, last: int) -> str:
    """The characters of a Unicode category up to ``last``, as the inside of a character class."""
    codes = characters(category)
    codes = codes[codes <= last].astype(np.int64)
    cuts = np.flatnonzero(np.diff(codes) > 1)
    firsts, lasts = np.r_[0, cuts + 1], np.r_[cuts, len(codes) - 1]
    return "".join(f"\\U{codes[a]:08x}-\\U{codes[b]:08x}" for a, b in zip(firsts, lasts, strict=True))


@lru_cache(maxsize=3)
def split_pattern(last: int = sys.maxunicode) -> re.Pattern:
    """Letters, digits or other signs with one leading space, English endings, and white space.

    The alternatives that start alike keep the vocabulary's order; words come first, as most pieces are words.
    ``last`` is the highest character that the texts have: smaller classes match faster.
    """
    letter, number, space = _ranges("L", last), _ranges("N", last), WHITE_SPACE
    return re.compile(
        f" ?[{letter}]+|'(?:s|t|re|ve|m|ll|d)| ?[{number}]+| ?[^{space}{letter}{number}]+"
        f"|[{space}]+(?![^{space}])|[{space}]+"
    )


def pieces_of(text: str) -> list[str]:
    """The pieces of a text that are merged on their own."""
    beyond = len(text.encode("utf-16-le", "surrogatepass")) > 2 * len(text)
    return split_pattern(sys.maxunicode if beyond else 0xFFFF).findall(text)


def read_ranks(path: str) -> dict[bytes, int]:
    """Rank of each byte string, from lines of a base64 string and a rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BytePairEncoder:
    """Encodes pieces by the ranks of a vocabulary, and decodes ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {
            (ranks[token[:cut]] << 32) | ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        self.pair_keys = np.array([*sorted(pairs), NO_PAIR], np.int64)
        self.pair_ranks = np.array([pairs.get(int(k), 0) for k in self.pair_keys], np.int64)

    def decode(self, ids) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def encode(self, pieces: list[bytes]) -> list[list[int]]:
        """The ids of each piece; a piece that is a token itself is not merged."""
        found: list[list[int]] = [[self.ranks[p]] if p in self.ranks else [] for p in pieces]
        widths: dict[int, list[int]] = {}
        for k, piece in enumerate(pieces):
            if piece and not found[k]:
                widths.setdefault(max(4, 1 << (len(piece) - 1).bit_length()), []).append(k)
        for width, rows in widths.items():
            step = max(1, TREE_CELLS // width)
            for at in range(0, len(rows), step):
                some = rows[at : at + step]
                for k, ids in zip(some, self._merge([pieces[k] for k in some], width), strict=True):
                    found[k] = ids
        return found

    def _keys(self, left: np.ndarray, right: np.ndarray, position: np.ndarray, width: int) -> np.ndarray:
        """Leaves: rank first and position second, so that the least is the leftmost of the lowest rank."""
        pair = np.where((left < 0) | (right < 0), NO_PAIR - 1, (left << 32) | right)
        at = np.searchsorted(self.pair_keys, pair)
        return np.where(self.pair_keys[at] == pair, self.pair_ranks[at] * width + position, NO_PAIR)

    def _merge(self, pieces: list[bytes], width: int) -> Iterator[list[int]]:
        n, lengths = len(pieces), np.array([len(p) for p in pieces])
        column = np.arange(width)
        live = column < lengths[:, None]
        # One more column than positions: the end, which no pair reaches.
        ids = np.full((n, width + 1), -1, np.int64)
        ids[:, :width][live] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.minimum(column + 1, lengths[:, None])
        before = np.tile(np.arange(-1, width), (n, 1))
        tree = np.empty((n, 2 * width), np.int64)
        tree[:, width:] = self._keys(ids[:, :width], ids[:, 1:], column, width)
        for level in range(width.bit_length() - 2, -1, -1):
            a, b = 1 << level, 2 << level
            tree[:, a:b] = np.minimum(tree[:, b : 2 * b : 2], tree[:, b + 1 : 2 * b : 2])

        rows = np.flatnonzero(tree[:, 1] < NO_PAIR)
        while len(rows):
            rank, left = np.divmod(tree[rows, 1], width)
            right = after[rows, left]
            end = np.where(right < width, after[rows, np.minimum(right, width - 1)], width)
            ids[rows, left], live[rows, right] = rank, False
            after[rows, left], before[rows, end] = end, left
            prior = before[rows, left]
            outer = np.where(prior < 0, left, prior)
            ids_end = np.where(end < lengths[rows], ids[rows, end], -1)
            own = self._keys(rank, ids_end, left, width)
            tree[rows, width + right] = NO_PAIR
            tree[rows, width + outer] = self._keys(np.where(prior < 0, -1, ids[rows, outer]), rank, outer, width)
            tree[rows, width + left] = own
            for node in (width + right, width + outer, width + left):
                while node[0] > 1:
                    node = node >> 1
                    tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
            rows = rows[tree[rows, 1] < NO_PAIR]
        flat, ends = ids[:, :width][live].tolist(), np.cumsum(live.sum(1)).tolist()
        return (flat[a:b] for a, b in zip([0, *ends], ends, strict=False))


class PieceCache:
    """What ``describe(ids)`` makes of each piece of a text, kept for pieces met before."""

    def __init__(self, encoder: BytePairEncoder, describe: Callable[[list[int]], object]):
        self.encoder, self.describe, self.known = encoder, describe, {}

    def learn(self, split: list[list[str]]) -> None:
        """Encode the pieces of some texts that are not known yet, all at once."""
        if len(self.known) > REMEMBERED_PIECES:
            self.known.clear()
        new = list(set().union(*split).difference(self.known))
        encoded = self.encoder.encode([p.encode("utf-8", "surrogatepass") for p in new])
        self.known.update(zip(new, map(self.describe, encoded), strict=True))


def in_chunks(texts: list[str], chars: int = 4_000_000) -> Iterator[list[str]]:
    """Runs of whole texts of about ``chars`` characters, so that memory does not follow the batch."""
    chunk, held = [], 0
    for text in texts:
        chunk.append(text)
        held += len(text)
        if held >= chars:
            yield chunk
            chunk, held = [], 0
    if chunk:
        yield chunk


@lru_cache(maxsize=2)
def encoder_of(path: str) -> BytePairEncoder:
    """The vocabulary at ``path``, read once in each worker."""
    return BytePairEncoder(read_ranks(path))


def encode_texts(docs: DataFrame, ranks_path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each whole text; a null text has none, like an empty one."""

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        cache = PieceCache(encoder_of(ranks_path), lambda x: np.array(x, np.int32).tobytes())
        for batch in batches:
            out = []
            for texts in in_chunks(batch.fillna("").tolist()):
                split = [pieces_of(t) for t in texts]
                cache.learn(split)
                out += [np.frombuffer(b"".join(map(cache.known.__getitem__, pieces)), np.int32) for pieces in split]
            yield pd.Series(out, dtype=object)

    return docs.withColumn(ids, encode(F.col(text)))


def decode_ids(docs: DataFrame, ranks_path: str, ids: str = "token_ids", data: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that the ids of each row stand for; null ids give no bytes."""

    @F.pandas_udf(T.BinaryType())
    def decode(batch: pd.Series) -> pd.Series:
        encoder = encoder_of(ranks_path)
        return pd.Series([b"" if x is None else encoder.decode(x.tolist()) for x in batch], dtype=object)

    return docs.withColumn(data, decode(F.col(ids)))


def digests(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """``docs`` with n_tokens, and SHA-256 of the ids in decimal and of the bytes they decode to, instead of ``text``."""

    @F.pandas_udf("struct<n_tokens: long, ids_sha256: string, decoded_sha256: string>")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = encoder_of(ranks_path)
        cache = PieceCache(encoder, lambda ids: ("".join(f" {k}" for k in ids), encoder.decode(ids)))
        for batch in batches:
            rows = []
            for texts in in_chunks(batch.fillna("").tolist()):
                split = [pieces_of(t) for t in texts]
                cache.learn(split)
                for pieces in split:
                    known = list(map(cache.known.__getitem__, pieces))
                    ids, data = "".join([k[0] for k in known]), b"".join([k[1] for k in known])
                    rows.append((ids.count(" "), hashlib.sha256(ids[1:].encode()).hexdigest(), hashlib.sha256(data).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.withColumn("_digest", digest(F.col(text))).select(*(c for c in docs.columns if c != text), "_digest.*")
