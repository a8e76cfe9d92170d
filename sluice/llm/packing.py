"""Packing documents into training sequences of fixed length, by best fit and local search.

A document longer than a sequence is cut into pieces of full length after a shorter
first one.  Full pieces stand alone.  The others are dealt at random into groups of
bounded size, and each group is packed in one task: every piece goes, longest first,
where it leaves the least room, and then pieces move between underfull sequences, or
trade places one for one or two for one, while that makes full ones fuller and
empties others (the sum of squared fills grows with each step, so this ends).
A group leaves at most about one sequence half empty.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sluice.llm.bpe import REMEMBERED_PIECES, in_chunks, pieces_of, read_ranks
from sluice.session import materialize

#: Pieces packed by one task at a time, on average.
GROUP = 20_000
#: Turns of the local search over the underfull sequences of a group.
TURNS = 8


def cut_into_pieces(docs: DataFrame, tokenizer_json: str, ranks_path: str, size: int = 1024, end_id: int = 2) -> DataFrame:
    """doc_id, piece, start, length and the CRC-32 of the ids of every piece of ``docs``.

    A document is its text's ids and ``end_id``; a null text counts as empty.  Both files
    hold the same vocabulary: the ranks encode ordinary text piece by piece, and the
    tokenizer itself reads the texts that spell out one of its special tokens.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        whole = Tokenizer.from_file(tokenizer_json)
        special = [t.content for t in whole.get_added_tokens_decoder().values()]
        ranks = tiktoken.Encoding("ranks", pat_str=r"(?s:.+)", mergeable_ranks=read_ranks(ranks_path), special_tokens={})
        known: dict[str, bytes] = {}

        def encode(text: str) -> bytes:
            if any(t in text for t in special):
                return np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
            pieces = pieces_of(text)
            for p in set(pieces).difference(known):
                known[p] = np.array(ranks.encode_ordinary(p), "<u4").tobytes()
            return b"".join(map(known.__getitem__, pieces))

        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            texts, rows, at = batch["text"].fillna("").tolist(), [], 0
            for chunk in in_chunks(texts):
                if len(known) > REMEMBERED_PIECES:
                    known.clear()
                for text in chunk:
                    ids = encode(text) + end
                    n, start = len(ids) // 4, 0
                    first = n % size or size
                    for piece, stop in enumerate(range(first, n + 1, size)):
                        rows.append((at, piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
                        start = stop
                    at += 1
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            out["doc_id"] = batch["doc_id"].astype("Int64").to_numpy()[out["doc_id"]]
            yield out

    return docs.select("doc_id", "text").mapInPandas(cut, schema)


def best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Bins of item numbers: each item, longest first, goes where it leaves the least room."""
    bins: list[list[int]] = []
    with_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms = 0  # the bits of the rooms that some bin has
    for item in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        n = lengths[item]
        fitting = rooms >> n
        if fitting:
            room = n + (fitting & -fitting).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
            bins[at].append(item)
        else:
            room, at = size, len(bins)
            bins.append([item])
        with_room[room - n].append(at)
        rooms |= 1 << (room - n)
    return bins


def improve(bins: list[list[int]], lengths: list[int], size: int) -> list[list[int]]:
    """Move and exchange items between underfull bins; bins that lose their last item go."""
    fill = [sum(lengths[k] for k in b) for b in bins]
    for _ in range(TURNS):
        under = sorted((b for b in range(len(bins)) if 0 < fill[b] < size), key=lambda b: -fill[b])
        places: dict[int, set[tuple[int, int]]] = defaultdict(set)
        for b in under:
            for k in bins[b]:
                places[lengths[k]].add((b, k))
        present = sorted(places)
        changed = False

        def shift(b: int, out: list[int], into: list[tuple[int, int]]) -> None:
            """Give bin ``b`` the items of ``into`` for its own ``out``, which go where the first of them was."""
            for c, k in into:
                bins[c].remove(k)
                bins[b].append(k)
                fill[c] -= lengths[k]
                fill[b] += lengths[k]
                places[lengths[k]].remove((c, k))
            for k in out:
                bins[b].remove(k)
                bins[into[0][0]].append(k)
                fill[b] -= lengths[k]
                fill[into[0][0]] += lengths[k]
                places[lengths[k]].discard((b, k))
                places[lengths[k]].add((into[0][0], k))
                if lengths[k] not in present:
                    insort(present, lengths[k])

        def donor(b: int, least: int, most: int, given: int, other: tuple[int, int] | None = None) -> tuple[int, int] | None:
            """The longest item of ``least`` to ``most`` tokens whose bin is not fuller than ``b`` will be."""
            for at in range(bisect_left(present, most + 1) - 1, bisect_left(present, least) - 1, -1):
                gain = present[at] - given
                for c, k in list(places[present[at]])[:8]:
                    if c != b and (c, k) != other and fill[b] + gain > fill[c]:
                        return c, k
            return None

        for b in under:
            for own in (None, *bins[b]):
                room, n = size - fill[b], lengths[own] if own is not None else 0
                if not room:
                    break
                if not fill[b] or own is not None and own not in bins[b]:
                    continue
                found = donor(b, n + 1, n + room, n)
                if found:
                    places[lengths[own]].discard((b, own)) if own is not None else None
                    shift(b, [own] if own is not None else [], [found])
                    changed = True
                elif own is not None and (one := donor(b, 1, (n + room) // 2, 0)):
                    rest = n + room - lengths[one[1]]
                    two = donor(b, max(1, n + 1 - lengths[one[1]]), rest, 0, one)
                    if two and two[0] == one[0]:
                        shift(b, [own], [one, two])
                        changed = True
        if not changed:
            break
    return [b for b in bins if b]


def pack(pieces: DataFrame, size: int = 1024) -> DataFrame:
    """``pieces`` (doc_id, piece, length, ...) with the sequence and the offset of each."""
    pieces = materialize(pieces)
    full = pieces.filter(F.col("length") == size).withColumn("sequence_id", -1 - F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))
    rest = pieces.filter(F.col("length") < size)
    groups = max(1, round(rest.count() / GROUP))
    dealt = rest.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", F.rand(7)), F.lit(groups)))

    def place(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["length"].tolist()
        sequence, offset = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        for number, items in enumerate(improve(best_fit(lengths, size), lengths, size)):
            at = 0
            for k in items:
                sequence[k], offset[k] = (int(key[0]) << 32) + number, at
                at += lengths[k]
        return rows.drop(columns="_group").assign(sequence_id=sequence, offset=offset)

    return dealt.groupBy("_group").applyInPandas(place, full.schema).union(full)
