"""Turn repair, shared beginnings and exact Jaccard links against brute-force versions, on made-up rows with odd cases."""

import heapq
import random
import re
from collections import defaultdict

import pytest

from sluice.llm import jaccard_join, prefix_tree, turn_repair

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TURNS = "conv_id long, turn long, role string, text string, words string"


def cheapest_by_search(symbols):
    """Least (cost, edits) over all ways through the pattern, cheapest first."""
    then = {0: 2, 1: 2, 2: 3, 3: 2}
    keep = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
    ways, seen = [(0, "", 0, 0)], set()
    while True:
        cost, edits, at, state = heapq.heappop(ways)
        if at == len(symbols) and state in (0, 3):
            return cost, edits
        if (at, state) in seen:
            continue
        seen.add((at, state))
        heapq.heappush(ways, (cost + 2, edits + "I", at, then[state]))
        if at < len(symbols):
            heapq.heappush(ways, (cost + 3, edits + "D", at + 1, state))
            if symbols[at] != turn_repair.GONE:
                role, cut = turn_repair.SYMBOLS[symbols[at]]
                heapq.heappush(ways, (cost + 2 + cut, edits + "R", at + 1, then[state]))
                if (state, role) in keep:
                    heapq.heappush(ways, (cost + cut, edits + "K", at + 1, keep[state, role]))


def test_block_tables_find_the_cheapest_and_least_edits():
    rng = random.Random(1)
    for length in [*range(10), *(rng.randint(0, 14) for _ in range(2000))]:
        symbols = [rng.randrange(turn_repair.GONE + 1) for _ in range(length)]
        assert turn_repair.cheapest_edits(symbols) == cheapest_by_search(symbols)


def test_repaired_turns_follow_the_pattern(spark):
    # Made-up chat turns with every fault, missing values and a very long conversation.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 3, "assistant", "Hello."), (1, 3, "assistant", "Hello."),
        (2, None, None, None), (2, None, "user", "cut off"), (3, 5, "tool", "data."), (None, 1, "user", "x."),
        *((4, k, ("user", "assistant")[k % 2], f"turn {k}.") for k in range(5001)),
    ]
    found = {r["conv_id"]: r for r in turn_repair.repair(spark.createDataFrame([(*r, "clash") for r in rows], TURNS)).collect()}
    assert len(found) == 5
    faults = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    assert [found[1][c] for c in faults] == [1, 0, 1, 0, 1, 3, "KKKD"]
    assert [found[2][c] for c in faults] == [0, 1, 0, 1, 1, 6, "DD"]
    assert [found[3][c] for c in faults] == [0, 0, 0, 0, 0, 3, "D"]
    assert found[3]["repaired"] == [] and found[4]["audit"] == "K" * 5001 + "I"
    for r in found.values():
        assert re.fullmatch("(s?(ua)+)?", "".join(t["role"][0] for t in r["repaired"]))
    assert turn_repair.repair(spark.createDataFrame([], TURNS)).count() == 0


def tree_by_search(sequences):
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in sequences.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved, found = {}, {}, []
    for path in sorted(members, key=len, reverse=True):
        who = members[path]
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        saved[path] = sum(saved[c] for c in children[path]) + (len(who) - 1) * len(WORD.findall(path[-1][1] if path else ""))
        ended = sorted(c for c in who if len(sequences[c]) == len(path))
        found.append((min(who), len(path), min(members[path[:-1]]) if path else None, len(who), len(children[path]), leaves[path], saved[path], ended))
    return sorted(found, key=str)


@pytest.mark.parametrize("batch", ["7", "10000"])
def test_nodes_of_the_tree_across_slices(spark, batch):
    # Made-up turns: few texts, so that beginnings are shared, and a third of all conversations alike.
    rng = random.Random(int(batch))
    sequences = {c: tuple((rng.choice(("user", "")), rng.choice(("a b", "", "c"))) for _ in range(rng.choice((0, 1, 2, 3, 9)))) for c in range(150)}
    sequences |= {c: (("user", "a b"), ("assistant", "c d e")) for c in range(150, 220)} | {999: (("user", "a b"),) * 2000}
    rows = [(c, k or None, role or None, text or None, "clash") for c, turns in sequences.items() for k, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "without an id", None))
    ids = spark.createDataFrame([(c,) for c in sequences], "conv_id long")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = prefix_tree.prefix_tree(spark.createDataFrame(rows, TURNS).repartition(5), ids).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert sorted(map(tuple, found), key=str) == tree_by_search(sequences)
    assert prefix_tree.prefix_tree(spark.createDataFrame([], TURNS)).count() == 0


def runs_of(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def components_by_search(texts, share=80):
    sets, component = {d: runs_of(t) for d, t in texts.items()}, {d: d for d in texts}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= share * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    return {(d, len(sets[d]), component[d]) for d in texts}


@pytest.mark.parametrize("most_runs", [2_000, 2_000_000])
def test_similar_texts_equal_all_pairs(spark, monkeypatch, most_runs):
    # Made-up texts: families of edited copies around the limit, short ones, exact copies and one very long text.
    rng = random.Random(4)
    words = ["river", "Mill", "été", "Éa", "x" * 300, "中文", "42", "don't", *(f"w{k}" for k in range(400))]
    texts = [None, "", " \n\t", "one", "ONE", "a b c d", "A b  c\nd", "a b c d e", "\x1c a b"]
    for _ in range(12):
        base = rng.choices(words, k=rng.choice((6, 30, 90, 200)))
        for _ in range(rng.choice((1, 3, 12))):
            texts.append(" ".join(rng.choice(words) if rng.random() < 0.01 else w for w in base))
    texts += [texts[-1]] * 20 + [" ".join(rng.choices(words, k=60_000))]
    monkeypatch.setattr(jaccard_join, "MOST_RUNS", most_runs)
    named = dict(enumerate(texts))
    docs = spark.createDataFrame([(d, t, 1) for d, t in named.items()], "doc_id long, text string, digest int").repartition(3)
    assert set(map(tuple, jaccard_join.similar_texts(docs).collect())) == components_by_search(named)


def test_similar_texts_take_odd_rows(spark):
    rows = [(1, "a b c d e f"), (1, "g h i"), (None, "G h i"), (None, "none like this"), (2, "a B c d e f"), (2, "a B c d e f")]
    found = jaccard_join.similar_texts(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(1, 2, 1), (1, 1, 1), (None, 1, 1), (None, 1, None), (2, 2, 1), (2, 2, 1)], key=str)
    assert jaccard_join.similar_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0
