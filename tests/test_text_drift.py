import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sluice.operators import text_drift
from sluice.plans import monitor


def frame(spark, rows, with_batch):
    schema = ("batch_id int, " if with_batch else "") + "contract_number string, scope_of_work string"
    return spark.createDataFrame(rows, schema)


def test_identical_text_scores_one_half(spark):
    texts = [f"supply of item {i % 7} for site {i % 3}" for i in range(200)]
    base = frame(spark, [(str(i), t) for i, t in enumerate(texts)], False)
    cur = frame(spark, [(0, str(i), t) for i, t in enumerate(texts)], True)
    r = text_drift.text_drift(base, cur, ["scope_of_work"]).first()
    assert r.score == pytest.approx(0.5) and r.drifted is False


def test_different_wording_is_detected(spark):
    base = frame(spark, [(str(i), f"on site supply of goods lot {i % 5}") for i in range(200)], False)
    cur = frame(spark, [(0, str(1000 + i), f"remote support of software lot {i % 5}") for i in range(200)], True)
    r = text_drift.text_drift(base, cur, ["scope_of_work"]).first()
    assert r.score > 0.9 and r.drifted is True


def test_too_few_values_give_null(spark):
    base = frame(spark, [("1", "a b")], False)
    cur = frame(spark, [(0, "2", "c d"), (0, "3", "c e")], True)
    r = text_drift.text_drift(base, cur, ["scope_of_work"]).first()
    assert r.score is None and r.drifted is False


def brute_force_auc(base, cur):
    """Naive Bayes over (half, text) pairs: learns from half 0, ranks half 1."""
    def words(text):
        return [w for w in re.split(r"[\W_]+", text.lower()) if w]

    learned = [Counter(w for half, t in side if half == 0 for w in words(t)) for side in (base, cur)]
    vocabulary = set(learned[0]) | set(learned[1])

    def score(text):
        odds = [math.log((c[w] + 1) / (sum(c.values()) + len(vocabulary))) * sign for w in words(text) if w in vocabulary for c, sign in zip(learned, (-1, 1))]
        return round(sum(odds), 9)

    neg, pos = ([score(t) for half, t in side if half == 1] for side in (base, cur))
    return sum((p > n) + (p == n) / 2 for p in pos for n in neg) / (len(pos) * len(neg))


def test_score_equals_brute_force_also_for_texts_without_words(spark):
    # Made-up descriptions; some hold no word at all.
    parts = ["road repair", "road salt supply", "--", "", "office supply", "snow removal, road", "IT support", "???"]
    base = [(str(i), parts[i * i % 7 % len(parts)]) for i in range(60)]
    cur = [(0, str(100 + i), parts[(i * 3 + 2) % len(parts)]) for i in range(50)]
    base_df, cur_df = frame(spark, base, False), frame(spark, cur, True)
    half = F.pmod(F.xxhash64(F.lit("text-drift"), F.col("contract_number")), F.lit(2))
    sides = [[tuple(r) for r in df.select(half, "scope_of_work").collect()] for df in (base_df, cur_df)]
    r = text_drift.text_drift(base_df, cur_df, ["scope_of_work"]).first()
    assert (r.n_baseline, r.n_current) == (60, 50)
    assert r.score == pytest.approx(brute_force_auc(*sides), abs=1e-9)


def test_each_model_has_its_own_score(spark, odd):
    rows = monitor.run_drift_text_by_model(spark, odd)
    assert rows.columns == ["batch_id", "model_name", "column_name", "n_baseline", "n_scored", "score", "drifted"]
    found = rows.collect()
    assert len({r[:3] for r in found}) == len(found) and all(r.n_scored >= 0 for r in found)


def test_text_drift_on_tables(spark, sf001):
    rows = monitor.run_drift_text(spark, sf001).collect()
    assert {r.column_name for r in rows} == {
        "contract_title", "contract_type", "supplier_name", "supplier_name_prime_contractor",
        "department", "purchasing_authority", "scope_of_work",
    }
    assert all(r.score is None or 0 <= r.score <= 1 for r in rows)
