"""Text drift: how well a classifier tells baseline text from a batch's text.

For every text column and batch at once, a multinomial naive Bayes classifier
(baseline = class 0, batch = class 1) is trained on half of the contracts and
scored on the other half; the drift score is the hold-out ROC AUC.  Contracts are
split by contract_number, so copies of a contract never cross halves.

Texts repeat a lot, so each distinct text of a column is kept once, with its number
of contracts per side and half.  Words are counted from those, and each distinct text
is scored once for all batches.  A text without any word carries no evidence and scores 0.
Identical text on both sides gives every document the same score (AUC 0.5).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.contracts import KEY, ROLES
from sluice.operators.cumulative import running_sums
from sluice.session import materialize

TOKEN = r"[^\p{L}\p{N}]+"


def _texts(baseline: DataFrame, current: DataFrame, columns: Sequence[str], sides: int) -> DataFrame:
    """Distinct texts per column, with arrays of contracts per side (0 is the baseline) for either half."""
    cells = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("text")) for c in columns]))
    docs = baseline.select(KEY, F.lit(0).alias("side"), cells).unionByName(current.select(KEY, "side", cells))
    half = F.pmod(F.xxhash64(F.lit("text-drift"), F.col(KEY)), F.lit(2))

    def contracts(of_half: int) -> Column:
        return F.array(*[F.count_if((half == of_half) & (F.col("side") == k)) for k in range(sides)])

    return docs.filter("text is not null").groupBy("column_name", "text").agg(contracts(0).alias("training"), contracts(1).alias("held_out"))


def _words(texts: DataFrame, *kept: str) -> DataFrame:
    """One row per word of each text, with how often the text has it."""
    words = F.filter(F.split(F.lower("text"), TOKEN), lambda w: w != "")
    return texts.select("column_name", *kept, F.explode(words).alias("word"))


def text_drift(
    baseline: DataFrame, current: DataFrame, columns: Sequence[str] = ROLES.text, threshold: float = 0.55, group: Sequence[str] = ("batch_id",)
) -> DataFrame:
    """Per (``group``, text column): values on either side, and hold-out AUC of baseline-versus-group naive Bayes.

    ``group`` names the columns of ``current`` whose values make one side each; they are few.
    """
    group = list(group)
    found = current.select(*group).distinct()
    names = sorted((tuple(r) for r in found.collect()), key=str)
    numbered = baseline.sparkSession.createDataFrame(
        [(*name, k) for k, name in enumerate(names, 1)], T.StructType([*found.schema, T.StructField("side", T.IntegerType())])
    )
    if not names:
        return numbered.selectExpr(
            *group, "'' AS column_name", "0L AS n_baseline", "0L AS n_current", "CAST(NULL AS double) AS score", "false AS drifted"
        )
    sides = range(len(names) + 1)
    texts = materialize(_texts(baseline, current.join(F.broadcast(numbered), group), columns, len(sides)))

    counts = _words(texts, "training").groupBy("column_name", "word").agg(*[F.sum(F.col("training")[k]).alias(f"c_{k}") for k in sides])
    counts = materialize(counts.filter(" + ".join(f"c_{k}" for k in sides) + " > 0"))
    totals = counts.groupBy("column_name").agg(*[F.sum(f"c_{k}").alias(f"t_{k}") for k in sides], F.count(F.lit(1)).alias("v"))
    # What each word says for a side and against the baseline.  One row of totals per column.
    weights = counts.join(F.broadcast(totals), "column_name").select(
        "column_name", "word",
        *[(F.log((F.col(f"c_{k}") + 1) / (F.col(f"t_{k}") + F.col("v"))) - F.log((F.col("c_0") + 1) / (F.col("t_0") + F.col("v")))).alias(f"w_{k}") for k in sides[1:]],
    )
    judged = texts.filter(F.exists("held_out", lambda n: n > 0))
    evidence = (
        _words(judged, "text").groupBy("column_name", "text", "word").agg(F.count(F.lit(1)).alias("times"))
        .join(weights, ["column_name", "word"])
        .groupBy("column_name", "text").agg(*[F.sum(F.col("times") * F.col(f"w_{k}")).alias(f"s_{k}") for k in sides[1:]])
    )

    def per_side(cells) -> Column:
        return F.inline(F.array(*[F.struct(F.lit(k).alias("side"), *cells(k)) for k in sides[1:]]))

    # Rounded so that equal evidence ranks as a tie, not as float noise.
    scores = (
        judged.join(evidence, ["column_name", "text"], "left")
        .select("column_name", per_side(lambda k: [
            F.round(F.coalesce(f"s_{k}", F.lit(0.0)), 9).alias("score"), F.col("held_out")[0].alias("neg"), F.col("held_out")[k].alias("pos"),
        ]))
        .groupBy("column_name", "side", "score").agg(F.sum("neg").alias("neg"), F.sum("pos").alias("pos"))
    )
    ranked = running_sums(scores, ["column_name", "side"], "score", ["neg"])
    wins = F.sum(F.col("pos") * (F.col("cum_neg") - F.col("neg") / 2))
    aucs = ranked.groupBy("column_name", "side").agg(F.try_divide(wins, F.sum("pos").cast("double") * F.sum("neg")).alias("auc"))

    sizes = texts.groupBy("column_name").agg(
        *[F.sum(F.col("training")[k] + F.col("held_out")[k]).alias(f"n_{k}") for k in sides],
        *[F.sum(F.col("training")[k]).alias(f"learned_{k}") for k in sides],
    )
    sizes = sizes.select("column_name", per_side(lambda k: [
        F.col("n_0").alias("n_baseline"), F.col(f"n_{k}").alias("n_current"), F.least("learned_0", f"learned_{k}").alias("learned"),
    ]))
    grid = numbered.select("*", F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name"))
    score = F.when((F.col("n_baseline") >= 2) & (F.col("n_current") >= 2) & (F.col("learned") > 0), F.col("auc"))
    return (
        grid.join(sizes, ["column_name", "side"], "left").join(aucs, ["column_name", "side"], "left")
        .select(
            *group, "column_name", *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in ("n_baseline", "n_current")],
            score.alias("score"), F.coalesce(score > threshold, F.lit(False)).alias("drifted"),
        )
    )
