"""Licence notices found by diagonal voting, from DataFrame functions alone.

Every pair of neighbouring words of every text is hashed and joined with the places it
has in the templates.  A text that holds a passage of a template matches it at one
offset after another, so matches are counted per diagonal (text place less template
place).  Diagonals next to each other, which a word more or less sets apart, are merged,
and a span counts if it has enough of the template's pairs and the word that names the
licence, as notices of different licences share most other words.  Phrases are templates that
must match in full and on a single diagonal; their places are counted exactly.

Null texts count as empty: no words, no labels, score 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Phrases whose every occurrence counts.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Opening words of common licence texts and their usual notices.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this work is licensed under the gnu general public license version": "gpl",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
}
#: A notice that has one of these words needs it in its span.
NAMES = ("mit", "apache", "gnu", "nc", "mozilla")
NOT_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Share of a notice's pairs that a span needs.
NEEDED = 0.7
#: Diagonals this close belong to the same span.
NEAR = 2


#: Stands after the last pair of every text, so that each text has a match and its length is known.
END = -1


def templates(spark: SparkSession) -> DataFrame:
    """template, label, exact, pairs, place, gram and naming for each pair and naming word of each template, and for the end."""
    rows = [(t, label, exact) for exact, some in ((True, PHRASES), (False, NOTICES)) for t, label in some.items()]
    table = spark.createDataFrame(rows, "template string, label string, exact boolean")
    words = F.split("template", " ")
    grams = F.transform(F.sequence(F.lit(0), F.size(words) - 2), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1)))
    end = spark.createDataFrame([("", "", False, 0, 0, END, False)], "template string, label string, exact boolean, pairs int, place int, gram long, naming boolean")
    of = ("template", "label", "exact", (F.size(words) - 1).alias("pairs"))
    pairs = table.select(*of, F.posexplode(grams).alias("place", "gram"), F.lit(False).alias("naming"))
    names = table.filter("not exact").select(*of, F.posexplode(words).alias("place", "word")).filter(F.col("word").isin(*NAMES))
    return pairs.union(names.withColumn("word", F.xxhash64("word")).withColumn("naming", F.lit(True))).union(end)


def scan(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_base, first_word, last_word, base_labels, labels and score of each row.

    The score is 1 where a phrase stands, else the share of the best notice's pairs that was found.
    """
    # Only A-Z are lower-cased: the Kelvin sign, which would become a k, is put out of the way first.
    text = F.lower(F.replace(F.coalesce("text", F.lit("")), F.lit("\u212a"), F.lit("\u0138")))
    words = docs.select("doc_id", F.filter(F.split(text, NOT_WORDS), lambda w: w != "").alias("words"))
    after = F.slice("words", 2, F.greatest(F.size("words"), F.lit(1)))
    # The last pair is the last word and nothing; it is cut off for the mark of the end, which stands at the number of words less one.
    grams = F.zip_with("words", after, lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b)).otherwise(F.lit(END)))
    grams = F.when(F.size("words") > 0, grams).otherwise(F.array(F.lit(END - 1).cast("long")))
    names = F.transform("words", lambda w, i: F.when(w.isin(*NAMES), F.struct(i.alias("at"), F.xxhash64(w).alias("gram"))))
    marks = F.concat(F.transform(grams, lambda g, i: F.struct(i.alias("at"), g.alias("gram"))), F.filter(names, lambda x: x.isNotNull()))
    known = templates(docs.sparkSession)
    known = known.union(known.filter(F.col("gram") == END).withColumn("gram", F.lit(END - 1).cast("long")).withColumn("place", F.lit(1)))
    votes = (
        words.select(F.monotonically_increasing_id().alias("row"), "doc_id", marks.alias("marks"))
        .select("row", "doc_id", F.inline("marks"))
        .join(F.broadcast(known), "gram")
        .groupBy("row", "doc_id", "template", "label", "exact", "pairs", (F.col("at") - F.col("place")).alias("diagonal"))
        .agg(F.count_if(~F.col("naming")).alias("votes"), F.max("naming").alias("named"))
    )
    near = Window.partitionBy("row", "template").orderBy("diagonal").rangeBetween(0, NEAR)
    share = F.least(F.sum("votes").over(near) / F.col("pairs"), F.lit(1.0))
    base, ends = F.col("exact") & (F.col("votes") == F.col("pairs")), F.col("template") == ""
    notice = ~F.col("exact") & ~ends
    named = F.max("named").over(near) | ~F.arrays_overlap(F.split("template", " "), F.array(*map(F.lit, NAMES)))
    found = votes.withColumn("named", named).withColumn("share", F.when(notice, share).when(base, 1.0).otherwise(0.0))
    labelled = F.when(base | notice & (F.col("share") >= NEEDED) & F.col("named"), F.col("label"))
    return (
        found.groupBy("row", "doc_id")
        .agg(
            F.max(F.when(ends, F.col("diagonal") + 1)).cast("long").alias("n_words"),
            F.count_if(base).alias("n_base"),
            F.min(F.when(base, F.col("diagonal"))).cast("long").alias("first_word"),
            F.max(F.when(base, F.col("diagonal"))).cast("long").alias("last_word"),
            F.array_join(F.array_sort(F.collect_set(F.when(base, F.col("label")))), ",").alias("base_labels"),
            F.array_join(F.array_sort(F.collect_set(labelled)), ",").alias("labels"),
            F.max("share").alias("score"),
        )
        .drop("row")
    )
