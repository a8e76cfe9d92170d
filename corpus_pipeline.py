"""From raw documents to packed training sequences, in five stages.

Toxic documents go, one document of each group of near copies stays, passages that an
earlier document has are taken out (documents left without text go), personal data becomes pseudonyms, and what is left
is packed.  Each stage is written as Parquet and read again, so a lost executor costs
one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import jobs, line_dedup, packing, pseudonyms, simhash, toxicity
from sluice.session import run_folder
from sluice.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    lexicon = jobs.toxicity_lexicon(docs, read_table(spark, folder, "labels"))
    return toxicity.with_toxicity(docs, lexicon, "_toxicity").filter(f"_toxicity < {toxicity.REJECTED}").select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return simhash.keep_one_of_each(docs).select(*COLUMNS)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    kept = line_dedup.remove_repeated_lines(docs, line_dedup.TELLING_LINE).withColumn("n_chars", F.length("text"))
    return kept.filter("text <> '' OR original_chars = 0 OR text IS NULL").select(*COLUMNS)


def replace_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return pseudonyms.with_pseudonyms(docs, jobs.pseudonym_key(spark)).withColumn("n_chars", F.length("text")).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packing.pack(jobs.cut_for_training(docs))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("private_data", replace_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder; returns the packed pieces."""
    docs, results = read_table(spark, folder, "documents"), run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{results}/{name}")
        docs = spark.read.parquet(f"{results}/{name}")
    return docs
