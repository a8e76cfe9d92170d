"""Jobs over a folder of tables: each reads whole tables and returns one operator's result.

Tokenizer files are looked up in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import bpe, context_mixing, fertility, jaccard_join, license_scan, line_dedup, packing, pseudonyms, search, simhash, toxicity
from sluice.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold_of(folds: int):
    """The fold of a document, from the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds, F.lit(0))


def pseudonym_key(spark: SparkSession) -> str:
    """The secret of ``spark.sluice.pseudonymKey``; without one, a new secret for this run only."""
    return spark.conf.get("spark.sluice.pseudonymKey", None) or secrets.token_hex(16)


def toxicity_lexicon(docs: DataFrame, labels: DataFrame) -> toxicity.Lexicon:
    """Learned from the labelled documents outside the held-out fold."""
    return toxicity.learn_from_labels(docs, labels.filter(fold_of(3) != 1))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic is each document?  Feeds the decision which ones a corpus leaves out."""
    docs = read_table(spark, folder, "documents")
    scored = toxicity.with_toxicity(docs.select("doc_id", "text"), toxicity_lexicon(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", (fold_of(3) == 1).alias("held_out"), "score", (F.col("score") >= toxicity.REJECTED).cast("int").alias("predicted"))


def link_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are copies of each other up to a few words?"""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def remove_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages that an earlier document has, and where those stood."""
    return line_dedup.remove_repeated_lines(read_table(spark, folder, "documents"), line_dedup.TELLING_LINE)


def pseudonymise(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with personal data replaced by linked pseudonyms of the same format."""
    return pseudonyms.with_pseudonyms(read_table(spark, folder, "documents"), pseudonym_key(spark))


def cut_for_training(docs: DataFrame) -> DataFrame:
    return packing.cut_into_pieces(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("byte_bpe_50k.tiktoken"))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where does each piece of each document stand in the training sequences of 1024 tokens?"""
    return packing.pack(cut_for_training(read_table(spark, folder, "documents")))


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every text's token ids and of the bytes they decode to."""
    return bpe.digests(read_table(spark, folder, "documents").select("doc_id", "text"), tokenizer_file("byte_bpe_50k.tiktoken"))


def measure_fertility(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents read like ordinary text of their language, by how tokenizers take them?"""
    docs = read_table(spark, folder, "documents")
    return fertility.judge(docs, tokenizer_file("piece_bpe_32k.model"), tokenizer_file("byte_bpe_50k.tiktoken"))


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents carry licence phrases or notices, and where?"""
    return license_scan.scan(read_table(spark, folder, "documents"))


def score_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """How likely is each text under a model of the others?  Low scores mark garbled text."""
    return context_mixing.score(read_table(spark, folder, "documents"), fold_of(7) == 2)


def search_similar(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches in the corpus for every hundredth document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return search.top_k(docs.filter("doc_id % 100 = 0"), docs)


def join_similar(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents share four fifths of their five-word runs, directly or over others?"""
    return jaccard_join.similar_texts(read_table(spark, folder, "documents"))
