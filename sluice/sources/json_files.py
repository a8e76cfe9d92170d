"""Landed JSON files of the contract feed, read into one flat raw table.

A readable file is UTF-8 text that holds one JSON array of objects; each object becomes
one row.  Every other file is set aside with its name and the reason, and never stops
the job.  The page number of a row is the number in its file's name.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.contracts import RAW_COLUMNS
from sluice.sources.api_pages import field_text, parse_each, parse_objects

#: Keys of the nested revision object and the columns they fill.
REVISION = {"source": "revision_source", "seq": "revision_seq"}
RECORD = T.StructType([T.StructField(c, T.StringType()) for c in (*RAW_COLUMNS, *REVISION.values())])
PARSED_FILE = T.StructType([T.StructField("problem", T.StringType()), T.StructField("records", T.ArrayType(RECORD))])


def _record(found: dict) -> dict:
    revision = found.get("_revision")
    revision = revision if isinstance(revision, dict) else {}
    return {c: field_text(found.get(c)) for c in RAW_COLUMNS} | {c: field_text(revision.get(k)) for k, c in REVISION.items()}


def _parse(content: bytes) -> tuple[str | None, list | None]:
    try:
        text = content.decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8", None
    problem, objects = parse_objects(text)
    return problem, None if problem else [_record(o) for o in objects]


@F.arrow_udf(PARSED_FILE)
def parse_file(contents: pa.Array) -> pa.Array:
    return parse_each(contents, _parse, PARSED_FILE)


def parse_json_files(spark: SparkSession, folder: str) -> DataFrame:
    """file_name, page_id, problem (NULL if readable) and records of every file in the folder."""
    name = F.element_at(F.split("path", "/"), -1)
    parsed = spark.read.format("binaryFile").load(folder).select(name.alias("file_name"), parse_file("content").alias("parsed"))
    page = F.regexp_extract("file_name", r"(\d+)", 1).try_cast("bigint")
    return parsed.select("file_name", page.alias("page_id"), "parsed.problem", "parsed.records")


def rows_of(parsed: DataFrame) -> DataFrame:
    """One row per object of a readable file, with its place in the file."""
    rows = parsed.filter("problem is null").select("page_id", F.posexplode("records").alias("record_index", "r"))
    return rows.select("page_id", "record_index", "r.*")


def unreadable_files(parsed: DataFrame) -> DataFrame:
    return parsed.filter("problem is not null").select("file_name", F.col("problem").alias("reason"))
