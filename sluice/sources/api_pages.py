"""Ingest of landed JSON API responses into raw contract rows.

Pages come from ``api_pages`` (page_id, requested_at, request_offset,
http_status, body).  A readable page is an HTTP 200 whose body is a JSON array
of objects; each object becomes one raw row of 19 text columns.  Refetched
pages (same offset and body as a page with a smaller page_id) yield nothing.
"""

from __future__ import annotations

import json
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from sluice.contracts import RAW_COLUMNS

RAW_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_COLUMNS])
PARSED_PAGE = T.StructType(
    [
        T.StructField("problem", T.StringType()),
        T.StructField("records", T.ArrayType(RAW_TEXT_SCHEMA)),
    ]
)
QUARANTINE_SCHEMA = "page_id bigint, reason string"
#: Characters of page bodies that one task parses, on average.  A Python worker serves many tasks
#: and keeps some memory of each when they are larger, so that it grows with the pages.
TASK_CHARACTERS = 4_000_000


def field_text(v) -> str | None:
    """A JSON value as text: strings and the literal text of numbers as they are, nested values NULL."""
    if v is None or isinstance(v, (dict, list)):
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    # An escaped half of a surrogate pair is no character and cannot be stored.
    return v.encode("utf-8", "replace").decode("utf-8")


def _reject(constant: str):
    """NaN and Infinity are no JSON, though Python's parser takes them."""
    raise ValueError(constant)


def parse_objects(body: str) -> tuple[str | None, list[dict] | None]:
    """(problem, objects) of one JSON text; numbers keep their literal text."""
    try:
        arr = json.loads(body, parse_float=str, parse_int=str, parse_constant=_reject)
    except (ValueError, TypeError, RecursionError):
        return "invalid_json", None
    if not isinstance(arr, list) or not all(isinstance(o, dict) for o in arr):
        return "not_array_of_objects", None
    return None, arr


def _parse_body(body: str) -> tuple[str | None, list | None]:
    problem, objects = parse_objects(body)
    return problem, None if problem else [{c: field_text(o.get(c)) for c in RAW_COLUMNS} for o in objects]


def parse_each(texts: pa.Array, parse: Callable, schema: T.StructType) -> pa.Array:
    """What ``parse`` makes of each text, as an Arrow array of ``schema``.

    Records take many times the memory of their text as Python objects, so only those of
    one text exist at a time.
    """
    kind = to_arrow_type(schema)
    parsed = (pa.array([dict(zip(schema.names, parse(text.as_py()), strict=True))], kind) for text in texts)
    return pa.concat_arrays([pa.array([], kind), *parsed])


@F.arrow_udf(PARSED_PAGE)
def parse_page_body(bodies: pa.Array) -> pa.Array:
    """Split page bodies into records (Arrow batches of pages, one json.loads per page).

    Spark's own JSON reader re-prints numbers (123.50 becomes 123.5 and large
    values turn scientific), so the literal text of a numeric field can only be
    kept by a parser that hands the number's text through unchanged.
    """
    return parse_each(bodies, _parse_body, PARSED_PAGE)


def first_fetches(pages: DataFrame) -> DataFrame:
    """Drop refetches: keep a page only if no page with a smaller id has its offset and body."""
    same_page = Window.partitionBy("request_offset", F.sha2("body", 256))
    return pages.withColumn("_first", F.min("page_id").over(same_page)).filter(F.col("page_id") == F.col("_first")).drop("_first")


def parsing_tasks(pages: DataFrame) -> int:
    """How many tasks it takes to parse the pages with a bounded amount of text in each."""
    return 1 + (pages.agg(F.sum(F.length("body"))).first()[0] or 0) // TASK_CHARACTERS


def parse_pages(pages: DataFrame, tasks: int) -> DataFrame:
    """Pages with a parse outcome: ``reason`` is NULL for readable pages.

    A Python worker takes thousands of pages at once, however long they are, so the
    pages are dealt to as many ``tasks`` as keep the text of one task small.
    """
    parsed = pages.repartition(tasks, "page_id").withColumn(
        "_parsed", F.when(F.col("http_status") == 200, parse_page_body(F.col("body")))
    )
    reason = F.when(F.col("http_status") != 200, F.lit("http_status")).otherwise(F.col("_parsed.problem"))
    return parsed.select("page_id", reason.alias("reason"), F.col("_parsed.records").alias("records"))


def records_of(parsed: DataFrame) -> DataFrame:
    """One raw row per object of a readable page, with its 0-based position."""
    return parsed.filter(F.col("reason").isNull()).select(
        "page_id", F.posexplode("records").alias("record_index", "r")
    ).select(F.col("page_id").cast("bigint"), F.col("record_index").cast("int"), *[F.col(f"r.{c}").alias(c) for c in RAW_COLUMNS])


def quarantined(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull()).select(F.col("page_id").cast("bigint"), "reason")


def ingest_api_pages(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records, quarantine) of a set of landed pages.

    Every unreadable page is quarantined, repeats included; refetches only yield no records.
    """
    tasks = parsing_tasks(pages)
    return records_of(parse_pages(first_fetches(pages), tasks)), quarantined(parse_pages(pages, tasks))
