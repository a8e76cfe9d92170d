"""Memory of parsing pages that hold many records."""

import weakref

import pyarrow as pa
from pyspark.sql import functions as F

from sluice.contracts import RAW_COLUMNS
from sluice.sources import api_pages


class Record(dict):
    """A record whose end can be seen."""


def test_only_the_records_of_one_page_are_held_as_objects():
    made = []

    def parse(text):
        assert not any(r() for r in made[:-5])
        records = [Record(dict.fromkeys(RAW_COLUMNS, text)) for _ in range(5)]
        made.extend(map(weakref.ref, records))
        return None, records

    parsed = api_pages.parse_each(pa.array(["a", "b", "c", "d"]), parse, api_pages.PARSED_PAGE)
    assert [[r["contract_no"] for r in page["records"]] for page in parsed.to_pylist()] == [[t] * 5 for t in "abcd"]
    assert len(api_pages.parse_each(pa.array([], pa.string()), parse, api_pages.PARSED_PAGE)) == 0


def test_long_pages_are_parsed_in_tasks_of_bounded_text(spark, monkeypatch):
    monkeypatch.setattr(api_pages, "TASK_CHARACTERS", 20_000)
    pages = spark.range(200).select(
        F.col("id").alias("page_id"), F.col("id").alias("request_offset"), F.lit(200).alias("http_status"),
        F.format_string('[{"contract_no": "%d", "contract_title": "%s"}]', "id", F.repeat(F.lit("x"), 1000)).alias("body"),
    ).coalesce(1)
    records, unreadable = api_pages.ingest_api_pages(pages)
    per_task = records.groupBy(F.spark_partition_id()).agg(F.sum(F.length("contract_title")).alias("characters"))
    assert per_task.agg(F.max("characters")).first()[0] < 60_000
    assert records.select("contract_no").distinct().count() == 200 and unreadable.count() == 0


def test_a_task_parses_few_megabytes_of_text(spark):
    pages = spark.range(40).select(F.repeat(F.lit("x"), 1_000_000).alias("body"))
    assert 40_000_000 / api_pages.parsing_tasks(pages) < 5_000_000
