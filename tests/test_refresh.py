"""Contracts from JSON files and API pages, merged into the clean table."""

from pyspark.sql import functions as F

from sluice.contracts import CLEAN_COLUMNS
from sluice.operators.merging import contract_changes, merge_contracts
from sluice.plans import etl
from sluice.plans.inputs import clean_from_source
from sluice.sources.tables import read_published, read_table


def test_json_files_give_rows_or_a_reason(spark, tmp_path):
    # Made-up file contents, some of them broken on purpose.
    files = {
        "page-7.json": b'[{"contract_no": "a", "agreed_amt": 12.50, "_revision": {"source": "x", "seq": 3}}, {"contract_no": null, "other": 1}]',
        "8.json": b"[]",
        "9.json": b'[{"agreed_amt": NaN}]',
        "10.json": b'[{"contract_no": "a"}',
        "11.json": b'{"contract_no": "a"}',
        "12.json": b"\xff\xfe",
        "13.json": b'[{"contract_no": "\\ud800"}]',
    }
    (tmp_path / "landed").mkdir()
    for name, content in files.items():
        (tmp_path / "landed" / name).write_bytes(content)
    rows = etl.ingest_json_files(spark, str(tmp_path / "landed"), str(tmp_path / "tables")).orderBy("page_id", "record_index").collect()
    assert [(r.page_id, r.record_index, r.contract_no, r.agreed_amt, r.revision_source, r.revision_seq) for r in rows] == [
        (7, 0, "a", "12.50", "x", "3"), (7, 1, None, None, None, None), (13, 0, "?", None, None, None),
    ]
    found = {tuple(r) for r in read_table(spark, str(tmp_path / "tables"), "json_file_quarantine").collect()}
    assert found == {("9.json", "invalid_json"), ("10.json", "invalid_json"), ("11.json", "not_array_of_objects"), ("12.json", "not_utf8")}


def test_changes_name_the_columns_that_differ(spark, sf0001):
    clean = clean_from_source(spark, sf0001).orderBy("contract_number").limit(4).cache()
    numbers = [r[0] for r in clean.select("contract_number").orderBy("contract_number").collect()]
    number = F.col("contract_number")
    fetched = (
        clean.filter(number != numbers[3])
        .withColumn("department", F.when(number == numbers[1], F.upper("department")).otherwise(F.col("department")))
        .withColumn("is_non_profit", F.when(number == numbers[1], 1 - F.col("is_non_profit")).otherwise(F.col("is_non_profit")))
        .withColumn("contract_number", F.when(number == numbers[2], "new one").otherwise(number))
    )
    found = {r[0]: (r[1], r[2]) for r in contract_changes(clean, fetched).collect()}
    assert found == {numbers[0]: ("same", []), numbers[1]: ("changed", ["department", "is_non_profit"]), "new one": ("new", [])}
    merged = merge_contracts(clean, fetched)
    assert merged.columns == list(CLEAN_COLUMNS) and merged.count() == 5


def test_merging_the_same_pages_again_changes_nothing(spark, sf0001, tmp_path):
    clean, pages = clean_from_source(spark, sf0001), read_table(spark, sf0001, "api_pages")
    published = str(tmp_path / "published")
    first = etl.refresh_from_api(clean, pages, str(tmp_path / "a"), published).groupBy("change").count().collect()
    assert {r["change"] for r in first} - {"same"}
    merged = read_published(spark, published, "clean_contracts")
    again = etl.refresh_from_api(merged, pages, str(tmp_path / "b"), published)
    assert {r["change"] for r in again.select("change").distinct().collect()} == {"same"}
    newest = read_published(spark, published, "clean_contracts")
    assert newest.exceptAll(merged).isEmpty() and merged.exceptAll(newest).isEmpty()
