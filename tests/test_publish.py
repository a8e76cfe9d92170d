"""Contract tables by name: rows, replacement, left-over windows, reopening, and joins that do not shuffle them."""

from pyspark.sql import functions as F

from sluice.contracts import CLEAN_COLUMNS
from sluice.plans import inputs, monitoring_sets, publish
from sluice.plans.monitoring_sets import sets_from_source
from sluice.sources import catalog


def test_tables_are_named_replaced_and_reopened(spark, odd, tmp_path):
    root = str(tmp_path)
    raw = inputs.raw_contracts(spark, odd)
    catalog.save_named(spark.range(3), root, "production_table_77")
    first = {r["table_name"]: r["n_rows"] for r in publish.publish_tables(raw, root).collect()}
    again = {r["table_name"]: r["n_rows"] for r in publish.publish_tables(raw, root).collect()}
    assert first == again and first["supplier_raw_table"] == raw.count()
    assert not spark.catalog.tableExists("production_table_77")
    sets = sets_from_source(spark, odd)
    numbered = {f"production_table_{r['batch_id']}" for r in sets.windows.collect()}
    assert {n for n in first if n[-1].isdigit()} == numbered
    assert first["production_table"] == sum(first[n] for n in numbered) == sets.assigned.count()
    for name in first:
        spark.sql(f"DROP TABLE {name}")  # as in a session whose catalog starts empty
    assert set(catalog.open_named(spark, root)) == set(first)
    for name, n in first.items():
        assert spark.sql(f"SELECT * FROM {name}").count() == n
        assert name == "supplier_raw_table" or spark.table(name).columns == list(CLEAN_COLUMNS)
    assert spark.table("supplier_transformed_table").exceptAll(sets.clean.select(*CLEAN_COLUMNS)).count() == 0


def test_windows_are_cut_from_the_named_table_without_another_copy(spark, odd, tmp_path, monkeypatch):
    def copy(*_):
        raise AssertionError("the clean contracts are stored twice")

    for name in ("materialize", "store"):
        kept = getattr(monitoring_sets, name)
        monkeypatch.setattr(monitoring_sets, name, lambda df, *to, kept=kept: copy() if df.columns == list(CLEAN_COLUMNS) else kept(df, *to))
    assert publish.publish_tables(inputs.raw_contracts(spark, odd), str(tmp_path)).count() > 4


def test_joins_on_the_key_do_not_shuffle_the_table(spark, tmp_path):
    rows = spark.range(1000).select(F.col("id").cast("string").alias("k"), "id")
    catalog.save_named(rows, str(tmp_path), "bucketed_rows", "k")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        joined = rows.withColumnRenamed("id", "other").join(spark.table("bucketed_rows"), "k")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1
        assert joined.count() == 1000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.sql("DROP TABLE bucketed_rows")
