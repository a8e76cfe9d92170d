"""Inputs of the contract jobs, read from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.operators.cleaning import clean_contracts
from sluice.sources.tables import read_table


def raw_contracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landed contract feed (``contract_records``)."""
    return read_table(spark, source_dir, "contract_records")


def clean_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean contracts computed from the landed feed."""
    return clean_contracts(raw_contracts(spark, source_dir))


def prediction_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "prediction_log")
