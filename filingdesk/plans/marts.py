"""Publishing the marts: tables of one run, and views of fixed names over the newest run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filingdesk.operators.marts import filer_dimension, filing_facts
from filingdesk.session import fresh_name
from filingdesk.sources.tables import checked_name

FACTS, FILERS = "filing_facts", "filers"


def _publish(spark: SparkSession, rows: DataFrame, schema: str, name: str, location: str) -> DataFrame:
    """Write a new table and let the view ``schema.name`` show it; readers of the last one aren't disturbed."""
    table = f"{schema}.{fresh_name(name)}"
    rows.write.option("path", f"{location}/{table}").saveAsTable(table)
    spark.sql(f"CREATE OR REPLACE VIEW {checked_name(f'{schema}.{name}')} AS SELECT * FROM {table}")
    return spark.table(f"{schema}.{name}")


def build_filing_mart(spark: SparkSession, staging: DataFrame, schema: str, location: str) -> DataFrame:
    """Publish ``filers`` and ``filing_facts`` in the schema ``schema``, made if absent; returns the facts.

    Data go to new folders under ``location``.  Facts take names from the written filers, so both agree.
    """
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {checked_name(schema)}")
    filers = _publish(spark, filer_dimension(staging), schema, FILERS, location)
    return _publish(spark, filing_facts(staging, filers), schema, FACTS, location)
