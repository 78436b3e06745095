"""Expose sources as temporary views for ad hoc SQL queries."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cellfolio.functions.text import BLANK_MARKERS, numeric_sql

# All source columns are strings, and in ANSI mode an implicit cast fails on any malformed value.
# These SQL functions apply the same parsing rules as the jobs.
_BLANK_LITERALS = ", ".join(f"r'{blank}'" for blank in BLANK_MARKERS)
SQL_FUNCTIONS = {
    "as_number(field STRING) RETURNS DOUBLE": numeric_sql("field"),
    "blank_to_null(field STRING) RETURNS STRING": (
        f"CASE WHEN field NOT IN ({_BLANK_LITERALS}) THEN field END"
    ),
}


def register_sources(spark: SparkSession, sources: Mapping[str, DataFrame]) -> None:
    """Register each source as a temporary view and create the SQL helper functions."""
    for name, df in sources.items():
        df.createOrReplaceTempView(name)
    for signature, body in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
