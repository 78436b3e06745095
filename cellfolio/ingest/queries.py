"""Ingestion jobs that read from a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellfolio.ingest.feeds import compact_http, load_http
from cellfolio.sources.layouts import HTTP, PROBE_LINES
from cellfolio.sources.tables import read_table
from cellfolio.storage.workspace import new_work_path


def http_lines_ingest(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Load raw HTTP lines into a typed table partitioned by day, quarantining invalid lines."""
    lines = read_table(spark, tables_dir, PROBE_LINES).filter(F.col("feed") == "http")
    return load_http(lines, output or new_work_path(spark, "http-records"))


def http_daily_compaction(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the HTTP feed into day partitions and report the removed record counts."""
    http = read_table(spark, tables_dir, HTTP)
    return compact_http(http, output or new_work_path(spark, "http-compacted"))
