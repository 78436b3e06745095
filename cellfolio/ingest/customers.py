"""Ingestion of the customer export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellfolio.functions.text import MISSING_MARKER, null_if_any, plain_integer
from cellfolio.functions.times import compact_day, parse_dashed_date
from cellfolio.sources.exports import read_export
from cellfolio.sources.layouts import CONTRACTS
from cellfolio.sources.locations import Paths
from cellfolio.storage.parquet_files import write_table

DATE_COLUMNS = ("payment_day", "birthday", "contract_start", "contract_end")


def cast_contract_columns(contracts: DataFrame) -> DataFrame:
    """Convert missing values to null, parse both date formats and cast duration to an integer."""
    typed_columns = {
        name: null_if_any(name, ("", MISSING_MARKER)) for name in CONTRACTS.columns
    }
    for name in DATE_COLUMNS:
        typed_columns[name] = F.coalesce(
            compact_day(name, followed_by=""),
            parse_dashed_date(name, followed_by=r" |\z"),
        )
    typed_columns["duration"] = plain_integer("duration")
    return contracts.withColumns(typed_columns)


def load_contracts(spark: SparkSession, paths: Paths, output: str) -> DataFrame:
    """Write the customer export as a typed table. Fails if any expected column is missing."""
    return write_table(
        cast_contract_columns(read_export(spark, paths, CONTRACTS)), output
    )
