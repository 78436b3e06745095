"""Write-once Parquet tables."""

from pyspark.sql import DataFrame


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write rows to a new Parquet table and read them back. Fails if the directory exists."""
    rows.write.parquet(path, mode="errorifexists", partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)
