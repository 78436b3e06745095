"""Read sources that have already been loaded as Parquet."""

from pyspark.sql import DataFrame, SparkSession

from cellfolio.sources.layouts import Layout


def table_path(tables_dir: str, layout: Layout) -> str:
    """Return the path of a table's Parquet file or directory under ``tables_dir``."""
    return f"{tables_dir}/{layout.name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, layout: Layout) -> DataFrame:
    """Read a table with its columns in the layout's order, regardless of partitioning."""
    df = spark.read.schema(layout.schema).parquet(table_path(tables_dir, layout))
    return df if tuple(df.columns) == layout.columns else df.select(*layout.columns)


def read_tables(
    spark: SparkSession, tables_dir: str, *layouts: Layout
) -> list[DataFrame]:
    """Read several tables, in the order given."""
    return [read_table(spark, tables_dir, layout) for layout in layouts]
