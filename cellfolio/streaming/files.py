"""Streaming file sources for landing directories."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from cellfolio.sources.layouts import EXPORTS, SOURCES, Layout
from cellfolio.sources.probes import parse_lines
from cellfolio.storage.csv_files import DIALECT


def stream_files(
    spark: SparkSession,
    path: str,
    layout: Layout,
    file_format: Literal["parquet", "raw"] = "parquet",
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read a source from a directory or glob as a streaming DataFrame.

    Args:
        file_format: ``raw`` reads the source's native format. CSV exports must then follow the
            layout's column order and have one record per line; a header mismatch fails the stream.
        max_bytes_per_batch: approximate size limit per micro-batch when processing a backlog.
    """
    reader = spark.readStream
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = reader.option("maxFileAge", "36500d")

    if file_format == "parquet":
        return reader.schema(layout.schema).parquet(path)
    if layout not in SOURCES:
        raise ValueError(f"{layout.name} exists only as Parquet")
    if layout in EXPORTS:
        csv_schema = ", ".join(
            f"`{layout.headers.get(name, name)}` string" for name in layout.columns
        )
        df = reader.options(**DIALECT).csv(
            path, schema=csv_schema, header=True, enforceSchema=False
        )
        return df.toDF(*layout.columns)
    return parse_lines(reader.text(path).withColumnRenamed("value", "raw_line"), layout)
