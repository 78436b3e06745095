"""Conversion of raw source files into the Parquet tables that the reports read.

Text is parsed once here, so downstream jobs can read only the columns they need.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import SparkSession

from cellfolio.operators.rows import union_by_name
from cellfolio.session import run_concurrently
from cellfolio.sources.layouts import PROBE_LINES, SOURCES
from cellfolio.sources.locations import Paths
from cellfolio.sources.probes import read_landed_lines
from cellfolio.sources.raw import RawFormat, read_raw
from cellfolio.sources.tables import table_path
from cellfolio.storage.files import Location
from cellfolio.storage.parquet_files import write_table


def import_tables(
    spark: SparkSession,
    tables_dir: str,
    inputs: Mapping[str, Paths],
    landed: Mapping[str, Paths] | None = None,
    raw_format: RawFormat = RawFormat(),
) -> list[str]:
    """Write each given source as a table of raw strings, and return the output paths.

    Nothing is written if an input is invalid or any target table already exists.

    Args:
        inputs: files, directories or globs for any of the nine sources, keyed by table name.
        landed: probe files keyed by feed, stored unparsed as ``probe_lines``.
    """
    layouts = {layout.name: layout for layout in SOURCES}
    tables = {
        table_path(tables_dir, layouts[name]): read_raw(
            spark, paths, layouts[name], raw_format
        )
        for name, paths in inputs.items()
    }
    if landed:
        lines = (
            read_landed_lines(spark, paths, feed) for feed, paths in landed.items()
        )
        tables[table_path(tables_dir, PROBE_LINES)] = union_by_name(*lines)

    for path in tables:
        if Location(spark, path).exists():
            raise FileExistsError(f"{path} already exists")
    run_concurrently(
        spark, *(partial(write_table, df, path) for path, df in tables.items())
    )
    return list(tables)
