"""Read CSV exports with a header line: counters, sites, contracts and billing."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellfolio.operators.rows import union_by_name
from cellfolio.sources.csv_records import read_csv
from cellfolio.sources.layouts import Layout
from cellfolio.sources.locations import InputError, Paths, resolve_input_paths
from cellfolio.storage.files import Location


def read_export(
    spark: SparkSession,
    paths: Paths,
    layout: Layout,
    optional_columns: Collection[str] = (),
) -> DataFrame:
    """Read an export as string columns, renamed to the layout's short names.

    Columns are matched by export header or short name, regardless of order and case; unknown
    columns are ignored. Column order may differ between paths, but all files under one path must
    have the same header, or the job fails.

    Args:
        optional_columns: columns to fill with null if missing. Any other missing column is an
            error.
    """
    dfs = []
    for path in resolve_input_paths(spark, paths, layout.name):
        if not Location(spark, path).size():
            raise InputError(f"{layout.name}: {path} is empty, without even a header")
        dfs.append(
            _normalize_column_names(
                read_csv(spark, path), layout, optional_columns, path
            )
        )
    return union_by_name(*dfs)


def _normalize_column_names(
    raw_df: DataFrame, layout: Layout, optional_columns: Collection[str], path: str
) -> DataFrame:
    header_lookup = {
        header.strip("\ufeff ").lower(): header for header in raw_df.columns
    }
    columns, missing_columns = [], []
    for name in layout.columns:
        expected = layout.headers.get(name, name)
        header = header_lookup.get(expected.lower(), header_lookup.get(name))
        if header is not None:
            columns.append(F.col(f"`{header}`").alias(name))
        elif name in optional_columns:
            columns.append(F.lit(None).cast("string").alias(name))
        else:
            missing_columns.append(name if expected == name else f"{name} ({expected})")
    if missing_columns:
        raise InputError(
            f"{layout.name}: {path} lacks the column(s) {', '.join(missing_columns)}"
        )
    return raw_df.select(columns)
