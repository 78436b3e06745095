"""Read any source in its raw format: a CSV export or a directory of probe files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cellfolio.sources.exports import read_export
from cellfolio.sources.layouts import EXPORTS, Layout
from cellfolio.sources.locations import Paths
from cellfolio.sources.probes import ShortLinePolicy, read_feed


@dataclass(frozen=True)
class RawFormat:
    """Parsing options for probe files; see ``parse_lines`` for details."""

    short_lines: ShortLinePolicy = "null"
    null_values: tuple[str, ...] = ()


def read_raw(
    spark: SparkSession,
    paths: Paths,
    layout: Layout,
    raw_format: RawFormat = RawFormat(),
) -> DataFrame:
    """Read a source as string columns. Exports may omit the layout's optional columns."""
    if layout in EXPORTS:
        return read_export(spark, paths, layout, layout.optional)
    return read_feed(
        spark,
        paths,
        layout,
        short_lines=raw_format.short_lines,
        null_values=raw_format.null_values,
    )
