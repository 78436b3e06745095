"""Read probe files: headerless, tab-separated lines with positional fields.

Lines are split directly instead of using the CSV reader. URLs contain unescaped quotes and
backslashes that a CSV parser would interpret, and the metrics distinguish empty fields from
missing ones.
"""

from typing import Literal, get_args

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellfolio.functions.text import null_if_any
from cellfolio.operators.ranking import with_row_numbers
from cellfolio.operators.rows import with_columns_evaluated_once
from cellfolio.sources.layouts import FEEDS, Layout
from cellfolio.sources.locations import Paths, resolve_input_paths

ShortLinePolicy = Literal["null", "drop", "fail"]


def read_lines(
    spark: SparkSession, paths: Paths, layout: Layout, line_sep: str | None = None
) -> DataFrame:
    """Read text files into a ``raw_line`` column, splitting on LF, CR and CRLF by default."""
    paths = resolve_input_paths(spark, paths, layout.name)
    return spark.read.text(paths, lineSep=line_sep).withColumnRenamed(
        "value", "raw_line"
    )


def read_landed_lines(spark: SparkSession, paths: Paths, feed: str) -> DataFrame:
    """Read a feed's files as ``probe_lines`` rows, each with its file name and line number.

    Large files are still read and numbered in parallel, with one task per file split.
    """
    lines = spark.read.text(resolve_input_paths(spark, paths, FEEDS[feed].name)).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("order_in_split"),
        F.col("value").alias("raw_line"),
    )
    return with_row_numbers(
        lines, ["file_name"], ["order_in_split"], F.col("split")
    ).select(
        "file_name",
        F.col("first_place").alias("line_no"),
        F.lit(feed).alias("feed"),
        "landed_at",
        "raw_line",
    )


def field_count() -> Column:
    """Return the number of fields in ``raw_line``, including empty ones."""
    return F.size(F.split("raw_line", "\t", -1))


def expected_field_count() -> Column:
    """Return the expected field count for each row's ``feed``, or null for an unknown feed."""
    map_items = [
        F.lit(item)
        for feed, layout in FEEDS.items()
        for item in (feed, len(layout.columns))
    ]
    return F.try_element_at(F.create_map(*map_items), "feed")


def parse_lines(
    lines: DataFrame,
    layout: Layout,
    *,
    short_lines: ShortLinePolicy = "null",
    null_values: tuple[str, ...] = (),
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Parse ``raw_line`` into the layout's columns, ignoring extra trailing fields.

    Args:
        short_lines: how to handle a line with too few fields: pad it with nulls, drop it, or
            fail the job.
        null_values: field values to read as null. All other values are preserved exactly.
        keep: columns of ``lines`` to pass through to the output.
    """
    if short_lines not in get_args(ShortLinePolicy):
        raise ValueError(
            f"short_lines must be one of {get_args(ShortLinePolicy)}, not {short_lines!r}"
        )
    num_columns = len(layout.columns)
    fields_df = with_columns_evaluated_once(
        lines, fields=F.split("raw_line", "\t", num_columns + 1)
    )
    is_complete = F.size("fields") >= num_columns
    if short_lines == "drop":
        fields_df = fields_df.filter(is_complete)
    elif short_lines == "fail":
        error_template = f"{layout.name}: a line has %d of {num_columns} fields"
        error_message = F.format_string(error_template, F.size("fields"))
        fields_df = fields_df.filter(F.assert_true(is_complete, error_message).isNull())
    field_exprs = [
        f"get(fields, {index}) AS `{name}`" for index, name in enumerate(layout.columns)
    ]
    records = fields_df.selectExpr(*keep, *field_exprs)
    if not null_values:
        return records
    return records.withColumns(
        {name: null_if_any(name, null_values) for name in layout.columns}
    )


def read_feed(
    spark: SparkSession,
    paths: Paths,
    layout: Layout,
    *,
    short_lines: ShortLinePolicy = "null",
    null_values: tuple[str, ...] = (),
) -> DataFrame:
    """Read a feed's files, directories or globs as records; see :func:`parse_lines`."""
    lines = read_lines(spark, paths, layout)
    return parse_lines(lines, layout, short_lines=short_lines, null_values=null_values)


def parse_feed_records(lines: DataFrame, feed: str) -> DataFrame:
    """Filter landed lines to one feed and parse them, dropping lines with too few fields."""
    return parse_lines(
        lines.filter(F.col("feed") == feed), FEEDS[feed], short_lines="drop"
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return lines that :func:`parse_feed_records` excludes from every feed, with a ``reason``."""
    expected = expected_field_count()
    reason = F.when(expected.isNull(), "unknown_feed").when(
        field_count() < expected, "short"
    )
    return lines.select(
        "feed", "file_name", "line_no", "raw_line", reason.alias("reason")
    ).filter(F.isnotnull("reason"))
