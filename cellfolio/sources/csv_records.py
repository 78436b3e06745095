"""Parallel reader for CSV files with a header, using the same parsing rules at any file size.

A field is quoted only if it starts with a quote; a quote inside an unquoted field is literal text.
Outside quotes, LF, CRLF and CR each terminate a record, and whitespace-only records are skipped.
Inside quotes, all characters are preserved. An unclosed quote, or one closed mid-field, fails the
job.

A quick scan detects files with multiline quoted fields. Their lines are merged into records before
parsing. All other files are read line by line with Spark's CSV reader.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellfolio.operators.rows import with_columns_evaluated_once
from cellfolio.session import run_concurrently
from cellfolio.sources.locations import InputError
from cellfolio.storage.csv_files import DIALECT
from cellfolio.storage.workspace import materialise

_FILE_PATH_COLUMN = "_metadata.file_path"
_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",\r\n][^,\r\n]*+)?+'
_RECORD_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_COMPLETE_RECORDS_PATTERN = rf"\A{_FIELD_PATTERN}(?:[,\r]{_FIELD_PATTERN})*+\z"
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:{_FIELD_PATTERN}[,\r])*+(?:"[^"]*+")*+"[^"]*+\z'
_NON_BLANK_PATTERN = r"[^\x00-\x20]"


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV files under a path as string columns. All files must have the same header."""
    line = F.col("value")
    incomplete_lines = spark.read.text(path).filter(
        line.contains('"') & ~line.rlike(_COMPLETE_RECORDS_PATTERN)
    )
    reader = spark.read.options(header=True, **DIALECT)
    multiline_files, schema = run_concurrently(
        spark,
        lambda: [
            file
            for (file,) in incomplete_lines.select(_FILE_PATH_COLUMN)
            .distinct()
            .collect()
        ],
        lambda: reader.csv(path).schema,
    )
    df = reader.csv(path, schema=schema)
    if len(df.inputFiles()) > 1:
        df = reader.csv(path, schema=schema, enforceSchema=False)
    if not multiline_files:
        return df
    is_multiline_file = F.col(_FILE_PATH_COLUMN).isin(multiline_files)
    lines = spark.read.text(path, lineSep="\n").filter(is_multiline_file)
    return df.filter(~is_multiline_file).union(
        _parse_records(_merge_multiline_records(lines), schema)
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines into segments delimited by unquoted line feeds.

    A file split may start inside or outside quotes, so each split is evaluated for both initial
    states. Only the per-split results are then composed in file order, which resolves the actual
    initial state of every split.

    Returns:
        One row per segment, with ``file``, a zero-based ``number`` and ``text``.
    """
    split_keys = ["file", "split"]
    split_window = Window.partitionBy(*split_keys).orderBy("order")
    lines = lines.select(
        F.col(_FILE_PATH_COLUMN).alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("order"),
        "value",
        F.col("value").rlike(_UNCLOSED_QUOTE_PATTERN).alias("open_if_out"),
        F.concat(F.lit('"'), "value")
        .rlike(_UNCLOSED_QUOTE_PATTERN)
        .alias("open_if_in"),
    )
    lines = materialise(_compose_state_transitions(lines, split_window), "csv-lines")

    def select_by_state(prefix: str) -> Column:
        return F.when(F.col("starts_in"), F.col(f"{prefix}_in")).otherwise(
            F.col(f"{prefix}_out")
        )

    has_text = F.col("value").rlike(_NON_BLANK_PATTERN)
    states = ("out", "in")
    split_summaries = lines.groupBy(split_keys).agg(
        *(
            F.max_by(f"open_if_{state}", "order").alias(f"open_if_{state}")
            for state in states
        ),
        *(
            F.count_if(has_text & ~F.col(f"open_if_{s}")).alias(f"ends_if_{s}")
            for s in states
        ),
    )
    file_window = Window.partitionBy("file").orderBy("split")
    splits = _compose_state_transitions(split_summaries, file_window).withColumns(
        {
            "starts_in": F.lag("open_if_out", default=False).over(file_window),
            "is_last": F.lead("split").over(file_window).isNull(),
        }
    )
    if unclosed_split := splits.filter("is_last AND open_if_out").first():
        raise InputError(f"{unclosed_split.file} has a quote that is never closed")

    split_offset = F.sum(select_by_state("ends_if")).over(
        file_window
    ) - select_by_state("ends_if")
    preceding_window = split_window.rowsBetween(Window.unboundedPreceding, -1)
    index_in_split = F.count_if(~select_by_state("open_if")).over(preceding_window)
    sorted_lines = F.sort_array(F.collect_list(F.struct("split", "order", "value")))
    return (
        lines.join(
            splits.select(*split_keys, "starts_in", split_offset.alias("earlier")),
            split_keys,
        )
        .filter(has_text | select_by_state("open_if"))
        .withColumn("number", F.col("earlier") + index_in_split)
        .groupBy("file", "number")
        .agg(F.array_join(sorted_lines["value"], "\n").alias("text"))
    )


def _compose_state_transitions(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each row's quote-state transition with the cumulative transition up to that row.

    A transition preserves the state, toggles it, or resets it to a fixed value. The current state
    is therefore the last reset value (or the initial state) with all later toggles applied.
    """
    if_out = F.col("open_if_out")
    if_in = F.col("open_if_in")
    flipped = F.col("flipped")
    last_reset = F.last(
        F.when(if_out == if_in, if_out != flipped), ignorenulls=True
    ).over(window)
    flip_count = F.count_if(if_out & ~if_in).over(window)
    return transitions.withColumn("flipped", flip_count % 2 == 1).withColumns(
        {
            "open_if_out": F.coalesce(last_reset, F.lit(False)) != flipped,
            "open_if_in": F.coalesce(last_reset, F.lit(True)) != flipped,
        }
    )


def _parse_records(segments: DataFrame, schema: StructType) -> DataFrame:
    def validate(condition: Column, value: Column, message: str) -> Column:
        return F.when(condition, value).otherwise(
            F.raise_error(F.concat("file", F.lit(message)))
        )

    is_well_formed = F.col("text").rlike(_COMPLETE_RECORDS_PATTERN)
    text = validate(
        is_well_formed,
        F.col("text"),
        " has a quote that is not closed at its value's end",
    )
    records = F.filter(
        F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0),
        lambda r: r.rlike(_NON_BLANK_PATTERN),
    )
    df = segments.select(
        "file", "number", F.posexplode(records).alias("place", "record")
    )
    df = with_columns_evaluated_once(
        df, fields=F.from_csv("record", schema.toDDL(), DIALECT)
    )

    is_data_row = F.col("number") + F.col("place") > 0
    header = F.transform(F.array("fields.*"), lambda name: F.lower(name))
    # Spark generates names for empty headers and adds a numeric suffix to duplicates.
    expected_names = F.lit([name.lower() for name in schema.names])
    header_matches = F.zip_with(
        expected_names,
        header,
        lambda expected, actual: F.isnull(actual) | expected.startswith(actual),
    )
    is_valid = is_data_row | ~F.array_contains(header_matches, False)
    return df.filter(validate(is_valid, is_data_row, " has another header")).select(
        "fields.*"
    )
