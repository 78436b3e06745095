"""DataFrame helpers and conventions shared by all corpus operators.

Operators preserve their input columns. Output columns overwrite input columns of the same name,
and temporary columns are named to avoid collisions with the input.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellfolio.storage.workspace import new_work_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 1 MB, unless the session already sets a limit.

    Spark's default 64 MB batches are held in several off-heap copies and are no faster for whole
    documents.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(1 << 20))


def text_or_empty(text_column: str) -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(text_column, F.lit(""))


def to_utf8(text_column: str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return text_or_empty(text_column).cast("binary")


def row_key(id_column: str, text_column: str) -> Column:
    """Hash the id and text into a 16-byte key to distinguish rows with null or duplicate ids."""
    composite_key = F.concat_ws(
        ":", F.col(id_column).cast("string"), F.lit(""), text_column
    )
    return F.unhex(F.substring(F.sha2(composite_key, 256), 1, 32))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating it once regardless of downstream filters."""
    field_names = {name.lower() for name in df.select(struct).schema[0].dataType.names}
    other_columns = [
        name.replace("`", "``")
        for name in df.columns
        if name.lower() not in field_names
    ]
    return df.select(
        *(f"`{name}`" for name in other_columns), F.inline(F.array(struct))
    )


def long_array_literal(values: Iterable[int]) -> Column:
    """Build an ``array<bigint>`` literal, sent to the JVM in one call regardless of its length."""
    return F.from_json(F.lit(str([int(value) for value in values])), "array<bigint>")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate result to the shared work directory and read it back.

    The Parquet copy survives executor loss, so upstream shuffle files are cleaned up immediately
    and a multi-step job only needs enough local disk for its largest step.
    """
    spark = df.sparkSession
    path = new_work_path(spark, label)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)
