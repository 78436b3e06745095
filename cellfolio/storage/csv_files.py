"""Read and write CSV files with a header, using a shared dialect.

Quoting follows RFC 4180. An empty field is null and ``""`` is an empty string, so commas, quotes,
line breaks, leading and trailing spaces, and nulls are all preserved in a round trip.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

# Spark reads both empty fields and nullValue as null. Using a sentinel that appears in no export
# (wrapped in Unicode non-characters) preserves quoted empty fields as empty strings.
DIALECT = {"escape": '"', "nullValue": "\ufdd0null\ufdd0"}


def create_csv_reader(spark: SparkSession) -> DataFrameReader:
    """Create a reader for :func:`write_csv` output. Each file is written and read by one task."""
    return spark.read.options(header=True, multiLine=True, lineSep="\n", **DIALECT)


def write_csv(
    rows: DataFrame,
    path: str,
    *,
    order_by: Sequence[str] = (),
    single_file: bool = False,
) -> DataFrame:
    """Write rows to a new CSV directory and read them back. Fails if the directory exists.

    Args:
        order_by: columns to sort by. The sort is global across files, in file name order.
        single_file: write a single file from one task, for reports that are opened manually. All
            work before the final sort stays parallel.
    """
    if single_file:
        rows = rows.repartition(1)
    if order_by:
        rows = (
            rows.sortWithinPartitions(*order_by)
            if single_file
            else rows.orderBy(*order_by)
        )
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).csv(
        path,
        mode="errorifexists",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return create_csv_reader(rows.sparkSession).csv(path, schema=rows.schema)
