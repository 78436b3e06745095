"""Helpers for building small inputs and comparing results."""

import csv
import math
import os
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cellfolio.operators.joins import BROADCAST_LIMIT_SETTING, HOT_KEY_SETTING
from cellfolio.session import build_session
from cellfolio.sources.layouts import ANSWERS, FEEDS, PROBE_LINES, SOURCES, Layout
from cellfolio.storage.store import Store

ALL_LAYOUTS = (*SOURCES, PROBE_LINES, ANSWERS)
SQL_TYPES = {"string": "VARCHAR", "int": "INTEGER"}


def get_data_dir(name: str) -> str:
    """Return the path of the named dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


def create_local_session(checkpoint_dir: Path) -> SparkSession:
    """Create a small local SparkSession based on the library's configuration."""
    config = {
        "spark.checkpoint.dir": str(checkpoint_dir),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The JVM's optimising JIT compiler is not worth its overhead for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    spark = build_session("tests", "local[*]", config)
    spark.sparkContext.setLogLevel("OFF")
    return spark


def create_stress_session(spark: SparkSession) -> SparkSession:
    """Create a session that forces small tables through the large-table code paths.

    Broadcast joins and partition coalescing are disabled, and the hot-key threshold is only a few
    rows. The session also uses a time zone with a half-hour offset and disables ANSI mode, since
    results must not depend on either setting.
    """
    session = spark.newSession()
    for name, value in {
        BROADCAST_LIMIT_SETTING: 0,
        HOT_KEY_SETTING: 4,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.session.timeZone": "Asia/Kolkata",
        "spark.sql.ansi.enabled": False,
    }.items():
        session.conf.set(name, str(value))
    return session


@contextmanager
def started_together(
    request: pytest.FixtureRequest, test: Callable, work: Callable
) -> Iterator[dict[str, Future]]:
    """Run ``work`` concurrently with the parameters of each selected case of ``test``.

    Yields futures keyed by pytest node ID. Small jobs spend most of their time in query planning,
    so running them sequentially leaves cores idle.
    """
    cases = [
        item
        for item in request.session.items
        if getattr(item, "function", None) is test
    ]
    pool = ThreadPoolExecutor(6)
    try:
        yield {case.nodeid: pool.submit(work, **case.callspec.params) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)


def create_arrow_table(schema: str, rows: Iterable[tuple | Mapping]) -> pa.Table:
    """Create an Arrow table from tuples or mappings, filling missing columns with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    assert all(set(row) <= set(arrow_schema.names) for row in records)
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    """Create a DataFrame from rows in any format accepted by :func:`create_arrow_table`."""
    return spark.createDataFrame(create_arrow_table(schema, rows))


def create_source_df(spark: SparkSession, layout: Layout, *rows: Mapping) -> DataFrame:
    """Create a DataFrame with a source's schema, filling missing columns with nulls."""
    return create_df(spark, layout.schema, rows)


def make_probe_line(feed: str, **fields: str) -> str:
    """Build a complete tab-separated feed line, leaving unspecified fields empty."""
    assert set(fields) <= set(FEEDS[feed].columns)
    return "\t".join(fields.get(name, "") for name in FEEDS[feed].columns)


def make_probe_file_rows(file_name: str, feed: str, *lines: str) -> list[dict]:
    """Build the ``probe_lines`` rows for one file."""
    return [
        {"file_name": file_name, "line_no": line_no, "feed": feed, "raw_line": line}
        for line_no, line in enumerate(lines, 1)
    ]


def write_export(path: Path, layout: Layout, *rows: Mapping) -> str:
    """Write rows to a CSV file with the source system's headers and return its path."""
    with path.open("w", encoding="utf-8", newline="") as file:
        writer = csv.DictWriter(file, layout.columns)
        writer.writerow(
            {name: layout.headers.get(name, name) for name in layout.columns}
        )
        writer.writerows(rows)
    return str(path)


def make_datetime(time_of_day: str, day: int = 29) -> datetime:
    """Return a datetime for the given time and day in March 2018."""
    return datetime.fromisoformat(f"2018-03-{day:02d} {time_of_day}")


def make_probe_timestamp(time_of_day: str, day: int = 29) -> str:
    """Format a :func:`make_datetime` value as a probe timestamp string."""
    return make_datetime(time_of_day, day).isoformat(" ", "milliseconds")


def drop(time_of_day: str = "10:00", day: int = 29, **fields: str | None) -> dict:
    """Build a signalling record for a dropped connection."""
    release_fields = {"procedure_type": "21", "ue_s1release_cause": "20"}
    return {
        **release_fields,
        "ue_s1release_time": make_probe_timestamp(time_of_day, day),
        **fields,
    }


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, nulls first, with naive UTC timestamps."""
    return _sort_rows(df.select(*columns or df.columns).collect())


def run_sql(query: str, tables_dir: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query with each Parquet table in ``tables_dir`` registered as a view."""
    connection = duckdb.connect()
    for path in Path(tables_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection.sql(query)


def assert_matches_sql(df: DataFrame, query: str, tables_dir: str) -> None:
    """Assert that a DataFrame matches the query's schema and rows, ignoring row order."""
    expected = run_sql(query, tables_dir)
    actual_columns = [
        (name, SQL_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes
    ]
    expected_columns = list(zip(expected.columns, map(str, expected.types)))
    assert actual_columns == expected_columns, (actual_columns, expected_columns)
    assert_same_rows(
        collect_sorted_rows(df), sorted(expected.fetchall(), key=_row_sort_key)
    )


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that two sorted lists of rows are equal within floating-point tolerance."""
    assert len(actual) == len(expected), (len(actual), len(expected))
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    # Strip the initial plans that AQE also prints for the query and each subquery.
    return re.sub(r"(?m)^(.*)\+- == Initial Plan ==\n(\1   .*\n)*", "", plan)


def counted(rows: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator counting rows read across all jobs."""
    accumulator = rows.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            accumulator.add(batch.num_rows)
            yield batch

    return rows.mapInArrow(count_rows, rows.schema), accumulator


def count_rows_written(table_dir: str | Path, version: int) -> int:
    """Count the rows written to a store table in one commit."""
    files = Path(table_dir).glob(f"write=v{version}-*/**/*.parquet")
    return sum(pq.read_metadata(file).num_rows for file in files)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stopping_at_commit(after: int = 0, completing_it: bool = False) -> Iterator[None]:
    """Allow ``after`` commits, then inject a failure at the next and assert that the job fails.

    If ``completing_it`` is true, that commit completes before the failure is raised.
    """
    original_commit = Store.commit
    commit_counter = count()

    def commit_or_fail(store: Store, **metadata: object) -> None:
        should_fail = next(commit_counter) >= after
        if completing_it or not should_fail:
            original_commit(store, **metadata)
        if should_fail:
            raise RuntimeError("stopped by the test")

    with patch.object(Store, "commit", commit_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def to_naive_utc(value):
        return (
            value.astimezone(UTC).replace(tzinfo=None)
            if isinstance(value, datetime)
            else value
        )

    return sorted((tuple(map(to_naive_utc, row)) for row in rows), key=_row_sort_key)


def _row_sort_key(row: tuple) -> list:
    return [(v is not None, round(v, 6) if isinstance(v, float) else v) for v in row]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
