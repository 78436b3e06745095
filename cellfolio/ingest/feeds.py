"""Ingestion and compaction of the probe feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellfolio.functions.columns import sum_or_zero
from cellfolio.functions.text import BLANK_MARKERS, blank_to_null, numeric
from cellfolio.functions.times import (
    UNDATED_PARTITION,
    day_partition_value,
    event_time,
    to_utc_date,
)
from cellfolio.operators.rows import union_by_name, with_columns_evaluated_once
from cellfolio.session import run_concurrently
from cellfolio.sources.layouts import HTTP, MEASUREMENTS, SIGNALLING
from cellfolio.sources.probes import field_count, parse_lines
from cellfolio.storage.ledger import claim_new_deliveries
from cellfolio.storage.parquet_files import write_table
from cellfolio.storage.store import Store, Table

TYPED_HTTP = Table("records", partition_by="start_day")
COMPACTED_HTTP = Table("records", partition_by="ds_day")
QUARANTINE = Table("quarantine")

# HTTP fields that hold quantities. Codes and identifiers stay strings even though they are digits.
HTTP_NUMERIC_COLUMNS = (
    "data_ul",
    "data_dl",
    "tcp_synack_latency",
    "tcp_ack_latency",
    "first_req_delay",
    "first_req_resp_delay",
    "first_packet_latency",
    "last_content_latency",
    "orig_lon",
    "orig_lat",
    "longitude",
    "latitude",
)


def load_measurements(
    lines: DataFrame, output: str, fail_on_short: bool = False
) -> DataFrame:
    """Write one row of raw strings per measurement line; short lines are null-padded or fail."""
    samples = parse_lines(
        lines, MEASUREMENTS, short_lines="fail" if fail_on_short else "null"
    )
    return write_table(samples, output)


def load_signalling(lines: DataFrame, output: str) -> DataFrame:
    """Write signalling ``records`` by day with blanks as nulls, and short lines to ``quarantine``.

    Records are partitioned by ``ds_day`` because the raw ``ds`` may contain invalid values.
    """
    records = parse_lines(
        lines, SIGNALLING, short_lines="drop", null_values=BLANK_MARKERS
    )
    records = records.withColumn("ds_day", day_partition_value("ds"))
    short_lines = with_columns_evaluated_once(lines, field_count=field_count()).filter(
        F.col("field_count") < len(SIGNALLING.columns)
    )
    loaded, _ = run_concurrently(
        lines.sparkSession,
        lambda: write_table(records, f"{output}/records", partition_by="ds_day"),
        lambda: write_table(short_lines, f"{output}/quarantine"),
    )
    return loaded.drop("ds_day")


def load_http(lines: DataFrame, store_path: str) -> DataFrame:
    """Append new files to a typed table partitioned by start day, and return the full table.

    ``lines`` has ``file_name``, ``line_no`` and ``raw_line``. Lines with too few fields or an
    invalid start time are quarantined with a rejection reason. Previously loaded files are skipped.
    """
    store = Store(lines.sparkSession, store_path)
    lines = lines.select("file_name", "line_no", "raw_line")
    new_lines = claim_new_deliveries(store, lines, "file_name")
    if new_lines is not None:
        start_time = event_time(F.substring_index("raw_line", "\t", 1))
        timestamped = with_columns_evaluated_once(new_lines, start=start_time)
        is_short = field_count() < len(HTTP.columns)
        reason = F.when(is_short, "short").when(F.isnull("start"), "bad_time")
        rejected = (
            with_columns_evaluated_once(timestamped, reason=reason)
            .dropna(subset="reason")
            .drop("start")
        )
        run_concurrently(
            store.spark,
            lambda: store.append(
                TYPED_HTTP, typed_http(timestamped.dropna(subset="start"))
            ),
            lambda: store.append(QUARANTINE, rejected),
        )
        store.commit()
    return store.read(TYPED_HTTP).drop("start_day")


def typed_http(lines: DataFrame) -> DataFrame:
    """Parse complete lines into typed records; ``start`` must already be parsed.

    Numeric columns are cast in a separate projection. In a single projection, all 34 conversions
    would become one generated method that is too large for the JVM to compile.
    """
    lineage_columns = ("file_name", "line_no")
    records = parse_lines(
        lines, HTTP, short_lines="drop", keep=(*lineage_columns, "start")
    )
    parsed = {name: numeric(name) for name in HTTP_NUMERIC_COLUMNS}
    parsed |= {"starttime": F.col("start"), "endtime": event_time("endtime")}
    columns = (
        name if name in parsed else blank_to_null(name).alias(name)
        for name in HTTP.columns
    )
    start_day = to_utc_date("start").alias("start_day")
    return with_columns_evaluated_once(records, **parsed).select(
        *lineage_columns, *columns, start_day
    )


def compact_http(http: DataFrame, store_path: str) -> DataFrame:
    """Deduplicate records, store them by day, and report the removed counts per day and city.

    Only the day partitions present in the input are overwritten. Records without a valid ``ds``
    have no day partition to overwrite, so they accumulate in the undated partition.
    """
    store = Store(http.sparkSession, store_path)
    deduplicated = http.distinct().withColumn("ds_day", day_partition_value("ds"))
    existing_undated = store.read(
        COMPACTED_HTTP, [UNDATED_PARTITION], like=deduplicated
    )
    written = store.replace_partitions(COMPACTED_HTTP, deduplicated)
    if existing_undated.inputFiles():
        undated = union_by_name(
            existing_undated, written.filter(F.col("ds_day") == UNDATED_PARTITION)
        )
        store.replace_partitions(COMPACTED_HTTP, undated.distinct())
    store.commit()

    input_rows = http.select("ds", "city", F.lit(True).alias("received"))
    output_rows = written.select(
        "ds", "city", F.lit(True).alias("kept"), numeric("data_dl").alias("bytes")
    )
    return (
        union_by_name(input_rows, output_rows)
        .groupBy("ds", "city")
        .agg(
            F.count("received").alias("input_records"),
            F.count("kept").alias("kept_records"),
            (F.count("received") - F.count("kept")).alias("removed_records"),
            sum_or_zero("bytes").alias("kept_dl_bytes"),
        )
    )
