"""Deduplicate the signalling stream, including records that probes resend hours later."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellfolio.functions.times import (
    HOURS_OF_DAY,
    UNDATED_PARTITION,
    day_partition_value,
)
from cellfolio.operators.joins import prefilter_by_keys
from cellfolio.operators.rows import union_by_name
from cellfolio.sources.layouts import SIGNALLING
from cellfolio.storage.store import Store, Table
from cellfolio.streaming.sink import start_into_store, with_batch_cached

RECORDS = Table("records", partition_by="ds_day", cluster_by="ds_hour")
_UNDATED_BUCKETS = 256


def start(
    signalling: DataFrame, store_path: str, every: str | None = None
) -> StreamingQuery:
    """Append records not already in the table, deduplicating on an exact match of all columns.

    Duplicates share a collection day and hour, so each batch is compared only with stored records
    for the same hours, regardless of table size. Records without a valid hour are bucketed by
    content hash instead.
    """
    day = F.when(F.col("hs").isin(*HOURS_OF_DAY), day_partition_value("ds")).otherwise(
        UNDATED_PARTITION
    )
    hash_bucket = F.concat_ws(
        "-", F.lit(UNDATED_PARTITION), F.pmod("content", _UNDATED_BUCKETS)
    )
    hour = F.when(F.col("ds_day") != UNDATED_PARTITION, F.concat("ds", "hs")).otherwise(
        hash_bucket
    )
    hashed_records = signalling.withColumns(
        {"ds_day": day, "content": F.xxhash64(*SIGNALLING.columns)}
    )
    return start_into_store(
        hashed_records.withColumn("ds_hour", hour),
        store_path,
        _append_new_records,
        every,
    )


def current(spark: SparkSession, store_path: str) -> DataFrame:
    """Return all deduplicated records written so far."""
    return Store(spark, store_path).read(RECORDS).select(*SIGNALLING.columns)


@with_batch_cached
def _append_new_records(store: Store, records: DataFrame) -> None:
    days, hours = records.agg(F.collect_set("ds_day"), F.collect_set("ds_hour")).first()
    existing = store.read(RECORDS, days, like=records).filter(
        F.col("ds_hour").isin(hours)
    )
    existing = prefilter_by_keys(existing, records, "content")
    new_records = (
        union_by_name(records, existing.withColumn("stored", F.lit(True)))
        .groupBy(records.columns)
        .agg(F.count("stored").alias("stored"))
        .filter(F.col("stored") == 0)
    )
    store.append(RECORDS, RECORDS.arranged(new_records.drop("stored")))
