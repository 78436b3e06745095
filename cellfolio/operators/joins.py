"""Many-to-one joins that handle data skew by broadcasting or salting.

A salt is a hash of a row's values and its source partition ID. This spreads even exact duplicates
from different partitions and, unlike a random salt, stays the same when a task is retried.
"""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellfolio.storage.workspace import materialise

BROADCAST_LIMIT_SETTING = "spark.cellfolio.broadcastLimitBytes"
HOT_KEY_SETTING = "spark.cellfolio.hotKeyRows"
DEFAULT_BROADCAST_LIMIT_BYTES = 256 * 1024 * 1024
DEFAULT_HOT_KEY_ROWS = 100_000

_MIN_SALT_BUCKETS = 64
# Each hot key is broadcast as two longs. Above this many hot keys, every key is salted instead.
_MOST_BROADCAST_HOT_KEYS = 4_000_000

JoinType = Literal["inner", "left", "right", "left_semi", "left_anti"]


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for a single task.

    Attributes:
        count: Number of hot keys.
        salts: Materialised table with the number of salt buckets per key hash.
    """

    count: int = 0
    salts: DataFrame | None = None

    def tag(self, df: DataFrame, key: str) -> DataFrame:
        """Add ``_salts``, the salt bucket count of the row's key, or null if it is not hot."""
        if not self.count:
            return df.withColumn("_salts", F.lit(None).cast("long"))
        hashed = df.withColumn("_hash", F.xxhash64(key))
        if self.count > _MOST_BROADCAST_HOT_KEYS:
            return _materialize_and_join(hashed, self.salts, "_hash").drop("_hash")
        return hashed.join(F.broadcast(self.salts), "_hash", "left").drop("_hash")


def join_lookup(
    records: DataFrame, lookup: DataFrame, key: str, how: JoinType = "left"
) -> DataFrame:
    """Join a large table or a stream to a lookup that has one row per key.

    The lookup is scanned first to estimate its size, so materialise it if it is expensive. If it
    fits within the limit, it is broadcast to avoid shuffling the records. Otherwise the join is
    salted. In both cases the records are computed only once.
    """
    if _can_broadcast(lookup):
        return records.join(F.broadcast(lookup), key, how)
    if not records.isStreaming:
        return _materialize_and_join(records, lookup, key, how)
    salted = records.withColumn("_salt", F.pmod(_draw(records), _MIN_SALT_BUCKETS))
    replicated = _explode_salts(lookup, F.lit(_MIN_SALT_BUCKETS))
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def prefilter_by_keys(records: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Semi-join records to the ``wanted`` keys if those can be broadcast; otherwise return all."""
    keys = wanted.select(key)
    return (
        records.join(F.broadcast(keys), key, "left_semi")
        if _can_broadcast(keys)
        else records
    )


def join_fully_salted(
    records: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str,
    how: JoinType = "inner",
) -> DataFrame:
    """Join records to a lookup that has one row per key, salting every key.

    A lookup row is replicated only for the salts that occur with its key, so rare keys need little
    replication and hot keys need not be known. ``spread_by`` is a column of ``records`` that varies
    within a key. ``records`` is read twice, so it should be materialised.
    """
    bucket_count = max(
        int(records.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        _MIN_SALT_BUCKETS,
    )
    salted = records.withColumn("_salt", F.pmod(F.xxhash64(spread_by), bucket_count))
    salted_keys = salted.select(key, "_salt").distinct()
    replicated = salted_keys.join(lookup, key, "right" if how == "right" else "inner")
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def get_hot_key_threshold(df: DataFrame) -> int:
    """Return the minimum row count at which a key is considered hot in this session."""
    return _get_int_setting(df, HOT_KEY_SETTING, DEFAULT_HOT_KEY_ROWS)


def find_hot_keys(df: DataFrame, key: str, weight: str | None = None) -> HotKeys:
    """Find all hot keys and allocate salt buckets in proportion to their row counts.

    For pre-aggregated input, ``weight`` names the column that holds the counts.
    """
    threshold = get_hot_key_threshold(df)
    counts = df.groupBy(F.xxhash64(key).alias("_hash")).agg(
        F.sum(weight or F.lit(1)).alias("n")
    )
    hot_keys = counts.filter(F.col("n") >= threshold)
    salts = materialise(
        hot_keys.select("_hash", F.ceil(2 * F.col("n") / threshold).alias("_salts")),
        "hot",
    )
    return HotKeys(salts.count(), salts)


def materialize_with_hot_keys(
    df: DataFrame, label: str, *keys: str
) -> tuple[DataFrame, dict[str, HotKeys]]:
    """Materialise ``df`` and run :func:`find_hot_keys` on each key column of the result."""
    materialised = materialise(df, label)
    may_be_skewed = materialised.count() >= get_hot_key_threshold(df)
    return materialised, {
        key: find_hot_keys(materialised, key) if may_be_skewed else HotKeys()
        for key in keys
    }


def join_salted(
    records: DataFrame,
    lookup: DataFrame,
    key: str,
    hot_keys: HotKeys,
    how: Literal["inner", "left", "right"] = "left",
) -> DataFrame:
    """Join a large table to a large lookup that has one row per key, salting the hot keys.

    All ``hot_keys`` must occur in ``records``. If there are none, this is a plain join, which
    preserves any existing partitioning of the two sides.
    """
    if not hot_keys.count:
        return records.join(lookup, key, how)
    if hot_keys.count > _MOST_BROADCAST_HOT_KEYS:
        return _materialize_and_join(records, lookup, key, how)
    salt = F.pmod(_draw(records), F.coalesce("_salts", F.lit(1)))
    salted = (
        hot_keys.tag(records, key)
        .withColumns({"_salt": salt, "_in_many": F.lit(True)})
        .drop("_salts")
    )
    is_replicated = F.isnotnull("_salts") & F.isnotnull(key)
    replicated = _explode_salts(
        hot_keys.tag(lookup, key), F.when(is_replicated, F.col("_salts")).otherwise(1)
    )
    joined = salted.join(replicated, [key, "_salt"], how)
    # Drop replicas for unused salts so a right join does not return them as unmatched rows.
    return joined.filter(F.isnotnull("_in_many") | ~is_replicated).drop(
        "_salt", "_salts", "_in_many"
    )


def _materialize_and_join(
    records: DataFrame, lookup: DataFrame, key: str, how: JoinType = "left"
) -> DataFrame:
    materialised = materialise(records.withColumn("_draw", _draw(records)), "salted")
    return join_fully_salted(materialised, lookup, key, "_draw", how).drop("_draw")


def _draw(df: DataFrame) -> Column:
    return F.xxhash64(F.spark_partition_id(), *df.columns)


def _explode_salts(df: DataFrame, bucket_count: Column) -> DataFrame:
    return df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), bucket_count.cast("long") - 1))
    )


def _can_broadcast(df: DataFrame) -> bool:
    """Check whether ``df`` fits within the broadcast limit.

    Size is estimated conservatively as the uncompressed JSON length, including field names.
    """
    row_bytes = F.octet_length(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}))
    limit_bytes = _get_int_setting(
        df, BROADCAST_LIMIT_SETTING, DEFAULT_BROADCAST_LIMIT_BYTES
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= limit_bytes


def _get_int_setting(df: DataFrame, name: str, default: int) -> int:
    return int(df.sparkSession.conf.get(name, str(default)))
