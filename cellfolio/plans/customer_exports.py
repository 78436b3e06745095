"""Incrementally build current customers and tariff history (SCD Type 2) from customer exports.

Exports are merged and committed one at a time, so an interrupted run can safely be restarted.
Neither table depends on the order in which exports arrive.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellfolio.operators.ranking import get_max_row_per_key
from cellfolio.operators.rows import union_by_name
from cellfolio.storage.parquet_files import write_table
from cellfolio.storage.store import Store, Table
from cellfolio.storage.workspace import new_work_path
from cellfolio.subscribers.exports import (
    LATEST_ROW_ORDER,
    filter_accepted_rows,
    has_churned,
    is_accepted,
)

# Churned customers are kept as tombstones in their own partition, so that an older export cannot
# reinsert them.
CUSTOMERS = Table("customers", partition_by="status")
QUARANTINE = Table("quarantine")
TARIFF_HISTORY = Table("tariff_history")
TARIFF_SNAPSHOTS = Table("tariff_sightings", partition_by="export_day")


def merge_customers(contracts: DataFrame, store_path: str) -> list[date]:
    """Apply each new export's customer upserts and soft deletes; return the export dates merged.

    Rows without an MSISDN or a valid export date are deduplicated and quarantined.
    """
    store = Store(contracts.sparkSession, store_path)
    rejected_df = contracts.filter(~is_accepted())
    rejected_df = rejected_df.subtract(store.read(QUARANTINE, like=rejected_df))
    if not rejected_df.isEmpty():
        store.append(QUARANTINE, rejected_df)
        store.commit()
    return _merge_each_export(store, filter_accepted_rows(contracts), _update_customers)


def read_current_customers(spark: SparkSession, store_path: str) -> DataFrame:
    """Return the latest record for each MSISDN that has not churned."""
    return (
        Store(spark, store_path)
        .read(CUSTOMERS, ["current"])
        .select("msisdn", "export_day", "starts", "package_name", "c_t", "contract_end")
    )


def merge_tariffs(contracts: DataFrame, store_path: str) -> list[date]:
    """Merge each new export into the tariff history; return the export dates merged."""
    tariffs = filter_accepted_rows(
        contracts.select("msisdn", "payment_day", "package_name")
    )
    valid_tariffs = tariffs.filter(F.isnotnull("package_name"))
    return _merge_each_export(
        Store(contracts.sparkSession, store_path), valid_tariffs, _update_history
    )


def read_tariff_history(spark: SparkSession, store_path: str) -> DataFrame:
    """Return each MSISDN's tariff versions; ``valid_to`` is exclusive, and null if current."""
    return Store(spark, store_path).read(TARIFF_HISTORY)


def _merge_each_export(
    store: Store, df: DataFrame, merge_fn: Callable[[Store, DataFrame], None]
) -> list[date]:
    """Merge and commit each new export in date order.

    Exports are identified by date and checksum, so a corrected or completed export counts as new.
    """
    checksum = F.sum(F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38,0)"))
    exports = (
        df.groupBy("export_day", "payment_day").agg(checksum.alias("content")).collect()
    )
    if not exports and "exports" not in store.notes:
        merge_fn(store, df)
        store.commit(exports=[])

    processed_ids = store.notes.setdefault("exports", [])
    export_ids = {
        (day, day_str): f"{day_str}:{checksum}"
        for day, day_str, checksum in sorted(exports)
    }
    new_exports = [
        export
        for export, export_id in export_ids.items()
        if export_id not in processed_ids
    ]
    if new_exports:
        # One extra scan stages the new exports by day, so each merge reads only its own partition.
        pending_df = df.filter(
            F.col("payment_day").isin([day_str for _, day_str in new_exports])
        )
        df = write_table(
            pending_df, new_work_path(store.spark, "exports"), "payment_day"
        )
    for day, day_str in new_exports:
        merge_fn(store, df.filter(F.col("payment_day") == day_str))
        processed_ids.append(export_ids[day, day_str])
        store.commit()
    return [day for day, _ in new_exports]


def _update_customers(store: Store, export: DataFrame) -> None:
    existing_df = store.read(CUSTOMERS, like=export)
    latest_df = get_max_row_per_key(
        union_by_name(existing_df, export), "msisdn", LATEST_ROW_ORDER
    )
    status = F.when(has_churned(), "left").otherwise("current")
    store.replace(CUSTOMERS, latest_df.withColumn("status", status))


def _update_history(store: Store, export: DataFrame) -> None:
    """Rebuild tariff versions only for MSISDNs whose stored history does not match this export."""
    export = export.drop("payment_day")
    existing_snapshot = store.read(
        TARIFF_SNAPSHOTS, TARIFF_SNAPSHOTS.partitions_of(export), like=export
    )
    tariffs = store.replace_partitions(
        TARIFF_SNAPSHOTS,
        union_by_name(existing_snapshot, export)
        .groupBy("msisdn", "export_day")
        .agg(F.max("package_name").alias("package_name")),
    )

    history = store.read(TARIFF_HISTORY, like=_build_tariff_versions(tariffs))
    matches_history = [
        tariffs.msisdn == history.msisdn,
        tariffs.package_name == history.package_name,
        tariffs.export_day >= history.valid_from,
        history.valid_to.isNull() | (tariffs.export_day < history.valid_to),
    ]
    changed_msisdns = tariffs.join(history, matches_history, "left_anti").select(
        "msisdn"
    )
    rebuilt_history = _build_tariff_versions(
        store.read(TARIFF_SNAPSHOTS).join(changed_msisdns, "msisdn", "left_semi")
    )
    store.replace(
        TARIFF_HISTORY,
        union_by_name(
            history.join(changed_msisdns, "msisdn", "left_anti"), rebuilt_history
        ),
    )


def _build_tariff_versions(snapshots: DataFrame) -> DataFrame:
    """Collapse consecutive snapshots with the same tariff into versions with validity ranges.

    Each MSISDN's window partition holds only one row per export.
    """
    window = Window.partitionBy("msisdn").orderBy("export_day")
    is_change = ~F.col("package_name").eqNullSafe(F.lag("package_name").over(window))
    return (
        snapshots.withColumn("is_change", is_change)
        .filter("is_change")
        .select(
            "msisdn",
            F.row_number().over(window).alias("version_no"),
            "package_name",
            F.col("export_day").alias("valid_from"),
            F.lead("export_day").over(window).alias("valid_to"),
        )
    )
