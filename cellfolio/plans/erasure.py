"""Write copies of the customer, survey and probe tables with churned subscribers removed.

Erased rows are never written to any version of the store. This library deletes nothing: the source
tables are left unchanged, and their owner must replace them with the copies and expire them.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellfolio.functions.text import blank_to_null, is_not_blank
from cellfolio.operators.joins import join_lookup
from cellfolio.operators.ranking import get_max_row_per_key
from cellfolio.operators.rows import union_by_name
from cellfolio.session import run_concurrently
from cellfolio.sources.layouts import (
    ANSWERS,
    BILLING,
    CONTRACTS,
    HTTP,
    MEASUREMENTS,
    SIGNALLING,
)
from cellfolio.storage.store import Store, Table
from cellfolio.subscribers.exports import (
    LATEST_ROW_ORDER,
    filter_accepted_rows,
    has_churned,
)

ERASED_LAYOUTS = (CONTRACTS, BILLING, ANSWERS, HTTP, SIGNALLING, MEASUREMENTS)
# Identifiers to erase are stored as hashes, so a restart does not need the raw values.
CHURNED_SUBSCRIBERS = Table("leavers")
CHURNED_SIMS = Table("leaver_sims")

_AUDIT_SCHEMA = (
    "table_name string, rows_before long, erased_by_number long, erased_by_sim long, "
    "rows_after long"
)


def erase_churned_subscribers(
    tables: Mapping[str, DataFrame], store_path: str
) -> DataFrame:
    """Store each table under its name without churned subscribers' rows; return audit counts.

    A row is erased if its MSISDN has churned, or if its SIM was only seen with churned MSISDNs.
    Both identifier sets are committed first, then each table separately. A restarted run erases
    the same rows; rerunning on a completed store is a no-op that returns the same audit counts.
    """
    spark = tables[CONTRACTS.name].sparkSession
    store = Store(spark, store_path)
    if not store.version:
        churned_df = store.append(
            CHURNED_SUBSCRIBERS, _find_churned_subscribers(tables[CONTRACTS.name])
        )
        store.append(
            CHURNED_SIMS,
            _find_churned_sims(churned_df, tables[SIGNALLING.name], tables[HTTP.name]),
        )
        store.commit(accounts={})

    audit_counts = store.notes["accounts"]
    for name, df in tables.items():
        if name not in audit_counts:
            audit_counts[name] = _write_retained_rows(store, Table(name), df)
            store.commit()
    return spark.createDataFrame(
        [(name, *counts) for name, counts in audit_counts.items()], _AUDIT_SCHEMA
    )


def _normalized_msisdn() -> Column:
    """Return ``msisdn`` without surrounding spaces or a leading plus, or null if that is blank."""
    return blank_to_null(F.regexp_replace(F.trim("msisdn"), r"\A\+", ""))


def _hash_identifier(identifier: Column | str) -> Column:
    return F.sha2(identifier, 256)


def _find_churned_subscribers(contracts: DataFrame) -> DataFrame:
    accepted_df = filter_accepted_rows(
        contracts.withColumn("msisdn", _normalized_msisdn())
    )
    churned_df = get_max_row_per_key(accepted_df, "msisdn", LATEST_ROW_ORDER).filter(
        has_churned()
    )
    return churned_df.select(
        _hash_identifier("msisdn").alias("_number"), F.lit(True).alias("_left")
    )


def _find_churned_sims(churned_df: DataFrame, *feeds: DataFrame) -> DataFrame:
    observed_pairs = union_by_name(
        *(feed.filter(is_not_blank("imsi")).select("imsi", "msisdn") for feed in feeds)
    )
    pairs = (
        observed_pairs.distinct()
        .select("imsi", _hash_identifier(_normalized_msisdn()).alias("_number"))
        .dropna()
    )
    return (
        join_lookup(pairs, churned_df, "_number")
        .groupBy(_hash_identifier("imsi").alias("_sim"))
        .agg(F.every(F.isnotnull("_left")).alias("_sim_left"))
        .filter("_sim_left")
    )


def _write_retained_rows(store: Store, table: Table, df: DataFrame) -> list[int]:
    null_string = F.lit(None).cast("string")
    msisdn_col = _normalized_msisdn() if "msisdn" in df.columns else null_string
    imsi_col = next(
        (name for name in ("imsi", "xdr_imsi") if name in df.columns), null_string
    )
    flagged_df = df.withColumns(
        {"_number": _hash_identifier(msisdn_col), "_sim": _hash_identifier(imsi_col)}
    )
    for lookup_table, join_key in (
        (CHURNED_SUBSCRIBERS, "_number"),
        (CHURNED_SIMS, "_sim"),
    ):
        flagged_df = join_lookup(flagged_df, store.read(lookup_table), join_key)

    retained_df = flagged_df.filter(F.isnull("_left") & F.isnull("_sim_left")).select(
        df.columns
    )
    erased_by_sim = F.count_if(F.isnull("_left") & F.col("_sim_left"))
    counts, rows_after = run_concurrently(
        store.spark,
        flagged_df.agg(F.count("*"), F.count("_left"), erased_by_sim).first,
        lambda: store.replace(table, retained_df).count(),
    )
    return [*counts, rows_after]
