"""Detection and counting of drops (abnormal connection releases)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellfolio.functions.text import is_not_blank
from cellfolio.functions.times import event_time
from cellfolio.network.sites import count_listings
from cellfolio.operators.joins import join_lookup
from cellfolio.operators.rows import with_columns_evaluated_once

# The procedure code for a connection release, and the release causes that indicate a drop.
# Codes are compared as exact strings.
RELEASE_PROCEDURE_TYPE = "21"
DROP_CAUSES = ("20", "23", "24", "28")


def is_release() -> Column:
    """Return whether a signalling record is a connection release."""
    return F.col("procedure_type") == RELEASE_PROCEDURE_TYPE


def is_drop() -> Column:
    """Return whether a signalling record is a drop. The release time may be blank but not null."""
    has_drop_cause = F.col("ue_s1release_cause").isin(*DROP_CAUSES)
    return is_release() & has_drop_cause & F.isnotnull("ue_s1release_time")


def get_timestamped_drops(signalling: DataFrame) -> DataFrame:
    """Return drops with a valid release time, parsed into the timestamp column ``time``."""
    drops = with_columns_evaluated_once(
        signalling.filter(is_drop()), time=event_time("ue_s1release_time")
    )
    return drops.filter(F.isnotnull("time"))


def get_sim_drops(signalling: DataFrame) -> DataFrame:
    """Return ``imsi`` and ``time`` for each drop with a non-blank IMSI and a valid timestamp."""
    return get_timestamped_drops(signalling.filter(is_not_blank("imsi"))).select(
        "imsi", "time"
    )


def get_hospital_cells(sites: DataFrame) -> DataFrame:
    """Return hospital cells, keyed by ``seci``, with their number of hospital listings."""
    cells = count_listings(sites).filter(F.col("hospital_listings") > 0)
    return cells.select(F.col("eci").alias("seci"), "hospital_listings")


def count_drops(
    signalling: DataFrame,
    sites: DataFrame,
    dedupe_sites: bool = False,
    hospital_only: bool = False,
) -> DataFrame:
    """Count drops as ``emergency_drop`` for every (IMSI, MSISDN) pair in the feed.

    The default matches the subscriber table's historical behaviour: drops in all cells count, and
    a drop in a cell with multiple hospital listings counts once per listing.

    Args:
        dedupe_sites: count each drop at most once.
        hospital_only: exclude drops outside hospital cells. Every pair still gets a row.
    """
    records = signalling.select("seci", "imsi", "msisdn", is_drop().alias("dropped"))
    weight = F.lit(1)
    if hospital_only or not dedupe_sites:
        records = join_lookup(records, get_hospital_cells(sites), "seci")
        listing_count = F.coalesce(
            "hospital_listings", F.lit(0 if hospital_only else 1)
        )
        weight = F.least(listing_count, weight) if dedupe_sites else listing_count
    drop_count = F.sum(F.when(F.col("dropped"), weight).otherwise(0))
    return records.groupBy("imsi", "msisdn").agg(drop_count.alias("emergency_drop"))


def count_hospital_drops(signalling: DataFrame, sites: DataFrame) -> DataFrame:
    """Count hospital cell records and drops with a non-blank release time per (IMSI, MSISDN)."""
    is_drop_with_time = is_drop() & is_not_blank("ue_s1release_time")
    records = signalling.select(
        "seci", "imsi", "msisdn", is_drop_with_time.alias("dropped")
    )
    return (
        join_lookup(records, get_hospital_cells(sites), "seci", "inner")
        .groupBy("imsi", "msisdn")
        .agg(
            F.count("*").alias("hospital_records"),
            F.count_if("dropped").alias("hospital_drops"),
        )
    )
