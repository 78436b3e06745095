"""Deduplication of the site list to one row per cell.

The raw list has duplicate cells, sometimes with conflicting attributes, so a direct join fans out.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from cellfolio.functions.geo import is_valid_position, position
from cellfolio.functions.text import numeric

# The sitetype value for indoor cells, and the Chinese word for "hospital" in the scenario column.
INDOOR = "INDOOR"
HOSPITAL = "医院"

UNKNOWN = "unknown"


def count_listings(sites: DataFrame) -> DataFrame:
    """Count the total, indoor and hospital listings per cell."""
    return _group_by_cell(sites).agg(*_listing_count_aggs())


def get_cell_labels(sites: DataFrame, *columns: str) -> DataFrame:
    """Return the minimum non-null value of each given column per cell."""
    return _group_by_cell(sites).agg(*(F.min(name).alias(name) for name in columns))


def get_listed_positions(sites: DataFrame) -> DataFrame:
    """Return the ``eci`` and ``place`` of every listing that has a valid position."""
    return sites.select("eci", _valid_position().alias("place")).dropna()


def build_cell_master(sites: DataFrame) -> DataFrame:
    """Deduplicate the site list by cell, setting ``conflicting`` if a cell's listings differ.

    Keeps the valid position with the smallest longitude, breaking ties by smallest latitude.
    """
    attributes = F.struct("city", "sitetype", "scenario", "longitude", "latitude")
    cells = _group_by_cell(sites).agg(
        *_listing_count_aggs(),
        (F.min(attributes) != F.max(attributes)).alias("conflicting"),
        F.min("city").alias("city"),
        F.min(_valid_position()).alias("place"),
    )
    return cells.select(
        "eci",
        "listings",
        "conflicting",
        (F.col("indoor_listings") > 0).alias("is_indoor"),
        (F.col("hospital_listings") > 0).alias("is_hospital"),
        "city",
        "place.*",
    )


def _group_by_cell(sites: DataFrame) -> GroupedData:
    return sites.filter(F.isnotnull("eci")).groupBy("eci")


def _listing_count_aggs() -> list[Column]:
    return [
        F.count("*").alias("listings"),
        F.count_if(F.col("sitetype") == INDOOR).alias("indoor_listings"),
        F.count_if(F.col("scenario").contains(HOSPITAL)).alias("hospital_listings"),
    ]


def _valid_position() -> Column:
    coordinates = numeric("longitude"), numeric("latitude")
    return F.when(is_valid_position(*coordinates), position(*coordinates))
