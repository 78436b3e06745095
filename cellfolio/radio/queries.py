"""Coverage reports over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from cellfolio.radio import coverage, grid
from cellfolio.radio.habits import infer_home_and_work_cells
from cellfolio.radio.reach import compute_cell_reach, validate_cell_positions
from cellfolio.radio.site_plan import plan_sites
from cellfolio.sources.layouts import MEASUREMENTS, SITES
from cellfolio.sources.tables import read_table, read_tables


def radio_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the subscriber table's signal band, mean signal and indoor metrics per SIM."""
    return coverage.sim_coverage(*read_tables(spark, tables_dir, MEASUREMENTS, SITES))


def radio_coverage_unique_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return coverage per SIM with site listings deduplicated, so each sample counts once."""
    samples, sites = read_tables(spark, tables_dir, MEASUREMENTS, SITES)
    totals = coverage.compute_coverage_totals(samples, sites, dedupe_sites=True)
    return coverage.compute_coverage_metrics(totals, "samples")


def coverage_by_scenario(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return signal quality by city, scenario and site type, including all subtotals."""
    return coverage.build_coverage_cube(
        *read_tables(spark, tables_dir, MEASUREMENTS, SITES)
    )


def coverage_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return signal metrics and the dominant serving cell per grid square (about 100 metres)."""
    return grid.build_signal_map(read_table(spark, tables_dir, MEASUREMENTS))


def weak_coverage_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return coverage holes formed by adjacent weak squares, with their affected SIM counts."""
    return grid.find_weak_regions(read_table(spark, tables_dir, MEASUREMENTS))


def weak_square_nearest_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find each weak square's nearest cell, to choose between tuning a site and building one."""
    return grid.find_nearest_cells(*read_tables(spark, tables_dir, MEASUREMENTS, SITES))


def new_site_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Propose new site locations, ranked by the additional weak samples each would cover."""
    return plan_sites(read_table(spark, tables_dir, MEASUREMENTS))


def overshooting_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return serving distance statistics per cell and flag overshooting cells."""
    return compute_cell_reach(*read_tables(spark, tables_dir, MEASUREMENTS, SITES))


def site_position_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate cell positions from samples, to fill in and correct site list coordinates."""
    return validate_cell_positions(*read_tables(spark, tables_dir, MEASUREMENTS, SITES))


def home_work_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each SIM's most frequent cell at night and in working hours, with its mean RSRP."""
    return infer_home_and_work_cells(read_table(spark, tables_dir, MEASUREMENTS))
