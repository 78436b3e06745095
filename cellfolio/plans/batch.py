"""Full batch job: build three network reports and the subscriber table from nine raw sources."""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellfolio.network.kpi import GSM, LTE, WCDMA, Technology, build_kpi_report
from cellfolio.network.sites import count_listings
from cellfolio.operators.rows import union_by_name
from cellfolio.session import run_concurrently
from cellfolio.sources.layouts import Layout
from cellfolio.sources.locations import InputError, Paths, as_list
from cellfolio.sources.raw import RawFormat, read_raw
from cellfolio.storage.csv_files import write_csv, create_csv_reader
from cellfolio.storage.files import Location
from cellfolio.storage.workspace import cached
from cellfolio.subscribers.persona import (
    PERSONA_LAYOUTS,
    PersonaSources,
    SiteRules,
    build_persona,
)

KPI_DATASETS = {"kpi-2g": GSM, "kpi-3g": WCDMA, "kpi-4g": LTE}
PERSONA_DATASET = "xdr_mr"
DATASETS = (*KPI_DATASETS, PERSONA_DATASET)

_ARGUMENTS_FILE = "_arguments.json"
_FIRST_DAY_FILE = "_first_day.txt"


@dataclass(frozen=True)
class BatchConfig:
    """Settings that determine the output of a batch run.

    Attributes:
        inputs: files, directories or globs for each source, keyed by table name.
        as_of: reference date for computing ages. Defaults to the date the run first started, even
            if it is resumed on a later date.
        persona_in_one_file: write the subscriber table as a single file. The network reports
            have one row per cell and are always written as single files.
    """

    inputs: Mapping[str, Paths]
    as_of: date | None = None
    raw_format: RawFormat = RawFormat()
    rules: SiteRules = SiteRules()
    persona_in_one_file: bool = False

    def open_source(self, spark: SparkSession, layout: Layout) -> DataFrame:
        """Read a source, raising ``InputError`` if it is missing or lacks a column."""
        return read_raw(
            spark, self.inputs.get(layout.name, ()), layout, self.raw_format
        )

    def arguments_of(self, dataset: str) -> str:
        """Return the settings that a dataset depends on, as JSON."""
        arguments = asdict(self) if dataset == PERSONA_DATASET else {}
        arguments["inputs"] = {
            layout.name: as_list(self.inputs.get(layout.name, ()))
            for layout in get_dataset_sources(dataset)
        }
        return json.dumps(arguments, default=str, sort_keys=True)


@dataclass(frozen=True)
class BatchResult:
    """The output datasets, and the names of those skipped because they were already complete."""

    datasets: Mapping[str, DataFrame]
    kept: frozenset[str]

    def dataset_report(self) -> DataFrame:
        """Return each dataset's outcome (``kept`` or ``written``) and row count."""
        return union_by_name(
            *(
                df.agg(
                    F.lit(name).alias("dataset"),
                    F.lit("kept" if name in self.kept else "written").alias("outcome"),
                    F.count("*").alias("row_count"),
                )
                for name, df in self.datasets.items()
            )
        )

    def column_report(self) -> DataFrame:
        """Return the position, row count and non-empty count of each column in each dataset."""
        return union_by_name(
            *(_describe_columns(name, df) for name, df in self.datasets.items())
        )


def get_dataset_sources(dataset: str) -> tuple[Layout, ...]:
    """Return the layouts of the sources that a dataset is built from."""
    return (
        PERSONA_LAYOUTS
        if dataset == PERSONA_DATASET
        else (KPI_DATASETS[dataset].layout,)
    )


def write_kpi_report(
    counters: DataFrame, technology: Technology, output_path: str
) -> DataFrame:
    """Write a technology's KPIs to one CSV file sorted by network unit; return the written rows."""
    report = build_kpi_report(counters, technology)
    return write_csv(report, output_path, order_by=report.columns[:2], single_file=True)


def run_batch(
    spark: SparkSession,
    config: BatchConfig,
    output_root: str,
    *,
    datasets: tuple[str, ...] = DATASETS,
    resume: bool = False,
) -> BatchResult:
    """Write the datasets concurrently, each to its own directory under ``output_root``.

    Inputs and outputs are validated before any write, and existing output is never overwritten.

    Args:
        datasets: the datasets to build; only their sources are required.
        resume: resume an interrupted run. Completed datasets are skipped. Partial output is moved
            to ``_unfinished`` before its dataset is rewritten.
    """
    root = Location(spark, output_root)
    existing = [name for name in datasets if (root / name).exists()]
    if existing and not resume:
        raise FileExistsError(f"{output_root} already holds {', '.join(existing)}")
    start_date_file = root / _FIRST_DAY_FILE
    is_resumed = resume and start_date_file.exists()
    start_date = (
        date.fromisoformat(start_date_file.read_text()) if is_resumed else date.today()
    )
    config = replace(config, as_of=config.as_of or start_date)
    completed = frozenset(
        name for name in existing if (root / f"{name}/_SUCCESS").exists()
    )
    for name in completed:
        arguments_file = root / f"{name}/{_ARGUMENTS_FILE}"
        if (
            arguments_file.exists()
            and arguments_file.read_text() != config.arguments_of(name)
        ):
            raise InputError(
                f"{name} was written with other arguments; see {arguments_file.path}"
            )

    required_layouts = [
        layout
        for name in datasets
        if name not in completed
        for layout in get_dataset_sources(name)
    ]
    source_dfs = run_concurrently(
        spark,
        *(partial(config.open_source, spark, layout) for layout in required_layouts),
    )
    sources = {layout.name: df for layout, df in zip(required_layouts, source_dfs)}
    if PERSONA_DATASET in set(datasets) - completed and not start_date_file.exists():
        start_date_file.publish_text(config.as_of.isoformat())

    def load_or_build_dataset(name: str) -> DataFrame:
        target = root / name
        if name in completed:
            return create_csv_reader(spark).csv(target.path)
        if name in existing:
            target.move_to(root / f"_unfinished/{name}-{uuid4().hex}")
        return _write_dataset(name, sources, config, target)

    output_dfs = run_concurrently(
        spark, *(partial(load_or_build_dataset, name) for name in datasets)
    )
    return BatchResult(dict(zip(datasets, output_dfs)), completed)


def _write_dataset(
    name: str, sources: Mapping[str, DataFrame], config: BatchConfig, target: Location
) -> DataFrame:
    inputs = [sources[layout.name] for layout in get_dataset_sources(name)]
    if name == PERSONA_DATASET:
        output_df = _write_persona(PersonaSources(*inputs), config, target.path)
    else:
        output_df = write_kpi_report(*inputs, KPI_DATASETS[name], target.path)
    (target / _ARGUMENTS_FILE).publish_text(config.arguments_of(name))
    return output_df


def _write_persona(
    sources: PersonaSources, config: BatchConfig, output_path: str
) -> DataFrame:
    # The drop and coverage steps each check the size of these counts and then join them. Spark
    # matches cached data by plan, so the site list is parsed and aggregated once for all four uses.
    with cached(count_listings(sources.sites)):
        persona = build_persona(sources, config.as_of, config.rules)
        return write_csv(persona, output_path, single_file=config.persona_in_one_file)


def _describe_columns(dataset: str, df: DataFrame) -> DataFrame:
    non_empty_counts = [
        F.expr(f"count_if(cast(`{name}` AS STRING) != '')") for name in df.columns
    ]
    column_names = F.lit([name.lower() for name in df.columns])
    return (
        df.agg(
            F.count("*").alias("row_count"), F.array(*non_empty_counts).alias("filled")
        )
        .select("row_count", F.posexplode("filled").alias("place", "filled_count"))
        .select(
            F.lit(dataset).alias("dataset"),
            F.get(column_names, "place").alias("column_name"),
            (F.col("place") + 1).alias("column_no"),
            "row_count",
            "filled_count",
        )
    )
