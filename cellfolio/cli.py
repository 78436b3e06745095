"""Network quality reports and subscriber tables from a mobile operator's raw data."""

import inspect
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Collection, Sequence
from datetime import date
from typing import get_args

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cellfolio.catalogue import STREAM_JOBS, TABLE_JOBS
from cellfolio.ingest import feeds
from cellfolio.ingest.customers import load_contracts
from cellfolio.ingest.tables import import_tables
from cellfolio.plans.batch import DATASETS, BatchConfig, run_batch
from cellfolio.session import build_session
from cellfolio.sources.layouts import FEEDS, SOURCES
from cellfolio.sources.locations import InputError
from cellfolio.sources.probes import ShortLinePolicy, read_landed_lines, read_lines
from cellfolio.sources.raw import RawFormat, read_raw
from cellfolio.storage.csv_files import write_csv
from cellfolio.storage.parquet_files import write_table
from cellfolio.storage.store import Store
from cellfolio.streaming.files import stream_files
from cellfolio.subscribers.persona import SiteRules

_SOURCE_NAMES = [layout.name for layout in SOURCES]
_WRITERS = {"parquet": write_table, "csv": write_csv}

# CLI options for the parameters a table job may take besides ``spark`` and ``tables_dir``.
_JOB_OPTIONS = {
    "output": {
        "required": True,
        "help": "the folder in which the job keeps its own tables",
    },
    "as_of": {
        "type": date.fromisoformat,
        "help": "the day on which ages are taken (%(default)s)",
    },
    "seed": {"type": int, "help": "the same seed gives the same draw"},
    "model": {"required": True, "help": "the model folder of an earlier training run"},
    "statement": {"help": "the SQL to run"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command in its own Spark session and return the exit status."""
    args = build_parser().parse_args(argv)
    spark = build_session(f"cellfolio {args.command}")
    try:
        return execute(spark, args)
    finally:
        spark.stop()


def execute(spark: SparkSession, args: Namespace) -> int:
    """Run a parsed command, reporting invalid paths, columns or SQL without a traceback."""
    try:
        args.action(spark, args)
    except (InputError, FileExistsError, FileNotFoundError, AnalysisException) as exc:
        print(f"cellfolio: {exc}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(prog="cellfolio", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, action, add_options in (
        ("batch", _run_batch, _add_batch_options),
        ("import", _run_import, _add_import_options),
        ("load", _run_load, _add_load_options),
        ("run", _run_table_job, _add_table_job_options),
        ("stream", _run_stream_job, _add_stream_job_options),
        ("compact", _run_compaction, _add_store_option),
    ):
        subparser = subparsers.add_parser(name, **_help_from_docstring(action))
        subparser.set_defaults(action=action)
        add_options(subparser)
    return parser


def _run_batch(spark: SparkSession, args: Namespace) -> None:
    """Write the three network reports and the subscriber table from the raw sources."""
    rules = SiteRules(args.dedupe_sites, args.hospital_only)
    config = BatchConfig(
        _group_paths_by_name(args.input),
        args.as_of,
        _raw_format_from_args(args),
        rules,
        args.one_file,
    )
    result = run_batch(
        spark, config, args.output, datasets=tuple(args.datasets), resume=args.resume
    )
    report_df = (
        result.column_report() if args.column_report else result.dataset_report()
    )
    report_df.show(100, truncate=False)


def _add_batch_options(parser: ArgumentParser) -> None:
    _add_raw_input_options(parser)
    parser.add_argument("--output", required=True, help="gets one folder per dataset")
    parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="the day on which ages are taken (the run's first)",
    )
    parser.add_argument("--datasets", nargs="+", choices=DATASETS, default=DATASETS)
    for flag, help_text in {
        "--resume": "keep the finished datasets of a run that stopped",
        "--one-file": "write the subscriber table as a single file",
        "--dedupe-sites": "count records once even if their cell is listed several times",
        "--hospital-only": "count only drops in hospital cells as emergency drops",
        "--column-report": "account for every column written, not only for the datasets",
    }.items():
        parser.add_argument(flag, action="store_true", help=help_text)


def _run_import(spark: SparkSession, args: Namespace) -> None:
    """Convert raw sources to the directory of Parquet tables that the run command reads."""
    input_paths = _group_paths_by_name(args.input)
    landed_paths = _group_paths_by_name(args.landed)
    print(
        *import_tables(
            spark, args.tables, input_paths, landed_paths, _raw_format_from_args(args)
        ),
        sep="\n",
    )


def _add_import_options(parser: ArgumentParser) -> None:
    _add_raw_input_options(parser)
    _add_named_paths_option(parser, "--landed", FEEDS)
    parser.add_argument(
        "--tables", required=True, help="the folder to write the tables to"
    )


def _run_load(spark: SparkSession, args: Namespace) -> None:
    """Load one type of raw file into a warehouse table, accounting for every line."""
    if args.kind == "contracts":
        loaded_df = load_contracts(spark, args.paths, args.output)
    elif args.kind == "http":
        loaded_df = feeds.load_http(
            read_landed_lines(spark, args.paths, "http"), args.output
        )
    elif args.kind == "mme":
        loaded_df = feeds.load_signalling(
            read_lines(spark, args.paths, FEEDS["mme"]), args.output
        )
    else:
        lines_df = read_lines(spark, args.paths, FEEDS["mr"])
        loaded_df = feeds.load_measurements(lines_df, args.output, args.fail_on_short)
    print(f"{args.output} holds {loaded_df.count()} records")


def _add_load_options(parser: ArgumentParser) -> None:
    parser.add_argument("kind", choices=[*FEEDS, "contracts"])
    parser.add_argument("paths", nargs="+", help="files, folders or globs")
    parser.add_argument("--output", required=True, help="the folder of the table")
    parser.add_argument(
        "--fail-on-short", action="store_true", help="stop at a short mr line"
    )


def _run_table_job(spark: SparkSession, args: Namespace) -> None:
    """Run a report, audit, model or maintenance job over a directory of Parquet tables."""
    options = {
        name: value for name, value in vars(args).items() if name in _JOB_OPTIONS
    }
    _save_or_show(TABLE_JOBS[args.job](spark, args.tables, **options), args)


def _add_table_job_options(parser: ArgumentParser) -> None:
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in TABLE_JOBS.items():
        subparser = subparsers.add_parser(name, **_help_from_docstring(job))
        subparser.add_argument(
            "--tables", required=True, help="the folder of Parquet tables"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            flag = "--" + parameter.name.replace("_", "-")
            subparser.add_argument(
                flag, default=parameter.default, **_JOB_OPTIONS[parameter.name]
            )
        _add_output_options(subparser)


def _run_stream_job(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a stored table as files arrive in landing directories."""
    job, paths = STREAM_JOBS[args.job], vars(args)
    input_dfs = [
        stream_files(
            spark, paths[layout.name], layout, args.files, args.max_batch_bytes
        )
        for layout in job.streamed
    ]
    for layout in job.static:
        path = paths[layout.name]
        is_raw = args.files == "raw"
        input_dfs.append(
            read_raw(spark, path, layout) if is_raw else spark.read.parquet(path)
        )
    job.module.start(*input_dfs, args.store, args.every).awaitTermination()
    _save_or_show(job.module.current(spark, args.store), args)


def _add_stream_job_options(parser: ArgumentParser) -> None:
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in STREAM_JOBS.items():
        subparser = subparsers.add_parser(name, **_help_from_docstring(job.module))
        for layout in (*job.streamed, *job.static):
            flag = "--" + layout.name.replace("_", "-")
            subparser.add_argument(
                flag, required=True, metavar="PATH", help="a folder or glob"
            )
        subparser.add_argument("--files", choices=["parquet", "raw"], default="parquet")
        subparser.add_argument(
            "--every", help='such as "5 minutes"; else stop when caught up'
        )
        subparser.add_argument(
            "--max-batch-bytes", type=int, help="work off a backlog in pieces"
        )
        _add_store_option(subparser)
        _add_output_options(subparser)


def _run_compaction(spark: SparkSession, args: Namespace) -> None:
    """Compact a store's small files between runs and list its superseded directories."""
    store = Store(spark, args.store)
    if not store.version:
        raise FileNotFoundError(f"{args.store} is not a store")
    store.compact()
    store.commit()
    for folder in store.superseded_folders():
        print(folder)


def _add_store_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--store", required=True, help="the folder of the stored tables"
    )


def _save_or_show(df: DataFrame, args: Namespace) -> None:
    if args.save:
        _WRITERS[args.format](df, args.save)
    else:
        df.show(truncate=40)


def _add_output_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--save", help="write the result to this new folder; else show its start"
    )
    parser.add_argument("--format", choices=list(_WRITERS), default="parquet")


def _raw_format_from_args(args: Namespace) -> RawFormat:
    return RawFormat(args.short_lines, tuple(args.null_value))


def _add_raw_input_options(parser: ArgumentParser) -> None:
    _add_named_paths_option(parser, "--input", _SOURCE_NAMES)
    parser.add_argument(
        "--short-lines",
        choices=get_args(ShortLinePolicy),
        default="null",
        help="whether a probe line with too few fields is filled up, dropped or an error",
    )
    parser.add_argument(
        "--null-value",
        action="append",
        default=[],
        help="a probe field text to read as null",
    )


def _add_named_paths_option(
    parser: ArgumentParser, flag: str, names: Collection[str]
) -> None:
    names_text = ", ".join(names)

    def parse_named_path(text: str) -> tuple[str, str]:
        name, _, path = text.partition("=")
        if name not in names or not path:
            raise ArgumentTypeError(
                f"expected NAME=PATH with one of the names {names_text}"
            )
        return name, path

    parser.add_argument(
        flag,
        type=parse_named_path,
        action="append",
        default=[],
        metavar="NAME=PATH",
        help=f"a file, folder or glob for one of {names_text}; may be repeated",
    )


def _group_paths_by_name(
    named_paths: Sequence[tuple[str, str]],
) -> dict[str, list[str]]:
    paths: dict[str, list[str]] = {}
    for name, path in named_paths:
        paths.setdefault(name, []).append(path)
    return paths


def _help_from_docstring(obj: object) -> dict[str, str]:
    docstring = inspect.getdoc(obj) or ""
    return {"help": docstring.partition("\n")[0], "description": docstring}
