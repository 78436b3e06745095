"""End-to-end CLI tests, from raw input files to written output. All test data is synthetic."""

import csv
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest

from cellfolio import cli
from cellfolio.catalogue import STREAM_JOBS, TABLE_JOBS
from cellfolio.network.kpi import TECHNOLOGIES
from cellfolio.plans.batch import DATASETS, BatchConfig
from cellfolio.sources.layouts import BILLING, CONTRACTS, FEEDS, SITES
from tests.support import (
    counted,
    drop,
    make_probe_line,
    collect_sorted_rows,
    make_probe_timestamp,
    write_export,
)

TARIFF = ' 融合, "family"\nplan '


@pytest.fixture
def command(spark):
    return lambda *args: cli.execute(
        spark, cli.build_parser().parse_args(list(map(str, args)))
    )


@pytest.fixture(scope="module")
def raw(tmp_path_factory):
    """Write a raw file for each of the nine sources and return the paths keyed by table name."""
    raw_dir = tmp_path_factory.mktemp("raw")
    exports = [
        (
            CONTRACTS,
            [{"msisdn": "100", "birthday": "19900101", "package_name": TARIFF}],
        ),
        (BILLING, [{"msisdn": "100", "arpu": "12.5", "bill_network": "4G"}]),
        (SITES, [{"eci": "258", "sitetype": "INDOOR", "scenario": "医院"}] * 2),
    ]
    for technology in TECHNOLOGIES:
        counters = dict.fromkeys(technology.counters, "5") | {
            "period_start": "2018-03-29 10:00:00"
        }
        unit_keys = [("9", "1"), ("10", "10"), ("10", "9")]
        exports.append(
            (
                technology.layout,
                [counters | dict(zip(technology.unit, key)) for key in unit_keys],
            )
        )
    for layout, rows in exports:
        write_export(raw_dir / layout.name, layout, *rows)

    subscriber_ids = {"msisdn": "100", "imsi": "x"}
    for feed, fields in {
        "mr": {"s_cell_id": "258", "xdr_imsi": "x", "s_rsrp": "-90"},
        "mme": drop(seci="258", **subscriber_ids),
        "http": {
            "starttime": make_probe_timestamp("10:00"),
            "app_type": "9",
            "uri": '/"\\',
            **subscriber_ids,
        },
    }.items():
        (raw_dir / FEEDS[feed].name).write_text(
            make_probe_line(feed, **fields) + "\nbroken\n"
        )
    return {path.name: path for path in raw_dir.iterdir()}


@pytest.fixture
def rows_read():
    """Yield accumulators counting the rows read from each source that a batch opens."""
    counts = {}
    original_open_source = BatchConfig.open_source

    def open_source_with_counter(batch, spark, layout):
        source_df, counts[layout.name] = counted(
            original_open_source(batch, spark, layout)
        )
        return source_df

    with patch.object(BatchConfig, "open_source", open_source_with_counter):
        yield counts


def inputs(source_paths):
    return [
        arg
        for name, path in source_paths.items()
        for arg in ("--input", f"{name}={path}")
    ]


def read_single_csv(directory):
    [path] = directory.glob("*.csv")
    with path.open(encoding="utf-8", newline="") as file:
        return list(csv.DictReader(file))


def get_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("*")}


def test_batch_writes_four_datasets_and_never_overwrites(
    command, raw, tmp_path, capsys
):
    args = [
        "batch",
        *inputs(raw),
        "--output",
        tmp_path,
        "--as-of",
        "2018-05-03",
        "--one-file",
    ]
    assert command(*args, "--column-report") == 0
    assert capsys.readouterr().out.count("|xdr_mr") == 43

    unit_keys = {
        name: [
            " ".join(list(row.values())[:2]) for row in read_single_csv(tmp_path / name)
        ]
        for name in DATASETS[:3]
    }
    assert unit_keys["kpi-2g"] == ["10 9", "10 10", "9 1"]
    assert unit_keys["kpi-3g"] == unit_keys["kpi-4g"] == ["10 10", "10 9", "9 1"]
    [subscriber] = read_single_csv(tmp_path / "xdr_mr")
    expected = {
        "age": "28",
        "2i2c": TARIFF,
        "arpu_t": "12.5",
        "shopping": "1",
        "indoor": "100.0",
    }
    assert (
        subscriber.items() >= expected.items() and subscriber["emergency_drop"] == "2"
    )

    mtimes_before = get_file_mtimes(tmp_path)
    assert command(*args) == 1
    assert "already holds" in capsys.readouterr().err
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_batch_reads_sites_with_duplicates_and_nulls_once(
    command, raw, rows_read, tmp_path
):
    hospital = {"eci": "258", "sitetype": "INDOOR", "scenario": "医院"}
    site_rows = [
        hospital,
        hospital,
        hospital | {"eci": None},
        {"eci": "258"},
        {"eci": "258"},
        {},
    ]
    sources = {
        **raw,
        SITES.name: write_export(tmp_path / "sites.csv", SITES, *site_rows),
    }
    args = ["batch", *inputs(sources), "--output", tmp_path, "--one-file"]
    assert command(*args, "--datasets", "xdr_mr") == 0

    [subscriber] = read_single_csv(tmp_path / "xdr_mr")
    assert (subscriber["emergency_drop"], subscriber["indoor"]) == ("2", "50.0")
    assert rows_read[SITES.name].value == len(site_rows)


def test_batch_writes_nothing_if_an_input_is_invalid(command, raw, tmp_path, capsys):
    invalid_sources = {**raw, BILLING.name: raw[SITES.name]}
    assert command("batch", *inputs(invalid_sources), "--output", tmp_path) == 1
    assert "lacks the column(s) msisdn" in capsys.readouterr().err
    assert not get_file_mtimes(tmp_path)


def test_resume_preserves_original_as_of_date(command, raw, tmp_path):
    args = ["batch", *inputs(raw), "--output", tmp_path, "--one-file"]
    with patch("cellfolio.plans.batch.date", wraps=date) as mock_date:
        mock_date.today.return_value = date(2018, 5, 3)
        assert command(*args, "--datasets", "xdr_mr") == 0
    assert command(*args, "--resume") == 0
    assert read_single_csv(tmp_path / "xdr_mr")[0]["age"] == "28" and read_single_csv(
        tmp_path / "kpi-2g"
    )


def test_resume_skips_completed_datasets_and_rebuilds_the_rest(command, raw, tmp_path):
    args = [
        "batch",
        *inputs(raw),
        "--output",
        tmp_path,
        "--as-of",
        "2018-05-03",
        "--dedupe-sites",
    ]
    assert command(*args, "--datasets", "kpi-2g", "kpi-3g") == 0
    partial_run_mtimes = get_file_mtimes(tmp_path)
    (tmp_path / "kpi-4g").mkdir()
    (tmp_path / "kpi-4g/part-00000.csv").write_text("lncel_enb_id,lncel")

    assert command(*args, "--resume") == 0
    assert get_file_mtimes(tmp_path).items() >= partial_run_mtimes.items()
    assert len(read_single_csv(tmp_path / "kpi-4g")) == 3
    assert [row["emergency_drop"] for row in read_single_csv(tmp_path / "xdr_mr")] == [
        "1"
    ]

    full_run_mtimes = get_file_mtimes(tmp_path)
    assert command(*args, "--resume") == 0
    assert command(*args, "--resume", "--hospital-only") == 1
    assert get_file_mtimes(tmp_path) == full_run_mtimes


def test_resume_reads_sources_once_and_only_for_missing_datasets(
    command, raw, rows_read, tmp_path
):
    args = ["batch", *inputs(raw), "--output", tmp_path]
    assert command(*args, "--datasets", "kpi-2g", "kpi-3g") == 0
    rows_read.clear()

    assert command(*args, "--resume") == 0
    expected = {"lte_counters": 3, CONTRACTS.name: 1, BILLING.name: 1, SITES.name: 2}
    expected |= {layout.name: 2 for layout in FEEDS.values()}
    assert {name: count.value for name, count in rows_read.items()} == expected


def test_reports_run_on_imported_tables(spark, command, raw, tmp_path):
    table_args = ["--tables", tmp_path / "tables"]
    import_args = [
        "import",
        *inputs(raw),
        "--landed",
        f"mr={raw['mro_locate']}",
        *table_args,
    ]
    assert command("run", "subscriber_profile", *table_args) == 1
    assert command(*import_args) == 0
    assert command(*import_args) == 1

    csv_args = ["--save", tmp_path / "profiles", "--format", "csv"]
    assert (
        command(
            "run", "subscriber_profile", *table_args, "--as-of", "2020-06-01", *csv_args
        )
        == 0
    )
    [profile] = read_single_csv(tmp_path / "profiles")
    assert (profile["age"], profile["2i2c"]) == ("30", TARIFF)
    assert (
        command("run", "probe_file_audit", *table_args, "--save", tmp_path / "audit")
        == 0
    )
    audit_df = spark.read.parquet(str(tmp_path / "audit"))
    assert collect_sorted_rows(audit_df, "line_count", "short_lines") == [(2, 1)]


@pytest.mark.parametrize(
    ("kind", "loaded"), [("mr", 2), ("mme", 1), ("http", 1), ("contracts", 1)]
)
def test_load_reports_record_count(command, raw, tmp_path, capsys, kind, loaded):
    source = FEEDS.get(kind, CONTRACTS).name
    assert command("load", kind, raw[source], "--output", tmp_path / "table") == 0
    assert f"holds {loaded} records" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("job", "rows"), [("lte_kpi", 3), ("sim_coverage", 2), ("payments_near_drops", 1)]
)
def test_streams_read_raw_files_and_resume_after_compaction(
    spark, command, raw, tmp_path, job, rows
):
    store_args = ["--store", tmp_path / "store"]
    args = ["stream", job, "--files", "raw", *store_args]
    for layout in (*STREAM_JOBS[job].streamed, *STREAM_JOBS[job].static):
        args += ["--" + layout.name.replace("_", "-"), f"{raw[layout.name]}*"]
    assert command("compact", *store_args) == 1
    assert command(*args) == 0
    assert command("compact", *store_args) == 0
    assert command(*args, "--save", tmp_path / "result") == 0
    assert spark.read.parquet(str(tmp_path / "result")).count() == rows


@pytest.mark.parametrize(
    ("name", "jobs"), [("run", TABLE_JOBS), ("stream", STREAM_JOBS)]
)
def test_help_and_readme_list_every_job(capsys, name, jobs):
    with pytest.raises(SystemExit):
        cli.main([name, "--help"])
    help_text = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        job for job in jobs if job not in help_text or f"`{job}`" not in readme
    ] == []
