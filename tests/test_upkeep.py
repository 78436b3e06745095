"""Tests for incremental loads and table maintenance on synthetic data: reruns, late files and failures."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from cellfolio.ingest import feeds
from cellfolio.ingest.customers import cast_contract_columns
from cellfolio.plans import (
    customer_exports,
    daily_coverage,
    http_increments,
    persona_upkeep,
)
from cellfolio.plans.erasure import ERASED_LAYOUTS, erase_churned_subscribers
from cellfolio.sources.layouts import (
    BILLING,
    CONTRACTS,
    HTTP,
    MEASUREMENTS,
    PROBE_LINES,
    SIGNALLING,
    SITES,
)
from cellfolio.storage.store import Store
from cellfolio.subscribers.persona import PersonaSources
from cellfolio.traffic.quality import summarise_http
from tests.support import (
    drop,
    make_probe_file_rows,
    make_probe_line,
    create_source_df,
    collect_sorted_rows,
    count_rows_written,
    make_probe_timestamp,
    stopping_at_commit,
)

JANUARY = date(2018, 1, 31)
FEBRUARY = date(2018, 2, 28)
MARCH = date(2018, 3, 31)


@pytest.fixture
def store(tmp_path):
    return str(tmp_path / "store")


def test_signalling_lines_are_loaded_or_quarantined(spark, tmp_path):
    complete_lines = [
        make_probe_line("mme", imsi="\\N", ds="20180329"),
        make_probe_line("mme", imsi=" x", ds="../a"),
    ]
    lines_df = create_source_df(
        spark,
        PROBE_LINES,
        *make_probe_file_rows("a", "mme", *complete_lines, "", "a\t\t"),
    )
    loaded_df = feeds.load_signalling(lines_df.select("raw_line"), str(tmp_path))
    loaded_rows = collect_sorted_rows(loaded_df, "imsi", "msisdn", "ds")
    assert loaded_rows == [(None, None, "20180329"), (" x", None, "../a")]
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "quarantine"))) == [
        ("", 1),
        ("a\t\t", 3),
    ]
    partition_dirs = {path.name for path in tmp_path.glob("records/ds_day=*")}
    assert partition_dirs == {"ds_day=20180329", "ds_day=undated"}


def test_http_files_are_loaded_once(spark, store):
    valid_line = make_probe_line(
        "http",
        starttime=make_probe_timestamp("10:00"),
        data_dl=" 1e3",
        app_type="9.0",
        endtime="0",
    )
    first_file_rows = make_probe_file_rows(
        "a",
        "http",
        valid_line,
        make_probe_timestamp("10:00"),
        make_probe_line("http", starttime="0"),
    )
    feeds.load_http(create_source_df(spark, PROBE_LINES, *first_file_rows), store)
    both_files_df = create_source_df(
        spark,
        PROBE_LINES,
        *first_file_rows,
        *make_probe_file_rows("b", "http", valid_line),
    )
    feeds.load_http(both_files_df, store)

    columns = ("file_name", "line_no", "data_dl", "app_type", "endtime", "host")
    loaded_rows = collect_sorted_rows(feeds.load_http(both_files_df, store), *columns)
    assert loaded_rows == [
        (file_name, 1, 1000, "9.0", None, None) for file_name in "ab"
    ]
    quarantine_df = Store(spark, store).read(feeds.QUARANTINE)
    assert collect_sorted_rows(quarantine_df, "line_no", "reason") == [
        (2, "short"),
        (3, "bad_time"),
    ]


def test_compaction_overwrites_only_input_date_partitions(spark, store):
    def make_http_record(day, host):
        return {"ds": day, "host": host, "data_dl": "5"}

    invalid_date_rows = [
        make_http_record("?", host) for host in (None, None, "", "\\N")
    ]
    feeds.compact_http(
        create_source_df(
            spark, HTTP, make_http_record("20180329", "old"), *invalid_date_rows
        ),
        store,
    )
    report_df = feeds.compact_http(
        create_source_df(spark, HTTP, *[make_http_record("20180329", "new")] * 3), store
    )
    assert collect_sorted_rows(report_df) == [("20180329", None, 3, 1, 2, 5)]
    compacted_df = Store(spark, store).read(feeds.COMPACTED_HTTP)
    assert collect_sorted_rows(compacted_df, "host") == [
        (None,),
        ("",),
        ("\\N",),
        ("new",),
    ]


def test_compaction_preserves_undated_records_from_earlier_runs(spark, store):
    feeds.compact_http(
        create_source_df(spark, HTTP, {"host": "first"}, {"host": "both"}), store
    )
    feeds.compact_http(
        create_source_df(spark, HTTP, {"host": "both"}, {"host": "second"}), store
    )
    compacted_df = Store(spark, store).read(feeds.COMPACTED_HTTP)
    assert collect_sorted_rows(compacted_df, "host") == [
        ("both",),
        ("first",),
        ("second",),
    ]


def test_export_date_formats_are_normalised(spark):
    expected_dates = dict.fromkeys(
        ["19850307", "19850307x", "1985-3-7", "1985-03-07 0:00"], date(1985, 3, 7)
    )
    expected_dates |= dict.fromkeys(
        ["00000307", "1985-02-30", "1985-03-07T00", "7.3.1985"]
    )
    contracts_df = create_source_df(
        spark,
        CONTRACTS,
        *({"msisdn": raw_date, "birthday": raw_date} for raw_date in expected_dates),
    )
    assert (
        dict(
            collect_sorted_rows(
                cast_contract_columns(contracts_df), "msisdn", "birthday"
            )
        )
        == expected_dates
    )


def test_http_metrics_merge_is_idempotent_and_recovers_from_failure(spark, store):
    outcomes = [("1", "200"), ("2", "500"), ("2", "500"), (None, "200"), (None, "500")]
    payment = {"app_type": "9", "first_packet_latency": "10"}
    http_df = create_source_df(
        spark,
        HTTP,
        *({"ds": ds, "http_status": status, **payment} for ds, status in outcomes),
    )
    initial_df = http_df.filter(F.col("ds") == "2")

    assert http_increments.merge_deliveries(initial_df, store)
    with stopping_at_commit():
        http_increments.merge_deliveries(http_df, store)
    assert collect_sorted_rows(
        http_increments.read_current_metrics(spark, store)
    ) == collect_sorted_rows(summarise_http(initial_df))

    assert http_increments.merge_deliveries(http_df, store)
    assert not http_increments.merge_deliveries(http_df, store)
    assert collect_sorted_rows(
        http_increments.read_current_metrics(spark, store)
    ) == collect_sorted_rows(summarise_http(http_df))


def test_backfill_rewrites_only_affected_partitions(spark, store):
    sample = {"s_cell_id": "1", "xdr_imsi": "x", "s_rsrp": "-100", "ds": "20180329"}
    daily_coverage.create(
        create_source_df(spark, MEASUREMENTS, sample, sample | {"ds": "20180330"}),
        store,
    )
    unaffected_files = (
        Store(spark, store)
        .read(daily_coverage.DAILY_COVERAGE, ["20180330"])
        .inputFiles()
    )

    late_line = make_probe_line("mr", **sample | {"s_rsrp": "-120"})
    late_df = create_source_df(
        spark, PROBE_LINES, *make_probe_file_rows("late", "mr", late_line, "short")
    )
    assert daily_coverage.backfill(late_df, store) == ["20180329"]
    assert daily_coverage.backfill(late_df, store) == []

    coverage_df = daily_coverage.read_current_coverage(spark, store)
    assert collect_sorted_rows(coverage_df) == [
        ("20180329", "1", 2, 1, 1, -110),
        ("20180330", "1", 1, 0, 1, -100),
    ]
    assert set(unaffected_files) < set(coverage_df.inputFiles())


def test_late_files_update_each_affected_msisdn_exactly_once(spark, store):
    sources = PersonaSources(
        contracts=create_source_df(
            spark, CONTRACTS, *({"msisdn": msisdn} for msisdn in "abcd")
        ),
        billing=create_source_df(spark, BILLING),
        http=create_source_df(spark, HTTP),
        signalling=create_source_df(
            spark, SIGNALLING, *(drop(msisdn=msisdn, imsi="x") for msisdn in "ab")
        ),
        samples=create_source_df(
            spark, MEASUREMENTS, {"xdr_imsi": "x", "s_rsrp": "-100"}
        ),
        sites=create_source_df(spark, SITES),
    )
    late_df = create_source_df(
        spark,
        PROBE_LINES,
        *make_probe_file_rows(
            "1", "mr", make_probe_line("mr", xdr_imsi="x", s_rsrp="-80"), "short"
        ),
        *make_probe_file_rows(
            "2", "mme", make_probe_line("mme", **drop(msisdn="c", imsi="y"))
        ),
    )

    def collect_persona_rows():
        persona_df = persona_upkeep.read_current_persona(spark, store)
        return collect_sorted_rows(
            persona_df, "msisdn", "imsi", "emergency_drop", "avg_rspr"
        )

    persona_upkeep.create(sources, MARCH, store)
    rows_before = collect_persona_rows()
    with stopping_at_commit():
        persona_upkeep.refresh(late_df, sources.sites, store)
    assert collect_persona_rows() == rows_before

    assert persona_upkeep.refresh(late_df, sources.sites, store)
    assert not persona_upkeep.refresh(late_df, sources.sites, store)
    shared_imsi_rows = [("a", "x", 1, -90), ("b", "x", 1, -90)]
    assert collect_persona_rows() == [
        *shared_imsi_rows,
        ("c", "y", 1, None),
        ("d", None, None, None),
    ]
    assert collect_sorted_rows(
        Store(spark, store).read(persona_upkeep.QUARANTINE), "raw_line"
    ) == [("short",)]


def test_refresh_writes_only_changed_msisdns(spark, store):
    contracts_df = create_source_df(
        spark, CONTRACTS, *({"msisdn": str(msisdn)} for msisdn in range(10_000))
    )
    empty_dfs = [
        create_source_df(spark, layout)
        for layout in (BILLING, HTTP, SIGNALLING, MEASUREMENTS, SITES)
    ]
    persona_upkeep.create(PersonaSources(contracts_df, *empty_dfs), MARCH, store)
    late_rows = make_probe_file_rows(
        "1", "http", *(make_probe_line("http", msisdn=str(n)) for n in range(100))
    )
    persona_upkeep.refresh(
        create_source_df(spark, PROBE_LINES, *late_rows), empty_dfs[-1], store
    )
    assert count_rows_written(f"{store}/persona", version=2) == 100
    persona_df = persona_upkeep.read_current_persona(spark, store)
    assert persona_df.selectExpr("count(*)", "count(games)").first() == (10_000, 100)


def make_contract_record(msisdn, export_date, tariff, on_net=None):
    details = {"package_name": tariff, "on_net": on_net}
    return {"msisdn": msisdn, "payment_day": f"{export_date:%Y%m%d}", **details}


def test_older_export_does_not_overwrite_newer_data_or_restore_churned_customers(
    spark, store
):
    newer_rows = [
        make_contract_record("stays", MARCH, "new"),
        make_contract_record("leaves", FEBRUARY, "new", "否"),
        {},
    ]
    older_rows = [
        make_contract_record(msisdn, JANUARY, "old")
        for msisdn in ("stays", "leaves", "absent later")
    ]
    with stopping_at_commit(after=2):
        customer_exports.merge_customers(
            create_source_df(spark, CONTRACTS, *newer_rows), store
        )

    all_exports_df = create_source_df(spark, CONTRACTS, *newer_rows, *older_rows)
    assert customer_exports.merge_customers(all_exports_df, store) == [JANUARY, MARCH]
    assert customer_exports.merge_customers(all_exports_df, store) == []
    current_rows = collect_sorted_rows(
        customer_exports.read_current_customers(spark, store), "msisdn", "package_name"
    )
    assert current_rows == [("absent later", "old"), ("stays", "new")]
    assert Store(spark, store).read(customer_exports.QUARANTINE).count() == 1


@pytest.mark.parametrize(
    "order", [(JANUARY, MARCH, FEBRUARY), (MARCH, FEBRUARY, JANUARY, MARCH)]
)
def test_tariff_history_is_independent_of_export_order(spark, store, order):
    for export_date in order:
        changing_contract = make_contract_record(
            "returns", export_date, "b" if export_date == FEBRUARY else "a"
        )
        export_df = create_source_df(
            spark,
            CONTRACTS,
            changing_contract,
            make_contract_record("steady", export_date, "a"),
        )
        customer_exports.merge_tariffs(export_df, store)
    assert collect_sorted_rows(customer_exports.read_tariff_history(spark, store)) == [
        ("returns", 1, "a", JANUARY, FEBRUARY),
        ("returns", 2, "b", FEBRUARY, MARCH),
        ("returns", 3, "a", MARCH, None),
        ("steady", 1, "a", JANUARY, None),
    ]


def test_erasure_reuses_keys_on_retry_and_never_writes_churned_subscriber_rows(
    spark, store
):
    msisdn_imsi_pairs = [
        (" +gone", "own"),
        ("", "own"),
        ("gone", "shared"),
        ("stays", "shared"),
        ("gone", ""),
    ]
    rows_by_table = {
        CONTRACTS.name: [
            make_contract_record("gone ", MARCH, "a", "否"),
            make_contract_record("gone", JANUARY, "a"),
        ],
        SIGNALLING.name: [
            {"msisdn": msisdn, "imsi": imsi} for msisdn, imsi in msisdn_imsi_pairs
        ],
        MEASUREMENTS.name: [
            {"xdr_imsi": imsi} for imsi in ("own", "shared", "shared", "")
        ],
    }
    tables = {
        layout.name: create_source_df(
            spark, layout, *rows_by_table.get(layout.name, ())
        )
        for layout in ERASED_LAYOUTS
    }
    with stopping_at_commit(after=2):
        erase_churned_subscribers(tables, store)

    tables[CONTRACTS.name] = create_source_df(spark, CONTRACTS)
    for _ in range(2):
        assert [
            row
            for row in collect_sorted_rows(erase_churned_subscribers(tables, store))
            if row[1]
        ] == [
            (MEASUREMENTS.name, 4, 0, 1, 3),
            (CONTRACTS.name, 2, 2, 0, 0),
            (SIGNALLING.name, 5, 3, 1, 1),
        ]
        assert Store(spark, store).version == 7
    all_files_df = spark.read.parquet(f"{store}/{SIGNALLING.name}")
    assert collect_sorted_rows(all_files_df, "msisdn", "imsi") == [("stays", "shared")]
