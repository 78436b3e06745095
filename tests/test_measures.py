"""Boundary tests for the published metrics, using synthetic rows that can be verified by hand."""

from datetime import date

import pytest
from pytest import approx

from cellfolio.network.kpi import GSM, LTE, WCDMA, build_kpi_report
from cellfolio.radio.coverage import sim_coverage
from cellfolio.signalling.drops import count_drops
from cellfolio.sources.layouts import (
    BILLING,
    CONTRACTS,
    HTTP,
    MEASUREMENTS,
    SIGNALLING,
    SITES,
)
from cellfolio.subscribers.billing import compute_monthly_revenue, build_spend_summary
from cellfolio.subscribers.persona import PersonaSources, build_persona
from cellfolio.subscribers.profile import build_profiles
from cellfolio.traffic.categories import CATEGORIES
from cellfolio.traffic.quality import (
    DownloadMetrics,
    ServiceMetrics,
    UsageMetrics,
    summarise_http,
)
from tests.support import drop, create_df, create_source_df, collect_sorted_rows

AS_OF = date(2018, 5, 3)


def test_2g_counters_are_summed_independently_and_grouped_by_raw_cell_id(spark):
    counters = [
        ("1", "71", None, "9", "10", "1", "2"),
        ("1", "71", None, "N/A", " 10", "2.0", "2"),
        ("1", "00071", None, "5", "0", "1", "1"),
        (None, "71A", None, "3", "2", "1", "1"),
    ]
    assert collect_sorted_rows(
        build_kpi_report(create_df(spark, GSM.layout.schema, counters), GSM)
    ) == [
        (None, None, 150),
        ("1", 71, None),
        ("1", 71, approx(33.75)),
    ]


def test_3g_kpi_combines_data_and_voice_bearers(spark):
    counters = [
        ("1", "1", None, "2", "3", "1", "9", "1", "1"),
        ("1", "2", None, "2", "3", "1", "9", "--", "1"),
    ]
    report = build_kpi_report(create_df(spark, WCDMA.layout.schema, counters), WCDMA)
    assert collect_sorted_rows(report) == [("1", "1", approx(13.33)), ("1", "2", None)]


def test_each_4g_kpi_depends_only_on_its_own_counters(spark):
    connections = ("9", "10") * 2
    fallbacks = ("1", "2", "3", "1")
    packets = ("1", "3", "0", "0")
    counters = create_df(
        spark, LTE.layout.schema, [("1", "2", None, *connections, *fallbacks, *packets)]
    )
    assert collect_sorted_rows(build_kpi_report(counters, LTE)) == [
        ("1", "2", 81, 75, approx(33.33), None)
    ]


def test_age_uses_365_day_years(spark):
    expected_ages = {
        **dict.fromkeys(
            ["19850307", "1985-03-07 00:00:00", "1985-3-7 0:00", "19850511"], 33
        ),
        **dict.fromkeys(["--", "1985-03-07", "19850230", "unknown"], None),
        "19850512": 32,
        "20180504": -1,
    }
    contracts = create_source_df(
        spark,
        CONTRACTS,
        *({"msisdn": birthday, "birthday": birthday} for birthday in expected_ages),
    )
    assert (
        dict(collect_sorted_rows(build_profiles(contracts, AS_OF), "msisdn", "age"))
        == expected_ages
    )


def test_flags_come_from_contract_with_latest_end_date(spark):
    fields = ("msisdn", "contract_end", "payment_day", "c_t", "package_name")
    contracts = [
        ("a", "--", "20180331", "--", "old"),
        ("a", "2019-01-31 23:59:59", "20180131", "购机", "old"),
        ("a", "2019-01-31 23:59:59", "20180228", "存费(单卡)", "智慧沃家"),
        ("b", "--", "20180131", "--", "融合家庭"),
        ("b", None, "20180331", "购机", "old"),
        ("c", None, None, None, "智慧沃家副卡"),
    ]
    contracts_df = create_source_df(
        spark, CONTRACTS, *(dict(zip(fields, row)) for row in contracts)
    )
    columns = ("msisdn", "b_contract", "b_fusion", "b_int_wo", "contract_type")
    assert collect_sorted_rows(build_profiles(contracts_df, AS_OF), *columns) == [
        ("a", "否", "是", "是", "单卡"),
        ("b", "是", "是", "否", "--"),
        ("c", "否", "否", "否", "其他"),
    ]


def test_spend_is_classified_by_exact_sum(spark):
    rows = [("a", None, "0.10", None)] * 500 + [
        ("b", None, "60", "4G"),
        ("b", None, "-10.01", "宽带"),
        ("b", None, "1,280.00", "4G"),
        ("c", None, "--", "2G"),
    ]
    assert collect_sorted_rows(
        build_spend_summary(create_df(spark, BILLING.schema, rows))
    ) == [
        ("a", 2, 50.0, ""),
        ("b", 1, 49.99, "4G,4G,宽带"),
        ("c", 2, None, "2G"),
    ]


def test_amounts_are_summed_without_overflow_or_precision_loss(spark):
    cases = {
        ("5", "1e16"): (2, 1e16 + 5),
        ("5", "9" * 20, "9" * 20): (2, 2e20),
        ("49.99999999999999999",): (1, 50.0),
        ("51", "-1.000000000000000000000001"): (1, 50.0),
        ("1e25", "49.99", "-1e25"): (1, 49.99),
        ("1e300", "0.1", "0.2", "-1e300"): (1, 0.3),
        ("-1e40",): (1, -1e40),
        ("9" * 28,) * 2: (2, 2e28),
    }
    rows = [
        (str(i), "201801", amount, "4G")
        for i, amounts in enumerate(cases)
        for amount in amounts
    ]
    billing = create_df(spark, BILLING.schema, [*rows, ("6", "201802", "0", None)])
    summary = collect_sorted_rows(
        build_spend_summary(billing), "msisdn", "package_type", "arpu_t"
    )
    assert [row[1:] for row in summary] == list(cases.values())
    monthly_revenue = collect_sorted_rows(
        compute_monthly_revenue(billing),
        "payment_day",
        "msisdn",
        "revenue",
        "revenue_change",
    )
    assert [row[2:] for row in monthly_revenue] == [
        *((total, None) for _, total in cases.values()),
        (0, 1e40),
    ]


def test_revenue_change_requires_previous_calendar_month(spark):
    amounts = [("201712", "0.1"), ("201712", "0.2"), ("201801", "0.3"), ("201803", "1")]
    billing = create_df(spark, BILLING.schema, [("a", *row, "4G") for row in amounts])
    changes = collect_sorted_rows(
        compute_monthly_revenue(billing), "payment_day", "revenue_change"
    )
    assert changes == [("201712", None), ("201801", 0.0), ("201803", None)]


@pytest.fixture
def sites(spark):
    return create_source_df(
        spark,
        SITES,
        {"eci": "twice", "sitetype": "INDOOR", "scenario": "市医院"},
        {"eci": "twice", "sitetype": "indoor", "scenario": "医院"},
        {"eci": None, "sitetype": "INDOOR", "scenario": "医院"},
    )


@pytest.mark.parametrize(
    ("dedupe_sites", "expected"),
    [(False, (40, 20, 20, -110.13, None, 20)), (True, (25, 25, 25, -111.83, None, 25))],
)
def test_coverage_bands_with_duplicate_site_rows(spark, sites, dedupe_sites, expected):
    readings = [
        ("twice", "-105"),
        ("unlisted", "-115"),
        (None, "-115.5"),
        (None, "NIL"),
    ]
    samples = create_source_df(
        spark,
        MEASUREMENTS,
        *({"s_cell_id": cell, "s_rsrp": rsrp} for cell, rsrp in readings),
    )
    assert collect_sorted_rows(sim_coverage(samples, sites, dedupe_sites)) == [
        (None, *expected)
    ]


@pytest.mark.parametrize(
    ("dedupe_sites", "hospital_only", "expected"),
    [(False, False, 5), (True, False, 4), (False, True, 2), (True, True, 1)],
)
def test_count_drops_applies_filters_and_site_deduplication(
    spark, sites, dedupe_sites, hospital_only, expected
):
    drops = [
        drop(seci="twice"),
        drop(),
        drop(ue_s1release_time=""),
        drop(ue_s1release_cause="28"),
    ]
    non_drops = [
        drop(ue_s1release_time=None),
        drop(ue_s1release_cause="20.0"),
        drop(procedure_type="20"),
    ]
    signalling = create_source_df(spark, SIGNALLING, *drops, *non_drops)
    drop_counts = count_drops(signalling, sites, dedupe_sites, hospital_only)
    assert collect_sorted_rows(drop_counts) == [(None, None, expected)]


def test_null_latency_counts_as_zero_and_non_numeric_latency_is_excluded(spark):
    base_request = {
        **{
            "app_type": "9.0",
            "http_status": "399",
            "l4_protocal": "0",
            "tcp_conn_flag": "0",
        },
        **{"tcp_synack_latency": "10", "tcp_ack_latency": "20", "first_req_delay": "5"},
        **{"first_packet_latency": "100", "last_content_latency": "200"},
    }
    overrides = [
        {"msisdn": "mixed", "tcp_ack_latency": None},
        {"msisdn": "mixed", "tcp_ack_latency": "", "last_content_latency": "0"},
        {"msisdn": "mixed", "http_status": "400", "l4_protocal": "1"},
        {"msisdn": "other", "app_type": "1"},
        {"msisdn": "void", "tcp_synack_latency": "NIL"},
    ]
    http = create_source_df(
        spark, HTTP, *(base_request | override for override in overrides)
    )
    assert collect_sorted_rows(summarise_http(http, [ServiceMetrics({"p": 9})])) == [
        ("mixed", 66.67, 33.33, 57.5, 215, 100, 5),
        ("other", None, None, None, None, None, None),
        ("void", 100, 100, None, None, 100, None),
    ]


def test_download_size_and_speed_thresholds(spark):
    large_downloads = [("a", "200000", "400"), ("a", "200000", "401")]
    downloads = [*large_downloads, ("a", "900000", "0"), ("b", "199999", "9")]
    fields = ("msisdn", "data_dl", "last_content_latency")
    http = create_source_df(spark, HTTP, *(dict(zip(fields, row)) for row in downloads))
    assert collect_sorted_rows(summarise_http(http, [DownloadMetrics()])) == [
        ("a", 499.38, 50),
        ("b", 0, 0),
    ]


def test_known_apps_map_to_one_category_except_two_overlapping_codes(spark):
    subtypes = [*map(str, range(1, 131)), "", "3.0", None]
    codes = {
        f"{app_type}:{subtype}": (app_type, subtype)
        for app_type in range(22)
        for subtype in subtypes
    }
    rows = (
        {"msisdn": c, "app_type": f" {t}", "app_subtype": s}
        for c, (t, s) in codes.items()
    )
    counts = collect_sorted_rows(
        summarise_http(create_source_df(spark, HTTP, *rows), [UsageMetrics()])
    )
    categories_by_code = {
        code: [name for name, n in zip(CATEGORIES, hits) if n] for code, *hits in counts
    }

    for code, (app_type, subtype) in codes.items():
        is_unknown = app_type in (0, 20, 21) or (
            subtype is None and app_type in (2, 12, 15, 17, 19)
        )
        assert len(categories_by_code[code]) == (
            0 if is_unknown else 2 if code in ("19:18", "19:119") else 1
        ), code
    for category, examples in {
        "shopping": "9:None 15:3 15:104 17:98",
        "news": "2:63 15:30 15:47 15:76 15:80",
        "games": "8:1 15:117 15:126 17:85",
        "videos": "5: 12:25 17:99 19:111",
        "socialities": "14:1 17:3 19:18",
        "others": "18:None 2: 15:3.0 15:48 15:127 19:18",
    }.items():
        assert all(category in categories_by_code[code] for code in examples.split())


def test_persona_has_one_row_per_contract_msisdn_and_imsi(spark, sites):
    def create_msisdn_df(layout, *msisdns):
        return create_source_df(
            spark, layout, *({"msisdn": msisdn} for msisdn in msisdns)
        )

    sims = [("two sims", "x"), ("two sims", "y"), (None, "x"), ("no contract", "x")]
    sources = PersonaSources(
        contracts=create_msisdn_df(CONTRACTS, "two sims", "two sims", "silent", None),
        billing=create_msisdn_df(BILLING, "two sims", "silent ", None),
        http=create_msisdn_df(HTTP, "two sims", "no contract", None),
        signalling=create_source_df(
            spark,
            SIGNALLING,
            *(drop(msisdn=msisdn, imsi=imsi) for msisdn, imsi in sims),
        ),
        samples=create_source_df(
            spark, MEASUREMENTS, {"xdr_imsi": "x", "s_rsrp": "-90"}
        ),
        sites=sites,
    )
    persona = build_persona(sources, AS_OF)
    assert len(persona.columns) == 43
    columns = (
        "msisdn",
        "package_type",
        "low_rate",
        "imsi",
        "emergency_drop",
        "avg_rspr",
    )
    assert collect_sorted_rows(persona, *columns) == [
        (None, None, None, None, None, None),
        ("silent", None, None, None, None, None),
        ("two sims", 2, 0, "x", 1, -90),
        ("two sims", 2, 0, "y", 1, None),
    ]
