"""End-to-end job tests on small synthetic tables, with hand-computed results for ties, thresholds and nulls."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from cellfolio.catalogue import TABLE_JOBS
from cellfolio.sources import layouts
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    drop,
    make_datetime,
    collect_sorted_rows,
)

TABLES = {
    "gsm": layouts.GSM_COUNTERS,
    "wcdma": layouts.WCDMA_COUNTERS,
    "lte": layouts.LTE_COUNTERS,
    "sites": layouts.SITES,
    "contracts": layouts.CONTRACTS,
    "billing": layouts.BILLING,
    "http": layouts.HTTP,
    "mme": layouts.SIGNALLING,
    "mr": layouts.MEASUREMENTS,
    "answers": layouts.ANSWERS,
}
THURSDAY, FRIDAY, SATURDAY = (date(2018, 3, day) for day in (29, 30, 31))
SUCCESSFUL_RESPONSE = {"http_status": "200", "first_packet_latency": "40"}


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, columns="", **rows_by_table):
        for name, layout in TABLES.items():
            table = create_arrow_table(layout.schema, rows_by_table.get(name, ()))
            pq.write_table(table, tmp_path / f"{layout.name}.parquet")
        return collect_sorted_rows(
            TABLE_JOBS[job](spark, str(tmp_path)), *columns.split()
        )

    return run_job


def make_hourly_counter_row(
    cell_id, successes=100, attempts=100, hour=10, day=29, **counters
):
    """Build an hourly LTE counter row, using eNodeB 0 so that the ECI equals the cell ID."""
    values = {
        "rrc_succ": successes,
        "rrc_att": attempts,
        "erab_succ": 1,
        "erab_att": 1,
        **counters,
    }
    values |= {
        "lncel_enb_id": 0,
        "lncel_lcr_id": cell_id,
        "period_start": make_datetime(f"{hour:02d}:00", day),
    }
    return {
        name: None if value is None else str(value) for name, value in values.items()
    }


def sample(cell_id="1", sim="x", rsrp="-100", **fields):
    return {"s_cell_id": cell_id, "xdr_imsi": sim, "s_rsrp": rsrp, **fields}


def test_rollups_use_ratio_of_sums_and_skip_rows_without_ids(run):
    lte = [
        make_hourly_counter_row(1, 0, 100),
        make_hourly_counter_row(2, 300, 300),
        make_hourly_counter_row(2, 50, 100, day=30),
        make_hourly_counter_row(None, 0, 900),
    ]
    assert run(
        "lte_kpi_rollup", "agg_level stat_day lncel_lcr_id wl_conn", lte=lte
    ) == [
        ("cell", THURSDAY, "1", 0),
        ("cell", THURSDAY, "2", 100),
        ("cell", FRIDAY, "2", 50),
        ("day", THURSDAY, None, 75),
        ("day", FRIDAY, None, 50),
        ("station", THURSDAY, None, 75),
        ("station", FRIDAY, None, 50),
        ("total", None, None, 70),
    ]


def test_connect_rate_is_poor_below_97_and_lag_requires_consecutive_days(run):
    lte = [
        make_hourly_counter_row(1, 97),
        make_hourly_counter_row(2, 96),
        make_hourly_counter_row(3, 0, 0),
        make_hourly_counter_row(1, 50, day=30),
        make_hourly_counter_row(1, day=27),
    ]
    assert run("connect_rate_daily", lte=lte) == [
        ("4G", date(2018, 3, 27), 100, 1, 0, None),
        ("4G", THURSDAY, 96.5, 3, 1, None),
        ("4G", FRIDAY, 50, 1, 1, 96.5),
    ]


def test_worst_cells_require_100_attempts_and_break_ties_by_attempts_then_eci_string(
    run,
):
    lte = [
        make_hourly_counter_row(1, 0, 99),
        make_hourly_counter_row(9, 50),
        make_hourly_counter_row(10, 50),
        make_hourly_counter_row(90, 100, 200),
        make_hourly_counter_row(5, 0),
    ]
    lte += [make_hourly_counter_row(cell_id, 60 + cell_id) for cell_id in range(20, 30)]
    sites = [{"eci": "5", "city": city} for city in ("b", "a", None)]
    assert run("worst_lte_cells", "city rank_no eci", lte=lte, sites=sites) == [
        ("a", 1, "5"),
        *(
            ("unknown", rank, str(cell_id))
            for rank, cell_id in enumerate([90, 10, 9, *range(20, 27)], 1)
        ),
    ]


def test_busy_hour_breaks_ties_by_earliest_hour(run):
    lte = [
        make_hourly_counter_row(1, 100, hour=20),
        *[make_hourly_counter_row(1, 25, 50, hour=8)] * 2,
        make_hourly_counter_row(1, 9, 9),
        make_hourly_counter_row(2, 0, 0),
    ]
    assert run("lte_busy_hour", lte=lte) == [
        ("0", "1", THURSDAY, 8, 100, 209, 50, None)
    ]


def test_anomalies_require_24_hours_nonzero_mad_and_score_above_5(run):
    baseline_losses = [1] * 12 + [3] * 10
    losses_by_cell = {
        1: [*baseline_losses, 9, 10],
        2: [*baseline_losses, 90],
        3: [1] * 23 + [90],
    }
    lte = [
        make_hourly_counter_row(cell_id, hour=hour, down=lost_packets, down_all=100)
        for cell_id, hourly_losses in losses_by_cell.items()
        for hour, lost_packets in enumerate(hourly_losses)
    ]
    expected = [("0", "1", make_datetime("23:00"), 10.0, 2.0, 1.0, 8 / 1.4826)]
    assert_same_rows(run("lte_loss_anomalies", lte=lte), expected)


def test_scorecard_includes_cells_with_activity_in_any_source(run):
    assert run(
        "cell_scorecard",
        lte=[make_hourly_counter_row(1, 50)],
        sites=[{"eci": "1"}, {"eci": "1"}, {"eci": "planned"}],
        mr=[sample(rsrp=rsrp) for rsrp in ("-115", "-115.5", "NIL")] + [sample("\\N")],
        mme=[drop(seci="2"), {"seci": "2"}],
        http=[{"eci": "1", **SUCCESSFUL_RESPONSE}, *[{"eci": "1"}] * 3],
    ) == [("1", True, 50, 2, 50, 0, 4, 25), ("2", False, None, 0, None, 1, 0, None)]


def test_site_master_distinguishes_duplicates_from_conflicts(run):
    duplicate_site = {
        "eci": "1",
        "sitetype": "indoor",
        "longitude": "0",
        "latitude": "5",
    }
    geolocated_site = {
        "eci": "2",
        "sitetype": "INDOOR",
        "scenario": "市医院",
        "longitude": "9",
        "latitude": "7",
    }
    sites = [
        duplicate_site,
        duplicate_site,
        geolocated_site,
        geolocated_site | {"city": "b", "longitude": "10", "latitude": "1"},
        {},
    ]
    assert run("site_master", sites=sites) == [
        ("1", 2, False, False, False, None, None, None),
        ("2", 2, True, True, True, "b", 9, 7),
    ]


def test_coverage_cube_counts_each_sample_once(run):
    sites = [{"eci": "1", "city": city} for city in "ba"]
    mr = [sample(rsrp="-105"), sample("2", "", "-116"), sample(rsrp="")]
    cube = run("coverage_by_scenario", sites=sites, mr=mr)
    assert len(cube) == 12 and [row for row in cube if row[1:3] == (None, None)] == [
        (None, None, None, 2, 1, 50, 50, -110.5),
        ("a", None, None, 1, 1, 100, 0, -105),
        ("unknown", None, None, 1, 0, 0, 100, -116),
    ]


def test_home_and_work_cells_rank_by_distinct_hours_and_work_excludes_weekends(run):
    observations = [("busy", "29", "20")] * 3 + [
        ("home", "29", "06"),
        ("home", "31", "23"),
    ]
    observations += [
        ("b", "30", "09"),
        ("a", "30", "17"),
        ("b", "31", "10"),
        ("b", "30", "18"),
    ]
    mr = [
        sample(cell_id, ds=f"201803{day}", hs=hour)
        for cell_id, day, hour in observations
    ]
    mr += [
        sample(sim="y", rsrp="", ds="20180329", hs="00"),
        sample(sim="z", ds="20180329", hs="07"),
    ]
    assert run("home_work_cells", mr=mr) == [
        ("x", "home", 2, -100, "a", 1, -100),
        ("y", "1", 1, None, None, 0, None),
    ]


def test_hospital_drops_require_timestamp_and_ignore_duplicate_sites(run):
    mme = [
        drop(seci="1"),
        drop(seci="1", ue_s1release_time=""),
        drop(seci="2", imsi="x"),
    ]
    sites = [{"eci": "1", "scenario": "医院"}] * 2 + [{"eci": "2"}]
    assert run("hospital_drops", mme=mme, sites=sites) == [(None, None, 2, 1)]


def test_handsets_are_counted_across_both_feeds(run):
    imei = "111111110000001"
    same_model_imei = "111111110000002"
    other_model_imei = "222222220000001"
    mme = [
        drop(imei=imei),
        drop(imei=imei, ue_s1release_cause="2"),
        drop(imei="0" * 15),
    ]
    http = [
        {"imei": imei, **SUCCESSFUL_RESPONSE},
        {"imei": same_model_imei},
        {"imei": other_model_imei},
        {"imei": other_model_imei[1:]},
    ]
    assert run("handset_model_quality", mme=mme, http=http) == [
        ("11111111", 2, 2, 1, 50, 2, 50),
        ("22222222", 1, 0, 0, None, 1, 0),
    ]


def test_rule_gaps_report_unmatched_and_ambiguous_codes(run):
    codes = [("19", "18"), ("19", "18"), ("19", "52"), ("15", None), ("15", "")]
    codes += [("20", "1"), ("9.0", None)]
    http = [
        {"app_type": app_type, "app_subtype": subtype, "msisdn": subtype}
        for app_type, subtype in codes
    ]
    assert run("app_rule_gaps", http=http) == [
        ("15", None, 0, 1, 0),
        ("19", "18", 2, 2, 1),
        ("20", "1", 0, 1, 1),
    ]


def test_each_category_matches_expected_code_count(run):
    """With 22 types of 130 subtypes each, expect 130 per fully matched type plus individually listed subtypes."""
    http = [
        {"app_type": str(app_type), "app_subtype": str(subtype)}
        for app_type in range(22)
        for subtype in range(1, 131)
    ]
    expected_other_count = (
        6 * 130 + (130 - 17) + (130 - 11) + (130 - 54) + (130 - 14) + (130 - 3)
    )
    assert run("app_category_counts", http=http) == [
        (
            None,
            130 + 21 + 2,
            17 + 23,
            130 + 10 + 2,
            130 + 11 + 3 + 3,
            5 * 130 + 7 + 2,
            expected_other_count,
        )
    ]


def test_affinity_weights_subscribers_equally(run):
    app_usage = [("a", "9"), ("a", "8"), *[("b", "8")] * 10, ("", "9"), ("c", "0")]
    http = [{"msisdn": msisdn, "app_type": app_type} for msisdn, app_type in app_usage]
    assert run("subscriber_interest_tags", http=http) == [
        ("a", "games", 1, 0.5, 0.5 / 0.75, 1),
        ("a", "shopping", 1, 0.5, 2, 2),
        ("b", "games", 10, 1, 1 / 0.75, 1),
    ]


def test_slowest_hosts_require_ten_responses_per_normalised_host(run):
    hosts = ["b"] * 10 + ["A:80"] * 5 + ["a"] * 5
    http = [{"host": host, **SUCCESSFUL_RESPONSE} for host in hosts] + [
        {"host": "a"},
        {"host": "rare"},
    ]
    http += [{"host": "rare", **SUCCESSFUL_RESPONSE, "first_packet_latency": "900"}] * 9
    assert run("slowest_hosts", http=http) == [
        ("other", 1, "a", 11, 10, 40),
        ("other", 2, "b", 10, 10, 40),
    ]


def test_heavy_hitters_require_half_percent_of_requests_with_host(run):
    hosts = ["big"] * 397 + ["Edge", "edge:443", "small"] + [""] * 50
    assert run("approx_heavy_hosts", http=[{"host": host} for host in hosts]) == [
        ("big", 397),
        ("edge", 2),
    ]


def test_requests_are_banded_by_hourly_mean_rsrp(run):
    readings = [("01", "-100"), ("01", "-110"), ("02", "-115"), ("03", "-115.1")]
    mr = [sample(rsrp=rsrp, ds="d", hs=hour) for hour, rsrp in readings]
    http = [
        {"imsi": "x", "ds": "d", "hs": hour} for hour in ("01", "01", "02", "03", "04")
    ]
    http[0] |= {
        "data_dl": "200000",
        "last_content_latency": "100",
        **SUCCESSFUL_RESPONSE,
    }
    assert run(
        "quality_by_signal_band", "band records response_pct dl_rate", mr=mr, http=http
    ) == [
        ("fair", 1, 0, None),
        ("good", 2, 50, 2000),
        ("unknown", 1, 0, None),
        ("weak", 1, 0, None),
    ]


def test_shared_imsi_is_assigned_to_one_msisdn(run):
    mme = [
        drop(msisdn="b", imsi="x"),
        {"msisdn": "a", "imsi": "x"},
        {"msisdn": "a", "imsi": "y"},
    ]
    mr = [sample(), sample(sim="y", rsrp="-120")]
    assert run("network_experience_per_number", mme=mme, mr=mr) == [
        ("a", 2, 0, 2, -110, 50),
        ("b", 0, 1, 0, None, None),
    ]


def test_main_cell_without_counters_does_not_fall_back_to_another_cell(run):
    msisdn_cell_pairs = [("a", "9"), ("a", "10"), ("b", "9"), ("b", ""), ("b", "")]
    http = [{"msisdn": msisdn, "eci": cell_id} for msisdn, cell_id in msisdn_cell_pairs]
    columns = "msisdn eci cell_records all_records wl_conn"
    assert run(
        "subscriber_main_cell_kpi",
        columns,
        http=http,
        lte=[make_hourly_counter_row(9, 50)],
    ) == [
        ("a", "10", 1, 2, None),
        ("b", "9", 1, 1, 50),
    ]


def test_segments_count_msisdn_with_two_imsis_once(run):
    birth_dates = {
        "a": "19930101",
        "b": "19790101",
        "c": "19940101",
        "d": "20200101",
        None: "19930101",
    }
    assert run(
        "persona_segments",
        "age_band package_type subscribers with_drops mean_arpu",
        contracts=[
            {"msisdn": msisdn, "birthday": birth_date}
            for msisdn, birth_date in birth_dates.items()
        ],
        billing=[{"msisdn": "a", "arpu": "10"}, {"msisdn": "b", "arpu": "40"}],
        mme=[drop(msisdn="a", imsi=imsi) for imsi in "xy"],
    ) == [
        ("0-24", None, 1, 0, None),
        ("25-39", 1, 2, 1, 25),
        ("unknown", None, 1, 0, None),
    ]


def test_care_list_includes_ties_at_arpu_threshold(run):
    arpu_by_msisdn = dict(
        zip("abcdefghij", ["90", "80", "80", "80", "79.99", *"11111"])
    )
    mme = [
        drop(msisdn=msisdn, imsi=imsi)
        for msisdn, imsi in ("ax", "by", "bz", "ey", "ey")
    ]
    assert run(
        "care_list",
        "msisdn symptoms",
        contracts=[{"msisdn": msisdn} for msisdn in arpu_by_msisdn],
        billing=[
            {"msisdn": msisdn, "arpu": arpu} for msisdn, arpu in arpu_by_msisdn.items()
        ],
        mme=[*mme, {"msisdn": "d", "imsi": ""}],
        mr=[sample(sim=imsi, rsrp="-120") for imsi in ("z", "")]
        + [sample(sim="z")] * 4,
        http=[
            {"msisdn": "c", "data_dl": "200000", "last_content_latency": latency_ms}
            for latency_ms in ("1", "999")
        ],
    ) == [("b", "drops,weak"), ("c", "slow")]


def test_nps_uses_latest_valid_score_per_msisdn(run):
    responses = [
        ("a", "10:00", 0),
        ("a", "10:00", 9),
        ("a", "11:00", 99),
        ("b", "10:00", 6),
    ]
    responses += [("c", "10:00", 7), ("stranger", "10:00", 0)]
    answers = [
        {
            "response_id": response_id,
            "msisdn": msisdn,
            "answered_at": make_datetime(time_of_day),
            "score": score,
        }
        for response_id, (msisdn, time_of_day, score) in enumerate(responses)
    ]
    scores = run(
        "recommend_score_by_segment",
        answers=answers,
        contracts=[{"msisdn": msisdn} for msisdn in "abc"],
        mme=[drop(msisdn="b", imsi=imsi) for imsi in "xy"],
    )
    assert [row for row in scores if row[0] in ("dropped", "gender")] == [
        ("dropped", "no", 2, 1, 0, 50),
        ("dropped", "yes", 1, 0, 1, -100),
        ("gender", None, 3, 1, 1, 0),
    ]


def test_completeness_flags_hours_below_half_of_median_across_days(run):
    counts = {
        ("29", "10"): 1,
        ("30", "10"): 3,
        ("29", "11"): 1,
        ("30", "11"): 4,
        ("29", "12"): 1,
    }
    mr = [
        sample(city="c", ds=f"201803{day}", hs=hour)
        for (day, hour), n in counts.items()
        for _ in range(n)
    ]
    hourly_rows = run(
        "feed_hour_completeness", "hs records usual_records verdict", mr=mr
    )
    assert len(hourly_rows) == 3 * 2 * 24 and [
        row for row in hourly_rows if row[2]
    ] == [
        ("10", 1, 2, "ok"),
        ("10", 3, 2, "ok"),
        ("11", 1, 2.5, "thin"),
        ("11", 4, 2.5, "ok"),
        ("12", 0, 0.5, "missing"),
        ("12", 1, 0.5, "ok"),
    ]


def test_audit_classifies_values_as_null_placeholder_numeric_or_invalid(run):
    values = [None, "", "\\N", "--", " -1.5", "1e3", "NaN", "1,234", " --"]
    audit = run("numeric_field_audit", billing=[{"arpu": value} for value in values])
    assert (
        len(audit) == 35
        and ("monthly_billing", "arpu", 1, 3, 2, 3, -1.5, 1000) in audit
    )
    assert ("mro_locate", "s_rsrp", 0, 0, 0, 0, None, None) in audit


def test_unknown_cells_use_exact_string_matching(run):
    assert run(
        "unknown_cells",
        sites=[{"eci": "1"}, {}],
        mr=[sample("1"), sample("1 "), sample("1 ", "\\N"), sample("")],
        http=[{"eci": "1 ", "imsi": "x"}],
    ) == [("1 ", 2, 0, 1, 1)]


def test_reconciliation_counts_each_blank_imsi_variant_as_separate_row(run):
    assert run(
        "subscriber_source_reconciliation",
        contracts=[{"msisdn": msisdn} for msisdn in "aab"],
        mme=[{"msisdn": "a", "imsi": imsi} for imsi in (None, "", "\\N", "x", "x")],
        billing=[{"msisdn": "a "}, {"msisdn": ""}],
    ) == [("a", 2, 0, 0, 5, 4), ("a ", 0, 1, 0, 0, 0), ("b", 1, 0, 0, 0, 1)]


def test_customer_base_movement_reconciles_between_exports(run):
    exports = {
        "20180131": [
            ("quiet", "old", "是"),
            ("moves", "old", None),
            ("back", "old", "是"),
        ],
        "20180228": [
            ("moves", None, "是"),
            ("back", "other", "否"),
            ("never", "other", "否"),
        ],
        "20180331": [("back", "old", "是")],
        "20180431": [("quiet", "old", "否")],
    }
    contracts = [
        {
            "payment_day": export_date,
            "msisdn": msisdn,
            "package_name": tariff,
            "on_net": on_net,
        }
        for export_date, rows in exports.items()
        for msisdn, tariff, on_net in rows
    ]
    bills = [
        ("back", "201801", "0.1"),
        ("back", "201801", "0.2"),
        ("back", "201802", "7"),
    ]
    billing = [(*bill, None) for bill in [*bills, ("moves", "201801", "9")]]
    february = date(2018, 2, 28)
    assert run("customer_base_movement", contracts=contracts, billing=billing) == [
        (february, None, 0, 0, 1, 0, 0, 1, None, 0),
        (february, "old", 3, 0, 0, 1, 1, 1, 100 / 3, 0.3),
        (SATURDAY, None, 1, 0, 0, 0, 0, 1, 0, 0),
        (SATURDAY, "old", 1, 1, 0, 0, 0, 2, 0, 0),
    ]
