"""Test report edge cases that typical data rarely exercises, using synthetic rows."""

from cellfolio.audits.deliveries import audit_files, audit_late_arrivals
from cellfolio.audits.matching import find_unreported_hours
from cellfolio.audits.values import validate_lte_counters
from cellfolio.network.incidents import find_degradation_episodes, episode_impact
from cellfolio.network.kpi import LTE
from cellfolio.radio.grid import build_signal_map, find_weak_regions
from cellfolio.radio.reach import validate_cell_positions
from cellfolio.signalling.identity import resolve_identities
from cellfolio.sources.layouts import (
    BILLING,
    HTTP,
    MEASUREMENTS,
    PROBE_LINES,
    SIGNALLING,
    SITES,
)
from cellfolio.subscribers.experience import allocate_revenue_to_cells
from cellfolio.traffic.browsing import build_browsing_sessions
from cellfolio.traffic.mobility import detect_ping_pongs
from tests.support import (
    drop,
    make_probe_file_rows,
    make_datetime,
    create_source_df,
    collect_sorted_rows,
    make_probe_timestamp,
)

SUCCESSFUL_RESPONSE = {"http_status": "200", "first_packet_latency": "30"}


def make_hourly_counter_row(hour, day=29, **overrides):
    """Build an hourly LTE counter row for cell 258, with every counter defaulting to 100."""
    period_start = make_datetime(f"{hour:02d}:00", day).isoformat(" ")
    key_fields = {
        "lncel_enb_id": "1",
        "lncel_lcr_id": "2",
        "period_start": period_start,
    }
    return key_fields | dict.fromkeys(LTE.counters, "100") | overrides


def test_episode_spans_midnight_splits_on_gaps_and_counts_affected_subscribers(spark):
    degraded_hours = [(19, 29), (20, 29), (22, 29), (23, 29), (0, 30), (2, 30)]
    degraded_rows = [
        make_hourly_counter_row(*hour, rrc_succ="94") for hour in degraded_hours
    ]
    counters = create_source_df(
        spark, LTE.layout, *degraded_rows, make_hourly_counter_row(1, 30, rrc_succ="95")
    )
    episode = (make_datetime("22:00"), make_datetime("00:00", 30), 3, 94)
    assert collect_sorted_rows(find_degradation_episodes(counters)) == [
        ("1", "2", *episode)
    ]

    http = create_source_df(
        spark,
        HTTP,
        {
            "eci": "258",
            "msisdn": "a",
            "starttime": make_probe_timestamp("22:00"),
            **SUCCESSFUL_RESPONSE,
        },
        {
            "eci": "258",
            "msisdn": "",
            "starttime": make_probe_timestamp("00:59:59.999", 30),
        },
        {
            "eci": "258",
            "msisdn": "too early",
            "starttime": make_probe_timestamp("21:59:59.999"),
        },
        {
            "eci": "259",
            "msisdn": "elsewhere",
            "starttime": make_probe_timestamp("23:00"),
        },
    )
    assert collect_sorted_rows(episode_impact(counters, http)) == [
        ("258", *episode, 1, 2, 50)
    ]
    assert collect_sorted_rows(find_unreported_hours(counters, http)) == [
        ("258", 3, 1, 1),
        ("259", 1, 1, 1),
    ]


def test_union_of_valid_and_rejected_counters_equals_input(spark):
    invalid_rows = [
        make_hourly_counter_row(2, up="-1", down="x"),
        *[make_hourly_counter_row(3, rrc_succ="101")] * 2,
    ]
    counters = create_source_df(
        spark, LTE.layout, *[make_hourly_counter_row(1)] * 3, *invalid_rows
    )
    valid, rejected = validate_lte_counters(counters)
    assert collect_sorted_rows(
        valid.union(rejected.drop("reason"))
    ) == collect_sorted_rows(counters)
    reason_counts = dict(collect_sorted_rows(rejected.groupBy("reason").count()))
    assert reason_counts == {"not_numeric": 1, "overrun": 2, "repeat": 2}


def test_grid_squares_use_decimal_boundaries_and_connect_diagonally(spark):
    coordinates = [
        ("128.003", "1.000"),
        ("128.004", "0.999"),
        ("128.005", "1.0"),
        ("128.007", "1.0"),
    ]
    rows = [
        {"longitude": lon, "latitude": lat, "s_rsrp": "-110"}
        for lon, lat in coordinates
    ] * 3
    samples = create_source_df(
        spark, MEASUREMENTS, *rows, {**rows[0], "longitude": "-0.0005"}
    )
    grid_x_values = [
        x for (x,) in collect_sorted_rows(build_signal_map(samples), "grid_x")
    ]
    assert grid_x_values == [-1, 128003, 128004, 128005, 128007]
    regions = collect_sorted_rows(
        find_weak_regions(samples), "grid_x", "grid_y", "squares", "samples"
    )
    assert regions == [(128003, 1000, 3, 9), (128007, 1000, 1, 3)]


def test_cell_position_validation_tolerates_outlier_sample(spark):
    site_latitudes = {"ok": "28.004", "misplaced": "28.005", "unplaced": "0"}
    sites = [
        {"eci": cell, "longitude": "104", "latitude": lat}
        for cell, lat in site_latitudes.items()
    ]
    cells = sorted([*site_latitudes, "unlisted"])
    samples = [
        {"s_cell_id": cell, "longitude": "104", "latitude": "28"} for cell in cells
    ] * 10
    samples.append({"s_cell_id": "ok", "longitude": "1", "latitude": "1"})
    result = validate_cell_positions(
        create_source_df(spark, MEASUREMENTS, *samples),
        create_source_df(spark, SITES, *sites),
    )
    assert collect_sorted_rows(result, "eci", "verdict") == [
        (cell, cell) for cell in cells
    ]


def test_session_splits_only_when_gap_since_latest_end_exceeds_30_minutes(spark):
    intervals = [
        ("10:00", "11:00"),
        ("10:05", "09:00"),
        ("11:30", "11:30"),
        ("12:00:00.001", "12:01"),
    ]
    rows = (
        {
            "msisdn": "a",
            "starttime": make_probe_timestamp(start),
            "endtime": make_probe_timestamp(end),
        }
        for start, end in intervals
    )
    sessions = collect_sorted_rows(
        build_browsing_sessions(create_source_df(spark, HTTP, *rows)),
        "session_end",
        "records",
    )
    assert sessions == [(make_datetime("11:30"), 3), (make_datetime("12:01"), 1)]


def test_ping_pong_requires_quick_return_to_previous_cell(spark):
    cell_by_time = {
        "10:00": "a",
        "10:09": "b",
        "10:10": "b",
        "10:11": "a",
        "10:14": "b",
        "10:15": "c",
    }
    rows = (
        {"imsi": "x", "starttime": make_probe_timestamp(time), "eci": cell}
        for time, cell in cell_by_time.items()
    )
    assert collect_sorted_rows(
        detect_ping_pongs(create_source_df(spark, HTTP, *rows))
    ) == [("a", "b", 3, 1, 1, 100 / 3)]


def test_revenue_is_allocated_in_proportion_to_record_count(spark):
    home_row = {"msisdn": "a", "eci": "home", **SUCCESSFUL_RESPONSE}
    work_rows = [{"msisdn": "a", "eci": "work"}, {"msisdn": "unbilled", "eci": "work"}]
    http = create_source_df(spark, HTTP, *[home_row] * 3, *work_rows)
    arpu_by_msisdn = {"a": "100", "offline": "7", None: "2"}
    billing = create_source_df(
        spark,
        BILLING,
        *({"msisdn": msisdn, "arpu": arpu} for msisdn, arpu in arpu_by_msisdn.items()),
    )
    assert collect_sorted_rows(allocate_revenue_to_cells(http, billing)) == [
        (None, 2, 9, 0),
        ("home", 1, 75, 0),
        ("work", 1, 25, 25),
    ]


def test_identity_resolution_ignores_blank_and_all_zero_identifiers(spark):
    identifiers = [
        ("1", "x", "000"),
        ("2", "x", "77"),
        ("", "y", "77"),
        ("3", "\\N", "000"),
    ]
    rows = (dict(zip(("msisdn", "imsi", "imei"), row)) for row in identifiers)
    groups = resolve_identities(create_source_df(spark, SIGNALLING, *rows)).drop(
        "kind", "identifier"
    )
    assert collect_sorted_rows(groups) == [("imei:77", 2, 2, 1)] * 5 + [
        ("msisdn:3", 1, 0, 0)
    ]


def test_duplicate_file_requires_same_lines_in_same_order(spark):
    files = {"a": "x y y", "b": "x y y", "c": "y x y", "d": "x"}
    lines = [
        row
        for name, text in files.items()
        for row in make_probe_file_rows(name, "mr", *text.split())
    ]
    audit = audit_files(
        create_source_df(
            spark, PROBE_LINES, *lines, *make_probe_file_rows("e", "mme", "x")
        )
    )
    assert collect_sorted_rows(audit.dropna(), "file_name", "copy_of") == [("b", "a")]


def test_arrival_delay_is_measured_in_clock_hours(spark):
    partition_values = {"ds": "20180330", "hs": "00"}
    start_times = [make_probe_timestamp("00:59", 30)] * 3 + [
        make_probe_timestamp("23:59"),
        "0",
    ]
    http = create_source_df(
        spark,
        HTTP,
        *({"starttime": start, **partition_values} for start in start_times),
    )
    signalling = create_source_df(spark, SIGNALLING, drop("01:00", **partition_values))
    assert collect_sorted_rows(audit_late_arrivals(http, signalling)) == [
        ("http", 0, 3, 75),
        ("http", 1, 1, 100),
        ("mme", 23, 1, 100),
    ]
