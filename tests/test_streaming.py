"""Tests for streaming jobs with synthetic late and out-of-order data, and restarts after failure."""

from datetime import date
from itertools import count

import pyarrow.parquet as pq
import pytest

from cellfolio.catalogue import STREAM_JOBS
from cellfolio.sources.layouts import SITES
from cellfolio.streaming.files import stream_files
from tests.support import (
    create_arrow_table,
    drop,
    make_probe_file_rows,
    make_datetime,
    make_probe_line,
    create_source_df,
    collect_sorted_rows,
    count_rows_written,
    settings,
    make_probe_timestamp,
    stopping_at_commit,
)

HOSPITAL_CELL = {"eci": "clinic", "scenario": "医院", "sitetype": "INDOOR"}


class StreamingJobHarness:
    """Test harness that runs a streaming job against Parquet landing directories."""

    def __init__(self, spark, base_dir, job):
        self.spark = spark
        self.folder = base_dir
        self.job = STREAM_JOBS[job]
        self.store = str(base_dir / "store")
        self._file_numbers = count()

    def land(self, *rows_per_stream):
        for layout, rows in zip(self.job.streamed, rows_per_stream, strict=True):
            path = self.folder / layout.name / f"{next(self._file_numbers)}.parquet"
            path.parent.mkdir(exist_ok=True)
            pq.write_table(create_arrow_table(layout.schema, rows), path)

    def start(self, every=None):
        stream_dfs = [
            stream_files(self.spark, str(self.folder / layout.name), layout)
            for layout in self.job.streamed
        ]
        static_dfs = [
            create_source_df(self.spark, SITES, HOSPITAL_CELL, HOSPITAL_CELL)
            for _ in self.job.static
        ]
        with settings(self.spark, {"spark.sql.shuffle.partitions": 2}):
            return self.job.module.start(*stream_dfs, *static_dfs, self.store, every)

    def result(self, *columns):
        return collect_sorted_rows(
            self.job.module.current(self.spark, self.store), *columns
        )


@pytest.fixture(params=["before its commit", "after its commit"])
def replay(request, spark, tmp_path):
    """Run a job on two micro-batches, failing the second once so that Spark replays it."""

    def run_with_replay(job, first_batch, second_batch):
        harness = StreamingJobHarness(spark, tmp_path, job)
        harness.land(*first_batch)
        harness.start().awaitTermination()
        harness.land(*second_batch)
        with stopping_at_commit(completing_it=request.param == "after its commit"):
            harness.start().awaitTermination()
        harness.start().awaitTermination()
        return harness

    return run_with_replay


def make_payment_record(time_of_day, day=29, status="200"):
    response = {"http_status": status, "first_packet_latency": "40"}
    return {
        "imsi": "x",
        "app_type": "9",
        "starttime": make_probe_timestamp(time_of_day, day),
        **response,
    }


def test_every_line_is_routed_exactly_once(replay):
    mr_line = make_probe_line("mr", ds="20180329")
    first_batch = make_probe_file_rows(
        "a", "mr", mr_line, "short"
    ) + make_probe_file_rows("b", "other", mr_line)
    second_batch = make_probe_file_rows("c", "mr", mr_line) + make_probe_file_rows(
        "d", "http", make_probe_line("http"), mr_line
    )
    assert replay("probe_routing", [first_batch], [second_batch]).result() == [
        ("http", "loaded", "", 1),
        ("http", "quarantined", None, 1),
        ("mr", "loaded", "20180329", 2),
        ("mr", "quarantined", None, 1),
        ("other", "quarantined", None, 1),
    ]


def test_deduplicates_across_restarts(replay):
    record = {"ds": "20180329", "hs": "10", "imsi": "x"}
    first_batch = [record, record, {}]
    second_batch = [record, {}, {"imsi": ""}, record | {"ds": "20170101"}]
    deduplicated_rows = replay(
        "signalling_dedup", [first_batch], [second_batch]
    ).result("imsi", "ds")
    assert deduplicated_rows == [
        (None, None),
        ("", None),
        ("x", "20170101"),
        ("x", "20180329"),
    ]


def test_late_counter_row_updates_kpis_for_its_event_date(replay):
    def make_counter_row(day, lost_packets):
        cell_key = {"lncel_enb_id": "1", "lncel_lcr_id": "2"}
        return {
            **cell_key,
            "period_start": f"2018-03-{day} 23:00:00",
            "up": lost_packets,
            "up_all": "4",
        }

    harness = replay(
        "lte_kpi",
        [[make_counter_row(10, "0"), make_counter_row(30, "1")]],
        [[make_counter_row(10, "4")]],
    )
    assert harness.result("stat_day", "reports", "ul_package_loss_live") == [
        (date(2018, 3, 10), 2, 50),
        (date(2018, 3, 30), 1, 25),
    ]


def test_payment_is_counted_in_four_sliding_windows(replay):
    harness = replay(
        "payment_windows",
        [[make_payment_record("00:15", 30)]],
        [[make_payment_record("23:59", status="500")]],
    )
    assert harness.result(
        "window_start", "payments", "success_pct", "mean_latency_ms"
    ) == [
        *((make_datetime(start_time), 1, 0, None) for start_time in ("23:00", "23:15")),
        *((make_datetime(start_time), 2, 50, 40) for start_time in ("23:30", "23:45")),
        *(
            (make_datetime(start_time, 30), 1, 100, 40)
            for start_time in ("00:00", "00:15")
        ),
    ]


def test_late_drop_creates_or_updates_alert(replay):
    first_batch = [
        drop(time_of_day, seci="clinic")
        for time_of_day in ("10:30", "11:00", "11:00", "12:00")
    ]
    second_batch = [drop("10:00", seci="clinic"), drop("11:59", seci="clinic")] + [
        drop("12:00")
    ] * 2
    assert replay("hospital_alerts", [first_batch], [second_batch]).result() == [
        (
            "clinic",
            make_datetime("10:00"),
            2,
            make_datetime("10:00"),
            make_datetime("10:30"),
        ),
        (
            "clinic",
            make_datetime("11:00"),
            3,
            make_datetime("11:00"),
            make_datetime("11:59"),
        ),
    ]


def test_coverage_aggregates_samples_across_batches(replay):
    first_batch = [
        {"s_cell_id": "clinic", "s_rsrp": "-100"},
        {"xdr_imsi": "x", "s_rsrp": "-90"},
    ]
    harness = replay(
        "sim_coverage", [first_batch], [[{"s_rsrp": "-120"}, {"s_rsrp": ""}]]
    )
    coverage = harness.result("xdr_imsi", "avg_rspr", "s_rsrp3", "indoor")
    assert coverage == [(None, -106.67, 25, 50), ("x", -90, 0, 0)]


def test_late_drop_merges_two_bursts_across_midnight(replay):
    initial_times = [
        ("23:45", 29),
        ("23:50", 29),
        ("00:10", 30),
        ("00:12", 30),
        ("00:22:00.001", 30),
    ]
    late_times = [("00:00", 30), ("00:12", 30)]
    batches = (
        [[drop(*time, imsi="x") for time in times]]
        for times in (initial_times, late_times)
    )
    assert replay("drop_bursts", *batches).result() == [
        ("x", make_datetime("23:45"), make_datetime("00:12", 30), 5)
    ]


def test_payments_join_drops_regardless_of_arrival_order(replay):
    early_drop = drop("23:59:30", imsi="x")
    late_drop = drop("10:00", imsi="x")
    first_batch = [early_drop], [
        make_payment_record("09:59"),
        make_payment_record("09:59"),
        make_payment_record("23:58:30"),
    ]
    second_batch = [early_drop, late_drop], [
        make_payment_record("00:00:30", 30, "500"),
        make_payment_record("10:01:00.001"),
    ]
    assert replay("payments_near_drops", first_batch, second_batch).result() == [
        ("x", make_datetime("10:00"), 2, 0),
        ("x", make_datetime("23:59:30"), 2, 1),
    ]


def test_batch_writes_only_changed_keys(spark, tmp_path_factory):
    samples = [{"xdr_imsi": str(imsi), "s_rsrp": "-100"} for imsi in range(10_000)]
    drops = [drop("10:00", day, imsi="x") for day in range(1, 29)]
    payments = [make_payment_record("10:00", day) for day in range(1, 29)]
    for job, table_name, first_batch, second_batch, expected_count in (
        ("sim_coverage", "sim_coverage", [samples], [samples[:100]], 100),
        ("drop_bursts", "runs", [drops], [[drop("10:00", 1, imsi="y")]], 1),
        ("payments_near_drops", "matches", [drops, payments], [[], payments[:1]], 1),
    ):
        harness = StreamingJobHarness(spark, tmp_path_factory.mktemp(job), job)
        for batch in (first_batch, second_batch):
            harness.land(*batch)
            harness.start().awaitTermination()
        assert (
            count_rows_written(f"{harness.store}/{table_name}", version=2)
            == expected_count
        )


def test_drop_payment_count_is_not_recomputed_from_partial_data(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, "payments_near_drops")
    first_batch = [drop("10:00:30", imsi="x")], [
        make_payment_record("09:59:45"),
        make_payment_record("10:00:45"),
    ]
    for batch in (first_batch, ([], [make_payment_record("10:08")])):
        harness.land(*batch)
        harness.start().awaitTermination()
    assert harness.result("payments") == [(2,)]


def test_stream_compacts_small_files_incrementally(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, "signalling_dedup")
    for imsi in range(9):
        harness.land([{"imsi": str(imsi)}, {"imsi": "0"}])
    [layout] = harness.job.streamed
    stream_df = stream_files(
        spark, str(tmp_path / layout.name), layout, max_bytes_per_batch=1
    )
    harness.job.module.start(stream_df, harness.store).awaitTermination()
    deduplicated_df = harness.job.module.current(spark, harness.store)
    assert (deduplicated_df.count(), len(deduplicated_df.inputFiles())) == (9, 2)


def test_stream_handles_min_and_max_timestamps(spark, tmp_path_factory):
    boundary_timestamps = (
        "0001-01-01 00:00:00.000",
        "9999-12-31 23:59:59.998",
        "9999-12-31 23:59:59.999",
    )
    drops = [
        drop(imsi="x", ue_s1release_time=timestamp) for timestamp in boundary_timestamps
    ]
    payments = [
        make_payment_record("10:00") | {"starttime": timestamp}
        for timestamp in boundary_timestamps
    ]
    for job, batch, expected_count in (
        ("payment_windows", [payments], 8),
        ("drop_bursts", [drops], 1),
        ("payments_near_drops", [drops, payments], 3),
    ):
        harness = StreamingJobHarness(spark, tmp_path_factory.mktemp(job), job)
        for _ in range(2):
            harness.land(*batch)
            harness.start().awaitTermination()
        assert (
            harness.job.module.current(spark, harness.store).count() == expected_count
        )


def test_running_query_picks_up_new_files(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, "signalling_dedup")
    harness.land([{"imsi": "x"}])
    query = harness.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        harness.land([{"imsi": "x"}, {"imsi": "y"}])
        query.processAllAvailable()
    finally:
        query.stop()
    assert harness.result("imsi") == [("x",), ("y",)]

    (tmp_path / "store/_checkpoint").rename(tmp_path / "mislaid")
    with pytest.raises(FileNotFoundError, match="_checkpoint is gone"):
        harness.start()
