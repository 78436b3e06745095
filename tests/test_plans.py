"""Test the query plan properties that determine job performance on large, skewed data."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from cellfolio.catalogue import TABLE_JOBS
from cellfolio.ingest.feeds import typed_http
from cellfolio.network.incidents import episode_impact
from cellfolio.operators import joins, timeline
from cellfolio.radio.coverage import sim_coverage
from cellfolio.signalling.causes import activity_before_drops
from cellfolio.sources.layouts import (
    HTTP,
    LTE_COUNTERS,
    MEASUREMENTS,
    PROBE_LINES,
    SIGNALLING,
    SITES,
)
from cellfolio.sources.probes import parse_feed_records
from cellfolio.sources.tables import read_table
from cellfolio.storage.ledger import claim_new_deliveries
from cellfolio.storage.store import Store
from cellfolio.traffic.quality import summarise_http
from tests.support import counted, get_executed_plan, collect_sorted_rows, settings

JIT_METHOD_SIZE_LIMIT = 8000
FULL_PATHS_CONF = {"spark.sql.maxMetadataStringLength": 1000}


@pytest.fixture
def plan_of(folders):
    def get_job_plan(session, job):
        with settings(session, FULL_PATHS_CONF):
            return get_executed_plan(TABLE_JOBS[job](session, folders["supplied"]))

    return get_job_plan


def test_http_metrics_use_one_column_pruned_scan_and_one_shuffle(spark, plan_of):
    plan = plan_of(spark, "http_quality")
    [read_schema] = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert len(read_schema.split(",")) == 12
    assert plan.count("Exchange ") == 1


@pytest.mark.parametrize(
    "job",
    [
        "persona_table",
        "subscriber_interest_tags",
        "approx_heavy_hosts",
        "cell_transitions",
        "cell_scorecard",
        "coverage_grid",
        "overshooting_cells",
        "quality_by_signal_band",
        "drop_last_activity",
        "network_experience_per_number",
    ],
)
def test_plan_has_no_repeated_feed_scans_python_udfs_or_cross_joins(
    strained, plan_of, job
):
    plan = plan_of(strained, job)
    scanned_feeds = re.findall(
        r"FileScan.*/(xdr_s1u_http|xdr_s1_mme|mro_locate)\.parquet", plan
    )
    assert len(scanned_feeds) == len(set(scanned_feeds)), scanned_feeds
    assert not re.search("Python|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    ("job", "layouts"),
    [
        (activity_before_drops, (SIGNALLING, HTTP)),
        (episode_impact, (LTE_COUNTERS, HTTP)),
        (sim_coverage, (MEASUREMENTS, SITES)),
    ],
    ids=["activity", "episodes", "coverage"],
)
def test_job_reads_each_feed_once_across_all_steps(strained, folders, job, layouts):
    tables = [read_table(strained, folders["supplied"], layout) for layout in layouts]
    inputs, row_counters = zip(*map(counted, tables))
    assert job(*inputs).collect()
    for layout, table, row_counter in zip(layouts, tables, row_counters):
        assert layout is SITES or row_counter.value == table.count()


def test_sites_are_broadcast_only_below_size_threshold(spark, strained, plan_of):
    assert "BroadcastHashJoin" in plan_of(spark, "radio_coverage")
    over_threshold_plan = plan_of(strained, "radio_coverage")
    assert "Broadcast" not in over_threshold_plan and "_salt" in over_threshold_plan


def test_top_n_limit_is_applied_before_shuffle(strained, plan_of):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(strained, "slowest_hosts"))


@pytest.mark.parametrize("hot", ["0", "NULL"])
@pytest.mark.parametrize(
    ("others", "splits"), [(["id"], 8), ([], 64)], ids=["distinct", "copies"]
)
def test_join_distributes_hot_key_across_partitions(strained, hot, others, splits):
    ids = strained.range(30_000, numPartitions=splits)
    fact_df = ids.selectExpr(f"if(id % 3 = 0, {hot}, id) AS key", *others)
    lookup_df = strained.range(30_000).toDF("key")
    with settings(strained, {"spark.sql.shuffle.partitions": 16}):
        for joined in (
            joins.join_lookup(fact_df, lookup_df, "key"),
            joins.join_salted(
                fact_df, lookup_df, "key", joins.find_hot_keys(fact_df, "key")
            ),
        ):
            partition_sizes = collect_sorted_rows(
                joined.groupBy(F.spark_partition_id()).count(), "count"
            )
            assert sum(size for (size,) in partition_sizes) == 30_000 and max(
                partition_sizes
            ) < (3_500,)


def test_range_prefilter_distributes_duplicate_events_across_partitions(strained):
    seconds = strained.range(30_000, numPartitions=64).selectExpr(
        "if(id % 3 = 0, 0, id) AS n"
    )
    events = seconds.selectExpr("string(n % 50) AS key", "timestamp_seconds(n) AS time")
    tolerance = timedelta(minutes=1)
    with settings(strained, {"spark.sql.shuffle.partitions": 16}):
        matched = timeline.prefilter_events_in_range(
            events, events, "key", tolerance, tolerance
        )
        partition_sizes = collect_sorted_rows(
            matched.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert sum(size for (size,) in partition_sizes) == 30_000 and max(
        partition_sizes
    ) < (3_500,)


def test_new_deliveries_filter_is_pushed_down(spark, folders, tmp_path):
    http = read_table(spark, folders["supplied"], HTTP)
    new_deliveries = claim_new_deliveries(Store(spark, str(tmp_path)), http, "ds")
    with settings(spark, FULL_PATHS_CONF):
        assert re.search(
            r"PushedFilters: .*In\(ds, ", get_executed_plan(new_deliveries.select("ds"))
        )


@pytest.mark.parametrize("step", [summarise_http, typed_http])
def test_http_codegen_stays_below_jit_method_size_limit(spark, folders, capsys, step):
    lines = read_table(spark, folders["supplied"], PROBE_LINES).withColumn(
        "start", F.now()
    )
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        step(
            lines if step is typed_http else parse_feed_records(lines, "http")
        ).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < JIT_METHOD_SIZE_LIMIT
