"""Tests for table storage, the ingestion ledger, and work directories."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from cellfolio.storage.ledger import claim_new_deliveries
from cellfolio.storage.store import Store, Table
from cellfolio.storage.upserts import KeyedTable
from cellfolio.storage.workspace import materialise, new_work_path
from tests.support import create_df, collect_sorted_rows, count_rows_written

PARTITIONED_TABLE = Table("days", partition_by="day")
UNPARTITIONED_TABLE = Table("plain")


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: Store(spark, str(tmp_path))


def create_daily_df(spark, *rows):
    return create_df(spark, "day string, n int", rows)


def test_commits_are_atomic_and_readers_are_isolated(spark, reopen):
    store = reopen()
    store.append(PARTITIONED_TABLE, create_daily_df(spark, ("01", 1), ("02", 2)))
    store.append(UNPARTITIONED_TABLE, create_daily_df(spark, ("old", 0)))
    store.commit()
    snapshot_reader = reopen()

    store.replace_partitions(PARTITIONED_TABLE, create_daily_df(spark, ("02", 20)))
    store.replace(UNPARTITIONED_TABLE, create_daily_df(spark, ("new", 0)))
    assert collect_sorted_rows(reopen().read(PARTITIONED_TABLE)) == [
        ("01", 1),
        ("02", 2),
    ]

    store.commit()
    assert collect_sorted_rows(reopen().read(PARTITIONED_TABLE)) == [
        ("01", 1),
        ("02", 20),
    ]
    assert collect_sorted_rows(reopen().read(UNPARTITIONED_TABLE)) == [("new", 0)]
    assert collect_sorted_rows(snapshot_reader.read(UNPARTITIONED_TABLE)) == [
        ("old", 0)
    ]
    assert (
        reopen().read(PARTITIONED_TABLE, ["01"]).inputFiles()
        == snapshot_reader.read(PARTITIONED_TABLE, ["01"]).inputFiles()
    )


def test_second_concurrent_writer_fails_to_commit(reopen):
    first_writer, second_writer = reopen(), reopen()
    first_writer.commit(writer="first")
    with pytest.raises(FileExistsError):
        second_writer.commit(writer="second")
    assert reopen().notes == {"writer": "first"}


def test_store_opens_at_latest_version(reopen):
    for version in range(12):
        store = reopen()
        assert store.version == version
        store.commit()


def test_compaction_preserves_rows_and_deletes_no_files(spark, reopen):
    store = reopen()
    store.append(PARTITIONED_TABLE, create_daily_df(spark, ("01", 1)))
    for n in (2, 3):
        store.append(PARTITIONED_TABLE, create_daily_df(spark, ("02", n)))
        store.append(UNPARTITIONED_TABLE, create_daily_df(spark, ("", n)))
    store.commit()
    rows_before = {
        table: collect_sorted_rows(store.read(table))
        for table in (PARTITIONED_TABLE, UNPARTITIONED_TABLE)
    }

    store.compact()
    store.commit()
    reopen().append(UNPARTITIONED_TABLE, create_daily_df(spark, ("being written", 4)))
    assert {
        table: collect_sorted_rows(reopen().read(table)) for table in rows_before
    } == rows_before
    assert len(reopen().read(PARTITIONED_TABLE).inputFiles()) == 2
    superseded = reopen().superseded_folders()
    assert len(superseded) == 4 and all(Path(folder).is_dir() for folder in superseded)


def test_only_replaced_partition_is_listed_as_superseded(spark, reopen):
    store = reopen()
    store.append(PARTITIONED_TABLE, create_daily_df(spark, ("01", 1), ("02", 2)))
    store.replace_partitions(PARTITIONED_TABLE, create_daily_df(spark, ("02", 20)))
    store.commit()
    assert [Path(folder).name for folder in store.superseded_folders()] == ["day=02"]


def test_incremental_compaction_limits_file_count_and_write_amplification(
    spark, reopen, tmp_path
):
    store = reopen()
    for n in range(50):
        store.append(PARTITIONED_TABLE, create_daily_df(spark, ("01", n)))
        store.tidy()
        store.commit()
    assert collect_sorted_rows(reopen().read(PARTITIONED_TABLE), "n") == [
        (n,) for n in range(50)
    ]
    assert len(reopen().read(PARTITIONED_TABLE).inputFiles()) == 6 + 2
    assert (
        sum(count_rows_written(tmp_path / "days", version) for version in range(51))
        == 50 + 48
    )


def test_upserts_write_only_deltas_until_compaction(spark, reopen, tmp_path):
    table = KeyedTable("keyed", key=("day",))
    rows_written = []
    for rows, expected in [
        ([], []),
        (
            [("a", 1), ("a", 2), ("b", 1), (None, 1)],
            [(None, 1), ("a", 1), ("a", 2), ("b", 1)],
        ),
        ([("a", 3), (None, 3)], [(None, 3), ("a", 3), ("b", 1)]),
        ([("a", 4), ("a", 4)], [(None, 3), ("a", 4), ("a", 4), ("b", 1)]),
        ([("a", 5)], [(None, 3), ("a", 5), ("b", 1)]),
        ([("b", 6)], [(None, 3), ("a", 5), ("b", 6)]),
    ]:
        store = reopen()
        table.upsert(store, create_daily_df(spark, *rows))
        store.commit()
        rows_written.append(count_rows_written(tmp_path / "keyed", store.version))
        assert collect_sorted_rows(table.read(reopen())) == expected
    assert rows_written == [0, 4, 2, 2, 1 + 3, 1]


@pytest.mark.parametrize("count", [3, 600])
def test_ledger_skips_only_committed_deliveries(spark, reopen, count):
    initial_rows = [(None, 0), *((f"file {n}", n) for n in range(count))]
    claim_new_deliveries(reopen(), create_daily_df(spark, *initial_rows), "day")

    store = reopen()
    assert claim_new_deliveries(
        store, create_daily_df(spark, *initial_rows, *initial_rows), "day"
    ).count() == 2 * len(initial_rows)
    store.commit()
    assert (
        claim_new_deliveries(reopen(), create_daily_df(spark, *initial_rows), "day")
        is None
    )
    late_df = claim_new_deliveries(
        reopen(), create_daily_df(spark, *initial_rows, ("late", 1)), "day"
    )
    assert collect_sorted_rows(late_df) == [("late", 1)]


def test_materialise_writes_to_checkpoint_dir(spark):
    [file_path] = materialise(spark.range(1).coalesce(1), "test").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file_path


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(
        applicationId="app", master="yarn", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_work_path(SimpleNamespace(sparkContext=spark_context, conf={}), "test")
