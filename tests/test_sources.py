"""Test the readers for CSV exports and probe files. All file contents are synthetic."""

import gzip

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from cellfolio.plans.queries import analyst_sql
from cellfolio.sources.exports import read_export
from cellfolio.sources.layouts import BILLING, MEASUREMENTS, SOURCES
from cellfolio.sources.locations import InputError
from cellfolio.sources.probes import read_feed, read_landed_lines
from cellfolio.sources.raw import read_raw
from cellfolio.sources.tables import read_table, table_path
from cellfolio.storage.csv_files import write_csv
from tests.support import (
    get_data_dir,
    get_executed_plan,
    create_df,
    make_probe_line,
    create_source_df,
    collect_sorted_rows,
    run_sql,
    settings,
)

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": 512,
    "spark.sql.files.openCostInBytes": 0,
}


def write(path, text):
    path.write_bytes(text.encode())
    return str(path)


def test_export_columns_are_resolved_regardless_of_order_case_and_language(
    spark, tmp_path
):
    first_path = write(
        tmp_path / "a.csv",
        "﻿业务类型,备注,ARPU,电话号码,账期月份\r\n4G,x,1.5,100,201801\r\n",
    )
    second_path = write(tmp_path / "b.csv", "msisdn,当月总收入,bill_network\n200,2,\n")
    assert collect_sorted_rows(read_raw(spark, [first_path, second_path], BILLING)) == [
        ("100", "201801", "1.5", "4G"),
        ("200", None, "2", None),
    ]


def test_error_names_missing_column_or_input(spark, tmp_path):
    with pytest.raises(InputError, match="monthly_billing.*is empty"):
        read_raw(spark, str(tmp_path), BILLING)
    path = write(tmp_path / "a.csv", "电话号码,业务类型\n100,4G\n")
    with pytest.raises(InputError, match=r"monthly_billing.*arpu \(当月总收入\)"):
        read_raw(spark, path, BILLING)
    with pytest.raises(InputError, match="mro_locate: nothing found"):
        read_raw(spark, f"{tmp_path}/*.tsv", MEASUREMENTS)


def test_inconsistent_column_order_within_directory_raises(spark, tmp_path):
    write(tmp_path / "a.csv", "msisdn,arpu,bill_network\n100,1,4G\n")
    write(tmp_path / "b.csv", "arpu,msisdn,bill_network\n2,200,4G\n")
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_raw(spark, str(tmp_path), BILLING).collect()


@pytest.mark.parametrize(
    "service", ['say "hi", twice', "two\nlines", '"\n"', "lone\rreturn"]
)
def test_quoted_values_are_parsed_across_input_splits(strained, tmp_path, service):
    escaped = service.replace('"', '""')
    lines = "".join(f'{msisdn},201801,"","{escaped}"\n' for msisdn in range(100, 300))
    path = write(tmp_path / "a.csv", f"{','.join(BILLING.columns)}\n{lines}")
    with settings(strained, SMALL_SPLITS_CONF):
        rows = collect_sorted_rows(read_export(strained, path, BILLING))
    assert rows == [(str(msisdn), "201801", "", service) for msisdn in range(100, 300)]


CSV_EDGE_CASES = {
    "1,,,3G\r\n2,,,3G\n3,,,4G\r\n": [("1", "3G"), ("2", "3G"), ("3", "4G")],
    "  \n\r\n": [],
    "4,,,lone\r5\n": [("4", "lone"), ("5", None)],
    '6,,,4"G\n7,,, "x\n': [("6", '4"G'), ("7", ' "x')],
    '8,,,""\r\n#9,,,"a,""b"""\n': [("8", ""), ("#9", 'a,"b"')],
}
MULTILINE_CSV_CASES = {
    '10,,,"a\r\nb"\r\n': [("10", "a\r\nb")],
    '11,x"y,"\n","\n\n \n""\n,"\n': [("11", '\n\n \n"\n,')],
    '12,,,"' + "0,,,long\n" * 200 + '"\n': [("12", "0,,,long\n" * 200)],
}


@pytest.mark.parametrize("copies", [1, 12])
@pytest.mark.parametrize(
    "lines",
    [CSV_EDGE_CASES, CSV_EDGE_CASES | MULTILINE_CSV_CASES],
    ids=["plain", "spanning"],
)
def test_csv_edge_cases_are_parsed_consistently(spark, tmp_path, lines, copies):
    header = ",".join(BILLING.columns)
    write(tmp_path / "a.csv", f"\ufeff{header}\r\n" + "".join(lines) * copies)
    write(tmp_path / "b.csv", f"{header}\nlast,,,no line end")
    expected = [row for rows in lines.values() for row in rows] * copies + [
        ("last", "no line end")
    ]
    with settings(spark, SMALL_SPLITS_CONF):
        rows = collect_sorted_rows(
            read_export(spark, str(tmp_path), BILLING), "msisdn", "bill_network"
        )
    assert rows == sorted(expected, key=lambda row: row[0])


def test_stray_quote_does_not_prevent_parallel_read(spark, tmp_path):
    path = write(tmp_path / "a.csv", ",".join(BILLING.columns) + '\n1,,,4"G' * 600)
    with settings(spark, SMALL_SPLITS_CONF):
        df = read_export(spark, path, BILLING)
        assert df.select(F.spark_partition_id()).distinct().count() > 8
        assert "Exchange" not in get_executed_plan(df)


@pytest.mark.parametrize("rest", ["2,,,4G\n", '2,,,"4G"\n', '2,,,4"G\n'])
def test_unclosed_quote_raises_error_with_file_name(spark, tmp_path, rest):
    path = write(tmp_path / "a.csv", ",".join(BILLING.columns) + f'\n1,,,"3G\n{rest}')
    with pytest.raises(
        (InputError, SparkRuntimeException), match="a.csv has a quote that is n"
    ):
        read_export(spark, path, BILLING).count()


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    values = [
        None,
        "",
        " padded ",
        "a,b",
        '"',
        'a"b',
        "a\nb",
        "a\r\nb",
        "\\N",
        "\\",
        "#x",
        "智慧沃家",
    ]
    df = create_df(spark, "text string, n int", zip(values, range(len(values))))
    assert collect_sorted_rows(
        write_csv(df, str(tmp_path / "out"))
    ) == collect_sorted_rows(df)


@pytest.fixture
def feed_glob(tmp_path):
    complete_line = make_probe_line("mr", s_cell_id='"1', xdr_imsi="\\N")
    write(tmp_path / "a.tsv", f"{complete_line}\n2\tx\n\n")
    extra_fields_line = (
        make_probe_line("mr", s_cell_id="3", xdr_imsi=" y", city="901")
        + "\textra\tfields"
    )
    (tmp_path / "b.tsv.gz").write_bytes(gzip.compress(extra_fields_line.encode()))
    return f"{tmp_path}/*.tsv*"


def test_probe_fields_are_preserved_and_short_lines_are_null_padded(spark, feed_glob):
    assert collect_sorted_rows(
        read_feed(spark, feed_glob, MEASUREMENTS), "s_cell_id", "xdr_imsi", "city"
    ) == [
        ("", None, None),
        ('"1', "\\N", ""),
        ("2", "x", None),
        ("3", " y", "901"),
    ]


def test_short_lines_can_be_dropped_and_blanks_read_as_null(spark, feed_glob):
    df = read_feed(
        spark, feed_glob, MEASUREMENTS, short_lines="drop", null_values=("", "\\N")
    )
    assert collect_sorted_rows(df, "xdr_imsi", "city") == [(None, None), (" y", "901")]


def test_fail_mode_raises_on_short_lines_even_when_all_columns_are_pruned(
    spark, feed_glob
):
    with pytest.raises(SparkRuntimeException, match="of 13 fields"):
        read_feed(spark, feed_glob, MEASUREMENTS, short_lines="fail").count()


def test_line_numbers_are_consecutive_across_input_splits(strained, tmp_path):
    lines = ["" if i % 7 == 0 else f"line {i * 37 % 101}" for i in range(500)]
    write(tmp_path / "long.tsv", "\n".join(lines))
    write(tmp_path / "short.tsv", "only")
    with settings(strained, SMALL_SPLITS_CONF):
        lines_df = read_landed_lines(strained, str(tmp_path), "mr")
        rows = collect_sorted_rows(lines_df, "file_name", "line_no", "raw_line")
    assert [row[1:] for row in rows] == [*enumerate(lines, 1), (1, "only")]


def test_partitioned_table_preserves_column_order_and_string_values(spark, tmp_path):
    df = create_source_df(
        spark, MEASUREMENTS, {"s_cell_id": "1", "ds": "20180329", "hs": "07"}
    )
    df.write.partitionBy("ds", "hs").parquet(table_path(str(tmp_path), MEASUREMENTS))
    assert collect_sorted_rows(
        read_table(spark, str(tmp_path), MEASUREMENTS)
    ) == collect_sorted_rows(df)


def test_analyst_sql_exposes_all_source_rows_and_helper_functions(spark):
    data_dir = get_data_dir("sf0.001")
    assert dict(
        collect_sorted_rows(analyst_sql(spark, data_dir), "source", "records")
    ) == {
        layout.name: run_sql(
            f"SELECT count(*) FROM {layout.name}", data_dir
        ).fetchall()[0][0]
        for layout in SOURCES
    }
    custom_query = r"SELECT as_number(' 9.0') AS a, as_number('NaN') AS b, blank_to_null(r'\N') AS c"
    assert collect_sorted_rows(analyst_sql(spark, data_dir, custom_query)) == [
        (9.0, None, None)
    ]
