"""Generate dataset variants that are empty, or much dirtier and more skewed than real data."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cellfolio.sources.layouts import PROBE_LINES, SOURCES
from tests.support import ALL_LAYOUTS

# All of these malformed values are synthetic test data.
GENERIC_EDGE_CASES = [
    *(None, None, "", "\\N", "--", " ", "NaN", "Infinity"),
    *("1d", "0x10", "1,280", "９", "9\n", "\t9"),
    *(
        "1e2",
        "+9",
        " 1 ",
        "9.",
        ".5",
        "-0",
        "-1",
        "0",
        "00021",
        "1E-2",
        "1 2",
        "e",
        "+",
        ".",
    ),
    *('say "hi", twice', "two\nlines", "cr\r\nlf", "back\\slash"),
    *("#note", "Äİ:80", "𠀀", "￮", "a:b", "\ue000", "x\ue001t"),
]
TIMESTAMP_EDGE_CASES = [
    *(
        "2018-02-30 10:00:00",
        "2018-03-29 24:00:00",
        "2018-03-29 10:00:60",
        "2018-3-29 10:00:00",
    ),
    *(
        "0000-01-01 00:00:00",
        "2018-03-29T10:00:00",
        "2018-03-30 10:30:59",
        "1969-12-31 23:59:59",
    ),
]
DATE_EDGE_CASES = [
    *("20180230", "00000101", "2018033", "201803301"),
    *("20180330 ", "20160229", "2018-3-7", "201713"),
]
EDGE_CASES_BY_FIELD = {
    **dict.fromkeys(
        ["starttime", "endtime", "ue_s1release_time"],
        [f"{ts}.500" for ts in TIMESTAMP_EDGE_CASES],
    ),
    **dict.fromkeys(
        ["ds", "payment_day", "contract_end", "contract_start"],
        [*DATE_EDGE_CASES, "201712"],
    ),
    "period_start": TIMESTAMP_EDGE_CASES,
    "birthday": [*DATE_EDGE_CASES, *TIMESTAMP_EDGE_CASES, "1985-03-07 ", "19850307x"],
    "hs": ["24", "7", "07 "],
    "longitude": [
        "180",
        "-180",
        "179.9999",
        "-179.9999",
        "180.001",
        "128.003",
        "-0.0005",
    ],
    "latitude": ["90", "-89.9999", "90.1", "2.81e1"],
    "host": ["A.example:80:81", "a.example:", ":80", "A.example:8x"],
}
SKEWED_KEY_FIELDS = [
    "msisdn",
    "imsi",
    "xdr_imsi",
    "imei",
    "eci",
    "seci",
    "s_cell_id",
    "lncel_enb_id",
]


def write_empty_tables(source_dir: str, target_dir: Path) -> str:
    """Write an empty copy of each table, preserving its schema."""
    for layout in ALL_LAYOUTS:
        file_name = f"{layout.name}.parquet"
        pq.write_table(
            pq.read_schema(Path(source_dir, file_name)).empty_table(),
            target_dir / file_name,
        )
    return str(target_dir)


def write_dirty_tables(source_dir: str, target_dir: Path, seed: int = 1) -> str:
    """Copy all tables, injecting malformed values, key skew and duplicates into the source tables.

    Any field may be corrupted, and each hot key covers about a third of the rows.
    """
    rng, hot_keys = random.Random(seed), {}
    for layout in ALL_LAYOUTS:
        table = pq.read_table(Path(source_dir, f"{layout.name}.parquet"))
        rows = table.to_pylist()
        if layout in SOURCES:
            rows = _corrupt_rows(rows, rng, hot_keys)
        elif layout is PROBE_LINES:
            rows += _make_edge_case_files(rows)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema),
            target_dir / f"{layout.name}.parquet",
        )
    return str(target_dir)


def _corrupt_rows(
    rows: list[dict], rng: random.Random, hot_keys: dict[str, str]
) -> list[dict]:
    for row in rows:
        for field, value in row.items():
            random_value = rng.random()
            if random_value < 0.03:
                row[field] = rng.choice(GENERIC_EDGE_CASES)
            elif random_value < 0.06 and field in EDGE_CASES_BY_FIELD:
                row[field] = rng.choice(EDGE_CASES_BY_FIELD[field])
            elif random_value < 0.36 and field in SKEWED_KEY_FIELDS and value:
                row[field] = hot_keys.setdefault(field.removeprefix("xdr_"), value)
    return rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * 20


def _make_edge_case_files(lines: list[dict]) -> list[dict]:
    """Return three variants of the longest file: line number gaps, reversed, and unknown feed."""
    file_names = [line["file_name"] for line in lines]
    longest_file = max(sorted(set(file_names)), key=file_names.count)
    return [
        {**line, **overrides}
        for line in lines
        if line["file_name"] == longest_file
        for overrides in (
            {"file_name": "renumbered", "line_no": line["line_no"] * 70_000},
            {"file_name": "backwards", "line_no": 1_000 - line["line_no"]},
            {"file_name": "foreign", "feed": "HTTP"},
        )
    ]
