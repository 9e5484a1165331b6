"""Helpers for reading and writing archives without Spark and for comparing rows."""

import math
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

_TEXT = pa.string()
_INT = pa.int32()
_LONG = pa.int64()
_TIME = pa.timestamp("us", "UTC")
_ENTRY_FIELDS = {"election_key": _TEXT, "entry_json": _TEXT}
_YEAR_FIELDS = {"valid_from_year": _INT, "valid_to_year": _INT}
_TURNOUT_SHEET_COLUMNS = "ward_precinct ward_preci ward precinct registered_voters ballots_cast turnout shape_leng shape_area"

COLUMNS = {
    "election_catalog": _ENTRY_FIELDS,
    "manual_elections": _ENTRY_FIELDS,
    "election_pages": {"election_key": _TEXT, "label_text": _TEXT, "html": _TEXT},
    "catalog_patches": {
        "patch_id": _LONG,
        **dict.fromkeys(
            ["election_key", "patch_kind", "race_key", "patch_text"], _TEXT
        ),
    },
    "contest_files": {"file_path": _TEXT, "modified_at": _TIME, "file_text": _TEXT},
    "raw_contest_files": {"file_path": _TEXT, "file_text": _TEXT},
    "election_results": {
        "result_id": _LONG,
        "year": _INT,
        "election_date": _TEXT,
        "election_id": _LONG,
        "contest_id": _LONG,
        **dict.fromkeys(["contest_name", "precinct_id", "ward", "precinct"], _TEXT),
        "total_votes": _INT,
        "option_name": _TEXT,
        "option_votes": _INT,
        "option_percent": pa.float64(),
    },
    "boundary_layers": {"file_path": _TEXT, **_YEAR_FIELDS, "file_text": _TEXT},
    "precinct_geometries": {
        "precinct_geometry_id": _LONG,
        "precinct_id": _TEXT,
        **_YEAR_FIELDS,
        "geometry_wkt": _TEXT,
    },
    "turnout_sheet": dict.fromkeys(
        [*_TURNOUT_SHEET_COLUMNS.split(), "geometry_wkt"], _TEXT
    ),
    "precinct_reports": {
        **dict.fromkeys(["report_id", "election_id", "contest_id"], _LONG),
        "precinct_id": _TEXT,
        "reported_at": _TIME,
        "received_at": _TIME,
        "votes": pa.list_(pa.struct({"option_name": _TEXT, "option_votes": _INT})),
    },
}


def make_timestamp(seconds: float) -> datetime:
    """Return the UTC timestamp `seconds` after a fixed election-night start time."""
    return datetime(2025, 3, 4, 20, tzinfo=UTC) + timedelta(seconds=seconds)


def make_arrow_table(name: str, rows) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(COLUMNS[name], row, strict=True)) for row in rows],
        pa.schema(COLUMNS[name]),
    )


def write_archive(output_dir: Path, base_archive: Path | None, **tables) -> str:
    """Write every table as Parquet, appending the given rows to those from `base_archive`, if provided."""
    for name in COLUMNS:
        table = make_arrow_table(name, tables.pop(name, []))
        if base_archive:
            table = pa.concat_tables(
                [
                    pq.read_table(base_archive / f"{name}.parquet").cast(table.schema),
                    table,
                ]
            )
        pq.write_table(table, output_dir / f"{name}.parquet")
    assert not tables
    return str(output_dir)


def write_files(output_dir: Path, texts: dict[str, str]) -> str:
    for relative_path, text in texts.items():
        (output_dir / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / relative_path).write_bytes(text.encode())
    return str(output_dir)


def read(archive: str, name: str) -> list[dict]:
    return pq.read_table(f"{archive}/{name}.parquet").to_pylist()


def query(archive: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the archive's tables."""
    with duckdb.connect() as connection:
        for name in COLUMNS:
            connection.register(name, pq.read_table(f"{archive}/{name}.parquet"))
        return pa.table(connection.sql(sql))


def collect_tuples(rows) -> list[tuple]:
    """Collect a DataFrame or Arrow table as tuples, with timestamps as naive UTC datetimes."""
    table = rows if isinstance(rows, pa.Table) else rows.toArrow()
    columns = [
        c.cast(pa.timestamp("us")) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def group_rows(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match in any order, including duplicates, with floats compared within `tolerance`."""

    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            (value is None, str(value)) for value in row if not isinstance(value, float)
        ]
        return non_float_key, [
            f"{value:.6g}" for value in row if isinstance(value, float)
        ]

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            both_nan = math.isnan(left) and math.isnan(right)
            return both_nan or math.isclose(
                left, right, rel_tol=tolerance, abs_tol=tolerance / 1000
            )
        return left == right

    actual, expected = (
        sorted(rows if isinstance(rows, list) else collect_tuples(rows), key=sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)
