"""Copy a dataset and inject synthetic edge cases: hot keys, ties, nulls and multi-file tables."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from penumbra.sources.tables import SCHEMAS

COMMON_VECTOR = [44.0, 39.5, 251.25, 0.0, 35.0, -24.0]
EDGE_CASE_VECTORS = [
    None,
    [],
    [1.0],
    [None] * 6,
    [20.0, None, None, None, None, None],
    [1.0, None, math.nan, 4.0, 5.0, 6.0],
    [1.0, 2.0, 3.0, 4.0, 5.0, -math.inf],
    [44.0, 39.5, 251.25, -0.0, 35.0, -24.0],
    [1e-9, -1e-4, 0.001, 0.0, 0.0, 0.0],
    [1e7, 123456789.0, 9999999.0],
    [0.5] * 1500,
]
# Synthetic test data; several lines are deliberately malformed.
EDGE_CASE_LINES = [
    "",
    ",,,,,,",
    ",1,,3,4,5,,,",
    "NaN,Infinity,Mr.,1d,2.5f,0x1.8p1",
    " 1 ,+2,3.,.4,5e0,\t6",
    "1,2,3,4,5,-inf",
    "1,2,3,4,5, NaN",
    "1,2,3,4,５,6",
]
EDGE_CASE_FILE_NAMES = ["001", "_hidden.csv", "a b+c%20d.csv.gz", "x=1:[y]*.txt"]


def write_edge_case_tables(source_dir: str, target_dir: Path) -> None:
    """Mutate and shuffle each table in ``source_dir``; write it to ``target_dir`` as three files."""
    for table_name in [*SCHEMAS, "part", "orders"]:
        table = pq.read_table(f"{source_dir}/{table_name}.parquet")
        rows = table.to_pylist()
        TABLE_MUTATORS.get(table_name, list)(rows)
        random.Random(table_name).shuffle(rows)
        table_dir = target_dir / f"{table_name}.parquet"
        table_dir.mkdir()
        for part_index in range(3):
            part_table = pa.Table.from_pylist(rows[part_index::3], table.schema)
            pq.write_table(part_table, table_dir / f"part-{part_index}.parquet")


def _fill_column(rows: list[dict], column: str, values: list) -> None:
    for i, row in enumerate(rows):
        row[column] = values[i % len(values)]


def _deduplicate_by_key(rows: list[dict], key: str) -> None:
    rows[:] = {row[key]: row for row in rows}.values()


def _mutate_points(rows: list[dict]) -> None:
    _fill_column(rows[::3], "source_id", [rows[0]["source_id"]])
    _fill_column(rows[5::50], "source_id", [None, -1])
    _fill_column(rows[1::4] + rows[2::12], "features", [COMMON_VECTOR])
    _fill_column(rows[:2] + rows[7::40], "features", EDGE_CASE_VECTORS)
    _fill_column(rows[3::30], "weight", [None, 0.0, -1.0, math.nan, math.inf])
    week_start = datetime(2025, 3, 24)
    timestamps = [
        None,
        week_start,
        week_start - timedelta(microseconds=1),
        datetime(2025, 3, 9, 2, 30),
    ]
    _fill_column(rows[4::60], "observed_at", timestamps)


def _mutate_point_labels(rows: list[dict]) -> None:
    rows += [{**row, "class_name": "Idle"} for row in rows[::25]] + [rows[1]] * 150


def _mutate_point_changes(rows: list[dict]) -> None:
    _deduplicate_by_key(rows, "change_id")
    _fill_column(rows[::3], "point_id", [min(row["point_id"] for row in rows)])
    _fill_column(rows[1::7], "point_id", [1, 2, 3])
    _fill_column(rows[1::7], "changed_at", [datetime(2025, 4, 9), datetime(2025, 4, 1)])
    rows += [rows[2]] * 60


def _mutate_point_feed(rows: list[dict]) -> None:
    _deduplicate_by_key(rows, "point_id")
    _fill_column(rows[::3], "source_id", [7])
    _fill_column(rows[7::20], "features", EDGE_CASE_VECTORS)
    _fill_column(rows[::15], "observed_at", [datetime(2025, 4, 8), None])
    for i, row in enumerate(rows[2::25]):
        row["observed_at"] = row["arrived_at"] - timedelta(hours=6, microseconds=i % 2)
    rows += [rows[1]] * 200 + rows[::9]


def _mutate_lines(rows: list[dict]) -> None:
    file_name_map = dict(
        zip(sorted({row["file_name"] for row in rows}), EDGE_CASE_FILE_NAMES[::-1])
    )
    for row in rows:
        row["file_name"] = file_name_map.get(row["file_name"], row["file_name"])
    _fill_column(rows[5::11], "line_text", EDGE_CASE_LINES)


def _mutate_part(rows: list[dict]) -> None:
    rows[3] |= {"p_size": rows[2]["p_size"], "p_retailprice": rows[2]["p_retailprice"]}
    _fill_column(rows[::17], "p_retailprice", [math.nan, None, math.inf])
    _fill_column(rows[1::40], "p_size", [None])


def _mutate_orders(rows: list[dict]) -> None:
    _fill_column(rows[::3], "o_custkey", [77, 77, 77, None])
    _fill_column(rows[1::50], "o_orderdate", [None])
    _fill_column(rows[2::50], "o_totalprice", [None, math.nan, -math.inf])


TABLE_MUTATORS = {
    "points": _mutate_points,
    "point_labels": _mutate_point_labels,
    "point_changes": _mutate_point_changes,
    "point_feed": _mutate_point_feed,
    "point_lines": _mutate_lines,
    "import_lines": _mutate_lines,
    "part": _mutate_part,
    "orders": _mutate_orders,
}
