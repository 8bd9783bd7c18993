"""Row-by-row Python reference implementations of the capture file and sheet jobs."""

import csv
import io
import math
import re
import sqlite3
from collections import defaultdict
from contextlib import closing
from fractions import Fraction

from spanlens.sources.capture_files import CAPTURE_TABLE_SCHEMAS

WHITE_SPACE = " \t\n\x0b\x0c\r"


def try_query(content: bytes | None, sql: str) -> tuple[list[str], list[tuple]] | None:
    """Query an SQLite file and return the column names and rows, or None if the query fails."""
    if content is None:
        return None
    with closing(sqlite3.connect(":memory:")) as connection:
        try:
            if content:
                connection.deserialize(content)
            cursor = connection.execute(sql)
            return [column[0] for column in cursor.description], cursor.fetchall()
        except sqlite3.Error:
            return None


def catalog(
    content: bytes | None, object_types: tuple[str, ...] = ("table",)
) -> list[str] | None:
    result = try_query(content, "SELECT name, type FROM sqlite_master")
    return result and [
        name for name, object_type in result[1] if object_type in object_types
    ]


def read_full_table(
    content: bytes | None, table: str
) -> tuple[list[str], list[tuple]] | None:
    if table.lower() not in [
        name.lower() for name in catalog(content, ("table", "view")) or []
    ]:
        return None
    return try_query(content, f'SELECT * FROM "{table}" ORDER BY rowid') or try_query(
        content, f'SELECT * FROM "{table}"'
    )


def read_intact_tables(content: bytes | None, *tables: str) -> list[list[dict]] | None:
    """Return the rows of the capture tables (all four by default), or None if any is unreadable or invalid."""
    table_rows = []
    for table in tables or CAPTURE_TABLE_SCHEMAS:
        column_names, rows = read_full_table(content, table) or ([], [])
        if not set(CAPTURE_TABLE_SCHEMAS[table].names) <= set(column_names):
            return None
        table_rows.append(
            [
                {
                    name: row[column_names.index(name)]
                    for name in CAPTURE_TABLE_SCHEMAS[table].names
                }
                for row in rows
            ]
        )
        cells = [
            (name, cell)
            for row in table_rows[-1]
            for name, cell in row.items()
            if cell is not None
        ]
        if any(
            type(cell) is not (str if name == "content" else int)
            for name, cell in cells
        ):
            return None
    return table_rows


def duration(zone: dict) -> int | None:
    return (
        None
        if None in (zone["start_tsc"], zone["end_tsc"])
        else zone["end_tsc"] - zone["start_tsc"]
    )


def sum_durations(zones: list[dict]) -> int | None:
    durations = [cycles for cycles in map(duration, zones) if cycles is not None]
    return sum(durations) if durations else None


def group_zones_by_name(
    zones: list[dict], texts: list[dict]
) -> dict[str | None, list[dict]]:
    names_by_id = {text["id"]: text["content"] for text in texts}
    groups = defaultdict(list)
    for zone in zones:
        if zone["fullname_id"] in names_by_id:
            groups[names_by_id[zone["fullname_id"]]].append(zone)
    return groups


def totals(zones: list[dict], texts: list[dict]) -> list[tuple]:
    return [
        (sum_durations(group), name)
        for name, group in group_zones_by_name(zones, texts).items()
    ]


def is_child(child: dict, parent: dict) -> bool:
    if any(
        zone[key] is None
        for zone in (child, parent)
        for key in ("thread_id", "depth", "start_tsc", "end_tsc")
    ):
        return False
    return (
        (child["thread_id"], child["depth"])
        == (parent["thread_id"], parent["depth"] + 1)
        and parent["start_tsc"] <= child["start_tsc"] <= parent["end_tsc"]
        and child["end_tsc"] <= parent["end_tsc"]
    )


def profile(zones: list[dict], texts: list[dict]) -> list[tuple]:
    def non_null_values(group: list[dict], column: str) -> list[int]:
        return [zone[column] for zone in group if zone[column] is not None]

    rows = []
    for name, group in group_zones_by_name(zones, texts).items():
        children_per_parent = [
            [child for child in zones if is_child(child, parent)] for parent in group
        ]
        shares = [None, None]
        if sum_durations(group) is not None and (
            elapsed := max(non_null_values(zones, "end_tsc"))
            - min(non_null_values(zones, "start_tsc"))
        ):
            child_cycles = sum(
                sum_durations(children) or 0 for children in children_per_parent
            )
            shares = [
                int(Fraction(cycles * 100_000, elapsed))
                for cycles in (
                    sum_durations(group) - child_cycles,
                    sum_durations(group),
                )
            ]
        depths = non_null_values(group, "depth")
        instance_fields = (
            len(set(non_null_values(group, "start_tsc"))),
            name,
            min(non_null_values(group, "thread_id"), default=None),
        )
        n_joined_rows = sum(max(1, len(children)) for children in children_per_parent)
        rows.append(
            (
                *shares,
                *instance_fields,
                n_joined_rows,
                min(depths, default=None),
                max(depths, default=None),
            )
        )
    return rows


def timeline(
    zones: list[dict], texts: list[dict], ticks: list[dict], sessions: list[dict]
) -> list[tuple]:
    samples = sorted(
        ticks, key=lambda row: [(cell is not None, cell) for cell in row.values()]
    )
    try:
        first, second = samples[len(samples) // 2 :][:2]
        (ticks_per_second,) = {row["ticks_per_second"] for row in sessions} - {None}
        cycles_per_second = (
            (second["tsc"] - first["tsc"])
            / (second["tick"] - first["tick"])
            * ticks_per_second
        )
    except (ValueError, TypeError, ZeroDivisionError):
        cycles_per_second = None

    def cycles_to_time(cycles: int | None, units_per_second: int) -> float | None:
        return (
            cycles * units_per_second / cycles_per_second
            if cycles_per_second and cycles is not None
            else None
        )

    names_by_id = {text["id"]: text["content"] for text in texts}
    timings = [
        (cycles_to_time(zone["start_tsc"], 1), cycles_to_time(duration(zone), 1000))
        for zone in zones
    ]
    return [
        (names_by_id.get(z["fullname_id"]) or "", z["thread_id"], *timing, z["depth"])
        for z, timing in zip(zones, timings)
    ]


def get_current_files(files: list[dict]) -> dict[int, dict]:
    valid_files = sorted(
        (f for f in files if read_intact_tables(f["content"])),
        key=lambda f: (f["uploaded_at"], f["file_id"]),
    )
    return {file["capture_id"]: file for file in valid_files}


def csv_records(text: str) -> list[list[str]]:
    return [record for record in csv.reader(io.StringIO(text, newline="")) if record]


def parse_long(cell: str) -> int | None:
    trimmed = cell.strip(WHITE_SPACE)
    return (
        int(trimmed)
        if re.fullmatch("[+-]?[0-9]+", trimmed) and -(2**63) <= int(trimmed) < 2**63
        else None
    )


def as_double(cell: str) -> float | None:
    trimmed = cell.strip(WHITE_SPACE)
    try:
        return float(trimmed) if re.fullmatch("[-+.0-9A-Za-z]+", trimmed) else None
    except ValueError:
        return None


def natural_key(cell: str) -> tuple:
    double_value = as_double(cell)
    long_value = parse_long(cell)
    if double_value is None or math.isnan(double_value):
        return 2 if double_value is None else 1, cell
    return 0, double_value, long_value is None, long_value or 0, cell
