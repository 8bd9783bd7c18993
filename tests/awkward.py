"""Synthetic edge-case data: ties, nulls, duplicates, overlaps, deep stacks, huge counters and corrupt files."""

from collections import defaultdict
from datetime import datetime, timedelta
from itertools import product
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from spanlens import schemas
from tests.builders import (
    apply_sql_script,
    make_arrow_table,
    make_capture_bytes,
    make_sqlite_bytes,
    make_upload,
    corrupt_last_page,
    make_zone,
)

ZONE_NAMES = [
    "Think agents",
    "A",
    "A",
    "a",
    "A ",
    None,
    "",
    "?",
    "A;A",
    "Job 1",
    "Job 22",
]
ZONE_NAMES += ['x,"y"\r\nz', "\u00e9", "\U0001f3ae", "\uffee"]
FOLDERS = ["src/a", "src\\a\\", "/src//b", ""]

EDGE_CASE_CELLS = [
    *[
        None,
        "",
        " ",
        "7",
        "007",
        "+7",
        "7.",
        "7.0",
        " 7\t",
        "\x0b7\x0c",
        "7\n",
        "7\u0085",
    ],
    *["\u00a07", "-0", "-0.0", "0"],
    *[".5", ".", "1e3", "1E-3", "1e", "1e999", "-1e999", "1e-999"],
    *["inf", "-Infinity", "+INF", "nan", "-NaN", "infinit"],
    *[
        "9007199254740992",
        "9007199254740993",
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808",
    ],
    *["1d", "12f", "0x1c", "0x1p3", "1_000", "4,5", "\uff17", "--1"],
    *["Zed", "abc", "\U0001f3ae", "\uffee", "0" * 30 + "5"],
]

CSV_HEADER = "name,thread id,start time,duration (ms),depth"
EDGE_CASE_SHEETS = [
    "",
    "\r\n\n",
    CSV_HEADER,
    f"\n{CSV_HEADER}\r\r\na,1,0.5,2,0\r\r\n\r\r\na,1,0.5,2,0\r\r\nshort,1\r\r\nlong,1,2,3,4,5\r\r\n,-1, .5 ,1e-3,+2",
    f'{CSV_HEADER}\n"a,""b""\r\nc",1,2,"10",3\nx,1.0,2,3,4\nx,1,inf,3,4\nx,1,2,1e999,4\n'
    'x,9223372036854775808,2,nan,4\n""\n,\n',
    'duration (ms),"duration (ms)"\r'
    + "".join(f'"{cell}",1\r' for cell in EDGE_CASE_CELLS[1:]),
    'a,b\nsay "hi",x"\n"closed"tail"x,y\n "padded,1"\n"open,\nto the end\n',
]


def write_edge_case_tables(base_dir: Path, folder: Path) -> None:
    """Copy the tables in ``base_dir`` to ``folder`` with edge-case rows added."""
    rng, extra_rows = Random(7), defaultdict(list)
    for capture_id in range(-3, 27):
        _add_random_capture(extra_rows, capture_id, rng)
    _add_deep_capture(extra_rows, 100)
    _add_skewed_capture(extra_rows, 101, rng)
    extra_rows["zones"] += [
        make_zone(2, 0, 5, 5, capture_id=102),
        make_zone(2, 0, None, 5, capture_id=103),
    ]
    extra_rows["expanded_texts"] += [(102, 2, "A"), (103, 2, "A"), (104, 1, "unused")]
    extra_rows["session_info"] += [(105, 1000)]
    extra_rows["clock_ticks"] += [(106, None, 3)]
    _add_files(extra_rows, rng)
    extra_rows["csv_files"] += [
        (file_id, f"{file_id}.csv", text)
        for file_id, text in enumerate(EDGE_CASE_SHEETS)
    ]
    extra_rows["sheet_rows"] += [
        (row_id, "x", cell, cell)
        for row_id, cell in enumerate(EDGE_CASE_CELLS * 2, start=-200)
    ]
    for name, schema in schemas.SCHEMAS_BY_NAME.items():
        rng.shuffle(extra_rows[name])
        rows = (
            extra_rows[name][::2]
            + pq.read_table(base_dir / f"{name}.parquet").to_pylist()
            + extra_rows[name][1::2]
        )
        pq.write_table(make_arrow_table(schema, rows), folder / f"{name}.parquet")


def generate_random_zones(
    rng: Random, count: int, capture_id: int = 1, origin: int = 0, unit: int = 1
) -> list[dict]:
    """Generate zones on a coarse time grid, so that many are adjacent, overlapping, duplicated or tied."""
    zones = []
    for _ in range(count):
        depth = rng.choice([-1, 0, 0, 1, 1, 1, 2, 2, 3])
        start = rng.randrange(24)
        end = start + rng.choice(
            [-2, 0, 1, 2, 3, 8 >> max(depth, 0), 24 >> max(depth, 0)]
        )
        row = make_zone(
            rng.choice([1, 2, 3, rng.randrange(len(ZONE_NAMES) + 1)]),
            depth,
            origin + start * unit,
            origin + end * unit,
            thread_id=rng.choice([1, 1, 2, 3]),
            process_id=rng.randrange(2),
            lock_ptr=rng.choice([0, 0, -8, 16]),
            line=rng.randrange(3),
            filename_id=rng.choice([2, 3, 6, 99]),
            path_id=len(ZONE_NAMES) + 1 + rng.randrange(len(FOLDERS) + 1),
        )
        row = {
            column: None if rng.random() < 0.04 else value
            for column, value in row.items()
        }
        zones += [row | {"capture_id": capture_id}] * rng.choice([1, 1, 1, 2, 3])
    return zones


def _add_random_capture(extra_rows: dict, capture_id: int, rng: Random) -> None:
    origin = rng.choice([0, -11_000_000, 2**60 + 1])
    unit = rng.choice([1, 16, 1_000_000, 2**36, 10**13])
    extra_rows["zones"] += generate_random_zones(
        rng, rng.choice([3, 20, 70]), capture_id, origin, unit
    )
    extra_rows["expanded_texts"] += [
        (capture_id, text_id, text)
        for text_id, text in enumerate(ZONE_NAMES + FOLDERS, start=1)
    ]
    for _ in range(rng.choice([0, 2, 3, 9, 14, 14])):
        step = rng.randrange(2, 26)
        tick = rng.choice([None, 100, *[step * 25] * 8])
        extra_rows["clock_ticks"].append(
            (capture_id, tick, rng.choice([None, *[origin + step * unit] * 15]))
        )
    rates = rng.choice(
        [[], [None], [0], [-5], [1000, 500], [1000, None, 1000], *[[1000]] * 9]
    )
    extra_rows["session_info"] += [(capture_id, rate) for rate in rates]
    if capture_id % 7:
        started_at = datetime(2025, 1, 1) + timedelta(days=rng.randrange(3))
        labels = map(
            rng.choice, ([None, 1, 2, 2, 5], [None, "p", "p", "P"], [None, "s", "s"])
        )
        extra_rows["captures"].append((capture_id, *labels, started_at, started_at))


def _add_deep_capture(extra_rows: dict, capture_id: int) -> None:
    """Add two call stacks of 110 levels that cycle through 19 names. The second is missing level 64."""
    for thread_id, depth in product((1, 2), range(110)):
        if (thread_id, depth) != (2, 64):
            extra_rows["zones"].append(
                make_zone(
                    depth % 19,
                    depth,
                    depth,
                    500 - depth,
                    capture_id=capture_id,
                    thread_id=thread_id,
                )
            )
    extra_rows["expanded_texts"] += [
        (capture_id, n, "Think agents" if n == 5 else f"Level {n}") for n in range(19)
    ]


def _add_skewed_capture(extra_rows: dict, capture_id: int, rng: Random) -> None:
    """Add a capture with over a third of all zones, texts and samples, mostly on one thread under one root zone."""
    extra_rows["zones"].append(make_zone(0, 0, 0, 10**9, capture_id=capture_id))
    for i in range(1500):
        start = i * 1000
        lock_fields = {"lock_ptr": 8, "capture_id": capture_id}
        extra_rows["zones"].append(
            make_zone(
                0,
                1,
                start,
                start + rng.choice([900, 901, 902, 1000, 1100]),
                **lock_fields,
            )
        )
        extra_rows["zones"].append(
            make_zone(
                i, 2, start + 10, start + rng.randrange(20, 900), capture_id=capture_id
            )
        )
        extra_rows["zones"].append(make_zone(0, 2, 20, 30, capture_id=capture_id))
        extra_rows["expanded_texts"].append((capture_id, i, f"Item {i}"))
        if i % 5 == 0:
            extra_rows["zones"].append(
                make_zone(1, 0, start + 500, start + 1500, thread_id=2, **lock_fields)
            )
        if rng.random() < 0.3:
            extra_rows["clock_ticks"].append((capture_id, i * 10, start))
    extra_rows["session_info"].append((capture_id, 1000))
    extra_rows["captures"].append(
        (capture_id, 2, "p", "s", datetime(2025, 1, 2), datetime(2025, 1, 2))
    )


def _add_files(extra_rows: dict, rng: Random) -> None:
    valid_files = [
        make_capture_bytes(generate_random_zones(rng, 60, origin=origin), ZONE_NAMES)
        for origin in (0, 2**60 + 1, -500)
    ]
    extra_schema_sql = """
        ALTER TABLE tmticks ADD COLUMN "odd, ""name"" ";
        UPDATE tmticks SET "odd, ""name"" " = ' a,"b"' || char(13, 10) WHERE tick = 20;
        INSERT INTO tmticks VALUES (NULL, NULL, NULL);
        CREATE INDEX backward ON tmticks (tsc DESC, tick, "odd, ""name"" ");
        CREATE TABLE "run notes" (topic TEXT, detail);
        INSERT INTO "run notes" VALUES ('a', 1), ('b', 2.5), (NULL, x'00ff');
        CREATE TABLE Options (name TEXT PRIMARY KEY, setting INTEGER) WITHOUT ROWID;
        CREATE VIEW outer_zones AS SELECT thread_id FROM tmzones WHERE depth = 0;
    """
    # The corrupt and non-capture files below are synthetic test data.
    contents = [
        *valid_files,
        valid_files[0],
        apply_sql_script(valid_files[1], extra_schema_sql),
        apply_sql_script(valid_files[1], "DROP TABLE tmticks"),
        apply_sql_script(valid_files[1], "ALTER TABLE tmzones DROP COLUMN flags"),
        apply_sql_script(
            valid_files[1], "UPDATE tmzones SET line = 'seven' WHERE rowid = 50"
        ),
        apply_sql_script(
            valid_files[1], "UPDATE tmticks SET tick = 1.5 WHERE rowid = 2"
        ),
        apply_sql_script(valid_files[2], "INSERT INTO tmsessioninfo VALUES (7)"),
        make_capture_bytes(ticks=(), tick_rates=()),
        corrupt_last_page(valid_files[0]),
        valid_files[0][:700],
        make_sqlite_bytes("CREATE TABLE other (x)"),
        b"not a database at all, " * 20,
        b"",
        None,
    ]
    for file_id, content in enumerate(contents):
        extra_rows["capture_files"].append(
            make_upload(
                file_id, content, [5, 6, 900, 5, 900, 8][file_id % 6], hour=file_id // 4
            )
        )
    dump_options = [(flag_index, None) for flag_index in range(5)]
    dump_options += [
        (4, name)
        for name in (
            "TMTICKS",
            "tmzones",
            "run notes",
            "outer_zones",
            "",
            "tmticks WHERE 1",
        )
    ]
    for request_id, (file_id, (first_enabled_flag, table)) in enumerate(
        product([0, 0, *range(4, len(contents) + 1)], dump_options)
    ):
        extra_rows["dump_requests"].append(
            (
                request_id,
                file_id,
                *[flag_index >= first_enabled_flag for flag_index in range(4)],
                table,
            )
        )
