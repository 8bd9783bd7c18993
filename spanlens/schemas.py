"""Schemas of the tables that the library reads and writes.

Text ids, thread ids and counter values are scoped to a single capture, so ``capture_id`` is part of
every key.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

CAPTURE_KEYS = ("capture_id",)
THREAD_KEYS = (*CAPTURE_KEYS, "thread_id")
LANE_KEYS = (*THREAD_KEYS, "depth")
BOUND_COLUMNS = ("start_tsc", "end_tsc")
SPAN_KEYS = (*LANE_KEYS, *BOUND_COLUMNS)


def table(**columns: DataType) -> StructType:
    """Build a schema in which every column is nullable."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


ZONES = table(
    capture_id=LongType(),
    start_tsc=LongType(),
    end_tsc=LongType(),
    depth=IntegerType(),
    line=LongType(),
    flags=LongType(),
    thread_id=LongType(),
    process_id=LongType(),
    lock_ptr=LongType(),
    fullname_id=LongType(),
    filename_id=LongType(),
    path_id=LongType(),
)

EXPANDED_TEXTS = table(capture_id=LongType(), id=LongType(), content=StringType())

CLOCK_TICKS = table(capture_id=LongType(), tick=LongType(), tsc=LongType())

SESSION_INFO = table(capture_id=LongType(), ticks_per_second=LongType())

THREAD_WAKEUPS = table(
    capture_id=LongType(),
    tsc=LongType(),
    thread_id=LongType(),
    waker_thread_id=LongType(),
    reason=StringType(),
    lock_ptr=LongType(),
)

CAPTURES = table(
    capture_id=LongType(),
    build_no=IntegerType(),
    platform=StringType(),
    scene=StringType(),
    started_at=TimestampNTZType(),
    uploaded_at=TimestampNTZType(),
)

CAPTURE_FILES = table(
    file_id=LongType(),
    capture_id=LongType(),
    file_path=StringType(),
    uploaded_at=TimestampNTZType(),
    content=BinaryType(),
)

DUMP_REQUESTS = table(
    request_id=LongType(),
    file_id=LongType(),
    want_list=BooleanType(),
    want_timeline=BooleanType(),
    want_totals=BooleanType(),
    want_profile=BooleanType(),
    table_name=StringType(),
)

CSV_FILES = table(csv_id=LongType(), file_path=StringType(), content=StringType())

SHEET_ROWS = table(
    row_id=LongType(), zone_name=StringType(), calls=StringType(), cost_ms=StringType()
)

SCHEMAS_BY_NAME = {
    "zones": ZONES,
    "expanded_texts": EXPANDED_TEXTS,
    "clock_ticks": CLOCK_TICKS,
    "session_info": SESSION_INFO,
    "thread_wakeups": THREAD_WAKEUPS,
    "captures": CAPTURES,
    "capture_files": CAPTURE_FILES,
    "dump_requests": DUMP_REQUESTS,
    "csv_files": CSV_FILES,
    "sheet_rows": SHEET_ROWS,
}
