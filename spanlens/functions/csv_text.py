"""Expressions that parse CSV text into records and cells, and serialize cells into a record.

Spark's CSV source requires a fixed number of columns and does not preserve record order. Sheets with unknown headers
and ragged records need a variable column count and a stable order, so they are parsed with these expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    split,
    transform,
    when,
)

# A quote opens a quoted value only at the start of a cell, and an unclosed quote extends to the end of the text. All
# quantifiers are possessive, so matching takes linear time and long cells cannot overflow the stack.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_CELL_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+[^,\r\n]*+'
_RECORD_PATTERN = rf"(?=[^\r\n]){_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"
_QUOTED_CELL_PATTERN = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"?+(.*+)'


def split_records(text: Column) -> Column:
    """Split CSV text into records at each unquoted CR or LF, skipping empty lines."""
    return regexp_extract_all(text, lit(_RECORD_PATTERN), 0)


def first_record(text: Column) -> Column:
    """Return the first record of the CSV text, or null if there is none."""
    return regexp_substr(text, lit(_RECORD_PATTERN))


def split_cells(record: Column) -> Column:
    """Split a record into cells and unquote them. Whitespace is preserved."""

    def unquote(cell: Column) -> Column:
        content, suffix = (
            regexp_extract(cell, _QUOTED_CELL_PATTERN, group) for group in (1, 2)
        )
        return when(
            cell.startswith('"'), concat(replace(content, lit('""'), lit('"')), suffix)
        ).otherwise(cell)

    raw_cells = regexp_extract_all(
        concat(lit(","), record), lit(f",({_CELL_PATTERN})"), 1
    )
    return when(record.contains('"'), transform(raw_cells, unquote)).otherwise(
        split(record, ",")
    )


def join_cells(cells: Column) -> Column:
    """Serialize an array of text cells as one CSV record.

    A single empty cell is quoted to distinguish it from an empty line. Cells that start with a byte order mark are
    also quoted.
    """

    def quote(cell: Column) -> Column:
        quoted_cell = concat(lit('"'), replace(cell, lit('"'), lit('""')), lit('"'))
        return when(cell.rlike(r'[",\r\n]|\A\uFEFF'), quoted_cell).otherwise(cell)

    return regexp_replace(array_join(transform(cells, quote), ",", ""), r"\A\z", '""')
