"""CSV sources: many sheets, each with its own header, or one large table split across many files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, posexplode
from pyspark.sql.types import StructType

from spanlens.cluster import get_shuffle_partitions
from spanlens.functions.csv_text import first_record, split_cells, split_records
from spanlens.functions.sql import columns
from spanlens.operators.joins import lookup_join
from spanlens.sources import folders
from spanlens.sources.csv_parts import align_to_record_boundaries
from spanlens.workspace import materialise

Source = DataFrame | str

# Sheets above this size have their records repartitioned before being split into cells. Files above it are read in
# chunks rather than loaded whole.
LARGE_SHEET_BYTES = 8 << 20


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    **options: object,
) -> DataFrame:
    """Read a table from CSV files of any size that share the same header. Empty string cells are read as "", not null.

    Without a ``schema`` every column is a string. Pass ``multiLine=False`` if no cell contains a line break, so that
    Spark can split individual files.
    """
    # charToEscapeQuoteEscaping defaults to NUL, which the parser would then drop from quoted cells.
    dialect = {
        "header": True,
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "multiLine": True,
    }
    return (
        spark.read.options(**dialect | options).csv(str(path), schema=schema).fillna("")
    )


def from_folder(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Read the UTF-8 files under a folder as sheets, with a hash of the relative path as ``csv_id``.

    The result includes the columns added by ``with_header``. Files may be of any size: a large file yields several
    rows, each with consecutive records as its ``content``. An unreadable file yields one row with null ``content``.
    """
    files = folders.read_files(spark, folder, pattern, LARGE_SHEET_BYTES)
    csv_id = columns(csv_id="xxhash64(file_path)")
    text_expr = "make_valid_utf8(string(content))"
    small_sheets = with_header(
        files.filter("NOT is_large").select(
            *csv_id, "file_path", *columns(content=text_expr)
        )
    )
    if (large_files := files.filter("is_large")).isEmpty():
        return small_sheets

    chunks = materialise(
        folders.read_chunks(folder, pattern, large_files).select(
            *csv_id, "place", *columns(text=text_expr)
        )
    )
    unreadable = (
        chunks.filter("text IS NULL")
        .selectExpr("csv_id", "true AS is_unreadable")
        .distinct()
    )
    parts = lookup_join(
        align_to_record_boundaries(chunks), unreadable, ["csv_id"], "left_anti"
    )
    file_info = large_files.select(*csv_id, "file_path").join(
        unreadable, "csv_id", "left"
    )
    # A file without records has no parts, but still needs an output row.
    content = expr("if(is_unreadable, NULL, coalesce(content, ''))")
    first_parts = file_info.join(
        parts.filter("first_row = 0"), "csv_id", "left"
    ).withColumn("content", content)
    first_parts = materialise(
        with_header(first_parts.select("csv_id", "file_path", "content"))
    )
    remaining_parts = lookup_join(
        parts.filter("first_row > 0"),
        first_parts.drop("content", "first_row"),
        ["csv_id"],
    )
    return small_sheets.unionByName(first_parts).unionByName(remaining_parts)


def resolve_sheets(spark: SparkSession, source: Source) -> DataFrame:
    """Return the sheets of ``source``, which is either a DataFrame with the ``csv_files`` schema or a folder path."""
    return source if isinstance(source, DataFrame) else from_folder(spark, source)


def with_header(sheets: DataFrame) -> DataFrame:
    """Add ``header``, the cells of each sheet's first record (or null), and ``first_row``, the number of the first
    record in the row's ``content``. Exactly one row per sheet has a ``first_row`` of 0.
    """
    if "header" in sheets.columns:
        return sheets
    with_first_record = sheets.withColumns(
        {"_first": first_record(col("content")), "first_row": expr("0L")}
    )
    return with_first_record.withColumn("header", split_cells(col("_first"))).drop(
        "_first"
    )


def records(sheets: DataFrame) -> DataFrame:
    """Return each data record with its 1-based ``row_no``, raw ``record``, parsed ``cells`` and sheet ``header``.

    Ragged records are left as is. An unreadable sheet fails the query unless it is filtered out first.
    """
    content = expr(
        "coalesce(content, raise_error(concat('cannot open the sheet ', file_path)))"
    )
    record_cols = (
        "csv_id",
        "header",
        "first_row",
        posexplode(split_records(content)).alias("place", "record"),
    )
    size_expr = "coalesce(octet_length(content), 0)"
    small, large = (
        with_header(sheets).filter(f"{size_expr} {op} {LARGE_SHEET_BYTES}")
        for op in ("<=", ">")
    )
    repartitioned = large.select(*record_cols).repartition(
        get_shuffle_partitions(sheets.sparkSession), "csv_id", "place"
    )
    numbered = (
        small.select(*record_cols)
        .unionByName(repartitioned)
        .withColumn("row_no", expr("first_row + place"))
    )
    data_records = numbered.filter("row_no > 0").withColumn(
        "cells", split_cells(col("record"))
    )
    return data_records.select("csv_id", "header", "row_no", "record", "cells")


def cells(sheets: DataFrame) -> DataFrame:
    """Return one row per data cell with its column ``heading``, which is null past the end of the header."""
    return parse_record_cells(records(sheets))


def parse_record_cells(rows: DataFrame) -> DataFrame:
    """Explode rows with the ``records`` schema into one row per cell, as returned by ``cells``."""
    exploded = rows.selectExpr(
        "csv_id", "row_no", "header", "posexplode(cells) AS (place, cell)"
    )
    return exploded.select(
        "csv_id",
        "row_no",
        *columns(col_no="place + 1", heading="get(header, place)"),
        "cell",
    )
