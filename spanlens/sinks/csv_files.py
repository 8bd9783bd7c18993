"""CSV output compatible with standard readers: quotes doubled, spaces and backslashes preserved, nulls as empty cells.

The report writers produce exactly one file per ``key`` value under ``<path>/<key>=<value>/``, regardless of size.
None of the writers overwrite an existing path.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from spanlens.cluster import run_in_parallel, read_many_files, get_shuffle_partitions
from spanlens.functions.csv_text import join_cells, split_cells
from spanlens.functions.sql import columns
from spanlens.operators.ordered import (
    Order,
    with_running_aggregates,
    sort_into_one_partition,
    running_sum,
)
from spanlens.operators.skew import DEFAULT_HOT_GROUP_ROWS, HOT_GROUP_ROWS, measure_skew
from spanlens.sources.csv_sheets import read_csv

# Reports with more lines than this use a distributed sort if they would otherwise become stragglers.
LARGE_REPORT_LINES = 10_000_000

# Use LF: with any other line separator, Spark also rewrites line breaks inside cells.
_LINE_END = "\n"
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": _LINE_END,
}


def write_csv(table: DataFrame, path: str) -> None:
    """Write a table as a directory of CSV files, each with a header. An empty table produces a header-only file."""
    # In a single-column table, an unquoted null would be a blank line, which readers skip.
    null_value = '""' if len(table.columns) == 1 else ""
    table.write.options(**_CSV_OPTIONS, header=True, nullValue=null_value).csv(
        str(path)
    )


def read_written_csv(
    spark: SparkSession, path: str, schema: StructType | str, header: bool = True
) -> DataFrame:
    """Read the output of ``write_csv`` or ``write_reports`` verbatim. Null strings are read as empty strings.

    If ``header`` is true, the first line of each file is skipped. Otherwise, header lines are returned as rows.
    """
    return read_csv(spark, path, schema, lineSep=_LINE_END, header=header)


def write_reports(
    rows: DataFrame,
    path: str,
    reports: DataFrame,
    key: str,
    column_headers: Mapping[str, str],
    order: Order = (),
    header: bool = True,
) -> None:
    """Write one CSV file for each row of ``reports``, even if no ``rows`` match its ``key``.

    ``column_headers`` maps each output column to its header label.
    """
    # Write the header as each report's first row so that empty reports still produce a file. With header=False
    # that row is blank, and Spark's writer skips blank lines.
    cell_cols = [f"_cell_{i}" for i in range(len(column_headers))]
    header_cols = [
        lit(label if header else None).cast("string")
        for label in column_headers.values()
    ]
    header_df = reports.select(key, lit(False), *header_cols).toDF(
        key, "_is_data", *cell_cols
    )
    data_df = rows.select(
        "*",
        *columns(
            _is_data="true",
            **{
                cell_col: f"string({c})"
                for cell_col, c in zip(cell_cols, column_headers)
            },
        ),
    )
    lines_df = data_df.unionByName(header_df, allowMissingColumns=True)
    _write_file_per_key(
        lines_df,
        path,
        key,
        ["_is_data", *order],
        cell_cols,
        lambda writer, output_path: writer.options(**_CSV_OPTIONS).csv(output_path),
    )


def write_variable_column_reports(
    rows: DataFrame, path: str, key: str, order: Order
) -> None:
    """Write one CSV file per ``key`` from the string array column ``cells``, so each file can have its own columns."""
    _write_file_per_key(
        rows.withColumn("_line", join_cells(col("cells"))),
        path,
        key,
        order,
        ["_line"],
        DataFrameWriter.text,
    )


def read_variable_column_reports(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Read the output of ``write_variable_column_reports`` as ``key``, zero-based ``row_no`` and ``cells`` per record.

    Files are read as text lines, so large files are split across tasks. A line starts a new record if it is preceded
    by an even number of quotes.
    """
    metadata_cols = "_metadata.file_size", "_metadata.file_block_start"
    text_df = read_many_files(
        spark,
        lambda reader: reader.text(str(path), lineSep=_LINE_END).select(
            "*", *metadata_cols
        ),
    )
    # The key comes from partition discovery, so the column is missing if there are no reports.
    text_df = text_df.withColumn(
        key, expr(f"bigint({key if key in text_df.columns else 'NULL'})")
    )
    position_expr = "struct(file_block_start, monotonically_increasing_id())"
    quote_count_expr = """octet_length(value) - octet_length(replace(value, '"'))"""
    lines_df = text_df.select(
        key, "value", *columns(place=position_expr, n_quotes=quote_count_expr)
    )
    # A file cannot have more lines than bytes, so small files cannot be hot keys and are not scanned for skew.
    hot_key_threshold = int(spark.conf.get(HOT_GROUP_ROWS, str(DEFAULT_HOT_GROUP_ROWS)))
    skew = measure_skew(
        text_df.filter(f"file_size > {hot_key_threshold}"),
        [key],
        floor=hot_key_threshold,
    )
    quote_counts_df = with_running_aggregates(
        skew.computed_once(lines_df),
        [key],
        ["place"],
        skew,
        so_far=running_sum("n_quotes"),
    )
    numbered_df = with_running_aggregates(
        quote_counts_df,
        [key],
        ["place"],
        skew,
        record_no=running_sum("1 - (so_far - n_quotes) % 2"),
    )
    record_col = array_join(
        sort_array(collect_list(struct("place", "value")))["value"], _LINE_END
    )
    records_df = numbered_df.groupBy(key, "record_no").agg(record_col.alias("record"))
    return records_df.select(
        key, *columns(row_no="record_no - 1"), split_cells(col("record")).alias("cells")
    )


def _write_file_per_key(
    rows: DataFrame,
    path: str,
    key: str,
    order: Order,
    output_cols: list[str],
    write_fn: Callable[[DataFrameWriter, str], None],
) -> None:
    """Write one sorted file per key. Regular reports are sorted in the write task; large ones stream pre-sorted slices."""

    def write_large_report(key_value: object) -> None:
        sorted_df = sort_into_one_partition(
            rows.filter(col(key) == key_value), order, output_cols
        )
        write_fn(
            sorted_df.write.option("maxRecordsPerFile", 0), f"{path}/{key}={key_value}"
        )

    skew = measure_skew(rows, [key], floor=LARGE_REPORT_LINES)
    rows = skew.computed_once(rows)
    non_skewed_df = (
        skew.split(rows)[0]
        .repartition(get_shuffle_partitions(rows.sparkSession), key)
        .sortWithinPartitions(key, *order)
    )
    write_fn(
        non_skewed_df.select(key, *output_cols)
        .write.option("maxRecordsPerFile", 0)
        .partitionBy(key),
        str(path),
    )
    run_in_parallel(
        rows.sparkSession,
        [partial(write_large_report, key_value) for key_value in skew.first_key_values],
    )
