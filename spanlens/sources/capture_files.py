"""Read SQLite capture files as DataFrames.

The readers take ``files_df``: a DataFrame with the ``capture_files`` schema, or one created by ``from_folder`` or
``from_paths``. Executors open the files without modifying them. Bad files are reported and do not fail the job.

A table is *valid* if it exists, can be read in full and has the expected columns, with every value in them either null
or of the expected type. Extra and reordered columns are allowed. An invalid table yields no rows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    lower,
    regexp_substr,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from spanlens import schemas
from spanlens.cluster import get_shuffle_partitions, repartition_if_large
from spanlens.filesystem import HadoopFolder
from spanlens.functions.sql import columns, sums
from spanlens.operators.joins import lookup_join
from spanlens.shipping import distribute_library
from spanlens.sources import folders, sqlite_reader
from spanlens.workspace import stage

# Maps the four source tables in a capture file to their target tables.
CAPTURE_TABLES = {
    "tmzones": "zones",
    "tmexpandedtext": "expanded_texts",
    "tmticks": "clock_ticks",
    "tmsessioninfo": "session_info",
}
ZONES, TEXTS, TICKS, SESSIONS = CAPTURE_TABLES

CAPTURE_TABLE_SCHEMAS = {
    source_table: StructType(schemas.SCHEMAS_BY_NAME[target_table].fields[1:])
    for source_table, target_table in CAPTURE_TABLES.items()
}

SLICE_BYTES = 128 << 20

# Approximate size of one table row in a capture file.
BYTES_PER_ROW = 64

# Matches the full path, so each file is treated as a separate capture.
FULL_PATH_PATTERN = "(?s).+"

# SQLite's limit on the number of columns per table.
MAX_COLUMNS = 2_000

# Maps a column's observed storage classes to its inferred Spark type. Any other combination is read as a string.
_DISCOVERED_TYPES = {
    ("integer",): LongType(),
    ("real",): DoubleType(),
    ("integer", "real"): DoubleType(),
    ("blob",): BinaryType(),
}

_CELL_COUNT_COLUMNS = [
    f"n_{storage_class}" for storage_class in sqlite_reader.STORAGE_CLASSES.values()
]
_ORIGIN_SCHEMA = schemas.table(
    file_id=LongType(), capture_id=LongType(), slice_no=IntegerType()
)

# Schemas of the parts that the reader emits in addition to the loaded tables.
_FIXED_PART_SCHEMAS = {
    "files": schemas.table(
        file_path=StringType(),
        uploaded_at=TimestampNTZType(),
        status=StringType(),
        fault=StringType(),
        tables=ArrayType(StringType()),
    ),
    "reads": schemas.table(
        purpose=StringType(),
        table_name=StringType(),
        n_rows=LongType(),
        fault=StringType(),
    ),
    "dumps": schemas.table(
        table_name=StringType(), row_no=LongType(), cells=ArrayType(StringType())
    ),
    "columns": schemas.table(
        table_name=StringType(),
        column_no=IntegerType(),
        column_name=StringType(),
        declared_type=StringType(),
        **dict.fromkeys(_CELL_COUNT_COLUMNS, LongType()),
    ),
}

Source = DataFrame | str | Sequence[str]
TableNames = Sequence[str] | Column


def from_folder(
    spark: SparkSession,
    folder: str,
    pattern: str = "*",
    slice_bytes: int = SLICE_BYTES,
    capture: str = FULL_PATH_PATTERN,
) -> DataFrame:
    """Return the files under a directory as a DataFrame. A file gets a new ``file_id`` whenever it changes.

    Files belong to the same capture if the ``capture`` regex matches the same text in their relative paths. For
    example, ``.*/`` groups files by directory. A file whose path does not match is treated as a separate capture.

    On a mounted file system, files are read in place with one task per ``slice_bytes``. On other file systems SQLite
    cannot seek, so each file is fetched in full, and files over 2 GB are reported as unreadable.
    """
    is_mounted = HadoopFolder(spark, folder).is_mounted()
    files_df = folders.read_files(
        spark, folder, pattern, -1 if is_mounted else folders.MOST_VALUE_BYTES
    )
    capture_id = xxhash64(
        coalesce(regexp_substr("file_path", lit(capture)), "file_path")
    ).alias("capture_id")
    return files_df.select(
        *columns(file_id="xxhash64(file_path, modified_at, size)"),
        capture_id,
        "*",
        *columns(
            uploaded_at="modified_at",
            n_slices=f"int(1 + (size - 1) div {slice_bytes:d})" if is_mounted else "1",
        ),
    )


def from_paths(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return a DataFrame of the files at ``paths``, which must be mounted on every executor. Missing files are allowed."""
    paths_df = spark.createDataFrame(
        [(str(path),) for path in dict.fromkeys(paths)], "file_path string"
    )
    return paths_df.select(
        "file_path",
        *columns(
            file_id="xxhash64(file_path)",
            capture_id="xxhash64(file_path)",
            uploaded_at="CAST(NULL AS TIMESTAMP_NTZ)",
            content="CAST(NULL AS BINARY)",
            location="file_path",
            n_slices="1",
        ),
    )


def resolve_files(spark: SparkSession, source: Source) -> DataFrame:
    """Return a DataFrame of files from an existing DataFrame, a directory or a list of paths."""
    if isinstance(source, DataFrame):
        return source
    return (
        from_paths(spark, source)
        if isinstance(source, (list, tuple))
        else from_folder(spark, source)
    )


@dataclass(frozen=True)
class ParsedFiles:
    """The results of a single pass over the files, staged in the shared directory so that no file is parsed twice."""

    spark: SparkSession
    folder: str
    layouts: Mapping[str, StructType]

    @cached_property
    def files(self) -> DataFrame:
        """All files with their ``status`` and, if the status is ok, the names of their ``tables``."""
        return self._part("files").drop("slice_no")

    @cached_property
    def reads(self) -> DataFrame:
        """One row per table read, with its ``purpose`` (load, dump or inventory), ``n_rows`` and any error in ``fault``.

        A file that cannot be opened has a single failed read with the purpose ``open``.
        """
        return self._part("reads").drop("capture_id", "slice_no")

    @cached_property
    def faults(self) -> DataFrame:
        """The reads that failed."""
        return self.reads.where("fault IS NOT NULL").drop("n_rows")

    def accepted(self) -> DataFrame:
        """Return the files for which every read succeeded."""
        return self.files.join(self.faults, "file_id", "left_anti")

    def rejected(self) -> DataFrame:
        """Return the files with at least one failed read, along with the ``reason``."""
        reason_agg = columns(reason="array_join(sort_array(collect_set(fault)), '; ')")
        reasons_df = self.faults.groupBy("file_id").agg(*reason_agg)
        return self.files.join(reasons_df, "file_id").select(
            "file_id", "capture_id", "file_path", "reason"
        )

    def rows(self, table: str, selected_files_df: DataFrame | None = None) -> DataFrame:
        """Return the rows of a loaded table, with ``file_id`` and ``capture_id`` as the leading columns.

        Rows come from the accepted files, or from ``selected_files_df``, in which the caller knows the table is valid.
        """
        part_name = sqlite_reader.get_part_name(table, self.layouts)
        table_df = (
            self._part(part_name)
            .drop("slice_no")
            .toDF("file_id", "capture_id", *self.layouts[table].names)
        )
        if selected_files_df is None:
            return lookup_join(
                table_df, self.faults.select("file_id"), ["file_id"], "left_anti"
            )
        return lookup_join(
            table_df, selected_files_df.select("file_id"), ["file_id"], "left_semi"
        )

    def dumps(self) -> DataFrame:
        """Return the string ``cells`` of the fully read dumped tables. Sort by ``slice_no``, ``row_no`` for row order."""
        return self._whole_tables("dumps", "dump")

    def columns(self) -> DataFrame:
        """Return per-column value counts by storage class for the tables that were read in full."""
        return self._whole_tables("columns", "inventory")

    def _whole_tables(self, part_name: str, purpose: str) -> DataFrame:
        failed_reads_df = self.faults.where(col("purpose") == purpose)
        return self._part(part_name).join(
            failed_reads_df, ["file_id", "table_name"], "left_anti"
        )

    def _part(self, name: str) -> DataFrame:
        path = f"{self.folder}/part={name}"
        existing_paths = [path] if HadoopFolder(self.spark, path).exists() else []
        return self.spark.read.schema(
            StructType([*_ORIGIN_SCHEMA, *_build_part_schemas(self.layouts)[name]])
        ).parquet(*existing_paths)


def parse_files(
    files_df: DataFrame,
    load: TableNames = (),
    dump: TableNames = (),
    inventory: TableNames | None = (),
    layouts: Mapping[str, StructType] = CAPTURE_TABLE_SCHEMAS,
    strict: bool = True,
) -> ParsedFiles:
    """Parse each file in one pass: read its catalog, ``load`` tables as typed rows, and ``dump`` or ``inventory`` others.

    Table names are given either as one list for all files or as an array column of ``files_df``. ``inventory=None``
    covers every table. If ``strict`` is false, a loaded table need not match its schema in ``layouts`` exactly.
    """
    if "location" not in files_df.columns and any(
        isinstance(tables, Column) or tables for tables in (load, dump)
    ):
        # Each task sorts all of its rows by part, and highly compressed files can put millions of rows in one scan task.
        total_bytes = files_df.selectExpr("sum(octet_length(content))").first()[0] or 0
        files_df = repartition_if_large(
            files_df, ["file_id"], total_bytes // BYTES_PER_ROW
        )
    staging_dir = stage(
        _run_reader(files_df, load, dump, inventory, layouts, strict),
        partition_by="part",
    )
    return ParsedFiles(files_df.sparkSession, staging_dir, layouts)


def validate(files_df: DataFrame) -> DataFrame:
    """Return each file's ``status``: missing, unreadable or ok. Checks only the catalog; a zero-byte file has an empty one."""
    status_df = _run_reader(files_df, (), (), (), layouts={}, strict=True).where(
        "part = 'files'"
    )
    return status_df.selectExpr("file_id", "file_path", "status", "fault AS error")


def scan_table(
    files_df: DataFrame, table: str, schema: StructType | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read one table or view from all files. Return the typed rows and the skipped files with their reasons.

    ``schema`` lists the columns to read, as int, bigint, double, string or binary, and only valid tables are included.
    The four capture tables have built-in schemas. For any other table, an omitted schema is inferred: the result has
    every column found in any file, each with a type that fits all of its values.
    """
    schema = schema or CAPTURE_TABLE_SCHEMAS.get(table.lower())
    layouts = {table: schema or infer_table_schema(files_df, table)}
    parsed = parse_files(
        files_df, load=[table], layouts=layouts, strict=schema is not None
    )
    return parsed.rows(table), parsed.rejected()


def infer_table_schema(files_df: DataFrame, table: str) -> StructType:
    """Infer the merged schema of a table or view across all files from the storage classes of its values."""
    storage_class_aggs = {
        storage_class: f"max(n_{storage_class} > 0)"
        for storage_class in ("integer", "real", "text", "blob")
    }
    column_stats = (
        parse_files(files_df, inventory=[table])
        .columns()
        .groupBy(lower("column_name"))
        .agg(
            *columns(
                column_no="min(column_no)",
                name="min(column_name)",
                **storage_class_aggs,
            )
        )
        .orderBy("column_no", "name")
        .take(MAX_COLUMNS + 1)
    )
    if not 0 < len(column_stats) <= MAX_COLUMNS:
        raise ValueError(
            f"table {table!r} is in no file, or has over {MAX_COLUMNS} different columns across them"
        )
    storage_classes_by_column = {
        row.name: tuple(
            storage_class for storage_class in storage_class_aggs if row[storage_class]
        )
        for row in column_stats
    }
    return schemas.table(
        **{
            name: _DISCOVERED_TYPES.get(storage_classes, StringType())
            for name, storage_classes in storage_classes_by_column.items()
        }
    )


def schema_inventory(files_df: DataFrame) -> DataFrame:
    """Return each distinct table, column and declared type, with its file count and value counts by storage class."""
    grouped_by_column = (
        parse_files(files_df, inventory=None)
        .columns()
        .groupBy("table_name", "column_name", "declared_type")
    )
    return grouped_by_column.agg(
        *columns(n_files="count_if(slice_no = 0)"), *sums(*_CELL_COUNT_COLUMNS)
    )


def _build_part_schemas(layouts: Mapping[str, StructType]) -> dict[str, StructType]:
    """Return the schema of each part of the reader's output."""
    part_schemas = dict(_FIXED_PART_SCHEMAS)
    for table, schema in layouts.items():
        part_name = sqlite_reader.get_part_name(table, layouts)
        output_cols = sqlite_reader.get_output_columns(part_name, len(schema))
        part_schemas[part_name] = schemas.table(
            **{
                output_col: field.dataType
                for output_col, field in zip(output_cols, schema)
            }
        )
    return part_schemas


def _run_reader(
    files_df: DataFrame,
    load: TableNames,
    dump: TableNames,
    inventory: TableNames | None,
    layouts: Mapping[str, StructType],
    strict: bool,
) -> DataFrame:
    """Run the SQLite reader. The output has the columns of all parts, and ``part`` indicates which ones a row populates."""

    def to_array_column(tables: TableNames | None) -> Column:
        return lit(list(tables) if isinstance(tables, Sequence) else tables).cast(
            "array<string>"
        )

    distribute_library(files_df.sparkSession)
    option_cols = {
        "load": to_array_column(load),
        "dump": to_array_column(dump),
        "inventory": to_array_column(inventory),
        "strict": lit(strict),
    }
    slices_df = _split_into_slices(files_df.withColumns(option_cols))
    field_types = {
        field.name: field.dataType
        for schema in (_ORIGIN_SCHEMA, *_build_part_schemas(layouts).values())
        for field in schema
    }
    output_schema = schemas.table(part=StringType(), **field_types)
    reader = partial(
        sqlite_reader.read_batches,
        layouts={table: to_arrow_schema(schema) for table, schema in layouts.items()},
        output=to_arrow_schema(output_schema),
    )
    return slices_df.mapInArrow(reader, output_schema)


def _split_into_slices(files_df: DataFrame) -> DataFrame:
    """Return one row per file slice. Only path-only rows are shuffled; rows with file content stay in their partition."""
    if "location" not in files_df.columns:
        return files_df.select(
            "*", *columns(location="string(NULL)", n_slices="1", slice_no="0")
        )
    path_only_df = files_df.where("content IS NULL").withColumn(
        "slice_no", expr("explode(sequence(0, n_slices - 1))")
    )
    repartitioned_df = path_only_df.repartition(
        get_shuffle_partitions(files_df.sparkSession), "file_id", "slice_no"
    )
    return (
        files_df.where("content IS NOT NULL")
        .withColumn("slice_no", lit(0))
        .unionByName(repartitioned_df)
    )
