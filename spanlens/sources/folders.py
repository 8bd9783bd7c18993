"""Read the files under a folder into a DataFrame.

Spark's file sources skip empty files, as well as files and folders whose names start with a dot or an underscore.
Mounted folders are therefore listed directly by the executors, breadth-first. Other file systems are only accessible
through Spark, so hidden files are not listed there.
"""

import re
from collections.abc import Iterable, Iterator
from fnmatch import fnmatchcase
from functools import partial
from itertools import islice
from pathlib import Path
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from spanlens.cluster import get_shuffle_partitions
from spanlens.filesystem import HadoopFolder, list_input_files
from spanlens.functions.sql import columns
from spanlens.operators.joins import lookup_join, union_all
from spanlens.shipping import distribute_library
from spanlens.workspace import materialise

# Spark's size limit for a single value, minus headroom for the rest of the row.
MOST_VALUE_BYTES = 2**31 - 2**20

# Approximate chunk size for large text files in a mounted folder. Spark scans thousands of chunks at a time.
PIECE_BYTES = 16 << 10
_CHUNKS_PER_GROUP = 512

# Checksum files and the success marker that Hadoop writers create alongside their output.
_METADATA_FILE_PATTERN = re.compile(r"\..+\.crc|_SUCCESS")
_LINE_BREAK = re.compile(rb"[\r\n]")
_URI_PATH_EXPR = "parse_url(_metadata.file_path, 'PATH')"
_CHUNK_SCHEMA = "file_path string, place bigint, content binary"
_ENTRY_SCHEMA = "location string, micros bigint, size bigint, is_folder boolean"


def read_files(
    spark: SparkSession, folder: str, pattern: str, load_up_to: int = MOST_VALUE_BYTES
) -> DataFrame:
    """Return one row per file matching the glob ``pattern`` by name, at any depth. Folder symlinks are not followed.

    The columns are the relative ``file_path``; ``modified_at`` in UTC; ``size``; ``is_large``, true for files over
    ``load_up_to`` bytes; ``content``, null for large or unreadable files; and the absolute ``location``, null unless
    the folder is mounted.
    """
    root = HadoopFolder(spark, folder)
    if not root.exists():
        raise FileNotFoundError(folder)
    if root.is_mounted():
        files = _load_small_files(
            _list_files_recursively(spark, root.absolute_path(), pattern), load_up_to
        )
    else:
        files = _read_with_spark(spark, str(folder), pattern, load_up_to)
    metadata_cols = columns(
        file_path=_relative_path_expr(root),
        modified_at="TIMESTAMP_NTZ'1970-01-01' + INTERVAL 1 MICROSECOND * micros",
    )
    location = columns(location=f"if({root.is_mounted()}, location, NULL)")
    return files.select(*metadata_cols, "size", "is_large", "content", *location)


def read_chunks(folder: str, pattern: str, files: DataFrame) -> DataFrame:
    """Read ``files``, a subset of the ``read_files`` output, as chunks that end at a line break or at end of file.

    Each chunk has a ``file_path``, the sort key ``place``, and its bytes as ``content`` (null if unreadable). Files
    may be of any size, as each is split across many tasks.
    """
    spark = files.sparkSession
    if (root := HadoopFolder(spark, folder)).is_mounted():
        chunk_groups = files.selectExpr(
            "*",
            f"explode(sequence(0L, size, {PIECE_BYTES * _CHUNKS_PER_GROUP}L)) AS run",
        )
        offsets_expr = f"sequence(run, least(run + {PIECE_BYTES * (_CHUNKS_PER_GROUP - 1)}, size), {PIECE_BYTES}L)"
        repartitioned = chunk_groups.repartition(
            get_shuffle_partitions(spark), "location", "run"
        )
        ranges = repartitioned.selectExpr(
            "file_path", "location", f"explode({offsets_expr}) AS place"
        )
        return ranges.mapInArrow(partial(_read_ranges, size=PIECE_BYTES), _CHUNK_SCHEMA)

    reader = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter=pattern, lineSep="\n"
    )
    lines = reader.text(str(folder)).filter(
        col("_metadata.file_size") >= files.agg(F.min("size")).first()[0]
    )
    sort_key = "struct(_metadata.file_block_start, monotonically_increasing_id())"
    metadata_cols = columns(
        location=_decode_uri_path_expr(_URI_PATH_EXPR),
        size="_metadata.file_size",
        place=sort_key,
    )
    lines = materialise(
        lines.select(*metadata_cols, *columns(line="concat(binary(value), X'0A')"))
    )
    # The text reader strips the byte order mark (BOM) and any trailing line feed. Infer both from the file size.
    file_stats = lines.groupBy("location").agg(
        *columns(
            first="min(place)",
            last="max(place)",
            n_unseen="max(size) - sum(length(line))",
        )
    )
    bom_expr = "if(place = first AND n_unseen >= 2, X'EFBBBF', X'')"
    content_expr = f"concat({bom_expr}, substr(line, 1, length(line) - int(place = last AND n_unseen IN (-1, 2))))"
    chunk_cols = columns(
        file_path=_relative_path_expr(root), place="place", content=content_expr
    )
    return lookup_join(lines, file_stats, ["location"]).select(*chunk_cols)


def _relative_path_expr(root: HadoopFolder) -> str:
    relative_path = f"substr(location, {len(root.absolute_path().rstrip('/')) + 2})"
    return f"coalesce(nullif({relative_path}, ''), substring_index(location, '/', -1))"


def _decode_uri_path_expr(uri_path: str) -> str:
    return f"url_decode(replace({uri_path}, '+', '%2B'))"


def _read_ranges(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Read line-aligned byte ranges. Adjacent ranges share a boundary, so every byte is in exactly one chunk."""
    for batch in batches:
        for row_index, (location, offset) in enumerate(
            zip(batch["location"].to_pylist(), batch["place"].to_pylist())
        ):
            try:
                with open(location, "rb") as file:
                    start, end = offset and _find_next_line_start(
                        file, offset
                    ), _find_next_line_start(file, offset + size)
                    file.seek(start)
                    content = file.read(end - start)
            except (FileNotFoundError, PermissionError):
                content = None
            chunk = batch.select(["file_path", "place"]).slice(row_index, 1)
            yield chunk.append_column("content", pa.array([content], pa.binary()))


def _find_next_line_start(file: BinaryIO, offset: int) -> int:
    file.seek(offset)
    while block := file.read(1 << 16):
        if match := _LINE_BREAK.search(block):
            return offset + match.end()
        offset += len(block)
    return offset


def _list_files_recursively(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    distribute_library(spark)
    folders = spark.range(1, numPartitions=1).select(lit(root).alias("location"))
    files_by_depth = []
    while True:
        entries = materialise(
            folders.mapInArrow(partial(_list_folders, pattern=pattern), _ENTRY_SCHEMA)
        )
        files_by_depth.append(entries.filter("NOT is_folder").drop("is_folder"))
        if entries.filter("is_folder").isEmpty():
            return union_all(*files_by_depth)
        folders = (
            entries.filter("is_folder")
            .select("location")
            .repartition(get_shuffle_partitions(spark))
        )


def _list_folders(
    batches: Iterable[pa.RecordBatch], pattern: str
) -> Iterator[pa.RecordBatch]:
    def list_entries(root: Path) -> Iterator[dict]:
        for path in root.iterdir() if root.is_dir() else [root]:
            if path.is_dir():
                if not path.is_symlink():
                    yield {
                        "location": str(path),
                        "micros": 0,
                        "size": 0,
                        "is_folder": True,
                    }
            elif fnmatchcase(
                path.name, pattern
            ) and not _METADATA_FILE_PATTERN.fullmatch(path.name):
                file_stat = path.stat() if path.exists() else path.lstat()
                # Truncate to milliseconds to match the modification times that Hadoop reports.
                micros = file_stat.st_mtime_ns // 1_000_000 * 1_000
                yield {
                    "location": str(path),
                    "micros": micros,
                    "size": file_stat.st_size,
                    "is_folder": False,
                }

    entries = (
        entry
        for batch in batches
        for folder in batch["location"].to_pylist()
        for entry in list_entries(Path(folder))
    )
    while entry_batch := list(islice(entries, 10_000)):
        yield pa.RecordBatch.from_pylist(entry_batch)


def _load_small_files(files: DataFrame, load_up_to: int) -> DataFrame:
    with_null_content = files.select("*", *columns(content="binary(NULL)"))
    large = with_null_content.filter(f"size > {load_up_to:d}").withColumn(
        "is_large", lit(True)
    )
    if load_up_to < 0:
        return large
    small = files.filter(f"size <= {load_up_to:d}").repartition(
        get_shuffle_partitions(files.sparkSession), "location"
    )
    return (
        small.mapInArrow(_read_file_contents, with_null_content.schema)
        .withColumn("is_large", lit(False))
        .unionByName(large)
    )


def _read_file_contents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index, location in enumerate(batch["location"].to_pylist()):
            try:
                content = Path(location).read_bytes()
            except (FileNotFoundError, PermissionError):
                content = None
            yield batch.slice(row_index, 1).append_column(
                "content", pa.array([content], pa.binary())
            )


def _read_with_spark(
    spark: SparkSession, folder: str, pattern: str, load_up_to: int
) -> DataFrame:
    files = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter=pattern)
        .load(folder)
    )
    metadata_cols = columns(
        path=_URI_PATH_EXPR, micros="unix_micros(modificationTime)", size="length"
    )
    small = files.filter(f"length <= {load_up_to:d}").select(
        *metadata_cols, "content", *columns(is_large="false")
    )
    large = files.filter(f"length > {load_up_to:d}").select(
        *metadata_cols, *columns(is_large="true")
    )
    # The file source lists empty files but does not scan them.
    empty = (
        list_input_files(files)
        .selectExpr("parse_url(uri, 'PATH') AS path")
        .join(files.select(*metadata_cols), "path", "left_anti")
        .select(
            "path", *columns(micros="0L", size="0L", content="X''", is_large="false")
        )
    )
    return union_all(small, large, empty).withColumn(
        "location", expr(_decode_uri_path_expr("path"))
    )
