"""A directory of partitioned Parquet tables with atomic multi-table commits.

Spark's partition overwrite is not atomic: it deletes partitions one by one, and one table at a time. Here, new
partitions are written alongside the old ones, and a small manifest then switches to all of them atomically. A job that
fails midway leaves the previous state untouched. Reading a table is a plain scan of its active directories.

A store supports one writer at a time. The writer only deletes superseded directories that it wrote itself.
"""

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from spanlens.cluster import run_in_parallel, estimate_num_partitions
from spanlens.filesystem import HadoopFolder
from spanlens.operators.joins import lookup_join
from spanlens.operators.ordered import partition_by_range
from spanlens.sinks.layout import (
    SINGLE_PARTITION_EXPR,
    PartitionLayout,
    get_partition_names,
)
from spanlens.workspace import materialise

log = logging.getLogger(__name__)

# Partitions are sorted by these columns, where present, so that Parquet statistics enable data skipping.
_SORT_COLUMNS = ("capture_id", "start_tsc", "window_tsc", "tsc")

# ``upsert`` broadcasts its keys only after checking that their count is within this limit.
MAX_BROADCAST_KEYS = 1_000_000


@dataclass(frozen=True)
class Append:
    """Append rows to a table. ``partition_by`` is the SQL partition expression to use if the table is new.

    ``n_rows`` is an optional row count estimate, used to sort large writes with more tasks rather than larger ones.
    """

    rows: DataFrame
    partition_by: str = SINGLE_PARTITION_EXPR
    n_rows: int = 0


@dataclass(frozen=True)
class Replace:
    """Truncate the given ``partitions`` of a table (all by default), then add rows as ``Append`` does."""

    rows: DataFrame
    partition_by: str = SINGLE_PARTITION_EXPR
    partitions: Collection[str] | None = None
    n_rows: int = 0


@dataclass(frozen=True)
class Export:
    """Replace a set of files, such as CSV reports. ``write`` is called with the output path for the new files."""

    write: Callable[[str], None]


Change = Append | Replace | Export


class Store:
    """A snapshot of a directory's tables, as of the latest commit at open time or this instance's last commit."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._commits = HadoopFolder(spark, f"{self.folder}/_commits")
        empty_manifest = {
            "number": 0,
            "batch_id": None,
            "layout": asdict(PartitionLayout.of(spark)),
            "tables": {},
        }
        latest_version = self._last_commit()
        self._manifest = (
            json.loads(self._commits.read_text(_manifest_name(latest_version)))
            if latest_version
            else empty_manifest
        )
        if "layout" not in self._manifest:
            raise ValueError(
                f"{self.folder} is a store without partitions; load its files into a new one"
            )
        self.layout = PartitionLayout(**self._manifest["layout"])
        # Maps each output directory written by this instance to its partition directories.
        self._written: dict[str, set[str]] = {}

    def __contains__(self, table: str) -> bool:
        return table in self._manifest["tables"]

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._manifest["number"]

    @property
    def batch_id(self) -> int | None:
        """The id of the last micro-batch committed by a streaming query."""
        return self._manifest["batch_id"]

    def fit_layout(self, df: DataFrame) -> None:
        """Tune the partition layout for the data about to be loaded. The layout is immutable after the first commit."""
        if self.version == 0:
            self.layout = PartitionLayout.of(self.spark).fitted(df)
            self._manifest = self._manifest | {"layout": asdict(self.layout)}

    def location(self, name: str) -> str:
        """Return the directory that contains the current files of an ``Export``."""
        return f"{self.folder}/{self._manifest['tables'][name]['files']}"

    def read(
        self,
        table: str,
        like: DataFrame | None = None,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Read a table or selected ``partitions``. If it does not exist yet, return no rows with the schema of ``like``."""
        if table not in self and like is not None:
            return like.limit(0)
        entry = self._manifest["tables"][table]
        schema = StructType.fromJson(entry["schema"])
        paths = sorted(_get_partition_folders(entry, partitions))
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(
            *[f"{self.folder}/{path}" for path in paths]
        )

    def holding(self, table: str, keys_df: DataFrame) -> DataFrame:
        """Read only the partitions that may contain the keys in ``keys_df``, which must have the partitioning columns."""
        return self.read(
            table,
            partitions=get_partition_names(
                keys_df, self._manifest["tables"][table]["partition_by"]
            ),
        )

    def unrecorded(
        self,
        df: DataFrame,
        table: str,
        key: str,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Return the rows of ``df`` whose ``key`` is not yet in the table.

        The anti join runs on the keys alone. There are usually few new keys, so wide rows need not be shuffled.
        """
        if table not in self:
            return df
        new_keys_df = df.select(key).join(
            self.read(table, partitions=partitions), key, "left_anti"
        )
        return df.join(materialise(new_keys_df), key, "left_semi")

    def upsert(
        self,
        table: str,
        updates_df: DataFrame,
        keys_df: DataFrame,
        partition_by: str | None = None,
        n_rows: int | None = None,
    ) -> Change:
        """Build a change that replaces all rows matching ``keys_df`` with ``updates_df``.

        Only partitions with matching rows are rewritten. A new table is partitioned by capture by default.
        If ``n_rows`` (the size of ``updates_df``) is given, the keys and rewritten rows are also counted to size the job.
        """
        if table not in self:
            return Append(
                updates_df, partition_by or self.layout.by_capture, n_rows or 0
            )
        partition_by = self._manifest["tables"][table]["partition_by"]
        lookup_df = (
            broadcast(keys_df)
            if n_rows is not None and keys_df.count() <= MAX_BROADCAST_KEYS
            else keys_df
        )
        affected_partitions = get_partition_names(
            lookup_join(
                self.holding(table, keys_df), lookup_df, keys_df.columns, "left_semi"
            ),
            partition_by,
        )
        existing_df = self.read(table, partitions=affected_partitions)
        unchanged_df = lookup_join(existing_df, lookup_df, keys_df.columns, "left_anti")
        return Replace(
            unchanged_df.unionByName(updates_df),
            partition_by,
            affected_partitions,
            0 if n_rows is None else n_rows + existing_df.count(),
        )

    def commit(
        self, changes: Mapping[str, Change], batch_id: int | None = None
    ) -> None:
        """Write the changes to multiple tables in parallel, then publish them atomically."""
        entries = run_in_parallel(
            self.spark,
            [partial(self._write, table, change) for table, change in changes.items()],
        )
        manifest = self._manifest | {
            "number": self.version + 1,
            "batch_id": self.batch_id if batch_id is None else batch_id,
            "tables": self._manifest["tables"] | dict(zip(changes, entries)),
        }
        self._commits.publish(
            _manifest_name(manifest["number"]), json.dumps(manifest).encode()
        )
        self._manifest = manifest
        log.info(
            "%s is at version %d, which changed %s",
            self.folder,
            self.version,
            ", ".join(changes),
        )

    def compact(self) -> None:
        """Rewrite each partition that has data from multiple commits, to reduce its file count."""
        changes = {}
        for table, entry in self._manifest["tables"].items():
            if fragmented_partitions := [
                name
                for name, folders in entry.get("partitions", {}).items()
                if len(folders) > 1
            ]:
                changes[table] = Replace(
                    self.read(table, partitions=fragmented_partitions),
                    partitions=fragmented_partitions,
                )
        if changes:
            self.commit(changes)

    def superseded(self) -> list[str]:
        """List the unreferenced Parquet table directories. They are safe to delete once no reader or writer is active."""

        def list_children(folder: str) -> list[str]:
            return [
                f"{folder}/{name}"
                for name in sorted(
                    HadoopFolder(self.spark, f"{self.folder}/{folder}").names()
                )
            ]

        active_folders, candidates = self._in_force(), []
        active_parents = {folder.rpartition("/")[0] for folder in active_folders}
        for table, entry in self._manifest["tables"].items():
            for output_dir in list_children(table) if "schema" in entry else []:
                candidates += (
                    filter(_is_partition_folder, list_children(output_dir))
                    if output_dir in active_parents
                    else [output_dir]
                )
        return [
            f"{self.folder}/{folder}"
            for folder in candidates
            if folder not in active_folders
        ]

    def remove_own_superseded(self) -> None:
        """Delete the superseded directories written by this instance, without waiting for readers."""
        active_folders = Store(self.spark, self.folder)._in_force()
        for output_dir, folders in self._written.items():
            for folder in (
                folders - active_folders if folders & active_folders else [output_dir]
            ):
                HadoopFolder(self.spark, f"{self.folder}/{folder}").remove()
        self._written = {
            output_dir: folders & active_folders
            for output_dir, folders in self._written.items()
            if folders & active_folders
        }

    def new_part(self, name: str) -> str:
        """Return a store-relative output directory for the next commit, unique to this write attempt."""
        return f"{name}/{self.version + 1:06d}-{uuid.uuid4().hex[:8]}"

    def _in_force(self) -> set[str]:
        return set().union(
            *map(_get_partition_folders, self._manifest["tables"].values())
        )

    def _last_commit(self) -> int:
        """Find the latest version by exponential search, which relies on commits being numbered without gaps."""
        upper_bound = 1
        while self._commits.has(_manifest_name(upper_bound)):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            key=lambda version: not self._commits.has(_manifest_name(version)),
        )

    def _write(self, table: str, change: Change) -> dict:
        """Write one change and return the table's entry for the next manifest."""
        output_dir = self.new_part(table)
        if isinstance(change, Export):
            change.write(f"{self.folder}/{output_dir}")
            return {"files": output_dir}

        replaced_partitions = () if isinstance(change, Append) else change.partitions
        if table in self and replaced_partitions is not None:
            entry = self._manifest["tables"][table]
        else:
            entry = {
                "schema": change.rows.schema.jsonValue(),
                "partition_by": change.partition_by,
                "partitions": {},
            }
        retained_partitions = {
            name: folders
            for name, folders in entry["partitions"].items()
            if name not in replaced_partitions
        }
        written_partitions = self._save(
            change.rows, entry["partition_by"], output_dir, change.n_rows
        )
        self._written[output_dir] = set(written_partitions.values())
        return entry | {
            "partitions": retained_partitions
            | {
                name: [*retained_partitions.get(name, []), folder]
                for name, folder in written_partitions.items()
            }
        }

    def _save(
        self, df: DataFrame, partition_by: str, output_dir: str, n_rows: int
    ) -> dict[str, str]:
        """Write ``df`` and return the directory of each partition. Large partitions are split across tasks.

        The rebalance hint sizes by compressed bytes and cannot split a single map task's output, so large writes with
        a known row count use range partitioning instead.
        """
        path = f"{self.folder}/{output_dir}"
        if partition_by == SINGLE_PARTITION_EXPR:
            df.write.parquet(path)
            return {SINGLE_PARTITION_EXPR.strip("'"): output_dir}
        with_partition_df = df.selectExpr("*", f"{partition_by} AS partition")
        sort_cols = [
            "partition",
            *(column for column in _SORT_COLUMNS if column in df.columns),
        ]
        n_tasks = estimate_num_partitions(self.spark, n_rows)
        repartitioned_df = (
            partition_by_range(with_partition_df, sort_cols, n_tasks)
            if n_tasks > 1
            else with_partition_df.hint("rebalance", "partition")
        )
        repartitioned_df.sortWithinPartitions(*sort_cols).write.parquet(
            path, partitionBy="partition"
        )
        written_folder = HadoopFolder(self.spark, path)
        if not (
            partition_dirs := list(filter(_is_partition_folder, written_folder.names()))
        ):
            written_folder.remove()
        return {
            name.rpartition("=")[2]: f"{output_dir}/{name}" for name in partition_dirs
        }


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"


def _is_partition_folder(folder: str) -> bool:
    return folder.rpartition("/")[2].startswith("partition=")


def _get_partition_folders(
    entry: dict, partitions: Collection[str] | None = None
) -> set[str]:
    folders_by_partition = entry.get("partitions", {})
    return {
        folder
        for name in (folders_by_partition if partitions is None else partitions)
        for folder in folders_by_partition.get(name, [])
    }
