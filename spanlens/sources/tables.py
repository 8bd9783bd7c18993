"""Read the Parquet tables in a data folder with their declared schemas."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from spanlens import schemas
from spanlens.filesystem import HadoopFolder
from spanlens.sinks.store import Store


@dataclass(frozen=True)
class Tables:
    """Reader for a folder of ``<name>.parquet`` tables (one or many files each), or for an ingestion ``Store``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str | None:
        """Return the table's own file or folder path, or None if its data is spread across the commits of a store."""
        return (
            None
            if name in self._store
            else f"{str(self.folder).rstrip('/')}/{name}.parquet"
        )

    @cached_property
    def _store(self) -> Store:
        return Store(self.spark, self.folder)

    def read(self, name: str) -> DataFrame:
        if name in self._store:
            return self._store.read(name)
        return self.spark.read.schema(schemas.SCHEMAS_BY_NAME[name]).parquet(
            self.path(name)
        )

    @property
    def zones(self) -> DataFrame:
        return self.read("zones")

    @property
    def texts(self) -> DataFrame:
        return self.read("expanded_texts")

    @property
    def ticks(self) -> DataFrame:
        return self.read("clock_ticks")

    @property
    def sessions(self) -> DataFrame:
        return self.read("session_info")

    @property
    def wakeups(self) -> DataFrame | None:
        """The scheduler's wakeup log, or None if missing. Capture files do not include it, so many folders lack it."""
        path = self.path("thread_wakeups")
        return (
            self.read("thread_wakeups")
            if path is None or HadoopFolder(self.spark, path).exists()
            else None
        )

    @property
    def captures(self) -> DataFrame:
        return self.read("captures")

    @property
    def capture_files(self) -> DataFrame:
        return self.read("capture_files")

    @property
    def requests(self) -> DataFrame:
        return self.read("dump_requests")

    @property
    def csv_files(self) -> DataFrame:
        return self.read("csv_files")

    @property
    def sheet_rows(self) -> DataFrame:
        return self.read("sheet_rows")
