"""File operations that Spark has no API for, on any file system the cluster is configured with."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


class HadoopFolder:
    """A folder accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._hadoop_path(str(path))
        self._system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def has(self, name: str) -> bool:
        return self._system.exists(self._child(name))

    def is_mounted(self) -> bool:
        """Return whether the folder's files can be opened by local path, as on a local disk or a network mount."""
        return self._system.getUri().getScheme() == "file"

    def absolute_path(self) -> str:
        """Return the folder's absolute path, without scheme or host."""
        return self._system.makeQualified(self._path).toUri().getPath()

    def names(self) -> list[str]:
        """List the names of the folder's files and subfolders."""
        return [
            status.getPath().getName() for status in self._system.listStatus(self._path)
        ]

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> None:
        """Create a file atomically by renaming a temporary file. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())

    def remove(self) -> None:
        """Delete the folder recursively. Use this only for folders created by the current run."""
        self._system.delete(self._path, True)

    def _child(self, name: str) -> JavaObject:
        return self._hadoop_path(self._path, name)


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of every input file of ``df``, including empty files. The list stays in the JVM."""
    jvm = df.sparkSession._jvm
    jvm_session = df.sparkSession._jsparkSession
    uris = getattr(jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        df._jdf.inputFiles()
    )
    string_encoder = getattr(jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        jvm_session.createDataset(uris, string_encoder).toDF(), df.sparkSession
    ).toDF("uri")


def count_input_files(df: DataFrame) -> int:
    """Count the files that ``list_input_files`` returns."""
    return len(df._jdf.inputFiles())
