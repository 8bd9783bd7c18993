"""Distribute the library to Python workers on executors where it is not installed."""

import io
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from spanlens.filesystem import HadoopFolder
from spanlens.workspace import new_staging_path

_PACKAGE_DIR = Path(__file__).parent

_shipped_app_ids: set[str] = set()


def distribute_library(spark: SparkSession) -> None:
    """Zip the library's modules and distribute them via the shared staging directory, once per application.

    Skipped if the library was itself imported from an archive: it came from ``--py-files``, so executors already have it.
    """
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module_path in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module_path.relative_to(_PACKAGE_DIR.parent).as_posix(),
                module_path.read_bytes(),
            )
    # Use a unique name: concurrent threads can both reach this point, and Spark rejects duplicate file names.
    staging_dir = new_staging_path(spark, "library")
    zip_name = f"{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip"
    HadoopFolder(spark, staging_dir).publish(zip_name, zip_buffer.getvalue())
    sc.addPyFile(f"{staging_dir}/{zip_name}")
    _shipped_app_ids.add(sc.applicationId)
