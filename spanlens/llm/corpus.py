"""Input and output helpers shared by the document operators."""

import uuid
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct
from pyspark.sql.types import StructType

from spanlens.functions.sql import quoted
from spanlens.llm.batches import Columns, map_batches
from spanlens.workspace import stage

# Composite key that distinguishes documents even when doc_id is null or duplicated.
KEY_COLUMNS = ("doc_id", "text_hash")

# Sentinel that replaces a null id in comparisons.
MAX_DOC_ID = (1 << 63) - 1

# For rows with a few numeric columns, this gives files of tens of megabytes.
_NARROW_ROWS_PER_FILE = 2_000_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def select_text_rows(
    documents: DataFrame, carry: Sequence[str] = (), **extra_exprs: str
) -> DataFrame:
    """Select the ``KEY_COLUMNS``, the ``text`` as UTF-8 bytes, and any SQL expressions in ``extra_exprs``.

    The pass-through columns in ``carry`` are nested in the ``carried`` struct to avoid name collisions.
    """
    exprs = {
        "doc_id": "bigint(doc_id)",
        "text_hash": "xxhash64(string(text))",
        "text": "binary(string(text))",
    } | extra_exprs
    carried = [struct(*map(quoted, carry)).alias("carried")] if carry else []
    return documents.select(
        *[expr(expression).alias(name) for name, expression in exprs.items()], *carried
    )


def annotate(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Columns],
    schema: str,
    input_columns: Sequence[str] = ("text",),
    wrapped: bool = False,
) -> DataFrame:
    """Return each row's pass-through columns and the columns that ``compute`` derives from ``input_columns``.

    ``df`` comes from ``select_text_rows``. The ``carried`` struct is unnested unless ``wrapped`` is true.
    """
    if "carried" not in df.columns:
        return map_batches(df.select(*input_columns), compute, schema)
    result_schema = StructType.fromDDL(schema)
    annotated = map_batches(
        df.select("carried", *input_columns),
        lambda batch: {"carried": batch["carried"], **compute(batch)},
        StructType([df.schema["carried"], *result_schema]),
    )
    return (
        annotated if wrapped else unnest_carried_columns(annotated, result_schema.names)
    )


def unnest_carried_columns(df: DataFrame, result_columns: Sequence[str]) -> DataFrame:
    """Select the ``carried`` fields followed by ``result_columns``, dropping fields that collide with a result name."""
    names = df.schema["carried"].dataType.names if "carried" in df.columns else []
    return df.select(
        *[
            col("carried")[name].alias(name)
            for name in names
            if name.lower() not in result_columns
        ],
        *result_columns,
    )


def settle(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, and have Spark delete the upstream shuffle files it no longer needs.

    Tasks that reduce a large input to a few numbers would write many small files. If ``max_rows``, an approximate upper
    bound on the row count, is given, the data is first repartitioned to produce reasonably sized files.
    """
    if max_rows is not None:
        df = df.repartition(max_rows // _NARROW_ROWS_PER_FILE + 1)
    # The setting is session-scoped, so write from a cloned session to avoid affecting other threads.
    spark = df.sparkSession
    view_name = f"settling_{uuid.uuid4().hex}"
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    cloned_session.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    df.createGlobalTempView(view_name)
    try:
        staging_dir = stage(
            cloned_session.table(
                f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
            )
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
    return spark.read.schema(df.schema).parquet(staging_dir)
