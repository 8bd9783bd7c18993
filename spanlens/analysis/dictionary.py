"""Decode text ids using each capture's string dictionary."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from spanlens.cluster import repartition_if_large
from spanlens.functions.cycles import DURATION
from spanlens.functions.names import template
from spanlens.functions.sql import columns
from spanlens.operators.joins import lookup_join
from spanlens.workspace import materialise

TEXT_ID_COLUMNS = ("fullname_id", "filename_id", "path_id")

# ``decode`` only broadcasts a dictionary whose estimated in-memory size is within this limit.
MOST_BROADCAST_BYTES = 256 << 20
BYTES_PER_ENTRY = 96


def with_decoded_text(
    rows: DataFrame,
    texts: DataFrame,
    id_column: str,
    name: str,
    how: str = "left",
    n_rows: int = 0,
) -> DataFrame:
    """Add column ``name`` by looking up ``id_column`` in the dictionary of the row's capture.

    Pass ``n_rows`` only if the ids are not skewed, e.g. after aggregating by id. Large inputs are then repartitioned
    for more parallelism.
    """
    entries = texts.withColumnsRenamed(
        {"capture_id": "_capture_id", "id": "_id", "content": name}
    )
    if n_rows:
        n_rows += texts.count()
        rows = repartition_if_large(rows, ["capture_id", id_column], n_rows)
        entries = repartition_if_large(entries, ["_capture_id", "_id"], n_rows)
    join_condition = expr(f"capture_id = _capture_id AND `{id_column}` = _id")
    return rows.join(entries, join_condition, how).drop("_capture_id", "_id")


def decode(
    rows: DataFrame, texts: DataFrame, id_columns: Sequence[str] = TEXT_ID_COLUMNS
) -> DataFrame:
    """Add ``<column>_text`` for each id column, null where the id is null or unknown. All rows are preserved.

    A dictionary too large to broadcast would require one shuffle of ``rows`` per column. In that case the few distinct
    id combinations are decoded first, so that ``rows`` is shuffled only once.
    """
    id_columns = list(dict.fromkeys(id_columns))

    def decode_columns(df: DataFrame, entries: DataFrame) -> DataFrame:
        for column in id_columns:
            df = with_decoded_text(df, entries, column, f"{column}_text")
        return df

    if len(id_columns) < 2:
        return decode_columns(rows, texts)
    estimated_bytes = f"coalesce(sum(octet_length(string(content))), 0) + count(*) * {BYTES_PER_ENTRY}"
    if texts.selectExpr(estimated_bytes).first()[0] <= MOST_BROADCAST_BYTES:
        return decode_columns(rows, broadcast(texts))
    join_keys = ["capture_id", *id_columns]
    return lookup_join(
        rows, decode_columns(rows.select(*join_keys).distinct(), texts), join_keys
    )


def select_decoded(
    rows: DataFrame,
    texts: DataFrame,
    plain_columns: Sequence[str] = (),
    text_columns: Sequence[str] = (),
    where: Column | None = None,
) -> DataFrame:
    """Select ``capture_id``, the plain columns and the decoded text columns from the rows matching ``where``.

    The filter can reference any column of ``rows`` as well as the decoded columns.
    """
    unknown_columns = [
        column
        for column in (*plain_columns, *text_columns)
        if column not in rows.columns
    ]
    if unknown_columns:
        raise ValueError(
            f"unknown columns {unknown_columns}; the table has {rows.columns}"
        )
    decoded = decode(rows, texts, text_columns)
    if where is not None:
        decoded = decoded.filter(where)
    output_columns = [
        "capture_id",
        *plain_columns,
        *[f"{column}_text" for column in text_columns],
    ]
    return decoded.select(*dict.fromkeys(output_columns))


def join_known_names(rows: DataFrame, texts: DataFrame, n_rows: int = 0) -> DataFrame:
    """Inner join ``rows`` to the dictionary on ``fullname_id``, adding ``name``, which may still be null."""
    return with_decoded_text(
        rows, texts, "fullname_id", "name", how="inner", n_rows=n_rows
    )


def named(rows: DataFrame, texts: DataFrame, n_rows: int = 0) -> DataFrame:
    """Add ``name``, keeping only the rows whose ``fullname_id`` decodes to a non-null text."""
    return join_known_names(rows, texts.filter("content IS NOT NULL"), n_rows)


def join_names_with_values(
    rows: DataFrame, texts: DataFrame, values: DataFrame, how: str = "left"
) -> DataFrame:
    """Like ``named``, but also add the columns of ``values``, which is keyed by capture or by capture and ``content``.

    Joining ``values`` to the dictionary avoids a second join on the much larger ``rows``. The enriched dictionary is
    materialised so that Spark knows its size when deciding whether to shuffle ``rows``.
    """
    join_keys = [key for key in ("capture_id", "content") if key in values.columns]
    return named(rows, materialise(lookup_join(texts, values, join_keys, how)))


def with_template(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the ``template`` of each row's name, dropping rows without a name."""
    return named(
        rows, texts.withColumn("content", template("content"))
    ).withColumnRenamed("name", "template")


def audit(zones: DataFrame, texts: DataFrame) -> DataFrame:
    """Check referential integrity between each capture's dictionary and its zones.

    Counts unused entries, texts duplicated under multiple ids and ids without an entry. ``dropped_tsc`` is the time
    excluded from per-name reports because the name is unknown.
    """
    unpivot_ids = "stack(3, 'name', fullname_id, 'file', filename_id, 'path', path_id) AS (role, id)"
    usage_metrics = {
        "n_unknown_name": "count_if(role = 'name')",
        "n_unknown_file": "count_if(role = 'file')",
        "n_unknown_path": "count_if(role = 'path')",
        "dropped_tsc": "sum(if(role = 'name', tsc, NULL))",
    }
    references_by_id = zones.selectExpr(
        "capture_id", f"{DURATION} AS tsc", unpivot_ids
    ).groupBy("capture_id", "id")
    per_text = (
        texts.withColumn("is_entry", lit(True))
        .join(
            references_by_id.agg(*columns(n_uses="count(*)", **usage_metrics)),
            ["capture_id", "id"],
            "full",
        )
        .groupBy("capture_id", "content")
        .agg(
            *columns(n_ids="count(is_entry)", n_unused="count_if(n_uses IS NULL)"),
            *columns(
                **{
                    metric: f"sum(if(is_entry, NULL, {metric}))"
                    for metric in usage_metrics
                }
            ),
        )
    )
    return per_text.groupBy("capture_id").agg(
        *columns(
            n_entries="sum(n_ids)",
            n_null_content="sum(if(content IS NULL, n_ids, 0))",
            n_unused="sum(n_unused)",
            n_doubled_texts="count_if(content IS NOT NULL AND n_ids > 1)",
            **{metric: f"coalesce(sum({metric}), 0)" for metric in usage_metrics},
        )
    )
