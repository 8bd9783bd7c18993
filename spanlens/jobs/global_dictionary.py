"""Merge per-capture dictionaries into a global dictionary, so that captures can be compared by id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spanlens.analysis.dictionary import TEXT_ID_COLUMNS, decode
from spanlens.functions.sql import columns
from spanlens.operators.ordered import rank_table
from spanlens.schemas import CAPTURE_KEYS
from spanlens.sinks.store import Append, Store
from spanlens.workspace import materialise, temporary_stages


@temporary_stages()
def merge_dictionaries(zones: DataFrame, texts: DataFrame, output: str) -> Store:
    """Upsert captures into a store of three tables. Previously assigned ids never change.

    ``dictionary`` holds each distinct text with its ``global_id``. ``entries`` maps each capture's local ids to global
    ids. ``zones`` has its text ids remapped to global ids, or to null if they have no matching text. A capture that is
    already in the store is replaced.
    """
    store = Store(zones.sparkSession, output)
    distinct_texts = texts.filter("content IS NOT NULL").select("content").distinct()
    existing_texts = store.read(
        "dictionary", like=distinct_texts.select("content", *columns(global_id="0L"))
    )
    max_id = existing_texts.agg(F.max("global_id")).first()[0] or 0
    ranked_texts = rank_table(
        distinct_texts.join(existing_texts, "content", "left_anti"), ["content"]
    )
    new_texts = materialise(
        ranked_texts.select("content", *columns(global_id=f"position + {max_id}"))
    )

    entries = materialise(
        texts.join(existing_texts.unionByName(new_texts), "content").select(
            "capture_id", "id", "global_id"
        )
    )
    decoded_zones = decode(zones, entries.withColumnRenamed("global_id", "content"))
    remapped_zones = decoded_zones.withColumns(
        {column: col(f"{column}_text") for column in TEXT_ID_COLUMNS}
    )
    capture_ids = materialise(
        zones.select(*CAPTURE_KEYS).union(texts.select(*CAPTURE_KEYS)).distinct()
    )
    store.commit(
        {
            "dictionary": Append(new_texts),
            "entries": store.upsert("entries", entries, capture_ids),
            "zones": store.upsert(
                "zones", remapped_zones.select(*zones.columns), capture_ids
            ),
        }
    )
    return store


def compute_text_usage(store: Store) -> DataFrame:
    """For each text, count the entries and captures that contain it and the zones that use it as name, file or path."""
    entries_by_id = store.read("entries").groupBy("global_id")
    unpivot_expr = "stack(3, 'name', fullname_id, 'file', filename_id, 'path', path_id) AS (role, global_id)"
    usage_aggs = {
        f"n_as_{role}": f"count_if(role = '{role}')"
        for role in ("name", "file", "path")
    }
    return (
        store.read("dictionary")
        .join(
            entries_by_id.agg(
                *columns(n_entries="count(*)", n_captures="count(DISTINCT capture_id)")
            ),
            "global_id",
            "left",
        )
        .join(
            store.read("zones")
            .selectExpr(unpivot_expr)
            .groupBy("global_id")
            .agg(*columns(**usage_aggs)),
            "global_id",
            "left",
        )
        .select("content", "global_id", "n_entries", "n_captures", *usage_aggs)
        .fillna(0)
    )
