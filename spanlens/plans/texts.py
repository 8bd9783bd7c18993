"""Queries on the string dictionaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spanlens.analysis import dictionary
from spanlens.jobs.global_dictionary import merge_dictionaries, compute_text_usage
from spanlens.sources.tables import Tables
from spanlens.workspace import new_staging_path


def text_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each zone's name, source file and source folder ids to text."""
    tables = Tables(spark, data_dir)
    return dictionary.decode(tables.zones, tables.texts)


def decoded_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the thread, timestamps and source location of zones whose name starts with "Lock "."""
    tables = Tables(spark, data_dir)
    return dictionary.select_decoded(
        tables.zones,
        tables.texts,
        plain_columns=["thread_id", "start_tsc", "end_tsc", "line"],
        text_columns=["fullname_id", "filename_id"],
        where=col("fullname_id_text").startswith("Lock "),
    )


def named_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join zones to their names, dropping zones whose name id is not in the dictionary."""
    tables = Tables(spark, data_dir)
    zones = tables.zones.select(
        "capture_id", "thread_id", "depth", "start_tsc", "end_tsc", "fullname_id"
    )
    return dictionary.join_known_names(zones, tables.texts)


def dictionary_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each capture's dictionary for dangling ids, unused entries and duplicate texts.

    Reports by name silently drop zones with unknown ids, and this shows how much time is excluded as a result.
    """
    tables = Tables(spark, data_dir)
    return dictionary.audit(tables.zones, tables.texts)


def global_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all dictionaries, remap the zones to global ids and count the references to each text.

    Ids are then consistent across captures, so cross-capture reports need no dictionary join.
    """
    tables = Tables(spark, data_dir)
    return compute_text_usage(
        merge_dictionaries(
            tables.zones, tables.texts, new_staging_path(spark, "global-dictionary")
        )
    )
