"""Tests for store commits and for the staging workspace on shared storage."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame

from spanlens import workspace
from spanlens.cluster import run_in_parallel
from spanlens.sinks.layout import SINGLE_PARTITION_EXPR
from spanlens.sinks.store import Append, Export, Replace, Store
from tests.builders import make_df
from tests.compare import assert_same_rows

PARTITION_BY_INITIAL = "coalesce(left(k, 1), 'none')"


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, "k string, v int", values)


def get_partition_folders(table: DataFrame) -> dict[str, set[Path]]:
    folders = {Path(urlparse(file).path).parent for file in table.inputFiles()}
    return {
        name: {path for path in folders if path.name == name}
        for name in {folder.name for folder in folders}
    }


@pytest.mark.parametrize("partition_by", [SINGLE_PARTITION_EXPR, PARTITION_BY_INITIAL])
def test_upserts_replace_rows_by_key_and_survive_compaction(
    spark, tmp_path, rows, partition_by
):
    store = Store(spark, tmp_path)
    store.commit(
        {
            "t": Append(
                rows(("a", 1), ("b", 1), ("bb", 1), (None, 1), ("c", 1)), partition_by
            )
        }
    )
    store.commit(
        {
            "t": store.upsert(
                "t", updates_df := rows(("b", 2), (None, 2)), updates_df.select("k")
            )
        },
        batch_id=4,
    )
    store.commit({"t": store.upsert("t", rows(), rows(("c", 0)).select("k"))})
    store.commit({"t": Append(rows(("a", 1)))})
    expected = [("a", 1), ("a", 1), ("b", 2), ("bb", 1), (None, 2)]
    assert_same_rows(Store(spark, tmp_path).read("t"), expected)
    store.compact()
    reopened_store = Store(spark, tmp_path)
    assert_same_rows(reopened_store.read("t"), expected)
    assert {
        len(folders)
        for folders in get_partition_folders(reopened_store.read("t")).values()
    } == {1}
    assert reopened_store.batch_id == 4


def test_upsert_rewrites_only_affected_partitions_and_cleanup_removes_only_own_folders(
    spark, tmp_path, rows, capsys
):
    Store(spark, tmp_path).commit(
        {"t": Append(rows(("a", 0), ("b", 0), ("c", 0)), PARTITION_BY_INITIAL)}
    )
    store, snapshots = Store(spark, tmp_path), []
    for updates_df in (rows(("a", 1), ("b", 1)), rows(("a", 2)), rows(("a", 3))):
        snapshots.append(get_partition_folders(store.read("t")))
        store.commit({"t": store.upsert("t", updates_df, updates_df.select("k"))})
    store.remove_own_superseded()

    table = Store(spark, tmp_path).read("t")
    table.explain()
    assert "Join" not in capsys.readouterr().out
    assert_same_rows(table, [("a", 3), ("b", 1), ("c", 0)])
    assert get_partition_folders(table)["partition=c"] == snapshots[0]["partition=c"]
    assert (
        set(map(Path, store.superseded()))
        == snapshots[0]["partition=a"] | snapshots[0]["partition=b"]
    )
    assert_same_rows(store.read("t", partitions=["b", "absent"]), [("b", 1)])


def test_store_keeps_initial_layout_after_config_change(
    spark, tmp_path, rows, configure
):
    configure({"spark.spanlens.layout.n_buckets": 7})
    Store(spark, tmp_path).commit({"t": Append(rows())})
    configure({"spark.spanlens.layout.n_buckets": 9})
    assert Store(spark, tmp_path).layout.n_buckets == 7


def test_failed_commit_leaves_tables_unchanged(spark, tmp_path, rows):
    def fail_export(path: str) -> None:
        raise OSError("disk full")

    Store(spark, tmp_path).commit({"t": Replace(rows(("a", 1)))})
    with pytest.raises(OSError, match="disk full"):
        Store(spark, tmp_path).commit(
            {"t": Replace(rows(("a", 2))), "files": Export(fail_export)}
        )
    assert_same_rows(Store(spark, tmp_path).read("t"), [("a", 1)])


def test_commit_from_stale_snapshot_is_rejected(spark, tmp_path, rows):
    first_writer = Store(spark, tmp_path)
    second_writer = Store(spark, tmp_path)
    first_writer.commit({"t": Append(rows(("a", 1)))})
    with pytest.raises(FileExistsError):
        second_writer.commit({"t": Append(rows(("b", 1)))})
    assert_same_rows(Store(spark, tmp_path).read("t"), [("a", 1)])


def test_staging_uses_checkpoint_dir_and_removes_only_temporary_data(
    spark, tmp_path, rows, configure
):
    configure(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            workspace.CHECKPOINT_DIR_KEY: tmp_path,
        }
    )
    persistent_path = Path(workspace.stage(rows()))
    with workspace.temporary_stages():
        (temporary_path,) = map(
            Path, run_in_parallel(spark, [lambda: workspace.stage(rows())])
        )
        assert temporary_path.exists()
    assert (
        persistent_path.is_relative_to(tmp_path)
        and persistent_path.exists()
        and not temporary_path.exists()
    )
