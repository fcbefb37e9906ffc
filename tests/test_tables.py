"""Test storage behavior and write idempotency for the three table types."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import (
    col,
    count_distinct,
    date_from_unix_date,
    lit,
    raise_error,
    when,
)

from farelake.functions.instants import utc_datetime
from farelake.operators.frames import create_small_df
from farelake.schemas import BIGINT, DOUBLE, STRING, TIMESTAMP, schema_of
from farelake.storage.scratch import materialize, get_shared_folder
from farelake.storage.workspace import Workspace, drop_scratch_workspaces
from tests.support import assert_same_rows, settings, list_parquet_files

NAME_TOTAL_SCHEMA = schema_of(name=STRING, total=BIGINT)


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_small_df(spark, rows, NAME_TOTAL_SCHEMA)


def list_load_partitions(table) -> list[str]:
    return [name for name in table.folder.names() if name.startswith("load_id=")]


def test_append_is_idempotent_per_label(workspace, pairs):
    table = workspace.append_table("shop.Sales", NAME_TOTAL_SCHEMA)
    for label in ("first", "second", "first"):
        table.append(pairs((label, 1)), label)
    assert_same_rows(table.read(), [("first", 1), ("second", 1)])


def test_another_session_sees_each_load_and_only_declared_columns(
    spark, workspace, pairs
):
    table = workspace.append_table("shop.Sales", NAME_TOTAL_SCHEMA)
    reader_session = spark.newSession()
    for count in (1, 2):
        table.insert(pairs(("a", 1)))
        assert_same_rows(
            reader_session.sql(f"SELECT * FROM {table.name}"), [("a", 1)] * count
        )


def test_failed_write_leaves_table_unchanged(workspace, pairs):
    table = workspace.snapshot_table("shop.Totals", NAME_TOTAL_SCHEMA)
    table.replace(pairs(("a", 1)))
    paths_before = set(Path(table.folder.uri.removeprefix("file:")).rglob("*"))
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(table.read().withColumn("total", raise_error("disk on fire")))
    assert set(Path(table.folder.uri.removeprefix("file:")).rglob("*")) == paths_before
    assert_same_rows(table.read(), [("a", 1)])


def test_replace_retains_only_current_and_previous_snapshots(workspace, pairs):
    table = workspace.snapshot_table("shop.Totals", NAME_TOTAL_SCHEMA)
    for total in range(4):
        previous_snapshot = table.read()
        table.replace(pairs(("a", total)))
    assert_same_rows(previous_snapshot, [("a", 2)])
    assert_same_rows(table.read(), [("a", 3)])
    assert len(list_load_partitions(table)) == 2
    table.replace(pairs())
    assert table.read().isEmpty()


def test_compaction_preserves_upserts_and_deletes(workspace, pairs):
    table = workspace.keyed_table("shop.Totals", NAME_TOTAL_SCHEMA, ["name"])
    table.max_loads = 3
    expected = {}
    changes = [
        ("a", 1),
        (None, 2),
        ("b", 3),
        ("a", -1),
        (None, 5),
        ("c", 6),
        ("b", -1),
        ("a", 8),
    ]
    for name, total in changes:
        table.upsert(
            pairs((name, total)).withColumn("gone", col("total") < 0), delete_if="gone"
        )
        expected[name] = total
        assert_same_rows(
            table.read(), [pair for pair in expected.items() if pair[1] >= 0]
        )
    assert len(list_load_partitions(table)) <= 2 * table.max_loads


def test_small_changes_are_compacted_without_rewriting_base_files(
    spark, workspace, pairs
):
    table = workspace.keyed_table("shop.Totals", NAME_TOTAL_SCHEMA, ["name"])
    table.max_loads = 3
    table.replace(spark.range(20_000).selectExpr("string(id) AS name", "id AS total"))
    base_files = list_parquet_files(table.folder.uri)
    table.upsert(pairs(("0", 0)).withColumn("gone", lit(True)), delete_if="gone")
    for _ in range(7):
        table.accumulate(pairs(("1", 1)))
    assert (
        base_files <= list_parquet_files(table.folder.uri)
        and len(list_load_partitions(table)) <= 6
    )
    assert_same_rows(
        table.read().filter("name IN ('0', '1', '2')"), [("1", 8), ("2", 2)]
    )


def test_accumulate_is_idempotent_per_label(workspace, pairs):
    table = workspace.keyed_table("shop.Totals", NAME_TOTAL_SCHEMA, ["name"])
    table.max_loads = 2
    for label in ("one", "one", "two", "two", "three", "three"):
        table.accumulate(pairs((None, 1), ("silent", None), (label, 5)), label)
    expected = [(None, 3), ("silent", None), ("one", 5), ("two", 5), ("three", 5)]
    assert_same_rows(table.read(), expected)


def test_expire_does_not_rewrite_files(spark, workspace):
    schema = schema_of(at=TIMESTAMP)
    retained_rows = [(utc_datetime(2024, 1, 2),), (utc_datetime(2024, 1, 3),), (None,)]
    table = workspace.append_table("shop.Visits", schema, dated_by="at")
    expired_rows = [(utc_datetime(1969, 1, 1),), (utc_datetime(2024, 1, 1, 23, 59),)]
    table.insert(create_small_df(spark, expired_rows + retained_rows, schema))
    files_before = set(table.read().inputFiles())
    table.expire(date(2024, 1, 2))
    assert_same_rows(table.read(), retained_rows)
    assert set(table.read().inputFiles()) < files_before
    with pytest.raises(TypeError):
        table.expire(utc_datetime(2024, 1, 2, 12))


def test_schema_evolution_preserves_rows_and_is_persisted(spark, workspace, pairs):
    evolved_schema = schema_of(name=STRING, total=BIGINT, tip=DOUBLE)
    table = workspace.append_table("shop.Sales", NAME_TOTAL_SCHEMA)
    table.insert(pairs(("old", 1)))
    table.widen(evolved_schema)
    table.widen(evolved_schema)
    reopened = workspace.append_table("shop.Sales", NAME_TOTAL_SCHEMA)
    reopened.insert(create_small_df(spark, [("new", 2, 0.5)], evolved_schema))
    # In a different namespace, the catalog has no entry for the table at this location.
    other_workspace = replace(workspace, suffix=f"{workspace.suffix}_again")
    for opened_table in (
        reopened,
        other_workspace.append_table("shop.Sales", NAME_TOTAL_SCHEMA),
    ):
        assert_same_rows(opened_table.read(), [("old", 1, None), ("new", 2, 0.5)])


def test_new_catalog_recovers_tables_from_storage(spark, tmp_path, pairs):
    root = str(tmp_path / "with space")
    first = Workspace(spark, root, suffix="_first")
    first.append_table("shop.Sales", NAME_TOTAL_SCHEMA).insert(pairs(("a", 1)))
    for _ in range(2):
        first.keyed_table("shop.Totals", NAME_TOTAL_SCHEMA, ["name"]).accumulate(
            pairs(("a", 1))
        )
    assert (Path(root) / "shop" / "sales").is_dir()

    second = Workspace(spark, root, suffix="_second")
    assert_same_rows(
        second.append_table("shop.Sales", NAME_TOTAL_SCHEMA).read(), [("a", 1)]
    )
    assert_same_rows(
        second.keyed_table("shop.Totals", NAME_TOTAL_SCHEMA, ["name"]).read(),
        [("a", 2)],
    )


@pytest.mark.parametrize(
    "name", ["Sales", "shop.Sales; DROP TABLE x", "shop.../up", "a-b.c"]
)
def test_rejects_invalid_table_names(workspace, name):
    with pytest.raises(ValueError):
        workspace.append_table(name, NAME_TOTAL_SCHEMA)


def test_rejects_name_used_by_another_table_type(workspace, pairs):
    pairs(("a", 1)).write.saveAsTable(workspace.catalog_name("shop.Sales"))
    with pytest.raises(ValueError, match="is taken"):
        workspace.append_table("shop.Sales", NAME_TOTAL_SCHEMA)


def test_only_skewed_date_partition_is_written_by_multiple_tasks(spark, workspace):
    epoch_day = when(col("id") % 20 == 0, col("id") % 60).otherwise(99)
    df = spark.range(0, 6000, numPartitions=8).select(
        lit("copy").alias("name"),
        lit(1).alias("total"),
        date_from_unix_date(epoch_day.cast("int")).alias("day"),
    )
    table = workspace.daily_table("shop.Sales", NAME_TOTAL_SCHEMA, "day")
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        table.replace(df, min_file_rows=500)
    file_counts = table.read_with_file().groupBy("day").agg(count_distinct("file"))
    *small_day_counts, skewed_day_count = (
        count for _, count in sorted(file_counts.collect())
    )
    assert small_day_counts == [1, 1, 1] and skewed_day_count > 1
    assert_same_rows(table.read(), df)


def test_daily_table_rejects_location_with_unrelated_files(spark, tmp_path):
    notes = tmp_path / "shop" / "sales_days" / "notes.txt"
    notes.parent.mkdir(parents=True)
    notes.touch()
    with pytest.raises(ValueError, match="notes.txt"):
        Workspace(spark, str(tmp_path), suffix="_foreign").daily_table(
            "shop.Sales", NAME_TOTAL_SCHEMA, "day"
        )


def test_only_scratch_workspaces_are_dropped(spark, workspace, tmp_path):
    scratch_table = workspace.append_table("shop.Sales", NAME_TOTAL_SCHEMA)
    other_workspace = Workspace(spark, str(tmp_path), suffix="_scratch_like")
    persistent_table = other_workspace.append_table("shop.Sales", NAME_TOTAL_SCHEMA)
    drop_scratch_workspaces(spark)
    assert not spark.catalog.tableExists(scratch_table.name)
    assert spark.catalog.tableExists(persistent_table.name)


def test_materialize_writes_to_checkpoint_dir(spark, tmp_path):
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with settings(spark, allow_core_confs), settings(
        spark, {"spark.checkpoint.dir": str(tmp_path)}
    ):
        files = materialize(spark.range(3)).inputFiles()
    assert files and all(str(tmp_path) in file for file in files)


def session_without_shared_folder(master: str) -> SimpleNamespace:
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_default_shared_folder_is_created_only_in_local_mode():
    local_session = session_without_shared_folder("local[2]")
    assert Path(get_shared_folder(local_session)).is_dir()
    assert get_shared_folder(local_session) == get_shared_folder(local_session)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session_without_shared_folder("yarn"))
