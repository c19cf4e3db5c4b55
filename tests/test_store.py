"""Tests for table storage and the shared folder."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from mastline.runtime import (
    materialize,
    get_shared_folder,
    create_small_df,
    temporary_stages,
)
from mastline.sources.loads import LoadLog
from mastline.sources.store import VersionedTable, Store, Table
from tests.support import rows

SCHEMA = "part string, value bigint"


def test_replace_overwrites_only_target_partitions(spark, store):
    table = Table(store, "facts", SCHEMA, ["part"])
    table.replace(
        create_small_df(spark, [("kept", 1), ("changed", 2), ("it's 10:00", 3)], SCHEMA)
    )
    table.replace(
        create_small_df(spark, [("changed", 4)], SCHEMA), ["changed", "it's 10:00"]
    )
    assert rows(table.read()) == [("changed", 4), ("kept", 1)]
    table.drop(["changed", "absent"])
    assert table.partitions() == {("kept",), ("it's 10:00",)}


def test_replacing_many_partitions_issues_two_alter_statements(spark, store):
    table = Table(store, "facts", SCHEMA, ["part"])
    facts_df = spark.range(30).selectExpr("id AS part", "id AS value")
    table.replace(facts_df)
    with patch.object(spark, "sql", wraps=spark.sql) as sql_spy:
        table.replace(facts_df.withColumn("value", lit(1)))
    assert sum(call.args[0].startswith("ALTER") for call in sql_spy.call_args_list) == 2
    assert rows(table.read(), "value") == [(1,)] * 30


def test_opening_store_leaves_spark_conf_unchanged(spark):
    original_conf = spark.conf.getAll
    Store.open(spark).save("facts", spark.range(1))
    assert spark.conf.getAll == original_conf


def test_load_log_partition_count_scales_with_days_not_loads(spark, store, monkeypatch):
    monkeypatch.setattr("mastline.sources.loads.FAN_IN", 3)
    log = LoadLog(store, "log", "value bigint")
    for load in range(11):
        days = [1, 2, 3] if load == 0 else [1, 2] if load < 5 else [1]
        log.add(
            create_small_df(
                spark,
                [(load, date(2024, 2, day)) for day in days],
                "value bigint, day date",
            )
        )
    partitions = sorted(
        (int(day[-1]), load_id) for day, load_id in log.table.partitions()
    )
    assert partitions == [
        (1, "no0-8"),
        (1, "no10"),
        (1, "no9"),
        (2, "no0-8"),
        (3, "no0"),
    ]
    assert rows(log.read(["2024-02-01"], before_load=10), "value") == [
        (load,) for load in range(10)
    ]


def test_update_rejects_older_revision(spark, store):
    table = VersionedTable(store, "totals", SCHEMA)
    table.update(lambda df: df, revision=2)
    with pytest.raises(ValueError, match="cannot go back"):
        table.update(lambda df: df, revision=1)


def test_deletes_only_files_written_in_current_run(spark, store, monkeypatch):
    def list_partition_dirs():
        return sorted(
            path.parent.name
            for path in Path(store.location.removeprefix("file:")).rglob("*.parquet")
        )

    Table(store, "facts", SCHEMA, ["part"]).replace(
        create_small_df(spark, [("old", 1), ("replaced", 2)], SCHEMA)
    )
    monkeypatch.setattr("mastline.sources.store._written_in_this_run", {})
    table = Table(store, "facts", SCHEMA, ["part"])
    table.replace(create_small_df(spark, [("new", 3), ("replaced", 4)], SCHEMA))
    table.drop(["old", "new"])
    assert rows(table.read()) == [("replaced", 4)]
    assert list_partition_dirs() == ["part=old", "part=replaced", "part=replaced"]
    assert [Path(folder).name for folder in store.unused_folders()] == [
        "part=old",
        "part=replaced",
    ]


def test_rejects_table_folder_not_registered_in_catalog(spark, tmp_path):
    (tmp_path / "facts").mkdir()
    with pytest.raises(ValueError, match="persistent"):
        Table(Store(spark, "forgetful", str(tmp_path)), "facts", SCHEMA)


def test_rejects_table_not_created_by_store(spark, store):
    create_small_df(spark, [("theirs", 1)], SCHEMA).write.saveAsTable(
        f"{store.database}.facts"
    )
    with pytest.raises(ValueError, match="not created by"):
        store.save("facts", create_small_df(spark, [], SCHEMA))
    assert rows(spark.table(f"{store.database}.facts")) == [("theirs", 1)]


def test_rejects_invalid_database_name(spark):
    with pytest.raises(ValueError, match="not a valid"):
        Store(spark, "two words")


def test_update_rewrites_only_target_partitions_and_can_empty_them(spark, store):
    table = VersionedTable(store, "totals", SCHEMA, "part")
    table.write(create_small_df(spark, [("a", 1), ("b", 2), ("c", 3)], SCHEMA))
    table.update(
        lambda df: df.where("part = 'a'").withColumn("value", lit(9)), ["a", "b"]
    )
    assert rows(table.read()) == [("a", 9), ("c", 3)]


def test_failed_update_preserves_existing_data(spark, store):
    table = VersionedTable(store, "totals", SCHEMA)
    table.write(create_small_df(spark, [("a", 1)], SCHEMA))
    with pytest.raises(PySparkException, match="disk full"):
        table.update(lambda df: df.withColumn("value", raise_error("disk full")))
    assert rows(table.read()) == [("a", 1)]


def test_old_revisions_are_dropped(spark, store):
    table = VersionedTable(store, "totals", SCHEMA)
    for value in range(4):
        table.write(create_small_df(spark, [("a", value)], SCHEMA))
    assert rows(spark.table(f"{store.database}.totals"), "revision") == [("2",), ("3",)]
    assert store.unused_folders() == []


def test_intermediate_data_and_scratch_stores_use_shared_folder(spark, store):
    shared_folder = spark.conf.get("spark.checkpoint.dir")
    assert all(
        shared_folder in path
        for path in [*materialize(spark.range(3)).inputFiles(), store.location]
    )


def test_temporary_stages_are_deleted_on_context_exit(spark):
    def list_input_files(df):
        return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]

    retained_files = list_input_files(materialize(spark.range(3)))
    with temporary_stages():
        temp_files = list_input_files(materialize(spark.range(3)))
        assert temp_files and all(path.exists() for path in temp_files)
    assert all(path.exists() for path in retained_files) and not any(
        path.exists() for path in temp_files
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
