"""Tests for table storage, crash recovery and the shared folder."""

import os
import shutil
from datetime import timedelta
from pathlib import Path

import pytest

from pricewright.plans.lock import AlreadyRunningError, only_one_run
from pricewright.plans.tables import PRICE_TABLES
from pricewright.queries import operations
from pricewright.schemas import INPUT_SCHEMAS
from pricewright.session import (
    Scratch,
    materialize,
    get_shared_folder,
    temporary_workspaces,
)
from pricewright.sources.paths import SharedPath
from pricewright.sources.store import Partitioning, Store, Table, TableSpec
from tests.support.snapshot import assert_same_rows, create_df

ITEMS_SPEC = TableSpec(
    "items", "id bigint, label string", Partitioning("tens", "id div 10")
)


def items(spark, labels: dict[int, str]):
    return create_df(spark, ITEMS_SPEC.schema, labels.items())


def test_store_setup_is_idempotent(snapshot):
    expected = []
    for spec in PRICE_TABLES:
        rows = snapshot.table(spec.name)
        for name, data_type in map(str.split, INPUT_SCHEMAS[spec.name].split(", ")):
            expected.append(
                {"table_name": spec.name, "column_name": name, "data_type": data_type}
                | {
                    "row_count": len(rows),
                    "null_count": sum(row[name] is None for row in rows),
                }
            )
    assert_same_rows(snapshot.run(operations.setup_price_store), expected)


def test_writes_are_readable_by_table_name(spark, store):
    table = store.table(ITEMS_SPEC)
    assert table.greatest("id") == 0
    table.append(items(spark, {1: "a", 2: "b", 21: "c"}))
    table.upsert(items(spark, {2: "B", 35: "d"}), ["id"])
    table.insert_absent(items(spark, {1: "ignored", 3: "e"}), ["id"])

    catalog_df = spark.table(table.name).drop("tens")
    assert dict(catalog_df.collect()) == {1: "a", 2: "B", 3: "e", 21: "c", 35: "d"}
    assert dict(table.read([2]).collect()) == {21: "c"}
    assert table.greatest("id") == 35
    assert table.replace(items(spark, {40: "f"})) == 1
    assert dict(table.read().collect()) == {40: "f"}


def test_rewrite_recovers_from_crash_during_publish(spark, store, monkeypatch):
    store.table(ITEMS_SPEC).append(items(spark, {1: "a", 2: "b", 11: "c", 21: "d"}))
    table = store.table(ITEMS_SPEC)
    expected = {1: "A", 2: "b", 11: "C", 21: "d"}

    def delete_partition_and_crash(_):
        shutil.rmtree(store.path("items/tens=0").removeprefix("file:"))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "publish_pending", delete_partition_and_crash)
        table.upsert(items(spark, {1: "A", 11: "C"}), ["id"])

    reopened_store = Store(spark, store.root, "after_the_stop")
    assert dict(reopened_store.read(ITEMS_SPEC).collect()) == expected
    assert (
        dict(spark.table(reopened_store.table(ITEMS_SPEC).name).drop("tens").collect())
        == expected
    )


@pytest.mark.parametrize("renames", [1, 2, 5])
def test_rewrite_recovers_from_crash_between_renames(
    spark, store, monkeypatch, renames
):
    table = store.table(ITEMS_SPEC)
    original_rename = SharedPath.rename
    completed_renames = []
    table.append(items(spark, {1: "a", 2: "b", 11: "c", 21: "d"}))
    expected = {1: "A", 2: "b", 11: "C", 21: "d", 31: "e"}

    def rename_or_crash(source, target):
        if len(completed_renames) == renames:
            raise InterruptedError
        completed_renames.append(original_rename(source, target))

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SharedPath, "rename", rename_or_crash)
        table.upsert(items(spark, {1: "A", 11: "C", 31: "e"}), ["id"])

    assert dict(store.read(ITEMS_SPEC).collect()) == expected
    assert (
        dict(spark.table(store.table(ITEMS_SPEC).name).drop("tens").collect())
        == expected
    )


def test_rewrite_leaves_table_unchanged_when_query_fails(spark, store):
    table = store.table(ITEMS_SPEC)
    table.upsert(items(spark, {1: "a"}), ["id"])
    with pytest.raises(Exception, match="broken"):
        table.rewrite(table.read().selectExpr("id", "raise_error('broken') AS label"))
    assert dict(store.table(ITEMS_SPEC).read().collect()) == {1: "a"}


def test_refresh_picks_up_writes_from_another_catalog(spark, store):
    table = store.table(ITEMS_SPEC)
    Store(spark, store.root, "another_process").table(ITEMS_SPEC).append(
        items(spark, {1: "a"})
    )
    store.refresh()
    assert dict(table.read().collect()) == {1: "a"}


def test_rejects_schema_name_registered_at_another_location(spark, tmp_path):
    Store(spark, str(tmp_path / "first store"), "taken")
    with pytest.raises(ValueError, match="already lies in"):
        Store(spark, str(tmp_path / "second store"), "taken")


def test_scratch_tables_use_shared_folder_and_are_deleted_on_exit(spark):
    with Scratch(spark) as scratch:
        file = Path(
            scratch.keep(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert file.exists() and file.is_relative_to(get_shared_folder(spark))
    assert not file.exists()


def test_temporary_workspaces_cleans_up_only_its_own_scope(spark):
    outer_df = materialize(spark.range(3))
    with temporary_workspaces(spark):
        inner_file = Path(
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert inner_file.exists()
    assert not inner_file.exists() and outer_df.count() == 3


def test_lock_rejects_concurrent_run_unless_stale(store):
    with only_one_run(store, "job"):
        with pytest.raises(AlreadyRunningError), only_one_run(store, "job"):
            pass
        with only_one_run(store, "another_job"):
            pass
    stale_lock = Path(store.path("locks/job/killed").removeprefix("file:"))
    stale_lock.touch()
    os.utime(stale_lock, (0, 0))
    with only_one_run(store, "job", timedelta(minutes=1)):
        pass
