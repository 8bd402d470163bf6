"""Tests for committed tables and scratch tables."""

from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows, create_item_df, session_settings
from tritally.operators.frequencies import to_unit_counts, merge_counts
from tritally.settings import CHECKPOINT_DIR
from tritally.storage import store as store_module
from tritally.storage.scratch import (
    ScratchSlot,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from tritally.storage.store import SettingsMismatchError, Store, save_table


def get_input_files(table):
    return [Path(uri.removeprefix("file://")) for uri in table.rows.inputFiles()]


def test_append_accumulates_and_replace_overwrites(spark, tmp_path):
    for item in (1, 2):
        with Store(spark, tmp_path).commit() as commit:
            commit.append("log", create_item_df(spark, [item]))
            commit.replace("latest", create_item_df(spark, [item]))
            commit.add("seen", 10**30)
    store = Store(spark, tmp_path)
    assert_rows(store.read("log"), [(1,), (2,)])
    assert_rows(store.read("latest"), [(2,)])
    assert store.values == {"seen": 2 * 10**30}
    assert store.superseded_paths() == [f"{tmp_path}/commit=0/latest"]


def test_interrupted_commit_has_no_effect_and_does_not_block_later_commits(
    spark, tmp_path
):
    def append(item, fail=False):
        with Store(spark, tmp_path).commit() as commit:
            commit.append("log", create_item_df(spark, [item]))
            commit.add("seen", 1)
            if fail:
                raise KeyboardInterrupt

    append(1)
    with pytest.raises(KeyboardInterrupt):
        append(2, fail=True)
    assert_rows(Store(spark, tmp_path).read("log"), [(1,)])
    append(3)
    assert_rows(Store(spark, tmp_path).read("log"), [(1,), (3,)])
    assert Store(spark, tmp_path).values == {"seen": 2}


def test_stale_writer_fails_instead_of_overwriting_concurrent_commit(spark, tmp_path):
    first_writer = Store(spark, tmp_path)
    stale_writer = Store(spark, tmp_path)
    with first_writer.commit() as commit:
        commit.add("seen", 1)
    for _ in range(2):
        with pytest.raises(FileExistsError), stale_writer.commit() as commit:
            commit.add("seen", 5)
    assert Store(spark, tmp_path).values == {"seen": 1}


def test_small_loads_are_compacted_without_rewriting_large_part(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "LOADS_PER_FOLD", 2)
    loads = [range(100), *([0, -n] for n in range(1, 7))]
    store = Store(spark, tmp_path)
    for items in loads:
        with store.commit() as commit:
            commit.upsert(
                "counts", to_unit_counts(create_item_df(spark, items)), merge_counts
            )
            commit.append("log", create_item_df(spark, items))
    all_items = [item for items in loads for item in items]
    assert_rows(merge_counts(store.read("counts")), Counter(all_items).items())
    assert_rows(store.read("log"), [(item,) for item in all_items])
    for table in store.tables:
        commit_dirs = {
            Path(uri).parents[1].name for uri in store.read(table).inputFiles()
        }
        assert commit_dirs == {"commit=2", "commit=6"}


def test_mismatched_settings_raise_but_readers_may_omit_settings(spark, tmp_path):
    save_table(create_item_df(spark, [1]), tmp_path, "items", {"pairs": ((1, 2),)})
    assert (
        Store(spark, tmp_path, {"pairs": [[1, 2]]}).tables
        == Store(spark, tmp_path).tables
    )
    with pytest.raises(SettingsMismatchError):
        Store(spark, tmp_path, {"pairs": [[1, 3]]})


def test_store_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for item in (1, 2):
        save_table(create_item_df(spark, [item]), tmp_path, "items")
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_retention_deletes_only_superseded_data_from_current_run(spark, tmp_path):
    save_table(create_item_df(spark, [0]), tmp_path, "latest")
    store = Store(spark, tmp_path)
    store.retain(2)
    for item in range(1, 6):
        with store.commit() as commit:
            commit.replace("latest", create_item_df(spark, [item]))
            if item == 1:
                commit.append("log", create_item_df(spark, [item]))
            if item == 2:
                (tmp_path / "commit=2" / "notes.txt").write_text("keep me")
    assert {path.parent.name[-1] for path in tmp_path.glob("*/latest")} == {
        "0",
        "4",
        "5",
    }
    assert (tmp_path / "commit=2" / "notes.txt").exists() and not (
        tmp_path / "commit=3"
    ).exists()
    assert_rows(Store(spark, tmp_path).read("log"), [(1,)])


def test_missing_table_raises_unless_schema_is_given(spark, tmp_path):
    assert Store(spark, tmp_path).read("items", "item bigint").count() == 0
    with pytest.raises(FileNotFoundError):
        Store(spark, tmp_path).read("items")


@pytest.mark.parametrize(("items", "largest"), [([], None), ([3, None, 9], 9)])
def test_materialize_reports_row_count_and_stats(spark, items, largest):
    table = materialize(create_item_df(spark, items), largest=F.max("item"))
    assert (table.n_rows, table.stats) == (len(items), {"largest": largest})


def test_scratch_tables_are_written_to_configured_checkpoint_dir(spark, tmp_path):
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with session_settings(spark, allow_core_confs), session_settings(
        spark, {CHECKPOINT_DIR: tmp_path}
    ):
        table = materialize(create_item_df(spark, [1]))
    assert get_input_files(table)[0].is_relative_to(tmp_path)


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "table")


def test_scratch_scope_deletes_only_tables_created_inside_it(spark):
    outer_files = get_input_files(materialize(create_item_df(spark, [1])))
    with scratch_scope():
        inner_files = get_input_files(materialize(create_item_df(spark, [2])))
        assert inner_files[0].exists()
    assert outer_files[0].exists()
    assert not inner_files[0].exists()


def test_scratch_slot_keeps_only_the_step_result(spark):
    slot, temp_files = ScratchSlot(), []

    def step():
        temp_files.extend(
            get_input_files(
                intermediate := materialize(initial.rows.union(initial.rows))
            )
        )
        return intermediate.rows

    with scratch_scope():
        temp_files.extend(
            get_input_files(initial := slot.fill(create_item_df(spark, [1])))
        )
        result_files = get_input_files(result := slot.fill_by(step))
        assert_rows(result.rows, [(1,), (1,)])
        assert not any(file.exists() for file in temp_files)
    assert not result_files[0].exists()
