"""Tests for scratch storage, staged output and versioned tables."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from tallydock.sinks.scratch import materialize, scratch_path
from tallydock.sinks.staging import Staging
from tallydock.sinks.versioned import VersionedTable
from tests.support import rows, read_visible_files, write_files


def test_materialize_truncates_lineage_using_checkpoint_dir(spark):
    materialized = materialize(spark.range(3))
    assert sorted(rows(materialized)) == [(0,), (1,), (2,)]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized.inputFiles()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=context), "table")


def test_failed_overwrite_restores_previous_output(spark, tmp_path):
    with pytest.raises(OSError), Staging(
        spark, write_files(tmp_path, {"out": "old"})
    ) as staging:
        staging.publish(staging.new_path(), "out", replace=True)
    assert read_visible_files(tmp_path) == {"out": "old"}


def test_publish_does_not_overwrite_by_default(spark, tmp_path):
    with pytest.raises(FileExistsError), Staging(
        spark, write_files(tmp_path, {"out/file": "old"})
    ) as staging:
        staging.storage.make_dir(staged_path := staging.new_path())
        staging.publish(staged_path, "out")
    assert read_visible_files(tmp_path) == {"out/file": "old"}


def test_writer_deletes_only_its_own_unused_versions(spark, tmp_path):
    def open_table() -> VersionedTable:
        return VersionedTable(spark, str(tmp_path), "id long")

    def append_row(table: VersionedTable, row_id: int) -> None:
        new_df = spark.range(row_id, row_id + 1)
        table.apply(
            {"numbers": row_id},
            lambda existing_df: existing_df.union(new_df),
            [row_id % 2],
            col("id") % 2,
        )

    append_row(open_table(), 0)
    table = open_table()
    for row_id in (1, 2, 4, 6, 8):
        append_row(table, row_id)
    assert sorted(row.id for row in open_table().read().collect()) == [0, 1, 2, 4, 6, 8]
    assert sorted(int(path.name[1:]) for path in tmp_path.iterdir()) == [1, 2, 4, 5, 6]
    assert table.has_applied("numbers", 8) and not table.has_applied("numbers", 9)


def test_merge_rejects_writes_to_undeclared_partitions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id long")
    with pytest.raises(ValueError, match="part=1"):
        table.apply({"numbers": 1}, lambda existing_df: spark.range(2), [0], col("id"))
    assert table.version == 0
