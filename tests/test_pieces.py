"""Tests for writing CSV part files and the strategies for merging them."""

from __future__ import annotations

from pathlib import Path

import pytest

from tallydock.convert import recipes
from tallydock.convert.folders import ExitCode, convert_folder, convert_tree
from tallydock.convert.lenient import convert_typed
from tallydock.convert.pieces import convert_to_parts, merge_part_files, read_fields
from tallydock.convert.strict import convert_all_or_nothing
from tallydock.convert.summaries import read_csv_lines
from tallydock.plans.from_files import files_to_local_supplier_volume
from tallydock.schema import REGION
from tallydock.session import changed_settings
from tallydock.sinks import text_pieces
from tallydock.sources.storage import Storage, local_path
from tallydock.sources.warehouse import open_warehouse
from tests.support import (
    SMALL_BLOCK_SETTINGS,
    rows,
    text_of,
    read_visible_files,
    write_files,
)

NUMBERS_TBL = "".join(f"{number}|a,b|\n" for number in range(3000))
NUMBERS_CSV = "".join(f'{number},"a,b"\n' for number in range(3000))


def read_part_files(directory: Path) -> list[str]:
    return [text_of(path) for path in sorted(directory.glob("part-*"))]


def test_lines_are_truncated_or_padded_to_first_line_field_count(spark, tmp_path):
    files = {
        "a.tbl": '1| "x" |\n\nshort\n1|2|3|4|\n',
        "a_out/part-9.csv": "stale\n",
        "b.tbl": "",
        "c.tbl": "|\n\n",
    }
    result = convert_to_parts(spark, write_files(tmp_path, files))
    assert sorted(rows(read_fields(spark, result).drop("folder"))) == [
        ("a.tbl", ["", ""]),
        ("a.tbl", ["1", ' "x" ']),
        ("a.tbl", ["1", "2"]),
        ("a.tbl", ["short", ""]),
        ("c.tbl", [""]),
        ("c.tbl", [""]),
    ]
    assert list(result.failures.values()) == ["empty"]


def test_part_file_conversion_quarantines_invalid_lines(spark, tmp_path):
    convert_to_parts(
        spark,
        write_files(tmp_path, {"a.tbl": "1|2|\n3|\n", "b.tbl": "4|5"}),
        recipe=recipes.CHECKED,
    )
    assert read_part_files(tmp_path / "a_out") == ["1,2\n"]
    assert list((tmp_path / "b_out").iterdir()) == []
    assert "".join(map(text_of, tmp_path.glob("_quarantine/*/part-*"))).count("\n") == 2


def test_split_and_merge_preserve_line_order(spark, tmp_path):
    root = write_files(tmp_path, {"a.tbl": NUMBERS_TBL})
    with changed_settings(spark, SMALL_BLOCK_SETTINGS):
        convert_to_parts(spark, root)
    parts = read_part_files(tmp_path / "a_out")
    assert len(parts) > 10 and "".join(parts) == NUMBERS_CSV
    assert merge_part_files(spark, root).exit_code == ExitCode.WRITTEN
    assert read_visible_files(tmp_path) == {"a.tbl": NUMBERS_TBL, "a.csv": NUMBERS_CSV}
    assert merge_part_files(spark, root).exit_code == ExitCode.NO_SOURCES


def test_merge_preserves_line_boundaries_and_continues_after_failures(spark, tmp_path):
    mergeable = {
        "a_out/part-10": "b\r\n\r\n",
        "a_out/part-2": "c\n",
        "a_out/part-1": "a",
        "a_out/part-3": "",
    }
    ignored = {
        "a_out/_SUCCESS": "",
        "a_out/Part-0": "no\n",
        "a_out/part-dir/part-0": "no\n",
        "a.csv": "old\n",
    }
    failing = {"b_out/log.txt": "no\n", "c_out/part-0": "1\n", "c.csv/kept": ""}
    result = merge_part_files(
        spark, write_files(tmp_path, mergeable | ignored | failing)
    )
    assert read_visible_files(tmp_path) == failing | {"a.csv": "a\nb\n\nc\n"}
    reasons = {directory.name: reason for directory, reason in result.failures.items()}
    assert reasons == {"b_out": "no_pieces", "c_out": "target_is_directory"}


def test_nested_directories_are_merged_bottom_up(spark, tmp_path):
    files = {
        "f/a_out/part-0": "a",
        "f/a_out/b_out/part-0": "b",
        "f/a_out/b_out/g/c_out/part-0": "c",
    }
    result = merge_part_files(
        spark, write_files(tmp_path, files | {"f/d_out/e_out/part-0": "e"})
    )
    assert sorted(rows(read_csv_lines(spark, list(result.outputs.values())))) == [
        ("f", "a.csv", 1, "a"),
        ("f/a_out", "b.csv", 1, "b"),
        ("f/a_out/b_out/g", "c.csv", 1, "c"),
        ("f/d_out", "e.csv", 1, "e"),
    ]
    assert [directory.name for directory in result.failures] == ["d_out"]
    assert sorted(
        text_of(Path(local_path(path), "part-0")) for path in result.kept.values()
    ) == ["a", "b", "c", "e"]


def test_storage_without_concat_fails_fast_on_merge_but_accepts_part_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(Storage, "is_mounted", False)
    monkeypatch.setattr(Storage, "can_concat", lambda storage, path: False)
    sources = {"region.tbl": "1|North||\n" * 3000, "tiny.tbl": "1|\n"}
    root = write_files(tmp_path / "in", sources)
    assert convert_folder(spark, root) == ExitCode.ERROR
    with pytest.raises(OSError, match="cannot join"):
        merge_part_files(spark, root)
    assert sorted(path.name for path in Path(root).iterdir()) == list(sources)
    with changed_settings(spark, SMALL_BLOCK_SETTINGS):
        assert convert_typed(spark, root, REGION, f"{tmp_path}/typed").count() == 3000
        assert sorted(
            row[-1]
            for row in rows(convert_all_or_nothing(spark, root, f"{tmp_path}/strict"))
        ) == [1, 3000]
        files_to_local_supplier_volume(spark, root, f"{tmp_path}/chain")
    assert open_warehouse(spark, f"{tmp_path}/chain/tables").region.count() == 3000


def test_file_with_size_mismatch_is_not_published(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(text_pieces, "_copy_segments", lambda staging, layout: None)
    with changed_settings(spark, SMALL_BLOCK_SETTINGS):
        assert (
            convert_folder(
                spark, write_files(tmp_path, {"a.tbl": NUMBERS_TBL, "b.tbl": "1|"})
            )
            == ExitCode.ERROR
        )
    assert sorted(read_visible_files(tmp_path)) == ["a.tbl", "b.csv", "b.tbl"]


def test_storage_with_concat_merges_files_of_any_size(spark, tmp_path, monkeypatch):
    """Use Hadoop's raw local file system (no checksum wrapper), which supports the same concat call as HDFS."""
    original_init = Storage.__init__

    def init_with_raw_fs(storage, *args):
        original_init(storage, *args)
        storage.fs = storage.fs.getRawFileSystem()

    monkeypatch.setattr(Storage, "__init__", init_with_raw_fs)
    monkeypatch.setattr(Storage, "is_mounted", False)
    with changed_settings(spark, SMALL_BLOCK_SETTINGS):
        convert_tree(spark, write_files(tmp_path, {"a.tbl": NUMBERS_TBL}))
    assert text_of(tmp_path / "a.csv") == NUMBERS_CSV
