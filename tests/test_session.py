"""Tests that session defaults apply only to unset options and never override explicit configuration."""

from __future__ import annotations

from tallydock import session
from tallydock.session import build_session, changed_settings
from tests.support import write_files

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def test_shuffle_partitions_scale_with_input_size_unless_set_explicitly(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "INPUT_BYTES_PER_PARTITION", 10)
    input_dir = write_files(
        tmp_path, {"a/one.tbl": "x" * 6000, "b/two.tbl": "x" * 4000}
    )
    with changed_settings(spark, {SHUFFLE_PARTITIONS_KEY: "3"}):
        assert (
            build_session(sized_for=input_dir).conf.get(SHUFFLE_PARTITIONS_KEY) == "3"
        )
        spark.conf.unset(SHUFFLE_PARTITIONS_KEY)
        assert (
            build_session(sized_for=input_dir).conf.get(SHUFFLE_PARTITIONS_KEY)
            == "1000"
        )
    assert spark.conf.get(SHUFFLE_PARTITIONS_KEY) == "8"
