from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from tallydock.session import build_session
from tests import samples
from tests.support import write_archive, write_warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.driver.host": "127.0.0.1",
            "spark.driver.memory": "6g",
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """The sample warehouse used by most comparison tests."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    """The smallest sample warehouse, for write-heavy jobs."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """A synthetic warehouse and archive of edge cases: nulls, ties, duplicates, orphan records and malformed lines."""
    folder = tmp_path_factory.mktemp("odd")
    write_archive(folder, samples.generate_edge_case_files())
    pq.write_table(samples.generate_loosely_typed_lines(), folder / "lineitem.parquet")
    return write_warehouse(folder, **samples.generate_edge_case_warehouse())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """A warehouse and archive without any rows."""
    folder = tmp_path_factory.mktemp("empty")
    write_archive(folder, {})
    pq.write_table(
        samples.generate_loosely_typed_lines()[:0], folder / "lineitem.parquet"
    )
    return write_warehouse(folder)


@pytest.fixture(params=["data_dir", "odd_dir", "empty_dir"])
def any_dir(request):
    """Parametrize a test over the sample, edge-case and empty warehouses."""
    return request.getfixturevalue(request.param)
