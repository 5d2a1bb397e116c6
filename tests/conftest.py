"""Shared pytest fixtures."""

from __future__ import annotations

import pytest

from indexloom.storage.warehouse import Warehouse
from tests.odd_market import write_edge_case_tables
from tests.support import create_spark_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_spark_session(tmp_path_factory.mktemp("spark"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd_market"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")
