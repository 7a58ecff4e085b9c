"""Fixtures for the corpus operators."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from tests.llm.support import (
    create_documents_df,
    edge_case_documents,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def sample_dir(data_root) -> Path:
    return data_root / "sf0.01"


@pytest.fixture
def odd(spark) -> DataFrame:
    return with_conflicting_columns(create_documents_df(spark, edge_case_documents()))


@pytest.fixture
def no_documents(spark) -> DataFrame:
    return create_documents_df(spark, [])
