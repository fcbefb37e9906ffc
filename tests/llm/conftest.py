"""Fixtures that simulate large-table execution on small inputs and locate tokenizer vocabularies."""

from __future__ import annotations

import os

import pytest

from farelake.llm.vocabularies import TOKENIZER_DIR_ENV_VAR
from tests.support import settings


@pytest.fixture
def in_small_pieces(spark):
    """Disable shuffle partition coalescing and use small Arrow batches."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture
def vocabularies() -> str:
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        pytest.skip(
            f"{TOKENIZER_DIR_ENV_VAR} does not name the folder of the public vocabularies"
        )
    return os.environ[TOKENIZER_DIR_ENV_VAR]
