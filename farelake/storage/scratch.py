"""Scratch space on the cluster's shared storage, which survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from farelake.storage.folders import Folder, unique_name

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

Materializer = Callable[[DataFrame], DataFrame]

_run_folders: dict[str, str] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all nodes. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="farelake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in this application's scratch folder, which is deleted on exit."""
    shared_dir = get_shared_folder(spark)
    if shared_dir not in _run_folders:
        _run_folders[shared_dir] = Folder(spark, shared_dir).temporary("farelake").uri
    return f"{_run_folders[shared_dir]}/{unique_name()}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once, write the result to scratch space and read it back.

    This truncates the lineage. Unlike caching, it survives executor loss. It also gives the
    optimizer accurate size statistics and enables column pruning in downstream steps.
    """
    return _materialize_to_parquet(rows, new_scratch_path(rows.sparkSession))


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like `materialize` whose results are deleted when the block exits.

    Any DataFrame used after the block must therefore be passed through `materialize` itself.
    """
    run_dir = new_scratch_path(spark).rpartition("/")[0]
    with Folder(spark, run_dir).staging("step") as folder:
        yield lambda rows: _materialize_to_parquet(
            rows, f"{folder.uri}/{unique_name()}"
        )


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
