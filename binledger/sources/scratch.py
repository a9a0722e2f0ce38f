"""Staging of intermediate tables in the cluster's shared checkpoint folder.

A staged table survives executor loss, truncates the lineage of iterative jobs and, unlike an RDD
checkpoint, uses columnar compression and gives the optimiser accurate size statistics. Each
application stages its tables in one folder named after its id, which can be deleted once it ends.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from binledger.sources.files import SharedPath, generate_folder_name
from binledger.sources.sizes import is_small

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def scratch_folder(spark: SparkSession) -> str:
    """An unused path under ``spark.checkpoint.dir``."""
    return f"{_temporary_folder.get() or _application_folder(spark)}/{generate_folder_name()}"


def stage(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialise ``df`` as Parquet in a new folder and return a DataFrame that reads it back."""
    spark = df.sparkSession
    folder = folder or scratch_folder(spark)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def stage_if_large(df: DataFrame) -> DataFrame:
    """Stage a large ``df`` before a join, so size estimation and sampling do not recompute it."""
    return df if is_small(df) else stage(df)


@contextmanager
def temporary_staging(spark: SparkSession) -> Iterator[None]:
    """Delete the tables staged in this context on exit. Results must be published before then."""
    with SharedPath(spark, _application_folder(spark)).temporary_subfolder() as folder:
        token = _temporary_folder.set(str(folder))
        try:
            yield
        finally:
            _temporary_folder.reset(token)


def _application_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = Path(_local_fallback_dir().name).as_uri()
    return f"{checkpoint_dir.rstrip('/')}/binledger-{sc.applicationId}"


@cache
def _local_fallback_dir() -> tempfile.TemporaryDirectory:
    """Return the fallback checkpoint folder for local mode, which is deleted when Python exits."""
    return tempfile.TemporaryDirectory(prefix="binledger-", ignore_cleanup_errors=True)
