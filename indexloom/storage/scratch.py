"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A written table outlives any executor and cuts the lineage. It also has a known size, so Spark
broadcasts it only while it is below ``spark.sql.autoBroadcastJoinThreshold`` and shuffles it
beyond that.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from indexloom.session import is_local_mode
from indexloom.storage.files import Folder, TemporaryFolder


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="indexloom-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a folder in the shared scratch space that is deleted when the application exits."""
    return Folder(spark, _get_scratch_root(spark)).new_temporary("indexloom")


def write_and_read_back(rows: DataFrame, folder: TemporaryFolder) -> DataFrame:
    rows.write.mode("append").parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write a DataFrame to scratch space and read it back, so downstream steps do not recompute it."""
    return write_and_read_back(rows, create_scratch_folder(rows.sparkSession))


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the staged copy when the ``with`` block exits."""
    folder = create_scratch_folder(rows.sparkSession)
    try:
        yield write_and_read_back(rows, folder)
    finally:
        folder.remove()
