"""Helpers for running this package's Python code on executors over size-limited Arrow batches."""

from __future__ import annotations

import io
import pickle
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from pathlib import Path
from weakref import WeakSet
from zipfile import ZipFile

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import indexloom
from indexloom.storage.files import Folder
from indexloom.storage.scratch import create_scratch_folder

# A worker needs about 20x the batch size for its arrays, so Spark's default is too large.
BATCH_BYTES = 2 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_initialized_contexts = WeakSet()


def _ship_package(spark: SparkSession, package_dir: Path) -> None:
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    folder = Folder(spark, create_scratch_folder(spark).path)
    archive_name = f"{folder.path.rpartition('/')[2]}.zip"
    folder.publish_bytes(archive_name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.absolute()}/{archive_name}")


def _prepare_executors(spark: SparkSession) -> None:
    """Make the package importable on executors and set the Arrow batch size limit if it is not configured."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)
    package_dir = Path(indexloom.__file__).parent
    if package_dir.is_dir() and spark.sparkContext not in _initialized_contexts:
        _ship_package(spark, package_dir)
        _initialized_contexts.add(spark.sparkContext)


class _CompressedFunction:
    """A pickled function and its model, compressed because every executor stores broadcasts on disk."""

    def __init__(self, function: Callable):
        pickled = pickle.dumps(function)
        self._size = len(pickled)
        self._data = pa.compress(pickled, "zstd", asbytes=True)

    @cached_property
    def function(self) -> Callable:
        data, self._data = self._data, None
        return pickle.loads(pa.decompress(data, self._size, "zstd"))


def _broadcast_function(spark: SparkSession, function: Callable) -> Broadcast:
    _prepare_executors(spark)
    broadcast = spark.sparkContext.broadcast(_CompressedFunction(function))
    pa.default_memory_pool().release_unused()
    return broadcast


def make_arrow_udf(
    spark: SparkSession, function: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Create a UDF from a function that operates on Arrow arrays.

    ``function`` is broadcast, so its model and caches are loaded once per worker. Unused memory is released
    after each batch because executors keep idle Python workers alive alongside active ones.
    """
    broadcast = _broadcast_function(spark, function)

    def apply(*columns: pa.Array) -> pa.Array:
        result = broadcast.value.function(*columns)
        pa.default_memory_pool().release_unused()
        return result

    return F.arrow_udf(apply, result_type)


def map_batches(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to each partition's Arrow batches. It must yield dicts mapping column names to arrays."""
    broadcast = _broadcast_function(df.sparkSession, function)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(pa.RecordBatch.from_pydict, broadcast.value.function(batches))
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(apply, schema)


def map_groups(
    df: DataFrame, key: Sequence[str], function: Callable[[pa.Table], dict], schema: str
) -> DataFrame:
    """Like ``map_batches``, but process each group as one Arrow table. The caller must bound the group size."""
    broadcast = _broadcast_function(df.sparkSession, function)
    return df.groupBy(*key).applyInArrow(
        lambda group: pa.table(broadcast.value.function(group)), schema
    )
