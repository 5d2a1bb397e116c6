"""Readers for tables in the landing directory. Each table is a file or folder named ``<name>.<format>``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from indexloom.schemas import TableSpec
from indexloom.sources.csv_files import CSV_DIALECT, KEEP_EMPTY_STRING_OPTIONS
from indexloom.storage.files import Folder

FILES_PER_BATCH = 1000

# Supported file formats and their reader options, in order of precedence.
FORMATS = {
    "parquet": {},
    "csv": {
        "header": "true",
        "enforceSchema": "false",
        "mode": "FAILFAST",
        **CSV_DIALECT,
        **KEEP_EMPTY_STRING_OPTIONS,
    },
    "json": {"mode": "FAILFAST"},
}

# By default a file stream skips files over a week older than the newest. Raise the limit so none are skipped.
_MAX_FILE_AGE = "36500d"


def get_landed_path(
    data_dir: str, spec: TableSpec, file_format: str = "parquet"
) -> str:
    return f"{str(data_dir).rstrip('/')}/{spec.name}.{file_format}"


def detect_landed_format(spark: SparkSession, data_dir: str, spec: TableSpec) -> str:
    """Return the first format in ``FORMATS`` in which the table exists under ``data_dir``."""
    folder = Folder(spark, data_dir)
    for file_format in FORMATS:
        if folder.exists(f"{spec.name}.{file_format}"):
            return file_format
    raise FileNotFoundError(
        f"{data_dir} has no table {spec.name} in any of the formats {', '.join(FORMATS)}"
    )


def read_landed(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a landed table with its declared schema. Timestamps without a time zone are treated as UTC."""
    file_format = detect_landed_format(spark, data_dir, spec)
    path = get_landed_path(data_dir, spec, file_format)
    return spark.read.load(
        path, file_format, spec.ddl, timeZone="UTC", **FORMATS[file_format]
    )


def stream_landed(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a landed table as a file stream, so that a backlog is processed in micro-batches."""
    file_format = detect_landed_format(spark, data_dir, spec)
    # A file stream accepts a single file only through a glob; this one matches just the table.
    pattern = get_landed_path(data_dir, spec, f"{{{file_format}}}")
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    return reader.load(
        pattern, file_format, spec.ddl, timeZone="UTC", **FORMATS[file_format]
    )
