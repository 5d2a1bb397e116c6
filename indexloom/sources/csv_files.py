"""Reader for symbol list CSV files, and the CSV dialect that the library uses."""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexloom.functions.columns import alias_columns

# RFC 4180 quoting in UTF-8, with whitespace preserved.
CSV_DIALECT = {
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Null is written as an empty field and '' as two quotes. Spark only distinguishes them on read if
# nullValue is some other string, so set it to a Unicode noncharacter.
KEEP_EMPTY_STRING_OPTIONS = {"nullValue": chr(0xFFFF)}


def _group_files_by_header(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """Return the file paths under a folder, grouped by header line."""
    lines_df = spark.read.text(folder).filter("value <> ''")
    numbered_df = lines_df.selectExpr(
        "_metadata.file_path", "value", "monotonically_increasing_id() AS place"
    )
    headers_df = numbered_df.groupBy("file_path").agg(
        *alias_columns(header="min_by(value, place)")
    )
    return dict(
        headers_df.groupBy("header")
        .agg(F.sort_array(F.collect_list("file_path")))
        .collect()
    )


def read_symbol_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``run_date`` and raw ``symbol`` of every record in the ``run_date=<date>`` partitions.

    Files may have any columns in any order: each is read with a schema built from its header, and the
    Symbol column is selected by name. Raises ``ValueError``, naming the file, if that column is missing.
    """
    dfs = [spark.sql("SELECT date(NULL) AS run_date, string(NULL) AS symbol LIMIT 0")]
    for header, paths in _group_files_by_header(spark, str(folder)).items():
        columns = next(csv.reader([header]))
        if "Symbol" not in columns:
            raise ValueError(
                f"The symbol list {paths[0]} has no Symbol column, only {', '.join(columns)}"
            )
        schema = ", ".join(
            [*(f"field_{i} STRING" for i in range(len(columns))), "run_date DATE"]
        )
        raw_df = (
            spark.read.schema(schema)
            .options(header=True, **CSV_DIALECT)
            .csv(str(folder))
        )
        matching_df = raw_df.filter(F.col("_metadata.file_path").isin(paths))
        dfs.append(
            matching_df.selectExpr("run_date", f"field_{columns.index('Symbol')}")
        )
    return reduce(DataFrame.union, dfs)
