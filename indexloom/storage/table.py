"""Keyed upserts on plain Parquet.

Parquet has no ``MERGE``, and overwriting in place loses rows if the job fails mid-write. Every
write therefore goes to a new folder, and a small versioned commit file then lists the active
folders. An interrupted write is never committed, so readers keep seeing the previous version::

    market_data/commits/0000000002.json
    market_data/data/write=<id>/trade_date=2024-06-28/part-*.parquet

Small updates are stored as delta files ("amendments") that override the base rows (merge-on-read).
A table supports one writer at a time and any number of concurrent readers.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import partial
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexloom.functions.dates import on_dates
from indexloom.operators.calendar import collect_distinct_dates
from indexloom.operators.keyed import (
    get_latest_per_key,
    deduplicate_by_key,
    upsert,
    upsert_in_one_pass,
)
from indexloom.schemas import TableSpec
from indexloom.storage.files import Folder
from indexloom.storage.scratch import staged

# An unpartitioned table is treated as a single partition with this name.
_UNPARTITIONED_KEY = "all"

_SHARES_PER_DATE = 4

# Rewrite a partition once its deltas reach this fraction of its base size. Compact deltas that exceed the max count.
_MAX_AMENDED_SHARE = 0.25
_MAX_AMENDMENTS = 16


@dataclass(frozen=True)
class Commit:
    """The manifest of data folders for one table version.

    ``folders`` maps each written partition to its base folder, or to None if it was emptied. ``adopted``
    is the path of an external table that supplies all other partitions. ``note`` is writer-defined metadata.
    ``amendments`` lists, per partition, the delta folders added since its base was written.
    """

    version: int = 0
    adopted: str | None = None
    folders: dict[str, str | None] = field(default_factory=dict)
    note: dict = field(default_factory=dict)
    amendments: dict[str, list[str]] = field(default_factory=dict)

    @property
    def is_blank(self) -> bool:
        return not self.adopted and not self.folders

    def folders_of(self, partition: str) -> list[str | None]:
        return [
            self.folders.get(partition, self.adopted),
            *self.amendments.get(partition, []),
        ]

    def dates_written_since(self, previous: Commit) -> list[date]:
        partitions = {*self.folders, *previous.folders, *self.amendments}
        return sorted(
            date.fromisoformat(p)
            for p in partitions
            if self.folders_of(p) != previous.folders_of(p)
        )

    def with_rewritten(self, new_folders: dict[str, str | None]) -> Commit:
        deltas = {
            p: folders for p, folders in self.amendments.items() if p not in new_folders
        }
        return replace(self, folders=self.folders | new_folders, amendments=deltas)


class Backlog(NamedTuple):
    """The source ``dates`` to recompute (None for all), and the metadata (``note``) to commit with the result."""

    dates: list[date] | None
    note: dict


class KeyedTable:
    """A versioned Parquet table with a primary key, stored at ``<location>/<table name>``."""

    def __init__(self, spark: SparkSession, location: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self._root = Folder(spark, f"{location}/{spec.name}")

    def current(self) -> Commit:
        """Return the latest commit, which has version 0 if the table has not been created."""
        file_name = self._root.last_match("commits/*.json")
        return (
            self._commit(int(file_name.removesuffix(".json")))
            if file_name
            else Commit()
        )

    def is_blank(self) -> bool:
        """Return True if the table has no written partitions and references no external table."""
        return self.current().is_blank

    def create(self, adopt: str | None = None) -> None:
        """Create the table if it does not exist, either empty or backed by the external Parquet table ``adopt``.

        The external table is read in place and is never copied or modified. Rows added to it later are
        also visible, except in partitions that this table has already rewritten.
        """
        if not self._root.exists(self._commit_file(1)):
            self._publish(
                Commit(1, Folder(self.spark, adopt).absolute() if adopt else None)
            )

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Read the current snapshot, optionally only the given partitions. Later writes do not affect the result."""
        return self._rows(self.current(), dates)

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        metadata: dict | None = None,
        dates: Sequence[date] | None = None,
    ) -> None:
        """Write ``merge_fn(existing_df, df)``, or just ``df`` on the initial load. Keys must be unique.

        A partitioned table reads and rewrites only the date partitions present in ``df``. The input is
        staged to find them, unless the caller lists them all in ``dates``.
        """
        commit = self.current()
        df = self._conform(df)
        if commit.is_blank:
            self._advance(commit, self._write(commit, df), metadata)
        elif self.spec.partition_by and dates is None:
            with staged(df) as staged_df:
                self.merge(
                    staged_df,
                    merge_fn,
                    metadata,
                    collect_distinct_dates(staged_df, self.spec.partition_by),
                )
        else:
            self._advance(
                commit,
                self._write(commit, merge_fn(self._rows(commit, dates), df)),
                metadata,
            )

    def upsert(
        self,
        df: DataFrame,
        metadata: dict | None = None,
        dates: Sequence[date] | None = None,
    ) -> None:
        """Insert rows with new keys and fully replace rows with existing keys, including nulls. See ``merge``."""
        is_staged = self.spec.partition_by and dates is None
        self.merge(
            df,
            partial(upsert if is_staged else upsert_in_one_pass, key=self.spec.key),
            metadata,
            dates,
        )

    def amend(self, df: DataFrame) -> None:
        """Upsert by writing delta files and compacting only occasionally. Intended for frequent small batches."""
        commit = self.current()
        new_folders = self._write(commit, self._conform(df))
        existing_partitions = [p for p in new_folders if commit.folders_of(p)[0]]
        deltas = {
            p: [*commit.amendments.get(p, []), new_folders.pop(p)]
            for p in existing_partitions
        }
        commit = replace(
            commit,
            folders=commit.folders | new_folders,
            amendments=commit.amendments | deltas,
        )
        self._advance(self._compacted(commit, existing_partitions), {}, None)

    def upsert_batch(self, df: DataFrame, order_by: Sequence[str] = ()) -> None:
        """Deduplicate a batch by key and upsert it. See ``deduplicate_by_key`` for which row is kept."""
        columns = dict.fromkeys([*self.spec.columns, *order_by])
        self.upsert(deduplicate_by_key(df.select(*columns), self.spec.key, order_by))

    def replace_dates(
        self, df: DataFrame, dates: Sequence[date], metadata: dict | None = None
    ) -> None:
        """Overwrite the given dates with their rows in ``df``, leaving all other dates unchanged."""
        commit = self.current()
        predicate = on_dates(self.spec.partition_by or "trade_date", dates)
        df = self._conform(df).filter(predicate)
        if self.spec.partition_by:
            self._advance(
                commit,
                dict.fromkeys(map(str, dates)) | self._write(commit, df),
                metadata,
            )
        else:
            self._advance(
                commit,
                self._write(
                    commit, self._rows(commit).filter(~predicate).unionByName(df)
                ),
                metadata,
            )

    def overwrite(self, df: DataFrame, metadata: dict | None = None) -> None:
        """Overwrite the entire table with ``df``."""
        commit = Commit(self.current().version)
        self._advance(commit, self._write(commit, self._conform(df)), metadata)

    def position(self) -> dict:
        """Return the current version and a fingerprint of any external files, which other writers may change."""
        commit = self.current()
        if not commit.adopted:
            return {"version": commit.version}
        files_df = self.spark.read.load(
            commit.adopted, "binaryFile", recursiveFileLookup=True
        )
        digests = files_df.selectExpr(
            "xxhash64(path, length, modificationTime)"
        ).collect()
        return {
            "version": commit.version,
            "adopted_files": sum(digest for (digest,) in digests),
        }

    def dates_between(self, start: dict | None, end: dict) -> list[date] | None:
        """Return the dates that may have changed between two ``position`` values, or None for all dates."""
        if start == end:
            return []
        if (
            not start
            or not self.spec.partition_by
            or start.get("adopted_files") != end.get("adopted_files")
        ):
            return None
        return self._commit(end["version"]).dates_written_since(
            self._commit(start["version"])
        )

    def backlog(self, source: KeyedTable, **params: Any) -> Backlog:
        """Return the dates of the partitioned ``source`` that this derived table still needs to process.

        All dates are pending if the table was last written with different ``params`` or without source metadata.
        """
        metadata = {
            "source": source.spec.name,
            "rule": params,
            "position": source.position(),
        }
        last_metadata = self.current().note
        if (last_metadata.get("source"), last_metadata.get("rule")) != (
            source.spec.name,
            params,
        ):
            return Backlog(None, metadata)
        return Backlog(
            source.dates_between(last_metadata.get("position"), metadata["position"]),
            metadata,
        )

    def superseded_folders(self) -> list[str]:
        """List the data folders that the current version does not reference, for a retention policy to expire.

        Call only while no write is in progress, because uncommitted folders are also unreferenced.
        """
        write_dirs = [f"data/{name}" for name in self._root.names_in("data")]
        unreferenced = {
            folder
            for path in write_dirs
            for folder in self._partitions(path).values() or [path]
        }
        commit = self.current()
        unreferenced = unreferenced.difference(
            commit.folders.values(), *commit.amendments.values()
        )
        return [f"{self._root.path}/{folder}" for folder in sorted(unreferenced)]

    def _conform(self, df: DataFrame) -> DataFrame:
        """Select and cast columns to match the table schema. A null key fails the write."""
        exprs = {
            name: f"CAST({name} AS {sql_type})"
            for name, sql_type in self.spec.columns.items()
        }
        for name in self.spec.key:
            exprs[name] = (
                f"coalesce({exprs[name]}, raise_error('{self.spec.name}.{name} cannot be null'))"
            )
        return df.selectExpr(*(f"{expr} AS {name}" for name, expr in exprs.items()))

    def _scan(self, folders: Sequence[str], *extra_columns: str) -> DataFrame:
        reader = self.spark.read.schema(self.spec.ddl).option(
            "basePath", f"{self._root.path}/data"
        )
        paths = [f"{self._root.path}/{folder}" for folder in folders]
        return reader.parquet(*paths).selectExpr(*self.spec.columns, *extra_columns)

    def _rows(
        self, commit: Commit, dates: Iterable[date | str] | None = None
    ) -> DataFrame:
        partition_col = self.spec.partition_by
        if partition_col is None and dates is not None:
            raise ValueError(f"{self.spec.name} is not partitioned by date")
        partitions = sorted(
            {*commit.folders, *commit.amendments}
            if dates is None
            else set(map(str, dates))
        )
        folders = [commit.folders[p] for p in partitions if commit.folders.get(p)]

        dfs = [self._scan(folders)] if folders else []
        if commit.adopted and _UNPARTITIONED_KEY not in commit.folders:
            external_df = (
                self.spark.read.schema(self.spec.ddl)
                .parquet(commit.adopted)
                .selectExpr(*self.spec.columns)
            )
            if dates is not None:
                external_df = external_df.filter(
                    on_dates(
                        partition_col,
                        [p for p in partitions if p not in commit.folders],
                    )
                )
            elif commit.folders:
                external_df = external_df.filter(
                    ~on_dates(partition_col, commit.folders)
                )
            dfs.append(external_df)
        if not dfs:
            return self.spark.sql(
                f"SELECT inline(CAST(array() AS ARRAY<STRUCT<{self.spec.ddl}>>)) LIMIT 0"
            )
        df = dfs[0] if len(dfs) == 1 else dfs[0].unionByName(dfs[1])
        delta_partitions = [p for p in partitions if p in commit.amendments]
        return (
            upsert(df, self._amendments(commit, delta_partitions), self.spec.key)
            if delta_partitions
            else df
        )

    def _amendments(self, commit: Commit, partitions: Sequence[str]) -> DataFrame:
        deltas_df = self._scan(
            [folder for p in partitions for folder in commit.amendments[p]], "write"
        )
        return get_latest_per_key(deltas_df, self.spec.key, ["write"]).drop("write")

    def _compacted(self, commit: Commit, partitions: Sequence[str]) -> Commit:
        """Compact the given partitions: merge large deltas into the base, and numerous small ones into one delta."""
        if to_rewrite := [p for p in partitions if self._has_outgrown(commit, p)]:
            df = self._rows(commit, to_rewrite if self.spec.partition_by else None)
            commit = commit.with_rewritten(self._write(commit, df))
        if fragmented := [
            p for p in partitions if len(commit.amendments.get(p, [])) > _MAX_AMENDMENTS
        ]:
            compacted_folders = self._write(
                commit, self._amendments(commit, fragmented)
            )
            commit = replace(
                commit,
                amendments=commit.amendments
                | {p: [compacted_folders[p]] for p in fragmented},
            )
        return commit

    def _has_outgrown(self, commit: Commit, partition: str) -> bool:
        """Return whether a partition needs a rewrite. External partitions have no known size, so use delta count."""
        if partition not in commit.folders:
            return len(commit.amendments[partition]) > _MAX_AMENDMENTS
        base_size, *delta_sizes = map(self._root.size, commit.folders_of(partition))
        return sum(delta_sizes) >= _MAX_AMENDED_SHARE * base_size

    def _write(self, commit: Commit, df: DataFrame) -> dict[str, str]:
        """Write ``df`` to a new folder that sorts after those of ``commit``, and return each partition's folder."""
        folder = f"data/write=w{commit.version + 1:010d}-{uuid4().hex}"
        writer = df.write
        if partition_col := self.spec.partition_by:
            # Rebalancing coalesces small hash buckets into one file and splits large ones across tasks.
            bucket = F.expr(
                f"pmod(hash({', '.join(self.spec.key)}), {_SHARES_PER_DATE})"
            )
            writer = (
                df.withColumn("_share", bucket)
                .hint("rebalance", partition_col, "_share")
                .drop("_share")
                .write
            )
            writer = writer.partitionBy(partition_col)
        writer.parquet(f"{self._root.path}/{folder}")
        return self._partitions(folder)

    def _partitions(self, folder: str) -> dict[str, str]:
        if self.spec.partition_by is None:
            return {_UNPARTITIONED_KEY: folder}
        prefix = f"{self.spec.partition_by}="
        partition_dirs = [
            name for name in self._root.names_in(folder) if name.startswith(prefix)
        ]
        return {
            name.removeprefix(prefix): f"{folder}/{name}" for name in partition_dirs
        }

    @staticmethod
    def _commit_file(version: int) -> str:
        return f"commits/{version:010d}.json"

    def _commit(self, version: int) -> Commit:
        return (
            Commit(**json.loads(self._root.read_text(self._commit_file(version))))
            if version
            else Commit()
        )

    def _advance(
        self, commit: Commit, new_folders: dict[str, str | None], metadata: dict | None
    ) -> None:
        self._publish(
            replace(
                commit.with_rewritten(new_folders),
                version=commit.version + 1,
                note=metadata or {},
            )
        )

    def _publish(self, commit: Commit) -> None:
        self._root.publish_text(
            self._commit_file(commit.version), json.dumps(asdict(commit))
        )
