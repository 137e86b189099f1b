"""Crash-safe output tables with atomic replace, append and merge operations."""

import json
from bisect import bisect
from collections.abc import Iterable, Sequence
from itertools import count
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tillwright.functions.frames import join_lookup
from tillwright.schemas import DATE, NUMBER, SchemaError, require_columns
from tillwright.sources.files import Folder

# Each load adds read overhead, so a day partition with more loads than this is compacted into one.
MAX_LOADS = 16
# A load contains appended rows, upserted rows, or tombstones (keys to delete).
_ADDED, _MERGED, _CLEARED = _KINDS = "added", "merged", "cleared"


class _Commit(NamedTuple):
    """Table snapshot after a write. ``days`` maps each partition folder name to its (load ID, kind) pairs."""

    schema: dict
    key: list[str]
    day: str | None
    days: dict[str, list[tuple[int, str]]]
    last_load: int
    bookmark: Any


class Table:
    """A merge-on-read Parquet table stored as numbered loads, each partitioned by day.

    Overwriting in place would lose rows if the job failed between delete and rename, and would rewrite a whole day
    partition for all stores to update one drawer. Instead, each write adds a load containing only its own rows, which
    becomes visible once its commit file exists. Files are never deleted, so a DataFrame from ``read`` stays valid
    after later writes. Partitions are independent: reads join, and compaction rewrites, only the affected days.

    ``day`` is the partition expression and defaults to the business date if the table has one; ``None`` leaves the
    table unpartitioned. A merge replaces existing rows with the same day and ``key``, except rows with a null business
    date or key. A ``bookmark`` is any JSON value that records how much of the input has been processed.
    Only a single writer per table is supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        day: str | None = "dt",
    ):
        self.spark = spark
        self.key = list(key)
        self._day = day
        self._folder = Folder(spark, path)
        self._commits = self._folder.child("commits")

    def exists(self) -> bool:
        return self._last() is not None

    def bookmark(self) -> Any:
        """Return the bookmark of the latest commit."""
        return commit.bookmark if (commit := self._last()) else None

    def read(self, with_day: bool = False) -> DataFrame:
        """Read the latest snapshot with its stored schema. ``with_day`` adds the derived partition column ``dt``."""
        if not (commit := self._last()):
            raise FileNotFoundError(f"Nothing has been written to {self._folder.path}")
        return self._rows(commit, commit.days, with_day)

    def replace(self, df: DataFrame, *, bookmark: Any = None) -> None:
        """Overwrite the table with ``df``."""
        day = None if self._day == "dt" and "dt" not in df.columns else self._day
        last_load = commit.last_load if (commit := self._last()) else 0
        empty_commit = _Commit(
            df.schema.jsonValue(), self.key, day, {}, last_load, bookmark
        )
        self._commit(self._with_load(empty_commit, df, _ADDED))

    def append(self, df: DataFrame, *, bookmark: Any = None) -> None:
        """Append ``df`` without changing existing rows. Raises ``SchemaError`` on a schema mismatch."""
        self._extend(df, {_ADDED: df}, bookmark)

    def merge(
        self, df: DataFrame, covering: DataFrame | None = None, *, bookmark: Any = None
    ) -> None:
        """Upsert ``df``, replacing existing rows with the same key.

        If ``covering`` is given, delete the rows matching its keys instead and then append ``df``, so a key with no
        new rows is removed.
        """
        if not self.key or ((commit := self._last()) and commit.key != self.key):
            raise ValueError(
                f"Merges into {self._folder.path} need a key, and always the same one"
            )
        self._extend(
            df,
            {_MERGED: df} if covering is None else {_CLEARED: covering, _ADDED: df},
            bookmark,
        )

    def superseded(self) -> list[str]:
        """List folders the latest commit does not reference. A retention policy may delete them while no job runs."""
        commit = self._last()
        active_paths = (
            set(self._paths(commit, commit.days, _KINDS)) if commit else set()
        )
        load_dirs = (
            self._folder.child(name)
            for name in self._folder.names()
            if name.startswith("_load=")
        )
        return sorted(
            {
                f"{load_dir.path}/{day}"
                for load_dir in load_dirs
                for day in _list_day_partitions(load_dir) or [""]
            }
            - active_paths
        )

    def _extend(
        self, df: DataFrame, loads: dict[str, DataFrame], bookmark: Any
    ) -> None:
        if not (commit := self._last()):
            return self.replace(df, bookmark=bookmark)
        table_schema = StructType.fromJson(commit.schema)
        require_columns(df.schema, table_schema, f"load for {self._folder.path}")
        if extra_columns := sorted(set(df.columns) - set(table_schema.names)):
            raise SchemaError(
                f"{self._folder.path} has no column {', '.join(extra_columns)}"
            )

        for kind, load_df in loads.items():
            commit = self._with_load(commit, load_df, kind)
        if days_to_compact := {
            day for day, day_loads in commit.days.items() if len(day_loads) > MAX_LOADS
        }:
            other_days = {
                day: day_loads
                for day, day_loads in commit.days.items()
                if day not in days_to_compact
            }
            commit = self._with_load(
                commit._replace(days=other_days),
                self._rows(commit, days_to_compact),
                _ADDED,
            )
        self._commit(commit._replace(bookmark=bookmark))

    def _with_load(self, commit: _Commit, df: DataFrame, kind: str) -> _Commit:
        # Skip the IDs of uncommitted loads left behind by interrupted writes.
        load_id = next(
            load_id
            for load_id in count(commit.last_load + 1)
            if not self._folder.has(f"_load={load_id}")
        )
        load_dir = self._folder.child(f"_load={load_id}")
        if commit.day not in ("dt", None):
            df = df.withColumn("dt", expr(f"coalesce({commit.day}, DATE '1970-01-01')"))
        if kind == _CLEARED:
            df = df.select(*_get_full_key(commit)).distinct()
        if commit.day:
            # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
            df.hint("rebalance", "dt").write.partitionBy("dt").parquet(load_dir.path)
        else:
            df.write.parquet(load_dir.path)

        days = dict(commit.days)
        for day in _list_day_partitions(load_dir) if commit.day else [""]:
            if day in days:
                days[day] = [*days[day], (load_id, kind)]
            elif kind != _CLEARED:
                days[day] = [(load_id, _ADDED)]
        return commit._replace(days=days, last_load=load_id)

    def _rows(
        self, commit: _Commit, days: Iterable[str], with_day: bool = False
    ) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        columns = list(dict.fromkeys(schema.names + ["dt"] * with_day))
        if commit.day and "dt" not in schema.names:
            schema.add("dt", DATE)
        reader = self.spark.read.schema(schema.add("_load", NUMBER)).option(
            "basePath", self._folder.path
        )

        def read_partitions(partitions: Iterable[str], *kinds: str) -> DataFrame:
            paths = self._paths(commit, partitions, kinds)
            return (
                reader.parquet(*paths)
                if paths
                else self.spark.createDataFrame([], schema).limit(0)
            )

        merged_days = {
            day for day in days if any(kind != _ADDED for _, kind in commit.days[day])
        }
        df = read_partitions(set(days) - merged_days, _ADDED).select(*columns)
        if merged_days:
            key = _get_full_key(commit)
            latest_loads_df = (
                read_partitions(merged_days, _MERGED, _CLEARED)
                .groupBy(*key)
                .agg(F.max("_load").alias("_newest"))
            )
            versions_df = join_lookup(
                read_partitions(merged_days, _ADDED, _MERGED),
                latest_loads_df,
                key,
                "left",
            )
            df = df.union(
                versions_df.where("_newest IS NULL OR _load >= _newest").select(
                    *columns
                )
            )
        return df

    def _paths(
        self, commit: _Commit, days: Iterable[str], kinds: Sequence[str]
    ) -> list[str]:
        loads = (
            (load_id, day)
            for day in sorted(days)
            for load_id, kind in commit.days[day]
            if kind in kinds
        )
        return [f"{self._folder.path}/_load={load_id}/{day}" for load_id, day in loads]

    def _last(self) -> _Commit | None:
        commit_json = self._commits.read_note(str(self._n_commits()))
        return _Commit(**json.loads(commit_json)) if commit_json else None

    def _commit(self, commit: _Commit) -> None:
        self._commits.write_note(
            str(self._n_commits() + 1), json.dumps(commit._asdict())
        )

    def _n_commits(self) -> int:
        """Count commits by exponential search to avoid listing a long history. IDs are contiguous and start at 1."""
        upper_bound = next(
            2**power for power in count() if not self._commits.has(str(2**power))
        )
        return bisect(
            range(1, upper_bound),
            False,
            upper_bound // 2,
            key=lambda commit_id: not self._commits.has(str(commit_id)),
        )


def _get_full_key(commit: _Commit) -> list[str]:
    return list(dict.fromkeys(commit.key + ["dt"] * bool(commit.day)))


def _list_day_partitions(load_dir: Folder) -> list[str]:
    return [name for name in load_dir.names() if name.startswith("dt=")]
