"""Incremental reads of the till rows that a job has not yet processed."""

import uuid
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame

from tillwright.functions.frames import union_all
from tillwright.functions.sql import exprs, literal
from tillwright.sources.inputs import InputTables, Tills

_FILE_KEY = ["source", "path", "length", "modified_at"]


class IncrementalSource:
    """Reader for till rows added since the file manifest named by ``bookmark``, up to the optional ``until`` cutoff.

    Progress is tracked per file rather than with a global watermark, so a feed may lag or deliver old rows at any time.
    The new manifest is written to ``folder`` and takes effect once the job saves the new ``bookmark`` with its results.
    """

    def __init__(
        self,
        inputs: InputTables,
        folder: str,
        bookmark: str | None,
        until: datetime | None = None,
    ):
        self._inputs = inputs
        self._folder = folder
        self._previous = bookmark
        self._until = until or datetime.max

    @cached_property
    def bookmark(self) -> str:
        """The name of the new file manifest, which is written on first access."""
        listings = (
            self._inputs.files(name).select("*", *exprs(source=literal(name)))
            for name in Tills._fields
        )
        files = union_all(listings).selectExpr(*_FILE_KEY, "true AS present")
        if self._previous is None:
            files = files.selectExpr("*", "CAST(NULL AS TIMESTAMP_NTZ) AS since")
        else:
            previous_files = (
                self._listing(self._previous)
                .where("present")
                .selectExpr(*_FILE_KEY, "until AS since")
            )
            files = files.join(previous_files, _FILE_KEY, "full")
        name = uuid.uuid4().hex
        manifest = files.selectExpr(
            "*", f"greatest(since, {literal(self._until)}) AS until"
        )
        manifest.hint("rebalance").write.parquet(f"{self._folder}/{name}")
        return name

    @cached_property
    def starts_over(self) -> bool:
        """Whether a full reload is needed because a processed file was modified or deleted, e.g. by compaction."""
        return not self._listing(self.bookmark).where("present IS NULL").isEmpty()

    def tills(self) -> Tills:
        """Return the new rows of each till table, without opening fully processed files."""
        return Tills(*map(self._new_rows, Tills._fields))

    def _listing(self, name: str) -> DataFrame:
        return self._inputs.spark.read.parquet(f"{self._folder}/{name}")

    @cached_property
    def _pending(self) -> list:
        """The paths of files not yet fully processed, collected to the driver, where the scan needs them anyway."""
        since = (
            literal(datetime.min)
            if self.starts_over
            else f"coalesce(since, {literal(datetime.min)})"
        )
        files = (
            self._listing(self.bookmark)
            .where("present")
            .selectExpr("source", "path", f"{since} AS since", "until")
        )
        pending_groups = files.where("since < until").groupBy(
            "source", "since", "until"
        )
        return pending_groups.agg(*exprs(paths="collect_list(path)")).collect()

    def _new_rows(self, name: str) -> DataFrame:
        dfs = [
            self._inputs.read(name, paths).where(
                f"loaded_at >= {literal(since)} AND loaded_at < {literal(until)}"
            )
            for source, since, until, paths in self._pending
            if source == name
        ]
        return union_all(dfs or [self._inputs.read(name).limit(0)])
