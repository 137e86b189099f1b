"""Readers that enforce the declared schemas of the landed input tables."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillwright.schemas import SCHEMAS, require_columns
from tillwright.sources.files import Folder


class Tills(NamedTuple):
    """The four tables populated by the tills."""

    payments: DataFrame
    payouts: DataFrame
    invoices: DataFrame
    action_log: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return self._asdict()

    def transform(self, func: Callable[..., DataFrame], *args: object) -> "Tills":
        """Apply the same transformation, such as a filter, to all four tables."""
        return Tills(*(func(table, *args) for table in self))

    def where(self, condition: str) -> "Tills":
        return Tills(*(table.where(condition) for table in self))


@dataclass(frozen=True)
class InputTables:
    """Reader for tables stored in ``folder`` as ``<name>.parquet``: a file, or a folder optionally partitioned by ``dt``.

    ``files_per_batch`` limits the number of files per streaming micro-batch; by default all new files are read.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int | None = None

    def read(self, name: str, files: Sequence[str] | None = None) -> DataFrame:
        """Read a table's declared columns from the given ``files``, or from all its files by default.

        Raises ``SchemaError`` if any column is missing or has the wrong type.
        """
        self._check(name)
        reader = self.spark.read.schema(SCHEMAS[name])
        paths = [self._path(name)]
        if files is not None and not Folder(self.spark, self._path(name)).is_file():
            reader = reader.option("basePath", self._path(name))
            paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", file) for file in files]
        return _select_in_schema_order(reader.parquet(*paths), name)

    def files(self, name: str) -> DataFrame:
        """List a table's files with their ``path``, ``length`` and ``modified_at``."""
        self._check(name)
        listing = self.spark.read.format("binaryFile").load(self._path(name))
        return listing.selectExpr(
            "path", "length", "unix_millis(modificationTime) AS modified_at"
        )

    def size(self, *names: str) -> int:
        """Return the total size of the named tables in bytes."""
        return sum(Folder(self.spark, self._path(name)).size() for name in names)

    def tills(self) -> Tills:
        return Tills(*map(self.read, Tills._fields))

    def stream(self, name: str) -> DataFrame:
        """Read a table as a file stream, oldest files first."""
        self._check(name)
        reader = self.spark.readStream.schema(SCHEMAS[name])
        path = self._path(name)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        if Folder(self.spark, path).is_file():
            # The file stream source rejects a single-file path, but accepts a glob that matches only that file.
            path = f"{self.folder}/{{{name}.parquet}}"
        return _select_in_schema_order(reader.parquet(path), name)

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _check(self, name: str) -> None:
        path = self._path(name)
        _validate_schema_once(
            self.spark, name, path, Folder(self.spark, path).modified_at()
        )


def _select_in_schema_order(df: DataFrame, name: str) -> DataFrame:
    """Restore the declared column order, since Spark puts partition columns last."""
    return df if df.columns == SCHEMAS[name].names else df.select(*SCHEMAS[name].names)


@lru_cache(maxsize=64)
def _validate_schema_once(
    spark: SparkSession, name: str, path: str, _modified_at: int
) -> None:
    """Validate the stored schema once per modification time, since Parquet silently reads missing columns as nulls."""
    try:
        stored_schema = spark.read.parquet(path).schema
    except AnalysisException as error:
        no_files_yet = error.getCondition() == "UNABLE_TO_INFER_SCHEMA"
        if not no_files_yet:
            raise
    else:
        require_columns(stored_schema, SCHEMAS[name], path)
