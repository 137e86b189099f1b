"""Read till tables from per-store Parquet folders and databases."""

import math
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructField, StructType

from tillwright.functions.frames import union_all
from tillwright.functions.sql import array, exprs, literal
from tillwright.schemas import NUMBER, TEXT, SchemaError, require_columns
from tillwright.session import checkpointed, get_shared_folder
from tillwright.sources.database import Database, read_table
from tillwright.sources.files import Folder, resolve_arrow_path
from tillwright.sources.table import Table
from tillwright.sources.till_names import (
    TILL_COLUMNS,
    TILL_TABLES,
    till_schema,
    with_standard_names,
)

_MAX_STORES_IN_MESSAGE = 1000
_STORES_PER_TASK = 500
_ROWS_PER_TASK = 1_000_000
_ROWS_PER_BATCH = 20_000
# Opening a file takes about as long as reading this many rows.
_FILE_OPEN_COST_ROWS = 500
_IGNORED_FILE_PATTERN = re.compile(r"\..*|_[^=]*|.*\._COPYING_", re.DOTALL)
# The listing has one entry per row group of a valid file, and a single entry for any other file.
_LISTING_SCHEMA = StructType(
    [StructField(name, TEXT) for name in ("store", "table", "path", "problem")]
    + [StructField(name, NUMBER) for name in ("row_group", "first_row", "n_rows")]
)


class StoreSourceError(SchemaError):
    """Raised when store sources are missing, unreadable or do not match the expected schema."""


class StoreFolders:
    """Reader for the till tables that stores upload as Parquet files to ``root/store=<code>/``.

    Each store folder has one ``table=<till table name>`` subfolder per table, unless ``only`` is set, in which case
    all its files belong to that table. Folders of stores rejected by the ``wanted`` predicate are never opened.

    A chain uploads many small files, which Spark's file reader would list again for each table, collecting the
    listing on the driver. Here the driver lists only the store folder names. Tasks list each folder once, validate
    the Parquet footers and later read by row group, so large stores are split across tasks and small ones share a task.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        only: str | None = None,
        wanted: Callable[[str], bool] = lambda _: True,
    ):
        self._spark = spark
        self._uri = Folder(spark, root).uri()
        self._tables = [only] if only else list(TILL_TABLES)
        self._files = checkpointed(_listing(spark, self._uri, only, wanted))

    def stores(self) -> DataFrame:
        """Return the stores that have uploaded at least one file."""
        return self._files.select("store").distinct()

    def problems(self, stores_df: DataFrame) -> DataFrame:
        """Return ``store`` and ``problem`` for each invalid file and missing table of the stores in ``stores_df``."""
        table_names = [TILL_TABLES[table] for table in self._tables]
        invalid_df = (
            self._files.where("problem IS NOT NULL")
            .join(stores_df, "store", "left_semi")
            .select("store", "problem")
        )
        expected_df = stores_df.selectExpr(
            "store", f"explode({array(map(literal, table_names))}) AS table"
        )
        label_expr = "'source'" if len(table_names) == 1 else "'table ' || table"
        missing_df = expected_df.subtract(self._files.select("store", "table"))
        return invalid_df.unionByName(
            missing_df.selectExpr(
                "store", f"'its ' || {label_expr} || ' is missing' AS problem"
            )
        )

    def read(self, table: str, with_position: bool = False) -> DataFrame:
        """Read ``table`` for all stores, using the standard column names.

        ``with_position`` adds ``file_name`` and ``row_index``. An invalid file fails the read, so check
        ``problems`` first.
        """
        uri = self._uri
        columns = till_schema(table).names
        schema = till_schema(table).add("Store", TEXT)
        position_fields = (
            {"file_name": TEXT, "row_index": NUMBER} if with_position else {}
        )
        for name, data_type in position_fields.items():
            schema.add(name, data_type)
        arrow_schema = to_arrow_schema(schema)

        def read_row_groups(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, _ = resolve_arrow_path(uri)
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                if entry["problem"]:
                    raise StoreSourceError(entry["problem"])
                offset = entry["first_row"]
                with fs.open_input_file(entry["path"]) as file:
                    row_groups = [entry["row_group"]]
                    for rows in _open_parquet(file).iter_batches(
                        _ROWS_PER_BATCH, row_groups, columns, use_threads=False
                    ):
                        arrays = [
                            *rows.select(columns).columns,
                            _repeat_string(entry["store"], len(rows)),
                        ]
                        if with_position:
                            arrays.append(
                                _repeat_string(
                                    entry["path"].rpartition("/")[2], len(rows)
                                )
                            )
                            arrays.append(
                                pa.array(range(offset, offset + len(rows)), pa.int64())
                            )
                        offset += len(rows)
                        yield pa.record_batch(arrays, schema=arrow_schema)

        row_groups_df = self._files.where(
            f"table = {literal(TILL_TABLES[table])} AND (n_rows > 0 OR problem IS NOT NULL)"
        )
        (total_cost,) = row_groups_df.selectExpr(
            f"coalesce(sum(n_rows + {_FILE_OPEN_COST_ROWS}), 0)"
        ).first()
        row_groups_df = row_groups_df.repartition(
            _compute_task_count(self._spark, total_cost, _ROWS_PER_TASK),
            "path",
            "row_group",
        )
        df = row_groups_df.mapInArrow(
            lambda batches: _coalesce_batches(read_row_groups(batches)), schema
        )
        return with_standard_names(df, table, list(position_fields))


def scan_stores(
    spark: SparkSession, root: str, table: str, stores_df: DataFrame | None = None
) -> DataFrame:
    """Read one till table for all stores from the Parquet files under ``root/store=<code>/``.

    Raises ``StoreSourceError`` listing stores with invalid files, and stores in ``stores_df`` with no files.
    """
    folders = StoreFolders(spark, root, only=table)
    expected_df = (
        folders.stores()
        if stores_df is None
        else folders.stores().union(stores_df.select("store")).distinct()
    )
    raise_on_store_errors(
        folders.problems(expected_df),
        f"{get_shared_folder(spark)}/source-problems-{uuid.uuid4().hex}",
    )
    return folders.read(table)


def raise_on_store_errors(errors_df: DataFrame, report_path: str) -> None:
    """If ``errors_df`` has rows, write them to a table at ``report_path`` and raise an error listing affected stores."""
    errors_df = checkpointed(errors_df)
    if errors_df.isEmpty():
        return
    Table(errors_df.sparkSession, report_path).replace(errors_df)
    summary_df = errors_df.groupBy("store").agg(
        *exprs(first="min(problem)", more="count(*) - 1")
    )
    displayed_rows = summary_df.orderBy("store").take(_MAX_STORES_IN_MESSAGE)
    lines = [
        f"store {store}: {error}" + f" (and {n_more} more)" * bool(n_more)
        for store, error, n_more in displayed_rows
    ]
    header = f"{summary_df.count()} stores have faulty sources. {report_path} lists every problem; here are {len(displayed_rows)}:"
    raise StoreSourceError("\n".join([header, *lines]))


def scan_store_databases(
    spark: SparkSession, databases: Mapping[str, Database], table: str
) -> DataFrame:
    """Read one till table directly from the given store databases, with one task per store.

    The query plan grows with the number of stores, so use this to re-read a few stores and use file uploads for a
    whole chain.
    """
    store_dfs = []
    for store, database in databases.items():
        try:
            store_dfs.append(read_table(spark, database, table, store=store))
        except Exception as error:
            raise StoreSourceError(
                f"store {store}: its {table} table cannot be read"
            ) from error
    return union_all(store_dfs)


def _listing(
    spark: SparkSession, uri: str, only: str | None, wanted: Callable[[str], bool]
) -> DataFrame:
    table_by_folder = {f"table={name}": table for table, name in TILL_TABLES.items()}
    schema = to_arrow_schema(_LISTING_SCHEMA)

    def list_store_entries(fs: FileSystem, folder: str, store: str) -> Iterator[dict]:
        for file in fs.get_file_info(FileSelector(folder, recursive=True)):
            path_parts = file.path.removeprefix(f"{folder}/").split("/")
            if _is_data_file(file, path_parts):
                table = only or table_by_folder.get(path_parts[0])
                entry = {
                    "store": store,
                    "table": TILL_TABLES.get(table),
                    "path": file.path,
                }
                row_groups = (
                    _read_row_group_metadata(fs, file.path, table) if table else []
                )
                yield from [entry | row_group for row_group in row_groups] or [entry]

    def scan_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_arrow_path(uri)
        for batch in batches:
            listings = (
                list_store_entries(fs, f"{root}/{name}", _parse_store_code(name))
                for name in batch["folder"].to_pylist()
            )
            yield pa.RecordBatch.from_pylist(
                [entry for listing in listings for entry in listing], schema
            )

    fs, root = resolve_arrow_path(uri)
    root_entries = fs.get_file_info(FileSelector(root, allow_not_found=True))
    names = (
        entry.base_name for entry in root_entries if entry.type == FileType.Directory
    )
    names = [
        name
        for name in names
        if name.startswith("store=") and wanted(_parse_store_code(name))
    ]
    folders_df = spark.createDataFrame(
        pa.table({"folder": pa.array(names, pa.string())})
    )
    return folders_df.repartition(
        _compute_task_count(spark, len(names), _STORES_PER_TASK), "folder"
    ).mapInArrow(scan_folders, _LISTING_SCHEMA)


def _parse_store_code(folder: str) -> str:
    """Unescape the store code in a Spark partition folder name, mapping the default partition to an empty code."""
    code = folder.removeprefix("store=")
    if code == "__HIVE_DEFAULT_PARTITION__":
        return ""
    return re.sub("%([0-9A-Fa-f]{2})", lambda match: chr(int(match[1], 16)), code)


def _is_data_file(file: FileInfo, path_parts: list[str]) -> bool:
    """Return whether this is a data file. Like Spark, exclude marker, hidden, partially copied and empty files."""
    return (
        file.is_file
        and file.size > 0
        and not any(map(_IGNORED_FILE_PATTERN.fullmatch, path_parts))
    )


def _read_row_group_metadata(fs: FileSystem, path: str, table: str) -> list[dict]:
    """Return each row group's index, row offset and row count, or a single ``problem`` entry for an invalid file."""
    try:
        with fs.open_input_file(path) as file:
            footer = _open_parquet(file)
            columns = tuple(
                (column.name, column.type) for column in footer.schema_arrow
            )
    except pa.ArrowInvalid:
        return [{"problem": f"{path}: not a Parquet file"}]
    try:
        require_columns(*_get_actual_and_expected_schemas(columns, table), path)
    except SchemaError as error:
        return [{"problem": str(error)}]
    row_counts = [
        footer.metadata.row_group(index).num_rows
        for index in range(footer.num_row_groups)
    ]
    row_ranges = enumerate(zip(accumulate(row_counts, initial=0), row_counts))
    return [
        {"row_group": index, "first_row": offset, "n_rows": n_rows}
        for index, (offset, n_rows) in row_ranges
    ]


@lru_cache(maxsize=64)
def _get_actual_and_expected_schemas(
    columns: tuple[tuple[str, pa.DataType], ...], table: str
) -> tuple[StructType, StructType]:
    """Return a file's actual and expected Spark schemas. Cached because nearly all files of a table share a schema."""
    arrow_schema = pa.schema(
        [
            (name, data_type)
            for name, data_type in columns
            if name in TILL_COLUMNS[table].values()
        ]
    )
    return from_arrow_schema(arrow_schema, prefer_timestamp_ntz=True), till_schema(
        table
    )


def _open_parquet(file: pa.NativeFile) -> pq.ParquetFile:
    return pq.ParquetFile(file, coerce_int96_timestamp_unit="us")


def _repeat_string(text: str, times: int) -> pa.Array:
    return pa.repeat(pa.scalar(text, pa.string()), times)


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine small record batches to reduce the fixed per-batch overhead of passing them to Spark."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= _ROWS_PER_BATCH:
            yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
            buffer, n_rows = [], 0
    if buffer:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


def _compute_task_count(
    spark: SparkSession, total_cost: int, cost_per_task: int
) -> int:
    """Return the number of tasks needed to process ``total_cost`` at ``cost_per_task`` each.

    Small workloads use up to one task per core, provided each task gets at least a tenth of ``cost_per_task``.
    """
    min_tasks = min(
        spark.sparkContext.defaultParallelism, 10 * total_cost // cost_per_task
    )
    return max(math.ceil(total_cost / cost_per_task), min_tasks, 1)
