"""Ingest raw till data from store folders and databases into the central staging tables."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tillwright.functions.dates import date_argument
from tillwright.functions.frames import union_all
from tillwright.functions.sql import array, literal
from tillwright.jobs.extraction import StagingArea
from tillwright.operators.selection import select_drawers
from tillwright.operators.staging import TillAggregates, stage_totals, till_totals
from tillwright.schemas import STORE_DAY_KEY, SchemaError
from tillwright.session import checkpointed, run_concurrently
from tillwright.sources.database import Database, read_table, read_totals
from tillwright.sources.inputs import Tills
from tillwright.sources.stores import StoreFolders, raise_on_store_errors
from tillwright.sources.till_names import TILL_TABLES

_SETTING_COLUMNS = ("store", "field_id", "field_value")


def ingest_store_sources(
    spark: SparkSession,
    output: str,
    sources: str | None = None,
    databases: Mapping[str, Database] | None = None,
    store: str | None = None,
    day: date | str | None = None,
    expected: Sequence[str] = (),
) -> StagingArea:
    """Stage till data from store folders and databases, optionally filtered to one store or day.

    ``sources`` contains one folder per store, in the ``StoreFolders`` layout. Stores in ``databases`` are read from
    their database instead, with aggregation pushed down. Staged data is overwritten only for the store-days found
    and the requested ``day``. If any store's source is invalid, or an ``expected`` store's is missing, nothing is
    staged, the errors are written to ``source_problems``, and ``StoreSourceError`` is raised.
    """
    day = None if day is None else date_argument(day)
    databases = {
        code: database
        for code, database in (databases or {}).items()
        if store in (None, code)
    }
    db_stores = _create_store_codes_df(spark, list(databases))

    def should_read_folder(code: str) -> bool:
        return store in (None, code) and code not in databases

    folders = (
        StoreFolders(spark, sources, wanted=should_read_folder) if sources else None
    )
    file_stores = _create_store_codes_df(spark, expected if store is None else [store])
    if folders and store is None:
        file_stores = file_stores.union(folders.stores())
    file_stores = checkpointed(file_stores.subtract(db_stores))

    file_errors = (
        folders.problems(file_stores)
        if folders
        else file_stores.selectExpr("*", "'its source is missing' AS problem")
    )
    raise_on_store_errors(
        union_all([file_errors, *_check_databases(spark, databases)]),
        f"{output}/source_problems",
    )
    source_tables = [
        _read_from_database(spark, code, database, day)
        for code, database in databases.items()
    ]
    if not file_stores.isEmpty():
        source_tables.append(_read_from_folders(folders, day))
    if not source_tables:
        raise FileNotFoundError(f"No store has a database or a folder in {sources}")

    # Checkpoint so each source is read once: both the staging tables and their store-days derive from these totals.
    *totals, settings = run_concurrently(
        spark,
        *(partial(checkpointed, union_all(tables)) for tables in zip(*source_tables)),
    )
    stores = file_stores.union(db_stores)
    store_days = union_all(df.select(*STORE_DAY_KEY) for df in totals)
    if day is not None:
        store_days = stores.selectExpr("store", f"{literal(day)} AS dt")
    staging_area = StagingArea(spark, output)
    staging_area.load(
        stage_totals(TillAggregates(*totals), settings),
        lambda table, df: table.merge(
            df, covering=store_days if "dt" in table.key else stores
        ),
    )
    return staging_area


def _create_store_codes_df(spark: SparkSession, stores: Sequence[str]) -> DataFrame:
    return spark.sql(
        f"SELECT explode(CAST({array(map(literal, stores))} AS ARRAY<STRING>)) AS store"
    )


def _read_from_folders(folders: StoreFolders, day: date | None) -> list[DataFrame]:
    tills = Tills(*map(folders.read, Tills._fields)).transform(
        select_drawers, None, day
    )
    settings = folders.read("store_params", with_position=True)
    seq_expr = "bigint(row_number() OVER (PARTITION BY store ORDER BY file_name, row_index)) AS seq"
    return [*till_totals(tills), settings.selectExpr(seq_expr, *_SETTING_COLUMNS)]


def _read_from_database(
    spark: SparkSession, store: str, database: Database, day: date | None
) -> list[DataFrame]:
    totals = TillAggregates(**read_totals(spark, database, store, day))
    settings = read_table(spark, database, "store_params", store=store)
    return [
        *totals,
        settings.selectExpr("monotonically_increasing_id() AS seq", *_SETTING_COLUMNS),
    ]


def _check_databases(
    spark: SparkSession, databases: Mapping[str, Database]
) -> list[DataFrame]:
    """Return schema and read errors per table. Connection error details are omitted, as they may leak credentials."""

    def get_table_error(store: str, table: str) -> str | None:
        try:
            read_table(spark, databases[store], table, store=store)
        except SchemaError as error:
            return str(error)
        except (Py4JJavaError, PySparkException):
            return f"its table {TILL_TABLES[table]} cannot be read"
        return None

    store_tables = [(store, table) for store in databases for table in TILL_TABLES]
    results = zip(
        store_tables,
        run_concurrently(
            spark,
            *(partial(get_table_error, *store_table) for store_table in store_tables),
        ),
    )
    return [
        _create_store_codes_df(spark, [store]).selectExpr(
            "*", f"{literal(message)} AS problem"
        )
        for (store, _), message in results
        if message
    ]
