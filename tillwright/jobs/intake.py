"""Ingestion jobs that write valid rows and files to output tables and quarantine invalid ones."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwright.operators.archive import (
    PRINTED_LEVELS,
    parse_saved_reports,
    with_drawer_from_file_name,
    with_reprint,
)
from tillwright.operators.corrections import merge_documents
from tillwright.operators.selection import select_drawers
from tillwright.operators.snapshots import read_snapshots, find_unreadable_files
from tillwright.operators.validation import (
    summarize_validation_results,
    with_validation_result,
)
from tillwright.schemas import DRAWER_KEY
from tillwright.session import checkpointed, run_concurrently
from tillwright.sources.inputs import InputTables, Tills
from tillwright.sources.named_files import list_named_files, with_file_text
from tillwright.sources.table import Table


def validate_till_rows(inputs: InputTables, output: str) -> DataFrame:
    """Split each till table into ``clean/<table>`` and ``quarantine/<table>``, and return a summary by verdict."""
    output_dfs = {}
    for name, df in inputs.tills().by_name().items():
        validated_df = with_validation_result(df, name)
        output_dfs[f"clean/{name}"] = validated_df.where("verdict = 'ok'").drop(
            "verdict"
        )
        output_dfs[f"quarantine/{name}"] = validated_df.where("verdict <> 'ok'")
    tables = _overwrite_tables(inputs, output, output_dfs)

    def read_validated_rows(name: str) -> DataFrame:
        clean_df = tables[f"clean/{name}"].read().selectExpr("*", "'ok' AS verdict")
        return clean_df.unionByName(tables[f"quarantine/{name}"].read())

    return summarize_validation_results(
        {name: read_validated_rows(name) for name in Tills._fields}
    )


def load_archive(inputs: InputTables, output: str) -> Table:
    """Load the saved JSON reports into the typed ``archive`` table and quarantine malformed ones."""
    files_df = inputs.read("saved_reports")
    output_dfs = {
        "archive": read_snapshots(files_df),
        "quarantine/saved_reports": find_unreadable_files(files_df),
    }
    return _overwrite_tables(inputs, output, output_dfs)["archive"]


def import_report_folder(
    spark: SparkSession,
    reports: str,
    output: str,
    store: str | None = None,
    day: date | str | None = None,
    ws: str | None = None,
) -> DataFrame:
    """Upsert a folder of saved JSON reports into ``imported_drawers`` by drawer key.

    Filters are applied to file names, so excluded files are never opened. Files with an invalid name or content are
    quarantined until they load successfully. Returns each file's ``status`` and parsed values.
    """
    selected_df = select_drawers(
        with_drawer_from_file_name(list_named_files(spark, reports)), store, day, ws
    )
    parsed_df = checkpointed(parse_saved_reports(with_file_text(selected_df, reports)))
    valid_df = parsed_df.where("status = 'loaded'")
    invalid_df = parsed_df.where("status <> 'loaded'")
    quarantine = Table(spark, f"{output}/quarantine/report_files", ["file_name"])
    run_concurrently(
        spark,
        partial(
            Table(spark, f"{output}/imported_drawers", DRAWER_KEY).merge,
            valid_df.drop("status", "body"),
        ),
        partial(
            quarantine.merge,
            invalid_df.select("file_name", "status", "body"),
            covering=parsed_df,
        ),
    )
    return parsed_df.drop("body")


def apply_corrections(inputs: InputTables, output: str) -> Table:
    """Patch the saved reports, write them to ``corrected_reports`` and quarantine malformed bodies."""
    merged_df, output_dfs = _merge_corrections(inputs)
    output_dfs["corrected_reports"] = merged_df.select("file_name", "body").where(
        "body IS NOT NULL"
    )
    return _overwrite_tables(inputs, output, output_dfs)["corrected_reports"]


def reprint_saved_reports(inputs: InputTables, output: str) -> Table:
    """Overwrite ``reprints`` with a text receipt for each readable saved report, after applying its patch."""
    merged_df, output_dfs = _merge_corrections(inputs, levels=PRINTED_LEVELS)
    reports_df = merged_df.where("has_saved").selectExpr(
        "file_name", "has_patch AS corrected", "body"
    )
    output_dfs["reprints"] = with_reprint(reports_df)
    return _overwrite_tables(inputs, output, output_dfs)["reprints"]


def _merge_corrections(
    inputs: InputTables, **options: int
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return the merged documents and the bodies to quarantine, the latter keyed by output table name."""
    merged_df = checkpointed(
        merge_documents(
            inputs.read("saved_reports"), inputs.read("report_patches"), **options
        )
    )
    unpivot = "stack(2, 'saved_reports', unreadable_saved, 'report_patches', unreadable_patch) AS (source, body)"
    return merged_df, {
        "quarantine/corrections": merged_df.selectExpr("file_name", unpivot).where(
            "body IS NOT NULL"
        )
    }


def _overwrite_tables(
    inputs: InputTables, output: str, output_dfs: dict[str, DataFrame]
) -> dict[str, Table]:
    """Overwrite the tables concurrently. They are as large as their inputs, so keep input order to avoid a shuffle."""
    tables = {
        name: Table(inputs.spark, f"{output}/{name}", day=None) for name in output_dfs
    }
    run_concurrently(
        inputs.spark,
        *(partial(tables[name].replace, df) for name, df in output_dfs.items()),
    )
    return tables
