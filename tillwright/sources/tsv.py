"""Export to the back-office TSV format, which repeats the header before every row."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillwright.functions.sql import exprs, identifier, literal
from tillwright.sources.files import Folder


def with_tsv_record(
    df: DataFrame, headers: Mapping[str, str] | None = None
) -> DataFrame:
    """Add a ``record`` column to a flat DataFrame, containing a header line and a value line, each terminated by LF.

    ``headers`` maps the columns to export to their header names; by default all are exported under their own names.
    Nulls are written as empty strings, and values are not quoted or escaped.
    """
    return df.select(
        "*", *exprs(record=rf"concat({_build_record_expr(df, headers)}, '\n')")
    )


def export_tsv(
    df: DataFrame, path: str, headers: Mapping[str, str] | None = None
) -> str:
    """Write ``df`` as UTF-8 text files to the next numbered folder under ``path`` and return that folder's path.

    Records use the ``with_tsv_record`` format and are never split across files. The latest folder containing a
    ``_SUCCESS`` file is the current export.
    """
    export_ids = (
        int(name) for name in Folder(df.sparkSession, path).names() if name.isdigit()
    )
    export_path = f"{path}/{max(export_ids, default=0) + 1:06}"
    df.selectExpr(_build_record_expr(df, headers)).write.text(export_path, lineSep="\n")
    return export_path


def _build_record_expr(df: DataFrame, headers: Mapping[str, str] | None) -> str:
    headers = headers or {name: name for name in df.columns}
    header_sql = literal("\t".join(headers.values()) + "\n")
    values_sql = ", ".join(
        f"coalesce(CAST({identifier(name)} AS STRING), '')" for name in headers
    )
    return rf"concat({header_sql}, concat_ws('\t', {values_sql}))"
