"""Executor-side reads and writes of folders with one plain UTF-8 file per document.

Spark's built-in writers cannot set file names, and its readers skip files that are empty or whose name starts with ``_``.
"""

import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tillwright.sources.files import Folder, resolve_arrow_path

# Characters that some file systems disallow in names, plus the percent sign used to escape them.
_UNSAFE_CHARS_PATTERN = r'[\x00-\x1f\x7f%/\\:*?"<>|]'
_MAX_NAME_LENGTH = 255
_FILES_PER_TASK = 500


def escape_file_name(name: str) -> str:
    """Percent-encode unsafe characters as ``%XX``. If the result is too long, replace its middle with a hash."""
    escaped = re.sub(_UNSAFE_CHARS_PATTERN, lambda match: f"%{ord(match[0]):02X}", name)
    if len(escaped.encode()) <= _MAX_NAME_LENGTH and escaped.strip("."):
        return escaped
    return f"{escaped[:36]}~{hashlib.sha256(name.encode()).hexdigest()}{escaped[-5:]}"


def write_named_files(files: DataFrame, folder: str) -> None:
    """Write each row's ``body`` to its ``file_name``, overwriting any file of that name and leaving others intact.

    Each file is written to a temporary path and then renamed, so an interruption leaves no partial file at a final path.
    """
    uri = Folder(files.sparkSession, folder).uri()

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_arrow_path(uri)
        fs.create_dir(root)
        temp_path = f"{root}/.{uuid.uuid4().hex}.draft"
        for batch in batches:
            for row in batch.to_pylist():
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(row["body"].encode())
                fs.move(temp_path, f"{root}/{escape_file_name(row['file_name'])}")
            yield pa.record_batch({"written": [len(batch)]})

    files.select("file_name", "body").mapInArrow(
        write_batches, "written BIGINT"
    ).write.format("noop").mode("append").save()


def list_named_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the unescaped ``file_name`` and the ``on_disk`` name of every file in the folder, without opening any."""
    fs, root = resolve_arrow_path(Folder(spark, folder).uri())
    names = [
        entry.base_name
        for entry in fs.get_file_info(FileSelector(root))
        if entry.is_file
    ]
    columns = {
        "file_name": pa.array(map(_unescape_file_name, names), pa.string()),
        "on_disk": pa.array(names, pa.string()),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(
        len(names) // _FILES_PER_TASK + 1, "on_disk"
    )


def with_file_text(files: DataFrame, folder: str) -> DataFrame:
    """Add a ``body`` column with the text of the file named by ``on_disk``, or by ``file_name`` if that column is absent.

    The body is null if the file is missing or permission is denied. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    uri = Folder(files.sparkSession, folder).uri()
    has_disk_names = "on_disk" in files.columns

    def read_batch(names: pa.Array) -> pa.Array:
        fs, root = resolve_arrow_path(uri)

        def read_text(name: str) -> str | None:
            try:
                with fs.open_input_file(
                    f"{root}/{name if has_disk_names else escape_file_name(name)}"
                ) as file:
                    return file.read().decode(errors="replace")
            except (FileNotFoundError, PermissionError):
                return None

        return pa.array(map(read_text, names.to_pylist()), pa.string())

    body = arrow_udf(read_batch, "string").asNondeterministic()(
        "on_disk" if has_disk_names else "file_name"
    )
    return files.withColumn("body", body).drop("on_disk")


def _unescape_file_name(on_disk: str) -> str:
    def decode_escape(match: re.Match) -> str:
        character = chr(int(match[1], 16))
        return character if re.match(_UNSAFE_CHARS_PATTERN, character) else match[0]

    return re.sub("%([0-9A-F]{2})", decode_escape, on_disk)
