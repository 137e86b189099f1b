"""Read and write a corpus as binary files of Simple-8b encoded token ids, sorted by ascending ``doc_id``.

Each task writes one ``.s8b`` file, a sequence of frames that each hold a few megabytes of complete documents. The
frame layout, in little-endian 64-bit units, is:

* a header: ``MAGIC``, the counts of documents, non-null document ids, offset rows, words and escapes, and the
  bytes per escape;
* the document ids, the token count of each document, the block offsets and the words;
* the escapes, padded to a 64-bit boundary.

The ``index`` table records each frame's file, byte offset and global token offset. It is written last and references
only files from successful tasks, so readers never see partial output from a lost executor or an aborted run.
"""

import struct
import uuid
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, xxhash64

from tillwright.llm.batches import SLICE_SIZE, from_bytes, iter_slices
from tillwright.llm.frames import to_valid_text
from tillwright.llm.simple8b import PackedIds, pack, unpack
from tillwright.llm.tokenizing import TextEncoder, token_lengths
from tillwright.operators.ordering import with_running_total
from tillwright.session import checkpointed
from tillwright.sources.files import Folder, resolve_arrow_path
from tillwright.sources.table import Table

MAGIC = b"S8BTOK01"
_HEADER_FORMAT = "<8s6Q"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_FRAME_INDEX_SCHEMA = "file string, shard long, offset long, length long, n_tokens long, first_doc_id long, last_doc_id long"
_FRAMES_PER_TASK = 16


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, *, end_id: int
) -> None:
    """Tokenize each full ``text``, append ``end_id``, and write the ids under ``path``. A rerun replaces them.

    ``path`` must be accessible to all executors through PyArrow: a shared mount, HDFS or an object store. Only the
    driver needs the tokenizer file. Null or empty text encodes to just ``end_id``. Null ids sort last, ties are
    broken by a hash of the text, and duplicate rows are preserved. Empty input produces an empty index.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    folder_uri = Folder(spark, path).uri()
    byte_lengths = token_lengths(tokenizer_json)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        shard, (fs, root), entries = (
            TaskContext.get().partitionId(),
            resolve_arrow_path(folder_uri),
            [],
        )
        filename = f"part-{shard:06}-{uuid.uuid4().hex}.s8b"
        fs.create_dir(root)
        with fs.open_output_stream(f"{root}/{filename}") as file:
            for frame, stats in _encode_frames(
                chain([first_batch], batches),
                TextEncoder(tokenizer_json, byte_lengths),
                end_id,
            ):
                entries.append((shard, file.tell(), len(frame), *stats))
                file.write(frame)
        columns = [
            pa.array([filename] * len(entries)),
            *(pa.array(column, pa.int64()) for column in zip(*entries)),
        ]
        yield pa.record_batch(
            columns, [field.split()[0] for field in _FRAME_INDEX_SCHEMA.split(",")]
        )

    sort_keys = asc_nulls_last("doc_id"), xxhash64("text")
    df = docs.select(col("doc_id").cast("long"), to_valid_text("text").alias("text"))
    frames = checkpointed(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_shard, _FRAME_INDEX_SCHEMA)
    )
    index = with_running_total(frames, "n_tokens", ["shard", "offset"])
    _get_index_table(spark, path).replace(
        index.selectExpr(*frames.columns, "running_total - n_tokens AS start")
    )


def read_token_files(
    spark: SparkSession,
    path: str,
    *,
    between: tuple[int, int] | None = None,
    as_bytes: bool = False,
) -> DataFrame:
    """Read each stored document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``between`` filters to an inclusive ``doc_id`` range, and only the blocks for those documents are decoded.
    With ``as_bytes``, ``ids`` holds little-endian unsigned 32-bit integers rather than an array.
    """
    folder_uri = Folder(spark, path).uri()
    index = _get_index_table(spark, path).read()
    if between:
        index = index.where(
            (col("last_doc_id") >= between[0]) & (col("first_doc_id") <= between[1])
        )

    def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_arrow_path(folder_uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{root}/{entry['file']}") as file:
                frame = file.read_at(entry["length"], entry["offset"])
            yield _decode_documents(frame, entry["start"], between, as_bytes)

    repartitioned_df = index.repartition(index.count() // _FRAMES_PER_TASK + 1, "start")
    ids_type = "binary" if as_bytes else "array<long>"
    return repartitioned_df.mapInArrow(
        read_frames, f"doc_id long, start long, n_tokens long, ids {ids_type}"
    )


def _get_index_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, f"{path}/index")


def _encode_frames(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, end_id: int
) -> Iterator[tuple[bytes, tuple]]:
    """Yield each serialised frame with its token count and its first and last document ids."""
    for batch in batches:
        row_offset = 0
        for texts in iter_slices(batch["text"], SLICE_SIZE):
            doc_ids = (
                batch["doc_id"].slice(row_offset, len(texts)).drop_null().to_numpy()
            )
            row_offset += len(texts)
            ids, lengths = encoder(texts, end_id)
            id_range = doc_ids[[0, -1]].tolist() if len(doc_ids) else (None, None)
            yield _serialise_frame(doc_ids, lengths, pack(ids)), (len(ids), *id_range)


def _serialise_frame(
    doc_ids: np.ndarray, lengths: np.ndarray, packed: PackedIds
) -> bytes:
    words, escapes, offsets = packed
    header = struct.pack(
        _HEADER_FORMAT,
        MAGIC,
        *map(len, (lengths, doc_ids, offsets, words, escapes)),
        escapes.itemsize,
    )
    sections = [
        array.astype("<u8").tobytes() for array in (doc_ids, lengths, offsets, words)
    ]
    return b"".join(
        [
            header,
            *sections,
            escapes.astype(f"<u{escapes.itemsize}").tobytes(),
            bytes(-escapes.nbytes % 8),
        ]
    )


def _parse_frame(frame: bytes) -> tuple[np.ndarray, np.ndarray, PackedIds]:
    magic, n_docs, n_doc_ids, n_offsets, n_words, n_escapes, escape_bytes = (
        struct.unpack_from(_HEADER_FORMAT, frame)
    )
    if magic != MAGIC:
        raise ValueError("The index does not point at a frame of token ids")
    ends = np.cumsum([n_doc_ids, n_docs, 2 * n_offsets, n_words])
    doc_ids, lengths, offsets, words = np.split(
        np.frombuffer(frame, "<i8", ends[-1], _HEADER_BYTES), ends[:-1]
    )
    escapes = np.frombuffer(
        frame, f"<u{escape_bytes}", n_escapes, _HEADER_BYTES + 8 * ends[-1]
    )
    return (
        doc_ids,
        lengths,
        PackedIds(words.view("<u8"), escapes, offsets.reshape(-1, 2)),
    )


def _decode_documents(
    frame: bytes, start: int, between: tuple[int, int] | None, as_bytes: bool
) -> pa.RecordBatch:
    doc_ids, lengths, packed = _parse_frame(frame)
    low, high = 0, len(lengths)
    if between:
        low = np.searchsorted(doc_ids, between[0])
        high = max(low, np.searchsorted(doc_ids, between[1], "right"))
    bounds = np.append(0, np.cumsum(lengths))[low : high + 1]
    ids = unpack(packed, bounds[0], bounds[-1])
    offsets = bounds - bounds[0]
    if as_bytes:
        ids_array = from_bytes(
            ids.astype("<u4", copy=False).view(np.uint8), 4 * offsets
        )
    else:
        ids_array = pa.ListArray.from_arrays(
            offsets.astype(np.int32), ids.astype(np.int64)
        )
    doc_id_array = pa.concat_arrays(
        [pa.array(doc_ids), pa.nulls(len(lengths) - len(doc_ids), pa.int64())]
    )[low:high]
    return pa.record_batch(
        {
            "doc_id": doc_id_array,
            "start": start + bounds[:-1],
            "n_tokens": np.diff(bounds),
            "ids": ids_array,
        }
    )
