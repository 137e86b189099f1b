"""Helpers for vectorised text processing in Arrow UDFs, using size-bounded slices."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwright.llm.frames import unique_column_name

SLICE_SIZE = 4 << 20
_NEW_WORD_BYTES = 128 << 10
_MEMO_BYTES = 32 << 20
_SPACE_BYTE = 0x20
# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


def add_columns(
    df: DataFrame,
    source: Column,
    schema: str,
    compute: Callable[[Iterable[pa.Array]], Iterable[Sequence]],
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add the columns in ``schema`` using an Arrow UDF. ``compute`` yields their values for each slice of ``source``.

    Only ``source`` is serialised to Python. Each slice holds whole values totalling about ``slice_size`` bytes or
    elements.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in compute(
            batch_slice
            for batch in batches
            for batch_slice in iter_slices(batch, slice_size)
        ):
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(columns, fields, strict=True)
            ]
            yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark the UDF as nondeterministic so a downstream filter on its result does not make Spark evaluate it twice.
    compute_udf = arrow_udf(process_batches, result_type).asNondeterministic()
    result_col = unique_column_name(df, "result")
    new_columns = {name: col(result_col)[name] for name in result_type.names}
    return (
        df.withColumn(result_col, compute_udf(source))
        .withColumns(new_columns)
        .drop(result_col)
    )


def iter_slices(values: pa.Array, size: int) -> Iterator[pa.Array]:
    """Yield consecutive, non-empty slices of a string or list array. Values larger than ``size`` are not split."""
    if len(values):
        lengths = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        boundaries = (
            np.flatnonzero(np.diff(np.cumsum(lengths.fill_null(0).to_numpy()) // size))
            + 1
        )
        yield from (
            values[start:stop]
            for start, stop in pairwise([0, *boundaries, len(values)])
        )


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes and their offsets (the start of each text, then the end of the last)."""
    texts = texts.cast(pa.binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from concatenated bytes and offsets. This is the inverse of ``to_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def word_cuts(data: np.ndarray) -> np.ndarray:
    """Return a mask over UTF-8 byte offsets, end included, that is true where a space follows a visible character."""
    spaces = np.flatnonzero((data[1:] == _SPACE_BYTE) & (data[:-1] > _SPACE_BYTE)) + 1
    after_multibyte = spaces[data[spaces - 1] >= 0x80]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = True
    is_boundary[
        after_multibyte[np.isin(data[after_multibyte - 2], _UNICODE_SPACE_BYTES)]
    ] = False
    return is_boundary


def split_words(
    texts: pa.Array, find_boundaries: Callable = word_cuts
) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts at the positions marked by ``find_boundaries``, preserving every byte.

    Subword tokens never cross these boundaries, so each word can be tokenised independently. Returns a flat array of
    words and the offsets into it (the start of each text, then the end of the last).
    """
    data, offsets = to_bytes(texts)
    is_boundary = find_boundaries(data)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_bytes(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the ``lists`` between each pair of consecutive ``offsets`` into a single list."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


class WordCache:
    """Memoises an expensive function per distinct word, caching results up to a fixed size limit."""

    def __init__(
        self, compute: Callable[[pa.StringArray], pa.Array], result_type: pa.DataType
    ):
        self._compute = compute
        self._words = pa.array([], pa.string())
        self._results = pa.array([], result_type)

    def __call__(self, words: pa.StringArray) -> pa.Array:
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        n_cached = len(self._words)
        new_results = map(
            self._compute, iter_slices(encoded.dictionary[n_cached:], _NEW_WORD_BYTES)
        )
        results = pa.concat_arrays([self._results, *new_results])
        if encoded.dictionary.nbytes + results.nbytes <= _MEMO_BYTES:
            self._words, self._results = encoded.dictionary, results
        return results.take(encoded.indices[n_cached:])
