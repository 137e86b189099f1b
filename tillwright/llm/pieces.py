"""SentencePiece encoding and decoding: unigram Viterbi over a double-array trie, with byte fallback.

Both are narrow transformations and need no shuffle. Text is not normalised, so decoding returns exactly what was
encoded. For the same reason, a literal whitespace marker in the input is encoded as byte pieces.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwright.llm.batches import (
    WordCache,
    add_columns,
    from_bytes,
    concat_lists,
    split_words,
    to_bytes,
)
from tillwright.llm.frames import to_valid_text
from tillwright.llm.lattice import best_pieces
from tillwright.llm.vocabulary import Vocabulary


def encode_pieces(
    docs: DataFrame, vocabulary: Vocabulary, *, text: str = "text"
) -> DataFrame:
    """Add the best-scoring ``piece_ids`` of each full text, plus ``n_pieces``, ``n_byte_pieces`` and ``round_trip``.

    A whitespace marker is prepended, as in SentencePiece. ``round_trip`` is true if the ids decode to the input text.
    Null or empty text has no pieces. Ties go to the segmentation with longer trailing pieces.
    Every row, including duplicates, is encoded independently. Empty input returns no rows.
    """

    def encode(slices: Iterable[pa.Array]) -> Iterator[tuple]:
        segment = WordCache(
            lambda words: best_pieces(words, vocabulary), pa.list_(pa.int32())
        )
        is_byte = np.isin(np.arange(len(vocabulary)), vocabulary.byte_ids)
        for texts in slices:
            prefixed = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
            words, offsets = split_words(prefixed)
            ids = concat_lists(segment(words), offsets)
            n_bytes = np.diff(
                np.searchsorted(
                    np.flatnonzero(is_byte[ids.values.to_numpy()]),
                    ids.offsets.to_numpy(),
                )
            )
            yield ids, ids.value_lengths(), n_bytes, pc.equal(
                _decode_to_bytes(ids, vocabulary), texts.cast(pa.binary())
            )

    schema = (
        "piece_ids array<int>, n_pieces long, n_byte_pieces long, round_trip boolean"
    )
    return add_columns(docs, to_valid_text(text), schema, encode)


def decode_pieces(
    df: DataFrame, vocabulary: Vocabulary, *, ids: str = "piece_ids"
) -> DataFrame:
    """Add ``decoded``, the text of each id list, converting whitespace markers to spaces and dropping the leading one.

    Control ids and null or empty lists decode to an empty string. Null or unknown ids, and byte pieces that do not
    form valid UTF-8, decode to U+FFFD.
    """

    def decode(slices: Iterable[pa.Array]) -> Iterator[tuple]:
        for id_lists in slices:
            yield (
                [
                    raw.decode(errors="replace")
                    for raw in _decode_to_bytes(id_lists, vocabulary).to_pylist()
                ],
            )

    return add_columns(
        df, col(ids).cast("array<long>"), "decoded string", decode, slice_size=1 << 20
    )


def _decode_to_bytes(id_lists: pa.ListArray, vocabulary: Vocabulary) -> pa.BinaryArray:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(vocabulary)), ids, vocabulary.unknown_id)
    data, offsets = to_bytes(vocabulary.surfaces.take(ids))
    decoded = from_bytes(
        data, offsets[np.cumsum(np.append(0, id_lists.value_lengths().fill_null(0)))]
    )
    return pc.if_else(
        pc.starts_with(decoded, " "),
        pc.binary_replace_slice(decoded, 0, 1, ""),
        decoded,
    )
