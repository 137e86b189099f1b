"""Encode full texts as token ids using a Hugging Face ``tokenizers`` file."""

import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from tillwright.llm.batches import (
    WordCache,
    from_bytes,
    iter_slices,
    concat_lists,
    split_words,
    to_bytes,
    word_cuts,
)

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_BYTES_PER_BATCH = 256 << 10
_WORDS_PER_LINE = 100
_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


class TextEncoder:
    """Encodes texts inside a Spark task, without special tokens, padding or truncation.

    A byte-level tokenizer encodes each word independently. If its ``token_lengths`` are provided, words are cached
    per task and only cache misses are tokenized, which produces the same ids several times faster.
    """

    def __init__(self, tokenizer_json: str, byte_lengths: np.ndarray | None):
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._token_bytes = byte_lengths
        self._memo = (
            None
            if byte_lengths is None
            else WordCache(self._encode_words, _TOKEN_IDS_TYPE)
        )

    def __call__(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, with ``end_id`` after each text, and each text's token count including it."""
        if self._memo:
            words, offsets = split_words(texts, _find_split_points)
            ids = concat_lists(self._memo(words), offsets)
        else:
            ids = pa.concat_arrays(
                [self._encode(batch) for batch in iter_slices(texts, _BYTES_PER_BATCH)]
            )
        lengths = ids.value_lengths().to_numpy()
        return (
            np.insert(ids.flatten().to_numpy(), np.cumsum(lengths), end_id),
            lengths + 1,
        )

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, concatenating them where boundaries are preserved to amortise per-text tokenizer overhead."""
        data, offsets = to_bytes(words)
        is_line_start = ~_find_split_points(data)[offsets]
        is_line_start[::_WORDS_PER_LINE] = True
        ids = self._encode(
            from_bytes(data, offsets[is_line_start]).view(pa.string())
        ).flatten()
        token_ends = np.cumsum(self._token_bytes[ids.to_numpy()])
        return pa.ListArray.from_arrays(
            np.searchsorted(token_ends, offsets, "right").astype(np.int32), ids
        )


def token_lengths(tokenizer_json: str) -> np.ndarray | None:
    """Return byte lengths by id, or ``None`` unless the tokenizer covers all bytes and encodes words independently."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    model = tokenizer.model
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder()
    vocab = tokenizer.get_vocab()
    splits_words = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    is_plain_bpe = isinstance(model, BPE) and not (
        model.continuing_subword_prefix or model.end_of_word_suffix
    )
    crosses_boundaries = any(
        token.lstrip or token.rstrip or set(" .,") & set(token.content)
        for token in added_tokens.values()
    )
    covers_bytes = tokenizer.normalizer is None and vocab.keys() >= set(
        ByteLevel.alphabet()
    )
    if crosses_boundaries or not (splits_words and is_plain_bpe and covers_bytes):
        return None
    lengths = np.zeros(max(vocab.values()) + 1, np.int32)
    lengths[list(vocab.values())] = [
        len(token.encode() if token_id in added_tokens else token)
        for token, token_id in vocab.items()
    ]
    return lengths


def _find_split_points(data: np.ndarray) -> np.ndarray:
    """Mark word boundaries, also splitting at a full stop or comma after a letter to get far fewer distinct words."""
    is_boundary = word_cuts(data)
    punctuation_idx = (
        np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    )
    is_boundary[punctuation_idx] = _IS_ASCII_LETTER[data[punctuation_idx - 1]]
    return is_boundary
