"""The pieces of a public SentencePiece model, in the arrays that tasks work with."""

import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece

from tillwright.llm.trie import DoubleArrayTrie

WHITESPACE_MARKER = "▁"


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer's file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Vocabulary:
    """By piece id, its log score and the bytes it stands for; by byte, its fallback piece; a trie of the rest.

    ``inner_pairs`` says for any two bytes whether the second follows the first in some piece.
    """

    scores: np.ndarray
    surfaces: pa.BinaryArray
    byte_ids: np.ndarray
    trie: DoubleArrayTrie
    inner_pairs: np.ndarray
    unknown_id: int

    def __len__(self) -> int:
        return len(self.scores)


@lru_cache(maxsize=4)
def load_vocabulary(path: str) -> Vocabulary:
    """Read a model that has byte fallback and whose pieces stay within a word. Only the caller needs the file.

    A unigram model's scores are used as they are. A BPE model stores merge ranks in their place, so its pieces get
    the log probabilities that Zipf's law gives their ranks. The whitespace marker of a piece stands for a space.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    byte_of = {i: int(model.id_to_piece(i)[1:-1], 16) for i in ids if model.is_byte(i)}
    special = {
        i
        for i in ids
        if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
    } | byte_of.keys()
    pieces = {
        i: model.id_to_piece(i).replace(WHITESPACE_MARKER, " ").encode()
        for i in ids
        if i not in special
    }
    if len(byte_of) != 256:
        raise ValueError(f"{path} has no byte fallback")
    if any(b" " in piece.lstrip(b" ") for piece in pieces.values()):
        raise ValueError(f"{path} has pieces that span words")

    scores = np.array([model.get_score(i) for i in ids])
    if np.array_equal(scores, scores.round()):
        frequency = 1 / np.arange(1, len(pieces) + 1)
        scores[list(pieces)] = np.log(frequency / frequency.sum()).astype(np.float32)
    scores[list(byte_of)] = scores[list(pieces)].min() - 10

    inner_pairs = np.zeros((256, 256), bool)
    inner_pairs[
        tuple(zip(*{pair for piece in pieces.values() for pair in pairwise(piece)}))
    ] = True
    surfaces = (
        pieces
        | {i: bytes([byte]) for i, byte in byte_of.items()}
        | {model.unk_id(): "�".encode()}
    )
    return Vocabulary(
        scores=scores,
        surfaces=pa.array([surfaces.get(i, b"") for i in ids], pa.binary()),
        byte_ids=np.array(sorted(byte_of, key=byte_of.get), np.int32),
        trie=DoubleArrayTrie({piece: i for i, piece in pieces.items()}),
        inner_pairs=inner_pairs,
        unknown_id=model.unk_id(),
    )
