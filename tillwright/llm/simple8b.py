"""Simple-8b word-aligned encoding of token ids (Anh and Moffat, 2010), with escapes and block offsets.

The top 4 bits of a 64-bit word select the count and bit width of the codes in the other 60, least significant first.
An id is encoded as ``id + 1``. Code 0 is an escape: the id is the next entry in a separate array, so a rare, large id
does not increase its neighbours' bit width. Every ``BLOCK_SIZE`` ids, a new word starts and the offsets into both
arrays are recorded. This allows packing to be vectorised across blocks and any range to be decoded by random access.
"""

from typing import NamedTuple

import numpy as np

BLOCK_SIZE = 1024
# Codes per word and bits per code, indexed by selector, as defined by Simple-8b.
SELECTOR_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SELECTOR_BIT_WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
_PAYLOAD_BITS = 60


class PackedIds(NamedTuple):
    """Encoded ids. ``offsets`` has a row of indices into ``words`` and ``escapes`` for each block start and the end."""

    words: np.ndarray
    escapes: np.ndarray
    offsets: np.ndarray


def pack(ids: np.ndarray, escape_bits: int = 15) -> PackedIds:
    """Greedily pack unsigned ids into words, escaping any id whose code needs more than ``escape_bits`` bits."""
    if not 0 < escape_bits <= _PAYLOAD_BITS:
        raise ValueError(f"escape_bits must be from 1 to {_PAYLOAD_BITS}")
    escape_idx = np.flatnonzero(ids >= (1 << escape_bits) - 1)
    codes = ids.astype(np.min_scalar_type((1 << escape_bits) - 1)) + 1
    codes[escape_idx] = 0

    selectors = _find_densest_selectors(codes)
    is_start = np.zeros(len(codes), bool)
    cursors = block_starts = np.arange(0, len(codes), BLOCK_SIZE)
    while len(cursors):
        is_start[cursors] = True
        cursors = cursors + SELECTOR_COUNTS[selectors[cursors]]
        cursors = cursors[(cursors % BLOCK_SIZE != 0) & (cursors < len(codes))]
    starts = np.flatnonzero(is_start)
    selectors = selectors[starts]

    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_idx = np.flatnonzero(selectors == selector)
        slots, shifts = _get_slot_layout(selector)
        words[word_idx] |= np.bitwise_or.reduce(
            codes[starts[word_idx] + slots].astype(np.uint64) << shifts
        )

    bounds = np.append(block_starts, len(codes))
    offsets = np.column_stack(
        [np.searchsorted(starts, bounds), np.searchsorted(escape_idx, bounds)]
    )
    return PackedIds(
        words, ids[escape_idx].astype(np.min_scalar_type(ids.max(initial=0))), offsets
    )


def unpack(
    packed: PackedIds, start: int, stop: int, dtype: type = np.uint32
) -> np.ndarray:
    """Decode the ids at positions ``[start, stop)``, reading only the blocks that contain them."""
    (first_word, first_escape), (end_word, end_escape) = packed.offsets[
        [start // BLOCK_SIZE, -(-stop // BLOCK_SIZE)]
    ]
    words = packed.words[first_word:end_word]
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    counts = SELECTOR_COUNTS[selectors]
    starts = np.cumsum(counts) - counts

    codes = np.empty(counts.sum(), np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_idx = np.flatnonzero(selectors == selector)
        slots, shifts = _get_slot_layout(selector)
        codes[starts[word_idx] + slots] = (
            words[word_idx] >> shifts & (1 << int(SELECTOR_BIT_WIDTHS[selector])) - 1
        )
    ids = codes.astype(dtype) - 1
    ids[codes == 0] = packed.escapes[first_escape:end_escape]
    return ids[start % BLOCK_SIZE :][: stop - start]


def _get_slot_layout(selector: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the slot index and bit shift of each code in a word, as column vectors."""
    slots = np.arange(SELECTOR_COUNTS[selector])[:, None]
    return slots, (slots * SELECTOR_BIT_WIDTHS[selector]).astype(np.uint64)


def _find_densest_selectors(codes: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most codes from each position without crossing a block boundary."""
    remaining_in_block = np.resize(
        np.arange(BLOCK_SIZE, 0, -1, dtype=np.uint16), len(codes)
    )
    selectors = np.full(len(codes), len(SELECTOR_COUNTS), np.uint8)
    window_max, window_size = codes, 1
    for count, width in zip(
        SELECTOR_COUNTS[::-1].tolist(), SELECTOR_BIT_WIDTHS[::-1].tolist()
    ):
        # Each count is at most double the previous one, so two of the previous sliding windows cover the new one.
        shifted_max = window_max[count - window_size :]
        window_max = np.maximum(window_max[: len(shifted_max)], shifted_max)
        window_size = count
        fits = (window_max < 1 << width) & (
            remaining_in_block[: len(window_max)] >= count
        )
        if not fits.any():
            break
        selectors[: len(fits)] -= fits
    return selectors
