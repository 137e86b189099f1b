"""SimHash near-duplicate detection by meet-in-the-middle Hamming ball hashing.

Two fingerprints within the Hamming radius share a variant halfway between them. Each distinct fingerprint therefore
emits all its variants within half the radius. The variants are shuffled, and collisions produce edges between their
source fingerprints. With an odd radius, one of the two fingerprints must flip an extra bit. The one with more set
bits among the differing positions does so: it can reach the shared variant by only clearing bits, so just a quarter
of the ball's outer shell is emitted and no edge is missed.
"""

import math
import random
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    isnull,
    lit,
    struct,
    xxhash64,
)

from tillwright.llm.batches import add_columns, from_bytes, to_bytes
from tillwright.llm.components import with_component
from tillwright.llm.frames import with_lookup_struct, to_valid_text, unique_column_name
from tillwright.session import checkpointed

_FINGERPRINT_BITS = 64
_SEED = 42
# Long texts are split into words in 1 MB chunks, each extended to the next word boundary.
_STRETCH = re.compile(rb"(?s).{1,1000000}\S*")
_VARIANTS_PER_BUCKET = 1 << 20
_BUCKETS_PER_TASK = 4
_MAX_TASKS = 1 << 16


def with_fingerprint(
    docs: DataFrame, *, shingle_words: int = 3, text: str = "text"
) -> DataFrame:
    """Add ``fingerprint``, a long with each bit set if it is set in more than half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. Duplicate shingles are counted. Text with fewer than
    ``shingle_words`` words forms a single shingle. Null text or text with no words has fingerprint 0.
    """

    def compute_fingerprints(batches: Iterable[pa.Array]) -> Iterator[tuple]:
        for texts in batches:
            packed = b"".join(
                _compute_fingerprint(doc, shingle_words)
                for doc in texts.cast(pa.binary()).to_pylist()
            )
            yield (np.frombuffer(packed, "<i8"),)

    return add_columns(
        docs, to_valid_text(text), "fingerprint long", compute_fingerprints
    )


def find_simhash_groups(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, the ``fingerprint`` of its full ``text``, and its ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the smallest id in the
    connected component. Null and empty texts share fingerprint 0, so they form one group. Identical rows are treated
    like any other duplicates. Null ids are connected as usual but never label a group. Empty input returns no rows.
    """
    fingerprints = checkpointed(
        with_fingerprint(docs, shingle_words=shingle_words).select(
            "doc_id", "fingerprint"
        )
    )
    return group_fingerprints(fingerprints, max_distance=max_distance)


def group_fingerprints(df: DataFrame, *, max_distance: int = 3) -> DataFrame:
    """Group rows of ``doc_id`` and a precomputed, non-null ``fingerprint``, as in ``find_simhash_groups``."""
    if not 0 <= max_distance <= 6:
        raise ValueError("max_distance must be from 0 to 6")
    by_fingerprint = df.groupBy(col("fingerprint").alias("node"))
    nodes = checkpointed(
        by_fingerprint.agg(F.min("doc_id").alias("label"), F.count("*").alias("copies"))
    )
    components = with_component(
        nodes, _find_edges(nodes.select("node"), _Ball(max_distance))
    )
    # Most documents have their own id as the component id, so only the remaining fingerprints need a lookup.
    lookup = components.where(
        "copies > 1 OR label IS DISTINCT FROM component"
    ).selectExpr("node AS key", "component")
    joined_df = with_lookup_struct(
        df.select("doc_id", "fingerprint"),
        col("fingerprint"),
        checkpointed(lookup),
        "class",
    )
    return joined_df.select(
        "doc_id",
        "fingerprint",
        coalesce("class.component", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` (nulls last), unchanged, from each ``find_simhash_groups`` group.

    Ties are broken by a hash of the text. Rows with the same id and text are deduplicated to one.
    """
    row_key = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("text_hash")
    )
    keyed_df = with_fingerprint(
        docs.select(row_key.alias("key"), "text"), shingle_words=shingle_words
    )
    key_counts = checkpointed(keyed_df.groupBy("key", "fingerprint").count())
    fingerprints = key_counts.selectExpr("struct(key, count) AS doc_id", "fingerprint")
    groups = group_fingerprints(fingerprints, max_distance=max_distance)
    keep_flags = groups.selectExpr("doc_id.*", "doc_id = component_id AS stays")
    duplicate_keys = checkpointed(keep_flags.where("NOT stays OR count > 1"))

    lookup_col = unique_column_name(docs, "verdict")
    retained_keys = duplicate_keys.where("stays")
    result = with_lookup_struct(docs, row_key, duplicate_keys, lookup_col, "left_anti")
    if retained_keys.count():
        result = result.union(
            with_lookup_struct(docs, row_key, retained_keys, lookup_col, "inner")
            .dropDuplicates([lookup_col])
            .drop(lookup_col)
        )
    return result


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    bit_votes, words, is_short = np.zeros(_FINGERPRINT_BITS, np.int64), [], True
    for chunk in _STRETCH.finditer(text):
        words = (
            words[max(0, len(words) - shingle_words + 1) :] + chunk[0].lower().split()
        )
        bit_votes += _count_bit_votes(
            zip(*(words[offset:] for offset in range(shingle_words)))
        )
        is_short &= len(words) < shingle_words
    if is_short and words:
        bit_votes = _count_bit_votes([words])
    return np.packbits(bit_votes > 0).tobytes()


def _count_bit_votes(shingles: Iterable[Sequence[bytes]]) -> np.ndarray:
    """Return the number of ones minus the number of zeros at each bit position of the shingle hashes."""
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    return 2 * np.unpackbits(hashes.view(np.uint8)).reshape(-1, _FINGERPRINT_BITS).sum(
        axis=0, dtype=np.int32
    ) - len(hashes)


def _find_edges(nodes: DataFrame, ball: "_Ball") -> DataFrame:
    """Find edges between fingerprints within the Hamming radius by hash-partitioning their variants.

    Nodes are already deduplicated and each variant has a bounded number of sources, so buckets are not skewed.

    The hash is linear, so a mask maps all fingerprints in a bucket to variants in a single target bucket. Each bucket
    therefore emits one row per mask, and the number of masks bounds a task's fan-out. This keeps shuffle blocks
    large at any corpus size. Each task processes its buckets one at a time.
    """
    n_bits = (nodes.count() * ball.mean_size // _VARIANTS_PER_BUCKET).bit_length()
    n_tasks = min(math.ceil(2**n_bits / _BUCKETS_PER_TASK), _MAX_TASKS)

    def emit_variants(bucket: pa.Table) -> pa.Table:
        masks, variants, offsets = ball.variants(
            bucket["node"].to_numpy().view(np.uint64)
        )
        packed = from_bytes(variants.view(np.uint8), offsets * variants.itemsize)
        source_bucket = pa.repeat(bucket["bucket"][0], len(masks))
        return pa.table(
            {"bucket": source_bucket, "mask": masks.view(np.int64), "variants": packed}
        )

    def find_pairs(bucket: pa.Table) -> pa.Table:
        data, offsets = to_bytes(bucket["variants"].combine_chunks())
        masks = bucket["mask"].to_numpy().view(np.uint64)
        variants = data.view(np.uint64)
        a, b = ball.collisions(
            variants, masks.repeat(np.diff(offsets) // variants.itemsize)
        )
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    bucketed_df = nodes.withColumn(
        "bucket", _linear_hash("node", n_bits)
    ).repartitionById(n_tasks, "bucket")
    variants_df = bucketed_df.groupBy("bucket").applyInArrow(
        emit_variants, "bucket int, mask long, variants binary"
    )
    rebucketed_df = variants_df.withColumn(
        "bucket", col("bucket").bitwiseXOR(_linear_hash("mask", n_bits))
    )
    pairs = (
        rebucketed_df.repartitionById(n_tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(find_pairs, "a long, b long")
    )
    return pairs.distinct().where(
        bit_count(col("a").bitwiseXOR(col("b"))) <= ball.radius
    )


def _linear_hash(column: str, n_bits: int) -> Column:
    """Hash a long so that ``h(a ^ b) == h(a) ^ h(b)``. Each output bit is the parity of a random subset of its bits."""
    rng = random.Random(_SEED)
    masks = (
        rng.getrandbits(_FINGERPRINT_BITS) - (1 << _FINGERPRINT_BITS - 1)
        for _ in range(n_bits)
    )
    return sum(
        (
            bit_count(col(column).bitwiseAND(mask)) % 2 * 2**bit
            for bit, mask in enumerate(masks)
        ),
        lit(0),
    )


class _Ball:
    """XOR masks of up to ``ceil(radius / 2)`` bits. Inner masks, of up to ``radius // 2`` bits, come first."""

    def __init__(self, radius: int):
        self.radius = radius
        max_flips = math.ceil(radius / 2)
        flips = (
            bits
            for count in range(max_flips + 1)
            for bits in combinations(range(_FINGERPRINT_BITS), count)
        )
        self._masks = np.array(
            [sum(1 << bit for bit in bits) for bits in flips], np.uint64
        )
        self._inner = sum(
            math.comb(_FINGERPRINT_BITS, count) for count in range(radius // 2 + 1)
        )
        self.mean_size = self._inner + (len(self._masks) - self._inner) // 2**max_flips

    def variants(
        self, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the masks that produce variants, the variants grouped by mask, and the offsets of those groups."""
        should_emit = (self._masks[:, None] & ~fingerprints) == 0
        should_emit[: self._inner] = True
        mask_idx, source_idx = np.divmod(np.flatnonzero(should_emit), len(fingerprints))
        offsets = np.flatnonzero(np.diff(mask_idx, prepend=-1, append=-1))
        return (
            self._masks[mask_idx[offsets[:-1]]],
            fingerprints[source_idx] ^ self._masks[mask_idx],
            offsets,
        )

    def collisions(
        self, variants: np.ndarray, masks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each variant's source fingerprints with its nearest source, if that source used an inner mask.

        Such a source is within the radius of all the others, so these pairs give the same components as all pairs.
        """
        sorted_variants = np.sort(variants)
        duplicates = pa.array(
            sorted_variants[1:][sorted_variants[1:] == sorted_variants[:-1]]
        )
        indices = pc.indices_nonzero(pc.is_in(variants, duplicates)).to_numpy()
        indices = indices[
            np.lexsort(
                (masks[indices], np.bitwise_count(masks[indices]), variants[indices])
            )
        ]
        variants = variants[indices]
        masks = masks[indices]
        sources = variants ^ masks
        nearest_idx = np.searchsorted(variants, variants)
        is_edge = (np.bitwise_count(masks[nearest_idx]) <= self.radius // 2) & (
            sources != sources[nearest_idx]
        )
        a = sources[is_edge]
        b = sources[nearest_idx[is_edge]]
        return np.minimum(a, b), np.maximum(a, b)
