"""Finding licence notices: MinHash bands over overlapping windows retrieve templates, exact containment decides.

A notice is a tiny part of its document, so whole texts are not compared. Texts are covered by windows of eight
shingles that overlap by half, templates by such windows at every position, and windows that agree in a band make a
candidate. Everything is a built-in function, and only the passages around candidates are shuffled.
"""

import math
import random
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    col,
    concat_ws,
    explode,
    greatest,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillwright.functions.frames import broadcast_if_small
from tillwright.llm.frames import to_valid_text
from tillwright.session import checkpointed

WINDOW_SIZE = 8
WINDOW_STRIDE = 4
# A match may be spread over this many times the length of its template.
_STRETCH = 2
_PASSAGE_WORDS = 1024
_MAX_TWO_ROW_BANDS = 40
_HASH_BITS = 31
_HASH_MASK = (1 << _HASH_BITS) - 1


class LshBanding(NamedTuple):
    """A signature of ``bands`` bands, each of ``rows`` min-hashes."""

    rows: int
    bands: int

    def collision_probability(self, jaccard: float) -> float:
        return 1 - (1 - jaccard**self.rows) ** self.bands


def jaccard_lower_bound(
    n_shingles: int, shingle_words: int, min_containment: float
) -> float:
    """How similar the best pair of windows is at least, if a text holds an edited copy that still counts as a match.

    An edit inside the copy breaks at least ``shingle_words - 1`` shingles, which bounds the number of unbroken runs
    and so the length of the longest. Some window covers ``shared`` of that run, wherever it lies.
    """
    lost = math.floor(n_shingles * (1 - min_containment) + 1e-9)
    run = math.ceil((n_shingles - lost) / (1 + lost // (shingle_words - 1)))
    shared = min(run, WINDOW_SIZE, (run + WINDOW_SIZE - WINDOW_STRIDE + 1) // 2)
    return shared / (WINDOW_SIZE + min(n_shingles, WINDOW_SIZE) - shared)


def choose_banding(jaccard: float, max_miss: float) -> LshBanding:
    """Bands in which windows this similar fail to collide with probability ``max_miss`` at most.

    Two rows keep chance phrases from retrieving a long template. For very short ones they would take too many bands.
    """
    one, two = (
        LshBanding(
            rows, math.ceil(math.log(max_miss, max(1 - jaccard**rows, max_miss)))
        )
        for rows in (1, 2)
    )
    return two if two.bands <= _MAX_TWO_ROW_BANDS else one


def find_licenses(
    docs: DataFrame,
    templates: DataFrame,
    *,
    shingle_words: int = 3,
    min_containment: float = 0.8,
    max_miss: float = 1e-4,
) -> DataFrame:
    """For each ``doc_id`` and template in its ``text``: ``license``, ``notice``, ``containment``, ``start_word``.

    ``templates`` has ``license`` and ``text``. Words are runs of letters and digits in lower case; shingles have three
    by default because the shortest notices do. ``containment`` is the largest share of the template's distinct
    shingles within a stretch of text twice its length, and the first such stretch begins at ``start_word``, from 0.
    A copy that reaches ``min_containment`` is missed with probability ``max_miss`` at most; nothing less is reported.

    Texts of any length are scanned whole. A text or template that is null or shorter than a shingle matches nothing.
    Rows that share an id, null included, count as one document. An empty table on either side gives no rows.
    """
    if shingle_words < 2 or not 0 < min_containment <= 1 or not 0 < max_miss < 1:
        raise ValueError(
            "Shingles need two words or more, and min_containment and max_miss must be shares"
        )
    library = _prepare_templates(templates, shingle_words)
    sizes = (
        library.groupBy("n_shingles").agg(F.sum("length"), F.max("length")).collect()
    )
    bandings = {
        n: choose_banding(
            jaccard_lower_bound(n, shingle_words, min_containment), max_miss
        )
        for n, _, _ in sizes
    }
    bands = {
        rows: max((b.bands for b in bandings.values() if b.rows == rows), default=0)
        for rows in (1, 2)
    }
    n_keys = sum(total * bands[bandings[n].rows] for n, total, _ in sizes)

    two_rows = col("n_shingles").isin(
        [n for n, banding in bandings.items() if banding.rows == 2]
    )
    index = _explode_band_keys(
        library.select("template", "n_shingles", "words"), shingle_words, 1, bands
    )
    index = (
        index.where(col("two_rows") == two_rows).select("key", "template").distinct()
    )

    overlap = (
        _STRETCH * max((longest for *_, longest in sizes), default=0) + shingle_words
    )
    windows = _explode_band_keys(
        _split_passages(docs, overlap), shingle_words, WINDOW_STRIDE, bands
    )
    hits = windows.join(broadcast_if_small(index, n_keys), "key")
    candidates = hits.select("doc_id", "template", "offset", "passage").distinct()
    paired = candidates.join(
        broadcast_if_small(library.drop("words"), n_keys), "template"
    )
    return _verify_candidates(paired, shingle_words, min_containment)


def _words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)


def _build_shingles(
    size: int, combine: Callable[..., Column] = lambda *words: concat_ws(" ", *words)
) -> Column:
    """The shingles of the column ``words``, in order."""
    words = col("words")
    firsts = F.slice(words, 1, greatest(F.size(words) - size + 1, lit(0)))
    return transform(
        firsts,
        lambda first, at: combine(
            first, *(words[at + step] for step in range(1, size))
        ),
    )


def _prepare_templates(templates: DataFrame, shingle_words: int) -> DataFrame:
    notices = templates.select(
        "license", to_valid_text("text").alias("notice")
    ).distinct()
    worded = notices.withColumn("words", _words(col("notice"))).where(
        F.size("words") >= shingle_words
    )
    library = worded.withColumn(
        "wanted", array_distinct(_build_shingles(shingle_words))
    ).select(
        "*",
        F.size("wanted").alias("n_shingles"),
        (F.size("words") - shingle_words + 1).alias("length"),
        monotonically_increasing_id().alias("template"),
    )
    return checkpointed(library)


def _split_passages(docs: DataFrame, overlap: int) -> DataFrame:
    """Cut texts into passages of bounded size that overlap by enough words for any match to lie within one."""
    step = max(_PASSAGE_WORDS, 2 * overlap)
    worded = docs.select("doc_id", _words(to_valid_text("text")).alias("words"))
    offsets = sequence(
        lit(0), greatest(F.size("words") - overlap - 1, lit(0)), lit(step)
    )
    cut = worded.select("*", explode(offsets).alias("offset"))
    cut = cut.withColumn("words", F.slice("words", col("offset") + 1, step + overlap))
    return cut.withColumn("passage", array_join("words", " "))


def _explode_band_keys(
    rows: DataFrame, shingle_words: int, stride: int, bands: dict[int, int]
) -> DataFrame:
    """In place of ``words``, a row with a ``key`` for each window and band; ``bands`` counts them by their rows.

    Windows and bands are exploded rather than mapped, so that they become loops of generated code and the rows never
    exist in memory. Each min-hash permutes the shingles' hashes by multiplying them with an odd number.
    """
    carried = [name for name in rows.columns if name != "words"]
    hashes = _build_shingles(
        shingle_words, lambda *words: xxhash64(*words).bitwiseAND(_HASH_MASK)
    )
    starts = f"explode(sequence(0, greatest(size(hashes) - {WINDOW_SIZE - stride + 1}, 0), {stride})) AS start"
    # A window that reaches beyond the end repeats the last shingle, which changes no minimum.
    slots = [
        f"coalesce(get(hashes, least(start + {at}, size(hashes) - 1)), 0) AS h{at}"
        for at in range(WINDOW_SIZE)
    ]
    windows = (
        rows.select(*carried, hashes.alias("hashes"))
        .selectExpr("*", starts)
        .selectExpr(*carried, *slots)
    )

    def min_hash(factor: str) -> str:
        return f"least({', '.join(f'(h{at} * {factor}) & {_HASH_MASK}' for at in range(WINDOW_SIZE))})"

    # A band is one number that holds its two factors; a band of one row has no second.
    odd = iter(
        random.Random(0).sample(range(1, _HASH_MASK, 2), bands[1] + 2 * bands[2])
    )
    factors = [next(odd) for _ in range(bands[1])] + [
        next(odd) | next(odd) << _HASH_BITS for _ in range(bands[2])
    ]
    banded = windows.withColumn("band", explode(lit(factors).cast("array<long>")))
    banded = banded.selectExpr(
        "*",
        f"band & {_HASH_MASK} AS first",
        f"shiftright(band, {_HASH_BITS}) AS second",
    )
    key = f"shiftleft({min_hash('first')}, {_HASH_BITS}) | if(second = 0, first, {min_hash('second')})"
    return banded.selectExpr(
        *carried, "second <> 0 AS two_rows", f"coalesce({key}, 0) AS key"
    )


def _verify_candidates(
    paired: DataFrame, shingle_words: int, min_containment: float
) -> DataFrame:
    """Compare the shingles themselves, not their hashes, in each stretch that begins with one of the template's."""
    shingles = col("shingles")
    common = col("common")

    def stretch(shingle: Column, at: Column) -> Column:
        found = F.size(
            array_intersect(F.slice(shingles, at + 1, _STRETCH * col("length")), common)
        )
        result = struct(
            (found / col("n_shingles")).alias("share"),
            (-col("offset") - at).alias("earliness"),
        )
        return when(array_contains(common, shingle), result)

    compared = paired.withColumn("words", split("passage", " ")).withColumn(
        "shingles", _build_shingles(shingle_words)
    )
    compared = compared.withColumn("common", array_intersect(shingles, "wanted"))
    best = when(
        F.size(common) / col("n_shingles") >= min_containment,
        array_max(transform(shingles, stretch)),
    )
    scored = compared.select("doc_id", "license", "notice", best.alias("best"))
    matches = scored.groupBy("doc_id", "license", "notice").agg(
        F.max("best").alias("best")
    )
    return matches.where(col("best.share") >= min_containment).selectExpr(
        "doc_id",
        "license",
        "notice",
        "best.share AS containment",
        "-best.earliness AS start_word",
    )
