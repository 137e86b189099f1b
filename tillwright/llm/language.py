"""Language identification with segmentation-marginalised unigrams.

All languages share one fixed vocabulary, and each has its own piece probabilities. A text's likelihood in a language
is summed over all segmentations, so no single tokenisation is favoured.
"""

from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_set,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sort_array,
    split,
    struct,
    xxhash64,
)

from tillwright.llm.batches import SLICE_SIZE, WordCache, add_columns, split_words
from tillwright.llm.frames import to_valid_text
from tillwright.llm.lattice import expected_counts, log_likelihoods
from tillwright.llm.vocabulary import Vocabulary
from tillwright.session import checkpointed

UNDETERMINED = "und"
MAX_LANGUAGES = 500
_LETTER_PATTERN = r"\p{L}"
_SAMPLE_KEY_RANGE = 1 << 62
_WORDS_PER_TASK = 50_000


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram model. ``log_probs`` has one row per vocabulary piece and one column per language."""

    vocabulary: Vocabulary
    languages: tuple[str, ...]
    log_probs: np.ndarray


def train_language_model(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    rows_per_language: int = 2000,
    passes: int = 4,
    smoothing: float = 0.1,
) -> LanguageModel:
    """Fit piece probabilities to the ``text`` of each ``lang`` with ``passes`` iterations of expectation maximisation.

    Trains on the full text of at most ``rows_per_language`` distinct rows per language, sampled by a hash of
    ``doc_id`` and the text. Rows with a null language or no letters are ignored; if none remain, the model has no
    languages. ``smoothing`` is the probability mass that each language distributes uniformly over all pieces.
    """
    sample_key = pmod(xxhash64("doc_id", "text"), _SAMPLE_KEY_RANGE).alias("lot")
    labelled = docs.select(
        col("lang").cast("string"), to_valid_text("text").alias("text"), sample_key
    )
    labelled = labelled.where(
        col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    )
    thresholds = _compute_sample_thresholds(
        checkpointed(labelled.drop("text").distinct()), rows_per_language
    )
    log_probs = np.full((len(vocabulary), len(thresholds)), -np.log(len(vocabulary)))
    if thresholds:
        word_counts = _count_sampled_words(labelled, thresholds)
        for _ in range(passes):
            counts = _compute_expected_counts(word_counts, vocabulary, log_probs)
            log_probs = np.log(
                (1 - smoothing) * counts / counts.sum(axis=0).clip(1)
                + smoothing / len(vocabulary)
            )
    return LanguageModel(vocabulary, tuple(thresholds), log_probs.astype(np.float32))


def identify_language(
    docs: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of each full text, and ``score``, its probability from 0 to 1.

    The prior is uniform over the languages and a background class with uniform piece probabilities, so text in an
    unknown script scores near 0. Scoring is case-insensitive, and ties go to the first language by name.
    Text that is null, empty or has no letters gets ``und`` with score 0, as does all text if the model has no
    languages. Every row, including duplicates, is scored without a shuffle. Empty input returns no rows.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
    log_probs = np.pad(
        model.log_probs,
        [(0, 0), (0, 1)],
        constant_values=-np.log(len(model.vocabulary)),
    )
    n_classes = log_probs.shape[1]

    def score_words(words: pa.Array) -> pa.Array:
        likelihoods = log_likelihoods(
            _normalise_words(words), model.vocabulary, log_probs
        )
        return pa.FixedSizeListArray.from_arrays(likelihoods.ravel(), n_classes)

    def predict(slices: Iterable[pa.Array]) -> Iterator[tuple]:
        cache = WordCache(score_words, pa.list_(pa.float32(), n_classes))
        for texts in slices:
            words, offsets = split_words(texts)
            word_scores = cache(words).flatten().to_numpy().reshape(-1, n_classes)
            totals = np.zeros((len(texts), n_classes))
            has_words = np.diff(offsets) > 0
            totals[has_words] = np.add.reduceat(
                word_scores, offsets[:-1][has_words], dtype=np.float64
            )
            score = np.exp(
                totals[:, :-1].max(axis=1) - np.logaddexp.reduce(totals, axis=1)
            )
            predictions = pa.array(model.languages).take(totals[:, :-1].argmax(axis=1))
            has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN)
            yield pc.if_else(has_letter, predictions, UNDETERMINED), pc.if_else(
                has_letter, score, 0.0
            )

    slice_size = min(SLICE_SIZE, 4 * SLICE_SIZE // n_classes)
    return add_columns(
        docs, to_valid_text(text), "lang_pred string, score double", predict, slice_size
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = 0.65,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows whose ``text`` is identified as one of ``languages`` (any by default) with at least ``min_score``.

    Rows are returned unchanged. If the model has no languages, only texts with no letters are dropped.
    """
    if not model.languages:
        return docs.where(to_valid_text("text").rlike(_LETTER_PATTERN))
    scored = identify_language(docs.select("text", struct("*").alias("row")), model)
    is_allowed = col("lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    return scored.where(is_allowed & (col("score") >= min_score)).select("row.*")


def _normalise_words(words: pa.Array) -> pa.Array:
    """Lowercase and trim each word, collapse internal whitespace and prepend a single space."""
    parts = pc.utf8_split_whitespace(
        pc.utf8_trim_whitespace(pc.utf8_lower(words.cast(pa.string())))
    )
    return pc.binary_replace_slice(pc.binary_join(parts, " "), 0, 0, " ")


def _compute_sample_thresholds(
    sample_keys: DataFrame, rows_per_language: int
) -> dict[str, int]:
    """Map each language, sorted by name, to the largest of its ``rows_per_language`` smallest sample keys (``lot``)."""
    row_counts = dict(
        sample_keys.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(row_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not row_counts:
        return {}
    # Keys are uniformly distributed, so a cutoff based on the row count keeps only slightly more rows than needed.
    cutoffs = {
        lang: min(
            _SAMPLE_KEY_RANGE,
            int(_SAMPLE_KEY_RANGE * (1.2 * rows_per_language + 20) / n_rows),
        )
        for lang, n_rows in row_counts.items()
    }
    candidates = sample_keys.where(col("lot") < _lookup_by_language(cutoffs)).groupBy(
        "lang"
    )
    threshold = array_max(F.slice(sort_array(collect_set("lot")), 1, rows_per_language))
    return dict(sorted(candidates.agg(threshold).collect()))


def _lookup_by_language(mapping: dict[str, int]) -> Column:
    return map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))[col("lang")]


def _count_sampled_words(labelled: DataFrame, thresholds: dict[str, int]) -> DataFrame:
    """Count word occurrences in each language's sample. The ``language`` column holds the language index."""
    language_index = _lookup_by_language(
        {lang: index for index, lang in enumerate(thresholds)}
    )
    sample = labelled.where(col("lot") <= _lookup_by_language(thresholds)).withColumn(
        "language", language_index
    )
    words = sample.select("language", explode(split("text", " ")).alias("word")).where(
        "word <> ''"
    )
    word_counts = checkpointed(words.groupBy("language", "word").count())
    return word_counts.coalesce(word_counts.count() // _WORDS_PER_TASK + 1)


def _compute_expected_counts(
    word_counts: DataFrame, vocabulary: Vocabulary, log_probs: np.ndarray
) -> np.ndarray:
    """Compute expected piece counts (the E-step). The driver collects at most one row per piece and language."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros_like(log_probs)
        for batch in batches:
            for language in batch["language"].unique().to_pylist():
                language_rows = batch.filter(pc.equal(batch["language"], language))
                words = _normalise_words(language_rows["word"])
                frequencies = language_rows["count"].to_numpy()
                totals[:, language] += expected_counts(
                    words, vocabulary, log_probs[:, language].copy(), frequencies
                )
        cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": cells, "expected": totals.flat[cells]})

    partial_counts = word_counts.mapInArrow(
        count_partition, "cell long, expected double"
    )
    aggregated = (
        partial_counts.groupBy("cell")
        .agg(F.sum("expected").alias("expected"))
        .toArrow()
    )
    counts = np.zeros_like(log_probs)
    counts.flat[aggregated["cell"].to_numpy()] = aggregated["expected"].to_numpy()
    return counts
