import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, crc32, when

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    enumerate_segmentations,
    read_parquet_rows,
    table,
    with_conflicting_columns,
)
from tillwright.llm import lattice
from tillwright.llm.language import (
    identify_language,
    filter_by_language,
    train_language_model,
)
from tillwright.llm.queries import language_predictions, read_corpus

WORDS = [" interesting", " é\U000e0041", "", " a", "漢字", "ab12qzthe9"]
LABELLED_SCHEMA = "doc_id long, text string, lang string"
ENGLISH = "the weather is nice and the house is small"
GERMAN = "das Wetter ist schön und das Haus ist klein"


@pytest.fixture(scope="module")
def model(spark, vocabulary):
    rows = [
        *[(1, ENGLISH, "en")] * 2,
        (None, GERMAN, "de"),
        (3, "ciao", None),
        (4, None, "it"),
        (5, "1", "x"),
    ]
    return train_language_model(
        with_conflicting_columns(table(spark, LABELLED_SCHEMA, rows)), vocabulary
    )


@pytest.mark.usefixtures("any_lattice_size")
def test_forward_algorithm_sums_over_all_segmentations(vocabulary):
    log_probs = np.log(
        np.random.default_rng(1).dirichlet(np.ones(len(vocabulary)), 3).T
    )
    actual = lattice.log_likelihoods(pa.array(WORDS), vocabulary, log_probs)
    for word, log_likelihood in zip(WORDS, actual, strict=True):
        segmentation_log_probs = [
            log_probs[piece_ids].sum(axis=0)
            for piece_ids in enumerate_segmentations(word, vocabulary)
        ]
        assert log_likelihood == pytest.approx(
            np.logaddexp.reduce(segmentation_log_probs)
        )


@pytest.mark.usefixtures("any_lattice_size")
def test_expected_counts_weight_segmentations_by_probability(vocabulary):
    log_probs = np.log(np.random.default_rng(2).uniform(size=len(vocabulary)))
    word_counts = np.array([3, 1, 9, 2, 5, 4])
    expected = np.zeros(len(vocabulary))
    for word, count in zip(WORDS, word_counts):
        segmentations = enumerate_segmentations(word, vocabulary)
        probs = np.exp([log_probs[piece_ids].sum() for piece_ids in segmentations])
        for piece_ids, prob in zip(segmentations, probs):
            np.add.at(expected, piece_ids, count * prob / probs.sum())
    assert np.allclose(
        lattice.expected_counts(pa.array(WORDS), vocabulary, log_probs, word_counts),
        expected,
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, medium_chain, tmp_path
):
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    mislabelled_df = read_corpus(spark, medium_chain).withColumn(
        "lang", when(is_held_out, "xx").otherwise(col("lang"))
    )
    mislabelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    predictions = collect_by_id(language_predictions(spark, str(tmp_path)))
    docs = read_parquet_rows(medium_chain)
    held_out_docs = [
        doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 0
    ]
    assert len(predictions) == len(docs) and all(
        0 <= row["score"] <= 1 for row in predictions.values()
    )
    assert {doc["doc_id"] for doc in held_out_docs} == {
        doc_id for doc_id, row in predictions.items() if row["held_out"]
    }
    assert (
        np.mean(
            [
                predictions[doc["doc_id"]]["lang_pred"] == doc["lang"]
                for doc in held_out_docs
            ]
        )
        >= 0.98
    )


def test_trains_only_on_labelled_texts_with_letters(model):
    assert model.languages == ("de", "en")
    assert np.exp(model.log_probs.astype(float)).sum(axis=0) == pytest.approx(
        [1, 1], abs=1e-5
    )


def test_training_sample_is_capped_and_not_reduced_by_duplicates(spark, vocabulary):
    words = "house water table green light paper stone river".split()
    docs = table(
        spark,
        LABELLED_SCHEMA,
        [(doc_id, word, "en") for doc_id, word in enumerate(words)] * 500,
    )
    log_probs = train_language_model(docs, vocabulary, rows_per_language=3).log_probs
    assert (np.exp(log_probs) > 0.1).sum() == 3


def test_edge_case_texts_are_classified_iff_they_contain_a_letter(spark, model):
    predictions = collect_by_id(
        identify_language(
            with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS * 2)), model
        )
    )
    for doc_id, text in enumerate(EDGE_CASE_TEXTS * 2):
        if any(map(str.isalpha, text or "")):
            assert (
                predictions[doc_id]["lang_pred"] in model.languages
                and 0 <= predictions[doc_id]["score"] <= 1
            )
        else:
            assert (predictions[doc_id]["lang_pred"], predictions[doc_id]["score"]) == (
                "und",
                0,
            )


def test_scores_full_text_and_breaks_ties_by_language_order(spark, model):
    texts = [f"{ENGLISH} " * 500 + f"{GERMAN} " * 900, ENGLISH.upper()]
    predictions = collect_by_id(identify_language(documents(spark, texts), model))
    assert [predictions[0]["lang_pred"], predictions[1]["lang_pred"]] == ["de", "en"]
    tied_model = type(model)(model.vocabulary, ("aa", "bb"), model.log_probs[:, [1, 1]])
    assert identify_language(documents(spark, [ENGLISH]), tied_model).first()[2:] == (
        "aa",
        pytest.approx(0.5),
    )


def test_filter_keeps_high_confidence_rows_unchanged(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [ENGLISH, GERMAN, None, "42", "漢字かな"])
    )
    assert sorted(filter_by_language(docs, model).collect()) == sorted(
        docs.where("doc_id < 2").collect()
    )
    assert list(collect_by_id(filter_by_language(docs, model, languages=["de"]))) == [1]


def test_handles_empty_training_set_and_empty_input(spark, vocabulary, model):
    empty_model = train_language_model(table(spark, LABELLED_SCHEMA, []), vocabulary)
    docs = documents(spark, [ENGLISH, "42"])
    assert {
        row.lang_pred for row in identify_language(docs, empty_model).collect()
    } == {"und"}
    assert list(collect_by_id(filter_by_language(docs, empty_model))) == [0]
    assert identify_language(documents(spark, []), model).collect() == []
