import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    enumerate_segmentations,
    read_parquet_rows,
    table,
    with_conflicting_columns,
)
from tillwright.llm import batches
from tillwright.llm.lattice import best_pieces
from tillwright.llm.pieces import decode_pieces, encode_pieces
from tillwright.llm.queries import PIECE_MODEL_FILE, piece_encoding
from tillwright.llm.trie import TERMINATOR, DoubleArrayTrie
from tillwright.llm.vocabulary import load_vocabulary, get_tokenizer_path


@settings(deadline=None, max_examples=60)
@given(
    st.sets(st.text("ab é\x00漢", min_size=1, max_size=4)),
    st.text("abc é\x00漢", max_size=30),
)
def test_trie_matches_all_keys_at_all_positions(keys, text):
    key_to_id = {key.encode(): key_id for key_id, key in enumerate(keys)}
    data = text.encode()
    matches = DoubleArrayTrie(key_to_id).matches(
        np.array([*data, TERMINATOR], np.uint8), np.arange(len(data))
    )
    spans = ((start, end) for end in range(len(data) + 1) for start in range(end))
    expected = {
        (start, end, key_to_id[data[start:end]])
        for start, end in spans
        if data[start:end] in key_to_id
    }
    assert set(zip(*matches)) == expected


@pytest.mark.usefixtures("any_lattice_size")
def test_viterbi_finds_highest_scoring_segmentation(vocabulary):
    words = [
        " unbelievable",
        "   x",
        "",
        " naïve\U000e0041é",
        "漢字かな",
        " a\nb;\r",
        "ab12qzthe9",
    ]
    best_ids = best_pieces(pa.array(words), vocabulary).to_pylist()
    for word, ids in zip(words, best_ids):
        candidates = enumerate_segmentations(word, vocabulary)
        assert ids in candidates
        assert vocabulary.scores[ids].sum() == max(
            vocabulary.scores[candidate].sum() for candidate in candidates
        )


def test_unigram_scores_match_sentencepiece(spark, small_chain, vocabulary, tmp_path):
    model_proto = pytest.importorskip(
        "sentencepiece.sentencepiece_model_pb2"
    ).ModelProto()
    with open(get_tokenizer_path(PIECE_MODEL_FILE), "rb") as file:
        model_proto.ParseFromString(file.read())
    model_proto.trainer_spec.model_type = model_proto.trainer_spec.UNIGRAM
    for piece, score in zip(model_proto.pieces, vocabulary.scores):
        piece.score = score
    (path := tmp_path / "unigram.model").write_bytes(model_proto.SerializeToString())
    processor = sentencepiece.SentencePieceProcessor(model_file=str(path))
    assert np.allclose(load_vocabulary(str(path)).scores, vocabulary.scores)

    encoded = collect_by_id(piece_encoding(spark, small_chain))
    for doc in read_parquet_rows(small_chain):
        ids = encoded[doc["doc_id"]]["piece_ids"]
        assert (
            processor.decode(ids) == doc["text"]
            and encoded[doc["doc_id"]]["round_trip"]
        )
        # SentencePiece sums scores in single precision, so it may break near-ties differently.
        assert (
            0
            <= vocabulary.scores[ids].sum()
            - vocabulary.scores[processor.encode(doc["text"])].sum()
            < 0.05
        )


def test_edge_case_and_duplicate_texts_round_trip(spark, vocabulary):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS * 2))
    rows = collect_by_id(decode_pieces(encode_pieces(docs_df, vocabulary), vocabulary))
    for doc_id, text in enumerate(EDGE_CASE_TEXTS * 2):
        row = rows[doc_id]
        assert (row["decoded"], row["round_trip"], row["result"]) == (
            text or "",
            True,
            "mine",
        )
        assert row["n_pieces"] == len(row["piece_ids"])
        assert (
            row["n_byte_pieces"] == np.isin(row["piece_ids"], vocabulary.byte_ids).sum()
        )
    assert (
        rows[0]["piece_ids"] == rows[1]["piece_ids"] == []
        and rows[7]["n_byte_pieces"] >= 7
    )


def test_decode_handles_special_and_invalid_ids(spark, vocabulary):
    utf8_lead_byte_id = int(vocabulary.byte_ids[0xE6])
    id_lists = [None, [], [1, 2], [0], [-5, 10**9, None], [utf8_lead_byte_id]]
    rows = collect_by_id(
        decode_pieces(
            table(spark, "doc_id long, piece_ids array<int>", enumerate(id_lists)),
            vocabulary,
        )
    )
    assert [rows[i]["decoded"] for i in range(6)] == ["", "", "", "�", "���", "�"]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        decode_pieces(
            encode_pieces(documents(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    ("memo_bytes", "computed"),
    [(0, ["a", "bb", "bb", "ccc"]), (1000, ["a", "bb", "ccc"])],
)
def test_full_cache_recomputes_without_changing_results(
    monkeypatch, memo_bytes, computed
):
    monkeypatch.setattr(batches, "_MEMO_BYTES", memo_bytes)
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words.to_pylist())
        return pa.array(map(len, words.to_pylist()), pa.int64())

    cache = batches.WordCache(compute_lengths, pa.int64())
    assert cache(pa.array(["a", "bb", "a"])).to_pylist() == [1, 2, 1]
    assert cache(pa.array(["bb", "ccc"])).to_pylist() == [2, 3]
    assert cache_misses == computed
