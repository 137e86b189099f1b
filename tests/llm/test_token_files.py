import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    read_parquet_rows,
    table,
    with_conflicting_columns,
)
from tillwright.llm.queries import BYTE_TOKENIZER_FILE, token_file_checksums
from tillwright.llm.simple8b import SELECTOR_COUNTS, SELECTOR_BIT_WIDTHS, pack, unpack
from tillwright.llm.token_files import MAGIC, read_token_files, write_token_files
from tillwright.llm.tokenizing import TextEncoder, token_lengths
from tillwright.llm.vocabulary import get_tokenizer_path


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER_FILE))


@pytest.fixture(scope="module")
def encoder(library):
    return TextEncoder(library.to_str(), token_lengths(library.to_str()))


def reference_token_ids(library: Tokenizer, text: str | None) -> list[int]:
    return [*library.encode(text or "", add_special_tokens=False).ids, 2]


@settings(deadline=None, max_examples=80)
@given(
    st.lists(st.tuples(st.integers(0, 64), st.integers(1, 700)), max_size=8),
    st.integers(1, 60),
    st.data(),
)
def test_pack_unpack_round_trips_any_slice(runs, escape_bits, data):
    rng = np.random.default_rng(0)
    ids = np.concatenate(
        [
            np.zeros(0, np.uint64),
            *(rng.integers(0, 2**bits, size, np.uint64) for bits, size in runs),
        ]
    )
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    packed = pack(ids, escape_bits)
    assert np.array_equal(unpack(packed, 0, len(ids), np.uint64), ids)
    assert np.array_equal(unpack(packed, start, stop, np.uint64), ids[start:stop])


@pytest.mark.parametrize("selector", range(2, 16))
def test_each_selector_fills_one_word(selector):
    ids = np.full(
        SELECTOR_COUNTS[selector],
        2 ** int(SELECTOR_BIT_WIDTHS[selector]) - 2,
        np.uint64,
    )
    assert (pack(ids, 60).words >> 60).tolist() == [selector]


def test_pack_bit_layout_with_escaped_value():
    packed = pack(np.array([0, 50_000, 20_000, 4], np.uint32))
    assert packed.words.tolist() == [12 << 60 | 5 << 45 | 20_001 << 30 | 0 << 15 | 1]
    assert packed.escapes.tolist() == [50_000] and packed.offsets.tolist() == [
        [0, 0],
        [1, 1],
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab1.,'s  \n\t\x1f\x85\xa0 ᠎   　àé漢😀", max_size=25), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(library, encoder, texts):
    ids, lengths = encoder(pa.array(texts), 2)
    assert [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])] == [
        reference_token_ids(library, t) for t in texts
    ]


def test_checksum_query_reads_all_documents_in_order(spark, medium_chain, library):
    expected, offset = [], 0
    for doc in sorted(read_parquet_rows(medium_chain), key=lambda doc: doc["doc_id"]):
        ids = reference_token_ids(library, doc["text"])
        expected.append(
            (doc["doc_id"], offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        )
        offset += len(ids)
    assert (
        sorted(map(tuple, token_file_checksums(spark, medium_chain).collect()))
        == expected
    )


@pytest.mark.parametrize("name", [BYTE_TOKENIZER_FILE, "word_bpe_49k.json"])
def test_edge_case_rows_round_trip_through_token_files(spark, output, name):
    rows = [
        *enumerate(EDGE_CASE_TEXTS, -3),
        (20, "twice"),
        (20, "twice"),
        (None, "no id"),
    ]
    docs_df = with_conflicting_columns(
        table(spark, "doc_id long, text string", reversed(rows))
    )
    write_token_files(docs_df, output, get_tokenizer_path(name), end_id=2)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    stored = read_token_files(spark, output).orderBy("start").collect()
    assert [(row.doc_id, row.ids) for row in stored] == [
        (doc_id, reference_token_ids(tokenizer, text)) for doc_id, text in rows
    ]
    assert (
        sorted(read_token_files(spark, output, between=(8, 25)).collect())
        == stored[11:14]
    )
    assert read_token_files(spark, output, between=(10, 15)).collect() == []
    assert {file.read_bytes()[:8] for file in Path(output).glob("*.s8b")} == {MAGIC}


def test_rerun_overwrites_corpus_and_stale_files_are_ignored(spark, output):
    for texts in (["old", "older"], ["new"], []):
        write_token_files(
            documents(spark, texts),
            output,
            get_tokenizer_path(BYTE_TOKENIZER_FILE),
            end_id=2,
        )
        assert read_token_files(spark, output).count() == len(texts)
