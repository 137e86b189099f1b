from collections import Counter

import pytest

from tests.llm.support import documents, table
from tillwright.llm.cli import main
from tillwright.llm.pieces import decode_pieces
from tillwright.llm.queries import BYTE_TOKENIZER_FILE, PIECE_MODEL_FILE
from tillwright.llm.token_files import read_token_files
from tillwright.llm.vocabulary import get_tokenizer_path

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


@pytest.fixture
def run(spark, tmp_path, output):
    """Run a CLI command and return its output directory. DataFrame arguments are written to Parquet first."""

    def run_command(command: str, input_df, **options) -> str:
        argv = [command, "--output", output]
        for name, value in {"input": input_df, **options}.items():
            if hasattr(value, "write"):
                value.write.parquet(f"{tmp_path}/{name}")
                value = tmp_path / name
            argv += [f"--{name.replace('_', '-')}", str(value)]
        main(argv)
        return output

    return run_command


def read_sorted_rows(spark, path: str, *columns: str) -> list[tuple]:
    return sorted(map(tuple, spark.read.parquet(path).select(*columns).collect()))


def test_languages_trains_on_separate_labelled_table(spark, run):
    examples = [
        (1, "the house and the garden", "en"),
        (2, "das Haus und der Garten", "de"),
    ]
    labelled_df = table(spark, "doc_id long, text string, lang string", examples)
    docs = documents(spark, ["der Garten", "the garden", None])
    output = run(
        "languages",
        docs,
        labelled=labelled_df,
        model=get_tokenizer_path(PIECE_MODEL_FILE),
    )
    assert read_sorted_rows(spark, output, "doc_id", "lang_pred") == [
        (0, "de"),
        (1, "en"),
        (2, "und"),
    ]


def test_deduplicate_removes_duplicates(spark, run):
    output = run(
        "deduplicate",
        documents(spark, ["a b c", "c b a", "other"]),
        shingle_words=1,
        max_distance=0,
    )
    assert read_sorted_rows(spark, output, "doc_id") == [(0,), (2,)]


def test_redact_replaces_secrets_with_placeholder(spark, run):
    # The password is a fake test value.
    output = run(
        "redact",
        documents(spark, ["my password=made-up-for-the-test here"]),
        placeholder="*",
    )
    assert read_sorted_rows(spark, output, "text") == [("my * here",)]


def test_licenses_matches_custom_templates(spark, run):
    templates_df = table(
        spark, "license string, text string", [("Own", "share it with friends")]
    )
    output = run(
        "licenses",
        documents(spark, ["All rights reserved", "Share it with friends!"]),
        templates=templates_df,
    )
    assert read_sorted_rows(spark, output, "doc_id", "license") == [(1, "Own")]


def test_mix_applies_source_weights(spark, run):
    docs = table(
        spark,
        "doc_id long, text string, source string",
        [(n, "word", "ab"[n % 2]) for n in range(20)],
    )
    output = run("mix", docs, weights='{"a": 3, "b": 1}')
    assert Counter(read_sorted_rows(spark, output, "source")) == {("a",): 15, ("b",): 5}


def test_chats_splits_conversations_by_token_budget(spark, run):
    # Synthetic conversation.
    rows = [(1, 0, "user", "q"), (1, 1, "assistant", "a")]
    output = run(
        "chats",
        table(spark, "conv_id long, turn long, role string, text string", rows),
        tokens=5,
    )
    assert read_sorted_rows(spark, output, "first_turn", "n_tokens") == [(0, 5), (1, 5)]


def test_pieces_round_trip(spark, run, vocabulary):
    output = run(
        "pieces",
        documents(spark, ["some words"]),
        model=get_tokenizer_path(PIECE_MODEL_FILE),
    )
    assert (
        decode_pieces(spark.read.parquet(output), vocabulary).first().decoded
        == "some words"
    )


def test_token_files_round_trip(spark, run):
    output = run(
        "token-files",
        documents(spark, [None]),
        tokenizer=get_tokenizer_path(BYTE_TOKENIZER_FILE),
        end_id=7,
    )
    assert list(map(tuple, read_token_files(spark, output).collect())) == [
        (0, 0, 1, [7])
    ]


def test_vector_groups_applies_cosine_threshold(spark, run):
    vectors_df = table(
        spark, VECTORS_SCHEMA, enumerate([[1.0, 0.0], [1.0, 1.0], [-1.0, 0.0]])
    )
    output = run("vector-groups", vectors_df, min_cosine=0.7)
    assert read_sorted_rows(spark, output, "vec_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
    ]


def test_neighbours_accepts_separate_query_table(spark, run):
    vectors_df = table(
        spark, VECTORS_SCHEMA, enumerate([[1.0, 0.0], [1.0, 1.0], [-1.0, 0.0]])
    )
    output = run(
        "neighbours",
        vectors_df,
        queries=table(spark, VECTORS_SCHEMA, [(9, [2.0, 1.0])]),
        k=2,
    )
    assert read_sorted_rows(spark, output, "query_id", "rank", "vec_id", "score") == [
        (9, 1, 1, 3.0),
        (9, 2, 0, 2.0),
    ]


def test_reports_missing_required_option(capsys):
    with pytest.raises(SystemExit):
        main(["mix", "--input", "documents", "--output", "mixed"])
    assert "required: --weights" in capsys.readouterr().err
