from collections import Counter

from pyspark.sql.functions import size

from corpus_pipeline import STAGES, main, run
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    read_parquet_rows,
    table,
    with_conflicting_columns,
)
from tillwright.llm.pieces import decode_pieces
from tillwright.llm.secret_scan import find_secrets

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Dummy value for testing; not a real credential.
FAKE_CREDENTIAL = "password=made-up-for-the-test"


def test_each_stage_consumes_previous_stage_output(
    spark, small_chain, vocabulary, tmp_path
):
    rows = [tuple(doc.values()) for doc in read_parquet_rows(small_chain)]
    _, longest, lang, source, _ = max(rows, key=lambda row: len(row[1]))
    secret_text = f"{' '.join(reversed(longest.split()))} {FAKE_CREDENTIAL}"
    rows += [
        (1000, f"{longest} the", lang, source, 1),
        (1001, secret_text, None, None, len(secret_text)),
        rows[0],
        (None,) * 5,
    ]
    rows += [
        (doc_id, text, None, "odd", None)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS, 2000)
    ]
    docs_df = with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows))
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")

    main(["--input", str(tmp_path), "--output", str(tmp_path)])
    stage_dfs = [
        docs_df,
        *(spark.read.parquet(f"{tmp_path}/{name}") for name, _ in STAGES),
    ]
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    raw, lang_filtered, deduped, redacted, mixed, encoded = (
        df.collect() for df in stage_dfs
    )

    assert (
        {row for row in raw if row.lang and len(row.text) > 100}
        <= set(lang_filtered)
        <= set(raw)
    )
    assert not {None, 2000, 2001, 2008} & {row.doc_id for row in lang_filtered}
    assert set(deduped) < set(lang_filtered) and 1000 not in {
        row.doc_id for row in deduped
    }
    assert len({row.text for row in deduped}) == len(deduped) == len(redacted)

    ids_with_secrets = {
        row.doc_id
        for row in find_secrets(stage_dfs[2]).where(size("secrets") > 0).collect()
    }
    changed = set(redacted) - set(deduped)
    assert 1001 in ids_with_secrets == {row.doc_id for row in changed}
    assert all(
        row.n_chars == len(row.text) and FAKE_CREDENTIAL not in row.text
        for row in changed
    )

    assert set(mixed) < set(redacted) and 1 < max(Counter(mixed).values()) <= 3
    decoded = (
        decode_pieces(stage_dfs[-1], vocabulary).select("doc_id", "decoded").collect()
    )
    assert Counter(map(tuple, decoded)) == Counter(
        (row.doc_id, row.text) for row in mixed
    )
    assert sorted(map(str, run(spark, str(tmp_path)).collect())) == sorted(
        map(str, encoded)
    )


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, small_chain, tmp_path
):
    failed_dir = tmp_path / "stopped"
    resumed_dir = tmp_path / "resumed"
    table(spark, DOCUMENTS_SCHEMA, [(-1, "mixed", "en", "web", 5)] * 2).write.parquet(
        f"{failed_dir}/source_mixing"
    )
    (failed_dir / "sentencepiece_encoding" / "_temporary").mkdir(parents=True)
    main(
        [
            "--input",
            small_chain,
            "--output",
            str(resumed_dir),
            "--resume-from",
            str(failed_dir),
        ]
    )
    assert [stage_dir.name for stage_dir in resumed_dir.iterdir()] == [
        "sentencepiece_encoding"
    ]
    encoded = spark.read.parquet(f"{resumed_dir}/sentencepiece_encoding").collect()
    assert [(row.doc_id, row.round_trip) for row in encoded] == [(-1, True)] * 2


def test_every_stage_handles_all_null_rows(spark):
    docs_df = table(spark, DOCUMENTS_SCHEMA, [(None,) * 5] * 2)
    assert [len(stage(spark, docs_df, "").collect()) for _, stage in STAGES] == [
        0,
        1,
        2,
        0,
        2,
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    table(spark, DOCUMENTS_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert run(spark, str(tmp_path)).collect() == []
