import random
import re

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_built_in_only,
    collect_by_id,
    documents,
    random_text,
    read_parquet_rows,
    table,
    with_conflicting_columns,
)
from tillwright.llm.license_templates import NOTICES, license_templates
from tillwright.llm.licenses import choose_banding, find_licenses, jaccard_lower_bound
from tillwright.llm.queries import license_scan


def make_shingles(text: str | None, shingle_size: int) -> list[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return list(zip(*(words[offset:] for offset in range(shingle_size))))


def brute_force_matches(texts: list[str | None], shingle_size: int = 3) -> set[tuple]:
    matches = set()
    for doc_id, text in enumerate(texts):
        shingles = make_shingles(text, shingle_size)
        for license_name, notice in NOTICES:
            template_shingles = make_shingles(notice, shingle_size)
            template_set = set(template_shingles)
            starts = [
                pos for pos, shingle in enumerate(shingles) if shingle in template_set
            ]
            containment = {
                pos: len(
                    template_set & set(shingles[pos : pos + 2 * len(template_shingles)])
                )
                / len(template_set)
                for pos in starts
            }
            if containment and (max_containment := max(containment.values())) >= 0.8:
                matches.add(
                    (
                        doc_id,
                        license_name,
                        notice,
                        max_containment,
                        max(containment, key=containment.get),
                    )
                )
    return matches


def make_text_with_notice(rng: random.Random, notice: str) -> str:
    words = notice.split()
    for _ in range(rng.randint(0, len(words) // 10)):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = ["edited"] * rng.randint(0, 1)
    n_prefix_words = rng.choice([0, rng.randrange(30), rng.randrange(950, 1200)])
    return f"{random_text(rng.random(), n_prefix_words)}\n{' '.join(words).upper()} {random_text(rng.random(), rng.choice([0, 1, 300]))}"


@pytest.mark.parametrize("shingle_words", [3, 5])
def test_matches_brute_force_for_exact_and_edited_notices_at_any_offset(
    spark, shingle_words
):
    rng = random.Random(5)
    texts = EDGE_CASE_TEXTS + [
        make_text_with_notice(rng, notice) for _, notice in NOTICES * 6
    ]
    texts += [
        random_text(1, 60_000) + " All rights reserved",
        "the MIT License is not what it is under, the MIT says",
    ]
    result_df = find_licenses(
        with_conflicting_columns(documents(spark, texts)),
        license_templates(spark),
        shingle_words=shingle_words,
    )
    assert (
        set(map(tuple, result_df.collect()))
        == brute_force_matches(texts, shingle_words)
        != set()
    )


def test_license_scan_returns_every_document_with_its_licenses(spark, medium_chain):
    docs = read_parquet_rows(medium_chain)
    result_df = license_scan(spark, medium_chain)
    matches = brute_force_matches([doc["text"] for doc in docs])
    rows = collect_by_id(result_df)
    assert matches and len(rows) == len(docs)
    for index, doc in enumerate(docs):
        assert rows[doc["doc_id"]]["licenses"] == ",".join(
            sorted({m[1] for m in matches if m[0] == index})
        )
    assert_built_in_only(result_df)


def test_banding_meets_target_collision_probability_for_any_template_length():
    for n_shingles in range(1, 400):
        jaccard = jaccard_lower_bound(n_shingles, 3, 0.8)
        banding = choose_banding(jaccard, 1e-4)
        assert (
            banding.collision_probability(jaccard) >= 1 - 1e-4 and banding.bands <= 70
        )


def test_handles_null_ids_duplicate_rows_and_invalid_templates(spark):
    docs = table(
        spark,
        "doc_id long, text string",
        [(None, "a b c"), (1, "x a b c a b c"), (1, "x a b c a b c")],
    )
    templates_df = table(
        spark,
        "license string, text string",
        [("L", "a b c"), ("L", "a b c"), ("M", None), ("N", "a b")],
    )
    actual = sorted(map(tuple, find_licenses(docs, templates_df).collect()), key=str)
    assert actual == [(1, "L", "a b c", 1.0, 1), (None, "L", "a b c", 1.0, 0)]
    assert (
        find_licenses(docs, templates_df.limit(0)).collect()
        == find_licenses(docs.limit(0), templates_df).collect()
        == []
    )
