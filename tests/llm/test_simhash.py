import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    reference_components,
    read_parquet_rows,
    table,
    with_conflicting_columns,
)
from tillwright.functions import frames
from tillwright.llm import simhash
from tillwright.llm.components import with_component
from tillwright.llm.queries import simhash_duplicates
from tillwright.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    find_simhash_groups,
)


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return sum(
        1 << 63 - position
        for position, bits in enumerate(zip(*hashes))
        if 2 * bits.count("1") > len(bits)
    )


def reference_groups(fingerprints: dict[int, int], radius: int) -> dict[int, int]:
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    )
    return reference_components(fingerprints, edges)


def test_fingerprints_and_groups_match_brute_force(spark, small_chain, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "É a B c",
        "a b " * 40_000,
        *(doc["text"] for doc in read_parquet_rows(small_chain)),
    ]
    texts += [f"{random_text(1, 2000)} {suffix}" for suffix in "abcdefgh"]
    with_conflicting_columns(documents(spark, texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    groups = reference_groups(fingerprints, 3)
    rows = simhash_duplicates(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, rows)) == [
        (doc_id, f"{fp:016x}", groups[doc_id]) for doc_id, fp in fingerprints.items()
    ]


def test_shingles_span_chunk_boundaries(spark, monkeypatch):
    monkeypatch.setattr(simhash, "_STRETCH", re.compile(rb"(?s).{1,4}\S*"))
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        random_text(2, 40),
        "a b c          ",
        "a          b",
    ]
    actual = [
        row.fingerprint % 2**64
        for row in sorted(simhash.with_fingerprint(documents(spark, texts)).collect())
    ]
    assert actual == list(map(plain_fingerprint, texts))


@pytest.mark.parametrize("radius", [0, 2, 3, 5])
def test_links_exactly_the_pairs_within_hamming_radius(spark, radius):
    rng, values = random.Random(radius), [0, 2**64 - 1]
    for distance in range(radius + 3):
        for split_index in [*range(distance + 1)] * 4:
            bits = [1 << bit for bit in rng.sample(range(64), distance)]
            shared_bits = rng.getrandbits(64) & ~sum(bits)
            values += [
                shared_bits | sum(bits[:split_index]),
                shared_bits | sum(bits[split_index:]),
            ]
    for _ in range(150):
        values.append(
            rng.choice(values[-5:])
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    signed = [
        (doc_id, value - (value >> 63 << 64)) for doc_id, value in enumerate(values)
    ]
    rows = group_fingerprints(
        table(spark, "doc_id long, fingerprint long", signed), max_distance=radius
    ).collect()
    assert {row.doc_id: row.component_id for row in rows} == reference_groups(
        dict(enumerate(values)), radius
    )


def test_groups_match_reference_with_many_buckets(spark, monkeypatch):
    for name, limit in {"_MAX_TASKS": 16, "_VARIANTS_PER_BUCKET": 1000}.items():
        monkeypatch.setattr(simhash, name, limit)
    rng = random.Random(8)
    values = [rng.getrandbits(63) for _ in range(300)]
    values += [
        value ^ sum(1 << bit for bit in rng.sample(range(63), rng.randint(3, 4)))
        for value in values
    ]
    rows = group_fingerprints(
        table(spark, "doc_id long, fingerprint long", enumerate(values))
    ).collect()
    assert {row.doc_id: row.component_id for row in rows} == reference_groups(
        dict(enumerate(values)), 3
    )


def test_linear_hash_preserves_xor_and_distributes_near_duplicates_evenly(spark):
    rng = random.Random(9)
    centre = rng.getrandbits(63)
    masks = {sum(1 << bit for bit in rng.sample(range(64), 4)) for _ in range(16_000)}
    df = table(
        spark,
        "centre long, mask long",
        [(centre, mask - (mask >> 63 << 64)) for mask in masks],
    )
    df = df.selectExpr("*", "centre ^ mask AS variant")
    hashes = df.select(
        *(simhash._linear_hash(name, 5) for name in df.columns)
    ).collect()
    assert all(
        variant_hash == centre_hash ^ mask_hash
        for centre_hash, mask_hash, variant_hash in hashes
    )
    bucket_sizes = Counter(variant_hash for *_, variant_hash in hashes)
    assert (
        set(bucket_sizes) == set(range(32))
        and max(bucket_sizes.values()) < 1.25 * len(masks) / 32
    )


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_deduplication_keeps_one_row_per_group(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", broadcast_rows)
    a, b, c, d = (random_text(seed, 3000) for seed in range(4))
    rows = [
        (5, a),
        (3, a + " more"),
        (None, a),
        (7, b),
        (7, b),
        (None, c),
        (7, d),
        (9, None),
        (8, " "),
        (10, ""),
    ]
    docs_df = with_conflicting_columns(
        table(spark, "doc_id long, text string", rows + [(n, a) for n in range(20, 60)])
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    actual = [tuple(row[:2]) for row in deduped_df.collect()]
    assert len(actual) == 5 and set(actual) == {
        (3, a + " more"),
        (7, b),
        (None, c),
        (7, d),
        (8, " "),
    }


def test_handles_null_ids_and_duplicate_rows(spark):
    docs_df = table(
        spark,
        "doc_id long, text string",
        [(None, "a b"), (4, "A B"), (4, "A B"), (None, "other")],
    )
    actual = [
        (row.doc_id, row.component_id) for row in find_simhash_groups(docs_df).collect()
    ]
    assert sorted(actual, key=str) == [(4, 4), (4, 4), (None, 4), (None, None)]


def test_empty_input_returns_no_rows(spark):
    assert (
        find_simhash_groups(documents(spark, [])).collect()
        == drop_near_duplicates(documents(spark, [])).collect()
        == []
    )


@pytest.mark.parametrize("links_per_task", [5, 1000])
def test_connected_components_are_independent_of_edges_per_task(spark, links_per_task):
    rng = random.Random(4)
    edges = [(rng.randrange(80), rng.randrange(80)) for _ in range(60)]
    nodes_df = table(
        spark, "node long, label long", [(-node, node) for node in range(90)]
    )
    result_df = with_component(
        nodes_df,
        table(spark, "a long, b long", [(-a, -b) for a, b in edges]),
        links_per_task,
    )
    assert {
        row.label: row.component for row in result_df.collect()
    } == reference_components(range(90), edges)
