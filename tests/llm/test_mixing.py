import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_built_in_only,
    collect_by_id,
    read_parquet_rows,
    table,
    with_conflicting_columns,
)
from tillwright.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from tillwright.llm.queries import source_mix

SIZED_DOCS_SCHEMA = "doc_id long, source string, tokens long, merit double"
WEIGHTS_SCHEMA = "source string, weight double"
MEASURE_COLUMNS = "tokens", "merit"


def reference_targets(source_sizes: dict) -> dict:
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: index % 3 + 1 for index, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        size_per_weight = Fraction(
            sum(source_sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * size_per_weight > 3 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * size_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * source_sizes[source]
            del weights[source]


def test_sources_meet_targets_with_whole_epochs_and_documents(
    spark, medium_chain, tmp_path
):
    texts = [doc["text"] for doc in read_parquet_rows(medium_chain)] + EDGE_CASE_TEXTS
    sources = (
        ["hot"] * 700
        + ["é"] * 150
        + ["Z"] * 60
        + [None] * 50
        + [""] * 35
        + ["😀", "￿"] * 2
        + ["a"]
    )
    sources += ["blank"] * 4 + ["odd"] * 8
    docs = table(
        spark,
        "doc_id long, text string, source string",
        zip(range(len(texts)), texts, sources, strict=True),
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    result_df = source_mix(spark, str(tmp_path))
    rows = collect_by_id(result_df)
    rows_by_source = defaultdict(list)
    for doc_id, (text, source) in enumerate(zip(texts, sources)):
        assert rows[doc_id]["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        rows_by_source[source].append(rows[doc_id])

    source_sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in reference_targets(source_sizes).items():
        source_rows, epochs = rows_by_source[source], target // max(
            1, source_sizes[source]
        )
        assert all(
            row["source_size"] == source_sizes[source]
            and row["target"] == pytest.approx(target)
            for row in source_rows
        )
        assert all(
            row["taken"] in (epochs * row["size"], min(3, epochs + 1) * row["size"])
            for row in source_rows
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )
    assert_built_in_only(result_df)


def test_sampling_is_quality_weighted_and_independent_of_row_order(spark):
    docs = table(
        spark,
        SIZED_DOCS_SCHEMA,
        [(doc_id, "web", 10, [1.0, 4.0][doc_id % 2]) for doc_id in range(20_000)],
    )
    weights_df = table(spark, WEIGHTS_SCHEMA, [("web", 1.0)])
    input_dfs = docs, docs.repartition(5)
    sample, repartitioned_sample = (
        collect_by_id(
            mix_sources(df, weights_df, *map(col, MEASURE_COLUMNS), budget_share=0.05)
        )
        for df in input_dfs
    )
    quality_counts = Counter(row["merit"] for row in sample.values())
    assert (
        sample == repartitioned_sample
        and len(sample) == 1000
        and 3 < quality_counts[4.0] / quality_counts[1.0] < 5
    )


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    rows = [
        (1, "a", 10, None),
        (2, "a", 10, 1.0),
        (3, "a", 10, float("nan")),
        (4, "unweighted", 10, 1.0),
    ]
    rows += [
        (None, None, 2, 1.0),
        (None, None, 2, 1.0),
        (5, None, None, 1.0),
        (6, "negative", 6, 1.0),
    ]
    docs = with_conflicting_columns(table(spark, SIZED_DOCS_SCHEMA, rows))
    weights_df = table(
        spark,
        WEIGHTS_SCHEMA,
        [("a", 1.0), (None, 9.0), ("absent", 5.0), ("negative", -1.0)],
    )
    mixed_df = mix_sources(
        docs, weights_df, *map(col, MEASURE_COLUMNS), budget_share=0.44
    )
    assert mixed_df.columns == docs.columns
    row_counts = Counter((row.doc_id, row.size) for row in mixed_df.collect())
    assert row_counts == {(2, "mine"): 1, (None, "mine"): 6, (5, "mine"): 3}


def test_empty_input_returns_no_rows(spark):
    docs = table(spark, SIZED_DOCS_SCHEMA, [])
    assert (
        plan_mix(
            docs, assign_cyclic_weights(docs), *map(col, MEASURE_COLUMNS)
        ).collect()
        == []
    )
