"""Small test corpora, DataFrame helpers and brute-force reference implementations."""

import random
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\x0b\x0c",
    "one",
    "Two  WORDS ",
    "  it's\n we'll \n\n go  on　 and   on\x1c \x85 there",
    "naïve café è Straße 漢字かな 😀 \U000e0041 \x00 ▁marker",
    "12345 67890 ... ---",
    "a <|endoftext|> b<|endoftext|></s> <0x41>",
    "x" * 3000,
    "very long text of words é " * 8000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "result _result row key plan size draw weight count label node part words score survivor redacted original"


def table(spark, schema: str, rows: Iterable[tuple]) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def documents(spark, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, "doc_id long, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS.split()})


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    rows = df.toArrow().to_pylist()
    assert len({row[id_col] for row in rows}) == len(rows)
    return {row[id_col]: row for row in rows}


def read_parquet_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def random_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("ghiklmnoprstuw", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def enumerate_segmentations(text: str, vocabulary) -> list[list[int]]:
    """Return every possible segmentation of a short text as a list of piece ids."""
    fallback_ids = set(vocabulary.byte_ids) | {vocabulary.unknown_id}
    piece_to_id = {
        piece: i
        for i, piece in enumerate(vocabulary.surfaces.to_pylist())
        if i not in fallback_ids
    }

    def segment(remaining: str) -> Iterator[list[int]]:
        if not remaining:
            yield []
        for length in range(1, len(remaining) + 1):
            prefix = remaining[:length].encode()
            if prefix in piece_to_id or length == 1:
                prefix_ids = (
                    [piece_to_id[prefix]]
                    if prefix in piece_to_id
                    else [vocabulary.byte_ids[byte] for byte in prefix]
                )
                yield from (
                    prefix_ids + suffix_ids
                    for suffix_ids in segment(remaining[length:])
                )

    return list(segment(text))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_built_in_only(df: DataFrame) -> None:
    assert not any(
        keyword in get_physical_plan(df)
        for keyword in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
    )
