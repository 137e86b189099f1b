"""From raw documents to a tokenised training mix.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All stages except the last
preserve the input schema, including extra columns, and every stage returns an empty DataFrame for empty input.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when, xxhash64

from tillwright.llm.frames import unique_column_name
from tillwright.llm.language import filter_by_language, train_language_model
from tillwright.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    prose_quality,
    word_count,
)
from tillwright.llm.pieces import encode_pieces
from tillwright.llm.queries import load_piece_vocabulary, read_corpus
from tillwright.llm.secret_scan import redact_secrets
from tillwright.llm.simhash import drop_near_duplicates
from tillwright.session import build_session, create_scratch_folder
from tillwright.sources.files import Folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language ID model on the labelled documents and drop documents it cannot classify confidently.

    Texts that are null, empty or contain no letters are dropped. A null ``lang`` does not cause a row to be dropped,
    and ``lang`` is never modified.
    """
    return filter_by_language(docs, train_language_model(docs, load_piece_vocabulary()))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates using SimHash, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars``. Null, empty and secret-free texts are unchanged."""
    original_hash_col = unique_column_name(docs, "original")
    redacted_df = redact_secrets(docs.withColumn(original_hash_col, xxhash64("text")))
    if "n_chars" in docs.columns:
        text_changed = xxhash64("text") != col(original_hash_col)
        redacted_df = redacted_df.withColumn(
            "n_chars", when(text_changed, length("text")).otherwise(col("n_chars"))
        )
    return redacted_df.drop(original_hash_col)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that word counts per source follow the weights 1, 2, 3, 1, ... in source name order.

    A document appears at most three times, and copies keep its ``doc_id``. A null source sorts last, and null or
    empty text counts as zero words.
    """
    return mix_sources(docs, assign_cyclic_weights(docs), word_count(), prose_quality())


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its SentencePiece ids, verifying that they round-trip. Null text yields no ids."""
    return encode_pieces(docs, load_piece_vocabulary()).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("secret_scan", redact),
    ("source_mixing", mix),
    ("sentencepiece_encoding", encode),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    resume_from: str | None = None,
) -> DataFrame:
    """Run the stages on the corpus in ``sf_dir``, writing each result as Parquet and reading it back for the next.

    Results are written to ``<output>/<stage>``, which must not exist. ``output`` defaults to a shared scratch directory
    that lasts for the session. ``resume_from`` is the output directory of an interrupted run; if given, the pipeline
    resumes after the last stage completed there.
    """
    docs = read_corpus(spark, sf_dir)
    pending_stages = STAGES
    output = output or create_scratch_folder(spark)
    for n_completed, (name, _) in enumerate(STAGES, 1):
        if resume_from and Folder(spark, f"{resume_from}/{name}").has("_SUCCESS"):
            docs = spark.read.parquet(f"{resume_from}/{name}")
            pending_stages = STAGES[n_completed:]
    for name, stage in pending_stages:
        stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input", required=True, metavar="FOLDER", help="where documents.parquet lies"
    )
    parser.add_argument(
        "--output",
        required=True,
        metavar="FOLDER",
        help="a new folder for each stage's result",
    )
    parser.add_argument(
        "--resume-from",
        metavar="FOLDER",
        help="a stopped run's output, whose finished stages count",
    )
    args = parser.parse_args(argv)
    run(build_session(), args.input, args.output, args.resume_from)


if __name__ == "__main__":
    main()
