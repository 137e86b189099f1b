"""Apply one training-data operator to a Parquet table and store its result.

Each command is a function that takes the input DataFrame and the output folder. Its keyword-only parameters become
command-line options.
"""

import inspect
import json
from argparse import ArgumentParser
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from tillwright.llm.chat import Budget, format_chats
from tillwright.llm.embedding_dedup import find_near_duplicate_vectors
from tillwright.llm.language import identify_language, train_language_model
from tillwright.llm.license_templates import license_templates
from tillwright.llm.licenses import find_licenses
from tillwright.llm.mixing import mix_sources, prose_quality, word_count
from tillwright.llm.neighbours import find_nearest_neighbours
from tillwright.llm.pieces import encode_pieces
from tillwright.llm.secret_scan import redact_secrets
from tillwright.llm.simhash import drop_near_duplicates
from tillwright.llm.token_files import write_token_files
from tillwright.llm.vocabulary import load_vocabulary
from tillwright.session import build_session


def languages(
    docs: DataFrame,
    output: str,
    *,
    model: str,
    labelled: str = "",
    rows_per_language: int = 2000,
) -> None:
    """Detect each text's language, training on SentencePiece --model tokens from the --labelled table or the input."""
    training_df = docs.sparkSession.read.parquet(labelled) if labelled else docs
    classifier = train_language_model(
        training_df, load_vocabulary(model), rows_per_language=rows_per_language
    )
    identify_language(docs, classifier).write.parquet(output)


def deduplicate(
    docs: DataFrame, output: str, *, shingle_words: int = 3, max_distance: int = 3
) -> None:
    """Keep one document from each group of near duplicates."""
    drop_near_duplicates(
        docs, shingle_words=shingle_words, max_distance=max_distance
    ).write.parquet(output)


def redact(docs: DataFrame, output: str, *, placeholder: str = "[REDACTED]") -> None:
    """Replace each detected secret with a placeholder."""
    redact_secrets(docs, placeholder=placeholder).write.parquet(output)


def licenses(
    docs: DataFrame, output: str, *, templates: str = "", min_containment: float = 0.8
) -> None:
    """Detect license notices in each document, using built-in templates or a --templates table (license, text)."""
    templates_df = (
        docs.sparkSession.read.parquet(templates)
        if templates
        else license_templates(docs.sparkSession)
    )
    find_licenses(docs, templates_df, min_containment=min_containment).write.parquet(
        output
    )


def mix(
    docs: DataFrame,
    output: str,
    *,
    weights: str,
    budget_share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> None:
    """Resample documents so each source's share of words matches --weights, a JSON object of source to weight."""
    by_source = json.loads(weights)
    columns = {
        "source": pa.array(by_source.keys(), pa.string()),
        "weight": pa.array(by_source.values(), pa.float64()),
    }
    weights_df = docs.sparkSession.createDataFrame(pa.table(columns))
    options = {"budget_share": budget_share, "max_epochs": max_epochs, "seed": seed}
    mix_sources(
        docs, weights_df, word_count(), prose_quality(), **options
    ).write.parquet(output)


def chats(
    turns: DataFrame,
    output: str,
    *,
    tokens: int = Budget.tokens,
    history_turns: int = Budget.history_turns,
    history_tokens: int = Budget.history_tokens,
) -> None:
    """Format conversations as training windows with a loss mask."""
    format_chats(
        turns, budget=Budget(tokens, history_turns, history_tokens)
    ).write.parquet(output)


def pieces(docs: DataFrame, output: str, *, model: str) -> None:
    """Replace each text with its token IDs from a SentencePiece --model."""
    encode_pieces(docs, load_vocabulary(model)).drop("text").write.parquet(output)


def token_files(docs: DataFrame, output: str, *, tokenizer: str, end_id: int) -> None:
    """Encode documents with a --tokenizer file, append --end-id to each and write the token IDs as binary shards."""
    write_token_files(docs, output, tokenizer, end_id=end_id)


def vector_groups(vectors: DataFrame, output: str, *, min_cosine: float = 0.9) -> None:
    """Group near-duplicate embeddings and mark one per group as kept."""
    find_near_duplicate_vectors(vectors, min_cosine=min_cosine).write.parquet(output)


def neighbours(
    vectors: DataFrame,
    output: str,
    *,
    queries: str,
    k: int = 20,
    min_recall: float = 0.95,
    sample_size: int = 8192,
) -> None:
    """Find the --k nearest neighbours of each embedding in the --queries table."""
    query_df = vectors.sparkSession.read.parquet(queries)
    find_nearest_neighbours(
        vectors, query_df, k, min_recall=min_recall, sample_size=sample_size
    ).write.parquet(output)


COMMANDS = (
    languages,
    deduplicate,
    redact,
    licenses,
    mix,
    chats,
    pieces,
    token_files,
    vector_groups,
    neighbours,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    input_path = options.pop("input")
    command(build_session().read.parquet(input_path), **options)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="python -m tillwright.llm", description=__doc__.splitlines()[0]
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--input", required=True, metavar="TABLE", help="a Parquet file or folder"
        )
        subparser.add_argument(
            "--output",
            required=True,
            metavar="FOLDER",
            help="a new folder for the result",
        )
        for name, param in inspect.signature(command).parameters.items():
            if param.kind is param.KEYWORD_ONLY:
                flag = f"--{name.replace('_', '-')}"
                required = param.default is param.empty
                help_text = (
                    None if required or param.default == "" else "default: %(default)s"
                )
                subparser.add_argument(
                    flag,
                    type=param.annotation,
                    required=required,
                    default=param.default,
                    help=help_text,
                )
    return parser
