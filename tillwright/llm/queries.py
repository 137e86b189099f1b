"""Predefined queries over a corpus folder containing ``documents.parquet`` and ``embeddings.parquet``.

Each query applies one operator to an entire table. Tokenizer files are loaded from the ``TOKENIZER_DIR`` folder.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tillwright.llm.chat import ChatTemplate, parse_windows
from tillwright.llm.embedding_dedup import find_near_duplicate_vectors
from tillwright.llm.language import identify_language, train_language_model
from tillwright.llm.license_templates import license_templates
from tillwright.llm.licenses import find_licenses
from tillwright.llm.mixing import (
    assign_cyclic_weights,
    plan_mix,
    prose_quality,
    word_count,
)
from tillwright.llm.neighbours import find_nearest_neighbours
from tillwright.llm.pieces import encode_pieces
from tillwright.llm.secret_scan import BASE_RULES, find_secrets
from tillwright.llm.simhash import find_simhash_groups
from tillwright.llm.token_files import read_token_files, write_token_files
from tillwright.llm.vocabulary import Vocabulary, load_vocabulary, get_tokenizer_path
from tillwright.session import checkpointed, create_scratch_folder

PIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2


def read_corpus(
    spark: SparkSession, folder: str, table: str = "documents"
) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def load_piece_vocabulary() -> Vocabulary:
    """Load the public vocabulary shared by language identification and SentencePiece encoding."""
    return load_vocabulary(get_tokenizer_path(PIECE_MODEL_FILE))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's declared licences, comma-separated, with each match's position and containment score."""
    docs = read_corpus(spark, folder)
    match = struct("start_word", "license", "containment").alias("match")
    matches_df = find_licenses(docs, license_templates(spark)).select("doc_id", match)
    by_document = (
        docs.select("doc_id")
        .unionByName(matches_df, allowMissingColumns=True)
        .groupBy("doc_id")
    )
    return by_document.agg(sort_array(collect_list("match")).alias("matches")).select(
        "doc_id",
        size("matches").cast("long").alias("n_matches"),
        array_join(sort_array(array_distinct("matches.license")), ",").alias(
            "licenses"
        ),
        array_max("matches.containment").alias("containment"),
        "matches",
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's edge count at cosine similarity >= 0.9, its group, and whether it is the representative."""
    return find_near_duplicate_vectors(
        read_corpus(spark, folder, "embeddings"), min_cosine=0.9
    )


def chat_digests(
    windows: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted windows and return digests of each conversation's turns and loss targets.

    Partial SHA-256 digests cannot be merged, so this audit, unlike formatting, needs a conversation to fit in one row.
    """

    def build_digests(lines: Column, loss_text: Column) -> Column:
        return struct(
            sha2(lines, 256).alias("turns_sha256"),
            length(loss_text).cast("long").alias("loss_chars"),
            sha2(loss_text, 256).alias("loss_sha256"),
        )

    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    # Hash single-window conversations before aggregating, so only multi-window conversations shuffle their text.
    parsed_df = (
        parse_windows(windows, template)
        .withColumn("lines", array_join(lines, ""))
        .select(
            "conv_id",
            size("turns").alias("n_turns"),
            length("text").alias("n_chars"),
            when(col("is_whole"), build_digests(col("lines"), col("loss_text"))).alias(
                "digests"
            ),
            when(~col("is_whole"), struct("first_turn", "lines", "loss_text")).alias(
                "part"
            ),
        )
    )
    conversations_df = parsed_df.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        F.sum("n_chars").alias("formatted_chars"),
        count("*").alias("n_windows"),
        F.max("digests").alias("digests"),
        sort_array(collect_list("part")).alias("parts"),
    )
    multi_window_digests = build_digests(
        array_join("parts.lines", ""), array_join("parts.loss_text", "")
    )
    digests_df = conversations_df.withColumn(
        "digests", coalesce("digests", multi_window_digests)
    )
    return digests_df.select(
        "conv_id", "n_turns", "digests.*", "formatted_chars", "n_windows"
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, holding out 20% of the documents from model training."""
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True))
    docs = read_corpus(spark, folder).withColumn("held_out", is_held_out)
    model = train_language_model(docs.where("NOT held_out"), load_piece_vocabulary())
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    encoded_df = encode_pieces(read_corpus(spark, folder), load_piece_vocabulary())
    return encoded_df.select(
        "doc_id", "piece_ids", "n_pieces", "n_byte_pieces", "round_trip"
    )


def neighbour_search(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours in the corpus, by inner product, of each vector whose id is divisible by 20."""
    vectors = read_corpus(spark, folder, "embeddings")
    return find_nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest for the ``BASE_RULES`` kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_corpus(spark, folder)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Plan how many words to take from each document, with source weights 1, 2, 3, 1, ... and at most three epochs."""
    metrics = word_count().alias("size"), prose_quality().alias("quality")
    docs = checkpointed(read_corpus(spark, folder).select("doc_id", "source", *metrics))
    plan = plan_mix(docs, assign_cyclic_weights(docs), col("size"), col("quality"))
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "quality",
        "copies",
    )


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash over three-word shingles and its group at Hamming distance <= 3."""
    groups = find_simhash_groups(
        read_corpus(spark, folder), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def token_file_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as Simple-8b token files, then read back each document's offset, token count and CRC-32."""
    path = f"{create_scratch_folder(spark)}/tokens"
    write_token_files(
        read_corpus(spark, folder),
        path,
        get_tokenizer_path(BYTE_TOKENIZER_FILE),
        end_id=EOS_TOKEN_ID,
    )
    tokens_df = read_token_files(spark, path, as_bytes=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
