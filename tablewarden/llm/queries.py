"""Queries that run each operator with its production settings on a full table from a corpus folder."""

import os
from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.llm.chat import format_conversations, compute_round_trip_digests
from tablewarden.llm.html_extraction import extract_main_text
from tablewarden.llm.jaccard_join import jaccard_components
from tablewarden.llm.language_id import LanguageModel
from tablewarden.llm.mixing import plan_mix
from tablewarden.llm.packing import pack_documents, piece_checksums
from tablewarden.llm.pivot_search import top_inner_products
from tablewarden.llm.quantized_search import nearest_neighbours
from tablewarden.llm.substring_dedup import remove_repeated_passages
from tablewarden.llm.suffix_dedup import remove_repeated_bytes

TOKENIZER_NAME = "byte_bpe_50k.json"

# Matches any run of whitespace other than a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*| [\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def default_tokenizer() -> str:
    """Return the path to the byte-level BPE vocabulary under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def rotating_weights(sources: list[str | None]) -> list[int]:
    """Return one weight per source, cycling through 1, 2, 3."""
    return list(islice(cycle((1, 2, 3)), len(sources)))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's five-word shingle count and near-duplicate group at a Jaccard threshold of 0.75."""
    return jaccard_components(read_corpus_table(spark, folder, "documents"))


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeats of earlier 20-word passages, and report each document's removed word count and output hash."""
    cleaned = remove_repeated_passages(
        read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    )
    normalized_text = F.trim(
        F.regexp_replace(
            F.coalesce("text", F.lit("")), _IRREGULAR_WHITESPACE_PATTERN, " "
        )
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def best_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five highest fixed-point inner products of every vector whose id is divisible by 50."""
    vectors = read_corpus_table(spark, folder, "embeddings")
    return top_inner_products(
        vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5, scale=256
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest neighbours of every vector whose id is divisible by 100."""
    vectors = read_corpus_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors.where(F.col("vec_id") % 100 == 0), vectors, k=10)


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations with the instruction template, then parse them back and hash the result."""
    return compute_round_trip_digests(format_conversations(turns))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = extract_main_text(read_corpus_table(spark, folder, "pages"))
    return pages.select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars")
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences, and return each piece's location and checksum."""
    return piece_checksums(
        pack_documents(
            read_corpus_table(spark, folder, "documents"), default_tokenizer()
        )
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Train a model with 20% of the documents held out, then predict the language of every document."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_corpus_table(spark, folder, "documents").select(
        "doc_id", "lang", "text", held_out.alias("held_out")
    )
    model = LanguageModel.fit(docs.where(~F.col("held_out")))
    return model.identify(docs.drop("lang")).select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def source_mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """Mix the sources using rotating weights, and report the number of words sampled from each document."""
    report = plan_mix(
        read_corpus_table(spark, folder, "documents"), rotating_weights
    ).report()
    return report.select("doc_id", "size", "source_size", "target", "taken", "source")


def repeated_byte_report(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all duplicated 200-byte substrings, and report each document's removed byte count and output hash."""
    cleaned = remove_repeated_bytes(
        read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    )
    n_spans = F.size("removed_spans").cast("long").alias("n_spans")
    return cleaned.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        F.sha2("kept", 256).alias("kept_sha256"),
    )
