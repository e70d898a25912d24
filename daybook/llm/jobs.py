"""Jobs that run the corpus operators on a data directory with production settings.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url,
html) and ``conversations`` (conv_id, turn, role, text). These jobs produce reports covering the
whole table; the underlying operators return the texts and ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    explode,
    length,
    lit,
    sha2,
    size,
)

from daybook.llm.byte_pairs import decode_ids, encode_texts
from daybook.llm.conversation_repair import repair_conversations, summarize_repairs
from daybook.llm.language_model import score_documents, train_language_model
from daybook.llm.main_text import extract_main_text
from daybook.llm.mixing import LEVELS, Recipe, mix_sources
from daybook.llm.near_dedup import near_duplicate_components
from daybook.llm.packing import pack_documents
from daybook.llm.quality import evaluate_quality
from daybook.llm.spelling_variants import group_spellings, extract_words
from daybook.llm.substring_dedup import remove_repeated_passages
from daybook.llm.warc import read_archives, write_archives
from daybook.llm.words import normalize_whitespace
from daybook.sources.scratch import create_scratch_folder

RECIPE = Recipe(
    domains={
        **dict.fromkeys(("src10", "src11", "src12", "src13", "src14"), "news"),
        **dict.fromkeys(("src15", "src16", "src17"), "books"),
        **dict.fromkeys(("src18", "src19"), "encyclopedia"),
    },
    domain_weights={"web": 0.5, "news": 0.2, "books": 0.15, "encyclopedia": 0.15},
    language_weights={"en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15},
    max_epochs=2,
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents; report word counts and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents")
    deduplicated = remove_repeated_passages(docs.select("doc_id", "text"))
    digest = sha2(normalize_whitespace(col("text")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a 0.85 similarity threshold."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_components(docs, shingle_words=3, threshold=0.85)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word counts, compression ratios and quality filter result."""
    evaluated = evaluate_quality(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_columns = ["doc_id", *count_columns, "base_failed", "kept"]
    return evaluated.select(
        *leading_columns, *evaluated.drop("text", *leading_columns).columns
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model with one seventh of the documents held out, then score them all."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = train_language_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the location of each document chunk in the packed training sequences."""
    return describe_pieces(
        pack_documents(read_table(spark, data_dir, "documents"))
    ).drop("ids")


def describe_pieces(sequences: DataFrame) -> DataFrame:
    """Add each chunk's checksum and ``offset``, which is 0 because each sequence has one chunk."""
    return sequences.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        lit(0).cast("long").alias("offset"),
        "ids",
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages in a new ``output_dir`` (default: scratch) and read the records back."""
    output_dir = output_dir or f"{create_scratch_folder(spark)}/archives"
    write_archives(read_table(spark, data_dir, "pages"), output_dir)
    return read_archives(spark, output_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def source_mixture(
    spark: SparkSession, data_dir: str, recipe: Recipe = RECIPE
) -> DataFrame:
    """Build a corpus-sized mixture and list each document occurrence with its leaf and epoch."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"), recipe)
    return mixed.select("doc_id", "epoch", *LEVELS, "n_tokens", "leaf_budget")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and add its length in code points."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Report each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    ids_csv = array_join(col("ids").cast("array<string>"), ",")
    return decode_ids(encode_texts(docs, tokenizer, drop=["text"]), tokenizer).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(ids_csv, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each sufficiently long, recurring word in the documents to its canonical spelling."""
    docs = read_table(spark, data_dir, "documents")
    return group_spellings(
        docs.select(explode(extract_words(col("text"))).alias("word"))
    )


def conversation_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each conversation's defects, minimum-cost repair and digest of the repaired turns."""
    return summarize_repairs(
        repair_conversations(read_table(spark, data_dir, "conversations"))
    )
