"""Build training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
but the last return documents with their input columns preserved, regardless of column names.
Texts are never truncated, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=hdfs:///tmp/corpus corpus_pipeline.py IN OUT
"""

from __future__ import annotations

import argparse
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from daybook.llm.jobs import RECIPE, describe_pieces, read_table
from daybook.llm.mixing import mix_sources
from daybook.llm.near_dedup import drop_near_duplicates
from daybook.llm.packing import pack_documents, write_buckets
from daybook.llm.quality import evaluate_quality
from daybook.llm.substring_dedup import remove_repeated_passages
from daybook.session import build_session
from daybook.sources.scratch import materialize

# Use one epoch, as upsampling would undo deduplication. Downsample to leave room for reweighting.
MIXTURE = replace(RECIPE, corpus_share=0.8, max_epochs=1)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or incompressible.

    Null and empty texts count as too short. Duplicate rows get the same result regardless of ID.
    """
    return _unwrap_rows(evaluate_quality(_wrap_rows(docs)).filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of near-duplicates.

    Near-duplicates share 80% of their five-word shingles. Null or empty texts and rows with a null
    ID never match. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in an earlier document, and drop documents that lose all their words.

    Null and empty texts are unchanged. Duplicate rows share an ID, so neither counts as earlier.
    """
    deduped_df = remove_repeated_passages(_wrap_rows(docs, "doc_id"))
    is_modified = col("n_removed") > 0
    if "n_chars" in docs.columns:
        length = when(is_modified, F.length("text")).otherwise(col("row.n_chars"))
        deduped_df = deduped_df.withColumn(
            "row", col("row").withField("n_chars", length)
        )
    return _unwrap_rows(
        deduped_df.filter(~is_modified | (col("n_removed") < col("n_words")))
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to approximate the target domain, language and source weights.

    A null or empty text counts as one token. A null language or source forms its own group.
    """
    return _unwrap_rows(
        mix_sources(_wrap_rows(docs, "doc_id", "lang", "source"), MIXTURE)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and split them into sequences with power-of-two lengths.

    A null or empty text yields only the end token. Duplicate rows are all packed.
    """
    return describe_pieces(pack_documents(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _wrap_rows(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select ``text`` and ``input_cols``, nesting the row in a struct to avoid name collisions."""
    without_text = struct("*").withField("text", lit(None).cast("string"))
    return docs.select("text", *input_cols, without_text.alias("row"))


def _unwrap_rows(df: DataFrame) -> DataFrame:
    return df.select(col("row").withField("text", col("text")).alias("row")).select(
        "row.*"
    )


def main() -> None:
    """Run the pipeline and write its sequences, one subdirectory per length."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the sequences")
    args = parser.parse_args()
    write_buckets(run(build_session("corpus"), args.data_dir), args.output_dir)


if __name__ == "__main__":
    main()
