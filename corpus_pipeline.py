"""From a raw corpus to a tokenized training mix.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table
directory. Every stage except the last returns rows of ``docs`` and passes all columns through
unchanged. All stages handle empty input and nulls in any column.

Usage: ``spark-submit corpus_pipeline.py <input directory> <output directory>``.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tritally.llm import bpe, exact_dedup, jaccard, mixing, queries
from tritally.storage.scratch import ScratchSlot


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality rows using a classifier trained on the tables in ``sf_dir``.

    Duplicate rows are kept or dropped together. Null text is scored as an empty string.
    """
    scored_df = queries.train_quality_model(spark, sf_dir).score(
        docs.select("text", F.struct("*").alias("row"))
    )
    return scored_df.where(F.col("score") >= queries.MIN_QUALITY).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest id. Ignores ASCII case and treats null as empty."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each group of near-duplicates.

    Texts are near-duplicates if their five-word shingles have a Jaccard similarity of at least 0.8.
    Texts with no words never match and are always kept.
    """
    return jaccard.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights, emitting each row up to three times with the same id.

    Null is treated as a separate source.
    """
    return mixing.mix(docs, queries.MIX_CONFIG)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id, source, token_ids, n_tokens`` and a hash of the decoded text for each row.

    Null or empty text produces no tokens.
    """
    return bpe.encode_and_decode(docs, queries.WORD_TOKENIZER).select(
        "doc_id",
        "source",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("source mixing", mix_sources),
    ("BPE encoding and decoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, each reading the previous stage's Parquet output.

    Each intermediate output is deleted once the next is complete, so at most two exist at a time.
    """
    docs = queries.read(spark, sf_dir, "documents")
    scratch_slot = ScratchSlot()
    for _, stage in STAGES:
        docs = scratch_slot.fill_by(partial(stage, spark, docs, sf_dir)).rows
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the tokenized mix")
    arguments = parser.parse_args()
    run(SparkSession.builder.getOrCreate(), arguments.tables).write.parquet(
        arguments.output
    )
