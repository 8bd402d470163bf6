"""Queries that run each operator with fixed parameters on a directory of Parquet tables.

A query is a function of ``(spark, data_dir)``. The tables are ``documents`` (``doc_id, text, lang,
source``), ``labels`` (``doc_id, quality, toxic``), ``embeddings`` (``vec_id, embedding``) and
``benchmark`` (``text``). Large outputs, such as token ids, are returned as digests that can be
compared between runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tritally.functions.numeric import integer_divide
from tritally.llm import bpe, exact_dedup, importance, jaccard, mixing
from tritally.llm.embedding_dedup import EmbeddingIndex
from tritally.llm.language import LanguageModel
from tritally.llm.periodic_runs import find_runs, strongest_run
from tritally.llm.quality import QualityModel
from tritally.llm.sampling import in_fold
from tritally.llm.substring_dedup import remove_duplicate_substrings
from tritally.llm.token_files import TokenFiles
from tritally.llm.toxicity import ToxicityModel
from tritally.sources.tables import table_path
from tritally.storage.scratch import new_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
MIX_CONFIG = mixing.MixConfig(weights=(1, 2, 3), budget=1.0, max_copies=3)
MIN_QUALITY = 0.3
MIN_TOXICITY = 0.5


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each text; return its token count and digests of its ids and output."""
    encoded = bpe.encode_and_decode(read(spark, data_dir, "documents"), WORD_TOKENIZER)
    # Casting to one string, "[1, 2, 3]", avoids the per-id allocation of an array of strings.
    ids_string = F.col("token_ids").cast("string")
    for char in ",[]":
        ids_string = F.replace(ids_string, F.lit(char))
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids_string, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return jaccard.find_near_duplicates(read(spark, data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case. The largest id in each group is kept."""
    return exact_dedup.find_exact_duplicates(read(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count ``taken`` per document, with source weights cycling through 1, 2, 3."""
    return mixing.allocate_copies(
        read(spark, data_dir, "documents"), MIX_CONFIG
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "copies",
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all texts to token files with end-of-text id 0, then read and checksum them."""
    files = TokenFiles(spark, new_scratch_path(spark, "tokens"))
    files.write(read(spark, data_dir, "documents"), BYTE_TOKENIZER, end_id=0)
    return files.read().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every text, holding out 25% of the documents from training."""
    docs = read(spark, data_dir, "documents").withColumn("held_out", in_fold(4, 2))
    model = LanguageModel.fit(docs.where(~F.col("held_out")))
    return model.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def _is_held_out() -> Column:
    return in_fold(5, 0)


def _read_training_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read(spark, data_dir, name).where(~_is_held_out())
        for name in ("documents", "labels")
    ]


def _to_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier, holding out 20% of the documents."""
    return QualityModel.fit(*_read_training_tables(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every text and flag those that reach ``MIN_QUALITY``."""
    scored = train_quality_model(spark, data_dir).score(
        read(spark, data_dir, "documents")
    )
    return _to_predictions(scored, MIN_QUALITY)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the toxicity of every text, holding out 20% of the documents from training."""
    model = ToxicityModel.fit(*_read_training_tables(spark, data_dir))
    return _to_predictions(
        model.score(read(spark, data_dir, "documents")), MIN_TOXICITY
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors with cosine similarity >= 0.95 and report the search's held-out recall."""
    index = EmbeddingIndex(read(spark, data_dir, "embeddings"))
    return index.near_duplicates().withColumn(
        "recall", F.lit(index.held_out_recall).cast("double")
    )


def importance_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each text by its lexical similarity to the benchmark and sample 10% of the texts."""
    docs, target = (read(spark, data_dir, name) for name in ("documents", "benchmark"))
    return importance.rank_documents(docs, target)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 20-word passages; return word counts and a digest of the remaining text."""
    deduplicated = remove_duplicate_substrings(read(spark, data_dir, "documents"))
    digest = F.sha2("text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Summarize each row's periodic runs as a count, the strongest run and two digests."""
    run_lines = F.transform(
        "runs",
        lambda x: F.format_string("%d,%d,%d\n", x["start"], x["length"], x["period"]),
    )
    return (
        find_runs(docs.select("doc_id", "text"))
        .withColumn("best", strongest_run())
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            "best.*",
            integer_divide(1000 * F.col("best.length"), F.col("best.period")).alias(
                "exponent_milli"
            ),
            F.sha2(F.array_join(run_lines, ""), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )


def periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spans of 24 or more words that repeat one word sequence at least three times."""
    return summarize_runs(read(spark, data_dir, "documents"))


QUERIES = (
    near_copy_components,
    exact_copies,
    repeated_passages,
    periodic_runs,
    embedding_near_duplicates,
    quality_scores,
    toxicity_scores,
    document_languages,
    importance_ranks,
    source_mix,
    bpe_round_trip,
    token_file_round_trip,
)
