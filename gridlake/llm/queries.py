"""Queries that run the operators on a directory containing the ``documents`` Parquet table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, col, crc32, lit, size

from gridlake.config import MB
from gridlake.llm import jaccard, packing, quality, sentence_pieces
from gridlake.llm.licenses import scan_licenses
from gridlake.llm.pseudonyms import pseudonymize
from gridlake.llm.secret_rules import GENERIC_RULES
from gridlake.llm.token_counts import count_tokens
from gridlake.sources import filesystem

# This key is public and offers no protection. Pass your own for real data.
SAMPLE_KEY = "gridlake sample key"

# File names in ``TOKENIZER_DIR``.
COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"

END_OF_DOCUMENT = 2

_MIN_SPLIT_BYTES = 4 * MB


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table, repartitioning it if it is too small for Spark to split across all cores."""
    path = f"{data_dir}/{name}.parquet"
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(path)
    is_small = (
        filesystem.get_disk_usage(spark, path).size < parallelism * _MIN_SPLIT_BYTES
    )
    return df.repartition(parallelism) if is_small else df


def pseudonymized_documents(
    spark: SparkSession, data_dir: str, key: str = SAMPLE_KEY
) -> DataFrame:
    """Return each document's pseudonymized text, with the count and types of PII replaced."""
    pseudonymized_df = pseudonymize(read_table(spark, data_dir), key)
    kinds = array_join("pseudonyms.kind", ",").alias("kinds")
    return pseudonymized_df.select("doc_id", "text", "n_pseudonyms", kinds)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 1024 tokens."""
    counts_df = count_tokens(read_table(spark, data_dir), COUNTING_TOKENIZER)
    return counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chunk's position in the training sequences and a CRC-32 of its token ids."""
    chunks_df = packing.chunk_documents(
        read_table(spark, data_dir), PACKING_TOKENIZER, END_OF_DOCUMENT
    )
    return packing.pack(chunks_df, keep=crc32).withColumnRenamed("ids", "ids_crc32")


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    encoded_df = sentence_pieces.encode(read_table(spark, data_dir), PIECE_MODEL)
    return sentence_pieces.decode(encoded_df, PIECE_MODEL).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        (col("decoded") == coalesce("text", lit(""))).alias("round_trip"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license, all licenses it mentions and the matching sentence ids."""
    return scan_licenses(read_table(spark, data_dir)).select(
        "doc_id",
        "license",
        "category",
        *(array_join(name, ",").alias(name) for name in ("licenses", "sentence_ids")),
        "needs_review",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed rules, host evaluation and ``kept`` flag."""
    metrics_df = quality.with_quality_metrics(read_table(spark, data_dir)).drop("text")
    return quality.apply_quality_rules(metrics_df).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
        "domain",
        "host_rate",
        "host_rejected",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component (Jaccard >= 0.9 on three-word shingles)."""
    return jaccard.find_components(read_table(spark, data_dir), words=3, percent=90)
