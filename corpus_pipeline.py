"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the table directory.
Every stage except the last preserves the ``documents`` schema.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from gridlake.llm.frames import store
from gridlake.llm.jaccard import deduplicate
from gridlake.llm.packing import chunk_documents, pack
from gridlake.llm.quality import filter_documents
from gridlake.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER, read_table
from gridlake.llm.secret_scan import redact_secrets
from gridlake.scratch import write_and_clean_up


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (e.g. null or empty) or come from rejected hosts."""
    return filter_documents(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping a single row with the lowest id per group."""
    return deduplicate(docs)


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute ``n_chars``. No rows are dropped."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including those without text, and pack them into 4096-token sequences."""
    packed_df = pack(chunk_documents(docs, PACKING_TOKENIZER, END_OF_DOCUMENT))
    return packed_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("secret_scans", blank_secrets),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing the output of each as Parquet."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = write_and_clean_up(partial(stage, spark, docs, sf_dir), store)
    return docs
