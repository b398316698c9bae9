"""Exact token counts under a byte-level BPE tokenizer."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, octet_length, struct, zeroifnull

from gridlake.llm.batches import broadcast_tokenizer, iter_text_slices
from gridlake.llm.byte_pairs import BytePairEncoder, check_supported
from gridlake.llm.frames import valid_utf8_text, with_fields


def count_tokens(docs: DataFrame, tokenizer: str, max_tokens: int = 1024) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``, computed over the full ``text``.

    The token count is the number of symbols left after BPE merges; see ``byte_pairs``. It matches
    the ``tokenizers`` library without added special tokens, truncation or padding. A null text is
    treated as empty. No shuffle is required.

    Args:
        tokenizer: Path, or file name in ``TOKENIZER_DIR``, of a ``tokenizers`` file.
        max_tokens: Texts with more tokens than this are flagged as ``over_limit``.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer)
    check_supported(tokenizer_broadcast.value)

    @arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = BytePairEncoder(tokenizer_broadcast.value)
        for texts in iter_text_slices(batches):
            yield encoder.encode(texts).value_lengths().cast(pa.int64())

    counts = struct(
        zeroifnull(octet_length("text")).cast("long").alias("n_bytes"),
        count_tokens_udf(valid_utf8_text()).alias("n_tokens"),
    )
    return with_fields(docs, counts).withColumn(
        "over_limit", col("n_tokens") > max_tokens
    )
