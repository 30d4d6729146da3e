"""Count tokens per document without a shuffle. Python workers return only the counts."""

import pyarrow as pa
from pyspark.sql import DataFrame

from fadeaway.llm.frames import map_texts
from fadeaway.llm.tokenizing import TEXT_BATCH_BYTES, broadcast_tokenizer


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``, the token count of the full ``text`` using the tokenizer at ``tokenizer_path``.

    BOS and EOS tokens are not added, and special token strings in the text get the tokenizer library's default handling.
    Null or empty text has 0 tokens. Rows are processed independently, so duplicate rows and null ids are preserved.
    """
    encoder = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    counts = map_texts(
        "text",
        lambda texts: pa.array(encoder.value.count(texts)),
        "bigint",
        TEXT_BATCH_BYTES,
    )
    return docs.withColumn("n_tokens", counts)
