"""Token counts of documents under a public byte-pair vocabulary."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tensorweave.llm.subwords import encoder
from tensorweave.llm.tables import tokenizer_path
from tensorweave.session import read_table

CONTEXT_TOKENS = 4096


def token_count(text: Column, path: str) -> Column:
    """Number of tokens of a text under the vocabulary file ``path``; 0 for null and empty texts.

    The file must lie under that path on every executor. Begin, end and added
    special tokens are not counted, and texts are never cut.
    """

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series(encoder(path).count(texts.tolist()))

    return count(text)


def token_counts(docs: DataFrame, path: str, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """Per document its size in bytes and tokens, and whether it exceeds ``limit`` tokens.

    Needs the columns ``doc_id`` and ``text``; others are ignored. Null texts
    count as empty, repeated rows and null ids stay as they are.
    """
    text = F.coalesce("text", F.lit(""))
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), token_count(text, path).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, to find those that exceed a model's context."""
    return token_counts(read_table(spark, data_dir, "documents"), tokenizer_path("piece_bpe_32k.model"))
