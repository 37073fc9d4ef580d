"""Token counts of whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helpwise.llm.vocabulary import TokenCounter


def count_tokens(docs: DataFrame, vocabulary_path: str, text: str = "text", limit: int = 512) -> DataFrame:
    """Add n_bytes, n_tokens and over_limit to `docs`.

    n_tokens is what the vocabulary's own library returns for the whole text
    without begin, end or padding tokens; an added token written inside a text
    counts as one.  A null text counts as empty: zero bytes and tokens.
    Columns of these names that `docs` already has are replaced.
    """
    with open(vocabulary_path, encoding="utf-8") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(content.value)
        for batch in batches:
            yield pd.Series([counter.count(t) for t in batch], dtype="int64")

    return (docs.withColumn("n_bytes", F.coalesce(F.octet_length(text), F.lit(0)).cast("long"))
            .withColumn("n_tokens", counted(F.col(text)))
            .withColumn("over_limit", F.col("n_tokens") > limit))
