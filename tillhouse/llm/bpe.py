"""BPE encoding and decoding of text columns. The vocabulary is broadcast, and no shuffle is needed."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import arrays
from tillhouse.llm.vocabulary import Vocabulary
from tillhouse.llm.workers import make_arrow_udf, in_slices


class BpeTokenizer:
    """A BPE tokenizer loaded from a JSON file on the driver.

    Rows are processed independently, so document ids and duplicates have no effect. Texts are never truncated
    or padded. The output column replaces any column of the same name; all other columns are preserved.
    """

    def __init__(self, spark: SparkSession, path: str | Path):
        self._vocabulary = spark.sparkContext.broadcast(Vocabulary(path))

    def encode(
        self, docs: DataFrame, text_col: str = "text", name: str = "token_ids"
    ) -> DataFrame:
        """Add a column of token ids, empty for null or empty text. Special tokens are matched but never inserted."""
        vocabulary = self._vocabulary
        encode_udf = make_arrow_udf(
            docs.sparkSession,
            lambda texts: in_slices(vocabulary.value.encode, texts),
            "array<int>",
        )
        return docs.withColumn(name, encode_udf(text_col))

    def decode(
        self, docs: DataFrame, ids_col: str = "token_ids", name: str = "decoded"
    ) -> DataFrame:
        """Add a column of decoded text, including special tokens. Null or empty id lists decode to an empty string."""
        vocabulary = self._vocabulary
        decode_udf = make_arrow_udf(
            docs.sparkSession, lambda ids: vocabulary.value.decode(ids), "string"
        )
        return docs.withColumn(name, decode_udf(ids_col))

    def round_trip(
        self, docs: DataFrame, text_col: str = "text", name: str = "tokens"
    ) -> DataFrame:
        """Add a struct of `token_ids` and `decoded`. Chaining `encode` and `decode` to get both would encode twice."""
        vocabulary = self._vocabulary

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = vocabulary.value.encode(texts)
            return arrays.make_struct_array(
                token_ids=ids, decoded=vocabulary.value.decode(ids)
            )

        round_trip_udf = make_arrow_udf(
            docs.sparkSession,
            partial(in_slices, encode_and_decode),
            "token_ids array<int>, decoded string",
        )
        return docs.withColumn(name, round_trip_udf(text_col))
