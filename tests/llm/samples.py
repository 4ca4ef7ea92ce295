"""Small test corpora. All texts, names and numbers are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import arrow_table, make_df
from tillhouse.llm.corpus import SCHEMAS

SYLLABLES = "ka lo mi ne ru sa ti vo wé zü on el".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "\n\n",
    "No break here \x1c\x85 but\x0bhere\x0cand\rhere",
    "ÉCOLE İstanbul ΟΔΟΣ é 漢字 😀 \x00 end\n",
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_prose(seed: int, n_words: int) -> str:
    """Generate `n_words` synthetic words, arranged in sentences and lines."""
    rng = random.Random(seed)
    word_list = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1], k=n_words)
    return (
        "".join(
            word + separator for word, separator in zip(word_list, separators)
        ).rstrip(" ,.\n")
        + "."
    )


def make_junk(seed: int) -> str:
    """Generate low-quality text: a single repeated word, or words separated by runs of symbols."""
    word_list = words(make_prose(seed, 30 + seed % 50))
    return [
        " ".join(word_list[:1] * len(word_list)),
        "### ".join(word_list),
        "!! ".join(word_list).upper(),
    ][seed % 3]


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, "doc_id bigint, text string", rows)


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add the given columns, plus one with a dot in its name, all set to the literal 'extra'."""
    return df.withColumns(
        {name: F.lit("extra") for name in (*column_names, "odd.name")}
    )


def write_corpus(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write the corpus tables as Parquet and return the folder path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_parquet_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
