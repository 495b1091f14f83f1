"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rarelab.sources.tables import create_local_df

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " \t\n\x0b\x0c\r ",
        "x",
        "One two",
        "one TWO",
        "É é ß İ",
        "a b c\x1cd",
        "😀 😀 😀 😀",
    ),
    *(
        "nul\0 nul",
        "same line\nsame line\r\nsame line\n\n \n \n",
        "# * $ % & | < > <|endoftext|>  <|endoftext|>",
    ),
    "w" * 5000,
]
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None, *, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_TO_LOWER if lower else {})
    )


def get_shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = split_words(text, lower=True)
    return (
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }
        if words
        else set()
    )


def generate_text(seed: object, n_words: int) -> str:
    """Generate words from random syllables, so that repeated n-grams are unlikely."""
    rng = random.Random(str(seed))
    syllables = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: object, n_edits: int) -> str:
    rng = random.Random(str(seed))
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_local_df(
        spark, enumerate(texts), "doc_id bigint, text string"
    ).coalesce(2)


def save_tables(data_dir: object, **tables: DataFrame) -> str:
    for name, df in tables.items():
        pq.write_table(df.toArrow(), f"{data_dir}/{name}.parquet")
    return str(data_dir)


def to_string_array(texts: Iterable[str | None]) -> pa.Array:
    return pa.array(list(texts), pa.string())


def run_on_documents(data_dir: str, sql: str) -> list[tuple]:
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    return connection.sql(sql).fetchall()
