"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatbazaar.llm.corpus import TABLE_SCHEMAS
from tests.support import create_arrow_table, create_df

FUNCTION_WORDS = {
    "en": "the of and to a in is that it for".split(),
    "de": "der die und in den von zu das mit sich".split(),
}
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "Ünï cödé 😀 K İ\x00x",
    "a " * 3_000,
)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *"doc key size row node label digest words spans start count rule origin lot task".split(),
    *"_doc _spans _words _packed _piece _task _rule _origin _keys _best _other a.b".split(),
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def words_in(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate random words mixed with the function words and punctuation of natural text."""
    rng = random.Random(seed)
    words = []
    function_words = FUNCTION_WORDS[lang]
    for i in range(num_words):
        word = "".join(rng.choices(string.ascii_lowercase + "é", k=rng.randint(3, 9)))
        if rng.random() < 0.35:
            (word,) = rng.choices(
                function_words, [1 / rank for rank in range(1, len(function_words) + 1)]
            )
        words.append(word.title() if i % 12 == 0 else word + "." * (i % 12 == 11))
    return " ".join(words)


def make_near_duplicate(text: str, seed: int, num_edits: int) -> str:
    """Return a near duplicate of `text` with `num_edits` words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text, lang, source) tuples; the last two fields are optional."""
    return create_df(spark, TABLE_SCHEMAS["documents"], rows).repartition(3)


def with_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in (*CONFLICTING_COLUMNS, *extra_cols)}
    )


def write_corpus(corpus_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all corpus tables as Parquet and return the directory. Unspecified tables are empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(ddl, tables.get(name, [])),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)
