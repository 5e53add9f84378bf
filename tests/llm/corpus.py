"""Builders for small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.session import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    *(
        "row",
        "id",
        "digest",
        "serial",
        "caught",
        "position",
        "count",
        "size",
        "score",
        "group",
        "added",
        "kinds",
    ),
    *(
        "notices",
        "n_tokens",
        "kept",
        "host",
        "features",
        "leads",
        "time",
        "_hash",
        "_word",
        "_salt",
        "a.b`c",
    ),
]


def documents(
    spark: SparkSession, texts: Iterable[str | None], **overrides: Iterable
) -> DataFrame:
    """Build one document per text, with IDs from 0. ``overrides`` replaces ``doc_id``, ``lang`` or ``source``."""
    texts = list(texts)
    columns = {
        "doc_id": range(len(texts)),
        "text": texts,
        "lang": ["en"] * len(texts),
        "source": ["web"] * len(texts),
    }
    columns |= overrides | {"n_chars": [text and len(text) or 0 for text in texts]}
    return create_small_dataframe(spark, zip(*columns.values()), DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[F.lit("theirs").alias(name) for name in CONFLICTING_COLUMNS]
    )


def generate_text(
    seed: int,
    num_words: int,
    syllables: str = "ba de fi go ku la me ni po ru sa te vi wo zu",
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
