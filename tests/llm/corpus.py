"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.rows import frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE two",
    "Ünï ÇODE no break 😀 中文 \0 ▁marker",
    "  padded \n\n lines \r\n padded \n\n lines \r\n",
    "12 34 ... !!",
    "again " * 40,
]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(
    seed: object, words: int = 60, syllables: str = "ta ne ri so ku mi la vo pe du"
) -> str:
    rng = random.Random(repr(seed))
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(words)
    )


def documents(
    spark: SparkSession, texts: Iterable[str | None], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at zero."""
    return frame(spark, "doc_id long, text string", enumerate(texts)).repartition(
        partitions
    )


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names could collide with an operator's internal columns."""
    common_names = ["row", "count", "value", "weight", "draw", "n", "with.dot"]
    return df.withColumns({name: lit("extra") for name in [*common_names, *names]})


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list[dict]:
    return df.toArrow().sort_by(key).to_pylist()
