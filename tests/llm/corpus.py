"""Helpers for building small synthetic test corpora from random syllables."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillhouse.sources.literals import create_local_df

SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ne",
    "ru",
    "sha",
    "té",
    "vo",
    "wi",
    "zu",
    "ban",
    "dor",
    "ñe",
    "pli",
]

# Names that collide with operator output or intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "version",
    "spans",
    "kept",
    "start",
    "end",
    "data",
    "line",
    "score",
    "label",
    "fingerprint",
    "ids",
    "item_id",
    "words",
    "n_removed",
    "n_tokens",
    "component_id",
    "_key_0",
    "a.b",
]


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return create_local_df(spark, rows, StructType.fromDDL(schema)).repartition(3)


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame, adding a null ``lang`` and ``CONFLICTING_COLUMNS``."""
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMNS} | {
        "lang": lit(None).cast("string")
    }
    return make_df(spark, rows, "doc_id long, text string").withColumns(extra_columns)


def prose(rng: random.Random, words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words)
    )


def with_edge_case_rows(rows: list[tuple]) -> list[tuple]:
    """Append edge cases such as null and blank text, duplicate rows and ids, and a null id."""
    rng = random.Random(99)
    return [
        *rows,
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, "one"),
        (9005, "nul\x00 no break 😀 ÀÉ İß"),
        *[(9006, prose(rng, 90))] * 2,
        (9007, prose(rng, 80)),
        (9007, prose(rng, 70)),
        (-(2**63), prose(rng, 20)),
        (2**63 - 1, prose(rng, 20)),
        (None, rows[0][1]),
    ]


def normalize_rows(rows: Iterable[tuple]) -> list[tuple[int, str]]:
    """Drop rows with a null id and replace null text with an empty string."""
    return [(doc_id, text or "") for doc_id, text in rows if doc_id is not None]


def sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns).collect()))
