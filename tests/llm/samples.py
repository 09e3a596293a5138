"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_dataframe

SYLLABLES = "an ble ca do en fi go hu is jo ka lu me no or pa qui re so tu".split()


def prose(seed: int, num_words: int) -> str:
    """Generate seeded random text from words of one to three syllables."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "12 345 !!! ...",
    "It's <|endoftext|>ΣΑΣ İstanbul e\N{COMBINING ACUTE ACCENT} \x00 \x01 a\x01b 🙂\xa0ok\x1cno\x85",
    "漢字" * 3_000,
    "a" * 20_000,
    prose(0, 60_000),
]

# Covers null and duplicate IDs, duplicate rows, and the same text under two IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, prose(1, 40)),
    (None, None),
    (20, prose(2, 300)),
    (20, prose(2, 300)),
    (20, prose(3, 30)),
    (21, prose(2, 300)),
]


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return make_dataframe(spark, rows, "doc_id long, text string")


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add literal columns, each with its own name as the value."""
    return df.withColumns({name: lit(name) for name in names})


def read_table_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()
