"""Synthetic documents and helpers for the corpus tests."""

import os
import random
import re
import unicodedata
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.snapshot import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"

# Column names the operators use internally, added to inputs to test for collisions.
CLASHING_NAMES = (
    "id row address text_sha256 hash node root size score kept copies content host rule matches "
    "leaks target col count copy start"
).split()


def data_dir(scale: str = "sf0.01") -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def table(name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(Path(data_dir(scale), f"{name}.parquet")).to_pylist()


def generate_text(seed: object, num_words: int) -> str:
    """Generate text with a skewed word frequency distribution, as in natural language."""
    rng = random.Random(str(seed))
    return " ".join(f"w{int(20_000 ** rng.random())}" for _ in range(num_words))


def apply_random_edits(text: str, num_edits: int, seed: object) -> str:
    rng = random.Random(str(seed))
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def plain_words(text: str | None) -> list[str]:
    casefolded = (text or "").lower().replace("ß", "ss")
    return "".join(
        c if unicodedata.category(c)[0] in "LMN" else " " for c in casefolded
    ).split()


def reference_word_count(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


LONG_TEXT = generate_text("long", 250_000)

EDGE_CASE_DOCUMENTS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\n", "a"),
    (4, LONG_TEXT, "b"),
    (5, generate_text(5, 40), "b"),
    (5, generate_text(5, 40), "b"),
    (5, generate_text("same id", 30), "a"),
    (None, generate_text("no id", 30), None),
    (6, "Ünïcode \x00 😀 <|endoftext|> 中文\u00a0ß", "é"),
]


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from the rows, with an extra column for each of `CLASHING_NAMES`."""
    return create_df(spark, schema, rows).withColumns(
        dict.fromkeys(CLASHING_NAMES, lit("extra"))
    )
