"""Small synthetic corpora for tests."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing",
    "de": "sch en ung ge ver ei ch ie keit zu ä ü",
    "ru": "ст но то на ен ов ни ра во ко пр ли",
}


def generate_text(seed, num_words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a documents DataFrame from texts (using the index as ID) or tuples (padded with nulls)."""
    tuples = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    padded_rows = [row + (None,) * (5 - len(row)) for row in tuples]
    return spark.createDataFrame(padded_rows, SCHEMA).coalesce(3)


def with_conflicting_columns(docs: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns that collide with output and common temporary columns, plus a duplicate name."""
    names = [*output_columns, "key", "row", "words", "a.b", "_salt", "twice", "twice"]
    return docs.select("*", *(F.lit("extra").alias(name) for name in names))


def edge_case_rows(long_text_words: int = 60_000) -> list[tuple]:
    """Return rows with nulls in every column, blank and very long texts, and duplicate rows and IDs."""
    duplicate_row = (9001, generate_text("repeated", 70), "en", "web", 1)
    return [
        (None, None, None, None, None),
        (None, generate_text("no id", 60), "en", "web", None),
        (9000, None, "en", "web", 0),
        duplicate_row,
        duplicate_row,
        (9001, generate_text("same id", 60), None, None, 1),
        (9002, "", "de", "web", 0),
        (9003, " \t\n\x0b\x0c\r ", "en", None, 7),
        (9004, generate_text("long", long_text_words), "en", "books", 1),
        (9005, "x" * 100_000, "en", "books", 1),
        (9006, "İß ǅ 😀😀 \x1c\x00 é 中文 ", None, "web", 1),
    ]
