"""Small test corpora. All text is synthetic."""

import os
import random
from pathlib import Path

import duckdb

DOCS_SCHEMA = "doc_id bigint, text string"
LONG_TEXT = " ".join(
    f"word{number % 5003} and{'.' if number % 11 else chr(10)}"
    for number in range(90_000)
)

# Synthetic edge cases: null, empty, whitespace-only, non-alphabetic, non-ASCII, unspaced and very long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "1234 !!! ...",
    "Ünïcödé 漢字 🙂🙂 é K   x  y \x00 z ",
    "it's   we'll\n\n  I'M  <|endoftext|> 'quoted'\r\n",
    "x" * 3000,
    LONG_TEXT,
]


def prose(
    seed: int, words: int, syllables: str = "ta ri mo ne su ka lo vi en ur"
) -> str:
    """Generate sentences of random synthetic words. Each seed produces a different text."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    sentences = [
        " ".join(
            "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))
            for _ in range(min(10, words - offset))
        )
        for offset in range(0, words, 10)
    ]
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def tokenizer_file(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def sql_rows(data_dir: str, query: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{Path(data_dir, table)}.parquet'"
            )
        return connection.sql(query).fetchall()
