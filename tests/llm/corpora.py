"""Small synthetic corpora for tests."""

import random

import duckdb
import numpy as np
import pyarrow as pa

from cupcast.llm.queries import get_equivalent_sql

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Names that collide with the operators' internal columns, and some that need quoting.
CLASHING_COLUMNS = (
    *(
        "row",
        "key",
        "_key0",
        "digest",
        "rank",
        "count",
        "size",
        "draw",
        "score",
        "threshold",
    ),
    *(
        "rejected",
        "fingerprint",
        "ids",
        "id",
        "n",
        "start",
        "toxic",
        "col",
        "a.b",
        "with `tick`",
    ),
)

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "ra", "no"],
    "bb": ["sch", "ein", "ber", "ung", "tz", "ö"],
    "cc": ["при", "ве", "до", "ни", "ст", "я"],
}


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_documents() -> list[tuple]:
    """Return rows with nulls in every column, empty and long texts, ties, duplicate ids and rows."""
    rng = random.Random(0)
    duplicate_text = generate_text(rng, 60)
    long_text = generate_text(rng, 70_000)
    return [
        (1, None, "aa", "web"),
        (2, "", None, "web"),
        (3, " \t\n\v\f\r", "aa", None),
        (4, duplicate_text, "aa", "books"),
        (4, duplicate_text, "aa", "books"),
        (4, generate_text(rng, 40), "aa", "books"),
        (5, duplicate_text, None, None),
        (None, duplicate_text, "aa", "web"),
        (None, generate_text(rng, 30, "bb"), "bb", ""),
        (None, None, None, None),
        (6, duplicate_text.replace(" ", "  "), "aa", "web"),
        (-7, long_text, "aa", "Web"),
        (8, long_text + " ka", "aa", "web"),
        (9, "ONE two", "bb", "é"),
        (10, "x" * 20_000, "bb", "web"),
        (11, "12 345, 6.7 -- \N{NO-BREAK SPACE}?", "aa", "web"),
        (2**40, "İstanbul ẞ 𝒜𝒜 日本語、テスト é \0 <|endoftext|> it's", "cc", "books"),
    ]


def decode_token_ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


def run_reference_sql(query: str, **tables: pa.Table) -> pa.Table:
    with duckdb.connect() as conn:
        for name, table in tables.items():
            conn.register(name, table)
        return conn.sql(get_equivalent_sql(query)).to_arrow_table()
