"""Synthetic documents and data-loading helpers for the tests."""

import random
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from emberfit.sources.tables import literal_table

# Names that collide with the operators' intermediate and output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "digest",
    "found",
    "KEY",
    "counts",
    "fingerprint",
    "row",
    "ids",
    "score",
    "n_tokens",
    "kept",
    "a.b",
]

_SYLLABLES = "ba che do fé gi hu ja ko lü me no pa qui ro si tu va wo".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two Words",
    "ÉCOLE école İstanbul nbsp em 　 wide\x85next\x1cfile \x00 nul",
    "日本語のテキスト🙂🙂 é ٣٤ ²½ \U0001e4d0",
    "it's 's  's\n's I'll we'RE they've'd !'s '' '",
    "a  b   c \n\n d\n\n\ne\t\tf  ",
    "x <|endoftext|> y  <|endoftext|><|endoftext|>'s <s> <unk> <|endoftext",
    "line\nline\n\n \n \nline\r\nline",
    "a" * 3000,
]


def generate_text(n_words: int, seed: int) -> str:
    """Generate seeded pseudo-words, varied enough that long passages do not repeat by chance."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return ``(doc_id, text)`` rows with nulls, a very long text, duplicate texts, rows and ids, and extreme ids."""
    passage = generate_text(60, 1)
    long_text = generate_text(25_000, 2)
    return [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (-(2**63), f"{generate_text(30, 3)} {passage}"),
        (2**63 - 1, f"{passage} {generate_text(30, 4)}"),
        (1, long_text),
        (2, f"{long_text} and one more"),
        (3, generate_text(40, 5)),
        (3, generate_text(40, 5)),
        (4, generate_text(40, 5)),
        (5, generate_text(40, 6)),
        (5, f"{generate_text(40, 7)} {generate_text(40, 6)}"),
        (None, passage),
        (None, generate_text(40, 8)),
        (None, None),
        (6, f"{generate_text(9, 9)} " * 5),
    ]


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame from the rows and add ``CONFLICTING_COLUMNS``."""
    df = literal_table(spark, rows, "doc_id bigint, text string").coalesce(3)
    return df.selectExpr("*", *[f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS])


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in table.columns)))


def query_rows(data_dir: str, query: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(Path(data_dir, "documents.parquet"))
        )
        return connection.sql(query).fetchall()
