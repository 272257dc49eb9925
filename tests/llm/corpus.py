"""Small test corpora. All texts, addresses and numbers are synthetic."""

from __future__ import annotations

import random
import re
import string
from hashlib import sha256

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df, get_sample_data_dir

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "version row key position count score words start span hash dropped kind n".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "\n\n",
    "one",
    "Two  WORDS ",
    "ÉCOLE École école İstanbul ΟΔΟΣ straße",
    "no break space \x1c \x85 and \x00 null",
    "emoji 😀 and é 北京大学 ́x",
    "x" * 30_000,
    "again " * 3_000,
]

_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWERCASE_TABLE)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def prose(seed: int, words: int, vocabulary: int = 2_000) -> str:
    """Generate deterministic pseudorandom text made of alphabetic words."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans(string.digits, "aeioutnrsl")
    return " ".join(
        str(rng.randrange(vocabulary)).translate(digits_to_letters)
        for _ in range(words)
    )


def documents(
    spark: SparkSession, rows: list[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a three-partition DataFrame of ``doc_id``, ``text`` and the ``extra_schema`` columns.

    Also adds columns whose names conflict with the operators' internal columns.
    """
    df = make_df(
        spark,
        "doc_id bigint, text string" + (extra_schema and f", {extra_schema}"),
        *rows,
    )
    return df.selectExpr(
        "*", *(f"'other' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    ).repartition(3)


def with_edge_case_rows(texts: list[str]) -> list[tuple]:
    """Number ``texts`` and edge-case texts; add a duplicate row and reused, null and large ids."""
    rows = list(enumerate(texts + EDGE_CASE_TEXTS, start=-2))
    return [
        *rows,
        rows[0],
        (rows[1][0], prose(-1, 60)),
        (None, texts[0]),
        (2**62, texts[1]),
    ]


def drop_null_ids(rows: list[tuple]) -> list[tuple]:
    return [row for row in rows if row[0] is not None]


def sample(name: str, *columns: str, scale: str = "sf0.001") -> list[tuple]:
    table = pq.read_table(
        f"{get_sample_data_dir(scale)}/{name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in table.to_pylist()]
