"""Helpers for building small synthetic test corpora."""

import random
import re
import string

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from escale.sources.tables import literal_table

# Names that collide with the operators' intermediate and output columns, or are hard to quote.
CLASHING_COLUMNS = (
    "doc words line size n_rows kept score ids spans n_words digest _doc _record _result _salt "
    "_so_far value content a.b REMOVED_LINES"
).split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_ASCII_LOWER)
    )


def random_text(seed: int, n_words: int) -> str:
    """Generate random words that are unlikely to overlap with those of another seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_changes: int) -> str:
    """Replace `n_changes` randomly chosen words in the text."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_changes):
        words[position] = random_text(rng.getrandbits(40), 1)
    return " ".join(words)


def edge_case_documents(first_id: int = 9_000) -> list[tuple]:
    """Return rows covering nulls, blanks, a very long text, a duplicate row and a duplicate id."""
    texts = [
        None,
        "",
        " \n\t\n",
        "?!",
        "x",
        "Été 漢字 🙂 a\0b\r\nc d",
        random_text(-1, 30_000),
    ]
    duplicate_row = (first_id - 1, random_text(-2, 30))
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        (first_id - 1, random_text(-3, 30)),
        (None, random_text(-4, 30)),
        (None, None),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_COLUMNS))


def table(spark, rows: list[tuple], schema: str) -> DataFrame:
    """Build a DataFrame from tuples, filling missing trailing fields with null."""
    names = [column.split()[0] for column in schema.split(", ")]
    return literal_table(
        spark, [dict(zip(names, row)) for row in rows], schema
    ).coalesce(3)


def documents(spark, rows: list[tuple]) -> DataFrame:
    """Build documents from (id, text[, source[, lang]]) tuples and add the clashing columns."""
    return with_clashing_columns(
        table(spark, rows, "doc_id bigint, text string, source string, lang string")
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(
        tuple(row.values()) for row in df.select(*columns).toArrow().to_pylist()
    )


def sort_rows(rows) -> list:
    return sorted(rows, key=repr)
