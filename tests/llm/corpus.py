"""Small test corpora. All text in this directory, including the insults, is synthetic."""

import random

import pyarrow.parquet as pq

from tablesmith.execution import create_local_df
from tests.data import get_query_plan

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "aa": "ka ki ko ma mi mo na ni ta to sa su".split(),
    "bb": "berg stein schw ung lich keit pf ach ver ör".split(),
    "cc": "eau oux ré què ille ier çon eux oi é".split(),
}
INSULTS = ("numbskull", "dimwit", "blockhead")

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "id key row identity value score label verdict language fingerprint component size copies repeat repeats "
    "words draw weight target digest capture payload vector part _salt _range a.b"
).split()


def generate_text(seed: int, n_words: int, language: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "12 34 !?",
    "ÉCOLE İstanbul ΟΔΟΣ e\u0301 no\u00a0break \x1c\x00 😀 中文字符",
    "x" * 300_000,
    "again " * 60_000,
    generate_text(1, 70_000),
)

# Covers a null in each column, a duplicate row, and an ID with two different texts.
EDGE_CASE_DOCUMENTS = (
    *((9000 + i, text, "aa", "odd") for i, text in enumerate(EDGE_CASE_TEXTS)),
    (None, generate_text(2, 40), "aa", "odd"),
    (9100, generate_text(3, 40), None, None),
    (9101, generate_text(4, 40), "aa", "odd"),
    (9101, generate_text(4, 40), "aa", "odd"),
    (9101, generate_text(5, 40), "aa", "odd"),
    (None, None, None, None),
)


def make_documents(spark, rows):
    return create_local_df(spark, rows, DOCUMENT_SCHEMA)


def make_documents_from_texts(spark, texts):
    return make_documents(
        spark, [(doc_id, text, None, None) for doc_id, text in enumerate(texts)]
    )


def with_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *(
            f"map('kept', '{name}') AS `{name}`"
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def evaluate_column(spark, texts, column) -> list:
    """Evaluate a column expression over ``text`` for each input and return the values in input order."""
    rows = make_documents_from_texts(spark, texts).select("doc_id", column).collect()
    return [value for _, value in sorted(rows, key=lambda row: row[0])]


def read_parquet_rows(folder, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def uses_python_udf(df) -> bool:
    return any(
        marker in get_query_plan(df) for marker in ("Python", "InArrow", "InPandas")
    )
