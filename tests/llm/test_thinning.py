from collections import Counter

import pytest
from pyspark.sql.functions import count, lit

from tablesmith.llm import thinning
from tablesmith.llm.rows import distinct_rows, row_identity
from tests.llm.corpus import make_documents, with_conflicting_columns

ROWS = [(i, f"text {i}", "aa", "goes" if i % 10 == 0 else "stays") for i in range(5000)]
DUPLICATE_KEY_ROWS = [
    ROWS[1],
    ROWS[1],
    ROWS[10],
    (20, "shares a key", "aa", "stays"),
    *[(None, None, None, "stays")] * 2,
]


def apply_thinning(docs):
    grouped = docs.groupBy(
        row_identity(docs, "doc_id").alias("identity"),
        (docs.source == "stays").alias("stays"),
    )
    return thinning.deduplicate_and_filter(
        docs, "doc_id", grouped.agg(count("*").alias("repeats"))
    )


@pytest.mark.parametrize("max_words", [1, thinning.MAX_WORDS])
def test_deduplicated_output_is_independent_of_filter_size(
    spark, monkeypatch, max_words
):
    monkeypatch.setattr(thinning, "MAX_WORDS", max_words)
    docs = with_conflicting_columns(
        make_documents(spark, ROWS + DUPLICATE_KEY_ROWS)
    ).withColumns({"word": lit(1), "bits": lit(2)})
    filtered_df = apply_thinning(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert Counter(row[:4] for row in filtered_df.collect()) == Counter(
        {row for row in ROWS + DUPLICATE_KEY_ROWS if row[3] == "stays"}
    )


def test_most_retained_rows_skip_shuffle(spark, monkeypatch):
    shuffled_counts = []

    def spy_distinct_rows(df, key):
        shuffled_counts.append(df.count())
        return distinct_rows(df, key)

    monkeypatch.setattr(thinning, "distinct_rows", spy_distinct_rows)
    assert apply_thinning(make_documents(spark, ROWS)).count() == 4500
    assert 500 <= shuffled_counts[0] < 600


def test_empty_input_returns_no_rows(spark):
    assert apply_thinning(make_documents(spark, [])).collect() == []
