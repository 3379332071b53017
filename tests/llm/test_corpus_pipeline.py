from collections import Counter

import pytest

import corpus_pipeline
from tablesmith.execution import create_local_df
from tests.llm.corpus import (
    INSULTS,
    EDGE_CASE_DOCUMENTS,
    SYLLABLES,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

LANGUAGES = list(SYLLABLES)
CLEAN = [
    (
        i,
        generate_text(i + 1000, 40, LANGUAGES[i % 3]),
        LANGUAGES[i % 3],
        f"source {i % 2}",
    )
    for i in range(200)
]
TOXIC = [
    (
        i,
        f"{generate_text(i, 40, LANGUAGES[i % 3])} {INSULTS[i % 2]}",
        LANGUAGES[i % 3],
        "rude",
    )
    for i in range(200, 280)
]
UNIDENTIFIED = [
    (300, "12 34", "aa", "source 0"),
    (301, "Привет, мир", None, "source 0"),
]
DUPLICATES = [
    (400 + i, text.replace(" ", "\n"), language, source)
    for i, text, language, source in CLEAN[:20]
]


def get_ids(rows) -> set:
    return {row[0] for row in rows}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    root = tmp_path_factory.mktemp("corpus")
    docs_df = make_documents(
        spark, [*CLEAN, *TOXIC, *UNIDENTIFIED, *DUPLICATES, *EDGE_CASE_DOCUMENTS]
    )
    with_conflicting_columns(docs_df).write.parquet(f"{root}/documents.parquet")
    labels = [(i, int(i >= 200)) for i in range(20, 270)]
    create_local_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{root}/labels.parquet"
    )
    return str(root)


def test_stages_filter_expected_documents_and_match_full_run(spark, folder):
    docs_df = input_df = spark.read.parquet(f"{folder}/documents.parquet")
    id_counts = [Counter(row.doc_id for row in docs_df.collect())]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, folder).write.parquet(f"{folder}/{name}")
        docs_df = spark.read.parquet(f"{folder}/{name}")
        assert docs_df.dtypes == input_df.dtypes
        id_counts.append(Counter(row.doc_id for row in docs_df.collect()))

    dropped_ids = [
        set(before - after) - get_ids(EDGE_CASE_DOCUMENTS)
        for before, after in zip(id_counts, id_counts[1:4])
    ]
    assert dropped_ids == [get_ids(TOXIC), get_ids(UNIDENTIFIED), get_ids(DUPLICATES)]
    assert (
        set(id_counts[4]) <= set(id_counts[3])
        and max(id_counts[4][doc_id] for doc_id in get_ids(CLEAN)) == 2
    )

    tokenized_rows = corpus_pipeline.run(spark, folder).collect()
    assert Counter(row.doc_id for row in tokenized_rows) == id_counts[4]
    assert all(row.n_tokens == len(row.ids) > 0 for row in tokenized_rows)


def test_pipeline_handles_empty_input(spark, folder, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
