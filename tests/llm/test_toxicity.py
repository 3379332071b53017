import math
from collections import Counter
from dataclasses import replace
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from tablesmith.execution import create_local_df
from tablesmith.llm.queries import toxicity_scores
from tablesmith.llm.toxicity import NGRAM_ORDERS, PAGE_BYTES, ToxicityTrainer
from tests.llm.corpus import (
    INSULTS,
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_TEXTS,
    evaluate_column,
    make_documents,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.llm.test_char_grams import reference_ngrams

LABEL_SCHEMA = "doc_id long, toxic int"
EXAMPLES = [
    (i, f"{generate_text(i, 30)} {INSULTS[i % 3] if i % 4 == 0 else ''}", "aa", "s")
    for i in range(240)
]
EXAMPLE_LABELS = [(i, int(i % 4 == 0)) for i in range(240)]
EDGE_CASE_LABELS = [
    (None, 1),
    (1, None),
    (2, 7),
    (4, 0),
    (9000, 0),
    (9008, 0),
    (9101, 0),
    (9101, 0),
    (12345, 1),
]


@pytest.fixture(scope="module")
def model(spark):
    labels = with_conflicting_columns(
        create_local_df(spark, EXAMPLE_LABELS + EDGE_CASE_LABELS, LABEL_SCHEMA)
    )
    return ToxicityTrainer().train(
        with_conflicting_columns(
            make_documents(spark, [*EXAMPLES, *EDGE_CASE_DOCUMENTS])
        ),
        labels,
    )


@pytest.fixture(scope="module")
def scores(spark, corpus_dir):
    return sorted(toxicity_scores(spark, corpus_dir).collect())


def test_held_out_documents_meet_recall_and_false_positive_targets(scores, corpus_dir):
    assert [row.doc_id for row in scores] == sorted(
        row["doc_id"] for row in read_parquet_rows(corpus_dir, "documents")
    )
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in scores
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scores
    )
    labels = {
        row["doc_id"]: row["toxic"] for row in read_parquet_rows(corpus_dir, "labels")
    }
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in scores
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion_matrix[1, 1] >= confusion_matrix[1, 0]
        and confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]
    )


def test_held_out_labels_and_metadata_do_not_affect_scores(
    spark, scores, corpus_dir, tmp_path
):
    flipped_label = expr("if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    overrides = {
        "labels": {"toxic": flipped_label},
        "documents": {"lang": lit("xx"), "source": lit("other")},
    }
    for name, columns in overrides.items():
        modified_df = spark.read.parquet(f"{corpus_dir}/{name}.parquet").withColumns(
            columns
        )
        modified_df.write.parquet(f"{tmp_path}/{name}.parquet")
    new_scores = sorted(toxicity_scores(spark, str(tmp_path)).collect())
    assert [row.score for row in new_scores] == pytest.approx(
        [row.score for row in scores], abs=1e-9
    )


def reference_margins(
    trainer: ToxicityTrainer, texts: list[str], labels: np.ndarray
) -> tuple[int, np.ndarray]:
    """Fit on explicit n-grams with Newton's method and return the vocabulary size and per-example margins."""
    ngram_counts = [reference_ngrams(text, NGRAM_ORDERS) for text in texts]
    n_toxic = labels.sum()
    n_clean = sum(1 - labels)
    n_docs = len(texts)
    term_freq = np.array(
        [
            [counts[ngram] for counts in ngram_counts]
            for ngram in set().union(*ngram_counts)
        ]
    ).T
    toxic_doc_freq = labels @ (term_freq > 0)
    clean_doc_freq = (1 - labels) @ (term_freq > 0)
    corrected_diff = np.maximum(
        abs(toxic_doc_freq * n_clean - clean_doc_freq * n_toxic) - n_docs / 2, 0
    )
    doc_freq = toxic_doc_freq + clean_doc_freq
    in_vocab = (
        n_docs * corrected_diff**2
        > trainer.min_evidence * doc_freq * (n_docs - doc_freq) * n_toxic * n_clean
    )
    log_ratios = np.log(
        (toxic_doc_freq / n_toxic + trainer.smoothing / n_docs)
        / (clean_doc_freq / n_clean + trainer.smoothing / n_docs)
    )
    features = np.column_stack(
        [
            (
                (term_freq > 0)
                * (1 + 2 * (term_freq - 1) / (term_freq + 2))
                * log_ratios
            )[:, in_vocab],
            np.ones(n_docs),
        ]
    )
    sample_weights = np.where(labels, (n_clean / n_toxic) ** trainer.balance, 1)
    penalty = np.append(np.full(in_vocab.sum(), trainer.l2_penalty), 0)
    coefficients = np.zeros(len(penalty))
    for _ in range(30):
        scores = 1 / (1 + np.exp(-features @ coefficients))
        hessian = features.T * sample_weights * scores * (
            1 - scores
        ) @ features + np.diag(penalty)
        coefficients -= np.linalg.solve(
            hessian,
            features.T @ (sample_weights * (scores - labels)) + penalty * coefficients,
        )
    return in_vocab.sum(), features @ coefficients


def test_model_matches_reference_fit_on_significant_ngrams(spark):
    trainer = ToxicityTrainer()
    texts = [text for _, text, *_ in EXAMPLES]
    fitted_model = trainer.train(
        make_documents(spark, EXAMPLES),
        create_local_df(spark, EXAMPLE_LABELS, LABEL_SCHEMA),
    )
    vocab_size, margins = reference_margins(
        trainer, texts, np.array([label for _, label in EXAMPLE_LABELS])
    )
    assert len(fitted_model.weights) == vocab_size
    assert evaluate_column(spark, texts, fitted_model.score("text")) == pytest.approx(
        1 / (1 + np.exp(-margins)), abs=1e-3
    )


def test_digit_substitutions_do_not_split_words(spark):
    rows = [
        (i, f"{generate_text(i, 20)} {'d1mw1t' if i % 4 == 0 else 'd mw t'}", "aa", "s")
        for i in range(240)
    ]
    fitted_model = ToxicityTrainer().train(
        make_documents(spark, rows),
        create_local_df(spark, EXAMPLE_LABELS, LABEL_SCHEMA),
    )
    obfuscated_score, fragments_score = evaluate_column(
        spark, ["d1mw1t", "d mw t"], fitted_model.score("text")
    )
    assert fragments_score < 0.5 < obfuscated_score


def test_score_at_threshold_is_toxic(spark, model):
    zero_intercept_model = replace(model, intercept=0.0)
    assert evaluate_column(spark, [""], zero_intercept_model.score("text")) == [0.5]
    assert zero_intercept_model.drop_toxic(
        make_documents(spark, [(1, "", None, None)])
    ).isEmpty()


def test_detects_insult_at_any_position(spark, model):
    texts = [
        "DIMWIT!",
        f"blockhead, {generate_text(300, 20)}",
        f"{generate_text(301, 50_000)} numbskull",
    ]
    assert min(evaluate_column(spark, texts, model.score("text"))) > 0.5


def test_term_frequency_saturates_and_is_length_normalized(spark, model):
    texts = [
        "dimwit",
        "dimwit " * 4,
        "dimwit " * 500,
        ("dimwit " * 4).ljust(9 * PAGE_BYTES),
    ]
    scaled_model = replace(model, weights=model.weights / 10, intercept=0)
    base_margin, *repeat_margins = (
        math.log(score / (1 - score))
        for score in evaluate_column(spark, texts, scaled_model.score("text"))
    )
    assert [margin / base_margin for margin in repeat_margins] == pytest.approx(
        [2, 3, 1.2], abs=0.02
    )


def test_edge_case_texts_are_non_toxic_and_empty_texts_use_intercept_only(spark, model):
    actual = evaluate_column(spark, EDGE_CASE_TEXTS, model.score("text"))
    assert max(actual) < 0.5 and actual[:2] == pytest.approx(
        [1 / (1 + math.exp(-model.intercept))] * 2
    )


def test_only_toxic_rows_are_dropped(spark, model):
    docs = with_conflicting_columns(
        make_documents(spark, [*EDGE_CASE_DOCUMENTS, (9101, "you dimwit", None, None)])
    )
    filtered_df = model.drop_toxic(docs)
    assert filtered_df.columns == docs.columns
    assert Counter(row[:4] for row in filtered_df.collect()) == Counter(
        EDGE_CASE_DOCUMENTS
    )


@pytest.mark.parametrize(
    "rows, labels, score",
    [
        ([], EXAMPLE_LABELS, 0),
        (EXAMPLES, [], 0),
        (EXAMPLES, [(0, 1)], 1),
        (EXAMPLES, EXAMPLE_LABELS[:4], 0.25),
    ],
)
def test_model_without_features_predicts_class_prior(spark, rows, labels, score):
    baseline_model = ToxicityTrainer().train(
        make_documents(spark, rows), create_local_df(spark, labels, LABEL_SCHEMA)
    )
    assert evaluate_column(
        spark, ["dimwit", None], baseline_model.score("text")
    ) == pytest.approx([score] * 2)


def test_sample_size_is_capped_per_class(spark):
    labels = create_local_df(spark, EXAMPLE_LABELS, LABEL_SCHEMA)
    assert (
        ToxicityTrainer(max_per_class=2)
        .train(make_documents(spark, EXAMPLES), labels)
        .intercept
        == 0
    )
