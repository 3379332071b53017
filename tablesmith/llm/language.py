"""Language identification for documents that may mix languages.

Each document is modelled as a mixture of per-language character n-gram distributions. Expectation-maximisation (EM)
estimates the mixture weights over all languages. Languages are then selected greedily by descending weight, as long
as each improves the likelihood by more than a penalty. See Lui, Lau and Baldwin (2014) for the selection method.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, arrow_udf, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tablesmith.execution import spread
from tablesmith.llm.char_grams import PIECE_BYTES, count_ngrams, top_bits
from tablesmith.llm.pieces import decode_texts, iter_batch_slices, text_bytes
from tablesmith.llm.rows import parallel_filter

UNDETERMINED = "und"
PREDICTION_SCHEMA = "language string, score double, mixture array<struct<language string, share double>>"

# Each n-gram order is hashed into its own buckets, which bounds per-language model size regardless of corpus size.
NGRAM_ORDERS = range(1, 5)
BUCKET_BITS = 16
NUM_FEATURES = len(NGRAM_ORDERS) << BUCKET_BITS

# Maximum number of languages a task buffers before flushing its counts.
LANGUAGES_PER_BATCH = 32

# Every language gets the same uniform smoothing over all buckets, so an unseen n-gram favours none of them.
SMOOTHING_WEIGHT = 0.01
EM_TOLERANCE = 1e-3


def _bucket(order: int, hashes: np.ndarray) -> np.ndarray:
    return top_bits(hashes, BUCKET_BITS) + (NGRAM_ORDERS.index(order) << BUCKET_BITS)


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a partition's n-gram counts so the shuffle has one row per language and non-empty bucket."""
    totals = defaultdict(lambda: np.zeros(NUM_FEATURES, np.int64))

    def flush_counts() -> Iterator[pa.RecordBatch]:
        while totals:
            language_id, counts = totals.popitem()
            buckets = np.flatnonzero(counts)
            yield pa.record_batch(
                {"cell": language_id * NUM_FEATURES + buckets, "times": counts[buckets]}
            )

    for batch in batches:
        for batch_slice in iter_batch_slices(batch["text"], PIECE_BYTES):
            ngrams = count_ngrams(
                list(decode_texts(batch["text"][batch_slice])), NGRAM_ORDERS, _bucket
            )
            language_ids = batch["language"][batch_slice].to_numpy()
            for language_id, (start, stop) in zip(
                language_ids, pairwise(ngrams.offsets(len(language_ids)))
            ):
                if language_id not in totals and len(totals) == LANGUAGES_PER_BATCH:
                    yield from flush_counts()
                totals[language_id][ngrams.feature[start:stop]] += ngrams.times[
                    start:stop
                ]
    yield from flush_counts()


def fit_mixture(
    likelihoods: np.ndarray, counts: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Run EM from the initial ``weights`` to convergence and return the fitted weights and log-likelihood.

    ``likelihoods`` has a row per language and a column for each of the document's n-grams.
    """
    frequencies = counts / counts.sum()
    while True:
        prev_weights = weights
        weights = weights * (likelihoods @ (frequencies / (weights @ likelihoods)))
        if np.abs(weights - prev_weights).max() < EM_TOLERANCE:
            return weights, counts @ np.log(weights @ likelihoods)


def select_languages(
    likelihoods: np.ndarray, counts: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document's language IDs and mixture weights, sorted by descending weight.

    Each additional language must improve the log-likelihood by more than ``penalty`` * log(1 + n-gram count).
    """
    all_weights, max_loglik = fit_mixture(
        likelihoods, counts, np.full(len(likelihoods), 1 / len(likelihoods))
    )
    ranked = np.argsort(-all_weights, kind="stable")
    min_gain = penalty * np.log1p(counts.sum())
    weights = np.ones(1)
    best_loglik = counts @ np.log(likelihoods[ranked[0]])
    while len(weights) < len(ranked) and max_loglik > best_loglik + min_gain:
        subset = ranked[: len(weights) + 1]
        new_weights, loglik = fit_mixture(
            likelihoods[subset], counts, all_weights[subset] / all_weights[subset].sum()
        )
        if loglik <= best_loglik + min_gain:
            break
        weights, best_loglik = new_weights, loglik
    order = np.argsort(-weights, kind="stable")
    return ranked[order], weights[order]


class NgramFrequencies:
    """Sparse matrix of relative n-gram frequencies by language and hash bucket."""

    def __init__(
        self, language_ids: np.ndarray, buckets: np.ndarray, times: np.ndarray
    ) -> None:
        totals = np.bincount(language_ids, times)
        order = np.argsort(buckets)
        self._n_languages = len(totals)
        self._languages = language_ids[order].astype(np.int32)
        self._shares = (times / totals[language_ids])[order].astype(np.float32)
        self._starts = np.searchsorted(buckets[order], np.arange(NUM_FEATURES + 1))

    def of(self, buckets: np.ndarray) -> np.ndarray:
        """Return a dense frequency matrix with one row per language and one column per requested bucket."""
        starts = self._starts[buckets]
        sizes = self._starts[buckets + 1] - starts
        indices = np.arange(sizes.sum()) + (starts - sizes.cumsum() + sizes).repeat(
            sizes
        )
        frequencies = np.zeros((self._n_languages, len(buckets)))
        frequencies[self._languages[indices], np.arange(len(buckets)).repeat(sizes)] = (
            self._shares[indices]
        )
        return frequencies


@dataclass(frozen=True)
class LanguageModel:
    """Language identification model holding n-gram ``frequencies`` for any number of ``languages``."""

    languages: tuple[str, ...]
    frequencies: NgramFrequencies
    penalty: float = 3.0

    @classmethod
    def train(
        cls, docs: DataFrame, text_col: str = "text", language_col: str = "lang"
    ) -> LanguageModel:
        """Train on the n-gram counts of all rows with a language label, including duplicate rows.

        Languages whose texts contain no letters are omitted. An empty DataFrame produces a model with no languages.
        """
        labelled = docs.select(
            col(language_col).alias("name"), text_bytes(text_col).alias("text")
        ).where("name IS NOT NULL")
        labels = sorted(
            row.name for row in labelled.select("name").distinct().collect()
        )
        label_id = array_position(lit(labels).cast("array<string>"), col("name")) - 1
        indexed = spread(labelled).select(label_id.alias("language"), "text")
        counts = (
            indexed.mapInArrow(_count_by_language, "cell long, times long")
            .groupBy("cell")
            .sum("times")
            .toArrow()
        )
        label_ids, buckets = np.divmod(counts[0].to_numpy(), NUM_FEATURES)
        trained_ids, language_ids = np.unique(label_ids, return_inverse=True)
        return cls(
            tuple(labels[i] for i in trained_ids),
            NgramFrequencies(language_ids, buckets, counts[1].to_numpy()),
        )

    def identify(self, text_col: Column | str) -> Column:
        """Return a struct of the full text's primary ``language``, a ``score`` from 0 to 1, and its ``mixture``.

        The score is the product of the primary language's weight, the fraction of letters known to the selected
        languages, and the probability that the primary language fits better than any unselected one. It is therefore
        low for mixed texts, unknown scripts and short, ambiguous texts. Ties are broken by language name.

        Returns ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
        """
        schema = StructType.fromDDL(PREDICTION_SCHEMA)
        arrow_type = to_arrow_type(schema)

        @arrow_udf(schema)
        def predict_languages(texts: pa.Array) -> pa.Array:
            chunks = (
                list(decode_texts(texts[batch_slice]))
                for batch_slice in iter_batch_slices(texts, PIECE_BYTES)
            )
            return pa.array(
                [
                    prediction
                    for chunk in chunks
                    for prediction in self._verdicts(chunk)
                ],
                arrow_type,
            )

        return predict_languages(text_bytes(text_col))

    def _verdicts(self, texts: list[str]) -> Iterator[tuple]:
        ngrams = count_ngrams(texts, NGRAM_ORDERS, _bucket)
        for text, (start, stop) in zip(texts, pairwise(ngrams.offsets(len(texts)))):
            if self.languages and any(map(str.isalpha, text)):
                yield self._verdict(
                    ngrams.feature[start:stop], ngrams.times[start:stop]
                )
            else:
                yield UNDETERMINED, 0.0, []

    def _verdict(self, features: np.ndarray, times: np.ndarray) -> tuple:
        frequencies = self.frequencies.of(features)
        likelihoods = (
            frequencies * (1 - SMOOTHING_WEIGHT) + SMOOTHING_WEIGHT / NUM_FEATURES
        )
        # The n-gram orders overlap, so normalize to count each letter once rather than once per order.
        counts = times / len(NGRAM_ORDERS)
        selected, weights = select_languages(likelihoods, counts, self.penalty)

        n_unigrams = np.searchsorted(features, 1 << BUCKET_BITS)
        coverage = (
            times[:n_unigrams]
            @ frequencies[selected, :n_unigrams].any(axis=0)
            / times[:n_unigrams].sum()
        )
        log_likelihoods = np.log(likelihoods) @ counts
        log_likelihoods[selected[1:]] = -np.inf
        posterior = np.exp(
            log_likelihoods[selected[0]] - np.logaddexp.reduce(log_likelihoods)
        )
        mixture = [
            (self.languages[language_id], weight)
            for language_id, weight in zip(selected, weights)
        ]
        return mixture[0][0], min(1.0, weights[0] * coverage * posterior), mixture

    def keep_identified(
        self, docs: DataFrame, text_col: str = "text", min_score: float = 0.4
    ) -> DataFrame:
        """Filter to rows in a known language scoring at least ``min_score``, keeping all columns regardless of name.

        The default threshold keeps text that is split evenly between two known languages. A model with no languages
        cannot classify text, so it only drops rows without letters.
        """
        if not self.languages:
            return docs.where(col(text_col).rlike(r"\p{L}"))
        prediction = self.identify(text_col)
        return parallel_filter(
            docs,
            (prediction["language"] != UNDETERMINED)
            & (prediction["score"] >= min_score),
        )
