"""A toxicity classifier on character n-grams scaled by naive Bayes log-count ratios (Wang and Manning, 2012).

Each feature is an n-gram's log-count ratio times its saturated term frequency (TF). The first occurrence has a TF
weight of 1, so one insult weighs the same in a long text as in a short one. Repeats have diminishing weight, especially
in long texts, where they occur by chance. A logistic regression on those features gives the score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    greatest,
    lit,
    log,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tablesmith.execution import materialize
from tablesmith.llm.char_grams import (
    FEATURE_BITS,
    PIECE_BYTES,
    NgramCounts,
    count_ngrams,
    top_bits,
)
from tablesmith.llm.pieces import decode_texts, iter_batch_slices, text_bytes
from tablesmith.llm.rows import parallel_filter

NGRAM_ORDERS = range(3, 9)
THRESHOLD = 0.5

# Digits and symbols that are substituted for letters to evade profanity filters.
LEETSPEAK_CHARACTERS = "0123456789@$*#"

# Repeats add at most TF_SCALE to the TF weight, reaching half of that at TF_HALF_SATURATION repeats per page of text.
TF_SCALE = 2
TF_HALF_SATURATION = 3
PAGE_BYTES = 4000

# Every regression iteration is a Spark job, so scheduling overhead would dominate with tiny partitions.
EXAMPLES_PER_PARTITION = 10_000

# Most n-grams are out of vocabulary; a lookup table on this many leading hash bits rejects them without a search.
_PREFILTER_BITS = 22


class Vocabulary:
    """A model's n-gram vocabulary, stored as sorted hashes."""

    def __init__(self, ngram_hashes: np.ndarray) -> None:
        self._grams = np.append(ngram_hashes, 1 << FEATURE_BITS)
        self._sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self._sieve[ngram_hashes >> (FEATURE_BITS - _PREFILTER_BITS)] = True

    def find_in(self, texts: pa.Array) -> tuple[NgramCounts, np.ndarray]:
        """Return each text's in-vocabulary n-gram counts, keyed by vocabulary index, and their TF weights."""
        counts = count_ngrams(
            list(decode_texts(texts)), NGRAM_ORDERS, self._places, LEETSPEAK_CHARACTERS
        )
        pages = np.maximum(pc.binary_length(texts).to_numpy() / PAGE_BYTES, 1)
        repeats = counts.times - 1
        return counts, 1 + TF_SCALE * repeats / (
            repeats + TF_HALF_SATURATION * pages[counts.text]
        )

    def _places(self, order: int, hashes: np.ndarray) -> np.ndarray:
        candidates = np.flatnonzero(self._sieve[top_bits(hashes, _PREFILTER_BITS)])
        ngram_hashes = top_bits(hashes[candidates], FEATURE_BITS)
        positions = np.searchsorted(self._grams, ngram_hashes)
        vocab_indices = np.full(len(hashes), -1)
        vocab_indices[candidates] = np.where(
            self._grams[positions] == ngram_hashes, positions, -1
        )
        return vocab_indices


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier. ``weights`` holds each vocabulary n-gram's coefficient times its log-count ratio."""

    vocabulary: Vocabulary
    weights: np.ndarray
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole text is toxic. Null or empty text is scored by the intercept alone."""

        @arrow_udf("double")
        def score_batch(texts: pa.Array) -> pa.Array:
            margins = np.full(len(texts), self.intercept, np.float64)
            for span in iter_batch_slices(texts, PIECE_BYTES):
                counts, tf_weights = self.vocabulary.find_in(texts[span])
                contributions = self.weights[counts.feature] * tf_weights
                margins[span] += np.bincount(
                    counts.text, contributions, span.stop - span.start
                )
            return pa.array(np.exp(-np.logaddexp(0, -margins)))

        return score_batch(text_bytes(text))

    def drop_toxic(
        self, docs: DataFrame, text: str = "text", threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows whose text scores below the threshold, preserving all columns regardless of name."""
        return parallel_filter(docs, self.score(text) < threshold)


@dataclass(frozen=True)
class ToxicityTrainer:
    """Trains a classifier on at most ``max_per_class`` documents per class, sampled by key hash.

    The vocabulary is every n-gram in that sample whose chi-squared statistic against the label is at least
    ``min_evidence`` (by default p = 0.005). Without that cutoff, the rare n-grams in a long clean text would add up to
    a false positive. ``smoothing`` is the pseudocount added to every n-gram's document frequency.

    The toxic class weight is (clean examples / toxic examples) ** ``balance``: 0 disables reweighting, and 1 fully
    balances the classes, which improves recall at the cost of more false positives.
    """

    max_per_class: int = 20_000
    min_evidence: float = 7.88
    smoothing: float = 2.0
    l2_penalty: float = 20.0
    balance: float = 0.5

    def train(
        self,
        docs: DataFrame,
        labels: DataFrame,
        key: str = "doc_id",
        text: str = "text",
        label: str = "toxic",
    ) -> ToxicityModel:
        """Train on the documents whose key has a label of 0 or 1, ignoring null keys and other labels.

        Texts are deduplicated and treated as toxic if any duplicate is labelled toxic. If no n-gram passes feature
        selection, every text's score is the fraction of toxic examples, or 0 if there are no examples.
        """
        sample = self._sample(
            labels.select(
                col(key).alias("key"), col(label).try_cast("double").alias("label")
            )
        )
        texts = docs.select(col(key).alias("key"), text_bytes(text).alias("text")).join(
            broadcast(sample), "key"
        )
        examples = materialize(texts.groupBy("text").agg(F.max("label").alias("label")))
        n_toxic, n_clean = examples.selectExpr(
            "count_if(label = 1)", "count_if(label = 0)"
        ).first()
        ngram_hashes, ratios = self._log_count_ratios(examples, n_toxic, n_clean)
        vocabulary = Vocabulary(ngram_hashes)
        if not len(ngram_hashes):
            log_odds = (
                -np.inf
                if not n_toxic
                else np.inf if not n_clean else np.log(n_toxic / n_clean)
            )
            return ToxicityModel(vocabulary, ratios, log_odds)

        toxic_weight = (n_clean / n_toxic) ** self.balance
        penalty = self.l2_penalty / (n_toxic * toxic_weight + n_clean)
        regression = LogisticRegression(
            regParam=penalty, standardization=False, weightCol="weight"
        )
        n_partitions = math.ceil((n_toxic + n_clean) / EXAMPLES_PER_PARTITION)
        tf_vectors = materialize(
            _vectorize_examples(examples, vocabulary, len(ngram_hashes))
        ).coalesce(n_partitions)
        weighted_df = tf_vectors.withColumn(
            "weight", when(col("label") == 1, toxic_weight).otherwise(1.0)
        )
        scaler = ElementwiseProduct(
            scalingVec=ratios, inputCol="strengths", outputCol="features"
        )
        lr_model = regression.fit(scaler.transform(weighted_df))
        return ToxicityModel(
            vocabulary, lr_model.coefficients.toArray() * ratios, lr_model.intercept
        )

    def _sample(self, labels: DataFrame) -> DataFrame:
        valid_labels = (
            labels.where("key IS NOT NULL AND label IN (0, 1)")
            .groupBy("key")
            .agg(F.max("label").alias("label"))
        )
        clean, toxic = (
            valid_labels.where(col("label") == value).orderBy(xxhash64("key"), "key")
            for value in (0, 1)
        )
        return clean.limit(self.max_per_class).union(toxic.limit(self.max_per_class))

    def _log_count_ratios(
        self, examples: DataFrame, n_toxic: int, n_clean: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Select n-grams by chi-squared test and return their sorted hashes and toxic-to-clean log-count ratios."""
        if not n_toxic or not n_clean:
            return np.empty(0, np.int64), np.empty(0)
        counts = examples.mapInArrow(
            _count_document_frequencies, "gram long, toxic int, clean int"
        ).groupBy("gram")
        toxic_freq = F.sum("toxic").cast("double")
        clean_freq = F.sum("clean").cast("double")
        total = n_toxic + n_clean
        doc_freq = toxic_freq + clean_freq
        corrected_diff = greatest(
            F.abs(toxic_freq * n_clean - clean_freq * n_toxic) - total / 2, lit(0.0)
        )
        chi_squared = try_divide(
            total * corrected_diff**2, doc_freq * (total - doc_freq) * n_toxic * n_clean
        )
        ratio = log(
            (toxic_freq / n_toxic + self.smoothing / total)
            / (clean_freq / n_clean + self.smoothing / total)
        )
        ngram_stats = counts.agg(chi_squared.alias("evidence"), ratio.alias("ratio"))
        table = (
            ngram_stats.where(col("evidence") >= self.min_evidence)
            .toArrow()
            .sort_by("gram")
        )
        return table["gram"].to_numpy(), table["ratio"].to_numpy()


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each n-gram's toxic and clean document frequencies per batch slice."""
    for batch in batches:
        for span in iter_batch_slices(batch["text"], PIECE_BYTES):
            texts = list(decode_texts(batch["text"][span]))
            labels = batch["label"][span].to_numpy()
            counts = count_ngrams(
                texts,
                NGRAM_ORDERS,
                lambda order, hashes: top_bits(hashes, FEATURE_BITS),
                LEETSPEAK_CHARACTERS,
            )
            ngrams, doc_freq = np.unique(counts.feature, return_counts=True)
            toxic_freq = np.bincount(
                np.searchsorted(ngrams, counts.feature[labels[counts.text] == 1]),
                minlength=len(ngrams),
            )
            yield pa.record_batch(
                {
                    "gram": ngrams,
                    "toxic": np.int32(toxic_freq),
                    "clean": np.int32(doc_freq - toxic_freq),
                }
            )


def _vectorize_examples(
    examples: DataFrame, vocabulary: Vocabulary, vocab_size: int
) -> DataFrame:
    """Return each example's ``label`` and ``strengths``, a sparse MLlib vector of TF weights over the vocabulary."""
    vector_fields = list(to_arrow_type(VectorUDT.sqlType()))

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[span]
            for batch in batches
            for span in iter_batch_slices(batch["text"], PIECE_BYTES)
        ):
            counts, tf_weights = vocabulary.find_in(chunk["text"])
            offsets = counts.offsets(len(chunk)).astype(np.int32)
            sparse_type = np.zeros(len(chunk), np.int8)
            size = np.full(len(chunk), vocab_size, np.int32)
            indices = pa.ListArray.from_arrays(
                offsets, counts.feature.astype(np.int32), vector_fields[2].type
            )
            values = pa.ListArray.from_arrays(
                offsets, tf_weights, vector_fields[3].type
            )
            vectors = pa.StructArray.from_arrays(
                [sparse_type, size, indices, values], fields=vector_fields
            )
            yield pa.record_batch({"label": chunk["label"], "strengths": vectors})

    return examples.mapInArrow(
        vectorize, StructType().add("label", "double").add("strengths", VectorUDT())
    )
