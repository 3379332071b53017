"""Exact BM25 search over a partition-local inverted index.

Each slice of a partition becomes one index shard, so neither texts nor postings are shuffled and very frequent terms
cause no skew. Queries are processed in blocks, with two scans per block: the first sums the corpus-wide document
frequencies of the query terms, and the second finds each task's top-k documents, which Spark then merges.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, octet_length, pmod, xxhash64

from tablesmith.execution import materialize, create_local_df, spread
from tablesmith.llm.pieces import iter_batch_slices, text_bytes
from tablesmith.llm.postings import (
    SHARD_SCHEMA,
    TopKCollector,
    Bm25,
    Shard,
    count_terms,
    invert,
    unpack,
)
from tablesmith.operators.batches import sum_over_batches
from tablesmith.operators.ranking import top_per_group
from tablesmith.operators.tables import union_all

SHARD_BYTES = 16 << 20

# Each query block is collected and sent to every task. Its size estimate covers the query texts and their hit lists.
BLOCK_BYTES = 8 << 20
BYTES_PER_HIT = 16

_HITS_SCHEMA = "item_id long, doc_id long, score long"


def _select_id_and_text(df: DataFrame, key: str, text: str) -> DataFrame:
    return (
        df.select(col(key).cast("long"), text_bytes(text)).toDF("id", "text").dropna()
    )


@dataclass(frozen=True)
class LexicalIndex:
    """A sharded inverted index.

    ``shards`` is a plain DataFrame with one row per shard. The union of two such DataFrames indexes both corpora.
    Terms are runs of ASCII letters, ASCII digits and non-ASCII characters. Only A to Z are lowercased.
    """

    shards: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        key: str = "doc_id",
        text: str = "text",
        shard_bytes: int = SHARD_BYTES,
    ) -> LexicalIndex:
        """Build and checkpoint the index. Texts are never split; one larger than ``shard_bytes`` gets its own shard.

        Rows with a null key, a null text or no terms are ignored. Duplicate rows and keys are indexed as separate
        documents. Other columns are not read, so their names cannot collide with internal ones.
        """

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                invert(*batch[span].columns)
                for batch in batches
                for span in iter_batch_slices(batch["text"], shard_bytes)
            )

        shards_df = spread(_select_id_and_text(docs, key, text)).mapInArrow(
            build_shards, SHARD_SCHEMA
        )
        return cls(materialize(shards_df.filter("n_docs > 0")))

    def search(
        self,
        queries: DataFrame,
        k: int,
        key: str = "item_id",
        text: str = "text",
        scoring: Bm25 = Bm25(),
    ) -> DataFrame:
        """Return the top ``k`` documents per query as ``item_id``, ``rank`` (1-based), ``doc_id`` and ``score``.

        Only positive scores are returned, and ties are broken by ascending id. Terms are weighted by their frequency
        in the query. Distinct texts with the same key are merged into one query, and rows with a null key are
        ignored. The result is empty if the index or ``queries`` is empty.
        """
        if k < 1:
            raise ValueError("A search returns at least one document.")
        queries_df = materialize(_select_id_and_text(queries, key, text).distinct())
        n_bytes = (
            queries_df.agg(F.sum(octet_length("text") + k * BYTES_PER_HIT)).first()[0]
            or 0
        )
        n_docs, n_terms = self.shards.agg(F.sum("n_docs"), F.sum("n_terms")).first()
        n_blocks = math.ceil(n_bytes / BLOCK_BYTES) if n_docs else 0
        ranked_dfs = [
            create_local_df(queries.sparkSession, [], f"{_HITS_SCHEMA}, place long")
        ]
        for block_id in range(n_blocks):
            query_block = queries_df.filter(
                pmod(xxhash64("id"), lit(n_blocks)) == block_id
            ).toArrow()
            hits_df = self._hits(query_block, k, scoring, n_docs, n_terms)
            ranked_dfs.append(
                materialize(
                    top_per_group(hits_df, ["item_id"], [desc("score"), "doc_id"], k)
                )
            )
        return union_all(ranked_dfs).selectExpr(
            "item_id", "int(place) AS rank", "doc_id", "score"
        )

    def document_frequencies(self, terms: pa.Array) -> np.ndarray:
        """Return the corpus-wide document frequency of each term. ``terms`` must be distinct and UTF-8 encoded."""

        def count_batch(batch: pa.RecordBatch) -> np.ndarray:
            counts = np.zeros(len(terms))
            for lexicon in map(unpack, batch["lexicon"]):
                term_ids = pc.index_in(lexicon["term"], terms)
                counts[term_ids.drop_null().to_numpy()] += (
                    lexicon["frequency"].filter(term_ids.is_valid()).to_numpy()
                )
            return counts

        return sum_over_batches(
            self.shards.select("lexicon"), count_batch, (len(terms),)
        )

    def _hits(
        self, query_block: pa.Table, k: int, scoring: Bm25, n_docs: int, n_terms: int
    ) -> DataFrame:
        """Return each task's top ``k`` documents per query. A query's score threshold carries over between shards."""
        terms, term_ids, row_indices, counts = count_terms(
            query_block["text"].combine_chunks()
        )
        weights = (
            scoring.weights(n_docs, self.document_frequencies(terms))[term_ids] * counts
        )
        queries = {}
        for query_id, term_id, weight in zip(
            query_block["id"].take(row_indices).to_pylist(),
            term_ids.tolist(),
            weights.tolist(),
        ):
            if weight:
                term_weights = queries.setdefault(query_id, {})
                term_weights[term_id] = term_weights.get(term_id, 0) + weight

        def search_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            collectors = {query_id: TopKCollector(k) for query_id in queries}
            for row in (
                batch[i : i + 1] for batch in batches for i in range(len(batch))
            ):
                shard = Shard(row, terms, scoring, n_docs, n_terms)
                for query_id, query in queries.items():
                    shard.search(query, collectors[query_id])
            if hits := [
                (query_id, *hit)
                for query_id, collector in collectors.items()
                for hit in collector.hits()
            ]:
                yield pa.record_batch(list(zip(*hits)), ["item_id", "doc_id", "score"])

        return self.shards.mapInArrow(search_shards, _HITS_SCHEMA)
