"""Mix data sources according to target weights, using only built-in Spark SQL functions.

Each source first contributes as many full epochs as fit its target. The remainder is filled by weighted sampling
without replacement (Efraimidis and Spirakis, 2006): each document's sampling key is an exponential variate divided by
its quality, and documents are selected in key order until their cumulative size reaches the remainder.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    log,
    nanvl,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tablesmith.execution import materialize
from tablesmith.llm.rows import row_identity, text_or_empty, row_as_struct
from tablesmith.operators.joins import lookup_join
from tablesmith.operators.ranking import running_totals, with_row_number

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL_RUN = r"[#$%&*<=>@^_|~]+"
MIN_QUALITY = 0.01


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return regexp_count(text_or_empty(text), lit(WORD)).cast("long")


def prose_quality_score(text: Column, n_words: Column) -> Column:
    """Return 1 minus the number of symbol runs per word. Symbol runs indicate markup, menus and spam."""
    return 1 - regexp_count(text, lit(SYMBOL_RUN)) / greatest(n_words, lit(1))


@dataclass(frozen=True)
class Mixture:
    """A data mixture that defines how many words to sample from each source.

    ``weights`` is either a mapping from source to weight (0 for unlisted sources) or a sequence assigned round-robin
    to the sources in code point order, nulls last. The total word budget is ``budget`` times the corpus size. Each
    source is capped at ``max_epochs`` times its own size, and any shortfall is redistributed to the others by weight.

    ``quality`` maps a document's row struct to its sampling weight and defaults to :func:`prose_quality_score`.
    It must be deterministic. Weights that are null, NaN or below ``MIN_QUALITY`` are set to ``MIN_QUALITY``.

    Null sources and keys are treated as regular values, and a null text has size 0. Duplicate rows count separately.
    Documents are never split, so a source misses its target by at most half a document. Empty input produces an
    empty result. The random draw depends only on the seed, keys and texts.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 2
    quality: Callable[[Column], Column] | None = None
    seed: int = 0
    key: str = "doc_id"
    text: str = "text"
    source: str = "source"

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return key, source, ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` (words) per input row."""
        exploded_df = self._decide(docs).withColumn(
            "repeat", explode(sequence(lit(1), "repeats"))
        )
        copies = col("epochs") + (col("repeat") <= col("sampled")).cast("long")
        return exploded_df.select(
            col("identity.key").alias(self.key),
            col("source.name").alias(self.source),
            "size",
            "source_size",
            "target",
            copies.alias("copies"),
            (copies * col("size")).alias("taken"),
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed dataset, with each row repeated as many times as :meth:`plan` specifies.

        All input columns are preserved, and their names cannot collide with internal ones. Documents are never
        split, regardless of length, so a source may miss its target by up to half a document.

        To avoid shuffling texts, each row's sampling key is recomputed and compared with its source's threshold
        ``cut``, the smallest key that is not fully sampled. Only rows that the threshold cannot resolve, such as
        partially sampled duplicates, are joined to their sample counts.
        """
        counts_df = materialize(
            self._decide(docs).select(
                "identity", "source", "draw", "epochs", "repeats", "sampled"
            )
        )
        thresholds_df = counts_df.groupBy("source", "epochs").agg(
            expr(
                "coalesce(min(draw) FILTER (WHERE sampled < repeats), double('inf'))"
            ).alias("cut"),
            expr("any(sampled > 0)").alias("is_sampled"),
        )
        joined_df = lookup_join(
            docs.select(self._source_of_row(), row_as_struct(docs).alias("row")),
            thresholds_df,
            ["source"],
        )
        is_selected = col("is_sampled") & (
            self._draw(word_count(col("row")[self.text])) < col("cut")
        )
        copies_df = joined_df.select(
            "row", (col("epochs") + is_selected.cast("long")).alias("copies")
        )
        boundary_df = lookup_join(
            counts_df.filter("sampled > 0"),
            thresholds_df.select("source", "cut"),
            ["source"],
        ).filter("draw >= cut")
        if not (
            boundary_counts_df := materialize(boundary_df.select("identity", "sampled"))
        ).isEmpty():
            keyed_df = docs.select(
                row_identity(docs, self.key).alias("identity"),
                row_as_struct(docs).alias("row"),
            )
            matched_df = lookup_join(
                keyed_df, boundary_counts_df, ["identity"], "inner"
            ).dropDuplicates(["identity"])
            copies_df = copies_df.union(matched_df.select("row", "sampled"))
        return copies_df.selectExpr(
            "row", "explode(array_repeat(true, int(copies)))"
        ).select("row.*")

    def _decide(self, docs: DataFrame) -> DataFrame:
        """Compute each distinct row's full ``epochs`` and how many of its ``repeats`` are ``sampled`` once more."""
        draws_df = materialize(self._draws(docs))
        targets_df = self._targets(
            draws_df.groupBy("source").agg(F.sum("words").alias("source_size"))
        )
        cumulative_df = running_totals(
            draws_df, ["source"], ["draw", "identity"], ["words"]
        )
        epochs = expr("coalesce(floor(try_divide(target, source_size)), 0)")
        remaining_words_sql = "target - epochs * source_size - (words_upto - words)"
        sampled = expr(
            f"greatest(0, least(repeats, floor(({remaining_words_sql}) / greatest(size, 1) + 0.5)))"
        )
        return (
            lookup_join(cumulative_df, targets_df, ["source"])
            .withColumn("epochs", epochs)
            .withColumn("sampled", sampled)
        )

    def _draws(self, docs: DataFrame) -> DataFrame:
        """Return the sampling key and counts for each distinct row, without its text."""
        sized_df = docs.select(
            row_identity(docs, self.key).alias("identity"),
            self._source_of_row(),
            word_count(self.text).alias("size"),
            row_as_struct(docs).alias("row"),
        )
        grouped = sized_df.groupBy(
            "identity", "source", "size", self._draw(col("size")).alias("draw")
        )
        return grouped.agg(count("*").alias("repeats"), F.sum("size").alias("words"))

    def _source_of_row(self) -> Column:
        """Return ``source`` as a null-safe join key that sorts nulls last."""
        return struct(
            isnull(self.source).alias("nameless"), col(self.source).alias("name")
        ).alias("source")

    def _draw(self, n_words: Column) -> Column:
        """Compute the exponential sampling key for the document in the ``row`` struct."""
        row = col("row")
        quality = (
            self.quality(row)
            if self.quality
            else prose_quality_score(row[self.text], n_words)
        )
        weight = greatest(nanvl(quality.cast("double"), lit(0.0)), lit(MIN_QUALITY))
        random_bits = xxhash64(lit(self.seed), row[self.key], row[self.text])
        uniform = (shiftrightunsigned(random_bits, 12) + 0.5) / 2.0**52
        return -log(uniform) / weight

    def _weighted(self, sources_df: DataFrame) -> DataFrame:
        if isinstance(self.weights, Mapping):
            weight_cases = (
                when(col("source.name").eqNullSafe(name), float(w))
                for name, w in self.weights.items()
            )
            return sources_df.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
        weight_array = array(*(lit(float(weight)) for weight in self.weights))
        weight_index = ((col("place") - 1) % len(self.weights)).cast("int")
        return with_row_number(sources_df, ["source"]).withColumn(
            "weight", weight_array[weight_index]
        )

    def _targets(self, sources_df: DataFrame) -> DataFrame:
        """Allocate targets by water-filling: each source gets the same words per unit of weight, up to its cap.

        Sources reach their caps in order of cap-to-weight ratio. Capping a prefix of that order and splitting the
        remaining budget among the other sources never overestimates the rate, and is exact for the correct prefix,
        so the true rate is the maximum over all prefixes.
        """
        sources_df = materialize(
            self._weighted(sources_df).withColumn(
                "cap", col("source_size") * self.max_epochs
            )
        )
        order = [col("weight") == 0, try_divide("cap", "weight"), "source"]
        cumulative_df = running_totals(
            sources_df, [], order, ["source_size", "cap", "weight"]
        ).filter("weight > 0")
        remaining_budget = col("source_size_total") * self.budget - expr(
            "cap_upto - cap"
        )
        words_per_weight = cumulative_df.agg(
            F.max(
                try_divide(
                    remaining_budget, expr("weight_total - weight_upto + weight")
                )
            )
        ).first()[0]
        target = least(
            col("cap").cast("double"), col("weight") * (words_per_weight or 0.0)
        )
        return sources_df.select("source", "source_size", target.alias("target"))
