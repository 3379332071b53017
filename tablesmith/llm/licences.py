"""Licence detection by canonical text digest, using only built-in Spark SQL functions.

Texts are normalized based on the SPDX matching guidelines and joined to known licence texts on their SHA-256 digest.
A licence file matches on the full text, while a header or notice matches on a span of whole lines. A text does not
match if it only mentions a licence or changes any word other than the copyright holder's name.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_remove,
    array_sort,
    array_union,
    bool_or,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    explode,
    expr,
    flatten,
    from_json,
    inline_outer,
    least,
    left,
    lit,
    lower,
    lpad,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tablesmith.execution import materialize, create_local_df
from tablesmith.llm.licence_texts import LONG_LICENCES, iter_licence_texts
from tablesmith.llm.rows import bind, text_or_empty
from tablesmith.operators.joins import lookup_join

# Maps equivalent spellings to their canonical form.
SPELLING_VARIANTS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "licencing": "licensing",
    "offence": "offense",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}

# A line may start with comment markers and bullets. "Copyright" must be followed by a symbol, year or placeholder,
# to avoid matching a sentence that happens to wrap at that word. A trailing "All rights reserved" is matched too.
_LINE_PREFIX = r"[^\p{L}\p{N}\n©]*+"
_COPYRIGHT_LINE = (
    rf"^{_LINE_PREFIX}(?:copyright:?\h*(?:\(c\)|©|[\[<{{]|\d{{4}})|©|c\)\h*(?:copyright\h*)?\d{{4}}).*"
    rf"(?:\n{_LINE_PREFIX}all rights reserved{_LINE_PREFIX}$)?"
)
_ITEM_NUMBER = r"(?<![^\s(])(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)](?=\h+\p{L})"
_OMITTED = rf"(?md){_COPYRIGHT_LINE}|^{_LINE_PREFIX}{_ITEM_NUMBER}"

# Phrases that precede and follow the copyright holder's name in the short licences.
_HOLDER_CONTEXTS = (
    ("neither the names? of", "nor the names"),
    ("this software is provided by", "as is"),
    ("in no event shall", "be liable"),
)
_HOLDER = "|".join(
    rf"({lead} )(?s:.{{1,200}}?)(?= {tail}\b)" for lead, tail in _HOLDER_CONTEXTS
).replace(" ", r"\W+")
_WORD = r"[\p{L}\p{N}]+|&"

# A multiline span is hashed only if its prefix of this many characters and its length match a known licence text.
PREFIX_LENGTH = 12


def _canonical_line(line: Column) -> Column:
    """Normalize spellings and join the words without separators, which also collapses "sub-license" and "per cent"."""
    spelling_map = map_from_arrays(
        lit(list(SPELLING_VARIANTS)), lit(list(SPELLING_VARIANTS.values()))
    )
    words = regexp_extract_all(line, lit(_WORD), 0)
    normalized = transform(
        words,
        lambda word: when(word.isin(*SPELLING_VARIANTS), spelling_map[word]).otherwise(
            word
        ),
    )
    return concat_ws("", normalized)


def _canonical_lines(text: Column | str) -> Column:
    """Return non-empty lowercase lines without punctuation, spaces, copyright lines, list numbers or holder names."""

    def strip_holder(cleaned: Column) -> Column:
        return when(
            cleaned.contains("liable"), regexp_replace(cleaned, _HOLDER, "$1$2$3")
        ).otherwise(cleaned)

    cleaned = regexp_replace(
        regexp_replace(lower(text_or_empty(text)), r"\r\n?", "\n"), _OMITTED, ""
    )
    return array_remove(
        transform(split(bind(cleaned, strip_holder), "\n"), _canonical_line), ""
    )


def canonical_text(text: Column | str) -> Column:
    """Return the full text in canonical form, treating null as an empty string."""
    return concat_ws("", _canonical_lines(text))


def canonical_digest(text: Column | str) -> Column:
    """Return the SHA-256 hex digest of the canonical text."""
    return sha2(canonical_text(text), 256)


def to_licence_signatures(texts_df: DataFrame) -> DataFrame:
    """Compute the canonical ``digest``, ``length`` and ``opening`` (prefix) for rows of ``licence`` and ``text``."""
    canonical_df = (
        texts_df.select("licence", canonical_text("text").alias("text"))
        .dropna()
        .filter("text != ''")
    )
    return canonical_df.selectExpr(
        "licence",
        "sha2(text, 256) AS digest",
        "length(text) AS length",
        f"left(text, {PREFIX_LENGTH}) AS opening",
    )


def builtin_licences(spark: SparkSession) -> DataFrame:
    """Return signatures for the common licences, their standard file headers and one-line notices."""
    long_licences_df = create_local_df(
        spark,
        LONG_LICENCES,
        "licence string, opening string, length int, digest string",
    )
    return to_licence_signatures(
        create_local_df(spark, iter_licence_texts(), "licence string, text string")
    ).unionByName(long_licences_df)


def read_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Compute signatures from a folder with one ``<identifier>.txt`` file per licence, such as the SPDX list."""
    licence = regexp_replace("_metadata.file_name", r"\.txt$", "")
    return to_licence_signatures(
        spark.read.text(folder, wholetext=True)
        .select(licence, "value")
        .toDF("licence", "text")
    )


def _unit(text: Column, start: Column, n_lines: Column) -> Column:
    return struct(
        sha2(text, 256).alias("digest"),
        start.alias("first"),
        (start + n_lines).alias("end"),
    )


def _multiline_candidates(lines: Column, start: Column, lengths: Column) -> Column:
    """Return a candidate span for each of ``lengths`` that ends on a line boundary, marked by ``|`` in ``ends``."""

    def build_spans(joined: Column) -> Column:
        def build_span(length: Column) -> Column:
            n_lines = F.length(replace(left(joined["ends"], length), lit(" ")))
            return _unit(left(joined["text"], length), start, n_lines)

        return transform(
            F.filter(
                lengths, lambda length: substring(joined["ends"], length, 1) == "|"
            ),
            build_span,
        )

    line_ends = concat_ws(
        "", transform(lines, lambda line: lpad(lit("|"), F.length(line), " "))
    )
    return bind(
        struct(concat_ws("", lines).alias("text"), line_ends.alias("ends")), build_spans
    )


def _match_candidates(lines: Column, lengths_by_prefix: dict[str, list[int]]) -> Column:
    """Return digests and line ranges for the full text, each line, and spans with a known prefix and length."""
    lengths_map = from_json(
        lit(json.dumps(lengths_by_prefix)), "map<string, array<int>>"
    )

    def slice_lines(start: Column, count: Column) -> Column:
        """Return up to ``count`` lines from ``start``. Unlike ``slice``, this does not copy the whole array."""
        return transform(
            sequence(start, least(start + count, size(lines)) - 1), lambda i: lines[i]
        )

    def get_candidates_at(line: Column, start: Column) -> Column:
        lookahead = concat_ws("", slice_lines(start, lit(PREFIX_LENGTH)))
        prefix = left(
            when(F.length(line) < PREFIX_LENGTH, lookahead).otherwise(line),
            lit(PREFIX_LENGTH),
        )
        multiline = bind(
            lengths_map[prefix],
            lambda lengths: _multiline_candidates(
                slice_lines(start, array_max(lengths)), start, lengths
            ),
        )
        single_line = array(_unit(line, start, lit(1)))
        return when(
            prefix.isin(*lengths_by_prefix), array_union(single_line, multiline)
        ).otherwise(single_line)

    full_text = _unit(concat_ws("", lines), lit(-1), size(lines) + 1)
    return concat(array(full_text), flatten(transform(lines, get_candidates_at)))


def scan_licences(
    docs: DataFrame, signatures_df: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return ``key``, canonical ``digest``, sorted detected ``licences`` and ``is_licence_text`` for each input row.

    ``is_licence_text`` is true if the full text matches an entry in ``signatures_df``, as built by
    :func:`to_licence_signatures`. Matches nested in another match, such as the sample header in a licence's appendix,
    are not reported. Digests are shuffled instead of texts.

    Null texts, empty texts and texts without words never match. Long texts are not truncated. A text shared by
    several licences matches all of them. Null and duplicate keys are preserved, other columns are not read, and
    empty input produces an empty result.
    """
    signatures_df = materialize(signatures_df)
    lengths_by_prefix = dict(
        signatures_df.groupBy("opening").agg(collect_set("length")).collect()
    )
    candidates_df = docs.select(
        col(key).alias("key"),
        xxhash64(text).alias("content"),
        bind(
            _canonical_lines(text),
            lambda lines: _match_candidates(lines, lengths_by_prefix),
        ).alias("units"),
    ).select("key", "content", inline_outer("units"))
    lookup_df = signatures_df.groupBy("digest").agg(
        collect_set("licence").alias("granted")
    )
    is_full_text = col("first") < 0
    is_match = col("granted").isNotNull()
    grouped = (
        lookup_join(candidates_df, lookup_df, ["digest"])
        .filter(is_full_text | is_match)
        .groupBy("key", "content")
    )
    matches_df = grouped.agg(
        F.max(when(is_full_text, col("digest"))).alias("digest"),
        collect_set(
            when(is_match, struct("first", (-col("end")).alias("back"), "granted"))
        ).alias("matches"),
        bool_or(is_full_text & is_match).alias("is_licence_text"),
        count_if(is_full_text).alias("repeats"),
    )
    # With matches sorted by start line, longest first, a match is nested unless it ends after all earlier ones.
    outermost_licences_sql = """aggregate(sort_array(matches), struct(1 AS back, cast(array() AS array<string>) AS granted),
        (so_far, one) -> if(one.back < so_far.back,
            struct(one.back AS back, array_union(so_far.granted, one.granted) AS granted), so_far)).granted"""
    exploded_df = matches_df.withColumn("repeat", explode(sequence(lit(1), "repeats")))
    licences = array_sort(expr(outermost_licences_sql)).alias("licences")
    return exploded_df.select(
        col("key").alias(key), "digest", licences, "is_licence_text"
    )
