"""Predefined queries that apply each corpus operator to a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    nullif,
    sha2,
    size,
)

from tablesmith.execution import new_scratch_dir, spread
from tablesmith.llm.bpe import BpeTokenizer, get_tokenizer_path
from tablesmith.llm.conversations import PrefixTrie, number_turns
from tablesmith.llm.embedding_dedup import SortedProjections
from tablesmith.llm.html_text import extract_main_text
from tablesmith.llm.language import LanguageModel
from tablesmith.llm.lexical_search import LexicalIndex
from tablesmith.llm.licences import builtin_licences, scan_licences
from tablesmith.llm.mixing import Mixture
from tablesmith.llm.nearest import HnswIndex
from tablesmith.llm.simhash import near_duplicate_groups
from tablesmith.llm.toxicity import THRESHOLD, ToxicityModel, ToxicityTrainer
from tablesmith.llm.warc import WarcWriter, read_warc
from tablesmith.llm.winnowing import Winnowing, format_fingerprint
from tablesmith.queries.data_folder import table

TRAINING_MIX = Mixture(weights=(3, 1, 2), budget=1.5, max_epochs=2)
TOKENIZER = "word_bpe_49k.json"

# Hold-out sets excluded from training, as (fold, number of folds).
TOXICITY_HOLD_OUT = (0, 5)
LANGUAGE_HOLD_OUT = (2, 4)

QUERY_SAMPLE_INTERVAL = 20
NUM_NEIGHBOURS = 20
NUM_MATCHES = 20


def _is_held_out(fold: int, n_folds: int) -> Column:
    """Check fold membership using the CRC-32 of the id as a string. A null id is in no fold and returns null."""
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def _held_out_flag(hold_out: tuple[int, int]) -> Column:
    return coalesce(_is_held_out(*hold_out), lit(False)).alias("held_out")


def get_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labels in ``data_dir``, excluding the hold-out set."""
    labels = table(spark, data_dir, "labels").filter(~_is_held_out(*TOXICITY_HOLD_OUT))
    return ToxicityTrainer().train(table(spark, data_dir, "documents"), labels)


def get_language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Train the language identification model on the documents in ``data_dir``, excluding the hold-out set."""
    return LanguageModel.train(
        table(spark, data_dir, "documents").filter(~_is_held_out(*LANGUAGE_HOLD_OUT))
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its connected component of near duplicates."""
    groups = near_duplicate_groups(table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's winnowing fingerprint, used to locate passages shared with other documents."""
    docs = spread(table(spark, data_dir, "documents").select("doc_id", "text"))
    return docs.select(
        "doc_id",
        format_fingerprint(Winnowing().fingerprint("text")).alias("fingerprint"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    tokenized = BpeTokenizer(get_tokenizer_path(TOKENIZER)).encode_and_decode(
        table(spark, data_dir, "documents")
    )
    return tokenized.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the training mix takes from each document, with its source's size and target."""
    plan = TRAINING_MIX.plan(
        table(spark, data_dir, "documents").select("doc_id", "text", "source")
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC to a shared scratch directory, then read back each record's metadata."""
    warc_dir = new_scratch_dir(spark, "warc")
    WarcWriter().write(table(spark, data_dir, "pages"), warc_dir)
    records = read_warc(spark, warc_dir, payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and hold-out flag."""
    docs = spread(table(spark, data_dir, "documents").select("doc_id", "text"))
    score = get_toxicity_model(spark, data_dir).score("text").alias("score")
    scored = docs.select("doc_id", _held_out_flag(TOXICITY_HOLD_OUT), score)
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, with its length in code points."""
    pages = spread(table(spark, data_dir, "pages").select("page_id", "url", "html"))
    articles = pages.select("page_id", "url", extract_main_text("html").alias("text"))
    return articles.withColumn("n_chars", length("text").cast("long"))


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical digest and its detected licences as an SPDX expression (null if none)."""
    scans = scan_licences(table(spark, data_dir, "documents"), builtin_licences(spark))
    return scans.withColumn(
        "licences", nullif(array_join("licences", " AND "), lit(""))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary language and score, all detected languages, and hold-out flag."""
    docs = spread(table(spark, data_dir, "documents").select("doc_id", "text"))
    return docs.withColumn(
        "verdict", get_language_model(spark, data_dir).identify("text")
    ).select(
        "doc_id",
        _held_out_flag(LANGUAGE_HOLD_OUT),
        col("verdict.language").alias("lang_pred"),
        "verdict.score",
        array_join("verdict.mixture.language", " ").alias("languages"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding whose id is a multiple of 20, find the top 20 other embeddings by inner product."""
    embeddings = table(spark, data_dir, "embeddings")
    return HnswIndex.build(embeddings).search(
        embeddings.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), NUM_NEIGHBOURS
    )


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each distinct conversation prefix: the conversations sharing it and the words saved by sharing."""
    return PrefixTrie.build(
        number_turns(table(spark, data_dir, "conversations"))
    ).with_end_digests()


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count within its label and the smallest id in its connected component."""
    return SortedProjections().groups(table(spark, data_dir, "embeddings"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item."""
    return LexicalIndex.build(table(spark, data_dir, "documents")).search(
        table(spark, data_dir, "benchmark"), NUM_MATCHES
    )
