"""Build a tokenized training mix from raw documents.

Each stage takes the session, the previous stage's output, and the data directory used to train the models. Every
stage except the last preserves its input columns, including extra ones, even if it uses the same column name
internally. Texts are never truncated, and an empty input produces an empty output.

Run it with ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from tablesmith.execution import new_scratch_dir
from tablesmith.llm.bpe import BpeTokenizer, get_tokenizer_path
from tablesmith.llm.queries import (
    TOKENIZER,
    TRAINING_MIX,
    get_language_model,
    get_toxicity_model,
)
from tablesmith.llm.simhash import drop_near_duplicates
from tablesmith.queries.data_folder import table
from tablesmith.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic, including those that score exactly 0.5.

    Scores depend only on the text, so duplicate rows get the same result. Null or empty text gets the base score.
    """
    return get_toxicity_model(spark, sf_dir).drop_toxic(docs)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents written mainly in one of the languages the model was trained on.

    Null texts, empty texts and texts with no letters are dropped. Detection depends only on the text, so duplicate
    rows get the same result.
    """
    return get_language_model(spark, sf_dir).keep_identified(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of near duplicates.

    Null and empty texts form one group, and duplicate rows are kept once. Null ids sort last, and ties are broken
    by row hash.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the training mix, emitting each zero, one or two times.

    Long texts are never truncated, and null or empty texts count as zero words. Null is treated as a separate source,
    duplicate rows are counted individually, and ties are broken by id.
    """
    return TRAINING_MIX.apply(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, the token ``ids``, the ``decoded`` text and ``n_tokens``.

    Null or empty text produces no tokens, and duplicate rows are preserved. Only ``doc_id`` and ``text`` are read.
    """
    tokenized_df = BpeTokenizer(get_tokenizer_path(TOKENIZER)).encode_and_decode(docs)
    return tokenized_df.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_per_group),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, staging each result as Parquet in the shared directory."""
    docs = table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the tokenized mix")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data_dir).write.parquet(
        arguments.output
    )
