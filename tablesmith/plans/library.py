"""Jobs that build the replay library: decoded replays and their episodes' listing entries."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    expr,
    inline,
    isnotnull,
    make_valid_utf8,
    struct,
)

from tablesmith.execution import limit_arrow_batch_bytes, materialize, run_concurrently
from tablesmith.functions import json_text
from tablesmith.operators.joins import lookup_join
from tablesmith.sources.crawl_files import with_file_name_fields
from tablesmith.sources.json_lines import read_json_lines, write_json_lines
from tablesmith.sources.landed import read_landed
from tablesmith.sources.listings import (
    explode_episodes,
    get_latest_episodes,
    parse_listings,
    read_listings,
)
from tablesmith.sources.outputs import OutputFolder, version_number
from tablesmith.sources.replays import (
    parse_replays,
    replay_text,
    explode_rewards,
    explode_turns,
    get_rejected_replays,
)

DOCUMENT_KEYS = ("episode_id", "file_id")
MANIFEST_SCHEMA = "episode_id long, file_id long"

# Keep Arrow batches small: extracting documents makes several copies of the bodies held in Python memory.
BODY_BATCH_BYTES = 2 << 20


def decode_rewards(spark: SparkSession, replays: str, output: str) -> DataFrame:
    """Extract every agent's final reward. Writes ``rewards``, and ``quarantine`` with the undecodable files."""
    folder = OutputFolder(spark, output)
    parsed_df = materialize(
        parse_replays(read_landed(spark, replays)).drop("replay", "source")
    )
    return folder.write_tables(
        rewards=explode_rewards(parsed_df), quarantine=get_rejected_replays(parsed_df)
    )["rewards"]


def build_gameplay(
    spark: SparkSession, listings: str, replays: str, output: str
) -> DataFrame:
    """Explode each episode's latest valid replay into one row per turn and seat, with that seat's team and rating.

    Writes ``turns``, and ``unusable`` with the replay files that cannot be decoded.
    """
    files_df = read_landed(spark, replays)
    parsed_df = materialize(parse_replays(files_df).drop("replay", "source", "rewards"))
    latest_file_id = expr("max_by(file_id, struct(saved_at, file_id))").alias("file_id")
    latest_df = (
        parsed_df.filter("problem IS NULL").groupBy("episode_id").agg(latest_file_id)
    )
    enriched_df = latest_df.join(
        get_latest_episodes(read_listings(spark, listings)), "episode_id", "left"
    )
    replays_df = parse_replays(
        lookup_join(
            files_df, enriched_df.select("file_id", "agents"), ["file_id"], "inner"
        ),
        keep=["agents"],
    )
    return OutputFolder(spark, output).write_tables(
        turns=explode_turns(replays_df), unusable=get_rejected_replays(parsed_df)
    )["turns"]


def read_documents(folder: OutputFolder, kind: str) -> DataFrame:
    """Read all stored 'replay' or 'info' documents as text. The ``index`` identifies each episode's current file."""
    return read_json_lines(folder.spark, folder.versions(kind), DOCUMENT_KEYS)


def _build_index(replays: DataFrame, listings: DataFrame) -> DataFrame:
    """Return each episode's latest valid replay file and its first entry in the latest listing that contains it."""
    latest_replay = expr("max(struct(saved_at, file_id, n_steps))")
    latest_entry = expr(
        "max(struct(saved_at, file_id, -position, position, size(agents) AS n_agents))"
    )
    latest_replays_df = (
        replays.filter("problem IS NULL")
        .groupBy("episode_id")
        .agg(latest_replay.alias("replay"))
    )
    latest_entries_df = (
        explode_episodes(listings).groupBy("episode_id").agg(latest_entry.alias("info"))
    )
    return latest_replays_df.join(latest_entries_df, "episode_id", "left")


def _manifest_path(folder: OutputFolder, kind: str, version: str) -> str:
    return folder.version(f"{kind}_manifest", version_number(version))


def _find_missing_documents(
    folder: OutputFolder, index: DataFrame, kind: str
) -> DataFrame:
    """Return the source locations of the current ``kind`` documents that are not yet in the library.

    Stored keys come from the manifests. Documents are read only if a run stopped before writing their manifest.
    """
    reader = folder.spark.read.schema(MANIFEST_SCHEMA)
    manifest_paths = folder.versions(f"{kind}_manifest")
    manifest_versions = set(map(version_number, manifest_paths))
    untracked_paths = [
        version
        for version in folder.versions(kind)
        if version_number(version) not in manifest_versions
    ]
    untracked_df = read_json_lines(folder.spark, untracked_paths, DOCUMENT_KEYS)
    stored_keys_df = reader.parquet(*manifest_paths).unionByName(
        untracked_df.drop("document")
    )
    current_df = index.filter(col(kind).isNotNull()).select("episode_id", f"{kind}.*")
    return materialize(
        current_df.join(stored_keys_df, ["episode_id", "file_id"], "left_anti")
    )


def _file(
    folder: OutputFolder, kind: str, documents: DataFrame, manifest_df: DataFrame
) -> None:
    write_json_lines(documents, DOCUMENT_KEYS, folder.next_version(kind))
    manifest_df.select(*DOCUMENT_KEYS).write.parquet(
        _manifest_path(folder, kind, folder.latest(kind))
    )


def _cut_replays(bodies: pa.Array, is_answer: pa.Array) -> pa.Array:
    texts = map(replay_text, bodies.to_pylist(), is_answer.to_pylist())
    return pa.array(list(map(json_text.on_one_line, texts)), pa.string())


def _extract_entries(bodies: pa.Array, positions: pa.Array) -> pa.Array:
    def extract_episodes(body: str, episode_positions: list[int]) -> list[bytes]:
        episodes = json_text.items(
            json_text.members(json_text.members(body)["result"])["episodes"]
        )
        return [
            json_text.on_one_line(episodes[position]) for position in episode_positions
        ]

    return pa.array(
        list(map(extract_episodes, bodies.to_pylist(), positions.to_pylist())),
        pa.list_(pa.string()),
    )


def _store_replays(folder: OutputFolder, index: DataFrame, files_df: DataFrame) -> None:
    missing_df = _find_missing_documents(folder, index, "replay")
    if not missing_df.isEmpty():
        matched_df = lookup_join(
            with_file_name_fields(files_df),
            missing_df.select(*DOCUMENT_KEYS),
            ["file_id"],
            "inner",
        )
        document = arrow_udf(_cut_replays, "string")(
            make_valid_utf8("body"), isnotnull("asked_at")
        )
        _file(folder, "replay", matched_df.withColumn("document", document), missing_df)


def _store_entries(folder: OutputFolder, index: DataFrame, files_df: DataFrame) -> None:
    missing_df = _find_missing_documents(folder, index, "info")
    if not missing_df.isEmpty():
        by_file_df = missing_df.groupBy("file_id").agg(
            collect_list(struct("episode_id", "position")).alias("entry")
        )
        matched_df = lookup_join(files_df, by_file_df, ["file_id"], "inner")
        documents = arrow_udf(_extract_entries, "array<string>")(
            make_valid_utf8("body"), "entry.position"
        )
        extracted_df = matched_df.withColumn("document", documents)
        entries_df = extracted_df.select(
            "file_id", inline(arrays_zip("entry", "document"))
        )
        _file(folder, "info", entries_df.select("*", "entry.episode_id"), missing_df)


def export_library(
    spark: SparkSession, listings: str, replays: str, output: str
) -> DataFrame:
    """Export each downloaded replay and its episode's listing entry as complete JSON documents.

    Documents are extracted verbatim from the source text, except for line breaks between tokens.
    ``replay`` and ``info`` are append-only: a run adds a version containing only the new documents, if there
    are any. Also writes the ``index`` of episodes, which it returns, and the ``unusable`` replay files.
    """
    folder = OutputFolder(spark, output)
    listing_files_df = read_landed(spark, listings)
    replay_files_df = read_landed(spark, replays)
    with limit_arrow_batch_bytes(spark, BODY_BATCH_BYTES):
        parsed_df = materialize(
            parse_replays(replay_files_df).drop("replay", "source", "rewards")
        )
        index_df = materialize(
            _build_index(parsed_df, parse_listings(listing_files_df))
        )
        run_concurrently(
            spark,
            [
                lambda: _store_replays(folder, index_df, replay_files_df),
                lambda: _store_entries(folder, index_df, listing_files_df),
                lambda: folder.write_table("unusable", get_rejected_replays(parsed_df)),
            ],
        )
    index_exprs = [
        "replay.file_id AS replay_file_id",
        "replay.n_steps",
        "info.file_id AS listing_file_id",
        "info.n_agents",
    ]
    return folder.write_table("index", index_df.selectExpr("episode_id", *index_exprs))
