"""Queries over crawled JSON documents: file metadata, validation, schema profiling and diffs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablesmith.execution import new_scratch_dir
from tablesmith.operators import json_documents
from tablesmith.operators.joins import lookup_join
from tablesmith.plans import crawl, library
from tablesmith.queries.data_folder import crawl_paths, path
from tablesmith.sources.crawl_files import with_file_name_fields
from tablesmith.sources.landed import read_landed
from tablesmith.sources.listings import select_valid_listings


def _valid_responses(listing_files: DataFrame) -> DataFrame:
    """Return valid listings whose file name identifies the request, without their response bodies."""
    listings = with_file_name_fields(listing_files).filter("file_kind = 'listing'")
    return select_valid_listings(
        listings, ["file_id", "saved_at", "key_name", "key_id"]
    )


def file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each landed file with its type, request key and request timestamp."""
    files = crawl.catalog_files(
        spark, *crawl_paths(data_dir), new_scratch_dir(spark, "catalog")
    )
    return files.select(
        "source",
        "file_id",
        "file_kind",
        "key_name",
        "key_id",
        "asked_at",
        "n_bytes",
        "held",
    )


def response_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each listing response as valid, failed or malformed."""
    responses = crawl.triage_responses(
        spark, path(data_dir, "listing_files"), new_scratch_dir(spark, "triage")
    )
    return responses.select("file_id", "status", "error_text", "n_teams", "n_episodes")


def listing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the valid listings and return every agent of every episode."""
    return crawl.ingest_listings(
        spark, path(data_dir, "listing_files"), new_scratch_dir(spark, "listings")
    )


def decode_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each agent's final reward from the replays."""
    return library.decode_rewards(
        spark, path(data_dir, "replay_files"), new_scratch_dir(spark, "rewards")
    )


def episode_library_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the episode library and return each episode with its source replay and listing."""
    return library.export_library(
        spark, *crawl_paths(data_dir), new_scratch_dir(spark, "library")
    )


def gameplay_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-turn replay data with each player's team and rating, omitting the raw action and observation."""
    turns = library.build_gameplay(
        spark, *crawl_paths(data_dir), new_scratch_dir(spark, "gameplay")
    )
    return turns.drop("action", "observation")


def json_shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each endpoint's schema by counting documents per JSON path and type."""
    listings, replays = (
        read_landed(spark, landing) for landing in crawl_paths(data_dir)
    )
    documents = (
        with_file_name_fields(listings)
        .selectExpr("if(file_kind = 'listing', key_name, 'other') AS endpoint", "body")
        .unionByName(replays.selectExpr("'replay' AS endpoint", "body"))
    )
    return json_documents.shape_profile(documents, "endpoint").drop("parent_path")


def endpoint_shape_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the response schema of the submission endpoint with those of the team and episode endpoints."""
    files = read_landed(spark, path(data_dir, "listing_files"))
    responses = lookup_join(
        files,
        _valid_responses(files).select("file_id", "key_name"),
        ["file_id"],
        "inner",
    )
    profile = json_documents.shape_profile(responses, "key_name")
    return json_documents.compare_shapes(
        profile, "key_name", "SUBMISSIONID", ["TEAMID", "EPISODEID"]
    ).selectExpr(
        "other AS other_key",
        "json_path",
        "CASE WHEN NOT in_other THEN 'submission_only' WHEN NOT in_base THEN 'other_only' ELSE 'both' END AS found_in",
    )


def json_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each listing by JSON path against the previous response to the same request.

    Files are ordered using only their names and timestamps; the bodies are joined afterwards.
    """
    files = read_landed(spark, path(data_dir, "listing_files"))
    request_keys = ["key_name", "key_id"]
    order_by = ["saved_at", "file_id"]
    diffs = json_documents.diff_with_previous(
        _valid_responses(files), files, "file_id", request_keys, order_by
    )
    return diffs.select(
        "file_id", "json_path", "old_file_id", "finding", "old_length", "new_length"
    )
