"""Check that the scoring, feature and crawl jobs write output consistent with their results."""

import numpy as np
import pytest
from tablesmith.models.boosting import Boosting
from tablesmith.operators.vocabulary import Vocabularies, number_token
from tablesmith.plans import crawl, features, score
from tablesmith.queries.data_folder import stay_paths
from tablesmith.stays import KEY, TARGET
from tests.data import assert_rows, collect_tuples
from tests.jobs.files import read_csv_rows
from tests.plain.crawl import ReferenceCrawl

FAST_SETTINGS = Boosting(rounds=2, row_share=0.7)


def read_keyed_values(output, name: str, column: str = TARGET) -> list[tuple]:
    return [(int(row[KEY]), float(row[column])) for row in read_csv_rows(output, name)]


def test_predictions_and_pseudo_labels_are_written_as_csv(spark, small_data, output):
    args = spark, small_data.path("unlabeled_encounters"), small_data.dir, output.root
    assert_rows(
        score.predict_stays(*args),
        read_keyed_values(output, "predictions"),
        tolerance=1e-7,
    )
    pseudo_labels_df = score.select_pseudo_labels(*args, min_probability=0.2)
    assert not pseudo_labels_df.isEmpty()
    assert_rows(pseudo_labels_df, read_keyed_values(output, "pseudo_labels"))


def test_reloaded_vocabularies_produce_same_codes(spark, small_data, output):
    labeled_path, unlabeled_path = stay_paths(small_data.dir)
    encoded_df = features.code_numbers(
        spark, labeled_path, unlabeled_path, output.root, columns=["bmi"]
    )
    reloaded = Vocabularies.from_table(output.read_table("vocabularies"))
    reencoded_df = reloaded.encode(
        spark.read.parquet(unlabeled_path), {"bmi_code": number_token("bmi")}
    )
    assert_rows(
        reencoded_df.select(KEY, "bmi_code"),
        collect_tuples(encoded_df.filter("source != 'encounters'").drop("source")),
    )


def test_ingest_listings_writes_episode_team_and_reject_tables(spark, data, output):
    valid_listings = ReferenceCrawl(data).listings
    crawl.ingest_listings(spark, data.path("listing_files"), output.root)
    teams = [
        (team.id, team.name, team.rank)
        for listing in valid_listings
        for team in listing.teams
    ]
    episodes = [
        (episode.id, len(episode.seats), episode.mean)
        for listing in valid_listings
        for episode in listing.episodes
    ]
    assert_rows(
        output.read_table("teams").select("team_id", "team_name", "team_rank"), teams
    )
    assert_rows(
        output.read_table("episodes").select("episode_id", "n_agents", "mean_score"),
        episodes,
    )
    assert output.read_table("rejects").count() == len(
        data.rows("listing_files")
    ) - len(valid_listings)
