"""Incremental updates to the crawl queues as listings and replays land."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablesmith.execution import materialize, run_concurrently, create_local_df, spread
from tablesmith.operators import frontier
from tablesmith.sources.listings import (
    parse_listings,
    checkpoint_listings,
    get_rejected_listings,
)
from tablesmith.sources.outputs import OutputFolder, version_number
from tablesmith.sources.tables import read_table
from tablesmith.streaming.arrivals import process_new_files
from tablesmith.streaming.tables import UpsertTable, append_batch_to_log

_ENTRY_KEY_COLUMNS = ["entry_kind", "entry_id"]


def _get_ledger_table(folder: OutputFolder) -> UpsertTable:
    return UpsertTable(
        folder.subfolder("ledger"), _ENTRY_KEY_COLUMNS, frontier.merge_ledger
    )


def _get_frontier_state(ledger: DataFrame) -> DataFrame:
    """Return the crawl state, keeping visited teams queued because a running crawl revisits top teams."""
    return frontier.crawl_state(ledger, keep_visited_teams=True)


def _update_qualified_entries(
    folder: OutputFolder, rules: frontier.QueueRules, ledger_version: int
) -> DataFrame:
    """Update the entries that satisfy ``rules`` to ``ledger_version``, using the keys changed since the last update.

    The full ledger is merged only the first time these thresholds are used.
    """
    table_name = (
        f"qualified/score-{float(rules.min_score)}-rank-{float(rules.max_rank)}"
    )
    if previous_versions := folder.versions(table_name):
        changed = materialize(
            _get_ledger_table(folder).changed_after(
                version_number(previous_versions[-1])
            )
        )
        state = (
            folder.read_table(table_name)
            .join(changed, _ENTRY_KEY_COLUMNS, "left_anti")
            .unionByName(_get_frontier_state(changed))
        )
    else:
        state = _get_frontier_state(_get_ledger_table(folder).read())
    is_episode, is_team = rules.qualifying()
    state.filter(is_episode | is_team).hint("rebalance").write.parquet(
        folder.version(table_name, ledger_version)
    )
    return folder.read_table(table_name)


def advance_frontier(
    files: DataFrame, batch_id: int, rules: frontier.QueueRules, folder: OutputFolder
) -> None:
    """Merge one batch of files, tagged by ``source``, into the ledger and publish the queues. Idempotent."""
    listings = checkpoint_listings(
        parse_listings(spread(files.filter("source = 'listings'"))), "teams", "episodes"
    )
    replay_files = files.filter("source = 'replays'")
    updates = frontier.ledger_from_listings(listings).unionByName(
        frontier.ledger_from_replays(replay_files)
    )
    ledger_version, _ = run_concurrently(
        folder.spark,
        [
            lambda: _get_ledger_table(folder).upsert(updates),
            lambda: append_batch_to_log(
                folder, "rejects", batch_id, get_rejected_listings(listings)
            ),
        ],
    )
    folder.write_table(
        "queues",
        frontier.work_queues(
            _update_qualified_entries(folder, rules, ledger_version), rules
        ),
    )


def follow_crawl(
    spark: SparkSession,
    listings: str,
    replays: str,
    output: str,
    *,
    initial_state: str | None = None,
    rules: frontier.QueueRules = frontier.QueueRules(),
    files_per_batch: int = 1000,
) -> DataFrame:
    """Process newly landed listings and replays, and return the current queues.

    Maintains the ``ledger``, publishes ``queues`` after every batch and logs ``rejects``. There is no watermark: a
    replay permanently dequeues its episode, and a late-arriving listing may still be an entry's earliest version.
    """
    folder = OutputFolder(spark, output)
    if not _get_ledger_table(folder).exists():
        state = (
            read_table(spark, initial_state)
            if initial_state
            else create_local_df(spark, [], frontier.STATE_SCHEMA)
        )
        _get_ledger_table(folder).upsert(frontier.ledger_from_state(state))
    landings = {"listings": listings, "replays": replays}
    process_batch = partial(advance_frontier, rules=rules, folder=folder)
    process_new_files(
        folder, landings, process_batch, files_per_batch, unopened=["replays"]
    )
    if not folder.versions("queues"):
        folder.write_table(
            "queues",
            frontier.work_queues(
                _get_frontier_state(_get_ledger_table(folder).read()), rules
            ),
        )
    return folder.read_table("queues")
