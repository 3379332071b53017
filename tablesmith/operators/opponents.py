"""Operators on the opponent graph, which connects teams that have played in the same game.

A lineup is the set of teams in one game. Both operators take the membership table built by :func:`seats`,
with one row per distinct lineup and team, so the cost of a large game scales with its teams, not its pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_sort,
    bit_count,
    bit_or,
    bit_xor,
    broadcast,
    col,
    count,
    explode,
    lit,
    sha2,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from tablesmith.execution import materialize
from tablesmith.operators.joins import lookup_join, salted_join
from tablesmith.operators.ranking import with_row_number
from tablesmith.operators.tables import union_all

# Lineups up to this size are stored inline on each membership row, which avoids a join at every step.
SMALL_LINEUP = 8

# Maximum number of 64-bit ids to broadcast.
BROADCAST_IDS = 1_000_000

# After this many BFS iterations, visited teams are merged into one checkpoint to keep query plans short,
# and their membership rows are dropped so that later iterations scan only the remaining teams.
STEPS_PER_FOLD = 8


def seats(games: DataFrame, teams: str) -> DataFrame:
    """Explode each distinct lineup of team ids into one membership row per ``team_id``.

    Small lineups are stored inline in ``mates``; large ones are identified by a hash in ``crowd``.
    """
    lineups = games.select(
        array_sort(array_distinct(array_compact(teams))).alias("teams")
    ).distinct()
    is_small = size("teams") <= SMALL_LINEUP
    encoded_lineups = lineups.select(
        "teams",
        when(is_small, col("teams")).alias("mates"),
        when(~is_small, sha2(to_json("teams"), 256)).alias("crowd"),
    )
    return materialize(
        encoded_lineups.select(explode("teams").alias("team_id"), "mates", "crowd")
    )


def _large_lineup_members(memberships: DataFrame) -> DataFrame:
    return memberships.filter("crowd IS NOT NULL").select("team_id", "crowd")


def _assign_bitmap_positions(large_memberships: DataFrame) -> DataFrame:
    """Assign each team an equivalence class (``circle``) and a ``bit`` in a 64-bit bitmap ``word``.

    Teams are ordered so that members of the same lineup tend to share words.
    """
    # A 128-bit digest of the team's lineups. XOR is order-independent and avoids holding the set in memory.
    digest = struct(
        *(bit_xor(xxhash64(lit(half), "crowd")).alias(half) for half in ("high", "low"))
    )
    teams = large_memberships.groupBy("team_id").agg(
        digest.alias("circle"), F.min("crowd").alias("first_crowd")
    )
    numbered = with_row_number(teams, ["first_crowd", "circle", "team_id"])
    return numbered.selectExpr(
        "team_id",
        "circle",
        "place div 64 AS word",
        "shiftleft(1L, int(place % 64)) AS bit",
    )


def count_opponents(memberships: DataFrame) -> DataFrame:
    """Count each team's distinct opponents.

    Teams in the same set of large lineups form an equivalence class (``circle``) and share the opponents from
    those lineups. These are computed once per class as the union of the lineup bitmaps, without enumerating
    team pairs. Each team then adds its opponents from small lineups that are not already in that union.
    """
    edges = memberships.select("team_id", explode("mates").alias("mate")).distinct()
    large_memberships = _large_lineup_members(memberships)
    if large_memberships.isEmpty():
        return edges.groupBy("team_id").agg((count("*") - 1).alias("n_opponents"))

    positions = materialize(_assign_bitmap_positions(large_memberships))
    merged_bits = bit_or("bit").alias("bit")
    lineup_bitmaps = (
        lookup_join(large_memberships, positions, ["team_id"], "inner")
        .groupBy("crowd", "word")
        .agg(merged_bits)
    )
    representatives = positions.groupBy("circle").agg(F.min("team_id").alias("team_id"))
    class_lineups = lookup_join(
        large_memberships, representatives, ["team_id"], "inner"
    ).select("circle", "crowd")
    class_bitmaps = (
        lookup_join(lineup_bitmaps, class_lineups, ["crowd"], "inner")
        .groupBy("circle", "word")
        .agg(merged_bits)
    )
    class_bitmaps = materialize(class_bitmaps.withColumnRenamed("bit", "known"))

    cardinalities = class_bitmaps.groupBy("circle").agg(
        F.sum(bit_count("known")).alias("count")
    )
    large_lineup_counts = lookup_join(positions, cardinalities, ["circle"]).select(
        "team_id", "count"
    )
    edges = lookup_join(edges, positions.select("team_id", "circle"), ["team_id"])
    edges = lookup_join(
        edges, positions.selectExpr("team_id AS mate", "word", "bit"), ["mate"]
    )
    uncounted_edges = lookup_join(edges, class_bitmaps, ["circle", "word"]).filter(
        "coalesce(known & bit, 0) = 0"
    )
    counts = large_lineup_counts.unionByName(uncounted_edges.groupBy("team_id").count())
    return counts.groupBy("team_id").agg((F.sum("count") - 1).alias("n_opponents"))


def hops_from(memberships: DataFrame, start: DataFrame) -> DataFrame:
    """Compute the shortest path length from the ``team_id`` rows in ``start`` to each reachable team.

    Runs a breadth-first search (BFS) until the frontier is empty, checkpointing every iteration.
    """
    large_memberships = _large_lineup_members(memberships)
    has_large_lineups = not large_memberships.isEmpty()
    levels = [materialize(start.select("team_id", lit(0).alias("hops")))]
    compacted = []
    hops = 0
    while frontier_size := levels[-1].count():
        frontier = levels[-1].select("team_id")
        if frontier_size <= BROADCAST_IDS:
            frontier_memberships = memberships.join(
                broadcast(frontier), "team_id", "left_semi"
            )
        else:
            frontier_memberships = salted_join(
                memberships, frontier, ["team_id"], "left_semi"
            )
        neighbours = frontier_memberships.select(explode("mates").alias("team_id"))
        if has_large_lineups:
            lineup_ids = frontier_memberships.select("crowd").dropna().distinct()
            neighbours = neighbours.unionByName(
                lookup_join(
                    large_memberships, lineup_ids, ["crowd"], "left_semi"
                ).select("team_id")
            )

        # The graph is undirected, so any previously visited neighbour is in one of the last two levels.
        hops += 1
        candidates = union_all([neighbours.withColumn("hops", lit(hops)), *levels[-2:]])
        levels.append(
            materialize(
                candidates.groupBy("team_id")
                .agg(F.min("hops").alias("hops"))
                .filter(f"hops = {hops}")
            )
        )
        if len(levels) > STEPS_PER_FOLD + 2:
            compacted = [
                materialize(union_all([*compacted, *levels[:-2]]).hint("rebalance"))
            ]
            levels = levels[-2:]
            memberships = materialize(
                lookup_join(
                    memberships,
                    compacted[0].select("team_id"),
                    ["team_id"],
                    "left_anti",
                )
            )
            large_memberships = _large_lineup_members(memberships)
    return union_all([*compacted, *levels])
