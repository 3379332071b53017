"""Build a prefix trie of conversations to find shared leading turns and measure potential prefix cache savings.

Turns are hashed to avoid shuffling their text. Conversations are split into *segments* of bounded length, which are
deduplicated and range-partitioned lexicographically into evenly sized shards, regardless of shared prefixes. Each
shard builds a z-fast trie. Only boundary nodes (``seam``), which lie on the path of a shard's first segment, appear in
multiple shards; Spark merges their partial aggregates.

A segment's first symbol, its *anchor*, identifies the node reached by all preceding turns, which is the root for most
conversations. Subtrees under deeper anchors are aggregated first, and their totals propagate to the earlier segments.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    desc,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    row_number,
    sha2,
    size,
    spark_partition_id,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from tablesmith.execution import (
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
)
from tablesmith.llm.rows import text_or_empty
from tablesmith.llm.zfast import SYMBOL_BYTES, Paths, ZFastTrie
from tablesmith.operators.batches import as_lists
from tablesmith.operators.joins import lookup_join
from tablesmith.operators.ranking import with_row_number

WORD = r"[^\x20\x09-\x0D]+"
SEGMENT_TURNS = 1024
TURNS_PER_SHARD = 500_000
DIGESTS_PER_BATCH = 10_000

_SEGMENT_KEYS = ["conv_id", "tier"]
_SUBTREE_COLUMNS = ("leaves_below", "saved_below")
_SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_PARTIAL_NODE_SCHEMA = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long,"
    " ending binary, seam binary, parent_seam binary"
)


def _digest(value: Column | str) -> Column:
    return substring(unhex(sha2(value, 256)), 1, SYMBOL_BYTES)


def number_turns(
    turns: DataFrame,
    key: str = "conv_id",
    order: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Return each turn's ``conv_id``, 1-based ``place``, ``digest`` of its role and full text, and count of ``words``.

    Turns are sorted by ``order``, nulls first, with ties broken by role and then text. A null role or text is treated
    as empty, duplicate rows count as separate turns, and rows with a null key are dropped. Other columns are ignored,
    so their names cannot collide. Conversations longer than one segment are numbered across multiple tasks.
    """
    df = turns.select(
        col(key).cast("long"),
        struct(col(order).alias("at")),
        text_or_empty(role),
        text_or_empty(text),
    )
    df = df.toDF("conv_id", "turn", "role", "text").dropna(subset=["conv_id"])
    turn_counts = df.groupBy("conv_id").agg(
        count("*").alias("n"), count_distinct("turn").alias("n_distinct")
    )
    conv_flags = turn_counts.selectExpr(
        "conv_id", f"n > {SEGMENT_TURNS} AS is_long", "n > n_distinct AS has_ties"
    )
    hashed, n_long = materialize_with_metrics(
        lookup_join(df, conv_flags.filter("is_long OR has_ties"), ["conv_id"]).select(
            "conv_id",
            _digest(concat_ws(":", octet_length("role"), "role", "text")).alias(
                "digest"
            ),
            regexp_count("text", lit(WORD)).alias("words"),
            "is_long",
            "turn",
            when(col("has_ties"), struct("role", "text")).alias("content"),
            monotonically_increasing_id().alias("row"),
        ),
        "count_if(is_long)",
    )
    sort_keys = ["turn", "content", "row"]
    position = (
        row_number().over(Window.partitionBy("conv_id").orderBy(sort_keys)).cast("long")
    )
    numbered = hashed.filter("is_long IS NOT TRUE").withColumn("place", position)
    if n_long:
        numbered = numbered.union(
            with_row_number(hashed.filter("is_long"), sort_keys, ["conv_id"])
        )
    return numbered.select("conv_id", "place", "digest", "words")


def _build_segments(numbered_turns: DataFrame) -> DataFrame:
    """Return one row per conversation and ``tier``, with concatenated turn digests (``body``) and word counts.

    The last turn of a full segment is also the next segment's anchor, and its words are counted only there.
    """
    is_anchor = f"place % {SEGMENT_TURNS} = 0"
    tier_expr = f"explode(sequence(greatest(place - 1, 0) div {SEGMENT_TURNS}, place div {SEGMENT_TURNS})) AS tier"
    in_body = f"place > tier * {SEGMENT_TURNS}"
    turn_expr = (
        f"struct(place, hex(digest) AS digest, if({is_anchor}, 0, words) AS words)"
    )
    segments = (
        numbered_turns.selectExpr("*", tier_expr)
        .groupBy("conv_id", "tier")
        .agg(
            expr(
                f"sort_array(collect_list({turn_expr}) FILTER (WHERE {in_body}))"
            ).alias("turns"),
            expr(f"coalesce(max(if({in_body}, 0, words)), 0)").alias("anchor_words"),
        )
    )
    return segments.selectExpr(
        "conv_id",
        "tier",
        "unhex(array_join(turns.digest, '')) AS body",
        "array_prepend(turns.words, anchor_words) AS words",
        f"size(turns) < {SEGMENT_TURNS} AS is_last",
    )


def _prepend_anchors(segments: DataFrame, prefix: Column) -> DataFrame:
    """Prepend the anchor to each segment's body. ``ending`` identifies the node where a conversation ends."""
    path = concat(_digest(prefix), col("body"))
    anchored = segments.withColumn("path", path).withColumn(
        "ending", when(col("is_last"), _digest("path"))
    )
    return anchored.drop("body", "is_last").withColumns(
        dict.fromkeys(_SUBTREE_COLUMNS, lit(0).cast("long"))
    )


def _chain_segments(segments: DataFrame) -> DataFrame:
    """Anchor the segments of long conversations and add the leaf and saved-word counts below each segment's end.

    An anchor's totals propagate through its smallest ``conv_id``. Windows hold one row per segment, not per turn.
    """
    preceding = (
        Window.partitionBy("conv_id")
        .orderBy("tier")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    tier_desc = Window.partitionBy("conv_id").orderBy(desc("tier"))
    hash_cols = (
        xxhash64(lit(name), "tier", _digest("body")).alias(name)
        for name in ("low", "high")
    )
    prefix = concat_ws(
        ":", bit_xor("low").over(preceding), bit_xor("high").over(preceding)
    )
    prefixes = segments.select(*_SEGMENT_KEYS, *hash_cols).select(
        *_SEGMENT_KEYS, prefix.alias("prefix")
    )
    anchored = materialize(
        _prepend_anchors(segments.join(prefixes, _SEGMENT_KEYS), col("prefix")).drop(
            "prefix"
        )
    )
    anchor_totals = (
        _build_nodes(anchored.filter("tier > 0"))
        .filter("parent_conv_id IS NULL")
        .selectExpr(
            "conv_id",
            f"depth div {SEGMENT_TURNS} AS tier",
            "n_leaves - 1 AS leaves_below",
            "saved_tokens AS saved_below",
        )
    )
    totals = (
        anchored.select(_SEGMENT_KEYS)
        .join(anchor_totals, _SEGMENT_KEYS, "left")
        .fillna(0)
    )
    subtree_totals = totals.withColumns(
        {name: F.sum(name).over(tier_desc) - col(name) for name in _SUBTREE_COLUMNS}
    )
    return materialize(
        anchored.drop(*_SUBTREE_COLUMNS).join(subtree_totals, _SEGMENT_KEYS)
    )


def _build_shard_nodes(shard: pa.Table) -> pa.Table:
    """Build the trie nodes of one shard, with their partial aggregates.

    The next shard's first segment is included as a sentinel with zero copies. It marks the nodes that continue into
    that shard, which is responsible for counting them as a child, as a leaf, and as the one uncached copy of the text.
    """
    sequences = shard["path"].to_pylist()
    copies = shard["copies"].to_numpy()
    trie = ZFastTrie(Paths(sequences))

    def scatter(values: np.ndarray, fill_value: int = 0) -> np.ndarray:
        by_node = np.full(len(trie.parent), fill_value)
        by_node[trie.end_of] = values
        return by_node

    null_id = np.iinfo(np.int64).max
    n_convs = trie.fold_up(scatter(copies))
    min_ids = trie.fold_up(
        scatter(np.where(copies > 0, shard["conv_id"].to_numpy(), null_id), null_id),
        np.minimum,
    )
    is_owned = trie.fold_up(scatter(copies == 0)) == 0
    is_first = np.arange(len(sequences)) == sequences.index(min(sequences))
    is_boundary = ~is_owned | (trie.fold_up(scatter(is_first)) > 0)
    n_owned_children = np.bincount(
        trie.parent[1:][is_owned[1:]], minlength=len(n_convs)
    )
    n_leaves = trie.fold_up(
        (is_owned & (n_owned_children == 0)) + scatter(shard["leaves_below"].to_numpy())
    )

    word_cumsum = np.append(
        0, np.cumsum(pc.list_flatten(shard["words"]).to_numpy(), dtype=np.int64)
    )
    first_turn = (trie.paths.starts - np.arange(len(sequences)))[trie.witness]

    def count_saved_words(depths: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        n_words = (
            word_cumsum[first_turn[nodes] + trie.depth[nodes]]
            - word_cumsum[first_turn[nodes] + depths]
        )
        return (n_convs[nodes] - is_owned[nodes]) * n_words

    edge_savings = count_saved_words(trie.depth[trie.parent], np.arange(len(n_convs)))
    subtree_savings = (
        trie.fold_up(edge_savings + scatter(shard["saved_below"].to_numpy()))
        - edge_savings
    )
    # Skip the z-fast trie's root: it sits above all anchors and is not part of the conversation trie.
    nodes, depths = trie.expand(np.flatnonzero(n_convs)[1:])
    parent_depths = depths - 1
    is_edge_end = depths == trie.depth[nodes]
    parents = np.where(
        parent_depths == trie.depth[trie.parent[nodes]], trie.parent[nodes], nodes
    )
    ending_rows = np.where(
        is_edge_end,
        scatter(np.where(copies > 0, np.arange(len(copies)), -1), -1)[nodes],
        -1,
    )

    def get_prefixes(prefix_depths: np.ndarray, is_valid: np.ndarray) -> pa.Array:
        return pa.array(
            trie.paths.prefix(trie.witness[nodes], prefix_depths).tolist(),
            pa.binary(),
            mask=~is_valid,
        )

    return pa.table(
        {
            "conv_id": min_ids[nodes],
            "depth": shard["tier"].to_numpy()[trie.witness[nodes]] * SEGMENT_TURNS
            + parent_depths,
            "parent_conv_id": pa.array(min_ids[parents], mask=parent_depths == 0),
            "n_convs": n_convs[nodes],
            "n_children": np.where(
                is_edge_end, n_owned_children[nodes], is_owned[nodes]
            ),
            "n_leaves": n_leaves[nodes],
            "saved_tokens": subtree_savings[nodes]
            + count_saved_words(parent_depths, nodes),
            "ending": shard["ending"].take(pa.array(ending_rows, mask=ending_rows < 0)),
            "seam": get_prefixes(depths, is_boundary[nodes]),
            "parent_seam": get_prefixes(
                parent_depths, is_boundary[parents] & (parent_depths > 0)
            ),
        }
    )


def _build_nodes(segments: DataFrame) -> DataFrame:
    """Build the trie nodes along the paths of anchored segments."""
    n_turns = segments.agg(F.sum(size("words"))).first()[0] or 0
    n_shards = max(
        get_shuffle_partitions(segments.sparkSession),
        math.ceil(n_turns / TURNS_PER_SHARD),
    )
    dedup_keys = ["path", "words", "tier", "ending"]
    sums = (F.sum(name).alias(name) for name in _SUBTREE_COLUMNS)
    distinct = segments.groupBy(dedup_keys).agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("copies"), *sums
    )
    # Range bounds are sampled from the rows, so only trailing partitions can be empty. Checkpointing pins the bounds.
    partitioned = materialize(
        distinct.repartitionByRange(n_shards, "path").withColumn(
            "shard", spark_partition_id()
        )
    )
    heads = (
        partitioned.filter("shard > 0")
        .groupBy("shard")
        .agg(F.min(struct(*dedup_keys, "conv_id")).alias("first"))
    )
    sentinels = heads.selectExpr(
        "first.*",
        *(f"0L AS {name}" for name in ("copies", *_SUBTREE_COLUMNS)),
        "shard - 1 AS shard",
    )
    shards = partitioned.unionByName(sentinels).repartitionById(n_shards, "shard")
    partial_nodes = materialize(
        shards.groupBy("shard").applyInArrow(_build_shard_nodes, _PARTIAL_NODE_SCHEMA)
    )

    mins = (F.min(name).alias(name) for name in ("conv_id", "parent_conv_id", "ending"))
    boundary_groups = partial_nodes.filter("seam IS NOT NULL").groupBy(
        "seam", "parent_seam", "depth"
    )
    boundary_nodes = materialize(
        boundary_groups.agg(*mins, *(F.sum(name).alias(name) for name in _SUM_COLUMNS))
    )
    parents = boundary_nodes.selectExpr(
        "seam AS parent_seam", "conv_id AS smallest_on_seam"
    )
    nodes = lookup_join(
        partial_nodes.filter("seam IS NULL").unionByName(boundary_nodes),
        parents,
        ["parent_seam"],
    )
    parent_id = coalesce("smallest_on_seam", "parent_conv_id").alias("parent_conv_id")
    return nodes.select("conv_id", "depth", parent_id, *_SUM_COLUMNS, "ending")


def _deduplicate_anchors(nodes: DataFrame) -> DataFrame:
    """Merge the two rows of each node shared by adjacent segments: the earlier has its parent, the later its totals."""
    is_anchor = f"depth > 0 AND depth % {SEGMENT_TURNS} = 0"
    aggs = (
        F.max(when(isnull("parent_conv_id"), col(name))).alias(name)
        for name in (*_SUM_COLUMNS, "ending")
    )
    merged = (
        nodes.filter(is_anchor)
        .groupBy("conv_id", "depth")
        .agg(F.max("parent_conv_id"), *aggs)
    )
    return nodes.filter(f"NOT ({is_anchor})").union(merged)


def _concat_ids_by_end_node(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Concatenate the sorted conversation ids for each ``ending`` within each batch, separated by commas."""
    for batch in batches:
        runs = pc.run_end_encode(batch["ending"])
        lengths = np.diff(runs.run_ends.to_numpy(), prepend=0)
        ids = pc.binary_join(
            as_lists(batch["conv_id"].cast(pa.string()), lengths), ","
        ).cast(pa.binary())
        yield pa.record_batch(
            {
                "ending": runs.values,
                "last": batch["conv_id"].take(lengths.cumsum() - 1),
                "ids": ids,
            }
        )


def _hash_id_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def compute_sha256(runs: Iterator[tuple[bytes, bytes]]) -> str:
        digest = hashlib.sha256(next(runs)[1])
        for _, ids in runs:
            digest.update(b"," + ids)
        return digest.hexdigest()

    rows = (
        row
        for batch in batches
        for row in zip(batch["ending"].to_pylist(), batch["ids"].to_pylist())
    )
    digests = (
        (ending, compute_sha256(runs)) for ending, runs in groupby(rows, itemgetter(0))
    )
    for chunk in batched(digests, DIGESTS_PER_BATCH):
        yield pa.record_batch(list(zip(*chunk)), ["ending", "ends_sha256"])


@dataclass(frozen=True)
class PrefixTrie:
    """A conversation trie. ``nodes`` has one row per distinct prefix of turns, starting with the root at ``depth`` 0.

    A node is keyed by its depth and ``conv_id``, the smallest id among the ``n_convs`` conversations with that prefix.
    It also has ``parent_conv_id``, ``n_children`` and the subtree totals ``n_leaves`` and ``saved_tokens`` (words that
    a prefix cache would not reprocess). ``endings`` maps each ``conv_id`` to the ``ending`` key of its last node.
    """

    nodes: DataFrame
    endings: DataFrame

    @classmethod
    def build(cls, numbered_turns: DataFrame) -> PrefixTrie:
        """Build the trie from :func:`number_turns` output, for conversations of any length. Empty input gives no nodes.

        A row with ``place`` 0 is a placeholder for its conversation, so a conversation with no turns ends at the root.
        """
        segments, n_full = materialize_with_metrics(
            _build_segments(numbered_turns), "count_if(NOT is_last)"
        )
        short_convs = _prepend_anchors(segments.filter("tier = 0 AND is_last"), lit(""))
        if not n_full:
            return cls(
                _build_nodes(short_convs), short_convs.select("conv_id", "ending")
            )
        # Segments in later tiers are nearly all full, so partitioning them separately keeps the shards balanced.
        chained = _chain_segments(segments.filter("tier > 0 OR NOT is_last"))
        first_tier = short_convs.unionByName(chained.filter("tier = 0"))
        later_tiers = chained.filter("tier > 0")
        endings = (
            first_tier.unionByName(later_tiers).select("conv_id", "ending").dropna()
        )
        return cls(
            _deduplicate_anchors(
                _build_nodes(first_tier).union(_build_nodes(later_tiers))
            ),
            endings,
        )

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, the SHA-256 of the ascending, comma-separated ids that end there.

        Ids are sorted and concatenated in parallel. Only hashing a single node's list is sequential, and it streams.
        """
        sorted_ids = self.endings.repartitionByRange(
            "ending", "conv_id"
        ).sortWithinPartitions("ending", "conv_id")
        runs = sorted_ids.mapInArrow(
            _concat_ids_by_end_node, "ending binary, last long, ids binary"
        )
        by_ending = runs.repartition("ending").sortWithinPartitions("ending", "last")
        digests = by_ending.mapInArrow(
            _hash_id_runs, "ending binary, ends_sha256 string"
        )
        non_terminal_nodes = self.nodes.filter("ending IS NULL").withColumn(
            "ends_sha256", sha2(lit(""), 256)
        )
        return non_terminal_nodes.unionByName(self.nodes.join(digests, "ending")).drop(
            "ending"
        )
