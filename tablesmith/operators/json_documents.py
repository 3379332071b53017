"""Structure profiling and diffing for schemaless JSON documents.

Documents are parsed as variants and traversed level by level with Spark built-in functions, with no assumed
maximum depth. Only documents that Spark's parser rejects fall back to Python; if there are none, the job runs
no Python UDFs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    explode,
    expr,
    inline,
    lag,
    lit,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tablesmith.execution import (
    materialize,
    materialize_with_metrics,
    repartition_for_compute,
    get_shuffle_partitions,
)
from tablesmith.functions import json_values as json
from tablesmith.functions import json_walks, sql
from tablesmith.functions.json_walks import ROOT
from tablesmith.operators.joins import lookup_join
from tablesmith.operators.ranking import Order, with_row_number
from tablesmith.operators.tables import union_all

ROWS_PER_BATCH = 10_000

# Nesting levels diffed per job. Deeper levels are handled in later passes.
LEVELS_PER_PASS = 8

# Diff each group's documents in chunks of this size to distribute a long history across tasks.
DOCUMENTS_PER_RUN = 64

_NODE_FIELDS = {"json_path": "string", "node_kind": "string", "parent": "string"}
_FINDING_FIELDS = {
    "json_path": "string",
    "finding": "string",
    "old_length": "int",
    "new_length": "int",
}


def _walk_refused(
    df: DataFrame, text_columns: Sequence[str], walk: Callable, found: Mapping[str, str]
) -> DataFrame:
    """Apply ``walk`` to each row's ``text_columns`` in Python, emitting one row per tuple it yields.

    ``found`` maps the tuple's field names to their types. Columns outside ``text_columns`` are passed through.
    """
    passthrough_df = df.drop(*text_columns)
    schema = sql.assign(
        passthrough_df,
        {name: f"cast(null AS {dtype})" for name, dtype in found.items()},
    ).schema
    arrow_schema = to_arrow_schema(schema)
    n_texts = len(text_columns)

    def walk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        results = (
            (*row[n_texts:], *result)
            for row in input_rows
            for result in walk(*row[:n_texts])
        )
        return (
            pa.record_batch(list(zip(*chunk)), schema=arrow_schema)
            for chunk in batched(results, ROWS_PER_BATCH)
        )

    return repartition_for_compute(
        df.select(*text_columns, *passthrough_df.columns)
    ).mapInArrow(walk_batches, schema)


def _pending_node_expr(path: str, parent: str, value: str, text: str = "null") -> str:
    """Build SQL for an unvisited node, which holds a variant or, for the root, the raw document text."""
    return f"struct({path} AS path, string({parent}) AS parent, {value}::variant AS value, string({text}) AS text)"


def _parsed_node_expr() -> str:
    """Build SQL that resolves the kind of a pending ``node``.

    Strings enclosed in braces are parsed as objects; the kind is null if Spark cannot parse them.
    """
    kind = f"if(node.value IS NULL, 'string', {json.kind('node.value')})"
    text = "coalesce(node.text, try_cast(node.value AS string))"
    unchanged_node = "struct(node.path, node.parent, node.value, kind)"
    object_node = "struct(node.path, node.parent, held AS value, nvl2(held, 'object', null) AS kind)"
    parsed = sql.let("held", json.parse_object(text), object_node)
    return sql.let(
        "kind",
        kind,
        f"if(kind = 'string' AND {json.looks_like_object(text)}, {parsed}, {unchanged_node})",
    )


def _children() -> str:
    """Build SQL for the children of a parsed ``node``: all members of an object, or the first element of an array."""
    member = _pending_node_expr(
        "concat(node.path, '.', member.key)", "node.path", "member.value"
    )
    first_item = _pending_node_expr("concat(node.path, '[0]')", "node.path", "item")
    return f"""if(node.kind = 'object',
        transform(map_entries({json.object_to_map("node.value")}), member -> {member}),
        transform(array_compact(array({json.get_field("node.value", "$[0]")})), item -> {first_item}))"""


def _document_shape_expr(text: str) -> str:
    """Build SQL that traverses a document breadth-first and returns its sorted (path, kind, parent) nodes."""
    pending = f"flatten(transform(level, node -> {_children()})) AS waiting"
    visited = "concat(walk.seen, transform(level, node -> struct(node.path, node.kind, node.parent))) AS seen"
    step = sql.let(
        "level",
        f"transform(walk.waiting, node -> {_parsed_node_expr()})",
        f"struct({pending}, {visited})",
    )
    empty_nodes = (
        "cast(array() AS array<struct<path: string, kind: string, parent: string>>)"
    )
    initial_state = f"struct(array({_pending_node_expr(sql.literal(ROOT), 'null', 'null', text)}) AS waiting, {empty_nodes} AS seen)"
    # Depth is bounded by byte length. Two nested sqrt(length) loops cover that bound with few no-op iterations.
    iterations = f"sequence(0, int(sqrt(octet_length({text}))))"
    inner_loop = f"aggregate({iterations}, so_far, (walk, turn) -> if(size(walk.waiting) = 0, walk, {step}))"
    final_state = f"aggregate({iterations}, {initial_state}, (so_far, lap) -> if(size(so_far.waiting) = 0, so_far, {inner_loop}))"
    return f"sort_array({final_state}.seen)"


def shape_profile(documents: DataFrame, group: str, body: str = "body") -> DataFrame:
    """Count documents by group, ``json_path`` and ``node_kind``, and report each node's ``parent_path``.

    Bodies that are not a single valid JSON object are skipped. Only counts are shuffled.
    """
    texts = sql.select(documents, {"_text": sql.quote(body)}, [group]).where(
        json.looks_like_object("_text")
    )
    # A key containing a dot can collide with another node's path, so deduplicate to count each document once.
    is_first_occurrence = "(node, at) -> at = 0 OR node.path != get(nodes, at - 1).path OR node.kind != get(nodes, at - 1).kind"
    placeholder = "array(struct('' AS path, string(null) AS kind, '' AS parent))"
    distinct_nodes = f"if(exists(nodes, node -> node.kind IS NULL), {placeholder}, filter(nodes, {is_first_occurrence}))"
    nodes = texts.select(
        "*",
        inline(
            expr(sql.let("nodes", _document_shape_expr("_text"), distinct_nodes))
        ).alias(*_NODE_FIELDS),
    )
    with_fallback_text = sql.assign(
        nodes, {"_text": "if(node_kind IS NULL, make_valid_utf8(_text), null)"}
    )
    counts, n_rejected = materialize_with_metrics(
        with_fallback_text.groupBy(*with_fallback_text.columns).count(), "count(_text)"
    )
    parts = [counts.where("_text IS NULL").drop("_text")]
    if n_rejected:
        rejected_df = counts.where("_text IS NOT NULL").select(group, "count", "_text")
        parts.append(
            _walk_refused(rejected_df, ["_text"], json_walks.skeleton, _NODE_FIELDS)
        )
    by_node = union_all(parts).groupBy(group, "json_path", "node_kind")
    return by_node.agg(
        F.sum("count").alias("n_files"), F.min("parent").alias("parent_path")
    )


def compare_shapes(
    profile: DataFrame, group: str, base: str, others: Sequence[str]
) -> DataFrame:
    """Compare the paths of group ``base`` with each of ``others``, flagging them as ``in_base`` and ``in_other``.

    Descendants of a path that exists on only one side are omitted.
    """
    is_base = col(group) == base
    comparison_groups = when(is_base, lit(list(others))).otherwise(array(group))
    paths = materialize(
        profile.where(col(group).isin(base, *others))
        .select(
            explode(comparison_groups).alias("other"),
            "json_path",
            "parent_path",
            is_base.alias("is_base"),
        )
        .groupBy("other", "json_path")
        .agg(
            F.min("parent_path").alias("parent_path"),
            bool_or("is_base").alias("in_base"),
            bool_or(~col("is_base")).alias("in_other"),
        )
    )
    shared_paths = paths.where("in_base AND in_other").selectExpr(
        "other", "json_path AS parent_path"
    )
    child_paths = paths.join(shared_paths, ["other", "parent_path"], "left_semi")
    return (
        paths.where("parent_path IS NULL").unionByName(child_paths).drop("parent_path")
    )


def _diff_entry_expr(
    path: str,
    finding: str,
    old: str = "null",
    new: str = "null",
    sizes: Sequence[str] = ("null",) * 2,
) -> str:
    """Build SQL for the diff entry at ``path``: either a finding or a pair of values pending comparison."""
    return (
        f"struct({path} AS json_path, string({finding}) AS finding, int({sizes[0]}) AS old_length,"
        f" int({sizes[1]}) AS new_length, {old}::variant AS _old, {new}::variant AS _new)"
    )


def _compare_level(df: DataFrame, passthrough_columns: Sequence[str]) -> DataFrame:
    """Resolve each pending value pair to a finding or expand it into child pairs. Existing findings pass through."""
    one_sided = (
        "CASE WHEN old IS NULL THEN 'new_only' WHEN new IS NULL THEN 'old_only' END"
    )
    member_diff = _diff_entry_expr(
        "concat(json_path, '.', key)", one_sided, "old", "new"
    )
    item_diff = _diff_entry_expr(
        "concat(json_path, '[', at, ']')", "null", "old", "_new_items[at]"
    )
    length_diff = _diff_entry_expr(
        "json_path", "'length'", sizes=("size(_old_items)", "size(_new_items)")
    )
    children = f"""CASE
        WHEN finding IS NOT NULL THEN array({_diff_entry_expr("json_path", "finding", sizes=("old_length", "new_length"))})
        WHEN {json.is_object("_old")} AND {json.is_object("_new")}
            THEN map_values(map_zip_with({json.object_to_map("_old")}, {json.object_to_map("_new")}, (key, old, new) -> {member_diff}))
        WHEN _old_items IS NOT NULL AND _new_items IS NOT NULL THEN concat(
            if(size(_old_items) = size(_new_items), array(), array({length_diff})),
            transform(slice(_old_items, 1, size(_new_items)), (old, at) -> {item_diff}))
        ELSE array({_diff_entry_expr("json_path", f"if({json.scalars_equal('_old', '_new')}, 'equal', 'unequal')")}) END"""
    array_exprs = (
        f"{json.get_field(side, '$', 'array<variant>')} AS {side}_items"
        for side in ("_old", "_new")
    )
    return df.selectExpr("*", *array_exprs).selectExpr(
        *map(sql.quote, passthrough_columns), f"inline({children})"
    )


def diff_documents(pairs: DataFrame, old: str, new: str) -> DataFrame:
    """Compare the JSON objects in the columns ``old`` and ``new`` path by path, keeping the other columns.

    ``finding`` is 'old_only' or 'new_only' for a key present on one side, 'length' for arrays of different lengths
    (their common prefix is still compared), and 'equal' or 'unequal' for any other pair of values. Both documents
    are traversed together, so nodes are never shuffled.
    """
    keys = pairs.drop(old, new).columns
    text_exprs = {"_old_text": sql.quote(old), "_new_text": sql.quote(new)}
    parsed = (
        f"if({json.has_lone_surrogate(text)}, null, {json.parse_object(text)})"
        for text in text_exprs.values()
    )
    diff_df = pairs.selectExpr(
        "*", f"inline_outer(array(struct({', '.join(parsed)}))) AS (_old, _new)"
    )
    is_rejected = "(_old IS NULL OR _new IS NULL)"
    root_exprs = {
        **{
            name: f"if({is_rejected}, make_valid_utf8({text}), null)"
            for name, text in text_exprs.items()
        },
        **{side: f"if({is_rejected}, null, {side})" for side in ("_old", "_new")},
        **dict(
            zip(
                _FINDING_FIELDS,
                [
                    f"'{ROOT}'",
                    f"if({is_rejected}, 'refused', null)",
                    "int(null)",
                    "int(null)",
                ],
            )
        ),
    }
    diff_df = sql.select(diff_df, root_exprs, keys)
    parts = []
    n_pending = 1
    while n_pending:
        for _ in range(LEVELS_PER_PASS):
            diff_df = _compare_level(diff_df, [*keys, *text_exprs])
        diff_df, n_pending, n_rejected = materialize_with_metrics(
            diff_df, "count_if(finding IS NULL)", "count_if(finding = 'refused')"
        )
        parts.append(
            diff_df.where("finding != 'refused'").select(*keys, *_FINDING_FIELDS)
        )
        if n_rejected:
            rejected_df = diff_df.where("finding = 'refused'").select(
                *keys, *text_exprs
            )
            parts.append(
                _walk_refused(
                    rejected_df, list(text_exprs), json_walks.findings, _FINDING_FIELDS
                )
            )
        diff_df = diff_df.where("finding IS NULL")
    return union_all(parts)


def diff_with_previous(
    members: DataFrame, bodies: DataFrame, key: str, by: Sequence[str], order: Order
) -> DataFrame:
    """Run :func:`diff_documents` on each of ``members`` and its predecessor in the group, identified by ``old_<key>``.

    ``bodies`` holds the ``body`` for each ``key``. Documents are paired within ordered chunks. Each chunk starts with
    the last document of the previous chunk, so only these boundary documents are shuffled twice.
    """
    chunk_ids = f"explode(sequence((place - 1) div {DOCUMENTS_PER_RUN}, place div {DOCUMENTS_PER_RUN}))"
    numbered = with_row_number(members, order, by).select(
        key, *by, "place", expr(chunk_ids).alias("run")
    )
    documents = lookup_join(bodies.select(key, "body"), numbered, [key], "inner")
    repartitioned = documents.repartition(
        get_shuffle_partitions(members.sparkSession), *by, "run"
    )
    lag_expr = lag(struct(key, "body")).over(
        Window.partitionBy(*by, "run").orderBy("place")
    )
    pairs = repartitioned.withColumn("previous", lag_expr).where("previous IS NOT NULL")
    previous = col("previous")
    diff_input = pairs.select(
        key, previous[key].alias(f"old_{key}"), previous["body"].alias("before"), "body"
    )
    return diff_documents(diff_input, "before", "body")
