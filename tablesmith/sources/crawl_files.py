"""File name metadata extraction and strict JSON parsing for crawler files."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from tablesmith.functions import json_values, sql
from tablesmith.functions.deep_json import normalize_for_spark_parser

_ID_PATTERN = "([0-9]{1,18})"
_EPOCH_PATTERN = r"([0-9]{1,10})(?:\.([0-9]+))?"

# (file kind, file name regex) pairs. The capture groups are the key name, the id, and the whole and
# fractional seconds of the request timestamp; a group is empty if the pattern lacks that field.
FILE_NAME_PATTERNS = (
    (
        "listing",
        f"metadata_(TEAMID|SUBMISSIONID|EPISODEID)_{_ID_PATTERN}_{_EPOCH_PATTERN}",
    ),
    ("replay", f"replay_(EPISODEID)_{_ID_PATTERN}_{_EPOCH_PATTERN}"),
    ("replay", f"(){_ID_PATTERN}()()"),
    ("info", f"(){_ID_PATTERN}()()_info"),
)


def with_file_name_fields(files: DataFrame) -> DataFrame:
    """Add ``file_kind``, ``key_name``, ``key_id`` and ``asked_at``. Unrecognized file names get the kind 'other'."""
    file_name = "substring_index(file_path, '/', -1)"
    patterns = [
        (kind, sql.literal(rf"\A{pattern}\.json\z"))
        for kind, pattern in FILE_NAME_PATTERNS
    ]

    def extract_group(group: int) -> str:
        match_exprs = ", ".join(
            f"nullif(regexp_extract({file_name}, {pattern}, {group}), '')"
            for _, pattern in patterns
        )
        return f"coalesce({match_exprs})"

    when_clauses = " ".join(
        f"WHEN {file_name} RLIKE {pattern} THEN '{kind}'" for kind, pattern in patterns
    )
    microseconds = f"bigint(concat({extract_group(3)}, rpad(coalesce({extract_group(4)}, ''), 6, '0')))"
    field_exprs = {
        "file_kind": f"CASE {when_clauses} ELSE 'other' END",
        "key_name": f"if({extract_group(2)} IS NULL, null, coalesce({extract_group(1)}, 'EPISODEID'))",
        "key_id": f"bigint({extract_group(2)})",
        "asked_at": f"timestamp_micros({microseconds})",
    }
    return sql.assign(files, field_exprs)


def catalog(files: DataFrame) -> DataFrame:
    """List files with their parsed name fields and without ``body``. ``held`` flags non-empty replay files."""
    return with_file_name_fields(files.drop("body")).selectExpr(
        "*", "file_kind = 'replay' AND n_bytes > 0 AS held"
    )


def get_downloaded_episode_ids(replay_files: DataFrame) -> DataFrame:
    """Return the distinct ``episode_id`` values of replays that have already been downloaded."""
    return (
        catalog(replay_files)
        .filter("held")
        .selectExpr("key_id AS episode_id")
        .distinct()
    )


def _second_opinion(texts: pa.Array) -> pa.Array:
    return pa.array(
        [
            normalize_for_spark_parser(text) if text else None
            for text in texts.to_pylist()
        ],
        pa.string(),
    )


def with_parsed_json(
    files: DataFrame, source: str = "body", name: str = "document"
) -> DataFrame:
    """Parse ``source`` into a variant column, which is null unless the text is exactly one valid JSON object.

    Spark's parser rejects some valid JSON: duplicate keys, deep nesting and very long strings. Only rejected text is
    sent to a fallback parser in Python. Those variants are flagged ``<name>_rewritten``: their fields can be read, but
    any output must be sliced from the source text. ``<name>_too_large`` flags documents that exceed variant limits.

    Parsing is wrapped in generator expressions to block predicate pushdown. With a plain projection, Spark
    would duplicate the parsing in every filter that references the result.
    """
    parsed_df = files.selectExpr(
        "*", f"explode_outer(array({json_values.parse_object(source)})) AS _parsed"
    )
    rejected_text = expr(f"if(_parsed IS NULL, make_valid_utf8({source}), null)")
    normalized_df = parsed_df.withColumn(
        "_rewritten", arrow_udf(_second_opinion, "string")(rejected_text)
    )
    document_expr = f"explode_outer(array(coalesce(_parsed, {json_values.parse_object('_rewritten')}))) AS {name}"
    flag_exprs = {
        f"{name}_rewritten": "_rewritten IS NOT NULL",
        f"{name}_too_large": f"{name} IS NULL AND _rewritten IS NOT NULL",
    }
    return sql.select(
        normalized_df.selectExpr("*", document_expr),
        flag_exprs,
        keep=[*files.columns, name],
    )
