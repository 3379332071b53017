"""Store JSON documents verbatim as JSON Lines, each wrapped in an object with its integer keys.

Spark's built-in JSON writer and reader would parse the documents, imposing limits on nesting depth and string length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    concat,
    from_json,
    length,
    lit,
    struct,
    substring,
    substring_index,
    to_json,
)

_DOCUMENT_KEY = ',"document":'


def write_json_lines(documents: DataFrame, keys: Sequence[str], path: str) -> None:
    """Write one line per row. The ``document`` column must contain JSON text without line breaks."""
    key_prefix = substring_index(to_json(struct(*keys)), "}", 1)
    documents.select(
        concat(key_prefix, lit(_DOCUMENT_KEY), "document", lit("}"))
    ).write.text(path)


def read_json_lines(
    spark: SparkSession, paths: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Read the keys and raw ``document`` text from files written by :func:`write_json_lines`."""
    key_prefix = substring_index("value", _DOCUMENT_KEY, 1)
    key_struct = from_json(
        concat(key_prefix, lit("}")), ", ".join(f"{key} long" for key in keys)
    )
    start = length(key_prefix) + len(_DOCUMENT_KEY) + 1
    document = substring("value", start, length("value") - start)
    return spark.read.text(list(paths)).select(
        *(key_struct[key].alias(key) for key in keys), document.alias("document")
    )
