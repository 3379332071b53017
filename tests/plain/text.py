"""Reference parsers for text fields and CSV exports."""

import csv
import io
import math
import re
import sys

from tablesmith.stays import (
    CATEGORICAL_COLUMNS,
    BINARY_COLUMNS,
    ID_COLUMNS,
    KEY,
    CONTINUOUS_COLUMNS,
    TARGET,
)

csv.field_size_limit(sys.maxsize)


def is_missing(text) -> bool:
    return text in (None, "", "NA", "NaN", "nan", "null")


def parse_integer(text):
    if (
        text is not None
        and re.fullmatch(r" *[+-]?[0-9]+ *", text)
        and -(2**63) <= int(text) < 2**63
    ):
        return int(text)
    return None


def number(value):
    if isinstance(value, str) and not set(value.strip(" ")) <= set("0123456789+-.eE"):
        return None
    try:
        return float(value) if math.isfinite(float(value)) else None
    except (TypeError, ValueError):
        return None


def parse_category(text) -> str:
    return "nan" if is_missing(text) else str(text)


def parse_flag(value) -> str:
    return {0: "0", 1: "1"}.get(number(value), parse_category(value))


def lines(body) -> list[list[str]]:
    return [
        row
        for row in csv.reader(
            io.StringIO((body or "").removeprefix("\ufeff"), newline="")
        )
        if row
    ]


def parse_valid_records(body, required=()) -> list[dict]:
    header, *rows = lines(body) or [[]]
    records = [
        dict(zip(header[::-1], fields[::-1]))
        for fields in rows
        if len(fields) == len(header)
    ]
    return [
        record
        for record in records
        if parse_integer(record.get(KEY)) is not None and set(required) <= set(header)
    ]


def parse_stay(record: dict) -> tuple:
    return (
        *(parse_integer(record.get(column)) for column in ID_COLUMNS),
        parse_flag(record.get(TARGET)),
        [number(record.get(column)) for column in CONTINUOUS_COLUMNS],
        [parse_category(record.get(column)) for column in CATEGORICAL_COLUMNS],
        [parse_flag(record.get(column)) for column in BINARY_COLUMNS],
    )
