"""SQL expression builders for parsing and formatting the CSV dialect used by exports.

The dialect uses comma delimiters, LF or CRLF line endings and an optional byte order mark. A field that starts with a
double quote may contain commas, line breaks and doubled quotes; quotes elsewhere are literal. Blank lines are skipped.
"""

from __future__ import annotations

from tablesmith.functions import sql
from tablesmith.functions.values import finite_or_null

# Possessive quantifiers let Java's regex engine match fields of any length without recursion.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_QUOTED_FIELD = rf'"{_QUOTED_CONTENT}"?+'
_RECORD = rf"(?:{_QUOTED_FIELD})?+[^,\n]*+(?:,(?:{_QUOTED_FIELD})?+[^,\n]*+)*+"
_FIRST_RECORD = sql.literal(rf"\A\ufeff?+(?:\r?\n)*+({_RECORD})")
_COMMA_AND_FIELD = sql.literal(rf",((?:{_QUOTED_FIELD})?+[^,]*+)")
_OUTER_QUOTES = sql.literal(rf'\A"({_QUOTED_CONTENT})"?+')
_UNCLOSED_QUOTE = sql.literal(
    rf'\A(?:(?:"{_QUOTED_CONTENT}"|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT}\z'
)
_NEEDS_QUOTES = sql.literal(r'[",\r\n]')
_BYTE_ORDER_MARK = sql.literal("\N{BYTE ORDER MARK}")
_CARRIAGE_RETURN = sql.literal("\r")


def strip_carriage_return(line: str) -> str:
    """Strip the trailing carriage return left by a CRLF line ending."""
    return f"if(endswith({line}, {_CARRIAGE_RETURN}), left({line}, length({line}) - 1), {line})"


def records(body: str) -> str:
    """Split a file into raw records, including the header, without line endings."""
    text = f"if(startswith({body}, {_BYTE_ORDER_MARK}), substr({body}, 2), {body})"
    lines = f"transform(regexp_extract_all({text}, {sql.literal(_RECORD)}, 0), line -> {strip_carriage_return('line')})"
    return f"filter({lines}, line -> line != '')"


def first_record(body: str) -> str:
    """Extract the first of :func:`records` without scanning the rest, or null if there are no records."""
    return f"nullif({strip_carriage_return(f'regexp_extract({body}, {_FIRST_RECORD}, 1)')}, '')"


def _before_first_quote(text: str) -> str:
    return f"""substring_index({text}, '"', 1)"""


def _from_first_quoted_field(text: str) -> str:
    """Extract the suffix starting at the first field that contains a quote. Only this part needs regex parsing."""
    suffix = (
        f"string(substr(binary({text}), octet_length({_before_first_quote(text)}) + 1))"
    )
    return f"concat(substring_index({_before_first_quote(text)}, ',', -1), {suffix})"


def fields(record: str) -> str:
    """Split a record into an array of unquoted fields."""
    unescaped = f"""replace(regexp_replace(field, {_OUTER_QUOTES}, '$1'), '""', '"')"""
    unquoted = f"""if(startswith(field, '"'), {unescaped}, field)"""
    leading_fields = sql.let(
        "pieces",
        f"split({_before_first_quote(record)}, ',')",
        "slice(pieces, 1, size(pieces) - 1)",
    )
    remaining_fields = f"regexp_extract_all(concat(',', {_from_first_quoted_field(record)}), {_COMMA_AND_FIELD}, 1)"
    quote_aware_split = (
        f"concat({leading_fields}, transform({remaining_fields}, field -> {unquoted}))"
    )
    return f"""if(contains({record}, '"'), {quote_aware_split}, split({record}, ','))"""


def ends_inside_quotes(line: str, starts_inside: bool) -> str:
    """Check whether a physical line ends inside a quoted field, given whether it starts inside one."""
    suffix = (
        f"""concat('"', {_from_first_quoted_field(line)})"""
        if starts_inside
        else _from_first_quoted_field(line)
    )
    return f"""if(contains({line}, '"'), {suffix} RLIKE {_UNCLOSED_QUOTE}, {starts_inside})"""


def format_field(value: str, dtype: str) -> str:
    """Format a CSV field: missing values are empty, numbers keep full precision, and strings are quoted as needed."""
    if dtype == "string":
        value = f"""if({value} RLIKE {_NEEDS_QUOTES}, concat('"', replace({value}, '"', '""'), '"'), {value})"""
    return f"coalesce(string({finite_or_null(value) if dtype in ('float', 'double') else value}), '')"
