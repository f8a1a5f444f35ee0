"""Strict parsing of JSON string columns.

A *scalar* is an unquoted string, or a number or boolean exactly as written. Extracting a scalar
returns null for JSON null, objects, arrays, missing keys and malformed documents. For duplicate
keys, the first occurrence is used.

``get_json_object`` lacks these semantics: it normalizes ``1.50`` to ``1.5``, does not distinguish
the object ``{}`` from the string ``"{}"``, and accepts single quotes and trailing text. Instead,
each scalar and key is rewritten as a string with a marker prefix before Spark parses the document.
The parsed arrays and maps hold *nodes*: marked scalars, or serialized containers with markers
inside. ``scalar`` and ``member_scalar`` convert nodes to plain values.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodgemart.functions.columns import ColumnOrName, as_column

_SCALAR_MARKER = "="
_STRING = r'"((?:[^"\\]++|\\.)*+)"?'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
# Bare tokens before a colon are left unquoted, so an unquoted key is still a parse error.
_SCALAR_TOKEN = rf"(?s){_STRING}|({_NUMBER}|true|false)(?!\s*:)"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_OBJECT_SCHEMA = "map<string,string>"
_ARRAY_SCHEMA = "array<string>"


def parse_json_object(text: ColumnOrName) -> Column:
    """Parse JSON into a map for ``member_scalar``; null unless it is a valid object."""
    return _parse_with_sentinel(
        text, "{", _OBJECT_SCHEMA, '{"end":"end"}', lambda sentinel: sentinel["end"]
    )


def parse_json_array(text: ColumnOrName) -> Column:
    """Parse JSON into an array of nodes; null unless it is a valid array."""
    return _parse_with_sentinel(
        text, "[", _ARRAY_SCHEMA, '["end"]', lambda sentinel: F.get(sentinel, 0)
    )


def scalar(node: Column) -> Column:
    """Return a node's value as a string; null unless it is a scalar."""
    return _bind(
        node,
        lambda text: F.when(text.startswith(_SCALAR_MARKER), F.substr(text, F.lit(2))),
    )


def parse_nested_object(node: Column) -> Column:
    """Parse a node into a map for ``member_scalar``; null unless it is an object."""
    return _bind(
        node,
        lambda text: F.when(text.startswith("{"), F.from_json(text, _OBJECT_SCHEMA)),
    )


def member_scalar(members: Column, *keys: str) -> Column:
    """Return the first non-null scalar among the given keys of a parsed object."""
    return _bind(
        members,
        lambda obj: F.coalesce(*(scalar(obj[_SCALAR_MARKER + key]) for key in keys)),
    )


def json_scalar(text: ColumnOrName, *keys: str) -> Column:
    """Return the first non-null scalar among the given top-level keys of a JSON document."""
    return member_scalar(parse_json_object(text), *keys)


def first_entry(text: ColumnOrName) -> Column:
    """Return the node at index 0 of a list stored as an array or as an object ``{"0": ...}``."""
    return F.coalesce(
        F.get(parse_json_array(text), 0), parse_json_object(text)[_SCALAR_MARKER + "0"]
    )


def entries(text: ColumnOrName) -> Column:
    """Return the elements of a JSON array or the values of a JSON object, as nodes."""

    def get_values(members: Column) -> Column:
        return F.transform(
            F.array_distinct(F.map_keys(members)), lambda key: members[key]
        )

    return F.coalesce(
        parse_json_array(text), _bind(parse_json_object(text), get_values)
    )


def _parse_with_sentinel(
    text: ColumnOrName,
    open_bracket: str,
    schema: str,
    sentinel: str,
    get_sentinel_value: Callable[[Column], Column],
) -> Column:
    """Parse ``[document, sentinel]``, accepting the document only if the sentinel comes next.

    The sentinel value has no marker prefix, so document content cannot be mistaken for it.
    """
    text = as_column(text)
    marked = F.regexp_replace(text, _SCALAR_TOKEN, f'"{_SCALAR_MARKER}$1$2"')
    parsed = F.from_json(
        F.concat(F.lit("["), marked, F.lit(f",{sentinel}]")),
        f"array<{schema}>",
        _STRICT_JSON_OPTIONS,
    )
    validated = _bind(
        parsed,
        lambda pair: F.when(
            get_sentinel_value(F.get(pair, 1)) == "end", F.get(pair, 0)
        ),
    )
    return F.when(text.rlike(rf"\A\s*\{open_bracket}"), validated)


def _bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once even if referenced repeatedly."""
    return F.transform(F.array(value), func)[0]
