"""Profile source JSON columns to detect schema drift, such as renamed or retyped members."""

import json
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.operators.rows import union_all
from lodgemart.sinks.scratch import materialize
from lodgemart.sources import Source, read

JSON_COLUMNS = {
    "companies": ["json", "company_contracts"],
    "organizations": ["name_i18n", "ids_external_partner", "configuration"],
    "credit_accounts": ["external_ids"],
}

_COLUMN_KEY = ["table_name", "column_name"]
_ROOT_PATH = "$"
_JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def json_member_inventory(spark: SparkSession, source: Source) -> DataFrame:
    """List every path and value type in the JSON columns, with the share of documents that have it.

    Paths look like ``$[].contractId``. For duplicate keys, the first occurrence is used. A document
    that is not exactly one JSON value is reported with path ``$`` and kind ``malformed``.
    """
    documents = union_all(
        read(spark, source, table)
        .withColumn("table_name", F.lit(table))
        .unpivot("table_name", columns, "column_name", "document")
        for table, columns in JSON_COLUMNS.items()
    )
    path_counts = materialize(
        documents.dropna()
        .select(*_COLUMN_KEY, F.inline(_members(F.col("document"))))
        .groupBy(*_COLUMN_KEY, "path", "kind")
        .agg(F.sum("occurrences").alias("occurrences"), F.count("*").alias("documents"))
    )
    # Each document has one root. The totals have one row per column, so they are safe to broadcast.
    roots = path_counts.filter(F.col("path") == _ROOT_PATH)
    totals = roots.groupBy(*_COLUMN_KEY).agg(F.sum("documents").alias("all"))
    share = (F.col("documents") / F.col("all")).alias("share")
    return path_counts.join(F.broadcast(totals), _COLUMN_KEY).select(
        *path_counts.columns, share
    )


def _members(document: Column) -> Column:
    """Count JSON values by path and type. Uses a UDF, as no built-in handles arbitrary nesting."""
    member_type = pa.struct(
        {"path": pa.string(), "kind": pa.string(), "occurrences": pa.int64()}
    )

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def walk(decoder: json.JSONDecoder, text: str) -> list[tuple[bytes, str, int]]:
        try:
            nodes = [(_ROOT_PATH, decoder.decode(text))]
        except (ValueError, RecursionError):
            return [(_ROOT_PATH.encode(), "malformed", 1)]
        for path, value in nodes:
            if isinstance(value, dict):
                nodes += [(f"{path}.{name}", member) for name, member in value.items()]
            elif isinstance(value, list):
                nodes += [(f"{path}[]", element) for element in value]
        counts = Counter(
            (path.encode(errors="replace"), _JSON_TYPE_NAMES[type(value)])
            for path, value in nodes
        )
        return [(*member, count) for member, count in counts.items()]

    @F.arrow_udf("array<struct<path: string, kind: string, occurrences: long>>")
    def count_members(texts: pa.Array) -> pa.Array:
        decoder = json.JSONDecoder(
            object_pairs_hook=lambda pairs: dict(pairs[::-1]),
            parse_int=float,
            parse_constant=reject_constant,
        )
        return pa.array(
            [walk(decoder, text) for text in texts.to_pylist()], pa.list_(member_type)
        )

    return count_members.asNondeterministic()(document)
