"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()


def table(spark, rows, schema="doc_id long, text string", partitions=3):
    """Create a DataFrame from tuples with the given number of partitions."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, schema=to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema).repartition(partitions)


def make_documents(spark, texts):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, list(enumerate(texts)))


def generate_text(rng: random.Random, num_words: int, syllables=SYLLABLES) -> str:
    """Generate a text of ``num_words`` words built from random syllables."""
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def collect_by_id(df, column=None) -> dict:
    """Collect a dict mapping each ``doc_id`` to its row, or to the value of ``column`` if given."""
    return {row.doc_id: row[column] if column else row for row in df.collect()}


def with_conflicting_columns(df, *columns):
    """Add the given columns plus ``a.b``, which needs quoting, each set to its own name."""
    return df.withColumns({name: F.lit(name) for name in (*columns, "a.b")})


def assert_columns_preserved(df, *columns):
    """Assert that the columns added by ``with_conflicting_columns`` are unchanged."""
    rows = df.collect()
    assert rows and all(row[name] == name for row in rows for name in (*columns, "a.b"))
