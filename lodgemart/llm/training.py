"""Bounded training sets and held-out folds for the classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgemart.sinks.scratch import materialize


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string maps to ``fold``. Null ids never match."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_column: str, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` ids by hash and return their ``text`` and boolean ``label``.

    Null ids and labels are dropped, and null texts become empty strings. An id with several labels
    is positive if any of them is. An id with several texts keeps the lexicographically greatest.
    """
    sampled_labels = (
        labels.select("doc_id", (F.col(label_column).cast("long") != 0).alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return materialize(
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .drop("doc_id")
    )
