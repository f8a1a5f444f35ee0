"""Find pairs of strings at edit distance 1 without a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgemart.operators.joins import get_shuffle_partitions


def find_one_edit_pairs(df: DataFrame, text_col: str) -> DataFrame:
    """Pair rows whose strings differ by one inserted, deleted or substituted code point.

    The strings must be distinct and non-empty. Each column is returned twice, with the suffix
    ``_a`` for the string that sorts first and ``_b`` for the other.

    Each string is hashed once per position with that position deleted. A deletion shows up as a
    match with another string's full hash, and a substitution as a match with another string's
    variant at the same position. The joins therefore produce only true pairs, barring hash
    collisions, and only hashes are shuffled to find them.
    """
    hashed_df = df.withColumn("_id", F.xxhash64(text_col))
    deletion_variant = F.overlay(text_col, F.lit(""), "_position", F.lit(1))
    variants = (
        hashed_df.select(text_col, "_id")
        .repartition(get_shuffle_partitions(df.sparkSession), "_id")
        .withColumn("_position", F.explode(F.sequence(F.lit(1), F.length(text_col))))
        .select("_id", "_position", F.xxhash64(deletion_variant).alias("_rest"))
    )
    # Size estimates ignore the fan-out, so force a sort-merge join to avoid broadcasting variants.
    substitutions = (
        variants.hint("merge")
        .join(variants.withColumnRenamed("_id", "_other"), ["_rest", "_position"])
        .filter(F.col("_id") < F.col("_other"))
        .select("_id", "_other")
    )
    deletions = variants.select("_id", F.col("_rest").alias("_other"))

    row_struct = F.struct(text_col, *(name for name in df.columns if name != text_col))
    left_row = F.col("_one_row")
    right_row = F.col("_other_row")
    candidate_pairs = (
        substitutions.unionByName(deletions)
        .hint("merge")
        .join(
            hashed_df.select(
                F.col("_id").alias("_other"), row_struct.alias("_other_row")
            ),
            "_other",
        )
        .join(hashed_df.select("_id", row_struct.alias("_one_row")), "_id")
        .select(
            F.least(left_row, right_row).alias("a"),
            F.greatest(left_row, right_row).alias("b"),
        )
        .distinct()
    )
    # Verify the edit distance to rule out hash collisions.
    verified_pairs = candidate_pairs.filter(
        F.levenshtein(f"a.{text_col}", f"b.{text_col}", 1) == 1
    )
    return verified_pairs.select(
        *(
            F.col(side)[name].alias(f"{name}_{side}")
            for name in df.columns
            for side in "ab"
        )
    )
