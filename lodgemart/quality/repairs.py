"""Propose corrections for mistyped keys, since the marts require exact key matches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.entities.companies import get_company_ids
from lodgemart.functions.text import normalize_name
from lodgemart.operators.joins import fan_out_join, lookup_join
from lodgemart.operators.rows import top_per_key, union_all
from lodgemart.operators.spelling import find_one_edit_pairs
from lodgemart.quality.links import FOREIGN_KEYS
from lodgemart.sinks.scratch import materialize
from lodgemart.sources import Source, read


def company_id_repairs(spark: SparkSession, source: Source) -> DataFrame:
    """Propose a known company id for each orphan id that differs from it only in case or spacing.

    ``row_count`` is the number of affected rows in the table. An id that matches multiple
    companies gets no proposal.
    """
    known_ids = get_company_ids(read(spark, source, "companies"))
    references = union_all(
        read(spark, source, child).select(
            F.lit(child).alias("table_name"), "company_id"
        )
        for child, _, parent in FOREIGN_KEYS
        if parent == "companies"
    )
    orphans = materialize(
        references.groupBy("table_name", "company_id")
        .agg(F.count("*").alias("row_count"))
        .join(known_ids, "company_id", "anti")
        .withColumn("plain", normalize_name("company_id"))
    )
    unambiguous_ids = (
        known_ids.groupBy(normalize_name("company_id").alias("plain"))
        .agg(F.min("company_id").alias("proposed_id"), F.count("*").alias("candidates"))
        .filter(F.col("candidates") == 1)
    )
    return lookup_join(orphans, unambiguous_ids, ["plain"]).select(
        "table_name", "company_id", "proposed_id", "row_count"
    )


def engine_name_repairs(
    spark: SparkSession, source: Source, ratio: float = 3.0
) -> DataFrame:
    """Propose a canonical spelling for each engine name that is a less frequent variant of another.

    Each variant gets a separate row in the engine marts. Variants are within edit distance 1,
    ignoring case and spacing. A proposed name must have at least ``ratio`` times the original's
    reservations and have no such variant itself. The most frequent candidate is chosen.
    """
    spellings = materialize(
        read(spark, source, "reservations")
        .groupBy("booking_engine")
        .agg(F.count("*").alias("reservations"))
        .withColumn("name", normalize_name("booking_engine"))
        .filter(F.col("name") != "")
    )
    names = top_per_key(spellings, ["name"], ["reservations", "booking_engine"])
    names = names.toDF("name", "uses", "proposed_engine")
    pairs = find_one_edit_pairs(names, "name")
    candidates = [
        names,
        pairs.select("name_a", "uses_b", "proposed_engine_b").toDF(*names.columns),
        pairs.select("name_b", "uses_a", "proposed_engine_a").toDF(*names.columns),
    ]
    candidate_count = F.col("uses")
    original_count = F.col("reservations")
    variants = fan_out_join(spellings, union_all(candidates), ["name"])
    proposals = materialize(
        variants.filter(
            (candidate_count >= ratio * original_count)
            & (candidate_count > original_count)
        )
    )
    mistyped = proposals.select(
        F.col("booking_engine").alias("proposed_engine")
    ).distinct()
    valid_proposals = lookup_join(proposals, mistyped, ["proposed_engine"], "anti")
    best = top_per_key(
        valid_proposals, ["booking_engine", "reservations"], ["uses", "proposed_engine"]
    )
    return best.select("booking_engine", "proposed_engine", "reservations")
