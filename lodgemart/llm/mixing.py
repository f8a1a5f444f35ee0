"""Mix sources to target weights by weighted fair queueing, using only DataFrame operations.

Each source is a queue of its shuffled documents, repeated for each pass. A document's virtual
finish time is the source's cumulative word count divided by its target (Demers, Keshav and
Shenker, "Analysis and Simulation of a Fair Queueing Algorithm", 1989). The queues are merged by
finish time and truncated at the budget, so any contiguous range also has the target proportions.
Running sums are computed over range partitions, so no source has to fit in a single task.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgemart.functions.columns import quoted
from lodgemart.llm.frames import WORD_PATTERN, unique_column_name
from lodgemart.operators.joins import lookup_join
from lodgemart.operators.running import ROW_COUNT, with_running_aggregates
from lodgemart.sinks.scratch import materialize

# Weights by source name, or a sequence cycled over the sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class Mix:
    """The input ``docs``, their ``sizes`` and targets, and the ``schedule`` of sampled rows."""

    docs: DataFrame
    sizes: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return the number of words ``taken`` from each input row.

        Also includes ``doc_id``, ``size``, ``source_size``, ``target`` and ``source``.
        """
        words_taken = self.schedule.groupBy("row").agg(F.sum("size").alias("taken"))
        row_usage = self.sizes.join(words_taken, "row", "left").fillna({"taken": 0})
        return row_usage.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def documents(self, position_column: str | None = None) -> DataFrame:
        """Return each input row once per time it is sampled, adding ``position_column`` if given.

        Each partition is sorted in mix order, so a single output file has roughly the target
        source proportions, with the copies of a document a full pass apart.
        """
        key_col = unique_column_name(self.docs, "_key")
        sort_col = unique_column_name(self.docs, "_position")
        positions = self.schedule.select(
            F.col("key").alias(key_col), F.col("position").alias(sort_col)
        )
        deduplicated = self.docs.withColumn(
            key_col, _row_key(self.docs)
        ).dropDuplicates([key_col])
        mixed = lookup_join(positions, deduplicated, [key_col]).sortWithinPartitions(
            sort_col
        )
        return mixed.withColumns(
            {position_column: F.col(sort_col)} if position_column else {}
        ).drop(key_col, sort_col)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_passes: float = 1.0,
    seed: int = 0,
) -> Mix:
    """Allocate ``budget`` times the total word count across the sources by weight.

    Each target is capped at ``max_passes`` times the source's size, and the excess is redistributed
    to the others. Documents are never split, so a source ends within one document of its target.
    The mix is deterministic for the same rows and ``seed``, regardless of partitioning.

    Null and empty texts have size zero and are never sampled. Null is treated as its own source,
    and sources missing from a weight mapping get zero weight. Duplicate rows and rows without an
    id each count; ties in finish time are broken by source order. Other columns are preserved.
    Empty input returns no rows.
    """
    _validate_mix_config(weights, budget, max_passes)
    doc_sizes = materialize(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            _row_key(docs).alias("key"),
            "doc_id",
            F.struct(F.isnull("source").alias("unnamed"), "source").alias("queue"),
            F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
            .cast("long")
            .alias("size"),
        )
    )
    with_targets = lookup_join(
        doc_sizes,
        materialize(_compute_source_targets(doc_sizes, weights, budget, max_passes)),
        ["queue"],
    )
    with_targets = materialize(with_targets)

    passes = F.explode(F.sequence(F.lit(0), F.lit(math.ceil(max_passes))))
    candidates = with_targets.withColumn("pass", passes).filter(
        (F.col("size") > 0) & (F.col("pass") * F.col("source_size") < F.col("target"))
    )
    shuffled = candidates.withColumn("lot", F.xxhash64(F.lit(seed), "pass", "key"))
    queued = (
        with_running_aggregates(
            shuffled, ["rank"], ["pass", "lot", "row"], served=(F.sum, "size")
        )
        .filter(F.col("served") - F.col("size") < F.col("target"))
        .withColumn("finish", F.col("served") / F.col("target"))
        .select("row", "key", "size", "rank", "budget", "finish")
    )
    merged = with_running_aggregates(
        materialize(queued),
        [],
        ["finish", "rank"],
        spent=(F.sum, "size"),
        position=ROW_COUNT,
    )
    within_budget = merged.filter(F.col("spent") <= F.col("budget"))
    return Mix(
        docs,
        with_targets,
        materialize(within_budget.select("position", "row", "key", "size")),
    )


def _validate_mix_config(weights: Weights, budget: float, max_passes: float) -> None:
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not all(0 <= value < math.inf for value in (*weight_values, budget, max_passes)):
        raise ValueError(
            "The weights, budget and max_passes must be finite and not negative"
        )
    if not any(weight_values):
        raise ValueError("At least one weight must be positive")


def _row_key(docs: DataFrame) -> Column:
    """Build a row key from ``doc_id`` and a hash of all column values and their null flags."""
    values = [F.col(quoted(name)).cast("string") for name in docs.columns]
    return F.concat_ws(":", "doc_id", F.xxhash64(*values, *map(F.isnull, values)))


def _compute_source_targets(
    doc_sizes: DataFrame, weights: Weights, budget: float, max_passes: float
) -> DataFrame:
    """Return the ``rank``, ``source_size``, ``target`` and total ``budget`` for each ``queue``.

    Uses water-filling: sources saturate in order of limit per unit weight. Assuming that all
    earlier sources are saturated gives a candidate level, in words per unit weight, for the rest.
    The true level is the maximum of these candidates.
    """
    sources = doc_sizes.groupBy("queue").agg(F.sum("size").alias("source_size"))
    sources = with_running_aggregates(
        sources, [], ["queue"], rank=ROW_COUNT, words=(F.sum, "source_size")
    )
    weight, limit = F.col("weight"), F.col("limit")
    sources = sources.select(
        "queue",
        "rank",
        "source_size",
        (F.col("words_overall") * float(budget)).alias("budget"),
        (F.col("source_size") * float(max_passes)).alias("limit"),
        _source_weight(weights).alias("weight"),
    )
    saturation_order = [F.try_divide(limit, weight).asc_nulls_last(), "rank"]
    sources = with_running_aggregates(
        sources, [], saturation_order, limits=(F.sum, limit), weights=(F.sum, weight)
    )
    remaining_words = F.col("budget") - F.col("limits") + limit
    remaining_weight = F.col("weights_overall") - F.col("weights") + weight
    level = F.when(weight > 0, remaining_words / remaining_weight).otherwise(0.0)
    return with_running_aggregates(sources, [], ["rank"], level=(F.max, level)).select(
        "queue",
        "queue.source",
        "rank",
        "source_size",
        "budget",
        F.least(limit, weight * F.col("level_overall")).alias("target"),
    )


def _source_weight(weights: Weights) -> Column:
    if isinstance(weights, Mapping):
        source = F.col("queue.source")
        cases = (
            F.when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        return F.coalesce(*cases, F.lit(0.0))
    weight_index = ((F.col("rank") - 1) % len(weights)).cast("int")
    return F.lit([float(value) for value in weights])[weight_index]
