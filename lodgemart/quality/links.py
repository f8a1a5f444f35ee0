"""Audit referential integrity and join fan-out between source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.functions.aggregates import total, sum_if_or_zero
from lodgemart.operators.rows import union_all
from lodgemart.sources import Source, read

# Child table, key column and parent table of each foreign key that the marts join on.
FOREIGN_KEYS = (
    ("reservations", "company_id", "companies"),
    ("daily_indicators", "company_id", "companies"),
    ("contracts", "company_id", "companies"),
    ("attendance_conversations", "company_id", "companies"),
    ("attendance_conversations", "attendance_id", "attendances"),
    ("contracts", "flow_contract_id", "flow_contracts"),
    ("flow_events", "id_organization", "organizations"),
    ("wallets", "id_account", "credit_accounts"),
)


def source_link_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count, per foreign key, the child rows that an inner join would drop or duplicate.

    Join sizes are derived from per-key row counts on each side, without running the joins.
    """
    return union_all(
        audit_foreign_key(
            read(spark, source, child), read(spark, source, parent), key
        ).select(F.lit(child).alias("child_table"), F.lit(key).alias("key_column"), "*")
        for child, key, parent in FOREIGN_KEYS
    )


def audit_foreign_key(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return one row of audit counts for two tables with a shared join key."""
    tagged_keys = child.select(key, F.lit(True).alias("is_child")).unionByName(
        parent.select(key, F.lit(False).alias("is_child"))
    )
    key_counts = tagged_keys.groupBy(key).agg(
        F.count_if("is_child").alias("children"),
        F.count_if(~F.col("is_child")).alias("parents"),
    )
    has_key = F.col(key).isNotNull()
    parent_count = F.col("parents")
    return key_counts.agg(
        total("children").alias("child_rows"),
        sum_if_or_zero(~has_key, "children").alias("null_keys"),
        sum_if_or_zero(has_key & (parent_count == 0), "children").alias("orphan_rows"),
        sum_if_or_zero(has_key & (parent_count > 1), "children").alias(
            "multiplied_rows"
        ),
        sum_if_or_zero(has_key, F.col("children") * parent_count).alias("joined_rows"),
    )
