"""Prepaid credits that pay for a company's WhatsApp messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgemart.functions.dates import day_of
from lodgemart.functions.json import first_entry, scalar

# The wallet type that holds prepaid message credits.
MESSAGE_CREDITS = 2


def get_first_credit_dates(wallets: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each company's earliest active message wallet date as ``first_day``; null if undated.

    Each account is attributed to the first company in its ``external_ids``.
    """
    first_wallet_times = (
        wallets.filter(
            (F.col("id_wallet_type") == MESSAGE_CREDITS) & (F.col("status") == "active")
        )
        .groupBy("id_account")
        .agg(F.min("created_at").alias("opened_at"))
    )
    return (
        first_wallet_times.join(accounts, "id_account")
        .withColumn("company_id", scalar(first_entry("external_ids")))
        .groupBy("company_id")
        .agg(day_of(F.min("opened_at")).alias("first_day"))
    )
