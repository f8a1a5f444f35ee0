"""Web chat, WhatsApp and voice activation dates per company."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lodgemart.entities.usage import get_activation_dates
from lodgemart.marts.mart import ASCENDING, Mart
from lodgemart.sources import Source, read

# Maps each channel to its output column.
ACTIVATION_DATE_COLUMNS = {
    "site": "ia_activation_date",
    "whatsapp": "whatsapp_activation_date",
    "voice": "voip_phone_activation_date",
}


def channel_activation_dates(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish each company's web chat, WhatsApp and voice activation dates.

    A channel is activated on the first date its cumulative conversation count reaches seven, even
    if a later correction brings the total back below seven.
    """
    return MART.publish(spark, source, target, database=database)


def build(spark: SparkSession, source: Source, _run_date: date) -> DataFrame:
    """Build the channel activation mart."""
    activation_dates = get_activation_dates(
        read(spark, source, "daily_indicators")
    ).withColumnsRenamed(ACTIVATION_DATE_COLUMNS)
    # A global sort samples its input first. This small shuffle avoids computing the window twice.
    return activation_dates.hint("rebalance", "company_id")


MART = Mart("channel_activation_dates", build, {"company_id": ASCENDING})
