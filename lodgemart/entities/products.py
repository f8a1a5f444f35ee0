"""First-use dates per company for each of the six products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.entities.chats import chat_product, get_first_chat_dates
from lodgemart.entities.credits import get_first_credit_dates
from lodgemart.entities.flow import get_product_usage
from lodgemart.entities.usage import get_first_call_dates
from lodgemart.functions.dates import day_of
from lodgemart.operators.rows import union_all
from lodgemart.sources import Source, read

# The published names of the two products that are neither a chat channel nor part of Flow.
VOICE_PRODUCT = "Voip"
CREDITS_PRODUCT = "WhatsApp Credits"


def get_first_product_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ``first_day`` per ``company_id`` and ``product`` in use; null if undated."""
    calls = get_first_call_dates(read(spark, source, "daily_indicators"))
    flow = get_product_usage(
        read(spark, source, "flow_events"), read(spark, source, "organizations")
    )
    prepaid_credits = get_first_credit_dates(
        read(spark, source, "wallets"), read(spark, source, "credit_accounts")
    )
    product_dfs = [
        get_first_chat_dates(spark, source).withColumn("product", chat_product()),
        calls.withColumn("product", F.lit(VOICE_PRODUCT)),
        flow.withColumn("first_day", day_of("activated_at")),
        prepaid_credits.withColumn("product", F.lit(CREDITS_PRODUCT)),
    ]
    return union_all(
        df.select("company_id", "product", "first_day") for df in product_dfs
    )
