"""Schemas of the source tables.

Prices, flags and JSON documents arrive as strings. Timestamps are timezone-naive and represent UTC.
The only unique keys are ``contracts.id``, ``flow_contracts.flow_contract_id``,
``code_lists.code_id``, ``organizations.id_organization`` and ``credit_accounts.id_account``;
``attendances`` rows that share an id are exact duplicates. Any other column may contain nulls,
duplicates or orphaned references.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_STRING = StringType()
_LONG = LongType()
_DATE = DateType()
_TIMESTAMP_NTZ = TimestampNTZType()


def _table(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


SCHEMAS = {
    "companies": _table(company_id=_STRING, json=_STRING, company_contracts=_STRING),
    "reservations": _table(
        reservation_id=_LONG,
        company_id=_STRING,
        user_id=_STRING,
        booking_engine=_STRING,
        id_pixel_event=_STRING,
        reservation_date=_TIMESTAMP_NTZ,
        created_at=_TIMESTAMP_NTZ,
        total_price=_STRING,
        total_price_brl=_STRING,
    ),
    "daily_indicators": _table(
        company_id=_STRING,
        grouped_date=_DATE,
        count_site=_LONG,
        count_whatsapp=_LONG,
        count_voice=_LONG,
        count_instagram=_LONG,
        count_facebook=_LONG,
        count_email=_LONG,
        count_booking=_LONG,
        count_expedia=_LONG,
        count_tiktok=_LONG,
        count_human=_LONG,
    ),
    "contracts": _table(
        id=_LONG,
        company_id=_STRING,
        flow_contract_id=_LONG,
        approved=_STRING,
        churn=_STRING,
        has_flow=_STRING,
        churned_at=_TIMESTAMP_NTZ,
        business_name=_STRING,
        company_name=_STRING,
        cnpj=_STRING,
        country_id=_LONG,
    ),
    "flow_contracts": _table(
        flow_contract_id=_LONG,
        pricing_plan_id=_LONG,
        approved_at=_TIMESTAMP_NTZ,
        churned=_STRING,
        churned_at=_TIMESTAMP_NTZ,
    ),
    "code_lists": _table(code_id=_LONG, kind=_STRING, name=_STRING, initials=_STRING),
    "organizations": _table(
        id_organization=_LONG,
        id_partner=_LONG,
        status=_STRING,
        name_i18n=_STRING,
        ids_external_partner=_STRING,
        configuration=_STRING,
    ),
    "flow_events": _table(
        id_organization=_LONG,
        kind=_STRING,
        created_at=_TIMESTAMP_NTZ,
        status=_STRING,
        id_app_event=_LONG,
    ),
    "attendances": _table(attendance_id=_LONG, created_at=_TIMESTAMP_NTZ),
    "attendance_conversations": _table(
        attendance_id=_LONG, company_id=_STRING, contact_channel_id=_LONG
    ),
    "credit_accounts": _table(id_account=_LONG, external_ids=_STRING),
    "wallets": _table(
        id_account=_LONG,
        id_wallet_type=_LONG,
        status=_STRING,
        created_at=_TIMESTAMP_NTZ,
    ),
}
