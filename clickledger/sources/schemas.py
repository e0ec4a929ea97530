"""Schemas of all tables that the library reads."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INSTANT = TimestampType()
MONEY = DoubleType()

PERSONAL_COLUMNS = (
    "email",
    "first_name",
    "last_name",
    "city",
    "state",
    "country",
    "zip_code",
)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "trials": _schema(
        event_id=TEXT, user_id=TEXT, trial_started_at=INSTANT, loaded_at=INSTANT
    ),
    "payments": _schema(
        payment_id=TEXT,
        user_id=TEXT,
        payment_at=INSTANT,
        amount=MONEY,
        payment_type=TEXT,
        payment_source=TEXT,
        payment_status=TEXT,
        billing_frequency=TEXT,
        plan_code=TEXT,
        loaded_at=INSTANT,
    ),
    "user_profiles": _schema(
        user_id=TEXT,
        conversion_gclid=TEXT,
        conversion_msclkid=TEXT,
        **dict.fromkeys(PERSONAL_COLUMNS, TEXT),
    ),
    "attribution": _schema(
        user_id=TEXT, first_touch_gclid=TEXT, first_touch_msclkid=TEXT
    ),
    "ledger": _schema(
        event_id=TEXT,
        event_type=TEXT,
        platform=TEXT,
        click_id=TEXT,
        conversion_time=INSTANT,
        conversion_value=MONEY,
        conversion_action=TEXT,
        currency_code=TEXT,
        status=TEXT,
        api_response=TEXT,
        error_message=TEXT,
        original_event_id=TEXT,
        user_id=TEXT,
        sent_at=INSTANT,
        created_at=INSTANT,
    ),
    "action_catalog": _schema(resource_name=TEXT, action_name=TEXT),
    "upload_items": _schema(
        batch_id=LongType(),
        idx=IntegerType(),
        platform=TEXT,
        event_id=TEXT,
        event_type=TEXT,
        user_id=TEXT,
        click_id=TEXT,
        conversion_time=INSTANT,
        conversion_value=MONEY,
        conversion_action=TEXT,
        original_event_id=TEXT,
        requested_at=INSTANT,
    ),
    "upload_responses": _schema(
        batch_id=LongType(),
        platform=TEXT,
        kind=TEXT,
        http_status=IntegerType(),
        body=TEXT,
        timed_out=BooleanType(),
        exception_text=TEXT,
        received_at=INSTANT,
    ),
}

LEDGER_COLUMNS = tuple(SCHEMAS["ledger"].fieldNames())
REQUIRED_LEDGER_COLUMNS = (
    "event_id",
    "event_type",
    "platform",
    "conversion_time",
    "status",
)
