"""Input table schemas and the categorical values referenced by jobs."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Transaction types referenced explicitly by the analyses. All other types are read from the data.
PAYMENT = "PAYMENT"
TRANSFER = "TRANSFER"
CASH_OUT = "CASH_OUT"
OUTFLOW_TYPES = (TRANSFER, CASH_OUT)

# Complaint products related to payment accounts.
IN_SCOPE_PRODUCTS = ("Checking or savings account", "Credit card")

# Economic indicator series IDs: consumer price index, unemployment rate (percent) and US dollars per euro.
CPI = "CPIAUCSL"
UNEMPLOYMENT = "UNRATE"
USD_PER_EUR = "DEXUSEU"
INDICATOR_SERIES = (CPI, UNEMPLOYMENT, USD_PER_EUR)


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


CSV_RECORDS = _build_schema(
    file_name=StringType(), record_no=LongType(), record_text=StringType()
)

FILE_REGISTER = _build_schema(
    file_name=StringType(),
    checksum=LongType(),
    file_no=LongType(),
    delivery_no=IntegerType(),
)

PAYMENT_VALUES = _build_schema(
    step=IntegerType(),
    type=StringType(),
    amount=DoubleType(),
    name_orig=StringType(),
    old_balance_org=DoubleType(),
    new_balance_org=DoubleType(),
    name_dest=StringType(),
    old_balance_dest=DoubleType(),
    new_balance_dest=DoubleType(),
    is_fraud=IntegerType(),
    is_flagged_fraud=IntegerType(),
)

PAYMENTS = StructType([*_build_schema(payment_id=LongType()), *PAYMENT_VALUES])
REJECTED_PAYMENTS = StructType([*PAYMENTS, *_build_schema(reject_reason=StringType())])

COMPLAINTS = _build_schema(
    complaint_id=LongType(),
    date_received=DateType(),
    product=StringType(),
    sub_product=StringType(),
    issue=StringType(),
    company=StringType(),
    state=StringType(),
    resolution=StringType(),
)

COMPLAINT_UPDATES = StructType(
    [*_build_schema(update_id=LongType(), updated_at=TimestampNTZType()), *COMPLAINTS]
)
COMPLAINT_VERSIONS = _build_schema(
    complaint_id=LongType(), updated_at=TimestampNTZType(), update_id=LongType()
)

OBSERVATIONS = _build_schema(
    series_id=StringType(), obs_date=DateType(), obs_value=DoubleType()
)

TOTALS = _build_schema(
    step=IntegerType(),
    type_name=StringType(),
    transaction_count=LongType(),
    total_amount=DoubleType(),
    fraud_count=LongType(),
)

STORED_FACTS = _build_schema(
    transaction_id=LongType(),
    step=IntegerType(),
    transaction_type_id=LongType(),
    amount=DoubleType(),
    sender_account_id=LongType(),
    receiver_account_id=LongType(),
    is_fraud=BooleanType(),
    is_flagged_fraud=BooleanType(),
    old_balance_sender=DoubleType(),
    new_balance_sender=DoubleType(),
    old_balance_receiver=DoubleType(),
    new_balance_receiver=DoubleType(),
)
# Appended facts include the source payment_id. The column is null for older facts.
FACTS_WITH_PAYMENT_ID = StructType(
    [*STORED_FACTS, *_build_schema(payment_id=LongType())]
)
STORED_ACCOUNTS = _build_schema(id=LongType(), name=StringType())
STORED_TYPES = _build_schema(id=LongType(), type_name=StringType())
STORED_STEPS = _build_schema(step=IntegerType())

# Output schemas of a warehouse load, where they differ from the stored schemas above.
_FEATURES = _build_schema(log_amount=DoubleType(), balance_drain=DoubleType())
FACTS = StructType([*FACTS_WITH_PAYMENT_ID[:4], *_FEATURES, *FACTS_WITH_PAYMENT_ID[4:]])
TYPE_DIMENSION = _build_schema(id=IntegerType(), type_name=StringType())
TIME_DIMENSION = _build_schema(
    step=IntegerType(),
    sim_day=IntegerType(),
    sim_week=IntegerType(),
    hour_of_day=IntegerType(),
)
