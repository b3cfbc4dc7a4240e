"""Explicit schemas and keys for incoming and stored data. Schemas are never inferred from files."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
SMALLINT = ShortType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()
AMOUNT = DecimalType(18, 6)
COST = DecimalType(20, 6)
MONEY_SUM = DecimalType(38, 6)


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by `columns`."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


FACT_KEY = ["transaction_id", "transaction_date"]
RUN_KEY = ["model_version", "scored_at"]
SCORE_KEY = FACT_KEY + RUN_KEY
# Payment files have no transaction id, so these columns form the natural key.
PAYMENT_KEY = ["time_seconds", "customer_id", "amount"]

# Order matters: a category's index is its encoded value as a model feature.
TRANSACTION_TYPES = ("B2C", "B2B")
CUSTOMER_TYPES = ("EXPAT", "LOCAL")

COMPONENTS = [f"v{number}" for number in range(1, 29)]

# The 39 columns of a payment file, in file order.
PAYMENT = build_schema(
    time_seconds=DOUBLE,
    **dict.fromkeys(COMPONENTS, DOUBLE),
    amount=AMOUNT,
    **{"class": SMALLINT},
    transaction_type=STRING,
    time_days=DOUBLE,
    geo_area=STRING,
    customer_id=BIGINT,
    customer_type=STRING,
    age=INT,
    is_3ds=SMALLINT,
    is_tokenized=SMALLINT,
)

# Header names of a payment file, where they differ from the column names.
_HEADER_OVERRIDES = {
    "time_seconds": "Time",
    **{name: name.upper() for name in COMPONENTS},
    "amount": "Amount",
    "class": "Class",
    "time_days": "Time_days",
    "is_3ds": "is_3DS",
}
PAYMENT_HEADERS = {name: _HEADER_OVERRIDES.get(name, name) for name in PAYMENT.names}

FACT_ID = build_schema(transaction_id=BIGINT, transaction_date=DATE)
RUN_ID = build_schema(model_version=STRING, scored_at=TIMESTAMP)
_RISK_FIELDS = build_schema(risk_score=DOUBLE, threshold_used=DOUBLE)
_DETECTOR_FIELDS = build_schema(
    iforest_score=DOUBLE, iforest_flag=BOOLEAN, lof_flag=BOOLEAN
)
_ALERT_FIELDS = build_schema(
    build_schema(created_at=TIMESTAMP),
    FACT_ID,
    alert_type=STRING,
    severity=SMALLINT,
    details=STRING,
)

GEO_AREA = build_schema(geo_area_id=BIGINT, geo_area_name=STRING)
CUSTOMER = build_schema(customer_id=BIGINT, customer_type=STRING, age=INT)
FACT = build_schema(
    transaction_id=BIGINT,
    time_seconds=DOUBLE,
    transaction_ts=TIMESTAMP,
    transaction_date=DATE,
    customer_id=BIGINT,
    geo_area_id=BIGINT,
    transaction_type=STRING,
    is_3ds=BOOLEAN,
    is_tokenized=BOOLEAN,
    amount=AMOUNT,
    **dict.fromkeys(COMPONENTS, DOUBLE),
    **{"class": SMALLINT},
)
MODEL_SCORE = build_schema(FACT_ID, RUN_ID, _RISK_FIELDS, flag_xgb=BOOLEAN)
ANOMALY_SCORE = build_schema(FACT_ID, RUN_ID, _DETECTOR_FIELDS)
ALERT = build_schema(build_schema(alert_id=BIGINT), _ALERT_FIELDS)
QUEUE = build_schema(
    queue_rank=INT,
    transaction_id=BIGINT,
    transaction_date=DATE,
    transaction_ts=TIMESTAMP,
    customer_id=BIGINT,
    geo_area_name=STRING,
    transaction_type=STRING,
    is_3ds=BOOLEAN,
    is_tokenized=BOOLEAN,
    amount=AMOUNT,
    risk_score=DOUBLE,
    expected_loss_aed=DOUBLE,
    model_version=STRING,
    scored_at=TIMESTAMP,
)

RAW_PAYMENT = build_schema(
    build_schema(source_row_id=BIGINT, delivery_date=DATE), PAYMENT
)
SCORING_PAYMENT = build_schema(build_schema(scoring_row_id=BIGINT), PAYMENT)
CSV_LINE = build_schema(file_id=BIGINT, line_no=BIGINT, line_text=STRING)
INCOMING_SCORE = build_schema(FACT_ID, RUN_ID, _RISK_FIELDS, _DETECTOR_FIELDS)
ALERT_REQUEST = build_schema(build_schema(request_id=BIGINT), _ALERT_FIELDS)
