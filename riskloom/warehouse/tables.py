"""The seven tables of the star schema."""

from riskloom import schemas
from riskloom.functions.money import with_risk_columns
from riskloom.schemas import BIGINT, BOOLEAN, COST, DATE, STRING, build_schema
from riskloom.warehouse.store import Table

STAGING = Table(
    "stg_transactions",
    build_schema(
        schemas.PAYMENT,
        file_id=BIGINT,
        file_name=STRING,
        line_id=BIGINT,
        line_no=BIGINT,
    ),
)
AREAS = Table("dim_geo_area", schemas.GEO_AREA, id_column="geo_area_id")

# `delivery_date`, `delivery_id`, `source_row_id` and `request_id` are lineage columns. They are null for
# rows imported from another warehouse.
CUSTOMERS = Table(
    "dim_customer",
    build_schema(schemas.CUSTOMER, delivery_date=DATE, source_row_id=BIGINT),
    key=("customer_id",),
)
FACTS = Table(
    "fact_transactions",
    build_schema(
        schemas.FACT,
        is_fraud=BOOLEAN,
        cost_if_fraud=COST,
        flag_over_50k=BOOLEAN,
        delivery_id=STRING,
        source_row_id=BIGINT,
    ),
    by_date=True,
    id_column="transaction_id",
    derive=with_risk_columns,
)
MODEL_SCORES = Table("model_scores", schemas.MODEL_SCORE, by_date=True)
ANOMALY_SCORES = Table("anomaly_scores", schemas.ANOMALY_SCORE, by_date=True)
ALERTS = Table(
    "alerts",
    build_schema(schemas.ALERT, request_id=BIGINT),
    by_date=True,
    id_column="alert_id",
)

FACT_CHILD_TABLES = (MODEL_SCORES, ANOMALY_SCORES, ALERTS)
STORED_TABLES = (AREAS, CUSTOMERS, FACTS, *FACT_CHILD_TABLES)
STAR_SCHEMA = (STAGING, *STORED_TABLES)
