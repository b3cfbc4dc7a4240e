"""Readers for a data folder, which holds one `NAME.parquet` file or folder per table."""

from pyspark.sql import DataFrame, SparkSession

from riskloom import schemas
from riskloom.config import COSTS, Costs
from riskloom.functions.money import with_risk_columns

SCHEMAS = {
    "raw_transactions": schemas.RAW_PAYMENT,
    "scoring_transactions": schemas.SCORING_PAYMENT,
    "transaction_csv_lines": schemas.CSV_LINE,
    "incoming_scores": schemas.INCOMING_SCORE,
    "incoming_alerts": schemas.ALERT_REQUEST,
    "deletion_requests": schemas.FACT_ID,
    "dim_geo_area": schemas.GEO_AREA,
    "dim_customer": schemas.CUSTOMER,
    "fact_transactions": schemas.FACT,
    "model_scores": schemas.MODEL_SCORE,
    "anomaly_scores": schemas.ANOMALY_SCORE,
    "alerts": schemas.ALERT,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_facts(spark: SparkSession, data_dir: str, costs: Costs = COSTS) -> DataFrame:
    """Read the fact table and add the derived risk columns."""
    return with_risk_columns(read_table(spark, data_dir, "fact_transactions"), costs)
