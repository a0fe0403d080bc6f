"""Reading the named input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.session import prepare_session

GROCERY_TRANSACTIONS = "grocery_transactions"
RAW_GROCERY_TRANSACTIONS = "raw_grocery_transactions"
RAW_REGION_TRANSACTIONS = "raw_region_transactions"
GROCERY_JSON_RECORDS = "grocery_json_records"
INGEST_CONFIG = "ingest_config"
CHECK_DECLARATIONS = "check_declarations"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table of ``tables_dir`` (stored as ``<name>.parquet``)."""
    prepare_session(spark)
    return spark.read.parquet(table_path(tables_dir, name))
