"""Input tables of the lake jobs, one Parquet dataset per table under an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ARRIVAL_RECORDS = "arrival_records"
LABEL_SOURCE = "label_source"
AIRPORT_CODES = "airport_codes"
CITY_DEMOGRAPHICS = "city_demographics"


def read_input(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``input_dir``."""
    return spark.read.parquet(f"{input_dir.rstrip('/')}/{name}.parquet")
