"""Entry points of the single operators, each applied to the input tables it serves.

These run one operator over whole input tables (or what Spark derives from them),
so each can be checked and timed on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.casts import whole_number
from starmart.functions.dates import date_parts as _date_parts
from starmart.functions.dates import sas_days_to_date as _sas_days_to_date
from starmart.functions.text import normalize_label as _normalize_label
from starmart.functions.text import strip_region_prefix as _strip_region_prefix
from starmart.operators import cleaning, profiling, quality
from starmart.operators.keys import surrogate_key as _surrogate_key
from starmart.plans import labels, lake, model
from starmart.session import run_dir
from starmart.sources.lake import read_table, table_path, write_table
from starmart.sources.tables import AIRPORT_CODES, ARRIVAL_RECORDS, CITY_DEMOGRAPHICS, LABEL_SOURCE, read_input

RECORD_NAMES = [c for c, _ in schemas.RECORD_COLUMNS]


def _raw(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_input(spark, input_dir, ARRIVAL_RECORDS)


def _records(spark: SparkSession, input_dir: str) -> DataFrame:
    return _raw(spark, input_dir).select(*RECORD_NAMES)


def _fact(spark: SparkSession, input_dir: str) -> DataFrame:
    return model.immigration_fact(_raw(spark, input_dir))


# --- scans and sinks ------------------------------------------------------------------


def scan_label_block(spark: SparkSession, input_dir: str, marker: str = "I94CIT") -> DataFrame:
    """One code list as ``(position, code, label)``."""
    return labels.extract_label_list(read_input(spark, input_dir, LABEL_SOURCE), marker)


def lookup_from_pairs(spark: SparkSession, input_dir: str) -> DataFrame:
    """The port code list as a two-column lookup ``(port_id, port_name)``."""
    pairs = labels.label_pairs(read_input(spark, input_dir, LABEL_SOURCE), "I94PORT")
    return labels.lookup_from_pairs(pairs, "port_id", "port_name")


def scan_parquet(spark: SparkSession, input_dir: str) -> DataFrame:
    """The fact written to the lake and read back whole with its declared schema."""
    root = run_dir(spark, "lake")
    write_table(_fact(spark, input_dir), table_path(root, "immigration_fact"), ["visa_category"])
    return read_table(spark, table_path(root, "immigration_fact"), schemas.FACT_SCHEMA)


def scan_parquet_partition(spark: SparkSession, input_dir: str, category: int = 2) -> DataFrame:
    """One visa-category partition of the written fact; only its files are read."""
    root = run_dir(spark, "lake")
    write_table(_fact(spark, input_dir), table_path(root, "immigration_fact"), ["visa_category"])
    return lake.read_fact_partition(spark, root, category)


def sink_parquet_overwrite(spark: SparkSession, input_dir: str) -> DataFrame:
    """The state list written twice to the same table; the second write replaces the first."""
    root = run_dir(spark, "lake")
    dim = labels.us_states_dim(read_input(spark, input_dir, LABEL_SOURCE))
    path = table_path(root, "us_states_dim")
    write_table(dim, path)
    write_table(dim, path)
    return read_table(spark, path, schemas.US_STATES_DIM_SCHEMA)


def sink_parquet_partitioned(spark: SparkSession, input_dir: str) -> DataFrame:
    """The fact written with one folder per visa category (NULL included) and read back."""
    root = run_dir(spark, "lake")
    path = table_path(root, "immigration_fact")
    write_table(_fact(spark, input_dir), path, ["visa_category"])
    return read_table(spark, path, schemas.FACT_SCHEMA)


# --- projections, filters and cleaning --------------------------------------------------


def drop_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Arrival records without the six columns the fact does not keep."""
    return cleaning.drop_columns(_raw(spark, input_dir), schemas.FACT_DROPPED)


def drop_empty_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Record columns of the arrival records without rows in which every value is missing."""
    return cleaning.drop_empty_rows(_records(spark, input_dir))


def clean_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Record columns without the six dropped columns, then without rows left empty."""
    return cleaning.clean_table(_records(spark, input_dir), schemas.FACT_DROPPED, "arrival_records")


def rename_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Arrival records with the fact's column names, values unchanged."""
    return cleaning.rename_columns(_raw(spark, input_dir), schemas.FACT_RENAMES)


def filter_eq_not_null(spark: SparkSession, input_dir: str) -> DataFrame:
    """Airports in the home country (exact, case-sensitive) that have an IATA code."""
    airports = read_input(spark, input_dir, AIRPORT_CODES)
    return airports.where((F.col("iso_country") == "US") & F.col("iata_code").isNotNull())


# --- aggregations and profiling ---------------------------------------------------------


def table_shape(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rows and columns of each input table."""
    parts = [
        profiling.table_shape(read_input(spark, input_dir, name)).select(
            F.lit(name).alias("table_name"), "rows", "columns"
        )
        for name in (ARRIVAL_RECORDS, LABEL_SOURCE, AIRPORT_CODES, CITY_DEMOGRAPHICS)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def distinct_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Distinct arrival dates of the fact, NULL included."""
    return cleaning.distinct_values(_fact(spark, input_dir), "arrival_date")


def duplicate_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Record ids of the fact held by more than one row, with their row counts."""
    return quality.duplicate_keys(_fact(spark, input_dir), ["record_id"])


def union_all(spark: SparkSession, input_dir: str) -> DataFrame:
    """Distinct arrival dates followed by distinct departure dates, repeats kept."""
    fact = _fact(spark, input_dir)
    return cleaning.union_all(
        cleaning.distinct_values(fact, "arrival_date"),
        cleaning.distinct_values(fact, "departure_date"),
    ).withColumnRenamed("arrival_date", "calendar_date")


# --- scalar functions ---------------------------------------------------------------------


def sas_days_to_date(spark: SparkSession, input_dir: str) -> DataFrame:
    """Arrival and departure day numbers with the dates they stand for."""
    return _raw(spark, input_dir).select(
        "cicid", "arrdate", "depdate",
        _sas_days_to_date("arrdate").alias("arrival_date"), _sas_days_to_date("depdate").alias("departure_date"),
    )


def cast_numeric_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """The eleven numeric record columns truncated to whole numbers (out of range gives NULL)."""
    return _raw(spark, input_dir).select(
        *[whole_number(c, t).alias(c) for c, t in schemas.FACT_WHOLE_NUMBERS.items()]
    )


def cast_code_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Country codes of the code list as text and parsed as whole numbers."""
    pairs = labels.label_pairs(read_input(spark, input_dir, LABEL_SOURCE), "I94CIT")
    return pairs.select("code", whole_number(F.trim("code"), "int").alias("code_int"))


def date_parts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each distinct arrival date with its day, ISO week, month, year and weekday."""
    dates = cleaning.distinct_values(_fact(spark, input_dir), "arrival_date")
    return dates.select("arrival_date", *[v.alias(k) for k, v in _date_parts("arrival_date").items()])


def strip_region_prefix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each airport's region code with every ``US-`` removed."""
    airports = read_input(spark, input_dir, AIRPORT_CODES)
    return airports.select("ident", "iso_region", _strip_region_prefix("iso_region").alias("state_code"))


def split_label_line(spark: SparkSession, input_dir: str, marker: str = "I94PORT") -> DataFrame:
    """Kept lines of one code list split into code and label, before the label's comma rule."""
    return labels.split_label_lines(labels.label_span(read_input(spark, input_dir, LABEL_SOURCE), marker))


def normalize_label(spark: SparkSession, input_dir: str, marker: str = "I94PORT") -> DataFrame:
    """Labels of one code list before and after the comma rule."""
    split = labels.split_label_lines(labels.label_span(read_input(spark, input_dir, LABEL_SOURCE), marker))
    return split.select("line_no", "raw_label", _normalize_label("raw_label").alias("label"))


def surrogate_key(spark: SparkSession, input_dir: str) -> DataFrame:
    """City demographics numbered from 1 by state code, city, race and the other columns.

    The order covers every column, so the ids repeat on every run.
    """
    demo = read_input(spark, input_dir, CITY_DEMOGRAPHICS)
    order = ["state_code", "city", "race"] + [c for c in demo.columns if c not in ("state_code", "city", "race")]
    return _surrogate_key(demo, order, "record_id")


# --- checks -------------------------------------------------------------------------------


def check_not_empty(spark: SparkSession, input_dir: str) -> DataFrame:
    """The not-empty check of the fact."""
    return quality.table_checks(_fact(spark, input_dir), "immigration_fact", "record_id").where(
        F.col("check_name") == "not_empty"
    )


def check_unique_key(spark: SparkSession, input_dir: str) -> DataFrame:
    """The unique-key check of the fact on ``record_id``."""
    return quality.table_checks(_fact(spark, input_dir), "immigration_fact", "record_id").where(
        F.col("check_name") == "unique_key"
    )


# --- Reference SQL (DuckDB) ----------------------------------------------------------------

_RECORDS = ", ".join(RECORD_NAMES)
_FACT_SQL = model.IMMIGRATION_FACT_SQL

DROP_COLUMNS_SQL = "SELECT * EXCLUDE (occup, entdepu, insnum, dtadfile, dtaddto, visapost) FROM arrival_records"
DROP_EMPTY_ROWS_SQL = (
    f"SELECT {_RECORDS} FROM arrival_records WHERE NOT ("
    + " AND ".join(
        f"({c} IS NULL OR isnan({c}))" if t.simpleString() == "double" else f"{c} IS NULL" for c, t in schemas.RECORD_COLUMNS
    )
    + ")"
)
CLEAN_TABLE_SQL = (
    "SELECT " + ", ".join(model.FACT_SOURCE_COLUMNS) + " FROM arrival_records WHERE NOT ("
    + " AND ".join(
        f"({c} IS NULL OR isnan({c}))" if t.simpleString() == "double" else f"{c} IS NULL"
        for c, t in schemas.RECORD_COLUMNS if c in model.FACT_SOURCE_COLUMNS
    )
    + ")"
)
RENAME_COLUMNS_SQL = "SELECT " + ", ".join(
    f"{c} AS {schemas.FACT_RENAMES.get(c, c)}" for c in [f.name for f in schemas.ARRIVAL_RECORDS_SCHEMA.fields]
) + " FROM arrival_records"
FILTER_EQ_NOT_NULL_SQL = "SELECT * FROM airport_codes WHERE iso_country = 'US' AND iata_code IS NOT NULL"
TABLE_SHAPE_SQL = """
SELECT 'arrival_records' AS table_name, count(*) AS rows, 30 AS columns FROM arrival_records
UNION ALL SELECT 'label_source', count(*), 2 FROM label_source
UNION ALL SELECT 'airport_codes', count(*), 11 FROM airport_codes
UNION ALL SELECT 'city_demographics', count(*), 12 FROM city_demographics"""
DISTINCT_VALUES_SQL = f"SELECT DISTINCT arrival_date FROM ({_FACT_SQL})"
DUPLICATE_KEYS_SQL = f"SELECT record_id, count(*) AS n_rows FROM ({_FACT_SQL}) GROUP BY record_id HAVING count(*) > 1"
UNION_ALL_SQL = (
    f"SELECT DISTINCT arrival_date AS calendar_date FROM ({_FACT_SQL}) "
    f"UNION ALL SELECT DISTINCT departure_date FROM ({_FACT_SQL})"
)
SAS_DAYS_TO_DATE_SQL = """
SELECT cicid, arrdate, depdate,
  CASE WHEN arrdate <> 0 THEN DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER) END AS arrival_date,
  CASE WHEN depdate <> 0 THEN DATE '1960-01-01' + TRY_CAST(trunc(depdate) AS INTEGER) END AS departure_date
FROM arrival_records"""
CAST_NUMERIC_COLUMNS_SQL = "SELECT " + ", ".join(
    f"TRY_CAST(trunc({c}) AS {'BIGINT' if t == 'bigint' else 'INTEGER'}) AS {c}" for c, t in schemas.FACT_WHOLE_NUMBERS.items()
) + " FROM arrival_records"
CAST_CODE_KEYS_SQL = f"SELECT code, TRY_CAST(trim(code) AS INTEGER) AS code_int FROM ({labels.label_list_sql('I94CIT')})"
DATE_PARTS_SQL = f"""
SELECT arrival_date, CAST(day(arrival_date) AS INTEGER) AS arrival_day, CAST(weekofyear(arrival_date) AS INTEGER) AS arrival_week,
  CAST(month(arrival_date) AS INTEGER) AS arrival_month, CAST(year(arrival_date) AS INTEGER) AS arrival_year,
  CAST(dayofweek(arrival_date) + 1 AS INTEGER) AS arrival_weekday
FROM (SELECT DISTINCT arrival_date FROM ({_FACT_SQL}))"""
STRIP_REGION_PREFIX_SQL = "SELECT ident, iso_region, replace(iso_region, 'US-', '') AS state_code FROM airport_codes"
SCAN_LABEL_BLOCK_SQL = labels.label_list_sql("I94CIT")
LOOKUP_FROM_PAIRS_SQL = labels.PORTS_DIM_SQL
CHECK_NOT_EMPTY_SQL = f"""
SELECT 'immigration_fact' AS table_name, 'not_empty' AS check_name, count(*) AS observed, count(*) > 0 AS passed
FROM ({_FACT_SQL})"""
CHECK_UNIQUE_KEY_SQL = f"""
SELECT 'immigration_fact' AS table_name, 'unique_key' AS check_name, count(*) AS observed, count(*) = 0 AS passed
FROM (SELECT record_id FROM ({_FACT_SQL}) GROUP BY record_id HAVING count(*) > 1)"""
SURROGATE_KEY_SQL = """
SELECT *, row_number() OVER (ORDER BY state_code NULLS FIRST, city NULLS FIRST, race NULLS FIRST, state NULLS FIRST,
  median_age NULLS FIRST, male_population NULLS FIRST, female_population NULLS FIRST, total_population NULLS FIRST,
  number_of_veterans NULLS FIRST, foreign_born NULLS FIRST, average_household_size NULLS FIRST, count NULLS FIRST) AS record_id
FROM city_demographics"""
