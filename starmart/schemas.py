"""Declared schemas and column maps of the raw inputs and the published lake.

Declaring the schemas avoids an inference pass over every input file and keeps the
lake readable when a table or partition is empty.
"""

from __future__ import annotations

from pyspark.sql import types as T

D = T.DoubleType()
S = T.StringType()
I = T.IntegerType()
L = T.LongType()

# The 28 columns of a delivered arrival record file, in file order.
RECORD_COLUMNS: list[tuple[str, T.DataType]] = [
    ("cicid", D), ("i94yr", D), ("i94mon", D), ("i94cit", D), ("i94res", D),
    ("i94port", S), ("arrdate", D), ("i94mode", D), ("i94addr", S), ("depdate", D),
    ("i94bir", D), ("i94visa", D), ("count", D), ("dtadfile", S), ("visapost", S),
    ("occup", S), ("entdepa", S), ("entdepd", S), ("entdepu", S), ("matflag", S),
    ("biryear", D), ("dtaddto", S), ("gender", S), ("insnum", S), ("airline", S),
    ("admnum", D), ("fltno", S), ("visatype", S),
]
RECORD_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RECORD_COLUMNS])

# Captured records carry the delivery file name and the landing time as well.
ARRIVAL_RECORDS_SCHEMA = T.StructType(
    RECORD_SCHEMA.fields
    + [T.StructField("source_file", S, True), T.StructField("landed_at", T.TimestampType(), True)]
)

# Record columns the fact does not keep: almost always empty or purely administrative.
FACT_DROPPED = ["occup", "entdepu", "insnum", "dtadfile", "dtaddto", "visapost"]
FACT_SOURCE_COLUMNS = [n for n, _ in RECORD_COLUMNS if n not in FACT_DROPPED]

# Raw name -> fact name.  Columns not listed keep their names (count, gender, airline).
FACT_RENAMES = {
    "cicid": "record_id", "i94yr": "entry_year", "i94mon": "entry_month",
    "i94cit": "country_citizenship", "i94res": "country_residence", "i94port": "port_of_entry",
    "arrdate": "arrival_date", "i94mode": "mode_of_entry", "i94addr": "state_code",
    "depdate": "departure_date", "i94bir": "age", "i94visa": "visa_category",
    "entdepa": "arrival_flag", "entdepd": "departure_flag", "matflag": "match_flag",
    "biryear": "birth_year", "admnum": "admission_number", "fltno": "flight_number",
    "visatype": "visa_type",
}
# Raw numeric columns truncated to whole numbers, with their target type.
FACT_WHOLE_NUMBERS = {
    "cicid": "bigint", "i94yr": "int", "i94mon": "int", "i94cit": "int", "i94res": "int",
    "i94mode": "int", "i94bir": "int", "i94visa": "int", "count": "int", "biryear": "int",
    "admnum": "bigint",
}
# Raw day-number columns turned into dates.
FACT_DATES = ["arrdate", "depdate"]

FACT_SCHEMA = T.StructType([
    T.StructField("record_id", L), T.StructField("entry_year", I), T.StructField("entry_month", I),
    T.StructField("country_citizenship", I), T.StructField("country_residence", I),
    T.StructField("port_of_entry", S), T.StructField("arrival_date", T.DateType()),
    T.StructField("mode_of_entry", I), T.StructField("state_code", S),
    T.StructField("departure_date", T.DateType()), T.StructField("age", I),
    T.StructField("visa_category", I), T.StructField("count", I),
    T.StructField("arrival_flag", S), T.StructField("departure_flag", S),
    T.StructField("match_flag", S), T.StructField("birth_year", I), T.StructField("gender", S),
    T.StructField("airline", S), T.StructField("admission_number", L),
    T.StructField("flight_number", S), T.StructField("visa_type", S),
])
FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]

AIRPORT_CODES_SCHEMA = T.StructType([
    T.StructField("ident", S), T.StructField("type", S), T.StructField("name", S),
    T.StructField("elevation_ft", I), T.StructField("iso_country", S),
    T.StructField("iso_region", S), T.StructField("municipality", S),
    T.StructField("gps_code", S), T.StructField("iata_code", S),
    T.StructField("local_code", S), T.StructField("coordinates", S),
])

CITY_DEMOGRAPHICS_SCHEMA = T.StructType([
    T.StructField("city", S), T.StructField("state", S), T.StructField("median_age", D),
    T.StructField("male_population", D), T.StructField("female_population", D),
    T.StructField("total_population", I), T.StructField("number_of_veterans", D),
    T.StructField("foreign_born", D), T.StructField("average_household_size", D),
    T.StructField("state_code", S), T.StructField("race", S), T.StructField("count", I),
])

LABEL_SOURCE_SCHEMA = T.StructType([T.StructField("line_no", L), T.StructField("line", S)])

VISA_DIM_SCHEMA = T.StructType([T.StructField("visa_category_id", I), T.StructField("visa_category_name", S)])
COUNTRY_DIM_SCHEMA = T.StructType([T.StructField("country_id", I), T.StructField("country_name", S)])
PORTS_DIM_SCHEMA = T.StructType([T.StructField("port_id", S), T.StructField("port_name", S)])
US_STATES_DIM_SCHEMA = T.StructType([T.StructField("us_state_id", S), T.StructField("us_state_name", S)])

US_AIRPORTS_DIM_SCHEMA = T.StructType(
    [f for f in AIRPORT_CODES_SCHEMA.fields if f.name != "iso_region"] + [T.StructField("state_code", S)]
)

CALENDAR_DIM_SCHEMA = T.StructType([
    T.StructField("calendar_date", T.DateType()), T.StructField("arrival_day", I),
    T.StructField("arrival_week", I), T.StructField("arrival_month", I),
    T.StructField("arrival_year", I), T.StructField("arrival_weekday", I),
    T.StructField("calendar_id", L),
])

DEMOGRAPHICS_DIM_SCHEMA = T.StructType([
    T.StructField("city", S), T.StructField("state", S), T.StructField("median_age", D),
    T.StructField("male_population", I), T.StructField("female_population", I),
    T.StructField("total_population", I), T.StructField("number_veterans", I),
    T.StructField("foreign_born", I), T.StructField("average_household_size", D),
    T.StructField("state_code", S), T.StructField("race", S), T.StructField("count", I),
    T.StructField("record_id", L),
])

# Demographics: header name -> dimension name.
DEMOGRAPHICS_RENAMES = {"number_of_veterans": "number_veterans"}
DEMOGRAPHICS_WHOLE_NUMBERS = ["male_population", "female_population", "number_veterans", "foreign_born"]
