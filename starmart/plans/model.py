"""The arrivals star schema: fact, calendar, airports and demographics builders.

Builders return DataFrames and never write; the lake jobs decide where tables go.
Every builder is one projection or a small aggregate, so Catalyst collapses it into
the scan and prunes the columns a caller does not use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.casts import whole_number
from starmart.functions.dates import date_key, date_parts, sas_days_to_date
from starmart.functions.text import strip_region_prefix
from starmart.operators.dedupe import dedupe_by_key
from starmart.schemas import (
    DEMOGRAPHICS_RENAMES,
    DEMOGRAPHICS_WHOLE_NUMBERS,
    FACT_COLUMNS,
    FACT_DATES,
    FACT_RENAMES,
    FACT_SOURCE_COLUMNS,
    FACT_WHOLE_NUMBERS,
)

_FACT_NAME_TO_RAW = {FACT_RENAMES.get(c, c): c for c in FACT_SOURCE_COLUMNS}


def fact_expr(raw_name: str) -> Column:
    """The fact column derived from one raw record column, named as in the fact."""
    c = F.col(raw_name)
    if raw_name in FACT_DATES:
        out = sas_days_to_date(c)
    elif raw_name in FACT_WHOLE_NUMBERS:
        out = whole_number(c, FACT_WHOLE_NUMBERS[raw_name])
    else:
        out = c
    return out.alias(FACT_RENAMES.get(raw_name, raw_name))


def fact_not_empty(raw_columns: list[str] | None = None) -> Column:
    """True when at least one kept record column holds a value (NaN counts as missing)."""
    cols = raw_columns or FACT_SOURCE_COLUMNS
    parts = []
    for c in cols:
        v = F.col(c)
        if c in FACT_DATES or c in FACT_WHOLE_NUMBERS:
            parts.append(v.isNotNull() & ~F.isnan(v))
        else:
            parts.append(v.isNotNull())
    out = parts[0]
    for p in parts[1:]:
        out = out | p
    return out


def immigration_fact(raw: DataFrame, extra: list[str] | None = None, columns: list[str] | None = None) -> DataFrame:
    """Fact rows from raw arrival records.

    Six sparse record columns are not kept; rows with no value in any kept column are
    dropped; day numbers become dates; numbers are truncated to integers (out of range
    gives NULL); columns are renamed.  Repeats are kept.  ``extra`` raw columns (such
    as ``source_file``) are carried after the fact columns; ``columns`` limits the
    fact columns produced.
    """
    wanted = columns or FACT_COLUMNS
    projection = [fact_expr(_FACT_NAME_TO_RAW[c]) for c in wanted]
    projection += [F.col(c) for c in (extra or [])]
    return raw.where(fact_not_empty()).select(*projection)


def with_arrival_month(fact: DataFrame) -> DataFrame:
    """Add ``arrival_year`` and ``arrival_month`` of ``arrival_date``."""
    return fact.withColumns({"arrival_year": F.year("arrival_date"), "arrival_month": F.month("arrival_date")})


def current_records(raw: DataFrame, raw_columns: list[str] | None = None) -> DataFrame:
    """Latest landed version of every record with a record id (raw columns)."""
    keep = raw_columns or list(raw.columns)
    cols = ["cicid"] + [c for c in keep if c != "cicid"]
    base = raw.where(F.col("cicid").isNotNull())
    return dedupe_by_key(base, ["cicid"], "landed_at", latest=True, columns=cols)


def is_current_fact(df: DataFrame) -> bool:
    """True for a table already holding current fact rows (as written by ``write_current_fact``)."""
    return "record_id" in df.columns and "arrival_month" in df.columns and "cicid" not in df.columns


def current_fact(raw: DataFrame, columns: list[str] | None = None, extra: list[str] | None = None) -> DataFrame:
    """Fact rows of the current records, with ``arrival_year`` and ``arrival_month``.

    ``raw`` is either raw arrival records or a current fact table written once by
    ``lake.write_current_fact``; the latter is only projected, so many reports can
    share one dedupe.  From raw records only the columns behind ``columns`` are
    carried through the dedupe, so a report that needs three fact columns shuffles
    three columns.
    """
    wanted = columns or FACT_COLUMNS
    if is_current_fact(raw):
        return raw.select(*wanted, *(extra or []), "arrival_year", "arrival_month")
    raw_needed = sorted({_FACT_NAME_TO_RAW[c] for c in wanted} | {"arrdate", "landed_at"} | set(extra or []))
    cur = current_records(raw, raw_needed)
    fact_cols = [c for c in wanted]
    projection = [fact_expr(_FACT_NAME_TO_RAW[c]) for c in fact_cols]
    projection += [F.col(c) for c in (extra or [])]
    out = cur.select(*projection, sas_days_to_date("arrdate").alias("__arrival_date"))
    out = out.withColumns({"arrival_year": F.year("__arrival_date"), "arrival_month": F.month("__arrival_date")})
    return out.drop("__arrival_date")


def calendar_dim(fact: DataFrame, unique: bool = False) -> DataFrame:
    """Calendar rows of the dates observed in the fact.

    By default the distinct arrival dates and the distinct departure dates are
    appended keeping duplicates, a NULL date giving a row per list, as the published
    table has always been.  ``unique=True`` gives one row per non-NULL date instead,
    which is the safe join target.  ``calendar_id`` is ``yyyyMMdd`` times ten plus the
    list (1 arrival, 2 departure, 0 for the unique form), so it is unique, repeatable
    and never NULL.
    """
    arrivals = fact.select(F.col("arrival_date").alias("calendar_date")).distinct().withColumn("__list", F.lit(1))
    departures = fact.select(F.col("departure_date").alias("calendar_date")).distinct().withColumn("__list", F.lit(2))
    if unique:
        dates = arrivals.unionByName(departures).where(F.col("calendar_date").isNotNull())
        dates = dates.select("calendar_date").distinct().withColumn("__list", F.lit(0))
    else:
        dates = arrivals.unionByName(departures)
    return _calendar_rows(dates)


DATE_COUNTS_SCHEMA = T.StructType(
    [T.StructField("calendar_date", T.DateType()), T.StructField("arrivals", T.LongType()), T.StructField("departures", T.LongType())]
)


def date_counts(fact: DataFrame, by: list[str]) -> DataFrame:
    """Numbers of ``arrivals`` and ``departures`` on each ``calendar_date``, NULL included, for each value of ``by``."""
    uses = F.array(
        F.struct(F.col("arrival_date").alias("calendar_date"), F.lit(1).alias("arrivals"), F.lit(0).alias("departures")),
        F.struct(F.col("departure_date").alias("calendar_date"), F.lit(0).alias("arrivals"), F.lit(1).alias("departures")),
    )
    return added_up(fact.select(*by, F.inline(uses)), by)


def added_up(counts: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Date counts summed over everything but the date and ``by``."""
    return counts.groupBy(*(by or []), "calendar_date").agg(*[F.sum(c).alias(c) for c in ("arrivals", "departures")])


def calendar_from_counts(counts: DataFrame) -> DataFrame:
    """:func:`calendar_dim` from the numbers of ``arrivals`` and ``departures`` on each ``calendar_date``.

    Such counts can be kept for each delivery and added up, so the calendar follows the
    fact without reading it again.
    """
    arrivals = counts.where("arrivals > 0").select("calendar_date", F.lit(1).alias("__list"))
    departures = counts.where("departures > 0").select("calendar_date", F.lit(2).alias("__list"))
    return _calendar_rows(arrivals.unionByName(departures))


def _calendar_rows(dates: DataFrame) -> DataFrame:
    key = F.coalesce(date_key("calendar_date"), F.lit(0).cast("bigint")) * 10 + F.col("__list")
    return dates.select(
        "calendar_date",
        *[v.alias(k) for k, v in date_parts("calendar_date").items()],
        key.cast("bigint").alias("calendar_id"),
    )


def us_airports_dim(airports: DataFrame, country: str = "US") -> DataFrame:
    """Home-country airports with an IATA code; ``state_code`` replaces ``iso_region``."""
    kept = airports.na.drop(how="all").where((F.col("iso_country") == country) & F.col("iata_code").isNotNull())
    cols = [c for c in airports.columns if c != "iso_region"]
    return kept.select(*cols, strip_region_prefix("iso_region", f"{country}-").alias("state_code"))


def demographics_dim(demographics: DataFrame) -> DataFrame:
    """City demographics with dimension names, whole-number counts and a row id.

    ``record_id`` is unique and never NULL; it is derived from the row position
    inside each input split, so it needs no shuffle.
    """
    d = demographics.na.drop(how="all").withColumnsRenamed(DEMOGRAPHICS_RENAMES)
    d = d.withColumns({c: whole_number(c, "int") for c in DEMOGRAPHICS_WHOLE_NUMBERS})
    return d.withColumn("record_id", F.monotonically_increasing_id())


def star_join(
    fact: DataFrame, lookups: dict[str, tuple[DataFrame, str, str]], bounded_lookups: bool = False
) -> DataFrame:
    """Left-join each many-to-one lookup: ``{output: (lookup, fact_column, key)}``.

    Each lookup must already be unique on its key; its value column is the other
    column.  The row count never changes.  Lookups are broadcast after a size check,
    or directly with ``bounded_lookups`` when their size is bounded by construction
    (code lists come from a fixed program text that does not grow with the data).
    """

    out = fact
    for output, (lookup, fact_col, key) in lookups.items():
        value = [c for c in lookup.columns if c != key][0]
        small = lookup.select(F.col(key).alias(f"__k_{output}"), F.col(value).alias(output))
        small = F.broadcast(small) if bounded_lookups else small
        out = out.join(small, out[fact_col] == small[f"__k_{output}"], "left").drop(f"__k_{output}")
    return out


# --- Reference SQL (DuckDB) ------------------------------------------------------------
# The fact mapping written as SQL over the input tables; reports build on these CTEs.
# DuckDB rounds when casting doubles to integers, so every cast truncates first.


def _sql_whole(col: str, type_name: str) -> str:
    return f"TRY_CAST(trunc({col}) AS {type_name})"


def _sql_date(col: str) -> str:
    return f"CASE WHEN {col} <> 0 THEN DATE '1960-01-01' + TRY_CAST(trunc({col}) AS INTEGER) END"


FACT_SELECT_SQL = ", ".join(
    [
        f"{_sql_date(raw)} AS {FACT_RENAMES.get(raw, raw)}" if raw in FACT_DATES
        else f"{_sql_whole(raw, 'BIGINT' if FACT_WHOLE_NUMBERS[raw] == 'bigint' else 'INTEGER')} AS {FACT_RENAMES.get(raw, raw)}"
        if raw in FACT_WHOLE_NUMBERS
        else f"{raw} AS {FACT_RENAMES.get(raw, raw)}"
        for raw in FACT_SOURCE_COLUMNS
    ]
)
FACT_NOT_EMPTY_SQL = " OR ".join(
    f"({c} IS NOT NULL AND NOT isnan({c}))" if (c in FACT_DATES or c in FACT_WHOLE_NUMBERS) else f"{c} IS NOT NULL"
    for c in FACT_SOURCE_COLUMNS
)

# Every fact row of the raw records.
IMMIGRATION_FACT_SQL = f"SELECT {FACT_SELECT_SQL} FROM arrival_records WHERE {FACT_NOT_EMPTY_SQL}"

# Latest landed version of every record id.
CURRENT_RECORDS_SQL = (
    "SELECT * EXCLUDE (__rn) FROM (SELECT *, row_number() OVER (PARTITION BY cicid ORDER BY landed_at DESC) AS __rn "
    "FROM arrival_records WHERE cicid IS NOT NULL) WHERE __rn = 1"
)

# Fact rows of the current records with the year and month of the arrival date.
CURRENT_FACT_SQL = (
    f"SELECT *, CAST(year(arrival_date) AS INTEGER) AS arrival_year, CAST(month(arrival_date) AS INTEGER) AS arrival_month "
    f"FROM (SELECT {FACT_SELECT_SQL} FROM ({CURRENT_RECORDS_SQL}))"
)
