"""Date expressions for day-number inputs and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day numbers in arrival record files count days from this date.
SAS_EPOCH = "1960-01-01"


def sas_days_to_date(col: Column | str, zero_is_null: bool = True) -> Column:
    """Epoch date plus the truncated day number.

    NULL, NaN and out-of-range numbers give NULL; with ``zero_is_null`` a day number of
    exactly zero (the files' "no date" marker) gives NULL too, while 0.5 still gives the
    epoch date.
    """
    c = F.col(col) if isinstance(col, str) else col
    days = c.try_cast("int")
    converted = F.date_add(F.lit(SAS_EPOCH).cast("date"), days)
    if zero_is_null:
        return F.when(c != 0, converted)
    return converted


def date_parts(col: Column | str, prefix: str = "arrival_") -> dict[str, Column]:
    """Day of month, ISO-8601 week, month, calendar year and weekday (1 = Sunday)."""
    c = F.col(col) if isinstance(col, str) else col
    return {
        f"{prefix}day": F.dayofmonth(c),
        f"{prefix}week": F.weekofyear(c),
        f"{prefix}month": F.month(c),
        f"{prefix}year": F.year(c),
        f"{prefix}weekday": F.dayofweek(c),
    }


def date_key(col: Column | str) -> Column:
    """``yyyyMMdd`` as a 64-bit number."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("bigint")


def stay_days(arrival: Column | str = "arrival_date", departure: Column | str = "departure_date") -> Column:
    """Whole days between arrival and departure; NULL when either is missing or departure is earlier."""
    a = F.col(arrival) if isinstance(arrival, str) else arrival
    d = F.col(departure) if isinstance(departure, str) else departure
    diff = F.datediff(d, a)
    return F.when(diff >= 0, diff)
