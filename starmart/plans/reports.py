"""Reports over the current arrival records.

"Current records" are the latest landed version of every record with a record id,
mapped to fact rows (``model.current_fact``); ``arrival_year`` and ``arrival_month``
are those of the arrival date.  Every report aggregates by codes first and attaches
names afterwards, so only small aggregated tables meet the code lists, and ranks and
shares are computed over aggregates rather than raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.codes import entry_mode_name
from starmart.functions.dates import stay_days
from starmart.operators.joins import null_safe_join
from starmart.operators.ranking import with_rank
from starmart.plans.labels import COUNTRY_DIM_SQL, PORTS_DIM_SQL, US_STATES_DIM_SQL, VISA_DIM_SQL, lookup
from starmart.plans.model import (
    CURRENT_FACT_SQL,
    CURRENT_RECORDS_SQL,
    IMMIGRATION_FACT_SQL,
    current_fact,
    current_records,
    date_counts,
    fact_not_empty,
)


def _rows():
    return F.count(F.lit(1))


def _name_join(agg: DataFrame, code_col: str, dim_lookup: DataFrame, key: str, name: str, out: str) -> DataFrame:
    # code-list lookups are bounded by the fixed code-list text, so they are broadcast
    small = dim_lookup.select(F.col(key).alias(f"__k_{out}"), F.col(name).alias(out))
    return agg.join(F.broadcast(small), agg[code_col] == small[f"__k_{out}"], "left").drop(f"__k_{out}")


def monthly_arrivals(raw: DataFrame, country_dim: DataFrame, visa_dim: DataFrame) -> DataFrame:
    """Arrivals per entry month, country name of citizenship and visa category name."""
    cur = current_fact(raw, ["entry_year", "entry_month", "country_citizenship", "visa_category"])
    by_code = cur.groupBy("entry_year", "entry_month", "country_citizenship", "visa_category").agg(_rows().alias("n"))
    named = _name_join(by_code, "country_citizenship", lookup(country_dim, "country_id", "country_name"),
                       "country_id", "country_name", "country_name")
    named = _name_join(named, "visa_category", lookup(visa_dim, "visa_category_id", "visa_category_name"),
                       "visa_category_id", "visa_category_name", "visa_category_name")
    return named.groupBy("entry_year", "entry_month", "country_name", "visa_category_name").agg(
        F.sum("n").cast("bigint").alias("arrivals")
    )


def arrivals_by_port_month(raw: DataFrame, ports_dim: DataFrame) -> DataFrame:
    """Arrivals per port and arrival month, named after the counts are taken."""
    cur = current_fact(raw, ["port_of_entry"])
    agg = cur.groupBy("port_of_entry", "arrival_year", "arrival_month").agg(_rows().alias("arrivals"))
    named = _name_join(agg, "port_of_entry", lookup(ports_dim, "port_id", "port_name"), "port_id", "port_name", "port_name")
    return named.select("port_of_entry", "port_name", "arrival_year", "arrival_month", "arrivals")


def arrivals_by_state_month(raw: DataFrame, us_states_dim: DataFrame) -> DataFrame:
    """Arrivals per state and arrival month with the month share (a window over the small aggregate)."""
    cur = current_fact(raw, ["state_code"])
    agg = cur.groupBy("state_code", "arrival_year", "arrival_month").agg(_rows().alias("arrivals"))
    month = Window.partitionBy("arrival_year", "arrival_month")
    agg = agg.withColumn("share_of_month", F.col("arrivals") / F.sum("arrivals").over(month))
    named = _name_join(agg, "state_code", lookup(us_states_dim, "us_state_id", "us_state_name"),
                       "us_state_id", "us_state_name", "state_name")
    return named.select("state_code", "state_name", "arrival_year", "arrival_month", "arrivals", "share_of_month")


def citizenship_residence_matrix(raw: DataFrame, country_dim: DataFrame) -> DataFrame:
    """Arrivals per citizenship and residence pair, both named from the country list."""
    cur = current_fact(raw, ["country_citizenship", "country_residence"])
    agg = cur.groupBy("country_citizenship", "country_residence").agg(_rows().alias("arrivals"))
    names = lookup(country_dim, "country_id", "country_name")
    agg = _name_join(agg, "country_citizenship", names, "country_id", "country_name", "citizenship_name")
    agg = _name_join(agg, "country_residence", names, "country_id", "country_name", "residence_name")
    return agg.select("country_citizenship", "country_residence", "citizenship_name", "residence_name", "arrivals")


def top_ports_per_month(raw: DataFrame, top: int = 10) -> DataFrame:
    """Ports ranked by arrivals per month from a histogram of counts; ranks up to ``top``, ties kept."""
    cur = current_fact(raw, ["port_of_entry"]).where(
        F.col("arrival_year").isNotNull() & F.col("port_of_entry").isNotNull()
    )
    agg = cur.groupBy("arrival_year", "arrival_month", "port_of_entry").agg(_rows().alias("arrivals"))
    ranked = with_rank(agg, ["arrival_year", "arrival_month"], "arrivals", "rank", top)
    return ranked.select("arrival_year", "arrival_month", "port_of_entry", "arrivals", "rank")


def _quantile_from_histogram(hist: DataFrame, group_cols: list[str], value: str, count: str, qs: dict[str, float]) -> DataFrame:
    """Per group, for each ``q``: the smallest value whose cumulative count reaches ``q * n``."""
    w = Window.partitionBy(*group_cols).orderBy(value)
    h = hist.withColumn("__cum", F.sum(count).over(w.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "__n", F.sum(count).over(Window.partitionBy(*group_cols))
    )
    aggs = [F.min(F.when(F.col("__cum") >= F.col("__n") * F.lit(q), F.col(value))).alias(name) for name, q in qs.items()]
    return h.groupBy(*group_cols).agg(*aggs)


def stay_length_by_visa(raw: DataFrame, visa_dim: DataFrame) -> DataFrame:
    """Stay statistics per visa category.

    Exact quantiles come from a histogram of stay lengths per category (a stay is a
    whole number of days, so the histogram is small), never from sorting the stays.
    """
    cur = current_fact(raw, ["visa_category", "arrival_date", "departure_date"])
    stays = cur.select("visa_category", stay_days().alias("stay"))
    hist = stays.groupBy("visa_category", "stay").agg(_rows().alias("c"))
    base = hist.groupBy("visa_category").agg(
        F.sum(F.when(F.col("stay").isNotNull(), F.col("c")).otherwise(0)).cast("bigint").alias("stays"),
        (F.sum(F.col("stay") * F.col("c")) / F.sum(F.when(F.col("stay").isNotNull(), F.col("c")))).alias("mean_days"),
        F.max("stay").cast("int").alias("max_days"),
    )
    qs = _quantile_from_histogram(hist.where(F.col("stay").isNotNull()), ["visa_category"], "stay", "c",
                                  {"median_days": 0.5, "p90_days": 0.9})
    out = null_safe_join(base, qs, ["visa_category"], "left")
    out = _name_join(out, "visa_category", lookup(visa_dim, "visa_category_id", "visa_category_name"),
                     "visa_category_id", "visa_category_name", "visa_category_name")
    return out.select(
        "visa_category", "visa_category_name", "stays", "mean_days",
        F.col("median_days").cast("int").alias("median_days"), F.col("p90_days").cast("int").alias("p90_days"), "max_days",
    )


def open_stays_by_month(raw: DataFrame) -> DataFrame:
    """Per arrival month: arrivals, those with a departure, those without and their share."""
    cur = current_fact(raw, ["departure_date"]).where(F.col("arrival_year").isNotNull())
    agg = cur.groupBy("arrival_year", "arrival_month").agg(
        _rows().alias("arrivals"), F.count("departure_date").alias("departed")
    )
    return agg.withColumn("open", F.col("arrivals") - F.col("departed")).withColumn(
        "open_share", F.col("open") / F.col("arrivals")
    )


def arrivals_by_age_band_gender(raw: DataFrame) -> DataFrame:
    """Arrivals per ten-year age band (0-129, else NULL) and gender."""
    cur = current_fact(raw, ["age", "gender"])
    band = F.when((F.col("age") >= 0) & (F.col("age") <= 129), (F.floor(F.col("age") / 10) * 10).cast("int"))
    return cur.groupBy(band.alias("age_band"), "gender").agg(_rows().alias("arrivals"))


def _share_within(raw: DataFrame, outer: str, inner: str, share_name: str) -> DataFrame:
    cur = current_fact(raw, [outer, inner])
    agg = cur.groupBy(outer, inner).agg(_rows().alias("arrivals"))
    return agg.withColumn(share_name, F.col("arrivals") / F.sum("arrivals").over(Window.partitionBy(outer)))


def airline_share_by_port(raw: DataFrame) -> DataFrame:
    """Arrivals per port and airline with the airline's share of the port."""
    return _share_within(raw, "port_of_entry", "airline", "share_in_port")


def visa_type_mix_by_country(raw: DataFrame) -> DataFrame:
    """Arrivals per citizenship country and visa type with the type's share of the country."""
    return _share_within(raw, "country_citizenship", "visa_type", "share_in_country")


def arrivals_by_weekday(raw: DataFrame) -> DataFrame:
    """Arrivals per weekday (Sunday = 1) and visa category."""
    cur = current_fact(raw, ["arrival_date", "visa_category"]).where(F.col("arrival_date").isNotNull())
    return cur.groupBy(F.dayofweek("arrival_date").alias("weekday"), "visa_category").agg(_rows().alias("arrivals"))


def arrivals_by_entry_mode_month(raw: DataFrame) -> DataFrame:
    """Arrivals per arrival month and entry-mode name (NULL for other codes)."""
    cur = current_fact(raw, ["mode_of_entry"]).where(F.col("arrival_year").isNotNull())
    return cur.groupBy("arrival_year", "arrival_month", entry_mode_name("mode_of_entry").alias("mode_name")).agg(
        _rows().alias("arrivals")
    )


def departure_match_rate_by_month(raw: DataFrame) -> DataFrame:
    """Per arrival month: arrivals, those matched to a departure and the rate."""
    cur = current_fact(raw, ["match_flag"]).where(F.col("arrival_year").isNotNull())
    agg = cur.groupBy("arrival_year", "arrival_month").agg(
        _rows().alias("arrivals"), F.count_if(F.col("match_flag") == "M").alias("matched")
    )
    return agg.withColumn("match_rate", F.col("matched") / F.col("arrivals"))


def country_rank_by_month(raw: DataFrame, country_dim: DataFrame) -> DataFrame:
    """Dense rank of citizenship countries by arrivals within each month, from a count histogram."""
    cur = current_fact(raw, ["country_citizenship"]).where(
        F.col("arrival_year").isNotNull() & F.col("country_citizenship").isNotNull()
    )
    agg = cur.groupBy("arrival_year", "arrival_month", "country_citizenship").agg(_rows().alias("arrivals"))
    ranked = with_rank(agg, ["arrival_year", "arrival_month"], "arrivals", "dense_rank")
    named = _name_join(ranked, "country_citizenship", lookup(country_dim, "country_id", "country_name"),
                       "country_id", "country_name", "country_name")
    return named.select("arrival_year", "arrival_month", "country_citizenship", "country_name", "arrivals", "rank")


def busiest_flights(raw: DataFrame, top: int = 20) -> DataFrame:
    """Flights (carrier, number, day) ranked by arrivals within each month; ranks up to ``top``, ties kept."""
    cur = current_fact(raw, ["airline", "flight_number", "arrival_date"]).where(
        F.col("airline").isNotNull() & F.col("flight_number").isNotNull() & F.col("arrival_date").isNotNull()
    )
    flights = cur.groupBy("arrival_year", "arrival_month", "airline", "flight_number", "arrival_date").agg(
        _rows().alias("arrivals")
    )
    ranked = with_rank(flights, ["arrival_year", "arrival_month"], "arrivals", "rank", top)
    return ranked.select("arrival_year", "arrival_month", "airline", "flight_number", "arrival_date", "arrivals", "rank")


def month_over_month_by_country(raw: DataFrame) -> DataFrame:
    """Monthly arrivals per country joined to the previous calendar month's (0 when none)."""
    cur = current_fact(raw, ["country_citizenship"]).where(F.col("arrival_year").isNotNull())
    agg = cur.groupBy("country_citizenship", "arrival_year", "arrival_month").agg(_rows().alias("arrivals"))
    month_index = F.col("arrival_year") * 12 + F.col("arrival_month") - 1
    cur_m = agg.withColumn("__m", month_index)
    prev = agg.select(
        "country_citizenship", (month_index + 1).alias("__m"), F.col("arrivals").alias("prev_arrivals")
    )
    out = null_safe_join(cur_m, prev, ["country_citizenship", "__m"], "left").drop("__m")
    out = out.withColumn("prev_arrivals", F.coalesce("prev_arrivals", F.lit(0)).cast("bigint"))
    out = out.withColumn("change", F.col("arrivals") - F.col("prev_arrivals"))
    return out.withColumn(
        "change_ratio", F.when(F.col("prev_arrivals") != 0, F.col("change") / F.col("prev_arrivals"))
    ).select("country_citizenship", "arrival_year", "arrival_month", "arrivals", "prev_arrivals", "change", "change_ratio")


def rolling_7day_arrivals_by_port(raw: DataFrame) -> DataFrame:
    """Daily arrivals per port and the sum over the seven calendar days ending that day."""
    cur = current_fact(raw, ["port_of_entry", "arrival_date"]).where(F.col("arrival_date").isNotNull())
    daily = cur.groupBy("port_of_entry", "arrival_date").agg(_rows().alias("arrivals"))
    day = F.unix_date("arrival_date").cast("bigint")
    w = Window.partitionBy("port_of_entry").orderBy(day).rangeBetween(-6, 0)
    return daily.withColumn("arrivals_7d", F.sum("arrivals").over(w).cast("bigint"))


def visa_by_state_pivot(raw: DataFrame) -> DataFrame:
    """Arrivals per state split into business, pleasure, student and other counts in one pass."""
    cur = current_fact(raw, ["state_code", "visa_category"])
    v = F.col("visa_category")
    return cur.groupBy("state_code").agg(
        F.count_if(v == 1).alias("business"),
        F.count_if(v == 2).alias("pleasure"),
        F.count_if(v == 3).alias("student"),
        F.count_if(v.isNull() | ~v.isin(1, 2, 3)).alias("other"),
        _rows().alias("total"),
    )


def arrivals_rollup(raw: DataFrame) -> DataFrame:
    """Arrival counts for all eight groupings of visa category, mode and gender (a cube)."""
    cur = current_fact(raw, ["visa_category", "mode_of_entry", "gender"])
    return cur.cube("visa_category", "mode_of_entry", "gender").agg(
        F.grouping_id().cast("int").alias("grouping_id"), _rows().alias("arrivals")
    ).select("visa_category", "mode_of_entry", "gender", "grouping_id", "arrivals")


def anomalous_port_days(raw: DataFrame, min_days: int = 30, sigmas: int = 3) -> DataFrame:
    """Days on which a port's arrivals exceed its daily mean by more than ``sigmas``
    population standard deviations.

    The test is decided in exact integer arithmetic over the day count ``n``, the sum
    ``S`` and the sum of squares ``Q`` of the daily counts: ``c > S/n + k*sd`` holds
    exactly when ``n*c - S > 0`` and ``(n*c - S)^2 > k^2 * (n*Q - S^2)``, so days right
    at the threshold are never flagged by rounding.
    """
    cur = current_fact(raw, ["port_of_entry", "arrival_date"]).where(
        F.col("arrival_date").isNotNull() & F.col("port_of_entry").isNotNull()
    )
    daily = cur.groupBy("port_of_entry", "arrival_date").agg(_rows().alias("arrivals"))
    big = "decimal(38,0)"
    stats = daily.groupBy("port_of_entry").agg(
        F.count(F.lit(1)).cast(big).alias("__n"),
        F.sum("arrivals").cast(big).alias("__s"),
        F.sum(F.col("arrivals") * F.col("arrivals")).cast(big).alias("__q"),
        F.avg("arrivals").alias("mean_daily"),
        F.stddev_pop("arrivals").alias("sd_daily"),
    )
    spread = (F.col("__n") * F.col("__q") - F.col("__s") * F.col("__s")).cast(big)
    stats = stats.where((F.col("__n") >= min_days) & (spread > 0))
    out = daily.join(stats, "port_of_entry")
    excess = (F.col("__n") * F.col("arrivals") - F.col("__s")).cast(big)
    out = out.where((excess > 0) & ((excess * excess).cast(big) > (F.lit(sigmas * sigmas) * spread).cast(big)))
    return out.select(
        "port_of_entry", "arrival_date", "arrivals", "mean_daily", "sd_daily",
        ((F.col("arrivals") - F.col("mean_daily")) / F.col("sd_daily")).alias("z"),
    )


def calendar_gap_fill(fact: DataFrame) -> DataFrame:
    """Every date from the first to the last fact date, with parts and daily counts.

    The date range is generated with ``range`` (distributed, one row per day) and the
    daily counts are aggregates joined on the day, so nothing grows per fact row.
    """
    arrivals = fact.where(F.col("arrival_date").isNotNull()).groupBy(
        F.col("arrival_date").alias("calendar_date")
    ).agg(_rows().alias("arrivals"))
    departures = fact.where(F.col("departure_date").isNotNull()).groupBy(
        F.col("departure_date").alias("calendar_date")
    ).agg(_rows().alias("departures"))
    span = arrivals.select("calendar_date").unionByName(departures.select("calendar_date")).agg(
        F.min("calendar_date").alias("lo"), F.max("calendar_date").alias("hi")
    ).first()
    spark = fact.sparkSession
    if span.lo is None:
        days = spark.range(0).select(F.lit(None).cast("date").alias("calendar_date"))
    else:
        n = (span.hi - span.lo).days + 1
        days = spark.range(n).select(F.date_add(F.lit(span.lo), F.col("id").cast("int")).alias("calendar_date"))
    out = days.join(arrivals, "calendar_date", "left").join(departures, "calendar_date", "left")
    d = F.col("calendar_date")
    return out.select(
        "calendar_date",
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("bigint").alias("calendar_id"),
        F.dayofmonth(d).alias("arrival_day"), F.weekofyear(d).alias("arrival_week"), F.month(d).alias("arrival_month"),
        F.year(d).alias("arrival_year"), F.dayofweek(d).alias("arrival_weekday"),
        F.coalesce("arrivals", F.lit(0)).cast("bigint").alias("arrivals"),
        F.coalesce("departures", F.lit(0)).cast("bigint").alias("departures"),
    )


def returning_travellers_by_country(raw: DataFrame) -> DataFrame:
    """Travellers (one person number each) per country, with those visiting twice or more."""
    cur = current_records(raw, ["cicid", "insnum", "i94cit", "landed_at"]).where(F.col("insnum").isNotNull())
    travellers = cur.groupBy("insnum").agg(
        _rows().alias("visits"), F.min(F.col("i94cit").try_cast("int")).alias("country_citizenship")
    )
    return travellers.groupBy("country_citizenship").agg(
        _rows().alias("travellers"),
        F.count_if(F.col("visits") >= 2).alias("returning"),
        F.sum("visits").cast("bigint").alias("visits"),
    )


def admission_number_conflicts(raw: DataFrame) -> DataFrame:
    """Admission numbers held by more than one record id among current records."""
    cur = current_records(raw, ["cicid", "admnum", "landed_at"]).where(F.col("admnum").isNotNull())
    pairs = cur.select("admnum", "cicid").distinct()
    out = pairs.groupBy("admnum").agg(
        _rows().alias("records"), F.min("cicid").alias("lo"), F.max("cicid").alias("hi")
    ).where(F.col("records") > 1)
    return out.select(
        F.col("admnum").try_cast("bigint").alias("admission_number"),
        "records",
        F.col("lo").try_cast("bigint").alias("min_record_id"),
        F.col("hi").try_cast("bigint").alias("max_record_id"),
    )


def validation_reasons():
    """Sorted names of the rules a raw record fails (empty when it passes them all).

    missing_record_id: no record id; bad_arrival_date: arrival day missing or 0;
    departure_before_arrival: a departure day (not 0) before the arrival day;
    month_mismatch: entry year and month differ from the arrival date's;
    unknown_visa_category: visa category not 1, 2 or 3.
    """
    arr = F.col("arrdate")
    dep = F.col("depdate")
    arr_date = F.when(arr != 0, F.date_add(F.lit("1960-01-01").cast("date"), arr.try_cast("int")))
    rules = {
        "bad_arrival_date": arr.isNull() | (arr == 0) | F.isnan(arr),
        "departure_before_arrival": dep.isNotNull() & (dep != 0) & ~F.isnan(dep) & arr.isNotNull() & ~F.isnan(arr)
        & (dep.try_cast("bigint") < arr.try_cast("bigint")),
        "missing_record_id": F.col("cicid").isNull(),
        "month_mismatch": F.col("i94yr").isNotNull() & F.col("i94mon").isNotNull() & arr_date.isNotNull()
        & ((F.col("i94yr") != F.year(arr_date)) | (F.col("i94mon") != F.month(arr_date))),
        "unknown_visa_category": F.col("i94visa").isNull() | ~F.col("i94visa").isin(1.0, 2.0, 3.0),
    }
    flags = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in sorted(rules.items())]
    return F.array_sort(F.array_compact(F.array(*flags)))


def validate_arrival_records(raw: DataFrame) -> DataFrame:
    """Every raw row failing a rule, with the sorted names of the rules it fails."""
    return raw.select("cicid", "source_file", "landed_at", validation_reasons().alias("reasons")).where(
        F.size("reasons") > 0
    )


def decode_entry_mode(fact: DataFrame) -> DataFrame:
    """Record id, entry mode and its name for every fact row."""
    return fact.select("record_id", "mode_of_entry", entry_mode_name("mode_of_entry").alias("mode_name"))


def referential_integrity_report(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Per fact-to-dimension link: rows checked, orphan rows and distinct orphan codes.

    The five link codes of every fact row are unpivoted in one pass and counted per
    (link, code), so the fact is scanned once; only that small table meets the
    dimension keys, which come from the code lists and are broadcast (their size is
    bounded by the code-list text).  Codes compare as text, which keeps exact equality for whole
    numbers and for codes with case or spaces.  Every link gets a row, even with no
    codes.
    """
    links = [
        ("port", "port_of_entry", dims["ports_dim"], "port_id"),
        ("citizenship", "country_citizenship", dims["country_dim"], "country_id"),
        ("residence", "country_residence", dims["country_dim"], "country_id"),
        ("state", "state_code", dims["us_states_dim"], "us_state_id"),
        ("visa", "visa_category", dims["visa_dim"], "visa_category_id"),
    ]
    codes = F.array(*[
        F.struct(F.lit(name).alias("link"), F.col(col).cast("string").alias("code")) for name, col, _, _ in links
    ])
    per_code = (
        fact.select(F.explode(codes).alias("c"))
        .select("c.link", "c.code")
        .where(F.col("code").isNotNull())
        .groupBy("link", "code")
        .agg(_rows().alias("n"))
    )
    keys = None
    for name, _, dim, key in links:
        k = dim.where(F.col(key).isNotNull()).select(F.lit(name).alias("link"), F.col(key).cast("string").alias("code"))
        keys = k if keys is None else keys.unionByName(k)
    known = F.broadcast(keys.distinct().withColumn("__known", F.lit(True)))
    flagged = per_code.join(known, ["link", "code"], "left")
    counted = flagged.groupBy("link").agg(
        F.sum("n").cast("bigint").alias("checked"),
        F.sum(F.when(F.col("__known").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("orphan_rows"),
        F.count_if(F.col("__known").isNull()).cast("bigint").alias("orphan_codes"),
    )
    spark = fact.sparkSession
    every = spark.createDataFrame([(name,) for name, _, _, _ in links], "link string")
    return every.join(counted, "link", "left").select(
        "link",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("checked", "orphan_rows", "orphan_codes")],
    )


def iso_week_year(col: str = "arrival_date"):
    """ISO-8601 week-year: the calendar year of the Thursday of the date's week."""
    d = F.col(col)
    iso_weekday = ((F.dayofweek(d) + 5) % 7) + 1  # Monday 1 .. Sunday 7
    return F.year(F.date_add(d, (F.lit(4) - iso_weekday).cast("int")))


def arrivals_by_port_iso_week(raw: DataFrame) -> DataFrame:
    """Arrivals per port and ISO week, with the ISO week-year the week belongs to.

    2016-01-01 falls in week 53 of ISO year 2015, so weeks are never paired with the
    calendar year as the calendar dimension does.
    """
    cur = current_fact(raw, ["port_of_entry", "arrival_date"]).where(F.col("arrival_date").isNotNull())
    return cur.groupBy(
        "port_of_entry",
        iso_week_year().alias("iso_year"),
        F.weekofyear("arrival_date").alias("iso_week"),
    ).agg(_rows().alias("arrivals"))


def late_arrivals_by_delivery(raw: DataFrame) -> DataFrame:
    """Per delivery file: fact rows, rows whose arrival month precedes the delivery month,
    and their share; sizes how far back a month keeps changing."""
    from starmart.plans.lake import delivery_month

    fact = immigration_fact_rows(raw).withColumn("__dm", delivery_month(F.col("source_file")))
    arrival_month = F.date_format("arrival_date", "yyyy-MM")
    late = F.col("arrival_date").isNotNull() & F.col("__dm").isNotNull() & (arrival_month < F.col("__dm"))
    out = fact.groupBy("source_file").agg(_rows().alias("fact_rows"), F.count_if(late).alias("earlier_month_rows"))
    return out.withColumn("earlier_share", F.col("earlier_month_rows") / F.col("fact_rows"))


def immigration_fact_rows(raw: DataFrame) -> DataFrame:
    """Fact arrival dates of every record row, with the delivery file."""
    from starmart.plans.model import immigration_fact

    return immigration_fact(raw, columns=["arrival_date"], extra=["source_file"])


def _distinct_rows(raw: DataFrame) -> DataFrame:
    """One row per distinct raw row (all columns, NULLs equal) with its number of copies."""
    return raw.groupBy(*raw.columns).agg(_rows().alias("__copies"))


def source_file_reconciliation(raw: DataFrame) -> DataFrame:
    """Per delivered file: raw rows, empty rows, fact rows, distinct records, exact repeats
    and the landing span.

    Exact repeats need distinct rows over all columns, which costs one shuffle of the
    whole table; every other figure is read off that distinct table.
    """
    d = _distinct_rows(raw)
    per_file = d.groupBy("source_file").agg(
        F.sum("__copies").cast("bigint").alias("raw_rows"),
        F.sum(F.when(~fact_not_empty(), F.col("__copies")).otherwise(0)).cast("bigint").alias("empty_rows"),
        F.count_distinct("cicid").alias("distinct_records"),
        _rows().alias("__distinct_rows"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )
    return per_file.select(
        "source_file", "raw_rows", "empty_rows", (F.col("raw_rows") - F.col("empty_rows")).alias("fact_rows"),
        "distinct_records", (F.col("raw_rows") - F.col("__distinct_rows")).alias("exact_repeats"),
        "first_landed", "last_landed",
    )


def duplicate_record_report(raw: DataFrame) -> DataFrame:
    """Record ids (NULL is one) held by more than one row: rows, files and exact repeats.

    Rows are compared by a 256-bit digest, so the shuffle carries the id, the file and the
    digest instead of all columns.
    """
    # the length before each value keeps neighbouring columns apart
    values = [F.col(f"`{c}`").cast("string") for c in raw.columns]
    text = F.concat(*[F.coalesce(F.concat(F.length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values])
    rows = raw.select("cicid", "source_file", F.unhex(F.sha2(text, 256)).alias("__row"))
    d = rows.groupBy("cicid", "source_file", "__row").agg(_rows().alias("__copies"))
    per_id = d.groupBy("cicid").agg(
        F.sum("__copies").cast("bigint").alias("rows"),
        F.count_distinct("source_file").alias("files"),
        _rows().alias("__distinct_rows"),
    ).where(F.col("rows") > 1)
    return per_id.select("cicid", "rows", "files", (F.col("rows") - F.col("__distinct_rows")).alias("exact_repeats"))


# --- Reference SQL (DuckDB) ------------------------------------------------------------
# What each report returns, stated directly over the input tables; the tests compare
# the Spark plans with these.

_CUR = f"cur AS ({CURRENT_FACT_SQL})"

MONTHLY_ARRIVALS_SQL = f"""
WITH {_CUR}, c AS ({COUNTRY_DIM_SQL}), v AS ({VISA_DIM_SQL})
SELECT entry_year, entry_month,
  (SELECT min(country_name) FROM c WHERE c.country_id = cur.country_citizenship) AS country_name,
  (SELECT min(visa_category_name) FROM v WHERE v.visa_category_id = cur.visa_category) AS visa_category_name,
  count(*) AS arrivals
FROM cur GROUP BY ALL"""

ARRIVALS_BY_PORT_MONTH_SQL = f"""
WITH {_CUR}, p AS ({PORTS_DIM_SQL})
SELECT port_of_entry, (SELECT min(port_name) FROM p WHERE p.port_id = cur.port_of_entry) AS port_name,
  arrival_year, arrival_month, count(*) AS arrivals
FROM cur GROUP BY ALL"""

ARRIVALS_BY_STATE_MONTH_SQL = f"""
WITH {_CUR}, s AS ({US_STATES_DIM_SQL}),
a AS (SELECT state_code, arrival_year, arrival_month, count(*) AS arrivals FROM cur GROUP BY ALL)
SELECT state_code, (SELECT min(us_state_name) FROM s WHERE s.us_state_id = a.state_code) AS state_name,
  arrival_year, arrival_month, arrivals,
  arrivals / sum(arrivals) OVER (PARTITION BY arrival_year, arrival_month) AS share_of_month
FROM a"""

CITIZENSHIP_RESIDENCE_MATRIX_SQL = f"""
WITH {_CUR}, c AS ({COUNTRY_DIM_SQL})
SELECT country_citizenship, country_residence,
  (SELECT min(country_name) FROM c WHERE c.country_id = cur.country_citizenship) AS citizenship_name,
  (SELECT min(country_name) FROM c WHERE c.country_id = cur.country_residence) AS residence_name,
  count(*) AS arrivals
FROM cur GROUP BY ALL"""

TOP_PORTS_PER_MONTH_SQL = f"""
WITH {_CUR},
a AS (SELECT arrival_year, arrival_month, port_of_entry, count(*) AS arrivals FROM cur
      WHERE arrival_date IS NOT NULL AND port_of_entry IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY arrival_year, arrival_month ORDER BY arrivals DESC) AS INTEGER) AS rank FROM a)
SELECT * FROM r WHERE rank <= 10"""

STAY_LENGTH_BY_VISA_SQL = f"""
WITH {_CUR}, v AS ({VISA_DIM_SQL}),
s AS (SELECT visa_category, CASE WHEN departure_date >= arrival_date THEN departure_date - arrival_date END AS stay FROM cur)
SELECT visa_category, (SELECT min(visa_category_name) FROM v WHERE v.visa_category_id = s.visa_category) AS visa_category_name,
  count(stay) AS stays, avg(stay) AS mean_days,
  CAST(quantile_disc(stay, 0.5) AS INTEGER) AS median_days, CAST(quantile_disc(stay, 0.9) AS INTEGER) AS p90_days,
  CAST(max(stay) AS INTEGER) AS max_days
FROM s GROUP BY ALL"""

OPEN_STAYS_BY_MONTH_SQL = f"""
WITH {_CUR}
SELECT arrival_year, arrival_month, count(*) AS arrivals, count(departure_date) AS departed,
  count(*) - count(departure_date) AS open, (count(*) - count(departure_date)) / count(*) AS open_share
FROM cur WHERE arrival_date IS NOT NULL GROUP BY ALL"""

ARRIVALS_BY_AGE_BAND_GENDER_SQL = f"""
WITH {_CUR}
SELECT CASE WHEN age BETWEEN 0 AND 129 THEN CAST(10 * floor(age / 10) AS INTEGER) END AS age_band, gender,
  count(*) AS arrivals
FROM cur GROUP BY ALL"""

AIRLINE_SHARE_BY_PORT_SQL = f"""
WITH {_CUR}, a AS (SELECT port_of_entry, airline, count(*) AS arrivals FROM cur GROUP BY ALL)
SELECT *, arrivals / sum(arrivals) OVER (PARTITION BY port_of_entry) AS share_in_port FROM a"""

VISA_TYPE_MIX_BY_COUNTRY_SQL = f"""
WITH {_CUR}, a AS (SELECT country_citizenship, visa_type, count(*) AS arrivals FROM cur GROUP BY ALL)
SELECT *, arrivals / sum(arrivals) OVER (PARTITION BY country_citizenship) AS share_in_country FROM a"""

ARRIVALS_BY_WEEKDAY_SQL = f"""
WITH {_CUR}
SELECT CAST(dayofweek(arrival_date) + 1 AS INTEGER) AS weekday, visa_category, count(*) AS arrivals
FROM cur WHERE arrival_date IS NOT NULL GROUP BY ALL"""

ARRIVALS_BY_ENTRY_MODE_MONTH_SQL = f"""
WITH {_CUR}
SELECT arrival_year, arrival_month,
  CASE mode_of_entry WHEN 1 THEN 'Air' WHEN 2 THEN 'Sea' WHEN 3 THEN 'Land' WHEN 9 THEN 'Not reported' END AS mode_name,
  count(*) AS arrivals
FROM cur WHERE arrival_date IS NOT NULL GROUP BY ALL"""

DEPARTURE_MATCH_RATE_BY_MONTH_SQL = f"""
WITH {_CUR}
SELECT arrival_year, arrival_month, count(*) AS arrivals, count_if(match_flag = 'M') AS matched,
  count_if(match_flag = 'M') / count(*) AS match_rate
FROM cur WHERE arrival_date IS NOT NULL GROUP BY ALL"""

COUNTRY_RANK_BY_MONTH_SQL = f"""
WITH {_CUR}, c AS ({COUNTRY_DIM_SQL}),
a AS (SELECT arrival_year, arrival_month, country_citizenship, count(*) AS arrivals FROM cur
      WHERE arrival_date IS NOT NULL AND country_citizenship IS NOT NULL GROUP BY ALL)
SELECT arrival_year, arrival_month, country_citizenship,
  (SELECT min(country_name) FROM c WHERE c.country_id = a.country_citizenship) AS country_name, arrivals,
  CAST(dense_rank() OVER (PARTITION BY arrival_year, arrival_month ORDER BY arrivals DESC) AS INTEGER) AS rank
FROM a"""

BUSIEST_FLIGHTS_SQL = f"""
WITH {_CUR},
a AS (SELECT arrival_year, arrival_month, airline, flight_number, arrival_date, count(*) AS arrivals FROM cur
      WHERE airline IS NOT NULL AND flight_number IS NOT NULL AND arrival_date IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY arrival_year, arrival_month ORDER BY arrivals DESC) AS INTEGER) AS rank FROM a)
SELECT * FROM r WHERE rank <= 20"""

MONTH_OVER_MONTH_BY_COUNTRY_SQL = f"""
WITH {_CUR},
a AS (SELECT country_citizenship, arrival_year, arrival_month, count(*) AS arrivals FROM cur
      WHERE arrival_date IS NOT NULL GROUP BY ALL),
b AS (SELECT a.*, coalesce((SELECT p.arrivals FROM a p WHERE p.country_citizenship IS NOT DISTINCT FROM a.country_citizenship
        AND p.arrival_year * 12 + p.arrival_month = a.arrival_year * 12 + a.arrival_month - 1), 0) AS prev_arrivals FROM a)
SELECT country_citizenship, arrival_year, arrival_month, arrivals, prev_arrivals, arrivals - prev_arrivals AS change,
  CASE WHEN prev_arrivals <> 0 THEN (arrivals - prev_arrivals) / prev_arrivals END AS change_ratio
FROM b"""

ROLLING_7DAY_ARRIVALS_BY_PORT_SQL = f"""
WITH {_CUR},
a AS (SELECT port_of_entry, arrival_date, count(*) AS arrivals FROM cur WHERE arrival_date IS NOT NULL GROUP BY ALL)
SELECT port_of_entry, arrival_date, arrivals,
  sum(arrivals) OVER (PARTITION BY port_of_entry ORDER BY arrival_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
    AS arrivals_7d
FROM a"""

VISA_BY_STATE_PIVOT_SQL = f"""
WITH {_CUR}
SELECT state_code, count_if(visa_category = 1) AS business, count_if(visa_category = 2) AS pleasure,
  count_if(visa_category = 3) AS student, count_if(visa_category IS NULL OR visa_category NOT IN (1, 2, 3)) AS other,
  count(*) AS total
FROM cur GROUP BY ALL"""

ARRIVALS_ROLLUP_SQL = f"""
WITH {_CUR}
SELECT visa_category, mode_of_entry, gender,
  CAST(grouping(visa_category) * 4 + grouping(mode_of_entry) * 2 + grouping(gender) AS INTEGER) AS grouping_id,
  count(*) AS arrivals
FROM cur GROUP BY CUBE (visa_category, mode_of_entry, gender)"""

ANOMALOUS_PORT_DAYS_SQL = f"""
WITH {_CUR},
d AS (SELECT port_of_entry, arrival_date, count(*) AS arrivals FROM cur
      WHERE arrival_date IS NOT NULL AND port_of_entry IS NOT NULL GROUP BY ALL),
s AS (SELECT port_of_entry, count(*)::HUGEINT AS n, sum(arrivals)::HUGEINT AS s, sum(arrivals * arrivals)::HUGEINT AS q,
        avg(arrivals) AS mean_daily, stddev_pop(arrivals) AS sd_daily FROM d GROUP BY ALL)
SELECT d.port_of_entry, arrival_date, arrivals, mean_daily, sd_daily, (arrivals - mean_daily) / sd_daily AS z
FROM d JOIN s USING (port_of_entry)
WHERE n >= 30 AND n * q - s * s > 0 AND n * arrivals - s > 0 AND (n * arrivals - s) * (n * arrivals - s) > 9 * (n * q - s * s)"""

CALENDAR_GAP_FILL_SQL = f"""
WITH f AS ({IMMIGRATION_FACT_SQL}),
b AS (SELECT least(min(arrival_date), min(departure_date)) AS lo, greatest(max(arrival_date), max(departure_date)) AS hi FROM f),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS calendar_date FROM b WHERE lo IS NOT NULL)
SELECT calendar_date,
  CAST(year(calendar_date) * 10000 + month(calendar_date) * 100 + day(calendar_date) AS BIGINT) AS calendar_id,
  CAST(day(calendar_date) AS INTEGER) AS arrival_day, CAST(weekofyear(calendar_date) AS INTEGER) AS arrival_week,
  CAST(month(calendar_date) AS INTEGER) AS arrival_month, CAST(year(calendar_date) AS INTEGER) AS arrival_year,
  CAST(dayofweek(calendar_date) + 1 AS INTEGER) AS arrival_weekday,
  (SELECT count(*) FROM f WHERE f.arrival_date = days.calendar_date) AS arrivals,
  (SELECT count(*) FROM f WHERE f.departure_date = days.calendar_date) AS departures
FROM days"""

RETURNING_TRAVELLERS_BY_COUNTRY_SQL = f"""
WITH cur AS ({CURRENT_RECORDS_SQL}),
t AS (SELECT insnum, count(*) AS visits, min(TRY_CAST(trunc(i94cit) AS INTEGER)) AS country_citizenship
      FROM cur WHERE insnum IS NOT NULL GROUP BY ALL)
SELECT country_citizenship, count(*) AS travellers, count_if(visits >= 2) AS returning, sum(visits) AS visits
FROM t GROUP BY ALL"""

ADMISSION_NUMBER_CONFLICTS_SQL = f"""
WITH cur AS ({CURRENT_RECORDS_SQL})
SELECT TRY_CAST(trunc(admnum) AS BIGINT) AS admission_number, count(DISTINCT cicid) AS records,
  TRY_CAST(trunc(min(cicid)) AS BIGINT) AS min_record_id, TRY_CAST(trunc(max(cicid)) AS BIGINT) AS max_record_id
FROM cur WHERE admnum IS NOT NULL GROUP BY admnum HAVING count(DISTINCT cicid) > 1"""

VALIDATE_ARRIVAL_RECORDS_SQL = """
WITH r AS (
  SELECT cicid, source_file, landed_at,
    CASE WHEN arrdate <> 0 THEN DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER) END AS d,
    list_filter([
      CASE WHEN arrdate IS NULL OR arrdate = 0 THEN 'bad_arrival_date' END,
      CASE WHEN depdate IS NOT NULL AND depdate <> 0 AND trunc(depdate) < trunc(arrdate) THEN 'departure_before_arrival' END,
      CASE WHEN cicid IS NULL THEN 'missing_record_id' END,
      CASE WHEN i94yr IS NOT NULL AND i94mon IS NOT NULL AND arrdate IS NOT NULL AND arrdate <> 0
           AND (i94yr <> year(DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER))
             OR i94mon <> month(DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER))) THEN 'month_mismatch' END,
      CASE WHEN i94visa IS NULL OR i94visa NOT IN (1, 2, 3) THEN 'unknown_visa_category' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM arrival_records)
SELECT cicid, source_file, landed_at, list_sort(reasons) AS reasons FROM r WHERE len(reasons) > 0"""

DECODE_ENTRY_MODE_SQL = f"""
SELECT record_id, mode_of_entry,
  CASE mode_of_entry WHEN 1 THEN 'Air' WHEN 2 THEN 'Sea' WHEN 3 THEN 'Land' WHEN 9 THEN 'Not reported' END AS mode_name
FROM ({IMMIGRATION_FACT_SQL})"""

REFERENTIAL_INTEGRITY_REPORT_SQL = f"""
WITH f AS ({IMMIGRATION_FACT_SQL}), p AS ({PORTS_DIM_SQL}), c AS ({COUNTRY_DIM_SQL}), s AS ({US_STATES_DIM_SQL}),
v AS ({VISA_DIM_SQL}),
links AS (
  SELECT 'port' AS link, port_of_entry::VARCHAR AS code, port_of_entry IN (SELECT port_id FROM p WHERE port_id IS NOT NULL) AS known FROM f WHERE port_of_entry IS NOT NULL
  UNION ALL SELECT 'citizenship', country_citizenship::VARCHAR, country_citizenship IN (SELECT country_id FROM c WHERE country_id IS NOT NULL) FROM f WHERE country_citizenship IS NOT NULL
  UNION ALL SELECT 'residence', country_residence::VARCHAR, country_residence IN (SELECT country_id FROM c WHERE country_id IS NOT NULL) FROM f WHERE country_residence IS NOT NULL
  UNION ALL SELECT 'state', state_code, state_code IN (SELECT us_state_id FROM s WHERE us_state_id IS NOT NULL) FROM f WHERE state_code IS NOT NULL
  UNION ALL SELECT 'visa', visa_category::VARCHAR, visa_category IN (SELECT visa_category_id FROM v WHERE visa_category_id IS NOT NULL) FROM f WHERE visa_category IS NOT NULL)
SELECT link, count(*) AS checked, count_if(NOT known) AS orphan_rows, count(DISTINCT CASE WHEN NOT known THEN code END) AS orphan_codes
FROM links GROUP BY link"""

SOURCE_FILE_RECONCILIATION_SQL = f"""
WITH d AS (SELECT *, count(*) AS copies FROM arrival_records GROUP BY ALL),
f AS (SELECT *, ({IMMIGRATION_FACT_SQL.split(' WHERE ', 1)[1]}) AS kept FROM d)
SELECT source_file, sum(copies) AS raw_rows, sum(CASE WHEN kept THEN 0 ELSE copies END) AS empty_rows,
  sum(CASE WHEN kept THEN copies ELSE 0 END) AS fact_rows, count(DISTINCT cicid) AS distinct_records,
  sum(copies) - count(*) AS exact_repeats, min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM f GROUP BY source_file"""

DUPLICATE_RECORD_REPORT_SQL = """
WITH d AS (SELECT *, count(*) AS copies FROM arrival_records GROUP BY ALL)
SELECT cicid, sum(copies) AS rows, count(DISTINCT source_file) AS files, sum(copies) - count(*) AS exact_repeats
FROM d GROUP BY cicid HAVING sum(copies) > 1"""

LOAD_LABELS_SQL = f"""
SELECT 'visa_dim' AS table_name, CAST(visa_category_id AS VARCHAR) AS code, visa_category_name AS name FROM ({VISA_DIM_SQL})
UNION ALL SELECT 'country_dim', CAST(country_id AS VARCHAR), country_name FROM ({COUNTRY_DIM_SQL})
UNION ALL SELECT 'ports_dim', port_id, port_name FROM ({PORTS_DIM_SQL})
UNION ALL SELECT 'us_states_dim', us_state_id, us_state_name FROM ({US_STATES_DIM_SQL})"""

CURRENT_FACT_WITH_SOURCE_SQL = CURRENT_FACT_SQL.replace(
    "FROM (SELECT ", "FROM (SELECT source_file, landed_at, ", 1
)

ARRIVALS_BY_PORT_ISO_WEEK_SQL = f"""
WITH {_CUR}
SELECT port_of_entry, CAST(isoyear(arrival_date) AS INTEGER) AS iso_year, CAST(weekofyear(arrival_date) AS INTEGER) AS iso_week,
  count(*) AS arrivals
FROM cur WHERE arrival_date IS NOT NULL GROUP BY ALL"""

LATE_ARRIVALS_BY_DELIVERY_SQL = f"""
WITH f AS (SELECT *, CASE WHEN regexp_matches(source_file, '_(\\d{{4}})_(\\d{{2}})')
                     THEN regexp_extract(source_file, '_(\\d{{4}})_(\\d{{2}})', 1) || '-' || regexp_extract(source_file, '_(\\d{{4}})_(\\d{{2}})', 2) END AS dm
           FROM (SELECT arrival_date, source_file FROM ({IMMIGRATION_FACT_SQL.replace(" FROM arrival_records", ", source_file FROM arrival_records", 1)})))
SELECT source_file, count(*) AS fact_rows,
  count_if(arrival_date IS NOT NULL AND dm IS NOT NULL AND strftime(arrival_date, '%Y-%m') < dm) AS earlier_month_rows,
  count_if(arrival_date IS NOT NULL AND dm IS NOT NULL AND strftime(arrival_date, '%Y-%m') < dm) / count(*) AS earlier_share
FROM f GROUP BY source_file"""

DEDUPE_BY_KEY_SQL = (
    "SELECT * EXCLUDE (__rn) FROM (SELECT *, row_number() OVER (PARTITION BY cicid ORDER BY landed_at DESC) AS __rn "
    "FROM arrival_records) WHERE __rn = 1"
)
