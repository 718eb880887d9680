"""Entry points of the reports, dimensions, profiles and lake jobs over the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import profiling
from starmart.operators.cleaning import drop_sparse_rows as _drop_sparse_rows
from starmart.operators.dedupe import dedupe_by_key as _dedupe_by_key
from starmart.plans import  labels, lake, model, reports
from starmart.session import run_dir, shared_dir
from starmart.sources.lake import read_table, table_path, write_table
from starmart.sources.tables import (
    AIRPORT_CODES,
    ARRIVAL_RECORDS,
    CITY_DEMOGRAPHICS,
    LABEL_SOURCE,
    read_input,
)


def _raw(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_input(spark, input_dir, ARRIVAL_RECORDS)


def _labels(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_input(spark, input_dir, LABEL_SOURCE)


def _airports(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_input(spark, input_dir, AIRPORT_CODES)


def _demographics(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_input(spark, input_dir, CITY_DEMOGRAPHICS)


def _fact(spark: SparkSession, input_dir: str) -> DataFrame:
    return model.immigration_fact(_raw(spark, input_dir))


# --- reports over current records -------------------------------------------------


def monthly_arrivals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Arrivals per entry month, citizenship country name and visa category name."""
    lbl = _labels(spark, input_dir)
    return reports.monthly_arrivals(_raw(spark, input_dir), labels.country_dim(lbl), labels.visa_dim(lbl))


def arrivals_by_port_month(spark: SparkSession, input_dir: str) -> DataFrame:
    """Arrivals per port of entry and arrival month, with the port's name."""
    return reports.arrivals_by_port_month(_raw(spark, input_dir), labels.ports_dim(_labels(spark, input_dir)))


def arrivals_by_state_month(spark: SparkSession, input_dir: str) -> DataFrame:
    """Arrivals per state of address and arrival month, with the state's share of the month."""
    return reports.arrivals_by_state_month(_raw(spark, input_dir), labels.us_states_dim(_labels(spark, input_dir)))


def citizenship_residence_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Arrivals per pair of citizenship and residence countries, with their names."""
    return reports.citizenship_residence_matrix(_raw(spark, input_dir), labels.country_dim(_labels(spark, input_dir)))


def top_ports_per_month(spark: SparkSession, input_dir: str) -> DataFrame:
    """The ten busiest ports of each arrival month, ties at the boundary kept."""
    return reports.top_ports_per_month(_raw(spark, input_dir))


def stay_length_by_visa(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stay count, mean, median, 90th percentile and maximum per visa category."""
    return reports.stay_length_by_visa(_raw(spark, input_dir), labels.visa_dim(_labels(spark, input_dir)))


def open_stays_by_month(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per arrival month, arrivals without a recorded departure and their share."""
    return reports.open_stays_by_month(_raw(spark, input_dir))


def arrivals_by_age_band_gender(spark: SparkSession, input_dir: str) -> DataFrame:
    """Arrivals per ten-year age band and recorded gender."""
    return reports.arrivals_by_age_band_gender(_raw(spark, input_dir))


def airline_share_by_port(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each airline's share of the arrivals at each port."""
    return reports.airline_share_by_port(_raw(spark, input_dir))


def visa_type_mix_by_country(spark: SparkSession, input_dir: str) -> DataFrame:
    """Visa type counts and shares per citizenship country."""
    return reports.visa_type_mix_by_country(_raw(spark, input_dir))


def arrivals_by_weekday(spark: SparkSession, input_dir: str) -> DataFrame:
    """Arrivals per weekday of arrival (Sunday = 1) and visa category."""
    return reports.arrivals_by_weekday(_raw(spark, input_dir))


def arrivals_by_entry_mode_month(spark: SparkSession, input_dir: str) -> DataFrame:
    """Arrivals per arrival month and named mode of entry."""
    return reports.arrivals_by_entry_mode_month(_raw(spark, input_dir))


def departure_match_rate_by_month(spark: SparkSession, input_dir: str) -> DataFrame:
    """Share of each month's arrivals matched to a departure record."""
    return reports.departure_match_rate_by_month(_raw(spark, input_dir))


def country_rank_by_month(spark: SparkSession, input_dir: str) -> DataFrame:
    """Citizenship countries ranked (dense) by arrivals within each month."""
    return reports.country_rank_by_month(_raw(spark, input_dir), labels.country_dim(_labels(spark, input_dir)))


def busiest_flights(spark: SparkSession, input_dir: str) -> DataFrame:
    """The twenty busiest flights (carrier, number, day) of each month, ties kept."""
    return reports.busiest_flights(_raw(spark, input_dir))


def month_over_month_by_country(spark: SparkSession, input_dir: str) -> DataFrame:
    """Monthly arrivals per citizenship country with the change from the month before."""
    return reports.month_over_month_by_country(_raw(spark, input_dir))


def rolling_7day_arrivals_by_port(spark: SparkSession, input_dir: str) -> DataFrame:
    """Daily arrivals per port with a trailing seven-calendar-day total."""
    return reports.rolling_7day_arrivals_by_port(_raw(spark, input_dir))


def visa_by_state_pivot(spark: SparkSession, input_dir: str) -> DataFrame:
    """One row per state of address with arrivals split into visa-category columns."""
    return reports.visa_by_state_pivot(_raw(spark, input_dir))


def arrivals_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Arrival counts for every grouping of visa category, mode and gender, with grouping ids."""
    return reports.arrivals_rollup(_raw(spark, input_dir))


def anomalous_port_days(spark: SparkSession, input_dir: str) -> DataFrame:
    """Days on which a port's arrivals exceed its daily mean by more than three deviations."""
    return reports.anomalous_port_days(_raw(spark, input_dir))


def returning_travellers_by_country(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per citizenship country, identified travellers and how many came more than once."""
    return reports.returning_travellers_by_country(_raw(spark, input_dir))


def admission_number_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Admission numbers shared by different records, which break joins on admission."""
    return reports.admission_number_conflicts(_raw(spark, input_dir))


def current_fact(spark: SparkSession, input_dir: str) -> DataFrame:
    """Current records as fact rows with their arrival month, delivery file and landing time."""
    cur = model.current_fact(_raw(spark, input_dir), extra=["source_file", "landed_at"])
    return cur.select("source_file", "landed_at", *[c for c in cur.columns if c not in ("source_file", "landed_at")])


def arrivals_by_port_iso_week(spark: SparkSession, input_dir: str) -> DataFrame:
    """Arrivals per port and ISO week, with the ISO week-year."""
    return reports.arrivals_by_port_iso_week(_raw(spark, input_dir))


def late_arrivals_by_delivery(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per delivery file, fact rows of earlier months and their share."""
    return reports.late_arrivals_by_delivery(_raw(spark, input_dir))


# --- raw-record reports -------------------------------------------------------------


def dedupe_by_key(spark: SparkSession, input_dir: str) -> DataFrame:
    """One row per record id (NULL one key): the most recently landed version."""
    return _dedupe_by_key(_raw(spark, input_dir), ["cicid"], "landed_at")


def source_file_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per delivered file: raw, empty and fact rows, distinct records, exact repeats, landing span."""
    return reports.source_file_reconciliation(_raw(spark, input_dir))


def duplicate_record_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Record ids held by more than one row, with their rows, files and exact copies."""
    return reports.duplicate_record_report(_raw(spark, input_dir))


def validate_arrival_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Quarantine failing records with their reasons; valid records go on to the fact."""
    return lake.quarantine_records(_raw(spark, input_dir), run_dir(spark, "validated"))


def preview_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """The first five raw records in a repeatable order."""
    return profiling.preview_rows(_raw(spark, input_dir), 5)


def null_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Type, missing count and missing fraction of every column of the arrival records."""
    return profiling.null_profile(_raw(spark, input_dir))


def sparse_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Columns of the arrival records more than 80% missing."""
    return profiling.sparse_columns(_raw(spark, input_dir), 0.8)


def drop_sparse_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Arrival records without their sparse columns and without rows left empty."""
    return profiling.drop_sparse_columns(_raw(spark, input_dir), 0.8, keep=[])


def drop_sparse_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Arrival records without rows more than 80% missing."""
    return _drop_sparse_rows(_raw(spark, input_dir), 0.8)


# --- fact and dimensions ------------------------------------------------------------


def immigration_fact(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fact rows of every raw record (repeats kept): dates converted, numbers truncated, columns renamed."""
    return _fact(spark, input_dir)


def decode_entry_mode(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each fact row's mode of entry with its name."""
    return reports.decode_entry_mode(_fact(spark, input_dir))


def mask_columns(spark: SparkSession, input_dir: str, secret: str | None = None) -> DataFrame:
    """Fact with the admission number replaced by a keyed token.

    The secret comes from ``spark.starmart.mask.secret`` when set; otherwise a random
    one is drawn for this run, so tokens only compare within the run.
    """
    import secrets

    secret = secret or spark.conf.get("spark.starmart.mask.secret", None) or secrets.token_hex(32)
    return lake.publish_masked_fact(_fact(spark, input_dir), run_dir(spark, "published"), secret)


def star_join(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every fact row labelled with its visa, country, port and state names; row count unchanged."""
    lbl = _labels(spark, input_dir)
    lookups = {
        "visa_category_name": (labels.lookup(labels.visa_dim(lbl), "visa_category_id", "visa_category_name"),
                               "visa_category", "visa_category_id"),
        "citizenship_name": (labels.lookup(labels.country_dim(lbl), "country_id", "country_name"),
                             "country_citizenship", "country_id"),
        "residence_name": (labels.lookup(labels.country_dim(lbl), "country_id", "country_name"),
                           "country_residence", "country_id"),
        "port_name": (labels.lookup(labels.ports_dim(lbl), "port_id", "port_name"), "port_of_entry", "port_id"),
        "state_name": (labels.lookup(labels.us_states_dim(lbl), "us_state_id", "us_state_name"),
                       "state_code", "us_state_id"),
    }
    # code lists are bounded by the code-list text, which does not grow with the data
    return model.star_join(_fact(spark, input_dir), lookups, bounded_lookups=True)


def referential_integrity_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per fact-to-dimension link: rows checked, orphan rows and orphan codes."""
    lbl = _labels(spark, input_dir)
    dims = {
        "ports_dim": labels.ports_dim(lbl),
        "country_dim": labels.country_dim(lbl),
        "us_states_dim": labels.us_states_dim(lbl),
        "visa_dim": labels.visa_dim(lbl),
    }
    return reports.referential_integrity_report(_fact(spark, input_dir), dims)


def calendar_gap_fill(spark: SparkSession, input_dir: str) -> DataFrame:
    """A gap-free calendar over the fact's dates with parts, a date key and daily counts."""
    return reports.calendar_gap_fill(_fact(spark, input_dir))


def _published(spark: SparkSession, name: str, dim: DataFrame) -> DataFrame:
    """Write a dimension, replacing its earlier contents, and return it as written."""
    path = table_path(f"{shared_dir(spark)}/dimensions", name)
    write_table(dim, path)
    return read_table(spark, path, dim.schema)


def extract_label_list(spark: SparkSession, input_dir: str, marker: str = "I94PORT") -> DataFrame:
    """One code list (I94PORT by default) as numbered code and label pairs."""
    return labels.extract_label_list(_labels(spark, input_dir), marker)


def visa_dim(spark: SparkSession, input_dir: str) -> DataFrame:
    """The visa category dimension from the I94VISA code list."""
    return _published(spark, "visa_dim", labels.visa_dim(_labels(spark, input_dir)))


def country_dim(spark: SparkSession, input_dir: str) -> DataFrame:
    """The country dimension from the I94CIT code list."""
    return _published(spark, "country_dim", labels.country_dim(_labels(spark, input_dir)))


def ports_dim(spark: SparkSession, input_dir: str) -> DataFrame:
    """The port dimension from the I94PORT code list."""
    return _published(spark, "ports_dim", labels.ports_dim(_labels(spark, input_dir)))


def us_states_dim(spark: SparkSession, input_dir: str) -> DataFrame:
    """The state dimension from the I94ADDR code list."""
    return _published(spark, "us_states_dim", labels.us_states_dim(_labels(spark, input_dir)))


def us_airports_dim(spark: SparkSession, input_dir: str) -> DataFrame:
    """Home-country airports with an IATA code and a state code from the region."""
    return _published(spark, "us_airports_dim", model.us_airports_dim(_airports(spark, input_dir)))


def demographics_dim(spark: SparkSession, input_dir: str) -> DataFrame:
    """City demographics with whole-number counts and a unique row id."""
    return _published(spark, "demographics_dim", model.demographics_dim(_demographics(spark, input_dir)))


def load_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Writes the four code dimensions and returns their rows together."""
    return lake.load_labels(_labels(spark, input_dir), run_dir(spark, "lake"))


# --- lake jobs that need stored state -------------------------------------------------


def calendar_dim(spark: SparkSession, input_dir: str) -> DataFrame:
    """Calendar built from the fact as written to a fresh lake folder."""
    root = run_dir(spark, "lake")
    lake.load_immigration(_raw(spark, input_dir), root)
    return lake.read_table(spark, lake.table_path(root, "calendar_dim"), lake.LAKE_TABLES["calendar_dim"][0])


def read_fact_partition(spark: SparkSession, input_dir: str, category: int = 1) -> DataFrame:
    """Loads the fact into a fresh lake folder, then reads one visa-category partition of it."""
    root = run_dir(spark, "lake")
    lake.load_immigration(_raw(spark, input_dir), root)
    return lake.read_fact_partition(spark, root, category)


def incremental_fact_append(spark: SparkSession, input_dir: str) -> DataFrame:
    """Loads delivery files not yet loaded, one at a time, and returns the stored fact."""
    return lake.incremental_fact_append(_raw(spark, input_dir), run_dir(spark, "deliveries"))


def refresh_month(
    spark: SparkSession, input_dir: str, month: str = "2016-07", corrected_file: str = "arrivals_2016_07_r2.sas7bdat"
) -> DataFrame:
    """Load every delivery except the corrected one, then refresh its month with it."""
    raw = _raw(spark, input_dir)
    root = run_dir(spark, "deliveries")
    lake.load_delivery_files(raw.where(F.col("source_file") != corrected_file), root)
    return lake.refresh_month(raw, root, month, corrected_file)


def delivery_calendar(spark: SparkSession, input_dir: str) -> DataFrame:
    """The calendar of the stored fact after July's refresh, kept by counting dates per delivery."""
    raw, root, corrected = _raw(spark, input_dir), run_dir(spark, "deliveries"), "arrivals_2016_07_r2.sas7bdat"
    lake.load_delivery_files(raw.where(F.col("source_file") != corrected), root)
    lake.delivery_calendar(spark, root)
    lake.refresh_month(raw, root, "2016-07", corrected)
    return lake.delivery_calendar(spark, root).drop("calendar_id")


def merge_redelivered_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apply the deliveries in landed order, in two merges, to a record-keyed store."""
    raw = _raw(spark, input_dir)
    root = run_dir(spark, "merged")
    firsts = raw.groupBy("source_file").agg(F.min("landed_at").alias("first"))
    cut = firsts.agg(F.percentile_approx("first", 0.5).alias("cut"))
    tagged = raw.join(F.broadcast(firsts), "source_file").crossJoin(F.broadcast(cut))
    early = tagged.where(F.col("first") <= F.col("cut")).drop("first", "cut")
    late = tagged.where(F.col("first") > F.col("cut")).drop("first", "cut")
    lake.merge_records(early, root)
    lake.merge_records(late, root)
    return lake.merged_fact(spark, root)


# --- estimates, samples, linkage and models ---------------------------------------------


# --- the daily lake -----------------------------------------------------------------


# --- comparisons of deliveries ---------------------------------------------------------


# --- stays ------------------------------------------------------------------------------


# --- histories and appended deliveries ----------------------------------------------------


# --- profiles kept for each delivery --------------------------------------------------------
