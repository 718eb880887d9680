"""Lake jobs: load, build, check and publish the star schema, and keep the fact current.

Tables are written whole with ``mode("overwrite")``, so a rerun replaces earlier
contents and never depends on them.  The calendar is built from the fact as written,
not from a second pass over the raw records.  Delivery-level stores keep one
directory per delivery month and file, so a file load or a month refresh rewrites
only its own directories.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schemas
from starmart.operators.cleaning import clean_table, log_cleaning
from starmart.operators.dedupe import dedupe_by_key
from starmart.operators.quality import QualityCheckError, check_report, failed_checks
from starmart.plans import labels, model
from starmart.session import stored as store_rows
from starmart.sources import snapshots
from starmart.sources.arrival_files import list_deliveries, read_arrival_files
from starmart.sources.delimited import read_delimited
from starmart.sources.lake import read_partition, read_table, table_path, write_table
from starmart.sources.pointer import list_markers, read_pointer, write_marker, write_pointer

log = logging.getLogger("starmart")

# Every lake table with its declared schema, checked key and partition columns.
LAKE_TABLES: dict[str, tuple[T.StructType, str, list[str]]] = {
    "calendar_dim": (schemas.CALENDAR_DIM_SCHEMA, "calendar_id", []),
    "demographics_dim": (schemas.DEMOGRAPHICS_DIM_SCHEMA, "record_id", []),
    "country_dim": (schemas.COUNTRY_DIM_SCHEMA, "country_id", []),
    "ports_dim": (schemas.PORTS_DIM_SCHEMA, "port_id", []),
    "us_airports_dim": (schemas.US_AIRPORTS_DIM_SCHEMA, "ident", []),
    "visa_dim": (schemas.VISA_DIM_SCHEMA, "visa_category_id", []),
    "immigration_fact": (schemas.FACT_SCHEMA, "record_id", ["visa_category"]),
    "us_states_dim": (schemas.US_STATES_DIM_SCHEMA, "us_state_id", []),
}


@dataclass
class LakeInputs:
    """Where the raw inputs are.

    ``records`` is a DataFrame of raw record rows (e.g. from ``read_arrival_files``),
    ``label_source`` the numbered code-list lines, ``airports_csv`` and
    ``demographics_csv`` the delimited files.
    """

    records: DataFrame
    label_source: DataFrame
    airports_csv: str
    demographics_csv: str


def load_labels(label_source: DataFrame, out_root: str) -> DataFrame:
    """Write the four code dimensions; return ``(table_name, code, name)`` rows of all four."""
    dims = {
        "visa_dim": (labels.visa_dim(label_source), "visa_category_id", "visa_category_name"),
        "country_dim": (labels.country_dim(label_source), "country_id", "country_name"),
        "ports_dim": (labels.ports_dim(label_source), "port_id", "port_name"),
        "us_states_dim": (labels.us_states_dim(label_source), "us_state_id", "us_state_name"),
    }
    spark = label_source.sparkSession
    parts = []
    for name, (df, key, value) in dims.items():
        path = table_path(out_root, name)
        write_table(df, path)
        written = read_table(spark, path, LAKE_TABLES[name][0])
        parts.append(written.select(F.lit(name).alias("table_name"), F.col(key).cast("string").alias("code"),
                                    F.col(value).alias("name")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_immigration(records: DataFrame, out_root: str) -> DataFrame:
    """Write the fact (partitioned by visa category) and the calendar built from it.

    Returns the fact as read back from storage.
    """
    spark = records.sparkSession
    observations: list = []
    cleaned = clean_table(records.select(*[c for c, _ in schemas.RECORD_COLUMNS]), schemas.FACT_DROPPED,
                          "arrival_records", observations)
    fact = model.immigration_fact(cleaned)
    fact_path = table_path(out_root, "immigration_fact")
    write_table(fact, fact_path, ["visa_category"])
    log_cleaning(observations)
    log.info("immigration_fact written: %s", fact_path)
    written = read_table(spark, fact_path, schemas.FACT_SCHEMA)
    write_table(model.calendar_dim(written), table_path(out_root, "calendar_dim"))
    return written


def load_airports(spark: SparkSession, airports_csv: str, out_root: str) -> DataFrame:
    """Read the airport list by header, clean it, write ``us_airports_dim`` and return it as written."""
    raw = read_delimited(spark, airports_csv, schemas.AIRPORT_CODES_SCHEMA, sep=",")
    observations: list = []
    cleaned = clean_table(raw, [], "airport_codes", observations)
    dim = model.us_airports_dim(cleaned)
    path = table_path(out_root, "us_airports_dim")
    write_table(dim, path)
    log_cleaning(observations)
    return read_table(spark, path, schemas.US_AIRPORTS_DIM_SCHEMA)


def load_demographics(spark: SparkSession, demographics_csv: str, out_root: str) -> DataFrame:
    """Read the demographics by header, clean it, write ``demographics_dim`` and return it as written."""
    raw = read_delimited(spark, demographics_csv, schemas.CITY_DEMOGRAPHICS_SCHEMA, sep=";")
    observations: list = []
    cleaned = clean_table(raw, [], "city_demographics", observations)
    dim = model.demographics_dim(cleaned)
    path = table_path(out_root, "demographics_dim")
    write_table(dim, path)
    log_cleaning(observations)
    return read_table(spark, path, schemas.DEMOGRAPHICS_DIM_SCHEMA)


def quality_report(spark: SparkSession, lake_root: str) -> DataFrame:
    """Check the eight tables, read back with their declared schemas, and return the 16 rows.

    Every check is evaluated before the job fails: when any did not pass, the error
    names all of them and holds the whole report as ``report``.
    """
    tables = {
        name: (read_table(spark, table_path(lake_root, name), schema), key)
        for name, (schema, key, _) in LAKE_TABLES.items()
    }
    report = check_report(tables)
    return raise_on_failure(spark.createDataFrame(report.collect(), report.schema))


def raise_on_failure(report: DataFrame) -> DataFrame:
    """Fail, naming every failed check, when any check failed; otherwise return the report."""
    rows = report.collect()
    failed = failed_checks(rows)
    if failed:
        err = QualityCheckError(failed)
        err.report = report
        raise err
    return report


def build_lake(spark: SparkSession, inputs: LakeInputs, lake_root: str) -> DataFrame:
    """Rebuild all eight tables under ``lake_root``, check them and fail on any failed check."""
    load_labels(inputs.label_source, lake_root)
    load_immigration(inputs.records, lake_root)
    load_airports(spark, inputs.airports_csv, lake_root)
    load_demographics(spark, inputs.demographics_csv, lake_root)
    return quality_report(spark, lake_root)


def build_lake_report(spark: SparkSession, inputs: LakeInputs, lake_root: str) -> DataFrame:
    """Run :func:`build_lake` and return its 16 check rows, whether or not the gate passed."""
    try:
        return build_lake(spark, inputs, lake_root)
    except QualityCheckError as err:
        log.error("%s", err)
        return err.report


def publish_lake_snapshot(spark: SparkSession, inputs: LakeInputs, lake_root: str) -> DataFrame:
    """Build into a fresh snapshot folder and make it current only if every check passes.

    Readers resolve the current snapshot through the pointer file, which is replaced
    in one step; a failed build leaves the previous snapshot current and untouched.
    Records with a landing time also give the snapshot its ``current_fact`` table.
    """
    snapshot = f"{lake_root.rstrip('/')}/snapshots/{uuid.uuid4().hex}"
    try:
        build_lake(spark, inputs, snapshot)
        failed = 0
        if "landed_at" in inputs.records.columns:
            write_current_fact(inputs.records, snapshot)
        write_pointer(lake_root, snapshot)
        published = True
    except QualityCheckError as err:
        failed = len(err.failed)
        published = False
    return spark.createDataFrame([(published, failed)], "published boolean, failed_checks bigint")


def current_snapshot(lake_root: str) -> str | None:
    """Folder of the current published snapshot, or None before the first publish."""
    return read_pointer(lake_root)


def read_fact_partition(spark: SparkSession, lake_root: str, category: int = 1) -> DataFrame:
    """Fact rows of one visa category; only that partition's files are read."""
    return read_partition(spark, table_path(lake_root, "immigration_fact"), schemas.FACT_SCHEMA,
                          "visa_category", category)


def write_current_fact(records: DataFrame, out_root: str) -> DataFrame:
    """Write the current records' fact rows once, partitioned by arrival year and month.

    Reports over current records accept this table in place of the raw records: the
    dedupe then runs once per load instead of once per report, and a report on some
    months reads only their partitions.  Returns the table as written.
    """
    spark = records.sparkSession
    current = model.current_fact(records, extra=["source_file", "landed_at"])
    path = table_path(out_root, "current_fact")
    write_table(current, path, ["arrival_year", "arrival_month"])
    return spark.read.parquet(path)


def quarantine_records(records: DataFrame, out_root: str) -> DataFrame:
    """Write rows failing a validation rule, with their reasons, to ``quarantine`` and the
    fact rows of the valid ones to ``immigration_fact``; return the quarantine as written.

    The rules are expressions over a single row, so each output is one filtered scan and
    nothing is shuffled to split the rows.
    """
    from starmart.plans.reports import validation_reasons

    spark = records.sparkSession
    checked = records.withColumn("reasons", validation_reasons())
    q_path = table_path(out_root, "quarantine")
    checked.where(F.size("reasons") > 0).select("cicid", "source_file", "landed_at", "reasons").write.mode(
        "overwrite").parquet(q_path)
    valid = checked.where(F.size("reasons") == 0).drop("reasons")
    write_table(model.immigration_fact(valid), table_path(out_root, "immigration_fact"), ["visa_category"])
    return spark.read.parquet(q_path)


def publish_masked_fact(fact: DataFrame, out_root: str, secret: str) -> DataFrame:
    """Write the fact for wide access with ``admission_number`` replaced by a keyed token.

    The raw number never reaches the written table; the token column takes its place
    at the end.  Returns the table as written.
    """
    from starmart.operators.masking import mask_columns

    masked = mask_columns(fact, {"admission_number": "admission_token"}, secret)
    cols = [c for c in masked.columns if c != "admission_token"] + ["admission_token"]
    path = table_path(out_root, "immigration_fact_masked")
    write_table(masked.select(*cols), path, ["visa_category"])
    return fact.sparkSession.read.parquet(path).select(*cols)


# ---------------------------------------------------------------------------------
# Delivery-level fact store: root/delivery_month=YYYY-MM/source_file=<file>/

DELIVERY_COLUMNS = schemas.FACT_COLUMNS + ["source_file"]


def delivery_month(file_col) -> F.Column:
    """``YYYY-MM`` of a delivery file named ``..._YYYY_MM...``."""
    m = F.regexp_extract(file_col, r"_(\d{4})_(\d{2})", 0)
    return F.when(m != "", F.concat(F.regexp_extract(file_col, r"_(\d{4})_(\d{2})", 1), F.lit("-"),
                                    F.regexp_extract(file_col, r"_(\d{4})_(\d{2})", 2)))


def delivery_rows(records: DataFrame) -> DataFrame:
    """Fact rows of delivered records, with their file and delivery month."""
    fact = model.immigration_fact(records, extra=["source_file"])
    return fact.withColumn("delivery_month", delivery_month(F.col("source_file")))


def read_delivery_store(spark: SparkSession, root: str) -> DataFrame:
    """The delivery-level fact store with its ``source_file`` column (delivery month dropped).

    A refreshed month shows the corrected file alone; a file whose refresh has not
    been completed is not shown at all.
    """
    schema = T.StructType([*schemas.FACT_SCHEMA.fields, *_DELIVERY_KEYS])
    return _shown(read_table(spark, root, schema), root).select(*DELIVERY_COLUMNS)


_DELIVERY_KEYS = [T.StructField("delivery_month", T.StringType()), T.StructField("source_file", T.StringType())]


def _shown(rows: DataFrame, root: str) -> DataFrame:
    """Those of ``rows`` whose delivery readers see."""
    # markers are named number=month=file, and the highest number of a month counts
    refreshed = dict(m.split("=", 2)[1:] for m in sorted(list_markers(root, "_refreshed")))
    pending = list_markers(root, "_refreshing") - set(refreshed.values())
    for month, name in refreshed.items():
        rows = rows.where(~F.col("delivery_month").eqNullSafe(month) | (F.col("source_file") == name))
    if pending:
        rows = rows.where(~F.coalesce(F.col("source_file"), F.lit("")).isin(*pending))
    return rows


def delivery_calendar(spark: SparkSession, root: str) -> DataFrame:
    """The calendar of the delivery-level store, from the dates counted for each delivery.

    Counts are kept beside the store.  Only deliveries loaded since the last call are read;
    after a refresh these are the corrected file alone, whose counts take the place of the
    month's earlier ones.
    """
    loads = {name: read_pointer(f"{root}/_loaded", f"{name}.done") for name in _loaded_files(root)}
    counted = list_markers(root, "_counted")
    new = {name: load for name, load in loads.items() if f"{load}={name}" not in counted}
    if new:
        schema = T.StructType([*[f for f in schemas.FACT_SCHEMA if f.name in ("arrival_date", "departure_date")], *_DELIVERY_KEYS])
        rows = read_table(spark, root, schema).where(F.col("source_file").isin(*new))
        load = F.create_map(*[F.lit(x) for pair in new.items() for x in pair])[F.col("source_file")]
        counts = model.date_counts(rows, ["delivery_month", "source_file"]).withColumn("load", load)
        (
            counts.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("delivery_month", "source_file", "load")
            .parquet(f"{root}/_dates")
        )
        for name, load_id in new.items():
            write_marker(root, "_counted", f"{load_id}={name}")
    kept = T.StructType([*model.DATE_COUNTS_SCHEMA.fields, *_DELIVERY_KEYS, T.StructField("load", T.StringType())])
    counts = _shown(read_table(spark, f"{root}/_dates", kept), root).where(F.col("load").isin(*loads.values()))
    return model.calendar_from_counts(model.added_up(counts))


def _loaded_files(root: str) -> set[str]:
    return list_markers(root, "_loaded")


def load_delivery_file(records: DataFrame, root: str, source_file: str) -> None:
    """Write one delivery file's fact rows into its own partition and record it as loaded.

    The write replaces only that file's partition (dynamic overwrite), so loading the
    same file again never doubles it; the marker is written after the data commit,
    so a file whose write was interrupted is not seen as loaded and is written again.
    """
    rows = delivery_rows(records.where(F.col("source_file") == source_file))
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("delivery_month", "source_file")
        .parquet(root)
    )
    write_marker(root, "_loaded", source_file, uuid.uuid4().hex)


def load_delivery_files(records: DataFrame, root: str) -> DataFrame:
    """Load every delivery file in ``records`` in one write and record them all as loaded.

    Each file still lands in its own partition (dynamic overwrite), so running this
    again, or loading one of the files again later, replaces rather than doubles it.
    Returns the stored fact.
    """
    spark = records.sparkSession
    (
        delivery_rows(records).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("delivery_month", "source_file")
        .parquet(root)
    )
    for row in records.select("source_file").distinct().collect():
        write_marker(root, "_loaded", row.source_file, uuid.uuid4().hex)
    return read_delivery_store(spark, root)


def incremental_fact_append(records: DataFrame, root: str) -> DataFrame:
    """Load every delivery file not yet recorded, one file at a time, in landed order.

    Returns the stored fact.  Stopping at any moment and running again resumes
    without loss or doubling.
    """
    spark = records.sparkSession
    firsts = records.groupBy("source_file").agg(F.min("landed_at").alias("first"))
    files = firsts.orderBy("first", "source_file").collect()
    done = _loaded_files(root)
    for row in files:
        if row.source_file in done:
            continue
        load_delivery_file(records, root, row.source_file)
    return read_delivery_store(spark, root)


def incremental_load_from_files(spark: SparkSession, location: str, root: str, pattern: str | None = None) -> DataFrame:
    """Load every delivery under ``location`` not yet recorded, one at a time, oldest first.

    Spark skips the files of all other deliveries, so the work of a run is proportional
    to the new ones, not to everything delivered so far.  Returns the stored fact.
    """
    done = _loaded_files(root)
    for name in list_deliveries(spark, location, pattern):
        if name not in done:
            load_delivery_file(read_arrival_files(spark, location, pattern=pattern), root, name)
    return read_delivery_store(spark, root)


def refresh_month(records: DataFrame, root: str, month: str, corrected_file: str) -> DataFrame:
    """Show ``corrected_file``'s fact rows instead of all others of delivery month ``month``.

    The new rows are written to the file's own folder, hidden from readers until they
    are complete; one marker then switches the month over.  A run that stops half-way
    leaves the old month in place and can be repeated.  A file without rows for that
    month raises ``ValueError`` and changes nothing.
    """
    rows = delivery_rows(records.where(F.col("source_file") == corrected_file))
    if rows.where(F.col("delivery_month") == month).isEmpty():
        raise ValueError(f"{corrected_file} has no rows for delivery month {month}")
    shown = {m.split("=", 2)[2] for m in list_markers(root, "_refreshed")}
    if corrected_file not in _loaded_files(root) | shown:
        write_marker(root, "_refreshing", corrected_file)
    load_delivery_file(records, root, corrected_file)
    number = len(list_markers(root, "_refreshed"))
    write_marker(root, "_refreshed", f"{number:08d}={month}={corrected_file}")
    return read_delivery_store(records.sparkSession, root)


# ---------------------------------------------------------------------------------
# Record-keyed fact store with upserts: one part for each range of record ids.

MERGED_COLUMNS = schemas.FACT_COLUMNS + ["source_file", "landed_at"]
MERGED_SCHEMA = T.StructType(
    [*schemas.FACT_SCHEMA.fields, *[f for f in schemas.ARRIVAL_RECORDS_SCHEMA if f.name in ("cicid", "source_file", "landed_at")]]
)
IDS_PER_PART = 50_000_000


def merge_records(records: DataFrame, root: str, ids_per_part: int = IDS_PER_PART) -> DataFrame:
    """Upsert delivered records into the record-keyed store; return the store as it is now.

    The latest landed version of every record id wins as a whole.  The store is split by
    ranges of ``ids_per_part`` ids, as chosen on its first merge.  Only ranges for which a
    newer version arrived are written anew; a manifest then names the current version of
    each range, so readers see the whole merge or none of it.  Applying the same delivery
    again writes nothing.
    """
    spark, root = records.sparkSession, root.rstrip("/")
    before = snapshots.read_snapshot(root)
    ids_per_part = int(before.inputs.get("ids_per_part", ids_per_part))
    fact = model.immigration_fact(records.where(F.col("cicid").isNotNull()), extra=["cicid", "source_file", "landed_at"])
    id_range = F.floor(F.col("cicid") / ids_per_part).cast("string")
    incoming = store_rows(dedupe_by_key(fact, ["cicid"], "landed_at").withColumn(snapshots.PART, id_range), "incoming")
    parts = before.tables.get("records", {})
    touched = {r[0] for r in incoming.select(snapshots.PART).distinct().collect()}
    met = {p: v for p, v in parts.items() if p in touched}
    stored = snapshots.read_parts(spark, root, "records", MERGED_SCHEMA, met, with_part=True)
    known = stored.select(F.col("cicid").alias("known_id"), F.col("landed_at").alias("known_at"))
    newer = incoming.join(known, F.col("cicid") == F.col("known_id"), "left").where("known_id is null or landed_at > known_at")
    changed = [r[0] for r in newer.select(snapshots.PART).distinct().collect()]
    if changed:
        rows = stored.unionByName(incoming).where(F.col(snapshots.PART).isin(changed))
        # incoming rows alone have one version of each record already
        merged = dedupe_by_key(rows, ["cicid"], "landed_at") if met else rows
        written = snapshots.write_parts(merged, root, "records", F.col(snapshots.PART))
        tables = {"records": parts | written}
        snapshots.publish(root, snapshots.Snapshot(before.number + 1, tables, {"ids_per_part": str(ids_per_part)}))
    return merged_fact(spark, root)


def merged_fact(spark: SparkSession, root: str) -> DataFrame:
    """The current record-keyed store, in fact columns plus ``source_file`` and ``landed_at``."""
    parts = snapshots.read_snapshot(root.rstrip("/")).tables.get("records", {})
    return snapshots.read_parts(spark, root.rstrip("/"), "records", MERGED_SCHEMA, parts).select(*MERGED_COLUMNS)


# --- Reference SQL (DuckDB) ------------------------------------------------------------

_FACT_WITH_FILE_SQL = model.IMMIGRATION_FACT_SQL.replace(" FROM arrival_records", ", source_file FROM arrival_records", 1)

# The delivery-level store after loading every file.
INCREMENTAL_FACT_APPEND_SQL = _FACT_WITH_FILE_SQL

# The calendar after that refresh, without its generated id.
DELIVERY_CALENDAR_SQL = """
WITH fact AS ({fact}),
dates AS (SELECT DISTINCT arrival_date AS d FROM fact UNION ALL SELECT DISTINCT departure_date FROM fact)
SELECT d AS calendar_date, CAST(day(d) AS INTEGER) AS arrival_day, CAST(week(d) AS INTEGER) AS arrival_week,
  CAST(month(d) AS INTEGER) AS arrival_month, CAST(year(d) AS INTEGER) AS arrival_year,
  CAST(dayofweek(d) + 1 AS INTEGER) AS arrival_weekday FROM dates""".format(
    fact=f"SELECT * FROM ({_FACT_WITH_FILE_SQL}) WHERE source_file <> 'arrivals_2016_07.sas7bdat'"
)

# The store after refreshing 2016-07 with its corrected re-delivery.
REFRESH_MONTH_SQL = f"SELECT * FROM ({_FACT_WITH_FILE_SQL}) WHERE source_file <> 'arrivals_2016_07.sas7bdat'"

# The record-keyed store after upserting every delivery: latest landed version per record id.
MERGE_REDELIVERED_RECORDS_SQL = (
    "SELECT " + model.FACT_SELECT_SQL + ", source_file, landed_at FROM ("
    "SELECT * EXCLUDE (__rn) FROM (SELECT *, row_number() OVER (PARTITION BY cicid ORDER BY landed_at DESC) AS __rn "
    "FROM arrival_records WHERE cicid IS NOT NULL) WHERE __rn = 1)"
)

# One visa-category partition of the written fact.
READ_FACT_PARTITION_SQL = f"SELECT * FROM ({model.IMMIGRATION_FACT_SQL}) WHERE visa_category = 1"
