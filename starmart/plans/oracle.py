"""Reference SQL (DuckDB) of the queries whose result SQL can state, by query name.

Each statement lives beside the code of its query; this module only gathers them.
The statements read the input tables registered as views under their own names.
"""

from __future__ import annotations

from starmart.jobs import operators as op
from starmart.operators.cleaning import drop_sparse_rows_sql
from starmart.operators.profiling import PREVIEW_ROWS_SQL, null_profile_sql, sparse_columns_sql
from starmart.plans import  labels, lake, model, reports
from starmart.schemas import ARRIVAL_RECORDS_SCHEMA
from pyspark.sql import types as T

DROP_SPARSE_ROWS_SQL = drop_sparse_rows_sql(
    [(f.name, isinstance(f.dataType, T.DoubleType)) for f in ARRIVAL_RECORDS_SCHEMA.fields]
)

_ARRIVAL_TYPES = [(f.name, f.dataType.simpleString()) for f in ARRIVAL_RECORDS_SCHEMA.fields]

ORACLE_SQL: dict[str, str] = {
    "delivery_calendar": lake.DELIVERY_CALENDAR_SQL,
    "null_profile": null_profile_sql("arrival_records", _ARRIVAL_TYPES),
    "sparse_columns": sparse_columns_sql("arrival_records", _ARRIVAL_TYPES),
    "split_label_line": labels.SPLIT_LABEL_LINE_SQL,
    "normalize_label": labels.NORMALIZE_LABEL_SQL,
    "monthly_arrivals": reports.MONTHLY_ARRIVALS_SQL,
    "arrivals_by_port_month": reports.ARRIVALS_BY_PORT_MONTH_SQL,
    "arrivals_by_state_month": reports.ARRIVALS_BY_STATE_MONTH_SQL,
    "citizenship_residence_matrix": reports.CITIZENSHIP_RESIDENCE_MATRIX_SQL,
    "top_ports_per_month": reports.TOP_PORTS_PER_MONTH_SQL,
    "stay_length_by_visa": reports.STAY_LENGTH_BY_VISA_SQL,
    "open_stays_by_month": reports.OPEN_STAYS_BY_MONTH_SQL,
    "arrivals_by_age_band_gender": reports.ARRIVALS_BY_AGE_BAND_GENDER_SQL,
    "airline_share_by_port": reports.AIRLINE_SHARE_BY_PORT_SQL,
    "visa_type_mix_by_country": reports.VISA_TYPE_MIX_BY_COUNTRY_SQL,
    "dedupe_by_key": reports.DEDUPE_BY_KEY_SQL,
    "validate_arrival_records": reports.VALIDATE_ARRIVAL_RECORDS_SQL,
    "source_file_reconciliation": reports.SOURCE_FILE_RECONCILIATION_SQL,
    "duplicate_record_report": reports.DUPLICATE_RECORD_REPORT_SQL,
    "admission_number_conflicts": reports.ADMISSION_NUMBER_CONFLICTS_SQL,
    "drop_sparse_rows": DROP_SPARSE_ROWS_SQL,
    "preview_rows": PREVIEW_ROWS_SQL,
    "decode_entry_mode": reports.DECODE_ENTRY_MODE_SQL,
    "anomalous_port_days": reports.ANOMALOUS_PORT_DAYS_SQL,
    "immigration_fact": model.IMMIGRATION_FACT_SQL,
    "extract_label_list": labels.EXTRACT_LABEL_LIST_SQL,
    "visa_dim": labels.VISA_DIM_SQL,
    "country_dim": labels.COUNTRY_DIM_SQL,
    "ports_dim": labels.PORTS_DIM_SQL,
    "us_states_dim": labels.US_STATES_DIM_SQL,
    "arrivals_by_weekday": reports.ARRIVALS_BY_WEEKDAY_SQL,
    "referential_integrity_report": reports.REFERENTIAL_INTEGRITY_REPORT_SQL,
    "month_over_month_by_country": reports.MONTH_OVER_MONTH_BY_COUNTRY_SQL,
    "rolling_7day_arrivals_by_port": reports.ROLLING_7DAY_ARRIVALS_BY_PORT_SQL,
    "country_rank_by_month": reports.COUNTRY_RANK_BY_MONTH_SQL,
    "visa_by_state_pivot": reports.VISA_BY_STATE_PIVOT_SQL,
    "arrivals_rollup": reports.ARRIVALS_ROLLUP_SQL,
    "departure_match_rate_by_month": reports.DEPARTURE_MATCH_RATE_BY_MONTH_SQL,
    "busiest_flights": reports.BUSIEST_FLIGHTS_SQL,
    "calendar_gap_fill": reports.CALENDAR_GAP_FILL_SQL,
    "arrivals_by_entry_mode_month": reports.ARRIVALS_BY_ENTRY_MODE_MONTH_SQL,
    "returning_travellers_by_country": reports.RETURNING_TRAVELLERS_BY_COUNTRY_SQL,
    "load_labels": reports.LOAD_LABELS_SQL,
    "current_fact": reports.CURRENT_FACT_WITH_SOURCE_SQL,
    "arrivals_by_port_iso_week": reports.ARRIVALS_BY_PORT_ISO_WEEK_SQL,
    "late_arrivals_by_delivery": reports.LATE_ARRIVALS_BY_DELIVERY_SQL,
    "drop_columns": op.DROP_COLUMNS_SQL,
    "drop_empty_rows": op.DROP_EMPTY_ROWS_SQL,
    "clean_table": op.CLEAN_TABLE_SQL,
    "rename_columns": op.RENAME_COLUMNS_SQL,
    "filter_eq_not_null": op.FILTER_EQ_NOT_NULL_SQL,
    "table_shape": op.TABLE_SHAPE_SQL,
    "distinct_values": op.DISTINCT_VALUES_SQL,
    "duplicate_keys": op.DUPLICATE_KEYS_SQL,
    "union_all": op.UNION_ALL_SQL,
    "sas_days_to_date": op.SAS_DAYS_TO_DATE_SQL,
    "cast_numeric_columns": op.CAST_NUMERIC_COLUMNS_SQL,
    "cast_code_keys": op.CAST_CODE_KEYS_SQL,
    "date_parts": op.DATE_PARTS_SQL,
    "strip_region_prefix": op.STRIP_REGION_PREFIX_SQL,
    "scan_label_block": op.SCAN_LABEL_BLOCK_SQL,
    "lookup_from_pairs": op.LOOKUP_FROM_PAIRS_SQL,
    "check_not_empty": op.CHECK_NOT_EMPTY_SQL,
    "check_unique_key": op.CHECK_UNIQUE_KEY_SQL,
    "surrogate_key": op.SURROGATE_KEY_SQL,
    "scan_parquet": model.IMMIGRATION_FACT_SQL,
    "sink_parquet_partitioned": model.IMMIGRATION_FACT_SQL,
    "sink_parquet_overwrite": labels.US_STATES_DIM_SQL,
    "scan_parquet_partition": f"SELECT * FROM ({model.IMMIGRATION_FACT_SQL}) WHERE visa_category = 2",
    "read_fact_partition": lake.READ_FACT_PARTITION_SQL,
    "refresh_month": lake.REFRESH_MONTH_SQL,
    "incremental_fact_append": lake.INCREMENTAL_FACT_APPEND_SQL,
    "merge_redelivered_records": lake.MERGE_REDELIVERED_RECORDS_SQL,
}
