"""The daily run: bring the published lake up to date with the delivered files.

Submit it with the locations of the inputs and of the lake::

    spark-submit starmart/jobs/daily_run.py --records s3://bucket/deliveries --labels s3://bucket/labels.sas \\
        --airports s3://bucket/airports.csv --demographics s3://bucket/cities.csv --output s3://bucket/daily-lake

Only what new, changed or withdrawn deliveries move is written.  When a corrected file has
landed beside the one it replaces, name the latter with ``--withdraw``.  If a table fails
its checks, the earlier snapshot stays current and the command ends with exit code 1.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from starmart.plans.daily import Deliveries, daily_lake_run
from starmart.schemas import AIRPORT_CODES_SCHEMA, CITY_DEMOGRAPHICS_SCHEMA
from starmart.sources.arrival_files import read_arrival_files
from starmart.sources.delimited import read_delimited
from starmart.sources.label_text import read_label_text


def main(arguments: Sequence[str] | None = None) -> int:
    """Run the job and return its exit code."""
    parser = argparse.ArgumentParser(description="Bring the arrivals lake up to date.")
    parser.add_argument("--records", required=True, help="folder of delivered record files")
    parser.add_argument("--labels", required=True, help="program text that names the codes")
    parser.add_argument("--airports", required=True, help="comma-separated airport list")
    parser.add_argument("--demographics", required=True, help="semicolon-separated city demographics")
    parser.add_argument("--output", required=True, help="folder of the lake")
    parser.add_argument("--withdraw", action="append", default=[], help="delivered file that no longer counts")
    given = parser.parse_args(arguments)

    spark = SparkSession.builder.appName("daily-lake-run").getOrCreate()
    deliveries = Deliveries(
        records=read_arrival_files(spark, given.records, landing_time=True),
        label_source=read_label_text(spark, given.labels),
        airports=read_delimited(spark, given.airports, AIRPORT_CODES_SCHEMA, sep=","),
        demographics=read_delimited(spark, given.demographics, CITY_DEMOGRAPHICS_SCHEMA, sep=";"),
    )
    report = daily_lake_run(deliveries, given.output, given.withdraw).collect()
    for row in report:
        print(f"{row.table_name}: {row.rows} rows, {row.duplicate_keys} repeated keys")
    return 0 if report[0].published else 1


if __name__ == "__main__":
    sys.exit(main())
