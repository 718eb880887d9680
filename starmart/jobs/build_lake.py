"""Build, check and publish the lake from delivered files.

Submit it with the locations of the inputs and of the lake::

    spark-submit starmart/jobs/build_lake.py --records s3://bucket/deliveries --labels s3://bucket/labels.sas \\
        --airports s3://bucket/airports.csv --demographics s3://bucket/cities.csv --output s3://bucket/lake

Each record counts in its latest delivered version.  The new snapshot becomes current
only if it passes every check; otherwise the earlier one stays current and the command
ends with exit code 1.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from starmart.plans import lake, model
from starmart.sources.arrival_files import read_arrival_files
from starmart.sources.label_text import read_label_text


def main(arguments: Sequence[str] | None = None) -> int:
    """Run the job and return its exit code."""
    parser = argparse.ArgumentParser(description="Build, check and publish the arrivals lake.")
    parser.add_argument("--records", required=True, help="folder of delivered record files")
    parser.add_argument("--labels", required=True, help="program text that names the codes")
    parser.add_argument("--airports", required=True, help="comma-separated airport list")
    parser.add_argument("--demographics", required=True, help="semicolon-separated city demographics")
    parser.add_argument("--output", required=True, help="folder of the lake")
    given = parser.parse_args(arguments)

    spark = SparkSession.builder.appName("build-lake").getOrCreate()
    inputs = lake.LakeInputs(
        records=model.current_records(read_arrival_files(spark, given.records, landing_time=True)),
        label_source=read_label_text(spark, given.labels),
        airports_csv=given.airports,
        demographics_csv=given.demographics,
    )
    published = lake.publish_lake_snapshot(spark, inputs, given.output).first()["published"]
    return 0 if published else 1


if __name__ == "__main__":
    sys.exit(main())
