"""Entry points: one function per named query, taking ``(spark, input_dir)``.

``input_dir`` holds the input tables as Parquet datasets (``arrival_records``,
``label_source``, ``airport_codes``, ``city_demographics``).  Every entry point reads
whole tables, returns a DataFrame and leaves the action to the caller.  Jobs that
write work tables use a fresh folder under the shared work location
(``spark.checkpoint.dir``).
"""
