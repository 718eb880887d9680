"""Traveller-arrivals data lake on Spark.

The package turns raw arrival records, code-list program text, an airport list and
city demographics into a checked star schema on Parquet, and answers questions over
it.  Everything is expressed with the DataFrame API so Catalyst plans the work:

- ``sources``    readers and writers (record files, delimited text, code-list text, the lake)
- ``functions``  column expressions (day numbers to dates, safe casts, code lists, text rules)
- ``operators``  table-agnostic DataFrame operators (cleaning, profiling, dedupe, checks,
                 masking, ranking, sampling, sketches, connected components)
- ``plans``      the arrivals model: fact and dimensions, reports, lake jobs, models
- ``streaming``  Structured Streaming jobs over the capture landing area
- ``jobs``       entry points taking ``(spark, input_dir)`` for every named query
"""

__version__ = "0.1.0"
