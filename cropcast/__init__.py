"""cropcast: seasonal crop-yield analytics on Spark.

The package cleans weather, satellite vegetation-index (NDVI) and harvest
tables, joins them into daily, monthly and per-season panels, derives
agronomic features, profiles and correlates them, and trains, evaluates and
explains yield forecasts, all as DataFrame operators and Spark jobs.

Layout:
  functions/  Column -> Column expressions (names, parsing, seasons, agronomy)
  sources/    table readers and writers
  operators/  DataFrame -> DataFrame building blocks
  plans/      end-to-end jobs that read raw tables and return results
  streaming/  Structured Streaming variants of the ingest jobs
  ml/         distributed model training, explanation and scoring
"""

__version__ = "0.2.0"
