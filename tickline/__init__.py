"""tickline: a Spark-native market-quote pipeline.

Captured provider responses are normalised into quote records, failed over
between providers, checked against price-threshold rules, published in the
message broker's record layout, landed as date-partitioned Parquet, loaded into
typed tables and summarised (latest price, daily summary, recent alerts,
dashboard metrics), in batch and as Structured Streaming jobs.

Every transform is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so batch jobs and streaming queries share the same code.
"""

__version__ = "0.1.0"
