"""millwright: manufacturing-plant analytics on Spark DataFrames.

The package cleans and enriches raw plant feeds (masters, purchasing,
production, machine sensors, quality, maintenance and shipping), checks them
against their table contracts, publishes them to serving tables, computes the
plant KPIs and operational reports, and trains a sensor anomaly classifier.

Every operator is a function from DataFrames to a DataFrame, so Catalyst sees
one declarative plan per result; jobs that take ``(spark, data_dir)`` wire the
operators to Parquet tables on disk.
"""

__version__ = "0.1.0"
