"""tickforge: market-tick analytics on Apache Spark.

The library turns raw JSON tick messages from a keyed message log into typed
ticks, per-symbol trend rows (one-minute average price and a volatility
anomaly flag) and a family of reports around them.  Every job is a
``DataFrame -> DataFrame`` function so the same code runs on batch tables and
on Structured Streaming input.

Packages:

* ``tickforge.sources``   - readers and writers for message logs and tables
* ``tickforge.functions`` - column expressions: JSON coercion, timestamps,
  number and text rendering, the trend flag rule
* ``tickforge.operators`` - batch operators: windows, bars, series, quality
  reports, approximate statistics, anomaly models
* ``tickforge.plans``     - whole batch jobs that read tables and write results
* ``tickforge.streaming`` - Structured Streaming jobs
"""

__version__ = "0.1.0"
