"""tickframe: stock-exchange analytics as Spark DataFrame jobs.

Sub-packages:

* ``sources``   -- typed readers and writers for the exchange's tables, files and streams.
* ``functions`` -- reusable column expressions (parsing, rounding, calendar keys).
* ``operators`` -- DataFrame -> DataFrame building blocks: candles, indicators, matching,
  order state, bar cleaning and merging, forecasting, login lockouts.
* ``plans``     -- the named jobs, each a function of ``(spark, root)`` that reads the
  tables under ``root`` and returns the job's result DataFrame.
* ``streaming`` -- the same jobs on Structured Streaming, with checkpointed state.
"""

__version__ = "0.1.0"
