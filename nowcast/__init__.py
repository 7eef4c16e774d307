"""nowcast: hourly weather history, forecasts and a prediction log on Apache Spark.

The package is a set of ``DataFrame -> DataFrame`` operators (``operators``,
``functions``), declared-schema readers and payload decoders (``sources``),
runnable jobs that wire them over a folder of tables (``plans``) and
Structured Streaming jobs (``streaming``).
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
