"""meterwise: a Spark-native warehouse for LLM API usage telemetry.

The package loads and validates request logs, prices them from a model
catalog, builds a star and a snowflake mart over the same source, gates both
with data-quality and reconciliation checks, answers cost and usage
questions, draws reproducible weighted samples, and turns observed traffic
into per-segment forecasts of tokens, cost, revenue and margin.

Layout:
    functions  column expressions (keys, money, random draws, formatting)
    sources    readers and writers (raw tables, CSV, JDBC, catalog, loader)
    operators  DataFrame -> DataFrame building blocks
    plans      end-to-end jobs over a folder of raw tables
    streaming  Structured Streaming jobs over a landing folder
"""

__version__ = "0.1.0"
