"""Spark-native analytics for weekly, store-level retail sales.

The package turns CSV exports of a store-by-week sales panel into typed
tables, cleans and enriches them, and answers questions about holidays,
seasonality, growth, store rankings and how sales relate to temperature,
fuel prices, consumer prices and unemployment.

Layout:

* ``functions``  - column expressions (exact sums and means, rounding rules,
  calendar parts, safe correlation, CSV field parsing).
* ``sources``    - table loading, CSV and catalog sources and sinks.
* ``operators``  - ``DataFrame -> DataFrame`` building blocks.
* ``plans``      - end-to-end jobs taking ``(spark, tables_dir)``.
* ``streaming``  - Structured Streaming ingestion of arriving export files.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
