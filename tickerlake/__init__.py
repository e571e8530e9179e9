"""tickerlake: a PySpark engine for market-data ingestion and lake layers.

Provider responses and staging exports become validated, de-duplicated
staging tables and bronze, silver and gold tables, all as Spark jobs.
"""

__version__ = "0.1.0"
