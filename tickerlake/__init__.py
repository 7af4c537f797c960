"""tickerlake: daily market-price deliveries on Spark.

Reads vendor deliveries of per-ticker price files and a symbol listings
file, checks and types them, merges deliveries into one current series per
ticker, computes returns, rolling volatility and moving averages, attaches
listing attributes, answers summary and SQL reports and publishes the
result as symbol-partitioned Parquet or a catalog table.

Every step is a DataFrame function built from Spark's own operators; the
caller owns the session.
"""

from . import functions, operators, plans, schema, sinks, sources, streaming

__all__ = ["functions", "operators", "plans", "schema", "sinks", "sources", "streaming"]
