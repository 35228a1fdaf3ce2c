"""tickvault: market-data analytics on Spark.

Daily price history is cleaned and upserted idempotently into a layered
warehouse (staging, core, analytics, realtime); window analytics derive
returns, moving averages, volatility and per-ticker summaries; a
Structured Streaming job turns a keyed quote feed into one-minute OHLC
bars and a latest-quote table.

Every operator is a ``DataFrame -> DataFrame`` function built from
Spark's built-in expressions, so Catalyst plans, prunes and pushes down
the work and nothing passes through the driver.
"""

__version__ = "0.1.0"
