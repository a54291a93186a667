"""Weather-observation ingest on Spark.

Landed provider records and HTTP responses are normalised into one UTC,
metric observation schema, bad records are set aside with a reason, and the
rest is delivered to a keyed table kept current by upserts, an hour-partitioned
Parquet lake, per-city JSON snapshots and topic messages. Everything is a
DataFrame or a Structured Streaming query.
"""

__all__ = ["session", "schemas"]
