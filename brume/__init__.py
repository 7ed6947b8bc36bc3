"""brume: air-quality readings on Spark.

Turns landed JSON documents of location-tagged pollution readings into a clean,
deduplicated time series, sets malformed documents aside, plans historical
backfills, and maintains a star schema of cities, instants and readings through
replayable upserts, in batch or with Structured Streaming.

Every operator is a function from DataFrames to DataFrames built from Spark's own
expressions; I/O sits at the edges in ``brume.sources``.
"""

__version__ = "0.1.0"
