"""transitlake: a Spark-native lake for city-bus data.

It lands vehicle-position snapshots, arrival-prediction replies, line and stop
catalogue sweeps, static GTFS tables and monthly ridership sheets; validates,
flattens, de-duplicates and types them through raw, trusted and refined
layers; and loads serving tables by full refresh or by appending each source
file once.  Every transform is a DataFrame -> DataFrame function, so the same
code serves batch jobs and Structured Streaming micro-batches.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
