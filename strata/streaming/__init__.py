"""Structured Streaming versions of the build's jobs.

Feeds are read as file streams with their declared schemas. Results land through sinks that
are exactly-once across restarts: the parquet file sink (its commit log names the files that
count), or ``foreachBatch`` writes keyed by batch id, so a replayed batch overwrites its own
output instead of adding to it. Streaming state (newest run per node, sums per part, ...) is
Spark's own state store under the query's checkpoint.
"""
