"""Structured Streaming versions of the loads and monitors.

Every stream keeps its progress and operator state in a checkpoint folder,
so a restart neither loses nor repeats rows. Results that change over time
(upserted vertices, window counts) are appended by the sink as versioned
change rows; :func:`vertexload.streaming.sinks.latest_versions` folds them
into the current result with one aggregation.
"""
