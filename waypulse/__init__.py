"""waypulse: road-checkpoint reports from chat messages, as Spark jobs.

The package turns free-text chat messages about road checkpoints into
structured reports (checkpoint, city, status, direction), keeps hourly
event-time rollups of them, and answers dashboard questions (current status,
week-over-week analysis, overview counts, live feed) plus a congestion
prediction, all as DataFrame plans, Structured Streaming queries and MLlib
pipelines.

Layout:

- ``sources``: table readers, bus-record codecs, archive scans and sinks.
- ``functions``: column expressions (time, text matching, metrics).
- ``operators``: DataFrame -> DataFrame building blocks.
- ``plans``: end-user queries and batch jobs composed from operators.
- ``streaming``: the checkpointed streaming jobs.
"""

__all__ = ["session", "lexicon", "schemas"]
