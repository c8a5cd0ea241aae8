"""Structured Streaming jobs.

Each job reads files as they land (or a Kafka topic where the connector is
available), keeps its progress in a checkpoint folder, and writes idempotent
per-batch output, so a stop and restart neither loses nor repeats a row.
``trigger`` is a ``DataStreamWriter.trigger`` keyword dict: processing time
every 30 seconds by default, ``{"availableNow": True}`` for bounded runs.
"""

DEFAULT_TRIGGER = {"processingTime": "30 seconds"}
