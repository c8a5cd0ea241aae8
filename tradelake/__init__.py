"""Spark jobs for an exchange trade feed.

Raw JSON trade frames are validated and projected to trade records, framed
as binary Avro topic records, landed in a Parquet lake partitioned by
symbol, UTC date and hour, and loaded into a serving table partitioned by
symbol and month and sorted by trade time.  The same operators serve batch
backfills and Structured Streaming jobs, and a set of reports runs over
every stage of the data.
"""

__version__ = "0.1.0"
