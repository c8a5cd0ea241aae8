"""Runnable jobs.  Each takes a Spark session and the folder holding the
feed's tables (``<root>/<table>.parquet``) and returns a DataFrame; jobs
that write take an optional output folder, by default a fresh folder under
the session's shared checkpoint folder."""
